"""Column expression helpers shared across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, when

from lanewise.config import BAND_STARTS_MPH, OUTLIER_MPH


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that evaluates to false or null, or null if all checks pass."""
    return coalesce(
        *[when(~condition.eqNullSafe(True), name) for name, condition in checks.items()]
    )


def lookup(mapping: dict, key: Column) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is not found."""
    return coalesce(
        *[when(key == map_key, value) for map_key, value in mapping.items()], lit(None)
    )


def is_plausible_speed(speed: Column) -> Column:
    """Check that a speed is positive (not a standstill sentinel value) and below the outlier threshold."""
    return (speed > 0) & (speed < OUTLIER_MPH)


def speed_band(speed: Column) -> Column:
    """Bucket a speed into a map colour band, from 0 (slowest) to 4. Lower bounds are inclusive."""
    return sum(
        ((speed >= lower_bound).cast("int") for lower_bound in BAND_STARTS_MPH), lit(0)
    )


def percentile_rank(count: Column, percent: int) -> Column:
    """Return the 1-based rank of the nearest-rank percentile among ``count`` values, using exact integer arithmetic."""
    return call_function("div", count * percent + 99, lit(100))
