"""Deduplicated time series from the append-only feature log, and detection of consecutive runs within a series.

Reruns can write many duplicates of a key, so the log is first deduplicated to one row per segment and timestamp.
A segment's row count is then bounded by the time range, so it is safe to sort its rows in one window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, size, when

from lanewise.config import SLOT
from lanewise.functions import times, vector
from lanewise.functions.common import is_plausible_speed, percentile_rank
from lanewise.operators.frames import max_per_key, prevent_broadcast

SERIES_KEY = ["segment_id", "timestamp"]
TIME_OF_WEEK = ["weekend", "hour"]


def _filter_plausible_rows(feature_log: DataFrame, version: int) -> DataFrame:
    version_df = feature_log.filter(col("metadata_version") == version).withColumn(
        "speed", vector.decode("speed")
    )
    return version_df.filter(is_plausible_speed(col("speed")))


def get_logged_speeds(feature_log: DataFrame, version: int) -> DataFrame:
    """Return ``segment_id, timestamp, speed`` with the maximum plausible speed logged per key for one version."""
    return (
        _filter_plausible_rows(feature_log, version)
        .groupBy(SERIES_KEY)
        .agg(F.max("speed").alias("speed"))
    )


def filter_full_vectors(feature_log: DataFrame) -> DataFrame:
    return feature_log.filter(size("coefficients") == vector.VECTOR_SIZE)


def get_logged_vectors(feature_log: DataFrame, version: int) -> DataFrame:
    """Return ``segment_id, timestamp, speed, coefficients`` for one version.

    For each key, the full-length vector with the maximum plausible speed is kept.
    """
    return max_per_key(
        _filter_plausible_rows(filter_full_vectors(feature_log), version),
        SERIES_KEY,
        ["speed", "coefficients"],
    )


def build_labelled_vectors(
    feature_log: DataFrame, version: int, horizon: int
) -> DataFrame:
    """Label :func:`get_logged_vectors` rows with the segment's speed ``horizon`` seconds later, as ``target``.

    Rows with no logged vector at that later time are dropped.
    """
    # Shifting before the aggregation keeps both sides co-partitioned, so the join needs no extra shuffle.
    targets = get_logged_speeds(
        filter_full_vectors(feature_log).withColumn(
            "timestamp", col("timestamp") - horizon
        ),
        version,
    )
    return get_logged_vectors(feature_log, version).join(
        prevent_broadcast(targets.withColumnRenamed("speed", "target")), SERIES_KEY
    )


def with_time_of_week(df: DataFrame, epoch_seconds: Column | None = None) -> DataFrame:
    """Add the local ``weekend`` flag and ``hour`` of ``epoch_seconds``, which defaults to the ``timestamp`` column."""
    epoch_seconds = col("timestamp") if epoch_seconds is None else epoch_seconds
    return df.withColumns(
        {
            "weekend": times.is_weekend(epoch_seconds),
            "hour": times.local_hour(epoch_seconds),
        }
    )


def assign_run_ids(
    df: DataFrame, keys: Sequence[str], time_col: str, same: Sequence[str] = ()
) -> DataFrame:
    """Add a per-key ``run`` ID for consecutive rows one slot apart with equal ``same`` columns (gaps and islands)."""
    window = Window.partitionBy(*keys).orderBy(time_col)
    continues_run = col(time_col) - lag(time_col).over(window) == SLOT
    for name in same:
        continues_run &= col(name) == lag(name).over(window)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("run", when(continues_run, 0).otherwise(1)).withColumn(
        "run", F.sum("run").over(cumulative)
    )


def with_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, **percents: int
) -> DataFrame:
    """Add each group's size ``n`` and its exact nearest-rank percentiles of ``value``.

    Each group is sorted in a single task, so groups must be reasonably small.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {"rank": row_number().over(window), "n": count("*").over(full_window)}
    )
    percentiles = {
        name: F.max(
            when(col("rank") == percentile_rank(col("n"), percent), col(value))
        ).over(full_window)
        for name, percent in percents.items()
    }
    return ranked.withColumns(percentiles).drop("rank")
