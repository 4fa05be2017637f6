"""Queries for detector station health and traffic statistics."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.analytics import detectors
from lanewise.queries.dataset import Dataset


def station_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily completeness and data quality per station, including network stations with no readings."""
    dataset = Dataset(spark, folder)
    return detectors.station_health(dataset["readings"], dataset.network())


def stuck_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find detectors that repeat the same speed and flow for an hour or more."""
    return detectors.stuck_detectors(Dataset(spark, folder)["readings"])


def fill_speed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's speeds on the five-minute grid, with short gaps interpolated."""
    return detectors.fill_speed_gaps(Dataset(spark, folder)["readings"])


def freeway_delay_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily vehicle-miles, vehicle-hours and delay from freeway direction to network level."""
    return detectors.freeway_delay_rollup(Dataset(spark, folder)["readings"])


def lane_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each station's traffic and speed by lane."""
    return detectors.lane_usage(Dataset(spark, folder)["readings"])


def peak_hour_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Find the rolling hour with the highest flow per station and day."""
    return detectors.peak_hour_flow(Dataset(spark, folder)["readings"])


def speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate speed percentiles per freeway direction and hour of day."""
    return detectors.speed_percentiles(Dataset(spark, folder)["readings"])


def fit_speed_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of speed on occupancy for each station."""
    return detectors.fit_speed_occupancy(Dataset(spark, folder)["readings"])
