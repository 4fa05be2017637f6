"""Queries for the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import dashboard
from lanewise.operators.dashboard import SegmentSelection
from lanewise.plans.summaries import store_hourly_speeds
from lanewise.queries.dataset import SERVING_VERSION, Dataset
from lanewise.sources.workspace import new_folder


def congestion_map(
    spark: SparkSession,
    folder: str,
    start: int = 1730214000,
    version: int = SERVING_VERSION,
) -> DataFrame:
    """Return each segment's position and speed at the start of the viewed range, by default 2024-10-29 15:00 UTC."""
    dataset = Dataset(spark, folder)
    return dashboard.congestion_map(
        dataset["feature_log"], dataset.network(version), start
    )


def actual_speed_series(
    spark: SparkSession, folder: str, segments: SegmentSelection = None
) -> DataFrame:
    """Return the measured speed time series."""
    return dashboard.actual_speed_series(
        Dataset(spark, folder)["feature_log"], segments
    )


def predicted_speed_series(
    spark: SparkSession, folder: str, segments: SegmentSelection = None
) -> DataFrame:
    """Return the predicted speed time series, excluding outliers."""
    return dashboard.predicted_speed_series(
        Dataset(spark, folder)["prediction_log"], segments
    )


def incident_score_series(
    spark: SparkSession, folder: str, segments: SegmentSelection = None
) -> DataFrame:
    """Return the incident score time series."""
    return dashboard.incident_score_series(
        Dataset(spark, folder)["feature_log"], segments
    )


def segment_overview(
    spark: SparkSession, folder: str, segments: SegmentSelection = None
) -> DataFrame:
    """Align measured speed, predicted speed and incident score on one time axis."""
    dataset = Dataset(spark, folder)
    return dashboard.segment_overview(
        dataset["feature_log"], dataset["prediction_log"], segments
    )


def congestion_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the network's distribution across the map's five speed bands at each timestamp."""
    dataset = Dataset(spark, folder)
    return dashboard.congestion_bands(dataset["feature_log"], dataset.network())


def downsample_series(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample speeds to hourly first, last, minimum and maximum values for long time ranges."""
    return store_hourly_speeds(
        Dataset(spark, folder).speeds(), new_folder(spark, "hourly-speeds")
    )
