"""Congestion, travel time and routing queries over the logged segment speeds."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.analytics import congestion, travel_times
from lanewise.graph import imputation, roads
from lanewise.queries.dataset import Dataset


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's congestion episodes with their timing, duration and severity."""
    return congestion.congestion_episodes(Dataset(spark, folder).speeds())


def congestion_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Group congestion into regions connected across adjacent segments and over time."""
    data = Dataset(spark, folder)
    return congestion.find_congestion_regions(data.speeds(), data.network())


def top_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten segments per day that were most often slow while traffic just downstream flowed freely."""
    data = Dataset(spark, folder)
    return congestion.top_bottlenecks(data.speeds(), data.network())


def speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each segment's typical speed and congestion probability by hour, for weekdays and weekends."""
    return congestion.speed_profile(Dataset(spark, folder).speeds())


def speed_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect windows with speeds far below the baseline for their segment and time of week."""
    return congestion.detect_speed_anomalies(Dataset(spark, folder).speeds())


def corridor_travel_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each corridor's instantaneous end-to-end travel time at every timestamp."""
    data = Dataset(spark, folder)
    return travel_times.corridor_travel_time(data.speeds(), data.network())


def travel_time_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute typical and worst-case corridor travel times by hour, for weekdays and weekends."""
    data = Dataset(spark, folder)
    return travel_times.travel_time_reliability(data.speeds(), data.network())


def experienced_travel_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute corridor travel time for every departure, accounting for speed changes during the trip."""
    data = Dataset(spark, folder)
    return travel_times.experienced_travel_time(data.speeds(), data.network())


def fastest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest travel time for all segment pairs within 30 minutes of each other."""
    data = Dataset(spark, folder)
    return roads.fastest_routes(data.speeds(), data.network())


def impute_network_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing segment speeds from neighbouring segments."""
    data = Dataset(spark, folder)
    return imputation.impute_network_speeds(data.speeds(), data.network())
