"""Queries for incidents, weather and their impact on traffic."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.analytics import closures, incidents, related_incidents, weather
from lanewise.operators.series import get_logged_vectors
from lanewise.queries.dataset import SERVING_VERSION, Dataset


def incident_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's periods of unchanged status, type and severity."""
    return incidents.incident_history(Dataset(spark, folder)["incidents"])


def incident_speed_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare detector speeds on the nearest segment in the 30 minutes before and after each incident."""
    dataset = Dataset(spark, folder)
    return incidents.incident_speed_impact(
        dataset["incidents"], dataset["readings"], dataset.network()
    )


def active_incident_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each segment's hourly exposure to nearby active incidents."""
    dataset = Dataset(spark, folder)
    return incidents.active_incident_exposure(dataset["incidents"], dataset.network())


def incident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster incidents linked by proximity in space and time, such as a crash and its secondary crashes."""
    return related_incidents.cluster_incidents(Dataset(spark, folder)["incidents"])


def incident_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components formed by links between related incidents."""
    return related_incidents.group_related_incidents(
        Dataset(spark, folder)["incidents"]
    )


def closure_calendar(
    spark: SparkSession, folder: str, year: int = 2024, month: int = 11
) -> DataFrame:
    """Build a calendar of planned closures for one month."""
    return closures.build_closure_calendar(
        Dataset(spark, folder)["incidents"], year, month
    )


def lane_closure_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily lane-hours lost to closures per road and direction."""
    return closures.lane_closure_hours(Dataset(spark, folder)["incidents"])


def readings_asof_weather(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each reading to the latest weather report for its segment's city, with a one-hour lookback."""
    dataset = Dataset(spark, folder)
    return weather.readings_asof_weather(
        dataset["readings"], dataset["weather_reports"], dataset.network()
    )


def weather_speed_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each weather condition slows traffic."""
    return weather.weather_speed_impact(
        get_logged_vectors(Dataset(spark, folder)["feature_log"], SERVING_VERSION)
    )


def city_weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize daily weather per city."""
    return weather.city_weather_daily(Dataset(spark, folder)["weather_reports"])
