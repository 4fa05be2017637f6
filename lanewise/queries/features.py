"""Queries for the feature job, its individual steps, and scoring."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, timestamp_seconds

from lanewise import schemas
from lanewise.config import (
    DEFAULT_SETTINGS,
    INCIDENTS,
    READINGS,
    WEATHER,
    FeatureSettings,
)
from lanewise.operators import features, feeds, matching, scoring
from lanewise.operators.frames import prevent_broadcast
from lanewise.operators.network import list_stored_versions
from lanewise.plans import features as feature_jobs
from lanewise.plans import rollout
from lanewise.plans.predictions import run_scoring
from lanewise.queries.dataset import SERVING_VERSION, Dataset
from lanewise.session import estimate_task_count
from lanewise.sources import layouts
from lanewise.sources.tables import Table
from lanewise.sources.warehouse import Warehouse
from lanewise.sources.workspace import new_folder

FEATURE_COLUMNS = [
    "segment_id",
    "timestamp",
    "coefficients",
    "metadata_version",
    "publish_time",
]
PREDICTION_COLUMNS = ["segment_id", "timestamp", "metadata_version", "output"]

_START = date(2024, 11, 1)
_END = date(2024, 11, 5)
_HALF_HOUR_WINDOWS = FeatureSettings(window_size=1800, window_period=600)


def segment_features(
    spark: SparkSession, folder: str, start: date = _START, end: date = _END
) -> DataFrame:
    """Run the main job, appending a 55-element feature vector per segment and sliding window to a feature table."""
    dataset = Dataset(spark, folder)
    table = Table.create(spark, new_folder(spark, "features"), layouts.FEATURES)
    feature_jobs.run_features(
        spark,
        start,
        end,
        SERVING_VERSION,
        dataset.archives,
        dataset.path("metadata_docs"),
        table.path,
    )
    return table.read().select(FEATURE_COLUMNS)


def daily_features(
    spark: SparkSession,
    folder: str,
    as_of: datetime = datetime(2024, 11, 6, 3),
    n_runs: int = 2,
) -> DataFrame:
    """Run the scheduled job and return the day of features it overwrites. Reruns are idempotent."""
    dataset = Dataset(spark, folder)
    table = Table.create(spark, new_folder(spark, "features"), layouts.FEATURES)
    for _ in range(n_runs):
        feature_jobs.daily_features(
            spark,
            SERVING_VERSION,
            dataset.archives,
            dataset.path("metadata_docs"),
            table.path,
            as_of,
        )
    return table.read().select(FEATURE_COLUMNS)


def roll_out_version(
    spark: SparkSession,
    folder: str,
    old_version: int = 2,
    new_version: int = SERVING_VERSION,
    start: date = _START,
    end: date = _END,
) -> DataFrame:
    """Roll out a new version and return the feature vectors it adds, with both versions' predictions."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse(new_folder(spark, "warehouse"))
    metadata_path = dataset.path("metadata_docs")
    table = Table.create(spark, warehouse.features, layouts.FEATURES)
    feature_jobs.run_features(
        spark, start, end, old_version, dataset.archives, metadata_path, table.path
    )
    changes = rollout.roll_out_version(
        spark,
        old_version,
        new_version,
        start,
        end,
        dataset.archives,
        metadata_path,
        warehouse,
    )

    join_keys = ["segment_id", "timestamp"]
    new_predictions = (
        Table.open(spark, warehouse.predictions).read().select(*join_keys, "output")
    )
    old_predictions = scoring.predict_speed(
        table.read(), dataset.network(old_version)
    ).select(*join_keys, col("output").alias("previous_output"))
    vectors = table.read().filter(col("metadata_version") == new_version)
    # Co-partition so the wide vectors are shuffled and sorted only once, with tasks sized by their row count.
    n_tasks, new_predictions = estimate_task_count(
        spark, vectors.count()
    ), dataset.network(new_version).join(new_predictions, changes, ["segment_id"])
    vectors, new_predictions, old_predictions = (
        df.repartition(n_tasks, *join_keys)
        for df in (vectors, new_predictions, old_predictions)
    )
    joined = vectors.join(prevent_broadcast(new_predictions), join_keys).join(
        prevent_broadcast(old_predictions), join_keys, "left"
    )
    return joined.select(
        *join_keys, "change", "coefficients", "output", "previous_output"
    )


def export_features_json(
    spark: SparkSession,
    folder: str,
    start: date = _START,
    end: date = _END,
    version: int = 2,
    settings: FeatureSettings = _HALF_HOUR_WINDOWS,
) -> DataFrame:
    """Run the feature job with the given window settings and network version, and export it as JSON Lines."""
    dataset = Dataset(spark, folder)
    export_folder = new_folder(spark, "exports")
    path = feature_jobs.run_features(
        spark,
        start,
        end,
        version,
        dataset.archives,
        dataset.path("metadata_docs"),
        export_folder=export_folder,
        settings=settings,
    )
    return (
        spark.read.schema(schemas.FEATURE_MESSAGE)
        .json(path, mode="FAILFAST")
        .select(FEATURE_COLUMNS)
    )


def readings_to_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Match each reading, with its event time, to every segment that its station serves."""
    dataset = Dataset(spark, folder)
    matched = matching.match_readings_to_segments(
        feeds.timed(dataset["readings"], READINGS),
        dataset.network(),
        spread_by=["event_time"],
    )
    return _cast_event_time(matched).select(
        "segment_id",
        "station_id",
        "event_time",
        "weight",
        "total_flow",
        "average_speed",
    )


def weather_to_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Match each weather report, with its event time, to every segment in its city."""
    dataset = Dataset(spark, folder)
    reports = feeds.timed(dataset["weather_reports"], WEATHER).withColumn(
        "condition", feeds.condition()
    )
    matched = matching.weather_to_segments(
        reports, dataset.network(), spread_by=["message_id"]
    )
    return _cast_event_time(matched).select(
        "segment_id", "message_id", "event_time", "condition", "visibility"
    )


def incidents_to_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Match each incident snapshot to every segment within ten miles and include the distance."""
    dataset = Dataset(spark, folder)
    snapshots = feeds.timed(dataset["incidents"], INCIDENTS).withColumns(
        feeds.incident_point()
    )
    locations = snapshots.select(
        "message_id", "id", "event_time", "latitude", "longitude"
    )
    matched = matching.match_incidents_to_segments(
        locations, dataset.network(), DEFAULT_SETTINGS.radius_miles
    )
    return _cast_event_time(matched).select(
        "segment_id", "message_id", "id", "event_time", "miles"
    )


def _cast_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", timestamp_seconds("event_time"))


def latest_station_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading of each network station per segment and sliding window."""
    dataset = Dataset(spark, folder)
    latest = matching.match_readings_to_segments(
        features.get_latest_observations(dataset["readings"], READINGS),
        dataset.network(),
    )
    return _cast_event_time(latest).select(
        "segment_id", "window_end", "station_id", "event_time", "average_speed"
    )


def impute_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each network station's speed per segment and window, flagging imputed values."""
    dataset = Dataset(spark, folder)
    return features.impute_stations(dataset["readings"], dataset.network())


def segment_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the length-weighted harmonic mean speed per segment and sliding window."""
    dataset = Dataset(spark, folder)
    return features.compute_segment_speed(dataset["readings"], dataset.network())


def latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest weather condition and visibility in each segment's city per sliding window."""
    dataset = Dataset(spark, folder)
    return features.get_latest_weather(dataset["weather_reports"], dataset.network())


def worst_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-scoring nearby incident per segment and sliding window."""
    dataset = Dataset(spark, folder)
    return features.get_worst_incident(dataset["incidents"], dataset.network())


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Report feed coverage per segment and window, to distinguish measured features from imputed ones."""
    dataset = Dataset(spark, folder)
    return features.count_feed_coverage(dataset.feeds(), dataset.network())


def decode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the logged feature vectors into named columns."""
    return features.decode_features(Dataset(spark, folder)["feature_log"])


def predict_speed(
    spark: SparkSession, folder: str, version: int = SERVING_VERSION
) -> DataFrame:
    """Run the scoring job on the feature log and return the stored predictions."""
    dataset = Dataset(spark, folder)
    output_path = new_folder(spark, "scoring")
    predictions = run_scoring(
        spark,
        version,
        dataset.path("feature_log"),
        dataset.path("metadata_docs"),
        f"{output_path}/predictions",
        f"{output_path}/refused",
    )
    return predictions.select(PREDICTION_COLUMNS)


def check_model_version(
    spark: SparkSession, folder: str, version: int = SERVING_VERSION
) -> DataFrame:
    """Return the logged feature rows that a model must reject, with the rejection reason."""
    dataset = Dataset(spark, folder)
    rejected = scoring.get_rejected_rows(
        dataset["feature_log"],
        dataset.network(version),
        list_stored_versions(dataset["metadata_docs"]),
    )
    n_coefficients = size("coefficients").alias("n_coefficients")
    return rejected.select(
        "segment_id", "timestamp", "metadata_version", n_coefficients, "reason"
    )
