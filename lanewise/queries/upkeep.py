"""Maintenance of live tables: feed schema evolution and colocated, bucketed logs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, when
from pyspark.sql.types import ArrayType, StructType

from lanewise import schemas
from lanewise.config import WEATHER
from lanewise.ingest import evolving
from lanewise.ingest.loading import Destination, load_responses
from lanewise.operators.dashboard import SegmentSelection
from lanewise.plans import logs
from lanewise.plans.archives import write_partitioned
from lanewise.queries.dataset import SERVING_VERSION, Dataset
from lanewise.queries.features import PREDICTION_COLUMNS
from lanewise.schemas import DOUBLE, LONG, build_struct
from lanewise.session import get_parallelism
from lanewise.sources.evolution import merge_schemas
from lanewise.sources.warehouse import Warehouse
from lanewise.sources.workspace import create_scratch_database, new_folder

NEW_WEATHER_FIELDS = build_struct(
    uv_index=DOUBLE,
    wind=build_struct(shear=DOUBLE),
    weather=ArrayType(build_struct(level=LONG)),
)

_ROWS_PER_BUCKET = 5_000_000


def evolve_feed_schema(
    spark: SparkSession, folder: str, new_fields: StructType = NEW_WEATHER_FIELDS
) -> DataFrame:
    """Add ``new_fields`` to the weather schema, recover responses quarantined because of them and return the archive."""
    data = Dataset(spark, folder)
    warehouse = Warehouse(new_folder(spark, "warehouse"))
    write_partitioned(spark, {WEATHER: data["weather_reports"]}, warehouse.archives)
    destination = Destination.open(spark, warehouse, WEATHER)
    load_responses(data["weather_responses"], destination, "landed")
    evolving.evolve_feed_schema(
        destination, merge_schemas(schemas.WEATHER_REPORT, new_fields)
    )
    evolving.recover_quarantined(destination)
    archive_df = evolving.read_versioned(destination.archive).withColumn(
        "weather", coalesce("weather", array())
    )
    base_columns = [
        "message_id",
        "publish_time",
        "schema_version",
        "name",
        "dt",
        "visibility",
        "weather",
        "wind",
    ]
    return archive_df.select(*dict.fromkeys(base_columns + new_fields.names))


def score_missed_features(
    spark: SparkSession, folder: str, version: int = SERVING_VERSION, runs: int = 2
) -> DataFrame:
    """Backfill predictions for unscored windows and return the prediction log. The backfill is idempotent."""
    data = Dataset(spark, folder)
    rejected_path = new_folder(spark, "refused-features")
    colocated_logs = _build_colocated_logs(data)
    for _ in range(runs):
        logs.score_missed_features(
            colocated_logs, version, data.path("metadata_docs"), rejected_path
        )
    origin = when(col("load_id") == logs.CATCH_UP_LOAD_ID, "scored").otherwise("logged")
    return colocated_logs.predictions.read().select(
        *PREDICTION_COLUMNS, origin.alias("origin")
    )


def colocated_overview(
    spark: SparkSession, folder: str, segments: SegmentSelection = None
) -> DataFrame:
    """Build the dashboard overview from identically bucketed logs to avoid a shuffle."""
    return _build_colocated_logs(Dataset(spark, folder)).overview(segments)


def _build_colocated_logs(data: Dataset) -> logs.ColocatedLogs:
    warehouse = Warehouse(create_scratch_database(data.spark, "logs"))
    features_df = data["feature_log"]
    n_buckets = max(
        get_parallelism(data.spark), math.ceil(features_df.count() / _ROWS_PER_BUCKET)
    )
    colocated_logs = logs.ColocatedLogs.create(
        data.spark, warehouse.features, warehouse.predictions, n_buckets
    )
    colocated_logs.append_once(features_df, data["prediction_log"], "import")
    return colocated_logs
