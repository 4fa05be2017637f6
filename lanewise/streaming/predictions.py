"""Streaming queries that consume features: scoring, live error monitoring and the live map."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from lanewise.config import HOUR, MICROS
from lanewise.functions import vector
from lanewise.functions.common import is_plausible_speed, speed_band
from lanewise.operators import dashboard
from lanewise.operators.frames import max_per_key, deduplicate_within_batches
from lanewise.operators.network import Network
from lanewise.plans.predictions import PredictionTables
from lanewise.schemas import DOUBLE, INSTANT, INT, LONG, build_struct
from lanewise.sources import layouts
from lanewise.sources.tables import Table
from lanewise.streaming.following import consume_table
from lanewise.streaming.pairing import pair_speeds
from lanewise.streaming.running import (
    ROCKSDB_STATE_SETTINGS,
    StreamConfig,
    emission_time,
)

PREDICTION_ERRORS_LAYOUT = layouts.partitioned_by_load(
    build_struct(
        segment_id=LONG, timestamp=LONG, prediction=DOUBLE, actual=DOUBLE, error=DOUBLE
    )
)
LIVE_MAP_LAYOUT = layouts.partitioned_by_key_bucket(
    build_struct(
        segment_id=LONG,
        time=INSTANT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        speed=DOUBLE,
        incident_score=DOUBLE,
        band=INT,
    )
)


def stream_predictions(
    features: DataFrame,
    network: Network,
    output_table: str,
    quarantine: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Archive one prediction per feature message, and quarantine messages that the model cannot score."""
    write_batch = _build_scoring_sink(
        features.sparkSession, network, output_table, quarantine
    )
    return run.start(
        features.withColumn("emitted", emission_time()), write_batch, "predictions"
    )


def score_feature_table(
    feature_table: Table,
    network: Network,
    output_table: str,
    quarantine: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Score the rows appended to a table, as in :func:`stream_predictions`. The table may be compacted at any time."""
    write_batch = _build_scoring_sink(
        feature_table.spark, network, output_table, quarantine
    )
    return consume_table(
        feature_table, write_batch, run, "predictions", emitted=emission_time()
    )


def _build_scoring_sink(
    spark: SparkSession, network: Network, output_table: str, quarantine: str
) -> Callable[[DataFrame, str], None]:
    outputs = PredictionTables.create(spark, output_table, quarantine)
    return lambda batch, load_id: outputs.append(
        batch, network, load_id, emitted=col("emitted")
    )


def stream_prediction_error(
    predictions: DataFrame,
    features: DataFrame,
    version: int,
    output_table: str,
    run: StreamConfig,
    horizon: int = 900,
    delay: int = HOUR,
) -> StreamingQuery:
    """Append each distinct pair of a prediction and a speed measured on its segment ``horizon`` seconds later.

    The streams must advance together in publish order; only rows published within ``delay`` seconds after their
    timestamp are used. Both are keyed by the time the speed applies to, so either may arrive first. The leading stream
    drives the shared watermark, so the state stays bounded while the other is idle.
    """

    def select_speeds(
        df: DataFrame, speed_column: str, offset_seconds: int
    ) -> DataFrame:
        lag = col("publish_time") - col("timestamp") * MICROS
        on_time = df.filter(
            (col("metadata_version") == version) & lag.between(0, delay * MICROS)
        )
        return on_time.select(
            "segment_id",
            timestamp_seconds(col("timestamp") + offset_seconds).alias("moment"),
            lit(speed_column == "prediction").alias("is_prediction"),
            col(speed_column).alias("speed"),
        )

    predicted = dashboard.drop_speed_outliers(predictions, "output").withColumnRenamed(
        "output", "prediction"
    )
    measured = features.withColumn("actual", vector.decode("speed")).filter(
        is_plausible_speed(col("actual"))
    )
    speeds = deduplicate_within_batches(
        select_speeds(predicted, "prediction", horizon).unionByName(
            select_speeds(measured, "actual", 0)
        )
    )
    pairs = pair_speeds(
        speeds.withWatermark(
            "moment", f"{delay + horizon + 1} seconds"
        ).dropDuplicates()
    )
    errors = pairs.withColumns(
        {
            "timestamp": col("second") - horizon,
            "error": col("prediction") - col("actual"),
        }
    )
    output = Table.create(features.sparkSession, output_table, PREDICTION_ERRORS_LAYOUT)
    return run.append(
        errors, output, "prediction-error", settings=ROCKSDB_STATE_SETTINGS
    )


def stream_live_map(
    features: DataFrame, network: Network, serving_table: str, run: StreamConfig
) -> StreamingQuery:
    """Upsert the latest speed for each segment. Out-of-order rows never overwrite newer ones."""
    table = Table.create(features.sparkSession, serving_table, LIVE_MAP_LAYOUT)
    recency_columns = ["time", "speed", "incident_score"]

    def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        other_columns = [
            name
            for name in existing.columns
            if name not in ("segment_id", *recency_columns)
        ]
        return max_per_key(
            existing.unionByName(updates),
            ["segment_id"],
            recency_columns + other_columns,
        )

    def write_batch(batch: DataFrame, _load_id: str) -> None:
        with_coordinates = dashboard.attach_coordinates(
            max_per_key(batch, ["segment_id"], recency_columns), network
        )
        with_band = with_coordinates.withColumn("band", speed_band(col("speed")))
        table.merge(
            with_band.withColumn("bucket", layouts.key_bucket("segment_id")),
            merge_latest,
        )

    speeds = dashboard.filter_map_features(
        features.filter(col("metadata_version") == network.version)
    ).select(
        "segment_id",
        timestamp_seconds("timestamp").alias("time"),
        "speed",
        vector.decode("incident_score").alias("incident_score"),
    )
    return run.start(speeds, write_batch, "live-map")
