"""End-to-end pipeline for one day: ingestion, feature generation and scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from lanewise.config import FEEDS, READINGS
from lanewise.ingest.loading import Destination, ingest_readings
from lanewise.operators.frames import union_all
from lanewise.operators.network import Network, read_metadata
from lanewise.plans.features import overwrite_day
from lanewise.plans.predictions import PredictionTables, batch_load_id
from lanewise.session import run_concurrently
from lanewise.sources.tables import Table
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.ingest import stream_ingest
from lanewise.streaming.running import StreamConfig, finish


def get_feed_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return ``feed, n_loaded, n_rejected`` aggregated over all completed loads."""
    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in ("n_loaded", "n_rejected")
    ]
    return union_all(
        Destination.open(spark, warehouse, feed)
        .load_counts()
        .agg(lit(feed).alias("feed"), *totals)
        for feed in FEEDS
    )


def ingest_landing_files(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse
) -> dict[str, int]:
    """Ingest new files from ``landing_dir/<feed>`` and return the number of rows added per table."""

    def ingest_feed(feed: str) -> None:
        destination = Destination.open(spark, warehouse, feed)
        if feed == READINGS:
            ingest_readings(f"{landing_dir}/{feed}", destination, days=None)
        else:
            finish(
                stream_ingest(
                    f"{landing_dir}/{feed}",
                    destination,
                    StreamConfig(warehouse.checkpoints(spark)),
                )
            )

    def get_row_counts() -> dict[str, int]:
        totals = get_feed_totals(spark, warehouse).collect()
        return {row.feed: row.n_loaded for row in totals} | {
            f"quarantine/{row.feed}": row.n_rejected for row in totals
        }

    counts_before = get_row_counts()
    run_concurrently(spark, ingest_feed, FEEDS)
    return {
        table: total - counts_before[table] for table, total in get_row_counts().items()
    }


def run_day(
    spark: SparkSession,
    day: date,
    version: int,
    landing_dir: str,
    metadata: str,
    root: str,
) -> dict[str, int]:
    """Ingest ``landing_dir/<feed>`` and write one UTC day's features and predictions to the warehouse at ``root``.

    Every step is idempotent, skipping or overwriting its earlier output, so an interrupted run is safe to retry.
    Returns the number of rows written per table by this attempt.
    """
    network = Network.load(read_metadata(spark, metadata), version)
    warehouse = Warehouse.create(spark, root)
    ingest_counts = ingest_landing_files(spark, landing_dir, warehouse)
    features = overwrite_day(
        day, network, warehouse.archives, Table.open(spark, warehouse.features)
    )
    outputs = PredictionTables.create(
        spark, warehouse.predictions, warehouse.quarantine("features")
    )
    outputs.replace(features, network, [day])
    predictions = outputs.predictions.read([day]).filter(
        col("load_id") == batch_load_id(version)
    )
    return ingest_counts | {
        "features": features.count(),
        "predictions": predictions.count(),
    }
