"""Streaming ingestion into the archives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.times import publish_date
from lanewise.ingest.loading import Destination, load_responses, with_envelope
from lanewise.sources.archives import schema_version
from lanewise.sources.landing import stream_responses
from lanewise.sources.tables import Table
from lanewise.streaming.running import StreamConfig, emission_time


def stream_ingest(
    landing_path: str,
    destination: Destination,
    run: StreamConfig,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Decode incident pages or weather responses as they land, and archive or quarantine each exactly once."""

    def write_batch(batch: DataFrame, load_id: str) -> None:
        load_responses(batch, destination, load_id)

    responses = stream_responses(
        destination.archive.spark, landing_path, destination.feed, files_per_batch
    )
    return run.start(responses, write_batch, f"ingest-{destination.feed}")


def stream_archive(
    payloads: DataFrame, archive: Table, subscription: str, run: StreamConfig
) -> StreamingQuery:
    """Archive a stream of typed payloads exactly once, wrapping each in a new envelope timestamped on arrival."""

    def write_batch(batch: DataFrame, load_id: str) -> None:
        numbered = batch.withColumns(
            {"load_id": lit(load_id), "sequence": monotonically_increasing_id()}
        )
        messages = with_envelope(numbered, subscription, "load_id", "sequence")
        metadata_columns = {
            "publish_date": publish_date(),
            "schema_version": lit(schema_version(archive)),
        }
        archive.current().append_once(messages.withColumns(metadata_columns), load_id)

    return run.start(
        payloads.withColumn("publish_time", emission_time()), write_batch, subscription
    )
