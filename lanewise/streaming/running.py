"""Shared utilities for streaming jobs: sources, watermarks and micro-batch sinks."""

import threading
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, timestamp_seconds, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lanewise.config import DAY
from lanewise.functions.times import publish_seconds
from lanewise.operators.frames import union_all
from lanewise.schemas import LONG, build_struct
from lanewise.session import SHUFFLE_PARTITIONS_KEY, session_setting
from lanewise.sources.tables import Table

# A heartbeat signals that every feed has been delivered up to its ``publish_time``.
HEARTBEAT_SCHEMA = build_struct(publish_time=LONG)

# State store settings for jobs whose state may not fit in the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Time bucket width for keyed state: a segment's rows in the same bucket share a key. Each key in a micro-batch incurs
# a Python call that costs as much as thousands of rows, so buckets are wide. A long backlog is still split by time.
KEY_SECONDS = 7 * DAY
# Keyed state timers and watermarks are in milliseconds.
MILLIS_PER_SECOND = 1000

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger for a streaming job. By default the job processes available data, then stops.

    ``state_partitions`` overrides the session's shuffle partitions. Adaptive query execution cannot coalesce state
    partitions, so choose a count that suits the stream; it is fixed when the checkpoint is first used.
    """

    checkpoint: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    state_partitions: int | None = None

    @property
    def catches_up(self) -> bool:
        """Whether the job uses the ``availableNow`` trigger and stops after processing all available data."""
        return bool(self.trigger.get("availableNow"))

    def query_name(self, name: str) -> str:
        """Return the Spark query name, prefixed with the checkpoint path to make it unique to this run."""
        return f"{self.checkpoint}: {name}"

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        name: str,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch_df, load_id)`` for each micro-batch.

        ``settings`` are applied on top of the session config. A ``load_id`` is unique across batches and streams, and
        stays the same when its batch is replayed after a restart. Within a stream, the IDs sort in batch order.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, _format_load_id(query_id, batch_id))

        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**self.trigger)
        )
        writer = writer.queryName(self.query_name(name)).option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )
        partition_settings = (
            {SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A query copies the session config at startup, so the overrides can be reverted once it has started.
        with _QUERY_START_LOCK, ExitStack() as stack:
            for key, value in {**partition_settings, **(settings or {})}.items():
                stack.enter_context(session_setting(df.sparkSession, key, value))
            return writer.start()

    def append(
        self,
        df: DataFrame,
        table: Table,
        name: str,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Append every micro-batch to ``table`` exactly once."""

        def append_batch(batch_df: DataFrame, load_id: str) -> None:
            if table.journal.has(load_id):
                # This replayed batch was already written, but it must still be evaluated to commit its state.
                batch_df.write.format("noop").mode("append").save()
            table.append_once(batch_df, load_id)

        return self.start(df, append_batch, name, output_mode, settings)


@dataclass(frozen=True)
class Watermarks:
    """Watermarks of the previous and current micro-batches, in epoch seconds.

    Spark does not expose watermarks to sinks, so a sink derives them using Spark's own rule and records the next
    batch's values in its load metadata. This makes them as durable as the data and stable when a batch is replayed.
    """

    previous: int = 0
    current: int = 0

    @classmethod
    def of_batch(cls, table: Table, load_id: str) -> "Watermarks":
        """Load the watermarks that the previous batch recorded in the journal of ``table``."""
        query_id, _, batch_id = load_id.rpartition("-")
        return cls(
            **table.journal.finish(_format_load_id(query_id, int(batch_id) - 1)) or {}
        )

    def advanced(self, max_event_time: int | None, delay: int) -> dict[str, int]:
        """Return the next batch's watermarks, advancing to ``max_event_time - delay`` if that is later."""
        return {
            "previous": self.current,
            "current": max(self.current, (max_event_time or 0) - delay),
        }


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories with an explicit schema.

    ``max_batch_bytes`` limits the micro-batch size. Batches are split by file rather than by publish time, so use it
    only for jobs that do not depend on input order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(path)


def with_event_time_watermark(
    df: DataFrame, max_delay: int, heartbeats_df: DataFrame | None = None
) -> DataFrame:
    """Add the watermarked timestamp ``at``, assuming ``event_time`` is within ``max_delay`` seconds of publish time.

    Heartbeats become rows in which only ``at`` is non-null. They close windows while all feeds are idle.
    """
    dfs = [df.withColumn("at", timestamp_seconds("event_time"))]
    if heartbeats_df is not None:
        dfs.append(
            heartbeats_df.select(timestamp_seconds(publish_seconds()).alias("at"))
        )
    return union_all(dfs).withWatermark(
        "at", f"{get_watermark_delay(max_delay)} seconds"
    )


def get_watermark_delay(max_delay: int) -> int:
    """Return a delay just over twice ``max_delay``, since one row may be that early and the next that late."""
    return 2 * max_delay + 1


def finish(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def emission_time() -> Column:
    """Return the micro-batch start time in epoch microseconds. It is checkpointed, so it is stable across replays."""
    return unix_micros(current_timestamp())


def _format_load_id(query_id: str, batch_id: int) -> str:
    return f"{query_id}-{batch_id:010d}"
