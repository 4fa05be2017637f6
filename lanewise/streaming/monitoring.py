"""Per-feed metrics for streaming queries, and a listener that logs them to a table."""

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, struct, when
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import MapType

from lanewise.config import FEEDS
from lanewise.schemas import LONG, TEXT, build_struct
from lanewise.sources.files import Location
from lanewise.streaming.running import StreamConfig

_FEED_COUNTS_SCHEMA = build_struct(
    n_rows=LONG, n_invalid=LONG, n_delayed=LONG, newest_event=LONG
)
# One row per micro-batch. ``watermark`` is in epoch seconds, and ``feeds`` is null for queries without feed metrics.
PROGRESS_SCHEMA = build_struct(
    query=TEXT,
    batch_id=LONG,
    millis=LONG,
    watermark=LONG,
    n_state_rows=LONG,
    feeds=MapType(TEXT, _FEED_COUNTS_SCHEMA),
)

_OBSERVATION_NAME = "feeds"
# How long ``progress_logged`` waits on exit for its queries' termination events.
_TERMINATION_TIMEOUT_SECONDS = 60


def observe_feed_counts(validated: DataFrame) -> DataFrame:
    """Attach per-feed metrics, reported for each micro-batch, to a stream of ``feed, reason, event_time``."""
    reason = col("reason")

    def build_metrics(feed: str) -> Column:
        is_feed = col("feed") == feed
        return struct(
            count_if(is_feed).alias("n_rows"),
            count_if(is_feed & (reason != "delay")).alias("n_invalid"),
            count_if(is_feed & (reason == "delay")).alias("n_delayed"),
            F.max(when(is_feed & reason.isNull(), col("event_time"))).alias(
                "newest_event"
            ),
        )

    return validated.observe(
        _OBSERVATION_NAME, *(build_metrics(feed).alias(feed) for feed in FEEDS)
    )


@contextmanager
def progress_logged(
    spark: SparkSession, run: StreamConfig, folder: str
) -> Iterator[None]:
    """Log a :data:`PROGRESS_SCHEMA` row to ``folder`` per micro-batch of the ``run`` queries completed in the block.

    For monitoring only: Spark reports progress after the commit, so a batch is not logged if the query stops in between.
    """
    listener = _ProgressListener(run, Location(spark, folder).make_folder())
    spark.streams.addListener(listener)
    try:
        yield
        listener.wait_for_ends()
    finally:
        spark.streams.removeListener(listener)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PROGRESS_SCHEMA).json(folder)


def summarize_feed_counts(progress: DataFrame) -> DataFrame:
    """Return the total, invalid and delayed row counts and the latest accepted event time per query and feed."""
    per_batch = progress.select(
        "query", explode("feeds").alias("feed", "counts")
    ).select("query", "feed", "counts.*")
    totals = (F.sum(name).alias(name) for name in ("n_rows", "n_invalid", "n_delayed"))
    return per_batch.groupBy("query", "feed").agg(
        *totals, F.max("newest_event").alias("newest_event")
    )


class _ProgressListener(StreamingQueryListener):
    def __init__(self, run: StreamConfig, folder: Location):
        self._prefix = run.query_name("")
        self._folder = folder
        self._running = {}
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name and event.name.startswith(self._prefix):
            self._running[event.runId] = event.name.removeprefix(self._prefix)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if (
            query_name := self._running.get(progress.runId)
        ) and "addBatch" in progress.durationMs:
            watermark = progress.eventTime.get("watermark")
            feed_metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
            row = {
                "query": query_name,
                "batch_id": progress.batchId,
                "millis": progress.batchDuration,
                "watermark": watermark
                and int(datetime.fromisoformat(watermark).timestamp()),
                "n_state_rows": sum(
                    operator.numRowsTotal for operator in progress.stateOperators
                ),
                "feeds": feed_metrics and feed_metrics.asDict(recursive=True),
            }
            (self._folder / f"{progress.id}-{progress.batchId:010d}.json").write_text(
                json.dumps(row)
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.pop(event.runId, None)
            self._changed.notify_all()

    def wait_for_ends(self) -> None:
        with self._changed:
            self._changed.wait_for(
                lambda: not self._running, _TERMINATION_TIMEOUT_SECONDS
            )
