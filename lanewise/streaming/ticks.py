"""Stream a playback using ticks as offsets, delivering each complete tick once and in order.

Spark's file source reads the manifest, to which each playback call adds one file, so a micro-batch can contain any
number of ticks. These are delivered in bounded tick batches. Each batch's offset range is written to the checkpoint
before delivery, so a restart resumes with exactly the same ticks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lanewise.operators.feeds import event_time
from lanewise.operators.frames import cached, union_all
from lanewise.plans.playback import MANIFEST_LAYOUT
from lanewise.schemas import LONG, TEXT, build_struct
from lanewise.sources.archives import Feeds
from lanewise.sources.catalog import TableLayout
from lanewise.sources.files import Location
from lanewise.sources.tables import Table
from lanewise.streaming.running import StreamConfig

TICKS_PER_BATCH = 100
LATE_AFTER_SECONDS = 900
FEED_PROGRESS_LAYOUT = TableLayout(
    build_struct(
        tick_id=LONG,
        feed=TEXT,
        run_name=TEXT,
        sequence=LONG,
        n_rows=LONG,
        newest_event=LONG,
        n_late=LONG,
    )
)

_TICK = ["tick_id", "feed"]
_RUN = ["run_name", "feed"]


@dataclass(frozen=True)
class TickBatch:
    """A batch of consecutive, complete ticks: their manifest ``slices`` (including empty ones) and ``rows`` per feed.

    An interrupted batch is redelivered on restart with the same ticks and the same ``load_id``.
    """

    load_id: str
    slices: DataFrame
    rows: Feeds


def stream_ticks(
    spark: SparkSession,
    manifest_path: str,
    consumer: Callable[[TickBatch], None],
    config: StreamConfig,
    name: str,
    ticks_per_delivery: int = TICKS_PER_BATCH,
) -> StreamingQuery:
    """Start the query ``name``, which passes playback ticks to ``consumer`` in ``offset`` order."""
    offset_log_dir = Location(spark, f"{config.checkpoint}/{name}-deliveries")

    def deliver_ticks(manifest_df: DataFrame, load_id: str) -> None:
        offset, max_offset = manifest_df.agg(F.min("offset"), F.max("offset")).first()
        while offset is not None and offset <= max_offset:
            if not (offset_file := offset_log_dir / str(offset)).exists():
                offset_file.write_text(
                    str(min(offset + ticks_per_delivery - 1, max_offset))
                )
            end_offset = int(offset_file.read_text())
            if not (commit_marker := offset_log_dir / f"{offset}.done").exists():
                slices_df = manifest_df.filter(
                    col("offset").between(offset, end_offset)
                )
                consumer(
                    TickBatch(
                        f"{load_id}-{offset:012d}", slices_df, read_ticks(slices_df)
                    )
                )
                commit_marker.make_folder()
            offset = end_offset + 1

    return config.start(
        Table.create(spark, manifest_path, MANIFEST_LAYOUT).stream(),
        deliver_ticks,
        name,
    )


def read_ticks(slices_df: DataFrame) -> Feeds:
    """Read each feed's emitted rows for a small set of manifest slices, scanning only the files that contain them."""
    spark, feeds = slices_df.sparkSession, {}
    agg_exprs = collect_set("tick_id"), array_distinct(flatten(collect_list("files")))
    for feed, destination, tick_ids, file_names in (
        slices_df.groupBy("feed", "destination").agg(*agg_exprs).collect()
    ):
        table = Table.open(spark, destination)
        feed_df = spark.read.schema(table.layout.schema).parquet(
            *(f"{table.path}/{name}" for name in file_names)
        )
        feeds[feed] = feed_df.filter(col("tick_id").isin(tick_ids))
    return feeds


def stream_feed_progress(
    spark: SparkSession,
    manifest_path: str,
    output_path: str,
    config: StreamConfig,
    late_after: int = LATE_AFTER_SECONDS,
    ticks_per_delivery: int = TICKS_PER_BATCH,
) -> StreamingQuery:
    """Record per-tick progress metrics for each replayed feed, based on the rows received.

    ``newest_event`` is the running maximum of valid event times for the run and feed. ``n_late`` counts the tick's rows
    that are more than ``late_after`` seconds older than the previous tick's ``newest_event``.
    """
    output = Table.create(spark, output_path, FEED_PROGRESS_LAYOUT)

    def write_progress(batch: TickBatch) -> None:
        events_df = union_all(
            df.select(
                "tick_id", lit(feed).alias("feed"), event_time(feed).alias("event_time")
            )
            for feed, df in batch.rows.items()
        )
        with cached(events_df.groupBy(*_TICK, "event_time").count()) as counts_df:
            output.append_once(
                _progress(batch.slices, counts_df, output.read(), late_after),
                batch.load_id,
            )

    return stream_ticks(
        spark,
        manifest_path,
        write_progress,
        config,
        "feed-progress",
        ticks_per_delivery,
    )


def _progress(
    slices_df: DataFrame, counts_df: DataFrame, history_df: DataFrame, late_after: int
) -> DataFrame:
    """Compute progress metrics for a tick batch from its row counts per event time and earlier ticks' progress."""
    per_tick_df = counts_df.groupBy(_TICK).agg(
        F.sum("count").alias("n_rows"), F.max("event_time").alias("own_newest")
    )
    prior_max_df = history_df.groupBy(_RUN).agg(F.max("newest_event").alias("carried"))
    preceding_window = (
        Window.partitionBy(_RUN)
        .orderBy("sequence")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ticks_df = (
        slices_df.select(*_TICK, "run_name", "sequence")
        .join(per_tick_df, _TICK, "left")
        .join(prior_max_df, _RUN, "left")
    )
    ticks_df = ticks_df.withColumn(
        "newest_before", greatest("carried", F.max("own_newest").over(preceding_window))
    )

    late_count = F.sum(
        when(col("event_time") < col("newest_before") - late_after, col("count"))
    )
    progress_df = (
        ticks_df.join(counts_df, _TICK, "left")
        .groupBy(ticks_df.columns)
        .agg(late_count.alias("n_late"))
    )
    return progress_df.withColumn(
        "newest_event", greatest("newest_before", "own_newest")
    ).fillna(0, ["n_rows", "n_late"])
