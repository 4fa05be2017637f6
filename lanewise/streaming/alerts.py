"""Streaming alerts on the raw feeds: incident updates, congestion and station outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lead,
    lit,
    session_window,
    size,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lanewise.analytics.incidents import ARRIVAL_ORDER, drop_null_ids
from lanewise.config import HOUR, MICROS
from lanewise.functions.times import floor_divide
from lanewise.operators.feeds import is_on_time, filter_station_readings
from lanewise.operators.frames import cached
from lanewise.operators.matching import match_readings_to_segments
from lanewise.operators.network import Network
from lanewise.schemas import DOUBLE, INSTANT, LONG, TEXT, build_struct
from lanewise.sources import layouts
from lanewise.sources.catalog import TableLayout
from lanewise.sources.tables import Table
from lanewise.streaming.running import (
    ROCKSDB_STATE_SETTINGS,
    StreamConfig,
    emission_time,
    with_event_time_watermark,
)

INCIDENT_UPDATES_LAYOUT = layouts.partitioned_by_load(
    build_struct(
        message_id=TEXT,
        id=TEXT,
        updated=TEXT,
        status=TEXT,
        event_type=TEXT,
        severity=TEXT,
        publish_time=LONG,
    )
)
CONGESTION_ALERTS_LAYOUT = layouts.partitioned_by_load(
    build_struct(
        segment_id=LONG,
        started_at=INSTANT,
        last_slow_at=INSTANT,
        min_speed=DOUBLE,
        n_stations=LONG,
    )
)
# One row per interval in which a station was reporting, with the outage that follows. Times are epoch seconds.
OUTAGES_LAYOUT = TableLayout(
    build_struct(
        station_id=LONG,
        heard_from=LONG,
        last_seen=LONG,
        back=LONG,
        silent_seconds=LONG,
        settled_by=TEXT,
    ),
    ("settled_by",),
)
_OPEN_PARTITION = "open"


def stream_incident_updates(
    snapshots: DataFrame, output_table: str, run: StreamConfig
) -> StreamingQuery:
    """Append the first message of each incident version, dropping duplicates no matter how late they arrive.

    Unlike ``dropDuplicates``, an aggregation picks the earliest message within a batch and reduces before the shuffle.
    It emits every version that a batch updated, so the output is filtered to versions first seen in that batch.
    """
    versions = (
        drop_null_ids(snapshots)
        .withColumn("batch_time", emission_time())
        .groupBy("id", "updated", "status", "event_type", "severity")
        .agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    table = Table.create(snapshots.sparkSession, output_table, INCIDENT_UPDATES_LAYOUT)
    return run.append(
        versions.filter("is_new").select("*", "first.*"),
        table,
        "incident-updates",
        "update",
        ROCKSDB_STATE_SETTINGS,
    )


def stream_congestion_alerts(
    readings: DataFrame,
    network: Network,
    output_table: str,
    run: StreamConfig,
    slow_mph: float = 30,
    gap: int = 600,
    delay: int = HOUR,
    heartbeats: DataFrame | None = None,
) -> StreamingQuery:
    """Append one alert per segment and session of slow readings at most ``gap`` seconds apart, once the session closes.

    Readings must arrive in publish order. Only those published within ``delay`` seconds of their event time are used.
    """
    speed = col("average_speed")
    on_time = (
        filter_station_readings(readings)
        .filter(is_on_time(delay))
        .select("station_id", "event_time", speed)
    )
    matched = match_readings_to_segments(on_time, network, spread_by=["event_time"])
    # Faster readings advance the watermark, but a zero gap excludes them from every session. Event times are whole
    # seconds, so the extra half second makes the gap inclusive.
    gap_duration = when((speed > 0) & (speed < slow_mph), f"{gap}.5 seconds").otherwise(
        "0 seconds"
    )
    alerts = (
        with_event_time_watermark(matched, delay, heartbeats)
        .groupBy("segment_id", session_window("at", gap_duration))
        .agg(
            timestamp_seconds(F.min("event_time")).alias("started_at"),
            timestamp_seconds(F.max("event_time")).alias("last_slow_at"),
            F.min(speed).alias("min_speed"),
            # The set is bounded by the number of stations on the segment.
            size(collect_set("station_id")).alias("n_stations"),
        )
    )
    return run.append(
        alerts,
        Table.create(readings.sparkSession, output_table, CONGESTION_ALERTS_LAYOUT),
        "congestion-alerts",
    )


def stream_silent_stations(
    readings: DataFrame,
    outage_table: str,
    run: StreamConfig,
    max_gap: int = 1800,
    delay: int = HOUR,
) -> StreamingQuery:
    """Maintain a table of station outages longer than ``max_gap`` seconds, including ongoing ones.

    Readings must arrive in publish order. Only those published within ``delay`` seconds of their event time are used.
    A late reading can shorten or invalidate an outage, so the table itself holds the state. Intervals that can no
    longer change are finalized into a separate partition, and each batch rewrites only the open intervals.
    """
    table = Table.create(readings.sparkSession, outage_table, OUTAGES_LAYOUT)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        # A bucket is too short to contain an outage, so only its first and last event times are needed.
        buckets = batch.groupBy(
            "station_id", floor_divide(col("event_time"), max_gap).alias("bucket")
        ).agg(
            F.min("event_time").alias("heard_from"),
            F.max("event_time").alias("last_seen"),
            F.min("publish_time").alias("publish_time"),
        )
        with cached(buckets) as incoming:
            (min_publish_time,) = incoming.agg(F.min("publish_time")).first()
            if min_publish_time is not None:
                watermark = min_publish_time // MICROS - delay
                table.rewrite(
                    [_OPEN_PARTITION],
                    lambda existing: _merge_outages(
                        existing, incoming, max_gap, watermark, load_id
                    ),
                )

    on_time = filter_station_readings(readings).filter(is_on_time(delay))
    return run.start(
        on_time.select("station_id", "event_time", "publish_time"),
        write_batch,
        "silent-stations",
    )


def _merge_outages(
    existing: DataFrame, incoming: DataFrame, max_gap: int, watermark: int, load_id: str
) -> DataFrame:
    """Merge ``incoming`` intervals into the open ones. No reading in this or a later batch precedes ``watermark``."""
    columns = ["station_id", "heard_from", "last_seen"]
    intervals = existing.select(columns).union(incoming.select(columns))
    (max_event_time,) = intervals.agg(F.max("last_seen")).first()

    station_window = Window.partitionBy("station_id").orderBy("heard_from")
    prev_last_seen = F.max("last_seen").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        intervals.withColumn(
            "returns",
            when(col("heard_from") - prev_last_seen > max_gap, 1).otherwise(0),
        )
        .withColumn("stretch", F.sum("returns").over(station_window))
        .groupBy("station_id", "stretch")
        .agg(
            F.min("heard_from").alias("heard_from"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("back", lead("heard_from").over(station_window))
    )
    gap = coalesce("back", lit(max_event_time)) - col("last_seen")
    settled_by = when(col("back") < watermark, load_id).otherwise(_OPEN_PARTITION)
    return merged.withColumns(
        {"silent_seconds": when(gap > max_gap, gap), "settled_by": settled_by}
    )


def read_outages(spark: SparkSession, outage_table: str) -> DataFrame:
    """Read the outages detected by :func:`stream_silent_stations`. ``back_at`` is null for ongoing outages."""
    return (
        Table.open(spark, outage_table)
        .read()
        .dropna(subset=["silent_seconds"])
        .select(
            "station_id",
            timestamp_seconds("last_seen").alias("last_seen_at"),
            timestamp_seconds("back").alias("back_at"),
            "silent_seconds",
        )
    )
