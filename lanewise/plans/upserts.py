"""Keyed tables maintained by upserts. Every merge is idempotent."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    substring_index,
    timestamp_seconds,
    unix_date,
    when,
    year,
)

from lanewise import schemas
from lanewise.config import DEFAULT_SETTINGS, MICROS, READINGS, FeatureSettings
from lanewise.functions import times
from lanewise.ingest.readings import decode_readings
from lanewise.operators import features, matching
from lanewise.operators.feeds import filter_station_readings
from lanewise.operators.frames import (
    max_per_key,
    broadcast_or_salted_join,
    prevent_broadcast,
    repartition_small_scan,
)
from lanewise.operators.network import Network
from lanewise.schemas import DATE, DOUBLE, INSTANT, LONG, TEXT, build_struct
from lanewise.session import split_into_small_tasks, sized_for
from lanewise.sources.archives import filter_by_publish_time
from lanewise.sources.landing import read_daily_files
from lanewise.sources.layouts import (
    NUM_KEY_BUCKETS,
    partitioned_by_key_bucket,
    key_bucket,
)
from lanewise.sources.catalog import TableLayout
from lanewise.sources.tables import Table
from lanewise.sources.workspace import materialize

KEYED_READINGS_LAYOUT = TableLayout(
    build_struct(
        schemas.READING,
        event_time=INSTANT,
        publish_time=LONG,
        action=TEXT,
        file_name=TEXT,
        line_no=LONG,
        day=DATE,
    ),
    ("day",),
)
SEGMENT_SPEEDS_LAYOUT = TableLayout(
    build_struct(
        segment_id=LONG,
        window_end=LONG,
        speed=DOUBLE,
        previous_speed=DOUBLE,
        action=TEXT,
        day=DATE,
    ),
    ("day",),
)
INCIDENT_STATE_LAYOUT = partitioned_by_key_bucket(
    build_struct(
        id=TEXT,
        message_id=TEXT,
        status=TEXT,
        event_type=TEXT,
        severity=TEXT,
        headline=TEXT,
        updated_at=INSTANT,
        first_seen=LONG,
        last_seen=LONG,
        publish_time=LONG,
    )
)
COMPACT_FEATURES_LAYOUT = TableLayout(
    build_struct(
        schemas.FEATURE, publish_time=LONG, n_rows=LONG, n_variants=LONG, day=DATE
    ),
    ("metadata_version", "day"),
)

# Number of merges appended to the incident state table between compactions.
MERGES_PER_COMPACTION = 32

# Maximum number of days for which the string predicate on ``time`` is small enough to push down to Parquet.
_MAX_PUSHDOWN_DAYS = 8
_READING_KEY = ["station_id", "event_time"]
_SEGMENT_WINDOW_KEY = ["segment_id", "window_end"]
_SNAPSHOT_ORDER = [
    "updated_at",
    "publish_time",
    "message_id",
    "status",
    "event_type",
    "severity",
    "headline",
]


def _deduplicate_readings(readings: DataFrame, order_cols: list[str]) -> DataFrame:
    tiebreakers = [
        name
        for name in (*schemas.READING.names, "publish_time")
        if name not in order_cols + _READING_KEY
    ]
    deduplicated = max_per_key(readings, _READING_KEY, order_cols + tiebreakers)
    event_time = col("event_time")
    return deduplicated.withColumns(
        {"day": times.utc_date(event_time), "event_time": timestamp_seconds(event_time)}
    )


def store_keyed_readings(readings: DataFrame, path: str) -> Table:
    """Write the last published archived reading per station and event time to a table partitioned by day."""
    order_cols = ["publish_time", "average_speed", "total_flow", "average_occupancy"]
    deduplicated = _deduplicate_readings(filter_station_readings(readings), order_cols)
    table = Table.create(readings.sparkSession, path, KEYED_READINGS_LAYOUT)
    table.replace_partitions(deduplicated.withColumn("action", lit("kept")))
    return table


def upsert_readings(table: Table, lines: DataFrame) -> None:
    """Upsert detector lines into the keyed readings table, rewriting only the affected day partitions.

    A line replaces the entire archived reading. Among lines with the same key, the greatest ``file_name, line_no`` is
    kept regardless of merge order, so an original file never overwrites its correction.
    """
    valid = decode_readings(repartition_small_scan(lines)).filter(
        col("reason").isNull() & col("station_id").isNotNull()
    )
    source = _deduplicate_readings(
        valid.withColumn("event_time", times.publish_seconds()),
        ["file_name", "line_no"],
    )

    def merge_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
        order_cols = ["file_name", "line_no"]
        order_cols += [
            name
            for name in target.columns
            if name not in (*order_cols, *_READING_KEY, "action")
        ]
        combined = target.unionByName(updates.withColumn("action", lit("inserted")))
        merged = max_per_key(
            combined,
            _READING_KEY,
            order_cols,
            was_archived=F.max(col("action") != "inserted"),
        )
        action = when(col("file_name").isNull(), "kept").when(
            col("was_archived"), "updated"
        )
        return merged.withColumn("action", action.otherwise("inserted"))

    table.merge(source, merge_updates)


def upsert_daily_files(
    table: Table,
    landing_path: str,
    days: Sequence[date] | None = (),
    as_of: datetime | None = None,
) -> None:
    """Run :func:`upsert_readings` on the landed files for ``days``, by default the local day before ``as_of``."""
    lines = read_daily_files(table.spark, landing_path, days, as_of)
    # A gzipped file is read sequentially by a single task, so the generated IDs preserve line order.
    upsert_readings(table, lines.withColumn("line_no", monotonically_increasing_id()))


def is_late(max_lag_seconds: int) -> Column:
    """Return whether a reading's publish lag exceeds ``max_lag_seconds``, or null if it has no event time."""
    return (
        col("publish_time")
        > (times.reading_time(col("time")) + max_lag_seconds) * MICROS
    )


def store_segment_speeds(
    readings: DataFrame,
    network: Network,
    path: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> Table:
    """Store each segment's speed per window in a table partitioned by day."""
    speeds = features.compute_segment_speed(readings, network, settings).withColumns(
        {
            "previous_speed": col("speed"),
            "action": lit("kept"),
            "day": times.utc_date(col("window_end")),
        }
    )
    table = Table.create(readings.sparkSession, path, SEGMENT_SPEEDS_LAYOUT)
    table.replace_partitions(speeds)
    return table


def refresh_late_speeds(
    table: Table,
    late_readings: DataFrame,
    readings: DataFrame,
    network: Network,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> None:
    """Recompute the segment windows affected by ``late_readings`` from all ``readings`` and upsert the results.

    ``previous_speed`` retains the originally stored speed, so the refresh is idempotent.
    """

    def merge_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
        fresh_speed = col("fresh_speed")
        action = when(col("previous_speed").isNull(), "inserted").when(
            fresh_speed.isNotNull(), "refreshed"
        )
        return target.join(updates, [*_SEGMENT_WINDOW_KEY, "day"], "full").withColumns(
            {
                "speed": coalesce(fresh_speed, "speed"),
                "action": action.otherwise(col("action")),
            }
        )

    speeds = compute_affected_speeds(late_readings, readings, network, settings)
    day = times.utc_date(col("window_end")).alias("day")
    table.merge(
        speeds.select(*_SEGMENT_WINDOW_KEY, day, col("speed").alias("fresh_speed")),
        merge_updates,
    )


def compute_affected_speeds(
    late_readings: DataFrame,
    readings: DataFrame,
    network: Network,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute speeds from all ``readings`` for the segment windows affected by ``late_readings``.

    Readings are filtered to the affected days and stations before their timestamps are parsed. If they are partitioned
    by UTC ``day``, as the keyed readings are, all other partitions are pruned.
    """
    late_windows = features.get_latest_observations(
        late_readings, READINGS, settings
    ).select("station_id", "window_end")
    affected_windows = (
        matching.match_readings_to_segments(late_windows, network)
        .select(_SEGMENT_WINDOW_KEY)
        .distinct()
    )
    affected_windows = materialize(affected_windows, "touched-windows")
    station_windows = network.join(
        affected_windows,
        network.stations.select("segment_id", "station_id"),
        ["segment_id"],
    )
    stations = station_windows.select("station_id").distinct()
    candidates = _prune_readings_to_windows(
        affected_windows, readings, settings
    ).select("station_id", "time", "average_speed")
    candidates = broadcast_or_salted_join(
        candidates, stations, lit(16), ["station_id"], ["time"], "left_semi"
    )
    latest = features.get_latest_observations(candidates, READINGS, settings)
    latest = latest.join(
        prevent_broadcast(station_windows), ["station_id", "window_end"], "left_semi"
    )
    # A shared station can also map to unaffected segments; the semi join drops their incomplete aggregates.
    return features.compute_speed_from_latest(latest, network).join(
        prevent_broadcast(affected_windows), _SEGMENT_WINDOW_KEY, "left_semi"
    )


def _prune_readings_to_windows(
    windows: DataFrame, readings: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Return a superset of the ``readings`` in ``windows``, using partition pruning or pushdown where possible."""
    first_second = col("window_end") - settings.window_size
    last_second = col("window_end") - 1

    def collect_days(to_date: Callable[[Column], Column]) -> list[date]:
        epoch_day = explode(
            sequence(unix_date(to_date(first_second)), unix_date(to_date(last_second)))
        ).alias("number")
        days = (
            windows.select(epoch_day)
            .distinct()
            .select(date_from_unix_date("number").alias("day"))
        )
        return [
            day
            for (day,) in days.filter(
                year("day").between(date.min.year, date.max.year)
            ).collect()
        ]

    if "day" in readings.columns:
        return readings.filter(col("day").isin(collect_days(times.utc_date)))
    local_days = collect_days(times.local_date)
    date_prefixes = {
        f"{day.month:0{month_width}}/{day.day:0{day_width}}/{day.year:04}"
        for day in local_days
        for month_width in (1, 2)
        for day_width in (1, 2)
    }
    if len(local_days) > _MAX_PUSHDOWN_DAYS:
        return readings.filter(substring_index("time", " ", 1).isin(date_prefixes))
    return readings.filter(
        reduce(or_, map(col("time").startswith, sorted(date_prefixes)), lit(False))
    )


def _get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    aggregates = {"first_seen": F.min("first_seen"), "last_seen": F.max("last_seen")}
    return max_per_key(snapshots, ["id"], _SNAPSHOT_ORDER, **aggregates).withColumn(
        "bucket", key_bucket("id")
    )


def merge_incident_state(table: Table, snapshots: DataFrame) -> None:
    """Merge snapshots into the incident state, keeping the most recently updated one regardless of arrival order.

    The cost depends only on the incoming batch: its latest snapshot per incident is appended, and
    :func:`incident_state` deduplicates on read.
    """
    valid = snapshots.filter(col("id").isNotNull()).withColumns(
        {
            "updated_at": timestamp_seconds(times.incident_time(col("updated"))),
            "first_seen": col("publish_time"),
            "last_seen": col("publish_time"),
        }
    )
    table.finish_rewrites()
    table.append(_get_latest_snapshots(valid))


def incident_state(table: Table) -> DataFrame:
    """Return one row per incident, whether or not the table has been compacted since its last merge."""
    table.finish_rewrites()
    return table.conform(_get_latest_snapshots(table.read()))


def compact_incident_state(table: Table) -> None:
    """Compact the table to one stored row per incident."""
    table.rewrite(
        [str(bucket) for bucket in range(NUM_KEY_BUCKETS)], _get_latest_snapshots
    )


def merge_incident_days(incidents: DataFrame, path: str) -> Table:
    """Merge an archive into the incident state at ``path``, one publish date at a time, and compact the table."""
    table = Table.create(incidents.sparkSession, path, INCIDENT_STATE_LAYOUT)
    is_partitioned = "publish_date" in incidents.columns
    dated_incidents = (
        incidents
        if is_partitioned
        else incidents.withColumn("publish_date", times.publish_date())
    )
    days = sorted(dated_incidents.select("publish_date").distinct().collect())
    for n_merges, (day,) in enumerate(days, start=1):
        # The date filter prunes partitions; the publish time filter skips row groups in unpartitioned input.
        snapshots = filter_by_publish_time(
            dated_incidents.filter(col("publish_date") == day),
            day,
            day + timedelta(days=1),
        )
        merge_incident_state(table, snapshots)
        if n_merges % MERGES_PER_COMPACTION == 0 or n_merges == len(days):
            compact_incident_state(table)
    return table


def compact_feature_log(feature_log: DataFrame, path: str) -> Table:
    """Deduplicate the feature log, keeping the last published row per version, segment and timestamp.

    ``n_rows`` and ``n_variants`` record the number of input rows and distinct vectors for each key.
    """
    key_cols = ["metadata_version", "segment_id", "timestamp"]
    table = Table.create(feature_log.sparkSession, path, COMPACT_FEATURES_LAYOUT)
    with sized_for(feature_log.sparkSession, feature_log.count()):
        vectors = split_into_small_tasks(
            feature_log.select(*key_cols, "coefficients", "publish_time")
        )
        variants = vectors.groupBy(*key_cols, "coefficients").agg(
            F.max("publish_time").alias("publish_time"), count("*").alias("n")
        )
        deduplicated = max_per_key(
            variants,
            key_cols,
            ["publish_time", "coefficients"],
            n_rows=F.sum("n"),
            n_variants=count("*"),
        )
        table.replace_partitions(
            deduplicated.withColumn("day", times.utc_date(col("timestamp")))
        )
    return table
