"""Incident state history across polls, and incident impact on nearby road segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from lanewise.config import DEFAULT_SETTINGS, HOUR, INCIDENTS
from lanewise.functions import times
from lanewise.functions.common import is_plausible_speed
from lanewise.operators import matching
from lanewise.operators.feeds import incident_point, filter_station_readings, timed
from lanewise.operators.frames import (
    repartition_for_fan_out,
    max_per_key,
    join_aggregate,
    min_per_key,
    union_all,
)
from lanewise.operators.network import Network
from lanewise.session import get_parallelism
from lanewise.sources.workspace import materialize

ACTIVE = "ACTIVE"
SERIOUS_SEVERITIES = ("Major", "Severe")
ARRIVAL_ORDER = ["publish_time", "message_id"]
_STATE_COLUMNS = ["status", "event_type", "severity"]


def drop_null_ids(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(col("id").isNotNull())


def get_first_reports(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return each incident's first snapshot with its ``event_time`` and location, dropping it if either is invalid."""
    with_location = drop_null_ids(snapshots).withColumns(incident_point())
    first_reports = min_per_key(
        with_location,
        ["id"],
        [*ARRIVAL_ORDER, "created", "latitude", "longitude", *columns],
    )
    return timed(first_reports.filter(col("latitude").isNotNull()), INCIDENTS).drop(
        *ARRIVAL_ORDER, "created"
    )


def incident_history(snapshots: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Build each incident's history (SCD type 2): periods of unchanged status, type and severity, numbered from 1.

    The feed can be heavily skewed by id, so this avoids sorting all of an id's messages in one task. Messages are
    range-partitioned into ``n_blocks`` evenly sized blocks, by default four per task slot. State changes are counted
    within each block, and the blocks are merged using a per-id window over just one summary row per id and block.
    """
    block_keys = ["id", "block"]
    sort_keys = ["id", *ARRIVAL_ORDER]
    deduplicated = (
        drop_null_ids(snapshots)
        .select(*sort_keys, struct(*_STATE_COLUMNS).alias("state"))
        .distinct()
    )
    partitioned = deduplicated.repartitionByRange(
        n_blocks or 4 * get_parallelism(snapshots.sparkSession), *sort_keys
    )
    block_window = Window.partitionBy(block_keys).orderBy(ARRIVAL_ORDER)
    state_changed = (~col("state").eqNullSafe(lag("state").over(block_window))).cast(
        "int"
    )
    runs = (
        partitioned.withColumn("block", spark_partition_id())
        .withColumn("changed", state_changed)
        .withColumn("run", F.sum("changed").over(block_window))
        .groupBy(*block_keys, "run", "state")
        .agg(F.min("publish_time").alias("valid_from"), count("*").alias("n_messages"))
        .withColumn(
            "next_run",
            lead("valid_from").over(Window.partitionBy(block_keys).orderBy("run")),
        )
    )
    runs = materialize(runs, "state-runs")

    blocks = runs.groupBy(block_keys).agg(
        F.max("run").alias("n_runs"),
        min_by("state", "run").alias("opening"),
        max_by("state", "run").alias("closing"),
        F.min("valid_from").alias("start"),
    )
    incident_window = Window.partitionBy("id").orderBy("block")
    continues_previous_run = (
        col("opening").eqNullSafe(lag("closing").over(incident_window)).cast("int")
    )
    block_offsets = blocks.withColumn(
        "n_new", col("n_runs") - continues_previous_run
    ).select(
        *block_keys,
        (F.sum("n_new").over(incident_window) - col("n_runs")).alias("periods_before"),
        lead("start").over(incident_window).alias("next_block"),
    )
    period = (col("periods_before") + col("run")).cast("int").alias("period")
    return (
        runs.join(block_offsets, block_keys)
        .groupBy(
            "id", period, *[col("state")[name].alias(name) for name in _STATE_COLUMNS]
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("next_run", "next_block"), "block").alias("valid_to"),
            F.sum("n_messages").alias("n_messages"),
        )
    )


def incident_speed_impact(
    snapshots: DataFrame,
    readings: DataFrame,
    network: Network,
    radius_miles: float = 2.0,
    window_seconds: int = 1800,
) -> DataFrame:
    """Compute mean detector speed before and after each incident on its nearest segment within ``radius_miles``.

    Both periods last ``window_seconds``. Time is split into buckets of that size, so each period is a suffix of one
    bucket plus a prefix of the next. Each incident looks up these cumulative sums at just three timestamps, regardless
    of the number of readings or other incidents.
    """
    incidents = get_first_reports(
        snapshots, "event_type", "severity"
    ).withColumnRenamed("event_time", "created")
    nearby_segments = matching.match_incidents_to_segments(
        incidents, network, radius_miles
    )
    nearest_segments = min_per_key(
        nearby_segments,
        ["id"],
        ["miles", "segment_id", "created", "event_type", "severity"],
    )
    probes = materialize(nearest_segments, "nearest-segments").withColumn(
        "step", explode(lit([-1, 0, 1]))
    )
    probes = probes.withColumn(
        "event_time", col("created") + col("step") * window_seconds
    )

    speed = col("average_speed")
    join_keys = ["segment_id", "event_time"]
    deduplicated = (
        filter_station_readings(readings, is_plausible_speed(speed))
        .select("station_id", "event_time", speed)
        .distinct()
    )
    segment_speeds = matching.match_readings_to_segments(
        deduplicated, network, spread_by=["event_time"]
    ).select(*join_keys, speed)
    per_second_totals = (
        union_all(
            [segment_speeds, probes.select(*join_keys, lit(True).alias("probed"))]
        )
        .groupBy(join_keys)
        .agg(
            count(speed).alias("n"),
            F.sum(speed).alias("total"),
            F.max("probed").alias("probed"),
        )
    )
    bucket_window = Window.partitionBy("segment_id", "stretch")
    frames = {
        "head": bucket_window.orderBy("event_time").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "tail": bucket_window.orderBy(desc("event_time")),
    }
    cumulative_sums = [
        F.sum(name).over(frame).alias(f"{part}_{name}")
        for part, frame in frames.items()
        for name in ("n", "total")
    ]
    bucketed = per_second_totals.withColumn(
        "stretch", times.floor_divide(col("event_time"), window_seconds)
    )
    probe_sums = bucketed.select(*join_keys, "probed", *cumulative_sums).filter(
        "probed"
    )

    def sum_over_period(name: str, first_step: int) -> Column:
        suffix_sum = when(col("step") == first_step, col(f"tail_{name}"))
        return F.sum(
            suffix_sum.when(col("step") == first_step + 1, col(f"head_{name}"))
        )

    agg_exprs = []
    for period, first_step in (("before", -1), ("after", 0)):
        n = sum_over_period("n", first_step)
        total = sum_over_period("total", first_step)
        agg_exprs += [
            n.alias(f"n_{period}"),
            try_divide(total, n).alias(f"speed_{period}"),
        ]
    group_keys = ["id", "event_type", "severity", "segment_id", "miles"]
    return (
        join_aggregate(probes, probe_sums, join_keys)
        .groupBy(group_keys)
        .agg(*agg_exprs)
    )


def active_incident_exposure(
    snapshots: DataFrame,
    network: Network,
    radius_miles: float = DEFAULT_SETTINGS.radius_miles,
) -> DataFrame:
    """Count nearby incidents per segment and UTC hour, from each incident's first active poll through its last."""
    active_snapshots = (
        drop_null_ids(snapshots)
        .filter(col("status") == ACTIVE)
        .withColumns(incident_point())
    )
    hour = times.round_down(times.publish_seconds(), HOUR)
    incidents = max_per_key(
        active_snapshots.filter(col("latitude").isNotNull()),
        ["id"],
        [*ARRIVAL_ORDER, "latitude", "longitude", "severity"],
        first_hour=F.min(hour),
        last_hour=F.max(hour),
    )
    incident_counts = incidents.groupBy(
        "latitude", "longitude", "first_hour", "last_hour"
    ).agg(
        count("*").alias("n_active"),
        count_if(col("severity").isin(*SERIOUS_SEVERITIES)).alias("n_serious"),
    )
    return (
        matching.match_incidents_to_segments(
            repartition_for_fan_out(incident_counts), network, radius_miles
        )
        .withColumn("hour", explode(sequence("first_hour", "last_hour", lit(HOUR))))
        .groupBy("segment_id", timestamp_seconds("hour").alias("hour_start"))
        .agg(
            F.sum("n_active").alias("n_active"),
            F.sum("n_serious").alias("n_serious"),
            F.min("miles").alias("nearest_miles"),
        )
    )
