"""Congestion analytics over ``series.get_logged_speeds``, which has one row per cell (segment and timestamp)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
)

from lanewise.config import CONGESTED_MPH, HOUR, SLOT
from lanewise.functions import times
from lanewise.graph.components import with_connected_components
from lanewise.graph.roads import junction_join_keys
from lanewise.operators.frames import min_per_key, prevent_broadcast
from lanewise.operators.network import Network
from lanewise.operators.series import (
    SERIES_KEY,
    TIME_OF_WEEK,
    with_percentiles,
    assign_run_ids,
    with_time_of_week,
)
from lanewise.sources.workspace import materialize

_PROFILE_KEYS = ["segment_id", *TIME_OF_WEEK]


def congestion_episodes(speeds: DataFrame, min_windows: int = 3) -> DataFrame:
    """Find each segment's runs of at least ``min_windows`` consecutive congested windows, and when each was slowest."""
    flagged = speeds.withColumn("congested", col("speed") < CONGESTED_MPH)
    runs = assign_run_ids(
        flagged, ["segment_id"], "timestamp", same=["congested"]
    ).filter("congested")
    episodes = runs.groupBy("segment_id", "run").agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        count("*").alias("n_windows"),
        F.min("speed").alias("min_speed"),
        avg("speed").alias("mean_speed"),
        F.min(struct("speed", "timestamp"))["timestamp"].alias("worst_timestamp"),
    )
    return episodes.filter(col("n_windows") >= min_windows).drop("run")


def top_bottlenecks(
    speeds: DataFrame, network: Network, top_n: int = 10, min_gain_mph: float = 20
) -> DataFrame:
    """Return the ``top_n`` segments per local day, ranked by how often they were an active bottleneck.

    A bottleneck is active when the segment is congested and a downstream segment is at least ``min_gain_mph`` faster.
    """
    segment_speeds = network.attach_segment(speeds, *junction_join_keys())
    # Only a junction's maximum outgoing speed matters, so aggregate first to avoid a many-to-many join of its segments.
    exit_speeds = segment_speeds.groupBy(
        col("origin").alias("destination"), "timestamp"
    ).agg(F.max("speed").alias("exit_speed"))
    bottlenecks = (
        segment_speeds.filter(col("speed") < CONGESTED_MPH)
        .join(prevent_broadcast(exit_speeds), ["destination", "timestamp"])
        .filter(col("exit_speed") - col("speed") >= min_gain_mph)
        .groupBy(times.local_date(col("timestamp")).alias("day"), "segment_id")
        .agg(count("*").alias("n_active"), F.min("speed").alias("min_speed"))
    )
    # Spark pushes the rank limit below the shuffle, so each day's window partition stays small.
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("n_active"), "segment_id")
    )
    return bottlenecks.select(
        "day", rank.alias("rank"), "segment_id", "n_active", "min_speed"
    ).filter(col("rank") <= top_n)


def speed_profile(speeds: DataFrame) -> DataFrame:
    """Compute speed statistics and congestion frequency per segment and local hour, for weekdays and weekends."""
    percentiles = {"p15": 15, "p50": 50, "p85": 85}
    return (
        with_percentiles(
            with_time_of_week(speeds), _PROFILE_KEYS, "speed", **percentiles
        )
        .groupBy(_PROFILE_KEYS)
        .agg(
            count("*").alias("n"),
            avg("speed").alias("mean_speed"),
            *[F.max(name).alias(name) for name in percentiles],
            avg((col("speed") < CONGESTED_MPH).cast("double")).alias("congested_share"),
        )
    )


def detect_speed_anomalies(
    speeds: DataFrame,
    min_history: int = 12,
    min_drop_mph: float = 10,
    mad_threshold: float = 5,
) -> DataFrame:
    """Find speeds far below the median for their segment and time of week, using median absolute deviation (MAD)."""
    speed_drop = col("usual_speed") - col("speed")
    with_median = with_percentiles(
        with_time_of_week(speeds), _PROFILE_KEYS, "speed", usual_speed=50
    )
    deviations = with_median.filter(col("n") >= min_history).withColumn(
        "deviation", F.abs(speed_drop)
    )
    return (
        with_percentiles(deviations, _PROFILE_KEYS, "deviation", spread=50)
        .filter(
            (speed_drop > min_drop_mph) & (speed_drop > mad_threshold * col("spread"))
        )
        .select(*SERIES_KEY, "speed", "usual_speed", "spread")
    )


def downsample_series(speeds: DataFrame) -> DataFrame:
    """Downsample to the first, last, min and max speed per segment and UTC hour, preserving dips in long charts."""
    return speeds.groupBy(
        "segment_id", times.round_down(col("timestamp"), HOUR).alias("hour_start")
    ).agg(
        count("*").alias("n"),
        min_by("speed", "timestamp").alias("first_speed"),
        max_by("speed", "timestamp").alias("last_speed"),
        F.min("speed").alias("min_speed"),
        F.min(struct("speed", "timestamp"))["timestamp"].alias("min_at"),
        F.max("speed").alias("max_speed"),
        F.min(struct(-col("speed"), "timestamp"))["timestamp"].alias("max_at"),
    )


def find_congestion_regions(speeds: DataFrame, network: Network) -> DataFrame:
    """Group congested cells into regions connected by consecutive slots and adjacent segments.

    A segment's consecutive cells are first collapsed into one run, identified by its first cell. Runs that meet at a
    junction are linked to the run with the smallest id rather than pairwise. Regions are the connected components of
    the resulting graph.
    """
    congested = network.attach_segment(
        speeds.filter(col("speed") < CONGESTED_MPH), "length", *junction_join_keys()
    )
    # Partition by phase so that cells not aligned to slot boundaries form separate runs.
    partition_keys = ["segment_id", "phase"]
    with_run_ids = assign_run_ids(
        congested.withColumn("phase", pmod("timestamp", lit(SLOT))),
        partition_keys,
        "timestamp",
    )
    run_start = F.min("timestamp").over(Window.partitionBy(*partition_keys, "run"))
    node_id = struct(
        run_start.alias("first_timestamp"), col("segment_id").alias("origin_segment_id")
    )
    cells = materialize(with_run_ids.withColumn("node", node_id), "congested-cells")

    runs = cells.groupBy("node").agg(
        F.max("timestamp").alias("last_timestamp"),
        count("*").alias("n_cells"),
        F.min("speed").alias("min_speed"),
        F.sum(col("length") / (HOUR // SLOT)).alias("mile_hours"),
    )
    regions = min_per_key(
        with_connected_components(runs, "node", _build_junction_edges(cells)),
        ["component"],
        ["node"],
        last_timestamp=F.max("last_timestamp"),
        n_cells=F.sum("n_cells"),
        n_segments=count_distinct("node.origin_segment_id"),
        min_speed=F.min("min_speed"),
        mile_hours=F.sum("mile_hours"),
    )
    return regions.select(
        "node.*", "last_timestamp", "n_cells", "n_segments", "min_speed", "mile_hours"
    )


def _build_junction_edges(cells: DataFrame) -> DataFrame:
    """Build edges between runs at each junction and timestamp with congestion both inbound and outbound."""
    endpoints = array(
        struct(col("origin").alias("junction"), lit(True).alias("leaves")),
        struct(col("destination").alias("junction"), lit(False).alias("leaves")),
    )
    node_endpoints = cells.select("node", "timestamp", inline(endpoints))
    congested_junctions = (
        node_endpoints.groupBy("junction", "timestamp")
        .agg(
            F.min("node").alias("other"),
            (F.min("leaves") != F.max("leaves")).alias("in_and_out"),
        )
        .filter("in_and_out")
    )
    return node_endpoints.join(
        prevent_broadcast(congested_junctions), ["junction", "timestamp"]
    ).select("node", "other")
