"""Corridor travel times, computed from ``series.get_logged_speeds`` (one row per segment and timestamp)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
)

from lanewise.config import DAY, FREE_FLOW_MPH, HOUR, SLOT
from lanewise.functions.times import floor_divide
from lanewise.operators.frames import union_all
from lanewise.operators.network import Network
from lanewise.operators.series import TIME_OF_WEEK, with_percentiles, with_time_of_week
from lanewise.schemas import DOUBLE, LONG, build_struct
from lanewise.sources.workspace import materialize

# Trip state: ``place`` is the index of the next segment, and ``block`` is the time block in which the trip enters it.
_TRIP_SCHEMA = build_struct(
    corridor_id=LONG,
    departure=LONG,
    n_segments=LONG,
    place=LONG,
    seconds=DOUBLE,
    n_imputed=LONG,
    block=LONG,
)
_TILE_KEYS = ["corridor_id", "leg", "block"]
# Cap on a trip's elapsed seconds that prevents slot index overflow. A trip this long is already past all logged speeds.
_SPEED_UPPER_BOUND = 1e12


def _corridor_segments(network: Network) -> DataFrame:
    """Return each segment with its zero-based index in the corridor (``place``) and the corridor's totals."""
    # Each corridor comes from one document, so a window partition is no larger than a single input row.
    ordered_window = Window.partitionBy("corridor_id").orderBy(
        "start_postmile", "segment_id"
    )
    corridor_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return network.segments.select(
        "corridor_id",
        "segment_id",
        "length",
        (row_number().over(ordered_window) - 1).cast("long").alias("place"),
        count("*").over(corridor_window).alias("n_segments"),
        (60 * F.sum("length").over(corridor_window) / FREE_FLOW_MPH).alias(
            "free_minutes"
        ),
    )


def _instantaneous_travel_times(speeds: DataFrame, network: Network) -> DataFrame:
    delay = 60 * col("length") / col("speed") - 60 * col("length") / FREE_FLOW_MPH
    return (
        network.join(speeds, _corridor_segments(network), ["segment_id"])
        .groupBy("corridor_id", "timestamp")
        .agg(
            (F.max("free_minutes") + F.sum(delay)).alias("minutes"),
            (F.max("n_segments") - count("*")).alias("n_imputed"),
            F.max("free_minutes").alias("free_minutes"),
        )
    )


def corridor_travel_time(speeds: DataFrame, network: Network) -> DataFrame:
    """Compute instantaneous travel time in minutes per corridor and timestamp, imputing missing speeds as free flow."""
    travel_times = _instantaneous_travel_times(speeds, network)
    return travel_times.withColumn(
        "time_index", col("minutes") / col("free_minutes")
    ).drop("free_minutes")


def travel_time_reliability(speeds: DataFrame, network: Network) -> DataFrame:
    """Compute mean, p50 and p95 travel time per corridor and time of week, excluding timestamps with imputed speeds."""
    group_keys = ["corridor_id", *TIME_OF_WEEK]
    fully_observed = with_time_of_week(
        _instantaneous_travel_times(speeds, network).filter(col("n_imputed") == 0)
    )
    return (
        with_percentiles(fully_observed, group_keys, "minutes", p50=50, p95=95)
        .groupBy(group_keys)
        .agg(
            count("*").alias("n"),
            avg("minutes").alias("mean_minutes"),
            F.max("p50").alias("p50_minutes"),
            F.max("p95").alias("p95_minutes"),
            F.max(col("p95") / col("free_minutes")).alias("planning_index"),
        )
    )


def experienced_travel_time(
    speeds: DataFrame,
    network: Network,
    leg_segments: int = 512,
    block_seconds: int = 7 * DAY,
    overlap: int = 6 * HOUR,
) -> DataFrame:
    """Compute corridor travel time in seconds, using each segment's speed at the time the vehicle enters it.

    Trips are sequential, so joining segment by segment would cost one shuffle per segment. Instead, speeds are
    partitioned into tiles of ``leg_segments`` by ``block_seconds``, and one task advances all trips in a tile.
    Each tile also includes ``overlap`` seconds of the next block. Trips that leave a tile unfinished resume in the next
    iteration, so the result is independent of the tile size and no task holds more than one tile's speeds.
    """
    if block_seconds % SLOT:
        raise ValueError("a block must be a whole number of slots")
    segments = _corridor_segments(network).withColumn(
        "leg", floor_divide(col("place"), leg_segments)
    )
    speed_rows = network.join(speeds, segments, ["segment_id"]).drop(
        "segment_id", "length", "free_minutes"
    )
    speed_rows = materialize(
        speed_rows.withColumn("block", floor_divide(col("timestamp"), block_seconds)),
        "corridor-cells",
    )
    blocks = sequence(floor_divide(col("timestamp") - overlap, block_seconds), "block")
    aligned_speeds = speed_rows.filter(pmod("timestamp", lit(SLOT)) == 0).withColumn(
        "block", explode(blocks)
    )

    trips = speed_rows.filter(col("place") == 0).withColumnRenamed(
        "timestamp", "departure"
    )
    trips = trips.withColumns({"seconds": lit(0.0), "n_imputed": lit(0).cast("long")})
    finished: list[DataFrame] = []
    while not finished or not trips.isEmpty():
        trips = trips.select(
            *_TRIP_SCHEMA.names, floor_divide(col("place"), leg_segments).alias("leg")
        )
        active_tiles = trips.select(_TILE_KEYS).distinct()
        tile_segments = network.join(
            active_tiles,
            segments.select("corridor_id", "leg", "place", "length"),
            ["corridor_id", "leg"],
        )
        tile_speeds = aligned_speeds.join(active_tiles, _TILE_KEYS, "left_semi").select(
            *_TILE_KEYS, "place", "timestamp", "speed"
        )
        tiles = union_all([trips, tile_segments, tile_speeds]).groupBy(_TILE_KEYS)
        updated_trips = materialize(
            tiles.applyInArrow(
                lambda tile: _advance_trips_in_tile(tile, block_seconds, overlap),
                _TRIP_SCHEMA,
            ),
            "trips",
        )
        finished.append(updated_trips.filter(col("place") == col("n_segments")))
        trips = updated_trips.filter(col("place") < col("n_segments"))
    return union_all(finished).select(
        "corridor_id", "departure", "seconds", "n_imputed"
    )


def _advance_trips_in_tile(
    tile: pa.Table, block_seconds: int, overlap: int
) -> pa.Table:
    """Advance all trips in a tile, segment by segment, until they leave its segment range or time range."""
    trips = _select_marked_rows(tile, "departure", _TRIP_SCHEMA.names)
    segments = _select_marked_rows(tile, "length", ["place", "length"])
    speeds = _select_marked_rows(tile, "speed", ["place", "timestamp", "speed"])

    block_start = trips["block"][0] * block_seconds
    first_slot = block_start // SLOT
    last_slot = (block_start + block_seconds + overlap - 1) // SLOT
    first_segment_index = segments["place"].min()
    speed_grid = np.full((len(segments["place"]), last_slot - first_slot + 1), np.nan)
    speed_grid[
        speeds["place"] - first_segment_index, speeds["timestamp"] // SLOT - first_slot
    ] = speeds["speed"]

    for segment_index, miles in sorted(
        zip(segments["place"], segments["length"], strict=True)
    ):
        slot = _entry_slot(trips)
        is_active = (trips["place"] == segment_index) & (slot <= last_slot)
        speed = speed_grid[
            segment_index - first_segment_index, slot[is_active] - first_slot
        ]
        trips["seconds"][is_active] += (
            HOUR * miles / np.where(np.isnan(speed), FREE_FLOW_MPH, speed)
        )
        trips["n_imputed"][is_active] += np.isnan(speed)
        trips["place"][is_active] += 1
    trips["block"] = _entry_slot(trips) * SLOT // block_seconds
    return pa.table(trips)


def _select_marked_rows(
    tile: pa.Table, marker_column: str, columns: list[str]
) -> dict[str, np.ndarray]:
    """Return ``columns`` as NumPy arrays for one row type, identified by a non-null ``marker_column``."""
    rows = tile.filter(tile[marker_column].is_valid())
    return {name: rows[name].to_numpy().copy() for name in columns}


def _entry_slot(trips: dict[str, np.ndarray]) -> np.ndarray:
    """Return the slot index at which each trip enters its next segment, rounding time to the nearest millisecond."""
    milliseconds = np.floor(
        np.minimum(trips["seconds"], _SPEED_UPPER_BOUND) * 1000 + 0.5
    ).astype(np.int64)
    return (trips["departure"] + milliseconds // 1000) // SLOT
