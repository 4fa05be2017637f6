"""Group related incidents by explicit links or by spatiotemporal proximity."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    struct,
    to_json,
    when,
)

from lanewise.analytics.incidents import get_first_reports
from lanewise.functions import geo
from lanewise.functions.times import floor_divide
from lanewise.graph.components import with_connected_components
from lanewise.operators import matching
from lanewise.operators.frames import (
    join_aggregate,
    min_per_key,
    prevent_broadcast,
    union_all,
)
from lanewise.sources.workspace import Materializer, intermediates, materialize

# Bounding box pairs with more point pairs than this are subdivided instead of compared point by point.
CROWDED_PAIRS = 10_000

_CELLS = ["cell", "other"]
_BOXES = ["box", "other_box"]


def group_related_incidents(snapshots: DataFrame) -> DataFrame:
    """Return each incident ``url`` with the minimum URL and the size of its group.

    Groups are the connected components of the ``grouped_events`` links. A URL that has no snapshot still connects the
    incidents that reference it, but does not count as a member.
    """
    incidents = snapshots.filter(col("url").isNotNull())
    edges = materialize(
        incidents.select(
            "url", explode_outer("grouped_events").alias("linked")
        ).distinct(),
        "links",
    )
    members = with_connected_components(edges.select("url").distinct(), "url", edges)
    groups = members.groupBy("component").agg(
        F.min("url").alias("group_url"), count("*").alias("group_size")
    )
    return join_aggregate(members, groups, ["component"]).drop("component")


def cluster_incidents(
    snapshots: DataFrame, miles: float = 1.0, seconds: int = 1800
) -> DataFrame:
    """Assign each incident to a single-linkage cluster, linking incidents at most ``miles`` and ``seconds`` apart.

    To avoid pairwise comparisons in dense areas, incidents are bucketed into a space-time grid with cells small enough
    that all incidents in a cell are linked. Clusters are the connected components of the cell graph.
    """
    radius = geo.chord_metres(miles)
    indexes = [
        *geo.grid_cell(col("position"), _cell_side(radius)),
        floor_divide(col("event_time"), seconds),
    ]
    cell = struct(
        *[
            index.alias(name)
            for index, name in zip(indexes, (*geo.AXES, "period"), strict=True)
        ]
    )
    reports = get_first_reports(snapshots).withColumn(
        "position", geo.position(col("latitude"), col("longitude"))
    )
    incidents = materialize(
        reports.select("id", "event_time", "position", cell.alias("cell")),
        "incident-cells",
    )

    with intermediates(snapshots.sparkSession, "cell-links") as keep:
        edges = union_all(
            _find_linked_cells(incidents.drop("id"), radius, seconds, keep)
        )
        members = with_connected_components(incidents, "cell", edges)
    clusters = min_per_key(
        members, ["component"], ["event_time", "id"], cluster_size=count("*")
    )
    clusters = clusters.withColumnsRenamed(
        {"event_time": "started", "id": "cluster_id"}
    )
    return join_aggregate(members, clusters, ["component"]).select(
        "id",
        "cluster_id",
        "cluster_size",
        (col("event_time") - col("started")).alias("seconds_after"),
    )


def _find_linked_cells(
    points: DataFrame, radius: float, seconds: int, keep: Materializer
) -> Iterator[DataFrame]:
    """Yield batches of cell pairs linked by two points within ``radius`` metres and ``seconds`` of each other.

    Each cell has a bounded number of neighbours, and bounding box checks resolve most pairs. Unresolved pairs with few
    points are compared point by point. Otherwise both boxes are bisected along every axis until the pair is resolved.
    """
    neighbours = keep(
        _classify_box_pairs(_neighbouring_cells(points, radius), radius, seconds)
    )
    yield neighbours.filter("certain").select(_CELLS)

    # Cells in the same period always meet the time threshold, so bisecting their boxes by time would not help.
    cross_period = col("cell.period") != col("other.period")
    box_keys = [
        concat_ws("", to_json(cell), cross_period).alias(box)
        for cell, box in zip(_CELLS, _BOXES)
    ]
    pairs = neighbours.filter("NOT certain").select(
        *_CELLS, *box_keys, cross_period.alias("timed")
    )
    cell_boxes = union_all(
        pairs.select(cell, box, "timed").toDF("cell", "box", "timed")
        for cell, box in zip(_CELLS, _BOXES)
    )
    event_time = when(col("timed"), col("event_time")).otherwise(0).alias("event_time")
    points = (
        points.join(cell_boxes.distinct(), "cell")
        .select("box", "position", event_time)
        .distinct()
    )

    while True:
        points = keep(points)
        bounds = _bounding_boxes(points, "box")
        others = _rename_as_other(bounds, "other_box")
        pair_bounds = (
            pairs.select(*_CELLS, *_BOXES).join(bounds, "box").join(others, "other_box")
        )
        candidates = keep(_classify_box_pairs(pair_bounds, radius, seconds))
        is_small = col("n_pairs") <= CROWDED_PAIRS
        point_links = _find_links_by_points(
            candidates.filter(~col("certain") & is_small), points, radius, seconds
        )
        yield (
            linked := keep(
                candidates.filter("certain")
                .select(_CELLS)
                .union(point_links)
                .distinct()
            )
        )

        dense_pairs = (
            candidates.filter(~is_small)
            .join(linked, _CELLS, "left_anti")
            .select(*_CELLS, *_BOXES)
        )
        if dense_pairs.isEmpty():
            return
        boxes_to_split = bounds.join(
            dense_pairs.select(explode(array(*_BOXES)).alias("box")), "box", "left_semi"
        )
        points = _bisect_boxes(
            points.select("box", "position", "event_time").join(
                keep(boxes_to_split), "box"
            )
        )
        child_boxes = keep(points.select("whole", "box").distinct())
        parent_pairs = dense_pairs.toDF(*_CELLS, "whole", "other_whole")
        pairs = parent_pairs.join(child_boxes, "whole").join(
            child_boxes.toDF("other_whole", "other_box"), "other_whole"
        )


def _bounding_boxes(points: DataFrame, key: str) -> DataFrame:
    """Compute the space-time bounding box (``low`` and ``high`` corners) and point count for each key."""

    def build_corner(agg_fn: Callable[[str], Column]) -> Column:
        axes = [agg_fn(f"position.{axis}").alias(axis) for axis in geo.AXES]
        return struct(*axes, agg_fn("event_time").alias("time"))

    return points.groupBy(key).agg(
        build_corner(F.min).alias("low"),
        build_corner(F.max).alias("high"),
        count("*").alias("n"),
    )


def _rename_as_other(bounds: DataFrame, key: str) -> DataFrame:
    return bounds.toDF(key, "other_low", "other_high", "other_n")


def _neighbouring_cells(points: DataFrame, radius: float) -> DataFrame:
    """Return each pair of neighbouring cells once, with ``other`` in the same period as ``cell`` or the next."""
    bounds = _bounding_boxes(points, "cell")
    cell_period = col("cell.period")
    other_period = col("other.period")
    others = _rename_as_other(bounds, "other").withColumn(
        "period", explode(array(other_period, other_period - 1))
    )
    search_radius = radius + _cell_side(radius)
    neighbours = matching.assign_grid_cell(
        bounds.withColumn("period", cell_period), "low", search_radius
    ).join(
        prevent_broadcast(
            matching.explode_neighbour_cells(others, "other_low", search_radius)
        ),
        [*matching.CELL_COLUMNS, "period"],
    )
    return neighbours.filter(
        (cell_period < other_period) | (col("cell") < col("other"))
    )


def _classify_box_pairs(pairs: DataFrame, radius: float, seconds: int) -> DataFrame:
    """Filter to box pairs that may be linked, flagging them ``certain`` if their bounds guarantee a link."""
    low, high, other_low, other_high = map(
        col, ("low", "high", "other_low", "other_high")
    )
    spans = [
        greatest(other_high[axis] - low[axis], high[axis] - other_low[axis])
        for axis in geo.AXES
    ]
    derived_columns = {
        "certain": geo.norm(spans) <= radius,
        "n_pairs": col("n").cast("double") * col("other_n"),
    }
    return pairs.filter(
        _is_near_other_box(low, high, high["time"], radius, seconds)
    ).withColumns(derived_columns)


def _is_near_other_box(
    low: Column, high: Column, max_time: Column, radius: float, seconds: int
) -> Column:
    """Check whether a box is within ``radius`` and ``seconds`` of the other box.

    Assumes that the other box is not in an earlier period.
    """
    other_low = col("other_low")
    other_high = col("other_high")
    gaps = [
        greatest(other_low[axis] - high[axis], low[axis] - other_high[axis], lit(0.0))
        for axis in geo.AXES
    ]
    return (geo.norm(gaps) <= radius) & (other_low["time"] - max_time <= seconds)


def _find_links_by_points(
    pairs: DataFrame, points: DataFrame, radius: float, seconds: int
) -> DataFrame:
    """Find linked cells by comparing the points in each box pair. The semi join stops at each point's first match."""
    position = col("position")
    event_time = col("event_time")
    candidates = pairs.join(points, "box").filter(
        _is_near_other_box(position, position, event_time, radius, seconds)
    )
    other_points = points.select("box", position, event_time).toDF(
        "partner_box", "partner", "partner_time"
    )
    join_condition = (
        (col("other_box") == col("partner_box"))
        & (
            geo.norm([position[axis] - col("partner")[axis] for axis in geo.AXES])
            <= radius
        )
        & (F.abs(event_time - col("partner_time")) <= seconds)
    )
    return candidates.join(other_points, join_condition, "left_semi").select(_CELLS)


def _bisect_boxes(points: DataFrame) -> DataFrame:
    """Bisect each box along every axis and assign its points to a child ``box``, with the parent key in ``whole``.

    Each input point must carry the ``low`` and ``high`` corners of its current box.
    """
    values = {axis: col("position")[axis] for axis in geo.AXES} | {
        "time": col("event_time")
    }
    upper_half_bits = [
        (value - col("low")[axis] > col("high")[axis] - value).cast("int")
        for axis, value in values.items()
    ]
    return points.select(
        col("box").alias("whole"),
        concat_ws("", "box", *upper_half_bits).alias("box"),
        "position",
        "event_time",
    )


def _cell_side(diagonal: float) -> float:
    """Return the side length of a cube with the given space diagonal."""
    return diagonal / math.sqrt(3)
