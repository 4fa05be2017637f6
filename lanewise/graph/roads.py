"""The road network as a directed graph, with an edge from each segment to those that start exactly where it ends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, floor, get, lit, struct

from lanewise.config import FREE_FLOW_MPH
from lanewise.operators.frames import fan_out_join, min_per_key, union_all
from lanewise.operators.network import Network
from lanewise.sources.workspace import Materializer, intermediates, materialize

# Route costs are integers in units of the time limit divided by this value. Integer sums are order-independent, so
# equally fast routes tie exactly.
_COST_UNITS = 2**52
# Maximum number of turns added to a route per iteration.
_STRIDE = 8
_ENDPOINT_COLUMNS = ["source", "target"]


def junction_join_keys() -> list[Column]:
    """Return a segment's ``origin`` and ``destination`` points as struct join keys."""
    point_cols = {"origin": "start_point", "destination": "end_point"}
    return [
        struct(get(point, 0).alias("lat"), get(point, 1).alias("lon")).alias(key)
        for key, point in point_cols.items()
    ]


def allowed_turns(network: Network) -> DataFrame:
    """Return the network's allowed turns as ``segment_id, follower`` edges."""
    endpoints = network.segments.select("segment_id", *junction_join_keys())
    successors = endpoints.select(
        col("segment_id").alias("follower"), col("origin").alias("destination")
    )
    turns = fan_out_join(endpoints, successors, "destination").filter(
        col("segment_id") != col("follower")
    )
    return turns.select("segment_id", "follower")


def mean_segment_minutes(speeds: DataFrame, network: Network) -> DataFrame:
    """Return mean travel times as ``segment_id, minutes``, using free-flow speed for segments without speed data."""
    paces = speeds.groupBy("segment_id").agg(avg(60 / col("speed")).alias("pace"))
    minutes = col("length") * coalesce("pace", lit(60 / FREE_FLOW_MPH))
    return network.segments.join(paces, "segment_id", "left").select(
        "segment_id", minutes.alias("minutes")
    )


def fastest_routes(
    speeds: DataFrame, network: Network, limit_minutes: float = 30.0
) -> DataFrame:
    """Compute all-pairs shortest travel times up to ``limit_minutes``, including the source and target segments.

    Each iteration extends only the frontier (the previous iteration's routes with the maximum turn count), and only by
    short legs. Work per segment is therefore linear rather than quadratic in the number of reachable segments.
    """
    minutes_per_unit = limit_minutes / _COST_UNITS
    eligible_segments = mean_segment_minutes(speeds, network).filter(
        col("minutes") <= limit_minutes
    )
    costs = eligible_segments.select(
        "segment_id", floor(col("minutes") / minutes_per_unit).alias("cost")
    )
    # ``cost`` excludes the first segment, so costs are additive when routes are concatenated.
    routes = (
        allowed_turns(network)
        .toDF("source", "target")
        .join(costs.toDF("source", "entry_cost"), "source")
        .join(costs.toDF("target", "cost"), "target")
        .withColumn("turns", lit(1))
    )
    with intermediates(speeds.sparkSession, "routes") as keep:
        best_routes = materialize(
            _expand_routes(routes.filter(_is_within_cost_limit()), keep), "routes"
        )
    return best_routes.select(
        col("source").alias("from_segment_id"),
        col("target").alias("to_segment_id"),
        ((col("entry_cost") + col("cost")) * minutes_per_unit).alias("minutes"),
    )


def _expand_routes(single_turn_routes: DataFrame, keep: Materializer) -> DataFrame:
    """Expand the frontier until all shortest routes within the cost limit are found.

    Once all shortest routes of up to ``n`` turns are known, any longer one extends a known route of exactly ``n`` turns.
    """
    route_batches = [keep(single_turn_routes)]
    max_turns = 1
    while not (
        frontier := route_batches[-1].filter(col("turns") == max_turns)
    ).isEmpty():
        stride = min(max_turns, _STRIDE)
        legs = union_all(route_batches[: stride.bit_length()]).select(
            *_ENDPOINT_COLUMNS, "cost", "turns"
        )
        legs = legs.toDF("via", "target", "more_cost", "more_turns")
        extended = fan_out_join(
            frontier.withColumnRenamed("target", "via"), legs, "via"
        )
        extended = extended.withColumns(
            {name: col(name) + col(f"more_{name}") for name in ("cost", "turns")}
        )
        candidates = extended.filter(
            _is_within_cost_limit() & (col("source") != col("target"))
        ).select(frontier.columns)
        route_batches.append(
            keep(
                _keep_cheapest_routes(union_all([*route_batches, candidates])).filter(
                    col("turns") > max_turns
                )
            )
        )
        max_turns += stride
    return _keep_cheapest_routes(union_all(route_batches))


def _keep_cheapest_routes(routes: DataFrame) -> DataFrame:
    return min_per_key(routes, _ENDPOINT_COLUMNS, ["cost", "turns", "entry_cost"])


def _is_within_cost_limit() -> Column:
    return col("entry_cost") + col("cost") <= _COST_UNITS
