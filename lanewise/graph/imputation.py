"""Imputation of missing segment speeds from neighbouring segments in the road network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from lanewise.graph import linear_systems
from lanewise.graph.components import with_connected_components
from lanewise.graph.roads import allowed_turns
from lanewise.operators.frames import repartition_for_fan_out, prevent_broadcast
from lanewise.operators.network import Network
from lanewise.operators.series import SERIES_KEY
from lanewise.sources.workspace import materialize


def impute_network_speeds(
    speeds: DataFrame,
    network: Network,
    entries_per_task: int = linear_systems.ENTRIES_PER_TASK,
) -> DataFrame:
    """Impute each missing speed as the mean of the neighbouring speeds, returning ``segment_id, timestamp, speed``.

    Solves one linear system per connected component and timestamp with at least one measurement. Segments in a
    component with no measurements are not imputed.
    """
    turns = allowed_turns(network)
    neighbours = turns.union(turns.select("follower", "segment_id")).toDF(
        "segment_id", "neighbour"
    )
    neighbours = materialize(neighbours.distinct(), "neighbours")
    components = with_connected_components(
        neighbours.select("segment_id").distinct(), "segment_id", neighbours
    )

    measured = materialize(
        network.join(speeds, components, ["segment_id"]), "measured-cells"
    )
    component_timestamps = repartition_for_fan_out(
        measured.select("component", "timestamp").distinct()
    )
    expected = network.join(
        component_timestamps, components, ["component"], spread_by=["timestamp"]
    )
    missing = expected.join(prevent_broadcast(measured), SERIES_KEY, "left_anti")
    known_speeds = measured.select(
        col("segment_id").alias("neighbour"), "timestamp", "speed"
    )
    pairs = missing.join(neighbours, "segment_id").join(
        prevent_broadcast(known_speeds), ["neighbour", "timestamp"], "left"
    )

    # Each neighbour adds 1 to the diagonal, and either its speed to the right-hand side or, if unknown, -1 to its column.
    diagonal_entry = struct(col("segment_id").alias("column"), lit(1.0).alias("value"))
    neighbour_entry = struct(
        when(col("speed").isNull(), col("neighbour")).alias("column"),
        coalesce("speed", lit(-1.0)).alias("value"),
    )
    entries = pairs.select(
        concat_ws(" ", "timestamp", "component").alias("system"),
        col("segment_id").alias("row"),
        inline(array(diagonal_entry, neighbour_entry)),
    )
    return linear_systems.solve(entries, entries_per_task).select(
        col("row").alias("segment_id"),
        substring_index("system", " ", 1).cast("long").alias("timestamp"),
        col("solution").alias("speed"),
    )
