"""Connected components by iterative local contraction.

Each iteration hash-partitions the edges evenly, regardless of node degree. Each task finds the components of its own
edges and assigns a root to each. Nodes shared by several tasks link their roots, and those links form the smaller graph
for the next iteration. Roots are chosen by a hash that is reseeded every iteration, so the node count shrinks by a
constant factor each time, even for a long path graph.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from lanewise.sources.workspace import Materializer, intermediates, materialize

EDGES_PER_TASK = 500_000


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column that identifies the connected component of each ``node_col`` value.

    ``edges`` has two columns of the node's type. Direction, duplicates, self-loops and edges with a null endpoint are
    ignored.
    """
    src, dst = edges.columns
    endpoints = [
        _node_to_string(least(src, dst)).alias("one"),
        _node_to_string(greatest(src, dst)).alias("other"),
    ]
    canonical_edges = edges.filter(col(src) != col(dst)).select(endpoints)
    with intermediates(df.sparkSession, "contraction") as keep:
        labels = materialize(
            _labels(canonical_edges, edges_per_task, keep), "components"
        )
    labelled = df.join(
        labels, _node_to_string(col(node_col)) == labels["labelled"], "left"
    )
    return labelled.withColumn(
        "component", coalesce("label", _node_to_string(col(node_col)))
    ).drop("labelled", "label")


def _node_to_string(node: Column) -> Column:
    """Serialize a node of any type to a collision-free string."""
    return to_json(array(node))


def _labels(edges: DataFrame, edges_per_task: int, keep: Materializer) -> DataFrame:
    """Return the component ``label`` of every node (``labelled``) that has an edge."""
    root_mappings = []
    for seed in itertools.count():
        edges = keep(edges.distinct())
        n_tasks = math.ceil(edges.count() / edges_per_task)
        priorities = {
            f"{endpoint}_priority": xxhash64(endpoint, lit(seed))
            for endpoint in ("one", "other")
        }
        task_id = pmod(xxhash64("one", "other", lit(seed)), lit(max(n_tasks, 1)))
        grouped_edges = edges.withColumns({**priorities, "task": task_id}).groupBy(
            "task"
        )
        roots = grouped_edges.applyInArrow(
            _find_local_roots, "labelled string, label string"
        )
        if n_tasks <= 1:
            break
        roots = keep(roots)
        root_mapping = keep(roots.groupBy("labelled").agg(F.min("label").alias("via")))
        root_mappings.append(root_mapping)
        conflicting_roots = roots.join(root_mapping, "labelled").filter(
            col("label") != col("via")
        )
        edges = conflicting_roots.select(
            col("via").alias("one"), col("label").alias("other")
        )

    labels = roots
    for root_mapping in reversed(root_mappings):
        resolved = root_mapping.join(
            labels.withColumnRenamed("labelled", "via"), "via", "left"
        )
        labels = keep(
            resolved.select("labelled", coalesce("label", "via").alias("label"))
        )
    return labels


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Map each node in one task's edges to its local root: the connected node with the lowest priority value."""
    endpoints = (
        pa.chunked_array(edges["one"].chunks + edges["other"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    n_nodes = len(endpoints.dictionary)
    priority = np.empty(n_nodes, np.int64)
    priority[codes] = np.concatenate(
        [edges["one_priority"].to_numpy(), edges["other_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    src, dst = np.argsort(priority_order)[codes].reshape(2, -1)

    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.table({"labelled": nodes, "label": nodes.take(root)})
