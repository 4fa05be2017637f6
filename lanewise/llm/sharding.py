"""Balance shards by bytes, tokens and rows, using vector bin packing with the dot-product heuristic.

Identical texts form a group that stays in one shard. Each group is a vector of its byte, token and row counts, and is
assigned to the shard whose remaining capacity has the highest dot product with it.

The heuristic is sequential, so packing is split into two phases. Heavy groups, whose number is bounded, are assigned
first. The rest are hash-partitioned into *lanes*, and each lane fills its own share of every shard's remaining capacity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    regexp_count,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from lanewise.llm.rows import WORD, hash_bucket, text_or_empty
from lanewise.operators.frames import prevent_broadcast
from lanewise.sources.workspace import Materializer, intermediates, materialize

DIMENSIONS = ("bytes", "tokens", "rows")

# Capacity is released to a lane in batches (waves), each with this many groups per shard.
_GROUPS_PER_WAVE = 64
_PLACEMENT_SCHEMA = "digest binary, bytes double, tokens double, rows double, shard int"


@dataclass(frozen=True)
class BalanceConfig:
    """Shard balancing settings. ``weights`` sets the relative importance of each of the :data:`DIMENSIONS`.

    ``slack`` is the fraction by which a shard may exceed its share of the bytes.

    A group is heavy if it needs at least ``heavy_share`` of a shard's capacity in any dimension, so there are at most
    ``3 * n_shards / heavy_share`` heavy groups. A lane has about ``lane_groups`` groups, and slots are numbered within
    hash buckets (cells) of about ``cell_rows`` rows.
    """

    n_shards: int = 16
    weights: tuple[float, float, float] = (16.0, 1.0, 1.0)
    slack: float = 0.001
    heavy_share: float = 1 / 64
    lane_groups: int = 50_000
    cell_rows: int = 100_000


def assign_shards(
    documents: DataFrame,
    config: BalanceConfig = BalanceConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``n_tokens``, ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    ``size`` is the text's UTF-8 byte length plus one. ``token_count`` defaults to the word count plus one. Null text is
    treated as empty. Every row gets a unique slot, even with a null or duplicate id, and ties go to the lowest shard.
    A text or group of identical texts that exceeds a shard's share is not split; the remaining data is balanced across
    the other shards. The four columns overwrite any of the same name, and empty input produces empty output.
    """
    text = text_or_empty()
    n_tokens = (
        regexp_count(text, lit(WORD)) + 1
        if token_count is None
        else coalesce(token_count, lit(0))
    )
    size_cols = {
        "size": octet_length(text).cast("long") + 1,
        "n_tokens": n_tokens.cast("long"),
    }
    keyed = documents.withColumns(size_cols).drop("shard", "slot")
    keyed = keyed.select(
        unhex(sha2(text, 256)).alias("digest"),
        xxhash64("doc_id").alias("draw"),
        struct("*").alias("row"),
    )

    with intermediates(documents.sparkSession, "shard-groups") as keep:
        row_sizes = keep(keyed.select("digest", "draw", "row.size", "row.n_tokens"))
        assignments = materialize(
            _assign_group_shards(row_sizes, config, keep).select(
                "digest", "shard", "rows"
            ),
            "shards",
        )
        (max_row_load,) = (
            assignments.groupBy("shard")
            .agg(F.sum("rows").alias("rows"))
            .agg(F.max("rows"))
            .first()
        )
        n_cells = (
            round((max_row_load or 0) * row_sizes.count() / config.n_shards)
            // config.cell_rows
            + 1
        )

        def add_shard_and_cell(df: DataFrame) -> DataFrame:
            return _join_group_shards(df, assignments, config).withColumn(
                "cell", hash_bucket(n_cells, "draw", "digest")
            )

        first_slot = F.sum("count").over(
            Window.partitionBy("shard").orderBy("cell")
        ) - col("count")
        cells = (
            add_shard_and_cell(row_sizes)
            .groupBy("shard", "cell")
            .count()
            .select("shard", "cell", first_slot.alias("first_slot"))
        )
        cells = materialize(cells, "shard-cells")

    slot = (
        col("first_slot")
        + row_number().over(
            Window.partitionBy("shard", "cell").orderBy("draw", "digest")
        )
        - 1
    )
    return (
        add_shard_and_cell(keyed)
        .join(cells, ["shard", "cell"])
        .select("row.*", "shard", slot.alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def pack_vectors(
    demands: np.ndarray, shares: np.ndarray, config: BalanceConfig, wave: int
) -> np.ndarray:
    """Assign each row of ``demands`` to a bin, where bin ``b`` targets ``shares[b, d]`` of the sum in dimension ``d``.

    A row goes to a bin with enough free bytes or, if there is none, overflows the bin with the most. Rows are processed
    in batches of up to ``wave``; each batch adds its total demand to the residual capacities and is packed largest
    first. This lets a bin that needs many bytes in few rows take long texts from every batch, instead of being left
    with only short ones at the end.
    """
    bins = np.empty(len(demands), np.int32)
    residual = np.zeros_like(shares)
    weighted = demands * config.weights
    n_bytes = demands[:, 0]
    free_bytes = shares[:, 0] * n_bytes.sum() * (1 + config.slack)
    for batch in np.array_split(
        np.arange(len(demands)), math.ceil(len(demands) / wave)
    ):
        residual += shares * demands[batch].sum(axis=0)
        for row in batch[
            np.argsort(-weighted[batch].sum(axis=1), kind="stable")
        ].tolist():
            fits = free_bytes >= min(n_bytes[row], free_bytes.max())
            bins[row] = best_bin = np.where(
                fits, residual.dot(weighted[row]), -np.inf
            ).argmax()
            residual[best_bin] -= demands[row]
            free_bytes[best_bin] -= n_bytes[row]
    return bins


def _assign_group_shards(
    row_sizes: DataFrame, config: BalanceConfig, keep: Materializer
) -> DataFrame:
    """Assign a ``shard`` to each group. Demands are normalized to one shard's capacity."""
    aggregations = [
        F.sum("size").alias("bytes"),
        F.sum("n_tokens").alias("tokens"),
        count("*").alias("rows"),
    ]
    groups = keep(row_sizes.groupBy("digest").agg(*aggregations))
    n_groups, *totals = groups.agg(count("*"), *map(F.sum, DIMENSIONS)).first()
    demand_cols = {
        name: col(name) * (config.n_shards / (total or 1))
        for name, total in zip(DIMENSIONS, totals)
    }
    demands = groups.withColumns(
        demand_cols | {"heavy": greatest(*demand_cols.values()) >= config.heavy_share}
    )

    def pack_groups(
        df: DataFrame, n_lanes: int, capacity: np.ndarray, wave: int
    ) -> DataFrame:
        shares = (capacity + 1e-12) / (capacity + 1e-12).sum(axis=0)
        lanes = (
            df.drop("heavy")
            .withColumn("lane", hash_bucket(n_lanes, "digest"))
            .groupBy("lane")
        )
        return lanes.applyInArrow(
            lambda lane: _pack_lane(lane, shares, config, wave), _PLACEMENT_SCHEMA
        )

    loads = np.zeros((config.n_shards, len(DIMENSIONS)))
    max_heavy_groups = math.ceil(loads.size / config.heavy_share)
    heavy = keep(
        pack_groups(demands.filter("heavy"), 1, np.ones_like(loads), max_heavy_groups)
    )
    for shard, *load in heavy.groupBy("shard").sum(*DIMENSIONS).collect():
        loads[shard] = np.round(load, 9)
    capacity = np.maximum(_compute_fill_level(loads) - loads, 0)
    n_lanes = math.ceil(max(n_groups, 1) / config.lane_groups)
    return heavy.unionByName(
        pack_groups(
            demands.filter(~col("heavy")),
            n_lanes,
            capacity,
            _GROUPS_PER_WAVE * config.n_shards,
        )
    )


def _compute_fill_level(loads: np.ndarray) -> np.ndarray:
    """Return the per-dimension target load for shards not already above it. This is 1 unless a shard is overloaded."""
    n_shards = len(loads)
    loads_desc = -np.sort(-loads, axis=0)
    remaining_load = n_shards - (np.cumsum(loads_desc, axis=0) - loads_desc)
    return (remaining_load / np.arange(n_shards, 0, -1)[:, None]).min(axis=0)


def _join_group_shards(
    df: DataFrame, assignments: DataFrame, config: BalanceConfig
) -> DataFrame:
    """Join each row to its group's ``shard``, spreading the rows of heavy groups across tasks to avoid skew."""
    is_hot_key = col("rows") >= config.heavy_share
    # Safe to broadcast: there are at most ``n_shards / heavy_share`` hot keys.
    hot_keys = broadcast(
        assignments.filter(is_hot_key).select("digest", col("shard").alias("known"))
    )
    with_hot_shards = df.join(hot_keys, "digest", "left")
    join_key = when(col("known").isNull(), col("digest")).otherwise(
        col("draw").cast("string").cast("binary")
    )
    regular_keys = prevent_broadcast(
        assignments.filter(~is_hot_key).select(col("digest").alias("route"), "shard")
    )
    joined = with_hot_shards.withColumn("route", join_key).join(
        regular_keys, "route", "left"
    )
    return joined.select(*df.columns, coalesce("known", "shard").alias("shard"))


def _pack_lane(
    lane: pa.Table, shares: np.ndarray, config: BalanceConfig, wave: int
) -> pa.Table:
    groups = lane.drop_columns("lane").sort_by("digest")
    demands = np.column_stack([groups[name].to_numpy() for name in DIMENSIONS])
    return groups.append_column(
        "shard", pa.array(pack_vectors(demands, shares, config, wave))
    )
