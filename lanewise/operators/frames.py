"""Generic DataFrame helpers: deduplication by key, unions, repartitioning and skew-resistant joins."""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lanewise.session import get_parallelism
from lanewise.sources.workspace import materialize

N_SALTS = 32


def max_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the maximum tuple of the ``order_by`` columns per key (nulls lowest), plus any ``extra_aggs``.

    Unlike a ranking window, this is partially aggregated before the shuffle, so a hot key costs one row per input task.
    """
    return _reduce_per_key(rows, keys, F.max(struct(*order_by)), extra_aggs)


def min_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the minimum tuple of the ``order_by`` columns per key (nulls lowest), plus any ``extra_aggs``."""
    return _reduce_per_key(rows, keys, F.min(struct(*order_by)), extra_aggs)


def _reduce_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    struct_agg: Column,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    aggregates = [expr.alias(name) for name, expr in extra_aggs.items()]
    return (
        rows.groupBy(*keys)
        .agg(struct_agg.alias("winner"), *aggregates)
        .select(*keys, "winner.*", *extra_aggs)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_expensive_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown from re-evaluating an expensive expression."""
    return rows.withColumn(name, explode(array(expr)))


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has no more partitions than there are cores, ahead of expensive per-row work.

    Compressed text is small on disk but slow to decode. A large input has enough partitions and is not shuffled.
    """
    n_tasks = get_parallelism(rows.sparkSession)
    return rows.repartition(n_tasks) if rows.rdd.getNumPartitions() <= n_tasks else rows


def repartition_for_fan_out(rows: DataFrame) -> DataFrame:
    """Repartition distinct rows across all cores ahead of a fan-out join.

    Adaptive execution sees only their small pre-join size and would coalesce them into a few partitions.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *rows.columns)


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation, so all duplicates of a row would otherwise go to one task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema.toNullable())


def max_per_key_within_batches(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the maximum ``order_by`` per key (nulls lowest) within each Arrow batch, without a shuffle.

    Stateful streaming operators lack this partial aggregation, so all rows of a hot key would otherwise go to one task.
    """

    def select_max_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = batch.sort_by([(name, "descending") for name in order_by])
            indexed = pa.table(ranked.select(keys)).append_column(
                "row", pa.array(np.arange(len(ranked)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield ranked.take(first_indices["row_min"].combine_chunks())

    return rows.mapInArrow(select_max_rows, rows.schema.toNullable())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a join side that grows with the data is not broadcast.

    Spark would estimate its size from the underlying files, and these tables compress about 100x.
    """
    return df.hint("merge")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a shuffle join that splits each join key across :data:`N_SALTS` salts by hashing ``salt_cols``."""
    salted = rows.withColumn("salt", pmod(F.hash(*salt_cols), lit(N_SALTS)))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), lit(N_SALTS - 1))))
    return salted.join(prevent_broadcast(replicated), [*on, "salt"], how).drop("salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    row_bytes: Column,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Use a broadcast join if the lookup's total ``row_bytes`` fits the broadcast threshold, or else a salted join."""
    lookup = materialize(lookup, "lookup")
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        rows.sparkSession
    ):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, salt_cols, how)


def fan_out_join(
    rows: DataFrame, matches: DataFrame, on: str, per_part: int = 256
) -> DataFrame:
    """Run an inner join that salts each key in proportion to its ``matches``, splitting high fan-out keys across tasks.

    Adaptive execution detects skew from input size, and the input of such a key is small relative to its output.
    """
    salt_counts = matches.groupBy(on).agg(ceil(count("*") / per_part).alias("n_parts"))
    salted = matches.join(salt_counts, on).withColumn(
        "part", pmod(xxhash64(*matches.columns), "n_parts") + 1
    )
    replicated = rows.join(salt_counts, on).withColumn(
        "part", explode(sequence(lit(1), "n_parts"))
    )
    left, right = (
        df.drop("n_parts").repartition(get_parallelism(rows.sparkSession), on, "part")
        for df in (replicated, salted)
    )
    return left.join(prevent_broadcast(right), [on, "part"]).drop("part")


def join_aggregate(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to an aggregate that has one row per key.

    Adaptive execution cannot split a hot key in a join that reuses an aggregation's partitioning. Materializing the
    summary allows that, and also lets Spark broadcast the summary if it turns out to be small.
    """
    return rows.join(materialize(summary, "summary"), list(on), how)
