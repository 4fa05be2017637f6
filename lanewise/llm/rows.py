"""Shared DataFrame helpers for corpus operators: text handling, row keys, bounded sampling and sorted partitioning."""

import pickle
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    transform,
    xxhash64,
)

from lanewise.operators.frames import prevent_broadcast
from lanewise.session import session_setting

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def row_key(*columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``columns``, to identify documents even with null or duplicate ids."""
    hashes = [xxhash64(name) for name in columns]
    return struct("doc_id", xxhash64(*hashes).alias("content"))


def join_with_defaults(
    documents: DataFrame, key: Column, lookup: DataFrame, **defaults
) -> DataFrame:
    """Left join ``documents`` to ``lookup`` on ``key``, filling nulls in the added columns from ``defaults``.

    The added columns overwrite existing columns of the same name.
    """
    packed = lookup.select("key", struct(*lookup.drop("key").columns).alias("found"))
    joined = documents.select(key.alias("key"), struct("*").alias("row")).join(
        prevent_broadcast(packed), "key", "left"
    )
    new_cols = {
        name: coalesce(col("found")[name], lit(defaults.get(name)))
        for name in lookup.drop("key").columns
    }
    original_cols = {
        name: col("row")[name] for name in documents.drop(*new_cols).columns
    }
    return joined.select(
        [value.alias(name) for name, value in (original_cols | new_cols).items()]
    )


def exclude_by_key(
    documents: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti join ``documents`` on ``key`` against the single-column DataFrame ``excluded_keys``."""
    keyed = documents.select(key.alias("key"), struct("*").alias("row"))
    return keyed.join(
        prevent_broadcast(excluded_keys.toDF("key")), "key", "left_anti"
    ).select("row.*")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the lexicographically greatest text. All rows with a null id are kept.

    If there are no duplicates, only the ids are shuffled.
    """
    with_id = documents.filter(col("doc_id").isNotNull())
    if with_id.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return documents
    packed = with_id.select(
        "doc_id", struct("text").alias("rank"), struct("*").alias("row")
    )
    deduplicated = (
        packed.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )
    return deduplicated.union(documents.filter(col("doc_id").isNull()))


def deterministic_sample(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``keys``, so the result does not depend on partitioning."""
    hash_fraction = pmod(xxhash64(*keys), lit(2**53)) / 2**53
    return (
        df.filter(hash_fraction < 2 * max_rows / max(df.count(), 1))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def hash_bucket(n_buckets: Column | str | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a bucket in ``[0, n_buckets)``. The assignment is deterministic across task retries."""
    return pmod(
        xxhash64(*keys), lit(n_buckets) if isinstance(n_buckets, int) else n_buckets
    )


def repartition_and_sort(
    df: DataFrame, key: str, *sort_cols: Column | str
) -> DataFrame:
    """Repartition and sort by ``key``, so a task can stream each group contiguously without holding it in memory."""
    return df.repartition(key).sortWithinPartitions(key, *sort_cols)


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager:
    """Write Parquet with Zstandard within this context. Token ids take about twice the space with the default codec."""
    return session_setting(spark, "spark.sql.parquet.compression.codec", "zstd")


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    """Unpickles as the wrapped value. Broadcasts use plain ``pickle``, which serializes classes only by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
