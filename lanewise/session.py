"""Spark session configuration, task sizing and concurrent execution of independent steps."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Sketch and percentile aggregates have a few thousand groups per task; avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # These tables compress about 100x, so even a file of a few megabytes should be split across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # HotSpot does not JIT-compile methods above this size, so have Spark split the generated code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep the last value when a feed's JSON contains duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target row count per sort or aggregation task. For feature rows, this is about 130 MB in memory.
ROWS_PER_TASK = 250_000
# Maximum number of table partitions that one task can write to concurrently.
MAX_OPEN_FILES = 32

# Contexts in different threads can exit in any order, so they share one stack of previous values per session and key.
_PREVIOUS_CONF_VALUES: dict[tuple[SparkSession, str], list[str | None]] = {}
_CONF_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("lanewise").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target parallelism. The current core count alone may be too low under dynamic allocation."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. The original value is restored when the last override exits."""
    with _CONF_LOCK:
        previous_values = _PREVIOUS_CONF_VALUES.setdefault((spark, key), [])
        previous_values.append(spark.conf.get(key, None))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            if (previous_value := previous_values.pop()) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)
            if not previous_values:
                del _PREVIOUS_CONF_VALUES[spark, key]


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores and limits each task to about :data:`ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


@contextmanager
def sized_for(
    spark: SparkSession, n_rows: int, shuffles: bool = True
) -> Iterator[None]:
    """Temporarily size scans, and optionally adaptive ``shuffles``, for ``n_rows`` using :func:`estimate_task_count`.

    Spark sizes tasks by compressed bytes, which are a poor estimate of the decoded rows' memory footprint.
    """
    n_tasks = estimate_task_count(spark, n_rows)
    settings = {"spark.sql.files.minPartitionNum": n_tasks}
    if shuffles:
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = max(
            n_tasks, get_parallelism(spark)
        )
        settings["spark.sql.adaptive.coalescePartitions.minPartitionNum"] = n_tasks
    with ExitStack() as stack:
        if n_tasks > spark.sparkContext.defaultParallelism:
            for key, value in settings.items():
                stack.enter_context(session_setting(spark, key, str(value)))
        yield


def split_into_small_tasks(df: DataFrame) -> DataFrame:
    """Repartition to about :data:`ROWS_PER_TASK` rows per task before an aggregation that buffers distinct rows.

    No setting splits a scan below a Parquet row group, which can hold millions of rows. This function counts the rows
    per partition, without reading any columns, and shuffles only if a partition is well above the target size.
    """
    max_task_rows, n_rows = (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return (
        df.repartition(estimate_task_count(df.sparkSession, n_rows), *df.columns)
        if exceeds_task_capacity(max_task_rows)
        else df
    )


def exceeds_task_capacity(n_rows: int | None) -> bool:
    """Return whether ``n_rows`` is over twice the per-task target. A smaller excess does not justify a shuffle."""
    return (n_rows or 0) > 2 * ROWS_PER_TASK


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let each task keep one file open per output partition instead of sorting its rows first.

    A task that reaches :data:`MAX_OPEN_FILES` partitions sorts its remaining rows; see :func:`repartition_for_write`.
    """
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )


def repartition_for_write(
    df: DataFrame, partition_column: str, *spread_by: str
) -> DataFrame:
    """Repartition to avoid large sorts under :func:`use_concurrent_writers`, regardless of partition cardinality.

    Scans ``partition_column`` first, and shuffles into ranges of about :data:`ROWS_PER_TASK` rows only if an oversized
    task would reach the open file limit. The ``spread_by`` columns split partition values that exceed that row count.
    """
    file_counts_df = df.groupBy(
        spark_partition_id().alias("task"), partition_column
    ).count()
    task_stats_df = file_counts_df.groupBy("task").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_files")
    )
    n_rows_to_sort = when(col("n_files") >= MAX_OPEN_FILES, col("n_rows"))
    max_rows_to_sort, n_rows = task_stats_df.agg(
        F.max(n_rows_to_sort), F.sum("n_rows")
    ).first()
    if not exceeds_task_capacity(max_rows_to_sort):
        return df
    return df.repartitionByRange(
        estimate_task_count(df.sparkSession, n_rows), partition_column, *spread_by
    )


def build_size_limited_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that caps rows per file so each file fits in one task, regardless of compression ratio."""
    return df.write.option("maxRecordsPerFile", ROWS_PER_TASK)


def run_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``step`` concurrently for a few independent items, so small feeds are not blocked by the large one."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(step), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
