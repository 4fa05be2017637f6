"""Global ordering of a DataFrame without moving all rows to a single partition.

Rows are range-partitioned and sorted, so even a heavily skewed key is spread out by the subsequent sort keys. A row's
global position is its position within its partition plus the total size of all preceding partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lanewise.session import get_parallelism
from lanewise.sources.workspace import Materializer

# Caps the table of partition sizes, which is summed in a single task and then broadcast.
MAX_RANGES = 2**19
# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33


def range_partition_and_sort(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Range-partition and sort ``df``, keeping roughly its partition count, and add the partition id as ``range``."""
    n_partitions = min(
        max(df.rdd.getNumPartitions(), get_parallelism(df.sparkSession)), MAX_RANGES
    )
    sorted_df = df.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.withColumn("range", spark_partition_id())


def with_range_starts(
    materialized: DataFrame, size: Column, keep: Materializer
) -> DataFrame:
    """Replace ``range`` with ``range_start``, the sum of ``size`` over all preceding partitions.

    The input must be the materialized output of :func:`range_partition_and_sort`.
    """
    partition_sizes = materialized.groupBy("range").agg(F.sum(size).alias("size"))
    offset = F.sum("size").over(Window.orderBy("range")) - col("size")
    return materialized.join(
        broadcast(keep(partition_sizes.select("range", offset.alias("range_start")))),
        "range",
    ).drop("range")


def with_global_position(
    df: DataFrame, keep: Materializer, *sort_keys: Column | str
) -> DataFrame:
    """Add a consecutive, zero-based ``position`` in sort order. Rows are materialized so that positions are stable."""
    materialized = keep(
        range_partition_and_sort(df, *sort_keys).withColumn(
            "position", monotonically_increasing_id() % 2**_ROW_BITS
        )
    )
    with_offsets = with_range_starts(materialized, lit(1), keep)
    return with_offsets.withColumn(
        "position", col("range_start") + col("position")
    ).drop("range_start")
