"""Backfill a streaming job by replaying archived rows in publish-time order."""

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from lanewise.config import MICROS
from lanewise.operators.frames import union_all
from lanewise.session import (
    MAX_OPEN_FILES,
    SHUFFLE_PARTITIONS_KEY,
    repartition_for_write,
    build_size_limited_writer,
    run_concurrently,
    sized_for,
    use_concurrent_writers,
)
from lanewise.sources.files import Location
from lanewise.streaming.running import (
    HEARTBEAT_SCHEMA,
    StreamConfig,
    finish,
    read_stream,
)

HEARTBEATS = "heartbeats"

# Target number of rows per state partition within one slice.
_ROWS_PER_PARTITION = 300_000
_NUM_QUANTILES = 1000

StreamingJob = Callable[
    [dict[str, DataFrame], StreamConfig], StreamingQuery | Iterable[StreamingQuery]
]


def replay(
    archives: dict[str, DataFrame],
    work_dir: str,
    job: StreamingJob,
    min_slices: int = 2,
    close_after: int | None = None,
    cuts: Sequence[int] | None = None,
) -> None:
    """Replay each archive through ``job`` as a stream of the same name, advancing all streams one slice at a time.

    Slices are publish-time ranges with roughly equal row counts, staged in ``work_dir``, which must be new. A job may
    hold an entire slice in state, so slice size depends on the core count and larger archives get more slices. The job
    restarts from its checkpoint for each slice, which keeps the feeds in sync. If a job's output depends on the slice
    boundaries, set them explicitly with ``cuts``, in epoch seconds.

    If ``close_after`` is set, the job also receives a :data:`HEARTBEATS` stream that ends that many seconds after the
    last row, closing all windows.
    """
    publish_times_df = union_all(df.select("publish_time") for df in archives.values())
    spark = publish_times_df.sparkSession
    probabilities = lit(np.arange(_NUM_QUANTILES) / _NUM_QUANTILES)
    n_rows, max_publish_time, quantiles = publish_times_df.agg(
        count("*"),
        F.max("publish_time"),
        percentile_approx("publish_time", probabilities),
    ).first()

    n_cores = spark.sparkContext.defaultParallelism
    max_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    # All state partitions are in memory at once, so having more partitions than cores does not allow larger slices.
    n_slices = max(
        min_slices,
        math.ceil(n_rows / (min(n_cores, max_partitions) * _ROWS_PER_PARTITION)),
    )
    quantile_bounds = (
        {quantiles[_NUM_QUANTILES * i // n_slices] for i in range(1, n_slices)}
        if n_rows
        else ()
    )
    bounds = sorted(quantile_bounds if cuts is None else {cut * MICROS for cut in cuts})
    # Explicit cuts or tied publish times can produce oversized slices, which are spread over more partitions.
    rows_per_slice = n_rows // (len(bounds) + 1 if cuts is None else min_slices)
    n_partitions = min(
        max(rows_per_slice // _ROWS_PER_PARTITION, n_cores), max_partitions
    )
    if close_after is not None:
        heartbeat_df = spark.range(1).select(
            lit((max_publish_time or 0) + close_after * MICROS).alias("publish_time")
        )
        archives = {**archives, HEARTBEATS: heartbeat_df.to(HEARTBEAT_SCHEMA)}

    staging_dir = Location(spark, f"{work_dir}/staged")
    input_dir = Location(spark, f"{work_dir}/inbox")

    def stage_archive(name: str) -> DataFrame:
        sliced_df = archives[name].withColumn("slice", _assign_slice_number(bounds))
        if len(bounds) + 1 >= MAX_OPEN_FILES:
            sliced_df = repartition_for_write(sliced_df, "slice", "publish_time")
        build_size_limited_writer(sliced_df).partitionBy("slice").parquet(
            (staging_dir / name).path
        )
        return read_stream(
            spark, (input_dir / name).make_folder().path, archives[name].schema
        )

    with use_concurrent_writers(spark):
        streams = run_concurrently(spark, stage_archive, archives)
    # A job may sort its input before the first shuffle, so avoid packing the staged files into too few scan tasks.
    with sized_for(spark, n_rows, shuffles=False):
        for slice_number in range(len(bounds) + 1):
            for name in archives:
                if (slice_dir := staging_dir / name / f"slice={slice_number}").exists():
                    slice_dir.move_to(input_dir / name / str(slice_number))
            finish(job(streams, build_replay_config(work_dir, n_partitions)))


def build_replay_config(
    work_dir: str, state_partitions: int | None = None
) -> StreamConfig:
    """Build the stream config for a replay that checkpoints under ``work_dir``."""
    return StreamConfig(f"{work_dir}/checkpoint", state_partitions=state_partitions)


def _assign_slice_number(bounds: list[int]) -> Column:
    """Map ``publish_time`` to a slice number using inclusive upper ``bounds``. The last slice is unbounded."""
    candidates = [
        when(col("publish_time") <= bound, slice_number)
        for slice_number, bound in enumerate(bounds)
    ]
    return coalesce(*candidates, lit(len(bounds)))
