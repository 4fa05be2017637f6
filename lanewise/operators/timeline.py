"""Archive replay: map schedule ticks to time slices and select the archived rows in each slice."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from lanewise.config import MICROS
from lanewise.functions.times import utc_date
from lanewise.operators.frames import get_broadcast_threshold, salted_join

# A slice overlaps at most two buckets, and each resulting row takes five longs plus a header.
_BYTES_PER_SLICE = 2 * 56
# Slices in the same width class differ in width by less than this factor.
_WIDTH_CLASS_RATIO = 4.0


def rescale_timeline(ticks: DataFrame) -> DataFrame:
    """Add each tick's corresponding archive time, ``simulated_time``, and the ``phase`` of its run."""
    elapsed = unix_micros("tick") - unix_micros("real_start")
    simulated_time = timestamp_micros(
        unix_micros("simulation_start") + elapsed * col("speed")
    )
    phase = (
        when(simulated_time < col("simulation_start"), "before")
        .when(simulated_time >= col("simulation_end"), "after")
        .otherwise("active")
    )
    return ticks.withColumns({"simulated_time": simulated_time, "phase": phase})


def strip_envelope(df: DataFrame, payload_schema: StructType, *keep: str) -> DataFrame:
    """Select the original message payload from archived rows, plus any columns to ``keep``."""
    return df.select(*payload_schema.names, *keep)


def get_run_status(ticks: DataFrame) -> DataFrame:
    """Return ``run_name, finished``. Once a tick reaches a run's end, it is finished and its schedule can be paused."""
    return (
        rescale_timeline(ticks)
        .groupBy("run_name")
        .agg(bool_or(col("phase") == "after").alias("finished"))
    )


def compute_tick_slices(
    ticks: DataFrame, interval: timedelta | None = None, shift: timedelta = timedelta()
) -> DataFrame:
    """Return ``tick_id, run_name, tick, slice_start, slice_end`` for active ticks, with bounds in epoch microseconds.

    A slice ends at its tick's simulated time plus ``shift``. Its width is ``interval``, or ``fetch_minutes`` if unset.
    """
    active = rescale_timeline(ticks).filter(col("phase") == "active")
    microsecond = timedelta(microseconds=1)
    end = unix_micros("simulated_time") + shift // microsecond
    width = (
        col("fetch_minutes") * 60 * MICROS
        if interval is None
        else lit(interval // microsecond)
    )
    return active.select(
        "tick_id",
        "run_name",
        "tick",
        (end - width).alias("slice_start"),
        end.alias("slice_end"),
    )


@dataclass(frozen=True)
class Slices:
    """Output of :func:`compute_tick_slices` with its row count, time range and maximum width per width class."""

    rows: DataFrame
    count: int
    first: int
    last: int
    widths: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "Slices":
        grouped = df.groupBy(ceil(log(_WIDTH_CLASS_RATIO, _slice_width())))
        stats = grouped.agg(
            F.count("*"),
            F.min("slice_start"),
            F.max("slice_end"),
            F.max(_slice_width()),
        ).collect()
        _, counts, starts, ends, widths = zip(*stats or [(None, 0, 0, 0, 1)])
        return cls(df, sum(counts), min(starts), max(ends), tuple(sorted(widths)))

    def select(self, archive: DataFrame, include_start: bool = False) -> DataFrame:
        """Join archived rows to every slice containing their ``publish_time``, adding ``tick_id`` and ``slice_offset``.

        Unless ``include_start`` is set, both bounds are exclusive, so a row on the boundary of two adjacent slices is
        in neither. The range join runs as an equi-join on time buckets. Each width class has its own bucket width, so
        a row is compared only with nearby slices, even when other slices are much wider.
        """
        publish_time = col("publish_time")
        start = col("slice_start")
        end = col("slice_end")
        filtered = archive.filter(publish_time.between(self.first, self.last))
        if "publish_date" in archive.columns:
            date_bounds = [
                utc_date(lit(micros // MICROS)) for micros in (self.first, self.last)
            ]
            filtered = filtered.filter(col("publish_date").between(*date_bounds))

        def to_bucket(epoch_micros: Column) -> Column:
            return call_function("div", epoch_micros - self.first, col("bucket_width"))

        widths = lit(list(self.widths)).cast("array<long>")
        join_keys = ["bucket_width", "time_bucket"]
        filtered = filtered.withColumn("bucket_width", explode(widths)).withColumn(
            "time_bucket", to_bucket(publish_time)
        )
        bucket_width = F.filter(widths, lambda width: width >= _slice_width())[0].alias(
            "bucket_width"
        )
        overlapping_buckets = explode(
            sequence(to_bucket(least(start, end)), to_bucket(end))
        )
        buckets = self.rows.select("tick_id", start, end, bucket_width).withColumn(
            "time_bucket", overlapping_buckets
        )
        if self.count * _BYTES_PER_SLICE <= get_broadcast_threshold(
            archive.sparkSession
        ):
            candidates = filtered.join(broadcast(buckets), join_keys)
        else:
            candidates = salted_join(
                filtered, buckets, join_keys, archive.columns, "inner"
            )
        in_slice = (
            (publish_time >= start) if include_start else (publish_time > start)
        ) & (publish_time < end)
        return candidates.filter(in_slice).select(
            *archive.columns, "tick_id", (publish_time - start).alias("slice_offset")
        )


def _slice_width() -> Column:
    return greatest(col("slice_end") - col("slice_start"), lit(1))
