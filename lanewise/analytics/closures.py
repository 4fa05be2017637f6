"""Planned and reported road closures, from the schedules and roads nested in incident snapshots."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    timestamp_seconds,
    transform,
    unix_date,
    weekday,
    when,
)

from lanewise.analytics.incidents import ACTIVE, ARRIVAL_ORDER, drop_null_ids
from lanewise.config import DAY, HOUR
from lanewise.functions import times
from lanewise.operators.frames import with_expensive_column

POLL_SECONDS = 600
UNKNOWN_DIRECTION = "UNKNOWN"


def build_closure_calendar(snapshots: DataFrame, year: int, month: int) -> DataFrame:
    """Return ``id, starts_at, ends_at`` for closures planned in a local month, from each incident's latest snapshot."""
    first_day = lit(date(year, month, 1))
    last_day = lit(date(year, month, calendar.monthrange(year, month)[1]))
    latest_schedule = max_by("schedule", struct(*ARRIVAL_ORDER))
    schedules = (
        drop_null_ids(snapshots).groupBy("id").agg(latest_schedule.alias("schedule"))
    )
    closures = _expand_recurring_schedules(schedules, first_day, last_day).unionByName(
        _expand_one_off_intervals(schedules, first_day, last_day)
    )
    timestamp_cols = [
        timestamp_seconds(name).alias(name) for name in ("starts_at", "ends_at")
    ]
    return closures.select("id", *timestamp_cols).distinct()


def _expand_recurring_schedules(
    schedules: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    rules = schedules.select(
        "id", "schedule.exceptions", inline("schedule.recurring_schedules")
    )
    parsed_rule = struct(
        times.parse_iso_date(col("start_date")).alias("since"),
        when(col("end_date").isNull(), last_day)
        .otherwise(times.parse_iso_date(col("end_date")))
        .alias("until"),
        times.parse_clock_time(coalesce("daily_start_time", lit("00:00"))).alias(
            "opens"
        ),
        times.parse_clock_time(coalesce("daily_end_time", lit("00:00"))).alias(
            "closes"
        ),
    )
    valid_rules = with_expensive_column(rules, "rule", parsed_rule).select(
        "id", "exceptions", "days", "rule.*"
    )
    valid_rules = valid_rules.dropna(subset=["since", "until", "opens", "closes"])
    start_day = unix_date(greatest("since", first_day))
    end_day = unix_date(least("until", last_day))
    rule_days = valid_rules.withColumn(
        "number", explode(when(start_day <= end_day, sequence(start_day, end_day)))
    )

    day = date_from_unix_date("number")
    start_time = col("opens")
    end_time = col("closes")
    is_daily = col("days").isNull() | (size("days") == 0)
    matches_weekday = array_contains("days", (weekday(day) + 1).cast("string"))
    is_exception = array_contains("exceptions", day.cast("string")).eqNullSafe(True)
    overnight_offset = when(end_time <= start_time, DAY).otherwise(0)
    return rule_days.filter((is_daily | matches_weekday) & ~is_exception).select(
        "id",
        times.from_wall_clock(times.midnight(day) + start_time).alias("starts_at"),
        times.from_wall_clock(times.midnight(day) + end_time + overnight_offset).alias(
            "ends_at"
        ),
    )


def _expand_one_off_intervals(
    schedules: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    intervals = schedules.select("id", explode("schedule.intervals").alias("interval"))
    bounds = transform(split("interval", "/"), lambda text: times.incident_time(text))
    start, end = get("ends", 0), get("ends", 1)
    return (
        with_expensive_column(intervals, "ends", bounds)
        .filter(
            (size("ends") == 2)
            & (end > start)
            & times.local_date(start).between(first_day, last_day)
        )
        .select("id", start.alias("starts_at"), end.alias("ends_at"))
    )


def lane_closure_hours(snapshots: DataFrame) -> DataFrame:
    """Sum lane-hours lost per road, direction and local day, counting ten minutes per poll of an active incident."""
    active_snapshots = drop_null_ids(snapshots).filter(col("status") == ACTIVE)
    # Zip the three required fields instead of exploding the whole struct, so the scan can prune nested columns.
    pruned_roads = arrays_zip("roads.name", "roads.direction", "roads.lanes_closed")
    roads = active_snapshots.select(
        "id",
        times.round_down(times.publish_seconds(), POLL_SECONDS).alias("poll"),
        inline(pruned_roads).alias("road", "direction", "lanes"),
    )
    polls = (
        roads.filter(col("road").isNotNull() & (col("lanes") > 0))
        .fillna({"direction": UNKNOWN_DIRECTION})
        .groupBy("id", "poll", "road", "direction")
        .agg(F.max("lanes").alias("lanes"))
    )
    return polls.groupBy(
        "road", "direction", times.local_date(col("poll")).alias("day")
    ).agg(
        (F.sum("lanes") / (HOUR // POLL_SECONDS)).alias("lane_hours"),
        F.max("lanes").alias("max_closed"),
        count_distinct("id").alias("n_incidents"),
    )
