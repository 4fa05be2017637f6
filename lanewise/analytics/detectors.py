"""Health and traffic statistics of detector stations.

Readings can be heavily skewed by station id. Every analysis therefore aggregates to five-minute slots or
deduplicates before any per-station sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from lanewise.config import FREE_FLOW_MPH, HOUR, READINGS, SLOT
from lanewise.functions import times
from lanewise.functions.common import is_plausible_speed
from lanewise.operators.feeds import filter_station_readings, timed
from lanewise.operators.frames import max_per_key, union_all
from lanewise.operators.network import Network
from lanewise.operators.series import assign_run_ids
from lanewise.sources.workspace import materialize

MAINLINE = "ML"
_SLOTS_PER_HOUR = HOUR // SLOT
_STATION_SLOT_KEYS = ["station_id", "slot"]
_ROAD_KEYS = ["district", "freeway", "direction"]


def _readings_with_slot(readings: DataFrame, keep: Column | None = None) -> DataFrame:
    return filter_station_readings(readings, keep).withColumn(
        "slot", times.round_down(col("event_time"), SLOT)
    )


def station_health(readings: DataFrame, network: Network) -> DataFrame:
    """Compute completeness and data quality metrics per station and local day.

    Includes days on which a station has no readings, and listed stations with no readings at all.
    """
    speed = col("average_speed")
    slot_stats = (
        _readings_with_slot(readings)
        .groupBy(_STATION_SLOT_KEYS)
        .agg(
            count("*").alias("n_rows"),
            (F.min(speed) != F.max(speed)).alias("conflict"),
            count_if(speed.isNull() | ~is_plausible_speed(speed)).alias("n_bad_speed"),
            F.sum(col("percentage_observed").cast("double")).alias("observed"),
            count("percentage_observed").alias("n_observed"),
        )
    )
    count_exprs = {
        "n_rows": F.sum("n_rows"),
        "n_slots": count("*"),
        "n_conflicts": count_if("conflict"),
        "n_bad_speed": F.sum("n_bad_speed"),
    }
    daily_stats = slot_stats.groupBy(
        "station_id", times.local_date(col("slot")).alias("day")
    ).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        try_divide(F.sum("observed"), F.sum("n_observed")).alias("mean_observed"),
    )
    daily_stats = materialize(daily_stats, "station-days")

    station_refs = union_all(
        [
            daily_stats.select("station_id"),
            network.stations.select("station_id", "segment_id"),
        ]
    )
    stations = station_refs.groupBy("station_id").agg(
        (count("segment_id") > 0).alias("listed")
    )
    with_calendar = stations.withColumn(
        "calendar", daily_stats.agg(collect_set("day")).scalar()
    )
    expected_days = with_calendar.select(
        "station_id", explode("calendar").alias("day"), "listed"
    )
    return expected_days.join(daily_stats, ["station_id", "day"], "left").fillna(
        0, subset=list(count_exprs)
    )


def stuck_detectors(readings: DataFrame, min_slots: int = _SLOTS_PER_HOUR) -> DataFrame:
    """Find runs of at least ``min_slots`` consecutive slots in which a station reports the same speed and flow."""
    value_cols = ["average_speed", "total_flow"]
    positive_readings = _readings_with_slot(
        readings, (col("average_speed") > 0) & (col("total_flow") > 0)
    )
    runs = assign_run_ids(
        max_per_key(positive_readings, _STATION_SLOT_KEYS, value_cols),
        ["station_id"],
        "slot",
        same=value_cols,
    )
    run_stats = runs.groupBy("station_id", "run").agg(
        timestamp_seconds(F.min("slot")).alias("first_slot"),
        timestamp_seconds(F.max("slot")).alias("last_slot"),
        count("*").alias("n_slots"),
        *[F.max(name).alias(name) for name in value_cols],
    )
    return run_stats.filter(col("n_slots") >= min_slots).drop("run")


def fill_speed_gaps(readings: DataFrame, max_gap_seconds: int = HOUR) -> DataFrame:
    """Return each station's speed per slot, interpolating between measured slots up to ``max_gap_seconds`` apart."""
    valid_readings = _readings_with_slot(
        readings, is_plausible_speed(col("average_speed"))
    )
    slot_speeds = valid_readings.groupBy(_STATION_SLOT_KEYS).agg(
        F.max("average_speed").alias("speed")
    )
    window = Window.partitionBy("station_id").orderBy("slot")
    intervals = slot_speeds.withColumns(
        {
            "gap": lead("slot").over(window) - col("slot"),
            "rise": lead("speed").over(window) - col("speed"),
        }
    )
    last_offset = when(col("gap") <= max_gap_seconds, col("gap") - SLOT).otherwise(0)
    offset = col("offset")
    is_filled = col("offset") > 0
    return intervals.withColumn(
        "offset", explode(sequence(lit(0), last_offset, lit(SLOT)))
    ).select(
        "station_id",
        timestamp_seconds(col("slot") + offset).alias("slot"),
        (
            col("speed")
            + when(is_filled, col("rise") * offset / col("gap")).otherwise(0.0)
        ).alias("speed"),
        is_filled.alias("filled"),
    )


def peak_hour_flow(readings: DataFrame) -> DataFrame:
    """Return the busiest rolling hour with no missing slots, and its peak hour factor, per station and local day."""
    flows = (
        _readings_with_slot(readings, col("total_flow") >= 0)
        .groupBy(_STATION_SLOT_KEYS)
        .agg(F.max("total_flow").alias("flow"))
    )
    hour_window = (
        Window.partitionBy("station_id").orderBy("slot").rangeBetween(0, HOUR - SLOT)
    )
    rolling_hours = flows.select(
        "station_id",
        times.local_date(col("slot")).alias("day"),
        (-col("slot")).alias("earliness"),
        count("*").over(hour_window).alias("n_slots"),
        F.sum("flow").over(hour_window).alias("vehicles"),
        F.max("flow").over(hour_window).alias("peak_flow"),
    )
    complete_hours = rolling_hours.filter(col("n_slots") == _SLOTS_PER_HOUR)
    return max_per_key(
        complete_hours, ["station_id", "day"], ["vehicles", "earliness", "peak_flow"]
    ).select(
        "station_id",
        "day",
        timestamp_seconds(-col("earliness")).alias("hour_start"),
        "vehicles",
        try_divide("vehicles", _SLOTS_PER_HOUR * col("peak_flow")).alias("peak_factor"),
    )


def lane_usage(readings: DataFrame) -> DataFrame:
    """Compute observed vehicle count, traffic share and flow-weighted speed per station and lane (1-based)."""
    deduplicated = (
        filter_station_readings(readings)
        .select("station_id", "event_time", "lanes")
        .distinct()
    )
    lanes = deduplicated.select(
        "station_id", posexplode("lanes").alias("index", "values")
    ).select("*", "values.*")
    speed = when(col("average_speed") > 0, col("average_speed"))
    totals = (
        lanes.filter(col("observed") & (col("flow") > 0))
        .groupBy("station_id", (col("index") + 1).alias("lane"))
        .agg(
            count("*").alias("n_readings"),
            F.sum("flow").alias("vehicles"),
            (
                F.sum(speed * col("flow")) / F.sum(when(speed.isNotNull(), col("flow")))
            ).alias("mean_speed"),
        )
    )
    share = col("vehicles") / F.sum("vehicles").over(Window.partitionBy("station_id"))
    return totals.select(
        "station_id",
        "lane",
        "n_readings",
        "vehicles",
        share.alias("share"),
        "mean_speed",
    )


def freeway_delay_rollup(readings: DataFrame) -> DataFrame:
    """Roll up mainline vehicle-miles, vehicle-hours and delay per local day.

    Totals are reported at the direction, freeway, district and network levels.
    """
    measures = ["total_flow", "average_speed", "station_length"]
    is_valid = col("lane_type") == MAINLINE
    for name in measures:
        is_valid &= col(name) > 0
    mainline = _readings_with_slot(readings.dropna(subset=_ROAD_KEYS), is_valid)
    latest_readings = max_per_key(
        mainline, _STATION_SLOT_KEYS, ["event_time", *measures, *_ROAD_KEYS]
    )

    miles = col("total_flow") * col("station_length")
    hours = miles / col("average_speed")
    metrics = {
        "n_readings": lit(1),
        "vehicle_miles": miles,
        "vehicle_hours": hours,
        "delay_hours": when(
            col("average_speed") < FREE_FLOW_MPH, hours - miles / FREE_FLOW_MPH
        ).otherwise(0.0),
    }
    # Pre-aggregate at the finest grain so that the grouping sets expand aggregated rows instead of raw readings.
    direction_totals = latest_readings.groupBy(
        times.local_date(col("event_time")).alias("day"), *_ROAD_KEYS
    ).agg(*[F.sum(expr).alias(name) for name, expr in metrics.items()])
    grouping_sets = [
        ["day", *_ROAD_KEYS[:depth]] for depth in range(len(_ROAD_KEYS) + 1)
    ]
    totals = direction_totals.groupingSets(grouping_sets, "day", *_ROAD_KEYS).agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    level = coalesce(
        *[when(col(name).isNotNull(), name) for name in reversed(_ROAD_KEYS)],
        lit("network"),
    )
    return totals.select("day", level.alias("level"), *_ROAD_KEYS, *metrics)


def speed_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile speeds per freeway direction and local hour.

    The relative rank error is ``1 / accuracy``.
    """
    valid_readings = timed(
        readings.dropna(subset=_ROAD_KEYS).filter(
            is_plausible_speed(col("average_speed"))
        ),
        READINGS,
    )
    percentiles = (15, 50, 85)
    hourly_stats = valid_readings.groupBy(
        *_ROAD_KEYS, times.local_hour(col("event_time")).alias("hour")
    ).agg(
        count("*").alias("n"),
        percentile_approx(
            "average_speed", [p / 100 for p in percentiles], accuracy
        ).alias("speeds"),
    )
    percentile_cols = {
        f"p{p}": get("speeds", index) for index, p in enumerate(percentiles)
    }
    return hourly_stats.withColumns(percentile_cols).drop("speeds")


def fit_speed_occupancy(readings: DataFrame, min_points: int = 30) -> DataFrame:
    """Fit a least-squares regression of speed on occupancy per station. The intercept is the free-flow speed."""
    speed = col("average_speed")
    occupancy = col("average_occupancy")
    valid_readings = filter_station_readings(
        readings, is_plausible_speed(speed) & (occupancy > 0) & (occupancy <= 1)
    )
    points = valid_readings.select(
        "station_id", "event_time", occupancy, speed
    ).distinct()
    fits = points.groupBy("station_id").agg(
        count("*").alias("n"),
        ((F.min(speed) < F.max(speed)) & (F.min(occupancy) < F.max(occupancy))).alias(
            "varies"
        ),
        regr_intercept(speed, occupancy).alias("free_flow_speed"),
        regr_slope(speed, occupancy).alias("slope"),
        regr_r2(speed, occupancy).alias("r2"),
    )
    return fits.filter((col("n") >= min_points) & col("varies")).drop("varies")
