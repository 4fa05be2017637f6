"""City weather summaries and the impact of weather on traffic speed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from lanewise.config import DAY, HOUR, SLOT, WEATHER
from lanewise.functions import times, vector
from lanewise.operators.feeds import (
    condition,
    filter_station_readings,
    timed,
    filter_valid_rows,
)
from lanewise.operators.frames import max_per_key, prevent_broadcast
from lanewise.operators.matching import match_readings_to_segments
from lanewise.operators.network import Network
from lanewise.operators.series import TIME_OF_WEEK, with_time_of_week

FAIR_CONDITIONS = ("Clear", "Clouds")


def readings_asof_weather(
    readings: DataFrame, reports: DataFrame, network: Network, max_age: int = HOUR
) -> DataFrame:
    """As-of join each segment's readings to the latest weather report for its city, at most ``max_age`` seconds old.

    Each report gets a validity interval during which it is the latest. The intervals do not overlap, so the as-of join
    becomes an equi-join on city and slot that matches each reading at most once and avoids sorting the readings.
    """
    dt, day = col("dt"), col("day")
    valid_reports = filter_valid_rows(reports, WEATHER).withColumns(
        {"city": col("name"), "condition": condition()}
    )
    # The window is partitioned by city and day. Reports still valid on the next day appear in both partitions.
    next_report_time = lead(dt).over(Window.partitionBy("city", day).orderBy(dt))
    slots = sequence(times.round_down(greatest(dt, day), SLOT), "until", lit(SLOT))
    report_intervals = (
        max_per_key(valid_reports, ["city", "dt"], ["condition", "visibility"])
        .withColumn(
            "day", explode(sequence(times.round_down(dt, DAY), dt + max_age, lit(DAY)))
        )
        .withColumn("until", least(next_report_time - 1, dt + max_age, day + DAY - 1))
        .withColumn("slot", explode(when(col("until") >= day, slots)))
    )
    station_readings = filter_station_readings(readings).select(
        "station_id", "event_time", "average_speed"
    )
    segment_readings = match_readings_to_segments(
        station_readings, network, ["city"], spread_by=["event_time"]
    )
    join_condition = (
        (segment_readings["city"] == report_intervals["city"])
        & (times.round_down(col("event_time"), SLOT) == col("slot"))
        & col("event_time").between(dt, col("until"))
    )
    return segment_readings.join(
        prevent_broadcast(report_intervals), join_condition, "left"
    ).select(
        "segment_id",
        "station_id",
        timestamp_seconds("event_time").alias("event_time"),
        "average_speed",
        timestamp_seconds("dt").alias("weather_time"),
        "condition",
        "visibility",
    )


def weather_speed_impact(vectors: DataFrame) -> DataFrame:
    """Compute mean speed per condition and its ratio to the fair-weather baseline for each segment and time of week."""
    baseline_keys = ["segment_id", *TIME_OF_WEEK]
    speed_totals = (
        with_time_of_week(vectors)
        .groupBy(*baseline_keys, vector.decode("condition").alias("condition"))
        .agg(count("*").alias("n"), F.sum("speed").alias("total"))
    )
    is_fair = col("condition").isin(*FAIR_CONDITIONS)
    window = Window.partitionBy(baseline_keys)
    baseline = F.sum(when(is_fair, col("total"))).over(window) / F.sum(
        when(is_fair, col("n"))
    ).over(window)
    return (
        speed_totals.withColumn("baseline", baseline)
        .dropna(subset=["condition", "baseline"])
        .groupBy("condition")
        .agg(
            F.sum("n").alias("n_windows"),
            count_distinct("segment_id").alias("n_segments"),
            (F.sum("total") / F.sum("n")).alias("mean_speed"),
            (F.sum(col("total") / col("baseline")) / F.sum("n")).alias("speed_ratio"),
        )
    )


def city_weather_daily(reports: DataFrame) -> DataFrame:
    """Compute weather extremes and the most frequent condition per city and local day.

    Repeated polls of the same observation are deduplicated.
    """
    measures = {
        "condition": condition(),
        "temp": col("main.temp"),
        "visibility": col("visibility"),
        "wind": col("wind.speed"),
        "rain": col("rain.last_1h"),
    }
    city_reports = timed(reports.filter(col("name") != ""), WEATHER).withColumns(
        measures
    )
    deduplicated = max_per_key(
        city_reports, ["name", "dt"], ["publish_time", "message_id", *measures]
    )
    aggregations = {
        "min_temp": (F.min, "temp"),
        "max_temp": (F.max, "temp"),
        "min_visibility": (F.min, "visibility"),
        "max_wind": (F.max, "wind"),
        "max_rain": (F.max, "rain"),
    }
    per_condition = deduplicated.groupBy(
        "name", times.local_date(col("dt")).alias("day"), "condition"
    ).agg(
        count("*").alias("n"),
        *[
            agg_fn(column).alias(name)
            for name, (agg_fn, column) in aggregations.items()
        ],
    )
    most_frequent_first = when(
        col("condition").isNotNull(), struct(-col("n"), "condition")
    )
    return per_condition.groupBy("name", "day").agg(
        F.sum("n").alias("n_reports"),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()],
        F.min(most_frequent_first)["condition"].alias("usual_condition"),
    )
