"""Feature vectors per road segment and sliding window.

The work has two steps, each an aggregation that is reduced before its shuffle.

1. Every feed is reduced to the latest observation per source and window. A station that floods the feed, or an
   incident polled hundreds of times, shrinks to one row per window before it meets the network.
2. Those rows are fanned out to their segments and folded into one row per segment and window. That aggregation has
   only numbers in its buffer, so it is hashed in generated code.

The streams keep the first step as their state and run the second on every micro-batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    element_at,
    exp,
    greatest,
    lit,
    size,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    window,
    zeroifnull,
)

from lanewise.config import (
    DEFAULT_CONDITION,
    DEFAULT_SETTINGS,
    DEFAULT_VISIBILITY,
    FREE_FLOW_MPH,
    INCIDENT_TYPES,
    INCIDENTS,
    MICROS,
    NO_INCIDENT,
    READINGS,
    SEVERITY_WEIGHTS,
    WEATHER,
    WEATHER_CONDITIONS,
    FeatureSettings,
)
from lanewise.functions import times, vector
from lanewise.functions.common import lookup
from lanewise.operators import matching
from lanewise.operators.feeds import (
    condition,
    incident_point,
    require_valid,
    timed,
    filter_valid_rows,
)
from lanewise.operators.frames import (
    repartition_for_fan_out,
    max_per_key,
    prevent_broadcast,
    union_all,
    with_expensive_column,
)
from lanewise.operators.network import Network
from lanewise.sources.archives import Feeds

# Per feed, the columns that identify a source, and those whose greatest tuple is its latest observation. Among
# incidents with the same place and labels the youngest scores highest, so they count as one source.
SOURCE_KEYS = {
    READINGS: ["station_id"],
    INCIDENTS: ["latitude", "longitude", "event_type", "severity"],
    WEATHER: ["name"],
}
RECENCY_ORDER = {
    READINGS: ["event_time", "average_speed"],
    INCIDENTS: ["event_time"],
    WEATHER: ["event_time", "condition", "visibility"],
}
# Of the terms of one segment and window with the same station or incident type, only that of the greatest rank counts.
TERM_ORDER = ["event_time", "average_speed", "score", "condition", "visibility"]
_SEGMENT_SIZE_COLUMNS = ["length", "total_weight"]
_SEGMENT_WINDOW_KEY = ["segment_id", "window_end"]


def sliding_window(instant: Column, settings: FeatureSettings) -> Column:
    """The half-open windows that hold a timestamp. They start at multiples of the period."""
    return window(
        instant, f"{settings.window_size} seconds", f"{settings.window_period} seconds"
    )


def assign_sliding_windows(rows: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Each row once per window that holds its ``event_time``, labelled by ``window_end`` in epoch seconds."""
    windowed = rows.withColumn(
        "window", sliding_window(timestamp_seconds("event_time"), settings)
    )
    return windowed.withColumn("window_end", unix_seconds("window.end")).drop("window")


def select_observations(valid: DataFrame, feed: str, *carry: str) -> DataFrame:
    """The few columns of a feed's valid rows that features depend on, and any to ``carry``."""
    derived = {
        READINGS: {},
        INCIDENTS: incident_point(),
        WEATHER: {"condition": condition()},
    }[feed]
    return valid.withColumns(derived).select(
        *SOURCE_KEYS[feed], *RECENCY_ORDER[feed], *carry
    )


def get_latest_per_source(windowed: DataFrame, feed: str) -> DataFrame:
    """The latest of the windowed observations of each source."""
    return max_per_key(
        windowed, [*SOURCE_KEYS[feed], "window_end"], RECENCY_ORDER[feed]
    )


def get_latest_observations(
    rows: DataFrame, feed: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per source and window, the latest valid row of a feed."""
    return get_latest_per_source(
        assign_sliding_windows(
            select_observations(filter_valid_rows(rows, feed), feed), settings
        ),
        feed,
    )


def _compute_station_terms(latest: DataFrame, network: Network) -> DataFrame:
    """Per station of a segment, the miles it measured and the hours they take. Both are null without a speed."""
    speed = when(col("average_speed") > 0, col("average_speed"))
    return matching.match_readings_to_segments(
        latest, network, _SEGMENT_SIZE_COLUMNS
    ).select(
        *_SEGMENT_WINDOW_KEY,
        *_SEGMENT_SIZE_COLUMNS,
        *SOURCE_KEYS[READINGS],
        *RECENCY_ORDER[READINGS],
        when(speed.isNotNull(), col("weight")).alias("measured_miles"),
        (col("weight") / speed).alias("measured_hours"),
    )


def _harmonic_speed() -> Column:
    """Aggregates station terms to length over travel time. The miles that nobody measured are free-flowing."""
    remainder = F.max("total_weight") - zeroifnull(F.sum("measured_miles"))
    # When every station reported, all that remains is the noise of adding the same weights in another order.
    unmeasured_miles = when(
        remainder > 1e-13 * F.max("total_weight"), remainder
    ).otherwise(0.0)
    return try_divide(
        F.max("length"),
        zeroifnull(F.sum("measured_hours")) + unmeasured_miles / FREE_FLOW_MPH,
    )


def severity_weight(severity: Column) -> Column:
    """What a severity label multiplies a score by; null for an unknown label."""
    return lookup(SEVERITY_WEIGHTS, severity)


def incident_score(
    age: Column, miles: Column, severity: Column, settings: FeatureSettings
) -> Column:
    """The severity's weight times the sum of a decay over age and a decay over distance."""
    decays = exp(-age / settings.age_decay) + exp(
        -miles / settings.distance_decay_miles
    )
    return severity_weight(severity) * decays


def _score_incidents(
    latest: DataFrame, network: Network, settings: FeatureSettings
) -> DataFrame:
    near = matching.match_incidents_to_segments(
        repartition_for_fan_out(latest),
        network,
        settings.radius_miles,
        _SEGMENT_SIZE_COLUMNS,
    )
    score = incident_score(
        col("window_end") - col("event_time"), col("miles"), col("severity"), settings
    )
    return near.select(
        *_SEGMENT_WINDOW_KEY, *_SEGMENT_SIZE_COLUMNS, "event_type", score.alias("score")
    )


def _worst_incident_agg() -> Column:
    """Aggregates scored incidents to the greatest ``struct<score, event_type>``, through one maximum per type."""
    best_scores = {
        label: F.max(when(col("event_type") == label, col("score")))
        for label in INCIDENT_TYPES
    }
    return greatest(
        *[
            struct(score.alias("score"), lit(label).alias("event_type"))
            for label, score in best_scores.items()
        ]
    )


def compute_segment_speed(
    readings: DataFrame, network: Network, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """``segment_id, window_end, speed, n_measured`` for every window in which a listed station reported."""
    return compute_speed_from_latest(
        get_latest_observations(readings, READINGS, settings), network
    )


def compute_speed_from_latest(latest: DataFrame, network: Network) -> DataFrame:
    """:func:`segment_speed` from each station's latest reading per window."""
    per_window = _compute_station_terms(latest, network).groupBy(_SEGMENT_WINDOW_KEY)
    return per_window.agg(
        _harmonic_speed().alias("speed"), count("measured_hours").alias("n_measured")
    )


def impute_stations(
    readings: DataFrame, network: Network, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The speed that :func:`segment_speed` uses for each listed station, and whether it was ``imputed``."""
    latest = get_latest_observations(readings, READINGS, settings)
    windows = (
        matching.match_readings_to_segments(latest, network)
        .select(_SEGMENT_WINDOW_KEY)
        .distinct()
    )
    listed = network.join(
        windows,
        network.stations.select("segment_id", "station_id", "weight"),
        ["segment_id"],
    )
    measured = coalesce(col("average_speed") > 0, lit(False))
    return listed.join(
        prevent_broadcast(latest), ["station_id", "window_end"], "left"
    ).select(
        *_SEGMENT_WINDOW_KEY,
        "station_id",
        "weight",
        when(measured, col("average_speed")).otherwise(FREE_FLOW_MPH).alias("speed"),
        (~measured).alias("imputed"),
    )


def get_latest_weather(
    reports: DataFrame, network: Network, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """``segment_id, window_end, dt, condition, visibility`` for every window with a report from the segment's city."""
    latest = get_latest_observations(reports, WEATHER, settings)
    return matching.weather_to_segments(
        repartition_for_fan_out(latest), network, spread_by=["window_end"]
    ).select(
        *_SEGMENT_WINDOW_KEY,
        col("event_time").alias("dt"),
        "condition",
        coalesce("visibility", lit(DEFAULT_VISIBILITY)).alias("visibility"),
    )


def get_worst_incident(
    incidents: DataFrame, network: Network, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """``segment_id, window_end, event_type, score`` for every window in which an incident was created nearby."""
    scored = _score_incidents(
        get_latest_observations(incidents, INCIDENTS, settings), network, settings
    )
    worst = scored.groupBy(_SEGMENT_WINDOW_KEY).agg(
        _worst_incident_agg().alias("worst")
    )
    return worst.select(*_SEGMENT_WINDOW_KEY, "worst.event_type", "worst.score")


def calendar_features(instant: Column) -> list[Column]:
    """The local ``weekday`` and ``hour`` of an epoch second."""
    return [
        times.local_weekday(instant).alias("weekday"),
        times.local_hour(instant).alias("hour"),
    ]


def _condition_code(label: Column) -> Column:
    return array_position(lit(list(WEATHER_CONDITIONS)), label).cast("int")


def compute_segment_terms(
    latest: Feeds, network: Network, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """What each feed's latest observations contribute to each segment and window that they reach."""
    coded = repartition_for_fan_out(latest[WEATHER]).withColumn(
        "condition_code", _condition_code(col("condition"))
    )
    weather = matching.weather_to_segments(
        coded, network, _SEGMENT_SIZE_COLUMNS, spread_by=["window_end"]
    )
    return union_all(
        [
            _compute_station_terms(latest[READINGS], network),
            _score_incidents(latest[INCIDENTS], network, settings),
            weather.select(
                *_SEGMENT_WINDOW_KEY,
                *_SEGMENT_SIZE_COLUMNS,
                *RECENCY_ORDER[WEATHER],
                "condition_code",
            ),
        ]
    )


def aggregate_terms(terms: DataFrame, *carry: str) -> DataFrame:
    """One column per block of the vector for each segment and window, from its :func:`segment_terms`."""
    # A segment has one city, so a group holds at most one weather row and the two maxima both come from it.
    merged = terms.groupBy(*_SEGMENT_WINDOW_KEY, *carry).agg(
        _harmonic_speed().alias("speed"),
        _worst_incident_agg().alias("worst"),
        F.max("condition_code").alias("condition_code"),
        F.max("visibility").alias("visibility"),
    )
    any_incident = col("worst.score").isNotNull()
    code = coalesce("condition_code", _condition_code(lit(DEFAULT_CONDITION)))
    return merged.select(
        *_SEGMENT_WINDOW_KEY,
        *carry,
        when(any_incident, col("worst.event_type"))
        .otherwise(NO_INCIDENT)
        .alias("incident_type"),
        zeroifnull("worst.score").alias("incident_score"),
        "speed",
        element_at(lit(list(WEATHER_CONDITIONS)), code).alias("condition"),
        coalesce("visibility", lit(DEFAULT_VISIBILITY)).alias("visibility"),
        *calendar_features(col("window_end")),
    )


def assemble_features(named: DataFrame, version: int, *carry: str) -> DataFrame:
    """Named features as stored feature rows, published at their window's end."""
    return with_expensive_column(named, "coefficients", vector.encode()).select(
        "segment_id",
        col("window_end").alias("timestamp"),
        "coefficients",
        lit(version).cast("long").alias("metadata_version"),
        (col("window_end") * MICROS).alias("publish_time"),
        *carry,
    )


def build_features_from_latest(
    latest: Feeds, network: Network, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Feature rows from each feed's latest observations per source and window."""
    return assemble_features(
        aggregate_terms(compute_segment_terms(latest, network, settings)),
        network.version,
    )


def build_segment_features(
    feeds: Feeds,
    network: Network,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Feature rows from the three feeds. Invalid feed rows are dropped, or fail the job if it is ``strict``."""
    if strict:
        require_valid(feeds)
    latest = {
        feed: get_latest_observations(rows, feed, settings)
        for feed, rows in feeds.items()
    }
    return build_features_from_latest(latest, network, settings)


def decode_features(features: DataFrame) -> DataFrame:
    """Full-length feature rows with one named column per block. A block that is not one-hot gives null."""
    blocks = [
        vector.decode(block.column).alias(block.column)
        for block in vector.VECTOR_LAYOUT
    ]
    whole = features.filter(size("coefficients") == vector.VECTOR_SIZE)
    return whole.select("segment_id", "timestamp", "metadata_version", *blocks)


def count_feed_coverage(
    feeds: Feeds, network: Network, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """How many rows of each feed, and how many stations, stand behind each segment and window."""

    def counted(feed: str, total: str, **source: Column) -> DataFrame:
        rows = (
            timed(feeds[feed], feed).withColumns(source).select(*source, "event_time")
        )
        return (
            assign_sliding_windows(rows, settings)
            .groupBy(*source, "window_end")
            .agg(count("*").alias(total))
        )

    readings = counted(READINGS, "n_readings", station_id=col("station_id")).withColumn(
        "n_stations", lit(1)
    )
    weather = counted(WEATHER, "n_weather", name=col("name"))
    incidents = counted(INCIDENTS, "n_incidents", **incident_point())
    matched = union_all(
        [
            matching.match_readings_to_segments(readings, network),
            matching.weather_to_segments(
                repartition_for_fan_out(weather), network, spread_by=["window_end"]
            ),
            matching.match_incidents_to_segments(
                repartition_for_fan_out(incidents), network, settings.radius_miles
            ),
        ]
    )
    totals = ("n_readings", "n_stations", "n_weather", "n_incidents")
    return matched.groupBy(_SEGMENT_WINDOW_KEY).agg(
        *[zeroifnull(F.sum(total)).alias(total) for total in totals]
    )
