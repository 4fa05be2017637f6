"""Source identifiers, event time parsing and validation rules for the three feeds."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from lanewise.config import (
    INCIDENT_TYPES,
    INCIDENTS,
    MICROS,
    READINGS,
    SEVERITY_WEIGHTS,
    WEATHER,
    WEATHER_CONDITIONS,
)
from lanewise.functions import geo, times
from lanewise.functions.common import first_failed_check
from lanewise.operators.frames import union_all, with_expensive_column
from lanewise.sources.archives import Feeds

_SOURCE_COLUMNS = {READINGS: "station_id", INCIDENTS: "id", WEATHER: "name"}
_EVENT_TIMES = {
    READINGS: (times.reading_time, "time"),
    INCIDENTS: (times.incident_time, "created"),
    WEATHER: (times.epoch_time, "dt"),
}


class InvalidFeedRowError(ValueError):
    """Raised in strict mode for an invalid feed row that would otherwise be dropped."""


def source(feed: str) -> Column:
    """Return a row's source identifier (station, incident or city) as a string."""
    return col(_SOURCE_COLUMNS[feed]).cast("string")


def event_time(feed: str) -> Column:
    """Parse the event time in a row's payload to epoch seconds, or null if it is invalid."""
    parse, column = _EVENT_TIMES[feed]
    return parse(col(column))


def condition() -> Column:
    """Return the first condition listed in a weather report."""
    return get(col("weather")["main"], 0)


def incident_point() -> dict[str, Column]:
    """Return an incident's ``latitude`` and ``longitude``, both null unless its point is valid."""
    coordinates = col("geography_point.coordinates")
    is_valid = geo.is_valid_point(coordinates)
    return {
        "latitude": when(is_valid, coordinates[1]),
        "longitude": when(is_valid, coordinates[0]),
    }


def assign_event_time(df: DataFrame, feed: str) -> DataFrame:
    """Add a nullable ``event_time`` column."""
    if feed == WEATHER:
        return df.withColumn("event_time", event_time(feed))
    return with_expensive_column(df, "event_time", event_time(feed))


def timed(df: DataFrame, feed: str) -> DataFrame:
    """Add ``event_time`` and drop the rows where it is invalid."""
    return assign_event_time(df, feed).filter(col("event_time").isNotNull())


def filter_station_readings(
    readings: DataFrame, keep: Column | None = None
) -> DataFrame:
    """Return readings with a station ID and a valid time. The ``keep`` filter is applied before the time is parsed."""
    with_station = readings.filter(col("station_id").isNotNull())
    return timed(with_station if keep is None else with_station.filter(keep), READINGS)


def is_on_time(max_delay: int) -> Column:
    """Check whether a row was published within ``max_delay`` seconds of its ``event_time``, in either direction."""
    event_micros = col("event_time") * MICROS
    return col("publish_time").between(
        event_micros - max_delay * MICROS, event_micros + max_delay * MICROS
    )


def _validation_rules(feed: str) -> dict[str, Column]:
    rules = {"time": col("event_time").isNotNull()}
    if feed == INCIDENTS:
        rules["point"] = geo.is_valid_point(col("geography_point.coordinates"))
        rules["severity"] = col("severity").isin(*SEVERITY_WEIGHTS)
        rules["type"] = col("event_type").isin(*INCIDENT_TYPES)
    if feed == WEATHER:
        rules["condition"] = condition().isin(*WEATHER_CONDITIONS)
    return rules


def invalid_reason(feed: str) -> Column:
    """Return the first validation rule a row fails, or null if it is valid. Requires an ``event_time`` column."""
    return first_failed_check(**_validation_rules(feed))


def filter_valid_rows(df: DataFrame, feed: str) -> DataFrame:
    """Return the rows that pass all validation rules, with ``event_time`` added."""
    return assign_event_time(df, feed).filter(
        reduce(and_, _validation_rules(feed).values())
    )


def invalid_rows(df: DataFrame, feed: str) -> DataFrame:
    """Return the rows that :func:`filter_valid_rows` drops, with all input columns and a ``reason``."""
    validated = assign_event_time(df, feed).withColumn("reason", invalid_reason(feed))
    return validated.filter(col("reason").isNotNull()).drop("event_time")


def require_valid(feeds: Feeds) -> None:
    """Raise :class:`InvalidFeedRowError` on any invalid row, whether or not it would have matched a segment."""
    for feed, df in feeds.items():
        if (
            example := invalid_rows(df, feed)
            .select("reason", source(feed).alias("source"))
            .first()
        ):
            raise InvalidFeedRowError(
                f"invalid {example.reason} in the {feed} feed, from source {example.source}"
            )


def arrivals(feeds: Feeds) -> DataFrame:
    """Return ``feed, source, publish_time, event_time`` for every row of every feed."""
    return union_all(
        df.select(
            lit(feed).alias("feed"),
            source(feed).alias("source"),
            "publish_time",
            event_time(feed).alias("event_time"),
        )
        for feed, df in feeds.items()
    )
