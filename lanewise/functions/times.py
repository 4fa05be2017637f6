"""Event time and calendar helpers. Instants are epoch seconds unless named otherwise; invalid strings parse to null."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    substring,
    timestamp_seconds,
    to_utc_timestamp,
    try_to_timestamp,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from lanewise.config import DAY, HOUR, LOCAL_ZONE, MICROS

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_CLOCK_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = rf"\A{_DATE_PATTERN}T{_CLOCK_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_CLOCK_PATTERN})?\z"
_DETECTOR_TIME_PATTERN = rf"\A\d\d?/\d\d?/{_YEAR_PATTERN} \d\d?:\d\d?:\d\d?\z"


def round_down(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", round_down(value, divisor), lit(divisor))


def reading_time(text: Column) -> Column:
    """Parse a detector's local timestamp to epoch seconds. Ambiguous DST times resolve to the first occurrence."""
    year = substring(text, 7, 4)
    month = substring(text, 1, 2)
    day = substring(text, 4, 2)
    # Nearly all timestamps are zero-padded, and casting those is much faster than parsing with a format pattern.
    iso_text = concat(
        year, lit("-"), month, lit("-"), day, substring(text, 11, 9), lit("Z")
    )
    fallback_ts = try_to_timestamp(concat(text, lit("Z")), lit("M/d/yyyy H:m:sX"))
    wall_clock_ts = when(
        octet_length(text) == 19, iso_text.try_cast("timestamp_ltz")
    ).otherwise(fallback_ts)
    return when(
        text.rlike(_DETECTOR_TIME_PATTERN), from_wall_clock(unix_seconds(wall_clock_ts))
    )


def incident_time(text: Column) -> Column:
    """Parse ISO-8601 to epoch seconds, truncating fractions. Seconds and offset (default UTC) are optional."""
    with_seconds = regexp_replace(text, r"\A.{16}(?!:)", "$0:00")
    with_zone = regexp_replace(with_seconds, r"\A.{19}[.\d]*\z", "$0Z")
    return when(
        text.rlike(_ISO_TIME_PATTERN), unix_seconds(with_zone.try_cast("timestamp_ltz"))
    )


def epoch_time(seconds: Column) -> Column:
    """Return ``seconds`` if it is a plausible observation time (within the unsigned 32-bit range), otherwise null."""
    return when(seconds.between(0, 2**32 - 1), seconds)


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string to a date."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_clock_time(text: Column) -> Column:
    """Parse an ``HH:mm`` string to seconds since midnight."""
    return when(text.rlike(rf"\A{_CLOCK_PATTERN}\z"), _seconds_of_day(text))


def _seconds_of_day(text: Column) -> Column:
    return (
        substring(text, 1, 2).try_cast("long") * HOUR
        + substring(text, 4, 2).try_cast("long") * 60
    )


def midnight(day: Column) -> Column:
    """Return the start of ``day`` in timezone-naive epoch seconds."""
    return unix_date(day).cast("long") * DAY


def to_wall_clock(instant: Column) -> Column:
    """Convert an instant to local wall-clock time, expressed in timezone-naive epoch seconds."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(instant), LOCAL_ZONE))


def from_wall_clock(wall_clock: Column) -> Column:
    """Convert local wall-clock time to an instant. DST overlaps and gaps use the offset before the transition."""
    return unix_seconds(to_utc_timestamp(timestamp_seconds(wall_clock), LOCAL_ZONE))


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(floor_divide(instant, DAY).cast("int"))


def local_date(instant: Column) -> Column:
    return utc_date(to_wall_clock(instant))


def local_hour(instant: Column) -> Column:
    return (pmod(to_wall_clock(instant), lit(DAY)) / HOUR).cast("int")


def local_weekday(instant: Column) -> Column:
    """Return the local day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(local_date(instant))


def is_weekend(instant: Column) -> Column:
    return local_weekday(instant) >= 5


def publish_seconds() -> Column:
    """Return ``publish_time`` in whole epoch seconds."""
    return floor_divide(col("publish_time"), MICROS)


def publish_date() -> Column:
    """Return the UTC date of ``publish_time``."""
    return utc_date(publish_seconds())


def as_utc(value: date | datetime) -> datetime:
    """Convert a job parameter to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def utc_dates(start: date | datetime, end: date | datetime) -> list[date]:
    """Return the UTC dates that overlap the half-open interval ``[start, end)``."""
    first_date = as_utc(start).date()
    last_date = (as_utc(end) - timedelta(microseconds=1)).date()
    return [
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    ]


def epoch_micros(value: date | datetime) -> int:
    return (as_utc(value) - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def local_day(as_of: datetime | None = None) -> date:
    """Return the local date at ``as_of``, which defaults to the current time."""
    return as_utc(as_of or datetime.now(UTC)).astimezone(ZoneInfo(LOCAL_ZONE)).date()
