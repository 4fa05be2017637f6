"""Union the three feeds into one observation stream, and count the rows that the feature streams exclude."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from lanewise.config import FEEDS, FeatureSettings
from lanewise.functions.common import first_failed_check
from lanewise.functions.times import round_down
from lanewise.operators import features
from lanewise.operators.feeds import assign_event_time, invalid_reason
from lanewise.operators.frames import union_all
from lanewise.schemas import LONG, TEXT, build_struct
from lanewise.sources import layouts
from lanewise.sources.archives import Feeds

EXCLUDED_COUNTS_LAYOUT = layouts.partitioned_by_load(
    build_struct(feed=TEXT, reason=TEXT, n_rows=LONG)
)

# Across all feeds: the key columns that identify a source, and the sort columns that determine its latest observation.
SOURCE_KEY_COLUMNS = [
    "feed",
    *(name for feed in FEEDS for name in features.SOURCE_KEYS[feed]),
]
RECENCY_COLUMNS = list(
    dict.fromkeys(name for feed in FEEDS for name in features.RECENCY_ORDER[feed])
)


def validate_observations(feeds: Feeds, on_time: Column) -> DataFrame:
    """Return every row with its ``feed`` and ``publish_time``, and a ``reason`` if it is invalid or not ``on_time``."""

    def validate_feed(feed: str) -> DataFrame:
        validation_columns = {
            "feed": lit(feed),
            "reason": coalesce(invalid_reason(feed), first_failed_check(delay=on_time)),
        }
        validated = assign_event_time(feeds[feed], feed).withColumns(validation_columns)
        return features.select_observations(
            validated, feed, *validation_columns, "publish_time"
        )

    return union_all(map(validate_feed, feeds))


def split_by_feed(observations: DataFrame) -> Feeds:
    """Split windowed observations into one DataFrame per feed, selecting only that feed's columns."""
    return {
        feed: observations.filter(col("feed") == feed).select(
            "window_end", *features.SOURCE_KEYS[feed], *features.RECENCY_ORDER[feed]
        )
        for feed in FEEDS
    }


def count_excluded_rows(
    validated: DataFrame, watermark: int, settings: FeatureSettings
) -> DataFrame:
    """Count the rows excluded from at least one of their windows, returning ``feed, reason, n_rows``.

    This covers rows that failed validation and rows from a lagging feed. The latter are ``late`` if all their windows
    end at or before ``watermark``, and ``partly_late`` if only some do.
    """
    size = settings.window_size
    period = settings.window_period
    event_time = col("event_time")
    first_end = round_down(event_time - size, period) + period + size
    last_end = round_down(event_time, period) + size
    reason = coalesce(
        "reason",
        first_failed_check(
            late=last_end > watermark, partly_late=first_end > watermark
        ),
    )
    excluded = validated.select("feed", reason.alias("reason")).dropna()
    return excluded.groupBy("feed", "reason").agg(count("*").alias("n_rows"))
