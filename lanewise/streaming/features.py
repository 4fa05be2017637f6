"""Compute feature vectors from the three streaming feeds.

The only stateful step matches the batch job's first step: the latest observation per source and open window. All
sources of a window close in the same micro-batch, so the fan-out to segments is stateless and reuses the batch code.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from lanewise.config import DEFAULT_SETTINGS, FeatureSettings
from lanewise.functions import times
from lanewise.operators import features
from lanewise.operators.feeds import is_on_time
from lanewise.operators.frames import cached, union_all
from lanewise.operators.network import Network
from lanewise.sources import layouts
from lanewise.sources.archives import Feeds
from lanewise.sources.tables import Table, append_atomically
from lanewise.streaming.monitoring import observe_feed_counts
from lanewise.streaming.observations import (
    RECENCY_COLUMNS,
    EXCLUDED_COUNTS_LAYOUT,
    SOURCE_KEY_COLUMNS,
    split_by_feed,
    count_excluded_rows,
    validate_observations,
)
from lanewise.streaming.running import (
    StreamConfig,
    Watermarks,
    emission_time,
    get_watermark_delay,
    with_event_time_watermark,
)


def stream_features(
    feeds: Feeds,
    network: Network,
    output_table: str,
    excluded_counts_table: str,
    run: StreamConfig,
    delay: int,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    heartbeats: DataFrame | None = None,
) -> StreamingQuery:
    """Append each segment's feature row once its window closes, using the emission time as its publish time.

    The output may be the batch jobs' feature table. The feeds should advance together in publish order. Rows are
    excluded if they are invalid, published more than ``delay`` seconds from their event time, or delivered by a lagging
    feed after their windows have closed. Excluded rows are counted per micro-batch, feed and reason.
    """
    spark = network.segments.sparkSession
    output = Table.create(spark, output_table, layouts.FEATURES)
    excluded_counts = Table.create(spark, excluded_counts_table, EXCLUDED_COUNTS_LAYOUT)
    is_window = col("window_end").isNotNull()

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch) as df:
            emitted_at, max_event_time = df.agg(
                F.max("emitted"), F.max("clock")
            ).first()
            # A streaming aggregation drops late rows based on the previous batch's watermark.
            watermarks = Watermarks.of_batch(excluded_counts, load_id)
            writes = [
                (
                    excluded_counts,
                    count_excluded_rows(
                        df.filter(~is_window), watermarks.previous, settings
                    ),
                )
            ]
            if emitted_at is not None:
                vectors = features.build_features_from_latest(
                    split_by_feed(df.filter(is_window)), network, settings
                )
                published = vectors.withColumn("publish_time", lit(emitted_at))
                writes.append(
                    (output, published.withColumn("publish_date", times.publish_date()))
                )
            append_atomically(
                load_id,
                *writes,
                **watermarks.advanced(max_event_time, get_watermark_delay(delay))
            )

    validated = validate_observations(feeds, is_on_time(delay))
    is_valid = col("reason").isNull()
    windows = _aggregate_closed_windows(
        validated.filter(is_valid), delay, settings, heartbeats
    )
    # Each row also goes through a stateless branch, so it is counted against the same watermark that may drop it.
    arrivals = validated.select(
        "feed", "reason", "event_time", when(is_valid, col("event_time")).alias("clock")
    )
    streams = [
        windows.withColumn("emitted", emission_time()),
        observe_feed_counts(arrivals),
    ]
    if heartbeats is not None:
        streams.append(heartbeats.select(times.publish_seconds().alias("clock")))
    return run.start(union_all(streams), write_batch, "features")


def _aggregate_closed_windows(
    observations: DataFrame,
    delay: int,
    settings: FeatureSettings,
    heartbeats: DataFrame | None,
) -> DataFrame:
    """Return the latest observation per source and closed window (stateful).

    The feeds share one watermark, so an idle feed does not block the others.
    """
    return (
        with_event_time_watermark(observations, delay, heartbeats)
        # Keep this column non-nullable so that the state schema does not depend on whether a batch has heartbeats.
        .fillna({"feed": "heartbeats"})
        .groupBy(features.sliding_window(col("at"), settings), *SOURCE_KEY_COLUMNS)
        .agg(F.max(struct(*RECENCY_COLUMNS)).alias("latest"))
        .select(
            unix_seconds("window.end").alias("window_end"),
            *SOURCE_KEY_COLUMNS,
            "latest.*"
        )
    )
