"""Feed quality monitoring: schema drift, publish lag, source cardinality and heavy hitters."""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
    xxhash64,
)

from lanewise.config import DAY, HOUR
from lanewise.functions import times
from lanewise.functions.common import percentile_rank
from lanewise.ingest.responses import BYTE_ORDER_MARK
from lanewise.operators.feeds import arrivals, timed
from lanewise.operators.frames import union_all, repartition_small_scan
from lanewise.schemas import LONG, TEXT, build_struct
from lanewise.sources.archives import Feeds
from lanewise.sources.workspace import materialize

PERIODS = {"hour": HOUR, "day": DAY}

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_STRING_OR_BRACKET_PATTERN = re.compile(r'("(?:[^"\\]|\\.)*+"|[\[\]{}])', re.DOTALL)
_PATH_COUNTS_SCHEMA = build_struct(
    feed=TEXT, path=TEXT, json_type=TEXT, n_values=LONG, n_bodies=LONG, first_seen=LONG
)


def _parse_with_placeholders(text: str, containers: list) -> object:
    """Parse JSON, replacing ``NaN`` placeholders with ``containers`` in order. Extra ones raise ``ValueError``."""
    remaining = iter(containers)

    def resolve_placeholder(name: str) -> object:
        if (container := next(remaining, None)) is None:
            raise ValueError(f"{name} is not JSON")
        return container

    return json.loads(text, parse_int=float, parse_constant=resolve_placeholder)


def _parse_deeply_nested_json(text: str) -> object:
    """Parse JSON, falling back to one container at a time, innermost first, if it exceeds the recursion limit."""
    try:
        return _parse_with_placeholders(text, [])
    except RecursionError:
        stack = [([], [])]
    for token in _STRING_OR_BRACKET_PATTERN.split(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, containers = stack.pop()
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(_parse_with_placeholders("".join(tokens), containers))
    tokens, containers = stack[-1]
    return _parse_with_placeholders("".join(tokens), containers)


def _iter_path_types(body: str) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every value below the root, or nothing if ``body`` is not a valid JSON object."""
    try:
        root = _parse_deeply_nested_json(body.removeprefix(BYTE_ORDER_MARK))
    except ValueError:
        return
    stack = list(root.items()) if isinstance(root, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPE_NAMES[type(value)]
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path_stats: dict[tuple[str, str, str], tuple[int, int, int]] = {}
        for row in batch.to_pylist():
            for (path, json_type), count in Counter(
                _iter_path_types(row["body"])
            ).items():
                # An escaped key may contain a lone surrogate, which cannot be encoded as UTF-8.
                key = (row["feed"], path.encode(errors="replace").decode(), json_type)
                n_values, n_bodies, first_seen = path_stats.get(
                    key, (0, 0, row["polled"])
                )
                path_stats[key] = (
                    n_values + count,
                    n_bodies + 1,
                    min(first_seen, row["polled"]),
                )
        if path_stats:
            rows = [
                dict(zip(_PATH_COUNTS_SCHEMA.names, key + stats, strict=True))
                for key, stats in path_stats.items()
            ]
            yield pa.RecordBatch.from_pylist(rows)


def feed_schema_drift(responses: Feeds) -> DataFrame:
    """Return counts and the first-seen time for every JSON path and value type in the raw response bodies.

    Paths have arbitrary depth, so a Python helper traverses each body. It pre-aggregates per Arrow batch, so only
    partial aggregates are shuffled.
    """
    bodies = union_all(
        df.select(
            lit(feed).alias("feed"), unix_micros("polled_at").alias("polled"), "body"
        )
        for feed, df in responses.items()
    )
    counts = repartition_small_scan(bodies.filter(col("body").isNotNull())).mapInArrow(
        _count_paths, _PATH_COUNTS_SCHEMA
    )
    return counts.groupBy("feed", "path", "json_type").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_bodies").alias("n_bodies"),
        timestamp_micros(F.min("first_seen")).alias("first_seen"),
    )


def publish_lag_profile(feeds: Feeds) -> DataFrame:
    """Summarize event-to-publish lag in seconds per feed and publish date, with exact percentiles.

    One day of a feed is too large to sort in a single task, so rows are aggregated into a lag histogram. Ranks come
    from two levels of cumulative sums: across hourly lag buckets, then across the seconds within each bucket.
    """
    group_keys = ["feed", "publish_date"]
    lag, n = col("lag"), col("n")
    lags = union_all(
        timed(df, feed).select(
            lit(feed).alias("feed"),
            times.publish_date().alias("publish_date"),
            (times.publish_seconds() - col("event_time")).alias("lag"),
        )
        for feed, df in feeds.items()
    )
    histogram = lags.groupBy(*group_keys, "lag").agg(F.count("*").alias("n"))
    histogram = materialize(
        histogram.withColumn("lag_hour", times.floor_divide(lag, HOUR)), "lag-histogram"
    )
    hour_buckets = histogram.groupBy(*group_keys, "lag_hour").agg(F.sum(n).alias("n"))
    hour_buckets = hour_buckets.select(
        *group_keys,
        "lag_hour",
        (F.sum(n).over(Window.partitionBy(group_keys).orderBy("lag_hour")) - n).alias(
            "n_before"
        ),
        F.sum(n).over(Window.partitionBy(group_keys)).alias("n_all"),
    )
    last_rank = col("n_before") + F.sum(n).over(
        Window.partitionBy(*group_keys, "lag_hour").orderBy(lag)
    )
    ranked = histogram.join(hour_buckets, [*group_keys, "lag_hour"]).withColumn(
        "last_rank", last_rank
    )

    count_conditions = {
        "n_rows": lit(True),
        "n_early": lag < 0,
        "n_over_900": lag > 900,
        "n_over_3600": lag > 3600,
    }
    percentile_conditions = {
        f"p{p}_lag": col("last_rank") >= percentile_rank(col("n_all"), p)
        for p in (50, 99)
    }
    return ranked.groupBy(group_keys).agg(
        *[
            F.sum(when(condition, n).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ],
        *[
            F.min(when(condition, lag)).alias(name)
            for name, condition in percentile_conditions.items()
        ],
        F.max(lag).alias("max_lag"),
    )


def hourly_source_sketches(feeds: Feeds) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of sources per feed and UTC publish hour."""
    valid_arrivals = arrivals(feeds).filter(col("source").isNotNull())
    # Hash the source first because the sketch ignores empty strings.
    return valid_arrivals.groupBy(
        "feed", times.round_down(times.publish_seconds(), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("source"), _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_sources(
    sketches: DataFrame, periods: dict[str, int] = PERIODS
) -> DataFrame:
    """Merge the output of :func:`hourly_source_sketches` into row counts and distinct source estimates per period.

    ``periods`` maps period names to durations in seconds. Each duration must be a whole number of hours.
    """
    period_starts = [
        struct(
            lit(level).alias("level"),
            timestamp_seconds(times.round_down(col("hour_start"), seconds)).alias(
                "period_start"
            ),
        )
        for level, seconds in periods.items()
    ]
    return (
        sketches.select("*", inline(array(*period_starts)))
        .groupBy("feed", "level", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_sources"),
        )
    )


def find_heavy_hitters(feeds: Feeds, min_percent: float = 2) -> DataFrame:
    """Return sources that account for at least ``min_percent`` percent of their feed's rows, with exact counts."""
    valid_arrivals = arrivals(feeds).filter(col("source").isNotNull())
    source_counts = valid_arrivals.groupBy("feed", "source").agg(
        F.count("*").alias("n_rows")
    )
    feed_totals = source_counts.groupBy("feed").agg(F.sum("n_rows").alias("feed_rows"))
    is_heavy_hitter = 100 * col("n_rows") >= min_percent * col("feed_rows")
    return source_counts.join(broadcast(feed_totals), "feed").filter(is_heavy_hitter)
