"""Provisional features and predictions for open windows, revised as more rows arrive.

A revision needs every source of its segment, not only the one that changed. Rows are therefore fanned out to segments
first, and Spark's keyed state holds the latest term per source and open window. Closed windows are evicted when their
key receives its next row, or by a timeout when the key's last window closes. The output is append-only: each
micro-batch writes just the revisions it produced.
"""

import io
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    timestamp_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lanewise import schemas
from lanewise.config import (
    DEFAULT_SETTINGS,
    INCIDENT_TYPES,
    MICROS,
    WEATHER_CONDITIONS,
    FeatureSettings,
)
from lanewise.functions import times
from lanewise.operators import features
from lanewise.operators.frames import (
    cached,
    max_per_key,
    max_per_key_within_batches,
    union_all,
)
from lanewise.operators.network import Network
from lanewise.operators.scoring import predict_speed
from lanewise.schemas import DATE, DOUBLE, LONG, build_struct
from lanewise.sources.archives import Feeds
from lanewise.sources.catalog import TableLayout
from lanewise.sources.tables import Table, append_atomically
from lanewise.streaming.monitoring import observe_feed_counts
from lanewise.streaming.observations import (
    EXCLUDED_COUNTS_LAYOUT,
    split_by_feed,
    count_excluded_rows,
    validate_observations,
)
from lanewise.streaming.running import (
    KEY_SECONDS,
    MILLIS_PER_SECOND,
    ROCKSDB_STATE_SETTINGS,
    StreamConfig,
    Watermarks,
)

REVISIONS_LAYOUT = TableLayout(
    build_struct(schemas.FEATURE, output=DOUBLE, revision=LONG, day=DATE), ("day",)
)

_STATE_SCHEMA = "open_windows array<long>, revisions array<long>, terms binary"
_WINDOW_KEY = ["segment_id", "timestamp"]
_STATE_KEY = ["segment_id", "stretch"]
# A term's ``kind`` is one of these codes, or the 1-based index of its incident type.
_STATION, _WEATHER = 0, -1
_SOURCE_KEY = ["window_end", "kind", "station_id"]
# These columns are only used to select terms and are not needed to aggregate them.
_RANKING_COLUMNS = ["station_id", "event_time", "average_speed", "condition"]


def stream_provisional_features(
    feeds: Feeds,
    network: Network,
    folder: str,
    run: StreamConfig,
    delay: int,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Publish a segment's features and prediction as soon as a window has a row, and revise them as more arrive.

    Every revision is appended to ``folder/revisions``. Rows published over ``delay`` seconds after their event time are
    dropped. A window closes once a row has been published that long after its end, so future-dated rows are accepted
    without closing windows early. Excluded rows are counted per feed and reason in ``folder/set_aside``.
    """
    spark = network.segments.sparkSession
    revisions_table = Table.create(spark, f"{folder}/revisions", REVISIONS_LAYOUT)
    counts_table = Table.create(spark, f"{folder}/set_aside", EXCLUDED_COUNTS_LAYOUT)
    is_term = col("revision").isNotNull()

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch) as df:
            (max_publish_time,) = df.agg(F.max("published")).first()
            watermarks = Watermarks.of_batch(counts_table, load_id)
            excluded_counts = count_excluded_rows(
                df.where(~is_term), watermarks.current, settings
            )
            revisions = _score_terms(df.where(is_term), network)
            append_atomically(
                load_id,
                (counts_table, excluded_counts),
                (revisions_table, revisions),
                **watermarks.advanced(max_publish_time, delay),
            )

    validated = validate_observations(
        feeds, col("publish_time") <= (col("event_time") + delay) * MICROS
    )
    arrivals = validated.select(
        "feed", "reason", "event_time", times.publish_seconds().alias("published")
    )
    terms = _track_term_revisions(
        _compute_window_terms(
            validated.where(col("reason").isNull()), network, settings
        ),
        arrivals,
        delay,
    )
    combined = union_all([terms, observe_feed_counts(arrivals)])
    return run.start(
        combined, write_batch, "provisional-features", settings=ROCKSDB_STATE_SETTINGS
    )


def read_latest_revisions(
    spark: SparkSession, folder: str, since: int | None = None
) -> DataFrame:
    """Read the latest row per segment and window, with its 1-based ``revision`` number.

    Pass ``since`` (epoch seconds) to read only windows that end at or after that time, e.g. for a live dashboard.
    """
    revisions = Table.open(spark, f"{folder}/revisions").read()
    if since is not None:
        revisions = revisions.where(
            (col("day") >= times.utc_date(lit(since))) & (col("timestamp") >= since)
        )
    value_columns = ["coefficients", "metadata_version", "output"]
    return max_per_key(revisions, _WINDOW_KEY, ["revision", *value_columns]).select(
        *_WINDOW_KEY, *value_columns, "revision"
    )


def _compute_window_terms(
    observations: DataFrame, network: Network, settings: FeatureSettings
) -> DataFrame:
    """Compute the terms for each segment and window, pre-aggregating high-volume sources before the shuffle."""
    latest = {
        feed: max_per_key_within_batches(
            df,
            ["window_end", *features.SOURCE_KEYS[feed]],
            features.RECENCY_ORDER[feed],
        )
        for feed, df in split_by_feed(
            features.assign_sliding_windows(observations, settings)
        ).items()
    }
    return _encode_terms(features.compute_segment_terms(latest, network, settings))


def _encode_terms(terms: DataFrame) -> DataFrame:
    """Encode terms as numeric columns with nulls only in doubles, since integers with nulls lose precision in pandas."""
    incident_type = array_position(lit(list(INCIDENT_TYPES)), col("event_type"))
    encoded_columns = {
        "kind": coalesce(
            incident_type,
            when(col("station_id").isNull(), _WEATHER).otherwise(_STATION),
        ),
        "station_id": zeroifnull("station_id"),
        # Conditions break ties in alphabetical order.
        "condition": array_position(
            lit(sorted(WEATHER_CONDITIONS)), col("condition")
        ).cast("double"),
        **{
            name: col(name).cast("double")
            for name in ("event_time", "visibility", "condition_code")
        },
    }
    return terms.withColumns(encoded_columns).drop("event_type")


def _track_term_revisions(
    terms: DataFrame, arrivals: DataFrame, delay: int
) -> DataFrame:
    """Emit all current terms of each window that a micro-batch updates, with its new ``revision`` (stateful)."""
    # Only these rows have a timestamp, so Spark never drops a term as late. Terms expire by their window end instead.
    watermark_rows = arrivals.select(timestamp_seconds("published").alias("at"))
    watermarked = (
        union_all([terms, watermark_rows])
        .withWatermark("at", f"{delay} seconds")
        .where(col("at").isNull())
    )
    keyed = watermarked.withColumn(
        "stretch", times.floor_divide(col("window_end"), KEY_SECONDS)
    )
    output_schema = build_struct(
        terms.drop(*_RANKING_COLUMNS).schema, revision=LONG
    ).toNullable()
    revised = keyed.groupBy(_STATE_KEY).applyInPandasWithState(
        _update_window_state,
        output_schema,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    event_type = get(lit(list(INCIDENT_TYPES)), col("kind").cast("int") - 1)
    decoded_columns = {
        "event_type": event_type,
        "condition_code": col("condition_code").cast("int"),
    }
    return revised.withColumns(decoded_columns).drop("kind")


def _update_window_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    watermark = state.getCurrentWatermarkMs() // MILLIS_PER_SECOND

    def drop_closed_windows(rows: np.ndarray) -> np.ndarray:
        return rows[rows["window_end"] > watermark]

    terms, prev_revisions, updated_windows = None, {}, set()
    if state.exists:
        windows, revisions, serialized = state.get
        terms, prev_revisions = drop_closed_windows(
            _deserialize_terms(serialized)
        ), dict(zip(windows, revisions))
    for batch in arrivals:
        names = [name for name in batch.columns if name not in (*_STATE_KEY, "at")]
        new_terms = drop_closed_windows(
            np.rec.fromarrays([batch[name].to_numpy() for name in names], names=names)
        )
        updated_windows.update(np.unique(new_terms["window_end"]).tolist())
        terms = _select_top_term_per_source(
            new_terms if terms is None else np.concatenate([terms, new_terms])
        )

    if terms is None or not len(terms):
        state.remove()
        return
    window_ends, window_idx = np.unique(terms["window_end"], return_inverse=True)
    windows = window_ends.tolist()
    revisions = [
        prev_revisions.get(window, 0) + (window in updated_windows)
        for window in windows
    ]
    state.update((windows, revisions, _serialize_terms(terms)))
    state.setTimeoutTimestamp(windows[-1] * MILLIS_PER_SECOND - 1)
    is_revised = np.isin(window_ends, list(updated_windows))[window_idx]
    columns = {
        name: terms[name][is_revised]
        for name in terms.dtype.names
        if name not in _RANKING_COLUMNS
    }
    yield pd.DataFrame(
        {
            "segment_id": key[0],
            **columns,
            "revision": np.array(revisions)[window_idx[is_revised]],
        }
    )


def _select_top_term_per_source(terms: np.ndarray) -> np.ndarray:
    """Return the highest-ranked term per window and source. Nulls rank lowest."""
    sort_keys = [np.fmax(terms[name], -np.inf) for name in features.TERM_ORDER]
    source_keys = np.stack([terms[name] for name in _SOURCE_KEY])
    order = np.lexsort([*source_keys, *sort_keys][::-1])
    source_keys = source_keys[:, order]
    is_last = np.ones(len(terms), bool)
    is_last[:-1] = (source_keys[:, 1:] != source_keys[:, :-1]).any(axis=0)
    return terms.take(order[is_last])


def _serialize_terms(terms: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), terms, allow_pickle=False)
    return zlib.compress(buffer.getbuffer(), zlib.Z_BEST_SPEED)


def _deserialize_terms(serialized: bytes) -> np.ndarray:
    return np.load(io.BytesIO(zlib.decompress(serialized)))


def _score_terms(terms: DataFrame, network: Network) -> DataFrame:
    vectors = features.assemble_features(
        features.aggregate_terms(terms, "revision"), network.version, "revision"
    )
    return predict_speed(vectors, network, strict=True).withColumn(
        "day", times.utc_date(col("timestamp"))
    )
