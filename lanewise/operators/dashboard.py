"""Dashboard panel queries over the feature and prediction logs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds

from lanewise.config import OUTLIER_MPH, SLOT
from lanewise.functions import vector
from lanewise.functions.common import speed_band
from lanewise.operators.frames import union_all
from lanewise.operators.network import Network

# Speed in mph per unit of map marker size.
_MPH_PER_MARKER_UNIT = 20

SegmentSelection = int | Iterable[int] | None


def select_segments(log_df: DataFrame, segments: SegmentSelection = None) -> DataFrame:
    """Return the published rows for the given segment or segments, or for all segments by default."""
    published_df = log_df.filter(col("publish_time") > 0)
    if segments is None:
        return published_df
    return published_df.filter(
        col("segment_id").isin(
            [segments] if isinstance(segments, int) else list(segments)
        )
    )


def drop_speed_outliers(df: DataFrame, speed_col: str) -> DataFrame:
    return df.filter(col(speed_col) < OUTLIER_MPH)


def order_series(df: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Select ``segment_id, time`` and ``value_cols``, sorted by segment and time for plotting."""
    return df.select("segment_id", _time_column(), *value_cols).orderBy(
        "segment_id", "time"
    )


def _time_column() -> Column:
    return timestamp_seconds("timestamp").alias("time")


def filter_map_features(features: DataFrame) -> DataFrame:
    """Return the feature rows eligible for the map, with a decoded ``speed`` column."""
    speeds = features.filter(col("publish_time") >= 0).withColumn(
        "speed", vector.decode("speed")
    )
    return drop_speed_outliers(speeds, "speed")


def attach_coordinates(df: DataFrame, network: Network) -> DataFrame:
    return network.attach_segment(df, "latitude", "longitude")


def congestion_map(features: DataFrame, network: Network, start: int) -> DataFrame:
    """Return each segment's coordinates and speed for the five minutes from ``start`` (epoch seconds), inclusive."""
    map_df = attach_coordinates(
        filter_map_features(
            features.filter(col("timestamp").between(start, start + SLOT))
        ),
        network,
    )
    return order_series(
        map_df,
        "latitude",
        "longitude",
        (col("speed") / _MPH_PER_MARKER_UNIT).alias("size"),
        "speed",
    )


def actual_speed_series(
    features: DataFrame, segments: SegmentSelection = None
) -> DataFrame:
    """Return the measured speed time series, including outliers."""
    return order_series(
        select_segments(features, segments),
        vector.decode("speed").alias("actual_speed"),
    )


def predicted_speed_series(
    predictions: DataFrame, segments: SegmentSelection = None
) -> DataFrame:
    """Return the predicted speed time series, excluding outliers."""
    filtered_df = drop_speed_outliers(select_segments(predictions, segments), "output")
    return order_series(filtered_df, col("output").alias("prediction"))


def incident_score_series(
    features: DataFrame, segments: SegmentSelection = None
) -> DataFrame:
    """Return the incident score time series."""
    return order_series(
        select_segments(features, segments),
        vector.decode("incident_score").alias("event_score"),
    )


def segment_overview(
    features: DataFrame,
    predictions: DataFrame,
    segments: SegmentSelection = None,
    colocated: bool = False,
) -> DataFrame:
    """Align measured speed, incident score and predicted speed on a common time axis.

    Uses a union and an aggregation to avoid join fan-out on duplicate keys. Set ``colocated`` when both logs are
    bucketed identically by segment, so they can be aligned bucket by bucket without a shuffle.
    """
    key_cols = ["segment", "timestamp", "metadata_version"]
    value_cols = ["actual_speed", "event_score", "prediction"]
    # A union only preserves its inputs' bucketing if the bucket column is aliased and each input is aggregated first.
    aliased_keys = [col("segment_id").alias("segment"), *key_cols[1:]]
    measured_df = select_segments(features, segments).select(
        *aliased_keys,
        vector.decode("speed").alias("actual_speed"),
        vector.decode("incident_score").alias("event_score")
    )
    predicted_df = drop_speed_outliers(select_segments(predictions, segments), "output")
    input_dfs = [
        measured_df,
        predicted_df.select(*aliased_keys, col("output").alias("prediction")),
    ]

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key_cols).agg(
            *[F.max(name).alias(name) for name in value_cols if name in df.columns]
        )

    aligned_df = aggregate_by_key(
        union_all(map(aggregate_by_key, input_dfs) if colocated else input_dfs)
    )
    return aligned_df.select(
        col("segment").alias("segment_id"),
        _time_column(),
        "metadata_version",
        *value_cols
    )


def congestion_bands(features: DataFrame, network: Network) -> DataFrame:
    """Compute the segment count, total miles and share of mapped miles per timestamp and speed band."""
    speeds = (
        filter_map_features(features)
        .groupBy("segment_id", "timestamp")
        .agg(F.max("speed").alias("speed"))
    )
    bands = (
        network.attach_segment(speeds, "length")
        .groupBy(_time_column(), speed_band(col("speed")).alias("band"))
        .agg(count("*").alias("n_segments"), F.sum("length").alias("miles"))
    )
    return bands.withColumn(
        "share", col("miles") / F.sum("miles").over(Window.partitionBy("time"))
    )
