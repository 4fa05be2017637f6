"""Validation and comparison of network metadata versions before deployment."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lanewise import schemas
from lanewise.functions import vector
from lanewise.functions.common import lookup
from lanewise.operators.frames import join_aggregate
from lanewise.operators.network import (
    Network,
    parse_document_field,
    build_station_bridge,
    list_stored_versions,
    unnest_segments,
)

TOLERANCE_MILES = 0.00001
_SEGMENT_KEYS = ["version", "segment_id"]
_COMPARED_FIELDS = sorted(set(schemas.SEGMENT.names) - {"id"})


def station_shares(documents: DataFrame) -> DataFrame:
    """Return each station's weight and weight share per version and segment, with the number of segments it serves."""
    bridge = build_station_bridge(unnest_segments(documents))
    segment_counts = bridge.groupBy("version", "station_id").agg(
        count("*").alias("n_segments")
    )
    share = (col("weight") / col("total_weight")).alias("share")
    station_weights = bridge.select(
        "version", "station_id", "segment_id", "weight", share
    )
    return join_aggregate(station_weights, segment_counts, ["version", "station_id"])


def validate_metadata(documents: DataFrame, readings: DataFrame) -> DataFrame:
    """Validate each segment of each version.

    Flags errors that would bias the segment's speed or break scoring, and counts its stations that have no readings.
    """
    has_valid_model_size = size(parse_document_field("model")).eqNullSafe(
        vector.VECTOR_SIZE
    )
    # Each corridor is one document, so a window partition is no larger than a single input row.
    corridor_window = Window.partitionBy("version", "corridor_id").orderBy(
        "start_postmile", "segment_id"
    )
    postmile_gap = col("start_postmile") - lag("end_postmile").over(corridor_window)
    flags = {
        "bad_weights": F.abs(col("total_weight") - col("length")) > TOLERANCE_MILES,
        "bad_joint": F.abs(zeroifnull(postmile_gap)) > TOLERANCE_MILES,
        "bad_marker": ~col("representative_postmile").between(
            col("start_postmile"), col("end_postmile")
        ),
    }
    segments = unnest_segments(documents, bad_model=~has_valid_model_size).withColumns(
        flags
    )
    reporting_stations = readings.select(
        "station_id", lit(True).alias("heard")
    ).distinct()
    return (
        join_aggregate(
            build_station_bridge(segments), reporting_stations, ["station_id"], "left"
        )
        .groupBy(*_SEGMENT_KEYS, *flags, "bad_model")
        .agg(count_if(col("heard").isNull()).alias("n_silent"))
    )


def metadata_diff(documents: DataFrame) -> DataFrame:
    """Return the segments added, removed or changed in each version relative to the previous version."""
    next_versions = dict(pairwise(list_stored_versions(documents)))
    previous_versions = {newer: older for older, newer in next_versions.items()}
    segments = unnest_segments(documents)
    segment_fields = _comparable_segment_fields()
    next_version = lookup(next_versions, col("version")).cast("long").alias("version")
    joined = segments.select(*_SEGMENT_KEYS, segment_fields.alias("new")).join(
        segments.select(next_version, "segment_id", segment_fields.alias("old")),
        _SEGMENT_KEYS,
        "full",
    )
    old, new = col("old"), col("new")
    changed_fields = concat_ws(
        ",",
        *[when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_FIELDS],
    )
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(changed_fields != "", "changed")
    )
    return joined.select(
        *_SEGMENT_KEYS,
        lookup(previous_versions, col("version"))
        .cast("long")
        .alias("previous_version"),
        change_type.alias("change"),
        when(change_type == "changed", changed_fields).alias("fields"),
    ).dropna(subset=["previous_version", "change"])


def segment_changes(old: Network, new: Network) -> DataFrame:
    """Return ``segment_id, change`` for each segment of the ``new`` network: ``added``, ``changed`` or ``kept``."""
    old_segments = old.segments.select(
        "segment_id", _comparable_segment_fields().alias("old")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("old") != _comparable_segment_fields(), "changed")
        .otherwise("kept")
    )
    return old.join(new.segments, old_segments, ["segment_id"], "left").select(
        "segment_id", change_type.alias("change")
    )


def _comparable_segment_fields() -> Column:
    """Return a comparable struct of all segment fields except the id, with the station map as a sorted array."""
    stations = sort_array(map_entries("station_ids")).alias("station_ids")
    return struct(
        *(stations if name == "station_ids" else name for name in _COMPARED_FIELDS)
    )
