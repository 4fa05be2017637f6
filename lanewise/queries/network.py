"""Queries for the versioned road network and its models."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.analytics import metadata
from lanewise.operators import network, scoring
from lanewise.queries.dataset import SERVING_VERSION, Dataset


def metadata_lookup(
    spark: SparkSession, folder: str, version: int = SERVING_VERSION
) -> DataFrame:
    """Return one version's model weights by feature name."""
    return scoring.get_model_weights(Dataset(spark, folder)["metadata_docs"], version)


def unnest_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segments of all versions. Their coordinates are also the weather polling locations."""
    segments = network.unnest_segments(Dataset(spark, folder)["metadata_docs"])
    return segments.select(
        "version",
        "segment_id",
        "corridor_id",
        "city",
        "latitude",
        "longitude",
        "length",
        "n_stations",
    )


def station_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the many-to-many bridge table between stations and the segments they serve."""
    return metadata.station_shares(Dataset(spark, folder)["metadata_docs"])


def validate_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Check every network version for metadata errors that would distort speeds or break scoring."""
    dataset = Dataset(spark, folder)
    return metadata.validate_metadata(dataset["metadata_docs"], dataset["readings"])


def metadata_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the segments that each version added, removed or changed."""
    return metadata.metadata_diff(Dataset(spark, folder)["metadata_docs"])
