"""Scoring of feature rows with a version's linear model. Scoring needs no shuffle, so it also runs on streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    lit,
    posexplode,
    raise_error,
    size,
    when,
)

from lanewise.functions import vector
from lanewise.functions.common import first_failed_check
from lanewise.operators.network import Network, UnknownVersionError, get_stored_models


def rejection_reason(network: Network, known_versions: Sequence[int] = ()) -> Column:
    """Return the reason the model cannot score a row, or null if it can.

    Pass ``known_versions`` to distinguish unknown versions from known versions that do not match the model.
    """
    version = col("metadata_version")
    return first_failed_check(
        unknown_version=version.isin(*known_versions) if known_versions else lit(True),
        other_version=version == network.version,
        length=size("coefficients") == len(network.model),
    )


def get_rejected_rows(
    features: DataFrame, network: Network, known_versions: Sequence[int] = ()
) -> DataFrame:
    """Return the rows that :func:`predict_speed` does not score, with all input columns and a ``reason``."""
    return features.withColumn(
        "reason", rejection_reason(network, known_versions)
    ).filter(col("reason").isNotNull())


def predict_speed(
    features: DataFrame, network: Network, strict: bool = False
) -> DataFrame:
    """Add the prediction as ``output`` to rows that match the model's version and vector length.

    Other rows are dropped, or fail the job in ``strict`` mode.
    """
    is_scorable = (col("metadata_version") == network.version) & (
        size("coefficients") == len(network.model)
    )
    if strict:
        error_message = format_string(
            f"model {network.version} refuses segment %s at %s: %s",
            "segment_id",
            "timestamp",
            rejection_reason(network),
        )
        is_scorable = when(is_scorable, True).otherwise(raise_error(error_message))
    return features.filter(is_scorable).withColumn(
        "output", vector.linear_score(network.model)
    )


def get_model_weights(documents: DataFrame, version: int) -> DataFrame:
    """Return ``position, feature, weight`` for one version's model."""
    version_docs = documents.filter(col("version") == version)
    if version_docs.isEmpty():
        raise UnknownVersionError(f"there is no metadata version {version}")
    weights = get_stored_models(version_docs).select(
        posexplode("model").alias("position", "weight")
    )
    feature = get(lit(list(vector.FEATURE_NAMES)), col("position"))
    return weights.select("position", feature.alias("feature"), "weight")
