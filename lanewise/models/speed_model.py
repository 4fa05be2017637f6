"""Retrain the served linear speed model and publish it as a new metadata version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from lanewise import schemas
from lanewise.functions import vector
from lanewise.models.least_squares import LeastSquaresFit, fit_least_squares
from lanewise.operators.network import (
    UnknownVersionError,
    deduplicate_documents,
    parse_document_field,
    list_stored_versions,
)
from lanewise.operators.series import build_labelled_vectors
from lanewise.sources.catalog import TableLayout
from lanewise.sources.tables import Table

HORIZON = 900


def train_speed_model(
    feature_log: DataFrame, version: int, horizon: int = HORIZON
) -> LeastSquaresFit:
    """Fit weights that predict segment speed ``horizon`` seconds ahead from the vectors logged by ``version``."""
    examples = build_labelled_vectors(feature_log, version, horizon)
    return fit_least_squares(
        examples, col("coefficients"), col("target"), vector.VECTOR_SIZE
    )


def publish_model(
    documents: DataFrame,
    base_version: int,
    weights: Sequence[float],
    metadata_table: str,
) -> int:
    """Append the segments of ``base_version`` with new weights to a metadata table, and return the new version."""
    table = Table.create(
        documents.sparkSession, metadata_table, TableLayout(schemas.METADATA)
    )
    versions = list_stored_versions(documents)
    if base_version not in versions:
        raise UnknownVersionError(f"there is no metadata version {base_version}")
    new_version = max(versions + list_stored_versions(table.read())) + 1
    data = to_json(
        struct(
            parse_document_field("segments").alias("segments"),
            lit(list(weights)).alias("model"),
        )
    )
    base_df = deduplicate_documents(documents.filter(col("version") == base_version))
    table.append(base_df.withColumns({"version": lit(new_version), "data": data}))
    return new_version
