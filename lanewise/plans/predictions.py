"""The scoring job."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from lanewise import schemas
from lanewise.functions.times import publish_date, utc_dates
from lanewise.operators.network import Network, read_metadata
from lanewise.operators.scoring import predict_speed, get_rejected_rows
from lanewise.sources import layouts
from lanewise.sources.archives import read_published
from lanewise.sources.tables import Table, append_atomically, read_with_schema


@dataclass(frozen=True)
class PredictionTables:
    """Output tables of the scoring job: predictions, and a quarantine for rejected feature rows."""

    predictions: Table
    quarantine: Table

    @classmethod
    def create(
        cls, spark: SparkSession, predictions_table: str, quarantine_table: str
    ) -> "PredictionTables":
        return cls(
            Table.create(spark, predictions_table, layouts.PREDICTIONS),
            Table.create(spark, quarantine_table, layouts.REJECTED_FEATURES),
        )

    def append(
        self, features: DataFrame, network: Network, load_id: str, emitted: Column
    ) -> None:
        """Score feature rows and append the results exactly once, with ``emitted`` as the predictions' publish time."""
        append_atomically(load_id, *self._routes(features, network, load_id, emitted))

    def replace(
        self,
        features: DataFrame,
        network: Network,
        dates: Sequence[date] | None = None,
        strict: bool = False,
    ) -> None:
        """Score feature rows and overwrite this version's batch results for the given publish ``dates`` (default: all).

        Each prediction inherits the publish time of its feature row.
        """
        load_id = batch_load_id(network.version)
        partition_spec = {"load_id": [load_id]} | (
            {} if dates is None else {"publish_date": dates}
        )
        for table, df in self._routes(
            features, network, load_id, col("publish_time"), strict
        ):
            table.replace_partitions(df, **partition_spec)

    def _routes(
        self,
        features: DataFrame,
        network: Network,
        load_id: str,
        publish_time: Column,
        strict: bool = False,
    ) -> list[tuple[Table, DataFrame]]:
        input_df = features.withColumn("load_id", lit(load_id))
        message_id = concat_ws(
            ":", "load_id", "timestamp", monotonically_increasing_id()
        )
        routes = [
            (
                self.predictions,
                to_prediction_messages(
                    predict_speed(input_df, network, strict), message_id, publish_time
                ),
            ),
            (self.quarantine, get_rejected_rows(input_df, network)),
        ]
        return [
            (table, df.withColumn("publish_date", publish_date()))
            for table, df in routes
        ]


def to_prediction_messages(
    scored_df: DataFrame, message_id: Column, publish_time: Column
) -> DataFrame:
    """Wrap scored rows in a new message envelope that records the source feature message ID."""
    return scored_df.withColumns(
        {
            "subscription_name": lit("predictions-archive"),
            "message_id": message_id,
            "publish_time": publish_time,
            "attributes": to_json(
                struct(col("message_id").alias("feature_message_id"))
            ),
        }
    )


def quarantine_rejected_features(
    features: DataFrame, network: Network, quarantine: Table
) -> None:
    """Quarantine rejected feature rows with their reason, overwriting this version's previous batch rejections."""
    load_id = batch_load_id(network.version)
    rejected_df = get_rejected_rows(features, network).withColumns(
        {"publish_date": publish_date(), "load_id": lit(load_id)}
    )
    quarantine.replace_partitions(rejected_df, load_id=[load_id])


def batch_load_id(version: int) -> str:
    """Return the load ID shared by all batch runs of a version, so that rescoring a date overwrites its results."""
    return f"batch-v{version}"


def run_scoring(
    spark: SparkSession,
    version: int,
    features: str,
    metadata: str,
    output_table: str,
    quarantine_table: str,
    date_range: tuple[date, date] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Score a feature table with the given model version, and return that version's stored batch predictions.

    ``date_range`` limits the run to rows published in ``[start, end)``.
    """
    network = Network.load(read_metadata(spark, metadata), version)
    outputs = PredictionTables.create(spark, output_table, quarantine_table)
    if date_range:
        features_df = read_published(
            spark, features, schemas.FEATURE_MESSAGE, *date_range
        )
    else:
        features_df = read_with_schema(spark, features, schemas.FEATURE_MESSAGE)
    outputs.replace(features_df, network, date_range and utc_dates(*date_range), strict)
    return outputs.predictions.read().filter(col("load_id") == batch_load_id(version))
