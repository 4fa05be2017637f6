"""Rollout of a new network and model version."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lanewise import schemas
from lanewise.analytics.metadata import segment_changes
from lanewise.config import MICROS
from lanewise.functions import vector
from lanewise.functions.times import epoch_micros, publish_date, utc_dates
from lanewise.operators.frames import prevent_broadcast, union_all
from lanewise.operators.network import Network, read_metadata
from lanewise.plans.features import build_features, count_feed_rows
from lanewise.plans.predictions import PredictionTables
from lanewise.session import sized_for
from lanewise.sources.archives import Archives
from lanewise.sources.tables import Table, read_with_schema
from lanewise.sources.warehouse import Warehouse
from lanewise.sources.workspace import intermediates

_FEATURE_KEY = ["segment_id", "timestamp"]


def roll_out_version(
    spark: SparkSession,
    old_version: int,
    new_version: int,
    start: date | datetime,
    end: date | datetime,
    archives: Archives,
    metadata: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Backfill the new version's features and predictions for the windows that end in ``[start, end)``.

    Feature vectors do not depend on the model, so stored vectors are reused for unchanged segments, and only added and
    changed segments are built from the archives. The old version's rows and the new version's existing feature rows are
    left unchanged. Returns ``segment_id, change`` for the new version's segments.
    """
    old_network, new_network = (
        _load_validated_network(read_metadata(spark, metadata), version)
        for version in (old_version, new_version)
    )
    table = Table.open(spark, warehouse.features)
    changes = segment_changes(old_network, new_network)

    def read_features(
        version: int, range_start: date | datetime, range_end: date | datetime
    ) -> DataFrame:
        """Read a version's features for the windows that end in ``[range_start, range_end)``.

        Streaming publishes rows after the window end, so ``publish_time`` is reset to match batch output.
        """
        lower, upper = (
            -(-epoch_micros(bound) // MICROS) for bound in (range_start, range_end)
        )
        predicate = (
            (col("metadata_version") == version)
            & (col("timestamp") >= lower)
            & (col("timestamp") < upper)
        )
        df = read_with_schema(spark, table.address, schemas.FEATURE_MESSAGE).filter(
            predicate
        )
        return df.withColumn("publish_time", col("timestamp") * MICROS).drop(
            "publish_date"
        )

    n_rows = max(
        read_features(old_version, start, end).count(),
        count_feed_rows(spark, start, end, archives),
    )
    with intermediates(spark, "roll-out") as materialize:
        is_unchanged = col("change") == "kept"
        reused_df = new_network.join(
            read_features(old_version, start, end),
            changes.filter(is_unchanged),
            ["segment_id"],
            "left_semi",
        )
        reused_df = reused_df.dropDuplicates(_FEATURE_KEY).withColumn(
            "metadata_version", lit(new_version).cast("long")
        )
        rebuilt_df = build_features(
            spark,
            start,
            end,
            new_network.only(changes.filter(~is_unchanged), materialize),
            archives,
        )
        table.journal.finish_interrupted()
        missing_df = union_all([reused_df, rebuilt_df]).join(
            prevent_broadcast(read_features(new_version, start, end)),
            _FEATURE_KEY,
            "left_anti",
        )
        load_id = f"roll-out of {new_version} over {old_version} from {start} to {end}"
        with sized_for(spark, n_rows):
            table.append_once(
                missing_df.withColumn("publish_date", publish_date()), load_id
            )

    if days := utc_dates(start, end):
        outputs = PredictionTables.create(
            spark, warehouse.predictions, warehouse.quarantine("features")
        )
        outputs.replace(
            read_features(new_version, days[0], days[-1] + timedelta(days=1)),
            new_network,
            days,
        )
    return changes


def _load_validated_network(metadata_df: DataFrame, version: int) -> Network:
    network = Network.load(metadata_df, version)
    if len(network.model) != vector.VECTOR_SIZE:
        raise ValueError(
            f"the model of version {version} has {len(network.model)} weights instead of {vector.VECTOR_SIZE}"
        )
    return network
