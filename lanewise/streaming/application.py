"""End-to-end streaming pipelines that produce predictions from live feeds or replayed logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lanewise import schemas
from lanewise.operators.network import Network
from lanewise.schemas import LONG, TEXT, build_struct
from lanewise.sources.archives import Feeds
from lanewise.sources.layouts import partitioned_by_date_and_load
from lanewise.sources.tables import Table
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.features import stream_features
from lanewise.streaming.predictions import score_feature_table, stream_predictions
from lanewise.streaming.running import StreamConfig, emission_time, finish

_RESCORED_LAYOUT = partitioned_by_date_and_load(
    build_struct(schemas.PREDICTION_MESSAGE, tick_id=LONG)
)
_REJECTED_LAYOUT = partitioned_by_date_and_load(
    build_struct(schemas.FEATURE_MESSAGE, reason=TEXT, tick_id=LONG)
)


def stream_feeds_to_predictions(
    feeds: Feeds,
    network: Network,
    warehouse: Warehouse,
    run: StreamConfig,
    delay: int,
    heartbeats: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Start the live pipeline: one query appends closed windows to the feature table, and another scores that table.

    Each query has its own checkpoint, and every segment and window is scored exactly once wherever either one stops.
    In a catch-up run, scoring starts after the feature query finishes so that it includes the new features.
    """
    feature_query = stream_features(
        feeds,
        network,
        warehouse.features,
        warehouse.set_aside,
        run,
        delay,
        heartbeats=heartbeats,
    )
    if run.catches_up:
        finish(feature_query)
    feature_table = Table.open(network.segments.sparkSession, warehouse.features)
    quarantine = warehouse.quarantine("features")
    return [
        feature_query,
        score_feature_table(
            feature_table, network, warehouse.predictions, quarantine, run
        ),
    ]


def score_replayed_features(
    replay_table: Table,
    network: Network,
    output_table: str,
    quarantine: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Score a backfill's raw feature payloads as they arrive. Predictions and rejected rows keep their ``tick_id``."""
    Table.create(replay_table.spark, output_table, _RESCORED_LAYOUT)
    Table.create(replay_table.spark, quarantine, _REJECTED_LAYOUT)
    messages = replay_table.stream().withColumns(
        {"message_id": lit(None).cast(TEXT), "publish_time": emission_time()}
    )
    return stream_predictions(messages, network, output_table, quarantine, run)
