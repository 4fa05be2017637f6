"""Tests for rebuilding a day of features and rolling out a new network version."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from lanewise import schemas
from lanewise.config import DAY, MICROS
from lanewise.functions.times import publish_date
from lanewise.operators.network import Network, read_metadata
from lanewise.operators.scoring import predict_speed
from lanewise.plans.archives import write_partitioned
from lanewise.plans.features import build_features, overwrite_day, run_features
from lanewise.plans.rollout import roll_out_version
from lanewise.queries import features as queries
from lanewise.queries.dataset import Dataset
from lanewise.queries.network import metadata_diff
from lanewise.sources.tables import Table
from lanewise.sources.warehouse import Warehouse
from tests import example
from tests.building import T, document, make_feeds, make_df, make_network, segment
from tests.comparing import assert_same_rows, data_folder
from tests.failing import stopped_after_write

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Load the example feeds and version 3 features. Version 4 changes segment 2, drops 3 and adds 9."""
    warehouse = Warehouse.create(spark, str(tmp_path))
    v4_segments = [
        example.SEGMENTS[0],
        example.SEGMENTS[1] | {"city": "Birch"},
        segment(9, {"999": 1.0}, (0, 0), city="Elm"),
    ]
    documents = [
        document(example.SEGMENTS, example.MODEL),
        document(v4_segments, example.MODEL, 4),
        document([], [1.0], 5),
    ]
    make_df(spark, documents, schemas.METADATA).write.parquet(f"{tmp_path}/metadata")
    write_partitioned(spark, make_feeds(spark, **example.FEED_ROWS), warehouse.archives)
    run_features(
        spark,
        MONDAY,
        TUESDAY,
        3,
        warehouse.archives,
        f"{tmp_path}/metadata",
        warehouse.features,
    )
    return warehouse


def test_empty_rebuild_clears_only_target_day_and_version(spark, warehouse):
    table = Table.open(spark, warehouse.features)
    other_partitions = [(MONDAY, 2), (TUESDAY, 3)]
    table.append(
        make_df(spark, other_partitions, "publish_date date, metadata_version long")
    )
    unmatched_network = make_network(
        spark, [segment(1, {"5": 1.0}, (0, 0), city="Elm")]
    )
    assert overwrite_day(MONDAY, unmatched_network, warehouse.archives, table).isEmpty()
    assert_same_rows(
        table.read().select("publish_date", "metadata_version"), other_partitions
    )


def test_rollout_is_incremental_and_idempotent(spark, warehouse):
    def roll_out(version: int):
        return roll_out_version(
            spark,
            3,
            version,
            MONDAY,
            TUESDAY,
            warehouse.archives,
            f"{warehouse.root}/metadata",
            warehouse,
        )

    old_files = set(Path(warehouse.features).rglob("*.parquet"))
    for version, expected_error in ((5, "1 weights"), (6, "no metadata version")):
        with pytest.raises(Exception, match=expected_error):
            roll_out(version)
    assert set(Path(warehouse.features).rglob("*.parquet")) == old_files

    # Correct a reading so that rebuilding the unchanged segment would produce a different speed.
    corrected_feeds = make_feeds(
        spark, [example.FEED_ROWS["readings"][0] | {"average_speed": 99.0}]
    )
    write_partitioned(spark, corrected_feeds, warehouse.archives, "correction")
    with stopped_after_write(1):
        roll_out(4)
    assert_same_rows(roll_out(4), [(1, "kept"), (2, "changed"), (9, "added")])
    expected = [row for row in example.PREDICTIONS if row[0] == 1]
    expected += [
        (segment_id, T + offset, output)
        for segment_id, output in ((2, 36.0), (9, 47.0))
        for offset in (0, 300, 600)
    ]
    predictions_df = (
        Table.open(spark, warehouse.predictions)
        .read()
        .select("segment_id", "timestamp", "output")
    )
    assert_same_rows(predictions_df, expected, 1e-6)
    assert old_files < set(Path(warehouse.features).rglob("*.parquet"))


def test_rollout_copies_streamed_rows_published_long_after_their_window(
    spark, warehouse
):
    batch_table = Table.open(spark, warehouse.features)
    stream_warehouse = Warehouse.create(spark, f"{warehouse.root}/streamed")
    late_df = batch_table.read().withColumn(
        "publish_time", lit((T + 30 * DAY) * MICROS)
    )
    Table.open(spark, stream_warehouse.features).append(
        late_df.withColumn("publish_date", publish_date())
    )
    metadata_path = f"{warehouse.root}/metadata"
    roll_out_version(
        spark,
        3,
        4,
        MONDAY,
        TUESDAY,
        warehouse.archives,
        metadata_path,
        stream_warehouse,
    )

    network = Network.load(read_metadata(spark, metadata_path), 4)
    rebuilt_df = build_features(spark, MONDAY, TUESDAY, network, warehouse.archives)
    rolled_out_df = (
        Table.open(spark, stream_warehouse.features)
        .read()
        .filter("metadata_version = 4")
    )
    assert_same_rows(rolled_out_df.select(rebuilt_df.columns), rebuilt_df)
    predictions_df = (
        Table.open(spark, stream_warehouse.predictions)
        .read()
        .select(schemas.PREDICTION.names)
    )
    assert_same_rows(
        predictions_df,
        predict_speed(rebuilt_df, network).select(schemas.PREDICTION.names),
    )


def test_sample_rollout_matches_full_rebuild_of_both_versions(spark):
    data = Dataset(spark, data_folder("sf0.01"))
    join_keys = ["segment_id", "timestamp"]
    old_df, new_df = (
        predict_speed(
            build_features(
                spark, date(2024, 11, 1), date(2024, 11, 5), network, data.archives
            ),
            network,
        )
        for network in (data.network(2), data.network(3))
    )
    changes_df = metadata_diff(spark, data.folder).filter("version = 3")
    expected_df = new_df.join(
        old_df.selectExpr(*join_keys, "output AS previous_output"), join_keys, "left"
    ).join(changes_df, "segment_id", "left")
    rolled_out_df = queries.roll_out_version(spark, data.folder)
    assert_same_rows(
        rolled_out_df,
        expected_df.fillna({"change": "kept"}).select(rolled_out_df.columns),
    )
