"""Tests for small-file compaction and colocated (bucketed) log tables. All data is synthetic."""

import re
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from lanewise import schemas
from lanewise.operators.dashboard import predicted_speed_series, segment_overview
from lanewise.operators.network import UnknownVersionError
from lanewise.plans import logs
from lanewise.sources import compaction, layouts
from lanewise.sources.tables import Table
from lanewise.sources.workspace import create_scratch_database
from tests import example
from tests.building import T, document, feature, make_df, make_network
from tests.comparing import assert_same_rows
from tests.failing import stopped_after_move, stopped_after_write

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def served(spark, day: date, n_rows: int, n_files: int = 1):
    """Generate time-ordered predictions for 100 segments, skewed so that segment 0 has a third of the rows."""
    return spark.range(n_rows, numPartitions=n_files).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS segment_id",
        "id AS timestamp",
        "double(id % 90) AS output",
        "1L AS publish_time",
        f"DATE '{day}' AS publish_date",
    )


def list_partition_files(log: Table, day: date) -> set[Path]:
    return set(
        Path(log.path.removeprefix("file:"), f"publish_date={day}").glob("*.parquet")
    )


@pytest.fixture
def log(spark, tmp_path) -> Table:
    return Table.create(
        spark,
        tmp_path / "the log",
        layouts.partitioned_by_date(schemas.PREDICTION_MESSAGE),
    )


def test_compaction_reduces_file_count_and_sorts_for_data_skipping(spark, log):
    log.append(served(spark, MONDAY, 50_000, n_files=12))
    series_before = predicted_speed_series(log.read(), 50).collect()
    report = logs.compact_log(log, rows_per_file=11_000, segment_id=50)

    assert report.before == logs.SegmentScanCost(12, 50_000, 12, 50_000)
    assert (report.after.n_files, report.after.n_rows) == (
        5,
        50_000,
    ) and 0 < report.after.share_read <= 0.02
    assert predicted_speed_series(log.read(), 50).collect() == series_before
    keys_per_file = sorted(
        list(
            zip(*pq.ParquetFile(file).read(list(logs.PANEL_ORDER)).to_pydict().values())
        )
        for file in list_partition_files(log, MONDAY)
    )
    assert all(
        prev < curr
        for prev, curr in pairwise(
            key for file_keys in keys_per_file for key in file_keys
        )
    )
    assert max(map(len, keys_per_file)) < 50_000 / 3


def test_recompacting_catalog_table_rewrites_only_partitions_with_new_files(spark):
    log = Table.create(
        spark,
        f"{create_scratch_database(spark, 'test')}.log",
        layouts.partitioned_by_date(schemas.PREDICTION_MESSAGE),
    )
    assert logs.compact_log(log).partitions == []
    log.append(served(spark, MONDAY, 30, 3).union(served(spark, TUESDAY, 30, 3)))
    assert len(logs.compact_log(log).partitions) == 2
    monday_files = list_partition_files(log, MONDAY)
    log.append(served(spark, TUESDAY, 5))
    assert [path[-10:] for path in logs.compact_log(log).partitions] == [str(TUESDAY)]
    assert (
        list_partition_files(log, MONDAY) == monday_files
        and len(monday_files) == len(list_partition_files(log, TUESDAY)) == 1
    )
    assert spark.table(log.address).count() == 65


@pytest.mark.parametrize("n_moves", [1, 3, 5])
def test_interrupted_compaction_recovers_after_append_without_loss_or_duplicates(
    spark, log, n_moves
):
    log.append(served(spark, MONDAY, 30, n_files=3))
    with stopped_after_move(n_moves):
        compaction.compact_small_files(log, logs.PANEL_ORDER, rows_per_file=20)
    log.append(served(spark, MONDAY, 2))
    compaction.compact_small_files(log, logs.PANEL_ORDER)
    assert_same_rows(log.read().select("timestamp"), [(n,) for n in (0, 1, *range(30))])
    assert len(list_partition_files(log, MONDAY)) == 1


def test_interrupted_compaction_does_not_restore_overwritten_rows(spark, log):
    log.append(served(spark, MONDAY, 30, n_files=3))
    with stopped_after_move(2):
        compaction.compact_small_files(log, logs.PANEL_ORDER)
    log.replace_partitions(served(spark, MONDAY, 2))
    compaction.compact_small_files(log, logs.PANEL_ORDER)
    assert_same_rows(log.read().select("timestamp"), [(0,), (1,)])


FEATURES = [
    feature(1, T, 40.0),
    feature(2, T, 10.0),
    feature(2, T, 20.0),
    feature(2, T, 90.0, publish_time=5),
    feature(3, T, 30.0),
    feature(4, T, 30.0, version=2),
    feature(5, T, 30.0, width=54),
]
PREDICTIONS = [
    (500.0, 3, T, 1),
    (None, 3, T, 2),
    (7.0, 2, T, 3),
    (8.0, 3, T, 9),
    (8.0, 3, T, 9),
]


@pytest.fixture
def plain_logs(spark):
    predictions_df = make_df(spark, PREDICTIONS, schemas.PREDICTION_MESSAGE).withColumn(
        "publish_time", lit(T)
    )
    return make_df(spark, FEATURES, schemas.FEATURE_MESSAGE), predictions_df


@pytest.fixture
def colocated(large_network_spark, spark, plain_logs) -> logs.ColocatedLogs:
    table_names = [
        f"{database}.{log}"
        for database in [create_scratch_database(spark, "test")]
        for log in ("features", "predictions")
    ]
    logs.ColocatedLogs.create(spark, *table_names, n_buckets=4).append_once(
        *plain_logs, "import"
    )
    return logs.ColocatedLogs.open(large_network_spark, *table_names)


def test_missed_windows_are_backfilled_exactly_once_into_bucketed_log(
    spark, colocated, tmp_path
):
    metadata_path = str(tmp_path / "metadata")
    rejected_path = str(tmp_path / "refused")
    make_df(
        spark, [document(example.SEGMENTS, example.MODEL)], schemas.METADATA
    ).write.parquet(metadata_path)
    existing_files = set(colocated.predictions.read().inputFiles())
    with pytest.raises(UnknownVersionError):
        logs.score_missed_features(colocated, 4, metadata_path, rejected_path)
    with stopped_after_write(1, to="predictions"):
        logs.score_missed_features(colocated, 3, metadata_path, rejected_path)
    assert logs.score_missed_features(colocated, 3, metadata_path, rejected_path) == 0

    stored_df = colocated.predictions.read()
    assert_same_rows(
        stored_df.select(schemas.PREDICTION.names),
        [*PREDICTIONS, (10.0, 3, T, 2), (15.0, 3, T, 3)],
    )
    assert stored_df.filter(
        "segment_id = 3"
    ).dropna().count() == 1 and existing_files < set(stored_df.inputFiles())
    rejected_df = Table.open(spark, rejected_path).read().select("segment_id", "reason")
    assert_same_rows(rejected_df, [(4, "other_version"), (5, "length")])


def test_colocated_logs_join_without_shuffle(spark, colocated, plain_logs, capsys):
    assert_same_rows(colocated.overview(), segment_overview(*plain_logs))
    colocated.overview().explain()
    with logs.allow_bucketed_join(colocated.features.spark):
        colocated.missed_features(make_network(spark, example.SEGMENTS)).explain()
    colocated.overview(2).explain("formatted")
    plans = capsys.readouterr().out
    assert (
        "Exchange" not in plans
        and len(re.findall("SelectedBucketsCount: 1 out of 4", plans)) == 2
    )


def test_colocated_logs_reject_mismatched_buckets(spark, colocated):
    with pytest.raises(ValueError, match="same segment buckets"):
        logs.ColocatedLogs.create(
            spark,
            colocated.features.address,
            f"{colocated.predictions.address}_2",
            n_buckets=5,
        )
