"""Tests that task sizes stay bounded as the input grows. All data is synthetic."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from lanewise import schemas, session
from lanewise.config import DAY, HOUR, SLOT
from lanewise.ingest.loading import Destination, ingest_readings
from lanewise.operators.features import build_segment_features
from lanewise.operators.scoring import predict_speed
from lanewise.plans.archives import write_partitioned
from lanewise.plans.rollout import roll_out_version
from lanewise.plans.upserts import compact_feature_log
from lanewise.queries import streams
from lanewise.queries.dataset import TABLES, Dataset
from lanewise.queries.features import PREDICTION_COLUMNS
from lanewise.sources import compaction
from lanewise.sources.archives import Archives
from lanewise.sources.catalog import TableLayout
from lanewise.sources.tables import Table
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming import replay
from lanewise.streaming.running import finish
from tests import example
from tests.building import (
    T,
    make_arrow_table,
    document,
    feature,
    make_df,
    write_landing_file,
    reading,
)
from tests.comparing import assert_same_rows
from tests.failing import fail_if_write_is_buffered

ROWS_PER_TASK = 100
MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture
def small(spark, monkeypatch):
    """Return a Spark session scaled down to 100 rows per task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    scaled_session = spark.newSession()
    scaled_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"
    )
    return scaled_session


@pytest.fixture
def n_rows(spark) -> int:
    return 4 * ROWS_PER_TASK * session.get_parallelism(spark)


def get_max_file_rows(directory, pattern: str = "*.parquet") -> int:
    return max(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob(pattern)
    )


def test_feature_log_compaction_scales_task_count_with_input(small, n_rows, tmp_path):
    rows = [feature(i, T, 50.0) for i in range(n_rows)] + [feature(0, T, 60.0)] * 2
    table = compact_feature_log(
        make_df(small, rows, schemas.FEATURE_MESSAGE), str(tmp_path)
    )
    assert get_max_file_rows(tmp_path) < 2 * ROWS_PER_TASK
    counts_df = table.read().selectExpr(
        "coefficients[7] AS speed", "n_rows", "n_variants"
    )
    assert_same_rows(
        counts_df.groupBy(counts_df.columns).count(),
        [(50.0, 1, 1, n_rows - 1), (60.0, 3, 2, 1)],
    )
    assert small.conf.get("spark.sql.files.minPartitionNum", None) is None


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("is_one_key", [False, True])
def test_single_row_group_feature_log_is_aggregated_in_small_tasks(
    small, n_rows, tmp_path, monkeypatch, is_one_key
):
    rows = [feature(0 if is_one_key else i, T, float(i)) for i in range(n_rows)]
    pq.write_table(
        make_arrow_table(rows, schemas.FEATURE_MESSAGE), tmp_path / "log.parquet"
    )
    log_df = small.read.parquet(f"{tmp_path}/log.parquet")
    partition_sizes = []
    original_group_by = type(log_df).groupBy

    def spy_group_by(df, *keys):
        if "coefficients" in map(str, keys):
            partition_sizes.append(get_max_partition_rows(df))
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(log_df), "groupBy", spy_group_by)
    table = compact_feature_log(log_df, f"{tmp_path}/compact")
    assert max(partition_sizes) < 2 * ROWS_PER_TASK
    expected = (
        [(n_rows - 1.0, n_rows, n_rows)]
        if is_one_key
        else [(float(i), 1, 1) for i in range(n_rows)]
    )
    assert_same_rows(
        table.read().selectExpr("coefficients[7] AS speed", "n_rows", "n_variants"),
        expected,
    )


@pytest.mark.parametrize("n_tasks", [0, 4])
def test_already_small_tasks_are_not_shuffled(small, n_tasks):
    df = small.range(0, n_tasks * ROWS_PER_TASK, numPartitions=4)
    assert session.split_into_small_tasks(df) is df


@pytest.fixture
def dataset(n_rows, tmp_path) -> str:
    """Return a dataset directory with all readings in one file and two identical network versions."""
    tables = {
        "readings": [reading(101, T + i, 50.0) for i in range(n_rows)],
        "incidents": [],
        "weather_reports": [],
        "metadata_docs": [
            document(example.SEGMENTS, example.MODEL, version) for version in (2, 3)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLES[name]), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


@pytest.fixture
def first_slice(small, dataset, monkeypatch):
    """Return a helper that runs a query up to its feature stream and counts the first slice's readings per task."""
    partition_sizes = []

    def record_partition_sizes(batch_df, _load_id):
        partition_sizes.extend(
            row["count"]
            for row in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    def fake_stream_features(feeds, _network, _output, _quarantine, run, *_, **__):
        finish(run.start(feeds["readings"], record_partition_sizes, "probe"))
        raise RuntimeError("stopped by the test")

    def get_partition_sizes(query) -> list[int]:
        with pytest.raises(RuntimeError, match="stopped by the test"):
            query(small, dataset)
        return partition_sizes

    for module in ("features", "application"):
        monkeypatch.setattr(
            f"lanewise.streaming.{module}.stream_features", fake_stream_features
        )
    return get_partition_sizes


def test_feature_stream_reads_slice_in_small_tasks(first_slice, n_rows):
    partition_sizes = first_slice(streams.stream_features)
    assert max(partition_sizes) <= ROWS_PER_TASK and sum(
        partition_sizes
    ) == pytest.approx(n_rows / 2, rel=0.01)


def test_feed_count_stream_reads_slice_in_small_tasks(first_slice):
    assert max(first_slice(streams.stream_feed_counts)) <= ROWS_PER_TASK


def test_chained_streams_read_slice_in_small_tasks(first_slice):
    assert max(first_slice(streams.stream_feeds_to_predictions)) <= ROWS_PER_TASK


@pytest.fixture
def many_partitions(small, n_rows, monkeypatch):
    """Return the scaled-down session with far more shuffle partitions than cores, as is typical for large inputs."""
    monkeypatch.setattr(replay, "_ROWS_PER_PARTITION", ROWS_PER_TASK)
    small.conf.set(session.SHUFFLE_PARTITIONS_KEY, n_rows // ROWS_PER_TASK)
    return small


def test_chained_stream_state_is_bounded_by_core_count(
    many_partitions, dataset, n_rows, monkeypatch
):
    rows = [reading(101, T + i * SLOT, 20.0 + i % 50) for i in range(n_rows)]
    pq.write_table(
        make_arrow_table(rows, TABLES["readings"]), f"{dataset}/readings.parquet"
    )
    state_row_counts = []

    def spy_finish(queries):
        finish(queries)
        batches = [batch for query in queries for batch in query.recentProgress]
        state_row_counts.extend(
            state.numRowsTotal for batch in batches for state in batch.stateOperators
        )

    monkeypatch.setattr(replay, "finish", spy_finish)
    streamed_df = streams.stream_feeds_to_predictions(many_partitions, dataset)
    n_open_windows = 3 * HOUR // SLOT
    assert (
        max(state_row_counts)
        <= many_partitions.sparkContext.defaultParallelism * ROWS_PER_TASK
        + n_open_windows
    )

    data = Dataset(many_partitions, dataset)
    network = data.network()
    expected = (
        predict_speed(build_segment_features(data.feeds(), network), network)
        .select(PREDICTION_COLUMNS)
        .collect()
    )
    assert len(expected) == n_rows + 2
    assert_same_rows(streamed_df.select(PREDICTION_COLUMNS), expected)


@pytest.mark.parametrize(("step", "cuts"), [(1, [T]), (0, None)])
def test_unsplittable_slices_get_more_state_partitions(
    many_partitions, n_rows, tmp_path, step, cuts
):
    rows = [reading(101, T + step * i, 50.0) for i in range(n_rows)]
    partition_counts = []

    def job(_streams, run):
        partition_counts.append(run.state_partitions)
        return []

    replay.replay(
        {"readings": make_df(many_partitions, rows, TABLES["readings"])},
        str(tmp_path),
        job,
        cuts=cuts,
    )
    assert partition_counts == [n_rows // (2 * ROWS_PER_TASK)] * 2


@pytest.fixture
def slices_per_writer(small, dataset, n_rows, tmp_path, monkeypatch):
    """Return a helper that stages unsorted readings into many slices and reports the max slices written per task."""
    rows = [
        reading(101, T + i, 50.0)
        for i in random.Random(0).sample(range(n_rows), n_rows)
    ]
    pq.write_table(
        make_arrow_table(rows, TABLES["readings"]), f"{dataset}/readings.parquet"
    )
    monkeypatch.setattr(streams, "new_folder", lambda *_: f"{tmp_path}/work")

    def abort_stream(*_, **__):
        raise RuntimeError("stopped by the test")

    def get_max_slices_per_task(query) -> int:
        with pytest.raises(RuntimeError, match="stopped by the test"):
            query(small, dataset, min_slices=session.MAX_OPEN_FILES)
        files = list(tmp_path.glob("work/*/readings/*/*.parquet"))
        staged_times = [
            time
            for file in files
            for time in pq.ParquetFile(file).read()["publish_time"].to_pylist()
        ]
        assert sorted(staged_times) == sorted(row["publish_time"] for row in rows)
        assert len({file.parent for file in files}) == session.MAX_OPEN_FILES
        task_slice_pairs = {(file.name.split("-")[1], file.parent) for file in files}
        return max(Counter(task for task, _ in task_slice_pairs).values())

    for module in ("features", "application"):
        monkeypatch.setattr(
            f"lanewise.streaming.{module}.stream_features", abort_stream
        )
    return get_max_slices_per_task


def test_feed_count_stream_stages_many_slices_without_sorting(slices_per_writer):
    assert slices_per_writer(streams.stream_feed_counts) < session.MAX_OPEN_FILES


def test_chained_streams_stage_many_slices_without_sorting(slices_per_writer):
    assert (
        slices_per_writer(streams.stream_feeds_to_predictions) < session.MAX_OPEN_FILES
    )


def test_write_skips_shuffle_for_small_tasks_or_few_partition_values(small, n_rows):
    few_values_df = small.range(0, n_rows, numPartitions=1).withColumn(
        "part", col("id") % (session.MAX_OPEN_FILES - 1)
    )
    few_rows_df = small.range(0, ROWS_PER_TASK, numPartitions=1).withColumn(
        "part", col("id")
    )
    for df in (few_values_df, few_rows_df, few_rows_df.limit(0)):
        assert session.repartition_for_write(df, "part", "id") is df


def test_rollout_scales_task_count_with_copied_feature_vectors(small, n_rows, dataset):
    warehouse = Warehouse.create(small, f"{dataset}/warehouse")
    table = Table.open(small, warehouse.features)
    rows = [feature(1, T + i, 50.0, 2) for i in range(n_rows)]
    table.append(
        make_df(small, rows, schemas.FEATURE_MESSAGE).withColumn(
            "publish_date", lit(MONDAY)
        )
    )
    roll_out_version(
        small,
        2,
        3,
        MONDAY,
        TUESDAY,
        warehouse.archives,
        f"{dataset}/metadata_docs.parquet",
        warehouse,
    )
    assert (
        get_max_file_rows(table.path, "metadata_version=3/*.parquet")
        < 2 * ROWS_PER_TASK
    )
    assert_same_rows(
        table.read().groupBy("metadata_version").count(), [(2, n_rows), (3, n_rows)]
    )


def test_archive_write_does_not_buffer_input(spark, tmp_path):
    readings_df = make_df(
        spark,
        [reading(1, T, 50.0), reading(1, T + DAY, 50.0)] * 15_000,
        TABLES["readings"],
    )
    feeds = {"readings": fail_if_write_is_buffered(readings_df, tmp_path)}
    archived_df = write_partitioned(spark, feeds, Archives.under(str(tmp_path)))[
        "readings"
    ]
    assert_same_rows(
        archived_df.groupBy("publish_date").count(),
        [(MONDAY, 15_000), (TUESDAY, 15_000)],
    )


def test_mixed_date_feed_is_archived_idempotently_without_sorting(
    small, n_rows, tmp_path
):
    rows = [
        reading(i, T + i % session.MAX_OPEN_FILES * DAY, 50.0) for i in range(n_rows)
    ]
    pq.write_table(
        make_arrow_table(rows, TABLES["readings"]), tmp_path / "feed.parquet"
    )
    feeds = {"readings": small.read.parquet(f"{tmp_path}/feed.parquet")}
    for _ in range(2):
        archived_df = write_partitioned(small, feeds, Archives.under(str(tmp_path)))[
            "readings"
        ]
    assert_same_rows(archived_df.select("station_id"), [(i,) for i in range(n_rows)])
    dates_per_task = Counter(
        file.name.split("-")[1]
        for file in tmp_path.glob("readings/publish_date=*/**/*.parquet")
    )
    assert max(dates_per_task.values()) < session.MAX_OPEN_FILES


def test_ingest_writes_tables_sequentially(spark, tmp_path, monkeypatch):
    events, original_write_to = [], Table.write_to

    def spy_write_to(*args):
        events.append("begun")
        original_write_to(*args)
        events.append("ended")

    monkeypatch.setattr(Table, "write_to", spy_write_to)
    write_landing_file(
        tmp_path / "landing",
        "one.txt.gz",
        ["01/15/2024 08:00:00,1,4,880,N,ML,0.5,10,100,90,0.1,55", "short"],
    )
    destination = Destination.open(
        spark, Warehouse.create(spark, f"{tmp_path}/warehouse"), "readings"
    )
    report_df = ingest_readings(f"{tmp_path}/landing", destination, days=None)
    assert_same_rows(report_df, [("one.txt.gz", 1, 1, "loaded")])
    assert events == ["begun", "ended"] * 3


@pytest.mark.parametrize(("width", "n_files"), [(1, 1), (55, 3)])
def test_compaction_writes_more_files_for_wider_rows(
    spark, tmp_path, monkeypatch, width, n_files
):
    monkeypatch.setattr(compaction, "SORT_BYTES", 2**24, raising=False)
    df = spark.range(210_000).selectExpr(
        "id", f"array_repeat(0D, {width}) AS coefficients", "'a' AS note"
    )
    table = Table.create(spark, str(tmp_path), TableLayout(df.schema.toNullable()))
    table.append(df)
    compaction.compact_small_files(table, ["id"])
    assert len(table.read().inputFiles()) == n_files and table.read().count() == 210_000
