"""Tests for small-file compaction of tables used as streaming sources and sinks. All rows are synthetic."""

import pytest

from lanewise.plans.logs import PANEL_ORDER, compact_log
from lanewise.schemas import LONG, TEXT, build_struct
from lanewise.sources import layouts
from lanewise.sources.catalog import TableLayout
from lanewise.sources.compaction import compact_small_files
from lanewise.sources.followers import list_consumers
from lanewise.sources.tables import Table
from lanewise.sources.workspace import create_scratch_database
from lanewise.streaming.following import consume_table
from lanewise.streaming.running import StreamConfig, finish
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.failing import stopped_after_move, stopped_after_signing

ROW_SCHEMA = build_struct(segment_id=LONG, timestamp=LONG, road=TEXT)
ROAD_PARTITIONED_LAYOUT = TableLayout(ROW_SCHEMA, ("road",))
SPECIAL_CHARS_ROAD = "I-880 N+S: 100% [a/b]"


class TableCopyStream:
    """A stream that copies a source table to its own sink table, with one partition per micro-batch."""

    def __init__(self, source: Table, base_dir, address: str | None = None):
        self.source = source
        self.run = StreamConfig(f"{base_dir}/checkpoint")
        self.table = Table.create(
            source.spark,
            address or f"{base_dir}/rows",
            layouts.partitioned_by_load(ROW_SCHEMA),
        )

    def catch_up(self) -> list[int]:
        finish(consume_table(self.source, self.table.append_once, self.run, "copy"))
        return sorted(row.timestamp for row in self.table.read().collect())


@pytest.fixture
def log(spark, tmp_path) -> Table:
    return Table.create(spark, tmp_path / "the log", ROAD_PARTITIONED_LAYOUT)


def load(log: Table, *timestamps: int) -> None:
    """Append one single-row file per timestamp."""
    for ts in timestamps:
        log.append_once(
            make_df(log.spark, [(1, ts, SPECIAL_CHARS_ROAD)], ROW_SCHEMA), str(ts)
        )


def count_files_after_merge(log: Table) -> int:
    compact_small_files(log, PANEL_ORDER)
    return len(log.read().inputFiles())


def test_compaction_waits_for_all_consumers_and_causes_no_duplicates(log, tmp_path):
    early_consumer = TableCopyStream(log, tmp_path / "early")
    late_consumer = TableCopyStream(log, tmp_path / "late")
    load(log, 0, 1, 2)
    assert early_consumer.catch_up() == [0, 1, 2]
    load(log, 3, 4)
    assert count_files_after_merge(log) == 3
    assert late_consumer.catch_up() == early_consumer.catch_up() == [0, 1, 2, 3, 4]

    load(log, 5)
    assert (
        early_consumer.catch_up() == [0, 1, 2, 3, 4, 5]
        and count_files_after_merge(log) == 2
    )
    assert (
        late_consumer.catch_up() == [0, 1, 2, 3, 4, 5]
        and count_files_after_merge(log) == 1
    )
    assert (
        early_consumer.catch_up() == [0, 1, 2, 3, 4, 5]
        and compact_small_files(log, PANEL_ORDER) == []
    )


def test_batch_can_be_replayed_after_compaction(log, tmp_path):
    consumer = TableCopyStream(log, tmp_path / "copy")
    load(log, 0, 1)
    with stopped_after_signing():
        consumer.catch_up()
    assert count_files_after_merge(log) == 1
    load(log, 2)
    assert consumer.catch_up() == [0, 1, 2]


def test_new_consumer_reads_all_rows_after_interrupted_compaction(log, tmp_path):
    load(log, 0, 1, 2)
    with stopped_after_move(3):
        compact_small_files(log, PANEL_ORDER)
    assert TableCopyStream(log, tmp_path / "copy").catch_up() == [0, 1, 2]


def test_deregistered_consumer_does_not_block_compaction_and_cannot_resume(
    spark, tmp_path
):
    log = Table.create(spark, tmp_path / "plain", TableLayout(ROW_SCHEMA))
    consumer = TableCopyStream(log, tmp_path / "copy")
    assert consumer.catch_up() == [] and compact_small_files(log, PANEL_ORDER) == []
    load(log, 0, 1)
    assert count_files_after_merge(log) == 2
    list_consumers(log)[0].resign()
    assert count_files_after_merge(log) == 1
    with pytest.raises(ValueError, match="does not follow"):
        consumer.catch_up()


@pytest.mark.parametrize("by_name", [False, True])
def test_micro_batches_are_compacted_per_stream_and_batch_loads_stay_replaceable(
    spark, log, tmp_path, by_name
):
    consumer = TableCopyStream(
        log,
        tmp_path / "copy",
        f"{create_scratch_database(spark, 'test')}.copy" if by_name else None,
    )
    consumer.table.append_once(
        make_df(spark, [(1, 9, SPECIAL_CHARS_ROAD)], ROW_SCHEMA), "batch-v3"
    )
    for ts in range(3):
        load(log, ts)
        consumer.catch_up()
    consumer.table.refresh()
    report = compact_log(consumer.table)
    assert (report.before.n_files, report.after.n_files, report.after.n_rows) == (
        4,
        2,
        4,
    )
    consumer.table.replace_partitions(
        make_df(spark, [], consumer.table.layout.schema), load_id=["batch-v3"]
    )
    assert consumer.catch_up() == [0, 1, 2]


def test_partition_with_external_location_is_compacted_in_place(spark, tmp_path):
    log = Table.create(
        spark, f"{create_scratch_database(spark, 'test')}.log", ROAD_PARTITIONED_LAYOUT
    )
    spark.sql(
        f"ALTER TABLE {log.address} ADD PARTITION (road = '{SPECIAL_CHARS_ROAD}') LOCATION '{tmp_path}/else where'"
    )
    load(log, 0, 1)
    assert (
        count_files_after_merge(log)
        == len(list(tmp_path.glob("else where/*.parquet")))
        == 1
    )
    assert_same_rows(
        log.read(), [(1, 0, SPECIAL_CHARS_ROAD), (1, 1, SPECIAL_CHARS_ROAD)]
    )


def test_consumer_reads_files_without_caching(log, tmp_path, capsys):
    load(log, 0, 1)
    finish(
        consume_table(
            log,
            lambda batch, _: batch.explain(),
            StreamConfig(f"{tmp_path}/checkpoint"),
            "plan",
        )
    )
    plan = capsys.readouterr().out
    assert "Scan" in plan and "InMemory" not in plan
    assert count_files_after_merge(log) == 1
