import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from lanewise import schemas
from lanewise.config import DAY, MICROS
from lanewise.plans import upserts
from lanewise.plans.archives import quarantine_invalid_rows, write_partitioned
from lanewise.sources.archives import Archives
from lanewise.sources.files import ScratchFolder
from lanewise.sources.tables import Table
from lanewise.sources.workspace import intermediates, materialize, get_checkpoint_dir
from tests.building import (
    T,
    format_detector_time,
    make_feeds,
    make_df,
    incident,
    write_landing_file,
    make_network,
    reading,
    weather_report,
    segment,
)
from tests.comparing import assert_same_rows
from tests.failing import stopped_after_write


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3), "test").inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in path


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )


def test_scratch_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ScratchFolder(spark, tmp_path)


def test_externally_written_table_keeps_schema_and_partitioning(spark, tmp_path):
    path = str(tmp_path / "table")
    make_df(
        spark, [(1, "kept", "x")], "id int, note string, part string"
    ).write.partitionBy("part").parquet(path)
    table = Table.open(spark, path)
    new_df = make_df(spark, [("y", 2, True)], "part string, id long, extra boolean")
    table.append(new_df)
    assert_same_rows(spark.read.parquet(path), [(1, "kept", "x"), (2, None, "y")])
    with pytest.raises(ValueError, match="partitioned by load_id"):
        table.replace_partitions(new_df, load_id=["monday"])


def test_replace_partitions_clears_partition_with_special_characters(spark, tmp_path):
    partition_values = ["a/b: {c,d}*%", "a/b: c", "e ?"]
    make_df(
        spark, enumerate(partition_values), "id int, part string"
    ).write.partitionBy("part").parquet(str(tmp_path / "table"))
    table = Table.open(spark, str(tmp_path / "table"))
    table.replace_partitions(table.read([]), part=partition_values[:1])
    assert_same_rows(table.read().select("id"), [(1,), (2,)])


def test_intermediates_are_deleted_on_exit_and_leave_session_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    with intermediates(spark, "test") as materialize_temp:
        files = [
            Path(path.removeprefix("file:"))
            for path in materialize_temp(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert (
        files
        and not any(file.exists() for file in files)
        and spark.conf.getAll == original_conf
    )


def lines(spark, *rows: tuple[str, int, int, float]):
    return make_df(
        spark,
        [
            (
                file_name,
                1,
                f"{format_detector_time(ts)},{station_id},4,880,N,ML,,,,,,{speed}",
            )
            for file_name, station_id, ts, speed in rows
        ],
        schemas.DETECTOR_LINE,
    )


def test_upsert_recovers_from_failure_and_preserves_other_partitions_and_corrections(
    spark, tmp_path
):
    archived_rows = [
        reading(1, T, 50.0, total_flow=9),
        reading(2, T, 50.0),
        reading(1, T - DAY, 50.0),
    ]
    table = upserts.store_keyed_readings(
        make_feeds(spark, archived_rows)["readings"], str(tmp_path)
    )
    other_day_files = list_data_files(tmp_path / "day=2024-01-14")
    corrections_df = lines(spark, ("day_r2", 1, T, 20.0), ("day_r2", 3, T, 30.0))

    with stopped_after_write(1):
        upserts.upsert_readings(table, corrections_df)
    # Simulate the worst-case failure: the old partition is deleted but its replacement is not in place yet.
    shutil.rmtree(tmp_path / "day=2024-01-15")
    upserts.upsert_readings(table, corrections_df)
    upserts.upsert_readings(table, lines(spark, ("day", 1, T, 99.0)))

    expected = [
        (1, 20.0, None, "updated"),
        (2, 50.0, None, "kept"),
        (3, 30.0, None, "inserted"),
        (1, 50.0, None, "kept"),
    ]
    assert_same_rows(
        table.read().select("station_id", "average_speed", "total_flow", "action"),
        expected,
    )
    assert (
        other_day_files
        and list_data_files(tmp_path / "day=2024-01-14") == other_day_files
    )


def test_upsert_keeps_last_line_of_latest_file_revision(spark, tmp_path):
    for file_name, speeds in {
        "d4_2024_01_15.txt.gz": [70],
        "d4_2024_01_15_r2.txt.gz": [50, 60, 40],
    }.items():
        write_landing_file(
            tmp_path / "landing",
            file_name,
            [
                f"{format_detector_time(T)},1,4,880,N,ML,,,,,,{speed}"
                for speed in speeds
            ],
        )
    table = Table.create(spark, tmp_path / "keyed", upserts.KEYED_READINGS_LAYOUT)
    upserts.upsert_daily_files(table, str(tmp_path / "landing"), [date(2024, 1, 15)])
    assert_same_rows(
        table.read().select("average_speed", "file_name"),
        [(40.0, "d4_2024_01_15_r2.txt.gz")],
    )


def test_refresh_updates_only_windows_with_late_readings_and_is_idempotent(
    spark, tmp_path
):
    network = make_network(
        spark, [segment(1, {"1": 0.5, "2": 0.5}), segment(2, {"2": 0.5, "3": 0.5})]
    )
    rows = [
        reading(2, T, 30.0),
        reading(3, T, 30.0),
        reading(1, T - DAY, 30.0),
        reading(1, T + 600, 30.0, lag=901),
    ]
    readings_df = make_feeds(spark, rows)["readings"]
    is_late = upserts.is_late(900)
    table = upserts.store_segment_speeds(
        readings_df.filter(~is_late), network, str(tmp_path)
    )
    other_day_files = list_data_files(tmp_path / "day=2024-01-14")
    for late_df in (
        readings_df.filter(is_late),
        readings_df.filter(is_late),
        readings_df.limit(0),
    ):
        upserts.refresh_late_speeds(table, late_df, readings_df, network)

    expected = [
        (1, T + 300, 40.0, 40.0, "kept"),
        (1, T + 600, 40.0, 40.0, "kept"),
        (1, T + 900, 30.0, 40.0, "refreshed"),
    ]
    expected += [(1, T + end, 40.0, None, "inserted") for end in (1200, 1500)]
    expected += [(2, T + end, 30.0, 30.0, "kept") for end in (300, 600, 900)]
    stored_df = table.read()
    assert_same_rows(
        stored_df.filter(stored_df["day"] == date(2024, 1, 15)).drop("day"), expected
    )
    assert (
        other_day_files
        and list_data_files(tmp_path / "day=2024-01-14") == other_day_files
    )


def test_incident_state_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def make_snapshot(message_id: str, updated: str, lag: int):
        row = incident(
            T,
            "INCIDENT",
            "Major",
            0.0,
            0.0,
            lag,
            id="a",
            message_id=message_id,
            updated=updated,
        )
        return make_feeds(spark, incidents=[row])["incidents"]

    latest_df = make_snapshot("1", "2024-01-15T17:00Z", 0)
    stale_df = make_snapshot("2", "2024-01-15T16:00Z", DAY)
    table = Table.create(spark, tmp_path, upserts.INCIDENT_STATE_LAYOUT)
    for snapshot_df in (stale_df, latest_df, make_snapshot("3", "?", 9), stale_df):
        previous_files = list_data_files(tmp_path)
        upserts.merge_incident_state(table, snapshot_df)
        assert previous_files < list_data_files(tmp_path)
    columns = ["message_id", "first_seen", "last_seen"]
    expected = [("1", T * MICROS, (T + DAY) * MICROS)]
    assert_same_rows(upserts.incident_state(table).select(columns), expected)
    upserts.compact_incident_state(table)
    assert_same_rows(table.read().select(columns), expected)


def test_quarantine_preserves_all_columns_of_invalid_rows(spark, tmp_path):
    feeds = make_feeds(
        spark,
        weather=[
            weather_report("Alder", T, ["Hail"], 5, base="kept"),
            weather_report("Alder", T, ["Rain"], 5),
        ],
    )
    (row,) = quarantine_invalid_rows(spark, feeds, str(tmp_path))["weather"].collect()
    assert (row.base, row.weather[0].main, row.reason) == ("kept", "Hail", "condition")


def test_import_appends_new_loads_skips_duplicates_and_rejects_load_id_conflicts(
    spark, tmp_path
):
    def import_readings(*station_ids: int, load_id: str | None = None) -> list[int]:
        feeds = {
            "readings": make_feeds(
                spark, [reading(station_id, T, 50.0) for station_id in station_ids]
            )["readings"]
        }
        stored_df = write_partitioned(
            spark, feeds, Archives.under(str(tmp_path)), load_id
        )["readings"]
        return sorted(row.station_id for row in stored_df.collect())

    assert import_readings() == []
    assert import_readings(1, 1, 2) == import_readings(2, 1, 1) == [1, 1, 2]
    assert import_readings(3, 3, 2) == [1, 1, 2, 2, 3, 3]
    assert (
        import_readings(4, load_id="monday")
        == import_readings(4, load_id="monday")
        == [1, 1, 2, 2, 3, 3, 4]
    )
    with pytest.raises(ValueError, match="monday already, with other rows"):
        import_readings(5, load_id="monday")
    assert not list_data_files(tmp_path / "readings" / "_loads")
