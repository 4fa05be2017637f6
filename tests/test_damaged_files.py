"""Tests for truncated and corrupt landing files. All data is synthetic and deliberately corrupted."""

import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.ingest import loading
from lanewise.sources import integrity
from lanewise.sources.warehouse import Warehouse
from tests.building import T, format_detector_time
from tests.comparing import assert_same_rows
from tests.failing import stopped_after_write

VALID_GZIP = gzip.compress(
    "".join(
        f"{format_detector_time(T)},{n * 7919},4,880,N,ML,,,,1,,60\n"
        for n in range(20_000)
    ).encode()
)
CORRUPT_FILES = {
    "cut.txt.gz": (VALID_GZIP[: len(VALID_GZIP) // 2], "truncated_file"),
    "no end.txt.gz": (VALID_GZIP[:-1], "truncated_file"),
    "nothing.txt.gz": (b"", "truncated_file"),
    "bad sum.txt.gz": (VALID_GZIP[:-8] + b"\0\0\0\0" + VALID_GZIP[-4:], "corrupt_file"),
    "page.txt.gz": (b"<html>Please log in again</html>", "corrupt_file"),
}
VALID_FILES = {
    "whole.txt.gz": (VALID_GZIP + gzip.compress(b"header\n"), 20_000, 1),
    "empty.txt.gz": (gzip.compress(b""), 0, 0),
}


@pytest.fixture
def landing(tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    for name, (content, *_) in (CORRUPT_FILES | VALID_FILES).items():
        (landing_dir / name).write_bytes(content)
    return landing_dir


@pytest.fixture
def to(spark, tmp_path):
    return loading.Destination.open(
        spark, Warehouse.create(spark, str(tmp_path / "warehouse")), "readings"
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.binary(max_size=200), min_size=1, max_size=3))
def test_gzip_is_valid_only_if_it_ends_at_member_boundary(payloads):
    members = [gzip.compress(payload) for payload in payloads]
    content = b"".join(members)
    valid_sizes = [
        size
        for size in range(len(content) + 1)
        if integrity.gzip_damage(content[:size]) is None
    ]
    assert valid_sizes == [
        len(b"".join(members[: index + 1])) for index in range(len(members))
    ]


@pytest.mark.parametrize("whole_file_bytes", [integrity.WHOLE_FILE_BYTES, 0])
def test_detects_corruption_in_small_and_large_files(
    spark, landing, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(integrity, "WHOLE_FILE_BYTES", whole_file_bytes)
    sizes = {file.name: file.stat().st_size for file in landing.iterdir()}
    assert integrity.find_corrupt_files(spark, str(landing), sizes) == {
        name: reason for name, (_, reason) in CORRUPT_FILES.items()
    }


def test_corrupt_files_are_quarantined_and_repaired_copy_loads_once(landing, to):
    def ingest():
        return loading.ingest_readings(str(landing), to, days=None)

    def build_expected_report(status: str, *repaired_files: str) -> list[tuple]:
        corrupt_entries = [
            (name, 0, 0, "damaged")
            for name in CORRUPT_FILES
            if name not in repaired_files
        ]
        return corrupt_entries + [
            (name, *counts, status) for name, (_, *counts) in VALID_FILES.items()
        ]

    assert_same_rows(ingest(), build_expected_report("loaded"))
    assert_same_rows(ingest(), build_expected_report("skipped"))
    assert to.archive.read().count() == 20_000

    (landing / "cut.txt.gz").write_bytes(VALID_GZIP)
    with stopped_after_write(1):
        ingest()
    assert_same_rows(
        ingest(),
        [
            *build_expected_report("skipped", "cut.txt.gz"),
            ("cut.txt.gz", 20_000, 0, "skipped"),
        ],
    )
    assert_same_rows(
        to.archive.read().groupBy("load_id").count(),
        [("whole.txt.gz", 20_000), ("cut.txt.gz", 20_000)],
    )
    file_errors = [(name, None, reason) for name, (_, reason) in CORRUPT_FILES.items()]
    assert_same_rows(
        to.quarantine.read().drop("load_id"),
        [*file_errors, ("whole.txt.gz", "header", "too_few_cells")],
    )
    assert {row.load_id for row in to.ledger.read().collect()} == {
        *CORRUPT_FILES,
        *VALID_FILES,
    }


def test_load_with_only_corrupt_files_is_recorded(tmp_path, to):
    (tmp_path / "cut.txt.gz").write_bytes(VALID_GZIP[:100])
    assert_same_rows(
        loading.ingest_readings(str(tmp_path), to, days=None),
        [("cut.txt.gz", 0, 0, "damaged")],
    )
    assert_same_rows(
        to.quarantine.read().select("file_name", "reason"),
        [("cut.txt.gz", "truncated_file")],
    )


def test_strict_load_reports_corrupt_file_and_writes_nothing(landing, to):
    with pytest.raises(
        loading.RejectedPayloadError, match="bad sum.txt.gz: corrupt_file"
    ):
        loading.ingest_readings(str(landing), to, days=None, strict=True)
    assert to.archive.read().isEmpty() and to.ledger.read().isEmpty()


def test_write_metrics_are_exact_at_max_files_per_load(spark, to):
    lines = spark.range(3 * loading.FILES_PER_LOAD + 1, numPartitions=5).selectExpr(
        f"string(id % {loading.FILES_PER_LOAD}) AS load_id",
        "if(id = 0, 'bad', NULL) AS reason",
        "id AS publish_time",
    )
    to.add(lines, {str(load_id): {} for load_id in range(loading.FILES_PER_LOAD)})
    assert_same_rows(
        to.load_counts(),
        [(str(n), 3, int(n == 0)) for n in range(loading.FILES_PER_LOAD)],
    )


def test_file_truncated_at_member_boundary_is_flagged_when_full_copy_arrives(
    tmp_path, to
):
    file = tmp_path / "day.txt.gz"
    file.write_bytes(VALID_GZIP)
    assert_same_rows(
        loading.ingest_readings(str(tmp_path), to, days=None),
        [(file.name, 20_000, 0, "loaded")],
    )
    assert loading.find_changed_files(str(tmp_path), to, days=None).isEmpty()
    file.write_bytes(VALID_GZIP + VALID_GZIP)
    assert_same_rows(
        loading.ingest_readings(str(tmp_path), to, days=None),
        [(file.name, 20_000, 0, "skipped")],
    )
    assert_same_rows(
        loading.find_changed_files(str(tmp_path), to, days=None),
        [(file.name, len(VALID_GZIP), 2 * len(VALID_GZIP))],
    )
    with pytest.raises(loading.RejectedPayloadError, match="day.txt.gz: changed"):
        loading.ingest_readings(str(tmp_path), to, days=None, strict=True)
    assert to.archive.read().count() == 20_000
