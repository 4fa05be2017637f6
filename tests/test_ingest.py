import json
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import ArrayType, StructType

from lanewise import schemas
from lanewise.ingest import loading
from lanewise.ingest.readings import decode_readings, nullify_defaults
from lanewise.ingest.responses import (
    INCIDENT_FORMAT,
    WEATHER_FORMAT,
    decode_incidents,
    decode_weather,
)
from lanewise.plans.application import run_day
from lanewise.queries.dataset import Dataset
from lanewise.schemas import DOUBLE, LONG, TEXT, build_struct
from lanewise.sources import layouts
from lanewise.sources.landing import read_daily_files
from lanewise.sources.tables import MissingTableError, Table
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.ingest import stream_ingest
from lanewise.streaming.running import StreamConfig, finish
from tests import example
from tests.awkward_data import write_edge_case_tables
from tests.building import (
    T,
    document,
    make_df,
    write_landing_file,
    write_landing_responses,
)
from tests.comparing import assert_same_rows, data_folder
from tests.failing import stopped_after_write

# All input lines and response bodies in this file are synthetic, and many are intentionally malformed.
STATION_LINE = "01/15/2024 07:55:00,101,4,880,N,ML,,20,100,0,0.05,61.5"


def destination(spark, feed: str, base_dir: Path) -> loading.Destination:
    return loading.Destination.open(
        spark, Warehouse.create(spark, str(base_dir / "warehouse")), feed
    )


def decode_lines(spark, lines) -> dict:
    return {
        row.line: row
        for row in decode_readings(
            make_df(spark, [(line,) for line in lines], "line string")
        ).collect()
    }


def test_decodes_lane_groups(spark):
    expected = {
        "": [],
        ",10,40,0.04,63.0,1": [(10, 40, 0.04, 63.0, True)],
        ",,junk,,,0, 10 ,040,.5,-1,2": [(10, 40, 0.5, -1.0, False)],
        ",,,,,": [(None, None, None, None, False)],
        ",10,junk": [],
        ",1,1,1,1,1" * 3000: [(1, 1, 1.0, 1.0, True)] * 3000,
    }
    rows = decode_lines(spark, [STATION_LINE + suffix for suffix in expected])
    assert {
        line.removeprefix(STATION_LINE): row.lanes for line, row in rows.items()
    } == expected
    assert {
        (row.reason, row.station_length, row.total_flow, row.publish_time)
        for row in rows.values()
    } == {(None, 0.0, 0, (T - 300) * 10**6)}


def test_reading_rejection_reasons(spark):
    expected = {
        "": "too_few_cells",
        STATION_LINE[:30]: "too_few_cells",
        STATION_LINE.replace("07:55", "25:55"): "invalid_time",
    }
    expected |= {
        STATION_LINE.replace(",880,", f",{number},"): None
        for number in ("4294967295", "0" * 30 + "7", " 7 ", "")
    }
    expected |= {
        STATION_LINE.replace(",880,", f",{number},"): "bad_number"
        for number in ("4294967296", "9" * 30, "-1", "1.0")
    }
    expected |= {
        STATION_LINE + lane: "bad_number"
        for lane in (",1,1,NaN,1,1", ",1,1,1e999,1,1", ",1,1,1d,1,1", ",1,1,1,1,x")
    }
    assert {
        line: row.reason for line, row in decode_lines(spark, expected).items()
    } == expected


def test_nullify_defaults_is_idempotent(spark):
    nullified_df = nullify_defaults(
        decode_readings(make_df(spark, [(STATION_LINE + ",0,0,0,1,0",)], "line string"))
    )
    (row,) = nullified_df.collect()
    assert (row.station_length, row.total_flow, row.lanes) == (
        None,
        None,
        [(None, None, None, 1.0, None)],
    )
    assert nullify_defaults(nullified_df).collect() == [row]


def reference_decode(value, data_type, feed_format):
    """Recursively decode a parsed JSON value in pure Python. Raise ValueError if it should be rejected."""
    if value is None:
        return [] if isinstance(data_type, ArrayType) else None
    if (
        isinstance(data_type, ArrayType)
        and isinstance(value, list)
        and None not in value
    ):
        return [
            reference_decode(element, data_type.elementType, feed_format)
            for element in value
        ]
    if isinstance(data_type, StructType) and isinstance(value, dict):
        remaining, fields = dict(value), {}
        if feed_format.lenient_keys:
            remaining |= {
                key[1:]: member for key, member in value.items() if key.startswith("+")
            }
        for field in data_type:
            camel_case = field.name[0] + field.name.title().replace("_", "")[1:]
            keys = [
                feed_format.feed_keys.get(field.name),
                field.name,
                camel_case if feed_format.lenient_keys else None,
            ]
            candidates = [
                member
                for key in keys
                if (member := remaining.pop(key, None)) is not None
            ] or [None]
            fields[field.name] = [
                reference_decode(member, field.dataType, feed_format)
                for member in candidates
            ][0]
        if feed_format.lenient_keys or not remaining:
            return fields
    if data_type == TEXT and isinstance(value, str):
        return value
    if (
        type(value) in (int, float, str)
        and data_type == DOUBLE
        and math.isfinite(float(value))
    ):
        return float(value)
    if (
        type(value) in (int, float, str)
        and data_type == LONG
        and float(value).is_integer()
        and abs(Decimal(value)) < 2**63
    ):
        return int(Decimal(value))
    raise ValueError(value)


def reference_accepted_rows(value, feed_format) -> list[tuple]:
    try:
        return (
            [tuple(reference_decode(value, feed_format.schema, feed_format).values())]
            if value is not None
            else []
        )
    except ValueError:
        return []


def parse_json_or_none(body: str | None):
    try:
        return json.loads(body or "", parse_constant=int)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def landed(request, spark, tmp_path_factory) -> Dataset:
    use_edge_cases = request.param == "awkward"
    return Dataset(
        spark,
        (
            write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
            if use_edge_cases
            else data_folder("sf0.01")
        ),
    )


def test_weather_decoding_matches_reference(landed):
    responses_df = landed["weather_responses"]
    expected = [
        (row.response_id, *record)
        for row in responses_df.collect()
        for record in reference_accepted_rows(
            parse_json_or_none(row.body), WEATHER_FORMAT
        )
    ]
    decoded_df = (
        decode_weather(responses_df)
        .filter("reason IS NULL")
        .select("response_id", *schemas.WEATHER_REPORT.names)
    )
    assert 0 < len(expected) < responses_df.count()
    assert_same_rows(decoded_df, expected, tolerance=0)


def test_incident_decoding_matches_reference(landed):
    pages_df, expected = landed["incident_pages"], []
    for row in pages_df.collect():
        page = parse_json_or_none((row.body or "").removeprefix("\ufeff"))
        events = page.get("events") if isinstance(page, dict) else None
        for position, event in enumerate(events if isinstance(events, list) else []):
            expected += [
                (row.page_id, position, *record)
                for record in reference_accepted_rows(event, INCIDENT_FORMAT)
            ]
    decoded_df = (
        decode_incidents(pages_df)
        .filter("reason IS NULL")
        .select("page_id", "position", *schemas.INCIDENT.names)
    )
    assert_same_rows(decoded_df, expected, tolerance=0)


def test_weather_rejection_reasons(spark):
    expected = {
        '{"cod": "200", "snow": null, "main": {"pressure": 1e3}}': None,
        '{"visibility": "10000.0", "dt": "1e3"}': None,
        '{"name": "x"} and more': "malformed_body",
        '{"dt":1},"end of the landed body"] junk': "malformed_body",
        '{"dt": "1.5"}': "wrong_type: $.dt",
        '{"dt": "1e19"}': "wrong_type: $.dt",
        '{"name": "x",}': "malformed_body",
        '{"name": "x" "dt": 1}': "malformed_body",
        '{"name": "line\nbreak"}': "malformed_body",
        '{"dt": 01}': "malformed_body",
        "[]": "wrong_type: $",
        '{"uv": null}': "unknown_key: $.uv",
        '{"weather": [{"id": 1}, {"Id": 2}]}': "unknown_key: $.weather[].Id",
        '{"weather": [{}, null]}': "wrong_type: $.weather[]",
        '{"wind": {"deg": 1.5}}': "wrong_type: $.wind.deg",
        '{"dt": true}': "wrong_type: $.dt",
        '{"dt": 9223372036854775808}': "wrong_type: $.dt",
        '{"name": 7}': "wrong_type: $.name",
    }
    rows = [
        {"response_id": response_id, "body": body}
        for response_id, body in enumerate(expected)
    ]
    decoded_rows = (
        decode_weather(make_df(spark, rows, schemas.WEATHER_RESPONSE))
        .select("response_id", "reason", "body")
        .collect()
    )
    assert [row[1:] for row in sorted(decoded_rows)] == [
        (reason, reason and body) for body, reason in expected.items()
    ]


def test_plus_prefixed_key_overrides_unprefixed_key_regardless_of_values(spark):
    events = [
        {"+headline": "Vénthumere \U0001f6a7", "headline": "plain"},
        {
            "headline": "plain",
            "+headline": None,
            "description": 'says "+id": null',
            "id": "kept",
        },
        {
            "roads": 5,
            "+roads": [{"areas": "wrong", "+areas": [{"id": "7"}], "name": "A1"}],
            "id": "kept",
        },
        {"headline": "plain", "++headline": "unknown key"},
        '{"id": "text that only looks like an event"}',
    ]
    bodies = [
        json.dumps({"events": events}, ensure_ascii=escaped, indent=1)
        for escaped in (True, False)
    ]
    decoded_df = decode_incidents(
        make_df(spark, [{"body": body} for body in bodies], schemas.INCIDENT_PAGE)
    )
    expected = [
        (None, "Vénthumere \U0001f6a7", None, None, [], []),
        (None, None, "kept", 'says "+id": null', [], []),
        (None, None, "kept", None, ["A1"], [7]),
        (None, "plain", None, None, [], []),
        ("wrong_type: $", None, None, None, None, None),
    ]
    select_exprs = [
        "reason",
        "headline",
        "id",
        "description",
        "roads.name",
        "flatten(roads.areas).id AS areas",
    ]
    assert_same_rows(decoded_df.selectExpr(select_exprs), expected * 2)


def test_read_daily_files_opens_only_requested_days(spark, tmp_path):
    for name in (
        "d4_2023_12_31.txt.gz",
        "d4_2024_01_14.txt.gz",
        "d 4+%_2024_01_14_r2.txt.gz",
    ):
        write_landing_file(tmp_path, name, [STATION_LINE])
    (tmp_path / "d4_2024_01_15.txt.gz").write_text("not gzip")

    def read_file_names(**request) -> set[str]:
        return {
            row.file_name
            for row in read_daily_files(spark, str(tmp_path), **request).collect()
        }

    assert read_file_names(as_of=datetime(2024, 1, 16, 3)) == {
        "d4_2024_01_14.txt.gz",
        "d 4+%_2024_01_14_r2.txt.gz",
    }
    assert read_file_names(days=[date(2023, 12, 31), date(2024, 6, 1)]) == {
        "d4_2023_12_31.txt.gz"
    }
    assert read_file_names(days=[date(2020, 1, 1)]) == set()


def test_destination_requires_existing_archive(spark, tmp_path):
    with pytest.raises(MissingTableError):
        loading.Destination.open(spark, Warehouse(str(tmp_path)), "readings")


def test_detector_files_are_loaded_exactly_once_using_archive_schema(spark, tmp_path):
    archive_schema = build_struct(average_speed=DOUBLE, station_id=LONG, note=TEXT)
    Table.create(
        spark,
        tmp_path / "warehouse" / "readings",
        layouts.partitioned_by_date_and_load(archive_schema),
    )
    landing = tmp_path / "landing"
    target = destination(spark, "readings", tmp_path)
    write_landing_file(
        landing, "a_2024_01_15.txt.gz", [STATION_LINE, STATION_LINE, "header"]
    )
    with pytest.raises(
        loading.RejectedPayloadError, match="a_2024_01_15.txt.gz: too_few_cells"
    ):
        loading.ingest_readings(str(landing), target, days=None, strict=True)
    assert target.archive.read().isEmpty()

    with stopped_after_write(1):
        loading.ingest_readings(str(landing), target, days=None)
    loading.ingest_readings(str(landing), target, days=None)
    (landing / "a_2024_01_15.txt.gz").write_text(
        "no longer readable, and no longer needed"
    )
    write_landing_file(landing, "b_2024_01_15.txt.gz", [STATION_LINE])
    report = loading.ingest_readings(
        str(landing), target, as_of=datetime(2024, 1, 16, 20)
    )

    assert_same_rows(
        report,
        [
            ("a_2024_01_15.txt.gz", 2, 1, "skipped"),
            ("b_2024_01_15.txt.gz", 1, 0, "loaded"),
        ],
    )
    assert_same_rows(
        target.archive.read().drop("load_id"),
        [(61.5, 101, None, date(2024, 1, 15))] * 3,
    )
    assert_same_rows(
        target.quarantine.read().drop("load_id"),
        [("a_2024_01_15.txt.gz", "header", "too_few_cells")],
    )


@pytest.mark.parametrize("partition_by", [[], ["publish_date"]])
def test_external_archive_loads_each_file_exactly_once_across_failures(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(loading, "FILES_PER_LOAD", 2)
    archive = tmp_path / "warehouse" / "readings"
    landing = tmp_path / "landing"
    existing_df = make_df(
        spark, [(7, date(2024, 1, 15))], "station_id long, publish_date date"
    )
    existing_df.write.partitionBy(partition_by).parquet(str(archive))
    existing_files = set(archive.rglob("*.parquet"))
    names = ["a.txt.gz", "b [1]{2,3}*.txt.gz", "c +%20.txt.gz"]
    for station, name in enumerate(names):
        write_landing_file(
            landing, name, [STATION_LINE.replace(",101,", f",{station},"), "header"]
        )

    target = loading.Destination.open(spark, Warehouse(str(archive.parent)), "readings")
    for n_writes in (1, 5):
        with stopped_after_write(n_writes):
            loading.ingest_readings(str(landing), target, days=None)
    assert_same_rows(
        loading.ingest_readings(str(landing), target, days=None),
        [(name, 1, 1, "skipped") for name in names],
    )
    assert_same_rows(
        spark.read.parquet(str(archive)),
        [(station, date(2024, 1, 15)) for station in (0, 1, 2, 7)],
    )
    assert_same_rows(
        target.quarantine.read().select("file_name"), [(name,) for name in names]
    )
    assert existing_files < set(archive.rglob("*.parquet"))


def test_large_detector_file_is_split_across_tasks_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loading, "GZIP_BYTES_PER_TASK", (200, 200))
    landing = tmp_path / "landing"
    target = destination(spark, "readings", tmp_path)
    write_landing_file(
        landing,
        "large.txt.gz",
        [STATION_LINE.replace(",101,", f",{station},") for station in range(900)],
    )
    write_landing_file(
        landing, "small.txt.gz", [STATION_LINE.replace(",101,", ",900,")]
    )
    loading.ingest_readings(str(landing), target, days=None)
    assert sorted(row.station_id for row in target.archive.read().collect()) == list(
        range(901)
    )


def test_strict_weather_load_fails_before_writing_and_lenient_load_is_idempotent(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    target = destination(spark, "weather", tmp_path)
    write_landing_responses(landing, {1: {"name": "Alder"}, 2: {"uv": 3}})
    with pytest.raises(loading.RejectedPayloadError, match="unknown_key"):
        loading.ingest_responses(str(landing), target, "monday", strict=True)
    assert target.archive.read().isEmpty()
    for _ in range(2):
        loading.ingest_responses(str(landing), target, "monday")
    assert_same_rows(target.archive.read().select("name"), [("Alder",)])
    assert_same_rows(target.load_counts(), [("monday", 1, 1)])


def test_reload_overwrites_archive_quarantine_and_load_counts(spark, tmp_path):
    target = destination(spark, "weather", tmp_path)
    write_landing_responses(tmp_path / "first", {1: {"name": "Alder"}, 2: {"uv": 3}})
    write_landing_responses(
        tmp_path / "corrected",
        {1: {"name": "Birch"}, 2: {"name": "Cedar"}},
        at=T + 86400,
    )
    for folder in ("first", "corrected"):
        loading.ingest_responses(str(tmp_path / folder), target, "monday")
    assert_same_rows(target.archive.read().select("name"), [("Birch",), ("Cedar",)])
    assert_same_rows(target.load_counts(), [("monday", 2, 0)])
    assert target.quarantine.read().isEmpty()


@pytest.mark.parametrize("streamed", [False, True])
@pytest.mark.parametrize(
    ("feed", "body"),
    [("weather", {"dt": "1e3"}), ("incidents", {"events": [{"id": "a"}]})],
)
def test_truncated_landing_line_is_quarantined_without_failing_load(
    spark, tmp_path, feed, body, streamed
):
    session = spark.newSession()
    truncated_line = '{"page_id": 2, "polled_at": "2024-01-15T16:0'
    session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    landing = tmp_path / "landing"
    target = destination(session, feed, tmp_path)
    original_conf = session.conf.getAll
    write_landing_responses(landing, {1: body})
    write_landing_responses(landing, {3: body})
    (landing / "1.json").write_text(
        f"{truncated_line}\n{(landing / '1.json').read_text()}"
    )
    if streamed:
        finish(
            stream_ingest(
                str(landing), target, StreamConfig(str(tmp_path / "checkpoint"))
            )
        )
    else:
        loading.ingest_responses(str(landing), target, "monday")
    assert target.archive.read().count() == 2 and session.conf.getAll == original_conf
    assert_same_rows(
        target.quarantine.read().select("body", "reason"),
        [(truncated_line, "malformed_body")],
    )


def test_stream_writes_archive_and_quarantine_exactly_once_across_restart(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    target = destination(spark, "incidents", tmp_path)
    stream_config = StreamConfig(str(tmp_path / "checkpoint"))
    write_landing_responses(
        landing,
        {
            1: {"events": [{"id": "a"}, {"id": 7}]},
            2: {"error": "busy"},
            3: {"events": []},
        },
    )
    with stopped_after_write(1):
        finish(stream_ingest(str(landing), target, stream_config))
    write_landing_responses(landing, {4: {"events": [{"id": "a"}]}}, at=T + 86400)
    finish(stream_ingest(str(landing), target, stream_config))

    archived_df = target.archive.read().select(
        "id", "message_id", "subscription_name", "publish_date"
    )
    assert_same_rows(
        archived_df,
        [
            ("a", "1:0", "incidents-archive", date(2024, 1, 15)),
            ("a", "4:0", "incidents-archive", date(2024, 1, 16)),
        ],
    )
    quarantined_df = target.quarantine.read().select(
        "page_id", "position", "body", "reason"
    )
    assert_same_rows(
        quarantined_df,
        [
            (1, 1, '{"id":7}', "wrong_type: $.id"),
            (2, None, '{"error": "busy"}', "no_events"),
        ],
    )


def test_run_day_writes_no_duplicates_after_failure(spark, tmp_path):
    landing = tmp_path / "landing"
    metadata_path = str(tmp_path / "metadata")
    example.write_landing_data(landing)
    make_df(
        spark, [document(example.SEGMENTS, example.MODEL)], schemas.METADATA
    ).write.parquet(metadata_path)

    warehouse = Warehouse(str(tmp_path / "warehouse"))
    args = (spark, date(2024, 1, 15), 3, str(landing), metadata_path, warehouse.root)
    with stopped_after_write(1):
        run_day(*args)
    rebuilt_counts = {"features": 9, "predictions": 9}
    loaded_counts = {"readings": 5, "incidents": 2, "weather": 3}
    loaded_counts |= {
        "quarantine/readings": 1,
        "quarantine/incidents": 0,
        "quarantine/weather": 1,
    }
    assert run_day(*args) == loaded_counts | rebuilt_counts
    assert run_day(*args) == dict.fromkeys(loaded_counts, 0) | rebuilt_counts
    for name, n_rows in (loaded_counts | rebuilt_counts).items():
        assert Table.open(spark, f"{warehouse.root}/{name}").read().count() == n_rows
    predictions_df = (
        Table.open(spark, warehouse.predictions)
        .read()
        .select("segment_id", "timestamp", "output")
    )
    assert_same_rows(predictions_df, example.PREDICTIONS, 1e-6)
