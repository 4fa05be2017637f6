"""Tests for additive schema evolution of feeds. All responses are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import ArrayType, StructField, StructType

from lanewise import schemas
from lanewise.ingest.evolving import (
    evolve_feed_schema,
    read_versioned,
    recover_quarantined,
)
from lanewise.ingest.loading import Destination, ingest_responses
from lanewise.plans.archives import write_partitioned
from lanewise.schemas import BOOLEAN, DOUBLE, LONG, build_struct
from lanewise.sources.evolution import IncompatibleSchemaError, merge_schemas
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.ingest import stream_ingest
from lanewise.streaming.running import StreamConfig
from tests.building import write_landing_responses
from tests.comparing import assert_same_rows
from tests.failing import stopped_after_write


def widen_ddl_schema(
    ddl: str, base_schema: StructType = schemas.WEATHER_REPORT
) -> StructType:
    return merge_schemas(StructType.fromDDL(ddl), base_schema)


ADDED_FIELDS = build_struct(
    uv=DOUBLE,
    alert=BOOLEAN,
    wind=build_struct(shear=DOUBLE),
    weather=ArrayType(build_struct(level=LONG)),
)
EVOLVED_SCHEMA = merge_schemas(schemas.WEATHER_REPORT, ADDED_FIELDS)
MESSAGE_BODIES = {
    1: {"name": "Alder", "weather": [{"id": 2}, {"id": 1}]},
    2: {"uv": "3.5", "alert": True, "wind": {"shear": 2}, "weather": [{"level": 4}]},
    3: {"uv": "high"},
    4: {"shear": 1.0},
}
SELECTED_COLUMNS = [
    "message_id",
    "schema_version",
    "uv",
    "alert",
    "wind",
    "weather.id",
    "weather.level",
]
ARCHIVED = [
    ("1", 1, None, None, None, [2, 1], [None, None]),
    ("2", 2, 3.5, True, (None, None, None, 2.0), [None], [4]),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.create(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def weather(spark, warehouse) -> Destination:
    return Destination.open(spark, warehouse, "weather")


def test_recovers_quarantined_responses_once_and_preserves_existing_files(
    spark, warehouse, weather, tmp_path
):
    write_landing_responses(tmp_path / "landing", MESSAGE_BODIES)
    ingest_responses(str(tmp_path / "landing"), weather, "monday")
    original_files = set(Path(weather.archive.path).rglob("*.parquet"))

    assert [evolve_feed_schema(weather, EVOLVED_SCHEMA).version for _ in range(2)] == [
        2,
        2,
    ]
    for failing_table in (weather.archive, weather.quarantine):
        with stopped_after_write(1, to=failing_table.path):
            recover_quarantined(weather)
    assert recover_quarantined(weather) == 0

    assert_same_rows(read_versioned(weather.archive).select(SELECTED_COLUMNS), ARCHIVED)
    assert original_files < set(Path(weather.archive.path).rglob("*.parquet"))
    still_quarantined = [(3, "wrong_type: $.uv"), (4, "unknown_key: $.shear")]
    assert_same_rows(
        weather.quarantine.read().select("response_id", "reason"), still_quarantined
    )
    assert_same_rows(weather.load_counts(), [("monday", 2, 2)])
    scanned_df = warehouse.archives.scan(spark, date(2024, 1, 15), date(2024, 1, 16))[
        "weather"
    ]
    assert_same_rows(scanned_df.select("wind.shear"), [(None,), (2.0,)])

    evolve_feed_schema(weather, widen_ddl_schema("shear double", EVOLVED_SCHEMA))
    assert recover_quarantined(weather) == 1
    ingest_responses(str(tmp_path / "landing"), weather, "monday")
    assert_same_rows(
        read_versioned(weather.archive).select(SELECTED_COLUMNS[:2]),
        [("1", 3), ("2", 3), ("4", 3)],
    )


def test_running_stream_uses_evolved_schema(weather, tmp_path):
    def land_and_process(response_id: int):
        write_landing_responses(
            tmp_path / "drafts", {response_id: MESSAGE_BODIES[response_id]}
        )
        (tmp_path / "drafts" / f"{response_id}.json").rename(
            landing / f"{response_id}.json"
        )
        query.processAllAvailable()

    (landing := tmp_path / "landing").mkdir()
    query = stream_ingest(
        str(landing),
        weather,
        StreamConfig(str(tmp_path / "checkpoint"), {"processingTime": "1 second"}),
    )
    try:
        land_and_process(1)
        evolve_feed_schema(weather, EVOLVED_SCHEMA)
        land_and_process(2)
    finally:
        query.stop()
    assert_same_rows(read_versioned(weather.archive).select(SELECTED_COLUMNS), ARCHIVED)


def test_adds_nested_field_to_incident_roads(spark, warehouse, tmp_path):
    incidents = Destination.open(spark, warehouse, "incidents")
    new_schema = widen_ddl_schema(
        "roads array<struct<areas: array<struct<toll_zone: bigint>>>>", schemas.INCIDENT
    )
    evolve_feed_schema(incidents, new_schema)
    write_landing_responses(
        tmp_path / "landing",
        {1: {"events": [{"roads": [{"areas": [{"id": 1, "tollZone": 7}]}]}]}},
    )
    ingest_responses(str(tmp_path / "landing"), incidents, "monday")
    assert_same_rows(
        read_versioned(incidents.archive).selectExpr("roads[0].areas[0]"),
        [((1, None, None, 7),)],
    )
    assert recover_quarantined(incidents) == 0
    write_partitioned(
        spark, {"incidents": incidents.archive.read()}, warehouse.archives
    )
    assert_same_rows(
        read_versioned(incidents.archive).select("schema_version"), [(2,), (2,)]
    )


def test_rejects_incompatible_schema_changes_without_modifying_archive(weather):
    original_files = set(Path(weather.archive.path).rglob("*"))
    for schema, expected_error in [
        (
            StructType([field for field in EVOLVED_SCHEMA if field.name != "cod"]),
            "cod would be dropped",
        ),
        (
            widen_ddl_schema("uv double, weather array<struct<id: string>>"),
            "weather.element.id would change from bigint",
        ),
        (widen_ddl_schema("wind string"), "wind would change"),
        (widen_ddl_schema("Name string"), "Name would occur twice"),
        (widen_ddl_schema("publish_time double"), "publish_time is a column"),
        (widen_ddl_schema("seen map<string, date>"), "no feed carries"),
        (widen_ddl_schema("`uv index` double"), "must be named by"),
        (
            StructType([*EVOLVED_SCHEMA, StructField("must", LONG, False)]),
            "must be optional",
        ),
    ]:
        with pytest.raises(IncompatibleSchemaError, match=expected_error):
            evolve_feed_schema(weather, schema)
    assert set(Path(weather.archive.path).rglob("*")) == original_files
