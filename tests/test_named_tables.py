"""Tests for jobs that read and write catalog tables by name. All data is synthetic."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from lanewise import schemas
from lanewise.functions.times import publish_date
from lanewise.plans.application import run_day
from lanewise.plans.features import run_features
from lanewise.plans.nightly import NightlyTables, run_nightly_load
from lanewise.schemas import DOUBLE, LONG, TEXT, build_struct
from lanewise.sources.catalog import BucketSpec, TableLayout, MissingTableError
from lanewise.sources.tables import Table
from lanewise.sources.warehouse import Warehouse
from lanewise.sources.workspace import create_scratch_database
from tests import example
from tests.building import document, make_feeds, make_df
from tests.comparing import assert_same_rows
from tests.failing import stopped_after_write

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (15, 16, 17))
MONDAY_PARTITION_FILTER_PATTERN = (
    rf"PartitionFilters: \[\(\(publish_date#\d+ = {MONDAY}\) OR isnull"
)


@pytest.fixture
def database(spark) -> str:
    name = create_scratch_database(spark, "test")
    make_df(
        spark, [document(example.SEGMENTS, example.MODEL)], schemas.METADATA
    ).write.saveAsTable(f"{name}.metadata")
    return name


@pytest.fixture
def tables(spark, database, tmp_path) -> NightlyTables:
    """Create tables with user-defined layouts.

    Readings have a subset of the columns and are partitioned by freeway, incidents are partitioned by date,
    weather is unpartitioned, and features have an extra `remark` column.
    """
    example.write_landing_data(tmp_path)
    feeds = make_feeds(spark, **example.FEED_ROWS)
    readings_schema = build_struct(
        time=TEXT,
        station_id=LONG,
        average_speed=DOUBLE,
        publish_time=LONG,
        freeway=LONG,
    )
    Table.create(
        spark, f"{database}.readings", TableLayout(readings_schema, ("freeway",))
    )
    incidents_df = feeds["incidents"].withColumn("publish_date", publish_date())
    incidents_df.write.partitionBy("publish_date").saveAsTable(f"{database}.incidents")
    feeds["weather"].write.saveAsTable(f"{database}.weather")
    Table.create(
        spark,
        f"{database}.features",
        TableLayout(build_struct(build_struct(remark=TEXT), schemas.FEATURE)),
    )
    return NightlyTables.of(Warehouse.create(spark, database), f"{database}.metadata")


def test_nightly_load_preserves_table_layouts_and_writes_no_duplicates_after_failure(
    spark, tables, tmp_path
):
    def run_load(day: date) -> list[int]:
        return list(
            run_nightly_load(
                spark, day, 3, str(tmp_path / "readings"), tables
            ).rows_written.values()
        )

    assert (
        spark.table(tables.features).isEmpty()
        and spark.table(tables.archives.readings).isEmpty()
    )
    assert run_load(TUESDAY) == [5, 1, 0]
    with stopped_after_write(1, to="features"):
        run_load(WEDNESDAY)
    assert run_load(WEDNESDAY) == run_load(TUESDAY) == [0, 0, 0]

    assert_same_rows(
        example.decode_feature_rows(spark.table(tables.features)),
        example.FEATURES,
        1e-6,
    )
    assert spark.table(tables.features).columns == ["remark", *schemas.FEATURE.names]
    assert_same_rows(
        spark.table(tables.archives.readings).groupBy("freeway").count(), [(880, 5)]
    )
    assert_same_rows(
        spark.table(tables.quarantine).select("line", "reason"),
        [("header", "too_few_cells")],
    )


def test_missing_table_raises_before_writing_and_is_not_created(
    spark, database, tables, tmp_path
):
    missing_table = f"{database}.absent"
    for invalid_tables in (
        replace(tables, features=missing_table),
        replace(tables, metadata=missing_table),
        replace(tables, archives=replace(tables.archives, weather=missing_table)),
    ):
        with pytest.raises(MissingTableError, match="absent"):
            run_nightly_load(
                spark, TUESDAY, 3, str(tmp_path / "readings"), invalid_tables
            )
    with pytest.raises(MissingTableError):
        run_features(
            spark, MONDAY, TUESDAY, 3, tables.archives, tables.metadata, missing_table
        )
    assert (
        not spark.catalog.tableExists(missing_table)
        and spark.table(tables.archives.readings).isEmpty()
    )


def test_run_features_inserts_date_range_by_name_with_partition_pruning(
    spark, tables, capsys
):
    run_features(
        spark, MONDAY, TUESDAY, 3, tables.archives, tables.metadata, tables.features
    )
    assert spark.table(tables.features).count() == 8
    tables.archives.scan(spark, MONDAY, TUESDAY)["incidents"].explain("formatted")
    assert re.search(MONDAY_PARTITION_FILTER_PATTERN, capsys.readouterr().out)


def test_run_day_end_to_end_on_catalog_tables(spark, database, tmp_path):
    example.write_landing_data(tmp_path)
    args = (spark, MONDAY, 3, str(tmp_path), f"{database}.metadata", database)
    with stopped_after_write(1):
        run_day(*args)
    for _ in range(2):
        run_day(*args)
    predictions_df = spark.table(f"{database}.predictions").select(
        "segment_id", "timestamp", "output"
    )
    assert_same_rows(predictions_df, example.PREDICTIONS, 1e-6)
    assert [
        spark.table(f"{database}.{feed}").count() for feed in example.FEED_ROWS
    ] == [5, 2, 3]
    assert not spark.catalog.listTables(database, "staged*")


def test_append_handles_special_partition_values_and_custom_locations(
    spark, database, tmp_path: Path
):
    table = Table.create(
        spark,
        f"{database}.notes",
        TableLayout(build_struct(id=LONG, part=TEXT), ("part",)),
    )
    spark.sql(
        f"ALTER TABLE {table.address} ADD PARTITION (part = 'moved') LOCATION '{tmp_path}/else where'"
    )
    rows = list(enumerate(["moved", "a/b: it's 100% {c}", None]))
    for _ in range(2):
        table.append_once(make_df(spark, rows, table.layout.schema), "first")
    assert_same_rows(spark.table(table.address), rows)
    assert list(tmp_path.glob("else where/*.parquet"))

    evolved_table = table.widen(build_struct(remark=TEXT))
    evolved_table.append(
        spark.range(9, 10).withColumns({"remark": lit("new"), "part": lit("moved")})
    )
    assert_same_rows(
        evolved_table.read(["moved"]).select("id", "remark"), [(0, None), (9, "new")]
    )


def test_path_based_table_rejects_bucketing(spark, tmp_path):
    with pytest.raises(ValueError, match="only a named table"):
        Table.create(
            spark,
            tmp_path,
            TableLayout(build_struct(id=LONG), buckets=BucketSpec(2, ("id",))),
        )


def test_nightly_load_treats_views_and_non_parquet_tables_as_read_only(
    spark, database, tables, tmp_path, capsys
):
    """A view unions the recent incident partitions with an ORC history table that has no `publish_date` column."""
    incidents_df = spark.table(tables.archives.incidents)
    history_filter = "event_type = 'INCIDENT'"
    incidents_df.filter(history_filter).drop("publish_date").write.saveAsTable(
        f"{database}.history", format="orc"
    )
    spark.sql(
        f"""CREATE VIEW {database}.all_incidents AS SELECT * FROM {tables.archives.incidents} WHERE NOT {history_filter}
            UNION ALL SELECT *, NULL FROM {database}.history"""
    )
    spark.table(tables.archives.weather).write.saveAsTable(
        f"{database}.polled", format="json"
    )
    spark.table(tables.metadata).createTempView(f"{database}_documents")
    archives = replace(
        tables.archives,
        incidents=f"{database}.all_incidents",
        weather=f"{database}.polled",
    )
    mixed_tables = replace(tables, archives=archives, metadata=f"{database}_documents")
    landing = str(tmp_path / "readings")

    for run_date in (TUESDAY, WEDNESDAY):
        run_nightly_load(spark, run_date, 3, landing, mixed_tables)
    assert_same_rows(
        example.decode_feature_rows(spark.table(tables.features)),
        example.FEATURES,
        1e-6,
    )
    archives.scan(spark, MONDAY, TUESDAY)["incidents"].explain("formatted")
    assert re.search(MONDAY_PARTITION_FILTER_PATTERN, capsys.readouterr().out)
    for target in (archives.incidents, archives.weather):
        with pytest.raises(ValueError, match="can only be read"):
            run_nightly_load(
                spark, TUESDAY, 3, landing, replace(mixed_tables, features=target)
            )


def test_external_partition_is_overwritten_and_makes_streaming_read_fail(
    spark, database, tmp_path
):
    table = Table.create(
        spark,
        f"{database}.notes",
        TableLayout(build_struct(id=LONG, part=TEXT), ("part",)),
    )
    table.append(make_df(spark, [(1, "home")], table.layout.schema))
    assert table.stream().isStreaming
    spark.sql(
        f"ALTER TABLE {table.address} ADD PARTITION (part = 'a/b') LOCATION '{tmp_path}/else where'"
    )
    table.append_once(make_df(spark, [(2, "a/b")], table.layout.schema), "first")

    table.replace_partitions(
        make_df(spark, [(3, "new")], table.layout.schema), part=["a/b", "new"]
    )
    assert_same_rows(table.read(), [(1, "home"), (3, "new")])
    with pytest.raises(ValueError, match="outside its folder"):
        table.stream()
