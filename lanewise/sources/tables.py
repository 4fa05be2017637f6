"""Path-based and catalog Parquet tables, with writes that are safe to retry after an interruption."""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from lanewise.session import session_setting, run_concurrently, use_concurrent_writers
from lanewise.sources.catalog import (
    CatalogEntry,
    TableLayout,
    MissingTableError,
    is_catalog_name,
    parse_partition_values,
)
from lanewise.sources.evolution import find_added_fields, merge_schemas
from lanewise.sources.files import Location, ScratchFolder, without_wildcards
from lanewise.sources.journal import LoadJournal

_FIRST_LAYOUT = "_layout.json"
_LATER_LAYOUTS = "_layouts"
_STAGING_DIR = "_loads/staged"
_MERGES = "_merges"
_READY = "_READY"
_APPLIED = "_APPLIED"
# The characters that Spark percent-encodes in partition names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. The layout is stored alongside them, so even an empty table has a schema.

    An *address* is either a directory path or, if it contains no slash, the name of a :class:`CatalogTable`.
    """

    spark: SparkSession
    path: str
    layout: TableLayout

    @staticmethod
    def open(spark: SparkSession, address: str) -> "Table":
        """Open the existing table at ``address`` with its stored layout."""
        if is_catalog_name(address):
            entry = CatalogEntry.find(spark, address)
            return CatalogTable(spark, *entry.describe(), entry)
        if layout := _read_layout(Location(spark, address)):
            return Table(spark, str(address), layout)
        raise MissingTableError(f"there is no table {address}")

    @staticmethod
    def create(spark: SparkSession, address: str, layout: TableLayout) -> "Table":
        """Return the table at ``address``, creating it with ``layout`` if it does not exist."""
        if is_catalog_name(address):
            CatalogEntry(spark, address).create(layout)
            return Table.open(spark, address)
        if layout.buckets:
            raise ValueError(
                f"only a named table can have buckets, and {address} is a folder"
            )
        table_dir = Location(spark, address)
        if (existing_layout := _read_layout(table_dir)) is None:
            _write_layout(layout, table_dir / _FIRST_LAYOUT)
        return Table(spark, str(address), existing_layout or layout)

    @property
    def address(self) -> str:
        return self.path

    def current(self) -> "Table":
        """Return this table with its latest schema, including any fields added since it was opened."""
        has_evolved = (Location(self.spark, self.path) / _LATER_LAYOUTS).exists()
        return Table.open(self.spark, self.path) if has_evolved else self

    def widen(self, incoming_schema: StructType) -> "Table":
        """Add any missing fields from ``incoming_schema``, including nested fields, without rewriting data files."""
        schema = merge_schemas(self.layout.schema, incoming_schema)
        if find_added_fields(self.layout.schema, schema):
            self._adopt(schema)
        return self.current()

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read all rows, or only those whose first partition column has one of the given ``values``."""
        schema = self.layout.schema
        if values is None:
            return (
                self.spark.read.schema(schema).parquet(self.path).select(schema.names)
            )
        return read_partitions(
            self.spark, self.path, schema, self.layout.partition_by[0], values
        ).select(schema.names)

    def stream(self) -> DataFrame:
        """Read the table as a stream, in the order in which files are added."""
        schema = self.layout.schema
        partition_by = self.layout.partition_by
        # Spark puts partition columns last and cannot infer them while the table is empty.
        column_order = [
            name for name in schema.names if name not in partition_by
        ] + list(partition_by)
        reader = self.spark.readStream.schema(
            StructType([schema[name] for name in column_order])
        )
        return reader.parquet(self.path).select(schema.names)

    @property
    def journal(self) -> LoadJournal:
        return LoadJournal(Location(self.spark, self.path))

    def conform(self, df: DataFrame) -> DataFrame:
        return conform(df, self.layout.schema)

    def append(self, df: DataFrame) -> None:
        self.write_to(self.path, df)

    def write_to(self, path: str, df: DataFrame) -> None:
        """Append ``df`` to the directory at ``path`` using this table's layout."""
        with use_concurrent_writers(df.sparkSession):
            self._writer(df).mode("append").parquet(path)

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` unless ``load_id`` has already been loaded. Works with any layout and leaves it unchanged."""
        append_atomically(load_id, (self, df))

    def replace_partitions(self, df: DataFrame, **filters: Sequence) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        ``filters`` maps columns to the values that distinguish this job's rows from those of other jobs. Matching partitions
        are truncated if ``df`` has no rows for them. The table must be partitioned by these columns, since the write would
        otherwise delete other jobs' rows.
        """
        if not self.layout.partition_by or not filters.keys() <= set(
            self.layout.partition_by
        ):
            raise ValueError(
                f"{self.path} must be partitioned by {', '.join(filters) or 'at least one column'}"
            )
        snapshot = (
            [
                (location, location.visible_names())
                for location in self.partitions(**filters).values()
            ]
            if filters
            else []
        )
        with use_concurrent_writers(df.sparkSession):
            self._overwrite(df)
        for location, previous_files in snapshot:
            if location.visible_names() == previous_files:
                self.read([]).drop(*self.layout.partition_by).write.mode(
                    "overwrite"
                ).parquet(location.path)
        self.refresh()

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``updates_df`` with ``merge_fn(existing_df, updates_df)``."""
        updates_df = updates_df.persist()
        try:
            partitions_df = updates_df.select(
                col(self.layout.partition_by[0]).cast("string")
            ).distinct()
            if affected_partitions := [value for (value,) in partitions_df.collect()]:
                self.rewrite(
                    affected_partitions,
                    lambda existing_df: merge_fn(existing_df, updates_df),
                )
        finally:
            updates_df.unpersist()

    def rewrite(
        self, partitions: Sequence[str], transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform_fn`` to ``partitions``, overwriting them and any other partitions present in the result."""
        self.finish_rewrites()
        self.swap_in(
            transform_fn(self.read(partitions)),
            **{self.layout.partition_by[0]: partitions},
        )

    def swap_in(self, df: DataFrame, **filters: Sequence[str]) -> None:
        """Run :meth:`replace_partitions` for a DataFrame derived from the partitions being overwritten.

        Only one job may do this at a time. The new rows are staged first. If a run is interrupted mid-swap, they remain
        staged and the next run completes the swap before reading anything, so no existing rows are lost.
        """
        staging_dir = ScratchFolder(
            self.spark, f"{self.path}/{_MERGES}/{uuid.uuid4().hex}"
        )
        self.conform(df).write.parquet(f"{staging_dir.path}/rows")
        (staging_dir / _READY).write_text(json.dumps(filters))
        self._apply(staging_dir)
        staging_dir.remove()

    def finish_rewrites(self) -> None:
        """Complete any interrupted :meth:`swap_in`."""
        merges_dir = Location(self.spark, self.path) / _MERGES
        for staging_dir in (merges_dir / name for name in merges_dir.names()):
            if (staging_dir / _READY).exists() and not (
                staging_dir / _APPLIED
            ).exists():
                self._apply(staging_dir)

    def partitions(self, **values: Sequence) -> dict[str, Location]:
        """Return the leaf partition directories by name, optionally filtered to the given values of each column.

        An unpartitioned table is treated as a single partition with an empty name.
        """

        def escape_value(value: object) -> str:
            return without_wildcards(
                re.sub(
                    _ESCAPED_CHARS_PATTERN,
                    lambda match: f"%{ord(match[0]):02X}",
                    str(value),
                )
            )

        root = Location(self.spark, self.path)
        column_globs = {
            column: "{" + ",".join(map(escape_value, allowed)) + "}"
            for column, allowed in values.items()
        }
        pattern = "/".join(
            f"{column}={column_globs.get(column, '*')}"
            for column in self.layout.partition_by
        )
        return root.by_relative_path(pattern) if pattern else {"": root}

    def add_partition(self, name: str) -> Location:
        """Return a partition's directory, creating it if it does not exist."""
        return (Location(self.spark, self.path) / name).make_folder()

    def refresh(self) -> None:
        """Make direct file changes visible to later reads. A no-op for path-based tables, which are listed on every read."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self.conform(df).write.partitionBy(*self.layout.partition_by)

    def _overwrite(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def _adopt(self, schema: StructType) -> None:
        layouts_dir = Location(self.spark, self.path) / _LATER_LAYOUTS
        _write_layout(
            replace(self.layout, schema=schema),
            layouts_dir / f"{len(layouts_dir.visible_names()) + 2:06d}.json",
        )

    def _apply(self, staging_dir: Location) -> None:
        staged_df = self.spark.read.schema(self.layout.schema).parquet(
            f"{staging_dir.path}/rows"
        )
        self.replace_partitions(
            staged_df, **json.loads((staging_dir / _READY).read_text())
        )
        (staging_dir / _APPLIED).make_folder()


@dataclass(frozen=True)
class CatalogTable(Table):
    """A Parquet table whose layout and partitions are tracked in the session's catalog."""

    entry: CatalogEntry

    @property
    def address(self) -> str:
        return self.entry.name

    def current(self) -> Table:
        return Table.open(self.spark, self.address)

    def read(self, values: Iterable | None = None) -> DataFrame:
        df = self.spark.table(self.address)
        return (
            df
            if values is None
            else df.filter(col(self.layout.partition_by[0]).isin(list(values)))
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream. Fails if a partition is outside the table directory, since the stream would miss it."""
        for name, location in self.partitions().items():
            if not location.is_same_place(Location(self.spark, self.path) / name):
                raise ValueError(
                    f"{self.address} cannot be streamed, since {name} lies outside its folder"
                )
        return super().stream()

    def partitions(self, **values: Sequence) -> dict[str, Location]:
        if not self.layout.partition_by:
            return super().partitions()
        return {
            name: self.entry.folder_of(name)
            for name in self.entry.partition_names()
            if all(
                parse_partition_values(name)[column] in map(str, allowed)
                for column, allowed in values.items()
            )
        }

    def add_partition(self, name: str) -> Location:
        self.entry.add_partitions([name])
        return self.entry.folder_of(name).make_folder()

    def append(self, df: DataFrame) -> None:
        with use_concurrent_writers(df.sparkSession):
            self.conform(df).write.insertInto(self.address)
        self.refresh()

    def write_to(self, path: str, df: DataFrame) -> None:
        with self.entry.twin(path) as staging_table, use_concurrent_writers(
            df.sparkSession
        ):
            self.conform(df).write.insertInto(staging_table)

    def refresh(self) -> None:
        self.entry.refresh()

    def _overwrite(self, df: DataFrame) -> None:
        with session_setting(
            df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            self.conform(df).write.insertInto(self.address, overwrite=True)

    def _adopt(self, schema: StructType) -> None:
        added_fields = find_added_fields(self.layout.schema, schema)
        self.entry.add_columns(
            {path: data_type.simpleString() for path, data_type in added_fields.items()}
        )


class Load:
    """A context manager that stages rows for one or more tables. :meth:`commit` updates all of them; otherwise none change."""

    def __init__(self, journal: LoadJournal):
        self._journal = journal
        self._staged = {}
        self._must_stay = False

    def __enter__(self) -> "Load":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._must_stay:
            for staging_dir in self._staged.values():
                staging_dir.remove()

    def add(self, table: Table, df: DataFrame, **metrics: Column) -> dict:
        """Stage ``df`` for a table and return the aggregate ``metrics`` observed during the write."""
        staging_dir = self._staged[table.address] = ScratchFolder(
            table.spark, f"{table.path}/{_STAGING_DIR}/{uuid.uuid4().hex}"
        )
        observation = Observation()
        metric_cols = [expr.alias(name) for name, expr in metrics.items()]
        table.write_to(
            staging_dir.path,
            df.observe(observation, *metric_cols) if metric_cols else df,
        )
        return observation.get if metric_cols else {}

    def staged(self, table: Table) -> DataFrame:
        """Read a table's staged rows from the same files that will be published to it."""
        return table.spark.read.schema(table.layout.schema).parquet(
            self._staged[table.address].path
        )

    def commit(self, load_id: str | None = None, **notes: object) -> None:
        """Publish the staged files to each table in the order they were added, and record ``notes`` in the journal."""
        load_id, self._must_stay = load_id or uuid.uuid4().hex, True
        self._journal.commit(
            load_id,
            {
                address: staging_dir.path
                for address, staging_dir in self._staged.items()
            },
            notes,
        )
        self._journal.finish(load_id)
        self._must_stay = False


def append_atomically(
    load_id: str, *writes: tuple[Table, DataFrame], **notes: object
) -> None:
    """Append to several tables as a single all-or-nothing load, exactly once per ``load_id``.

    The first table stores the journal. A table's ``load_id`` column is set to the ID unless the DataFrame already has one.
    """
    journal_table = writes[0][0]
    if journal_table.journal.finish(load_id) is not None:
        return
    with Load(journal_table.journal) as load:

        def stage_write(index: int) -> None:
            table, df = writes[index]
            load.add(
                table,
                (
                    df
                    if "load_id" in df.columns
                    else df.withColumn("load_id", lit(load_id))
                ),
            )

        run_concurrently(journal_table.spark, stage_write, range(len(writes)))
        load.commit(load_id, **notes)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by field name, recursively. Missing fields become null and extra fields are dropped."""
    input_types = dict(df.dtypes)
    if any(
        input_types[field.name] != field.dataType.simpleString()
        for field in schema
        if field.name in input_types
    ):
        return df.to(schema)
    # ``to`` rebuilds every array element by element, which is unnecessary when the types already match.
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in input_types
    }
    return df.select(
        [
            missing_cols[name].alias(name) if name in missing_cols else name
            for name in schema.names
        ]
    )


def read_with_schema(
    spark: SparkSession, address: str, schema: StructType
) -> DataFrame:
    """Read ``address`` with an explicit ``schema``, followed by any additional partition columns.

    A catalog name may refer to a view or to a table in any format. A view retains its ``publish_date`` column so that
    filtering on it still prunes partitions of the underlying tables.
    """
    if not is_catalog_name(address):
        return spark.read.schema(schema).parquet(address)
    partition_by = CatalogEntry.find(spark, address).partition_columns()
    df = spark.table(address)
    pruning_cols = ["publish_date"] if partition_by is None else partition_by
    return conform(
        df,
        merge_schemas(
            schema,
            StructType([field for field in df.schema if field.name in pruning_cols]),
        ),
    )


def require_readable(spark: SparkSession, address: str) -> None:
    """Raise :class:`MissingTableError` if no table or view exists at ``address``."""
    (CatalogEntry.find if is_catalog_name(address) else Table.open)(spark, address)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, values: Iterable
) -> DataFrame:
    """Read the partition directories for a small set of ``values`` that need no escaping, such as dates.

    A filter would also prune the other partitions, but only after listing every file in the table's entire history.
    """
    root = Location(spark, path)
    partition_paths = [
        location.path
        for value in values
        if (location := root / f"{column}={value}").exists()
    ]
    reader = spark.read.schema(schema)
    return (
        reader.option("basePath", path).parquet(*partition_paths)
        if partition_paths
        else reader.parquet()
    )


def _write_layout(layout: TableLayout, layout_file: Location) -> None:
    layout_file.write_text(
        json.dumps(
            {"schema": layout.schema.jsonValue(), "partition_by": layout.partition_by}
        )
    )


def _read_layout(table_dir: Location) -> TableLayout | None:
    """Read the latest layout stored in ``table_dir``, or infer it from Parquet files written by another tool."""
    versions = (table_dir / _LATER_LAYOUTS).visible_names()
    if (
        layout_file := table_dir
        / (f"{_LATER_LAYOUTS}/{versions[-1]}" if versions else _FIRST_LAYOUT)
    ).exists():
        metadata = json.loads(layout_file.read_text())
        return TableLayout(
            StructType.fromJson(metadata["schema"]), tuple(metadata["partition_by"])
        )
    if not table_dir.visible_names():
        return None
    partition_by, current_dir = [], table_dir
    while partition := next(
        (name for name in current_dir.names() if "=" in name), None
    ):
        partition_by.append(partition.split("=")[0])
        current_dir = current_dir / partition
    return TableLayout(
        table_dir.spark.read.parquet(table_dir.path).schema, tuple(partition_by)
    )
