"""Session catalog metadata for tables and views, and the DDL operations used by loads."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lanewise.sources.files import Location

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a job references a table that does not exist."""


def parse_partition_values(name: str) -> dict[str, str | None]:
    """The value of each column in a partition's name, such as ``publish_date=2024-01-15/load_id=a%2Fb``."""
    levels = (level.partition("=") for level in name.split("/") if level)
    return {
        unquote(column): None if value == _NULL_PARTITION else unquote(value)
        for column, _, value in levels
    }


def is_catalog_name(address: str) -> bool:
    """Return whether ``address`` is a catalog name. Paths must contain a slash, as in ``./readings``."""
    return "/" not in str(address)


@dataclass(frozen=True)
class BucketSpec:
    """Rows are hashed into ``count`` buckets on the first column of ``order``, and each file is sorted by ``order``."""

    count: int
    order: tuple[str, ...]


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition columns and bucket spec. Only catalog tables can be bucketed."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    buckets: BucketSpec | None = None


@dataclass(frozen=True)
class CatalogEntry:
    spark: SparkSession
    name: str

    @classmethod
    def find(cls, spark: SparkSession, name: str) -> "CatalogEntry":
        """Look up a table or view, raising :class:`MissingTableError` if it does not exist."""
        if not spark.catalog.tableExists(name):
            raise MissingTableError(f"there is no table {name}")
        return cls(spark, name)

    def parquet_folder(self) -> str | None:
        """Return a Parquet table's location, or ``None`` for views and other formats, which are treated as read-only."""
        return _get_parquet_location(self._facts())

    def partition_columns(self) -> list[str] | None:
        """Return the partition columns of a table in any format, or ``None`` for a view, which does not expose them."""
        metadata = self._facts()
        return metadata.get("partition_columns", []) if "provider" in metadata else None

    def create(self, layout: TableLayout) -> None:
        clauses = [f"({layout.schema.toDDL()}) USING parquet"]
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY ({_quote_columns(*layout.partition_by)})")
        if buckets := layout.buckets:
            clauses.append(
                f"CLUSTERED BY ({_quote_columns(buckets.order[0])}) SORTED BY ({_quote_columns(*buckets.order)})"
            )
            clauses.append(f"INTO {buckets.count:d} BUCKETS")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) {' '.join(clauses)}", [self.name]
        )

    def describe(self) -> tuple[str, TableLayout]:
        """Return the table's location and layout."""
        metadata = self._facts()
        if not _get_parquet_location(metadata):
            raise ValueError(
                f"{self.name} is not a Parquet table, so it can only be read"
            )
        sort_columns = tuple(
            dict.fromkeys(
                metadata.get("bucket_columns", []) + metadata.get("sort_columns", [])
            )
        )
        buckets = (
            BucketSpec(metadata["num_buckets"], sort_columns) if sort_columns else None
        )
        partition_by = tuple(metadata.get("partition_columns", ()))
        return metadata["location"], TableLayout(
            self.spark.table(self.name).schema, partition_by, buckets
        )

    @contextmanager
    def twin(self, path: str) -> Iterator[str]:
        """Yield the name of a staging table at ``path`` with the same layout. On exit, drop it but keep its files."""
        source_table = self.spark.catalog.getTable(self.name)
        staging_name, source_name = (
            _quote_qualified_name(*source_table.namespace, name)
            for name in (f"staged_{uuid.uuid4().hex}", source_table.name)
        )
        self.spark.sql(
            f"CREATE TABLE {staging_name} LIKE {source_name} LOCATION ?", [path]
        )
        try:
            yield staging_name
        finally:
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [staging_name])

    def partition_names(self) -> list[str]:
        return [
            name
            for (name,) in self.spark.sql(
                "SHOW PARTITIONS IDENTIFIER(?)", [self.name]
            ).collect()
        ]

    def folder_of(self, partition: str) -> Location:
        """Return a partition's registered location, which may be outside the table directory."""
        return Location(
            self.spark, self._facts(*_build_partition_clause(partition))["location"]
        )

    def add_partitions(self, names: Iterable[str]) -> None:
        """Register any new partitions in a single statement."""
        # Re-adding an existing partition would make the in-memory catalog lose its location.
        if new_specs := [
            _build_partition_clause(name)
            for name in set(names).difference(self.partition_names())
        ]:
            clauses = " ".join(clause for clause, *_ in new_specs)
            values = [value for _, *params in new_specs for value in params]
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD IF NOT EXISTS {clauses}",
                [self.name, *values],
            )

    def places_for(self, staging_dir: Location) -> list[tuple[Location, Location]]:
        """Pair each staged partition with its target location in the catalog, registering any new partitions."""
        table_path, layout = self.describe()
        if not layout.partition_by:
            return [(staging_dir, Location(self.spark, table_path))]
        partitions = staging_dir.by_relative_path(
            "/".join("*=*" for _ in layout.partition_by)
        )
        self.add_partitions(partitions)
        return [
            (source_dir, self.folder_of(name))
            for name, source_dir in partitions.items()
        ]

    def add_columns(self, columns: dict[tuple[str, ...], str]) -> None:
        """Add columns from a mapping of field path to data type. Nested field support depends on the catalog."""
        definitions = (
            f"{_quote_qualified_name(*path)} {data_type}"
            for path, data_type in columns.items()
        )
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(?) ADD COLUMNS ({', '.join(definitions)})",
            [self.name],
        )

    def refresh(self) -> None:
        """Invalidate the session's cached file listing for the table."""
        self.spark.catalog.refreshTable(self.name)

    def _facts(self, partition_clause: str = "", *values: str | None) -> dict:
        statement = f"DESCRIBE TABLE EXTENDED IDENTIFIER(?) {partition_clause} AS JSON"
        return json.loads(self.spark.sql(statement, [self.name, *values]).first()[0])


def _get_parquet_location(metadata: dict) -> str | None:
    return (
        metadata["location"]
        if metadata.get("provider", "").lower() == "parquet"
        else None
    )


def _build_partition_clause(name: str) -> tuple[str | None, ...]:
    """Return a parameterized ``PARTITION`` clause followed by its bind values."""
    values = parse_partition_values(name)
    return (
        f"PARTITION ({', '.join(f'{_quote_columns(column)} = ?' for column in values)})",
        *values.values(),
    )


def _quote_columns(*columns: str) -> str:
    return ", ".join("`{}`".format(column.replace("`", "``")) for column in columns)


def _quote_qualified_name(*parts: str) -> str:
    return ".".join(map(_quote_columns, parts))
