"""Versioned schemas and time-range reads for the three feed archives."""

import json
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.config import FEEDS
from lanewise.functions.times import as_utc, epoch_micros, utc_dates
from lanewise.sources.catalog import CatalogEntry, is_catalog_name
from lanewise.sources.files import Location
from lanewise.sources.tables import Table, read_with_schema, read_partitions

Feeds = dict[str, DataFrame]

_SCHEMAS_DIR = "_feed_schemas"


@dataclass(frozen=True)
class FeedSchema:
    """An archive's versioned payload schema. Version 1 is declared in code; later ones are stored in the archive."""

    version: int
    payload: StructType

    @classmethod
    def of(cls, spark: SparkSession, address: str, feed: str) -> "FeedSchema":
        """Load the latest schema of the archive at ``address``."""
        path = (
            CatalogEntry.find(spark, address).parquet_folder()
            if is_catalog_name(address)
            else address
        )
        root = path and Location(spark, path)
        if (
            root
            and root.is_folder()
            and (schema_files := (root / _SCHEMAS_DIR).visible_names())
        ):
            return cls(
                len(schema_files) + 1,
                StructType.fromJson(
                    json.loads((root / _SCHEMAS_DIR / schema_files[-1]).read_text())
                ),
            )
        return cls(1, schemas.PAYLOADS[feed])

    @property
    def message(self) -> StructType:
        return schemas.build_struct(self.payload, schemas.ENVELOPE)

    def record_in(self, archive: Table) -> None:
        (
            Location(archive.spark, archive.path)
            / f"{_SCHEMAS_DIR}/{self.version:06d}.json"
        ).write_text(self.payload.json())


@dataclass(frozen=True)
class Archives:
    """Paths or catalog names of the three archives. A read-only archive may be a view."""

    readings: str
    incidents: str
    weather: str

    @classmethod
    def under(cls, base_dir: str) -> "Archives":
        """Return archive paths with one subdirectory of ``base_dir`` per feed."""
        return cls(*[f"{base_dir}/{feed}" for feed in FEEDS])

    def path(self, feed: str) -> str:
        return getattr(self, feed)

    def schema(self, spark: SparkSession, feed: str) -> StructType:
        """Return a feed's latest payload schema followed by the envelope fields."""
        return FeedSchema.of(spark, self.path(feed), feed).message

    def read(self, spark: SparkSession) -> Feeds:
        """Read each archive with its feed's schema, followed by any partition columns."""
        return {
            feed: read_with_schema(spark, self.path(feed), self.schema(spark, feed))
            for feed in FEEDS
        }

    def scan(
        self,
        spark: SparkSession,
        start: date | datetime,
        end: date | datetime,
        buffer: int = 0,
    ) -> Feeds:
        """Read rows published in ``[start - buffer, end)``, where ``buffer`` is in seconds."""
        scan_start = as_utc(start) - timedelta(seconds=buffer)
        return {
            feed: read_published(
                spark, self.path(feed), self.schema(spark, feed), scan_start, end
            )
            for feed in FEEDS
        }


def schema_version(archive: Table) -> int:
    """Return the version number of an archive's latest :class:`FeedSchema`."""
    return (
        len((Location(archive.spark, archive.path) / _SCHEMAS_DIR).visible_names()) + 1
    )


def read_published(
    spark: SparkSession,
    address: str,
    schema: StructType,
    start: date | datetime,
    end: date | datetime,
) -> DataFrame:
    """Read rows with ``start <= publish_time < end``, pruning partitions if the table is partitioned by date."""
    dates = utc_dates(start, end)
    if not is_catalog_name(address) and Location(spark, address).holds(
        "publish_date=*"
    ):
        return filter_by_publish_time(
            read_partitions(spark, address, schema, "publish_date", dates), start, end
        )
    df = filter_by_publish_time(read_with_schema(spark, address, schema), start, end)
    publish_date = col("publish_date")
    # A view may union date-partitioned tables with other tables, whose rows then have a null date.
    return (
        df.filter(publish_date.isin(dates) | publish_date.isNull())
        if "publish_date" in df.columns
        else df
    )


def filter_by_publish_time(
    df: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    return df.filter(
        (col("publish_time") >= epoch_micros(start))
        & (col("publish_time") < epoch_micros(end))
    )
