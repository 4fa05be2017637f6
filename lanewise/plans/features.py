"""Batch feature generation from the archives, for a time range or as a scheduled daily job."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lanewise.config import DEFAULT_SETTINGS, FeatureSettings
from lanewise.functions.times import as_utc, local_day, publish_date
from lanewise.operators.features import build_segment_features
from lanewise.operators.frames import union_all
from lanewise.operators.network import Network, read_metadata
from lanewise.session import sized_for
from lanewise.sources.archives import Archives, filter_by_publish_time
from lanewise.sources.tables import Load, Table

# Detector files land a day late, so the daily run builds the day before yesterday.
DAILY_LAG = timedelta(days=2)


def build_features(
    spark: SparkSession,
    start: date | datetime,
    end: date | datetime,
    network: Network,
    archives: Archives,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Build feature rows for the windows that end in ``[start, end)``.

    Uses feed rows published in that range or up to one window before it. Data that arrives later is excluded.
    """
    feeds = archives.scan(spark, start, end, buffer=settings.window_size)
    return filter_by_publish_time(
        build_segment_features(feeds, network, settings, strict), start, end
    )


def count_feed_rows(
    spark: SparkSession,
    start: date | datetime,
    end: date | datetime,
    archives: Archives,
) -> int:
    """Count the rows published in a time range across all feeds. Used to size the feature job's tasks."""
    return union_all(
        df.select("publish_time") for df in archives.scan(spark, start, end).values()
    ).count()


def run_features(
    spark: SparkSession,
    start: date | datetime,
    end: date | datetime,
    version: int,
    archives: Archives,
    metadata: str,
    output_table: str | None = None,
    export_folder: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> str:
    """Build features for a time range and append them to ``output_table``, which must exist.

    If no table is given, export them as JSON Lines to ``{start}_{end}_v{version}.json`` in ``export_folder``.
    Returns the table address or export path.
    """
    if not (output_table or export_folder):
        raise ValueError("name an output table or an export folder")
    table = Table.open(spark, output_table) if output_table else None
    network = Network.load(read_metadata(spark, metadata), version)
    features = build_features(spark, start, end, network, archives, settings, strict)
    with sized_for(spark, count_feed_rows(spark, start, end, archives)):
        if table:
            table.append(features.withColumn("publish_date", publish_date()))
            return table.address
        path = f"{export_folder}/{as_utc(start):%Y-%m-%d}_{as_utc(end):%Y-%m-%d}_v{version}.json"
        features.write.json(path, ignoreNullFields=False)
    return path


def overwrite_day(
    day: date, network: Network, archives: Archives, table: Table, strict: bool = False
) -> DataFrame:
    """Build one UTC day's features, overwrite the partition for that day and version, and return the stored rows."""
    features = build_features(
        table.spark, day, day + timedelta(days=1), network, archives, strict=strict
    )
    partition_spec = {"publish_date": [day], "metadata_version": [network.version]}
    with sized_for(
        table.spark,
        count_feed_rows(table.spark, day, day + timedelta(days=1), archives),
    ):
        table.replace_partitions(
            features.withColumn("publish_date", lit(day)), **partition_spec
        )
    stored_df = table.read(
        [day] if table.layout.partition_by[0] == "publish_date" else None
    )
    return stored_df.filter(
        (col("publish_date") == day) & (col("metadata_version") == network.version)
    )


def append_day(day: date, network: Network, archives: Archives, table: Table) -> int:
    """Append a UTC day's features to a table of any layout, once per day and version. Returns the added row count."""
    load_id = f"features of {day} by version {network.version}"
    if table.journal.finish(load_id) is not None:
        return 0
    features = build_features(
        table.spark, day, day + timedelta(days=1), network, archives
    )
    n_feed_rows = count_feed_rows(table.spark, day, day + timedelta(days=1), archives)
    with sized_for(table.spark, n_feed_rows), Load(table.journal) as load:
        metrics = load.add(
            table, features.withColumn("publish_date", lit(day)), n_rows=count("*")
        )
        load.commit(load_id, **metrics)
    return metrics["n_rows"]


def daily_features(
    spark: SparkSession,
    version: int,
    archives: Archives,
    metadata: str,
    output_table: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the daily job: overwrite the UTC day two days before the local date of ``as_of`` (default: now)."""
    table = Table.open(spark, output_table)
    network = Network.load(read_metadata(spark, metadata), version)
    return overwrite_day(local_day(as_of) - DAILY_LAG, network, archives, table)
