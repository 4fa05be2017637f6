"""Pre-aggregated tables that let queries avoid scanning the logs. A rerun overwrites the days present in its input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanewise.analytics.congestion import downsample_series
from lanewise.analytics.feed_quality import hourly_source_sketches
from lanewise.functions.times import utc_date
from lanewise.sources.archives import Feeds
from lanewise.sources.catalog import TableLayout
from lanewise.sources.tables import Table


def store_hourly_speeds(speeds: DataFrame, path: str) -> DataFrame:
    """Store the dashboard's hourly speeds, and return the whole table."""
    return _write_partitioned_by_day(downsample_series(speeds), path)


def store_source_sketches(feeds: Feeds, path: str) -> DataFrame:
    """Store hourly sketches for estimating distinct source counts over any period, and return the whole table."""
    return _write_partitioned_by_day(hourly_source_sketches(feeds), path)


def _write_partitioned_by_day(hourly_df: DataFrame, path: str) -> DataFrame:
    output_df = hourly_df.withColumn("day", utc_date(col("hour_start")))
    table = Table.create(
        hourly_df.sparkSession, path, TableLayout(output_df.schema, ("day",))
    )
    table.replace_partitions(output_df)
    return table.read().drop("day")
