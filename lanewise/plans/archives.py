"""Archive maintenance: partitioning, summary statistics and quarantine of invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_distinct, lit, xxhash64

from lanewise.functions.times import publish_date
from lanewise.operators.feeds import invalid_rows
from lanewise.operators.frames import union_all
from lanewise.session import repartition_for_write, run_concurrently
from lanewise.sources import layouts
from lanewise.sources.archives import Archives, Feeds, schema_version
from lanewise.sources.tables import Load, Table


def write_partitioned(
    spark: SparkSession, feeds: Feeds, archives: Archives, load_id: str | None = None
) -> Feeds:
    """Append each feed in full to an archive partitioned by publish date, and return the stored archives.

    By default an import is identified by a digest computed while its rows are staged: re-importing the same data is a
    no-op, and different data is appended. An explicit ``load_id`` is used instead if given, and reusing it with
    different data raises ``ValueError``. Feeds grow in time order, so a task usually sees few dates and needs no
    shuffle or sort. A feed whose files span many dates is first range-partitioned by time.
    """

    def write_feed(feed: str) -> DataFrame:
        table = Table.create(spark, archives.path(feed), layouts.ARCHIVES[feed])
        df = feeds[feed]
        digest = concat_ws(
            ":", count("*"), F.sum(xxhash64(*sorted(df.columns)).cast("decimal(38, 0)"))
        )
        load_metadata = {
            "load_id": lit(load_id or "import"),
            "schema_version": lit(schema_version(table)),
        }
        output_df = df.withColumns({"publish_date": publish_date(), **load_metadata})
        if df.inputFiles():
            output_df = repartition_for_write(output_df, "publish_date", "publish_time")
        with Load(table.journal) as load:
            metrics = load.add(table, output_df, digest=digest)
            commit_id = load_id or f"import of {metrics['digest']}"
            if (committed_metrics := table.journal.finish(commit_id)) is None:
                load.commit(commit_id, **metrics)
            elif committed_metrics != metrics:
                raise ValueError(
                    f"{table.address} has a load {load_id} already, with other rows"
                )
        return table.read()

    return run_concurrently(spark, write_feed, feeds)


def summarize_archives(feeds: Feeds) -> DataFrame:
    """Return row count, distinct message count and publish time range per feed and date of partitioned archives."""
    envelopes = union_all(
        df.select(lit(feed).alias("feed"), "publish_date", "message_id", "publish_time")
        for feed, df in feeds.items()
    )
    return envelopes.groupBy("feed", "publish_date").agg(
        count("*").alias("n_rows"),
        count_distinct("message_id").alias("n_messages"),
        F.min("publish_time").alias("first_publish_time"),
        F.max("publish_time").alias("last_publish_time"),
    )


def quarantine_invalid_rows(spark: SparkSession, feeds: Feeds, folder: str) -> Feeds:
    """Write the rows that would fail a strict feature run to a new ``folder/<feed>``, and return the stored rows."""

    def quarantine_feed(feed: str) -> DataFrame:
        invalid_df = invalid_rows(feeds[feed], feed)
        invalid_df.write.parquet(f"{folder}/{feed}")
        return spark.read.schema(invalid_df.schema).parquet(f"{folder}/{feed}")

    return run_concurrently(spark, quarantine_feed, feeds)
