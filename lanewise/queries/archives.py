"""Queries for reading, replaying, maintaining and monitoring the archives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros, timestamp_seconds

from lanewise import schemas
from lanewise.analytics import feed_quality, polls
from lanewise.config import INCIDENTS, WEATHER
from lanewise.ingest import readings
from lanewise.operators import feeds, timeline
from lanewise.operators.frames import union_all
from lanewise.plans import archives, playback, summaries, upserts
from lanewise.queries.dataset import Dataset
from lanewise.sources.archives import Archives
from lanewise.sources.workspace import new_folder


def archive_range_scan(
    spark: SparkSession,
    folder: str,
    start: date = date(2024, 11, 3),
    end: date = date(2024, 11, 4),
    buffer: int = 900,
) -> DataFrame:
    """Scan the three archives over a buffered publish time range and add each row's event time."""
    return feeds.arrivals(
        Dataset(spark, folder).archives.scan(spark, start, end, buffer)
    ).select(
        "feed",
        "source",
        timestamp_micros("publish_time").alias("published_at"),
        timestamp_seconds("event_time").alias("event_time"),
    )


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three archives partitioned by publish date and summarize the rows written."""
    destination = Archives.under(new_folder(spark, "archives"))
    return archives.summarize_archives(
        archives.write_partitioned(spark, Dataset(spark, folder).feeds(), destination)
    )


def elide_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings in the legacy archive format, where zero, empty and false values are null."""
    return readings.nullify_defaults(Dataset(spark, folder)["readings"]).select(
        *schemas.READING.names, "publish_time"
    )


def invalid_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the archived rows that would fail a strict feature run."""
    quarantined = archives.quarantine_invalid_rows(
        spark, Dataset(spark, folder).feeds(), new_folder(spark, "invalid-rows")
    )
    return union_all(
        df.select(
            lit(feed).alias("feed"),
            feeds.source(feed).alias("source"),
            "publish_time",
            "reason",
        )
        for feed, df in quarantined.items()
    )


def rescale_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Map each schedule tick to its simulated archive time and report whether its run is active."""
    ticks = timeline.rescale_timeline(Dataset(spark, folder)["replay_ticks"])
    return ticks.select("tick_id", "run_name", "simulated_time", "phase")


def backfill_slices(
    spark: SparkSession, folder: str, include_start: bool = False
) -> DataFrame:
    """Replay the archived payloads in one slice per schedule tick and return the count per slice."""
    dataset = Dataset(spark, folder)
    output_path = new_folder(spark, "backfill")
    return playback.backfill_slices(
        dataset.feeds(), dataset["replay_ticks"], output_path, include_start
    ).slices


def upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert late and reissued detector files into the keyed readings table and return its rows."""
    dataset = Dataset(spark, folder)
    table = upserts.store_keyed_readings(
        dataset["readings"], new_folder(spark, "keyed-readings")
    )
    upserts.upsert_readings(table, dataset["detector_lines"])
    return table.read().select(
        "station_id",
        "event_time",
        "total_flow",
        "average_occupancy",
        "average_speed",
        "action",
        "file_name",
    )


def refresh_late_speeds(
    spark: SparkSession, folder: str, max_lag_seconds: int = 900
) -> DataFrame:
    """Build a speed table from on-time readings, then refresh it with late-arriving readings."""
    dataset = Dataset(spark, folder)
    archive = dataset["readings"]
    network = dataset.network()
    is_late = upserts.is_late(max_lag_seconds)
    table = upserts.store_segment_speeds(
        archive.filter(~is_late), network, new_folder(spark, "segment-speeds")
    )
    upserts.refresh_late_speeds(table, archive.filter(is_late), archive, network)
    return table.read().drop("day")


def merge_incident_state(spark: SparkSession, folder: str) -> DataFrame:
    """Build each incident's current state by merging one publish date at a time."""
    table = upserts.merge_incident_days(
        Dataset(spark, folder)["incidents"], new_folder(spark, "incident-state")
    )
    return table.read().drop("publish_time", "bucket")


def compact_feature_log(spark: SparkSession, folder: str) -> DataFrame:
    """Remove rerun duplicates from the feature log and count the rows and distinct vectors per key."""
    table = upserts.compact_feature_log(
        Dataset(spark, folder)["feature_log"], new_folder(spark, "compact-features")
    )
    return table.read().select(
        "metadata_version",
        "segment_id",
        "timestamp",
        "coefficients",
        "publish_time",
        "n_rows",
        "n_variants",
    )


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List every JSON key path and value type in the landed feeds."""
    dataset = Dataset(spark, folder)
    return feed_quality.feed_schema_drift(
        {INCIDENTS: dataset["incident_pages"], WEATHER: dataset["weather_responses"]}
    )


def incident_poll_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify incident feed polls as complete, missed or interrupted during pagination."""
    return polls.incident_poll_audit(Dataset(spark, folder)["incident_pages"])


def publish_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed's publish lag, for tuning scan buffers and stream delays."""
    return feed_quality.publish_lag_profile(Dataset(spark, folder).feeds())


def distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct station, incident and city counts per hour and day from stored hourly sketches."""
    sketches = summaries.store_source_sketches(
        Dataset(spark, folder).feeds(), new_folder(spark, "source-sketches")
    )
    return feed_quality.estimate_distinct_sources(sketches)


def heavy_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: stations, incidents and cities with a disproportionate share of their feed's rows."""
    return feed_quality.find_heavy_hitters(Dataset(spark, folder).feeds())
