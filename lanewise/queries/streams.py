"""Streaming jobs, backfilled from the archives and logs.

Jobs that require input in publish order consume a replay in time slices. The others read their source directly.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lit, row_number

from lanewise import schemas
from lanewise.config import DAY, FEEDS, HOUR, INCIDENTS, READINGS, SLOT, WEATHER
from lanewise.functions.times import as_utc
from lanewise.operators.frames import union_all
from lanewise.plans.playback import (
    PlaybackSource,
    backfill_slices,
    get_manifest_path,
    run_playback,
)
from lanewise.queries.dataset import SERVING_VERSION, Dataset
from lanewise.queries.features import FEATURE_COLUMNS, PREDICTION_COLUMNS
from lanewise.sources.archives import Feeds
from lanewise.sources.tables import Table
from lanewise.sources.warehouse import Warehouse
from lanewise.sources.workspace import new_folder
from lanewise.streaming import (
    alerts,
    application,
    features,
    monitoring,
    predictions,
    provisional,
    ticks,
)
from lanewise.streaming.replay import HEARTBEATS, replay, build_replay_config
from lanewise.streaming.running import StreamConfig, finish

# Replay only the columns that the streaming jobs use.
_REPLAY_COLUMNS = {
    READINGS: ["time", "station_id", "average_speed"],
    INCIDENTS: [
        "id",
        "message_id",
        "status",
        "event_type",
        "severity",
        "geography_point",
        "created",
        "updated",
    ],
    WEATHER: ["name", "dt", "weather", "visibility"],
}


def _select_replay_feeds(data: Dataset, *feeds: str) -> Feeds:
    archives = data.feeds()
    return {
        feed: archives[feed].select(*_REPLAY_COLUMNS[feed], "publish_time")
        for feed in feeds
    }


def _backfill_features(
    data: Dataset, work_dir: str, delay: int, min_slices: int
) -> Table:
    network = data.network().materialized()
    output_path = f"{work_dir}/features"

    def start_job(streams: Feeds, config: StreamConfig):
        feeds = {feed: streams[feed] for feed in FEEDS}
        return features.stream_features(
            feeds,
            network,
            output_path,
            f"{work_dir}/set-aside",
            config,
            delay,
            heartbeats=streams[HEARTBEATS],
        )

    replay(
        _select_replay_feeds(data, *FEEDS),
        work_dir,
        start_job,
        min_slices,
        close_after=3 * delay + DAY,
    )
    return Table.open(data.spark, output_path)


def stream_features(
    spark: SparkSession, folder: str, delay: int = HOUR, min_slices: int = 2
) -> DataFrame:
    """Build feature vectors with a streaming query that emits one row per segment and window."""
    table = _backfill_features(
        Dataset(spark, folder), new_folder(spark, "stream-features"), delay, min_slices
    )
    return table.read().select(FEATURE_COLUMNS)


def stream_feed_counts(
    spark: SparkSession, folder: str, delay: int = HOUR, min_slices: int = 2
) -> DataFrame:
    """Return ingested and rejected row counts per feed, from the feature stream's progress log."""
    work_dir = new_folder(spark, "stream-progress")
    with monitoring.progress_logged(
        spark, build_replay_config(work_dir), f"{work_dir}/progress"
    ):
        _backfill_features(Dataset(spark, folder), work_dir, delay, min_slices)
    return monitoring.summarize_feed_counts(
        monitoring.read_progress(spark, f"{work_dir}/progress")
    ).drop("query")


def stream_ordered_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's progress at every tick, as observed by a consumer across two replay invocations."""
    data = Dataset(spark, folder)
    work_dir = new_folder(spark, "ordered-replay")
    ticks_df = data["replay_ticks"]
    run_window = Window.partitionBy("run_name")
    output_path = f"{work_dir}/progress"
    is_first_half = 2 * row_number().over(
        run_window.orderBy("tick", "tick_id")
    ) <= count("*").over(run_window)
    for fired_ticks_df in (
        ticks_df.withColumn("is_early", is_first_half).filter("is_early"),
        ticks_df,
    ):
        backfill_slices(data.feeds(), fired_ticks_df, work_dir)
        finish(
            ticks.stream_feed_progress(
                spark,
                get_manifest_path(work_dir),
                output_path,
                build_replay_config(work_dir),
            )
        )
    return Table.open(spark, output_path).read()


def stream_feeds_to_predictions(
    spark: SparkSession, folder: str, delay: int = HOUR, min_slices: int = 2
) -> DataFrame:
    """Run the live application's chained streams on the three feeds, archiving one prediction per segment and window."""
    data = Dataset(spark, folder)
    work_dir = new_folder(spark, "live-application")
    network = data.network().materialized()
    warehouse = Warehouse(f"{work_dir}/warehouse")

    def start_job(streams: Feeds, config: StreamConfig):
        feeds = {feed: streams[feed] for feed in FEEDS}
        return application.stream_feeds_to_predictions(
            feeds, network, warehouse, config, delay, streams[HEARTBEATS]
        )

    replay(
        _select_replay_feeds(data, *FEEDS),
        work_dir,
        start_job,
        min_slices,
        close_after=3 * delay + DAY,
    )
    return (
        Table.open(spark, warehouse.predictions)
        .read()
        .select(*PREDICTION_COLUMNS, "message_id", "publish_time")
    )


def stream_provisional_features(
    spark: SparkSession,
    folder: str,
    delay: int = 900,
    live_from: datetime = datetime(2024, 11, 4, 15),
    live_slots: int = 2,
) -> DataFrame:
    """Return the latest revision of the provisional features and predictions emitted for open windows.

    The stream catches up to ``live_from``, processes ``live_slots`` five-minute slots one at a time, then the rest.
    """
    data = Dataset(spark, folder)
    work_dir = new_folder(spark, "provisional-features")
    network = data.network().materialized()
    start = int(as_utc(live_from).timestamp())

    def start_job(streams: Feeds, config: StreamConfig):
        return provisional.stream_provisional_features(
            streams, network, work_dir, config, delay
        )

    replay(
        _select_replay_feeds(data, *FEEDS),
        work_dir,
        start_job,
        cuts=[start + slot * SLOT for slot in range(live_slots + 1)],
    )
    return provisional.read_latest_revisions(spark, work_dir)


def replay_logs_to_scoring(
    spark: SparkSession, folder: str, shift: timedelta = timedelta(hours=-120)
) -> DataFrame:
    """Replay both logs tick by tick, rescore features on arrival and union the results with the served predictions."""
    data = Dataset(spark, folder)
    work_dir = new_folder(spark, "replayed-logs")
    sources = {
        "features": PlaybackSource(
            data["feature_log"],
            schemas.FEATURE,
            f"{work_dir}/features",
            timedelta(minutes=30),
        ),
        "predictions": PlaybackSource(
            data["prediction_log"],
            schemas.PREDICTION,
            f"{work_dir}/served",
            timedelta(minutes=10),
        ),
    }
    run_playback(
        sources, data["replay_ticks"], get_manifest_path(work_dir), shift=shift
    )
    feature_table = Table.open(spark, f"{work_dir}/features")
    config = StreamConfig(f"{work_dir}/checkpoint")
    finish(
        application.score_replayed_features(
            feature_table,
            data.network(),
            f"{work_dir}/scored",
            f"{work_dir}/refused",
            config,
        )
    )
    return union_all(
        Table.open(spark, f"{work_dir}/{table}")
        .read()
        .select("tick_id", lit(name).alias("source"), *PREDICTION_COLUMNS)
        for name, table in zip(sources, ("scored", "served"), strict=True)
    )


def stream_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score each incoming feature message and return the archived predictions."""
    data = Dataset(spark, folder)
    work_dir = new_folder(spark, "stream-predictions")
    output_path = f"{work_dir}/predictions"
    config = StreamConfig(f"{work_dir}/checkpoint")
    finish(
        predictions.stream_predictions(
            data.stream("feature_log"),
            data.network(),
            output_path,
            f"{work_dir}/refused",
            config,
        )
    )
    return (
        Table.open(spark, output_path)
        .read()
        .select(*PREDICTION_COLUMNS, "publish_time")
    )


def stream_prediction_error(
    spark: SparkSession, folder: str, min_slices: int = 2
) -> DataFrame:
    """Join each streamed prediction to the speed measured fifteen minutes later."""
    data = Dataset(spark, folder)
    work_dir = new_folder(spark, "prediction-error")
    output_path = f"{work_dir}/errors"

    def start_job(streams: Feeds, config: StreamConfig):
        return predictions.stream_prediction_error(
            streams["predictions"],
            streams["features"],
            SERVING_VERSION,
            output_path,
            config,
        )

    logs = {
        "predictions": data["prediction_log"].select(
            *PREDICTION_COLUMNS, "publish_time"
        ),
        "features": data["feature_log"].select(FEATURE_COLUMNS),
    }
    replay(logs, work_dir, start_job, min_slices)
    return Table.open(spark, output_path).read().drop("load_id")


def stream_live_map(spark: SparkSession, folder: str) -> DataFrame:
    """Build the serving table with each segment's latest speed and speed band."""
    data = Dataset(spark, folder)
    work_dir = new_folder(spark, "live-map")
    output_path = f"{work_dir}/map"
    config = StreamConfig(f"{work_dir}/checkpoint")
    finish(
        predictions.stream_live_map(
            data.stream("feature_log"), data.network(), output_path, config
        )
    )
    return Table.open(spark, output_path).read().drop("bucket")


def stream_incident_updates(
    spark: SparkSession, folder: str, min_slices: int = 2
) -> DataFrame:
    """Deduplicate the incident stream to one row per new incident version."""
    work_dir = new_folder(spark, "incident-updates")
    output_path = f"{work_dir}/updates"

    def start_job(streams: Feeds, config: StreamConfig):
        return alerts.stream_incident_updates(streams[INCIDENTS], output_path, config)

    replay(
        _select_replay_feeds(Dataset(spark, folder), INCIDENTS),
        work_dir,
        start_job,
        min_slices,
    )
    return Table.open(spark, output_path).read().drop("load_id")


def stream_congestion_alerts(
    spark: SparkSession, folder: str, min_slices: int = 2
) -> DataFrame:
    """Emit one alert per segment and congestion episode, based on low speeds in the readings stream."""
    data = Dataset(spark, folder)
    work_dir = new_folder(spark, "congestion-alerts")
    network = data.network().materialized()
    output_path = f"{work_dir}/alerts"

    def start_job(streams: Feeds, config: StreamConfig):
        return alerts.stream_congestion_alerts(
            streams[READINGS],
            network,
            output_path,
            config,
            heartbeats=streams[HEARTBEATS],
        )

    replay(
        _select_replay_feeds(data, READINGS),
        work_dir,
        start_job,
        min_slices,
        close_after=DAY,
    )
    return Table.open(spark, output_path).read().drop("load_id")


def stream_silent_stations(
    spark: SparkSession, folder: str, min_slices: int = 2
) -> DataFrame:
    """Return station outages longer than 30 minutes, with the time that reporting resumed."""
    work_dir = new_folder(spark, "silent-stations")
    output_path = f"{work_dir}/outages"

    def start_job(streams: Feeds, config: StreamConfig):
        return alerts.stream_silent_stations(streams[READINGS], output_path, config)

    replay(
        _select_replay_feeds(Dataset(spark, folder), READINGS),
        work_dir,
        start_job,
        min_slices,
    )
    return alerts.read_outages(spark, output_path)
