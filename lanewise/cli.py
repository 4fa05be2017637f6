"""Command-line interface: ``python -m lanewise <job> --help``. Each job can also be called as a Python function."""

import argparse
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date, datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.config import (
    DEFAULT_SETTINGS,
    FEEDS,
    INCIDENTS,
    READINGS,
    WEATHER,
    FeatureSettings,
)
from lanewise.functions.times import local_day
from lanewise.ingest import evolving, loading
from lanewise.operators.network import Network, read_metadata
from lanewise.plans import (
    application,
    features,
    logs,
    nightly,
    playback,
    predictions,
    rollout,
)
from lanewise.queries import find_queries
from lanewise.session import build_session
from lanewise.sources.archives import Feeds
from lanewise.sources.evolution import merge_schemas
from lanewise.sources.tables import Table, read_with_schema
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.application import stream_feeds_to_predictions
from lanewise.streaming.features import stream_features
from lanewise.streaming.ingest import stream_ingest
from lanewise.streaming.monitoring import progress_logged
from lanewise.streaming.predictions import stream_predictions
from lanewise.streaming.running import (
    HEARTBEAT_SCHEMA,
    StreamConfig,
    finish,
    read_stream,
)
from lanewise.streaming.ticks import stream_feed_progress

Options = argparse.Namespace

_LOG_TABLES = ("features", "predictions")


def _parse_interval(given: str) -> tuple[str, timedelta]:
    source, minutes = given.split("=")
    return source, timedelta(minutes=float(minutes))


_OPTIONS = {
    "warehouse": {
        "type": Warehouse,
        "required": True,
        "help": "root folder of the tables, or name of their database",
    },
    "landing": {"required": True, "help": "folder in which the input arrives"},
    "metadata": {"required": True, "help": "table of network and model documents"},
    "version": {"type": int, "required": True, "help": "metadata version"},
    "old-version": {
        "type": int,
        "required": True,
        "help": "metadata version that has been in service",
    },
    "feed": {"choices": [INCIDENTS, WEATHER], "required": True},
    "start": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "first window end; UTC without a zone",
    },
    "end": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "first window end to leave out",
    },
    "day": {"type": date.fromisoformat, "required": True, "help": "UTC day to predict"},
    "days": {
        "type": date.fromisoformat,
        "nargs": "*",
        "default": (),
        "help": "local days; by default yesterday",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first date and first date to leave out; by default all",
    },
    "as-of": {"type": datetime.fromisoformat, "help": "run as if it were this time"},
    "window-size": {
        "type": int,
        "default": DEFAULT_SETTINGS.window_size,
        "help": "seconds",
    },
    "window-period": {
        "type": int,
        "default": DEFAULT_SETTINGS.window_period,
        "help": "seconds",
    },
    "export-folder": {
        "help": "write JSON lines here instead of appending to the feature table"
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a bad row instead of setting it aside",
    },
    "ticks": {"required": True, "help": "table of schedule ticks"},
    "sources": {
        "nargs": "+",
        "choices": [*FEEDS, *_LOG_TABLES],
        "default": FEEDS,
        "help": "by default the three feeds",
    },
    "intervals": {
        "nargs": "+",
        "type": _parse_interval,
        "default": (),
        "metavar": "SOURCE=MINUTES",
        "help": "per tick",
    },
    "include-start": {
        "action": "store_true",
        "help": "let touching slices lose no row",
    },
    "delay": {
        "type": int,
        "required": True,
        "help": "seconds that publication may differ from event time",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; by default stop when caught up"
    },
    "of-feed": {"choices": FEEDS, "required": True},
    "add": {
        "required": True,
        "metavar": "FIELDS",
        "help": "such as 'uv_index double, wind struct<shear: double>'",
    },
    "logs": {
        "nargs": "+",
        "choices": _LOG_TABLES,
        "default": _LOG_TABLES,
        "help": "by default both",
    },
    "backfill": {"required": True, "help": "folder that backfills write to"},
    "name": {"required": True, "choices": sorted(find_queries()), "metavar": "NAME"},
    "tables": {"required": True, "help": "folder of <table>.parquet tables"},
    "output": {"required": True, "help": "folder to write to"},
}


def _init(spark: SparkSession, given: Options) -> None:
    """Create the archive, quarantine, ledger, feature and prediction tables."""
    Warehouse.create(spark, given.warehouse.root)


def _ingest_readings(spark: SparkSession, given: Options) -> None:
    """Load landed detector files, then print loaded and rejected row counts per file, followed by any changed files."""
    destination = loading.Destination.open(spark, given.warehouse, READINGS)
    report = loading.ingest_readings(
        given.landing, destination, given.days, given.as_of, given.strict
    )
    changed_files = loading.find_changed_files(
        given.landing, destination, given.days, given.as_of
    )
    for row in chain(report.toLocalIterator(), changed_files.toLocalIterator()):
        print(json.dumps(row.asDict()))


def _features(spark: SparkSession, given: Options) -> None:
    """Build features for a time range."""
    table = None if given.export_folder else given.warehouse.features
    inputs = (
        given.start,
        given.end,
        given.version,
        given.warehouse.archives,
        given.metadata,
    )
    settings = FeatureSettings(given.window_size, given.window_period)
    print(
        features.run_features(
            spark, *inputs, table, given.export_folder, settings, given.strict
        )
    )


def _daily_features(spark: SparkSession, given: Options) -> None:
    """Overwrite the features for the day before yesterday."""
    warehouse = given.warehouse
    features.daily_features(
        spark,
        given.version,
        warehouse.archives,
        given.metadata,
        warehouse.features,
        given.as_of,
    )


def _nightly(spark: SparkSession, given: Options) -> None:
    """Load yesterday's detector files, append features for the day before that, and print row counts per table."""
    tables = nightly.NightlyTables.of(given.warehouse, given.metadata)
    report = nightly.run_nightly_load(
        spark, local_day(given.as_of), given.version, given.landing, tables
    )
    print(json.dumps(asdict(report), default=str))


def _evolve(spark: SparkSession, given: Options) -> None:
    """Add optional fields to a feed's schema, and recover the responses quarantined because of those fields."""
    destination, schema = loading.Destination.open(
        spark, given.warehouse, given.of_feed
    ).current()
    evolved = evolving.evolve_feed_schema(
        destination, merge_schemas(StructType.fromDDL(given.add), schema.payload)
    )
    print(
        json.dumps(
            {
                "schema_version": evolved.version,
                "n_recovered": evolving.recover_quarantined(destination),
            }
        )
    )


def _compact_files(spark: SparkSession, given: Options) -> None:
    """Compact small files in the log tables, and print scan metrics for a single-segment query before and after."""
    for name in given.logs:
        print(
            json.dumps(
                {"log": name}
                | asdict(
                    logs.compact_log(Table.open(spark, given.warehouse.table(name)))
                )
            )
        )


def _score_missed(spark: SparkSession, given: Options) -> None:
    """Score feature windows that have no prediction. Both log tables must be catalog tables with the same bucketing."""
    log_tables = logs.ColocatedLogs.open(
        spark, given.warehouse.features, given.warehouse.predictions
    )
    n_scored = logs.score_missed_features(
        log_tables,
        given.version,
        given.metadata,
        given.warehouse.quarantine("features"),
    )
    print(json.dumps({"n_scored": n_scored}))


def _predict(spark: SparkSession, given: Options) -> None:
    """Score the feature table."""
    warehouse = given.warehouse
    tables = (
        warehouse.features,
        given.metadata,
        warehouse.predictions,
        warehouse.quarantine("features"),
    )
    predictions.run_scoring(spark, given.version, *tables, given.dates, given.strict)


def _run_day(spark: SparkSession, given: Options) -> None:
    """Run ingestion, feature generation and scoring for one day, and print row counts per table."""
    report = application.run_day(
        spark,
        given.day,
        given.version,
        given.landing,
        given.metadata,
        given.warehouse.root,
    )
    print(json.dumps(report))


def _roll_out(spark: SparkSession, given: Options) -> None:
    """Write a new metadata version's features and predictions for a time range, and print counts of changed segments."""
    inputs = (
        given.start,
        given.end,
        given.warehouse.archives,
        given.metadata,
        given.warehouse,
    )
    changes = rollout.roll_out_version(spark, given.old_version, given.version, *inputs)
    print(json.dumps(dict(changes.groupBy("change").count().collect())))


def _backfill(spark: SparkSession, given: Options) -> None:
    """Replay archives or log tables for new ticks, and print emitted row counts and finished runs."""
    ticks = read_with_schema(spark, given.ticks, schemas.REPLAY_TICK)
    sources = {
        name: Table.open(spark, given.warehouse.table(name)).read()
        for name in given.sources
    }
    report = playback.backfill_slices(
        sources, ticks, given.output, given.include_start, dict(given.intervals)
    )
    print(
        json.dumps(
            {"n_emitted": report.n_emitted, "finished": dict(report.runs.collect())}
        )
    )


@contextmanager
def _logged_run(spark: SparkSession, given: Options) -> Iterator[StreamConfig]:
    checkpoint = given.warehouse.checkpoints(spark)
    config = (
        StreamConfig(checkpoint, {"processingTime": given.every})
        if given.every
        else StreamConfig(checkpoint)
    )
    with progress_logged(spark, config, f"{checkpoint}/progress"):
        yield config


def _follow_backfill(spark: SparkSession, given: Options) -> None:
    """Consume backfilled feeds tick by tick, and record each feed's progress and late-arriving data."""
    with _logged_run(spark, given) as config:
        finish(
            stream_feed_progress(
                spark, playback.get_manifest_path(given.backfill), given.output, config
            )
        )


def _stream_ingest(spark: SparkSession, given: Options) -> None:
    """Archive incident pages or weather responses as they land."""
    with _logged_run(spark, given) as config:
        finish(
            stream_ingest(
                given.landing,
                loading.Destination.open(spark, given.warehouse, given.feed),
                config,
            )
        )


def _read_input_streams(spark: SparkSession, landing: str) -> tuple[Feeds, DataFrame]:
    feeds = {
        feed: read_stream(spark, f"{landing}/{feed}", schemas.MESSAGES[feed])
        for feed in FEEDS
    }
    return feeds, read_stream(spark, f"{landing}/heartbeats", HEARTBEAT_SCHEMA)


def _stream_features(spark: SparkSession, given: Options) -> None:
    """Build features from incoming Parquet messages, with one landing subfolder per feed and one for heartbeats."""
    network = Network.load(
        read_metadata(spark, given.metadata), given.version
    ).materialized()
    feeds, heartbeats = _read_input_streams(spark, given.landing)
    outputs = given.warehouse.features, given.warehouse.set_aside
    with _logged_run(spark, given) as config:
        finish(
            stream_features(
                feeds, network, *outputs, config, given.delay, heartbeats=heartbeats
            )
        )


def _stream_live(spark: SparkSession, given: Options) -> None:
    """Run stream-features, and incrementally score new rows in the feature table."""
    network = Network.load(
        read_metadata(spark, given.metadata), given.version
    ).materialized()
    feeds, heartbeats = _read_input_streams(spark, given.landing)
    with _logged_run(spark, given) as config:
        finish(
            stream_feeds_to_predictions(
                feeds, network, given.warehouse, config, given.delay, heartbeats
            )
        )


def _stream_predictions(spark: SparkSession, given: Options) -> None:
    """Score Parquet feature messages as they arrive."""
    network = Network.load(read_metadata(spark, given.metadata), given.version)
    messages = read_stream(spark, given.landing, schemas.FEATURE_MESSAGE)
    outputs = given.warehouse.predictions, given.warehouse.quarantine("features")
    with _logged_run(spark, given) as config:
        finish(stream_predictions(messages, network, *outputs, config))


def _query(spark: SparkSession, given: Options) -> None:
    """Run a predefined query and write the result as Parquet."""
    find_queries()[given.name](spark, given.tables).write.parquet(given.output)


_JOBS = {
    "init": (_init, "warehouse"),
    "ingest-readings": (_ingest_readings, "warehouse landing days as-of strict"),
    "features": (
        _features,
        "warehouse metadata version start end window-size window-period export-folder strict",
    ),
    "daily-features": (_daily_features, "warehouse metadata version as-of"),
    "nightly": (_nightly, "warehouse metadata version landing as-of"),
    "evolve": (_evolve, "warehouse of-feed add"),
    "merge-files": (_compact_files, "warehouse logs"),
    "score-missed": (_score_missed, "warehouse metadata version"),
    "predict": (_predict, "warehouse metadata version dates strict"),
    "run-day": (_run_day, "warehouse metadata version landing day"),
    "roll-out": (_roll_out, "warehouse metadata old-version version start end"),
    "backfill": (_backfill, "warehouse ticks output sources intervals include-start"),
    "follow-backfill": (_follow_backfill, "warehouse backfill output every"),
    "stream-ingest": (_stream_ingest, "warehouse feed landing every"),
    "stream-features": (
        _stream_features,
        "warehouse metadata version landing delay every",
    ),
    "stream-live": (_stream_live, "warehouse metadata version landing delay every"),
    "stream-predictions": (
        _stream_predictions,
        "warehouse metadata version landing every",
    ),
    "query": (_query, "name tables output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lanewise", description="Freeway traffic jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.job(build_session(), args)
