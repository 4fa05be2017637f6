import itertools
import time

import pyarrow.parquet as pq
import pytest

from lanewise import schemas
from lanewise.config import DAY, FEEDS, HOUR, MICROS
from lanewise.sources import layouts
from lanewise.sources.tables import Table
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming import alerts, features, monitoring, predictions, provisional
from lanewise.streaming.application import stream_feeds_to_predictions
from lanewise.streaming.ingest import stream_archive
from lanewise.streaming.running import (
    HEARTBEAT_SCHEMA,
    StreamConfig,
    Watermarks,
    finish,
    read_stream,
)
from tests import example
from tests.building import (
    T,
    make_arrow_table,
    feature,
    incident,
    to_utc_datetime,
    make_network,
    reading,
    weather_report,
)
from tests.comparing import assert_same_rows
from tests.failing import stopped_after_write


class StreamHarness:
    """A file source stream that tests feed by writing Parquet files to its input directory."""

    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self.folder = input_dir
        self.schema = schema
        self.numbers = itertools.count()
        self.stream = read_stream(spark, str(input_dir), schema)

    def send(self, *rows) -> None:
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / "_draft")
        (self.folder / "_draft").rename(self.folder / f"{next(self.numbers)}.parquet")


@pytest.fixture(scope="module")
def network(spark):
    return make_network(spark, example.SEGMENTS, model=example.MODEL).materialized()


@pytest.fixture
def inboxes(spark, tmp_path):
    extra_schemas = {
        "features": schemas.FEATURE_MESSAGE,
        "predictions": schemas.PREDICTION_MESSAGE,
        "clock": HEARTBEAT_SCHEMA,
    }
    return {
        name: StreamHarness(spark, tmp_path / name, schema)
        for name, schema in (schemas.MESSAGES | extra_schemas).items()
    }


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "checkpoint"), state_partitions=3)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_features_are_emitted_exactly_once_with_idle_feeds_and_across_restart(
    spark, network, inboxes, run, output
):
    feeds = {feed: inboxes[feed].stream for feed in FEEDS}
    drop_counts_path = f"{output}-aside"

    def run_stream():
        finish(
            features.stream_features(
                feeds,
                network,
                output,
                drop_counts_path,
                run,
                60,
                heartbeats=inboxes["clock"].stream,
            )
        )
        return example.decode_feature_rows(Table.open(spark, output).read())

    for feed, rows in example.FEED_ROWS.items():
        inboxes[feed].send(*rows)
    inboxes["readings"].send(
        reading(104, T - 61, 5.0, lag=61),
        reading(104, T + DAY, 5.0, lag=-DAY),
        reading(1, T, 5.0, time=""),
    )
    assert_same_rows(
        run_stream(), [row for row in example.FEATURES if row[1] < T], 1e-6
    )

    inboxes["readings"].send(reading(999, T + 430, 50.0))
    assert_same_rows(
        run_stream(), [row for row in example.FEATURES if row[1] <= T + 300], 1e-6
    )

    inboxes["clock"].send(((T + HOUR) * MICROS,))
    with stopped_after_write(1):
        run_stream()
    assert_same_rows(run_stream(), example.FEATURES, 1e-6)
    assert_same_rows(
        Table.open(spark, drop_counts_path).read().drop("load_id"),
        [("readings", "delay", 2), ("readings", "time", 1)],
    )


def test_state_is_compatible_with_single_feed_batches(
    spark, network, inboxes, run, output
):
    feeds = {feed: inboxes[feed].stream for feed in FEEDS}
    heartbeats = inboxes["clock"].stream
    for name, rows in [
        *reversed(example.FEED_ROWS.items()),
        ("clock", [((T + DAY) * MICROS,)]),
    ]:
        inboxes[name].send(*rows)
        finish(
            features.stream_features(
                feeds,
                network,
                output,
                f"{output}-aside",
                run,
                HOUR,
                heartbeats=heartbeats,
            )
        )
    assert_same_rows(
        example.decode_feature_rows(Table.open(spark, output).read()),
        example.FEATURES,
        1e-6,
    )


def test_lagging_feed_rows_dropped_by_watermark_are_counted(
    spark, network, inboxes, run, output
):
    feeds = {feed: inboxes[feed].stream for feed in FEEDS}
    drop_counts_path = f"{output}-aside"
    for name, rows in [
        ("weather", [weather_report("Nowhere", T + 121, ["Rain"], 1)]),
        (
            "readings",
            [
                reading(104, T - 900, 5.0),
                reading(104, T - 600, 10.0),
                reading(103, T, 30.0),
            ],
        ),
        ("clock", [((T + DAY) * MICROS,)]),
    ]:
        inboxes[name].send(*rows)
        finish(
            features.stream_features(
                feeds,
                network,
                output,
                drop_counts_path,
                run,
                60,
                heartbeats=inboxes["clock"].stream,
            )
        )
    speeds_df = (
        Table.open(spark, output)
        .read()
        .selectExpr("segment_id", "timestamp", "coefficients[7]")
    )
    assert_same_rows(
        speeds_df,
        [(3, T + 300, 10.0), *[(2, T + end, 240 / 7) for end in (300, 600, 900)]],
    )
    counts_df = Table.open(spark, drop_counts_path).read().drop("load_id")
    assert_same_rows(
        counts_df, [("readings", "late", 1), ("readings", "partly_late", 1)]
    )


def test_progress_log_records_counts_and_watermark_per_batch(
    spark, network, inboxes, run, output
):
    feeds = {feed: inboxes[feed].stream for feed in FEEDS}
    log_path = f"{output}-progress"
    inboxes["readings"].send(
        reading(101, T, 5.0),
        reading(101, T + 9, 5.0, lag=61),
        reading(101, T, 5.0, time=""),
    )
    with monitoring.progress_logged(spark, run, log_path):
        finish(
            query := features.stream_features(
                feeds, network, output, f"{output}-aside", run, 60
            )
        )

    progress_df = monitoring.read_progress(spark, log_path)
    idle_feed_counts = [
        ("features", feed, 0, 0, 0, None) for feed in ("incidents", "weather")
    ]
    assert_same_rows(
        monitoring.summarize_feed_counts(progress_df),
        [("features", "readings", 3, 1, 1, T), *idle_feed_counts],
    )
    assert_same_rows(
        progress_df.select("batch_id", "watermark", "n_state_rows"),
        [(0, 0, 3), (1, T - 121, 3)],
    )
    assert Watermarks.of_batch(
        Table.open(spark, f"{output}-aside"), f"{query.id}-1"
    ) == Watermarks(0, T - 121)


def test_chained_streams_predict_each_window_once_when_either_stage_fails(
    spark, network, inboxes, run, output
):
    feeds = {feed: inboxes[feed].stream for feed in FEEDS}
    warehouse = Warehouse.create(spark, output)

    def run_pipeline():
        finish(
            stream_feeds_to_predictions(
                feeds, network, warehouse, run, 60, inboxes["clock"].stream
            )
        )

    for feed, rows in example.FEED_ROWS.items():
        inboxes[feed].send(*rows)
    with stopped_after_write(1, to=warehouse.features):
        run_pipeline()
    # The scoring stream reads the interrupted batch's features before that batch is replayed.
    feature_stream = Table.open(spark, warehouse.features).stream()
    quarantine_path = warehouse.quarantine("features")
    with stopped_after_write(1, to=warehouse.predictions):
        finish(
            predictions.stream_predictions(
                feature_stream, network, warehouse.predictions, quarantine_path, run
            )
        )
    inboxes["clock"].send(((T + HOUR) * MICROS,))
    run_pipeline()
    predictions_df = (
        Table.open(spark, warehouse.predictions)
        .read()
        .select("segment_id", "timestamp", "output")
    )
    assert_same_rows(predictions_df, example.PREDICTIONS, 1e-6)


def test_chained_streams_run_concurrently_from_empty_feature_table(
    spark, network, inboxes, run, output
):
    feeds = {feed: inboxes[feed].stream for feed in FEEDS}
    warehouse = Warehouse(output)
    live_config = StreamConfig(
        run.checkpoint, {"processingTime": "1 second"}, run.state_partitions
    )
    queries = stream_feeds_to_predictions(feeds, network, warehouse, live_config, 60)
    try:
        inboxes["readings"].send(reading(104, T, 20.0), reading(999, T + HOUR, 50.0))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    predictions_df = (
        Table.open(spark, warehouse.predictions)
        .read()
        .select("timestamp", "metadata_version", "output")
    )
    assert_same_rows(predictions_df, [(T + end, 3, 22.0) for end in (300, 600, 900)])


def test_provisional_features_are_revised_only_for_affected_windows(
    spark, network, inboxes, run, output
):
    feeds = {feed: inboxes[feed].stream for feed in FEEDS}
    window_ends = (T + 300, T + 600, T + 900)

    def process_readings(*readings):
        inboxes["readings"].send(*readings)
        finish(provisional.stream_provisional_features(feeds, network, output, run, 60))
        columns = ["segment_id", "timestamp", "coefficients[7]", "output", "revision"]
        return provisional.read_latest_revisions(spark, output).selectExpr(columns)

    # The future-dated reading is included immediately and does not close the windows of other readings.
    future_rows = [(3, end + HOUR, 30.0, 27.0, 1) for end in window_ends]
    initial_df = process_readings(
        reading(101, T, 20.0), reading(104, T + HOUR, 30.0, lag=-HOUR)
    )
    assert_same_rows(
        initial_df, future_rows + [(1, end, 40.0, 32.0, 1) for end in window_ends]
    )

    with stopped_after_write(1, to="revisions"):
        process_readings(reading(102, T + 10, 20.0), reading(104, T, 5.0, lag=61))
    revised_rows = [
        row
        for end in window_ends
        for row in ((1, end, 20.0, 22.0, 2), (2, end, 40.0, 32.0, 1))
    ]
    expected = revised_rows + [(3, end + HOUR, 50.0, 37.0, 2) for end in window_ends]
    assert_same_rows(process_readings(reading(104, T + HOUR + 1, 50.0)), expected)
    state_df = spark.read.format("statestore").load(
        f"{run.checkpoint}/provisional-features"
    )
    open_windows_df = state_df.select("key.segment_id", "value.groupState.open_windows")
    assert_same_rows(open_windows_df, [(3, [end + HOUR for end in window_ends])])
    assert provisional.read_latest_revisions(
        spark, output, since=T + HOUR
    ).count() == len(window_ends)

    assert_same_rows(process_readings(reading(101, T, 5.0)), expected)
    counts_df = Table.open(spark, f"{output}/set_aside").read().drop("load_id")
    assert_same_rows(counts_df, [("readings", "delay", 1), ("readings", "late", 1)])


def test_provisional_windows_share_one_state_key_per_segment_across_days(
    spark, network, inboxes, run, output
):
    feeds = {feed: inboxes[feed].stream for feed in FEEDS}
    hours = range(48)
    inboxes["readings"].send(
        *[
            reading(104, T + hour * HOUR, speed)
            for hour in hours
            for speed in (20.0, 30.0, None)
        ]
    )
    finish(
        query := provisional.stream_provisional_features(
            feeds, network, output, run, 60
        )
    )
    assert query.recentProgress[0].stateOperators[0].numRowsTotal == 1
    speeds_df = provisional.read_latest_revisions(spark, output).selectExpr(
        "timestamp", "coefficients[7]", "revision"
    )
    assert_same_rows(
        speeds_df,
        [(T + hour * HOUR + end, 30.0, 1) for hour in hours for end in (300, 600, 900)],
    )


def test_each_feature_message_is_scored_or_quarantined_once_across_restart(
    spark, network, inboxes, run, output
):
    def run_stream():
        finish(
            predictions.stream_predictions(
                inboxes["features"].stream, network, output, f"{output}-refused", run
            )
        )

    start_time = time.time() - 1
    inboxes["features"].send(
        feature(1, T, 40.0), feature(1, T, 40.0), feature(2, T, 40.0, width=3)
    )
    with stopped_after_write(1):
        run_stream()
    inboxes["features"].send(feature(3, T, 10.0))
    run_stream()

    stored_rows = Table.open(spark, output).read().collect()
    assert_same_rows(
        [(row.segment_id, row.output) for row in stored_rows],
        [(1, 20.0), (1, 20.0), (3, 5.0)],
    )
    assert len({row.message_id for row in stored_rows}) == 3
    assert all(
        start_time < row.publish_time / MICROS < time.time() for row in stored_rows
    )
    assert_same_rows(
        Table.open(spark, f"{output}-refused").read().select("segment_id", "reason"),
        [(2, "length")],
    )


def test_archived_payloads_get_unique_envelopes_that_are_stable_across_restart(
    spark, tmp_path, run, output
):
    source = StreamHarness(spark, tmp_path / "payloads", schemas.READING)
    archive = Table.create(spark, output, layouts.ARCHIVES["readings"])
    source.send(reading(1, T, 50.0), reading(1, T, 50.0))
    with stopped_after_write(1):
        finish(stream_archive(source.stream, archive, "readings-archive", run))
    initial_rows = archive.read().collect()
    finish(stream_archive(source.stream, archive, "readings-archive", run))
    assert_same_rows(archive.read().collect(), initial_rows)
    assert (
        len(
            {
                row.message_id
                for row in initial_rows
                if row.subscription_name and row.attributes and row.station_id
            }
        )
        == 2
    )


def test_prediction_joins_actual_speed_once_regardless_of_arrival_order(
    spark, inboxes, run, output
):
    def make_prediction(segment_id: int, lag: int) -> dict:
        return feature(segment_id, T, 0.0, output=50.0, publish_time=(T + lag) * MICROS)

    for name, rows in [
        ("predictions", [make_prediction(1, 0)]),
        (
            "features",
            [
                feature(1, T + 900, 45.0),
                feature(2, T + 900, 60.0),
                feature(3, T + 900, 60.0),
            ],
        ),
        (
            "predictions",
            [
                make_prediction(1, HOUR),
                make_prediction(2, HOUR),
                make_prediction(3, HOUR + 1),
            ],
        ),
    ]:
        inboxes[name].send(*rows)
        finish(
            predictions.stream_prediction_error(
                inboxes["predictions"].stream,
                inboxes["features"].stream,
                3,
                output,
                run,
            )
        )
    assert_same_rows(
        Table.open(spark, output).read().drop("load_id"),
        [(1, T, 50.0, 45.0, 5.0), (2, T, 50.0, 60.0, -10.0)],
    )


def test_state_stays_bounded_while_prediction_stream_is_idle(
    spark, inboxes, run, output
):
    streams = (inboxes["predictions"].stream, inboxes["features"].stream)
    state_row_counts = []
    for day in range(3):
        inboxes["features"].send(
            *[feature(segment_id, T + day * DAY, 45.0) for segment_id in range(5)] * 3
        )
        finish(query := predictions.stream_prediction_error(*streams, 3, output, run))
        state_row_counts.append(
            sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        )
    assert state_row_counts == [10] * 3


def test_prediction_join_uses_one_state_key_per_segment_and_emits_all_pairs(
    spark, inboxes, run, output
):
    streams = (inboxes["predictions"].stream, inboxes["features"].stream)
    speeds = [n / 4 for n in range(1, 151)]
    for batch_speeds in (speeds[:20], speeds[10:]):
        inboxes["predictions"].send(
            *[feature(1, T, 0.0, output=speed) for speed in batch_speeds]
        )
        inboxes["features"].send(
            *[
                feature(1, T + offset, speed)
                for speed in batch_speeds
                for offset in (600, 900)
            ]
        )
        finish(query := predictions.stream_prediction_error(*streams, 3, output, run))
    assert sorted(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ) == [1, 3 * len(speeds)]
    pairs = Table.open(spark, output).read().select("prediction", "actual").collect()
    assert sorted(pairs) == list(itertools.product(speeds, speeds))


def test_live_map_ignores_stale_updates(spark, network, inboxes, run, output):
    def run_stream():
        finish(
            predictions.stream_live_map(
                inboxes["features"].stream, network, output, run
            )
        )

    inboxes["features"].send(feature(1, T, 35.0), feature(2, T, 35.0))
    with stopped_after_write(1):
        run_stream()
    inboxes["features"].send(
        feature(1, T - 300, 70.0), feature(2, T + 300, 70.0), feature(99, T, 70.0)
    )
    run_stream()
    assert_same_rows(
        Table.open(spark, output).read().select("segment_id", "speed", "band"),
        [(1, 35.0, 1), (2, 70.0, 4)],
    )


def test_incident_updates_are_deduplicated_by_version(spark, inboxes, run, output):
    def make_snapshot(message_id: str, severity: str, lag: int) -> dict:
        return incident(
            T, "INCIDENT", severity, 0.0, 0.0, lag, id="a", message_id=message_id
        )

    inboxes["incidents"].send(
        make_snapshot("9", "Minor", 0), make_snapshot("10", "Minor", 0)
    )
    with stopped_after_write(1):
        finish(alerts.stream_incident_updates(inboxes["incidents"].stream, output, run))
    inboxes["incidents"].send(
        make_snapshot("11", "Major", DAY), make_snapshot("12", "Minor", 400 * DAY)
    )
    finish(alerts.stream_incident_updates(inboxes["incidents"].stream, output, run))
    assert_same_rows(
        Table.open(spark, output).read().select("message_id", "severity"),
        [("10", "Minor"), ("11", "Major")],
    )


def test_alert_stays_open_across_restarts_until_uncongested_readings_advance_watermark(
    spark, network, inboxes, run, output
):
    def process_readings(*readings):
        inboxes["readings"].send(*readings)
        finish(
            alerts.stream_congestion_alerts(
                inboxes["readings"].stream, network, output, run
            )
        )
        return Table.open(spark, output).read().drop("load_id")

    assert process_readings(
        reading(104, T, 20.0),
        reading(104, T + 1200, 25.0),
        reading(104, T + 1801, 25.0),
    ).isEmpty()
    closed_alerts_df = process_readings(
        reading(104, T + 600, 10.0, lag=HOUR), reading(104, T + DAY, 70.0)
    )
    assert_same_rows(
        closed_alerts_df,
        [
            (3, to_utc_datetime(T), to_utc_datetime(T + 1200), 10.0, 1),
            (3, *[to_utc_datetime(T + 1801)] * 2, 25.0, 1),
        ],
    )


def test_ongoing_outage_is_reported_then_corrected_and_finalized(
    spark, inboxes, run, output
):
    def process_readings(*readings):
        inboxes["readings"].send(*readings)
        finish(alerts.stream_silent_stations(inboxes["readings"].stream, output, run))
        return (
            alerts.read_outages(spark, output)
            .filter("station_id = 1")
            .drop("station_id")
        )

    assert_same_rows(
        process_readings(reading(1, T, None), reading(2, T + 1801, None)),
        [(to_utc_datetime(T), None, 1801)],
    )
    assert_same_rows(process_readings(reading(1, T + 1, None, lag=HOUR)), [])
    closed_outage = (to_utc_datetime(T + 1), to_utc_datetime(T + 5001), 5000)
    assert_same_rows(process_readings(reading(1, T + 5001, None)), [closed_outage])
    with stopped_after_write(1):
        process_readings(reading(2, T + DAY, None))
    assert_same_rows(
        process_readings(),
        [closed_outage, (to_utc_datetime(T + 5001), None, DAY - 5001)],
    )
