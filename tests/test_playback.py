"""Tests for replaying archives tick by tick and consuming the replay as a stream. All data is synthetic."""

from datetime import timedelta

import pytest

from lanewise import schemas
from lanewise.config import DAY, MICROS
from lanewise.operators.timeline import Slices, rescale_timeline
from lanewise.plans.playback import backfill_slices, get_manifest_path
from lanewise.sources.tables import Table
from lanewise.streaming.running import StreamConfig, finish
from lanewise.streaming.ticks import read_ticks, stream_feed_progress, stream_ticks
from tests.building import T, feature, make_feeds, make_df, to_utc_datetime, reading
from tests.comparing import assert_same_rows
from tests.failing import stopped_after_write


def ticks(spark, *offsets: float, ids=None):
    run_fields = (
        to_utc_datetime(T + DAY),
        to_utc_datetime(T),
        to_utc_datetime(T + 1200),
        10,
        10,
    )
    tick_offsets = zip(ids or range(len(offsets)), offsets)
    return make_df(
        spark,
        [
            (tick_id, "run", to_utc_datetime(T + DAY + offset), *run_fields)
            for tick_id, offset in tick_offsets
        ],
        schemas.REPLAY_TICK,
    )


def make_readings_feed(spark, *offsets: int) -> dict:
    return {
        "readings": make_feeds(
            spark, [reading(offset, T + offset, 50.0) for offset in offsets]
        )["readings"]
    }


def test_run_is_active_from_start_inclusive_to_end_exclusive(spark):
    scaled_df = rescale_timeline(ticks(spark, -0.5, 0, 119.5, 120)).select(
        "simulated_time", "phase"
    )
    phases = {-5: "before", 0: "active", 1195: "active", 1200: "after"}
    assert_same_rows(
        scaled_df,
        [(to_utc_datetime(T + offset), phase) for offset, phase in phases.items()],
    )


@pytest.mark.parametrize(
    ("include_start", "emitted"),
    [(False, [(0, -1), (1, 1)]), (True, [(0, -600), (0, -1), (1, 0), (1, 1)])],
)
def test_backfill_writes_payloads_without_envelopes_and_reports_counts(
    spark, tmp_path, include_start, emitted
):
    feeds = make_feeds(
        spark,
        [reading(offset, T + offset, 50.0) for offset in (-601, -600, -1, 0, 1, 600)],
    )
    counts_df = backfill_slices(
        feeds, ticks(spark, 0, 60, 120), str(tmp_path), include_start
    ).slices
    written_df = spark.read.parquet(str(tmp_path / "readings"))
    assert written_df.columns == [*schemas.READING.names, "tick_id", "slice_offset"]
    assert_same_rows(written_df.select("tick_id", "station_id"), emitted)
    expected = [
        (tick, feed, len(emitted) // 2 * (feed == "readings"))
        for tick in (0, 1)
        for feed in feeds
    ]
    assert_same_rows(counts_df.select("tick_id", "feed", "n_rows"), expected)


def test_backfill_supports_per_source_intervals_and_resumes_after_failure(
    spark, tmp_path
):
    offsets = (-1000, -100, 500)
    feature_log_df = make_df(
        spark,
        [feature(offset, T + offset, 50.0) for offset in offsets],
        schemas.FEATURE_MESSAGE,
    )
    sources = make_readings_feed(spark, *offsets) | {"features": feature_log_df}
    args = (
        sources,
        ticks(spark, 0, 60),
        str(tmp_path),
        False,
        {"features": timedelta(minutes=20)},
    )
    with stopped_after_write(1):
        backfill_slices(*args)
    counts_df = backfill_slices(*args).slices.select("tick_id", "feed", "n_rows")
    assert_same_rows(
        counts_df,
        [
            (tick, *count)
            for tick in (0, 1)
            for count in (("readings", 1), ("features", 2))
        ],
    )
    second_tick_df = read_ticks(
        Table.open(spark, get_manifest_path(tmp_path)).read().filter("offset = 2")
    )["features"]
    assert second_tick_df.columns[:-2] == schemas.FEATURE.names
    assert_same_rows(
        second_tick_df.select("segment_id", "slice_offset"),
        [(-100, 500 * MICROS), (500, 1100 * MICROS)],
    )


def test_overlapping_backfills_write_each_slice_once_and_report_new_rows(
    spark, tmp_path
):
    def run_backfill(*offsets: int, ids=None):
        report = backfill_slices(
            make_readings_feed(spark, -1, 1, 700),
            ticks(spark, *offsets, ids=ids),
            str(tmp_path),
        )
        return report.n_emitted["readings"], report.runs.first().finished

    assert [
        run_backfill(0, 30),
        run_backfill(0, 30, 90, 120),
        run_backfill(0, 30, 90),
    ] == [(3, False), (1, True), (0, False)]
    with pytest.raises(ValueError, match="tick 1 has emitted another slice"):
        run_backfill(45, ids=[1])
    written_df = spark.read.parquet(str(tmp_path / "readings")).select(
        "tick_id", "station_id"
    )
    assert_same_rows(written_df, [(0, -1), (1, -1), (1, 1), (2, 700)])


def test_ticks_sharing_files_are_delivered_complete_and_in_order_across_restart(
    spark, tmp_path
):
    received = []
    config = StreamConfig(str(tmp_path / "checkpoint"))

    def consume(delivery):
        if len(received) == fail_at:
            raise RuntimeError("stopped by the test")
        counts = dict(delivery.rows["readings"].groupBy("tick_id").count().collect())
        received.extend(
            (row.tick_id, counts[row.tick_id])
            for row in delivery.slices.orderBy("offset").collect()
        )

    def backfill_and_consume(n_ticks: int, ticks_per_delivery: int):
        feeds = {
            "readings": make_readings_feed(spark, *range(-595, 1200, 10))[
                "readings"
            ].coalesce(1)
        }
        backfill_slices(
            feeds,
            ticks(spark, *range(n_ticks), ids=range(0, -n_ticks, -1)),
            str(tmp_path),
        )
        finish(
            stream_ticks(
                spark,
                get_manifest_path(tmp_path),
                consume,
                config,
                "consumer",
                ticks_per_delivery,
            )
        )

    fail_at = 40
    with pytest.raises(Exception, match="stopped by the test"):
        backfill_and_consume(70, ticks_per_delivery=20)
    fail_at = None
    backfill_and_consume(100, ticks_per_delivery=25)
    assert received == [(-i, 60) for i in range(100)]
    assert len(list(tmp_path.glob("readings/*.parquet"))) == 2


def test_feed_progress_recovers_from_failure_and_carries_over_empty_slices(
    spark, tmp_path
):
    rows = [
        reading(1, T - 10, 50.0),
        reading(2, T - 911, 50.0, lag=1700),
        reading(3, T - 910, 50.0, lag=1700),
    ]
    feeds = {
        "readings": make_feeds(spark, [*rows, reading(4, T + 800, 50.0, time="?")])[
            "readings"
        ]
    }
    backfill_slices(feeds, ticks(spark, 0, 60, 110), str(tmp_path))

    def run_stream():
        config = StreamConfig(str(tmp_path / "checkpoint"))
        finish(
            stream_feed_progress(
                spark,
                get_manifest_path(tmp_path),
                f"{tmp_path}/record",
                config,
                ticks_per_delivery=1,
            )
        )

    with stopped_after_write(2):
        run_stream()
    run_stream()
    progress_df = (
        Table.open(spark, f"{tmp_path}/record")
        .read()
        .select("sequence", "n_rows", "newest_event", "n_late")
    )
    assert_same_rows(
        progress_df, [(1, 1, T - 10, 0), (2, 0, T - 10, 0), (3, 3, T - 10, 1)]
    )


@pytest.mark.parametrize("session", ["spark", "large_network_spark"])
def test_slices_with_very_different_widths_use_separate_buckets(request, session):
    spark = request.getfixturevalue(session)
    bounds = [
        (0, -(10**9), 10**9),
        (1, 50, 50),
        (2, 60, 20),
        *((n, 7 * n, 7 * n + 10 + n % 3) for n in range(3, 200)),
    ]
    slices = Slices.of(
        make_df(spark, bounds, "tick_id long, slice_start long, slice_end long")
    )
    assert slices.widths == (1, 12, 2 * 10**9)
    selected_df = slices.select(spark.range(-5, 1500).toDF("publish_time")).select(
        "tick_id", "publish_time"
    )
    assert_same_rows(
        selected_df,
        [
            (n, ts)
            for n, start, end in bounds
            for ts in range(-5, 1500)
            if start < ts < end
        ],
    )
