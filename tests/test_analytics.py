"""Analytics tests on small synthetic datasets with hand-calculated expected results."""

import json
from datetime import UTC, datetime

from lanewise import schemas
from lanewise.analytics import closures, congestion, detectors
from lanewise.analytics.feed_quality import feed_schema_drift
from lanewise.analytics.incidents import incident_speed_impact
from lanewise.analytics.polls import incident_poll_audit
from tests.building import (
    T,
    make_feeds,
    make_df,
    incident,
    to_utc_datetime,
    make_network,
    reading,
    segment,
)
from tests.comparing import assert_same_rows

SPEEDS_SCHEMA = "segment_id long, timestamp long, speed double"


def test_closures_use_local_time_across_dst_transition(spark):
    nightly_schedule = {
        "start_date": "2024-10-01",
        "end_date": "2024-11-16",
        "daily_start_time": "22:00",
        "daily_end_time": "05:00",
    }
    schedule = {
        "recurring_schedules": [
            nightly_schedule | {"days": ["6"]},
            nightly_schedule | {"start_date": "2024-02-30"},
        ],
        "exceptions": ["2024-11-09"],
        "intervals": [
            "2024-12-01T07:00Z/2024-12-01T09:00Z",
            "2024-11-01T06:00Z/2024-11-01T09:00Z",
            "2024-11-05T00:00Z/",
        ],
    }
    snapshots = make_feeds(
        spark,
        incidents=[
            {"id": "a", "publish_time": 2, "schedule": schedule},
            {"id": "a", "publish_time": 1},
        ],
    )
    intervals = [
        ((11, 3, 5), (11, 3, 13)),
        ((11, 17, 6), (11, 17, 13)),
        ((12, 1, 7), (12, 1, 9)),
    ]
    expected = [
        ("a", *(datetime(2024, *bound, tzinfo=UTC) for bound in interval))
        for interval in intervals
    ]
    assert_same_rows(
        closures.build_closure_calendar(snapshots["incidents"], 2024, 11), expected
    )


def test_anomaly_requires_enough_history_and_exceeds_both_thresholds(spark):
    history = [57.0, 58.0, 59.0, 60.0, 61.0, 62.0, 63.0, 64.0, 64.0, 95.0]
    series = {
        1: [44.0, 45.0, *history],
        2: [50.0, 49.0, *[60.0] * 10],
        3: [5.0, *history],
    }
    rows = [
        (seg_id, T + 300 * slot, speed)
        for seg_id, speeds in series.items()
        for slot, speed in enumerate(speeds)
    ]
    anomalies = congestion.detect_speed_anomalies(make_df(spark, rows, SPEEDS_SCHEMA))
    assert_same_rows(
        anomalies, [(1, T, 44.0, 60.0, 3.0), (2, T + 300, 49.0, 60.0, 0.0)]
    )


def test_congestion_episode_ends_at_gap_or_speed_threshold(spark):
    speeds = {0: 30.0, 1: 15.0, 2: 15.0, 3: 40.0, 4: 10.0, 5: 10.0, 7: 10.0}
    speeds_df = make_df(
        spark,
        [(1, T + 300 * slot, speed) for slot, speed in speeds.items()],
        SPEEDS_SCHEMA,
    )
    assert_same_rows(
        congestion.congestion_episodes(speeds_df),
        [(1, T, T + 600, 3, 15.0, 20.0, T + 300)],
    )


def test_short_gaps_are_linearly_interpolated(spark):
    rows = [
        reading(1, T, 30.0),
        reading(1, T + 10, 20.0),
        reading(1, T + 900, 60.0),
        reading(1, T + 4800, 10.0),
    ]
    expected = [
        (0, 30.0, False),
        (300, 40.0, True),
        (600, 50.0, True),
        (900, 60.0, False),
        (4800, 10.0, False),
    ]
    filled_df = detectors.fill_speed_gaps(make_feeds(spark, rows)["readings"])
    assert_same_rows(
        filled_df,
        [(1, to_utc_datetime(T + offset), *rest) for offset, *rest in expected],
    )


def test_detector_is_stuck_after_twelve_identical_slots(spark):
    rows = [
        reading(station, T + 300 * slot, 50.0, total_flow=7)
        for station in (11, 12)
        for slot in range(station)
    ]
    stuck_df = detectors.stuck_detectors(make_feeds(spark, rows * 2)["readings"])
    assert_same_rows(
        stuck_df, [(12, to_utc_datetime(T), to_utc_datetime(T + 3300), 12, 50.0, 7)]
    )


def test_incident_speed_impact_uses_half_open_windows(spark):
    created_at = T + 700
    network = make_network(spark, [segment(1, {"1": 0.5, "2": 0.5})])
    speeds = {
        -1801: 99.0,
        -1800: 60.0,
        -700: 50.0,
        -1: 40.0,
        0: 10.0,
        1799: 20.0,
        1800: 99.0,
    }
    readings = [
        reading(1, created_at + offset, speed) for offset, speed in speeds.items()
    ] * 2 + [reading(2, created_at, 30.0)]
    event_times = {
        "a": created_at,
        "b": created_at,
        "c": created_at + 3600,
        "d": T - 9000,
    }
    feeds = make_feeds(
        spark,
        readings,
        [
            incident(ts, "INCIDENT", "Major", 37.5, -122.0, id=name)
            for name, ts in event_times.items()
        ],
    )
    impact = incident_speed_impact(feeds["incidents"], feeds["readings"], network)
    expected = [
        ("a", 3, 50.0, 3, 20.0),
        ("b", 3, 50.0, 3, 20.0),
        ("c", 1, 99.0, 0, None),
        ("d", 0, None, 0, None),
    ]
    assert_same_rows(
        impact.select("id", "n_before", "speed_before", "n_after", "speed_after"),
        expected,
    )


def test_schema_drift_counts_deeply_nested_json_and_skips_malformed_bodies(spark):
    nested_json = '{"":' * 20_000 + '["]",{"a":1,"a":null}]' + "}" * 20_000
    bodies = [
        nested_json,
        nested_json[:-1],
        nested_json + "}",
        nested_json.replace("null", "NaN"),
    ]
    responses = make_df(
        spark,
        [{"polled_at": to_utc_datetime(T), "body": body} for body in bodies],
        schemas.WEATHER_RESPONSE,
    )
    counts = (
        feed_schema_drift({"weather": responses}).groupBy("json_type").sum("n_values")
    )
    assert_same_rows(
        counts, [("object", 20_000), ("array", 1), ("string", 1), ("null", 1)]
    )


def test_pagination_stops_at_first_partial_invalid_or_missing_page(spark):
    polls = {
        1: {0: 20, 20: 0, 40: 5},
        2: {0: 20, 10: 20, 40: 20, -20: 20},
        3: {0: 20, 20: None, 40: 3},
        4: {0: 21},
    }
    pages = [
        (T + 599, district, offset, size)
        for district, sizes in polls.items()
        for offset, size in sizes.items()
    ]
    pages += [(T, 1, 0, None), (T + 600, 1, 0, 2)]
    rows = [
        (
            page_id,
            to_utc_datetime(ts),
            district,
            offset,
            "﻿" + json.dumps({"events": None if size is None else [7] * size}),
        )
        for page_id, (ts, district, offset, size) in enumerate(pages)
    ]
    expected = [
        (1, T, "complete", 20, 20, 1),
        (2, T, "missing_page", 20, 20, 3),
        (3, T, "bad_page", 20, 20, 1),
        (4, T, "complete", 0, 21, 0),
        (1, T + 600, "complete", 0, 2, 0),
        *[(district, T + 600, "missing_page", 0, 0, 0) for district in (2, 3, 4)],
    ]
    assert_same_rows(
        incident_poll_audit(make_df(spark, rows, schemas.INCIDENT_PAGE)), expected
    )
