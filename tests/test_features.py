import json
from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from lanewise import schemas
from lanewise.config import DAY, FeatureSettings
from lanewise.operators import dashboard, features, matching, scoring
from lanewise.operators.feeds import InvalidFeedRowError
from lanewise.operators.network import UnknownVersionError
from lanewise.plans.archives import write_partitioned
from lanewise.plans.features import daily_features, run_features
from lanewise.plans.predictions import run_scoring
from lanewise.sources import layouts
from lanewise.sources.archives import Archives
from lanewise.sources.tables import MissingTableError, Table
from tests import example
from tests.building import (
    T,
    document,
    feature,
    make_feeds,
    make_df,
    incident,
    to_utc_datetime,
    make_network,
    reading,
    weather_report,
    segment,
)
from tests.comparing import assert_same_rows
from tests.geodesy import geodesic_miles

DAY_RANGE = (date(2024, 1, 15), date(2024, 1, 16))


@pytest.fixture(scope="module")
def network(spark):
    return make_network(spark, example.SEGMENTS, model=example.MODEL)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> tuple[Archives, str]:
    """Return the example archives, including one reading published a day late, and the metadata path."""
    base_dir = tmp_path_factory.mktemp("stored")
    archives = Archives.under(str(base_dir))
    metadata_path = str(base_dir / "metadata")
    rows = example.FEED_ROWS | {
        "readings": [*example.FEED_ROWS["readings"], reading(104, T, 5.0, lag=DAY)]
    }
    write_partitioned(spark, make_feeds(spark, **rows), archives)
    make_df(
        spark, [document(example.SEGMENTS, example.MODEL)], schemas.METADATA
    ).write.parquet(metadata_path)
    return archives, metadata_path


def test_features_and_predictions_ignore_duplicates_and_input_order(spark, network):
    feeds = make_feeds(
        spark, **{feed: rows[::-1] * 3 for feed, rows in example.FEED_ROWS.items()}
    )
    features_df = features.build_segment_features(feeds, network, strict=True)
    assert_same_rows(example.decode_feature_rows(features_df), example.FEATURES, 1e-6)
    predictions = scoring.predict_speed(features_df, network, strict=True).select(
        "segment_id", "timestamp", "output"
    )
    assert_same_rows(predictions, example.PREDICTIONS, 1e-6)


def test_latest_reading_takes_precedence_even_without_valid_speed(spark, network):
    readings = [
        reading(104, T, 30.0),
        reading(104, T + 1, 0.0),
        reading(103, T, 40.0),
        reading(103, T, 45.0),
    ]
    tumbling_settings = FeatureSettings(window_size=300)
    speeds = features.compute_segment_speed(
        make_feeds(spark, readings)["readings"], network, tumbling_settings
    )
    assert_same_rows(speeds, [(3, T + 300, 60.0, 0), (2, T + 300, 48.0, 1)])


def test_fully_covered_segment_has_no_free_flow_contribution(spark):
    weights = {"1": 0.1, "2": 0.2, "3": 0.3}
    forward = segment(1, weights, postmiles=(0, 0.6))
    backward = segment(2, dict(reversed(weights.items())), postmiles=(0, 0.6))
    readings = make_feeds(spark, [reading(station, T, 1e30) for station in (1, 2, 3)])[
        "readings"
    ]
    speeds = features.compute_segment_speed(
        readings,
        make_network(spark, [forward, backward]),
        FeatureSettings(window_size=300),
    )
    assert_same_rows(speeds.select("speed"), [(1e30,), (1e30,)])


def test_window_starts_align_to_period_regardless_of_size(spark):
    events_df = make_df(spark, [(T,), (T + 250,)], "event_time long")
    windows = features.assign_sliding_windows(
        events_df, FeatureSettings(window_size=400)
    )
    assert_same_rows(windows, [(T, T + 100), (T, T + 400), (T + 250, T + 400)])


@pytest.mark.parametrize(
    "changes", [{"window_period": 901}, {"window_size": 0}, {"radius_miles": -1}]
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        FeatureSettings(**changes)


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        (
            {"readings": [reading(None, T, 50.0, time="noon")]},
            "invalid time in the readings",
        ),
        (
            {"incidents": [incident(T, "INCIDENT", "Extreme", 0.0, 0.0)]},
            "invalid severity",
        ),
        (
            {"incidents": [incident(T, "INCIDENT", "Major", -122.0, 37.5)]},
            "invalid point",
        ),
        ({"weather": [weather_report(None, T, [], 100)]}, "invalid condition"),
    ],
)
def test_strict_features_fail_on_invalid_row_even_if_unmatched(
    spark, network, rows, complaint
):
    with pytest.raises(InvalidFeedRowError, match=complaint):
        features.build_segment_features(
            make_feeds(spark, **rows), network, strict=True
        ).collect()


@pytest.mark.parametrize("session", ["spark", "large_network_spark"])
def test_radius_join_matches_brute_force_including_pole_and_antimeridian(
    request, session
):
    spark = request.getfixturevalue(session)
    rng = Random(5)

    def sample_points(count: int) -> list[tuple[float, float]]:
        regions = [(37.5, -122.0, 0.3), (0.0, 180.0, 0.3), (89.7, 0.0, 180.0)] * count
        return [
            (lat + rng.uniform(-0.3, 0.3), (lon + rng.uniform(-w, w) + 180) % 360 - 180)
            for lat, lon, w in regions
        ]

    sites = sample_points(20)
    points = sample_points(40)
    network = make_network(
        spark, [segment(seg_id, {"1": 1.0}, site) for seg_id, site in enumerate(sites)]
    )
    assert network.fits_broadcast(network.segments) == (session == "spark")
    matched_df = matching.match_incidents_to_segments(
        make_df(spark, points, "latitude double, longitude double"), network, 10
    )
    pairs = [
        (*point, seg_id, geodesic_miles(point, site))
        for point in points
        for seg_id, site in enumerate(sites)
    ]
    assert_same_rows(matched_df, [pair for pair in pairs if pair[-1] <= 10], 1e-7)


def test_feature_job_appends_windows_ending_in_range(spark, stored, tmp_path):
    table = Table.create(spark, tmp_path, layouts.FEATURES)
    run_features(
        spark, to_utc_datetime(T), to_utc_datetime(T + 300), 3, *stored, table.path
    )
    run_features(
        spark,
        to_utc_datetime(T + 300),
        to_utc_datetime(T + 900),
        3,
        *stored,
        table.path,
    )
    assert_same_rows(
        example.decode_feature_rows(table.read()),
        [row for row in example.FEATURES if T <= row[1] < T + 900],
        1e-6,
    )


def test_feature_job_does_not_create_missing_table(spark, stored, tmp_path):
    with pytest.raises(MissingTableError):
        run_features(spark, *DAY_RANGE, 3, *stored, str(tmp_path / "features"))
    assert not list(tmp_path.iterdir())


def test_jobs_fail_on_unknown_version(spark, stored, tmp_path):
    with pytest.raises(UnknownVersionError):
        run_features(spark, *DAY_RANGE, 8, *stored, export_folder=str(tmp_path))
    with pytest.raises(UnknownVersionError):
        run_scoring(
            spark,
            8,
            str(tmp_path),
            stored[1],
            str(tmp_path / "out"),
            str(tmp_path / "refused"),
        )
    with pytest.raises(UnknownVersionError):
        scoring.get_model_weights(spark.read.parquet(stored[1]), 8)


def test_feature_job_exports_json_lines_without_table(spark, stored, tmp_path):
    path = Path(
        run_features(spark, *DAY_RANGE, 3, *stored, export_folder=str(tmp_path))
    )
    assert path.name == "2024-01-15_2024-01-16_v3.json"
    rows = [
        json.loads(line)
        for part in path.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert {tuple(row) for row in rows} == {
        ("segment_id", "timestamp", "coefficients", "metadata_version", "publish_time")
    }
    assert_same_rows(
        example.decode_feature_rows(make_df(spark, rows, schemas.FEATURE)),
        example.FEATURES,
        1e-6,
    )


def test_daily_run_overwrites_only_target_date_and_version(spark, stored, tmp_path):
    table = Table.create(spark, tmp_path, layouts.FEATURES)
    existing_rows = [
        feature(7, T, 1.0, publish_date=date(2024, 1, 15)),
        feature(8, T, 1.0, version=2, publish_date=date(2024, 1, 15)),
        feature(9, T - DAY, 1.0, publish_date=date(2024, 1, 14)),
    ]
    table.append(make_df(spark, existing_rows, layouts.FEATURES.schema))
    # as_of is still January 17 in the road network's local time zone.
    daily_df = daily_features(
        spark, 3, *stored, table.path, as_of=datetime(2024, 1, 18, 3)
    )
    assert_same_rows(example.decode_feature_rows(daily_df), example.FEATURES, 1e-6)
    assert {row.segment_id for row in table.read().collect()} == {1, 2, 8, 9}


def test_range_scan_prunes_date_partitions(spark, tmp_path):
    archives = Archives.under(str(tmp_path))
    midnight = T + 8 * 3600
    timestamps = [
        T - DAY,
        midnight - 901,
        midnight - 900,
        midnight + DAY - 1,
        midnight + DAY,
    ]
    for _ in range(2):
        write_partitioned(
            spark,
            make_feeds(spark, [reading(1, ts, 1.0) for ts in timestamps]),
            archives,
        )
    for day in ("2024-01-14", "2024-01-17"):
        for part in (tmp_path / "readings" / f"publish_date={day}").rglob("*.parquet"):
            # Deliberately corrupt the file so the scan fails if it is read.
            part.write_text("not Parquet")
    scanned_df = archives.scan(spark, date(2024, 1, 16), date(2024, 1, 17), buffer=900)[
        "readings"
    ]
    assert (
        sorted(row.publish_time // 10**6 for row in scanned_df.collect())
        == timestamps[2:4]
    )


def test_scoring_quarantines_incompatible_rows_and_is_idempotent(
    spark, stored, tmp_path
):
    features_path, output_path, rejected_path = (
        str(tmp_path / name) for name in ("log", "predictions", "refused")
    )
    rows = [
        feature(1, T, 40.0),
        feature(1, T, 40.0),
        feature(2, T, 40.0, version=2),
        feature(3, T, 40.0, width=54),
    ]
    make_df(spark, rows, schemas.FEATURE_MESSAGE).write.parquet(features_path)
    for _ in range(2):
        predictions = run_scoring(
            spark, 3, features_path, stored[1], output_path, rejected_path
        ).collect()
    assert [(row.segment_id, row.output) for row in predictions] == [(1, 20.0)] * 2
    assert len({row.message_id for row in predictions}) == 2
    assert_same_rows(
        Table.open(spark, rejected_path).read().select("segment_id", "reason"),
        [(2, "other_version"), (3, "length")],
    )


@pytest.mark.parametrize("misfit", [{"version": 2}, {"width": 54}, {"width": 56}])
def test_strict_scoring_fails_on_incompatible_row(spark, network, misfit):
    features_df = make_df(
        spark, [feature(1, T, 40.0, **misfit)], schemas.FEATURE_MESSAGE
    )
    with pytest.raises(PySparkException, match="model 3 refuses segment 1"):
        scoring.predict_speed(features_df, network, strict=True).count()


@pytest.mark.parametrize(
    ("choice", "expected"), [(2, [2]), ([3, 1], [1, 3]), ([], []), (None, [1, 2, 3])]
)
def test_speed_series_returns_selected_segments_in_order(spark, choice, expected):
    rows = [
        feature(seg_id, ts, float(ts - T))
        for ts in (T + 300, T)
        for seg_id in (3, 1, 2)
    ]
    series = dashboard.actual_speed_series(
        make_df(spark, rows, schemas.FEATURE_MESSAGE), choice
    ).collect()
    assert [(row.segment_id, row.actual_speed) for row in series] == [
        (seg_id, speed) for seg_id in expected for speed in (0, 300)
    ]


def test_congestion_map_includes_range_bounds_and_is_sorted(spark, network):
    rows = [
        feature(seg_id, T + 300 * step, 20.0 * step)
        for step in (3, 2, 1, 0)
        for seg_id in (2, 99, 1)
    ]
    map_rows = dashboard.congestion_map(
        make_df(spark, rows, schemas.FEATURE_MESSAGE), network, T + 300
    ).collect()
    assert [(row.segment_id, row.latitude, row.size) for row in map_rows] == [
        (1, 37.5, 1),
        (1, 37.5, 2),
        (2, 37.7, 1),
        (2, 37.7, 2),
    ]
