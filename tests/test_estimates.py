"""Compare models with simple baselines on held-out days, and sketches with exact results."""

import numpy as np
import pandas as pd
import pytest

from lanewise import schemas
from lanewise.models import clustering, forecasting, incident_duration, speed_model
from lanewise.operators.network import Network, read_metadata
from lanewise.queries import archives, detectors, models
from lanewise.queries.statements import complete
from tests import example
from tests.building import (
    T,
    document,
    feature,
    make_feeds,
    make_df,
    incident,
    to_utc_datetime,
)
from tests.comparing import assert_same_rows, connect_duckdb, data_folder

SPLIT_TIMESTAMP = 1730073600
KEY_COLUMNS = ["segment_id", "timestamp"]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.1"])
def folder(request) -> str:
    return data_folder(request.param)


def run_reference_sql(folder: str, view: str, statement: str) -> pd.DataFrame:
    return (
        connect_duckdb(folder)
        .sql(complete(f"-- uses: {view}\n{statement}"))
        .to_arrow_table()
        .to_pandas()
    )


def examples(folder: str, horizon: int) -> pd.DataFrame:
    target_sql = f"SELECT segment_id, timestamp - {horizon} AS timestamp, speed AS target FROM vectors"
    return run_reference_sql(
        folder,
        "vectors",
        f"FROM vectors JOIN ({target_sql}) USING (segment_id, timestamp)",
    )


def get_train_test_examples(
    folder: str, predictions
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training examples, and the test examples joined with ``predictions``."""
    rows = examples(folder, 1800)
    scored = predictions.toArrow().to_pandas()
    test = rows[rows.timestamp >= SPLIT_TIMESTAMP]
    merged = test.merge(scored, on=KEY_COLUMNS, validate="one_to_one")
    assert len(merged) == len(test) == len(scored) > 0
    return rows[rows.timestamp + 1800 < SPLIT_TIMESTAMP], merged


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(errors, float)))))


def test_trained_weights_reach_least_squares_optimum(spark, folder):
    rows = examples(folder, 900)
    inputs = np.stack(rows.coefficients)
    _, weights, n_examples = map(
        np.array, zip(*sorted(models.train_speed_model(spark, folder).collect()))
    )
    optimal_weights = np.linalg.lstsq(inputs, rows.target)[0]
    assert (
        rmse(inputs @ weights - rows.target)
        <= rmse(inputs @ optimal_weights - rows.target) + 1e-6
    )
    assert set(n_examples) == {len(rows)}
    assert not weights[~inputs.any(axis=0)].any()


def test_forecasts_outperform_least_squares_baseline(spark, folder):
    training, test = get_train_test_examples(
        folder, models.forecast_speed(spark, folder)
    )
    baseline = (
        np.stack(test.coefficients)
        @ np.linalg.lstsq(np.stack(training.coefficients), training.target)[0]
    )
    assert (test.actual == test.target).all()
    assert rmse(test.forecast - test.target) <= rmse(baseline - test.target) * (
        1 if len(test) >= 10_000 else 1.5
    )


def test_onset_probabilities_outperform_speed_band_baseline(spark, folder):
    predictions = models.predict_congestion_onset(spark, folder).toArrow().to_pandas()
    rows = (
        examples(folder, 1800)
        .query("speed >= 40")
        .assign(band=lambda r: r.speed // 5, jam=lambda r: r.target < 40)
    )
    training = rows[rows.timestamp + 1800 < SPLIT_TIMESTAMP]
    test = rows[rows.timestamp >= SPLIT_TIMESTAMP].merge(
        predictions, "outer", KEY_COLUMNS
    )
    baseline = test.band.map(training.groupby("band").jam.mean()).fillna(
        training.jam.mean()
    )
    assert (test.congested == test.jam).all() and test.probability.between(0, 1).all()
    max_brier_score = rmse(baseline - test.jam) ** 2 * (
        1 if len(test) >= 10_000 else 1.5
    )
    assert rmse(test.probability - test.jam) ** 2 <= max_brier_score


def test_duration_error_is_comparable_to_type_and_severity_baseline(spark, folder):
    spans = run_reference_sql(
        folder,
        "timed_incidents",
        """SELECT id, first([event_type, severity]::VARCHAR ORDER BY publish_time, message_id) AS kind,
                  min(publish_time) / 1e6 AS began, max(publish_time) / 1e6 AS ended, ln((ended - began) / 60 + 10) AS y
           FROM timed_incidents WHERE id IS NOT NULL GROUP BY id HAVING ended < 1730761200""",
    )
    predicted = models.predict_incident_duration(spark, folder).toArrow().to_pandas()
    training = spans[spans.ended < 1730678400]
    test = spans[spans.began >= 1730678400].merge(predicted, "outer", "id")
    baseline = test.kind.map(training.groupby("kind").y.mean()).fillna(
        training.y.mean()
    )
    assert np.allclose(np.log(test.minutes), test.y)
    max_rmse = rmse(baseline - test.y) * (1.05 if len(test) >= 300 else 1.5)
    assert rmse(np.log(test.predicted_minutes) - test.y) <= max_rmse


def test_clusters_converge_and_are_tighter_than_mean_speed_quartiles(spark, folder):
    speeds = run_reference_sql(folder, "speeds", "FROM speeds")
    means = speeds.groupby("segment_id").speed.mean()
    profiles = (
        speeds.pivot_table("speed", "hour", "segment_id")
        .reindex(range(24))
        .fillna(means)
        .T
    )
    result = (
        models.cluster_segments(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("segment_id")
        .sort_index()
    )
    assert list(result.index) == list(means.index) and np.allclose(
        result.mean_speed, means
    )
    assert set(result.cluster) == {0, 1, 2, 3}

    def compute_centroid_distances(labels) -> np.ndarray:
        return np.linalg.norm(
            profiles - profiles.groupby(labels).transform("mean"), axis=1
        )

    assert np.allclose(result.distance, compute_centroid_distances(result.cluster))
    for centroid in profiles.groupby(result.cluster).mean().to_numpy():
        assert (
            np.linalg.norm(profiles - centroid, axis=1) >= result.distance - 1e-3
        ).all()
    quartiles = 4 * (means.rank(method="first") - 1) // len(means)
    assert rmse(result.distance) <= rmse(compute_centroid_distances(quartiles)) + 1e-9


def test_approximate_percentiles_are_within_rank_error(spark, folder):
    join_keys = ["district", "freeway", "direction", "hour"]
    groups = run_reference_sql(
        folder,
        "timed_readings",
        """SELECT district, freeway, direction, hour(wall) AS hour, list(average_speed ORDER BY average_speed) AS speeds
           FROM timed_readings WHERE average_speed > 0 AND average_speed < 100 GROUP BY ALL""",
    ).dropna(subset=join_keys)
    for row in groups.merge(
        detectors.speed_percentiles(spark, folder).toArrow().to_pandas(),
        "outer",
        join_keys,
    ).itertuples():
        assert row.n == len(row.speeds) and row.p15 <= row.p50 <= row.p85
        for quantile, value in ((0.15, row.p15), (0.5, row.p50), (0.85, row.p85)):
            assert (
                np.abs(np.flatnonzero(row.speeds == value) + 1 - quantile * row.n).min()
                <= 0.002 * row.n + 1
            )


def test_approximate_distinct_source_counts_are_within_tolerance(spark, folder):
    exact = run_reference_sql(
        folder,
        "arrivals",
        """SELECT feed, level, epoch(date_trunc(level, make_timestamp(publish_time)))::BIGINT AS period_start,
                  count(*) AS n, count(DISTINCT source) AS n_exact
           FROM (SELECT *, unnest(['hour', 'day']) AS level FROM arrivals WHERE source IS NOT NULL) GROUP BY ALL""",
    )
    estimates = archives.distinct_sources(spark, folder)
    merged = exact.merge(
        estimates.withColumn("period_start", estimates.period_start.cast("long"))
        .toArrow()
        .to_pandas(),
        "outer",
    )
    assert (merged.n == merged.n_rows).all()
    assert ((merged.n_sources - merged.n_exact).abs() <= 0.03 * merged.n_exact).all()


def test_publish_model_creates_new_version_with_same_segments(spark, tmp_path):
    path = str(tmp_path / "metadata")
    weights = tuple(1 / (position + 3) for position in range(55))
    make_df(
        spark,
        [document(example.SEGMENTS)] * 2 + [document([], version=6)],
        schemas.METADATA,
    ).write.parquet(path)
    assert speed_model.publish_model(read_metadata(spark, path), 3, weights, path) == 7
    old_network, new_network = (
        Network.load(read_metadata(spark, path), version) for version in (3, 7)
    )
    assert new_network.model == weights
    assert_same_rows(
        new_network.segments.drop("version"),
        old_network.segments.drop("version"),
        tolerance=0,
    )


def test_empty_training_set_yields_no_predictions(spark, tmp_path):
    features_df = make_df(
        spark,
        [feature(1, T, 50.0), feature(1, T + 1800, 50.0)],
        schemas.FEATURE_MESSAGE,
    )
    training, test = forecasting.split_examples(features_df, 3, T)
    forecasting.fit_speed_forecast(training).save(str(tmp_path))
    assert test.count() == 1
    assert forecasting.forecast_speed(
        test, forecasting.Model.load(spark, str(tmp_path))
    ).isEmpty()
    assert forecasting.predict_congestion_onset(
        test, forecasting.fit_congestion_onset(training)
    ).isEmpty()
    snapshots = make_feeds(
        spark, incidents=[incident(T, "INCIDENT", "Major", 0.0, 0.0, id="a")]
    )["incidents"]
    splits = incident_duration.split_incidents(
        snapshots, to_utc_datetime(T), to_utc_datetime(T + 1)
    )
    assert incident_duration.predict_incident_duration(*splits).isEmpty()


def test_onset_probability_is_zero_without_positive_training_examples(spark):
    features_df = make_df(
        spark,
        [feature(1, T + 1800 * i, 50.0 + i) for i in range(8)],
        schemas.FEATURE_MESSAGE,
    )
    training, test = forecasting.split_examples(features_df, 3, T + 9000)
    predictions = forecasting.predict_congestion_onset(
        test, forecasting.fit_congestion_onset(training)
    )
    assert [row.probability for row in predictions.collect()] == [0.0, 0.0]


def test_profiles_with_equal_means_are_clustered_by_shape(spark, tmp_path):
    rows = [
        (n, T + 3600 * hour, 20.0 if hour == n % 3 else 60.0)
        for n in range(9)
        for hour in range(3)
    ]
    speeds = make_df(spark, rows, "segment_id long, timestamp long, speed double")
    centroids_path = str(tmp_path / "centres")
    members = clustering.cluster_segments(speeds, centroids_path).collect()
    assert max(row.distance for row in members) < 1e-9
    assert (
        len({(row.segment_id % 3, row.cluster) for row in members})
        == spark.read.parquet(centroids_path).count()
        == 3
    )
