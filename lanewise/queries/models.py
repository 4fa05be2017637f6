"""Queries for model training, backtesting and monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lanewise.config import CONGESTED_MPH
from lanewise.models import (
    clustering,
    evaluation,
    forecasting,
    incident_duration,
    speed_model,
)
from lanewise.operators.network import read_metadata
from lanewise.operators.scoring import get_model_weights
from lanewise.operators.series import SERIES_KEY
from lanewise.queries.dataset import SERVING_VERSION, Dataset
from lanewise.sources.workspace import new_folder

# Train/test cutoff for the feature log: 2024-10-28 00:00 UTC.
_DEFAULT_SPLIT_TIME = 1730073600


def prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error of the served predictions per segment at several horizons."""
    dataset = Dataset(spark, folder)
    return evaluation.prediction_error(
        dataset["prediction_log"], dataset["feature_log"], SERVING_VERSION
    )


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest every stored model on the same feature rows, with results per day."""
    dataset = Dataset(spark, folder)
    return evaluation.compare_model_versions(
        dataset["feature_log"], dataset["metadata_docs"], SERVING_VERSION
    )


def feature_drift(
    spark: SparkSession, folder: str, split_time: int = _DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Measure each feature's drift between two periods and its effect on the mean prediction."""
    dataset = Dataset(spark, folder)
    return evaluation.compute_feature_drift(
        dataset["feature_log"], dataset.network(), split_time
    )


def train_speed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the speed model on the full feature log, publish it, and return the published version's weights."""
    dataset = Dataset(spark, folder)
    metadata_path = new_folder(spark, "metadata")
    fit = speed_model.train_speed_model(dataset["feature_log"], SERVING_VERSION)
    version = speed_model.publish_model(
        dataset["metadata_docs"], SERVING_VERSION, fit.weights, metadata_path
    )
    weights = get_model_weights(read_metadata(spark, metadata_path), version)
    return weights.select(
        "position", "weight", lit(fit.n_examples).cast("long").alias("n_examples")
    )


def forecast_speed(
    spark: SparkSession, folder: str, split_time: int = _DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Train and save a model, then forecast speeds 30 minutes ahead for the test period."""
    train_df, test_df = forecasting.split_examples(
        Dataset(spark, folder)["feature_log"], SERVING_VERSION, split_time
    )
    model_path = new_folder(spark, "speed-forecast")
    forecasting.fit_speed_forecast(train_df).save(model_path)
    forecasts = forecasting.forecast_speed(
        test_df, forecasting.Model.load(spark, model_path)
    )
    return forecasts.select(*SERIES_KEY, col("target").alias("actual"), "forecast")


def predict_congestion_onset(
    spark: SparkSession, folder: str, split_time: int = _DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Train and save a model, then predict the congestion probability 30 minutes ahead for uncongested test rows."""
    train_df, test_df = forecasting.split_examples(
        Dataset(spark, folder)["feature_log"], SERVING_VERSION, split_time
    )
    model_path = new_folder(spark, "congestion-onset")
    forecasting.fit_congestion_onset(train_df).save(model_path)
    predictions = forecasting.predict_congestion_onset(
        test_df, forecasting.Model.load(spark, model_path)
    )
    return predictions.select(
        *SERIES_KEY, (col("target") < CONGESTED_MPH).alias("congested"), "probability"
    )


def predict_incident_duration(
    spark: SparkSession,
    folder: str,
    split_time: datetime = datetime(2024, 11, 4),
    open_from: datetime = datetime(2024, 11, 4, 23),
) -> DataFrame:
    """Train on earlier incidents and return predicted and actual durations for later ones."""
    train_df, test_df = incident_duration.split_incidents(
        Dataset(spark, folder)["incidents"], split_time, open_from
    )
    return incident_duration.predict_incident_duration(train_df, test_df).select(
        "id", "minutes", "predicted_minutes"
    )


def cluster_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group segments into four clusters by the shape of their daily speed profile."""
    return clustering.cluster_segments(
        Dataset(spark, folder).speeds(), new_folder(spark, "cluster-centres")
    )
