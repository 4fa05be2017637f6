"""Forecast segment speed and congestion onset 30 minutes ahead.

Both models extend the feature vector with historical outcomes for the same segment and time of week. During training,
each row's own day is excluded from its history to avoid target leakage, so these features are as predictive in
training as they are at inference.
"""

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, exp, lit, log, log1p, pmod

from lanewise.config import CONGESTED_MPH, DAY
from lanewise.functions import times, vector
from lanewise.models.least_squares import fit_least_squares
from lanewise.operators.series import build_labelled_vectors
from lanewise.sources.files import Location
from lanewise.sources.workspace import materialize

HORIZON = 1800

_HISTORY_KEY = ["segment_id", "weekend", "half_hour"]
_HISTORY_SCHEMA = "segment_id long, weekend boolean, half_hour long, n double, speeds double, targets double, jams double"
# Smoothing pseudo-count: history based on this many rows gets half weight. Also sets the regularization strength,
# which is equivalent to roughly this many examples.
_PRIOR_ROWS = 3.0


@dataclass(frozen=True)
class Model:
    """Model weights and the history table used to derive features. The table's size scales with the network."""

    weights: tuple[float, ...]
    history: DataFrame

    def save(self, model_dir: str) -> None:
        """Save the model to a new directory. The weights are written last and act as the completion marker."""
        self.history.write.parquet(f"{model_dir}/history")
        Location(self.history.sparkSession, f"{model_dir}/weights.json").write_text(
            json.dumps(self.weights)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Model":
        weights = json.loads(Location(spark, f"{model_dir}/weights.json").read_text())
        return cls(
            tuple(weights),
            spark.read.schema(_HISTORY_SCHEMA).parquet(f"{model_dir}/history"),
        )

    def score(self, df: DataFrame, features: Column) -> DataFrame:
        """Add a linear ``score`` column to ``df``. Returns no rows if the model had no training examples."""
        enriched_df = _with_history_key(df).join(self.history, _HISTORY_KEY, "left")
        enriched_df = enriched_df.fillna(
            0.0, subset=list(_history_sum_inputs())
        ).withColumn("inputs", features)
        scored_df = enriched_df.withColumn(
            "score", vector.linear_score(self.weights, "inputs")
        )
        return scored_df.filter(lit(bool(self.weights)))


def split_examples(
    feature_log: DataFrame, version: int, split_time: int, horizon: int = HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Split the labelled vectors into training and test sets at ``split_time`` (epoch seconds).

    Training examples have a target observed before the split. Test examples have a timestamp at or after it.
    """
    examples = materialize(
        build_labelled_vectors(feature_log, version, horizon), "examples"
    )
    return examples.filter(col("timestamp") < split_time - horizon), examples.filter(
        col("timestamp") >= split_time
    )


def _with_history_key(df: DataFrame) -> DataFrame:
    timestamp = col("timestamp")
    half_hour = times.floor_divide(pmod(times.to_wall_clock(timestamp), lit(DAY)), 1800)
    return df.withColumns(
        {"weekend": times.is_weekend(timestamp), "half_hour": half_hour}
    )


def _history_sum_inputs() -> dict[str, Column]:
    is_congested = (col("target") < CONGESTED_MPH).cast("double")
    return {
        "n": lit(1.0),
        "speeds": col("speed"),
        "targets": col("target"),
        "jams": is_congested,
    }


def _aggregate_history(train_df: DataFrame) -> DataFrame:
    sums = [F.sum(value).alias(name) for name, value in _history_sum_inputs().items()]
    return _with_history_key(train_df).groupBy(_HISTORY_KEY).agg(*sums)


def _with_leave_one_day_out_history(train_df: DataFrame) -> DataFrame:
    """Add history sums to each training row, excluding the row's own day. Each key has six rows per day."""
    by_day = Window.partitionBy(_HISTORY_KEY).orderBy(
        times.local_date(col("timestamp"))
    )
    all_days = by_day.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    current_day = by_day.rangeBetween(Window.currentRow, Window.currentRow)
    sums = {
        name: F.sum(value).over(all_days) - F.sum(value).over(current_day)
        for name, value in _history_sum_inputs().items()
    }
    return _with_history_key(train_df).withColumns(sums)


def _smoothed_speed_delta(sum_col: str) -> Column:
    """Return the historical mean speed minus the current speed, shrunk toward 0 when history is sparse."""
    return (col(sum_col) - col("n") * col("speed")) / (col("n") + _PRIOR_ROWS)


def _forecast_features() -> Column:
    return concat(
        "coefficients",
        array(
            _smoothed_speed_delta("speeds"), _smoothed_speed_delta("targets"), lit(1.0)
        ),
    )


def fit_speed_forecast(train_df: DataFrame) -> Model:
    """Fit a ridge regression on the change in speed, so regularization shrinks the forecast toward no change."""
    speed_delta = col("target") - col("speed")
    fit = fit_least_squares(
        _with_leave_one_day_out_history(train_df),
        _forecast_features(),
        speed_delta,
        vector.VECTOR_SIZE + 3,
        _PRIOR_ROWS,
    )
    return Model(fit.weights if fit.n_examples else (), _aggregate_history(train_df))


def forecast_speed(df: DataFrame, model: Model) -> DataFrame:
    """Add a ``forecast`` column with the predicted speed in mph."""
    scored_df = model.score(df, _forecast_features())
    return scored_df.select(
        *df.columns, (col("speed") + col("score")).alias("forecast")
    )


def _onset_features() -> Column:
    congestion_odds = (col("jams") + 0.1) / (col("n") - col("jams") + _PRIOR_ROWS)
    margin = col("speed") - CONGESTED_MPH
    features = [
        margin,
        log1p(margin),
        vector.decode("incident_score"),
        _smoothed_speed_delta("speeds"),
        _smoothed_speed_delta("targets"),
    ]
    return array(*features, log(congestion_odds), lit(1.0))


def filter_uncongested(df: DataFrame) -> DataFrame:
    return df.filter(col("speed") >= CONGESTED_MPH)


def fit_congestion_onset(train_df: DataFrame) -> Model:
    """Fit a logistic regression that predicts whether an uncongested segment will become congested."""
    labelled_df = filter_uncongested(_with_leave_one_day_out_history(train_df)).select(
        _onset_features().alias("features"),
        _history_sum_inputs()["jams"].alias("label"),
    )
    examples = materialize(labelled_df, "onset-examples").withColumn(
        "features", array_to_vector(col("features"))
    )
    weights: tuple[float, ...] = ()
    if n_examples := examples.count():
        lr_model = LogisticRegression(regParam=_PRIOR_ROWS / n_examples, tol=1e-4).fit(
            examples
        )
        # The last feature is constant, so its weight is the intercept. Clip it, as it is infinite with only one class.
        weights = (
            *lr_model.coefficients.toArray().tolist()[:-1],
            min(max(lr_model.intercept, -1e6), 1e6),
        )
    return Model(weights, _aggregate_history(train_df))


def predict_congestion_onset(df: DataFrame, model: Model) -> DataFrame:
    """Return the uncongested rows with the ``probability`` that their segment will become congested."""
    scored_df = model.score(filter_uncongested(df), _onset_features())
    return scored_df.select(
        *df.columns, (1 / (1 + exp(-col("score")))).alias("probability")
    )
