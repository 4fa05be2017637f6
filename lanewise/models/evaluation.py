"""Error metrics for served predictions and stored models, and feature drift monitoring."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    explode,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    size,
    sqrt,
    stddev_pop,
    struct,
    when,
    zip_with,
)

from lanewise.functions import times, vector
from lanewise.models.speed_model import HORIZON
from lanewise.operators.dashboard import drop_speed_outliers
from lanewise.operators.frames import union_all
from lanewise.operators.network import Network, get_stored_models
from lanewise.operators.series import (
    SERIES_KEY,
    build_labelled_vectors,
    get_logged_speeds,
    get_logged_vectors,
)


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def _error_metrics(error: Column) -> list[Column]:
    return [
        count("*").alias("n"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        _root_mean_square(error).alias("rmse"),
    ]


def prediction_error(
    predictions: DataFrame,
    feature_log: DataFrame,
    version: int,
    horizons: Sequence[int] = (0, 300, 900, 1800),
) -> DataFrame:
    """Compute error metrics for served predictions and a persistence baseline, per segment and horizon.

    Speed timestamps are shifted back by each horizon, so one aggregation aligns a prediction with all of its actuals.
    """
    shifts = sorted({0, *horizons})
    speeds = get_logged_speeds(feature_log, version).withColumn(
        "shift", explode(lit(shifts))
    )
    served_df = drop_speed_outliers(
        predictions.filter(col("metadata_version") == version), "output"
    )
    aligned_df = (
        union_all(
            [
                speeds.withColumn("timestamp", col("timestamp") - col("shift")),
                served_df.select(*SERIES_KEY, "output"),
            ]
        )
        .groupBy(SERIES_KEY)
        .agg(
            F.max("output").alias("prediction"),
            *[
                F.max(when(col("shift") == shift, col("speed"))).alias(f"after_{shift}")
                for shift in shifts
            ],
        )
    )
    actuals = [
        struct(lit(horizon).alias("horizon"), col(f"after_{horizon}").alias("actual"))
        for horizon in horizons
    ]
    pairs = aligned_df.select(
        "segment_id", "prediction", "after_0", inline(array(*actuals))
    ).dropna()
    return pairs.groupBy("segment_id", "horizon").agg(
        *_error_metrics(col("prediction") - col("actual")),
        _root_mean_square(col("after_0") - col("actual")).alias("naive_rmse"),
    )


def compare_model_versions(
    feature_log: DataFrame, documents: DataFrame, version: int, horizon: int = HORIZON
) -> DataFrame:
    """Compute error metrics per stored model and local date, using the feature vectors logged by ``version``.

    Models whose weight count does not match the feature vector size are skipped.
    """
    # Safe to collect: there is one row of weights per released version, regardless of network size.
    models = (
        get_stored_models(documents)
        .filter(size("model") == vector.VECTOR_SIZE)
        .collect()
    )
    weights_by_version = from_json(
        lit(json.dumps(dict(models))), "map<string, array<double>>"
    )
    examples = build_labelled_vectors(feature_log, version, horizon)
    exploded_df = examples.select(
        "*", explode(weights_by_version).alias("model_version", "weights")
    )
    products = zip_with("coefficients", "weights", lambda value, weight: value * weight)
    errors = exploded_df.select(
        col("model_version").cast("long"),
        times.local_date(col("timestamp")).alias("day"),
        (aggregate(products, lit(0.0), lambda acc, x: acc + x) - col("target")).alias(
            "error"
        ),
    )
    return errors.groupBy("model_version", "day").agg(*_error_metrics(col("error")))


def compute_feature_drift(
    feature_log: DataFrame, network: Network, split_time: int
) -> DataFrame:
    """Compute each feature's mean and standard deviation before ``split_time`` (epoch seconds) and from then on.

    ``effect`` is the change in the mean prediction caused by the shift in that feature's mean.
    """
    feature_values = get_logged_vectors(feature_log, network.version).select(
        when(col("timestamp") < split_time, "before")
        .otherwise("after")
        .alias("period"),
        posexplode("coefficients").alias("position", "value"),
    )
    stats_df = feature_values.groupBy("position", "period").agg(
        avg("value").alias("mean"),
        when(F.min("value") < F.max("value"), stddev_pop("value"))
        .otherwise(0.0)
        .alias("sd"),
    )
    pivot_exprs = [
        F.max(when(col("period") == period, col(stat))).alias(f"{stat}_{period}")
        for stat in ("mean", "sd")
        for period in ("before", "after")
    ]
    effect = (col("mean_after") - col("mean_before")) * get(
        lit(list(network.model)), col("position")
    )
    return (
        stats_df.groupBy("position")
        .agg(*pivot_exprs)
        .dropna()
        .withColumn("effect", effect)
    )
