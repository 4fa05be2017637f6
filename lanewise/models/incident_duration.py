"""Predict how long an incident will remain in the feed, based on its first snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, struct, zeroifnull

from lanewise.analytics.closures import POLL_SECONDS
from lanewise.analytics.incidents import ARRIVAL_ORDER, drop_null_ids
from lanewise.config import MICROS
from lanewise.functions.times import epoch_micros
from lanewise.operators.frames import min_per_key
from lanewise.sources.workspace import materialize

_FEATURE_COLUMNS = ["event_type", "severity"]
# Effects in fitting order, as (grouping columns, prior count). A group with that many incidents gets half weight.
_EFFECTS = [(["event_type"], 0.5), (["severity"], 2.0), (_FEATURE_COLUMNS, 20.0)]


def split_incidents(
    snapshots: DataFrame, split_time: datetime, open_cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split incidents into training and test sets, with their features and duration in ``minutes``.

    Training incidents ended before ``split_time``, and test incidents started at or after it. Incidents last seen at or
    after ``open_cutoff`` may still be open and are excluded from both.
    """
    first_seen = col("publish_time")
    last_seen = col("last_seen")
    incidents = min_per_key(
        drop_null_ids(snapshots),
        ["id"],
        [*ARRIVAL_ORDER, *_FEATURE_COLUMNS],
        last_seen=F.max("publish_time"),
    )
    minutes = (last_seen - first_seen) / (60 * MICROS) + POLL_SECONDS / 60
    cleared_df = materialize(
        incidents.filter(last_seen < epoch_micros(open_cutoff)).withColumn(
            "minutes", minutes
        ),
        "incidents",
    )
    return cleared_df.filter(last_seen < epoch_micros(split_time)), cleared_df.filter(
        first_seen >= epoch_micros(split_time)
    )


def predict_incident_duration(train_df: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to ``incidents``. Returns no rows if there is no training data.

    Log duration is modelled as the global mean plus effects for event type, severity and their interaction. Each effect
    is a shrunken mean of the residuals from the previous step, so it tends to zero for rare or unseen categories.
    """
    (global_mean,) = train_df.agg(avg(log("minutes"))).first()
    fitted_df, predicted_df = (
        df.withColumn("estimate", lit(global_mean).cast("double"))
        for df in (train_df, incidents)
    )
    for group_cols, prior_count in _EFFECTS:
        # Use a struct as the join key so that null feature values compare as equal.
        group_key = struct(*group_cols).alias("group")
        effect = F.sum(log("minutes") - col("estimate")) / (count("*") + prior_count)
        effects = materialize(
            fitted_df.groupBy(group_key).agg(effect.alias("effect")), "duration-effects"
        )
        fitted_df, predicted_df = (
            _add_effect(df.select("*", group_key), effects)
            for df in (fitted_df, predicted_df)
        )
    return predicted_df.dropna(subset=["estimate"]).select(
        *incidents.columns, exp("estimate").alias("predicted_minutes")
    )


def _add_effect(df: DataFrame, effects: DataFrame) -> DataFrame:
    joined_df = df.join(effects, "group", "left")
    return joined_df.withColumn(
        "estimate", col("estimate") + zeroifnull("effect")
    ).drop("group", "effect")
