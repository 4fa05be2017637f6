"""Cluster road segments by their daily speed profiles."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from lanewise.functions.times import local_hour
from lanewise.sources.workspace import materialize

_HOURS = range(24)
_CONVERGENCE_TOLERANCE_MPH = 1e-4

Centroids = dict[int, list[float]]


def build_daily_profiles(speeds: DataFrame) -> DataFrame:
    """Return ``segment_id, mean_speed, profile``, where ``profile`` is the mean speed per local hour.

    Hours with no data are imputed with the segment's overall mean.
    """
    hourly_df = speeds.groupBy(
        "segment_id", local_hour(col("timestamp")).alias("hour")
    ).agg(F.sum("speed").alias("total"), count("*").alias("n"))
    segment_means = hourly_df.groupBy("segment_id").agg(
        (F.sum("total") / F.sum("n")).alias("mean_speed"),
        map_from_entries(collect_list(struct("hour", col("total") / col("n")))).alias(
            "means"
        ),
    )
    profile = transform(
        lit(list(_HOURS)),
        lambda hour: coalesce(try_element_at("means", hour), "mean_speed"),
    )
    return segment_means.select("segment_id", "mean_speed", profile.alias("profile"))


def cluster_segments(speeds: DataFrame, centroids_path: str, k: int = 4) -> DataFrame:
    """Run k-means on the daily profiles, write the centroids and return each segment's ``cluster`` and ``distance``.

    Clusters are initialized from ``k`` quantile bins of mean speed rather than at random, so the result is reproducible
    and no worse than that baseline. Iterates until convergence. Only centroids are collected to the driver.
    """
    profiles = materialize(build_daily_profiles(speeds), "profiles")
    bounds = profiles.approxQuantile("mean_speed", [i / k for i in range(1, k)], 1e-5)
    cluster = sum(((col("mean_speed") > bound).cast("int") for bound in bounds), lit(0))
    centroids, max_shift = dict(_compute_centroids(profiles, cluster).collect()), float(
        "inf"
    )
    seen_states = []
    while centroids and max_shift > _CONVERGENCE_TOLERANCE_MPH:
        if (
            state := {
                cluster_id: np.round(centroid, 9).tolist()
                for cluster_id, centroid in centroids.items()
            }
        ) in seen_states:
            raise ArithmeticError(
                "the cluster centres move in a circle instead of settling"
            )
        seen_states.append(state)
        seeds = _reseed_empty_clusters(profiles, centroids, k)
        cluster = array_min(_centroid_distances(seeds))["cluster"]
        centroids = dict(_compute_centroids(profiles, cluster).collect())
        max_shift = max(
            np.linalg.norm(np.subtract(centroid, seeds[cluster_id]))
            for cluster_id, centroid in centroids.items()
        )

    _compute_centroids(profiles, cluster).write.parquet(centroids_path)
    assignment = get(
        F.filter(
            _centroid_distances(centroids),
            lambda entry: entry["cluster"] == col("cluster"),
        ),
        0,
    )
    return (
        profiles.withColumn("cluster", cluster)
        .withColumn("distance", assignment["distance"])
        .drop("profile")
    )


def _compute_centroids(profiles: DataFrame, cluster: Column) -> DataFrame:
    means = expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})")
    return (
        profiles.withColumn("cluster", cluster)
        .groupBy("cluster")
        .agg(means.alias("centre"))
    )


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid, unless within tolerance."""
    seeds = dict(centroids)
    for cluster_id in sorted(set(range(k)) - set(centroids)):
        distance, profile = profiles.agg(
            F.max(struct(array_min(_centroid_distances(seeds))["distance"], "profile"))
        ).first()[0]
        if distance > _CONVERGENCE_TOLERANCE_MPH:
            seeds[cluster_id] = profile
    return seeds


def _centroids_literal(centroids: Centroids) -> Column:
    entries = [
        f"({cluster_id}, array({', '.join(f'{mph!r}D' for mph in centroid)}))"
        for cluster_id, centroid in centroids.items()
    ]
    return expr(f"array({', '.join(entries)})").cast(
        "array<struct<cluster: int, centre: array<double>>>"
    )


def _centroid_distances(centroids: Centroids) -> Column:
    """Return the Euclidean distance from a row's profile to each centroid as ``array<struct<distance, cluster>>``."""

    def compute_distance(entry: Column) -> Column:
        squared_diffs = zip_with(
            "profile", entry["centre"], lambda x, y: (x - y) * (x - y)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), entry["cluster"].alias("cluster"))

    return transform(_centroids_literal(centroids), compute_distance)
