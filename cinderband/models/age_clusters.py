"""Cluster zones into community types using k-means on their age distributions.

Random initialization would make the clusters depend on row partitioning. Instead, two runs are
initialized from quantile buckets of the zones' 65-plus and under-15 shares, and refined in the same
passes until both converge. No iteration increases the cost (within-cluster sum of squares), so the
result is at least as good as the better initialization.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    from_json,
    lit,
    posexplode,
    struct,
    transform,
    var_pop,
    zip_with,
)

from cinderband.config import AGES, AGES_65_PLUS, AGES_UNDER_15
from cinderband.functions.values import sum_columns
from cinderband.operators.relational import with_exclusive_prefix_sum
from cinderband.storage.scratch import materialize_with_metric

_MIN_PERSONS = 20


def age_profiles(census: DataFrame) -> DataFrame:
    """Return an age-share ``profile`` per zone with complete counts and the minimum population."""
    persons = sum_columns(AGES)
    return census.where(persons >= _MIN_PERSONS).select(
        "sa1_code",
        array(*(col(age) / persons for age in AGES)).alias("profile"),
        (sum_columns(AGES_65_PLUS) / persons).alias("share_65_plus"),
        (sum_columns(AGES_UNDER_15) / persons).alias("share_under_15"),
    )


def cluster_zones(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Add ``cluster_id``, from 0 to k - 1. No cluster is empty given k or more distinct profiles."""
    profiles, zone_count = materialize_with_metric(profiles)
    if not zone_count:
        return profiles.withColumn("cluster_id", lit(0))
    ranked = profiles
    share_cols = ("share_65_plus", "share_under_15")
    for share in share_cols:
        ranked = with_exclusive_prefix_sum(
            ranked, [col(share), col("sa1_code")], lit(1), f"rank_{share}"
        )
    initial_assignments = [
        floor(col(f"rank_{share}") * k / zone_count) for share in share_cols
    ]
    clusterings = _evaluate_assignments(ranked, initial_assignments)
    while True:
        centroid_sets = [
            _reseed_empty_clusters(profiles, means, k) for _, means in clusterings
        ]
        previous_cost = sum(cost for cost, _ in clusterings)
        clusterings = _evaluate_assignments(
            profiles, [_nearest_centroid(centroids) for centroids in centroid_sets]
        )
        # Reassigning a zone or reseeding an empty cluster lowers the cost, so the loop terminates.
        if sum(cost for cost, _ in clusterings) >= previous_cost:
            best_run = min(
                range(len(centroid_sets)), key=lambda run: clusterings[run][0]
            )
            return profiles.withColumn(
                "cluster_id", _nearest_centroid(centroid_sets[best_run])
            )


def _evaluate_assignments(
    profiles: DataFrame, assignments: list[Column]
) -> list[tuple[float, np.ndarray]]:
    """Return the within-cluster sum of squares and the centroids for each cluster assignment."""
    shares = [col("profile")[i] for i in range(len(AGES))]
    cluster_stats = (
        profiles.select(
            "profile", posexplode(array(*assignments)).alias("start", "group")
        )
        .groupBy("start", "group")
        .agg(
            array(*map(avg, shares)).alias("mean"),
            (count("*") * sum(map(var_pop, shares))).alias("spread"),
        )
        .toPandas()
        .sort_values("group")
    )
    return [
        (round(rows["spread"].sum(), 9), np.stack(rows["mean"]).round(10))
        for _, rows in cluster_stats.groupby("start")
    ]


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return the squared distance from a profile to each centroid."""
    centroid_array = from_json(lit(str(centroids.tolist())), "array<array<double>>")

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(centroid_array, squared_distance)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    indexed_distances = transform(
        _squared_distances(centroids), lambda d, i: struct(d.alias("d"), i.alias("id"))
    )
    return array_min(indexed_distances)["id"]


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Reseed each empty cluster with the profile farthest from its nearest centroid."""
    while len(centroids) < k:
        candidate = struct(
            array_min(_squared_distances(centroids)).alias("gap"), "profile"
        )
        farthest = profiles.agg(F.max(candidate)).first()[0]
        if farthest.gap < 1e-18:
            break
        centroids = np.vstack([centroids, farthest.profile])
    return centroids


def cluster_report(clustered: DataFrame) -> DataFrame:
    """Report the zone count, exposed population and mean age shares for each cluster."""
    means = (
        F.round(avg(col("profile")[i]), 3).alias(age) for i, age in enumerate(AGES)
    )
    return (
        clustered.groupBy("cluster_id")
        .agg(
            count("*").alias("zones"),
            F.sum("persons_100m").alias("persons_100m"),
            *means,
        )
        .sort("cluster_id")
    )
