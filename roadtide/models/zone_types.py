"""Cluster zones by the shape of their daily traffic profile, such as a morning or evening peak."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.functions import times
from roadtide.session import checkpoint, checkpoint_with

PROFILES_PER_TASK = 100_000
SEEDS = range(1, 11)


def daily_profiles(zone_hours: DataFrame) -> DataFrame:
    """Return each zone's mean level per hour of day, normalised by the mean of those 24 values.

    Zones with a missing hour of day or a non-positive mean are excluded.
    """
    return (
        zone_hours.groupBy("c_qu", times.hour_of_day().alias("hour_of_day"))
        # Decimal sums don't depend on row order, which keeps the clustering deterministic.
        .agg(F.expr("avg(CAST(k AS decimal(28, 14))) AS level"))
        .groupBy("c_qu")
        .agg(
            F.expr(
                "array_sort(collect_list(struct(hour_of_day, level))).level AS curve"
            ),
            F.expr("double(sum(level)) / count(*) AS mean"),
        )
        .filter(f"size(curve) = {times.DAY_HOURS} AND mean > 1e-13")
        .selectExpr(
            "c_qu", "transform(curve, level -> double(level) / mean) AS profile"
        )
    )


def cluster_profiles(
    profiles: DataFrame, path: str, max_clusters: int = 4
) -> DataFrame:
    """Assign a ``cluster_id`` with k-means, and write each cluster's centroid and size to ``path/centres``."""
    profiles, metrics = checkpoint_with(profiles, n=F.count("*"))
    n_clusters = profiles.select("profile").distinct().limit(max_clusters).count()
    if n_clusters < 2:
        clustered = profiles.withColumn("cluster_id", F.lit(0))
    else:
        # K-means samples its initial centroids per partition, so partitioning must depend only on the data.
        n_partitions = math.ceil(metrics["n"] / PROFILES_PER_TASK)
        clustered = _k_means(
            checkpoint(
                profiles.repartition(n_partitions, "c_qu").sortWithinPartitions("c_qu")
            ),
            n_clusters,
        )
    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(times.DAY_HOURS))
    summary = clustered.groupBy("cluster_id").agg(
        F.expr(f"array({centroid_sql}) AS centre"), F.count("*").alias("n_zones")
    )
    summary.write.parquet(f"{path}/centres")
    return clustered


def _k_means(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with the next seed in the rare case of an empty cluster."""
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    for seed in SEEDS:
        k_means = KMeans(k=n_clusters, seed=seed, initSteps=5, maxIter=300, tol=1e-9)
        model = k_means.setPredictionCol("cluster_id").fit(vectors)
        if all(model.summary.clusterSizes):
            break
    return model.transform(vectors).drop("features")
