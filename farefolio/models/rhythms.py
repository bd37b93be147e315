"""Clustering of locations by hourly pickup profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from farefolio.functions.trips import pickup_hour
from farefolio.plans.demand import filter_known_pickup_locations
from farefolio.workspace import checkpoint, checkpoint_with_metrics, run_concurrently

RESTARTS = 4
MAX_ITERATIONS = 1000
PROFILES_PER_TASK = 100_000


def zone_demand_clusters(
    trips: DataFrame, k: int = 4, min_trips: int = 50, seed: int = 42
) -> DataFrame:
    """Cluster locations with k-means on their share of pickups in each hour of the day.

    ``cluster_id`` is the cluster's lowest location ID, and ``distance`` is the Euclidean distance
    to its centroid. Uses the best of several seeded restarts, each run to convergence.
    """
    profiles, metrics = checkpoint_with_metrics(
        _build_hourly_profiles(trips, min_trips),
        size=count("*"),
        different=count_distinct("profile"),
    )
    k = min(k, metrics["different"])
    if k < 2:
        return _with_cluster_id_and_distance(profiles.withColumn("prediction", lit(0)))
    # K-means samples initial centroids per partition, so partitioning must depend only on the data.
    points = checkpoint(
        profiles.repartition(1 + metrics["size"] // PROFILES_PER_TASK, "pulocationid")
        .sortWithinPartitions("pulocationid")
        .withColumn("features", array_to_vector(col("profile")))
    )
    k_means = partial(
        KMeans, k=k, initSteps=k, maxIter=MAX_ITERATIONS, tol=1e-12, solver="row"
    )
    fit_tasks = [
        partial(k_means(seed=seed + restart).fit, points) for restart in range(RESTARTS)
    ]
    models = run_concurrently(trips.sparkSession, fit_tasks)
    return _with_cluster_id_and_distance(
        min(models, key=_model_sort_key).transform(points)
    )


def _build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    counts = (
        filter_known_pickup_locations(trips)
        .groupBy("pulocationid", pickup_hour())
        .count()
    )
    shares = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0)) / col("trips"),
    )
    return (
        counts.groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trips"),
            map_from_entries(collect_list(struct("pickup_hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(col("trips") >= min_trips)
        .select("pulocationid", "trips", shares.alias("profile"))
    )


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
    return -non_empty_count, round(model.summary.trainingCost, 12)


def _with_cluster_id_and_distance(assignments: DataFrame) -> DataFrame:
    centroids = assignments.groupBy("prediction").agg(
        F.min("pulocationid").alias("cluster_id"),
        array(*(expr(f"avg(profile[{hour}])") for hour in range(24))).alias("centre"),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(broadcast(centroids), "prediction").select(
        "pulocationid", "trips", "cluster_id", distance.alias("distance")
    )
