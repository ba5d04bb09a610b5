"""Cluster meters by daily load shape with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    desc,
    struct,
    transform,
)

from wattloom.concurrency import map_concurrently
from wattloom.functions.vectors import distance, aggregate_elementwise, vector
from wattloom.learning.training import coalesce_for_training

Centroids = list[Sequence[float]]


def fit_centroids(
    shapes_df: DataFrame, num_clusters: int = 5, restarts: int = 4
) -> Centroids:
    """Run k-means ``restarts`` times and return the centroids of the lowest-cost model.

    Fewer than ``num_clusters`` centroids are returned only if there are too few distinct shapes.
    ``shapes_df`` is read many times, so it should be materialized.
    """
    distinct_shapes = [
        row.shape for row in shapes_df.select("shape").distinct().take(num_clusters + 1)
    ]
    if len(distinct_shapes) <= num_clusters:
        return sorted(distinct_shapes)

    features_df = coalesce_for_training(
        shapes_df.select(array_to_vector("shape").alias("features"))
    )
    models = map_concurrently(
        shapes_df.sparkSession,
        range(restarts),
        lambda seed: KMeans(k=num_clusters, seed=seed, maxIter=50).fit(features_df),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    centroids = [
        centroid
        for centroid, size in zip(
            best_model.clusterCenters(), best_model.summary.clusterSizes
        )
        if size
    ]

    # MLlib can return too few clusters when shapes are duplicated. Seed a new one with the shape farthest from its centroid.
    while len(centroids) < num_clusters:
        farthest_row = (
            _assign_clusters(shapes_df, centroids)
            .filter("offset > 1e-12")
            .orderBy(desc("offset"), "meter_id")
            .first()
        )
        if farthest_row is None:
            break
        centroids.append(farthest_row.shape)
        non_empty_clusters = (
            _assign_clusters(shapes_df, centroids)
            .select("cluster")
            .distinct()
            .collect()
        )
        centroids = [centroids[row.cluster] for row in sorted(non_empty_clusters)]
    return centroids


def compute_cluster_means(shapes_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Return the number of ``meters`` and the ``mean_shape`` for each cluster."""
    return (
        _assign_clusters(shapes_df, centroids)
        .groupBy("cluster")
        .agg(
            count("*").alias("meters"),
            aggregate_elementwise("avg", "shape").alias("mean_shape"),
        )
    )


def compute_cluster_members(
    shapes_df: DataFrame, centroids: Centroids, means_df: DataFrame
) -> DataFrame:
    """Return each meter's cluster and its distance from that cluster's mean shape."""
    return (
        _assign_clusters(shapes_df, centroids)
        .join(broadcast(means_df.limit(len(centroids))), "cluster")
        .select(
            "meter_id",
            col("total_kwh").alias("daily_kwh"),
            "cluster",
            distance(col("shape"), col("mean_shape")).alias("distance"),
        )
    )


def _assign_clusters(shapes_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster`` and the distance to it as ``offset``."""
    candidates = transform(
        array(*map(vector, centroids)).cast("array<array<double>>"),
        lambda centroid, index: struct(
            distance(col("shape"), centroid).alias("offset"), index.alias("cluster")
        ),
    )
    return shapes_df.withColumn("nearest", array_min(candidates)).select(
        *shapes_df.columns, "nearest.*"
    )
