"""Weighted 2D k-means that guarantees no empty clusters."""

from itertools import permutations
from math import dist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, expr

Point = tuple[float, float]

_SEED = 1


def fit_weighted_centres(
    points: DataFrame, num_clusters: int, tolerance: float
) -> list[Point]:
    """Fit cluster centres to distinct points with ``x``, ``y`` and a positive ``weight``.

    Returns ``num_clusters`` centres unless there are fewer points. Every cluster is non-empty,
    and its centre lies within ``tolerance`` of the weighted mean of its points.
    """
    sample = points.select("x", "y").take(num_clusters + 1)
    if len(sample) <= num_clusters:
        return sorted(tuple(point) for point in sample)
    features = points.select(
        array_to_vector(array("x", "y")).alias("features"), "weight"
    )
    kmeans = KMeans(
        k=num_clusters, weightCol="weight", tol=tolerance, maxIter=100, seed=_SEED
    )
    centres = sorted(
        tuple(centre.tolist()) for centre in kmeans.fit(features).clusterCenters()
    )
    while refined := _refine_centres(points, centres, num_clusters, tolerance):
        centres = refined
    return centres


def _refine_centres(
    points: DataFrame, centres: list[Point], num_clusters: int, tolerance: float
) -> list[Point] | None:
    """Return new centres to fix an empty cluster, non-convergence or a high-loss point, else None.

    KMeans initialization ignores weights, so all three cases can occur.
    """
    summary = (
        with_nearest_centre(points, centres)
        .groupBy("cluster")
        .agg(
            F.sum("weight").alias("mass"),
            expr(
                "struct(sum(x * weight) / sum(weight), sum(y * weight) / sum(weight)) AS mean"
            ),
            expr("max(struct(weight * gap AS loss, x, y)) AS worst"),
        )
    )
    cluster_stats = sorted(summary.collect())
    means = [tuple(row.mean) for row in cluster_stats]
    max_loss, *worst_point = max(row.worst for row in cluster_stats)
    if len(cluster_stats) < num_clusters:
        return [*(centres[row.cluster] for row in cluster_stats), tuple(worst_point)]
    if any(dist(centres[row.cluster], row.mean) > tolerance for row in cluster_stats):
        return means

    # Move a centre to the highest-loss point if merging its cluster into another costs less.
    merge_costs = [
        (source.mass * dist(source.mean, centres[target.cluster]) ** 2, source.cluster)
        for source, target in permutations(cluster_stats, 2)
        if source.worst.loss < max_loss
    ]
    cost, idx = min(merge_costs, default=(max_loss, None))
    return (
        [*centres[:idx], tuple(worst_point), *centres[idx + 1 :]]
        if cost < max_loss
        else None
    )


def squared_distances(centres: list[Point]) -> Column:
    """Return an array column of squared distances from (``x``, ``y``) to each centre."""
    distances_sql = ", ".join(
        f"pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2)" for x, y in centres
    )
    return expr(f"CAST(array({distances_sql}) AS array<double>)")


def with_nearest_centre(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the index (``cluster``) and squared distance (``gap``) of each point's nearest centre."""
    return (
        points.withColumn("_gaps", squared_distances(centres))
        .withColumn("gap", array_min("_gaps"))
        .withColumn("cluster", expr("int(array_position(_gaps, gap)) - 1"))
        .drop("_gaps")
    )
