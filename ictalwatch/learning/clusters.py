"""K-means clustering of segments by spectral shape, using their five relative band powers.

A single k-means run often ends in a poor local optimum, and each restart would scan all points many times. Spark ML
therefore first reduces the points to a few dozen weighted centres. The restarts run on those, and the best result is
refined on the full dataset. Only centres are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, count, expr, lit

from ictalwatch.functions.spectral import CLINICAL_BANDS
from ictalwatch.operators.segments import with_band_powers
from ictalwatch.session import materialize

_CENTRES_PER_CLUSTER = 16
_RESTARTS = 30
_STEPS_PER_RESTART = 10
_MAX_REFINEMENTS = 300
_CONVERGENCE_FRACTION = 0.995
# The mean of identical points can be off by one ULP; this tolerance exceeds the square of that rounding error.
_SQUARED_DISTANCE_EPSILON = 1e-24
_SEED = 7

Centroids = list[list[float]]


def cluster_segments(segments: DataFrame, k: int = 4) -> tuple[DataFrame, DataFrame]:
    """Cluster the segments with non-zero spectral power. See ``cluster_points``."""
    points = materialize(
        with_band_powers(segments).selectExpr("segment_id", "power_shares AS point")
    )
    return cluster_points(points.filter("point[0] IS NOT NULL"), k)


def cluster_points(points: DataFrame, k: int = 4) -> tuple[DataFrame, DataFrame]:
    """Group ``(segment_id, point)`` rows into ``k`` clusters, or one per distinct point if there are fewer.

    Returns the assignments (each segment's cluster and distance to its centroid) and the centroids. Clusters are
    numbered in order of their minimum segment id.
    """
    if points.isEmpty():
        assignments = points.selectExpr("*", "0 AS cluster_no", "0D AS distance")
    else:
        assignments = _refine_clusters(points, _init_centroids(points, k), k)
    band_means = (
        column.alias(band) for column, band in zip(_centroid_columns(), CLINICAL_BANDS)
    )
    centroids = assignments.groupBy("cluster_no").agg(
        count("*").alias("n_segments"), *band_means
    )
    return assignments.select("segment_id", "cluster_no", "distance"), centroids


def _init_centroids(points: DataFrame, k: int) -> Centroids:
    vectors = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k * _CENTRES_PER_CLUSTER, maxIter=3, seed=_SEED).fit(vectors)
    sizes = {
        tuple(centre): size
        for centre, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    }
    centres = np.array(list(sizes))
    weights = np.array(list(sizes.values()), float)
    rng = np.random.default_rng(_SEED)
    candidates = (
        _weighted_k_means(centres, weights, min(k, len(centres)), rng)
        for _ in range(_RESTARTS)
    )
    return min(
        candidates,
        key=lambda centroids: weights
        @ _squared_distances(centres, centroids).min(axis=1),
    ).tolist()


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means once with k-means++ initialisation. Requires at least ``k`` distinct points."""
    centroids, sampling_weights = points[:0], weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    for _ in range(_STEPS_PER_RESTART):
        member_weights = (
            _squared_distances(points, centroids).argmin(axis=1)
            == np.arange(k)[:, None]
        ) * weights
        if member_weights.any(axis=1).all():
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between points (rows) and centroids (columns)."""
    return np.square(points[:, None] - centroids).sum(axis=2)


def _refine_clusters(points: DataFrame, centroids: Centroids, k: int) -> DataFrame:
    """Run Lloyd's algorithm until nearly all assignments are stable, splitting clusters to reach ``k`` if possible."""
    for _ in range(_MAX_REFINEMENTS):
        with_nearest = _with_squared_distances(points, centroids).withColumn(
            "nearest", expr("array_position(gaps, array_min(gaps))")
        )
        clusters = _describe_clusters(with_nearest)
        centroids = [cluster.mean for cluster in clusters]
        splittable = next(
            (cluster for cluster in clusters if cluster.least != cluster.greatest), None
        )
        if len(clusters) < k and splittable:
            centroids.remove(splittable.mean)
            centroids += [splittable.least, splittable.greatest]
            continue
        cluster_no = (
            array_position(
                lit([cluster.nearest for cluster in clusters]), col("nearest")
            )
            - 1
        )
        assignments = _with_squared_distances(
            with_nearest.withColumn("cluster_no", cluster_no.cast("int")), centroids
        )
        is_stable = expr(
            f"int(gaps[cluster_no] <= array_min(gaps) + {_SQUARED_DISTANCE_EPSILON})"
        )
        if assignments.agg(avg(is_stable)).first()[0] >= _CONVERGENCE_FRACTION:
            return assignments.withColumn("distance", expr("sqrt(gaps[cluster_no])"))
    raise ArithmeticError(f"the clusters didn't settle in {_MAX_REFINEMENTS} steps")


def _with_squared_distances(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add a ``gaps`` column with the point's squared distance to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return points.withColumn("gaps", expr(f"array({', '.join(distance_exprs)})"))


def _describe_clusters(assignments: DataFrame) -> list[Row]:
    """Collect one summary row for each of the few non-empty clusters, ordered by minimum segment id."""
    clusters = assignments.groupBy("nearest").agg(
        array(_centroid_columns()).alias("mean"),
        F.min("segment_id").alias("first_segment"),
        F.min("point").alias("least"),
        F.max("point").alias("greatest"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.first_segment)


def _centroid_columns() -> list[Column]:
    return [avg(col("point")[axis]) for axis in range(len(CLINICAL_BANDS))]
