"""Spherical k-means that reseeds empty clusters and always runs to convergence."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.functions.geo import km_to_chord_length
from ledgervane.operators.boxes import AXES, TOLERANCE, BoundingBox, with_unit_vector
from ledgervane.session import checkpoint

Vector = tuple[float, float, float]

CONVERGENCE_TOLERANCE_KM = 0.1

_WARM_UP_ITERATIONS = 300
_FEWEST_PARTITIONS = 4
_POINTS_PER_PARTITION = 500_000
_NORTH_POLE = (0.0, 0.0, 1.0)


def with_centre(points: DataFrame, num_clusters: int, seed: int = 1) -> DataFrame:
    """Cluster points (`lat`, `lon`) and add the `cluster`, `centre_lat` and `centre_lon` columns.

    Each point is assigned to its nearest centre, which lies within `CONVERGENCE_TOLERANCE_KM` of the
    cluster's mean direction. There are fewer than `num_clusters` clusters only if there are fewer
    distinct locations.
    """
    vectors_df = checkpoint(with_unit_vector(points))
    centres, num_points = [_NORTH_POLE], vectors_df.count()
    if num_points and num_clusters > 1:
        # MLlib samples per partition, so reproducible results need deterministic partitioning and row order.
        partitioned_df = vectors_df.repartition(
            _FEWEST_PARTITIONS + num_points // _POINTS_PER_PARTITION, *AXES
        )
        centres = _warm_start(
            partitioned_df.sortWithinPartitions(*AXES), num_clusters, seed
        )
    if num_points:
        centres = _refine_centres(vectors_df, centres, num_clusters)
    lats = [math.degrees(math.atan2(z, math.hypot(x, y))) for x, y, z in centres]
    lons = [math.degrees(math.atan2(y, x)) for x, y, _ in centres]
    return _assign_clusters(vectors_df, centres).select(
        *points.columns,
        "cluster",
        F.get(F.lit(lats), "cluster").alias("centre_lat"),
        F.get(F.lit(lons), "cluster").alias("centre_lon"),
    )


def _warm_start(vectors_df: DataFrame, num_clusters: int, seed: int) -> list[Vector]:
    """Fit initial centres with MLlib. Its iterations are cheap, but it may stop early or leave a cluster empty."""
    estimator = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        tol=1e-14,
        maxIter=_WARM_UP_ITERATIONS,
        seed=seed,
    )
    model = estimator.fit(
        vectors_df.select(array_to_vector(F.array(*AXES)).alias("features"))
    )
    return [_normalize(centre) for centre in model.clusterCenters()]


def _refine_centres(
    vectors_df: DataFrame, centres: list[Vector], num_clusters: int
) -> list[Vector]:
    """Run Lloyd's algorithm, reseeding each missing cluster with the point farthest from its assigned centre."""
    while True:
        by_cluster = _assign_clusters(vectors_df, centres).groupBy("cluster")
        stats = by_cluster.agg(
            F.array(*map(F.sum, AXES)).alias("sum"),
            F.max(F.array("distance", *AXES)).alias("worst"),
        )
        stats = sorted(stats.collect())
        means = [_normalize(row.sum) for row in stats]
        max_distance, *farthest_point = max(row.worst for row in stats)
        if len(means) < num_clusters and max_distance > TOLERANCE:
            means.append(tuple(farthest_point))
        elif all(
            math.dist(mean, centres[row.cluster])
            <= km_to_chord_length(CONVERGENCE_TOLERANCE_KM)
            for mean, row in zip(means, stats)
        ):
            return centres
        centres = means


def _assign_clusters(vectors_df: DataFrame, centres: list[Vector]) -> DataFrame:
    def distance_to(centre: Vector) -> Column:
        coordinates = [F.lit(coordinate) for coordinate in centre]
        return BoundingBox.of_point().distance(BoundingBox(coordinates, coordinates))

    return (
        vectors_df.withColumn("distances", F.array(*map(distance_to, centres)))
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "cluster",
            (F.array_position("distances", F.col("distance")) - 1).cast("int"),
        )
    )


def _normalize(vector: Vector) -> Vector:
    norm = math.hypot(*vector)
    return (
        tuple(float(component / norm) for component in vector) if norm else _NORTH_POLE
    )
