"""Single-linkage clustering on the sphere that avoids enumerating point pairs in dense regions.

Space is divided into cubes small enough that all points in a cube are linked, so it only remains to
check whether two neighbouring cubes contain a linked pair. Their bounding boxes usually decide this.
Otherwise, both cubes are halved along every axis and the check is repeated on the subcubes, until
one side is sparse enough for pairwise comparison. The clusters are the connected components of the
cube graph.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.errors import JobError
from ledgervane.functions.geo import km_to_chord_length, haversine_km
from ledgervane.operators.boxes import (
    AXES,
    TOLERANCE,
    BoundingBox,
    box_aggregates,
    with_unit_vector,
)
from ledgervane.operators.components import with_component
from ledgervane.operators.joins import skew_join
from ledgervane.session import checkpoint

MAX_SPARSE_POINTS = 16

# A cube ID packs 21 bits per axis, which is enough for this radius or larger.
MIN_RADIUS_KM = 0.02
_AXIS_STEPS = 2**21
# At this depth, subcubes are micrometres wide and their bounding boxes cannot resolve any more pairs.
_MAX_SUBDIVISIONS = 30
_LINK_COLUMNS = ["one_cube", "other_cube"]


def with_cluster(
    points: DataFrame, radius_km: float, max_sparse_points: int = MAX_SPARSE_POINTS
) -> DataFrame:
    """Add a `cluster` ID shared by points (`lat`, `lon`) connected through hops of at most `radius_km`."""
    if radius_km < MIN_RADIUS_KM:
        raise JobError(f"The radius must be at least {MIN_RADIUS_KM} km.")
    cube_size = (km_to_chord_length(radius_km) - TOLERANCE) / math.sqrt(3)
    indexed_df = with_unit_vector(points).withColumn(
        "cube", _cube_id([_grid_index(F.col(axis), cube_size) for axis in AXES])
    )
    locations = checkpoint(indexed_df.select("cube", "lat", "lon", *AXES).distinct())
    links = _find_cube_links(locations, cube_size, radius_km, max_sparse_points)
    return with_component(indexed_df, "cube", links).select(
        *points.columns, F.col("component").alias("cluster")
    )


def _find_cube_links(
    locations: DataFrame, cube_size: float, radius_km: float, max_sparse_points: int
) -> DataFrame:
    max_chord = km_to_chord_length(radius_km)
    is_candidate = (
        BoundingBox.of_group("one_").least_distance(BoundingBox.of_group("other_"))
        <= max_chord + TOLERANCE
    )
    is_linked = (
        BoundingBox.of_point("one_sample.").distance(
            BoundingBox.of_point("other_sample.")
        )
        < max_chord - TOLERANCE
    )
    is_sparse = F.least("one_population", "other_population") <= max_sparse_points

    locations = locations.withColumn("part", _subcube_key(cube_size))
    pairs = _find_neighbour_cubes(
        locations.groupBy("cube", "part").agg(*box_aggregates()), cube_size, max_chord
    )
    link_dfs = []
    for depth in range(1, _MAX_SUBDIVISIONS + 1):
        pairs = checkpoint(pairs.filter(is_candidate))
        should_compare = is_sparse | F.lit(depth == _MAX_SUBDIVISIONS)
        pairwise_links = _compare_points(
            pairs.filter(~is_linked & should_compare), locations, radius_km
        )
        link_dfs.append(
            pairs.filter(is_linked).select(*_LINK_COLUMNS).union(pairwise_links)
        )
        dense_pairs = pairs.filter(~is_linked & ~should_compare)
        if dense_pairs.isEmpty():
            break
        unresolved_pairs = skew_join(
            dense_pairs, link_dfs[-1].distinct(), _LINK_COLUMNS, "left_anti"
        )
        locations = locations.withColumns(
            {"whole": F.col("part"), "part": _subcube_key(cube_size / 2**depth)}
        )
        subcubes = locations.groupBy("cube", "whole", "part").agg(*box_aggregates())
        pairs = _join_both_sides(
            unresolved_pairs.select("one_part", "other_part").toDF(
                "one_whole", "other_whole"
            ),
            subcubes,
            "whole",
        )
    return functools.reduce(DataFrame.union, link_dfs)


def _find_neighbour_cubes(
    cubes: DataFrame, cube_size: float, max_chord: float
) -> DataFrame:
    """Pair occupied cubes where the second is within `max_chord` of the first's bounding box on every axis."""
    candidates = _prefix_columns(cubes, "one")
    for axis in AXES:
        min_index = _grid_index(
            F.col(f"one_low.{axis}") - (max_chord + TOLERANCE), cube_size
        )
        max_index = _grid_index(
            F.col(f"one_high.{axis}") + (max_chord + TOLERANCE), cube_size
        )
        candidates = candidates.withColumn(
            axis, F.explode(F.sequence(min_index, max_index))
        )
    x, y, z = ((F.col(axis) + 0.5) * cube_size for axis in AXES)
    may_intersect_sphere = F.abs(F.sqrt(x * x + y * y + z * z) - 1) <= max_chord / 2
    candidates = candidates.withColumn(
        "other_cube", _cube_id([F.col(axis) for axis in AXES])
    )
    candidates = candidates.filter(
        may_intersect_sphere & (F.col("other_cube") > F.col("one_cube"))
    ).drop(*AXES)
    return skew_join(candidates, _prefix_columns(cubes, "other"), ["other_cube"])


def _compare_points(
    pairs: DataFrame, locations: DataFrame, radius_km: float
) -> DataFrame:
    point_pairs = _join_both_sides(
        pairs.select(*_LINK_COLUMNS, "one_part", "other_part"),
        locations.select("part", "lat", "lon"),
        "part",
    )
    distance = haversine_km(
        F.col("one_lat"), F.col("one_lon"), F.col("other_lat"), F.col("other_lon")
    )
    return point_pairs.filter(distance <= radius_km).select(*_LINK_COLUMNS)


def _join_both_sides(pairs: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    for prefix in ("one", "other"):
        pairs = skew_join(
            pairs, _prefix_columns(lookup_df, prefix), [f"{prefix}_{key}"]
        )
    return pairs


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[f"{prefix}_{name}" for name in df.columns])


def _grid_index(coordinate: Column, cube_size: float) -> Column:
    return F.floor(coordinate / cube_size)


def _cube_id(grid_indices: list[Column]) -> Column:
    x, y, z = grid_indices
    return (x * _AXIS_STEPS + y) * _AXIS_STEPS + z


def _subcube_key(cube_size: float) -> Column:
    return F.struct(*[_grid_index(F.col(axis), cube_size).alias(axis) for axis in AXES])
