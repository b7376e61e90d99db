"""Exact nearest-neighbour and radius search on the sphere, as a chain of equi-joins.

Targets are indexed in a hierarchical grid: 32 cells of 45 degrees, each recursively split into 16
until no cell exceeds the split threshold. A search starts every origin at the top-level cells,
prunes cells whose bounding box is too far away, and joins the rest to their children. Every join
has a small, fixed fan-out, so the work per origin scales with grid depth rather than target count.
Dense clusters only deepen the grid, and remote origins need no second search pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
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
from ledgervane.operators.joins import skew_join
from ledgervane.operators.ranking import top_per_group
from ledgervane.session import checkpoint, get_shuffle_partitions

# Cells at the finest level are 7 cm wide.
LEVELS = 14
CELL_SPLIT_THRESHOLD = 48
MAX_BROADCAST_ROWS = 500_000

# A cell ID is positive and packs three fields: the column and row of its south-west corner on the
# finest grid, and its level. Clearing their low bits gives the ancestor cells.
_STEPS_PER_TOP_CELL = 4 ** (LEVELS - 1)
_COLUMN_UNIT, _ROW_UNIT = 2**32, 2**4
_FIRST_CELL = 2**62
_TOP_COLUMNS, _TOP_ROWS = 8, 4
_TOP_CELLS = [
    _FIRST_CELL + (column * _COLUMN_UNIT + row * _ROW_UNIT) * _STEPS_PER_TOP_CELL
    for column in range(_TOP_COLUMNS)
    for row in range(_TOP_ROWS)
]


class SpatialIndex:
    """A hierarchical grid index over targets (`target_id_col`, `lat`, `lon`). All coordinates must be in range.

    `within` lists additional join keys, such as the date, on which origins and targets must match.
    The grid is broadcast if it can have at most `broadcast_rows` cells, and shuffled otherwise.
    """

    def __init__(
        self,
        targets: DataFrame,
        target_id_col: str,
        within: Sequence[str] = (),
        crowded_above: int = CELL_SPLIT_THRESHOLD,
        broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        self._target_id = target_id_col
        self._within = list(within)
        self._details = [
            name for name in targets.columns if name not in (*within, "lat", "lon")
        ]
        self._targets = checkpoint(
            with_unit_vector(targets).withColumn("_corner", _finest_corner())
        )
        self._depth, target_count = self._measure(crowded_above)
        self._is_small = target_count * self._depth <= broadcast_rows
        self._all_cells = self._occupied_cells(range(self._depth))

    def nearest(self, origins: DataFrame, key: str, count: int = 1) -> DataFrame:
        """Return the `count` nearest targets for each `key`, with their `distance_km` and rank in `place`.

        A key with several locations uses its minimum distance to each target. Ties go to the lowest target ID.
        """
        if count < 1:
            raise JobError(f"A search must ask for at least one target, not {count}.")
        return self._search(
            origins, key, count, F.col("_gap") <= F.col("_reach") + TOLERANCE
        )

    def nearly_nearest(
        self, origins: DataFrame, key: str, tolerance: float
    ) -> DataFrame:
        """Return an approximate nearest target for each `key`, within 1 + `tolerance` times the minimum distance.

        Apart from the cell containing the current best target, only cells that could improve on it by
        more than the tolerance are expanded. This helps most when many targets are nearly equidistant.
        """
        reduced_radius = 2 * F.sin(
            F.asin(F.least(F.col("_reach") / 2, F.lit(1.0))) / (1 + tolerance)
        )
        is_candidate = (F.col("_to_sample") <= F.col("_reach")) | (
            F.col("_gap") <= reduced_radius + TOLERANCE
        )
        return self._search(origins, key, 1, is_candidate)

    def patches_within(
        self, origins: DataFrame, key: str, radius_km: float
    ) -> DataFrame:
        """For each `key`, return the `patch` values that cover every target within the radius exactly once.

        A patch is either a fully contained cell or a single location in a boundary cell. Aggregate
        `patch_members` by patch and join it to this result, so that a cluster inside the radius
        produces one row instead of one per target.
        """
        origin_cols = self._origin_columns(key)
        point = BoundingBox.of_point()
        max_chord = km_to_chord_length(radius_km)
        # A fully contained cell needs no expansion. Its ID is negated so it passes through later joins unmatched.
        is_contained = F.col("_parent") < 0
        next_parent = (
            F.when(is_contained, F.col("_parent"))
            .when(
                point.greatest_distance(BoundingBox.of_group()) < max_chord - TOLERANCE,
                -F.col("cell"),
            )
            .when(
                point.least_distance(BoundingBox.of_group()) <= max_chord + TOLERANCE,
                F.col("cell"),
            )
        )
        frontier = self._start(origins, key)
        for level in range(self._depth):
            cells = self._open(frontier, level, "left").withColumn(
                "_onward", next_parent
            )
            frontier = cells.select(
                *origin_cols,
                *AXES,
                F.explode(F.array_compact(F.array("_onward"))).alias("_parent"),
            )

        locations = self._targets.select(
            *self._within, "lat", "lon", "_corner"
        ).distinct()
        patches = checkpoint(
            self._pair(frontier, locations, "left")
            .filter(is_contained | (F.col("distance_km") <= radius_km))
            .select(
                *self._within,
                key,
                _patch(F.abs("_parent"), F.col("_spot")).alias("patch"),
            )
            .distinct()
        )
        return self._outermost(patches, [*self._within, key])

    def patch_members(self) -> DataFrame:
        """Return one row for each target and each `patch` that contains it."""
        null_location = F.lit(None).cast("struct<lat:double,lon:double>")
        patches = [
            _patch(_cell_at(level), null_location) for level in range(self._depth)
        ]
        patches.append(_patch(_cell_at(self._depth - 1), F.struct("lat", "lon")))
        return self._targets.select(
            *self._within, *self._details, F.explode(F.array(*patches)).alias("patch")
        )

    def _measure(self, crowded_above: int) -> tuple[int, int]:
        """Return the depth at which no cell above the threshold can be split further, and the target count."""
        should_split = (F.count("*") > crowded_above) & (
            F.min("_corner") < F.max("_corner")
        )
        cells = self._by_cell(range(LEVELS)).agg(
            F.count("*").alias("targets"), should_split.alias("is_crowded")
        )
        depth_expr = F.max(F.when(F.col("is_crowded"), _cell_level("cell") + 2))
        num_levels, membership_count = cells.agg(depth_expr, F.sum("targets")).first()
        return num_levels or 1, (membership_count or 0) // LEVELS

    def _occupied_cells(self, levels: Sequence[int]) -> DataFrame:
        """Return the non-empty cells at `levels`, each with its bounding box and `_parent` ID.

        A top-level cell uses the otherwise unused ID `cell - 1` as a sentinel parent.
        """
        parents = F.array(
            F.col("cell") - 1,
            *[_cell_at(level, "cell") for level in range(max(levels))],
        )
        return (
            self._by_cell(levels)
            .agg(*box_aggregates())
            .withColumn("_parent", F.get(parents, _cell_level("cell")))
        )

    def _by_cell(self, levels: Sequence[int]) -> GroupedData:
        cells = F.explode(F.array(*map(_cell_at, levels)))
        return self._targets.withColumn("cell", cells).groupBy(*self._within, "cell")

    def _search(
        self, origins: DataFrame, key: str, count: int, is_candidate: Column
    ) -> DataFrame:
        origin_cols = self._origin_columns(key)
        point = BoundingBox.of_point()
        bounds = [
            point.least_distance(BoundingBox.of_group()).alias("_gap"),
            point.distance(BoundingBox.of_point("sample.")).alias("_to_sample"),
            F.when(
                F.col("population") >= count,
                point.greatest_distance(BoundingBox.of_group()),
            ).alias("_across"),
        ]
        frontier = self._start(origins, key).withColumn("_reach", F.lit(math.inf))
        search_radius = _reach(origin_cols, count)
        for level in range(self._depth):
            frontier = (
                self._open(frontier, level)
                .select(
                    *origin_cols,
                    *AXES,
                    "_reach",
                    F.col("cell").alias("_parent"),
                    *bounds,
                )
                .filter(F.col("_gap") <= F.col("_reach") + TOLERANCE)
                .withColumn("_reach", search_radius)
                .filter(is_candidate)
            )

        # Among targets at the same location, only those with the lowest IDs can appear in the result.
        candidates = top_per_group(
            self._targets, [*self._within, "lat", "lon"], [self._target_id], count
        )
        pairs = self._pair(frontier, candidates).select(
            *self._within, key, *self._details, "distance_km"
        )
        if count > 1:
            pairs = pairs.groupBy(*self._within, key, *self._details).agg(
                F.min("distance_km").alias("distance_km")
            )
        return top_per_group(
            pairs, [*self._within, key], distance_ordering(self._target_id), count
        )

    def _origin_columns(self, key: str) -> list[str]:
        return ["_hash", *self._within, key, "lat", "lon"]

    def _start(self, origins: DataFrame, key: str) -> DataFrame:
        """Build the initial frontier, pairing each distinct origin with every top-level cell's sentinel parent.

        The result is partitioned so that later windows need no additional shuffle.
        """
        distinct_origins = (
            origins.select(*self._within, key, "lat", "lon")
            .distinct()
            .withColumn("_hash", F.xxhash64("*"))
        )
        # Origins are small but expensive to process, so AQE must not coalesce their partitions by size.
        partitioned_df = distinct_origins.repartition(
            get_shuffle_partitions(origins.sparkSession), "_hash"
        )
        return with_unit_vector(partitioned_df).withColumn(
            "_parent", F.explode(F.lit([cell - 1 for cell in _TOP_CELLS]))
        )

    def _open(self, frontier: DataFrame, level: int, how: str = "inner") -> DataFrame:
        """Join the frontier to its child cells at `level`. A small index reuses one broadcast for all levels."""
        return self._join(
            frontier,
            self._all_cells if self._is_small else self._occupied_cells([level]),
            how,
        )

    def _pair(
        self, frontier: DataFrame, targets: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the final frontier to the targets in its cells and add `distance_km`."""
        indexed_targets = targets.withColumns(
            {"_parent": _cell_at(self._depth - 1), "_spot": F.struct("lat", "lon")}
        )
        distance = haversine_km(
            F.col("lat"), F.col("lon"), F.col("_spot.lat"), F.col("_spot.lon")
        )
        return self._join(frontier, indexed_targets.drop("lat", "lon"), how).withColumn(
            "distance_km", distance
        )

    def _join(self, frontier: DataFrame, children: DataFrame, how: str) -> DataFrame:
        keys = [*self._within, "_parent"]
        if self._is_small:
            return frontier.join(F.broadcast(children), keys, how)
        return skew_join(frontier, children, keys, how)

    def _outermost(self, patches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Drop patches nested in a cell that another location of the same key already covers in full."""
        is_point_patch = F.col("patch.spot").isNotNull()
        patch_level = _cell_level("patch.cell")
        ancestors = [
            F.when(
                is_point_patch | (patch_level > level), _cell_at(level, "patch.cell")
            )
            for level in range(self._depth)
        ]
        covered_cells = patches.filter(~is_point_patch).select(*keys, "patch.cell")
        nested_patches = skew_join(
            patches.withColumn("cell", F.explode(F.array(*ancestors))),
            covered_cells,
            covered_cells.columns,
            "left_semi",
        )
        return skew_join(patches, nested_patches, patches.columns, "left_anti")


def distance_ordering(target_id_col: str) -> list[Column]:
    """Return sort keys that order by distance, rounded to the micrometre, and then by target ID."""
    return [F.rint(F.col("distance_km") * 1e9), F.col(target_id_col)]


def _reach(origin_cols: Sequence[str], count: int) -> Column:
    """Return a search radius guaranteed to contain `count` targets, no larger than the origin's previous radius."""
    window = Window.partitionBy(*origin_cols)
    if count == 1:
        return F.min("_to_sample").over(window)
    window = window.orderBy("_to_sample").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.least(
        "_reach",
        F.nth_value("_to_sample", count).over(window),
        F.min("_across").over(window),
    )


def _finest_corner() -> Column:
    def to_grid_index(degrees: Column, num_top_cells: int) -> Column:
        return F.least(
            F.floor(degrees * (_STEPS_PER_TOP_CELL / 45)),
            F.lit(num_top_cells * _STEPS_PER_TOP_CELL - 1),
        )

    column = to_grid_index(F.col("lon") + 180, _TOP_COLUMNS)
    row = to_grid_index(F.col("lat") + 90, _TOP_ROWS)
    return column * _COLUMN_UNIT + row * _ROW_UNIT + _FIRST_CELL


def _cell_at(level: int, corner: str = "_corner") -> Column:
    """Return the ID of the cell at `level` that contains the given corner or finer-level cell."""
    low_bits_mask = (
        (_STEPS_PER_TOP_CELL // 4**level - 1) * (_COLUMN_UNIT + _ROW_UNIT)
        + _ROW_UNIT
        - 1
    )
    return F.col(corner).bitwiseAND(~low_bits_mask) + level


def _cell_level(cell_col: str) -> Column:
    return (F.col(cell_col) % _ROW_UNIT).cast("int")


def _patch(cell: Column, location: Column) -> Column:
    return F.struct(cell.alias("cell"), location.alias("spot"))
