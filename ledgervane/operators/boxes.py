"""Bounding boxes around groups of points, used to prune whole groups in a spatial search.

Boxes are computed over unit vectors. Their Euclidean distance increases monotonically with great-circle
distance, so the bounds hold everywhere, including at the poles and across the antimeridian.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.functions.geo import unit_vector

AXES = ("x", "y", "z")

# Safety margin for Euclidean distance bounds: about 6 mm on Earth, well above floating-point error.
TOLERANCE = 1e-9


def with_unit_vector(points: DataFrame) -> DataFrame:
    return points.withColumns(unit_vector(F.col("lat"), F.col("lon")))


def box_aggregates() -> list[Column]:
    """Return aggregates for a group's `population`, its `low` and `high` box corners, and one `sample` point.

    Sampling is hash-based, so a group's sample is also the sample of the subgroup that contains it.
    """
    sample_key = F.xxhash64("lat", "lon")
    return [
        F.count("*").alias("population"),
        F.struct(*[F.min(axis).alias(axis) for axis in AXES]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in AXES]).alias("high"),
        F.struct(*[F.max_by(axis, sample_key).alias(axis) for axis in AXES]).alias(
            "sample"
        ),
    ]


class BoundingBox(NamedTuple):
    """An axis-aligned bounding box with one column per axis for each corner. A point is a zero-size box."""

    low: list[Column]
    high: list[Column]

    @classmethod
    def of_point(cls, prefix: str = "") -> BoundingBox:
        corner = _corner(prefix)
        return cls(corner, corner)

    @classmethod
    def of_group(cls, prefix: str = "") -> BoundingBox:
        return cls(_corner(f"{prefix}low."), _corner(f"{prefix}high."))

    def distance(self, other: BoundingBox) -> Column:
        """Return the Euclidean distance between two points."""
        return _vector_norm(
            coord - other_coord for coord, other_coord in zip(self.low, other.low)
        )

    def least_distance(self, other: BoundingBox) -> Column:
        """Return a lower bound on the distance between any point in this box and any point in `other`."""
        return _vector_norm(
            F.greatest(low - other_high, other_low - high, F.lit(0.0))
            for low, high, other_low, other_high in zip(*self, *other)
        )

    def greatest_distance(self, other: BoundingBox) -> Column:
        """Return an upper bound on the distance between any point in this box and any point in `other`."""
        return _vector_norm(
            F.greatest(high - other_low, other_high - low)
            for low, high, other_low, other_high in zip(*self, *other)
        )


def _corner(prefix: str) -> list[Column]:
    return [F.col(prefix + axis) for axis in AXES]


def _vector_norm(vector: Iterable[Column]) -> Column:
    x, y, z = vector
    return F.sqrt(x**2 + y**2 + z**2)
