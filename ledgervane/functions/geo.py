"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are in range. NaN and sentinel values such as -999.9 are invalid."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    lat_term = F.sin(F.radians(lat2 - lat1) / 2)
    lon_term = F.sin(F.radians(lon2 - lon1) / 2)
    half_chord = F.sqrt(
        lat_term**2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term**2
    )
    # For antipodal points, floating-point error can push the half chord just above 1.
    return F.nanvl(F.asin(half_chord), F.asin(F.signum(half_chord))) * (
        2 * EARTH_RADIUS_KM
    )


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to `x`, `y` and `z` on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    cos_lat = F.cos(F.radians(lat))
    return {
        "x": cos_lat * F.cos(F.radians(lon)),
        "y": cos_lat * F.sin(F.radians(lon)),
        "z": F.sin(F.radians(lat)),
    }


def km_to_chord_length(distance_km: float) -> float:
    """Return the Euclidean distance between two unit vectors that are `distance_km` apart on Earth."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
