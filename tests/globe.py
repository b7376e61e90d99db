"""Vector-based spherical geometry, used to cross-check the library's haversine formula."""

import math
import random


def to_unit_vector(point):
    lat, lon = map(math.radians, point)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def distance_km(point_a, point_b):
    point_a, point_b = to_unit_vector(point_a), to_unit_vector(point_b)
    return (
        2
        * 6371
        * math.atan2(
            math.dist(point_a, point_b),
            math.dist(point_a, [-coord for coord in point_b]),
        )
    )


def generate_nearby_points(rng: random.Random, center, spread_km, count):
    """Generate random (lat, lon) points around `center`, which may lie on a pole or the antimeridian."""
    points = []
    for _ in range(count):
        x, y, z = (
            coord + rng.gauss(0, spread_km / 6371) for coord in to_unit_vector(center)
        )
        points.append(
            (
                math.degrees(math.atan2(z, math.hypot(x, y))),
                math.degrees(math.atan2(y, x)),
            )
        )
    return points
