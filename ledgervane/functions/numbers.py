"""Small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp `value` to the given bounds. Unlike `least` and `greatest`, this preserves nulls."""
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
