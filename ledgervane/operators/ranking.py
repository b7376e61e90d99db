"""Top-N selection, per group or over a whole DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREVIEW_ROWS = 10


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in `place`.

    Spark applies the rank limit both before and after the shuffle (`WindowGroupLimit`), so each
    task shuffles at most `count` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def greatest_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` values in each group. Nulls rank lowest.

    The remaining columns break ties, so the result is deterministic across partitionings and task retries.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    return top_per_group(
        df, keys, [F.desc_nulls_last(name) for name in (*order_cols, *tiebreak_cols)], 1
    ).drop("place")


def preview(df: DataFrame, *order: Column, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `count` rows by `order`, breaking ties on all columns (ascending, nulls last)."""
    return df.orderBy(*order, *[F.asc_nulls_last(name) for name in df.columns]).limit(
        count
    )
