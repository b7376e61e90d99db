"""Skew-tolerant joins that split hot keys across tasks."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgervane.operators.columns import quoted

MAX_RANGES = 64

_CELLS_PER_FACTOR_OF_E = 10_000
# SQL templates per data type: value to integer, integer to lower bound, and integer to upper bound.
_DAY = "date_from_unix_date({})"
_MIDNIGHT = "CAST(date_from_unix_date({}) AS TIMESTAMP_NTZ)"
_NUMERIC_CONVERSIONS = {
    "date": ("unix_date({})", _DAY, _DAY),
    "timestamp_ntz": (
        "unix_date(date({}))",
        _MIDNIGHT,
        f"{_MIDNIGHT} + INTERVAL 1 DAY",
    ),
}


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Aggregating by the join keys just before the join
    violates the first condition, and doing so afterwards violates the second; all rows of a hot key
    then silently go through one task. Adding a hash of the keys to the join condition forces a
    dedicated shuffle, so both conditions hold. Spark can still auto-broadcast a small side.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. The left columns come first, in their original order.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise ValueError(
            f"The join keys {mismatched_keys} must have the same type on both sides."
        )
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    ] + [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def build_range_filter(lookup_df: DataFrame, column: str) -> Column:
    """Build a predicate of at most `MAX_RANGES` ranges that covers every `column` value in `lookup_df`.

    The column must be a date, timestamp or integer. Predicate pushdown skips the Parquet files and pages
    between the ranges, so a batch of recent values with a few late arrivals scans only its own ranges
    instead of everything between its minimum and maximum.
    """
    to_integer_sql, lower_sql, upper_sql = _NUMERIC_CONVERSIONS.get(
        dict(lookup_df.dtypes)[column], ("bigint({})", "{}L", "{}L")
    )
    quoted_col = quoted(column)
    int_value = F.expr(to_integer_sql.format(quoted_col))
    # Log-scale buckets keep the bucket count bounded while giving enough resolution at any magnitude.
    bucket = F.floor(
        F.signum(int_value)
        * F.log1p(F.abs(int_value.cast("double")))
        * _CELLS_PER_FACTOR_OF_E
    )
    buckets = (
        lookup_df.groupBy(bucket)
        .agg(F.min(int_value).alias("low"), F.max(int_value).alias("high"))
        .collect()
    )
    ranges = sorted(
        (bucket.low, bucket.high) for bucket in buckets if bucket.low is not None
    )
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = (
        [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(ranges)] if ranges else []
    )
    predicates = [
        f"{quoted_col} >= {lower_sql.format(ranges[start][0])} AND {quoted_col} <= {upper_sql.format(ranges[end - 1][1])}"
        for start, end in itertools.pairwise(boundaries)
    ]
    return F.expr(
        " OR ".join(
            [
                *predicates,
                f"{quoted_col} IS NULL" if len(ranges) < len(buckets) else "false",
            ]
        )
    )


def pruned_lookup(
    table_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], rising: str
) -> DataFrame:
    """Semi-join the long-lived `table_df` to the distinct rows in `lookup_df` on `keys`, with file pruning.

    `rising` is a key that increases over time, such as a date or an order number, so each file appended
    to the table covers a range of it. Only files that overlap the lookup ranges are read.
    """
    return skew_join(
        table_df.filter(build_range_filter(lookup_df, rising)),
        lookup_df,
        keys,
        "left_semi",
    )


def as_of_join(
    facts_df: DataFrame, history_df: DataFrame, key: str, date_col: str, since: str
) -> DataFrame:
    """Join each fact on `key` to the `history_df` row with the latest `since` on or before its `date_col`.

    `history_df` must have one row per key and effective date. Unmatched facts are kept with nulls.
    Only the distinct dates of each key are sorted, so window size is bounded by the number of
    calendar days, and no fact ever matches more than one history row.
    """
    state = F.struct(*[name for name in history_df.columns if name != key])
    changes_df = history_df.select(
        key,
        F.col(since).alias(date_col),
        state.alias("_state"),
        F.lit(False).alias("_asked"),
    )
    fact_dates_df = (
        facts_df.select(key, date_col).distinct().withColumn("_asked", F.lit(True))
    )
    forward_fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_df = (
        changes_df.unionByName(fact_dates_df, allowMissingColumns=True)
        .dropna(subset=[key, date_col])
        .withColumn(
            "_state", F.last("_state", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_asked")
        .drop("_asked")
    )
    return skew_join(facts_df, as_of_df, [key, date_col], "left").select(
        *facts_df.columns, "_state.*"
    )
