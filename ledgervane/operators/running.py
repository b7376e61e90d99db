"""Running aggregates, ranks and exact medians that avoid sorting a whole group in one task.

A plain window sends each group to a single task. Here rows are range-partitioned by the group and
sort keys, which splits a large group into slices. Each slice computes a local window aggregate and
combines it with the totals of the preceding slices. A group has one row of totals per slice, so the
window over those totals is small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgervane.operators.joins import skew_join
from ledgervane.session import checkpoint, get_shuffle_partitions


class RunningAggregate(NamedTuple):
    """An aggregate over the current row and all preceding rows in its group, or all following rows if `from_end`."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    from_end: bool = False


def running_sum(value: Column | str, from_end: bool = False) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda local, carry: F.coalesce(local + carry, local, carry),
        from_end,
    )


def running_max(value: Column | str, from_end: bool = False) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest, from_end)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates grouped by `keys`, or over the whole DataFrame if `keys` is empty.

    The `order` columns are sorted ascending and must uniquely identify each row within its group.
    """
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same slices.
    sliced_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]
    total_exprs = []
    carry_exprs = []
    local_exprs = {}
    combined_exprs = []
    for name, spec in aggregates.items():
        preceding_slices = _up_to(-1, keys, ["_slice"], spec.from_end)
        total_exprs.append(spec.aggregate(spec.value).alias(name))
        carry_exprs.append(
            spec.aggregate(name).over(preceding_slices).alias(f"_carried_{name}")
        )
        local_exprs[name] = spec.aggregate(spec.value).over(
            _up_to(0, slice_keys, order, spec.from_end)
        )
        combined_exprs.append(
            spec.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
        )
    # Only a slice's first and last groups can span other slices, which bounds the broadcast
    # at two rows per shuffle partition.
    carry_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*total_exprs)
        .select(*slice_keys, *carry_exprs)
        .dropna(how="all", subset=[f"_carried_{name}" for name in aggregates])
    )
    # Hash partitioning on the slice ID would give some tasks several slices and others none.
    partitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    joined_df = skew_join(
        partitioned_df.withColumns(local_exprs),
        F.broadcast(carry_df),
        slice_keys,
        "left",
        nulls_match=True,
    )
    return joined_df.select(*df.columns, *combined_exprs)


def _up_to(
    frame_end: int, keys: Sequence[str], order: Sequence[str], from_end: bool
) -> WindowSpec:
    direction = F.desc if from_end else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's non-null `value_count` and exact `median`, using the lower middle value for even counts."""
    histogram = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_df = with_running_aggregates(
        histogram,
        keys,
        [value_col],
        _up_to=running_sum("_rows"),
        _from=running_sum("_rows", from_end=True),
    )
    value_count = F.col("_up_to") + F.col("_from") - F.col("_rows")
    is_median = (2 * F.col("_up_to") >= value_count) & (
        2 * F.col("_from") > value_count
    )
    return cumulative_df.filter(is_median).select(
        *keys, F.col(value_col).alias("median"), value_count.alias("value_count")
    )


def with_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a global descending rank as `rank_col`: 1 plus the number of rows with a greater `value_col`."""
    histogram = df.groupBy(value_col).agg(F.count("*").alias("_rows"))
    cumulative_df = with_running_aggregates(
        histogram, [], [value_col], _from=running_sum("_rows", from_end=True)
    )
    ranks = cumulative_df.select(
        value_col, (F.col("_from") - F.col("_rows") + 1).alias(rank_col)
    )
    return skew_join(df, ranks, [value_col], nulls_match=True)
