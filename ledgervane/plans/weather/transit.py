"""Weather at the supplier's location while an order was in transit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.numbers import coalesce_zero
from ledgervane.operators.joins import skew_join
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.reconciliation import ORDER_KEY, drop_null_order_keys
from ledgervane.plans.weather.invoices import (
    select_primary_stations,
    read_supplier_stations_and_readings,
)
from ledgervane.plans.weather.readings import get_latest_valid_highs
from ledgervane.sources.inputs import read_input

HOT_THRESHOLD_DEGREES = 30

_BLOCK_DAYS = 16


def _date_to_block(date_column: Column | str) -> Column:
    return F.floor(F.unix_date(date_column) / _BLOCK_DAYS)


def compute_transit_weather(
    po_lines: DataFrame, locations: DataFrame, daily: DataFrame
) -> DataFrame:
    """For each received order, aggregate the valid highs at its supplier's station from order date to last receipt.

    A range join on dates would compare each order with its station's entire history. Instead, highs are
    binned into 16-day blocks, and each order is joined only to the blocks that it overlaps.
    """
    order_date = F.col("order_date")
    receipt_date = F.col("receipt_date")
    orders = (
        drop_null_order_keys(po_lines)
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("order_date").alias("order_date"),
            F.max("last_receipt_date").alias("receipt_date"),
            F.max("expected_delivery_date").alias("due_date"),
        )
        .filter(receipt_date >= order_date)
    )
    orders = skew_join(
        orders,
        select_primary_stations(locations).drop("zip_code"),
        ["supplier_id"],
        "left",
    )
    weather_blocks = (
        get_latest_valid_highs(daily)
        .groupBy("station_id", _date_to_block("observation_date").alias("block"))
        .agg(F.collect_list(F.struct("observation_date", "high_temp")).alias("days"))
    )
    # Clamp each order to the weather date range, or a mistyped year would explode into centuries of blocks.
    date_bounds = daily.select(
        F.array(F.min("observation_date"), F.max("observation_date"))
    ).scalar()
    first_block = _date_to_block(F.greatest(order_date, date_bounds[0]))
    last_block = _date_to_block(F.least(receipt_date, date_bounds[1]))
    order_blocks = orders.withColumn(
        "block", F.explode(F.sequence(first_block, F.greatest(first_block, last_block)))
    )
    transit_highs = F.filter(
        "days",
        lambda reading: reading["observation_date"].between(order_date, receipt_date),
    )["high_temp"]
    return (
        skew_join(order_blocks, weather_blocks, ["station_id", "block"], "left")
        .withColumn("highs", transit_highs)
        .groupBy(*orders.columns)
        .agg(
            coalesce_zero(F.sum(F.array_size("highs")))
            .cast("int")
            .alias("observed_days"),
            F.max(F.array_max("highs")).alias("max_high"),
            coalesce_zero(
                F.sum(F.array_size(F.filter("highs", lambda high: high <= 0)))
            )
            .cast("int")
            .alias("freezing_days"),
        )
    )


def summarize_lateness_by_weather(transit_weather: DataFrame) -> DataFrame:
    """Count orders received after their latest expected date, with their mean delay, per transit weather category."""
    weather_category = (
        F.when(F.col("observed_days") == 0, "unknown")
        .when(F.col("freezing_days") > 0, "freezing")
        .when(F.col("max_high") >= HOT_THRESHOLD_DEGREES, "hot")
        .otherwise("mild")
    )
    days_late = F.when(
        F.col("receipt_date") > F.col("due_date"),
        F.datediff("receipt_date", "due_date"),
    )
    return (
        transit_weather.filter(F.col("due_date").isNotNull())
        .groupBy(weather_category.alias("weather"))
        .agg(
            F.count("*").alias("order_count"),
            F.count(days_late).alias("late_orders"),
            F.avg(days_late).alias("mean_days_late"),
        )
    )


def _read_transit_weather(
    spark: SparkSession, data_dir: str, map_dir: str | None
) -> DataFrame:
    return compute_transit_weather(
        read_input(spark, data_dir, "po_lines"),
        *read_supplier_stations_and_readings(spark, data_dir, map_dir),
    )


@job
def order_transit_weather(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Summarize the weather at the supplier between each order's placement and receipt."""
    return _read_transit_weather(spark, data_dir, map_dir).drop("due_date")


@job
def late_deliveries_by_weather(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Compare how often orders arrive late in freezing, hot and mild weather at the supplier."""
    return summarize_lateness_by_weather(
        _read_transit_weather(spark, data_dir, map_dir)
    )
