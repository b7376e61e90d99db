"""Reports on order lines: spend by supplier and month, and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.money import line_amount
from ledgervane.functions.times import month_start
from ledgervane.operators.joins import skew_join
from ledgervane.operators.running import lower_median
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.orders import deduplicate_lines, is_under_received
from ledgervane.schemas import CENTS_TOTAL
from ledgervane.session import checkpoint
from ledgervane.sources.inputs import read_input

# Aggregation levels of the cube over supplier and month, indexed by grouping id.
TOTAL_LEVELS = ["supplier_month", "supplier", "month", "all"]

MIN_LINES_FOR_MEDIAN_PRICE = 5
OUTLIER_FACTOR = 2

_PRICE_COLUMN = "expected_unit_price_per_outer"


def compute_spend_totals(lines: DataFrame) -> DataFrame:
    """Aggregate counts and amounts of the deduplicated lines at each of the four `TOTAL_LEVELS`."""
    # Pre-aggregate lines to orders, because the cube expands each input row into four.
    orders = (
        deduplicate_lines(lines)
        .groupBy(
            "supplier_id",
            month_start("order_date").alias("order_month"),
            "purchase_order_id",
        )
        .agg(
            F.count("*").alias("lines"),
            F.sum(line_amount("ordered_outers")).alias("ordered"),
            F.sum(line_amount("received_outers")).alias("received"),
            F.count_if(is_under_received()).alias("short_lines"),
        )
    )
    totals = orders.cube("supplier_id", "order_month").agg(
        F.get(F.lit(TOTAL_LEVELS), F.grouping_id().cast("int")).alias("total_level"),
        F.sum("lines").alias("line_count"),
        F.count_distinct("purchase_order_id").alias("order_count"),
        F.sum("ordered").cast(CENTS_TOTAL).alias("ordered_amount"),
        F.sum("received").cast(CENTS_TOTAL).alias("received_amount"),
        F.sum("short_lines").alias("short_lines"),
    )
    return totals.select("total_level", *totals.drop("total_level").columns)


def find_price_outliers(lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines priced above twice, or below half, the median for their supplier and item."""
    item_key = ["supplier_id", "stock_item_id"]
    price = F.col(_PRICE_COLUMN)
    median = F.col("median")
    has_key_and_price = (
        F.col("supplier_id").isNotNull()
        & F.col("stock_item_id").isNotNull()
        & price.isNotNull()
    )
    priced_lines = checkpoint(
        deduplicate_lines(lines.filter(has_key_and_price)).select(
            "purchase_order_line_id", "purchase_order_id", *item_key, price
        )
    )
    has_valid_median = (F.col("value_count") >= MIN_LINES_FOR_MEDIAN_PRICE) & (
        median > 0
    )
    return (
        skew_join(
            priced_lines,
            lower_median(priced_lines, item_key, _PRICE_COLUMN).filter(
                has_valid_median
            ),
            item_key,
        )
        .filter((price > median * OUTLIER_FACTOR) | (price * OUTLIER_FACTOR < median))
        .select(*priced_lines.columns, median.alias("median_price"))
    )


@job
def monthly_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ordered and received value by supplier and month, with subtotals and a grand total."""
    return compute_spend_totals(read_input(spark, data_dir, "po_lines"))


@job
def item_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced far from the supplier's median for the item, a common cause of false discrepancies."""
    return find_price_outliers(read_input(spark, data_dir, "po_lines"))
