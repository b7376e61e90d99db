"""Order-level reconciliation against bills, counting each order line and each bill once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgervane.functions.money import line_amount
from ledgervane.functions.numbers import coalesce_zero
from ledgervane.functions.times import month_start
from ledgervane.operators.joins import skew_join
from ledgervane.operators.ranking import top_per_group
from ledgervane.operators.running import lower_median, with_rank
from ledgervane.period import FISCAL_YEAR
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.ledger import get_current_bills
from ledgervane.plans.payables.reconciliation import ORDER_KEY, drop_null_order_keys
from ledgervane.schemas import CENTS_TOTAL, ORDER_LINE_COLUMNS, get_column_names
from ledgervane.session import checkpoint, run_concurrently
from ledgervane.sources.inputs import read_input

# The statuses of orders that have both lines and bills.
BILLED_STATUSES = ("matched", "over_billed", "under_billed")
NOT_INVOICED = "not_invoiced"

_DIGEST_LENGTH = 64
_MONTHS = 12


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate order lines across loads and drop the description column.

    Long descriptions are compared by SHA-256 digest to avoid shuffling the full text.
    """
    return _hash_long_descriptions(lines).dropDuplicates().drop("description")


def _hash_long_descriptions(lines: DataFrame) -> DataFrame:
    description = F.col("description")
    description_key = F.when(
        F.octet_length(description) < _DIGEST_LENGTH, description
    ).otherwise(F.sha2(description, 256))
    return lines.select(*get_column_names(ORDER_LINE_COLUMNS)).withColumn(
        "description", description_key
    )


def is_under_received() -> Column:
    """Return whether a line's received quantity is below its ordered quantity, or null if either is null."""
    return F.col("received_outers") < F.col("ordered_outers")


def is_unpriced() -> Column:
    return coalesce_zero("expected_unit_price_per_outer") <= 0


def build_order_entries(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Union deduplicated lines (with a `received` amount) and current `bills` (with a `billed` amount).

    Grouping this union by order replaces a full outer join and allows map-side aggregation. Each row
    keeps its source columns; columns that exist only on the other side are null.
    """
    receipts = deduplicate_lines(lines).withColumn("received", line_amount())
    charges = bills.withColumn("billed", coalesce_zero("amount_excluding_tax"))
    return drop_null_order_keys(receipts.unionByName(charges, allowMissingColumns=True))


def when_order_line(value: Column) -> Column:
    """Return `value` for order line entries and null for bill entries."""
    return F.when(F.col("received").isNotNull(), value)


def _round_to_cents(total: Column) -> Column:
    # Stay one digit below the maximum decimal precision so the difference of two totals is exact.
    return coalesce_zero(total).cast("decimal(37,2)")


def _get_unbilled_order_lines(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Return the lines of orders that no bill references, with long descriptions hashed."""
    # A shuffle hash join holds an even share of the distinct keys per task, far less data than sorting the lines.
    billed_keys = (
        drop_null_order_keys(bills)
        .select(*ORDER_KEY)
        .distinct()
        .withColumn("is_billed", F.lit(True))
        .hint("shuffle_hash")
    )
    # Avoid an anti-join: Spark would push it below the hashing step and shuffle the long descriptions.
    flagged_lines = skew_join(
        _hash_long_descriptions(drop_null_order_keys(lines)),
        billed_keys,
        ORDER_KEY,
        "left",
    )
    return flagged_lines.filter(F.col("is_billed").isNull()).drop("is_billed")


def reconcile_orders(
    ledger: DataFrame, lines: DataFrame, status: str | None = None, **extra_aggs: Column
) -> DataFrame:
    """Return the received amount, billed amount and `status` per order and supplier with lines or bills.

    `extra_aggs` are additional aggregates over the `build_order_entries` rows, computed in the same pass.
    If `status` is given, only orders with that status are returned. `not_invoiced` depends only on the
    bills, so requesting it skips deduplicating and aggregating the lines of billed orders.
    """
    bills = get_current_bills(ledger)
    if status == NOT_INVOICED:
        bills, lines = bills.limit(0), _get_unbilled_order_lines(lines, bills)
    orders = reconcile_bills(bills, lines, **extra_aggs)
    return orders.filter(F.col("status") == status) if status else orders


def reconcile_bills(
    bills: DataFrame, lines: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Reconcile orders as in `reconcile_orders`, using precomputed current bills."""
    orders = (
        build_order_entries(bills, lines)
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("order_date").alias("order_date"),
            F.max("last_receipt_date").alias("receipt_date"),
            _round_to_cents(F.sum("received")).alias("received"),
            _round_to_cents(F.sum("billed")).alias("billed"),
            F.count("received").alias("line_count"),
            F.count("billed").alias("bill_count"),
            *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
        )
    )
    variance = F.col("received") - F.col("billed")
    status = (
        F.when(F.col("bill_count") == 0, NOT_INVOICED)
        .when(F.col("line_count") == 0, "no_order")
        .when(variance < 0, "over_billed")
        .when(variance > 0, "under_billed")
        .otherwise("matched")
    )
    return orders.select(
        *ORDER_KEY,
        "order_date",
        "receipt_date",
        F.col("received").cast(CENTS_TOTAL).alias("received_amount"),
        F.col("billed").cast(CENTS_TOTAL).alias("billed_amount"),
        "bill_count",
        variance.cast(CENTS_TOTAL).alias("variance"),
        status.alias("status"),
        *extra_aggs,
    )


def compute_month_end_accruals(
    ledger: DataFrame, lines: DataFrame, year: int
) -> DataFrame:
    """Count orders with unbilled receipts and sum the accrued amount, per supplier and month end of `year`."""
    entry_date = F.coalesce("last_receipt_date", "transaction_date")
    month = F.when(F.year(entry_date) < year, 1).when(
        F.year(entry_date) == year, F.month(entry_date)
    )
    monthly_totals = (
        build_order_entries(get_current_bills(ledger), lines)
        .filter(month.isNotNull())
        .groupBy(*ORDER_KEY, month.alias("month"))
        .agg(F.sum("received").alias("received"), F.sum("billed").alias("billed"))
    )
    # Each order has at most twelve monthly rows, and its balance carries forward until the next one.
    order_window = Window.partitionBy(*ORDER_KEY).orderBy("month")
    balances = monthly_totals.select(
        "supplier_id",
        (
            _round_to_cents(F.sum("received").over(order_window))
            - _round_to_cents(F.sum("billed").over(order_window))
        ).alias("excess"),
        F.sequence(
            "month", F.lead("month", default=_MONTHS + 1).over(order_window) - 1
        ).alias("months"),
    )
    month_end = F.last_day(F.add_months(F.lit(date(year, 1, 1)), F.col("month") - 1))
    return (
        balances.filter(F.col("excess") > 0)
        .withColumn("month", F.explode("months"))
        .groupBy(month_end.alias("month_end"), "supplier_id")
        .agg(
            F.count("*").alias("open_orders"),
            F.sum("excess").cast(CENTS_TOTAL).alias("accrued_amount"),
        )
    )


def build_supplier_scorecard(orders: DataFrame) -> DataFrame:
    """Compute totals and median variance of billed orders per supplier, ranked by over-billed amount."""
    is_billed = F.col("status").isin(*BILLED_STATUSES)
    billed_orders = checkpoint(
        orders.filter(is_billed).select("supplier_id", "received_amount", "variance")
    )
    is_over_billed = F.col("variance") < 0
    totals = billed_orders.groupBy("supplier_id").agg(
        F.count("*").alias("order_count"),
        F.count_if(is_over_billed).alias("over_billed_orders"),
        F.sum("received_amount").alias("received_total"),
        F.sum("variance").alias("net_variance"),
        coalesce_zero(F.sum(F.when(is_over_billed, -F.col("variance")))).alias(
            "over_billed_amount"
        ),
    )
    ranked, medians = run_concurrently(
        orders.sparkSession,
        lambda: with_rank(totals, "over_billed_amount", "over_billing_rank"),
        lambda: lower_median(billed_orders, ["supplier_id"], "variance"),
    )
    median = F.col("median").alias("median_variance")
    return ranked.join(medians, "supplier_id").select(
        *totals.columns, median, "over_billing_rank"
    )


@job
def order_reconciliation(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> DataFrame:
    """Reconcile at order level, including uninvoiced orders and bills for unknown orders."""
    return reconcile_orders(
        read_input(spark, data_dir, "invoice_ledger"),
        read_input(spark, data_dir, "po_lines"),
        status,
    )


@job
def uninvoiced_receipts(
    spark: SparkSession, data_dir: str, year: int = FISCAL_YEAR
) -> DataFrame:
    """Compute month-end accruals per supplier for goods received but not yet invoiced."""
    ledger = read_input(spark, data_dir, "invoice_ledger")
    lines = read_input(spark, data_dir, "po_lines")
    return compute_month_end_accruals(ledger, lines, year)


@job
def supplier_variance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by the amount billed in excess of goods received."""
    return build_supplier_scorecard(order_reconciliation(spark, data_dir))


@job
def largest_overbillings(
    spark: SparkSession, data_dir: str, per_month: int = 10
) -> DataFrame:
    """List each month's most over-billed orders for review."""
    over_billed = (
        order_reconciliation(spark, data_dir)
        .filter((F.col("status") == "over_billed") & F.col("order_date").isNotNull())
        .withColumn("order_month", month_start("order_date"))
    )
    top_orders = top_per_group(
        over_billed, ["order_month"], ["variance", *ORDER_KEY], per_month
    )
    return top_orders.select(
        "order_month",
        "place",
        *ORDER_KEY,
        "received_amount",
        "billed_amount",
        "variance",
    )
