"""Reconcile each invoice against the value of the goods received on its purchase order.

The result is equivalent to joining every ledger row to every line of its order and then grouping:
each invoice is compared with the full order total, which is counted twice if the invoice was loaded
twice. To avoid the join fan-out, both sides are pre-aggregated and the order total is multiplied by
the number of copies. See `ledgervane.plans.payables.orders` for the view without double counting.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.money import cast_decimal_or_fail, line_amount
from ledgervane.functions.numbers import coalesce_zero
from ledgervane.functions.times import timestamp_ntz_lit
from ledgervane.operators.joins import build_range_filter, skew_join
from ledgervane.operators.ranking import preview
from ledgervane.period import BOOKS_CLOSED_AT, LAST_QUARTER_START
from ledgervane.plans.catalog import job
from ledgervane.plans.loads.invoices import store_invoices
from ledgervane.plans.loads.orders import store_order_lines
from ledgervane.schemas import CENTS
from ledgervane.session import checkpoint, run_concurrently
from ledgervane.sinks.tables import CHANGE_KIND, StoredTable
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.inputs import read_input

ORDER_KEY = ["purchase_order_id", "supplier_id"]
TRANSACTION_KEY = [
    "supplier_transaction_id",
    "supplier_id",
    "purchase_order_id",
    "transaction_date",
]
INVOICE_GROUP_KEY = [*TRANSACTION_KEY, "exact_amount"]


def drop_null_order_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null purchase order id or supplier id."""
    return df.filter(
        F.col("purchase_order_id").isNotNull() & F.col("supplier_id").isNotNull()
    )


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Compute `order_total` for each order, using a line's stored `po_amount` where available."""
    amount = (
        F.coalesce("po_amount", line_amount())
        if "po_amount" in lines.columns
        else line_amount()
    )
    return (
        drop_null_order_keys(lines)
        .groupBy(*ORDER_KEY)
        .agg(F.sum(amount).alias("order_total"))
    )


def group_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Return one row per distinct invoice, with its row count in `copies`."""
    grouped = drop_null_order_keys(invoices).groupBy(
        *TRANSACTION_KEY, F.col("amount_excluding_tax").alias("exact_amount")
    )
    return grouped.agg(F.count("*").alias("copies"))


def compare_to_order_totals(
    invoice_groups: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Compare invoice groups with their order totals, keeping `exact_amount` as part of the unique key."""
    total = F.col("po_total_amount")
    amount = F.col("exact_amount")
    return (
        skew_join(invoice_groups, order_totals, ORDER_KEY)
        .select(
            *INVOICE_GROUP_KEY,
            cast_decimal_or_fail(F.col("order_total") * F.col("copies"), CENTS).alias(
                "po_total_amount"
            ),
        )
        .withColumn("amount_excluding_tax", cast_decimal_or_fail(amount, CENTS))
        .withColumn(
            "invoiced_vs_quoted",
            cast_decimal_or_fail(total - coalesce_zero(amount), CENTS),
        )
    )


def reconcile(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per distinct invoice with order lines. A negative `invoiced_vs_quoted` means over-billing."""
    return compare_to_order_totals(
        group_duplicate_invoices(invoices), compute_order_totals(lines)
    ).drop("exact_amount")


def read_reconciled_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(
        read_input(spark, data_dir, "invoice_ledger"),
        read_input(spark, data_dir, "po_lines"),
    )


def _get_last_load_time(df: DataFrame) -> str | None:
    return df.agg(F.max("loaded_at").cast("string")).first()[0]


def _get_orders_loaded_since(df: DataFrame, watermark: str | None) -> DataFrame:
    recent = (
        df.filter(F.col("loaded_at") >= F.lit(watermark).cast("timestamp_ntz"))
        if watermark
        else df
    )
    return recent.select(*ORDER_KEY)


def refresh(snapshot: StoredTable, ledger: DataFrame, lines: DataFrame) -> None:
    """Incrementally refresh `snapshot`, recomputing only the orders with rows loaded since its last write.

    The snapshot stores each source table's latest `loaded_at` as a watermark. Rows at the watermark are
    reprocessed, since more may have arrived with the same timestamp; recomputing an order is idempotent.
    The snapshot is clustered by `purchase_order_id`, and all three tables are pruned to the affected id ranges.
    """
    target = snapshot.noting(
        ledger_read_until=_get_last_load_time(ledger),
        lines_read_until=_get_last_load_time(lines),
    )
    if not snapshot.exists():
        target.replace(
            compare_to_order_totals(
                group_duplicate_invoices(ledger), compute_order_totals(lines)
            )
        )
        return

    newly_billed = _get_orders_loaded_since(ledger, snapshot.note("ledger_read_until"))
    newly_received = _get_orders_loaded_since(lines, snapshot.note("lines_read_until"))
    affected_orders = checkpoint(
        drop_null_order_keys(newly_billed.union(newly_received)).distinct()
    )
    range_filter = build_range_filter(affected_orders, "purchase_order_id")
    ledger, lines = (
        skew_join(df.filter(range_filter), affected_orders, ORDER_KEY, "left_semi")
        for df in (ledger, lines)
    )
    existing = snapshot.lookup(affected_orders, ORDER_KEY).select(
        *INVOICE_GROUP_KEY, F.col("po_total_amount").alias("earlier_total")
    )
    recomputed = compare_to_order_totals(
        group_duplicate_invoices(ledger), compute_order_totals(lines)
    )
    changes = (
        skew_join(recomputed, existing, INVOICE_GROUP_KEY, "left", nulls_match=True)
        .filter(~F.col("po_total_amount").eqNullSafe(F.col("earlier_total")))
        .withColumn(
            CHANGE_KIND,
            F.when(F.col("earlier_total").isNull(), "new").otherwise("changed"),
        )
    )
    target.merge(changes, INVOICE_GROUP_KEY)


def get_top_invoices_by_order_id(reconciled: DataFrame) -> DataFrame:
    """Return the ten reconciled invoices with the largest purchase order ids by absolute value."""
    amount_columns = ["po_total_amount", "amount_excluding_tax", "invoiced_vs_quoted"]
    selected = reconciled.select(
        "supplier_transaction_id",
        "purchase_order_id",
        *amount_columns,
        "transaction_date",
    )
    return preview(
        selected,
        F.abs(F.col("purchase_order_id").cast("decimal(19,0)")).desc_nulls_last(),
    )


@job
def reconcile_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each invoice with the value of the goods received on its order, and store the result."""
    return (
        Warehouse(spark, output_dir)
        .table("reconciliation")
        .replace(read_reconciled_ledger(spark, data_dir))
    )


@job
def reconcile_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Ingest the landed invoice XML and monthly order files, reconcile them, and store the result."""
    warehouse = Warehouse(spark, output_dir)
    invoice_files, order_files = (
        read_input(spark, data_dir, table) for table in ("invoice_files", "po_files")
    )
    invoices, lines = run_concurrently(
        spark,
        lambda: store_invoices(invoice_files, warehouse, now),
        lambda: store_order_lines(order_files, warehouse, now, valued=True),
    )
    return warehouse.table("reconciliation").replace(reconcile(invoices, lines))


@job
def refresh_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_at: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Incrementally refresh the stored reconciliation, and mark each row as `new`, `changed` or `same`.

    If no snapshot exists yet, a baseline is first built from the rows loaded before `baseline_at`.
    """
    snapshot = Warehouse(spark, output_dir).table(
        "refreshed_reconciliation", cluster_by="purchase_order_id"
    )
    ledger = read_input(spark, data_dir, "invoice_ledger")
    lines = read_input(spark, data_dir, "po_lines")
    if not snapshot.exists():
        in_baseline = F.col("loaded_at") < timestamp_ntz_lit(baseline_at)
        refresh(snapshot, ledger.filter(in_baseline), lines.filter(in_baseline))
    refresh(snapshot, ledger, lines)
    return (
        snapshot.read(with_change_kind=True)
        .drop("exact_amount")
        .fillna({CHANGE_KIND: "same"})
    )


@job
def reconciliation_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten reconciled invoices with the largest purchase order ids by absolute value."""
    return get_top_invoices_by_order_id(read_reconciled_ledger(spark, data_dir))
