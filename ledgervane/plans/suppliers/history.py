"""Track supplier changes across exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgervane.functions.postal import zip5_or_null
from ledgervane.operators.joins import as_of_join, skew_join
from ledgervane.operators.ranking import greatest_per_group
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.ledger import TRANSACTION_ID, get_current_invoices
from ledgervane.plans.suppliers.zips import POSTAL_CODE
from ledgervane.sinks.tables import CHANGE_KIND, DELETE
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.inputs import read_input

TRACKED_COLUMNS = ["suppliername", "paymentdays", POSTAL_CODE]


def deduplicate_suppliers(suppliers: DataFrame) -> DataFrame:
    """Return the tracked columns for each supplier id, keeping the row with the greatest postal code."""
    valid_suppliers = suppliers.filter(F.col("supplierid").isNotNull()).select(
        "supplierid", *TRACKED_COLUMNS
    )
    return greatest_per_group(valid_suppliers, ["supplierid"], [POSTAL_CODE])


def supplier_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes from `old` to `new`. Both must have one row per supplier."""
    before, after = F.col("before"), F.col("after")
    joined = old.select("supplierid", F.struct(*TRACKED_COLUMNS).alias("before")).join(
        new.select("supplierid", F.struct(*TRACKED_COLUMNS).alias("after")),
        "supplierid",
        "full",
    )
    change_kind = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), DELETE)
        .otherwise("update")
    )
    values = [F.coalesce(after, before)[name].alias(name) for name in TRACKED_COLUMNS]
    return joined.filter(~before.eqNullSafe(after)).select(
        "supplierid", change_kind.alias(CHANGE_KIND), *values
    )


def build_zip_history(exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each supplier's ZIP. `valid_to` is exclusive, and null for the current row."""
    zip_per_export = (
        exports.filter(F.col("supplierid").isNotNull())
        .groupBy(
            F.col("supplierid").alias("supplier_id"),
            F.col("export_date").alias("valid_from"),
        )
        .agg(F.max(zip5_or_null(POSTAL_CODE)).alias("zip"))
    )
    # After aggregation a supplier has one row per export, which bounds the window partition size.
    supplier_window = Window.partitionBy("supplier_id").orderBy("valid_from")
    is_new_period = (
        ~F.lag(F.struct("zip")).over(supplier_window).eqNullSafe(F.struct("zip"))
    )
    return (
        zip_per_export.withColumn("starts_run", is_new_period)
        .filter("starts_run")
        .select(
            "supplier_id",
            "zip",
            "valid_from",
            F.lead("valid_from").over(supplier_window).alias("valid_to"),
        )
    )


def with_zip_at_date(invoices: DataFrame, zip_history: DataFrame) -> DataFrame:
    """Add the supplier's ZIP as of the invoice date (`zip_at_date`), its `latest_zip`, and a `moved_since` flag."""
    zip_versions = zip_history.select(
        "supplier_id", "valid_from", F.col("zip").alias("zip_at_date")
    )
    latest_zips = zip_history.filter(F.col("valid_to").isNull()).select(
        "supplier_id", F.col("zip").alias("latest_zip")
    )
    enriched = as_of_join(
        invoices, zip_versions, "supplier_id", "transaction_date", since="valid_from"
    ).drop("valid_from")
    has_moved = F.coalesce(F.col("zip_at_date") != F.col("latest_zip"), F.lit(False))
    return skew_join(enriched, latest_zips, ["supplier_id"], "left").withColumn(
        "moved_since", has_moved
    )


@job
def sync_suppliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync `synced_suppliers` with the supplier master, and return the applied changes.

    On the first run, the table is initialized from the latest export.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("synced_suppliers")
    if not table.exists():
        exports = read_input(spark, data_dir, "supplier_exports")
        last_export = exports.filter(
            F.col("export_date") == exports.select(F.max("export_date")).scalar()
        )
        table.replace(deduplicate_suppliers(last_export))
    current_suppliers = deduplicate_suppliers(
        read_input(spark, data_dir, "supplier_master")
    )
    changes = warehouse.table("supplier_changes").replace(
        supplier_changes(table.read(), current_suppliers)
    )
    table.merge(changes, ["supplierid"])
    return changes


@job
def supplier_zip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each supplier's ZIP history from the periodic supplier exports."""
    return build_zip_history(read_input(spark, data_dir, "supplier_exports"))


@job
def invoice_zip_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the supplier's ZIP as of each invoice date, and flag invoices where the latest ZIP differs."""
    invoices = get_current_invoices(read_input(spark, data_dir, "invoice_ledger"))
    invoice_dates = invoices.select(TRANSACTION_ID, "supplier_id", "transaction_date")
    return with_zip_at_date(invoice_dates, supplier_zip_history(spark, data_dir))
