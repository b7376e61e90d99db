"""The append-only supplier transaction ledger and its current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.operators.joins import skew_join
from ledgervane.operators.ranking import greatest_per_group, preview
from ledgervane.plans.catalog import job
from ledgervane.plans.loads.invoices import (
    LINEAGE_COLUMNS,
    PREVIEW_COLUMNS,
    parsed_invoice_exports,
)
from ledgervane.plans.loads.staging import filter_invoice_exports, read_landed_files
from ledgervane.sinks.tables import CHANGE_KIND, StoredTable
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.inputs import read_input

TRANSACTION_ID = "supplier_transaction_id"

# The transaction_type_id values that count as bills; payments are type 3.
INVOICE, CREDIT_NOTE = 1, 2

# Ordering columns that determine the latest version of a transaction.
VERSION_ORDER = ["last_edited_when", "loaded_at"]


def current_transactions(ledger: DataFrame, up_to: str | None = None) -> DataFrame:
    """Return the latest row per transaction ID, by edit time and then load time. Null IDs are dropped.

    The remaining columns break ties in schema order, so Spark cannot prune them. Columns after
    `up_to`, the last one needed, cannot affect the result and are pruned explicitly.
    """
    if up_to:
        ledger = ledger.select(
            *ledger.columns[: ledger.columns.index(up_to) + 1], *VERSION_ORDER
        )
    return greatest_per_group(
        ledger.filter(F.col(TRANSACTION_ID).isNotNull()),
        [TRANSACTION_ID],
        VERSION_ORDER,
    )


def get_current_bills(
    ledger: DataFrame, type_ids: Sequence[int] = (INVOICE, CREDIT_NOTE)
) -> DataFrame:
    """Return current transactions whose type is in `type_ids`, with columns up to the net amount."""
    return current_transactions(ledger, up_to="amount_excluding_tax").filter(
        F.col("transaction_type_id").isin(*type_ids)
    )


def get_current_invoices(ledger: DataFrame) -> DataFrame:
    return get_current_bills(ledger, [INVOICE])


def upsert_transactions(target: StoredTable, incoming: DataFrame) -> None:
    """Upsert `incoming` into `target`, updating a row only if the incoming edit time is strictly later."""
    source = greatest_per_group(
        incoming.filter(F.col(TRANSACTION_ID).isNotNull()),
        [TRANSACTION_ID],
        ["last_edited_when"],
    )
    # Wrap the timestamp in a struct so a null sorts first and is distinguishable from a missing row.
    edit_time = F.struct("last_edited_when")
    existing = target.read().select(TRANSACTION_ID, edit_time.alias("stored_edit"))
    action = F.when(F.col("stored_edit").isNull(), "inserted").when(
        edit_time > F.col("stored_edit"), "updated"
    )
    changes = skew_join(source, existing, [TRANSACTION_ID], "left").withColumn(
        CHANGE_KIND, action
    )
    target.merge(changes.filter(F.col(CHANGE_KIND).isNotNull()), [TRANSACTION_ID])


@job
def latest_invoice_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the append-only ledger to the latest version of each transaction."""
    return current_transactions(read_input(spark, data_dir, "invoice_ledger"))


@job
def upsert_landed_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert landed XML transactions into `current_transactions`, initializing it from the ledger if needed."""
    target = Warehouse(spark, output_dir).table("current_transactions")
    if not target.exists():
        target.replace(latest_invoice_versions(spark, data_dir).drop("loaded_at"))
    with parsed_invoice_exports(
        filter_invoice_exports(
            read_landed_files(spark, data_dir, "invoice_files", landing_dir)
        )
    ) as parsed:
        upsert_transactions(target, parsed.rows.drop(*LINEAGE_COLUMNS))
    merged = target.read(with_change_kind=True)
    return merged.withColumn(
        "merge_action", F.coalesce(CHANGE_KIND, F.lit("kept"))
    ).drop(CHANGE_KIND)


@job
def invoice_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten loaded transactions with the lowest IDs."""
    return preview(
        read_input(spark, data_dir, "invoice_ledger").select(*PREVIEW_COLUMNS)
    )
