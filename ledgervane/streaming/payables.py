"""Maintain receipts, balances and the reconciliation from streams of order lines and transactions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgervane.functions.money import line_amount
from ledgervane.functions.times import week_start
from ledgervane.plans.payables.balances import is_open_item
from ledgervane.plans.payables.ledger import TRANSACTION_ID, VERSION_ORDER
from ledgervane.plans.payables.reconciliation import (
    INVOICE_GROUP_KEY,
    ORDER_KEY,
    TRANSACTION_KEY,
    compare_to_order_totals,
    group_duplicate_invoices,
    compute_order_totals,
)
from ledgervane.schemas import (
    CENTS_TOTAL,
    MONEY_TOTAL,
    ORDER_LINE_COLUMNS,
    get_column_names,
)
from ledgervane.session import staged
from ledgervane.sinks.tables import CHANGE_KIND, DELETE, build_replacement_changes
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.streaming.runner import append_idempotently, start_stream

_SUPPLIER_DAY_KEY = ["supplier_id", "transaction_date"]


def _deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the entire stream on `key`, assuming rows with the same key are identical.

    Streaming deduplication has no map-side step before its shuffle, so millions of copies of a row would
    all go to one task. Deduplicating within each Arrow batch first avoids that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def follow_weekly_receipts(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_weekly_receipts`: the count and amount of distinct received lines per supplier and week.

    The state store tracks each line by its SHA-256 digest.
    """
    receipts_table = warehouse.table("live_weekly_receipts")
    line_json = F.to_json(
        F.struct(*get_column_names(ORDER_LINE_COLUMNS)), {"ignoreNullFields": "true"}
    )
    received_lines = lines.filter(
        F.col("supplier_id").isNotNull() & F.col("last_receipt_date").isNotNull()
    ).select(
        F.unhex(F.sha2(line_json, 256)).alias("digest"),
        "supplier_id",
        week_start("last_receipt_date").alias("week_start"),
        line_amount().alias("amount"),
    )
    weekly_totals = (
        _deduplicate_stream(received_lines, "digest")
        .groupBy("supplier_id", "week_start")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("amount").cast(CENTS_TOTAL).alias("received_amount"),
        )
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        receipts_table.merge(batch, ["supplier_id", "week_start"])

    return start_stream(weekly_totals, warehouse, "weekly_receipts", write_batch, every)


def _to_signed_totals(items: DataFrame, sign: int) -> DataFrame:
    amount = (sign * F.col("outstanding_balance")).alias("open_amount")
    return items.select(*_SUPPLIER_DAY_KEY, F.lit(sign).alias("open_items"), amount)


def _total_aggregates() -> list[Column]:
    return [
        F.sum("open_items").alias("open_items"),
        F.sum("open_amount").cast(MONEY_TOTAL).alias("open_amount"),
    ]


def _compute_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_SUPPLIER_DAY_KEY).agg(*_total_aggregates())


def follow_open_balances(
    ledger: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_open_balances`: the amount owed to each supplier, based on each transaction's latest version.

    The state store holds the latest version of every transaction, and `live_open_items` holds the few that are
    open. `live_open_days` holds their totals per supplier and day. Each micro-batch looks up only its own
    transactions, applies the deltas to those totals, and sums the daily totals of the affected suppliers. Even
    the largest supplier therefore costs one row per day, and its other items are not reread.
    """
    balances_table = warehouse.table("live_open_balances")
    open_items_table = warehouse.table("live_open_items", cluster_by=TRANSACTION_ID)
    open_days_table = warehouse.table("live_open_days", cluster_by="supplier_id")
    version = F.struct(
        *VERSION_ORDER, *ledger.drop(TRANSACTION_ID, *VERSION_ORDER).columns
    )
    latest_transactions = (
        ledger.filter(F.col(TRANSACTION_ID).isNotNull())
        .groupBy(TRANSACTION_ID)
        .agg(F.max(version).alias("winner"))
        .select(
            TRANSACTION_ID,
            "winner.supplier_id",
            "winner.transaction_date",
            "winner.outstanding_balance",
        )
    )
    if not open_items_table.exists():
        open_items_table.create(latest_transactions.schema)
    if not open_days_table.exists():
        open_days_table.replace(
            _compute_daily_totals(_to_signed_totals(open_items_table.read(), 1))
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(batch) as updates, staged(
            open_items_table.lookup(updates, [TRANSACTION_ID])
        ) as old_items:
            new_items = updates.filter(is_open_item())
            deltas = _to_signed_totals(new_items, 1).union(
                _to_signed_totals(old_items, -1)
            )
            if open_days_table.note("batch_id") != batch_id:
                updated_totals = _compute_daily_totals(
                    open_days_table.lookup(deltas, _SUPPLIER_DAY_KEY).union(deltas)
                )
                delete_if_empty = F.when(F.col("open_items") == 0, DELETE)
                open_days_table.noting(batch_id=batch_id).merge(
                    updated_totals.withColumn(CHANGE_KIND, delete_if_empty),
                    _SUPPLIER_DAY_KEY,
                )
            affected_suppliers = deltas.select("supplier_id").distinct()
            oldest_date = F.min("transaction_date")
            days_by_supplier = open_days_table.lookup(
                affected_suppliers, ["supplier_id"]
            ).groupBy("supplier_id")
            balances = days_by_supplier.agg(
                *_total_aggregates(), oldest_date.alias("oldest_open_date")
            )
            balances_table.merge(
                build_replacement_changes(affected_suppliers, balances), ["supplier_id"]
            )
            # Write the items last: a replayed batch needs the old rows to find the suppliers that lost an item.
            open_items_table.merge(
                build_replacement_changes(old_items.select(TRANSACTION_ID), new_items),
                [TRANSACTION_ID],
            )

    return start_stream(
        latest_transactions, warehouse, "open_balances", write_batch, every
    )


def follow_reconciliation(
    ledger: DataFrame, lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_reconciliation` as invoices and their order lines arrive in any order.

    A stream-stream join would keep every raw row in state indefinitely and pair each invoice with each line.
    Instead, each micro-batch appends partial aggregates to `live_reconciliation_parts`. The affected orders are
    then reconciled again from the new and earlier partial aggregates, fetching the earlier ones in a single
    lookup with file pruning. The table has the additional key column `exact_amount`.
    """
    reconciliation_table = warehouse.table("live_reconciliation")
    partials_table = warehouse.table(
        "live_reconciliation_parts", cluster_by="purchase_order_id"
    )
    invoices = ledger.select(
        *TRANSACTION_KEY, "amount_excluding_tax", F.lit("invoice").alias("side")
    )
    receipts = lines.select(
        *ORDER_KEY,
        "received_outers",
        "expected_unit_price_per_outer",
        F.lit("line").alias("side"),
    )

    def reconcile_orders(partials: DataFrame) -> None:
        def sum_by_keys(column: str, keys: list[str]) -> DataFrame:
            return (
                partials.filter(F.col(column).isNotNull())
                .groupBy(*keys)
                .agg(F.sum(column).alias(column))
            )

        reconciliation_table.merge(
            compare_to_order_totals(
                sum_by_keys("copies", INVOICE_GROUP_KEY),
                sum_by_keys("order_total", ORDER_KEY),
            ),
            ORDER_KEY,
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        is_invoice = F.col("side") == "invoice"
        invoice_groups = group_duplicate_invoices(batch.filter(is_invoice))
        order_totals = compute_order_totals(batch.filter(~is_invoice))
        append_idempotently(
            partials_table,
            invoice_groups.unionByName(order_totals, allowMissingColumns=True),
            batch_id,
        )
        new_partials = partials_table.last_appended()
        if partials_table.has_earlier_appends():
            with staged(
                partials_table.lookup(new_partials, ORDER_KEY, skip_last_append=True)
            ) as earlier_partials:
                reconcile_orders(new_partials.unionByName(earlier_partials))
        else:
            reconcile_orders(new_partials)

    combined_stream = invoices.unionByName(receipts, allowMissingColumns=True)
    return start_stream(
        combined_stream, warehouse, "reconciliation", write_batch, every
    )
