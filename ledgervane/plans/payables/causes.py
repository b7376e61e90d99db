"""Classify over-billing causes with a three-way match of ordered, received and billed amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.money import line_amount
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.controls import find_duplicate_invoices
from ledgervane.plans.payables.ledger import INVOICE, TRANSACTION_ID, get_current_bills
from ledgervane.plans.payables.orders import (
    is_unpriced,
    when_order_line,
    reconcile_bills,
)
from ledgervane.plans.payables.reconciliation import ORDER_KEY
from ledgervane.schemas import CENTS_TOTAL
from ledgervane.session import checkpoint
from ledgervane.sources.inputs import read_input


def classify_overbilling_causes(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each over-billed order with the first `cause` that applies.

    `double_entry`: the order is not over-billed once duplicate invoices are excluded.
    `billed_as_ordered`: the billed amount is within the ordered amount, so goods or receipts are missing.
    `unpriced_lines`: a line has no price, so the received amount is understated. Otherwise `unexplained`.
    """
    bills = checkpoint(get_current_bills(ledger))
    duplicates = find_duplicate_invoices(
        bills.filter(F.col("transaction_type_id") == INVOICE)
    )
    orders = reconcile_bills(
        bills.join(
            duplicates.select(TRANSACTION_ID, F.lit(True).alias("entered_again")),
            TRANSACTION_ID,
            "left",
        ),
        lines,
        ordered_amount=F.sum(when_order_line(line_amount("ordered_outers"))).cast(
            CENTS_TOTAL
        ),
        has_unpriced_line=F.bool_or(when_order_line(is_unpriced())),
        repeated_amount=F.round(
            F.sum(F.when(F.col("entered_again"), F.col("amount_excluding_tax"))), 2
        ),
    )
    billed_amount = F.col("billed_amount")
    cause = (
        F.when(
            billed_amount - F.col("repeated_amount") <= F.col("received_amount"),
            "double_entry",
        )
        .when(billed_amount <= F.col("ordered_amount"), "billed_as_ordered")
        .when(F.col("has_unpriced_line"), "unpriced_lines")
        .otherwise("unexplained")
    )
    over_billed = orders.filter(F.col("status") == "over_billed")
    return over_billed.select(
        *ORDER_KEY,
        "ordered_amount",
        "received_amount",
        billed_amount,
        cause.alias("cause"),
    )


@job
def overbilling_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a likely cause to each over-billed order, so only unexplained orders need manual review."""
    ledger = read_input(spark, data_dir, "invoice_ledger")
    lines = read_input(spark, data_dir, "po_lines")
    return classify_overbilling_causes(ledger, lines)
