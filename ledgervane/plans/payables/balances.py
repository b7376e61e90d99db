"""Supplier balances: payables aging, statements and payment allocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.numbers import coalesce_zero
from ledgervane.operators.joins import skew_join
from ledgervane.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from ledgervane.period import BOOKS_CLOSED_ON
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.ledger import TRANSACTION_ID, current_transactions
from ledgervane.schemas import MONEY, MONEY_TOTAL
from ledgervane.sources.inputs import read_input

# Maximum days overdue (inclusive) for each aging bucket.
AGE_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}

_TRANSACTION_ORDER = ["transaction_date", TRANSACTION_ID]


def is_open_item() -> Column:
    """Return whether a transaction has a supplier ID and a non-zero outstanding balance."""
    return F.col("supplier_id").isNotNull() & (F.col("outstanding_balance") != 0)


def aging(ledger: DataFrame, suppliers: DataFrame, reporting_day: date) -> DataFrame:
    """Aggregate open items by supplier and aging bucket, using the shortest payment term (default 0 days)."""
    open_items = current_transactions(ledger, up_to="outstanding_balance").filter(
        is_open_item()
    )
    payment_terms = suppliers.groupBy(F.col("supplierid").alias("supplier_id")).agg(
        F.min("paymentdays").alias("term")
    )
    days_overdue = F.datediff(F.lit(reporting_day), "transaction_date").cast(
        "bigint"
    ) - coalesce_zero("term")
    bucket = F.when(days_overdue.isNull(), "undated")
    for name, max_days in AGE_BUCKETS.items():
        bucket = bucket.when(days_overdue <= max_days, name)
    return (
        skew_join(open_items, payment_terms, ["supplier_id"], "left")
        .groupBy("supplier_id", bucket.otherwise("over_90").alias("age_bucket"))
        .agg(
            F.count("*").alias("open_items"),
            F.sum("outstanding_balance").cast(MONEY_TOTAL).alias("open_amount"),
        )
    )


def _get_dated_entries(ledger: DataFrame) -> DataFrame:
    transactions = current_transactions(ledger, up_to="transaction_amount")
    entries = transactions.filter(
        F.col("supplier_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    return entries.select(
        TRANSACTION_ID, "supplier_id", "transaction_date", "transaction_amount"
    )


def build_supplier_statements(ledger: DataFrame) -> DataFrame:
    """Return each supplier's dated transactions with a chronological entry number and running balance."""
    statements = with_running_aggregates(
        _get_dated_entries(ledger),
        keys=["supplier_id"],
        order=_TRANSACTION_ORDER,
        entry_no=running_sum(F.lit(1)),
        running_balance=running_sum(coalesce_zero("transaction_amount")),
    )
    balance = F.col("running_balance").cast(MONEY_TOTAL)
    return statements.select(
        TRANSACTION_ID,
        "supplier_id",
        "transaction_date",
        "entry_no",
        "transaction_amount",
        balance,
    )


def allocate_credits_fifo(ledger: DataFrame) -> DataFrame:
    """Allocate each supplier's payments and credits to its charges in FIFO order.

    Separate running totals turn charges and credits into consecutive intervals. Only the charge and
    credit that cover each interval endpoint need to be paired, which avoids comparing every pair.
    """
    amount = F.col("transaction_amount")
    is_charge = F.col("is_charge")
    entries = (
        _get_dated_entries(ledger)
        .filter(amount != 0)
        .withColumn("is_charge", amount > 0)
    )
    running_totals = with_running_aggregates(
        entries,
        ["supplier_id", "is_charge"],
        _TRANSACTION_ORDER,
        end=running_sum(F.abs(amount)),
    )
    end = F.col("end")
    interval = F.struct(
        (-end).alias("earliness"),
        (end - F.abs(amount)).alias("start"),
        end,
        *_TRANSACTION_ORDER,
    )
    pairs = with_running_aggregates(
        running_totals,
        keys=["supplier_id"],
        order=["end", "is_charge"],
        charge=running_max(F.when(is_charge, interval), from_end=True),
        credit=running_max(F.when(~is_charge, interval), from_end=True),
    )
    overlap = end - F.greatest("charge.start", "credit.start")
    return pairs.filter(
        F.col("charge").isNotNull() & F.col("credit").isNotNull() & (overlap > 0)
    ).select(
        "supplier_id",
        F.col("charge")[TRANSACTION_ID].alias("charge_id"),
        F.col("credit")[TRANSACTION_ID].alias("credit_id"),
        overlap.cast(MONEY).alias("allocated_amount"),
        F.datediff("credit.transaction_date", "charge.transaction_date").alias(
            "days_to_settle"
        ),
    )


@job
def payables_aging(
    spark: SparkSession, data_dir: str, reporting_day: date = BOOKS_CLOSED_ON
) -> DataFrame:
    """Bucket each supplier's outstanding balances by days overdue."""
    suppliers = read_input(spark, data_dir, "supplier_master")
    return aging(
        read_input(spark, data_dir, "invoice_ledger"), suppliers, reporting_day
    )


@job
def supplier_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce account statements with the balance after every invoice, credit note and payment."""
    return build_supplier_statements(read_input(spark, data_dir, "invoice_ledger"))


@job
def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments and credit notes to each supplier's oldest invoices and report days to settle."""
    return allocate_credits_fifo(read_input(spark, data_dir, "invoice_ledger"))
