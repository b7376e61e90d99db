"""Controls on current transactions: validation rules, duplicate detection and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.operators.columns import with_columns_evaluated_once
from ledgervane.operators.joins import skew_join
from ledgervane.operators.ranking import top_per_group
from ledgervane.operators.running import running_sum, with_running_aggregates
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.ledger import (
    CREDIT_NOTE,
    INVOICE,
    TRANSACTION_ID,
    get_current_invoices,
    latest_invoice_versions,
)
from ledgervane.schemas import MONEY_TOTAL
from ledgervane.session import checkpoint
from ledgervane.sources.inputs import read_input

SAMPLING_INTERVAL = 100_000


def find_rule_violations(transactions: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return one row per transaction and violated rule. A check that evaluates to null is not a violation."""
    supplier_id = F.col("supplier_id")
    transaction_date = F.col("transaction_date")
    total = F.col("transaction_amount")
    is_bill = F.col("transaction_type_id").isin(INVOICE, CREDIT_NOTE)
    rules = {
        "missing_value": supplier_id.isNull()
        | transaction_date.isNull()
        | total.isNull(),
        "unknown_supplier": supplier_id.isNotNull() & F.col("is_known").isNull(),
        "total_mismatch": is_bill
        & (F.col("amount_excluding_tax") + F.col("tax_amount") != total),
        "finalized_with_balance": F.col("is_finalized")
        & (F.col("outstanding_balance") != 0),
        "finalized_too_early": F.col("finalization_date") < transaction_date,
    }
    known_suppliers = suppliers.select(
        F.col("supplierid").alias("supplier_id"), F.lit(True).alias("is_known")
    ).distinct()
    violations = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return (
        skew_join(transactions, known_suppliers, ["supplier_id"], "left")
        .select(TRANSACTION_ID, F.explode(violations).alias("rule_name"))
        .filter(F.col("rule_name").isNotNull())
    )


def find_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices with the same supplier and normalized invoice number as an earlier invoice."""
    dedup_keys = ["supplier_id", "number_key"]
    number_key = F.upper(
        F.regexp_replace("supplier_invoice_number", "[^A-Za-z0-9]+", "")
    )
    normalized = checkpoint(
        with_columns_evaluated_once(invoices, {"number_key": number_key})
        .filter(F.col("number_key") != "")
        .select(TRANSACTION_ID, *dedup_keys, "transaction_date", "amount_excluding_tax")
    )
    originals = top_per_group(
        normalized,
        dedup_keys,
        [F.asc_nulls_last("transaction_date"), TRANSACTION_ID],
        1,
    ).select(
        *dedup_keys,
        F.col(TRANSACTION_ID).alias("original_transaction_id"),
        F.col("amount_excluding_tax").alias("original_amount"),
    )
    same_amount = F.coalesce(
        F.col("amount_excluding_tax") == F.col("original_amount"), F.lit(False)
    )
    return (
        skew_join(normalized, originals, dedup_keys)
        .filter(F.col(TRANSACTION_ID) != F.col("original_transaction_id"))
        .select(
            TRANSACTION_ID,
            *dedup_keys,
            "original_transaction_id",
            same_amount.alias("same_amount"),
        )
    )


def sample_by_monetary_unit(
    invoices: DataFrame, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Accumulate positive amounts in ID order and select the invoice at the midpoint of each `interval`."""
    amount = F.col("amount_excluding_tax")
    cumulative = F.col("cumulative_amount")

    def count_sample_points(total: Column) -> Column:
        return F.call_function(
            "div", (total * 2).cast("bigint") + interval, F.lit(2 * interval)
        )

    positive_invoices = invoices.filter(amount > 0).select(
        TRANSACTION_ID, "supplier_id", amount
    )
    return (
        with_running_aggregates(
            positive_invoices,
            keys=[],
            order=[TRANSACTION_ID],
            cumulative_amount=running_sum(amount),
        )
        .withColumn(
            "hits",
            count_sample_points(cumulative) - count_sample_points(cumulative - amount),
        )
        .filter(F.col("hits") > 0)
        .withColumn("cumulative_amount", cumulative.cast(MONEY_TOTAL))
    )


@job
def invoice_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the current supplier transactions and list each rule violation."""
    return find_rule_violations(
        latest_invoice_versions(spark, data_dir),
        read_input(spark, data_dir, "supplier_master"),
    )


@job
def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoices entered under a new transaction ID."""
    return find_duplicate_invoices(
        get_current_invoices(read_input(spark, data_dir, "invoice_ledger"))
    )


@job
def invoice_audit_sample(
    spark: SparkSession, data_dir: str, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Draw a deterministic audit sample weighted by invoice amount."""
    return sample_by_monetary_unit(
        get_current_invoices(read_input(spark, data_dir, "invoice_ledger")), interval
    )
