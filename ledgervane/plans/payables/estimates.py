"""Approximate aggregates using mergeable sketches, which bound the shuffle size per task and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.times import month_start
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.reconciliation import read_reconciled_ledger
from ledgervane.schemas import CENTS
from ledgervane.sources.inputs import read_input

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Gives distinct counts a 0.8% standard error with a 16 kB sketch.
_HLL_BUCKET_BITS = 14
# Keeps the normalized rank error within 0.04% at 99% confidence with a 200 kB sketch.
_KLL_SIZE = 8_192

_DISTINCT_COUNT_COLUMNS = {
    "order_count": "purchase_order_id",
    "supplier_count": "supplier_id",
    "item_count": "stock_item_id",
}


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Count lines exactly and estimate distinct orders, suppliers and items, per order month and overall (`all`)."""
    monthly_sketches = (
        lines.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            *[
                F.hll_sketch_agg(column, _HLL_BUCKET_BITS).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ],
        )
    )
    periods = F.array(
        F.format_string("%04d-%02d", F.year("month"), F.month("month")), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("order_period", F.explode(periods))
        .groupBy("order_period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ],
        )
    )


def estimate_variance_quantiles(reconciled: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of `invoiced_vs_quoted`. Each is a value observed in that month."""
    # The sketch stores integer cents exactly, whereas `percentile_approx` converts to doubles.
    cents = (F.col("invoiced_vs_quoted") * 100).cast("bigint")
    ranks = F.lit([percentile / 100 for percentile in PERCENTILES])
    return (
        reconciled.filter(F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias("invoice_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
        .select(
            "invoice_month",
            "row_count",
            F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks)),
        )
        .select(
            "invoice_month",
            F.get(F.lit(list(PERCENTILES)), "pos").alias("pct"),
            "row_count",
            (F.col("col").cast("decimal(19,0)") / 100)
            .cast(CENTS)
            .alias("quantile_value"),
        )
    )


@job
def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct orders, suppliers and items per month and over all time."""
    return estimate_distinct_counts(read_input(spark, data_dir, "po_lines"))


@job
def approx_variance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of invoice variances for setting review thresholds."""
    return estimate_variance_quantiles(read_reconciled_ledger(spark, data_dir))
