"""Predict which orders will be over-billed.

The model has two levels. An order's risk flags (a short delivery, an unrecorded receipt, a missing
price) determine a base rate. A credibility-weighted supplier effect, based on the supplier's
history, then adjusts that rate up or down. This is the Buhlmann-Straub credibility model, with the
between-supplier variance estimated from the data. Training takes a few aggregations and no
iteration, and the supplier effects stay in a distributed DataFrame.
"""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.numbers import clamp, coalesce_zero
from ledgervane.operators.joins import skew_join
from ledgervane.period import LAST_QUARTER_START
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.orders import (
    BILLED_STATUSES,
    is_under_received,
    is_unpriced,
    when_order_line,
    reconcile_orders,
)
from ledgervane.plans.payables.reconciliation import ORDER_KEY
from ledgervane.session import checkpoint
from ledgervane.sources.inputs import read_input

log = logging.getLogger(__name__)

TRAINING_END_DATE = LAST_QUARTER_START.date()

# Risk flags that make up an order's `signs` bitmask.
_SHORT, _UNRECORDED, _UNPRICED = 1, 2, 4
_SIGN_PATTERNS = range(8)
# Prior weight, in orders. Smooths a rare pattern toward the rate of all orders with the same `_SHORT` flag.
_PRIOR_ORDERS = 5


class RiskModel(NamedTuple):
    """The base over-billing rate for each risk flag pattern, and each known supplier's `effect`."""

    base_rates: list[float]
    supplier_effects: DataFrame

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a `risk` column to `orders`, which must have `supplier_id` and `signs` columns."""
        rate = _lookup_base_rate(self.base_rates)
        risk = clamp(rate + coalesce_zero("effect") * rate * (1 - rate), 0.0, 1.0)
        with_effect = skew_join(orders, self.supplier_effects, ["supplier_id"], "left")
        return with_effect.select(*orders.columns, risk.alias("risk"))


def label_orders(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `signs` bitmask and `over_billed` label for each order with a date, lines and invoices."""
    risk_flags = (
        F.when(is_under_received(), _SHORT).otherwise(0)
        + F.when(F.col("received_outers").isNull(), _UNRECORDED).otherwise(0)
        + F.when(is_unpriced(), _UNPRICED).otherwise(0)
    )
    orders = reconcile_orders(
        ledger, lines, signs=F.bit_or(when_order_line(risk_flags))
    )
    billed = orders.filter(F.col("status").isin(*BILLED_STATUSES)).dropna(
        subset=["order_date"]
    )
    return billed.select(
        *ORDER_KEY,
        "order_date",
        (F.col("status") == "over_billed").alias("over_billed"),
        "signs",
    )


def train(orders: DataFrame) -> RiskModel:
    """Fit the model to labelled orders."""
    base_rates = _compute_base_rates(orders)
    rate = _lookup_base_rate(base_rates)
    supplier_stats = orders.groupBy("supplier_id").agg(
        F.sum(F.col("over_billed").cast("int") - rate).alias("excess"),
        F.sum(rate * (1 - rate)).alias("exposure"),
    )
    excess = F.col("excess")
    exposure = F.col("exposure")
    # With sampling noise alone, the expected squared excess equals the exposure; the rest is between-supplier variance.
    variance = max(
        supplier_stats.agg(
            F.try_divide(F.sum(excess * excess / exposure - 1), F.sum(exposure))
        ).first()[0]
        or 0.0,
        0,
    )
    effect = excess * variance / (exposure * variance + 1)
    return RiskModel(
        base_rates, supplier_stats.select("supplier_id", effect.alias("effect"))
    )


def _compute_base_rates(orders: DataFrame) -> list[float]:
    pattern_counts = orders.groupBy("signs").agg(
        F.count_if("over_billed").alias("hits"), F.count("*").alias("orders")
    )
    pattern_counts = pattern_counts.collect()

    def estimate_rate(mask: int, pattern: int, prior: float) -> float:
        matching_rows = [
            row for row in pattern_counts if row.signs & mask == pattern & mask
        ]
        positives = sum(row.hits for row in matching_rows)
        total = sum(row.orders for row in matching_rows)
        return (positives + prior * _PRIOR_ORDERS) / (total + _PRIOR_ORDERS)

    return [
        estimate_rate(
            max(_SIGN_PATTERNS),
            pattern,
            prior=estimate_rate(_SHORT, pattern, prior=0.5),
        )
        for pattern in _SIGN_PATTERNS
    ]


def _lookup_base_rate(base_rates: list[float]) -> Column:
    return F.get(F.lit(base_rates), "signs")


@job
def overbilling_risk_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAINING_END_DATE
) -> DataFrame:
    """Train on orders placed before `train_before`, and score the remaining orders for over-billing risk."""
    ledger = read_input(spark, data_dir, "invoice_ledger")
    lines = read_input(spark, data_dir, "po_lines")
    orders = checkpoint(label_orders(ledger, lines))
    is_training = F.col("order_date") < train_before
    scored = (
        train(orders.filter(is_training))
        .predict(orders.filter(~is_training))
        .select(*ORDER_KEY, "over_billed", "risk")
    )
    count, mse = scored.agg(
        F.count("*"), F.avg((F.col("risk") - F.col("over_billed").cast("int")) ** 2)
    ).first()
    log.info(
        "Mean squared error of the over-billing risk on %d later orders: %s", count, mse
    )
    return scored
