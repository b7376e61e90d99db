"""Suggest a purchase order for each orphan invoice (one with no purchase order ID).

An invoice's candidates are its supplier's uninvoiced orders within a date range and an amount
range. For a large supplier a range join would approach a cross join, so pairs are never
materialized. Instead, the date range is split into a few aligned blocks of days. Within each block,
orders are sorted by amount together with three probe rows per invoice: one at each bound of its
amount range, where a running count gives the number of candidates, and one at the invoice amount,
where the preceding and following orders are the block's nearest matches.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.numbers import coalesce_zero
from ledgervane.operators.joins import skew_join
from ledgervane.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.ledger import TRANSACTION_ID, get_current_invoices
from ledgervane.plans.payables.orders import NOT_INVOICED, order_reconciliation
from ledgervane.schemas import MONEY
from ledgervane.session import checkpoint, run_concurrently
from ledgervane.sources.inputs import read_input

MAX_DAYS_AFTER_ORDER = 60
TOLERANCE_PERCENT = 5

_RECEIVED = "received_amount"
_INVOICED = "amount_excluding_tax"
_BLOCK_KEY = ["supplier_id", "block_days", "block_start"]
_BLOCK_DAYS = (16, 4, 1)
# Tie-break order for entries with equal amounts, which makes both range bounds inclusive.
_RANGE_START, _ORDER, _INVOICE, _RANGE_END = range(4)
_SCALED_AMOUNT_TYPE = "decimal(38,4)"
_TILINGS_TYPE = "array<array<struct<offset:int,block_days:int>>>"


def suggest_orders(
    orphans: DataFrame,
    open_orders: DataFrame,
    max_days: int = MAX_DAYS_AFTER_ORDER,
    tolerance_percent: int = TOLERANCE_PERCENT,
) -> DataFrame:
    """Return the number of candidate orders and the best match for each orphan invoice.

    An order is a candidate if it was placed at most `max_days` before the invoice and the invoice amount
    is within `tolerance_percent` of its received amount. Candidates are ranked by closest amount, then
    latest order date, then lowest ID.
    """
    orphans, open_orders = _materialize_together(
        orphans.select(TRANSACTION_ID, "supplier_id", "transaction_date", _INVOICED),
        open_orders.select("supplier_id", "purchase_order_id", "order_date", _RECEIVED),
    )
    invoice_block_keys = (
        _explode_invoice_blocks(orphans, max_days).select(*_BLOCK_KEY).distinct()
    )
    orphans, order_blocks = run_concurrently(
        orphans.sparkSession,
        lambda: checkpoint(orphans),
        lambda: checkpoint(
            skew_join(
                _explode_order_blocks(open_orders),
                invoice_block_keys,
                _BLOCK_KEY,
                "left_semi",
            )
        ),
    )
    entries = _build_match_entries(
        _explode_invoice_blocks(orphans, max_days), order_blocks, tolerance_percent
    )
    return orphans.join(
        _select_best_candidates(entries, tolerance_percent), TRANSACTION_ID, "left"
    ).select(
        TRANSACTION_ID,
        "supplier_id",
        coalesce_zero("candidate_count").alias("candidate_count"),
        F.bitwise_not("best.id_reversed").alias("suggested_order_id"),
        F.col("best.difference").cast(MONEY).alias("amount_difference"),
    )


def _materialize_together(
    orphans: DataFrame, open_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint both DataFrames in one plan so they share the upstream ledger scan and shuffle."""
    flagged_orphans = orphans.withColumn("is_orphan", F.lit(True))
    is_orphan = F.col("is_orphan").isNotNull()
    combined = checkpoint(
        flagged_orphans.unionByName(open_orders, allowMissingColumns=True)
    )
    return combined.filter(is_orphan).select(*orphans.columns), combined.filter(
        ~is_orphan
    ).select(*open_orders.columns)


def _explode_order_blocks(open_orders: DataFrame) -> DataFrame:
    """Explode each eligible order into one row per block containing its order date."""
    epoch_day = F.unix_date("order_date")
    return (
        open_orders.filter((F.col(_RECEIVED) > 0) & epoch_day.isNotNull())
        .select("supplier_id", "purchase_order_id", "order_date", _RECEIVED)
        .withColumn("block_days", F.explode(F.lit(list(_BLOCK_DAYS))))
        .withColumn("block_start", epoch_day - F.pmod(epoch_day, "block_days"))
    )


def _explode_invoice_blocks(orphans: DataFrame, max_days: int) -> DataFrame:
    """Explode each invoice into one row per block in its date range."""
    max_block_days = _BLOCK_DAYS[0]
    first_day = F.unix_date("transaction_date") - max_days
    tilings = F.from_json(
        F.lit(
            json.dumps(
                [
                    _tile_date_range(start, max_days + 1)
                    for start in range(max_block_days)
                ]
            )
        ),
        _TILINGS_TYPE,
    )
    invoice_blocks = orphans.select(
        "*", F.inline(F.get(tilings, F.pmod(first_day, max_block_days)))
    )
    return invoice_blocks.withColumn("block_start", first_day + F.col("offset"))


def _tile_date_range(first_day: int, num_days: int) -> list[dict[str, int]]:
    """Return the fewest aligned blocks that cover `num_days` days starting at `first_day`."""
    blocks, offset = [], 0
    while offset < num_days:
        block_days = next(
            size
            for size in _BLOCK_DAYS
            if (first_day + offset) % size == 0 and offset + size <= num_days
        )
        blocks.append({"offset": offset, "block_days": block_days})
        offset += block_days
    return blocks


def _build_match_entries(
    invoice_blocks: DataFrame, order_blocks: DataFrame, tolerance_percent: int
) -> DataFrame:
    """Union the orders with three probe rows for each invoice and block whose amount ranges overlap."""
    # A candidate satisfies lower_pct * received <= 100 * invoiced <= upper_pct * received. Multiplying by
    # lower_pct * upper_pct puts order amounts and range bounds on a common scale without rounding.
    lower_pct = 100 - tolerance_percent
    upper_pct = 100 + tolerance_percent

    def build_entry(kind: int, amount_col: str, scale: int) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            (F.col(amount_col) * scale)
            .cast(_SCALED_AMOUNT_TYPE)
            .alias("scaled_amount"),
        )

    block_bounds = order_blocks.groupBy(*_BLOCK_KEY).agg(
        F.min(_RECEIVED).alias("least"), F.max(_RECEIVED).alias("most")
    )
    ranges_overlap = (F.col(_INVOICED) * 100).between(
        F.col("least") * lower_pct, F.col("most") * upper_pct
    )
    scales = {
        _RANGE_START: 100 * lower_pct,
        _INVOICE: lower_pct * upper_pct,
        _RANGE_END: 100 * upper_pct,
    }
    probes = F.array(
        *[build_entry(kind, _INVOICED, scale) for kind, scale in scales.items()]
    )
    invoices = skew_join(invoice_blocks, block_bounds, _BLOCK_KEY).filter(
        ranges_overlap
    )
    return order_blocks.select(
        "*", F.inline(F.array(build_entry(_ORDER, _RECEIVED, lower_pct * upper_pct)))
    ).unionByName(
        invoices.select(*_BLOCK_KEY, TRANSACTION_ID, _INVOICED, F.inline(probes)),
        allowMissingColumns=True,
    )


def _select_best_candidates(entries: DataFrame, tolerance_percent: int) -> DataFrame:
    """Return each invoice's `candidate_count` and `best` order, a struct that sorts higher for better matches."""
    kind, received = F.col("kind"), F.col(_RECEIVED)

    def build_rank_key(closeness: Column) -> Column:
        id_reversed = F.bitwise_not("purchase_order_id").alias("id_reversed")
        return F.when(
            kind == _ORDER,
            F.struct(closeness.alias("closeness"), "order_date", id_reversed, received),
        )

    def score_candidate(neighbour: Column) -> Column:
        difference = neighbour[_RECEIVED].cast(_SCALED_AMOUNT_TYPE) - F.col(_INVOICED)
        is_within_tolerance = (
            F.abs(difference) * 100 <= neighbour[_RECEIVED] * tolerance_percent
        )
        scored = neighbour.withField("closeness", -F.abs(difference)).withField(
            "difference", difference
        )
        return F.when((kind == _INVOICE) & is_within_tolerance, scored)

    with_neighbours = with_running_aggregates(
        entries,
        keys=_BLOCK_KEY,
        order=["scaled_amount", "kind", TRANSACTION_ID, "purchase_order_id"],
        orders_so_far=running_sum((kind == _ORDER).cast("int")),
        below=running_max(build_rank_key(received)),
        above=running_max(build_rank_key(-received), from_end=True),
    )
    sign = F.when(kind == _RANGE_END, 1).when(kind == _RANGE_START, -1)
    return (
        with_neighbours.filter(kind != _ORDER)
        .groupBy(TRANSACTION_ID)
        .agg(
            F.sum(sign * F.col("orders_so_far")).alias("candidate_count"),
            F.max(
                F.greatest(
                    score_candidate(F.col("below")), score_candidate(F.col("above"))
                )
            ).alias("best"),
        )
    )


@job
def match_orphan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an uninvoiced purchase order for each current invoice with no purchase order ID."""
    orphans = get_current_invoices(
        read_input(spark, data_dir, "invoice_ledger")
    ).filter(F.col("purchase_order_id").isNull())
    return suggest_orders(
        orphans, order_reconciliation(spark, data_dir, status=NOT_INVOICED)
    )
