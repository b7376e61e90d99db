"""Test the payables business rules on edge cases and boundary values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgervane.plans.payables.balances import allocate_credits_fifo
from ledgervane.plans.payables.controls import sample_by_monetary_unit
from ledgervane.plans.payables.reconciliation import reconcile, read_reconciled_ledger
from ledgervane.plans.payables.spend import find_price_outliers
from tests.support import assert_same_rows, get_final_plan, make_df, settings

BASE_ORDER = {"purchase_order_id": 1, "supplier_id": 1}
AMOUNT_COLUMNS = ["po_total_amount", "amount_excluding_tax", "invoiced_vs_quoted"]


def money(*texts):
    return tuple(text and Decimal(text) for text in texts)


def make_po_lines_df(spark, *quantities_and_prices):
    lines = [
        {
            "purchase_order_line_id": line_id,
            "received_outers": qty,
            "expected_unit_price_per_outer": Decimal(price),
        }
        for line_id, (qty, price) in enumerate(quantities_and_prices)
    ]
    return make_df(
        spark, "po_lines", [BASE_ORDER | {"stock_item_id": 1} | line for line in lines]
    )


def make_ledger_df(spark, *ids_and_amounts):
    rows = [
        BASE_ORDER
        | {"supplier_transaction_id": txn_id, "transaction_date": date(2024, 1, txn_id)}
        | dict.fromkeys(["amount_excluding_tax", "transaction_amount"], *money(amount))
        for txn_id, amount in ids_and_amounts
    ]
    return make_df(spark, "invoice_ledger", rows)


@pytest.mark.parametrize(
    "invoices, expected",
    [
        pytest.param(
            [(1, "130")], [money("125", "130", "-5")], id="over-billing is negative"
        ),
        pytest.param(
            [(1, None)],
            [money("125", None, "125")],
            id="an unknown amount counts as zero",
        ),
        pytest.param(
            [(1, "130")] * 2,
            [money("250", "130", "120")],
            id="a repeated row faces the order twice",
        ),
        pytest.param(
            [(1, "25"), (2, "25")],
            [money("125", "25", "100")] * 2,
            id="each invoice faces the whole order",
        ),
        pytest.param(
            [(1, "0.005")],
            [money("125", "0.01", "125")],
            id="the exact amount is subtracted",
        ),
    ],
)
def test_reconciliation(spark, invoices, expected):
    reconciled = reconcile(
        make_ledger_df(spark, *invoices),
        make_po_lines_df(spark, (10, "12.50"), (None, "4")),
    )
    assert_same_rows(reconciled.select(*AMOUNT_COLUMNS), expected)


def test_line_amounts_are_rounded_to_cents_before_summing(spark):
    reconciled = reconcile(
        make_ledger_df(spark, (1, "0")),
        make_po_lines_df(spark, (1, "0.005"), (1, "0.005")),
    )
    assert_same_rows(reconciled.select("po_total_amount"), [money("0.02")])


def test_order_total_overflow_raises_only_with_matching_invoice(spark):
    lines = make_po_lines_df(spark, (10**17, "1"))
    assert reconcile(
        make_ledger_df(spark, (1, "0")).withColumn(
            "supplier_id", F.lit(2).cast("bigint")
        ),
        lines,
    ).isEmpty()
    with pytest.raises(PySparkException, match="too large"):
        reconcile(make_ledger_df(spark, (1, "0")), lines).collect()


def test_order_with_many_lines_and_invoices_avoids_join_explosion(spark):
    ids = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(300_000)))
    invoices = make_ledger_df(spark, (1, "0")).withColumn(
        "supplier_transaction_id", ids
    )
    reconciled = reconcile(
        invoices,
        make_po_lines_df(spark, (1, "0.01")).withColumn("purchase_order_line_id", ids),
    )
    assert_same_rows(reconciled.groupBy("po_total_amount").count(), [(3000, 300_000)])


def test_reconciliation_prunes_columns_and_pushes_down_filters(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = [
            line
            for line in get_final_plan(
                read_reconciled_ledger(spark, small_dir)
            ).splitlines()
            if "FileScan" in line
        ]
    assert len(scans) == 2
    for scan in scans:
        assert (
            "PushedFilters: [IsNotNull(purchase_order_id), IsNotNull(supplier_id)]"
            in scan
        )
        assert "description" not in scan and "loaded_at" not in scan


def test_monetary_unit_sampling_includes_invoice_upper_bound(spark):
    invoices = make_ledger_df(
        spark, (1, "49999.9999"), (2, "0.0001"), (3, "99999.9999"), (4, "200000.0001")
    )
    assert_same_rows(
        sample_by_monetary_unit(invoices).select("supplier_transaction_id", "hits"),
        [(2, 1), (4, 3)],
    )


@pytest.mark.parametrize(
    "prices, outliers",
    [
        pytest.param(
            ["4.9999", "5", "10", "10", "20", "20.0001"],
            ["4.9999", "20.0001"],
            id="limits are excluded",
        ),
        pytest.param(
            ["1", "1", "1", "9", "9", "9"],
            ["9"] * 3,
            id="the lower middle price counts",
        ),
        pytest.param(["1", "1", "1", "9"], [], id="four lines are too few"),
        pytest.param(["0", "0", "0", "9", "9"], [], id="the median must be positive"),
    ],
)
def test_price_outliers(spark, prices, outliers):
    actual = find_price_outliers(
        make_po_lines_df(spark, *[(1, price) for price in prices])
    )
    assert_same_rows(
        actual.select("expected_unit_price_per_outer"), map(money, outliers)
    )


def test_payments_settle_the_oldest_charges_first(spark):
    ledger = make_ledger_df(
        spark, (1, "100"), (2, "50"), (3, "-120"), (4, "-30"), (5, "-5"), (6, "10")
    )
    expected = [(1, 3, 100, 2), (2, 3, 20, 1), (2, 4, 30, 2), (6, 5, 5, -1)]
    assert_same_rows(allocate_credits_fifo(ledger).drop("supplier_id"), expected)
