"""Test orphan invoice matching: selection of uninvoiced orders, and its scan and shuffle cost."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgervane.plans.payables.orders import NOT_INVOICED, order_reconciliation
from ledgervane.plans.payables.orphans import match_orphan_invoices
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    capture_scans,
    capture_shuffles,
)

BILLED_ORDERS = range(100, 300)
LINES_PER_ORDER = 5


def line(order_id, **overrides):
    defaults = {
        "order_date": date(2024, 3, 1),
        "received_outers": 1,
        "expected_unit_price_per_outer": Decimal(10),
    }
    return {"purchase_order_id": order_id, "supplier_id": 1} | defaults | overrides


def invoice(txn_id, order_id, amount=10, **overrides):
    defaults = {
        "transaction_type_id": 1,
        "transaction_date": date(2024, 3, 9),
        "amount_excluding_tax": Decimal(amount),
    }
    return (
        {
            "supplier_transaction_id": txn_id,
            "purchase_order_id": order_id,
            "supplier_id": 1,
        }
        | defaults
        | overrides
    )


def test_scans_ledger_once_and_shuffles_billed_lines_once(spark, as_if_large, tmp_path):
    lines = [
        line(order, purchase_order_line_id=index)
        for order in BILLED_ORDERS
        for index in range(LINES_PER_ORDER)
    ]
    lines += [
        line(1, description=text)
        for text in (None, None, "a" * 99, "a" * 99, "a" * 100)
    ]
    lines += [line(2), line(3), line(4), line(None), line(5, supplier_id=None)]
    ledger = [invoice(order, order) for order in BILLED_ORDERS]
    # Orders 2 to 4 stay uninvoiced: their invoices are superseded (2), missing an ID (3) or from another supplier (4).
    ledger += [invoice(2, 2), invoice(2, None, last_edited_when=datetime(2024, 4, 1))]
    ledger += [invoice(None, 3), invoice(4, 4, supplier_id=2)]
    ledger += [
        invoice(1, None, 31),
        invoice(1, None, 31),
        invoice(5, None, supplier_id=None),
        invoice(6, None, 50),
    ]
    for table, rows in {"po_lines": lines, "invoice_ledger": ledger}.items():
        make_df(spark, table, rows).coalesce(1).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )

    with capture_scans(spark) as scans, capture_shuffles(spark) as shuffles:
        suggestions = match_orphan_invoices(spark, str(tmp_path))
    assert_same_rows(
        suggestions,
        [
            (1, 1, 1, 1, -1),
            (2, 1, 3, 2, 0),
            (5, None, 0, None, None),
            (6, 1, 0, None, None),
        ],
    )
    assert sum(row_count > 2 * len(ledger) for _, row_count in shuffles) == 1
    assert sum("invoice_ledger" in scan for scan, _ in scans) == 1


@pytest.mark.parametrize("status", [NOT_INVOICED, "over_billed"])
def test_status_argument_matches_filtering_full_result(spark, awkward_dir, status):
    expected = (
        order_reconciliation(spark, awkward_dir)
        .filter(F.col("status") == status)
        .toArrow()
    )
    assert len(expected) > 0
    assert_same_rows(order_reconciliation(spark, awkward_dir, status), expected)


def test_long_descriptions_are_hashed_before_first_shuffle(
    spark, as_if_large, awkward_dir
):
    plan = get_final_plan(order_reconciliation(spark, awkward_dir, NOT_INVOICED))
    assert (
        "sha2("
        in plan.split("FileScan parquet [purchase_order_line_id")[0].rsplit(
            "Exchange", 1
        )[1]
    )
