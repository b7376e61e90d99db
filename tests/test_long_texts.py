"""Test that file contents reach Python workers intact, in Arrow batches that stay small regardless of file size."""

import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest

from ledgervane.plans.loads.invoices import (
    load_supplier_invoices,
    supplier_transactions_view,
)
from ledgervane.plans.loads.staging import INVOICE_SUFFIX, ORDER_WILDCARD
from ledgervane.plans.payables.ledger import upsert_landed_invoices
from ledgervane.plans.payables.reconciliation import reconcile_from_files
from ledgervane.sources.landed_bytes import BLOCK_BYTES, flat_map_rows
from ledgervane.streaming.files import follow_invoice_files
from ledgervane.streaming.runner import read_input_stream
from tests import awkward_tables
from tests.support import assert_same_rows, make_df, make_file_row, settings

BATCH_ROWS, MOST_BATCH_BYTES = 50, 64 << 10
ORDER_IDS = range(1, 21)
LONG_NUMBERS, LONG_BYTES = range(1, 161), 40 << 20


def make_export(order_id: int) -> dict:
    """Build a synthetic invoice export for `order_id`, padded with a comment. Export 1 is large enough to be split."""
    fields = {
        "SupplierTransactionID": order_id,
        "SupplierID": 7,
        "PurchaseOrderID": order_id,
        "AmountExcludingTax": 10,
    }
    record = "".join(f"<{name}>{value}</{name}>" for name, value in fields.items())
    padding = "x" * (BLOCK_BYTES if order_id == 1 else 40_000)
    return make_file_row(
        f"{order_id} {INVOICE_SUFFIX}",
        f"<root><!--{padding}--><row>{record}</row></root>",
    )


def make_long_exports() -> list[dict]:
    """Build a synthetic export for the orders in `LONG_NUMBERS`, padded to `LONG_BYTES`, and a truncated later version."""
    fields = {
        "SupplierTransactionID": "{0}",
        "SupplierID": 7,
        "PurchaseOrderID": "{0}",
        "AmountExcludingTax": 10,
    }
    record = "".join(f"<{name}>{value}</{name}>" for name, value in fields.items())
    padding = "x" * (LONG_BYTES // len(LONG_NUMBERS))
    unclosed_xml = "<root>" + "".join(
        f"<!--{padding}--><row>{record.format(order_id)}</row>"
        for order_id in LONG_NUMBERS
    )
    return [
        make_file_row(INVOICE_SUFFIX, f"{unclosed_xml}</root>"),
        make_file_row(INVOICE_SUFFIX, unclosed_xml, datetime(2024, 4, 1)),
    ]


@pytest.fixture
def exports_dir(tmp_path):
    return awkward_tables.write(
        tmp_path, {"invoice_files": [make_export(order_id) for order_id in ORDER_IDS]}
    )


@pytest.fixture
def oversized_batches(spark, monkeypatch):
    """Count the Arrow batches sent to Python workers that exceed `MOST_BATCH_BYTES`."""
    accumulator = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def count_if_oversized(batch):
        accumulator.add(batch.nbytes > MOST_BATCH_BYTES)
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}
    ):
        yield accumulator


@pytest.fixture
def oversized_tasks(spark, monkeypatch):
    """Count the tasks whose peak Python memory reaches `LONG_BYTES`, the size of a file from `make_long_exports`."""
    accumulator = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def patched_map_in_arrow(df, func, schema):
        def trace_peak_memory(batches):
            # A worker's first Arrow array imports pandas. Trigger that now to exclude it from the measurement.
            pa.array([])
            tracemalloc.start()
            try:
                yield from func(batches)
                accumulator.add(tracemalloc.get_traced_memory()[1] >= LONG_BYTES)
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, trace_peak_memory, schema)

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    return accumulator


def test_flat_map_rows_preserves_long_text_per_row(spark, as_if_large):
    texts = [
        None,
        "",
        "",
        *[
            ("a🙂\r\n\0ü " * 9_000)[:length]
            for length in (1, 1_023, 1_024, 1_025, 7_168, 50_000)
        ],
    ]
    input_rows = [*enumerate(texts)] * 2
    input_df = make_df(spark, "number int, text string", input_rows).coalesce(1)
    result_df = flat_map_rows(
        input_df,
        lambda number, text: [(number, text)],
        "seen int, text string",
        ["number"],
        long_text="text",
    )
    assert_same_rows(result_df, [(number, number, text) for number, text in input_rows])


def test_upsert_parses_exports_in_small_batches(
    spark, exports_dir, warehouse, oversized_batches
):
    merged_df = upsert_landed_invoices(spark, exports_dir, warehouse.path)
    expected = [(order_id, "inserted") for order_id in ORDER_IDS]
    assert_same_rows(
        merged_df.select("supplier_transaction_id", "merge_action"), expected
    )
    assert oversized_batches.value == 0


@pytest.mark.parametrize("job", [load_supplier_invoices, supplier_transactions_view])
def test_typed_table_and_view_parse_exports_in_small_batches(
    spark, exports_dir, oversized_batches, job
):
    assert_same_rows(
        job(spark, exports_dir).select("supplier_transaction_id"),
        [(order_id,) for order_id in ORDER_IDS],
    )
    assert oversized_batches.value == 0


def test_reconciliation_parses_exports_in_small_batches(
    spark, tmp_path, warehouse, oversized_batches
):
    header = "PurchaseOrderID,SupplierID,ReceivedOuters,ExpectedUnitPricePerOuter\n"
    orders_file = make_file_row(
        ORDER_WILDCARD.replace("*", "1"),
        header + "".join(f"{order_id},7,3,4\n" for order_id in ORDER_IDS),
    )
    tables = {
        "invoice_files": [make_export(order_id) for order_id in ORDER_IDS],
        "po_files": [orders_file],
    }
    reconciled_df = reconcile_from_files(
        spark, awkward_tables.write(tmp_path, tables), warehouse.path
    )
    assert_same_rows(
        reconciled_df.select("purchase_order_id", "invoiced_vs_quoted"),
        [(order_id, 2) for order_id in ORDER_IDS],
    )
    assert oversized_batches.value == 0


def test_stream_parses_exports_in_small_batches(
    spark, exports_dir, warehouse, oversized_batches
):
    follow_invoice_files(
        read_input_stream(spark, exports_dir, "invoice_files"), warehouse
    ).awaitTermination()
    stored_df = warehouse.table("live_invoices").read()
    assert_same_rows(
        stored_df.select("supplier_transaction_id"),
        [(order_id,) for order_id in ORDER_IDS],
    )
    assert oversized_batches.value == 0


def test_text_passed_as_file_has_no_stale_data_from_previous_row(spark):
    texts = ["short", "a🙂\r\n\0ü " * BLOCK_BYTES, "ü", None, "", "last"]
    input_df = make_df(spark, "number int, text string", enumerate(texts)).coalesce(1)
    result_df = flat_map_rows(
        input_df,
        lambda text, **_: [(text and text.read().decode(),)],
        "text string",
        ["number"],
        "text",
        True,
    )
    assert_same_rows(result_df, enumerate(texts))


def test_typed_table_loads_long_export_with_bounded_memory(
    spark, tmp_path, warehouse, oversized_tasks
):
    tables = {"invoice_files": make_long_exports()}
    loaded_df = load_supplier_invoices(
        spark, awkward_tables.write(tmp_path, tables), warehouse.path
    )
    assert_same_rows(loaded_df.select("supplier_transaction_id"), zip(LONG_NUMBERS))
    expected_error = (
        f"no element found: line 1, column {tables['invoice_files'][1]['size_bytes']}"
    )
    assert_same_rows(
        warehouse.table("refused_documents").read().select("error"), [(expected_error,)]
    )
    assert oversized_tasks.value == 0


def test_reconciliation_parses_long_export_with_bounded_memory(
    spark, tmp_path, warehouse, oversized_tasks
):
    header = "PurchaseOrderID,SupplierID,ReceivedOuters,ExpectedUnitPricePerOuter\n"
    orders_file = make_file_row(
        ORDER_WILDCARD.replace("*", "1"),
        header + "".join(f"{order_id},7,3,4\n" for order_id in LONG_NUMBERS),
    )
    tables = {"invoice_files": make_long_exports(), "po_files": [orders_file]}
    reconciled_df = reconcile_from_files(
        spark, awkward_tables.write(tmp_path, tables), warehouse.path
    )
    expected = [(order_id, 2) for order_id in LONG_NUMBERS]
    assert_same_rows(
        reconciled_df.select("purchase_order_id", "invoiced_vs_quoted"), expected
    )
    assert oversized_tasks.value == 0


def test_stream_parses_long_export_with_bounded_memory(
    spark, tmp_path, warehouse, oversized_tasks
):
    stream_df = read_input_stream(
        spark,
        awkward_tables.write(tmp_path, {"invoice_files": make_long_exports()}),
        "invoice_files",
    )
    follow_invoice_files(stream_df, warehouse).awaitTermination()
    assert_same_rows(
        warehouse.table("live_invoices").read().select("supplier_transaction_id"),
        zip(LONG_NUMBERS),
    )
    assert warehouse.table("live_refused_documents").read().count() == 1
    assert oversized_tasks.value == 0


@pytest.mark.parametrize(
    "section, entry",
    [
        ("<History>{}</History>", "<row>{}</row>"),
        ("<Scan>{}</Scan>", "{}"),
        ("<row><Attachment>{}</Attachment></row>", "<Page>{}</Page>"),
    ],
)
def test_reconciliation_parses_long_section_with_bounded_memory(
    spark, tmp_path, warehouse, oversized_tasks, section, entry
):
    # The export and its padding are synthetic.
    fields = {
        "SupplierTransactionID": "{0}",
        "SupplierID": 7,
        "PurchaseOrderID": "{0}",
        "AmountExcludingTax": 10,
    }
    record = (
        "<row>"
        + "".join(f"<{name}>{value}</{name}>" for name, value in fields.items())
        + "</row>"
    )
    padding = section.format(entry.format("x" * 4_096) * (LONG_BYTES // 4_096))
    header = "PurchaseOrderID,SupplierID,ReceivedOuters,ExpectedUnitPricePerOuter\n"
    tables = {
        "invoice_files": [
            make_file_row(
                INVOICE_SUFFIX,
                f"<root>{record.format(1)}{padding}{record.format(2)}</root>",
            )
        ],
        "po_files": [
            make_file_row(
                ORDER_WILDCARD.replace("*", "1"), header + "1,7,3,4\n2,7,3,5\n"
            )
        ],
    }
    reconciled_df = reconcile_from_files(
        spark, awkward_tables.write(tmp_path, tables), warehouse.path
    )
    assert_same_rows(
        reconciled_df.select("purchase_order_id", "invoiced_vs_quoted"),
        [(1, 2), (2, 5)],
    )
    assert oversized_tasks.value == 0


def test_stream_memory_stays_bounded_when_export_size_is_underreported(
    spark, tmp_path, warehouse, oversized_tasks
):
    file = make_long_exports()[0]
    file |= {
        "size_bytes": 0,
        "file_text": file["file_text"]
        .replace("<!--", "<Note>")
        .replace("-->", "</Note>"),
    }
    stream_df = read_input_stream(
        spark,
        awkward_tables.write(tmp_path, {"invoice_files": [file]}),
        "invoice_files",
    )
    follow_invoice_files(stream_df, warehouse).awaitTermination()
    assert_same_rows(
        warehouse.table("live_invoices").read().select("supplier_transaction_id"),
        zip(LONG_NUMBERS),
    )
    assert oversized_tasks.value == 0
