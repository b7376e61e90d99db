"""Check that each streaming job converges to the batch result regardless of arrival order or failure point."""

import random
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgervane.plans.loads.staging import INVOICE_SUFFIX
from ledgervane.plans.payables.reconciliation import read_reconciled_ledger
from ledgervane.plans.weather.invoices import read_supplier_stations
from ledgervane.streaming import files, payables, weather
from ledgervane.streaming.runner import read_input_stream, start_stream
from tests import plain_readers as plain
from tests.support import (
    assert_same_rows,
    make_df,
    make_file_row,
    run_reference_sql,
    stop_before_publishing,
)


@pytest.fixture
def replay(spark, awkward_dir, warehouse, tmp_path):
    """Replay input rows in random order. Each batch after the first fails once before publishing a table."""

    def run(start_query, tables, fail_before):
        num_batches = len(fail_before) + 1

        def process_available():
            streams = [
                read_input_stream(spark, str(tmp_path), table, files_per_batch=1)
                for table in tables
            ]
            start_query(*streams, warehouse).awaitTermination()

        for batch_index, failing_table in enumerate([None, *fail_before]):
            for table in tables:
                rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
                shuffled_indices = random.Random(table).sample(
                    range(len(rows)), len(rows)
                )
                input_dir = tmp_path / f"{table}.parquet"
                input_dir.mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(shuffled_indices[batch_index::num_batches]),
                    input_dir / f"{batch_index}.parquet",
                )
            if failing_table:
                with stop_before_publishing(failing_table), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    process_available()
            process_available()

    return run


def test_invoice_files_stream_matches_batch(replay, awkward_dir, warehouse):
    replay(
        files.follow_invoice_files,
        ["invoice_files"],
        fail_before=["live_invoices", "live_invoice_files"],
    )
    latest_files = plain.latest(plain.read_invoice_exports(awkward_dir))
    expected = [
        (file["file_path"], *row)
        for file in latest_files
        for row in plain.transactions([file])
    ]
    assert_same_rows(warehouse.table("live_invoices").read(), expected)
    malformed_files = [
        (file["file_path"], file["modified_at"])
        for file in plain.read_invoice_exports(awkward_dir, False)
    ]
    assert_same_rows(
        warehouse.table("live_refused_documents")
        .read()
        .select("file_path", "modified_at"),
        malformed_files,
    )


def test_stale_and_malformed_exports_are_skipped_but_empty_export_clears_invoices(
    spark, warehouse, tmp_path
):
    def ingest(*versions):
        file_rows = [
            make_file_row(INVOICE_SUFFIX, text, datetime(2024, 1, day))
            for day, text in versions
        ]
        make_df(spark, "invoice_files", file_rows).write.parquet(
            str(tmp_path / "invoice_files.parquet"), mode="append"
        )
        files.follow_invoice_files(
            read_input_stream(spark, str(tmp_path), "invoice_files"), warehouse
        ).awaitTermination()
        return warehouse.table("live_invoices").read().select("supplier_transaction_id")

    # The malformed documents are synthetic test data.
    make_export_xml = "<root><row><SupplierTransactionID>{}</SupplierTransactionID></row></root>".format
    assert_same_rows(ingest((3, make_export_xml(3))), [(3,)])
    assert_same_rows(
        ingest(
            (1, "<root>"),
            (2, make_export_xml(2)),
            (3, make_export_xml(3)),
            (5, "<root>"),
        ),
        [(3,)],
    )
    assert_same_rows(ingest((4, "<root/>")), [])
    assert warehouse.table("live_refused_documents").read().count() == 2


def test_order_files_stream_matches_batch(replay, awkward_dir, warehouse):
    replay(
        files.follow_order_files,
        ["po_files"],
        fail_before=["live_order_lines", "live_order_files"],
    )
    latest_files = plain.latest(plain.order_files(awkward_dir))
    expected = [
        (*line, plain.compute_line_amount(line))
        for line in plain.order_lines(latest_files)
    ]
    assert_same_rows(
        warehouse.table("live_order_lines").read().drop("extra_columns"), expected
    )
    rejected_records = [
        (record.text,)
        for file in latest_files
        for record in plain.parse_file_records(file)
        if record.fault()
    ]
    assert_same_rows(
        warehouse.table("live_rejected_order_records").read().select("record_text"),
        rejected_records,
    )


def test_weekly_receipts_stream_matches_batch(replay, awkward_dir, warehouse):
    replay(
        payables.follow_weekly_receipts,
        ["po_lines"],
        fail_before=["live_weekly_receipts"] * 2,
    )
    assert_same_rows(
        warehouse.table("live_weekly_receipts").read(),
        run_reference_sql(awkward_dir, "weekly_receipts"),
    )


def test_open_balances_stream_matches_batch(replay, awkward_dir, warehouse):
    replay(
        payables.follow_open_balances,
        ["invoice_ledger"],
        fail_before=["live_open_balances", "live_open_items"],
    )
    assert_same_rows(
        warehouse.table("live_open_balances").read(),
        run_reference_sql(awkward_dir, "open_balances"),
    )


def test_reconciliation_stream_matches_batch(replay, awkward_dir, warehouse):
    fail_before = ["live_reconciliation_parts", "live_reconciliation"]
    replay(payables.follow_reconciliation, ["invoice_ledger", "po_lines"], fail_before)
    actual_df = warehouse.table("live_reconciliation").read().drop("exact_amount")
    assert_same_rows(actual_df, run_reference_sql(awkward_dir, "reconcile_invoices"))


def test_reconciliation_handles_nulls_duplicates_and_compaction_before_restart(
    spark, warehouse, tmp_path
):
    tables = ["invoice_ledger", "po_lines"]

    def ingest(*rows_per_table):
        for table, rows in zip(tables, rows_per_table):
            make_df(spark, table, rows).coalesce(1).write.parquet(
                str(tmp_path / f"{table}.parquet"), mode="append"
            )
        streams = [read_input_stream(spark, str(tmp_path), table) for table in tables]
        payables.follow_reconciliation(*streams, warehouse).awaitTermination()

    order = {"purchase_order_id": 1, "supplier_id": 1}
    null_supplier_order = {"purchase_order_id": 1}
    order_line = order | {
        "received_outers": 1,
        "expected_unit_price_per_outer": Decimal(5),
    }
    ingest([null_supplier_order], [])
    ingest([order, order], [order_line, order, null_supplier_order])
    with stop_before_publishing("live_reconciliation"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        ingest([order], [order_line])
    warehouse.table("live_reconciliation_parts").compact()
    ingest()
    ingest([], [null_supplier_order])
    actual_df = warehouse.table("live_reconciliation").read().drop("exact_amount")
    assert_same_rows(actual_df, [(None, 1, 1, None, 30, None, 30)])


def test_invoice_weather_stream_matches_batch(spark, replay, awkward_dir, warehouse):
    supplier_stations_df = read_supplier_stations(spark, awkward_dir)
    weather.store_pending_invoices(
        read_reconciled_ledger(spark, awkward_dir), supplier_stations_df, warehouse
    )
    replay(
        weather.follow_invoice_weather,
        ["weather_daily"],
        fail_before=["live_invoice_weather"] * 2,
    )
    assert_same_rows(
        warehouse.table("live_invoice_weather").read(),
        run_reference_sql(awkward_dir, "invoice_weather"),
    )


def test_stateful_stream_micro_batches_run_with_aqe_enabled(replay):
    observed_batches = []

    def record_batch(batch_df, _):
        observed_batches.append(
            (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
                batch_df.count() > 0,
            )
        )

    def start_query(lines_df, warehouse):
        return start_stream(
            lines_df.groupBy("supplier_id").count(),
            warehouse,
            "counts",
            record_batch,
            every=None,
        )

    replay(start_query, ["po_lines"], fail_before=[])
    assert observed_batches == [("true", True)]
