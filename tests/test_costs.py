"""Scan cost tests: a small batch with one very late row prunes the history in between, and large tables are scanned once."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgervane.plans.catalog import all_jobs
from ledgervane.plans.payables.reconciliation import (
    read_reconciled_ledger,
    refresh_reconciliation,
)
from ledgervane.plans.weather.readings import merge_weather_metrics
from ledgervane.plans.weather.stations import nearest_station
from ledgervane.streaming import payables, weather
from ledgervane.streaming.runner import read_input_stream
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    capture_scans,
    run_reference_sql,
)

HISTORY_IDS = range(800)
INCREMENTAL_IDS = [3, 798, 799]


def day(number: int) -> date:
    return date(2021, 1, 1) + timedelta(number)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append one invoice, order line or reading per ID to a table in `tmp_path`. Keys and dates increase with the ID."""

    def append_rows(table: str, row_ids, month: int) -> None:
        rows = []
        for row_id in row_ids:
            arrival_time = datetime(2024, month, 1) + timedelta(minutes=row_id)
            row = {
                "supplier_id": 1,
                "transaction_type_id": 1,
                "received_outers": 1,
                "station_id": "a",
                "tmax": 1.0,
            }
            row |= dict.fromkeys(
                ["supplier_transaction_id", "purchase_order_id"], row_id
            )
            row |= dict.fromkeys(["transaction_date", "observation_date"], day(row_id))
            row |= dict.fromkeys(
                ["outstanding_balance", "expected_unit_price_per_outer"], Decimal(month)
            )
            rows.append(
                row
                | {
                    "loaded_at": arrival_time,
                    "received_at": arrival_time,
                    "metric": "TMAX",
                    "metric_value": 2.0,
                }
            )
        make_df(spark, table, rows).coalesce(1).write.parquet(
            str(tmp_path / f"{table}.parquet"), mode="append"
        )

    return append_rows


def assert_scan_pruned(
    table: str, scans: list[tuple[str, int]], rows_per_id: int = 1
) -> None:
    """Assert that scans of `table` skip most of the history. The incremental batch touches two of its eight files."""
    assert (
        0
        < max(row_count for scan, row_count in scans if f"/{table}/" in scan)
        < 0.3 * rows_per_id * len(HISTORY_IDS)
    )


def test_reconciliation_refresh_prunes_history(
    spark, as_if_large, deliver, tmp_path, warehouse
):
    deliver("invoice_ledger", HISTORY_IDS, 1)
    deliver("po_lines", HISTORY_IDS, 1)
    refresh_reconciliation(spark, str(tmp_path), warehouse.path)
    deliver("po_lines", INCREMENTAL_IDS, 2)
    with capture_scans(spark) as scans:
        refreshed_df = refresh_reconciliation(spark, str(tmp_path), warehouse.path)
    assert_scan_pruned("refreshed_reconciliation", scans)
    assert_same_rows(
        refreshed_df.filter("change_kind = 'changed'").select("purchase_order_id"),
        zip(INCREMENTAL_IDS),
    )


def test_weather_merge_prunes_history(spark, as_if_large, deliver, tmp_path, warehouse):
    deliver("weather_daily", HISTORY_IDS, 1)
    deliver("weather_metrics", INCREMENTAL_IDS, 2)
    with capture_scans(spark) as scans:
        merged_df = merge_weather_metrics(spark, str(tmp_path), warehouse.path)
    assert_scan_pruned("daily_weather", scans)
    assert_same_rows(
        merged_df.filter("tmax = 2").select("observation_date"),
        zip(map(day, INCREMENTAL_IDS)),
    )


@pytest.mark.parametrize(
    "follow, tables, history",
    [
        (payables.follow_open_balances, ["invoice_ledger"], "live_open_items"),
        (
            payables.follow_reconciliation,
            ["invoice_ledger", "po_lines"],
            "live_reconciliation_parts",
        ),
        (
            weather.follow_invoice_weather,
            ["weather_daily"],
            "invoices_awaiting_weather",
        ),
    ],
)
def test_streams_prune_history(
    spark, as_if_large, deliver, tmp_path, warehouse, follow, tables, history
):
    def run_stream():
        follow(
            *[read_input_stream(spark, str(tmp_path), table) for table in tables],
            warehouse,
        ).awaitTermination()

    for table in {"invoice_ledger", "po_lines", *tables}:
        deliver(table, HISTORY_IDS, 1)
    supplier_stations_df = spark.sql(
        "SELECT 1L AS supplier_id, '00501' AS zip_code, 1L AS supplier_rows, 'a' AS station_id"
    )
    weather.store_pending_invoices(
        read_reconciled_ledger(spark, str(tmp_path)), supplier_stations_df, warehouse
    )
    run_stream()
    deliver(tables[-1], INCREMENTAL_IDS, 2)
    with capture_scans(spark) as scans:
        run_stream()
    assert_scan_pruned(history, scans, len(tables))


def test_reconciliation_stream_scans_existing_parts_once(
    spark, deliver, tmp_path, warehouse
):
    def run_stream():
        streams = [
            read_input_stream(spark, str(tmp_path), table)
            for table in ("invoice_ledger", "po_lines")
        ]
        payables.follow_reconciliation(*streams, warehouse).awaitTermination()

    deliver("invoice_ledger", HISTORY_IDS, 1)
    deliver("po_lines", HISTORY_IDS, 1)
    run_stream()
    existing_parts_path = warehouse.table("live_reconciliation_parts").location()
    deliver("po_lines", INCREMENTAL_IDS, 2)
    with capture_scans(spark) as scans:
        run_stream()
    assert sum(existing_parts_path in scan for scan, _ in scans) == 1


@pytest.mark.parametrize(
    "name",
    ["late_deliveries_by_weather", "overbilling_risk_model", "overbilling_causes"],
)
def test_lines_and_ledger_are_scanned_once(spark, small_dir, name):
    with capture_scans(spark) as scans:
        all_jobs()[name](spark, small_dir).collect()
    assert (
        sum("po_lines" in scan for scan, _ in scans)
        == 1
        >= sum("invoice_ledger" in scan for scan, _ in scans)
    )


def test_stored_station_map_skips_nearest_station_search(spark, small_dir, warehouse):
    warehouse.table("nearest_station").replace(nearest_station(spark, small_dir))
    with capture_scans(spark) as scans:
        result_df = all_jobs()["invoice_weather"](
            spark, small_dir, map_dir=warehouse.path
        )
    assert not any(
        "weather_stations" in scan or "zip_gazetteer" in scan for scan, _ in scans
    )
    assert_same_rows(result_df, run_reference_sql(small_dir, "invoice_weather"))


@pytest.mark.parametrize("count", [5, 50])
def test_broadcasts_only_when_station_count_per_zip_is_small(
    spark, as_if_large, small_dir, count
):
    assert (
        "Broadcast"
        in get_final_plan(all_jobs()["zip_high_interpolated"](spark, small_dir, count))
    ) == (count == 5)
