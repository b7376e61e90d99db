"""Incrementally build the final invoice weather table from a stream of weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgervane.operators.joins import build_range_filter, skew_join
from ledgervane.plans.weather.invoices import (
    explode_supplier_rows,
    join_supplier_locations,
)
from ledgervane.plans.weather.readings import extract_reported_highs
from ledgervane.sinks.tables import StoredTable
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.streaming.runner import append_idempotently, start_stream


def _get_pending_invoices_table(warehouse: Warehouse) -> StoredTable:
    """Return the pending invoices table, clustered by date so a micro-batch reads only the dates it covers."""
    return warehouse.table("invoices_awaiting_weather", cluster_by="wx_date")


def store_pending_invoices(
    reconciled_df: DataFrame, locations_df: DataFrame, warehouse: Warehouse
) -> None:
    """Store each reconciled invoice with its weather station to avoid repeating the lookup per micro-batch."""
    _get_pending_invoices_table(warehouse).replace(
        join_supplier_locations(reconciled_df, locations_df)
    )


def follow_invoice_weather(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Join incoming readings to pending invoices on station and date, appending to `live_invoice_weather`."""
    pending_df = _get_pending_invoices_table(warehouse).read()
    target_table = warehouse.table("live_invoice_weather")

    def write_batch(highs_df: DataFrame, batch_id: int) -> None:
        # Join here rather than in the streaming plan so adaptive query execution can split skewed (station, date) keys.
        in_range_df = pending_df.filter(build_range_filter(highs_df, "wx_date"))
        append_idempotently(
            target_table,
            explode_supplier_rows(
                skew_join(in_range_df, highs_df, ["station_id", "wx_date"])
            ),
            batch_id,
        )

    return start_stream(
        extract_reported_highs(readings),
        warehouse,
        "invoice_weather",
        write_batch,
        every,
    )
