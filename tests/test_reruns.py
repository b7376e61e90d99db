"""Test that jobs updating a stored table are idempotent and recover from an interrupted run."""

import pytest
from pyspark.sql import functions as F

from ledgervane.plans.catalog import all_jobs
from ledgervane.plans.payables.reconciliation import refresh_reconciliation
from ledgervane.plans.weather.stations import refresh_nearest_station
from tests import awkward_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    read_input_rows,
    run_reference_sql,
    stop_before_publishing,
)

# Maps each job to its change-tracking columns and their expected values after a rerun with no new data.
IDEMPOTENT_JOBS = {
    "backfill_invoice_weather": {},
    "merge_weather_metrics": {},
    "po_line_amounts": {},
    "refresh_nearest_station": {
        "previous_station_id": "station_id",
        "reassigned": "false",
    },
    "refresh_reconciliation": {"change_kind": "'same'"},
}


@pytest.mark.parametrize("name", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, awkward_dir, warehouse, name):
    first, second = (
        all_jobs()[name](spark, awkward_dir, warehouse.path) for _ in range(2)
    )
    assert_same_rows(
        second,
        first.withColumns(
            {column: F.expr(value) for column, value in IDEMPOTENT_JOBS[name].items()}
        ),
    )


def test_interrupted_refresh_reprocesses_rows_on_retry(
    spark, awkward_dir, empty_dir, warehouse
):
    refresh_reconciliation(spark, empty_dir, warehouse.path)
    with stop_before_publishing("refreshed_reconciliation"), pytest.raises(Stopped):
        refresh_reconciliation(spark, awkward_dir, warehouse.path)
    assert warehouse.table("refreshed_reconciliation").read().isEmpty()
    refreshed = refresh_reconciliation(spark, awkward_dir, warehouse.path)
    assert_same_rows(
        refreshed.drop("change_kind"),
        run_reference_sql(awkward_dir, "reconcile_invoices"),
    )


def test_station_refresh_searches_all_stations_for_new_zips(
    spark, awkward_dir, empty_dir, warehouse
):
    refresh_nearest_station(spark, empty_dir, warehouse.path)
    refreshed = refresh_nearest_station(spark, awkward_dir, warehouse.path)
    assert_same_rows(
        refreshed, run_reference_sql(awkward_dir, "refresh_nearest_station")
    )


def test_station_refresh_applies_deletes_and_coordinate_updates(
    spark, small_dir, tmp_path, warehouse
):
    refresh_nearest_station(spark, small_dir, warehouse.path)
    tables = {
        name: read_input_rows(small_dir, name)
        for name in ("supplier_master", "zip_gazetteer", "weather_stations")
    }
    del tables["supplier_master"][::2], tables["weather_stations"][::3]
    for area in tables["zip_gazetteer"][::2]:
        area["intptlong"] = -100.0
    tables["weather_stations"][0] |= {
        "latitude": "40",
        "longitude": "-100",
        "opened_on": None,
    }
    changed_dir = awkward_tables.write(tmp_path, tables)
    refreshed = refresh_nearest_station(spark, changed_dir, warehouse.path)
    assert_same_rows(
        refreshed.select("zip", "station_id", "distance_km"),
        run_reference_sql(changed_dir, "nearest_station"),
    )
