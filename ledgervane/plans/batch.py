"""End-to-end batch pipeline: from landed files, suppliers and weather to invoice variances with daily highs."""

from __future__ import annotations

import functools
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.times import timestamp_ntz_lit
from ledgervane.operators.columns import first_existing_column
from ledgervane.operators.ranking import preview
from ledgervane.period import BOOKS_CLOSED_AT, SECOND_HALF_START
from ledgervane.plans.catalog import job
from ledgervane.plans.loads import audit, invoices
from ledgervane.plans.loads.gazetteer import store_gazetteer, zip_areas
from ledgervane.plans.loads.orders import store_order_lines
from ledgervane.plans.loads.staging import (
    LANDING_TABLES,
    filter_invoice_exports,
    find_pending_versions,
)
from ledgervane.plans.loads.suppliers import store_supplier_copy
from ledgervane.plans.payables.reconciliation import (
    get_top_invoices_by_order_id,
    reconcile,
)
from ledgervane.plans.suppliers.zips import extract_centroids, get_supplier_positions
from ledgervane.plans.weather.invoices import (
    build_invoice_weather,
    store_invoice_weather,
    get_supplier_locations,
)
from ledgervane.plans.weather.readings import STATION_ID, extract_reported_highs
from ledgervane.plans.weather.stations import find_nearest_stations
from ledgervane.plans.weather.zip_series import store_zip_weather
from ledgervane.session import run_concurrently
from ledgervane.sinks.warehouse import Warehouse, log_rows
from ledgervane.sources.catalog_tables import find_table
from ledgervane.sources.inputs import read_input
from ledgervane.sources.landed_bytes import read_landing_folder

log = logging.getLogger(__name__)

STAGE_TABLES = (
    "invoice_documents",
    "supplier_invoices",
    "zip_areas",
    "order_lines",
    "suppliers",
    "reconciliation",
    "zip_weather",
    "invoice_weather",
)
LOAD_TABLES = ("invoice_documents", "order_lines", "zip_areas", "suppliers")

# Stages whose final step is writing the load log, mapped to their log targets.
_FINAL_LOG_TARGETS = {
    "order_lines": audit.ORDERS_TARGET,
    "suppliers": audit.SUPPLIERS_TARGET,
}


@dataclass(frozen=True)
class WeatherProvider:
    """Catalog table names for a provider's station index and daily series, plus their station ID column.

    If a table name is not set, that table is read from the input directory.
    """

    stations: str | None = None
    series: str | None = None
    station_column: str = STATION_ID

    def tables(self, spark: SparkSession, data_dir: str) -> list[DataFrame]:
        catalog_names = {
            "weather_stations": self.stations,
            "weather_daily": self.series,
        }
        dfs = [
            (
                find_table(spark, name)
                if name
                else read_input(spark, data_dir, table, declared=False)
            )
            for table, name in catalog_names.items()
        ]
        return [
            df.withColumn(STATION_ID, first_existing_column(df, [self.station_column]))
            for df in dfs
        ]


@dataclass(frozen=True)
class LoadInputs:
    """Inputs to the four loads. Accepts any DataFrames with the expected columns, such as catalog tables."""

    invoice_files: DataFrame
    order_files: DataFrame
    gazetteer_files: DataFrame
    suppliers: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        landing_dir: str | None = None,
        suppliers: DataFrame | None = None,
    ) -> LoadInputs:
        if landing_dir:
            landed_files = [read_landing_folder(spark, landing_dir)] * len(
                LANDING_TABLES
            )
        else:
            landed_files = [
                read_input(spark, data_dir, table) for table in LANDING_TABLES
            ]
        if suppliers is None:
            suppliers = read_input(spark, data_dir, "supplier_master", declared=False)
        return cls(*landed_files, suppliers)

    def landed_before(self, cutoff: datetime) -> Self:
        """Return a copy with the invoice and order files filtered to those modified before `cutoff`."""
        before_cutoff = F.col("modified_at") < timestamp_ntz_lit(cutoff)
        return replace(
            self,
            invoice_files=self.invoice_files.filter(before_cutoff),
            order_files=self.order_files.filter(before_cutoff),
        )


@dataclass(frozen=True)
class BatchInputs(LoadInputs):
    """Inputs to a full batch run: the load inputs plus weather data."""

    stations: DataFrame
    weather_series: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        landing_dir: str | None = None,
        suppliers: DataFrame | None = None,
        provider: WeatherProvider = WeatherProvider(),
    ) -> BatchInputs:
        """Read the inputs from `data_dir`, except those overridden by `landing_dir`, `suppliers` or `provider`."""
        weather_dfs = provider.tables(spark, data_dir)
        return cls(
            *vars(LoadInputs.read(spark, data_dir, landing_dir, suppliers)).values(),
            *weather_dfs,
        )


class BatchRun:
    """A resumable batch run that writes to `output_dir`.

    Every table is tagged with the run ID. Restarting with the same ID skips completed stages and
    reruns the rest. A new ID rebuilds everything except the raw documents, which are append-only.
    """

    def __init__(
        self,
        inputs: BatchInputs,
        output_dir: str | None,
        now: datetime,
        run_id: str | None = None,
    ):
        self.run_id = run_id or uuid.uuid4().hex
        self.warehouse = Warehouse(
            inputs.suppliers.sparkSession, output_dir, run_id=self.run_id
        )
        self._inputs = inputs
        self._highs = extract_reported_highs(inputs.weather_series)
        self._now = now
        log.info("Run %s writes to %s", self.run_id, self.warehouse.path)

    def load_purchases(self) -> None:
        """Run only the invoice and order line load stages."""
        self._run_stages(
            supplier_invoices=self._load_invoices, order_lines=self._load_order_lines
        )

    def complete(self) -> DataFrame:
        """Run all remaining stages and return the final table."""
        run_concurrently(
            self.warehouse.spark, self._purchasing_branch, self._weather_branch
        )
        self._run_stages(invoice_weather=self._join_weather)
        return self._read("invoice_weather")

    def _purchasing_branch(self) -> None:
        self.load_purchases()
        self._run_stages(reconciliation=self._reconcile)

    def _weather_branch(self) -> None:
        self._run_stages(zip_areas=self._load_zip_areas, suppliers=self._load_suppliers)
        self._run_stages(zip_weather=self._locate_weather)

    def _run_stages(self, **stages: Callable[[], None]) -> None:
        """Run independent stages concurrently. Each is keyed by the last table it overwrites."""
        completed = [table for table in stages if self._has_completed(table)]
        if completed:
            log.info("Run %s has already stored %s", self.run_id, ", ".join(completed))
        run_concurrently(
            self.warehouse.spark,
            *[stage for table, stage in stages.items() if table not in completed],
        )

    def _has_completed(self, table: str) -> bool:
        if table in _FINAL_LOG_TARGETS:
            return audit.is_load_complete(self.warehouse, _FINAL_LOG_TARGETS[table])
        return self.warehouse.table(table).note("run_id") == self.run_id

    def _read(self, table: str) -> DataFrame:
        return self.warehouse.table(table).read()

    def _store(self, table: str, df: DataFrame) -> DataFrame:
        return self.warehouse.table(table).replace(df)

    def _load_invoices(self) -> None:
        invoices.append_documents(self._inputs.invoice_files, self.warehouse, self._now)
        stored_df = self._store(
            "supplier_invoices", invoices.read_stored_transactions(self.warehouse)
        )
        log_rows(
            "Lowest ids in supplier_invoices",
            preview(stored_df.select(*invoices.PREVIEW_COLUMNS)),
        )

    def _load_order_lines(self) -> None:
        store_order_lines(
            self._inputs.order_files, self.warehouse, self._now, valued=True
        )

    def _load_zip_areas(self) -> None:
        _store_zip_areas(self._inputs.gazetteer_files, self.warehouse, self._now)

    def _load_suppliers(self) -> None:
        store_supplier_copy(self._inputs.suppliers, self.warehouse, self._now)

    def _reconcile(self) -> None:
        stored_df = self._store(
            "reconciliation",
            reconcile(self._read("supplier_invoices"), self._read("order_lines")),
        )
        log_rows(
            "Largest order ids in reconciliation",
            get_top_invoices_by_order_id(stored_df),
        )

    def _locate_weather(self) -> None:
        centroids = extract_centroids(
            self._read("zip_areas"), "centroid_lat", "centroid_lon"
        )
        positions = get_supplier_positions(self._read("suppliers"), centroids)
        station_map = self._store(
            "nearest_station", find_nearest_stations(positions, self._inputs.stations)
        )
        store_zip_weather(station_map, self._highs, self.warehouse)

    def _join_weather(self) -> None:
        locations = get_supplier_locations(self._read("suppliers"))
        daily_highs = self._read("zip_weather").withColumnRenamed("zip", "zip_code")
        store_invoice_weather(
            build_invoice_weather(
                self._read("reconciliation"), locations, daily_highs, by="zip_code"
            ),
            self.warehouse,
        )


def _store_zip_areas(files: DataFrame, warehouse: Warehouse, now: datetime) -> None:
    warehouse.table("zip_areas").replace(
        zip_areas(store_gazetteer(files, warehouse, now=now))
    )


def run_loads(inputs: LoadInputs, warehouse: Warehouse, now: datetime) -> None:
    """Run only the loads for `LOAD_TABLES`, recording each in the load log."""
    run_concurrently(
        warehouse.spark,
        lambda: invoices.append_documents(inputs.invoice_files, warehouse, now),
        lambda: store_order_lines(inputs.order_files, warehouse, now, valued=True),
        lambda: _store_zip_areas(inputs.gazetteer_files, warehouse, now),
        lambda: store_supplier_copy(inputs.suppliers, warehouse, now),
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    row_count = F.count("*").alias("row_count")
    counts = [
        df.agg(F.lit(name).alias("table_name"), row_count)
        for name, df in tables.items()
    ]
    return functools.reduce(DataFrame.union, counts)


def row_counts(
    warehouse: Warehouse, table_names: Sequence[str] = STAGE_TABLES
) -> DataFrame:
    """Return row counts for the given warehouse tables, defaulting to the stage tables."""
    return count_table_rows(
        {name: warehouse.table(name).read() for name in table_names}
    )


@job
def procurement_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_id: str | None = None,
    now: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Run the full batch and return the invoice variances with each day's high temperature."""
    return BatchRun(
        BatchInputs.read(spark, data_dir, landing_dir), output_dir, now, run_id
    ).complete()


@job
def restart_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Simulate a recovery: stop the batch before reconciliation, resume it, and return row counts per stage."""
    partial_run = BatchRun(BatchInputs.read(spark, data_dir), output_dir, now)
    partial_run.load_purchases()
    procurement_full_run(
        spark, data_dir, partial_run.warehouse.path, run_id=partial_run.run_id, now=now
    )
    return row_counts(partial_run.warehouse)


@job
def batch_load_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    backlog_until: datetime = SECOND_HALF_START,
    now: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Run and audit the four loads, backfilling first on the initial run, and return the full load log."""
    inputs = LoadInputs.read(spark, data_dir, landing_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.table(audit.LOG_TABLE).exists():
        run_loads(inputs.landed_before(backlog_until), warehouse, backlog_until)
    run_loads(inputs, warehouse, now)
    load_log = audit.read_warehouse_log(warehouse)
    pending = find_pending_versions(
        filter_invoice_exports(inputs.invoice_files), load_log, audit.DOCUMENTS_TARGET
    )
    log_rows(
        "Files and rows loaded in the last year", audit.summarize_loads(load_log, now)
    )
    log_rows("Invoice exports still pending", pending.groupBy("reason").count())
    log_rows("Rows stored", row_counts(warehouse, LOAD_TABLES))
    return load_log
