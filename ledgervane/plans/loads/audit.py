"""The load log, which records every load attempt, and the audit reports built on it."""

from __future__ import annotations

import threading
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.times import add_years, timestamp_ntz_lit
from ledgervane.operators.columns import conform_to_schema, empty_dataframe
from ledgervane.period import BOOKS_CLOSED_AT
from ledgervane.plans.catalog import job
from ledgervane.schemas import INPUT_TABLES
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.inputs import read_input
from ledgervane.sources.records import load_status

LOG_TABLE = "load_log"

# The `target_table` value that each load writes to the log.
DOCUMENTS_TARGET = "SUPPLIER_TRANSACTIONS_RAW"
INVOICES_TARGET = "SUPPLIER_INVOICES"
ORDERS_TARGET = "PO_MONTHLY"
GAZETTEER_TARGET = "ZCTA_RAW"
SUPPLIERS_TARGET = "SUPPLIERS"

# Loads run concurrently, but a table supports only one writer at a time.
_LOG_LOCK = threading.Lock()


def log_attempts(
    warehouse: Warehouse, target: str, attempts: DataFrame, now: datetime
) -> None:
    """Append file listings with their `rows_loaded` and `error_count` to the log. Call after writing the data.

    The log's metadata tracks the last run to complete each target, so a resumed run adds no duplicate entries.
    """
    entries = attempts.withColumnsRenamed(
        {
            "file_path": "file_name",
            "modified_at": "file_modified_at",
            "size_bytes": "file_size",
        }
    ).withColumns(
        {
            "target_table": F.lit(target),
            "last_load_time": timestamp_ntz_lit(now),
            "load_status": load_status(),
        }
    )
    metrics = [
        F.count_if(F.col("load_status") != "failed").alias("files_loaded"),
        F.sum("rows_loaded").alias("rows"),
    ]
    with _LOG_LOCK:
        if not is_load_complete(warehouse, target):
            table = warehouse.table(LOG_TABLE)
            metadata = (
                table.notes()
                | warehouse.notes
                | {target: warehouse.notes.get("run_id")}
            )
            table.noting(**metadata).append(
                conform_to_schema(entries, INPUT_TABLES[LOG_TABLE]), metrics
            )


def log_failure(
    warehouse: Warehouse, target: str, attempts: DataFrame, now: datetime
) -> None:
    """Log attempts that loaded no rows. The target is not marked complete, so a resumed run retries it."""
    log_attempts(
        Warehouse(warehouse.spark, warehouse.path),
        target,
        attempts.withColumn("rows_loaded", F.lit(0)),
        now,
    )


def is_load_complete(warehouse: Warehouse, target: str) -> bool:
    """Return whether the run writing to `warehouse` has finished loading `target`."""
    return (
        "run_id" in warehouse.notes
        and warehouse.table(LOG_TABLE).note(target) == warehouse.notes["run_id"]
    )


def read_warehouse_log(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's load log, or an empty DataFrame if it does not exist yet."""
    table = warehouse.table(LOG_TABLE)
    return (
        table.read()
        if table.exists()
        else empty_dataframe(warehouse.spark, INPUT_TABLES[LOG_TABLE])
    )


def read_log(spark: SparkSession, data_dir: str, log_dir: str | None) -> DataFrame:
    """Read the load log from the output directory `log_dir` if given, otherwise from the historical input table."""
    return (
        Warehouse(spark, log_dir).table(LOG_TABLE).read()
        if log_dir
        else read_input(spark, data_dir, LOG_TABLE)
    )


def filter_past_year_loads(load_log: DataFrame, now: datetime) -> DataFrame:
    """Return attempts in the 12 months ending at `now`, bounds inclusive, with table names uppercased."""
    recent = load_log.filter(
        F.col("last_load_time").between(
            add_years(timestamp_ntz_lit(now), -1), timestamp_ntz_lit(now)
        )
    )
    return recent.withColumn("target_table", F.upper("target_table"))


def summarize_loads(load_log: DataFrame, now: datetime) -> DataFrame:
    return (
        filter_past_year_loads(load_log, now)
        .groupBy("target_table")
        .agg(
            F.count_distinct("file_name").alias("files_loaded"),
            F.sum("rows_loaded").alias("total_row_count"),
        )
    )


@job
def load_history(
    spark: SparkSession,
    data_dir: str,
    target_table: str = "po_monthly",
    now: datetime = BOOKS_CLOSED_AT,
    log_dir: str | None = None,
) -> DataFrame:
    """List the past year's file load attempts for one target table."""
    loads = filter_past_year_loads(read_log(spark, data_dir, log_dir), now)
    return loads.filter(F.col("target_table") == target_table.upper()).select(
        "file_name", "last_load_time", "rows_loaded", "error_count", "load_status"
    )


@job
def load_audit(
    spark: SparkSession,
    data_dir: str,
    now: datetime = BOOKS_CLOSED_AT,
    log_dir: str | None = None,
) -> DataFrame:
    """Count the distinct files and total rows loaded into each table over the past year."""
    return summarize_loads(read_log(spark, data_dir, log_dir), now)
