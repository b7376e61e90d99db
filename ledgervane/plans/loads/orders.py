"""Load purchase order lines from monthly CSV files: permissive and strict loads, plus data quality checks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgervane.functions.money import cast_decimal_or_fail, line_amount
from ledgervane.functions.numbers import coalesce_zero
from ledgervane.operators.joins import skew_join
from ledgervane.operators.ranking import top_per_group
from ledgervane.period import BOOKS_CLOSED_AT
from ledgervane.plans.catalog import job
from ledgervane.plans.loads.audit import ORDERS_TARGET, log_attempts, read_warehouse_log
from ledgervane.plans.loads.staging import read_landed_files, filter_monthly_order_files
from ledgervane.schemas import CENTS, CENTS_TOTAL, ORDER_LINE_COLUMNS, get_column_names
from ledgervane.session import run_concurrently
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.delimited import (
    CSV,
    parsed_once,
    read_validated_records,
    read_headers,
    split_valid_and_rejected,
)
from ledgervane.sources.inputs import read_input
from ledgervane.sources.landing import (
    VERSION_KEY,
    get_latest_listings,
    filter_to_versions,
)
from ledgervane.sources.records import ParsedFiles

LOADED_COLUMNS = ["file_path", *get_column_names(ORDER_LINE_COLUMNS)]


def with_po_amount(order_lines: DataFrame) -> DataFrame:
    """Add `po_amount`, the value of the goods received on each line."""
    return order_lines.withColumn(
        "po_amount", cast_decimal_or_fail(line_amount(), CENTS)
    )


@contextmanager
def parsed_order_files(order_files: DataFrame) -> Iterator[ParsedFiles]:
    """Parse the latest version of each order file once."""
    with parsed_once(
        get_latest_listings(order_files), CSV, ORDER_LINE_COLUMNS
    ) as parsed:
        yield parsed._replace(
            rows=parsed.rows.select(
                "file_path", "record_no", "typed.*", "extra_columns"
            )
        )


def store_order_lines(
    files: DataFrame, warehouse: Warehouse, now: datetime, valued: bool = False
) -> DataFrame:
    """Overwrite `order_lines` and the `rejected_order_records` quarantine table, then append to the load log.

    The log is written last, so it never references a file whose rows have not been stored.
    """
    with parsed_order_files(filter_monthly_order_files(files)) as parsed:
        order_lines, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("order_lines").replace(
                with_po_amount(parsed.rows) if valued else parsed.rows
            ),
            lambda: warehouse.table("rejected_order_records").replace(parsed.rejects),
        )
        log_attempts(warehouse, ORDERS_TARGET, parsed.versions, now)
    return order_lines


@job
def load_po_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    now: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Load all monthly files into one table, matching columns by name and quarantining invalid records."""
    order_lines = store_order_lines(
        read_landed_files(spark, data_dir, "po_files", landing_dir),
        Warehouse(spark, output_dir),
        now,
    )
    return order_lines.select(*LOADED_COLUMNS)


@job
def po_load_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    now: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Load the monthly files and return the load history with parsed, loaded and rejected counts per file."""
    warehouse = Warehouse(spark, output_dir)
    store_order_lines(
        read_landed_files(spark, data_dir, "po_files", landing_dir), warehouse, now
    )
    history = read_warehouse_log(warehouse).filter(
        F.col("target_table") == ORDERS_TARGET
    )
    count_columns = (
        (F.col("rows_loaded") + F.col("error_count")).alias("rows_parsed"),
        "rows_loaded",
        "error_count",
    )
    return history.select(
        "file_name",
        "file_modified_at",
        "file_size",
        *count_columns,
        "load_status",
        "last_load_time",
    )


@job
def po_rejected_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Quarantine the records that the permissive load skips, with their raw text and rejection reason."""
    files = get_latest_listings(
        filter_monthly_order_files(
            read_landed_files(spark, data_dir, "po_files", landing_dir)
        )
    )
    rejects = split_valid_and_rejected(
        read_validated_records(files, CSV, ORDER_LINE_COLUMNS)
    ).rejects
    return Warehouse(spark, output_dir).table("rejected_order_records").replace(rejects)


@job
def load_po_files_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load only fully valid monthly files. Files with any invalid record are listed in `refused_order_files`."""
    warehouse = Warehouse(spark, output_dir)
    with parsed_order_files(
        filter_monthly_order_files(
            read_landed_files(spark, data_dir, "po_files", landing_dir)
        )
    ) as parsed:
        file_errors = parsed.rejects.groupBy("file_path").agg(
            F.count("*").alias("error_count"),
            F.min("record_no").alias("first_bad_record_no"),
        )
        rejected_files = warehouse.table("refused_order_files").replace(file_errors)
        order_lines = warehouse.table("order_lines").replace(
            skew_join(parsed.rows, rejected_files, ["file_path"], "left_anti")
        )
    return order_lines.select(*LOADED_COLUMNS)


@job
def po_line_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order lines to a table, then add and populate its `po_amount` column."""
    table = Warehouse(spark, output_dir).table("po_lines")
    table.replace(read_input(spark, data_dir, "po_lines"))
    table.add_column("po_amount", CENTS)
    return table.update({"po_amount": cast_decimal_or_fail(line_amount(), CENTS)})


@job
def po_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each monthly file's header differs from the expected columns."""
    headers = read_headers(
        filter_monthly_order_files(read_input(spark, data_dir, "po_files")), CSV
    )
    expected = F.lit([column.label.lower() for column in ORDER_LINE_COLUMNS])
    return top_per_group(headers, ["file_path"], [F.desc("modified_at")], 1).select(
        "file_path",
        F.size("names").alias("column_count"),
        F.array_join(F.sort_array(F.array_except(expected, "names")), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.sort_array(F.array_except("names", expected)), ",").alias(
            "extra_columns"
        ),
        (
            F.array_intersect("names", expected) != F.array_intersect(expected, "names")
        ).alias("reordered"),
    )


def find_revised_orders(order_files: DataFrame) -> DataFrame:
    """Return the orders whose line count or amount differs between a file's two latest versions."""
    latest_versions = top_per_group(
        order_files.select(*VERSION_KEY).distinct(),
        ["file_path"],
        [F.desc("modified_at")],
        2,
    )
    versions_to_compare = (
        latest_versions.withColumn(
            "versions", F.count("*").over(Window.partitionBy("file_path"))
        )
        .filter(F.col("versions") == 2)
        .select(*VERSION_KEY, (F.col("place") == 1).alias("is_new"))
    )
    parsed = split_valid_and_rejected(
        read_validated_records(
            filter_to_versions(order_files, versions_to_compare),
            CSV,
            ORDER_LINE_COLUMNS,
        )
    )
    order_totals = (
        parsed.rows.select(*VERSION_KEY, "typed.*")
        .groupBy(*VERSION_KEY, "purchase_order_id", "supplier_id")
        .agg(F.count("*").alias("lines"), F.sum(line_amount()).alias("amount"))
    )
    version_filters = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    line_counts = [
        coalesce_zero(F.sum(F.when(condition, F.col("lines")))).alias(
            f"{version}_lines"
        )
        for version, condition in version_filters.items()
    ]
    amounts = [
        coalesce_zero(F.sum(F.when(condition, F.col("amount"))))
        .cast(CENTS_TOTAL)
        .alias(f"{version}_amount")
        for version, condition in version_filters.items()
    ]
    return (
        skew_join(order_totals, versions_to_compare, VERSION_KEY)
        .groupBy("file_path", "purchase_order_id", "supplier_id")
        .agg(*line_counts, *amounts)
        .filter(
            (F.col("old_lines") != F.col("new_lines"))
            | (F.col("old_amount") != F.col("new_amount"))
        )
    )


@job
def po_file_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders changed by the latest revision of each monthly file."""
    return find_revised_orders(
        filter_monthly_order_files(read_input(spark, data_dir, "po_files"))
    )
