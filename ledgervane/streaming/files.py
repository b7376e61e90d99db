"""Stream landing files into tables, where a corrected file replaces its previously loaded rows."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgervane.folders import Folder
from ledgervane.operators.joins import skew_join
from ledgervane.plans.loads.invoices import parsed_invoice_exports
from ledgervane.plans.loads.orders import parsed_order_files, with_po_amount
from ledgervane.plans.loads.staging import (
    filter_invoice_exports,
    filter_monthly_order_files,
)
from ledgervane.session import run_concurrently
from ledgervane.sinks.tables import StoredTable, build_replacement_changes
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.landed_bytes import read_landing_folder
from ledgervane.sources.landing import LISTING_COLUMNS, VERSION_KEY
from ledgervane.streaming.runner import start_stream

_PATH_KEY = ["file_path"]


def _filter_newer_than_stored(
    files: DataFrame, versions_table: StoredTable
) -> DataFrame:
    """Keep the listings that are newer than the version stored for their path, if any.

    Jobs write `versions_table` last. Until then, a replayed batch still counts as new and is written again.
    """
    if not versions_table.exists():
        return files
    stored_versions = versions_table.read().select(
        "file_path", F.col("modified_at").alias("stored_at")
    )
    is_newer = F.col("stored_at").isNull() | (F.col("modified_at") > F.col("stored_at"))
    return (
        skew_join(files, stored_versions, _PATH_KEY, "left")
        .filter(is_newer)
        .drop("stored_at")
    )


def follow_invoice_files(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_invoices` from each export's latest well-formed version, and quarantine malformed ones."""
    invoices_table = warehouse.table("live_invoices")
    versions_table = warehouse.table("live_invoice_files")
    rejects_table = warehouse.table("live_refused_documents")

    def write_batch(batch: DataFrame, _: int) -> None:
        # Parse stale versions too, so the rejects do not depend on arrival order.
        with parsed_invoice_exports(batch) as parsed:
            new_versions = _filter_newer_than_stored(
                parsed.versions.select(*VERSION_KEY), versions_table
            )
            new_rows = skew_join(
                parsed.rows.drop("record_no"), new_versions, _PATH_KEY, "left_semi"
            )
            run_concurrently(
                warehouse.spark,
                lambda: invoices_table.merge(
                    build_replacement_changes(
                        new_versions.select(*_PATH_KEY), new_rows
                    ),
                    _PATH_KEY,
                ),
                lambda: rejects_table.merge(parsed.rejects, VERSION_KEY),
            )
            versions_table.merge(new_versions, _PATH_KEY)

    return start_stream(
        filter_invoice_exports(files), warehouse, "invoice_files", write_batch, every
    )


def follow_order_files(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_order_lines`, with PO amounts, and its rejects from each monthly file's latest version."""
    lines_table = warehouse.table("live_order_lines")
    versions_table = warehouse.table("live_order_files")
    rejects_table = warehouse.table("live_rejected_order_records")

    def write_batch(batch: DataFrame, _: int) -> None:
        with parsed_order_files(
            _filter_newer_than_stored(batch, versions_table)
        ) as parsed:
            paths = parsed.versions.select(*_PATH_KEY)
            run_concurrently(
                warehouse.spark,
                lambda: lines_table.merge(
                    build_replacement_changes(
                        paths, with_po_amount(parsed.rows.drop("record_no"))
                    ),
                    _PATH_KEY,
                ),
                lambda: rejects_table.merge(
                    build_replacement_changes(paths, parsed.rejects), _PATH_KEY
                ),
            )
            versions_table.merge(parsed.versions, _PATH_KEY)

    return start_stream(
        filter_monthly_order_files(files), warehouse, "order_files", write_batch, every
    )


def watch_folder(
    start_query: Callable[..., StreamingQuery],
    folder: str,
    warehouse: Warehouse,
    every: str | None = None,
) -> None:
    """Run the invoice or order stream on a folder, once or at the polling interval `every`, such as "5 minutes".

    Spark's file source does not detect files modified in place. Instead, the folder is listed and any
    new versions are appended to a Parquet folder, which serves as the streaming source.
    """
    spark = warehouse.spark
    listings_path = f"{warehouse.path}/streams/listings/{start_query.__name__}"
    while True:
        files = new_files = read_landing_folder(spark, folder)
        if Folder(spark, listings_path).has():
            new_files = skew_join(
                files,
                spark.read.schema(files.schema).parquet(listings_path),
                LISTING_COLUMNS,
                "left_anti",
            )
        new_files.write.parquet(listings_path, mode="append")
        # A listing from before a restart may be stale, in which case that version's contents no longer exist.
        listings_stream = (
            spark.readStream.schema(files.schema)
            .parquet(listings_path)
            .join(files, LISTING_COLUMNS, "left_semi")
        )
        start_query(listings_stream, warehouse).awaitTermination()
        if not every:
            return
        time.sleep(spark.sql(f"SELECT INTERVAL {every}").first()[0].total_seconds())
