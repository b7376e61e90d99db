"""Select the landed files for each load and identify those still pending."""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.operators.joins import skew_join
from ledgervane.plans.catalog import job
from ledgervane.plans.loads.audit import DOCUMENTS_TARGET, read_log
from ledgervane.sources.inputs import read_input
from ledgervane.sources.landed_bytes import read_landing_folder
from ledgervane.sources.landing import (
    LISTING_COLUMNS,
    path_equals,
    path_matches_regex,
    path_starts_with,
    path_ends_with,
    path_matches_wildcard,
)

# Landing paths and patterns for each file type.
INVOICE_SUFFIX = "Supplier Transactions XML.xml"
GAZETTEER_PATH = "gazetteer/zcta_2021.txt"
ORDER_FOLDER = "po_monthly"
ORDER_WILDCARD = f"{ORDER_FOLDER}/*.csv"

LANDING_TABLES = ("invoice_files", "po_files", "gazetteer_files")


def read_landed_files(
    spark: SparkSession, data_dir: str, table: str, landing_dir: str | None
) -> DataFrame:
    """Read files from `landing_dir` if given, otherwise from `table`, one of `LANDING_TABLES`."""
    return (
        read_landing_folder(spark, landing_dir)
        if landing_dir
        else read_input(spark, data_dir, table)
    )


def filter_invoice_exports(files: DataFrame) -> DataFrame:
    return files.filter(path_ends_with(INVOICE_SUFFIX))


def filter_monthly_order_files(files: DataFrame) -> DataFrame:
    return files.filter(path_matches_wildcard(ORDER_WILDCARD))


def summarize_selected_paths(
    landing_tables: Mapping[str, DataFrame], selectors: Mapping[str, Column]
) -> DataFrame:
    """Return the paths matched by each selector, with their version count and latest file metadata."""
    listings = functools.reduce(
        DataFrame.unionByName,
        [
            files.select(F.lit(name).alias("source_table"), *LISTING_COLUMNS)
            for name, files in landing_tables.items()
        ],
    )
    paths = listings.groupBy("source_table", "file_path").agg(
        F.count_distinct("modified_at").alias("version_count"),
        F.max("modified_at").alias("modified_at"),
        F.max_by("size_bytes", "modified_at").alias("size_bytes"),
    )
    matched_selectors = F.array_compact(
        F.array(*[F.when(selector, name) for name, selector in selectors.items()])
    )
    return paths.select(F.explode(matched_selectors).alias("selector"), "*")


@job
def select_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files a load would select by regex, exact name, wildcard or prefix."""
    selectors = {
        "pattern": path_matches_regex(".*" + re.escape(INVOICE_SUFFIX)),
        "exact": path_equals(GAZETTEER_PATH),
        "wildcard": path_matches_wildcard(ORDER_WILDCARD),
        "prefix": path_starts_with(ORDER_FOLDER),
    }
    return summarize_selected_paths(
        {name: read_input(spark, data_dir, name) for name in LANDING_TABLES}, selectors
    )


def find_pending_versions(
    files: DataFrame, load_log: DataFrame, target_table: str
) -> DataFrame:
    """Return file versions not yet successfully loaded into `target_table`, marked `new`, `retry` or `changed`."""
    attempts = load_log.filter(F.upper("target_table") == target_table.upper()).select(
        F.col("file_name").alias("file_path"),
        F.col("file_modified_at").alias("modified_at"),
        F.col("file_size").alias("size_bytes"),
        (F.col("load_status") == "loaded").alias("succeeded"),
    )
    loaded_versions = attempts.filter("succeeded").select(*LISTING_COLUMNS).distinct()
    pending = skew_join(
        files.select(*LISTING_COLUMNS).distinct(),
        loaded_versions,
        LISTING_COLUMNS,
        "left_anti",
    )
    outcomes = attempts.groupBy("file_path").agg(
        F.bool_or("succeeded").alias("succeeded")
    )
    reason = (
        F.when(F.col("succeeded"), "changed")
        .when(~F.col("succeeded"), "retry")
        .otherwise("new")
    )
    return skew_join(pending, outcomes, ["file_path"], "left").select(
        *LISTING_COLUMNS, reason.alias("reason")
    )


@job
def pending_invoice_files(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Plan an incremental load by listing the invoice exports not marked as loaded in the load log."""
    exports = filter_invoice_exports(
        read_landed_files(spark, data_dir, "invoice_files", landing_dir)
    )
    return find_pending_versions(
        exports, read_log(spark, data_dir, log_dir), DOCUMENTS_TARGET
    )
