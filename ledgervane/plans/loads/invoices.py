"""Load supplier transactions from XML exports: the raw documents, a view over them, and the typed table."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.numbers import coalesce_zero
from ledgervane.functions.parsing import parse_as
from ledgervane.functions.times import timestamp_ntz_lit
from ledgervane.operators.joins import pruned_lookup, skew_join
from ledgervane.operators.ranking import preview
from ledgervane.period import BOOKS_CLOSED_AT, SECOND_HALF_START
from ledgervane.plans.catalog import job
from ledgervane.plans.loads.audit import (
    DOCUMENTS_TARGET,
    INVOICES_TARGET,
    log_attempts,
    read_warehouse_log,
)
from ledgervane.plans.loads.staging import (
    filter_invoice_exports,
    read_landed_files,
    find_pending_versions,
)
from ledgervane.schemas import (
    INVOICE_COLUMNS,
    MONEY,
    WHOLE_NUMBER,
    FileColumn,
    get_column_names,
)
from ledgervane.session import checkpoint, run_concurrently, staged
from ledgervane.sinks.tables import StoredTable
from ledgervane.sinks.warehouse import Warehouse, publish_view
from ledgervane.sources.inputs import read_input
from ledgervane.sources.landing import (
    LISTING_COLUMNS,
    VERSION_KEY,
    get_latest_versions,
    filter_to_versions,
)
from ledgervane.sources.records import (
    ParsedFiles,
    is_record,
    is_unreadable,
    extract_raw_columns,
    with_column_positions,
    with_typed_columns,
)
from ledgervane.sources.xml_documents import (
    read_documents,
    read_file_records,
    read_records,
    finalize_records,
)

log = logging.getLogger(__name__)

RECORD_TAG = "row"
LINEAGE_COLUMNS = ["file_path", "record_no"]
PREVIEW_COLUMNS = [
    "supplier_transaction_id",
    "supplier_id",
    "transaction_amount",
    "transaction_date",
]

# The view over the raw documents declares no decimal scale for money columns, so its amounts are whole numbers.
VIEW_COLUMNS = tuple(
    column._replace(data_type=WHOLE_NUMBER) if column.data_type == MONEY else column
    for column in INVOICE_COLUMNS
)


def _is_transaction() -> Column:
    """Match records that have a transaction ID element, even if it is empty or unparseable."""
    return F.array_contains("names", "SupplierTransactionID")


def _read_transaction_records(documents: DataFrame) -> DataFrame:
    return read_records(documents, RECORD_TAG).filter(_is_transaction())


def _parse_columns(
    records: DataFrame, columns: Sequence[FileColumn] = INVOICE_COLUMNS
) -> DataFrame:
    return with_typed_columns(with_column_positions(records, columns), columns)


def parse_transactions(
    documents: DataFrame, columns: Sequence[FileColumn] = INVOICE_COLUMNS
) -> DataFrame:
    """Return one typed row per transaction in `documents`, keeping duplicates. Invalid values become null."""
    return _parse_columns(_read_transaction_records(documents), columns).select(
        "typed.*"
    )


def read_latest_records(files: DataFrame) -> DataFrame:
    """Return each record's `names` and `texts` from the latest well-formed version of each export, parsing once."""
    return finalize_records(
        checkpoint(read_file_records(filter_invoice_exports(files), RECORD_TAG)),
        latest_only=True,
    ).rows


def _parse_invoice_values(raw_df: DataFrame) -> DataFrame:
    """Parse each invoice column from its raw string to its declared type, keeping `LINEAGE_COLUMNS`."""
    typed_columns = [
        parse_as(F.col(column.name), column.data_type).alias(column.name)
        for column in INVOICE_COLUMNS
    ]
    return raw_df.select(*LINEAGE_COLUMNS, *typed_columns)


@contextmanager
def _extract_transaction_texts(
    records: DataFrame, latest_only: bool
) -> Iterator[ParsedFiles]:
    """Yield the transactions with each invoice column as a raw string, evaluating `records` only once."""
    filtered_df = with_column_positions(
        records.filter(_is_transaction() | ~is_record()), INVOICE_COLUMNS
    )
    with staged(
        filtered_df.select(
            *records.drop("names", "texts").columns,
            *extract_raw_columns(INVOICE_COLUMNS),
        )
    ) as raw_df:
        yield finalize_records(raw_df, latest_only)


@contextmanager
def parsed_invoice_exports(exports: DataFrame) -> Iterator[ParsedFiles]:
    """Parse every file version once, keeping only the rows from each path's latest well-formed version."""
    with _extract_transaction_texts(
        read_file_records(exports, RECORD_TAG), latest_only=True
    ) as parsed:
        yield parsed._replace(rows=_parse_invoice_values(parsed.rows))


def append_documents(files: DataFrame, warehouse: Warehouse, now: datetime) -> None:
    """Incrementally append exports to `invoice_documents`, skipping those the load log marks as loaded.

    Raw transaction values go to `invoice_records`, so stored documents never need reparsing. Malformed and
    undecodable documents overwrite `refused_documents` and are retried on the next run. The log is written last.
    """
    exports = filter_invoice_exports(files)
    documents_table = warehouse.table("invoice_documents")
    if documents_table.exists():
        pending = checkpoint(
            find_pending_versions(
                exports, read_warehouse_log(warehouse), DOCUMENTS_TARGET
            )
        )
        exports = pruned_lookup(exports, pending, VERSION_KEY, rising="modified_at")
    with (
        staged(read_documents(exports)) as documents,
        _extract_transaction_texts(
            read_records(documents, RECORD_TAG), latest_only=False
        ) as parsed,
    ):
        valid_documents = skew_join(
            documents.drop("error"), parsed.rejects, VERSION_KEY, "left_anti"
        )
        run_concurrently(
            warehouse.spark,
            lambda: _append_new_versions(
                documents_table, valid_documents, parsed.versions
            ),
            lambda: _append_new_versions(
                warehouse.table("invoice_records"), parsed.rows, parsed.versions
            ),
            lambda: warehouse.table("refused_documents").replace(parsed.rejects),
        )
        loaded_files = parsed.versions.withColumn("rows_loaded", F.lit(1))
        log_attempts(
            warehouse,
            DOCUMENTS_TARGET,
            _build_load_attempts(loaded_files, parsed.rejects),
            now,
        )


def _append_new_versions(
    table: StoredTable, df: DataFrame, versions: DataFrame
) -> None:
    """Append idempotently, since a load interrupted before logging may already have written some `versions`."""
    if table.exists():
        existing_versions = pruned_lookup(
            table.read().select(*VERSION_KEY).distinct(),
            versions,
            VERSION_KEY,
            rising="modified_at",
        )
        df = skew_join(df, existing_versions, VERSION_KEY, "left_anti")
    table.append(df)


def _build_load_attempts(
    loaded_files: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    attempts = loaded_files.unionByName(rejected_files, allowMissingColumns=True)
    error_count = F.col("error").isNotNull().cast("int")
    return attempts.select(
        *LISTING_COLUMNS,
        coalesce_zero("rows_loaded").alias("rows_loaded"),
        error_count.alias("error_count"),
    )


def read_stored_transactions(warehouse: Warehouse) -> DataFrame:
    """Return the typed transactions from the latest version of each document stored by `append_documents`."""
    latest_versions = get_latest_versions(warehouse.table("invoice_documents").read())
    return _parse_invoice_values(
        filter_to_versions(warehouse.table("invoice_records").read(), latest_versions)
    )


def store_invoices(
    files: DataFrame, warehouse: Warehouse, now: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Overwrite `supplier_invoices` and `refused_documents` from the landed exports, then append to the load log."""
    with parsed_invoice_exports(filter_invoice_exports(files)) as parsed:
        invoices, rejected_files = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("supplier_invoices").replace(parsed.rows),
            lambda: warehouse.table("refused_documents").replace(parsed.rejects),
        )
        counts = invoices.groupBy("file_path").agg(F.count("*").alias("rows_loaded"))
        loaded_files = parsed.versions.join(counts, "file_path", "left")
        log_attempts(
            warehouse,
            INVOICES_TARGET,
            _build_load_attempts(loaded_files, rejected_files),
            now,
        )
    return invoices


def publish_transactions_view(documents: DataFrame) -> DataFrame:
    """Publish `supplier_transactions`, which parses `documents` whenever it is read."""
    return publish_view(
        parse_transactions(documents, VIEW_COLUMNS), "supplier_transactions"
    )


def preview_transactions(view: DataFrame) -> DataFrame:
    """Return the view's ten transactions with the lowest non-null IDs."""
    return preview(
        view.select(*PREVIEW_COLUMNS).dropna(subset=["supplier_transaction_id"])
    )


@job
def load_invoice_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    backlog_until: datetime = SECOND_HALF_START,
    now: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Append the landed exports to the raw table, backfilling first, and list the stored versions.

    Large files read from disk are stored in chunks. Their digest is the hash of the chunk digests, in order.
    """
    files = read_landed_files(spark, data_dir, "invoice_files", landing_dir)
    warehouse = Warehouse(spark, output_dir)
    append_documents(
        files.filter(F.col("modified_at") < timestamp_ntz_lit(backlog_until)),
        warehouse,
        backlog_until,
    )
    append_documents(files, warehouse, now)
    digests = F.sort_array(
        F.collect_list(F.struct("piece_no", F.sha2("file_text", 256).alias("digest")))
    )["digest"]
    digest = F.when(F.size(digests) == 1, digests[0]).otherwise(
        F.sha2(F.array_join(digests, ""), 256)
    )
    return (
        warehouse.table("invoice_documents")
        .read()
        .groupBy(*VERSION_KEY)
        .agg(digest.alias("doc_sha256"))
    )


@job
def supplier_transactions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions view over all versions of all exports and log its row count."""
    documents = read_documents(
        filter_invoice_exports(read_input(spark, data_dir, "invoice_files"))
    )
    log.info(
        "The view supplier_transactions has %d rows",
        _read_transaction_records(documents).count(),
    )
    return publish_transactions_view(documents)


@job
def supplier_transactions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten transactions with the lowest IDs as a smoke test that the raw exports parse."""
    documents = read_documents(
        filter_invoice_exports(read_input(spark, data_dir, "invoice_files"))
    )
    return preview_transactions(parse_transactions(documents, VIEW_COLUMNS))


@job
def load_supplier_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    now: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Load the latest well-formed version of each export into the typed invoice table."""
    files = read_landed_files(spark, data_dir, "invoice_files", landing_dir)
    return store_invoices(files, Warehouse(spark, output_dir), now).drop(
        *LINEAGE_COLUMNS
    )


@job
def flatten_invoice_xml(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Explode each record into one row per XML element, so unknown and repeated elements can be queried."""
    records = read_latest_records(
        read_landed_files(spark, data_dir, "invoice_files", landing_dir)
    )
    return records.select(
        "file_path", "record_no", F.posexplode(F.arrays_zip("names", "texts"))
    ).select(
        "file_path",
        "record_no",
        (F.col("pos") + 1).alias("element_no"),
        F.col("col.names").alias("element_name"),
        F.col("col.texts").alias("element_text"),
    )


def profile_field_quality(records: DataFrame) -> DataFrame:
    """For each invoice column, count the transactions where it is absent, empty, invalid, valid or repeated."""
    names = F.col("names")
    labels = F.lit([column.label for column in INVOICE_COLUMNS])
    repeated_names = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    records = _parse_columns(records.filter(_is_transaction())).select(
        F.array(*[F.col("raw")[column.name] == "" for column in INVOICE_COLUMNS]).alias(
            "are_empty"
        ),
        F.array(*map(is_unreadable, INVOICE_COLUMNS)).alias("are_unreadable"),
        repeated_names.alias("repeated_names"),
    )
    column_index = F.col("place")
    is_empty = F.col("is_empty")
    quality_checks = {
        "absent_count": is_empty.isNull(),
        "empty_count": is_empty,
        "invalid_count": ~is_empty & F.get("are_unreadable", column_index),
        "valid_count": ~is_empty & ~F.get("are_unreadable", column_index),
        "repeated_count": F.array_contains(
            "repeated_names", F.get(labels, column_index)
        ),
    }
    counts = (
        records.select("*", F.posexplode("are_empty").alias("place", "is_empty"))
        .groupBy(column_index)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ]
        )
    )
    all_columns_df = records.sparkSession.tvf.posexplode(
        F.lit(get_column_names(INVOICE_COLUMNS))
    ).toDF("place", "column_name")
    return all_columns_df.join(counts, "place", "left").drop("place").fillna(0)


@job
def invoice_field_quality(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Report how many values in each invoice field are silently converted to null by safe parsing."""
    return profile_field_quality(
        read_latest_records(
            read_landed_files(spark, data_dir, "invoice_files", landing_dir)
        )
    )
