"""Load delimited files using schema inference."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.errors import JobError, MissingInputError
from ledgervane.plans.catalog import job
from ledgervane.plans.loads.staging import (
    ORDER_WILDCARD,
    read_landed_files,
    filter_monthly_order_files,
)
from ledgervane.schemas import columns_to_schema
from ledgervane.session import checkpoint, run_concurrently, staged
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.delimited import (
    CSV,
    TSV,
    Dialect,
    read_validated_records,
    read_records,
    split_valid_and_rejected,
)
from ledgervane.sources.inference import profile_columns, collect_file_columns
from ledgervane.sources.inputs import read_input
from ledgervane.sources.landing import path_matches_wildcard, get_latest_listings


def store_inferred_table(
    files: DataFrame, dialect: Dialect | None, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Overwrite `table_name` from the latest version of each file, inferring one schema across all of them.

    If `dialect` is not given, `.csv` files are read as comma-delimited and all others as tab-delimited.
    Records whose field count does not match their header are quarantined in `rejected_<table_name>`.
    """
    files_by_dialect = (
        {dialect: get_latest_listings(files)} if dialect else _group_by_dialect(files)
    )
    records = functools.reduce(
        DataFrame.union,
        [
            read_records(df, file_dialect)
            for file_dialect, df in files_by_dialect.items()
        ],
    )
    columns = collect_file_columns(profile_columns(records))
    if not columns:
        raise MissingInputError(
            f"There is no file with a header from which to make the table {table_name}."
        )
    validated_dfs = [
        read_validated_records(df, file_dialect, columns)
        for file_dialect, df in files_by_dialect.items()
    ]
    with staged(functools.reduce(DataFrame.union, validated_dfs)) as records:
        parsed = split_valid_and_rejected(records)
        stored_df, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(table_name).replace(parsed.rows.select("typed.*")),
            lambda: warehouse.table(f"rejected_{table_name}").replace(parsed.rejects),
        )
    return stored_df


def _group_by_dialect(files: DataFrame) -> dict[Dialect, DataFrame]:
    is_csv = F.lower("file_path").endswith(".csv")
    (csv_flags,) = files.agg(F.collect_set(is_csv)).first()
    return {
        CSV if flag else TSV: get_latest_listings(files.filter(is_csv == flag))
        for flag in csv_flags or [True]
    }


@job
def load_inferred_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    wildcard: str = ORDER_WILDCARD,
    table: str = "po_monthly",
    delimiter: str | None = None,
) -> DataFrame:
    """Create and load a table from the landed files that match `wildcard`, inferring its schema.

    If `delimiter` is not given, it is chosen by file extension: comma for `.csv`, tab otherwise.
    """
    if delimiter is not None and not (
        len(delimiter) == 1 and delimiter.isascii() and delimiter not in ' "\r\n'
    ):
        raise JobError(
            f"{delimiter!r} cannot be a delimiter; give one ASCII character such as ';'."
        )
    files = read_landed_files(spark, data_dir, "po_files", landing_dir)
    if not landing_dir:
        files = files.unionByName(read_input(spark, data_dir, "gazetteer_files"))
    dialect = delimiter and Dialect(delimiter, quoted=delimiter != TSV.delimiter)
    return store_inferred_table(
        files.filter(path_matches_wildcard(wildcard)),
        dialect,
        Warehouse(spark, output_dir),
        table,
    )


@job
def infer_po_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Profile the columns of all monthly order files and create an empty table with the inferred schema."""
    files = get_latest_listings(
        filter_monthly_order_files(
            read_landed_files(spark, data_dir, "po_files", landing_dir)
        )
    )
    column_profile = checkpoint(profile_columns(read_records(files, CSV)))
    Warehouse(spark, output_dir).table("po_monthly_template").create(
        columns_to_schema(collect_file_columns(column_profile))
    )
    return column_profile.drop("position")
