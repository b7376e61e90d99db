"""Run the three file loads on a single landing directory and report the outcome of every file and record."""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgervane.operators.columns import conform_to_schema
from ledgervane.period import BOOKS_CLOSED_AT
from ledgervane.plans.loads.gazetteer import store_gazetteer, zip_areas
from ledgervane.plans.loads.invoices import store_invoices
from ledgervane.plans.loads.orders import store_order_lines
from ledgervane.plans.loads.staging import (
    GAZETTEER_PATH,
    filter_invoice_exports,
    filter_monthly_order_files,
)
from ledgervane.session import run_concurrently
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.landed_bytes import read_landing_folder
from ledgervane.sources.landing import path_equals

_LOAD_REPORT_SCHEMA = "file_path string, record_no bigint, outcome string, record_id bigint, label string, amount decimal(38,4)"


def load_folder(
    landing_dir: str, warehouse: Warehouse, now: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Overwrite `supplier_invoices`, `order_lines` and `zip_areas` from the files under `landing_dir`.

    In the returned report, each selected file has a row with `record_no` 0, marked `read` or `refused`. Rejected
    order records are marked `skipped`. Stored records are marked `loaded` and identified by ID, label and amount.
    """
    files = read_landing_folder(warehouse.spark, landing_dir)
    invoices, order_lines, gazetteer = run_concurrently(
        warehouse.spark,
        lambda: store_invoices(files, warehouse, now),
        lambda: store_order_lines(files, warehouse, now),
        lambda: store_gazetteer(files, warehouse, now=now),
    )
    warehouse.table("zip_areas").replace(zip_areas(gazetteer))

    def build_report(
        df: DataFrame, outcome: str, *source_columns: str | None
    ) -> DataFrame:
        details = {
            name: F.col(column)
            for name, column in zip(("record_id", "label", "amount"), source_columns)
            if column
        }
        return conform_to_schema(
            df.withColumns({"outcome": F.lit(outcome), **details}),
            StructType.fromDDL(_LOAD_REPORT_SCHEMA),
        )

    selected_files = (
        filter_invoice_exports(files)
        .union(filter_monthly_order_files(files))
        .union(files.filter(path_equals(GAZETTEER_PATH)))
    )
    rejected_files = warehouse.table("refused_documents").read()
    reports = [
        build_report(
            selected_files.join(rejected_files, "file_path", "left_anti"), "read"
        ),
        build_report(rejected_files, "refused"),
        build_report(warehouse.table("rejected_order_records").read(), "skipped"),
        build_report(
            invoices,
            "loaded",
            "supplier_transaction_id",
            "supplier_invoice_number",
            "amount_excluding_tax",
        ),
        build_report(
            order_lines,
            "loaded",
            "purchase_order_line_id",
            "description",
            "expected_unit_price_per_outer",
        ),
        build_report(gazetteer, "loaded", None, "geoid", "aland"),
    ]
    return functools.reduce(DataFrame.union, reports).fillna({"record_no": 0})
