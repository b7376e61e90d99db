"""Schemas for the landed files and the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(38, 4)
CENTS = DecimalType(18, 2)
CENTS_TOTAL = DecimalType(38, 2)
WHOLE_NUMBER = DecimalType(38, 0)


class FileColumn(NamedTuple):
    """A mapping from a source file's header or element name to a table column."""

    label: str
    name: str
    data_type: DataType


INVOICE_COLUMNS = (
    FileColumn("SupplierTransactionID", "supplier_transaction_id", BIGINT),
    FileColumn("SupplierID", "supplier_id", BIGINT),
    FileColumn("TransactionTypeID", "transaction_type_id", BIGINT),
    FileColumn("PurchaseOrderID", "purchase_order_id", BIGINT),
    FileColumn("PaymentMethodID", "payment_method_id", BIGINT),
    FileColumn("SupplierInvoiceNumber", "supplier_invoice_number", TEXT),
    FileColumn("TransactionDate", "transaction_date", DATE),
    FileColumn("AmountExcludingTax", "amount_excluding_tax", MONEY),
    FileColumn("TaxAmount", "tax_amount", MONEY),
    FileColumn("TransactionAmount", "transaction_amount", MONEY),
    FileColumn("OutstandingBalance", "outstanding_balance", MONEY),
    FileColumn("FinalizationDate", "finalization_date", DATE),
    FileColumn("IsFinalized", "is_finalized", BOOLEAN),
    FileColumn("LastEditedBy", "last_edited_by", BIGINT),
    FileColumn("LastEditedWhen", "last_edited_when", TIMESTAMP),
)

ORDER_LINE_COLUMNS = (
    FileColumn("PurchaseOrderLineID", "purchase_order_line_id", BIGINT),
    FileColumn("PurchaseOrderID", "purchase_order_id", BIGINT),
    FileColumn("SupplierID", "supplier_id", BIGINT),
    FileColumn("OrderDate", "order_date", DATE),
    FileColumn("ExpectedDeliveryDate", "expected_delivery_date", DATE),
    FileColumn("StockItemID", "stock_item_id", BIGINT),
    FileColumn("Description", "description", TEXT),
    FileColumn("OrderedOuters", "ordered_outers", BIGINT),
    FileColumn("ReceivedOuters", "received_outers", BIGINT),
    FileColumn("ExpectedUnitPricePerOuter", "expected_unit_price_per_outer", MONEY),
    FileColumn("LastReceiptDate", "last_receipt_date", DATE),
)

# Load coordinates as strings so that a malformed value becomes null in the area view instead of failing the load.
GAZETTEER_COLUMNS = (
    FileColumn("GEOID", "geoid", TEXT),
    FileColumn("ALAND", "aland", BIGINT),
    FileColumn("AWATER", "awater", BIGINT),
    FileColumn("ALAND_SQMI", "aland_sqmi", DOUBLE),
    FileColumn("AWATER_SQMI", "awater_sqmi", DOUBLE),
    FileColumn("INTPTLAT", "intptlat", TEXT),
    FileColumn("INTPTLONG", "intptlong", TEXT),
)


def get_column_names(columns: Sequence[FileColumn]) -> list[str]:
    return [column.name for column in columns]


def columns_to_schema(columns: Sequence[FileColumn]) -> StructType:
    return StructType(
        [StructField(column.name, column.data_type) for column in columns]
    )


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LANDED_FILES_SCHEMA = _build_schema(
    file_path=TEXT, modified_at=TIMESTAMP, size_bytes=BIGINT, file_text=TEXT
)

INPUT_TABLES = {
    "invoice_files": LANDED_FILES_SCHEMA,
    "po_files": LANDED_FILES_SCHEMA,
    "gazetteer_files": LANDED_FILES_SCHEMA,
    "invoice_ledger": columns_to_schema(INVOICE_COLUMNS).add("loaded_at", TIMESTAMP),
    "po_lines": columns_to_schema(ORDER_LINE_COLUMNS).add("loaded_at", TIMESTAMP),
    "supplier_master": _build_schema(
        supplierid=BIGINT,
        suppliername=TEXT,
        suppliercategoryid=BIGINT,
        bankaccountnumber=TEXT,
        phonenumber=TEXT,
        paymentdays=INT,
        postaladdressline1=TEXT,
        postalpostalcode=TEXT,
        internalcomments=TEXT,
    ),
    "supplier_exports": _build_schema(
        supplierid=BIGINT,
        export_date=DATE,
        suppliername=TEXT,
        paymentdays=INT,
        postalpostalcode=TEXT,
    ),
    "zip_gazetteer": _build_schema(
        geoid=TEXT,
        aland=BIGINT,
        awater=BIGINT,
        aland_sqmi=DOUBLE,
        awater_sqmi=DOUBLE,
        intptlat=DOUBLE,
        intptlong=DOUBLE,
    ),
    "weather_stations": _build_schema(
        station_id=TEXT,
        station_name=TEXT,
        latitude=TEXT,
        longitude=TEXT,
        elevation_m=DOUBLE,
        opened_on=DATE,
    ),
    "weather_daily": _build_schema(
        station_id=TEXT,
        observation_date=DATE,
        tmax_f=DOUBLE,
        tmax=DOUBLE,
        tmin=DOUBLE,
        prcp=DOUBLE,
        received_at=TIMESTAMP,
    ),
    "weather_metrics": _build_schema(
        station_id=TEXT,
        observation_date=DATE,
        metric=TEXT,
        metric_value=DOUBLE,
        received_at=TIMESTAMP,
    ),
    "load_log": _build_schema(
        file_name=TEXT,
        target_table=TEXT,
        last_load_time=TIMESTAMP,
        file_size=BIGINT,
        file_modified_at=TIMESTAMP,
        rows_loaded=BIGINT,
        error_count=BIGINT,
        load_status=TEXT,
    ),
}
