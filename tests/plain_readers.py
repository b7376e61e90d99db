"""Record-at-a-time Python reference implementations of the file loads, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import decimal
import math
import re
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

from pyspark.sql.types import DataType, DecimalType

from ledgervane.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    GAZETTEER_COLUMNS,
    INVOICE_COLUMNS,
    ORDER_LINE_COLUMNS,
    TEXT,
    TIMESTAMP,
    FileColumn,
)
from tests.support import read_input_rows

DECIMAL_CONTEXT = decimal.Context(prec=1000, rounding=decimal.ROUND_HALF_UP)


def round_half_up(number: Decimal, scale: int) -> Decimal:
    return DECIMAL_CONTEXT.quantize(number, Decimal(1).scaleb(-scale))


def _parse_datetime(text: str, pattern: str, fmt: str) -> datetime | None:
    try:
        return (
            datetime.strptime(text[:26], fmt)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def value(text: str | None, data_type: DataType):
    if text is None or data_type == TEXT:
        return text
    if data_type == DATE:
        parsed = _parse_datetime(
            text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d"
        ) or _parse_datetime(text, r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")
        return parsed and parsed.date()
    if data_type == TIMESTAMP:
        padded = text if "." in text else f"{text}.0"
        return _parse_datetime(
            padded, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,7}", "%Y-%m-%d %H:%M:%S.%f"
        )
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    if data_type == DOUBLE:
        return float(text) if math.isfinite(float(text)) else None
    if isinstance(data_type, DecimalType):
        number = round_half_up(Decimal(text), data_type.scale)
        return (
            number
            if number.copy_abs() < 10 ** (data_type.precision - data_type.scale)
            else None
        )
    integer = int(round_half_up(Decimal(text), 0))
    if data_type == BOOLEAN:
        return integer == 1 if abs(integer) < 10**38 else None
    return {BIGINT: integer if -(2**63) <= integer < 2**63 else None}[data_type]


def versions(data_dir: str, table: str, path_pattern: str) -> list[dict]:
    """Return the distinct versions of the matching files, oldest first."""
    files = [
        file
        for file in read_input_rows(data_dir, table)
        if re.fullmatch(path_pattern, file["file_path"], re.DOTALL)
    ]
    files_by_version = {
        (file["modified_at"], file["file_path"]): file for file in files
    }
    return [files_by_version[version] for version in sorted(files_by_version)]


def latest(files: list[dict]) -> list[dict]:
    return list({file["file_path"]: file for file in files}.values())


def parse_xml_records(text: str) -> list[list[tuple[str, str]]] | None:
    """Return the (element name, text) pairs of each record, or None if the XML is malformed."""
    try:
        root = expatbuilder.parseString(text, namespaces=False).documentElement
    except ExpatError:
        return None

    def get_child_elements(node):
        return [
            child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
        ]

    def get_direct_text(node):
        parts = [
            part.data
            for part in node.childNodes
            if part.nodeType in (part.TEXT_NODE, part.CDATA_SECTION_NODE)
        ]
        return "".join(parts).strip(" \t\r\n")

    records = [record for record in get_child_elements(root) if record.tagName == "row"]
    return [
        [
            (field.tagName, get_direct_text(field))
            for field in get_child_elements(record)
        ]
        for record in records
    ]


def decode_xml(data: bytes) -> str | None:
    """Decode XML using its byte-order mark or declared encoding (default UTF-8). Return None on failure."""
    declared = re.match(rb"""<\?xml[^>]*encoding=["']([^"']*)""", data)
    encoding = (
        "utf-16"
        if data[:2] in (b"\xff\xfe", b"\xfe\xff")
        else declared[1].decode() if declared else "utf-8"
    )
    try:
        return data.decode(encoding)
    except (UnicodeError, LookupError):
        return None


def expected_ingestion_audit(files: dict[str, bytes]) -> list[tuple]:
    """Return the expected audit rows, with the ingestion outcome of each landing file and record."""
    rows = []
    for path, data in files.items():
        outcome, records = "read", []
        if path.endswith("Supplier Transactions XML.xml"):
            xml_records = parse_xml_records(decode_xml(data) or "")
            outcome = "refused" if xml_records is None else "read"
            for record_number, record in enumerate(xml_records or [], 1):
                fields = dict(reversed(record))
                if "SupplierTransactionID" in fields:
                    audit_fields = [INVOICE_COLUMNS[i] for i in (0, 5, 7)]
                    records.append(
                        (
                            record_number,
                            "loaded",
                            *[
                                value(fields.get(c.label), c.data_type)
                                for c in audit_fields
                            ],
                        )
                    )
        elif re.fullmatch(r"po_monthly/[^/]*\.csv", path):
            for line in parse_delimited(data.decode())[1]:
                audit_fields = line.values([ORDER_LINE_COLUMNS[i] for i in (0, 6, 9)])
                records.append(
                    (
                        line.number,
                        *(
                            ("skipped", None, None, None)
                            if line.fault()
                            else ("loaded", *audit_fields)
                        ),
                    )
                )
        elif path == "gazetteer/zcta_2021.txt":
            areas = parse_delimited(data.decode(), tabs=True)[1]
            records = [
                (area.number, "loaded", None, *area.values(GAZETTEER_COLUMNS[:2]))
                for area in areas
            ]
        else:
            continue
        rows += [
            (path, *record) for record in [(0, outcome, None, None, None), *records]
        ]
    return rows


def read_invoice_exports(data_dir: str, well_formed: bool = True) -> list[dict]:
    exports = versions(data_dir, "invoice_files", r".*Supplier Transactions XML\.xml")
    return [
        export
        for export in exports
        if (parse_xml_records(export["file_text"]) is not None) == well_formed
    ]


def extract_transaction_records(export: dict) -> list[list[tuple[str, str]]]:
    return [
        record
        for record in parse_xml_records(export["file_text"])
        if "SupplierTransactionID" in dict(record)
    ]


def transactions(
    exports: list[dict], columns: Sequence[FileColumn] = INVOICE_COLUMNS
) -> list[tuple]:
    field_maps = [
        dict(reversed(record))
        for export in exports
        for record in extract_transaction_records(export)
    ]
    return [
        tuple(value(fields.get(column.label), column.data_type) for column in columns)
        for fields in field_maps
    ]


def current_transactions(data_dir: str) -> list[tuple]:
    return transactions(latest(read_invoice_exports(data_dir)))


class DelimitedRecord(NamedTuple):
    number: int
    text: str
    fields: dict[str, str | None]
    surplus: int

    def values(self, columns: Sequence[FileColumn] = ORDER_LINE_COLUMNS) -> tuple:
        return tuple(
            value(self.fields.get(column.label.lower()), column.data_type)
            for column in columns
        )

    def fault(self) -> tuple[str, str | None] | None:
        """Return the rejection reason and offending column (if any), or None if this order record is valid."""
        if self.surplus:
            return "too_many_fields" if self.surplus > 0 else "too_few_fields", None
        for column, parsed in zip(ORDER_LINE_COLUMNS, self.values()):
            if parsed is None and self.fields.get(column.label.lower()) is not None:
                return "bad_value", column.name
        return None


def _ends_inside_quotes(text: str) -> bool:
    """Check for an unclosed quoted field. A quote only opens one at a field start or right after a closing quote."""
    in_quotes, can_open_quote = False, True
    for character in text if '"' in text else "":
        if character == '"' and (in_quotes or can_open_quote):
            in_quotes, can_open_quote = not in_quotes, True
        elif not in_quotes:
            can_open_quote = character == ","
    return in_quotes


def parse_delimited(
    text: str, tabs: bool = False
) -> tuple[list[str], list[DelimitedRecord]]:
    """Parse CSV or TSV text into header names and records."""
    raw_records, buffer = [], ""
    for line in text.removeprefix("\ufeff").split("\n"):
        buffer += line + "\n"
        if tabs or not _ends_inside_quotes(buffer):
            raw_records.append(buffer[:-1].removesuffix("\r"))
            buffer = ""
    raw_records = [record for record in raw_records if record]
    rows = [
        record.split("\t") if tabs else next(csv.reader([record]))
        for record in raw_records
    ]
    header = [name.strip(" ").lower() for fields in rows[:1] for name in fields]
    records = []
    for record_number, fields in enumerate(rows[1:], 1):
        cleaned = [
            None if field.strip(" ") in ("", "\\N", "NULL") else field.strip(" ")
            for field in fields
        ]
        by_name = dict(reversed(list(zip(header, cleaned))))
        records.append(
            DelimitedRecord(
                record_number,
                raw_records[record_number],
                by_name,
                len(fields) - len(header),
            )
        )
    return header, records


def order_files(data_dir: str) -> list[dict]:
    return versions(data_dir, "po_files", r"po_monthly/[^/]*\.csv")


def parse_file_records(file: dict) -> list[DelimitedRecord]:
    return parse_delimited(file["file_text"])[1]


def order_lines(files: list[dict]) -> list[tuple]:
    """Return the file path and parsed values of every valid record."""
    return [
        (file["file_path"], *line.values())
        for file in files
        for line in parse_file_records(file)
        if not line.fault()
    ]


def compute_line_amount(line: tuple) -> Decimal:
    *_, received_quantity, price, _ = line
    return round_half_up(Decimal(received_quantity or 0) * (price or 0), 2)


def zip_areas(data_dir: str) -> list[tuple]:
    (file,) = versions(data_dir, "gazetteer_files", r"gazetteer/zcta_2021\.txt")
    areas = []
    for record in parse_delimited(file["file_text"], tabs=True)[1]:
        geoid, land_area, water_area, land_sq_mi, water_sq_mi, lat, lon = record.values(
            GAZETTEER_COLUMNS
        )
        total_sq_mi = (
            None if None in (land_sq_mi, water_sq_mi) else land_sq_mi + water_sq_mi
        )
        centroid = value(lat, DOUBLE), value(lon, DOUBLE)
        areas.append(
            (
                geoid,
                geoid,
                land_area,
                water_area,
                land_sq_mi,
                water_sq_mi,
                *centroid,
                total_sq_mi,
            )
        )
    return areas
