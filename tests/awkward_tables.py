"""Small input tables sampled from low-cardinality values to cover nulls, ties, duplicates and boundary values.

All data is synthetic, including the bank accounts, phone numbers and malformed files.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from ledgervane.schemas import INPUT_TABLES, INVOICE_COLUMNS, ORDER_LINE_COLUMNS
from tests.support import make_arrow_table, make_file_row

NAN = float("nan")

POSTAL_CODES = [
    "00501",
    " 501 ",
    "00501-1234",
    "501-1234",
    "90210",
    "99999",
    "12345",
    "77777",
]
POSTAL_CODES += ["N/A", "", " ", "\t", "٥٠١"]
CENTROIDS = {
    "00501": [(40.0, -73.0), (40.3, -73.0)],
    " 501": [(40.0, -73.0)],
    "50112": [(0.0, 179.9)],
    "90210": [(90.0, 10.0)],
    "999990": [(-45.0, -180.0)],
    "12345": [(None, 3.0), (NAN, 3.0), (91.0, 0.0)],
    "  ": [(10.0, 10.0)],
    "AB": [(-89.99, 120.0)],
    None: [(1.0, 1.0)],
}
STATIONS = [
    ("40.0", "-73.1"),
    ("40.0", "-72.9"),
    ("40.0", "-72.9"),
    (" 40.006 ", "-72.9"),
    ("4.0012E1", "-72.9"),
    ("40.5", "-73"),
    ("0", "-179.999"),
    ("0", "179.999"),
    ("89.999", "0"),
    ("89.999", "180"),
    ("+10.", ".5"),
    ("-40", "107"),
    ("abc", "1"),
    ("NaN", "1"),
    ("-999.9", "1"),
    ("1d", "1"),
    ("\t1", "1"),
    (None, ""),
]
TEXTS = [
    "plain",
    " padded ",
    'a "b", c',
    "two\nlines",
    "two\r\nlines",
    "end\r",
    "back\\slash\\",
]
TEXTS += ["\\N", "NULL", "null", ""]
LONG_TEXTS = [
    "\ttab\t",
    "Füllstoff 箱 😀",
    "x" * 63,
    "x" * 64,
    "x" * 5000,
    "x" * 4999 + "y",
]
NUMBER_TEXTS = [
    "2.5",
    "-2.5",
    "+3",
    "007",
    ".5",
    "1.",
    "1.25E1",
    "0E99",
    "1e-99",
    "1E19",
    "1E400",
]
NUMBER_TEXTS += ["1,200", "NaN", "$5", "x"]
DATE_TEXTS = ["6/3/2024", "06/03/2024"]
DATE_TEXTS += [
    "2024-02-30",
    "2024-6-3",
    "2024",
    "13/1/2024",
    "2024-06-03 10:00:00",
    "0000-01-01",
]
TIME_TEXTS = ["2024-03-10 02:30:00", "2024-06-03 10:00:00.1234567"]
TIME_TEXTS += ["2024-06-03 24:00:00", "2024-06-03T10:00:00", "2024-06-03"]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.005", "-0.005", "10", "10.0049", "95", "100", "105", "60000")
]
HUGE_AMOUNTS = [Decimal("9999999999.9999"), Decimal("-99999999999999.9999")]
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
ARRIVAL_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 5),
]


class _RandomSampler(random.Random):
    def maybe(self, values, null_rate=0.08):
        return None if self.random() < null_rate else self.choice(values)

    def day(self):
        start = self.choice(
            [date(2024, 5, 27), date(2024, 5, 27), date(2024, 6, 26), date(2024, 7, 24)]
        )
        edge_dates = [
            date(2023, 12, 31),
            date(2024, 11, 3),
            date(2024, 12, 3),
            date(2025, 1, 2),
            date(2025, 2, 1),
        ]
        edge_dates += [date(1, 1, 8), date(1582, 10, 10), date(9999, 12, 31)]
        return (
            self.maybe(edge_dates, 0.3)
            if self.random() < 0.15
            else start + timedelta(self.randrange(9))
        )

    def arrival(self):
        return self.choice(ARRIVAL_TIMES)

    def money(self):
        return self.maybe(HUGE_AMOUNTS if self.random() < 0.02 else AMOUNTS)

    def with_repeats(self, rows):
        return self.sample(
            rows + self.sample(rows, len(rows) // 5), len(rows) + len(rows) // 5
        )


def _lines(draw: _RandomSampler) -> list[tuple]:
    lines = [
        (
            draw.maybe(range(3)),
            draw.maybe([LOWEST_ID, HIGHEST_ID, *range(44)]),
            draw.maybe(range(1, 6)),
            draw.day(),
            draw.day(),
            draw.maybe(range(3)),
            draw.maybe(LONG_TEXTS),
            draw.maybe([1, 2]),
            draw.maybe([1, 1, 1, 2, 0, -1]),
            draw.money(),
            draw.day(),
        )
        for _ in range(260)
    ]
    near_duplicates = [
        (*line[:6], draw.maybe(LONG_TEXTS), *line[7:]) for line in lines[:20]
    ]
    return [
        (*line, draw.arrival()) for line in draw.with_repeats(lines + near_duplicates)
    ]


def _generate_ledger(draw: _RandomSampler) -> list[tuple]:
    transactions = [
        (
            draw.maybe([LOWEST_ID, HIGHEST_ID] * 3 + list(range(250))),
            draw.maybe([1, 1, 1, 2, 2, 3, 4, 5, 6, 99]),
            draw.maybe([1, 1, 1, 1, 2, 3]),
            draw.maybe([LOWEST_ID, HIGHEST_ID, *range(17)], 0.3),
            draw.maybe([1]),
            draw.maybe(["INV-1", "inv 1", "01", "1", "--", "", "Ü1"]),
            draw.day(),
            *[draw.money() for _ in range(4)],
            draw.day(),
            draw.maybe([True, False]),
            draw.maybe([1]),
            draw.maybe([datetime(2024, 3, 10, 2, 30), datetime(2024, 6, 3, 10)], 0.3),
        )
        for _ in range(450)
    ]
    return [
        (*transaction, draw.arrival())
        for transaction in draw.with_repeats(transactions)
    ]


def _generate_suppliers(draw: _RandomSampler) -> list[tuple]:
    identifiers = [
        "ZZ 11",
        "zz-11",
        "011",
        "22",
        "33",
        "000-000",
        "none",
        *map(str, range(100, 140)),
    ]
    fixed_suppliers = [
        (1, "00501"),
        (1, "501-1234"),
        (2, "90210"),
        (3, "N/A"),
        (4, "77777"),
    ]
    random_suppliers = [
        (draw.maybe([LOWEST_ID, HIGHEST_ID, *range(6, 28)]), draw.maybe(POSTAL_CODES))
        for _ in range(35)
    ]
    return draw.with_repeats(
        [
            (
                supplier_id,
                draw.maybe(["Acme", "acme "]),
                draw.maybe([1, 2**62]),
                draw.maybe(identifiers),
                draw.maybe(identifiers),
                draw.maybe([0, 30, 30, -(2**31)], 0.3),
                draw.maybe(TEXTS),
                postal_code,
                draw.maybe(TEXTS + LONG_TEXTS),
            )
            for supplier_id, postal_code in fixed_suppliers + random_suppliers
        ]
    )


def _generate_daily_readings(draw: _RandomSampler) -> list[tuple]:
    highs = [
        0.0,
        -0.0,
        -0.1,
        -0.04,
        0.05,
        1.15,
        2.25,
        -2.25,
        5.0,
        4.99,
        20.0,
        60.0,
        -90.0,
    ]
    highs += [60.01, -999.9, float("inf"), NAN, None]
    return [
        (
            f"S{station}",
            day,
            50.0,
            draw.choice(highs),
            draw.choice(highs),
            None,
            draw.arrival(),
        )
        for station in range(len(STATIONS) + 1)
        for day in [
            date(2024, 5, 1) + timedelta(offset)
            for offset in range(75 if station != 1 else 0)
        ]
        for _ in range(draw.choice([0, 1, 1, 1, 2, 3]))
    ]


def _generate_field_text(
    draw: _RandomSampler, type_name: str, edge_case_rate: float
) -> str:
    typical_values, edge_cases = {
        "string": (TEXTS, LONG_TEXTS),
        "date": (["2024-06-03", "2024-05-30"], DATE_TEXTS),
        "timestamp_ntz": (["2024-06-03 10:00:00.0000000"], TIME_TEXTS),
    }.get(type_name, (["1", "2", "3"], NUMBER_TEXTS))
    return (
        draw.choice([*edge_cases, "", "NULL", "\\N"])
        if draw.random() < edge_case_rate
        else draw.choice(typical_values)
    )


def _generate_order_file(draw: _RandomSampler) -> str:
    columns = [
        (column.label, column.data_type.simpleString()) for column in ORDER_LINE_COLUMNS
    ]
    if draw.random() < 0.6:
        extra_columns = [
            ("Weight.Kg", "bigint"),
            ("", "string"),
            ("SUPPLIERID", "date"),
        ]
        columns = draw.sample(columns + extra_columns, draw.randint(1, 13))

    def format_csv_field(text: str) -> str:
        text = draw.choice([text, text, f" {text} "])
        needs_quotes = (
            any(character in text for character in '",\r\n') or draw.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_record() -> list[str]:
        fields = [
            _generate_field_text(draw, type_name, 0.08) for _, type_name in columns
        ]
        return draw.choice([fields] * 12 + [fields[:-1], [*fields, ""], []])

    header = [draw.choice([label, label.upper()]) for label, _ in columns]
    records = [header, *[generate_record() for _ in range(draw.randrange(25))]]
    line_end = draw.choice(["\n", "\r\n"])
    text = line_end.join(",".join(map(format_csv_field, fields)) for fields in records)
    return (
        draw.choice(["", "", "\ufeff", line_end])
        + text
        + draw.choice(["", line_end, line_end * 2])
    )


def _generate_invoice_export(draw: _RandomSampler) -> str:
    def generate_element(name: str, type_name: str) -> str:
        text = _generate_field_text(draw, type_name, 0.2)
        edge_cases = [
            f"\n  {text}\t",
            f"<![CDATA[{text}]]>",
            f"{text[:1]}<!-- c -->{text[1:]}",
        ]
        edge_cases += [f"<b>9</b>{text}", "&#49;&amp;"]
        attribute = draw.choice(["", "", ' keyed="hand"'])
        return f"<{name}{attribute}>{draw.choice([text] * 15 + edge_cases)}</{name}>"

    def generate_record() -> str:
        columns = [
            (column.label, column.data_type.simpleString())
            for column in INVOICE_COLUMNS
        ]
        extra_columns = [
            *draw.sample(columns, 2),
            ("supplierid", "bigint"),
            ("x:Notes", "string"),
        ]
        body = "".join(
            generate_element(*column)
            for column in draw.sample(columns + extra_columns, draw.randint(15, 19))
        )
        edge_cases = [
            "<row/>",
            f"<Row>{body}</Row>",
            f"<batch><row>{body}</row></batch>",
            "<!-- <row/> -->",
        ]
        return draw.choice([f"<row>{body}</row>"] * 12 + edge_cases)

    prolog = draw.choice(["", "\ufeff", '<?xml version="1.0" encoding="UTF-16"?>\n'])
    text = f"{prolog}<root>{''.join(generate_record() for _ in range(draw.randrange(15)))}</root>"
    return draw.choice(
        [text] * 12
        + [
            text[:-3],
            text + "junk",
            text + "<root/>",
            text.replace("<root>", "<root>&"),
        ]
    )


def _generate_landed_files(
    draw: _RandomSampler, paths: list[str], generate_content
) -> list[dict]:
    modified_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 7, 1),
        datetime(2024, 11, 3, 1, 30),
    ]
    versions = [
        (path, mtime)
        for path in paths
        for mtime in draw.sample(modified_times, draw.randint(1, 3))
    ]
    file_rows = [
        make_file_row(path, draw.choice([generate_content(draw)] * 14 + [""]), mtime)
        for path, mtime in versions
    ]
    return draw.with_repeats(file_rows)


def _build_gazetteer_file() -> dict:
    areas = [
        (geoid or "\\N", lat, lon)
        for geoid, points in CENTROIDS.items()
        for lat, lon in points
    ]
    records = [
        f'{lon}  \t{lat}\t{geoid}\t2.5\tNULL\t"\t1e1\t{index % 3 or ""}'
        for index, (geoid, lat, lon) in enumerate(areas)
    ]
    header = (
        "INTPTLONG  \tintptlat\tGEOID\tALAND\tAWATER\tNOTE\tALAND_SQMI\tAWATER_SQMI"
    )
    return make_file_row("gazetteer/zcta_2021.txt", "\r\n".join([header, "", *records]))


def generate_tables(seed: int) -> dict[str, list]:
    draw = _RandomSampler(seed)
    sites = ["a", "b 100%", "c #1", "Süd+Ost", "e", "f", "g", "h"]
    invoice_paths = [f"invoices/{site}/Supplier Transactions XML.xml" for site in sites]
    unmatched_invoice_paths = [invoice_paths[0] + ".bak", invoice_paths[0].lower()]
    invoice_files = _generate_landed_files(
        draw, invoice_paths + unmatched_invoice_paths, _generate_invoice_export
    )
    unmatched_order_paths = [
        "po_monthly/old/a.csv",
        "po_monthly/a.CSV",
        "po_monthly_old/a.csv",
        "po_monthly/a.csv\n",
    ]
    export_days = [
        date(2023, 12, 31),
        date(2024, 5, 30),
        date(2024, 6, 30),
        date(2024, 9, 30),
    ]
    exported_ids = [*range(1, 12), 40]
    feed_days = [date(2024, 7, day) for day in range(11, 18)]
    audit_bounds = [datetime(2024, 2, 1), datetime(2025, 2, 1)]
    metrics = ["TMAX", "tmax", " TMAX", "TMIN", "Prcp", "SNOW"]
    values = [1.0, 2.0, NAN, None, -999.9]
    return {
        "invoice_files": invoice_files,
        "po_files": _generate_landed_files(
            draw,
            [f"po_monthly/{site}.csv" for site in sites] + unmatched_order_paths,
            _generate_order_file,
        ),
        "gazetteer_files": [
            _build_gazetteer_file(),
            make_file_row("gazetteer/zcta_2021_draft.txt", "GEOID\tALAND\nx\ty\tz"),
        ],
        "po_lines": _lines(draw),
        "invoice_ledger": _generate_ledger(draw),
        "supplier_master": _generate_suppliers(draw),
        "supplier_exports": [
            (
                draw.maybe(exported_ids),
                draw.choice(export_days),
                "Acme",
                draw.maybe([30]),
                draw.maybe(POSTAL_CODES),
            )
            for _ in range(70)
        ],
        "zip_gazetteer": [
            (geoid, 1, 1, 1.0, 1.0, *point)
            for geoid, points in CENTROIDS.items()
            for point in points
        ],
        "weather_stations": [
            (
                f"S{index}",
                None,
                lat,
                lon,
                None,
                draw.maybe([date(2023, 12, 31), date(2024, 1, 1)], 0.2),
            )
            for index, (lat, lon) in enumerate(STATIONS)
        ],
        "weather_daily": _generate_daily_readings(draw),
        "weather_metrics": [
            (
                f"S{draw.randrange(9)}",
                draw.choice(feed_days),
                draw.choice(metrics),
                draw.choice(values),
                draw.arrival(),
            )
            for _ in range(400)
        ],
        "load_log": [
            (
                file["file_path"],
                draw.choice(
                    [
                        "SUPPLIER_TRANSACTIONS_RAW",
                        "supplier_transactions_raw",
                        "po_monthly",
                        " PO_MONTHLY",
                    ]
                ),
                draw.choice(audit_bounds)
                + timedelta(microseconds=draw.choice([-1, 0, 1])),
                draw.maybe([file["size_bytes"]] * 3 + [1]),
                draw.maybe([file["modified_at"]]),
                draw.maybe([1, 5], 0.5),
                draw.maybe([0, 2]),
                draw.choice(["loaded", "loaded", "LOADED", "failed"]),
            )
            for file in draw.choices(invoice_files, k=22)
        ],
    }


def write(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
