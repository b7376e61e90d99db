import os
import random
from datetime import UTC, datetime

import pytest

from ledgervane.errors import MissingInputError
from ledgervane.plans.loads import gazetteer, inferred, invoices, orders
from ledgervane.plans.loads.folder import load_folder
from ledgervane.plans.loads.staging import (
    GAZETTEER_PATH,
    INVOICE_SUFFIX,
    filter_monthly_order_files,
    find_pending_versions,
)
from ledgervane.sources import landing
from ledgervane.sources.delimited import CSV, TSV, read_records
from ledgervane.sources.inputs import read_input
from ledgervane.sources.landed_bytes import read_landing_folder
from tests import plain_readers as plain
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    read_input_rows,
    write_landing_files,
    make_file_row,
)

MARCH = datetime(2024, 3, 10, 2, 30)
APRIL = datetime(2024, 4, 1)

# Synthetic CSV files with stray quotes.
INCH_MARKS_CSV = (
    "PurchaseOrderID,Description,ReceivedOuters\n"
    '1,9" tube,1\n2,"two\nlines",1\n3,box,x\n4,6" pipe,1\n5,box,y\n6,box,1\n'
)
UNCLOSED_QUOTE_CSV = 'a,b\n9" tube,1\n2,3\n"unclosed,4\n5,6\n'


def test_landing_folder_lists_all_files_with_unescaped_relative_path_and_utc_mtime(
    spark, tmp_path
):
    files = {
        "site 100%/Süd+Ost #1.csv": "ü\r\n",
        "_east.csv": "a",
        ".hidden/[x]/empty.csv": "",
    }
    folder = write_landing_files(tmp_path / "landing %41 area", files)
    for name in files:
        os.utime(f"{folder}/{name}", (0, MARCH.replace(tzinfo=UTC).timestamp()))
    expected = [(name, MARCH, len(text.encode())) for name, text in files.items()]
    assert_same_rows(
        read_landing_folder(spark, f"{folder}/").drop("location"), expected
    )


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="does not exist"):
        read_landing_folder(spark, str(tmp_path / "nowhere"))


def test_wildcard_prefix_filter_is_pushed_down(spark, small_dir):
    filtered_df = filter_monthly_order_files(
        read_input(spark, small_dir, "po_files")
    ).select("file_path")
    assert "StringStartsWith(file_path,po_monthly/)" in get_final_plan(filtered_df)


def test_wildcard_treats_only_asterisk_as_metacharacter(spark):
    paths = [
        "a+b (1)/x.csv",
        "a+b (1)/.csv",
        "a+b (1)/y/x.csv",
        "aab 1/x.csv",
        "a+b (1)/xcsv",
    ]
    files_df = make_df(spark, "po_files", [make_file_row(path, "") for path in paths])
    assert_same_rows(
        files_df.filter(landing.path_matches_wildcard("a+b (1)/*.csv")).select(
            "file_path"
        ),
        zip(paths[:2]),
    )


def test_file_is_pending_until_exact_version_loads_successfully(spark):
    attempts = {
        "done": ("raw", 1, MARCH, "loaded"),
        "edited": ("RAW", 1, APRIL, "loaded"),
        "unknown size": ("RAW", None, MARCH, "loaded"),
        "other status": ("RAW", 1, MARCH, "LOADED"),
        "other table": ("ORDERS", 1, MARCH, "loaded"),
    }
    log_rows = [
        (path, table, APRIL, size, mtime, 1, 0, status)
        for path, (table, size, mtime, status) in attempts.items()
    ]
    files_df = make_df(
        spark, "invoice_files", [make_file_row(path, "x", MARCH) for path in attempts]
    )
    pending_df = find_pending_versions(
        files_df, make_df(spark, "load_log", log_rows), "RAW"
    ).select("file_path", "reason")
    expected = [
        ("edited", "changed"),
        ("unknown size", "changed"),
        ("other status", "retry"),
        ("other table", "new"),
    ]
    assert_same_rows(pending_df, expected)


@pytest.mark.parametrize(
    "dialect, block_bytes", [(CSV, 1), (CSV, 7), (CSV, 30), (CSV, 1 << 20), (TSV, 7)]
)
def test_records_are_independent_of_block_size(spark, tmp_path, dialect, block_bytes):
    rng = random.Random(1)
    tokens = ['"', '"', '""', ",", "\t", "\n", "\n", "\r\n", "\r", " ", "a", "ü"]
    texts = [
        INCH_MARKS_CSV,
        UNCLOSED_QUOTE_CSV,
        "",
        "\n" * 40,
        '\ufeff"a\nb",c\n\ufeff1,2',
        'a\n"' + "\n\r\n" * 99 + '"\n\nb',
    ]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(150)]
    files = {f"[{i}] 100% {{ü}}.csv": text for i, text in enumerate(texts)}
    chunked_df = read_records(
        read_landing_folder(spark, write_landing_files(tmp_path, files)),
        dialect,
        block_bytes=block_bytes,
    )
    whole_file_df = read_records(
        make_df(spark, "po_files", [make_file_row(*file) for file in files.items()]),
        dialect,
    )
    columns = ["file_path", "record_no", "names", "record_text", "texts"]
    assert_same_rows(chunked_df.select(*columns), whole_file_df.select(*columns))


def test_each_load_runs_independently_from_landing_folder(spark, tmp_path, warehouse):
    files = {
        "po_monthly/_east.csv": INCH_MARKS_CSV,
        "po_monthly/empty.csv": "",
        f".{INVOICE_SUFFIX}": "<root><row><SupplierTransactionID>7</SupplierTransactionID></row></root>",
        GAZETTEER_PATH: "GEOID\n00501\n",
    }
    load_kwargs = {
        "spark": spark,
        "data_dir": "unused",
        "landing_dir": write_landing_files(tmp_path / "landing", files),
    }
    history_df = orders.po_load_history(
        **load_kwargs, output_dir=warehouse.path
    ).select("file_name", "rows_loaded")
    assert_same_rows(
        history_df, [("po_monthly/_east.csv", 4), ("po_monthly/empty.csv", 0)]
    )
    assert_same_rows(
        warehouse.table("order_lines").read().select("purchase_order_id"),
        zip([1, 2, 4, 6]),
    )
    assert_same_rows(
        warehouse.table("rejected_order_records").read().select("record_no"),
        zip([3, 5]),
    )
    assert_same_rows(
        invoices.load_supplier_invoices(**load_kwargs).select(
            "supplier_transaction_id"
        ),
        [(7,)],
    )
    assert_same_rows(
        gazetteer.load_zip_areas(**load_kwargs).select("geoid"), [("00501",)]
    )
    assert inferred.load_inferred_table(**load_kwargs).count() == 6


def test_ingestion_audit_accounts_for_every_sample_record(
    spark, sample_dir, tmp_path, warehouse
):
    files = {
        file["file_path"]: file["file_bytes"]
        for file in read_input_rows(sample_dir, "landing_files")
    }
    files |= {
        file["file_path"]: file["file_text"].encode()
        for file in read_input_rows(sample_dir, "gazetteer_files")
    }
    assert_same_rows(
        load_folder(write_landing_files(tmp_path / "landing", files), warehouse),
        plain.expected_ingestion_audit(files),
    )
