import hashlib
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from ledgervane.plans.loads import invoices
from ledgervane.plans.payables.ledger import upsert_landed_invoices
from ledgervane.schemas import INVOICE_COLUMNS, columns_to_schema
from ledgervane.session import checkpoint
from ledgervane.sources.landed_bytes import read_landing_folder
from ledgervane.sources.xml_documents import (
    read_documents,
    read_file_records,
    finalize_records,
)
from tests import plain_readers as plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    write_landing_files,
    make_file_row,
    to_sorted_rows,
    run_reference_sql,
)

EXPORT_PATH = "invoices/Supplier Transactions XML.xml"


def make_xml_document(*records):
    return "<root>" + "".join(f"<row>{record}</row>" for record in records) + "</root>"


def identified(number):
    return f"<SupplierTransactionID>{number}</SupplierTransactionID>"


def nulls_first_key(values):
    return [(value is not None, value) for value in values]


def test_typed_table_contains_latest_well_formed_version_per_export(
    spark, data_dir, warehouse
):
    loaded_df = invoices.load_supplier_invoices(spark, data_dir, warehouse.path)
    assert_same_rows(
        loaded_df,
        make_arrow_table(
            columns_to_schema(INVOICE_COLUMNS), plain.current_transactions(data_dir)
        ),
    )
    expected_rejects = [
        (file["file_path"], file["modified_at"])
        for file in plain.read_invoice_exports(data_dir, well_formed=False)
    ]
    assert_same_rows(
        warehouse.table("refused_documents").read().select("file_path", "modified_at"),
        expected_rejects,
    )


def test_raw_table_stores_each_well_formed_version_once_across_reruns(
    spark, data_dir, warehouse
):
    expected = [
        (
            file["file_path"],
            file["modified_at"],
            hashlib.sha256(file["file_text"].encode()).hexdigest(),
        )
        for file in plain.read_invoice_exports(data_dir)
    ]
    for _ in range(2):
        assert_same_rows(
            invoices.load_invoice_documents(spark, data_dir, warehouse.path), expected
        )
        rejected_df = (
            warehouse.table("refused_documents").read().filter("error IS NOT NULL")
        )
        assert rejected_df.count() == len(
            plain.read_invoice_exports(data_dir, well_formed=False)
        )


def test_view_reads_all_versions_in_whole_units(spark, data_dir):
    expected = plain.transactions(
        plain.read_invoice_exports(data_dir), invoices.VIEW_COLUMNS
    )
    invoices.supplier_transactions_view(spark, data_dir)
    view_df = spark.sql("SELECT * FROM supplier_transactions")
    assert_same_rows(
        view_df, make_arrow_table(columns_to_schema(invoices.VIEW_COLUMNS), expected)
    )

    projected_rows = [
        (row[0], row[1], row[9], row[6]) for row in expected if row[0] is not None
    ]
    expected_preview = sorted(
        projected_rows, key=lambda row: [(value is None, value) for value in row]
    )[:10]
    assert_same_rows(
        invoices.supplier_transactions_preview(spark, data_dir), expected_preview
    )


def test_flatten_returns_every_element_with_its_position(spark, data_dir):
    expected = [
        (file["file_path"], record_no, element_no, *element)
        for file in plain.latest(plain.read_invoice_exports(data_dir))
        for record_no, record in enumerate(
            plain.parse_xml_records(file["file_text"]), 1
        )
        for element_no, element in enumerate(record, 1)
    ]
    assert_same_rows(invoices.flatten_invoice_xml(spark, data_dir), expected)


def test_field_quality_accounts_for_every_record(spark, data_dir):
    exports = plain.latest(plain.read_invoice_exports(data_dir))
    records = [
        record
        for export in exports
        for record in plain.extract_transaction_records(export)
    ]
    expected = []
    for column in INVOICE_COLUMNS:
        counts = Counter()
        for record in records:
            texts = [text for name, text in record if name == column.label]
            if not texts or not texts[0]:
                counts["empty" if texts else "absent"] += 1
            else:
                counts[
                    (
                        "invalid"
                        if plain.value(texts[0], column.data_type) is None
                        else "valid"
                    )
                ] += 1
            counts["repeated"] += len(texts) > 1
        expected.append(
            (
                column.name,
                *[
                    counts[kind]
                    for kind in ("absent", "empty", "invalid", "valid", "repeated")
                ],
            )
        )
    assert_same_rows(invoices.invoice_field_quality(spark, data_dir), expected)


def test_upsert_applies_only_newer_edits_and_is_idempotent(spark, data_dir, warehouse):
    expected_by_id = {
        row[0]: (*row[:-1], "kept")
        for row in to_sorted_rows(
            run_reference_sql(data_dir, "latest_invoice_versions")
        )
    }
    sorted_rows = sorted(
        plain.current_transactions(data_dir),
        key=lambda row: nulls_first_key([row[-1], *row]),
    )
    for key, row in {row[0]: row for row in sorted_rows if row[0] is not None}.items():
        if key not in expected_by_id:
            expected_by_id[key] = (*row, "inserted")
        elif nulls_first_key([row[-1]]) > nulls_first_key([expected_by_id[key][-2]]):
            expected_by_id[key] = (*row, "updated")
    assert_same_rows(
        upsert_landed_invoices(spark, data_dir, warehouse.path), expected_by_id.values()
    )
    expected_on_rerun = [(*row[:-1], "kept") for row in expected_by_id.values()]
    assert_same_rows(
        upsert_landed_invoices(spark, data_dir, warehouse.path), expected_on_rerun
    )


def test_record_requires_id_element_but_allows_unparseable_id(spark):
    invoice_number_xml = "<SupplierInvoiceNumber>{}</SupplierInvoiceNumber>".format
    text = make_xml_document(
        invoice_number_xml("no id"),
        identified("") + invoice_number_xml("007"),
        identified("x") + invoice_number_xml(4) + invoice_number_xml(5),
        identified("2.5") + invoice_number_xml("") + "<TaxAmount>360.50</TaxAmount>",
    )
    documents_df = read_documents(
        make_df(spark, "invoice_files", [make_file_row(EXPORT_PATH, text)])
    )
    columns = ["supplier_transaction_id", "supplier_invoice_number", "tax_amount"]
    expected = [(None, "007", None), (None, "4", None)]
    assert_same_rows(
        invoices.parse_transactions(documents_df).select(*columns),
        [*expected, (3, "", Decimal("360.5"))],
    )
    assert_same_rows(
        invoices.parse_transactions(documents_df, invoices.VIEW_COLUMNS).select(
            *columns
        ),
        [*expected, (3, "", 361)],
    )


def test_malformed_update_preserves_previous_version(spark, warehouse):
    # The corruption is synthetic.
    versions = [
        make_file_row(
            EXPORT_PATH, make_xml_document(identified(1)), datetime(2024, 1, 1)
        ),
        make_file_row(
            EXPORT_PATH,
            make_xml_document(identified(2)) + "trailing junk",
            datetime(2024, 2, 1),
        ),
    ]
    stored_df = invoices.store_invoices(
        make_df(spark, "invoice_files", versions), warehouse
    )
    assert_same_rows(stored_df.select("supplier_transaction_id"), [(1,)])


def assert_parsed_records_match(
    texts_by_path: dict[str, str | None], files_df, block_bytes: int
) -> None:
    """Assert that records match the reference parser's and that files whose text is malformed or None are rejected."""
    parsed = finalize_records(
        checkpoint(read_file_records(files_df, "row", block_bytes)), latest_only=False
    )
    records_by_path = {
        path: plain.parse_xml_records(text or "")
        for path, text in texts_by_path.items()
    }
    expected = [
        (path, record_no, [name for name, _ in record], [text for _, text in record])
        for path, records in records_by_path.items()
        for record_no, record in enumerate(records or [], 1)
    ]
    assert_same_rows(
        parsed.rows.select("file_path", "record_no", "names", "texts"), expected
    )
    assert_same_rows(
        parsed.rejects.select("file_path"),
        [(path,) for path in records_by_path if records_by_path[path] is None],
    )


@pytest.mark.parametrize("block_bytes", [9, 70])
def test_records_and_rejects_are_independent_of_block_size(
    spark, tmp_path, block_bytes
):
    # Synthetic documents, half of them randomly corrupted.
    rng = random.Random(1)
    decoy = "<row><a>decoy</a></row>"
    fragments = [
        "<row><a>ü</a><b/></row>",
        "<row/>",
        "<row x='/>'><row>in</row></row>",
        " />",
        "&two;",
        f"<o>{decoy}</o>",
    ]
    fragments += [
        f"<!--{decoy}<? ]]> -->",
        f"<![CDATA[{decoy}<!--]]>",
        f"<?note {decoy}<![CDATA[ ?>",
        "-->?>",
    ]
    prolog = '<!DOCTYPE wurzel_ü [<!ENTITY two "x<row><a>1</a></row><row><a>2</a></row>">]><wurzel_ü a=">">'
    valid_texts = [
        f"{prolog}{''.join(rng.choices(fragments, k=12))}</wurzel_ü><!-- end -->"
        for _ in range(25)
    ]
    texts = [
        *valid_texts,
        "<root/>",
        f"<root/><!--{decoy * 9}-->",
        valid_texts[0] + "<wurzel_ü/>",
        "",
    ]
    for text in valid_texts:
        position = rng.randrange(len(text))
        texts.append(
            text[:position]
            + rng.choice(["", "<", "</row>", "<row>", "<!--"])
            + text[position + rng.randrange(9) :]
        )
    files = {f"{i}.xml": text for i, text in enumerate(texts)}
    assert_parsed_records_match(
        files,
        read_landing_folder(spark, write_landing_files(tmp_path, files)),
        block_bytes,
    )
    assert_parsed_records_match(
        files,
        make_df(
            spark, "invoice_files", [make_file_row(*file) for file in files.items()]
        ),
        block_bytes,
    )


def test_long_section_does_not_affect_parsed_records(spark):
    fields = "<a>1&#13;\r\n&amp;lt;<![CDATA[<b>]]]]>&gt;🙂</a><x:b c='d'> own<n>nested</n> tail </x:b>stray<a/>"
    records = f"<row>{fields}</row><row/>" * 9
    section = "<other>" + "<row><a>decoy</a></row>" * 90 + "</other>"
    contents = [
        records,
        section,
        section + records,
        records + section + records,
        records + section,
    ]
    files = {
        f"{i}.xml": f"<root>{content}</root>" for i, content in enumerate(contents)
    }
    assert_parsed_records_match(
        files,
        make_df(
            spark, "invoice_files", [make_file_row(*file) for file in files.items()]
        ),
        300,
    )


@pytest.mark.parametrize("block_bytes", [33, 1 << 20])
def test_xml_files_are_decoded_with_detected_encoding_or_rejected(
    spark, tmp_path, block_bytes
):
    def make_xml_with_declaration(encoding: str, text: str = "Süd-1") -> str:
        return f"<?xml version='1.0' encoding='{encoding}'?>" + make_xml_document(
            *[f"<a>{text}</a>"] * 9
        )

    # The mislabelled and truncated files are synthetic. In UTF-16, the rare characters contain the byte for `<`.
    files = {
        "latin": make_xml_with_declaration("iso-8859-1").encode("latin-1"),
        "little": ("\ufeff" + make_xml_with_declaration("UTF-16", "㱁Ā㰀🙂")).encode(
            "utf-16-le"
        ),
        "big": ("\ufeff" + make_xml_with_declaration("UTF-16", "Ā㱁🙂")).encode(
            "utf-16-be"
        ),
        "mark wins": make_xml_with_declaration("ISO-8859-1").encode("utf-8-sig"),
        "mislabelled": make_xml_with_declaration("UTF-8").encode("latin-1"),
        "no mark": make_xml_with_declaration("UTF-16").encode(),
        "unknown": make_xml_with_declaration("klingon").encode(),
        "cut": make_xml_with_declaration("UTF-16").encode("utf-16")[:-1],
    }
    texts_by_path = {path: plain.decode_xml(data) for path, data in files.items()}
    assert_parsed_records_match(
        texts_by_path,
        read_landing_folder(spark, write_landing_files(tmp_path, files)),
        block_bytes,
    )


def test_large_xml_file_is_split_losslessly_into_small_chunks(spark, tmp_path):
    text = (
        "<?xml version='1.0'?>\r\n"
        + make_xml_document(*map(identified, range(2_000)))
        + "\n"
    )
    chunks_df = read_documents(
        read_landing_folder(spark, write_landing_files(tmp_path, {EXPORT_PATH: text})),
        1_000,
    ).orderBy("piece_no")
    chunks = [row.file_text for row in chunks_df.collect()]
    assert "".join(chunks) == text and max(map(len, chunks)) < 1_100


def test_external_entities_are_not_fetched(spark, tmp_path):
    (tmp_path / "private.txt").write_text("made-up secret")
    text = (
        f'<!DOCTYPE root [<!ENTITY e SYSTEM "file://{tmp_path}/private.txt">]>'
        + make_xml_document("<a>&e;</a>")
    )
    records_df = read_file_records(
        make_df(spark, "invoice_files", [make_file_row(EXPORT_PATH, text)]), "row"
    )
    assert_same_rows(records_df.filter("record_no = 1").select("texts"), [([""],)])
