import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgervane.errors import MissingInputError
from ledgervane.plans.loads import inferred, orders
from ledgervane.schemas import DATE, ORDER_LINE_COLUMNS, FileColumn
from ledgervane.sources.delimited import CSV, read_records
from tests import awkward_tables
from tests import plain_readers as plain
from tests.support import assert_same_rows, make_df, make_file_row


@pytest.fixture
def current_files(data_dir):
    return plain.latest(plain.order_files(data_dir))


def expected_rejects(files):
    return [
        (file["file_path"], record.number, *record.fault(), record.text)
        for file in files
        for record in plain.parse_file_records(file)
        if record.fault()
    ]


def test_tolerant_load_stores_valid_records_and_quarantines_invalid(
    spark, data_dir, current_files, warehouse
):
    assert_same_rows(
        orders.load_po_lines(spark, data_dir, warehouse.path),
        plain.order_lines(current_files),
    )
    assert_same_rows(
        warehouse.table("rejected_order_records").read(),
        expected_rejects(current_files),
    )

    known_columns = {"", *[column.label.lower() for column in ORDER_LINE_COLUMNS]}
    valid = [
        record
        for file in current_files
        for record in plain.parse_file_records(file)
        if not record.fault()
    ]
    extra_fields = [
        field
        for record in valid
        for field in record.fields.items()
        if field[0] not in known_columns
    ]
    assert_same_rows(
        warehouse.table("order_lines").read().select(F.explode("extra_columns")),
        extra_fields,
    )


def test_rejected_records_job_runs_standalone(spark, data_dir, current_files):
    assert_same_rows(
        orders.po_rejected_records(spark, data_dir), expected_rejects(current_files)
    )


def test_strict_load_rejects_entire_file_on_any_error(
    spark, data_dir, current_files, warehouse
):
    error_counts = Counter(path for path, *_ in expected_rejects(current_files))
    valid_files = [
        file for file in current_files if file["file_path"] not in error_counts
    ]
    assert_same_rows(
        orders.load_po_files_strict(spark, data_dir, warehouse.path),
        plain.order_lines(valid_files),
    )
    assert_same_rows(
        warehouse.table("refused_order_files")
        .read()
        .select("file_path", "error_count"),
        error_counts.items(),
    )


def test_history_has_an_entry_for_every_file(spark, data_dir, current_files):
    expected, now = [], datetime(2025, 2, 1)
    for file in current_files:
        loaded = len(plain.order_lines([file]))
        skipped = len(expected_rejects([file]))
        status = "loaded" if not skipped else "partial" if loaded else "failed"
        metadata = file["file_path"], file["modified_at"], file["size_bytes"]
        expected.append((*metadata, loaded + skipped, loaded, skipped, status, now))
    assert_same_rows(orders.po_load_history(spark, data_dir), expected)


def test_header_drift(spark, data_dir, current_files):
    known_columns = [column.label.lower() for column in ORDER_LINE_COLUMNS]
    expected = []
    for file in current_files:
        header, _ = plain.parse_delimited(file["file_text"])
        positions = [header.index(name) for name in known_columns if name in header]
        missing = ",".join(sorted({*known_columns} - {*header}))
        extra = ",".join(sorted({*header} - {*known_columns}))
        expected.append(
            (
                file["file_path"],
                len(header),
                missing,
                extra,
                positions != sorted(positions),
            )
        )
    assert_same_rows(orders.po_header_drift(spark, data_dir), expected)


def test_revisions_compare_the_last_two_versions(spark, data_dir):
    history = defaultdict(list)
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for file in plain.order_files(data_dir):
        history[file["file_path"]].append(file)
    for versions in history.values():
        for version_index, file in enumerate(
            versions[-2:] if len(versions) > 1 else []
        ):
            for line in plain.order_lines([file]):
                totals[line[0], line[2], line[3]][version_index] += 1
                totals[line[0], line[2], line[3]][
                    version_index + 2
                ] += plain.compute_line_amount(line)
    expected = [
        (*order, *metrics)
        for order, metrics in totals.items()
        if metrics[0::2] != metrics[1::2]
    ]
    assert_same_rows(orders.po_file_revisions(spark, data_dir), expected)


def infer_expected_type(values):
    matches = [
        re.fullmatch(r"[+-]?(0|[1-9][0-9]*)(?:\.([0-9]+))?", value) for value in values
    ]
    if values and all(matches):
        int_digits = max(len(match[1]) for match in matches)
        scale = max(len(match[2] or "") for match in matches)
        if not scale and int_digits <= 18:
            return "bigint"
        return (
            f"decimal({int_digits + scale},{scale})"
            if int_digits + scale <= 38
            else "string"
        )
    return (
        "date"
        if values and all(plain.value(value, DATE) for value in values)
        else "string"
    )


def test_inferred_schema_fits_every_value(spark, data_dir, current_files, warehouse):
    files = [plain.parse_delimited(file["file_text"]) for file in current_files]
    records = [
        record.fields
        for _, file_records in files
        for record in file_records
        if not record.surplus
    ]
    expected = []
    for name, file_count in Counter(
        name for header, _ in files for name in set(header) if name
    ).items():
        values = [fields[name] for fields in records if fields.get(name) is not None]
        expected.append((name, infer_expected_type(values), file_count, len(values)))
    assert_same_rows(
        inferred.infer_po_schema(spark, data_dir, warehouse.path), expected
    )
    template = warehouse.table("po_monthly_template").read()
    assert template.isEmpty() and sorted(template.dtypes) == sorted(
        row[:2] for row in expected
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_inferred_table_preserves_all_values(spark, data_dir, current_files):
    table = inferred.load_inferred_table(spark, data_dir)
    columns = [
        FileColumn(field.name, field.name, field.dataType) for field in table.schema
    ]
    records = [
        record
        for file in current_files
        for record in plain.parse_file_records(file)
        if not record.surplus
    ]
    assert {name for record in records for name in record.fields if name} <= set(
        table.columns
    )
    assert_same_rows(table, [record.values(columns) for record in records])


def test_inferred_table_from_tab_delimited_files(spark, small_dir):
    table = inferred.load_inferred_table(
        spark, small_dir, wildcard="gazetteer/*2021.txt", table="areas"
    )
    assert table.dtypes[:2] == [("geoid", "string"), ("aland", "bigint")]
    assert_same_rows(
        table.select("geoid", "aland"),
        [area[1:3] for area in plain.zip_areas(small_dir)],
    )


def test_inferred_table_supports_per_file_delimiters_and_arbitrary_column_names(
    spark, tmp_path
):
    files = [
        make_file_row("mixed/a.CSV", "id,table_write\n1,77\n"),
        make_file_row("mixed/b.txt", "table_write\tid\n78\t2\n"),
    ]
    data_dir = awkward_tables.write(
        tmp_path, {"po_files": [*files, make_file_row("c.csv", 'id;note\n3;"a;b"\n')]}
    )
    table = inferred.load_inferred_table(spark, data_dir, wildcard="mixed/*")
    assert_same_rows(table.select("id", "table_write"), [(1, 77), (2, 78)])
    assert_same_rows(
        inferred.load_inferred_table(spark, data_dir, wildcard="c.csv", delimiter=";"),
        [(3, "a;b")],
    )


def test_schema_inference_handles_thousands_of_columns(spark, tmp_path):
    files = [
        make_file_row(
            f"po_monthly/{file}.csv", ",".join(f"c{file}_{n}" for n in range(100))
        )
        for file in range(51)
    ]
    assert (
        inferred.infer_po_schema(
            spark, awkward_tables.write(tmp_path, {"po_files": files})
        ).count()
        == 5_100
    )


def test_schema_inference_raises_without_input_files(spark, empty_dir):
    with pytest.raises(MissingInputError, match="no file with a header"):
        inferred.load_inferred_table(spark, empty_dir)


def test_schema_inference_returns_expected_types(spark, warehouse):
    files = [
        make_file_row(
            "a.csv",
            f"id,zip,price,wide,huge\n1,00501,1.5,{'9' * 19},{'9' * 38}\nNULL,92093,-120,1,0.5\n",
        ),
        make_file_row("b.csv", "Day,ID,blank\n1/2/2013,\\N,\n2013-01-03,+7,\n"),
    ]
    table = inferred.store_inferred_table(
        make_df(spark, "po_files", files), CSV, warehouse, "example"
    )
    assert dict(table.dtypes) == {
        "id": "bigint",
        "zip": "string",
        "price": "decimal(4,1)",
        "wide": "decimal(19,0)",
        "huge": "string",
        "day": "date",
        "blank": "string",
    }
    assert_same_rows(
        table.select("id", "zip"),
        [(1, "00501"), (None, "92093"), (None, None), (7, None)],
    )


@pytest.mark.parametrize("records_per_piece", [1, 4])
def test_parsed_records_are_independent_of_chunk_size(
    spark, awkward_dir, records_per_piece
):
    files = spark.read.parquet(f"{awkward_dir}/po_files.parquet")
    assert_same_rows(
        read_records(files, CSV, records_per_piece), read_records(files, CSV)
    )


def test_unbalanced_quotes_do_not_affect_other_records(spark):
    # The malformed records are synthetic.
    files = make_df(
        spark,
        "po_files",
        [make_file_row("a.csv", 'a,b\n9" tube,1\n2,3\n"unclosed,4\n5,6\n')],
    )
    records = (
        read_records(files, CSV).filter("record_no > 0").select("record_no", "texts")
    )
    assert_same_rows(
        records,
        enumerate([['9" tube', "1"], ["2", "3"], ['"unclosed', "4"], ["5", "6"]], 1),
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a "quote", and\r\na break' * 100_000
    files = make_df(
        spark,
        "po_files",
        [make_file_row("a.csv", 'a,b\n"' + text.replace('"', '""') + '",1')],
    )
    assert_same_rows(
        read_records(files, CSV).filter("record_no > 0").select("texts"),
        [([text, "1"],)],
    )


def test_failed_update_leaves_previous_table_version_readable(
    spark, tmp_path, warehouse
):
    line = {
        "received_outers": 10**18,
        "expected_unit_price_per_outer": Decimal(1),
        "loaded_at": datetime(2024, 1, 1),
    }
    with pytest.raises(PySparkException, match="too large"):
        orders.po_line_amounts(
            spark, awkward_tables.write(tmp_path, {"po_lines": [line]}), warehouse.path
        )
    assert_same_rows(
        warehouse.table("po_lines").read().select("received_outers", "po_amount"),
        [(10**18, None)],
    )
