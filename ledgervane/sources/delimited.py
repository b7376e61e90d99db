"""Parse CSV and TSV files by each file's own header, using only built-in Spark functions.

Spark's CSV source is unsuitable for these loads. It applies one header to all files by position, which
silently swaps reordered columns, and it can neither number records nor read text from a table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.functions.parsing import parse_as
from ledgervane.operators.columns import with_columns_evaluated_once
from ledgervane.operators.ranking import top_per_group
from ledgervane.schemas import FileColumn
from ledgervane.session import staged
from ledgervane.sources.delimited_blocks import read_chunks
from ledgervane.sources.landed_bytes import BLOCK_BYTES, is_file_backed
from ledgervane.sources.landing import LISTING_COLUMNS, VERSION_KEY
from ledgervane.sources.records import (
    ParsedFiles,
    Parser,
    field_text,
    is_record,
    is_unreadable,
    load_status,
    with_column_positions,
    with_typed_columns,
)

# Field values treated as null after trimming spaces.
NULL_TOKENS = ("", "\\N", "NULL")

# Longer texts are split into chunks of this many records so that tasks can parse them in parallel.
RECORDS_PER_CHUNK = 10_000

_BYTE_ORDER_MARK = "\ufeff"
_EMPTY_LINES = r"(?:\r?\n)*+"


@dataclass(frozen=True)
class Dialect:
    """A delimited file format: an ASCII delimiter and whether fields may be double-quoted.

    All patterns use possessive quantifiers, so they run in linear time and constant stack space on any input.
    """

    delimiter: str
    quoted: bool

    @property
    def delimiter_pattern(self) -> str:
        return rf"\x{ord(self.delimiter):02x}"

    @property
    def field_pattern(self) -> str:
        # Quoting can only begin at the start of a field, so a stray quote cannot consume later records.
        quoted_pattern = r'(?: *+(?:"[^"]*+")++)?+' if self.quoted else ""
        return rf"{quoted_pattern}(?:[^{self.delimiter_pattern}\r\n]++|\r(?!\n))*+"

    @property
    def record_pattern(self) -> str:
        unquoted_pattern = r'[^"\r\n]++(?=\r?\n|\z)'
        fields_pattern = (
            rf"{self.field_pattern}(?:{self.delimiter_pattern}{self.field_pattern})*+"
        )
        return rf"{_EMPTY_LINES}(?!\z)({unquoted_pattern}|{fields_pattern})"


CSV = Dialect(",", quoted=True)
TSV = Dialect("\t", quoted=False)


def read_headers(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each file listing with its lowercase header `names`, which is an empty array for an empty file."""
    return _with_header(files, dialect).select(
        *LISTING_COLUMNS, _parse_header_names(dialect).alias("names")
    )


def read_records(
    files: DataFrame,
    dialect: Dialect,
    records_per_chunk: int = RECORDS_PER_CHUNK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the records of each file version in `files`, ignoring duplicate listings.

    `names` holds the lowercase header, `texts` the trimmed fields with null tokens converted to null,
    and `record_text` the raw record. The header is record 0; empty lines are skipped.
    """
    return _parse_records(
        _split_into_chunks(files, dialect, records_per_chunk, block_bytes), dialect
    )


def _with_header(files: DataFrame, dialect: Dialect) -> DataFrame:
    text = F.col("file_text")
    text_without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    header = F.regexp_extract(text, f"^{dialect.record_pattern}", 1)
    return files.withColumn("file_text", text_without_bom).withColumn("header", header)


def _parse_header_names(dialect: Dialect) -> Column:
    header = F.col("header")
    return F.when(header != "", _fields(F.lower(header), dialect)).otherwise(F.array())


def _split_into_chunks(
    files: DataFrame,
    dialect: Dialect,
    records_per_chunk: int = RECORDS_PER_CHUNK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split each file version into record-aligned chunks, each with the header's `names`."""
    if not is_file_backed(files):
        return _split_texts_into_chunks(files, dialect, records_per_chunk)
    chunks_df = read_chunks(files, dialect.record_pattern, block_bytes)
    with_header_df = _with_header(
        chunks_df.withColumn("file_text", F.coalesce("beginning", "piece")), dialect
    )
    chunk = F.when(F.col("beginning").isNull(), F.col("file_text")).otherwise(
        F.col("piece")
    )
    return with_header_df.select(
        *LISTING_COLUMNS,
        _parse_header_names(dialect).alias("names"),
        "first_record_no",
        chunk.alias("piece"),
    )


def _split_texts_into_chunks(
    files: DataFrame, dialect: Dialect, records_per_chunk: int
) -> DataFrame:
    text = F.col("file_text")
    chunk_matches = F.regexp_extract_all(
        text, F.lit(rf"\G(?:{dialect.record_pattern}){{1,{records_per_chunk}}}+"), 0
    )
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    chunks = F.when(
        (newline_count >= records_per_chunk) & (F.col("header") != ""), chunk_matches
    ).otherwise(F.array(text))
    chunks_df = _with_header(files, dialect).select(
        *LISTING_COLUMNS, "header", F.posexplode(chunks).alias("piece_no", "piece")
    )
    # A single shuffle both deduplicates listings and distributes a large file's chunks across partitions.
    deduplicated_df = top_per_group(
        chunks_df, [*VERSION_KEY, "piece_no"], ["size_bytes"], 1
    )
    first_record_no = F.col("piece_no").cast("bigint") * records_per_chunk
    return deduplicated_df.select(
        *LISTING_COLUMNS,
        _parse_header_names(dialect).alias("names"),
        first_record_no.alias("first_record_no"),
        "piece",
    )


def _parse_records(chunks_df: DataFrame, dialect: Dialect) -> DataFrame:
    chunk_records = F.regexp_extract_all("piece", F.lit(rf"\G{dialect.record_pattern}"))
    record_no = F.col("first_record_no") + F.coalesce("place", F.lit(0))
    field_values = F.transform(
        _fields(F.col("record_text"), dialect),
        lambda text: F.when(~text.isin(*NULL_TOKENS), text),
    )
    records_df = chunks_df.select(
        "*", F.posexplode_outer(chunk_records).alias("place", "record_text")
    )
    numbered_df = records_df.withColumn("record_no", record_no).drop(
        "piece", "first_record_no", "place"
    )
    return with_columns_evaluated_once(numbered_df, {"texts": field_values})


def _fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into fields, removing enclosing quotes and trimming spaces."""
    split_fields = F.transform(
        F.split(record, dialect.delimiter_pattern), lambda field: F.trim(field)
    )
    if not dialect.quoted:
        return split_fields
    terminated_record = F.concat(record, F.lit(dialect.delimiter))
    raw_fields = F.regexp_extract_all(
        terminated_record,
        F.lit(rf"\G({dialect.field_pattern}){dialect.delimiter_pattern}"),
    )
    return F.when(
        record.contains('"'),
        F.transform(raw_fields, lambda field: _unquote(F.trim(field))),
    ).otherwise(split_fields)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.trim(unescaped)).otherwise(field)


def read_validated_records(
    files: DataFrame,
    dialect: Dialect,
    columns: Sequence[FileColumn],
    parse: Parser = parse_as,
) -> DataFrame:
    """Parse records into `typed` by header name and set a rejection `reason` on invalid ones.

    Columns missing from a file are null; those not listed in `columns` go to `extra_columns`.
    """
    columns = [column._replace(label=column.label.lower()) for column in columns]
    field_count_diff = F.size("texts") - F.size("names")
    bad_column = F.when(
        field_count_diff == 0,
        F.coalesce(*[F.when(is_unreadable(column), column.name) for column in columns]),
    )
    reason = (
        F.when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(F.col("bad_column").isNotNull(), "bad_value")
    )
    extra_names = F.array_except(
        "names", F.lit(["", *[column.label for column in columns]])
    )
    # Compute header-derived columns once per chunk rather than once per record.
    chunks_df = with_column_positions(
        _split_into_chunks(files, dialect), columns
    ).withColumn("extra_names", extra_names)
    typed_df = with_typed_columns(_parse_records(chunks_df, dialect), columns, parse)
    return (
        with_columns_evaluated_once(typed_df, {"bad_column": bad_column})
        .withColumn("reason", F.when(is_record(), reason))
        .select(
            *LISTING_COLUMNS,
            "record_no",
            "typed",
            F.map_from_arrays(
                "extra_names", F.transform("extra_names", field_text)
            ).alias("extra_columns"),
            "reason",
            "bad_column",
            F.when(F.col("reason").isNotNull(), F.col("record_text")).alias(
                "record_text"
            ),
        )
    )


def split_valid_and_rejected(validated_df: DataFrame) -> ParsedFiles:
    """Split validated records into valid and rejected rows, and count both per file."""
    is_rejected = F.col("reason").isNotNull()
    counts_df = validated_df.groupBy(*LISTING_COLUMNS).agg(
        F.count_if(is_record()).alias("rows_parsed"),
        F.count_if(is_record() & ~is_rejected).alias("rows_loaded"),
        F.count_if(is_rejected).alias("error_count"),
    )
    return ParsedFiles(
        rows=validated_df.filter(is_record() & ~is_rejected).select(
            *VERSION_KEY, "record_no", "typed", "extra_columns"
        ),
        rejects=validated_df.filter(is_rejected).select(
            "file_path", "record_no", "reason", "bad_column", "record_text"
        ),
        versions=counts_df.withColumn("load_status", load_status()),
    )


@contextmanager
def parsed_once(
    files: DataFrame, dialect: Dialect, columns: Sequence[FileColumn]
) -> Iterator[ParsedFiles]:
    """Parse and stage `files` so that rows, rejects and counts can be written without reparsing."""
    with staged(read_validated_records(files, dialect, columns)) as validated_df:
        yield split_valid_and_rejected(validated_df)
