"""Read records from XML documents.

Parsing runs in Python over Arrow batches because Spark's `from_xml` accepts some malformed documents,
loses element order, and returns markup for elements that have children. The standard library parser
only splits documents into field names and texts; Spark does everything else.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial
from typing import IO
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgervane.operators.joins import skew_join
from ledgervane.sources.landed_bytes import BLOCK_BYTES, flat_map_rows, is_file_backed
from ledgervane.sources.landing import (
    LISTING_COLUMNS,
    VERSION_KEY,
    deduplicate_versions,
)
from ledgervane.sources.records import ParsedFiles, is_record
from ledgervane.sources.xml_blocks import (
    CHUNK_SCHEMA,
    split_text,
    can_split_evenly,
    read_chunks,
)

_RECORD_SCHEMA = "record_no bigint, names array<string>, texts array<string>, record_count bigint, error string"
# The text is already decoded, so a document's declared encoding no longer applies.
_ENCODING = "utf-8"
_WHITESPACE = " \t\r\n"
_RECORD_DEPTH, _FIELD_DEPTH = 2, 3


def read_documents(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read the text of each file version once: whole if stored inline, or in chunks from a large file."""
    if is_file_backed(files):
        return read_chunks(files, block_bytes)
    empty_string = F.lit("")
    return deduplicate_versions(files).select(
        *LISTING_COLUMNS,
        F.lit(0).cast("bigint").alias("piece_no"),
        empty_string.alias("opening"),
        "file_text",
        empty_string.alias("closing"),
        F.lit(None).cast("string").alias("error"),
    )


def read_records(
    documents: DataFrame, record_tag: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Parse the output of `read_documents` into records, one per `record_tag` child of the root.

    `names` holds a record's child element names as written, and `texts` their trimmed direct text. Records
    are numbered within their chunk, whose row 0 holds the `record_count` or an `error`. A malformed document
    yields no records if it was read whole. If it was read in chunks, `finalize_records` drops its records.
    """
    # A file may have grown since its size was listed.
    size = F.greatest("size_bytes", F.octet_length("file_text"))
    is_large = (
        (size > block_bytes) & (F.col("piece_no") == 0) & (F.col("closing") == "")
    )
    split_document = partial(
        _split_into_chunks, record_tag=record_tag, block_bytes=block_bytes
    )
    chunks = flat_map_rows(
        documents.filter(is_large),
        split_document,
        CHUNK_SCHEMA,
        long_text="file_text",
        as_file=True,
    )
    rebalanced_chunks = chunks.hint("rebalance", "file_path", "piece_no")
    return _parse_chunks(
        documents.filter(~is_large).unionByName(
            rebalanced_chunks, allowMissingColumns=True
        ),
        record_tag,
    )


def read_file_records(
    files: DataFrame, record_tag: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like `read_records`, but read directly from a landing table, for callers that do not need the documents."""
    documents = read_documents(files, block_bytes)
    return (
        _parse_chunks(documents, record_tag)
        if is_file_backed(files)
        else read_records(documents, record_tag, block_bytes)
    )


def _parse_chunks(chunks: DataFrame, record_tag: str) -> DataFrame:
    chunk_texts = chunks.select(
        *LISTING_COLUMNS,
        "piece_no",
        "error",
        F.concat("opening", "file_text", "closing").alias("text"),
    )
    parse = partial(_parse_records, record_tag=record_tag)
    return flat_map_rows(
        chunk_texts,
        parse,
        _RECORD_SCHEMA,
        [*LISTING_COLUMNS, "piece_no"],
        long_text="text",
        as_file=True,
    )


def finalize_records(records: DataFrame, latest_only: bool) -> ParsedFiles:
    """Renumber materialized `records` across each document, and reject any document with a malformed chunk.

    With `latest_only`, return only the rows and versions of each path's latest well-formed document.
    """
    chunks = records.filter(~is_record()).select(
        *LISTING_COLUMNS, "piece_no", "record_count", "error"
    )
    version_window = (
        Window.partitionBy("file_path").orderBy("modified_at").rangeBetween(0, 0)
    )
    valid_chunks = chunks.withColumn(
        "errors", F.count("error").over(version_window)
    ).filter("errors = 0")
    if latest_only:
        latest_modified_at = F.max("modified_at").over(Window.partitionBy("file_path"))
        valid_chunks = valid_chunks.withColumn("latest", latest_modified_at).filter(
            "modified_at = latest"
        )
    record_offset = F.sum("record_count").over(
        Window.partitionBy(*VERSION_KEY).orderBy("piece_no")
    ) - F.col("record_count")
    chunk_key = [*VERSION_KEY, "piece_no"]
    valid_records = skew_join(
        records.filter(is_record()),
        valid_chunks.select(*chunk_key, record_offset.alias("before")),
        chunk_key,
    )
    renumbered_records = valid_records.withColumn(
        "record_no", F.col("record_no") + F.col("before")
    )
    failed_chunks = chunks.filter(F.col("error").isNotNull())
    return ParsedFiles(
        rows=renumbered_records.drop("piece_no", "before", "record_count", "error"),
        rejects=failed_chunks.groupBy(*LISTING_COLUMNS).agg(
            F.min_by("error", "piece_no").alias("error")
        ),
        versions=valid_chunks.filter("piece_no = 0").select(*LISTING_COLUMNS),
    )


def _find_parse_error(parser: expat.XMLParserType, document: IO[bytes]) -> str | None:
    try:
        while len(block := document.read(BLOCK_BYTES)) == BLOCK_BYTES:
            parser.Parse(block)
        parser.Parse(block, True)
    except expat.ExpatError as error:
        return str(error)
    return None


def _split_into_chunks(
    file_text: IO[bytes],
    record_tag: str,
    block_bytes: int,
    error: str | None = None,
    **_: object,
) -> Iterable[tuple]:
    if error := error or _find_parse_error(expat.ParserCreate(_ENCODING), file_text):
        return [(0, "", "", "", error)]
    if can_split_evenly(file_text, block_bytes):
        return split_text(file_text, block_bytes)
    return _extract_record_chunks(file_text, record_tag, block_bytes)


def _extract_record_chunks(
    document: IO[bytes], record_tag: str, block_bytes: int
) -> Iterator[tuple]:
    """Yield `CHUNK_SCHEMA` rows holding only a well-formed document's records, fields and direct field text.

    This is slower than `split_text`, but skips other elements without buffering them, regardless of their size.
    """
    tag_stack, record_parts, records = [], [], []

    def is_record_or_field() -> bool:
        return (
            _RECORD_DEPTH <= len(tag_stack) <= _FIELD_DEPTH
            and tag_stack[_RECORD_DEPTH - 1] == record_tag
        )

    def handle_start(name: str, _: dict) -> None:
        tag_stack.append(name)
        if is_record_or_field():
            record_parts.append(f"<{name}>")

    def handle_data(text: str) -> None:
        if len(tag_stack) == _FIELD_DEPTH and is_record_or_field():
            # An unescaped carriage return would be normalized to a line feed when parsed again.
            record_parts.append(escape(text, {"\r": "&#13;"}))

    def handle_end(name: str) -> None:
        if is_record_or_field():
            record_parts.append(f"</{name}>")
            if len(tag_stack) == _RECORD_DEPTH:
                records.append("".join(record_parts))
                record_parts.clear()
        tag_stack.pop()

    parser = expat.ParserCreate(_ENCODING)
    parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
    parser.CharacterDataHandler, parser.buffer_text = handle_data, True
    document.seek(0)
    for chunk_no, block in enumerate(
        itertools.chain(iter(partial(document.read, block_bytes), b""), [b""])
    ):
        parser.Parse(block, not block)
        # Chunk 0 represents the document, so emit it even if there are no records.
        if records or not chunk_no:
            yield chunk_no, "<records>", "".join(records), "</records>", None
            records.clear()


def _parse_records(
    text: IO[bytes], error: str | None, record_tag: str, **_: object
) -> Iterator[tuple]:
    # ElementTree's own parser would expand namespace prefixes and reject undeclared ones.
    builder = TreeBuilder()
    parser = expat.ParserCreate(_ENCODING)
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler, parser.buffer_text = builder.data, True
    error = error or _find_parse_error(parser, text)
    records = (
        [] if error else [child for child in builder.close() if child.tag == record_tag]
    )
    yield 0, [], [], len(records), error
    for record_no, record in enumerate(records, 1):
        yield record_no, [field.tag for field in record], list(
            map(_get_direct_text, record)
        ), None, None


def _get_direct_text(element: Element) -> str:
    text = element.text or ""
    if len(element):
        text += "".join(child.tail or "" for child in element)
    return text.strip(_WHITESPACE)
