"""Split delimited files of any size in storage into record-aligned chunks.

A block consists of the lines that start within a byte range. A task cannot tell whether its block begins
inside a quoted field, or whether an open quote is closed later. It therefore parses speculatively, applying
the reader's record pattern under each assumption and reporting only record offsets and counts. A single pass
over a file's block summaries then selects the correct outcome for each block, so the records are the same
as if the whole file had been parsed sequentially.
"""

from __future__ import annotations

import codecs
import itertools
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgervane.sources.landed_bytes import (
    FILE_ADDRESS_COLUMNS,
    explode_file_blocks,
    flat_map_rows,
    find,
    opened,
    read_range,
    repartition_for_parallelism,
    group_summaries_by_file,
)

_QUOTE = b'"'
_SUMMARY_SCHEMA = "has_quote boolean, outcomes array<struct<start bigint, first_end bigint, records bigint, ends_inside boolean>>"
_RANGE_SCHEMA = "first_record_no bigint, start bigint, end bigint, header_end bigint"


def read_chunks(files: DataFrame, record_pattern: str, block_bytes: int) -> DataFrame:
    """Read each file as text chunks (`piece`) with their `first_record_no`. The header is record 0.

    Every chunk after the first also includes the file's `beginning`, which contains the header.
    """
    pattern = re.compile(record_pattern.replace(r"\z", r"\Z").encode())

    def summarize_block(location: str, block: int, **_: object) -> Iterator[tuple]:
        with opened(location) as file:
            if block:
                start = find(file, b"\n", block * block_bytes - 1) + 1
            else:
                start = len(codecs.BOM_UTF8) * (
                    read_range(file, 0, len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
                )
            lines = read_range(
                file, start, find(file, b"\n", (block + 1) * block_bytes - 1) + 1
            )
        quote_states = itertools.product([False, True], repeat=2)
        yield _QUOTE in lines, [
            _scan_block_records(pattern, lines, start, *state) for state in quote_states
        ]

    is_single_block = F.col("size_bytes") <= block_bytes
    summaries_df = flat_map_rows(
        explode_file_blocks(files.filter(~is_single_block), block_bytes),
        summarize_block,
        _SUMMARY_SCHEMA,
        [*FILE_ADDRESS_COLUMNS, "block"],
    )
    ranges_df = flat_map_rows(
        group_summaries_by_file(summaries_df),
        _compute_byte_ranges,
        _RANGE_SCHEMA,
        FILE_ADDRESS_COLUMNS,
    )
    single_block_df = (
        files.filter(is_single_block)
        .select(*FILE_ADDRESS_COLUMNS, F.lit(0), F.lit(0), "size_bytes", F.lit(None))
        .toDF(*ranges_df.columns)
    )
    chunks_df = flat_map_rows(
        repartition_for_parallelism(ranges_df.union(single_block_df)),
        _read,
        "first_record_no bigint, piece binary, beginning binary",
    )
    return chunks_df.withColumns(
        {
            name: F.make_valid_utf8(F.col(name).cast("string"))
            for name in ("piece", "beginning")
        }
    )


def _scan_block_records(
    pattern: re.Pattern,
    lines: bytes,
    offset: int,
    starts_in_quotes: bool,
    quote_follows: bool,
) -> tuple:
    """Scan the records that start in a block.

    Return the first record's start and end offsets, the record count, and whether the block ends inside quotes.
    """
    text, pos, spans = _QUOTE * starts_in_quotes + lines + _QUOTE * quote_follows, 0, []
    while record := pattern.match(text, pos):
        spans.append(record.span(1))
        pos = record.end()
    ends_in_quotes = quote_follows and spans[-1][0] < len(text) - 1
    spans = spans[
        starts_in_quotes : -1 if quote_follows and not ends_in_quotes else None
    ]
    if not spans:
        return None, None, 0, ends_in_quotes
    start, end = (offset + index - starts_in_quotes for index in spans[0])
    return (
        start,
        None if ends_in_quotes and len(spans) == 1 else end,
        len(spans),
        ends_in_quotes,
    )


def _compute_byte_ranges(
    summaries: list[dict], size_bytes: int, **_: object
) -> Iterator[tuple]:
    last_quote_block = max(
        [summary["block"] for summary in summaries if summary["has_quote"]], default=0
    )
    outcomes, in_quotes = [], False
    for summary in summaries:
        outcome = summary["outcomes"][
            2 * in_quotes + (summary["block"] < last_quote_block)
        ]
        in_quotes = outcome["ends_inside"]
        if outcome["records"]:
            outcomes.append(outcome)
    boundaries = [0, *[outcome["start"] for outcome in outcomes[1:]], size_bytes]
    first_record_numbers = itertools.accumulate(
        [outcome["records"] for outcome in outcomes], initial=0
    )
    for first_record_no, (start, end) in zip(
        first_record_numbers, itertools.pairwise(boundaries)
    ):
        yield first_record_no, start, end, (
            (outcomes[0]["first_end"] or boundaries[1]) if start else None
        )


def _read(
    location: str,
    first_record_no: int,
    start: int,
    end: int,
    header_end: int | None,
    **_: object,
) -> list:
    with opened(location) as file:
        return [
            (
                first_record_no,
                read_range(file, start, end),
                header_end and read_range(file, 0, header_end),
            )
        ]
