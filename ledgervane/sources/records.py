"""Shared record format and helpers for the delimited and XML readers.

Both readers return one row per record, with its field `names` and their `texts` as parallel arrays,
so files with different layouts can be read in a single scan. `record_no` starts at 1. Each file
also has a file-level row with `record_no` 0, even if it has no records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgervane.functions.parsing import parse_as
from ledgervane.operators.columns import with_columns_evaluated_once
from ledgervane.schemas import FileColumn

Parser = Callable[[Column, DataType], Column]


class ParsedFiles(NamedTuple):
    """The result of one pass over a set of files: typed rows, rejects, and the file versions read."""

    rows: DataFrame
    rejects: DataFrame
    versions: DataFrame


def is_record() -> Column:
    return F.col("record_no") > 0


def load_status() -> Column:
    """Derive a file's load status from its `rows_loaded` and `error_count`."""
    return (
        F.when(F.col("error_count") == 0, "loaded")
        .when(F.col("rows_loaded") == 0, "failed")
        .otherwise("partial")
    )


def _find_column_position(name: str | Column) -> Column:
    return (F.array_position("names", name) - 1).cast("int")


def field_text(name: Column) -> Column:
    """Return the text of a record's first field with this name, or null if there is none."""
    return F.get("texts", _find_column_position(name))


def with_column_positions(df: DataFrame, columns: Sequence[FileColumn]) -> DataFrame:
    """Add `positions`, the index of the first occurrence of each of `columns` in `names`."""
    return df.withColumn(
        "positions",
        F.array(*[_find_column_position(column.label) for column in columns]),
    )


def extract_raw_columns(columns: Sequence[FileColumn]) -> list[Column]:
    """Return an expression for each column's raw text. The records must have `positions`."""
    return [
        F.get("texts", F.get("positions", index)).alias(column.name)
        for index, column in enumerate(columns)
    ]


def with_typed_columns(
    records: DataFrame, columns: Sequence[FileColumn], parse: Parser = parse_as
) -> DataFrame:
    """Add the structs `raw` and `typed` with each column's text and parsed value. Requires `positions`."""
    typed = F.struct(
        *[
            parse(F.col("raw")[column.name], column.data_type).alias(column.name)
            for column in columns
        ]
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            records, {"raw": F.struct(*extract_raw_columns(columns))}
        ),
        {"typed": typed},
    )


def is_unreadable(column: FileColumn) -> Column:
    """Return a predicate for records where the column's raw text is non-null but failed to parse."""
    return F.col("raw")[column.name].isNotNull() & F.col("typed")[column.name].isNull()
