"""Lossless CSV exports of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, TimestampType

from ledgervane.errors import BadInputError
from ledgervane.functions.times import to_utc_timestamp_ntz
from ledgervane.operators.columns import column_named


def write_csv(df: DataFrame, folder: str) -> int:
    """Write `df` to a new folder as CSV files with headers and return the row count.

    Time zone-aware timestamps are written in UTC and binary values as `0x`-prefixed hex. Others are cast to string.
    """
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    if nested_columns:
        raise BadInputError(
            f"Only scalar columns can be exported as CSV, and {nested_columns} are not."
        )
    formatted_columns = [
        _format_for_export(column_named(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    observation = Observation()
    df.select(*formatted_columns).observe(
        observation, F.count("*").alias("row_count")
    ).write.csv(
        folder,
        header=True,
        quote='"',
        escape='"',
        quoteAll=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["row_count"]


def parse_exported(text: Column, data_type: DataType) -> Column:
    """Parse a string written by `write_csv` back into `data_type`."""
    return (
        F.unhex(F.substr(text, F.lit(3)))
        if isinstance(data_type, BinaryType)
        else text.try_cast(data_type)
    )


def _format_for_export(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BinaryType):
        return F.concat(F.lit("0x"), F.hex(value))
    if isinstance(data_type, TimestampType):
        return F.concat(to_utc_timestamp_ntz(value).cast("string"), F.lit("Z"))
    return value.cast("string")
