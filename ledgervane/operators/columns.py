"""Helpers for selecting and adding columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgervane.errors import MissingInputError


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    return F.col(quoted(name))


def first_existing_column(df: DataFrame, candidates: Sequence[str]) -> Column:
    """Return the first column in `candidates` that exists in `df`, ignoring case."""
    name_lookup = {name.lower(): name for name in df.columns}
    matches = [
        name_lookup[name.lower()] for name in candidates if name.lower() in name_lookup
    ]
    if not matches:
        raise MissingInputError(
            f"Expected one of the columns {list(candidates)}, but the table has {df.columns}."
        )
    return column_named(matches[0])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema` by column name, ignoring case. Fill missing columns with null and drop extra ones."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    columns_by_name = {name.lower(): column_named(name) for name in df.columns}
    fields = schema.toNullable().fields
    return df.select(
        *[
            columns_by_name.get(field.name.lower(), F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in fields
        ]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).select(), schema).filter(F.lit(False))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, however often downstream filters reference them.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse a record for
    every reference. Wrapping the columns in a single-row generator blocks the pushdown.
    """
    record = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(record)))
