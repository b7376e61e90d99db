"""Infer a single schema from all values across many delimited files.

Unlike Spark's CSV inference, this matches columns by name across differing headers, never casts
fixed-point text to a lossy double, and keeps codes with leading zeros as strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgervane.functions.parsing import parse_date
from ledgervane.schemas import FileColumn
from ledgervane.sources.records import field_text, is_record

_FIXED_POINT_PATTERN = r"^[+-]?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?\z"
_BIGINT_DIGITS = 18
_DECIMAL_DIGITS = 38


def profile_columns(records: DataFrame) -> DataFrame:
    """Return the `inferred_type`, `file_count`, `value_count` and mean `position` of each `column_name`.

    The inferred type is the first of bigint, decimal, date and string that fits all values. Records whose
    field count differs from their header's are ignored.
    """
    cells = (
        records.filter(F.size("texts") == F.size("names"))
        .withColumn(
            "column_name", F.explode(F.array_remove(F.array_distinct("names"), ""))
        )
        .select(
            "column_name",
            F.when(is_record(), field_text(F.col("column_name"))).alias("value"),
            F.when(~is_record(), F.array_position("names", F.col("column_name"))).alias(
                "position"
            ),
        )
        .withColumn(
            "digits",
            F.when(
                F.col("value").rlike(_FIXED_POINT_PATTERN),
                F.btrim("value", F.lit("+-")),
            ),
        )
        .withColumn("whole_digits", F.octet_length(F.substring_index("digits", ".", 1)))
    )
    profile = cells.groupBy("column_name").agg(
        F.count("position").alias("file_count"),
        F.avg("position").alias("position"),
        F.count("value").alias("value_count"),
        F.count("digits").alias("numbers"),
        F.count(F.when(F.col("digits").isNull(), parse_date(F.col("value")))).alias(
            "dates"
        ),
        F.max("whole_digits").alias("whole_digits"),
        F.greatest(
            F.max(F.octet_length("digits") - F.col("whole_digits") - 1), F.lit(0)
        ).alias("scale"),
    )
    value_count = F.col("value_count")
    scale = F.col("scale")
    precision = F.col("whole_digits") + scale
    all_numeric = F.col("numbers") == value_count
    inferred_type = (
        F.when(value_count == 0, "string")
        .when(all_numeric & (scale == 0) & (precision <= _BIGINT_DIGITS), "bigint")
        .when(
            all_numeric & (precision <= _DECIMAL_DIGITS),
            F.format_string("decimal(%d,%d)", precision, scale),
        )
        .when(F.col("dates") == value_count, "date")
        .otherwise("string")
    )
    return profile.select(
        "column_name",
        inferred_type.alias("inferred_type"),
        "file_count",
        "value_count",
        "position",
    )


def collect_file_columns(profile: DataFrame) -> list[FileColumn]:
    """Collect the profiled columns, ordered by their mean position in the files."""
    rows = profile.orderBy("position", "column_name").collect()
    types_by_ddl = {
        ddl: DataType.fromDDL(ddl) for ddl in {row.inferred_type for row in rows}
    }
    return [
        FileColumn(row.column_name, row.column_name, types_by_ddl[row.inferred_type])
        for row in rows
    ]
