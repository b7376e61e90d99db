"""Read the input tables, stored in one folder as Parquet files or folders named `<table>.parquet`."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgervane.errors import MissingInputError
from ledgervane.schemas import INPUT_TABLES


def read_input(
    spark: SparkSession, data_dir: str, table_name: str, declared: bool = True
) -> DataFrame:
    """Read an input table with its declared schema, or with its Parquet schema if `declared` is false."""
    reader = spark.read.schema(INPUT_TABLES[table_name]) if declared else spark.read
    try:
        return reader.parquet(f"{data_dir}/{table_name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(
            f"The table {table_name} is missing from {data_dir}."
        ) from None
