"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgervane.folders import Folder
from ledgervane.plans.statements import render_statement
from ledgervane.schemas import INPUT_TABLES


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from `rows`. `schema` is an input table name or a DDL string."""
    struct = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(struct, rows), struct)


def make_file_row(
    path: str, text: str, modified_at: datetime = datetime(2024, 3, 1)
) -> dict:
    return {
        "file_path": path,
        "modified_at": modified_at,
        "size_bytes": len(text.encode()),
        "file_text": text,
    }


def write_landing_files(landing_dir: Path, files: dict[str, bytes | str]) -> str:
    """Write the files to `landing_dir`, encoding text as UTF-8, and return the directory path."""
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(landing_dir)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the input tables and `extra_tables`, which override inputs of the same name."""
    input_tables = {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")) for name in INPUT_TABLES
    }
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name, table in (input_tables | extra_tables).items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str, **extra_tables: pa.Table) -> pa.Table:
    """Run the reference SQL statement `name` in DuckDB and return its result."""
    return run_sql(data_dir, render_statement(name), **extra_tables)


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, using floating-point values only to break ties."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (i, value is None, value)
            for i, value in enumerate(row)
            if not isinstance(value, float)
        ]
        return non_float_key, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert rows match in any order, including duplicates. Check column names and types if `expected` has a schema."""
    actual = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        schemas = [
            [(field.name, field.type) for field in table.schema]
            for table in (actual, expected)
        ]
        assert (
            schemas[0] == schemas[1]
        ), f"the columns are {schemas[0]}, but should be {schemas[1]}"
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, but expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, but expected {len(expected)}"


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_scans(spark: SparkSession) -> AbstractContextManager[list[tuple[str, int]]]:
    """Capture (description, rows read) for each Parquet scan in the block. The list is populated on exit."""
    return _capture_plan_metrics(spark, "Scan parquet", "number of output rows")


def capture_shuffles(
    spark: SparkSession,
) -> AbstractContextManager[list[tuple[str, int]]]:
    """Capture (description, rows written) for each shuffle in the block. The list is populated on exit."""
    return _capture_plan_metrics(spark, "Exchange", "shuffle records written")


@contextmanager
def _capture_plan_metrics(
    spark: SparkSession, kind: str, counter: str
) -> Iterator[list[tuple[str, int]]]:
    store = spark._jsparkSession.sharedState().statusStore()
    captured_metrics = []
    start_time_ms = spark._jvm.System.currentTimeMillis()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield captured_metrics
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = store.executionsList().reverseIterator()
    while (
        executions.hasNext()
        and (execution := executions.next()).submissionTime() >= start_time_ms
    ):
        values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)",
                store.executionMetrics(execution.executionId()).mkString("\n"),
            )
        )
        nodes = store.planGraph(execution.executionId()).allNodes()
        for node in map(nodes.apply, range(nodes.size())):
            if node.name().startswith(kind):
                accumulator_id = re.search(
                    rf"{counter},(\d+)", node.metrics().toString()
                )[1]
                captured_metrics.append(
                    (node.desc(), int(values.get(accumulator_id, "0").replace(",", "")))
                )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_publishing(table: str) -> Iterator[None]:
    """Simulate a job crash after the data files of `table` are written but before they are committed."""
    original_write_text = Folder.write_text

    def failing_write_text(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            raise Stopped(table)
        original_write_text(folder, name, text)

    with mock.patch.object(Folder, "write_text", failing_write_text):
        yield
