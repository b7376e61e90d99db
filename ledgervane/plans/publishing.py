"""Publish the batch's tables and derived views for SQL access."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.parsing import parse_as
from ledgervane.functions.postal import pad_zip, zip5, zip5_or_null
from ledgervane.operators.columns import quoted
from ledgervane.plans.loads.invoices import VIEW_COLUMNS
from ledgervane.plans.suppliers.zips import POSTAL_CODE
from ledgervane.sinks.warehouse import Warehouse, qualify_name, publish_view

VIEWS = (
    "supplier_transactions",
    "supplier_zips",
    "zip_centroids",
    "nearest_station",
    "supplier_zip5",
)


def publish_all_views(warehouse: Warehouse) -> None:
    """Register the stored tables and derived views as session-scoped views."""
    tables = warehouse.table_names()
    for name in tables:
        publish_view(warehouse.table(name).read(), name)
    for name, query in _build_derived_view_sql(
        warehouse.spark, {name: quoted(name) for name in tables}
    ).items():
        publish_view(warehouse.spark.sql(query), name)


def publish_catalog(warehouse: Warehouse, schema: str) -> None:
    """Register the stored tables and derived views in the catalog's `schema`, for any session or SQL tool.

    The catalog entries reflect the tables at registration time, so call this at the end of every run.
    """
    warehouse.register(schema)
    table_identifiers = {
        name: qualify_name(schema, name) for name in warehouse.table_names()
    }
    for name, query in _build_derived_view_sql(
        warehouse.spark, table_identifiers
    ).items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {qualify_name(schema, name)} AS {query}"
        )


def _build_derived_view_sql(
    spark: SparkSession, table_identifiers: Mapping[str, str]
) -> dict[str, str]:
    """Build the SQL for each view whose source table exists, given a map of stored table names to SQL identifiers."""
    views = {}

    def define_view(
        name: str,
        table: str,
        columns: Mapping[str, Column],
        predicate: Column,
        quantifier: str = "ALL",
    ) -> None:
        if table in table_identifiers:
            *expressions, condition = _expressions_to_sql(
                spark, table_identifiers[table], [*columns.values(), predicate]
            )
            select_list = ", ".join(
                f"{expression} AS {column}"
                for column, expression in zip(columns, expressions)
            )
            views[name] = (
                f"SELECT {quantifier} {select_list} FROM {table_identifiers[table]} AS source WHERE {condition}"
            )

    transaction_columns = {
        column.name: parse_as(F.col(column.name), column.data_type)
        for column in VIEW_COLUMNS
    }
    centroid_columns = {
        "zip": pad_zip(F.trim("geoid")),
        "zip_lat": F.col("centroid_lat"),
        "zip_lon": F.col("centroid_lon"),
    }
    supplier_columns = {"supplier_id": F.col("supplierid"), "zip5": zip5(POSTAL_CODE)}
    nullable_zip = zip5_or_null(POSTAL_CODE)
    define_view(
        "supplier_transactions", "invoice_records", transaction_columns, F.lit(True)
    )
    define_view(
        "zip_centroids", "zip_areas", centroid_columns, F.col("geoid").isNotNull()
    )
    define_view(
        "supplier_zips",
        "suppliers",
        {"zip": nullable_zip},
        nullable_zip.isNotNull(),
        "DISTINCT",
    )
    define_view(
        "supplier_zip5", "suppliers", supplier_columns, F.trim(POSTAL_CODE) != ""
    )
    return views


def _expressions_to_sql(
    spark: SparkSession, table: str, columns: list[Column]
) -> list[str]:
    """Render expressions as Spark SQL over `table` aliased as `source`, so views and jobs share the same logic."""
    selected = (
        spark.table(table)
        .alias("source")
        .select(*[column.alias("value") for column in columns])
    )
    expressions = selected._jdf.queryExecution().analyzed().projectList()
    return [expressions.apply(index).child().sql() for index in range(len(columns))]
