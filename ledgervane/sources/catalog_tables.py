"""Look up a provider's tables in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgervane.errors import JobError, MissingInputError
from ledgervane.operators.columns import quoted


def find_table(spark: SparkSession, name: str) -> DataFrame:
    """Resolve a table or view case-insensitively, by `schema.table` or by a name that is unique across schemas."""
    schema, _, table = name.lower().rpartition(".")
    schemas = [
        database.name
        for database in spark.catalog.listDatabases()
        if schema in ("", database.name.lower())
    ]
    matches = [
        f"{quoted(schema_name)}.{quoted(table_info.tableName)}"
        for schema_name in schemas
        for table_info in spark.sql(f"SHOW TABLES IN {quoted(schema_name)}").collect()
        if table_info.tableName.lower() == table and not table_info.isTemporary
    ]
    if not matches:
        raise MissingInputError(f"The catalog has no table {name}.")
    if len(matches) > 1:
        raise JobError(
            f"The catalog has several tables {name}; name one of {', '.join(matches)}."
        )
    return spark.table(matches[0])
