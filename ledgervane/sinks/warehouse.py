"""The output warehouse for jobs: a root folder with one subfolder per table."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgervane.folders import Folder
from ledgervane.operators.columns import quoted
from ledgervane.session import generate_temp_path, run_concurrently
from ledgervane.sinks.tables import StoredTable

log = logging.getLogger(__name__)


class Warehouse:
    """A collection of tables under `path`, which defaults to a new temporary path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None, **notes: Any):
        self.spark = spark
        self.path = path or generate_temp_path(spark, "tables")
        self.notes = notes

    def table(self, name: str, cluster_by: str | None = None) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", self.notes, cluster_by)

    def table_names(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.path).names()
            if self.table(name).exists()
        ]

    def register(self, schema: str) -> None:
        """Register each table's current snapshot as a permanent view in the catalog's `schema`.

        Other sessions and tools can then query the tables by name, without this library.
        """
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", args={"name": schema}
        )
        names = self.table_names()
        for name, query in zip(
            names,
            run_concurrently(self.spark, *[self.table(name).as_sql for name in names]),
        ):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {qualify_name(schema, name)} AS {query}"
            )


def qualify_name(schema: str, name: str) -> str:
    return ".".join(map(quoted, [*schema.split("."), name]))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a temporary view without materializing it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def log_rows(title: str, df: DataFrame) -> None:
    """Collect and log `df`. Intended for previews and other small results."""
    lines = [df.columns, *df.collect()]
    log.info("%s:\n%s", title, "\n".join(" | ".join(map(str, line)) for line in lines))
