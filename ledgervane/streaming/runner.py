"""Helpers for reading input tables as streams and writing streams to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgervane.errors import MissingInputError
from ledgervane.folders import Folder
from ledgervane.operators.columns import empty_dataframe
from ledgervane.schemas import INPUT_TABLES
from ledgervane.sinks.tables import StoredTable
from ledgervane.sinks.warehouse import Warehouse

# Use RocksDB with changelog checkpointing: unbounded state outgrows the heap and is too large
# to snapshot after every micro-batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's existing and newly arriving files using its declared schema."""
    if not Folder(spark, data_dir).has(f"{table_name}.parquet"):
        raise MissingInputError(f"The table {table_name} is missing from {data_dir}.")
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob, which lets the file source read a single file as well as a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch's new or updated rows and batch ID.

    If `every` gives a trigger interval, such as "5 minutes", the query runs until stopped. Otherwise
    it processes all available data and stops. The checkpoint is stored in the warehouse under `name`,
    and the next run resumes from it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to the stream's own session, where adaptive query execution may be disabled.
        # The union moves it to the caller's session so that skewed join partitions are still split.
        write_batch(
            empty_dataframe(warehouse.spark, batch_df.schema).union(batch_df), batch_id
        )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_default_settings(stream_df.sparkSession, STATE_SETTINGS):
        return writer.start(checkpointLocation=f"{warehouse.path}/streams/{name}")


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that the session has not set. A query started in the block retains them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_idempotently(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless the table's last write has the same batch ID."""
    if table.note("batch_id") != batch_id:
        table.noting(batch_id=batch_id).append(batch_df)
