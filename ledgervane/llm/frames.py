"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.session import generate_temp_path

BROADCAST_BYTES = 32 << 20

_STASHED_ROW_COLUMN = "_set_aside"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet on shared storage so that they survive executor loss.

    The upstream shuffle files are no longer needed after the write, so eager shuffle cleanup is enabled for it.
    """
    spark = rows.sparkSession
    path = generate_temp_path(spark, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    name = unique_column_name(rows, "fields")
    rows = rows.withColumn(name, fields)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def stash_columns(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Select `text` and `keep_columns`, packing the original row into a struct for `restore_columns`."""
    return documents.select(
        "text",
        *keep_columns,
        F.struct("*").withField("text", F.lit("")).alias(_STASHED_ROW_COLUMN),
    )


def restore_columns(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Unpack the columns saved by `stash_columns`, adding or replacing those given in `overrides`."""
    row = F.col(_STASHED_ROW_COLUMN)
    for name, value in ({"text": F.col("text")} | overrides).items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to `table` if `size_bytes` is at most `BROADCAST_BYTES`."""
    return F.broadcast(table) if size_bytes <= BROADCAST_BYTES else table


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null `key`, choosing the row whose JSON representation sorts last.

    If there are no duplicates, only the keys are shuffled.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return rows
    packed = rows.select(F.struct("*").alias("row"))
    return (
        packed.groupBy(F.col("row")[key])
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def assign_tiles(
    rows: DataFrame,
    id_column: str,
    hash_axis: tuple[str, Column],
    replica_axis: tuple[str, Column],
    tile_size: int,
) -> DataFrame:
    """Partition one side of an all-pairs comparison into tiles of about `tile_size` by `tile_size` rows.

    Each axis is a tuple of a tile coordinate name and the group size along it. Rows are hash-partitioned
    by `id_column` along `hash_axis` and replicated along `replica_axis`. A null size means a single
    tile.
    """
    n_buckets, n_replicas = (
        F.greatest(F.ceil(size / tile_size), F.lit(1))
        for _, size in (hash_axis, replica_axis)
    )
    bucketed = rows.withColumn(hash_axis[0], F.pmod(F.xxhash64(id_column), n_buckets))
    return bucketed.withColumn(
        replica_axis[0], F.explode(F.sequence(F.lit(0).cast("long"), n_replicas - 1))
    )
