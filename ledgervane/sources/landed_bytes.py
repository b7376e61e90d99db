"""List a landing folder and read byte ranges of its files, both on the executors.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, and can split a file only
at line breaks. Tasks therefore access landed files through PyArrow's file systems: local, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC
from tempfile import SpooledTemporaryFile
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgervane.errors import MissingInputError
from ledgervane.folders import Folder
from ledgervane.functions.times import to_utc_timestamp_ntz
from ledgervane.session import checkpoint, get_shuffle_partitions
from ledgervane.sources.landing import LISTING_COLUMNS

# Files are read in blocks of roughly this size, which are distributed across tasks.
BLOCK_BYTES = 1 << 20

FILE_ADDRESS_COLUMNS = [*LISTING_COLUMNS, "location"]

_DIR_ENTRY_SCHEMA = "file_path string, modified_at timestamp_ntz, size_bytes bigint, location string, is_folder boolean"
_BATCH_ROWS, _BATCH_BYTES = 2_000, 8 << 20
# The matches concatenate to the full text, and only the last match is empty.
_TEXT_PART_PATTERN = r"(?s).{0,1024}+"
# Text larger than this spills to the task's local disk during reassembly.
_SPOOL_BYTES = 2 * BLOCK_BYTES


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under `folder` as a landing table, with relative paths and UTC timestamps.

    Instead of the file's text, each row has a `location` that the delimited and XML readers read from on
    demand. The folder is listed once, eagerly, with its subfolders distributed across tasks.
    """
    landing_folder = Folder(spark, folder)
    if not landing_folder.has():
        raise MissingInputError(f"The landing folder {folder} does not exist.")
    root_uri = quote(landing_folder.path.rstrip("/"), safe="/:@")

    def list_entries(subfolder: str, recursive: bool) -> Iterator[tuple]:
        fs, base_path = resolve_file_system(root_uri)
        for entry in fs.get_file_info(
            FileSelector(f"{base_path}/{subfolder}".rstrip("/"), recursive=recursive)
        ):
            path = entry.path[len(base_path) + 1 :]
            if entry.type == FileType.File:
                yield path, entry.mtime.astimezone(UTC).replace(
                    tzinfo=None
                ), entry.size, f"{root_uri}/{quote(path)}", False
            elif entry.type == FileType.Directory and not recursive:
                yield path, None, None, None, True

    def expand_entry(**entry: object) -> Iterable[tuple]:
        return (
            list_entries(entry["file_path"], recursive=True)
            if entry["is_folder"]
            else [tuple(entry.values())]
        )

    root_entries = flat_map_rows(
        spark.range(1, numPartitions=1),
        lambda **_: list_entries("", recursive=False),
        _DIR_ENTRY_SCHEMA,
        kept=[],
    )
    return checkpoint(
        flat_map_rows(
            repartition_for_parallelism(root_entries),
            expand_entry,
            _DIR_ENTRY_SCHEMA,
            kept=[],
        ).drop("is_folder")
    )


def list_written_files(spark: SparkSession, folder: str) -> DataFrame:
    """List only the data files of a Spark output folder, with the same schema as `read_landing_folder`."""
    return spark.read.load(folder, "binaryFile").select(
        F.col("_metadata.file_name").alias("file_path"),
        to_utc_timestamp_ntz(F.col("modificationTime")).alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("_metadata.file_path").alias("location"),
    )


def is_file_backed(files: DataFrame) -> bool:
    """Return whether a landing table references files by location instead of holding their text inline."""
    return "location" in files.columns


def explode_file_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each file's address into one row per `block` number, repartitioned across tasks."""
    last_block = F.call_function("div", F.col("size_bytes") - 1, F.lit(block_bytes))
    return repartition_for_parallelism(
        files.select(
            *FILE_ADDRESS_COLUMNS,
            F.explode(F.sequence(F.lit(0), last_block)).alias("block"),
        )
    )


def group_summaries_by_file(blocks: DataFrame) -> DataFrame:
    """Return each file's address with its ordered block `summaries`. Each summary is about 100 bytes."""
    summary = F.struct(*blocks.drop(*FILE_ADDRESS_COLUMNS).columns)
    return blocks.groupBy(*FILE_ADDRESS_COLUMNS).agg(
        F.sort_array(F.collect_list(summary)).alias("summaries")
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition rows that are small but expensive to process, which AQE would coalesce into one task."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    output_ddl: str,
    kept: Sequence[str] = tuple(LISTING_COLUMNS),
    long_text: str | None = None,
    as_file: bool = False,
) -> DataFrame:
    """Flat-map each row through `func` to rows with schema `output_ddl`, passing through the `kept` columns.

    Spark sends Python thousands of rows per batch, so `long_text`, a column holding whole files, is sent in
    small parts and each task reassembles only the text it is processing. That column cannot be in `kept`.
    With `as_file`, even that text need not fit in memory: `func` receives it as an open file of UTF-8 bytes,
    which stays readable until `func` has produced its last row.
    """
    output_schema, kept = StructType.fromDDL(output_ddl), list(kept)
    arrow_schema = to_arrow_schema(output_schema)
    if long_text:
        df = df.withColumn(
            long_text,
            F.explode_outer(
                F.regexp_extract_all(long_text, F.lit(_TEXT_PART_PATTERN), 0)
            ),
        )

    def batch_output_rows(
        input_rows: Iterable[tuple[int, dict]],
    ) -> Iterator[list[tuple]]:
        buffer, buffer_size = [], 0
        for row_index, values in input_rows:
            for row in func(**values):
                buffer.append((row_index, *row))
                buffer_size += sum(
                    [len(value) for value in row if isinstance(value, (str, bytes))]
                )
                if len(buffer) == _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                    yield buffer
                    buffer, buffer_size = [], 0
        if buffer:
            yield buffer

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with SpooledTemporaryFile(_SPOOL_BYTES) as spool:
            for batch in batches:
                input_rows = (
                    _reassemble_rows(batch, long_text, spool, as_file)
                    if long_text
                    else enumerate(batch.to_pylist())
                )
                for output_rows in batch_output_rows(input_rows):
                    row_indices, *column_values = zip(*output_rows)
                    arrays = [batch[name].take(list(row_indices)) for name in kept]
                    arrays += map(pa.array, column_values, arrow_schema.types)
                    yield pa.record_batch(arrays, kept + arrow_schema.names)

    return df.mapInArrow(
        map_batches,
        StructType([*[df.schema[name] for name in kept], *output_schema]).toNullable(),
    )


def _reassemble_rows(
    batch: pa.RecordBatch, long_text: str, spool: IO[bytes], as_file: bool
) -> Iterator[tuple[int, dict]]:
    """Yield the index and values of each row whose text ends in `batch`. `spool` holds partial text across batches."""
    for row_index, part in enumerate(batch[long_text]):
        if data := part.as_buffer():
            spool.write(data)
            continue
        (values,) = batch.slice(row_index, 1).to_pylist()
        if part.is_valid:
            spool.seek(0)
            values[long_text] = spool if as_file else spool.read().decode()
        yield row_index, values
        spool.seek(0)
        spool.truncate(0)


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe="%/:@"))


@contextmanager
def opened(location: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_file_system(location)
    with fs.open_input_file(path) as file:
        yield file


def read_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    end = min(end, file.size())
    return file.read_at(end - start, start) if start < end else b""


def find(file: pa.NativeFile, code_unit: bytes, start: int) -> int:
    """Return the first offset of `code_unit` from `start`, aligned to its length, or the file size if not found."""
    offset = start + -start % len(code_unit)
    read_size = 1_024
    while data := read_range(file, offset, offset + read_size):
        match_index = data.find(code_unit)
        while match_index > 0 and match_index % len(code_unit):
            match_index = data.find(code_unit, match_index + 1)
        if match_index >= 0:
            return offset + match_index
        offset = offset + read_size
        read_size = min(4 * read_size, BLOCK_BYTES)
    return file.size()
