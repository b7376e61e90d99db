"""Write WARC archives, and read them in parallel using boundary-chain verification.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded in a
payload. Each task therefore only emits candidates: offsets at which a record parses, each with the offset
of its successor. The real records are those reachable from the start of their file. Pointer jumping finds
them in a logarithmic number of steps, first within each split and then across splits.

Tasks open the archives directly through PyArrow's file systems.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgervane.errors import JobError
from ledgervane.folders import Folder
from ledgervane.llm import warc_format
from ledgervane.llm.arrays import lookup
from ledgervane.llm.frames import (
    broadcast_if_small,
    deduplicate_by_key,
    checkpoint_to_parquet,
)
from ledgervane.operators.joins import skew_join
from ledgervane.sources.landed_bytes import resolve_file_system

SPLIT_BYTES = 8 << 20

RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, fields map<string, string>, "
    "http_head string, payload binary, payload_digest string"
)

# The standard WARC profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> int:
    """Write one record per page (`page_id`, `url`, `html`) to a new or empty folder and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record and the others
    become revisit records. The id is stored in `WARC-Page-ID`, and a null URL becomes `about:blank`. Rows with
    a null id are dropped, and the rest are deduplicated by id. Other columns are ignored.

    Each task writes one archive to a hidden temporary file and then renames it, so retries leave no duplicates.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.names():
        raise JobError(f"{output_dir} is not empty.")
    uri = quote(target.path, safe="/:@")
    written_at = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        fs, root = resolve_file_system(uri)
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for count, page in enumerate(itertools.chain([first_row], rows), 1):
                archive.write(_serialize_page(page, written_at, compress))
        fs.move(
            temp_path,
            f"{root}/part-{TaskContext.get().partitionId():05d}.warc{'.gz' * compress}",
        )
        yield pa.record_batch({"records": [count]})

    target.write_text("_STARTED", written_at)
    counts = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records bigint"
    )
    (num_records,) = counts.agg(F.sum("records")).first()
    target.write_text("_SUCCESS", "")
    return num_records or 0


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the archives at a path or glob, uncompressed or gzipped per record, as `RECORD_SCHEMA` rows.

    The keys of `fields` are lower-cased. `payload_digest` is the base32 SHA-1 of the payload as read. If a
    record chain breaks before the end of its file, one row of type `damaged` reports the offset. Records
    after it cannot be verified, so they are not returned.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias("path"), "length")
    )
    total_bytes, max_file_bytes = files.agg(F.sum("length"), F.max("length")).first()
    num_partitions = max(math.ceil((total_bytes or 0) / split_bytes), 1)
    split_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    splits = (
        files.where("length > 0")
        .withColumn("offset", F.explode(split_offsets))
        .repartition(num_partitions)
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _find_candidate_offsets(**split, split_bytes=split_bytes)
            for batch in batches
            for split in batch.to_pylist()
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _read_split_records(**split, split_bytes=split_bytes):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + 1_000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    candidates = checkpoint_to_parquet(
        splits.mapInArrow(
            find_candidates, "path string, length long, offset long, jump long"
        ),
        "candidates",
    )
    split_starts = _resolve_split_starts(
        candidates, math.ceil((max_file_bytes or 1) / split_bytes)
    )
    return split_starts.repartition(num_partitions).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's `payload` and the id of the `original` it duplicates, if any. Only digests are compared."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = deduplicate_by_key(pages.select("page_id", "url", payload), "page_id")
    large_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    digests = checkpoint_to_parquet(
        large_pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")),
        "digests",
    )
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisits = skew_join(digests, originals, ["digest"]).where("page_id != original")
    revisits = checkpoint_to_parquet(revisits.drop("digest"), "revisits")
    return pages.join(
        broadcast_if_small(revisits, 24 * revisits.count()), "page_id", "left"
    )


def _serialize_page(page: dict, written_at: str, compress: bool) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{written_at}/{page_id}').urn}>"

    payload = page["payload"]
    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": written_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARACTERS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.serialize_record(
        fields, http_head.encode() + (b"" if is_revisit else payload), compress
    )


def _open(uri: str) -> tuple[BinaryIO, bool]:
    """Open an archive and return the file object and whether it is gzip-compressed."""
    fs, path = resolve_file_system(uri)
    file = io.BufferedReader(fs.open_input_file(path), 1 << 20)
    return file, file.read(len(warc_format.GZIP_MAGIC)) == warc_format.GZIP_MAGIC


def _find_candidate_offsets(
    path: str, length: int, offset: int, split_bytes: int
) -> pa.RecordBatch:
    """Find the candidate records in the split at `offset`, each with the offset where its chain exits the split."""
    file, compressed = _open(path)
    magic = warc_format.GZIP_MAGIC if compressed else warc_format.PLAIN_MAGIC
    links = []
    with file:
        file.seek(offset)
        for match in re.finditer(
            re.escape(magic), file.read(split_bytes + len(magic) - 1)
        ):
            file.seek(offset + match.start())
            try:
                warc_format.skip_record(file, length, compressed)
            except warc_format.InvalidRecordError:
                continue
            links.append((offset + match.start(), file.tell()))
    if offset == 0 and (not links or links[0][0] > 0):
        # Always include the start of the file, so an invalid first record is reported as damaged.
        links.insert(0, (0, length))

    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
    has_successor, successor_idx = lookup(offsets, successors)
    tail_idx = np.where(has_successor, successor_idx, np.arange(len(offsets)))
    while (tail_idx[tail_idx] != tail_idx).any():
        tail_idx = tail_idx[tail_idx]
    return pa.record_batch(
        {
            "path": pa.repeat(path, len(links)),
            "length": pa.repeat(length, len(links)),
            "offset": offsets,
            "jump": successors[tail_idx],
        }
    )


def _resolve_split_starts(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the offset of the first verified record in every split that has one.

    After k iterations each pointer spans 2^k splits, and the first 2^k nodes of each file's chain are `reached`.
    """
    join_keys = ["path", "offset"]
    targets = candidates.select(
        "path", F.explode(F.array(F.lit(0), "jump")).alias("offset")
    ).distinct()
    nodes = candidates.join(targets, join_keys, "left_semi").withColumn(
        "reached", F.col("offset") == 0
    )
    for _ in range(math.ceil(math.log2(max_splits))):
        nodes = checkpoint_to_parquet(nodes, "chain")
        reached_targets = nodes.where("reached").select(
            "path", F.col("jump").alias("offset"), F.lit(True).alias("landed")
        )
        next_jumps = nodes.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("further")
        )
        nodes = (
            nodes.join(reached_targets.distinct(), join_keys, "left")
            .join(next_jumps, ["path", "jump"], "left")
            .select(
                *join_keys,
                "length",
                F.col("further").alias("jump"),
                F.coalesce("landed", "reached").alias("reached"),
            )
        )
    return nodes.where("reached").select("path", "length", "offset")


def _read_split_records(
    path: str, length: int, offset: int, split_bytes: int
) -> Iterator[dict]:
    """Yield the records from a verified `offset` to the end of its split."""
    split_end = min((offset // split_bytes + 1) * split_bytes, length)
    file, compressed = _open(path)
    with file:
        file.seek(offset)
        try:
            while offset < split_end:
                for fields, block in warc_format.read_records(file, length, compressed):
                    http_head, payload = warc_format.split_block(fields, block)
                    metadata = {
                        "path": path,
                        "offset": offset,
                        "record_type": fields.get("warc-type"),
                        "fields": fields,
                    }
                    yield metadata | {
                        "http_head": http_head,
                        "payload": payload,
                        "payload_digest": payload_digest(payload),
                    }
                offset = file.tell()
            if offset < length:
                warc_format.skip_record(file, length, compressed)
        except warc_format.InvalidRecordError:
            yield {"path": path, "offset": offset, "record_type": "damaged"}
