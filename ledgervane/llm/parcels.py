"""Batched shuffle of per-word entries that avoids the overhead of one Spark row per word.

An entry is a few 64-bit integers. Each task serializes its entries for a bucket into one compressed binary
value (a parcel), and Spark groups the parcels by bucket. The bucket count scales with the corpus,
so bucket size stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgervane.llm.arrays import mix64, find_runs
from ledgervane.session import get_shuffle_partitions

PARCEL_SCHEMA = "bucket int, size bigint, payload binary"

# Target sizes of a bucket and of the batch a task packs at a time, both in bytes of input text.
BUCKET_BYTES = 6 << 20
PACKING_BYTES = 3 << 20

_ROW_BYTES = 32
_MAX_BUCKETS_PER_TASK = 16


def bucket_count(documents: DataFrame, bucket_bytes: int) -> int:
    """Return the bucket count for at most `bucket_bytes` of `text` each, as a multiple of the shuffle partition count."""
    (total_bytes,) = documents.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES)
    ).first()
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    return n_partitions * ((total_bytes or 0) // (bucket_bytes * n_partitions) + 1)


def pack_entries(
    n_buckets: int, *columns: np.ndarray, onward: bool = False
) -> pa.RecordBatch:
    """Hash-partition entries by their first column and compress each bucket into a parcel.

    With `onward`, the parcels pass through the next reduce step still compressed and are read by the one after it.
    """
    bucket_ids = (mix64(columns[0]) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = find_runs(bucket_ids[order])
    entries = np.stack(
        [column[order].view(np.int64) for column in columns], axis=1
    ).view(np.uint8)
    # Transpose to group bytes by significance, so the high bytes of ids and counts compress well.
    codec = pa.Codec("zstd", compression_level=1)
    payloads = [
        codec.compress(entries[start : start + length].T.tobytes(), asbytes=True)
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]
    target_buckets = bucket_ids[order[starts]].astype(np.int32)
    return pa.record_batch(
        {
            "bucket": ~target_buckets if onward else target_buckets,
            "size": lengths * entries.shape[1],
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def reduce_by_bucket(
    parcels: DataFrame,
    n_buckets: int,
    n_columns: int,
    reducer: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call `reducer` on each bucket with an iterator of decoded parcels, each an array of `n_columns` columns."""

    def decode_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for size, payload in zip(batch["size"].to_pylist(), batch["payload"]):
                byte_planes = np.frombuffer(
                    codec.decompress(payload.as_buffer(), size, asbytes=True), np.uint8
                )
                yield byte_planes.reshape(8 * n_columns, -1).T.copy().view(np.int64)

    def process_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() >= 0:
            yield from reducer(decode_parcels(batches))
        else:
            yield from (
                batch.set_column(0, "bucket", pa.array(~batch["bucket"].to_numpy()))
                for batch in batches
            )

    # Assign buckets round-robin to balance tasks. Hash partitioning would need many more buckets, shrinking parcels.
    n_tasks = max(
        min(get_shuffle_partitions(parcels.sparkSession), n_buckets),
        n_buckets // _MAX_BUCKETS_PER_TASK,
    )
    return (
        parcels.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def iter_chunks(parcels: Iterable[np.ndarray], chunk_size: int) -> Iterator[np.ndarray]:
    """Concatenate decoded parcels into chunks of roughly `chunk_size` entries."""
    buffer, n_entries = [], 0
    for parcel in parcels:
        buffer.append(parcel)
        n_entries += len(parcel)
        if n_entries >= chunk_size:
            yield np.concatenate(buffer)
            buffer, n_entries = [], 0
    if buffer:
        yield np.concatenate(buffer)
