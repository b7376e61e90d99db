"""Build each document's set of word n-grams (shingles), globally ordered from rare to common.

Two optimizations make the sets much smaller than the texts while keeping intersection sizes exact. Shingles
unique to one document are only counted. Shingles that occur in exactly the same documents, such as those
of a copied passage, are merged into one token weighted by the number of shingles.

A token is a positive integer whose high bits increase with document frequency, so sorting tokens
numerically gives the global order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgervane.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    combine,
    lookup,
    mix64,
    run_ids,
    positions_in_runs,
    run_sums,
    find_runs,
)
from ledgervane.llm.parcels import (
    PACKING_BYTES,
    PARCEL_SCHEMA,
    bucket_count,
    reduce_by_bucket,
    pack_entries,
)
from ledgervane.llm.words import Words, split_batches

BITMAP_WORDS = 16

# Document frequency at which a shingle is hot, and the maximum number of hot shingles to broadcast (16 bytes each).
HOT_SHINGLE_DOCUMENTS = 16_000
MAX_HOT_SHINGLES = 2_000_000

_SHINGLE_SET_SCHEMA = "doc_id bigint, size bigint, singles bigint, tokens array<bigint>, weights array<bigint>, bitmap array<bigint>"
_SIZE_TOKEN = 0
_HOT_SHINGLE_SAMPLE_HITS = 16


def shingle_sets(
    texts: DataFrame, shingle_size: int, bucket_bytes: int, hot_threshold: int
) -> DataFrame:
    """Return one shingle set per row of `texts`. `doc_id` must be unique.

    `size` counts the document's distinct shingles and `singles` counts those unique to it. Shared shingles
    are stored as sorted `tokens` with their `weights`. Each shared shingle also flips one bit of `bitmap`, so
    the Hamming distance between two bitmaps is a lower bound on the number of shared shingles that differ.

    All postings for a shingle are shuffled to one bucket. To avoid skew, a shingle found in roughly
    `hot_threshold` or more documents skips that shuffle and becomes its own token, keyed by document.
    """
    n_buckets = bucket_count(texts, bucket_bytes)
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts, shingle_size, hot_threshold)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_shingles, hot_tokens = hot_broadcast.value
        for batch in split_batches(batches, PACKING_BYTES):
            doc_ids = batch["doc_id"].to_numpy()
            text_indices, shingles = _distinct_shingles(batch["text"], shingle_size)
            is_hot, hot_indices = lookup(hot_shingles, shingles)
            yield pack_entries(
                n_buckets, shingles[~is_hot], doc_ids[text_indices[~is_hot]]
            )
            size_entries = (
                doc_ids,
                np.full(len(doc_ids), _SIZE_TOKEN),
                np.bincount(text_indices, minlength=len(doc_ids)),
            )
            hot_entries = (
                doc_ids[text_indices[is_hot]],
                hot_tokens[hot_indices[is_hot]],
                np.ones(is_hot.sum(), np.int64),
            )
            yield pack_entries(
                n_buckets,
                *map(np.concatenate, zip(size_entries, hot_entries)),
                onward=True,
            )

    def tokenize(parcels: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pack_entries(
            n_buckets, *_weighted_tokens(*np.concatenate(list(parcels)).T)
        )

    tokens = reduce_by_bucket(
        texts.mapInArrow(emit_postings, PARCEL_SCHEMA),
        n_buckets,
        2,
        tokenize,
        PARCEL_SCHEMA,
    )
    return reduce_by_bucket(
        tokens,
        n_buckets,
        3,
        lambda parcels: [_build_sets(*np.concatenate(list(parcels)).T)],
        _SHINGLE_SET_SCHEMA,
    )


def _distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct shingle. A non-blank text under `shingle_size` words is one shingle."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    text_indices, _, shingles = words.windows(hashes, shingle_size)
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < shingle_size))
    if len(short_indices):
        text_indices = np.append(text_indices, short_indices)
        shingles = np.append(shingles, words.sequence_hashes(hashes)[short_indices])
    keys = combine(shingles, text_indices)
    order = np.argsort(keys)
    distinct_mask = np.zeros(len(keys), bool)
    distinct_mask[order[find_runs(keys[order])[0]]] = True
    return text_indices[distinct_mask], shingles[distinct_mask].view(np.int64)


def _find_hot_shingles(
    texts: DataFrame, shingle_size: int, hot_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Detect hot shingles from a sample and return them in sorted order, with their tokens.

    The result only affects routing, so the sets stay exact despite false positives or negatives.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            batch_shingles, counts = np.unique(
                _distinct_shingles(batch["text"], shingle_size)[1], return_counts=True
            )
            yield pa.record_batch({"shingle": batch_shingles, "seen": counts})

    sample_interval = max(hot_threshold // _HOT_SHINGLE_SAMPLE_HITS, 1)
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(sample_interval)) == 0)
    grouped_counts = sample.mapInArrow(
        count_shingles, "shingle bigint, seen bigint"
    ).groupBy("shingle")
    hot_shingles = grouped_counts.agg(
        (F.sum("seen") * sample_interval).alias("holders")
    ).filter(F.col("holders") >= hot_threshold)
    table = (
        hot_shingles.orderBy(F.desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    shingles = table["shingle"].to_numpy()
    return shingles, _encode_token(table["holders"].to_numpy(), shingles)


def _encode_token(doc_freqs: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    frequency_band = 1 + (3 * np.log2(doc_freqs)).astype(np.int64)
    return frequency_band << 56 | (mix64(fingerprints) >> 8).view(np.int64)


def _weighted_tokens(
    shingles: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge shingles with identical posting lists into (doc id, token, weight) entries. Posting lists must be complete."""
    order = np.argsort(shingles)
    doc_ids = doc_ids[order]
    starts, doc_freqs = find_runs(shingles[order])
    posting_list_hashes = run_sums(mix64(doc_ids), counts_to_offsets(doc_freqs))
    shared = np.flatnonzero(doc_freqs > 1)
    fingerprints, first_indices, weights = np.unique(
        posting_list_hashes[shared], return_index=True, return_counts=True
    )
    starts = starts[shared[first_indices]]
    doc_freqs = doc_freqs[shared[first_indices]]
    token_doc_ids = doc_ids[np.repeat(starts, doc_freqs) + positions_in_runs(doc_freqs)]
    return (
        token_doc_ids,
        np.repeat(_encode_token(doc_freqs, fingerprints), doc_freqs),
        np.repeat(weights, doc_freqs),
    )


def _build_sets(
    doc_ids: np.ndarray, tokens: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    """Aggregate entries into one row per document. The input must include all entries for each document."""
    order = np.lexsort((tokens, doc_ids))
    starts, lengths = find_runs(doc_ids[order], tokens[order])
    doc_ids = doc_ids[order[starts]]
    tokens = tokens[order[starts]]
    weights = run_sums(weights[order], counts_to_offsets(lengths))
    is_size = tokens == _SIZE_TOKEN
    unique_ids = doc_ids[is_size]
    sizes = weights[is_size]
    counts = find_runs(doc_ids)[1] - 1
    tokens = tokens[~is_size]
    weights = weights[~is_size]

    bit_indices = (np.repeat(tokens, weights) + positions_in_runs(weights)) % (
        64 * BITMAP_WORDS
    )
    bitmaps = np.zeros(len(unique_ids) * BITMAP_WORDS, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(run_ids(counts), weights) * BITMAP_WORDS + bit_indices // 64,
        1 << bit_indices % 64,
    )
    return pa.record_batch(
        {
            "doc_id": unique_ids,
            "size": sizes,
            "singles": sizes - run_sums(weights, counts_to_offsets(counts)),
            "tokens": to_list_array(tokens, counts),
            "weights": to_list_array(weights, counts),
            "bitmap": to_list_array(bitmaps, np.full(len(unique_ids), BITMAP_WORDS)),
        }
    )
