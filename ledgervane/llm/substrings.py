"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The dictionary of a document is all text that precedes it, split into reference blocks.

1. Every block is indexed by the fingerprints of its sliding windows of `min_words` words. The index maps
   each repeated window to an earlier block that contains it. A block that shares no window with a
   document cannot produce a long enough factor, so it is never joined to that document.
2. Each document is parsed greedily against its reference blocks, taking the longest word-by-word match
   at each position. A greedy match can end inside a repeated passage, so the windows that cross each
   factor's boundary are checked as well, and consecutive factors may overlap.
3. The factors, all at least `min_words` words long, are the duplicate spans.

The index is reduced map-side to one entry per fingerprint before the shuffle, so even a passage shared
by a third of the corpus does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgervane.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    range_mask,
    list_lengths,
    run_ids,
    run_sums,
    find_runs,
)
from ledgervane.llm.frames import restore_columns, stash_columns, checkpoint_to_parquet
from ledgervane.llm.parcels import (
    BUCKET_BYTES,
    PACKING_BYTES,
    PARCEL_SCHEMA,
    bucket_count,
    reduce_by_bucket,
    iter_chunks,
    pack_entries,
)
from ledgervane.llm.words import Words, split_batches
from ledgervane.operators.joins import skew_join

_FACTOR_FIELDS = ("start", "length", "source_id", "source_start")
_PARSE_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, kept_text string, "
    "factors array<struct<start bigint, length bigint, source_id bigint, source_start bigint>>"
)
_CHUNK_ENTRIES = 1 << 20


def with_duplicate_spans(
    documents: DataFrame,
    min_words: int = 20,
    block_words: int = 128,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Find the spans covered by windows of `min_words` words that also start earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or at a lower position in the same document. Every
    row of `documents` is returned with these columns added or replaced:

    - `factors`: the duplicate spans, each with its start position, length and source location;
    - `n_words` and `n_removed`: the total word count and the number of words in those spans;
    - `kept_text`: `text` with those spans removed. Other whitespace and nulls are preserved.

    Null, empty and short texts have no spans. Rows with a null id are excluded from matching. Rows with the
    same id do not precede one another, so duplicate rows get the same result. `block_words` and
    `bucket_bytes` are tuning parameters and do not affect which words are removed.
    """
    rows = stash_columns(documents, "doc_id").withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    texts = rows.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    block_refs = checkpoint_to_parquet(
        _find_reference_blocks(texts, min_words, block_words, bucket_bytes),
        "named-blocks",
    )
    dictionaries = (
        skew_join(
            block_refs,
            _extract_block_words(rows, block_refs, min_words, block_words),
            ["source_id", "source_start"],
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("source_id", "source_start", "words"))
            ).alias("dictionary")
        )
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            parsed = _factorize_texts(
                batch["text"], batch["doc_id"], batch["dictionary"], min_words
            )
            yield batch.select(columns).append_column("parsed", parsed)

    columns = rows.columns
    schema = StructType(
        [*rows.schema, StructField("parsed", StructType.fromDDL(_PARSE_RESULT_SCHEMA))]
    )
    parsed = rows.join(dictionaries, "doc_id", "left").mapInArrow(
        parse_batches, schema.toNullable()
    )
    return restore_columns(
        parsed,
        **{name: F.col("parsed")[name] for name in schema["parsed"].dataType.names},
    )


def remove_duplicate_spans(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove duplicate spans from `text`, preserving the input columns.

    Documents that lose all their words are dropped. Documents that had no words are kept.
    """
    parsed = with_duplicate_spans(stash_columns(documents, "doc_id"), min_words)
    return restore_columns(
        parsed.filter("n_removed = 0 OR n_removed < n_words"), text=F.col("kept_text")
    )


def _find_reference_blocks(
    texts: DataFrame, min_words: int, block_words: int, bucket_bytes: int
) -> DataFrame:
    """Return the blocks (`source_id`, `source_start`) that cover all repeated windows of each `doc_id`."""
    num_buckets = bucket_count(texts, bucket_bytes)

    def index_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, PACKING_BYTES):
            words = Words(batch["text"])
            text_idx, position, fingerprint = words.windows(words.hashes(), min_words)
            first_seen, block_refs = _find_first_occurrences(
                fingerprint,
                batch["doc_id"].to_numpy()[text_idx],
                position // block_words,
            )
            yield pack_entries(num_buckets, *first_seen)
            yield pack_entries(num_buckets, *block_refs, onward=True)

    def match_windows(entry_batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        first_seen = np.empty((3, 0), np.int64)
        for entries in iter_chunks(entry_batches, _CHUNK_ENTRIES):
            first_seen, block_refs = _find_first_occurrences(
                *map(np.concatenate, zip(first_seen, entries.T))
            )
            yield pack_entries(num_buckets, *block_refs)

    def deduplicate_block_refs(
        entry_batches: Iterator[np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        doc_id, source_id, block_idx = _distinct_rows(
            *np.concatenate(list(entry_batches)).T
        )
        yield pa.record_batch(
            {
                "doc_id": doc_id,
                "source_id": source_id,
                "source_start": block_idx * block_words,
            }
        )

    matches = reduce_by_bucket(
        texts.mapInArrow(index_windows, PARCEL_SCHEMA),
        num_buckets,
        3,
        match_windows,
        PARCEL_SCHEMA,
    )
    return reduce_by_bucket(
        matches,
        num_buckets,
        3,
        deduplicate_block_refs,
        "doc_id bigint, source_id bigint, source_start bigint",
    )


def _find_first_occurrences(
    fingerprint: np.ndarray, doc_id: np.ndarray, block_idx: np.ndarray
) -> tuple[list, list]:
    """Return the earliest entry for each fingerprint, and the distinct block references of its duplicates.

    A reference links a duplicate's document to the document and block of the earliest entry.
    """
    order = np.argsort(fingerprint)
    _, lengths = find_runs(fingerprint[order])
    repeated_idx = order[np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    repeated_idx = repeated_idx[
        np.lexsort((block_idx[repeated_idx], doc_id[repeated_idx], run_ids(lengths)))
    ]
    first_idx = np.repeat(repeated_idx[counts_to_offsets(lengths)[:-1]], lengths)
    duplicate_idx = repeated_idx[repeated_idx != first_idx]
    source_idx = first_idx[repeated_idx != first_idx]
    first_seen = [
        np.delete(column, duplicate_idx) for column in (fingerprint, doc_id, block_idx)
    ]
    return first_seen, _distinct_rows(
        doc_id[duplicate_idx], doc_id[source_idx], block_idx[source_idx]
    )


def _distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort(columns[::-1])
    starts, _ = find_runs(*[column[order] for column in columns])
    return [column[order[starts]] for column in columns]


def _extract_block_words(
    rows: DataFrame, block_refs: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Extract the `words` of every referenced block, extending each block to the end of its last window.

    The join on `rows` matches the one used for parsing, so Spark shuffles them once and reuses the exchange.
    """

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batch.filter(batch["starts"].is_valid()) for batch in batches
        ):
            words = Words(batch["text"])
            starts = batch["starts"]
            text_idx = run_ids(list_lengths(starts))
            start = starts.flatten().to_numpy()
            in_bounds = start < words.counts[text_idx]
            text_idx = text_idx[in_bounds]
            start = start[in_bounds]
            word_start = words.bounds[text_idx] + start
            passages = words.passages(
                word_start,
                np.minimum(
                    word_start + block_words + min_words - 1, words.bounds[text_idx + 1]
                ),
            )
            yield pa.record_batch(
                {
                    "source_id": batch["doc_id"].take(text_idx),
                    "source_start": start,
                    "words": passages,
                }
            )

    block_starts = block_refs.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("source_start").alias("starts")
    )
    return rows.join(block_starts, "doc_id", "left").mapInArrow(
        extract_blocks, "source_id bigint, source_start bigint, words binary"
    )


def _factorize_texts(
    texts: pa.Array, doc_ids: pa.Array, dictionaries: pa.Array, min_words: int
) -> pa.Array:
    """Factorize each text against the blocks in its dictionary."""
    words = Words(texts)
    blocks = dictionaries.flatten()
    hashes = words.hashes()
    text_idx, _, fingerprints = words.windows(hashes, min_words)
    window_bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    references = _ReferenceBlocks(blocks, min_words)
    block_bounds = counts_to_offsets(list_lengths(dictionaries))

    all_factors = []
    factor_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(np.diff(block_bounds)).tolist():
        factors = references.factor(
            doc_ids[row].as_py(),
            hashes[words.bounds[row] : words.bounds[row + 1]],
            fingerprints[window_bounds[row] : window_bounds[row + 1]],
            range(block_bounds[row], block_bounds[row + 1]),
        )
        all_factors += factors
        factor_counts[row] = len(factors)

    factors = dict(
        zip(
            _FACTOR_FIELDS,
            np.array(all_factors, np.int64).reshape(-1, len(_FACTOR_FIELDS)).T,
        )
    )
    span_starts = np.repeat(words.bounds[:-1], factor_counts) + factors["start"]
    remove_mask = range_mask(len(hashes), span_starts, span_starts + factors["length"])
    return to_struct_array(
        n_words=words.counts,
        n_removed=run_sums(remove_mask, words.bounds),
        kept_text=pc.if_else(texts.is_valid(), words.without(remove_mask), None),
        factors=to_list_array(to_struct_array(**factors), factor_counts),
    )


class _ReferenceBlocks:
    """The reference blocks of a batch of documents, with the fingerprints of their windows."""

    def __init__(self, blocks: pa.StructArray, min_words: int):
        words = Words(blocks.field("words"))
        self.min_words = min_words
        self.hashes = words.hashes()
        self.bounds = words.bounds.tolist()
        self.source_ids, self.source_starts = (
            blocks.field(name).to_pylist() for name in ("source_id", "source_start")
        )
        self.block, self.place, self.fingerprints = words.windows(
            self.hashes, min_words
        )
        self.window_bounds = np.searchsorted(self.block, np.arange(len(blocks) + 1))

    def factor(
        self, doc_id: int, hashes: np.ndarray, fingerprints: np.ndarray, blocks: range
    ) -> list[tuple]:
        """Return a document's factors of at least `min_words` words, given its word hashes and window fingerprints."""
        window_start = self.window_bounds[blocks.start]
        window_end = self.window_bounds[blocks.stop]
        order = window_start + np.argsort(
            self.fingerprints[window_start:window_end], kind="stable"
        )
        lows, highs = (
            np.searchsorted(self.fingerprints[order], fingerprints, side)
            for side in ("left", "right")
        )
        seeds = np.flatnonzero(lows < highs)
        factors, seed_idx = [], 0
        while seed_idx < len(seeds):
            start = int(seeds[seed_idx])
            length, source = self._longest(
                hashes[start:], (doc_id, start), order[lows[start] : highs[start]]
            )
            if length < self.min_words:
                seed_idx += 1
                continue
            factors.append((start, length, *source))
            first_crossing_window = start + length - self.min_words + 1
            seed_idx = seeds.searchsorted(first_crossing_window)
        return factors

    def _longest(
        self, suffix: np.ndarray, location: tuple[int, int], windows: np.ndarray
    ) -> tuple[int, tuple | None]:
        """Return the length and source of the longest prefix match for `suffix` among `windows` before `location`."""
        best_match = 0, None
        for block_idx, position in zip(
            self.block[windows].tolist(), self.place[windows].tolist()
        ):
            source = (
                self.source_ids[block_idx],
                self.source_starts[block_idx] + position,
            )
            word_start = self.bounds[block_idx] + position
            max_length = min(self.bounds[block_idx + 1] - word_start, len(suffix))
            if source < location and max_length > best_match[0]:
                (mismatches,) = (
                    self.hashes[word_start : word_start + max_length]
                    != suffix[:max_length]
                ).nonzero()
                length = int(mismatches[0]) if len(mismatches) else max_length
                if length > best_match[0]:
                    best_match = length, source
        return best_match
