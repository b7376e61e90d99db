"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python loops.

Words are delimited by ASCII whitespace (U+0020 and U+0009 to U+000D). Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgervane.llm.arrays import (
    counts_to_offsets,
    combine,
    mix64,
    run_ids,
    positions_in_runs,
    run_sums,
)

SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slices_by_size(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch at text boundaries into slices of about `target_bytes`, to bound a task's memory use."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about `target_bytes` in its `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices_by_size(batch["text"], target_bytes)
        )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-bounded slices of its columns. The first must be text."""

    def apply(*columns):
        return pa.concat_arrays(
            [
                func(*[column[row_slice] for column in columns])
                for row_slice in slices_by_size(columns[0])
            ]
        )

    # Mark the UDF nondeterministic so Catalyst does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    `data` holds the texts' bytes with a line feed after each, and `offsets` gives the start of each text
    in it. `starts` and `ends` are the words' byte offsets in `data`. Text `i` has `counts[i]` words, with
    indices from `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(terminated.buffers()[2] or b"", np.uint8)[
            : self.offsets[-1]
        ]
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        chunk_offsets = 8 * (positions_in_runs(extra_chunk_counts) + 1)
        chunks = (
            uint64_view[self.starts[word_idx] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        )
        hashes[long_word_idx] += run_sums(
            combine(mix64(chunks), chunk_offsets), counts_to_offsets(extra_chunk_counts)
        )
        return combine(hashes, lengths)

    def sequence_hashes(self, hashes: np.ndarray) -> np.ndarray:
        """Combine the word `hashes` into one order-sensitive hash per text."""
        return run_sums(combine(hashes, positions_in_runs(self.counts)), self.bounds)

    def windows(
        self, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start position in that text and hash of every sliding window of `width` words."""
        span = 1
        while span < width:
            shift = min(span, width - span)
            hashes = combine(hashes[:-shift], hashes[shift:])
            span += shift
        window_counts = np.maximum(self.counts - width + 1, 0)
        text_idx = run_ids(window_counts)
        position = positions_in_runs(window_counts)
        return text_idx, position, hashes[self.bounds[text_idx] + position]

    def passages(self, start_idx: np.ndarray, end_idx: np.ndarray) -> pa.Array:
        """Return the bytes of each word range from `start_idx` (inclusive) to `end_idx` (exclusive)."""
        data = self.data.tobytes()
        spans = zip(self.starts[start_idx].tolist(), self.ends[end_idx - 1].tolist())
        return pa.array([data[start:end] for start, end in spans], pa.binary())

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked words and their trailing whitespace removed."""
        line_feeds = self.offsets[1:] - 1
        whitespace_ends = np.minimum(
            np.append(self.starts, len(self.data))[1:],
            np.repeat(line_feeds, self.counts),
        )
        deltas = np.zeros(len(self.data), np.int8)
        deltas[self.starts[remove_mask]] = 1
        deltas[whitespace_ends[remove_mask]] -= 1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        keep_mask[line_feeds] = False
        lengths = (
            np.diff(self.offsets)
            - 1
            - run_sums((whitespace_ends - self.starts) * remove_mask, self.bounds)
        )
        offsets = counts_to_offsets(lengths).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(lengths), pa.py_buffer(offsets), pa.py_buffer(self.data[keep_mask])
        )
