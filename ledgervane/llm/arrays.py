"""NumPy and Arrow helpers for ragged data inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of each hash followed by a 64-bit value."""
    return mix64(hashes.view(np.uint64) * GOLDEN_GAMMA + values.view(np.uint64))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin, and last where they all end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of runs of the given lengths, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """For each element of runs of the given lengths, its place in its run."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    fresh = np.zeros(len(columns[0]), bool)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(fresh)
    return starts, np.diff(starts, append=len(fresh))


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The integer sum between each two bounds, 0 where they are equal. Unsigned sums wrap around."""
    totals = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, totals.dtype), totals])[bounds])


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in one of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def lookup(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in a sorted array, and if so its first place there."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[places] == values, places


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list, 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
