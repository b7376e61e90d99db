"""Byte-level BPE with a two-tier lookup.

A regex splits the text into pre-tokens. A minimal perfect hash resolves pre-tokens that are already in the
vocabulary with one probe and one comparison. Any other pre-token becomes a linked list of bytes, whose
adjacent pairs are merged in rank order using a heap, in O(n log n) for n bytes.

Encoding and decoding are column functions, so they need no shuffle. Letters and digits follow Unicode 16, as in
`tiktoken`, although the `regex` package supports newer versions.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import pickle
import struct
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgervane.llm.arrays import to_list_array
from ledgervane.llm.words import make_text_udf

# The pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters (first block) or numbers (second block) after Unicode 16.
NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F

    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""

# The vocabulary is broadcast, so its size is capped.
MAX_VOCAB_SIZE = 1 << 20

_NEWER_UNICODE_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", NEWER_UNICODE_RANGES) + "]"
)
_NONCHARACTER = "\uffff"
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 32


class BytePairCodec:
    """Encodes and decodes columns using `ranks`, a mapping from token bytes to ids. There are no special tokens."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        self._encoder = spark.sparkContext.broadcast(
            _PickleByValue(Encoder(ranks, pattern))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text gives an empty array."""
        encoder = self._encoder
        return make_text_udf(lambda texts: encoder.value.encode(texts), "array<int>")(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the list is null or contains a null or unknown id."""
        encoder = self._encoder
        return F.arrow_udf(lambda id_lists: encoder.value.decode(id_lists), "binary")(
            ids
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return the token ids `packed` as little-endian uint32 (the token file format) and their `decoded` bytes."""
        encoder = self._encoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            packed = pa.array(
                [row.values.to_numpy().astype("<u4").tobytes() for row in ids],
                pa.binary(),
            )
            return pa.StructArray.from_arrays(
                [packed, encoder.value.decode(ids)], ["packed", "decoded"]
            )

        return make_text_udf(encode_and_decode, "packed binary, decoded binary")(text)


class _PickleByValue:
    """Unpickles as `value` even if its class is not importable. A plain broadcast pickles classes by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the driver. Each line holds a base64-encoded token and its rank."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


class PerfectHash:
    """A minimal perfect hash that maps n distinct keys to slots 0 to n - 1 using hash-and-displace.

    Keys are hashed into buckets. In descending order of size, each bucket gets the first seed that maps all its
    keys to free slots. A single-key bucket stores the bitwise complement of a free slot instead.
    """

    def __init__(self, keys: Sequence[bytes]):
        self.size = len(keys)
        self.seeds = [0] * self.size
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxh3_64_intdigest(key) % self.size, []).append(key)
        free_slots = set(range(self.size))
        for bucket, bucket_keys in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(bucket_keys) == 1:
                self.seeds[bucket] = ~free_slots.pop()
                continue
            for seed in itertools.count(1):
                slots = {
                    xxh3_64_intdigest(key, seed) % self.size for key in bucket_keys
                }
                if len(slots) == len(bucket_keys) and slots <= free_slots:
                    self.seeds[bucket] = seed
                    free_slots -= slots
                    break

    def slot(self, key: bytes) -> int:
        """Return the slot for `key`. Unknown keys map to an arbitrary occupied slot."""
        seed = self.seeds[xxh3_64_intdigest(key) % self.size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self.size


class Encoder:
    """Executor-side encoder and decoder holding the lookup tables for one vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < MAX_VOCAB_SIZE for rank in ranks.values()
        ):
            raise ValueError(
                f"The ranks must be distinct and lie between 0 and {MAX_VOCAB_SIZE - 1}."
            )
        self._pattern = regex.compile(pattern)
        self._no_token = max(ranks.values()) + 1
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._whole = PerfectHash(list(ranks))
        self._slot_ids = [0] * len(ranks)
        self._tokens: list[bytes | None] = [None] * (self._no_token + 1)
        self._merges: list[dict[int, int]] = [{} for _ in self._tokens]
        for token, rank in ranks.items():
            self._slot_ids[self._whole.slot(token)], self._tokens[rank] = rank, token
            for split_pos in range(1, len(token)):
                if token[:split_pos] in ranks and token[split_pos:] in ranks:
                    self._merges[ranks[token[:split_pos]]][
                        ranks[token[split_pos:]]
                    ] = rank
        self._token_column = pa.array(self._tokens, pa.binary())
        self._recent: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        cache_get = self._recent.get
        tokenize = self._look_up
        packed = [
            b"".join([cache_get(piece) or tokenize(piece) for piece in pieces])
            for pieces in self._split(texts)
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), "<i4"),
            np.array([len(ids) // 4 for ids in packed]),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._token_column.take(
            np.where((ids >= 0) & (ids < self._no_token), ids, self._no_token)
        )
        joined = pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield each text's pre-tokens, masking `NEWER_UNICODE_RANGES` with a noncharacter during matching."""
        texts = texts.cast(pa.string()).fill_null("")
        for text, needs_mask in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _NEWER_UNICODE_PATTERN).to_pylist(),
        ):
            if needs_mask:
                masked = pc.replace_substring_regex(
                    text, _NEWER_UNICODE_PATTERN, _NONCHARACTER
                ).as_py()
                yield [
                    text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                yield self._pattern.findall(text)

    def _look_up(self, piece: str) -> bytes:
        """Return the packed ids of one pre-token, storing results for short pre-tokens in a bounded cache."""
        data = piece.encode()
        candidate_id = self._slot_ids[self._whole.slot(data)]
        ids = (
            [candidate_id] if self._tokens[candidate_id] == data else self._merge(data)
        )
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self._recent) == _MAX_CACHED_PIECES:
                self._recent.clear()
            self._recent[piece] = packed
        return packed

    def _merge(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first on ties, until no pair is in the vocabulary."""
        merges, sentinel = self._merges, self._no_token
        # The trailing sentinel terminates the linked list at both ends, since index -1 also refers to it.
        ids = [*map(self._byte_ids.__getitem__, data), sentinel]
        prev_pos = list(range(-1, len(data)))
        next_pos = [*range(1, len(ids)), -1]
        heap = [
            (rank, pos)
            for pos in range(len(data) - 1)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            second_pos = next_pos[pos]
            if merges[ids[pos]].get(ids[second_pos]) != rank:
                continue
            left, right = prev_pos[pos], next_pos[second_pos]
            ids[pos], ids[second_pos], next_pos[pos], prev_pos[right] = (
                rank,
                sentinel,
                right,
                pos,
            )
            if (merged_rank := merges[ids[left]].get(rank)) is not None:
                heapq.heappush(heap, (merged_rank, left))
            if (merged_rank := merges[rank].get(ids[right])) is not None:
                heapq.heappush(heap, (merged_rank, pos))
        return [token_id for token_id in ids if token_id != sentinel]
