"""Best-fit-decreasing bin packing of documents into training sequences, with conflict constraints.

Open bins are sorted by remaining capacity, and each tracks its sources and duplicate clusters in bitmaps.
Pieces are processed longest first. The search starts at the first bin with enough space and skips bins whose
bitmaps conflict, so each piece is assigned to the tightest compatible bin.

Pieces are hash-partitioned into shards of bounded size that are packed independently. Each shard is a
representative sample of the corpus, so a hot source or cluster is spread across all shards. Only lengths are
shuffled, not content.
"""

from __future__ import annotations

import bisect
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgervane.llm.arrays import to_struct_array
from ledgervane.llm.frames import checkpoint_to_parquet
from ledgervane.llm.words import Words, make_text_udf

CAPACITY = 2_048
MAX_PER_SOURCE = 4

_BINS_PER_SHARD = 1 << 32
_COPIES_PER_RUN = 100_000


def word_lengths(documents: DataFrame) -> DataFrame:
    """Build the input for `pack_documents`, counting words as tokens and clustering identical word sequences."""

    def count_and_hash_words(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        return to_struct_array(
            n_tokens=words.counts,
            cluster=words.sequence_hashes(words.hashes()).view("int64"),
        )

    word_stats = make_text_udf(count_and_hash_words, "n_tokens bigint, cluster bigint")(
        "text"
    ).alias("measured")
    return documents.select("doc_id", "source", word_stats).select(
        "doc_id", "source", "measured.*"
    )


def pack_documents(
    lengths: DataFrame,
    capacity: int = CAPACITY,
    max_per_source: int = MAX_PER_SOURCE,
    shard_pieces: int = 2_000,
) -> DataFrame:
    """Pack all tokens in `lengths` (`doc_id`, `n_tokens`, `source`, `cluster`) into bins of `capacity` tokens.

    A bin holds at most one piece per cluster and `max_per_source` pieces per source. Null clusters and sources
    never conflict. Only documents longer than `capacity` are split, into full pieces plus a remainder.

    Returns one row per piece: the four input columns, with `n_tokens` set to the piece length, plus its `start`
    in the document, `bin_id` and `bin_offset`. A document with zero or null tokens gets one row with a null
    bin. Duplicate rows and null ids are packed normally, and extra columns are ignored. Ties are
    broken by id, so the result does not depend on how the input is partitioned.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError(
            "The capacity, the pieces per source and the pieces per shard must be positive."
        )
    doc_length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(
        F.lit(0).cast("long"),
        F.greatest(doc_length - 1, F.lit(0)),
        F.lit(capacity).cast("long"),
    )
    numbered = _with_copy_numbers(
        lengths.select("doc_id", "source", "cluster", "n_tokens")
    )
    exploded = numbered.select(
        "doc_id",
        "source",
        "cluster",
        F.explode(starts).alias("start"),
        "n_tokens",
        "copy",
    )
    pieces = checkpoint_to_parquet(
        exploded.withColumn(
            "n_tokens", F.least(doc_length - F.col("start"), F.lit(capacity))
        ),
        "pieces",
    )
    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "start", "source", "cluster")
        ]
        shard = shard.drop_columns("shard").sort_by(
            [("n_tokens", "descending"), *tie_breakers]
        )
        sizes = shard["n_tokens"].to_pylist()
        source_masks = _to_bitmasks(shard["source"])
        cluster_masks = _to_bitmasks(shard["cluster"])
        bins = _Bins(key[0].as_py() * _BINS_PER_SHARD, capacity, max_per_source)
        assignments = [
            bins.place(*piece) if piece[0] else (None, None)
            for piece in zip(sizes, source_masks, cluster_masks)
        ]
        for name, values in zip(("bin_id", "bin_offset"), zip(*assignments)):
            shard = shard.append_column(name, pa.array(values, pa.int64()))
        return shard

    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_shards))
    ).drop("copy")
    schema = f"{sharded.drop('shard').schema.toDDL()}, bin_id bigint, bin_offset bigint"
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def packed_sequences(assignments: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build sequences from the output of `pack_documents` and `tokens`, which has one `tokens` array per `doc_id`.

    Returns one row per `bin_id` with its `tokens`, plus the `doc_ids` and `offsets` of its pieces for attention masks.
    """
    doc_assignments = F.collect_list(
        F.struct("bin_id", "bin_offset", "start", "n_tokens")
    ).alias("places")
    documents = (
        assignments.filter("n_tokens > 0").groupBy("doc_id").agg(doc_assignments)
    )
    token_slices = F.transform(
        "places",
        lambda piece: piece.withField(
            "tokens", F.slice("tokens", piece["start"] + 1, piece["n_tokens"])
        ),
    )
    pieces = documents.join(tokens.select("doc_id", "tokens"), "doc_id").select(
        "doc_id", F.inline(token_slices)
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", "tokens"))
    )
    return pieces.groupBy("bin_id").agg(
        F.flatten(sorted_pieces["tokens"]).alias("tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["bin_offset"].alias("offsets"),
    )


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Salt duplicate rows with a `copy` number to spread them across shards. Arrays are capped at `_COPIES_PER_RUN`."""
    last_copy = F.col("count") - 1
    run_start = F.col("first")
    runs = df.groupBy(*df.columns).count()
    runs = runs.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_RUN)))
    )
    copy_number = F.explode(
        F.sequence(run_start, F.least(run_start + _COPIES_PER_RUN - 1, last_copy))
    )
    return runs.select(*df.columns, copy_number.alias("copy"))


def _to_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in a shard as a single-bit mask, and null as 0."""
    codes = values.combine_chunks().dictionary_encode().indices
    return [0 if code is None else 1 << code for code in codes.to_pylist()]


class _Bins:
    """Bin packing state for one shard. A bin's k-th source bitmap marks sources with more than k pieces in it."""

    def __init__(self, first_id: int, capacity: int, max_per_source: int):
        self.first_id = first_id
        self.capacity = capacity
        self.max_per_source = max_per_source
        self.by_room: list[tuple[int, int]] = []
        self.sources: list[list[int]] = []
        self.clusters: list[int] = []

    def place(self, size: int, source_mask: int, cluster_mask: int) -> tuple[int, int]:
        """Assign a piece to the tightest compatible bin, opening one if needed. Return the bin id and offset."""
        for i in range(bisect.bisect_left(self.by_room, (size, 0)), len(self.by_room)):
            free_space, bin_index = self.by_room[i]
            if not (
                self.sources[bin_index][-1] & source_mask
                or self.clusters[bin_index] & cluster_mask
            ):
                del self.by_room[i]
                break
        else:
            free_space = self.capacity
            bin_index = len(self.clusters)
            self.sources.append([0] * self.max_per_source)
            self.clusters.append(0)
        self.clusters[bin_index] |= cluster_mask
        source_bitmaps = self.sources[bin_index]
        source_bitmaps[
            next(
                k for k, bitmap in enumerate(source_bitmaps) if not bitmap & source_mask
            )
        ] |= source_mask
        if free_space > size:
            bisect.insort(self.by_room, (free_space - size, bin_index))
        return self.first_id + bin_index, self.capacity - free_space
