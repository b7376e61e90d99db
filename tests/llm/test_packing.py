import random
from collections import Counter, defaultdict

from ledgervane.llm.packing import (
    CAPACITY,
    MAX_PER_SOURCE,
    pack_documents,
    packed_sequences,
    word_lengths,
)
from ledgervane.llm.queries import packed_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, read_input_rows

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def generate_random_lengths(count: int, max_length: int) -> list[tuple]:
    rng = random.Random(count)
    sources = ["hot"] * 4 + list("abcdefg") + [None]
    clusters = [0] * 20 + list(range(1, 90)) + [None] * 9
    return [
        (doc_id, rng.randint(1, max_length), rng.choice(sources), rng.choice(clusters))
        for doc_id in range(count)
    ]


def validate_and_group_bins(
    packed_df, capacity: int, max_per_source: int
) -> list[list]:
    bins = defaultdict(list)
    for chunk in packed_df.filter("bin_id IS NOT NULL").orderBy("bin_offset").collect():
        assert (
            chunk.bin_offset
            == sum(other.n_tokens for other in bins[chunk.bin_id])
            <= capacity - chunk.n_tokens
        )
        bins[chunk.bin_id].append(chunk)
    for chunks in bins.values():
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            counts = Counter(
                chunk[column] for chunk in chunks if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return list(bins.values())


def test_single_shard_matches_brute_force_best_fit(spark):
    rows, bins, expected = generate_random_lengths(600, 60), [], []
    for doc_id, size, source, cluster in sorted(
        rows, key=lambda row: (-row[1], row[0])
    ):
        candidate_bins = [
            (100 - sum(chunk[0] for chunk in chunks), bin_id)
            for bin_id, chunks in enumerate(bins)
            if sum(chunk[0] for chunk in chunks) + size <= 100
            and (source is None or sum(chunk[1] == source for chunk in chunks) < 2)
            and (cluster is None or all(chunk[2] != cluster for chunk in chunks))
        ]
        remaining_capacity, bin_id = min(candidate_bins, default=(100, len(bins)))
        bins += [[]] * (not candidate_bins)
        bins[bin_id].append((size, source, cluster))
        expected.append((doc_id, bin_id, 100 - remaining_capacity))
    packed_df = pack_documents(
        make_df(spark, LENGTHS_SCHEMA, rows), capacity=100, max_per_source=2
    )
    assert_same_rows(packed_df.select("doc_id", "bin_id", "bin_offset"), expected)


def test_every_token_is_in_exactly_one_sequence(spark, as_if_large):
    rows = generate_random_lengths(900, 250)
    lengths_df = make_df(spark, LENGTHS_SCHEMA, rows)
    packed_df = pack_documents(
        lengths_df, capacity=100, max_per_source=1, shard_pieces=150
    )
    validate_and_group_bins(packed_df, 100, 1)
    assert_same_rows(pack_documents(lengths_df.repartition(5), 100, 1, 150), packed_df)
    token_rows = [
        (doc_id, [1_000 * doc_id + position for position in range(size)])
        for doc_id, size, *_ in rows
    ]
    sequences = packed_sequences(
        packed_df, make_df(spark, "doc_id bigint, tokens array<int>", token_rows)
    ).collect()
    assert sorted(token for row in sequences for token in row.tokens) == [
        token for _, tokens in token_rows for token in tokens
    ]
    assert all(
        [row.tokens[offset] // 1_000 for offset in row.offsets] == row.doc_ids
        for row in sequences
    )


def test_packing_handles_edge_cases_and_duplicate_rows(spark):
    input_df = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens", "cluster", "measured", "shard"
    )
    packed_df = pack_documents(
        word_lengths(input_df.union(input_df)), max_per_source=99
    )
    validate_and_group_bins(packed_df, CAPACITY, 99)
    expected = [
        (doc_id, 2 * len(split_words(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(packed_df.groupBy("doc_id").sum("n_tokens"), expected)
    packed_nulls_df = pack_documents(
        make_df(
            spark, LENGTHS_SCHEMA, [(None, None, None, None), (None, 3, None, None)]
        )
    )
    assert_same_rows(packed_nulls_df.select("n_tokens", "bin_id"), [(0, None), (3, 0)])


def test_identical_rows_do_not_skew_shards(spark):
    packed_df = pack_documents(
        make_df(spark, LENGTHS_SCHEMA, [(None, 5, "hot", 1)] * 1_000), shard_pieces=100
    )
    shard_sizes = Counter(row.bin_id >> 32 for row in packed_df.collect())
    assert sum(shard_sizes.values()) == 1_000 and max(shard_sizes.values()) < 150


def test_empty_table(spark):
    assert pack_documents(word_lengths(documents(spark, []))).isEmpty()


def test_query_has_high_bin_utilization_on_sample_data(spark, sample_dir):
    bins = validate_and_group_bins(
        packed_documents(spark, sample_dir), CAPACITY, MAX_PER_SOURCE
    )
    total_tokens = sum(
        len(split_words(row["text"]))
        for row in read_input_rows(sample_dir, "documents")
    )
    assert (
        sum(chunk.n_tokens for chunks in bins for chunk in chunks)
        == total_tokens
        > 0.95 * CAPACITY * len(bins)
    )
