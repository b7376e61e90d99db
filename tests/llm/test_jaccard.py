import itertools
import random

import pytest

from ledgervane.llm import jaccard
from ledgervane.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from ledgervane.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    edited,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, read_input_rows


def extract_shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    ) - {()}


def find_all_similar_pairs(
    shingle_sets: dict, threshold_percent: int = 75
) -> list[tuple]:
    return [
        (max(id_a, id_b), min(id_a, id_b), overlap / (len(a) + len(b) - overlap))
        for (id_a, a), (id_b, b) in itertools.combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]


def cluster_by_brute_force(
    texts: dict, width: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    shingle_sets = {
        doc_id: extract_shingles(text, width) for doc_id, text in texts.items()
    }
    components = find_connected_components(
        shingle_sets,
        [pair[:2] for pair in find_all_similar_pairs(shingle_sets, threshold_percent)],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component)
        for doc_id, component in components.items()
    ]


def near_copies(seed: int) -> dict:
    """Generate near-duplicate texts keyed by document ID.

    Includes clusters near the similarity threshold (with and without their original), a chain of
    cumulative edits, and documents that share boilerplate.
    """
    rng = random.Random(seed)
    footer, word_lists = generate_words(rng, 25), []
    for size in (8, 30, 60, 90, 200):
        original = generate_words(rng, size)
        word_lists += [
            edited(rng, original, rng.randrange(size % 60 // 30, 2 + size // 35))
            for _ in range(40)
        ]
    for _ in range(25):
        word_lists.append(edited(rng, word_lists[-1], 3))
    word_lists += [generate_words(rng, rng.randrange(9)) + footer for _ in range(60)]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["one two three", "É a", "é A"]
    )
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


def test_near_duplicates_and_edge_case_texts_match_brute_force(spark):
    texts = near_copies(1)
    assert_same_rows(
        jaccard_components(documents(spark, texts)), cluster_by_brute_force(texts)
    )


def test_similarity_join_finds_all_links_between_distinct_shingle_sets(spark):
    texts = near_copies(4)
    canonical_ids = {}
    duplicates = []
    for doc_id in sorted(texts):
        if (shingles := extract_shingles(texts[doc_id])) and canonical_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            duplicates.append((doc_id, canonical_ids[shingles]))
    links_df, members_df = jaccard_links(documents(spark, texts), tile=16)
    assert_same_rows(
        links_df,
        find_all_similar_pairs(
            {doc_id: shingles for shingles, doc_id in canonical_ids.items()}
        ),
    )
    assert_same_rows(members_df, duplicates)


def test_tuning_parameters_do_not_change_result(spark, as_if_large):
    texts = near_copies(2)
    result_df = jaccard_components(
        documents(spark, texts),
        fragments=9,
        tile=7,
        bucket_bytes=3_000,
        crowded_documents=32,
    )
    assert_same_rows(result_df, cluster_by_brute_force(texts))


@pytest.mark.parametrize("width, percent", [(1, 75), (2, 40), (1, 100)])
def test_dense_small_sets_with_ties_at_threshold(spark, width, percent):
    rng = random.Random(percent)
    texts = {
        doc_id: " ".join(generate_words(rng, rng.randrange(12), vocabulary=16 // width))
        for doc_id in range(250)
    }
    result_df = jaccard_components(
        documents(spark, texts), width, percent, fragments=width
    )
    assert_same_rows(result_df, cluster_by_brute_force(texts, width, percent))


def test_large_near_duplicate_cluster_compares_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_similar = jaccard._similar
    base_words = generate_words(rng, 150)
    texts = [
        " ".join(edited(rng, base_words, rng.randrange(1, 4))) for _ in range(2_000)
    ]

    def similar_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_similar", similar_spy)
    assert (
        jaccard_components(documents(spark, texts))
        .filter("component_id != 0")
        .isEmpty()
    )
    assert sum(pair_counts) < 20 * len(texts)


def test_dissimilar_documents_sharing_boilerplate_yield_few_candidates(
    spark, monkeypatch
):
    rng = random.Random(5)
    candidate_counts = []
    original_meetings = jaccard._meetings
    template = generate_words(rng, 84)
    texts = [
        " ".join(template + [f"own{doc_id}-{position}" for position in range(20)])
        for doc_id in range(1_000)
    ]
    texts.append(" ".join(template + generate_words(rng, 10)))

    def meetings_spy(*args):
        candidate_counts.append(original_meetings(*args).count())
        return original_meetings(*args)

    monkeypatch.setattr(jaccard, "_meetings", meetings_spy)
    assert (
        jaccard_components(documents(spark, texts))
        .filter("component_id != doc_id")
        .isEmpty()
    )
    assert 0 < sum(candidate_counts) < 3 * len(texts)


def test_deduplication_preserves_columns_and_null_id_rows(spark):
    rows = [(2, "a b", None, None)] * 2 + [
        (3, "A  b", "en", "web"),
        (None, "a b", "en", "web"),
    ]
    rows += [(4, None, None, None), (5, None, None, None)]
    input_df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "component_id",
        "size",
        "original",
        "rows",
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(2,), (4,), (5,), (None,)])


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(sample_dir, "documents")
    }
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir), cluster_by_brute_force(texts)
    )
