import random

import pyarrow.parquet as pq
import pytest

from ledgervane.llm import substrings
from ledgervane.llm.queries import repeated_passages
from ledgervane.llm.statements import REPEATED_PASSAGES_SQL
from ledgervane.llm.substrings import remove_duplicate_spans, with_duplicate_spans
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    edited,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, get_final_plan, make_df, run_sql


def brute_force_deduplicate(texts: dict, min_words: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - min_words + 1):
            ngram = tuple(words[start : start + min_words])
            if ngram in seen:
                duplicate_positions.update(range(start, start + min_words))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return deduplicated


def assert_matches_brute_force(spark, texts: dict, min_words: int, **size_options):
    results = index_by_id(
        with_duplicate_spans(documents(spark, texts), min_words, **size_options)
    )
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    for doc_id, expected_words in brute_force_deduplicate(texts, min_words).items():
        row = results[doc_id]
        assert split_words(row["kept_text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words[doc_id]),
            len(words[doc_id]) - len(expected_words),
        )
        assert row["n_removed"] or row["kept_text"] == texts[doc_id]
        for start, length, source_id, source_start in (
            factor.values() for factor in row["factors"]
        ):
            assert length >= min_words and (source_id, source_start) < (doc_id, start)
            assert (
                words[doc_id][start : start + length]
                == words[source_id][source_start : source_start + length]
            )
    return results


def test_near_duplicates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    originals = [generate_words(rng, rng.randrange(15, 600)) for _ in range(20)]
    near_duplicates = [
        edited(rng, rng.choice(originals), rng.randrange(5)) for _ in range(100)
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words)
        for words in originals + near_duplicates
    ] + EDGE_CASE_TEXTS * 2
    assert_matches_brute_force(
        spark, dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts)), 20
    )


@pytest.mark.parametrize("width, block_words", [(1, 3), (7, 1), (9, 5)])
def test_tiny_vocabulary_matches_brute_force(
    spark, as_if_large, monkeypatch, width, block_words
):
    monkeypatch.setattr(substrings, "_CHUNK_ENTRIES", 9)
    rng = random.Random(width)
    texts = {
        doc_id: " ".join(generate_words(rng, rng.randrange(90), vocabulary=3))
        for doc_id in range(60)
    }
    assert_matches_brute_force(
        spark, texts, width, block_words=block_words, bucket_bytes=200
    )


def test_detects_duplicate_span_across_factor_boundary(spark):
    results = assert_matches_brute_force(
        spark, {1: "a b c d e", 2: "c d e f g", 3: "a b c d e f g h"}, 4
    )
    assert [tuple(factor.values()) for factor in results[3]["factors"]] == [
        (0, 5, 1, 0),
        (2, 5, 2, 0),
    ]


def test_long_text_is_not_truncated(spark):
    words = generate_words(random.Random(2), 500_000)
    results = assert_matches_brute_force(
        spark, {1: " ".join(words + words[:25]), 2: " ".join(words[-30:])}, 20
    )
    assert [results[doc_id]["n_removed"] for doc_id in (1, 2)] == [25, 30]


def test_span_removal_preserves_columns_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a b c", None, None)] * 2 + [
        (None, "a b c", "en", None),
        (2, "x\na b c\ny", "en", "web"),
    ]
    rows += [(3, "a b c", "en", "web"), (4, None, None, None)]
    input_df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "n_words",
        "kept_text",
        "owner",
        "dictionary",
    )
    result_df = remove_duplicate_spans(input_df, min_words=3)
    assert (
        result_df.columns == input_df.columns
        and result_df.filter("n_words != 'extra'").isEmpty()
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(1, "a b c")] * 2 + [(None, "a b c"), (2, "x\ny"), (4, None)],
    )
    assert (
        with_duplicate_spans(input_df, 3)
        .filter("owner = 'extra' AND n_removed = 3")
        .count()
        == 2
    )


def test_text_shuffle_is_reused(spark, sample_dir, as_if_large):
    plan = get_final_plan(repeated_passages(spark, sample_dir))
    assert "ReusedExchange [text" in plan


def test_empty_table(spark):
    assert with_duplicate_spans(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        REPEATED_PASSAGES_SQL,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
