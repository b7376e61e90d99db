import random
import re
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgervane.llm import toxicity
from ledgervane.llm.logistic import fit_logistic, sigmoid
from ledgervane.llm.queries import toxicity_scores
from ledgervane.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    sample_labelled_texts,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, read_input_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up placeholders for insults.
TOXIC_WORDS = ["grubnix", "Blarghoff", "zudwick"]


def generate_text(rng: random.Random, toxic: bool) -> str:
    words = generate_words(rng, rng.randrange(5, 80)) + rng.choices(
        TOXIC_WORDS, k=2 * toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, doc_id % 5 == 0) for doc_id in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [
        (doc_id, int(doc_id % 5 == 0 and doc_id < 400)) for doc_id in range(len(texts))
    ]
    labels += [(0, 0), (1, None), (None, 1), (9_999, 1)]
    return fit_toxicity(
        sample_labelled_texts(
            documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
        )
    )


def test_ngram_counts_match_brute_force_across_window_boundaries(monkeypatch):
    monkeypatch.setattr(toxicity, "_WINDOW_CHARACTERS", 7)
    texts = ["A", None, "ab, AB-abc", "Ünïcode-漢字 extraordinarily", "", "!?"]
    row_indices, _ = toxicity._distinct_pairs(
        toxicity._iter_ngram_hashes(pa.array(texts))
    )
    expected = []
    for text in texts:
        words = [
            f" {word} " for word in re.findall(r"[0-9a-z\x80-￿]+", (text or "").lower())
        ]
        expected.append(
            len(
                {
                    w[i : i + n]
                    for w in words
                    for n in range(3, 13)
                    for i in range(len(w) - n + 1)
                }
            )
        )
    assert np.bincount(row_indices, minlength=len(texts)).tolist() == expected


@pytest.mark.parametrize("window", [5, 1_000])
def test_features_use_log2_term_frequency(monkeypatch, window):
    monkeypatch.setattr(toxicity, "_WINDOW_CHARACTERS", window)
    _, ngram_hashes = toxicity._distinct_pairs(
        toxicity._iter_ngram_hashes(pa.array(["a"]))
    )
    features = toxicity._extract_features(
        pa.array(["a", None, "b", "A b a", "a " * 16]), ngram_hashes
    )
    assert [column.tolist() for column in features] == [[0, 3, 4], [0, 0, 0], [1, 2, 5]]
    assert [
        len(column)
        for column in toxicity._extract_features(
            pa.array([], pa.string()), ngram_hashes
        )
    ] == [0, 0, 0]


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.integers(3, size=(20_000, 3))
    scales = np.array([1.0, 2.0, -0.5])
    labels = rng.random(20_000) < sigmoid(features @ (scales * [1.0, -1.0, 2.0]) + 0.5)
    weights, (bias,) = fit_logistic(
        *np.nonzero(features),
        features[features > 0],
        scales,
        np.ones((20_000, 1)),
        labels,
        0.1,
    )
    assert np.allclose([*weights, bias], [1.0, -1.0, 2.0, 0.5], atol=0.15)


def test_classifies_unseen_texts_without_truncation(spark, model):
    rng = random.Random(2)
    texts = [generate_text(rng, doc_id % 2 == 0) for doc_id in range(200)]
    long_text = " ".join(generate_words(rng, 150_000))
    scored = index_by_id(
        with_toxicity(
            documents(
                spark,
                [*texts, f"{long_text} {' '.join(TOXIC_WORDS).upper()}!", long_text],
            ),
            model,
        )
    )
    assert [scored[doc_id]["predicted"] for doc_id in range(202)] == [1, 0] * 101


def test_drop_toxic_preserves_edge_cases_duplicate_rows_and_columns(spark, model):
    input_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, " ".join(TOXIC_WORDS)]),
        "score",
        "predicted",
    )
    clean_df = input_df.filter(f"doc_id < {len(EDGE_CASE_TEXTS)}")
    assert_same_rows(
        drop_toxic(input_df.union(input_df), model), clean_df.union(clean_df)
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(0, 0), (1, 0)], 0, 0.1), ([(0, 1), (1, 1)], 0.9, 1)],
)
def test_training_without_both_classes(spark, labels, low, high):
    input_df = documents(spark, ["some text", None])
    model = fit_toxicity(
        sample_labelled_texts(input_df, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert all(
        low <= row.score <= high for row in with_toxicity(input_df, model).collect()
    )


def test_training_sample_is_capped_at_max_examples(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, [(doc_id, 0) for doc_id in range(50)])
    assert (
        sample_labelled_texts(
            documents(spark, ["text"] * 50), labels_df, max_examples=20
        ).count()
        == 20
    )


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    results = index_by_id(toxicity_scores(spark, sample_dir))
    labels = read_input_rows(sample_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in results.items()
    )
    held_out = [label for label in labels if results[label["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                results[label["doc_id"]]["predicted"] == label["toxic"]
                for label in held_out
            ]
        )
        > 0.93
    )

    for label in held_out:
        label["toxic"] = 1 - label["toxic"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    for doc_id, row in index_by_id(toxicity_scores(spark, str(tmp_path))).items():
        assert row["score"] == pytest.approx(results[doc_id]["score"], abs=1e-3)
