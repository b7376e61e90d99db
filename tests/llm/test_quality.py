import random
from collections import Counter

import numpy as np

from ledgervane.llm import frames
from ledgervane.llm.mcd import fit_estimates
from ledgervane.llm.quality import drop_low_quality, with_text_statistics
from ledgervane.llm.queries import document_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, read_input_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "é", "#", "<|>", " ", " ", "\n", "\r\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(100)
    ]
    texts += [
        " ".join(generate_words(rng, size, vocabulary=2))
        for size in (8, 9, 20, 40, 300_000)
    ]
    stats_df = with_text_statistics(
        with_clashing_columns(documents(spark, texts), "n_words")
    ).select("doc_id", *COUNT_COLUMNS)
    assert_same_rows(
        stats_df,
        [(doc_id, *brute_force_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_mcd_tolerates_20_percent_outliers_and_recovers_covariance(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 4_000)
    outliers = rng.normal([1.5, -1.5], 0.05, (1_000, 2))
    rows = [("mixed", point) for point in [*inliers.tolist(), *outliers.tolist()]]
    rows += [("clean", point) for point in (inliers + 50).tolist()]
    points_df = make_df(spark, "group string, point array<double>", rows)
    estimates = fit_estimates(points_df, floors=[0.01, 0.01])

    estimates_by_group = {row.group: row.estimate for row in estimates.table.collect()}
    whitening = np.reshape(estimates_by_group["clean"].whitening, (2, 2))
    assert np.allclose(np.linalg.inv(whitening.T @ whitening), covariance, atol=0.15)
    assert np.allclose(estimates_by_group["mixed"].center, [0, 0], atol=0.1)
    assert estimates.with_distance(points_df).filter("distance > 5").count() == len(
        outliers
    )


def test_outliers_are_detected_per_group(spark):
    rng = random.Random(2)

    def make_text(separator: str) -> str:
        return separator.join(generate_words(rng, rng.randrange(30, 900)))

    inliers = [(make_text(" "), "en", "web") for _ in range(60)] + [
        (make_text(" | "), None, None) for _ in range(60)
    ]
    inliers += [(make_text(" "), "de", "tiny"), (make_text("### "), "de", "tiny")]
    outliers = [(make_text(" | "), "en", "web")] * 100
    outliers += [(make_text(" "), None, None), (make_text("!! ").upper(), "en", "web")]
    outliers += [(text, "en", "web") for text in EDGE_CASE_TEXTS]
    rows = [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    input_df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]]),
        "kept",
        "n_words",
        "group",
        "point",
    )
    assert_same_rows(
        drop_low_quality(input_df), input_df.filter(f"doc_id < {len(inliers)}")
    )


def test_empty_table(spark):
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_query_separates_high_and_low_quality_documents_on_sample_data(
    spark, sample_dir
):
    results = index_by_id(document_quality(spark, sample_dir))
    for document in read_input_rows(sample_dir, "documents"):
        row, counts = results[document["doc_id"]], brute_force_counts(document["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]
        )
        assert row["kept"] in ([False] if row["base_failed"] else [False, True])
    labelled = [
        (label["quality"], results[label["doc_id"]])
        for label in read_input_rows(sample_dir, "labels")
    ]
    kept_flags = [
        [
            row["kept"]
            for quality, row in labelled
            if quality == target and not row["base_failed"]
        ]
        for target in (0, 1)
    ]
    assert np.mean(kept_flags[1]) > 0.99 and np.mean(kept_flags[0]) < 0.5
