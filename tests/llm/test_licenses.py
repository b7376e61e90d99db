import itertools
import random
import re

import pytest

from ledgervane.llm.licenses import (
    PHRASES,
    TEMPLATES,
    find_matching_blocks,
    scan_licenses,
)
from ledgervane.llm.queries import license_labels
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    edited,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_final_plan, make_df, read_input_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def match_blocks_by_brute_force(
    text: str | None, templates, threshold_percent: int
) -> list[tuple]:
    bigrams = list(itertools.pairwise(split_words(text)))
    patterns = [
        set(itertools.pairwise(split_words(template))) for _, template in templates
    ]
    stride = max(len(split_words(template)) - 1 for _, template in templates)
    return [
        (start, template_id, templates[template_id][0], overlap / len(pattern))
        for start in range(0, len(bigrams), stride)
        for template_id, pattern in enumerate(patterns)
        if (overlap := len(pattern.intersection(bigrams[start : start + 2 * stride])))
        and 100 * overlap >= threshold_percent * len(pattern)
    ]


def scan_by_brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    block_matches = match_blocks_by_brute_force(text, TEMPLATES, 80)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    phrase_matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in phrase_matches]
    base_labels = {label for _, label in phrase_matches}
    labels = [
        ",".join(sorted(label_set))
        for label_set in (
            base_labels,
            base_labels | {match[2] for match in block_matches},
        )
    ]
    score = (
        1.0
        if phrase_matches
        else max([match[3] for match in block_matches], default=0.0)
    )
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        min(positions, default=None),
        max(positions, default=None),
        *labels,
        score,
    )


@pytest.mark.parametrize("percent", [35, 80, 100])
def test_filters_preserve_all_matching_blocks(spark, as_if_large, percent):
    rng = random.Random(percent)
    notices = [
        generate_words(rng, size, vocabulary=12) for size in (1, 2, 4, 6, 11, 11, 30)
    ]
    templates = [(f"label {i % 5}", " ".join(words)) for i, words in enumerate(notices)]
    edited_notices = [
        edited(rng, rng.choice(notices[2:]), rng.randrange(3)) for _ in range(200)
    ]
    texts = [
        " ".join(generate_words(rng, rng.randrange(70), vocabulary=12) + notice)
        for notice in edited_notices
    ]
    result_df = find_matching_blocks(documents(spark, texts), templates, percent).drop(
        "text_hash"
    )
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in match_blocks_by_brute_force(text, templates, percent)
    ]
    assert len(expected) > 50
    assert_same_rows(result_df, expected)


def test_detects_wrapped_and_reworded_notice_at_end_of_long_text(spark):
    notice = "# Redistribution and use in source or binary\n# forms, with or without modification, are permitted\n# "
    text = (
        " ".join(generate_words(random.Random(1), 100_000))
        + notice
        + "provided that the following conditions are met:"
    )
    (row,) = index_by_id(scan_licenses(documents(spark, [text]))).values()
    assert (row["base_labels"], row["labels"]) == ("", "bsd") and 0.8 < row["score"] < 1


def test_handles_edge_case_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC BY cc-by_CC",
        "cc éby",
        "ALL RIGHTS\nRESERVED, General Public License",
        "rights cc",
    ]
    rows = [
        *enumerate(texts),
        (None, "under the MIT License"),
        (None, "none"),
        (8, texts[8]),
        (8, "CC BY-NC"),
    ]
    input_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    result_df = scan_licenses(
        with_clashing_columns(input_df, "words", "labels", "text_hash", "token")
    )
    assert_same_rows(result_df, [scan_by_brute_force(*row) for row in rows])


def test_empty_table_and_no_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert (
        scan_licenses(documents(spark, ["cc by"]), templates=[], phrases={})
        .first()
        .labels
        == ""
    )


def test_query_matches_brute_force_on_sample_data_without_python_udfs(
    spark, sample_dir
):
    result_df = license_labels(spark, sample_dir)
    expected = [
        scan_by_brute_force(row["doc_id"], row["text"])
        for row in read_input_rows(sample_dir, "documents")
    ]
    assert_same_rows(result_df, expected)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_final_plan(result_df))
