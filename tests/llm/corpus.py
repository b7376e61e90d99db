"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE",
    "no break \x1c \x00 ünï 漢字 🙂 İ K",
    "x" * 70_000,
    "la " * 3_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 5_000
) -> list[str]:
    syllables = ["ka", "lo", "mi", "né", "ru", "sat", "te", "vo", "wen", "ß"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a near-duplicate of `words` with random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_words(rng, rng.randrange(3))
    return words


def documents(
    spark: SparkSession, texts: Iterable[str | None] | dict[int, str | None]
) -> DataFrame:
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in id_text_pairs],
    ).repartition(3)


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus others whose names are likely to collide with operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in (*column_names, "row", "fields", "count", "a.b c")
        }
    )


def index_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[id_column] for row in rows}) == len(rows), "an id has several rows"
    return {row[id_column]: row for row in rows}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
