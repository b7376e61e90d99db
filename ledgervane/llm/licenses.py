"""License detection using an exact set-similarity join, implemented with built-in Spark functions only.

Texts are tokenized into word bigrams and split into blocks that overlap by the length of the longest
template, so every notice is fully contained in one block regardless of line breaks. A block matches a
template if it contains a given fraction of the template's tokens.

Tokens are ordered by corpus frequency, rarest first. A matching block must then share a token with a short
prefix of the template, and the length and positional filters of PPJoin (Xiao et al., 2008) prune most
candidates before their overlap is computed. None of the filters produce false negatives.
"""

from __future__ import annotations

import functools
import json
import operator
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.llm.frames import checkpoint_to_parquet

# Maps each phrase to its label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs for the standard notices and opening sentences of well-known public licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND 4.0"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    ("gpl-2.0", "General Public License, version 2"),
    ("gpl-3.0", "General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

CONTAINMENT_PERCENT = 80

# Total template size is capped because template tokens and prefixes are broadcast.
MAX_TEMPLATE_CHARACTERS = 2_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT_KEY = ["doc_id", "text_hash"]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = CONTAINMENT_PERCENT,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Scan `documents` (`doc_id`, `text`) for license phrases and templates, returning one row per input row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. `n_base` counts the phrase
    matches; `first_word` and `last_word` are the start positions of the first and last match, or null.
    `base_labels` lists the matched phrase labels and `labels` adds the matched template labels; both are sorted
    and comma-separated. `score` is the highest containment of any match: 1 for a phrase, 0 if nothing matches.

    Null text is treated as empty. Rows with duplicate or null ids are scanned independently. Other columns
    are ignored.
    """
    tokenized = _tokenize_documents(documents)
    position_exprs = [
        _phrase_positions(phrase.split()).alias(f"places_{i}")
        for i, phrase in enumerate(phrases)
    ]
    phrase_matches = tokenized.select(
        *_TEXT_KEY, F.size("words").cast("long").alias("n_words"), *position_exprs
    )
    position_columns = [F.col(f"places_{i}") for i in range(len(phrases))]
    all_positions = F.concat(F.array().cast("array<long>"), *position_columns)
    phrase_labels = [
        F.when(F.size(positions) > 0, label)
        for positions, label in zip(position_columns, phrases.values())
    ]
    base_labels = F.array_compact(F.array(*phrase_labels).cast("array<string>"))

    template_matches = (
        find_matching_blocks(documents, templates, percent)
        .groupBy(F.struct(*_TEXT_KEY).alias("key"))
        .agg(
            F.collect_set("label").alias("matched"), F.max("containment").alias("best")
        )
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return phrase_matches.join(
        template_matches, F.struct(*_TEXT_KEY) == F.col("key"), "left"
    ).select(
        "doc_id",
        "n_words",
        F.size(all_positions).cast("long").alias("n_base"),
        F.array_min(all_positions).alias("first_word"),
        F.array_max(all_positions).alias("last_word"),
        format_labels(base_labels).alias("base_labels"),
        format_labels(F.concat(base_labels, F.coalesce("matched", F.array()))).alias(
            "labels"
        ),
        F.when(F.size(all_positions) > 0, 1.0)
        .otherwise(F.coalesce("best", F.lit(0.0)))
        .alias("score"),
    )


def find_matching_blocks(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return each (block, template) pair where the block contains at least `percent` of the template's tokens.

    Each row has the document's `doc_id` and `text_hash`, the block's `first_word`, the `template` index, its
    `label` and the `containment`. Blocks span 2L tokens with a stride of L words, where L is the token count
    of the longest template. Templates with fewer than two words never match.
    """
    if not 0 < percent <= 100:
        raise ValueError("The containment must be above 0 and at most 100 percent.")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time."
        )
    template_tokens = _template_tokens(documents.sparkSession, templates)
    (stride,) = template_tokens.agg(F.coalesce(F.max("place") + 1, F.lit(1))).first()

    # Tokens outside the template vocabulary cannot contribute to an overlap, so drop them before any shuffle.
    vocabulary = template_tokens.select("word", "next", "token").distinct()
    hits = _explode_bigrams(_tokenize_documents(documents), *_TEXT_KEY).join(
        F.broadcast(vocabulary), ["word", "next"]
    )
    hits = checkpoint_to_parquet(
        hits.select(*_TEXT_KEY, "place", "token"), "license-tokens"
    )
    frequencies = F.broadcast(
        checkpoint_to_parquet(
            hits.groupBy("token").agg(F.count("*").alias("frequency")), "frequencies"
        )
    )
    sorted_tokens = F.sort_array(F.collect_set(F.struct("frequency", "token")))[
        "token"
    ].alias("tokens")

    patterns = (
        template_tokens.join(frequencies, "token", "left")
        .groupBy("template", "label")
        .agg(sorted_tokens)
        .select("template", "label", F.col("tokens").alias("pattern"))
        .withColumn("needed", F.ceil(F.size("pattern") * percent / 100).cast("int"))
    )
    prefix = F.slice("pattern", 1, F.size("pattern") - F.col("needed") + 1)
    prefixes = patterns.select("template", "needed", F.explode(prefix).alias("token"))

    block_start = F.col("place") - F.col("place") % stride
    blocks = (
        hits.join(frequencies, "token")
        .withColumn("first_word", F.explode(F.array(block_start, block_start - stride)))
        .filter("first_word >= 0")
        .groupBy(*_TEXT_KEY, "first_word")
        .agg(sorted_tokens)
    )
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    candidates = (
        blocks.select("*", F.posexplode("tokens").alias("position", "token"))
        .join(F.broadcast(prefixes), "token")
        .filter(length_filter & positional_filter)
        .join(F.broadcast(patterns.drop("needed")), "template")
        .withColumn("shared", F.array_intersect("tokens", "pattern"))
    )
    # Emit each pair only at its first shared token to avoid duplicates.
    matches = candidates.filter(
        (F.size("shared") >= F.col("needed")) & (F.get("shared", 0) == F.col("token"))
    )
    containment = (F.size("shared") / F.size("pattern")).alias("containment")
    return matches.select(*_TEXT_KEY, "first_word", "template", "label", containment)


def _tokenize(text_column: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_column, F.lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _tokenize("text")
    )


def _explode_bigrams(tokenized: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per `word` with its position (`place`) and the `next` word, which is null for the last one."""
    exploded = tokenized.select(
        *keep_columns, "words", F.posexplode_outer("words").alias("place", "word")
    )
    return exploded.select(
        *keep_columns, "place", "word", F.get("words", F.col("place") + 1).alias("next")
    )


def _template_tokens(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = [
        {"template": i, "label": label, "text": text}
        for i, (label, text) in enumerate(templates)
    ]
    template_array = F.from_json(
        F.lit(json.dumps(rows)),
        "array<struct<template int, label string, text string>>",
    )
    tokenized = (
        spark.range(1, numPartitions=1)
        .select(F.inline(template_array))
        .select("template", "label", _tokenize("text"))
    )
    bigrams = _explode_bigrams(tokenized, "template", "label").filter(
        F.col("next").isNotNull()
    )
    return bigrams.withColumn("token", F.concat_ws(" ", "word", "next"))


def _phrase_positions(phrase: Sequence[str]) -> Column:
    """Return the start positions of `phrase` in `words`. Only texts containing all of its words are scanned."""
    words = F.col("words")

    def matches_at(position: Column) -> Column:
        return functools.reduce(
            operator.and_,
            [
                F.get(words, position + offset) == word
                for offset, word in enumerate(phrase)
            ],
        )

    has_all_words = functools.reduce(
        operator.and_, [F.array_contains(words, word) for word in phrase]
    )
    return F.when(
        has_all_words, F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
    ).otherwise(F.array())
