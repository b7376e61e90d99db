"""Quality filtering: fixed thresholds, then robust multivariate outlier detection per language and source.

Text statistics are mapped to a feature vector in which ordinary prose is roughly elliptically distributed,
using a log transform for counts and an arcsine square root transform for ratios. Each group's center and
covariance are then estimated by minimum covariance determinant, so low-quality documents do not bias them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.llm.arrays import (
    to_struct_array,
    combine,
    range_mask,
    positions_in_runs,
    run_sums,
    find_runs,
)
from ledgervane.llm.frames import restore_columns, stash_columns, with_struct_fields
from ledgervane.llm.mcd import fit_estimates
from ledgervane.llm.words import Words, make_text_udf

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_DISTANCE = 6.0

# The characters counted by each statistic.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace the `STATISTICS` columns, computed over the full `text`. All are 0 for null text.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, `n_repeat_words` counts words covered by 8-grams that occur more than once in the text, and
    `n_echoes` counts words identical to the previous word.
    """
    statistics_udf = make_text_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )
    return with_struct_fields(documents, statistics_udf("text"))


def with_quality_verdict(
    statistics: DataFrame,
    group_columns: Sequence[str] = ("lang", "source"),
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Evaluate the quality rules on the `STATISTICS` columns, adding or replacing `base_failed`, `distance` and `kept`.

    A text fails the base rules if it has fewer than 20 words or over 30% of them are repeated. Other rows
    are kept unless their Mahalanobis `distance` within their group exceeds `max_distance`. Null is a valid
    group key. Feature vectors are deduplicated before fitting, so duplicates cannot dominate the estimate.
    Groups with ten or fewer distinct vectors are too small for outlier detection and reject none of them.
    """
    features, floors = zip(*_quality_features())
    n_words = F.col("n_words")
    points = statistics.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.to_json(F.struct(*group_columns))).alias("group"),
        F.array(*features).alias("point"),
        (
            (n_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words)
        ).alias("failed"),
    )
    scored = fit_estimates(points.filter("NOT failed"), floors).with_distance(points)
    output_row = (
        F.col("row")
        .withField("base_failed", F.col("failed"))
        .withField("distance", F.when(~F.col("failed"), F.col("distance")))
        .withField("kept", ~F.col("failed") & (F.col("distance") <= max_distance))
    )
    return scored.select(output_row.alias("row")).select("row.*")


def drop_low_quality(
    documents: DataFrame,
    group_columns: Sequence[str] = ("lang", "source"),
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Return rows that pass `with_quality_verdict`, with their original columns. Text is read twice but not shuffled."""
    scored = with_quality_verdict(
        with_text_statistics(stash_columns(documents, *group_columns)),
        group_columns,
        max_distance,
    )
    return restore_columns(scored.filter("kept"))


def _quality_features() -> list[tuple[Column, float]]:
    """Return each feature expression with its standard deviation floor, the variation expected in any group."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / (F.col(denominator) + 1)))

    return [
        (F.log1p("n_words"), 1.0),
        (F.log1p("word_chars") - F.log1p("n_words"), 0.12),
        (arcsine_ratio("n_symbols", "word_chars"), 0.04),
        (arcsine_ratio("n_capitals", "word_chars"), 0.08),
        (arcsine_ratio("n_digits", "word_chars"), 0.14),
        (arcsine_ratio("n_stops", "word_chars"), 0.05),
        (arcsine_ratio("n_dup_lines", "n_words"), 0.06),
        (arcsine_ratio("n_repeat_words", "n_words"), 0.2),
        (arcsine_ratio("n_echoes", "n_words"), 0.08),
    ]


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    hashes = words.hashes()
    *class_counts, continuation_bytes = _count_character_classes(words).T
    return to_struct_array(
        n_words=words.counts,
        word_chars=run_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        **dict(zip(CHARACTER_CLASSES, class_counts)),
        n_dup_lines=np.array(
            [
                _count_duplicate_lines(text or b"")
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            np.int64,
        ),
        n_repeat_words=_count_repeated_words(words, hashes),
        n_echoes=run_sums(
            (hashes == np.roll(hashes, 1)) & (positions_in_runs(words.counts) > 0),
            words.bounds,
        ),
    )


def _count_character_classes(words: Words) -> np.ndarray:
    """Count each text's bytes per character class. The last column counts UTF-8 continuation bytes."""
    classes = [
        *[list(characters.encode()) for characters in CHARACTER_CLASSES.values()],
        range(0x80, 0xC0),
    ]
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(classes, 1):
        byte_to_class[byte_values] = class_id
    class_ids = byte_to_class[words.data]
    positions_by_class = [
        np.flatnonzero(class_ids == i + 1) for i in range(len(classes))
    ]
    return np.stack(
        [
            np.diff(np.searchsorted(positions, words.offsets))
            for positions in positions_by_class
        ],
        axis=1,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    text_indices, positions, fingerprints = words.windows(hashes, REPEAT_WINDOW)
    keys = combine(fingerprints, text_indices)
    order = np.argsort(keys)
    _, lengths = find_runs(keys[order])
    repeated = order[np.repeat(lengths > 1, lengths)]
    window_starts = words.bounds[text_indices[repeated]] + positions[repeated]
    return run_sums(
        range_mask(len(words.starts), window_starts, window_starts + REPEAT_WINDOW),
        words.bounds,
    )
