"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

A text's features are the n-grams of its lower-cased words, including word boundaries. Feature values use sublinear
term frequency (TF), 1 + log2(count), so that repeated abuse outweighs a single chance match.

Spark computes each n-gram's document frequency in the toxic and clean classes. The most discriminative n-grams are
scaled by their log-count ratios, and a logistic regression is fitted on the scaled features. Regularization
therefore acts as a prior that favours the n-grams naive Bayes finds informative, which the data can override.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    list_lengths,
    run_ids,
    find_runs,
)
from ledgervane.llm.frames import checkpoint_to_parquet, unique_column_name
from ledgervane.llm.logistic import fit_logistic, sigmoid
from ledgervane.llm.parcels import PARCEL_SCHEMA, reduce_by_bucket, pack_entries
from ledgervane.llm.words import split_batches, make_text_udf

THRESHOLD = 0.7
SHORTEST_GRAM, LONGEST_GRAM = 3, 12
HASH_BITS = 23

_COUNT_BUCKETS = 64
_WINDOW_CHARACTERS = 1 << 17


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, their weights (scaled by log-count ratio), the length weight and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is treated as empty."""

        def score_texts(texts: pa.Array) -> pa.Array:
            row_idx, feature_idx, tf = _extract_features(texts, self.grams)
            ngram_scores = np.bincount(
                row_idx, self.weights[feature_idx] * tf, len(texts)
            )
            return pa.array(
                sigmoid(
                    ngram_scores
                    + self.length_weight * _length_feature(texts)
                    + self.bias
                )
            )

        return make_text_udf(score_texts, "double")(text)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Sample up to `max_examples` labelled documents by id hash, returning `text` and the boolean `toxic`.

    Null labels are ignored, and a document with several labels is toxic if any of them is. The sampled labels
    are broadcast to avoid shuffling the texts.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    ordered_labels = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    ).orderBy(F.xxhash64("doc_id"))
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(ordered_labels.limit(max_examples)), "doc_id")
        .drop("doc_id")
    )


def fit_toxicity(
    examples: DataFrame,
    max_features: int = 2_000,
    min_g_statistic: float = 10.83,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Fit the classifier on the output of `sample_labelled_texts`, after deduplicating the examples.

    Selects up to `max_features` n-grams with the highest G-statistic, among those that reach `min_g_statistic`
    (by default the 0.1% significance level). Examples are collected to the driver only as sparse features, at
    six bytes per n-gram index and value. With no examples every score is 0.5; with only one class, every score
    is close to that class's label.
    """
    examples = checkpoint_to_parquet(
        examples.select("text", "toxic").distinct(), "examples"
    )
    num_toxic, num_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    ngram_stats = _count_ngrams(examples).withColumn(
        "significance", _g_statistic(num_toxic, num_clean)
    )
    significant_ngrams = ngram_stats.filter(
        F.col("significance") >= min_g_statistic
    ).orderBy(F.desc("significance"), "gram")
    vocabulary = significant_ngrams.limit(
        min(max_features, np.iinfo(np.int16).max)
    ).toArrow()
    grams, toxic_counts, clean_counts = (
        vocabulary[name].to_numpy() for name in ("gram", "toxic", "clean")
    )
    log_ratios = np.log((toxic_counts + 1) / (num_toxic + 2)) - np.log(
        (clean_counts + 1) / (num_clean + 2)
    )

    def featurize(texts: pa.Array) -> pa.Array:
        row_idx, feature_idx, tf = _extract_features(texts, grams)
        sizes = np.bincount(row_idx, minlength=len(texts))
        return to_struct_array(
            features=to_list_array(feature_idx, sizes),
            strength=to_list_array(tf, sizes),
            length=_length_feature(texts),
        )

    features_col = make_text_udf(
        featurize, "features array<smallint>, strength array<float>, length double"
    )("text")
    training_data = (
        examples.select(features_col.alias("example"), "toxic")
        .select("example.*", "toxic")
        .toArrow()
    )
    features = training_data["features"].combine_chunks()
    lengths = training_data["length"].to_numpy()
    weights, (length_weight, bias) = fit_logistic(
        run_ids(list_lengths(features)),
        features.flatten().to_numpy(),
        pc.list_flatten(training_data["strength"]).to_numpy(),
        log_ratios,
        np.stack([lengths, np.ones(len(training_data))], axis=1),
        training_data["toxic"].to_numpy(),
        penalty,
    )
    return ToxicityModel(grams, weights * log_ratios, length_weight, bias)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace `score`, computed from `text` alone, and `predicted`, which is 1 if `score >= threshold`."""
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input columns."""
    score_col = unique_column_name(documents, "score")
    return (
        documents.withColumn(score_col, model.score("text"))
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` examples that contain each hashed `gram`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in split_batches(batches, _WINDOW_CHARACTERS):
            row_idx, gram = _distinct_pairs(_iter_ngram_hashes(batch["text"]))
            labels = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            np.add.at(counts.ravel(), labels[row_idx] << HASH_BITS | gram, np.int32(1))
        for grams in np.array_split(np.flatnonzero(counts[0] | counts[1]), 8):
            yield pack_entries(
                _COUNT_BUCKETS, grams, *counts[:, grams].astype(np.int64)
            )

    def merge_counts(entry_batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        gram, *counts = np.concatenate(list(entry_batches)).T
        grams, inverse = np.unique(gram, return_inverse=True)
        clean_counts, toxic_counts = (
            np.bincount(inverse, count).astype(np.int64) for count in counts
        )
        yield pa.record_batch(
            {"gram": grams, "clean": clean_counts, "toxic": toxic_counts}
        )

    partial_counts = examples.mapInArrow(count_partition, PARCEL_SCHEMA)
    return reduce_by_bucket(
        partial_counts,
        _COUNT_BUCKETS,
        3,
        merge_counts,
        "gram bigint, clean bigint, toxic bigint",
    )


def _g_statistic(toxic: int, clean: int) -> Column:
    """Compute the G-statistic for independence between an n-gram's presence and the class label."""

    def log_likelihood(doc_freq: Column, total: int) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0)
            for count in (doc_freq, total - doc_freq)
        )

    per_class_log_likelihood = log_likelihood(F.col("toxic"), toxic) + log_likelihood(
        F.col("clean"), clean
    )
    return 2 * (
        per_class_log_likelihood
        - log_likelihood(F.col("toxic") + F.col("clean"), toxic + clean)
    )


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash of every n-gram, in fixed-size character windows regardless of text length."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""
    )
    bounds = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    characters = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )
    separator_lookup = np.array(
        [not chr(code).isalnum() for code in range(128)] + [False]
    )
    for start in range(0, len(characters), _WINDOW_CHARACTERS):
        window = np.append(
            characters[start : start + _WINDOW_CHARACTERS + LONGEST_GRAM], np.uint32(0)
        )
        is_separator = separator_lookup[np.minimum(window, 128)]
        codes = np.where(is_separator, ord(" "), window).astype(np.uint64)
        last_idx = 1 + np.flatnonzero(~is_separator[1 : _WINDOW_CHARACTERS + 1])
        row_idx = run_ids(np.diff(np.searchsorted(last_idx + start, bounds)))
        hashes = (codes[last_idx - 1] * GOLDEN_GAMMA + codes[last_idx]) * GOLDEN_GAMMA
        row_chunks, gram_chunks = [], []
        for _ in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
            last_idx = last_idx + 1
            hashes = (hashes + codes[last_idx]) * GOLDEN_GAMMA
            row_chunks.append(row_idx)
            gram_chunks.append((hashes >> (64 - HASH_BITS)).view(np.int64))
            in_word_idx = np.flatnonzero(~is_separator[last_idx])
            last_idx = last_idx[in_word_idx]
            row_idx = row_idx[in_word_idx]
            hashes = hashes[in_word_idx]
        yield np.concatenate(row_chunks), np.concatenate(gram_chunks)


def _distinct_pairs(
    windows: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, value) pairs. Values must fit in `HASH_BITS` bits."""
    pairs = np.empty(0, np.int64)
    for row_idx, value in windows:
        pairs = np.sort(np.append(pairs, row_idx << HASH_BITS | value))
        pairs = pairs[find_runs(pairs)[0]]
    return pairs >> HASH_BITS, pairs & (1 << HASH_BITS) - 1


def _extract_features(
    texts: pa.Array, grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in coordinate (COO) format: row index, index into `grams` and sublinear TF."""
    feature_lookup = np.zeros(1 << HASH_BITS, np.int16)
    feature_lookup[grams] = np.arange(1, len(grams) + 1)
    partial_counts = [np.empty((2, 0), np.int64)]
    for row_idx, gram in _iter_ngram_hashes(texts):
        feature_ids = feature_lookup[gram]
        match_idx = np.flatnonzero(feature_ids)
        partial_counts.append(
            np.unique(
                row_idx[match_idx] << HASH_BITS | feature_ids[match_idx] - 1,
                return_counts=True,
            )
        )
    pairs, counts = np.concatenate(partial_counts, axis=1)
    pairs, inverse = np.unique(pairs, return_inverse=True)
    row_idx, feature_idx = np.divmod(pairs, 1 << HASH_BITS)
    return (
        row_idx,
        feature_idx.astype(np.int16),
        1 + np.log2(np.bincount(inverse, counts), dtype=np.float32),
    )


def _length_feature(texts: pa.Array) -> np.ndarray:
    """Return the log-scaled text length, which lets the model discount chance n-gram matches in long texts."""
    return np.log1p(pc.utf8_length(texts).fill_null(0).to_numpy() / 1_000)
