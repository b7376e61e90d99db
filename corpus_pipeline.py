"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the
last preserves its input columns. Empty input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.llm.frames import checkpoint_to_parquet
from ledgervane.llm.jaccard import drop_near_duplicates
from ledgervane.llm.packing import pack_documents, word_lengths
from ledgervane.llm.quality import drop_low_quality
from ledgervane.llm.queries import read_table, toxicity_model
from ledgervane.llm.substrings import remove_duplicate_spans
from ledgervane.llm.toxicity import drop_toxic
from ledgervane.session import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in `sf_dir`. Null text counts as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 20-word span, and drop documents that this leaves empty."""
    deduped = remove_duplicate_spans(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Texts without words are skipped."""
    return pack_documents(word_lengths(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging intermediates as temporary Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filters:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return checkpoint_to_parquet(last_stage(spark, docs, sf_dir), last_name)
