"""Queries that run each operator on its full input table in a data directory, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.llm.bpe import BytePairCodec, read_ranks
from ledgervane.llm.embeddings import find_embedding_duplicates
from ledgervane.llm.frames import checkpoint_to_parquet
from ledgervane.llm.jaccard import jaccard_components
from ledgervane.llm.licenses import scan_licenses
from ledgervane.llm.packing import pack_documents, word_lengths
from ledgervane.llm.quality import with_quality_verdict, with_text_statistics
from ledgervane.llm.substrings import with_duplicate_spans
from ledgervane.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    sample_labelled_texts,
    with_toxicity,
)
from ledgervane.llm.warc import read_archives, write_archives
from ledgervane.operators.joins import skew_join
from ledgervane.session import generate_temp_path
from ledgervane.sources.inputs import read_input

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_input(spark, data_dir, table, declared=False)


def is_held_out(key: str) -> Column:
    """Return whether a row is in the holdout set, the third of the data excluded from training."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with revisit records, then read them back and return per-page metadata."""
    output_dir = archive_dir or generate_temp_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    fields = F.col("fields")
    records = read_archives(spark, output_dir).select(
        fields["warc-page-id"].cast("long").alias("page_id"),
        "record_type",
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
    )
    records = checkpoint_to_parquet(records, "records")
    responses = (
        records.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
    )
    resolved = skew_join(
        records.select("page_id", "record_type", "response"),
        responses,
        ["response"],
        "left",
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its language and source outlier check."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    scored = with_quality_verdict(
        checkpoint_to_parquet(
            with_text_statistics(documents).drop("text"), "statistics"
        )
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(
        spark,
        read_ranks(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
        ),
    )
    tokenized = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return tokenized.select(
        "doc_id",
        (F.length("coded.packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.packed", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a 2,048-word sequence, keeping duplicates in separate sequences."""
    return pack_documents(word_lengths(read_table(spark, data_dir, "documents")))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    return fit_toxicity(
        sample_labelled_texts(read_table(spark, data_dir, "documents"), labels)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(documents, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license phrases and notices found in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word passages and a digest of the remaining words."""
    deduplicated = with_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label, at a cosine similarity threshold of 0.98."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
