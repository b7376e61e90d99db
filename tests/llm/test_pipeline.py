import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledgervane.llm.frames import checkpoint_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df


def write_input_tables(data_dir, docs_df, labels) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(docs_df.sparkSession, "doc_id bigint, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {
        doc_id: generate_words(rng, rng.randrange(150, 400)) for doc_id in range(150)
    }
    # "grubnix" is a made-up placeholder for an insult.
    toxic = {
        doc_id: [*generate_words(rng, 200), "grubnix"] for doc_id in range(200, 240)
    }
    duplicates = {300: clean[0], 301: edited(rng, clean[1], 2)}
    overlapping = {
        400: ["first", *clean[2][:60], "then", *generate_words(rng, 200)],
        401: clean[3][:60],
    }
    texts = {
        doc_id: " ".join(words)
        for doc_id, words in (clean | toxic | duplicates | overlapping).items()
    }
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS, "### ".join(generate_words(rng, 200))], 500)
    )
    docs_df = documents(spark, texts | low_quality).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = with_clashing_columns(
        docs_df.union(docs_df.filter("doc_id = 5")),
        "score",
        "kept",
        "n_words",
        "cluster",
        "size",
    )
    data_dir = write_input_tables(
        tmp_path, docs_df, [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    )

    columns = docs_df.columns
    expected = set(texts | low_quality)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [low_quality, toxic, duplicates, [401]]
    ):
        docs_df, expected = checkpoint_to_parquet(
            stage(spark, docs_df, data_dir), name
        ), expected.difference(removed_ids)
        assert (
            docs_df.columns == columns
            and {row.doc_id for row in docs_df.select("doc_id").collect()} == expected
        )
    retained = clean | {400: ["first", *overlapping[400][61:]]}
    expected = [
        (doc_id, " ".join(words), len(" ".join(words)))
        for doc_id, words in retained.items()
    ]
    assert_same_rows(docs_df.select("doc_id", "text", "n_chars"), expected)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_same_rows(
        packed_df.select("doc_id", "n_tokens"),
        [(doc_id, len(words)) for doc_id, words in retained.items()],
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(tmp_path, documents(spark, []), [])
    ).isEmpty()
