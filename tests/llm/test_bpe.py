import hashlib
import os
import random
import struct
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgervane.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    Encoder,
    PerfectHash,
    read_ranks,
)
from ledgervane.llm.queries import RANK_FILE, token_round_trip
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, make_df, read_input_rows


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(database=None, deadline=None)
@given(st.sets(st.binary(max_size=6), min_size=1, max_size=200))
def test_hash_is_minimal_and_perfect(keys):
    assert sorted(map(PerfectHash(list(keys)).slot, keys)) == list(range(len(keys)))


def test_encoder_matches_tiktoken_on_random_texts(ranks, expected_ids):
    rng = random.Random(1)
    fragments = [
        *"aaeilnst  \n\t\r'.=0é漢🙂\x00\x1c\x85\xa0 ​٣",
        "'ll",
        "'S",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(3_000)]
    texts += ["".join(rng.choices("ab", k=5_000))]
    assert Encoder(ranks).encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_encoder_matches_tiktoken_on_every_code_point(ranks, expected_ids):
    code_points = [
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "".join(f"{chr(code)}'s" for code in code_points[start : start + 64])
        for start in range(0, len(code_points), 64)
    ]
    actual = Encoder(ranks).encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != expected_ids(text)
    ] == []


def test_codec_round_trips_edge_case_texts(spark, ranks, expected_ids):
    codec = BytePairCodec(spark, ranks)
    texts = [*EDGE_CASE_TEXTS * 2, "a\u088f's 1\U00011de0's"]
    encoded_df = documents(spark, texts).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    actual = {
        row.doc_id: (row.ids, row.back)
        for row in encoded_df.withColumn("back", codec.decode("ids")).collect()
    }
    assert actual == {
        doc_id: (expected_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }
    invalid_ids_df = make_df(
        spark, "ids array<int>", [(None,), ([1, None],), ([-1],), ([len(ranks)],)]
    )
    assert_same_rows(invalid_ids_df.select(codec.decode("ids")), [(None,)] * 4)
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []


def test_encoder_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Encoder({b"a": 0})


def test_query_matches_tiktoken_on_sample_data(spark, sample_dir, expected_ids):
    expected = []
    for document in read_input_rows(sample_dir, "documents"):
        ids = expected_ids(document["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), document["text"].encode()
        expected.append(
            (
                document["doc_id"],
                len(ids),
                *[hashlib.sha256(data).hexdigest() for data in payloads],
            )
        )
    assert_same_rows(token_round_trip(spark, sample_dir), expected)
