import base64
import gzip
import hashlib
import random
import zlib

import pyarrow.parquet as pq
import pytest

from ledgervane.errors import JobError
from ledgervane.llm.queries import archived_pages
from ledgervane.llm.statements import PAGE_REVISITS_SQL
from ledgervane.llm.warc import read_archives, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, make_df, read_input_rows, run_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block: bytes, record_type: str = "resource") -> bytes:
    return (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\ncontent-length:{len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize(
    "compress, split_bytes", [(False, 97), (False, 1 << 20), (True, 700)]
)
def test_records_embedded_in_payloads_are_not_parsed(
    spark, tmp_path, compress, split_bytes
):
    def maybe_compress(data: bytes) -> bytes:
        return zlib.compress(data, 0, 31) if compress else data

    # Synthetic payloads that embed whole archives, plus one whose embedded record ends where the outer record does.
    embedded = b"".join(
        maybe_compress(make_warc_record(b"decoy %d" % i, "decoy")) for i in range(12)
    )
    blocks = [
        b"",
        embedded,
        b"WARC/1.1\r\n" * 30,
        make_warc_record(b"merges", "decoy")[:-4],
        maybe_compress(make_warc_record(embedded, "decoy")),
        b"end",
    ]
    (tmp_path / "a b#%41.warc").write_bytes(
        b"".join(maybe_compress(make_warc_record(block)) for block in blocks)
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    records = (
        read_archives(spark, str(tmp_path), split_bytes).orderBy("offset").collect()
    )
    assert [(row.record_type, bytes(row.payload)) for row in records] == [
        ("resource", block) for block in blocks
    ]


def test_reports_offsets_of_corrupt_records(spark, tmp_path):
    # Deliberately corrupt archives: one is truncated and the other has invalid leading bytes.
    valid_record = make_warc_record(b"x" * 80)
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    result_df = read_archives(spark, str(tmp_path), split_bytes=100).select(
        "offset", "record_type"
    )
    assert_same_rows(
        result_df, [(0, "resource"), (len(valid_record), "damaged"), (0, "damaged")]
    )


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    long_text = random.Random(1).randbytes(1_500_000).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        "one",
        make_warc_record(b"quoted").decode(),
    ]
    rows = [
        (page_id, None if page_id % 2 else "http://é.example/\r\nX: y", text)
        for page_id, text in enumerate(texts)
    ]
    pages_df = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, [*rows, rows[3], (None, "u", "h")]),
        "payload",
        "original",
    )
    output_dir = tmp_path / "new folder"
    assert write_archives(
        pages_df, str(output_dir), min_revisit_bytes=4, compress=compress
    ) == len(texts)

    records = {
        int(row.fields["warc-page-id"]): row
        for row in read_archives(spark, str(output_dir)).collect()
    }
    revisit = records.pop(texts.index(long_text))
    assert (revisit.record_type, revisit.payload) == ("revisit", b"")
    assert (
        revisit.fields["warc-refers-to"]
        == records[texts.index(long_text) + 1].fields["warc-record-id"]
    )
    assert len(records) == len(texts) - 1
    for page_id, row in records.items():
        assert (row.record_type, row.payload) == (
            "response",
            (texts[page_id] or "").encode(),
        )
        assert (
            row.fields["warc-payload-digest"] == f"sha1:{row.payload_digest}"
            and "x" not in row.fields
        )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in output_dir.glob("*.gz")
    )
    with pytest.raises(JobError, match="not empty"):
        write_archives(pages_df, str(output_dir))


def test_empty_table(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none")) == 0
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    result_df = archived_pages(spark, sample_dir)
    expected = run_sql(
        sample_dir,
        PAGE_REVISITS_SQL,
        pages=pq.read_table(f"{sample_dir}/pages.parquet"),
    )
    assert_same_rows(result_df.drop("payload_digest"), expected)
    expected_digests = [
        (
            page["page_id"],
            base64.b32encode(
                hashlib.sha1((page["html"] or "").encode()).digest()
            ).decode(),
        )
        for page in read_input_rows(sample_dir, "pages")
    ]
    assert_same_rows(result_df.select("page_id", "payload_digest"), expected_digests)
