"""Test WARC round trips, input split sizes, nested archives and corruption handling."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from caseload.frames import create_literal_df
from caseload.llm import queries, queries_sql
from caseload.llm.warc import list_archives, read_archives, write_archives
from tests.llm.corpora import TextGenerator, collect_multiset
from tests.support import assert_matches_sql

PAGES_SCHEMA = {"page_id": "long", "url": "string", "html": "string"}
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://a.example/\r\nWARC-Type: forged é", "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (None, "http://b.example/", "<p>same</p>"),
    (2, "", None),
    (3, "http://c.example/", ""),
    (5, "http://d.example/", "é\r\n\r\nWARC/1.1\r\n\x00\r\n\r\n"),
    (6, "http://e.example/", TextGenerator().text(200_000)),
    *[(7, "http://f.example/", "twice")] * 2,
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def member(payload, level=6):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def test_each_page_round_trips_as_response_or_revisit(spark, tmp_path):
    pages_df = create_literal_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).repartition(3)
    pages_df.withColumns({"payload": F.lit(1), "content": F.lit(2)}).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    revisits = {
        page_id: ("revisit", original_id)
        for page_id, original_id in {1: 9, 4: 9, None: 9, 2: 3}.items()
    }
    assert collect_multiset(
        queries.archive_round_trip(spark, str(tmp_path)), "*"
    ) == Counter(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, _, html in EDGE_CASE_PAGES
    )


def test_small_payloads_are_never_revisits_and_files_are_plain_gzip(spark, out):
    files_df = write_archives(
        create_literal_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).coalesce(1),
        out,
        min_revisit_bytes=5,
        file_bytes=900,
    )
    records = read_archives(list_archives(spark, out), split_bytes=50_000).collect()
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    assert {row.payload.decode() for row in responses.values()} == {
        html or "" for *_, html in EDGE_CASE_PAGES
    }
    referenced_responses = [
        responses[row.headers["warc-refers-to"]]
        for row in records
        if row.record_type == "revisit"
    ]
    assert [row.target_uri for row in referenced_responses] == [
        "http://a.example/%0D%0AWARC-Type:%20forged%20%C3%A9"
    ] * 3
    contents = [
        gzip.decompress(Path(row.path).read_bytes()) for row in files_df.collect()
    ]
    assert len(contents) > 2 and sum(
        content.count(b"\r\nWARC-Record-ID: ") for content in contents
    ) == len(EDGE_CASE_PAGES)


@pytest.mark.parametrize("split_bytes", [9_973, 65_536, 2**30])
def test_records_are_read_exactly_once_with_nested_archives(
    spark, tmp_path, split_bytes
):
    rng = Random(0)
    nested_archive = b"".join(member(rng.randbytes(900)) for _ in range(170))
    payloads = [
        rng.randbytes(rng.randrange(3000)) + b"\x1f\x8b\x08" * 3 for _ in range(40)
    ]
    payloads[10:10] = [nested_archive, gzip.compress(b"not a record"), b""]
    payloads.append(nested_archive[:30_000])
    (tmp_path / "a b%20.warc.gz").write_bytes(
        b"".join(member(payload, level=0) for payload in payloads)
    )
    (tmp_path / "empty.warc.gz").touch()
    records = (
        read_archives(list_archives(spark, str(tmp_path)), split_bytes)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in records] == payloads


def test_handles_split_boundary_inside_gzip_magic_bytes(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(member(b"x") * 6)
    for split_bytes in (len(member(b"x")), len(member(b"x")) + 1):
        assert (
            read_archives(list_archives(spark, str(tmp_path)), split_bytes).count() == 6
        )


@pytest.mark.parametrize(
    "cut",
    [slice(0, 1), slice(150_000, 150_001), slice(-5, None)],
    ids=["start", "middle", "end"],
)
def test_corrupt_archive_raises_error(spark, tmp_path, cut):
    # Build a valid archive, then deliberately corrupt it.
    content = bytearray(
        b"".join(member(Random(seed).randbytes(2000)) for seed in range(150))
    )
    del content[cut]
    (tmp_path / "a.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="is damaged"):
        read_archives(list_archives(spark, str(tmp_path)), 40_000).count()


def test_empty_input_produces_no_files_or_records(spark, out):
    files_df = write_archives(create_literal_df(spark, PAGES_SCHEMA), out)
    assert (files_df.count(), read_archives(files_df).count()) == (0, 0)


def test_sample_data_digests_match_reference(spark, sample_dir):
    assert_matches_sql(
        queries.archive_round_trip(spark, sample_dir),
        queries_sql.ARCHIVED_PAGES,
        sample_dir,
    )
