"""Verify that WARC normalization preserves records byte for byte and allows random access. All pages are synthetic."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from homeward.llm import queries, warc
from homeward.queries.statements import SqlStatementRegistry
from tests.llm.support import sort_nulls_first, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    *(
        (i, f"https://example.org/{i}", "é" * 50 if i % 3 == 0 else generate_text(i, i))
        for i in range(10, 100)
    ),
    (1, None, None),
    (2, "https://example.org/empty", ""),
    (3, "https://example.org/short", "x" * 99),
    (4, "https://example.org/short", "x" * 99),
    (-5, "https://example.org/ü", EMBEDDED_WARC_HEADER * 5),
    (6, "https://example.org/again", EMBEDDED_WARC_HEADER * 5),
    (7, "https://example.org/long", generate_text(7, 600_000)),
]

# Simulate third-party crawler output: an older WARC version, a folded header, and a block larger than any buffer.
RANDOM_PAYLOAD = random.Random(1).randbytes(3_000_000)
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\ncontent-length:0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nWARC-Record-ID: <urn:x:2>\r\nContent-Length: 3000000\r\n\r\n"
    b"%b\r\n\r\n" % RANDOM_PAYLOAD,
]
EXTERNAL_WARC_BYTES = b"".join(EXTERNAL_WARC_RECORDS)


def round_trip(pages, base_dir, **options):
    spark = pages.sparkSession
    seekable_dir = str(base_dir / "seekable")
    warc.write_archives(pages, str(base_dir / "whole files"), **options)
    warc.normalize_archives(spark, str(base_dir / "whole files"), seekable_dir)
    return warc.fetch_records(warc.read_index(spark, seekable_dir), seekable_dir)


def test_records_match_sql(spark, sample, tmp_path, either_plan):
    table(spark, PAGES, PAGE_SCHEMA).repartition(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    statement = SqlStatementRegistry(Path(queries.__file__).parent)["archived_pages"]
    for data_dir in (sample, tmp_path):
        assert_matches_sql(
            queries.archived_pages(spark, str(data_dir)), statement, data_dir
        )


def test_pages_round_trip_through_small_archives_with_task_retries(spark, tmp_path):
    @udf("string")
    def fails_on_first_attempt(url):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("an executor was lost")
        return url

    pages = (
        table(spark, PAGES, PAGE_SCHEMA)
        .repartition(2)
        .withColumn("url", fails_on_first_attempt("url"))
    )
    restored_df = warc.restore_pages(round_trip(pages, tmp_path, archive_bytes=1))
    assert collect_sorted_rows(restored_df) == sorted(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )
    assert len(list(tmp_path.glob("seekable/*.warc.gz"))) == len(PAGES)


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(EXTERNAL_WARC_BYTES),
        gzip.compress(EXTERNAL_WARC_BYTES[:50])
        + gzip.compress(EXTERNAL_WARC_BYTES[50:]),
        EXTERNAL_WARC_BYTES,
    ],
    ids=["monolithic", "members cut anywhere", "uncompressed"],
)
def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path, content):
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    seekable_dir = tmp_path / "seekable"
    (write_result,) = warc.normalize_archives(
        spark, str(tmp_path / "crawl.warc.gz"), str(seekable_dir)
    ).collect()
    archive = (seekable_dir / write_result.archive).read_bytes()
    index = warc.read_index(spark, str(seekable_dir))
    members = [
        archive[offset : offset + length]
        for offset, length in collect_sorted_rows(index, "offset", "length")
    ]
    assert b"".join(members) == archive
    assert list(map(gzip.decompress, members)) == EXTERNAL_WARC_RECORDS
    assert collect_sorted_rows(
        warc.fetch_records(index.filter("record_type = 'resource'"), str(seekable_dir)),
        "payload",
    ) == [(RANDOM_PAYLOAD,)]


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(EXTERNAL_WARC_BYTES)[:-20],
        gzip.compress(EXTERNAL_WARC_BYTES[:-20]),
        EXTERNAL_WARC_BYTES[:30],
        b"<html>",
    ],
    ids=["cut stream", "cut block", "cut header", "no archive"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match=r"damaged archive .*bad\.warc\.gz"):
        warc.normalize_archives(
            spark, str(tmp_path / "bad.warc.gz"), str(tmp_path / "seekable")
        )
    assert not list(tmp_path.glob("seekable/*"))


def test_edge_case_rows(spark, tmp_path):
    body = "b" * 100
    rows = [
        (8, "a b\r\nWARC-Type: x", body),
        (8, "", body),
        (None, None, body),
        (None, None, None),
    ]
    records = round_trip(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)), tmp_path
    )
    body_digest, empty_digest = (
        f"sha256:{hashlib.sha256(payload.encode()).hexdigest()}"
        for payload in (body, "")
    )
    assert collect_sorted_rows(
        records.select(warc.parse_page_id("record_id"), "record_type", "payload_digest")
    ) == sort_nulls_first(
        [
            (8, "response", body_digest),
            (8, "response", body_digest),
            (None, "revisit", body_digest),
            (None, "response", empty_digest),
        ]
    )
    assert ("a%20b%0D%0AWARC-Type:%20x",) in collect_sorted_rows(records, "target_uri")


def test_empty_table(spark, tmp_path):
    assert round_trip(table(spark, [], PAGE_SCHEMA), tmp_path).count() == 0
