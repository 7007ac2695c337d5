"""Write pages to WARC archives, make monolithic archives seekable, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
``normalize_archives`` decompresses it once, writes each record as a separate gzip member, and stores the member offsets
in a sidecar index. The output is still a standard ``.warc.gz``, but supports random access and parallel reads.
"""

import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    format_string,
    length,
    regexp_extract,
    sha2,
    when,
)

from homeward.errors import InputError
from homeward.llm import files
from homeward.llm.warc_format import (
    BLANK_LINE,
    format_record,
    parse_header_fields,
    read_records,
)
from homeward.llm.workers import to_utf8
from homeward.operators.joins import lookup_join
from homeward.runtime import materialize
from homeward.sources.filesystem import FileSystem
from homeward.tasks import Batches, map_batches

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**30
INDEX_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, target_uri string"
_INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
}
_READ_FIELDS = {
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = f"{_INDEX_SCHEMA}, {' string, '.join(_READ_FIELDS)} string, declared_bytes long, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_OUTPUT_BATCH_BYTES = 4 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to single-stream gzip archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as a response and
    the rest as revisits that refer to it. A null id counts as the smallest only if there is no other id. Duplicate
    rows produce identical records.

    Null HTML becomes an empty payload, a null or empty URL falls back to the record id, and whitespace and control
    characters in URLs are percent-encoded. Empty input writes no archives. Returns the record count per archive.
    """
    spark = pages.sparkSession
    folder = files.new_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    captures = pages.select(
        "page_id", to_utf8("url").alias("url"), to_utf8("html").alias("payload")
    )
    captures = captures.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )
    by_digest = captures.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    ).filter("copies > 1")
    is_revisit = expr("first_id IS NOT NULL AND NOT first_id <=> page_id")
    records = lookup_join(captures, originals, ["digest"], ["page_id"]).select(
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("first_id")).alias("refers_to"),
        when(~is_revisit, col("payload")).alias("payload"),
        "url",
        "digest",
        "size",
    )

    def write(batches: Batches) -> Iterator[dict]:
        serialized_records = (
            _format_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_record in enumerate(serialized_records):
            name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            record_count = 0
            with (
                files.create(f"{folder}/{name}") as sink,
                gzip.GzipFile("", "wb", 1, sink, mtime=0) as archive,
            ):
                for record in chain([first_record], serialized_records):
                    archive.write(record)
                    record_count += 1
                    if sink.tell() >= archive_bytes:
                        break
            yield {"archive": [name], "records": [record_count]}

    summary = materialize(
        map_batches(
            records.sortWithinPartitions("record_id"),
            write,
            "archive string, records long",
        )
    )
    files.write_success_marker(spark, folder)
    return summary


def normalize_archives(
    spark: SparkSession, source: str, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each archive under ``source`` to a new folder, with one gzip member per record and a sidecar index.

    Sources may be single-stream gzip, multi-member gzip with arbitrary boundaries, or uncompressed. Headers and blocks
    are preserved byte for byte and streamed, so memory use is independent of archive and record size. A corrupt archive
    fails the job with its path in the error. Returns ``source``, ``archive`` and ``records``, or no rows if there are
    no source files.
    """
    FileSystem(spark, source).require(source, "archives")
    folder = files.new_folder(spark, folder)

    def normalize(batches: Batches) -> Iterator[dict]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            stem = re.sub(
                r"[^\w-]",
                "-",
                re.sub(r"(\.warc)?(\.gz)?$", "", path.rpartition("/")[2], count=1),
            )
            name = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
            try:
                record_count = _rewrite_archive(path, folder, name, compression_level)
            except (InputError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                raise InputError(f"damaged archive {path}: {exc}") from exc
            yield {"source": [path], "archive": [name], "records": [record_count]}

    paths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source)
        .select("path")
    )
    summary = materialize(
        map_batches(paths, normalize, "source string, archive string, records long")
    )
    files.write_success_marker(spark, folder)
    return summary


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar index files in ``folder``.

    Returns ``archive``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``target_uri``.
    """
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json(files.resolve_completed_folder(spark, folder))


def fetch_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read and decompress only the records listed in ``index_df``, which may be any subset of the index.

    Adds ``date``, ``refers_to`` and ``payload_digest`` from the WARC header, ``payload`` with any HTTP header stripped,
    and ``declared_bytes`` from the HTTP Content-Length. Revisit records have ``declared_bytes`` but an empty payload.
    """
    folder = files.resolve_completed_folder(index_df.sparkSession, folder)

    def fetch(batches: Batches) -> Iterator[dict]:
        buffer, buffered_bytes = [], 0
        for record in _read_indexed_records(
            (entry for batch in batches for entry in batch.to_pylist()), folder
        ):
            if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                yield _rows_to_columns(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(record)
            buffered_bytes += record["length"] + len(record["payload"])
        if buffer:
            yield _rows_to_columns(buffer)

    return map_batches(
        index_df.select("archive", "offset", "length"), fetch, _RECORD_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from fetched records, resolving revisits to their original payloads."""
    referenced_ids = (
        records.filter("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    referenced = lookup_join(records, referenced_ids, ["record_id"], ["offset"], "semi")
    originals = referenced.groupBy(col("record_id").alias("refers_to")).agg(
        first("payload").alias("original")
    )
    captures = records.filter("record_type IN ('response', 'revisit')")
    return lookup_join(captures, originals, ["refers_to"], ["record_id"]).select(
        parse_page_id("record_id").alias("page_id"),
        expr("nullif(target_uri, btrim(record_id, '<>')) AS url"),
        coalesce("original", "payload").cast("string").alias("html"),
    )


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``. Other ids yield null."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _record_id(page_id_col: str) -> Column:
    return format_string("<urn:page:%s:%.16s>", page_id_col, "digest")


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    url = re.sub(
        r"[\s\x00-\x1f\x7f]",
        lambda match: quote(match[0]),
        page["url"].decode(errors="replace"),
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url or page["record_id"].strip("<>"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Truncated": "length" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    return format_record(
        fields, http_header.encode() + BLANK_LINE + (page["payload"] or b"")
    )


def _rewrite_archive(
    source_path: str, folder: str, name: str, compression_level: int
) -> int:
    record_count = 0
    with (
        files.open_stream(source_path) as source,
        files.create(f"{folder}/{name}{INDEX_SUFFIX}") as index_file,
        files.create(f"{folder}/{name}") as archive,
    ):
        for record in read_records(_open_decompressed(source)):
            offset, compressor = archive.tell(), zlib.compressobj(
                compression_level, wbits=_GZIP_WBITS
            )
            for chunk in chain([record.header], record.block, [BLANK_LINE]):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.flush())
            entry = {
                "archive": name,
                "offset": offset,
                "length": archive.tell() - offset,
            }
            entry |= {
                column: record.fields.get(field)
                for column, field in _INDEXED_FIELDS.items()
            }
            index_file.write(f"{json.dumps(entry)}\n".encode())
            record_count += 1
    return record_count


def _open_decompressed(source: pa.NativeFile) -> BinaryIO:
    stream = io.BufferedReader(source)
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        else stream
    )


def _read_indexed_records(entries: Iterator[dict], folder: str) -> Iterator[dict]:
    for name, archive_entries in groupby(entries, itemgetter("archive")):
        with files.open_file(f"{folder}/{name}") as archive:
            for entry in archive_entries:
                record_bytes = zlib.decompress(
                    archive.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                )
                record = next(read_records(io.BytesIO(record_bytes)))
                payload, content_length = b"".join(record.block), ""
                if record.fields.get("content-type", "").startswith("application/http"):
                    http_header, payload = [
                        *re.split(rb"\r?\n\r?\n", payload, maxsplit=1),
                        b"",
                    ][:2]
                    content_length = parse_header_fields(http_header).get(
                        "content-length", ""
                    )
                metadata = {
                    key: record.fields.get(field)
                    for key, field in (_INDEXED_FIELDS | _READ_FIELDS).items()
                }
                declared_bytes = (
                    int(content_length)
                    if re.fullmatch("[0-9]{1,18}", content_length)
                    else None
                )
                yield entry | metadata | {
                    "declared_bytes": declared_bytes,
                    "payload": payload,
                }


def _rows_to_columns(rows: list[dict]) -> dict[str, list]:
    return {name: [row[name] for row in rows] for name in rows[0]}
