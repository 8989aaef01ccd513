"""Writer and splittable reader for web archives (WARC 1.1) with one gzip member per record.

The reader splits each file into byte ranges. A task scans its split for the gzip magic bytes, validates each
candidate offset by decoding its WARC header, and reads every record that starts in the split, even if it ends
beyond it.

A payload may contain a nested archive. Gzip stores incompressible data verbatim, so the nested members appear in
the outer file and decode successfully. However, a stored block is limited to 64 KiB, which also bounds any
sequence of members inside it. A candidate is therefore accepted only if contiguous valid members extend past
that limit or reach the end of the file.

Tasks open files through Arrow, so paths must be local paths or URIs of an Arrow-supported file system.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from caseload.frames import join_lookup
from caseload.llm.storage import resolve_file_system
from caseload.scratch import spill
from caseload.sources.tables import write_parquet

MIN_SPLIT_BYTES = 4 * 2**20
MAX_SPLIT_BYTES = 128 * 2**20
FILE_BYTES = 2**30
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_LONGEST_STORED_BLOCK = 2**16
_BUFFER_BYTES, _FEED_BYTES = 2**20, 2**12
_BATCH_BYTES = 4 * 2**20
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a file is not a contiguous sequence of gzip members, each holding one complete WARC record."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new directory and return each file's path and length.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest page_id is written as a
    response record and the rest as revisit records. Rows tied for the largest id are all responses. Page ids are
    stored in the WARC-Page-ID and WARC-Refers-To-Page-ID headers. Null html becomes an empty payload, a null url
    becomes about:blank, and a null id sorts lowest. Empty input produces no archives.

    The file list is also saved under ``_manifest``. Treat it as authoritative: failed tasks can leave orphan files.
    """
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string").cast("binary"),
        payload,
    )
    # Deduplicate on SHA-256 because the record's SHA-1 digest is vulnerable to crafted collisions.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    df = join_lookup(
        df, spill(originals.drop("copies"), "originals"), "content", "left"
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(date, **row)
            for batch in batches
            for row in _iter_rows(batch)
        )
        members = (
            zlib.compress(record, compression_level, _GZIP_FORMAT) for record in records
        )
        for first_member in members:
            path = f"{output_dir.rstrip('/')}/{uuid4().hex}.warc.gz"
            fs, fs_path = resolve_file_system(path)
            fs.create_dir(fs_path.rpartition("/")[0])
            with fs.open_output_stream(
                fs_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                length = file.write(first_member)
                while length < file_bytes and (member := next(members, None)):
                    length += file.write(member)
            yield pa.record_batch({"path": [path], "length": [length]})

    return write_parquet(
        df.mapInArrow(write_partition, "path string, length long"),
        f"{output_dir}/_manifest/files",
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the path and length of each file in a directory or matching a glob pattern."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def read_archives(files: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Read every record in ``files`` (path, length) exactly once, regardless of split size.

    The output columns are path, offset and length (of the gzip member), record_type, record_id, target_uri, headers
    and http_headers (maps with lowercase keys), payload, and payload_digest (the payload's base32 SHA-1, or the
    declared digest for a revisit record). Empty files yield no records. A corrupt file fails the job with its path
    and offset; records are never skipped. The default split size targets a few splits per core.
    """
    total_bytes = files.select(F.sum("length")).first()[0] or 0
    target_bytes = total_bytes // (
        4 * files.sparkSession.sparkContext.defaultParallelism
    )
    split_bytes = split_bytes or min(
        max(target_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
    )
    splits = files.where("length > 0").selectExpr(
        "path", "length", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (row for batch in batches for row in _iter_rows(batch)):
            for row in _read_split(**split, end=split["start"] + split_bytes):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + _FEED_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return splits.repartition(total_bytes // split_bytes + 1).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as Python dicts, converting the batch in small chunks."""
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _build_page_record(
    date: str,
    content: bytes,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, f'{date}/{record_page_id}/{content.hex()}').urn}>"
        )

    is_revisit = original is not None and original != page_id
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = make_record_id(original)
        fields["WARC-Refers-To-Page-ID"] = original
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines and comma-joining repeated fields."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class _GzipMember(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class _ArchiveReader:
    """Buffered random-access reader for the gzip members of one file."""

    def __init__(self, file: pa.NativeFile, length: int) -> None:
        self.file, self.length = file, length
        self.buffer, self.buffered_at = b"", 0

    def read(self, start: int, size: int) -> bytes:
        end = min(start + size, self.length)
        if not self.buffered_at <= start <= end <= self.buffered_at + len(self.buffer):
            self.buffer, self.buffered_at = (
                self.file.read_at(max(size, _BUFFER_BYTES), start),
                start,
            )
        return self.buffer[start - self.buffered_at : end - self.buffered_at]

    def candidates(self, start: int, end: int) -> Iterator[int]:
        """Yield each offset in the range at which the gzip magic bytes start."""
        for offset in range(start, end, _FEED_BYTES):
            chunk = self.read(
                offset, min(_FEED_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def member(self, start: int) -> _GzipMember | None:
        """Decode the record at ``start``, or return None if its header, declared length or checksum is invalid."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        record = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self.read(offset, _FEED_BYTES)
            offset += len(compressed)
            try:
                record += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(record[:5]):
                return None
        raw_headers, _, body = bytes(record).partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        size = headers.get("content-length", "")
        if not (
            _VERSION_PATTERN.match(raw_headers)
            and size.isdecimal()
            and body[int(size) :] == _BLANK_LINE
        ):
            return None
        return _GzipMember(
            start, offset - len(decompressor.unused_data), headers, body[: int(size)]
        )

    def starts_record(self, start: int) -> bool:
        """Return whether contiguous valid members from ``start`` reach EOF or run too long to be a nested archive."""
        offset = start
        while offset < min(start + _LONGEST_STORED_BLOCK, self.length):
            member = self.member(offset)
            if member is None:
                return False
            offset = member.end
        return True


def _read_split(path: str, length: int, start: int, end: int) -> Iterator[dict]:
    fs, fs_path = resolve_file_system(path)
    with fs.open_input_file(fs_path) as file:
        reader, end = _ArchiveReader(file, length), min(end, length)
        offset = (
            next(filter(reader.starts_record, reader.candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (member := reader.member(offset)):
            yield _member_to_row(path, member)
            offset = member.end
        # The next split locates its first record with the same check, so raise here on data it would silently skip.
        if not reader.starts_record(offset):
            raise CorruptArchiveError(
                f"{path} is damaged at or soon after byte {offset}"
            )


def _member_to_row(path: str, member: _GzipMember) -> dict:
    headers = member.headers
    http_headers = None
    payload = member.block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_headers, _, payload = payload.partition(_BLANK_LINE)
        http_headers = _parse_headers(raw_headers)
    declared_digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    return {
        "path": path,
        "offset": member.start,
        "length": member.end - member.start,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload_digest": (
            declared_digest
            if headers.get("warc-type") == "revisit"
            else _digest(payload)
        ),
        "payload": payload,
    }
