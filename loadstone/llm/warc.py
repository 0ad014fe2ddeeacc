"""Read web archives (WARC, ISO 28500) into a DataFrame of records."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    get,
    instr,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from loadstone.llm.tasks import map_batches

_BLANK_LINE = "\r\n\r\n"
_RECORD_START = "WARC/1."
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d{1,10})\s", re.IGNORECASE)
_BATCH_BYTES = 8 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files from a path or glob into a binary ``record`` column.

    Each task loads one whole file into memory at a time, so prefer ``read_gzipped_warc`` for large
    files. Bytes between records are skipped. A truncated file is read as far as possible, and
    ``parse_records`` flags any partial record.
    """
    return map_batches(
        spark.read.format("binaryFile").load(path).select("content"),
        _split_files,
        "record binary",
    )


def read_gzipped_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read ``*.gz`` files like ``read_warc``, with memory usage independent of file size.

    Spark decompresses each file as a stream and splits it on the record start marker. The marker can
    also appear in a payload, so the chunks are reassembled and split by each record's Content-Length.
    A corrupt gzip file fails the job; use ``read_warc`` to recover its readable records.
    """
    chunks = spark.read.text(path, lineSep=_RECORD_START, pathGlobFilter="*.gz")
    chunks_with_path = chunks.select(
        "_metadata.file_path", col("value").cast("binary").alias("piece")
    )
    return map_batches(chunks_with_path, _split_streams, "record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` using only built-in Spark functions. Other input columns are dropped.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``captured_at``, ``profile``, ``refers_to``,
    ``payload_digest``, ``is_truncated``, ``http_status``, ``http_headers`` (an array of ``name`` and
    ``value`` structs) and ``payload``. Missing or malformed fields are null. If the content block is
    not an HTTP response, the whole block is the payload. A record is flagged as truncated if it has
    a WARC-Truncated header or its block is shorter than its Content-Length.
    """
    warc_df = _split_header_block(records.select(col("record").alias("rest")), "warc")
    # Append CRLF so that the last field has the same terminator as the others.
    warc_header = concat("warc", lit("\r\n"))

    def extract_field(name: str) -> Column:
        return get(
            regexp_extract_all(
                warc_header, lit(rf"\n(?i:{name}):[ \t]*+<?([^\r]*?)>?[ \t]*\r"), 1
            ),
            0,
        )

    with_metadata = warc_df.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        lower(extract_field("WARC-Type")).alias("warc_type"),
        extract_field("WARC-Target-URI").alias("target_uri"),
        extract_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Refers-To").alias("refers_to"),
        extract_field("WARC-Payload-Digest").alias("payload_digest"),
        extract_field("WARC-Truncated").isNotNull().alias("is_truncated"),
        extract_field("Content-Length").try_cast("int").alias("size"),
        "rest",
    )
    is_complete = coalesce(col("size").between(0, length("rest")), lit(False))
    blocks = with_metadata.withColumns(
        {
            "is_truncated": col("is_truncated") | ~is_complete,
            "rest": substring("rest", 1, col("size")),
        }
    )
    http_df = _split_header_block(
        blocks, "http", only_if=substring("rest", 1, 5) == lit(b"HTTP/")
    )
    status = regexp_extract("http", r"^HTTP/\S+ +(\d{3})\b", 1).try_cast("int")
    parsed = http_df.withColumns(
        {"http_status": status, "http_headers": _parse_headers(col("http"))}
    )
    return parsed.withColumn("payload", col("rest")).drop("size", "http", "rest")


def get_header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    return get(
        F.filter(headers, lambda header: lower(header["name"]) == name.lower()), 0
    )["value"]


def _split_header_block(
    df: DataFrame, header_column: str, only_if: Column | None = None
) -> DataFrame:
    """Move the lines before the first blank line from binary ``rest`` to ``header_column``, as unfolded text."""
    header = substring_index(col("rest").cast("string"), _BLANK_LINE, 1)
    with_header = df.withColumn(
        header_column, header if only_if is None else when(only_if, header)
    )
    header_size = coalesce(octet_length(header_column) + len(_BLANK_LINE), lit(0))
    return with_header.withColumns(
        {
            header_column: regexp_replace(
                make_valid_utf8(header_column), r"\r\n[ \t]+", " "
            ),
            "rest": substring("rest", header_size + 1, length("rest")),
        }
    )


def _parse_headers(header_block: Column) -> Column:
    def parse_line(line: Column) -> Column:
        value = btrim(substring(line, instr(line, ":") + 1, length(line)), lit(" \t"))
        return struct(
            trim(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return transform(
        regexp_extract_all(header_block, lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1), parse_line
    )


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on ``_RECORD_START``."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._unread = memoryview(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._unread and (chunk := next(self._pieces, None)) is not None:
            self._unread = memoryview(_RECORD_START.encode() + chunk)
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def _split_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, file_rows in groupby(rows, itemgetter("file_path")):
        yield from _batch_records(
            _iter_records(
                io.BufferedReader(
                    _ReassembledStream(map(itemgetter("piece"), file_rows))
                )
            )
        )


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            yield from _batch_records(_iter_readable_records(content.as_py()))


def _iter_readable_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    with suppress(EOFError, gzip.BadGzipFile, zlib.error):
        yield from _iter_records(
            gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
        )


def _batch_records(records: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"record": pa.array(buffer, pa.binary())})
            buffer, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            header = b"".join(header_lines)
            length_match = _CONTENT_LENGTH.search(header)
            yield header + stream.read(int(length_match[1]) if length_match else 0)
