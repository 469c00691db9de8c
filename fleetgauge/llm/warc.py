"""Reads web archive (WARC, ISO 28500) files and parses their records into columns."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.tasks import CHUNK_BYTES

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)


def _split_records(content: bytes) -> Iterator[bytes]:
    """Split records by Content-Length, since a payload may contain text resembling a record."""
    stream = io.BytesIO(content)
    stream = (
        gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                header_lines = [line]
                while header_lines[-1].strip():
                    header_lines.append(stream.readline())
                length_match = _CONTENT_LENGTH.search(header := b"".join(header_lines))
                yield header + stream.read(int(length_match[1]) if length_match else 0)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB into rows of ``file`` and raw ``record``.

    Data between records is skipped. An empty record marks truncated or corrupt compressed data.
    """

    def to_record_batch(file_path: pa.Scalar, records: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            {"file": pa.repeat(file_path, len(records)), "record": records}
        )

    def split_files(file_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            row for batch in file_batches for row in zip(*batch.columns)
        ):
            records, batch_bytes = [], 0
            for record in _split_records(content.as_py()):
                if batch_bytes >= CHUNK_BYTES:
                    yield to_record_batch(file_path, records)
                    records, batch_bytes = [], 0
                records.append(record)
                batch_bytes += len(record)
            if records:
                yield to_record_batch(file_path, records)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, record binary")


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of header ``name`` (case-insensitive), or null if missing or empty."""
    value = F.regexp_extract(headers, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.trim(value), F.lit(""))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column into fields. Missing or malformed fields are null.

    Returns ``record_id``, ``warc_type``, ``url``, ``captured_at``, ``profile`` and ``is_truncated``
    (flagged as truncated, or shorter than declared). HTTP responses also have ``status``,
    ``headers`` (text with a line break before each header) and ``payload``.
    """
    text = F.col("record").cast("string")
    warc = F.col("warc")
    http = F.col("http")
    with_offsets = records.select(
        "record",
        F.octet_length(F.substring_index(text, _BLANK_LINE, 1)).alias("warc_end"),
        F.octet_length(F.substring_index(text, _BLANK_LINE, 2)).alias("http_end"),
    )

    def slice_record(start: Column, end: Column) -> Column:
        return F.substring("record", start + 1, end - start)

    block_start = F.col("warc_end") + 4
    payload_start = F.col("http_end") + 4
    with_headers = with_offsets.withColumns(
        {
            "warc": F.make_valid_utf8(
                slice_record(F.lit(0), F.col("warc_end")).cast("string")
            ),
            "http": F.decode(
                slice_record(block_start, F.col("http_end")), "ISO-8859-1"
            ),
        }
    ).withColumns(
        {
            "block_end": F.try_add(
                block_start, get_header(warc, "Content-Length").try_cast("int")
            ),
            "status": F.regexp_extract(http, r"^HTTP/[0-9.]+ ([0-9]{3})\b", 1).try_cast(
                "int"
            ),
        }
    )
    is_http = F.col("status").isNotNull()
    block_end = F.col("block_end")
    is_complete = F.coalesce(
        block_end.between(block_start, F.length("record")), F.lit(False)
    )
    unfolded = F.regexp_replace(http, r"\r\n[ \t]+", " ")
    payload = slice_record(payload_start, F.greatest(block_end, payload_start))
    return with_headers.select(
        get_header(warc, "WARC-Record-ID").alias("record_id"),
        F.lower(get_header(warc, "WARC-Type")).alias("warc_type"),
        F.btrim(get_header(warc, "WARC-Target-URI"), F.lit("<>")).alias("url"),
        get_header(warc, "WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_header(warc, "WARC-Profile").alias("profile"),
        (get_header(warc, "WARC-Truncated").isNotNull() | ~is_complete).alias(
            "is_truncated"
        ),
        "status",
        F.when(is_http, F.regexp_replace(unfolded, r"^[^\r\n]*", "")).alias("headers"),
        F.when(is_http, payload).alias("payload"),
    )
