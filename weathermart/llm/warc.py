"""Reader for web archives in the WARC format (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.llm.tasks import Record, map_rows

# Maps output column names to WARC header fields.
_WARC_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_PARSED_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in _WARC_FIELDS),
        ("status", pa.int32()),
        (
            "headers",
            pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
        ),
        ("payload", pa.binary()),
    ]
)
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:\s*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse all plain or gzipped WARC files under ``path``. Each file (up to 2 GB) is read by one task.

    Bytes between records are skipped. A truncated file produces a final all-null row.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("content")
    )
    return parse_records(
        map_rows(files, _split_files, pa.schema([("record", pa.binary())]))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column into WARC fields and the HTTP ``status``, ``headers`` and ``payload``.

    Missing or malformed values are null. ``captured_at`` is in UTC.
    """
    parsed = map_rows(
        records.select("record"),
        lambda rows: (_parse_record(row["record"] or b"") for row in rows),
        _PARSED_SCHEMA,
    )
    return parsed.withColumns(
        {
            "target_uri": F.regexp_replace("target_uri", r"\A<(.*)>\z", "$1"),
            "captured_at": F.col("captured_at").try_cast("timestamp_ntz"),
        }
    )


def _split_files(files: Iterator[Record]) -> Iterator[tuple[bytes | None]]:
    for file in files:
        raw = io.BytesIO(file["content"])
        stream = (
            gzip.GzipFile(fileobj=raw)
            if file["content"].startswith(b"\x1f\x8b")
            else raw
        )
        try:
            for line in stream:
                if line.startswith(b"WARC/"):
                    yield (_read_record(line, stream),)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield (None,)


def _read_record(version_line: bytes, stream: io.BufferedIOBase) -> bytes:
    lines = [version_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    header = b"".join(lines)
    content_length = (
        int(length_match[1]) if (length_match := _CONTENT_LENGTH.search(header)) else 0
    )
    block = stream.read(content_length)
    if len(block) < content_length or not lines[-1]:
        raise EOFError
    return header + block


def _parse_record(record: bytes) -> tuple:
    fields, block = (
        _split_headers_and_body(record) if record.startswith(b"WARC/") else ([], b"")
    )
    warc_headers = {name.lower(): value for name, value in fields}
    if re.fullmatch(r"[0-9]{1,10}", warc_headers.get("content-length", "")):
        block = block[: int(warc_headers["content-length"])]
    status_match = _STATUS_LINE.match(block)
    http_fields = (
        (int(status_match[1]), *_split_headers_and_body(block))
        if status_match
        else (None, None, None)
    )
    return *map(warc_headers.get, _WARC_FIELDS.values()), *http_fields


def _split_headers_and_body(message: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Return a message's ``(name, value)`` headers and its body, skipping the start line."""
    header, body = [*_HEADER_TERMINATOR.split(message, maxsplit=1), b""][:2]
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    return [
        (name.strip(), value.strip()) for name, colon, value in fields if colon
    ], body
