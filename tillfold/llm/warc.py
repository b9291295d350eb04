"""Read plain or gzipped WARC files (ISO 28500) into a DataFrame with one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.llm.tasks import Batches, Columns, map_batches

_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, fetched_at string, profile string, truncated boolean,"
    " status int, headers array<struct<name string, value string>>, payload binary, problem string"
)
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_BYTES_PER_BATCH = 4 * 2**20
_RECORD_OVERHEAD = 1024


class Record(NamedTuple):
    """A WARC record. ``status`` and ``headers`` come from the embedded HTTP response, if any."""

    record_id: str | None = None
    record_type: str | None = None
    url: str | None = None
    fetched_at: str | None = None
    profile: str | None = None
    truncated: bool | None = None
    status: int | None = None
    headers: list[tuple[str, str]] | None = None
    payload: bytes | None = None
    problem: str | None = None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from all files under ``path``. Each file is read by one task and must be under 2 GB."""
    return parse_warc(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def parse_warc(archives_df: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column into rows with the fields of ``Record``.

    Null or empty content yields no rows. A corrupt archive yields the records before the error, followed
    by a row with only ``problem`` set. ``fetched_at`` is cast to a timestamp, or null if unparseable.
    """

    def parse_warc_batches(batches: Batches) -> Iterator[Columns]:
        buffer, buffer_bytes = [], 0
        for content in (
            content.as_py() or b"" for batch in batches for content in batch["content"]
        ):
            for record in _iter_records(content):
                buffer.append(record)
                if (
                    buffer_bytes := buffer_bytes
                    + len(record.payload or b"")
                    + _RECORD_OVERHEAD
                ) >= _BYTES_PER_BATCH:
                    yield dict(zip(Record._fields, zip(*buffer)))
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield dict(zip(Record._fields, zip(*buffer)))

    records_df = map_batches(
        archives_df.select("content"), parse_warc_batches, _RECORD_SCHEMA
    )
    return records_df.withColumn(
        "fetched_at", F.col("fetched_at").try_cast("timestamp")
    )


def _iter_records(content: bytes) -> Iterator[Record]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("a record does not begin with WARC/")
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield Record(problem=str(error))


def _read_record(stream: BinaryIO) -> Record:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    warc_headers = {
        name.lower(): value
        for name, value in _fields(b"".join(header_lines).decode(errors="replace"))
    }
    content_length = warc_headers.get("content-length", "")
    if not content_length.isdecimal() or int(content_length) >= 2**31:
        raise ValueError("a record has no valid Content-Length")
    payload = stream.read(int(content_length))
    status = None
    http_headers = []
    if len(payload) < int(content_length):
        raise EOFError("the file ends within a record")
    if status_line := _STATUS_LINE.match(payload):
        http_head, *body = _BLANK_LINE.split(payload, maxsplit=1)
        status = int(status_line[1])
        payload = b"".join(body)
        http_headers = _fields(http_head.partition(b"\n")[2].decode("latin-1"))
    return Record(
        record_id=warc_headers.get("warc-record-id", "").strip("<>") or None,
        record_type=warc_headers.get("warc-type", "").lower() or None,
        url=warc_headers.get("warc-target-uri", "").strip("<>") or None,
        fetched_at=warc_headers.get("warc-date"),
        profile=warc_headers.get("warc-profile"),
        truncated="warc-truncated" in warc_headers,
        status=status,
        headers=http_headers,
        payload=payload,
    )


def _fields(header_text: str) -> list[tuple[str, str]]:
    """Parse header lines into (name, value) pairs, unfolding indented continuation lines."""
    fields: list[tuple[str, str]] = []
    for line in header_text.split("\n"):
        name, colon, value = line.partition(":")
        if fields and line.startswith((" ", "\t")):
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif colon:
            fields.append((name.strip(), value.strip()))
    return fields
