"""Read and write WARC 1.1 archives of web pages, with payload deduplication.

Each archive is a ``.warc.gz`` file with one gzip member per record, so it works with standard WARC
tools and supports random access by offset. All file I/O goes through Spark, so archives can live on
any storage that Spark supports, and task retries leave no partial output.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from string import punctuation
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm.batches import Batches, ColumnBatch, map_batches, to_utf8_bytes
from dealcast.llm.frames import salted_left_join
from dealcast.operators.joins import filter_by_changed_keys
from dealcast.sources import files
from dealcast.sources.scratch import materialize, materialized, releasing_shuffles

SUFFIX = ".warc.gz"
TARGET_ARCHIVE_BYTES = 32 * 1024**2
GZIP_LEVEL = 4
GZIP_WBITS = 31
INFLATE_CHUNK_BYTES = 8192
RECORDS_PER_BATCH = 2048

# Placeholders for captures with a null URL or timestamp.
UNKNOWN_URL = "about:unknown"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_COLUMNS = {
    "page_id": "long",
    "url": "string",
    "date": "string",
    "record_type": "string",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
    "archive": "string",
    "offset": "long",
    "length": "long",
}

_DOUBLE_CRLF = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
) -> None:
    """Write one WARC record per row to a new folder, in archives of about ``archive_bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    ID (nulls last) becomes a ``response``, and the rest become ``revisit`` records that refer to it.

    Null HTML is written as an empty payload, and a null URL or timestamp as a placeholder.
    Whitespace, control and non-ASCII characters in URLs are percent-encoded. Duplicate rows are
    written as identical records. Other columns are ignored, and empty input produces a folder with
    no records.
    """
    spark = pages.sparkSession
    timestamp = F.col(time_column) if time_column else F.lit(None).cast("timestamp_ntz")
    if time_column and dict(pages.dtypes)[time_column] == "timestamp":
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        timestamp = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    date = F.coalesce(
        F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(UNKNOWN_DATE)
    )
    captures = (
        pages.select(
            F.col(id_column).cast("long").alias("page_id"),
            F.coalesce(F.col(url_column).cast("string"), F.lit(UNKNOWN_URL)).alias(
                "url"
            ),
            date.alias("date"),
            to_utf8_bytes(html_column).alias("payload"),
        )
        .withColumn("content", F.sha2("payload", 256))
        .withColumn(
            "record", F.md5(F.concat_ws(" ", "page_id", "date", "content", "url"))
        )
    )
    with releasing_shuffles(spark):
        revisits = _find_revisits(
            captures.filter(F.length("payload") >= min_revisit_bytes)
        )
        records = captures.drop("content").join(revisits, "record", "left")
        archives = map_batches(
            records, partial(_pack_archives, limit=archive_bytes), "archive binary"
        )
        # Write one file per row. The NUL line separator restores the archive's stripped last byte.
        writer = archives.select(F.col("archive").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            folder, compression="none", lineSep="\0"
        )
    files.change_suffixes(spark, folder, ".txt", SUFFIX)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the archives in a folder as one :data:`CAPTURE_COLUMNS` row per response or revisit.

    For responses, the size and digest are computed from the payload. Revisits have no payload, so
    both come from their headers. A corrupt archive fails the job rather than dropping records.
    Each task holds one compressed archive in memory at a time.
    """
    archives = spark.read.format("binaryFile").load(folder, pathGlobFilter=f"*{SUFFIX}")
    named_archives = archives.select(
        F.substring_index("path", "/", -1).alias("archive"), "content"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in CAPTURE_COLUMNS.items())
    captures = map_batches(
        named_archives, partial(_unpack_archives, payloads=payloads), schema
    )
    return captures if payloads else captures.drop("payload")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its response, or null if the response is missing.

    ``captures`` is scanned several times, so it should already be materialized.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = captures.filter(~is_revisit)
    revisits = captures.filter(is_revisit).drop("payload")
    payloads = filter_by_changed_keys(responses, revisits, "payload_digest").select(
        "payload_digest", "payload"
    )
    payloads = payloads.dropDuplicates(["payload_digest"])
    resolved = salted_left_join(
        revisits, payloads, "payload_digest", F.struct("archive", "offset")
    )
    return responses.unionByName(resolved)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each ``record`` with a duplicate payload to its ``original``, without shuffling payloads."""
    fields = ("page_id", "date", "url", "record")
    with materialized(captures.select("content", *fields)) as captures:
        first_capture = F.min(
            F.struct(F.col("page_id").isNull().alias("nameless"), *fields)
        )
        originals = (
            captures.groupBy("content")
            .agg(first_capture.alias("original"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        joined = salted_left_join(
            captures.select("content", "record"), originals, "content", "record"
        )
        duplicates = joined.filter(F.col("record") != F.col("original.record"))
        return materialize(duplicates.select("record", "original").distinct())


def _pack_archives(batches: Batches, limit: int) -> Iterator[ColumnBatch]:
    def finalize_archive(archive: bytearray) -> ColumnBatch:
        # The last byte must be zero, as the writer replaces it with a NUL separator. A gzip member
        # ends with the high byte of its size, which is zero below 16 MiB.
        if archive[-1]:
            archive += zlib.compress(b"", wbits=GZIP_WBITS)
        return {"archive": [bytes(memoryview(archive)[:-1])]}

    archive = bytearray()
    for batch in batches:
        for start in range(0, len(batch), RECORDS_PER_BATCH):
            for capture in batch[start : start + RECORDS_PER_BATCH].to_pylist():
                if not archive:
                    archive += _build_warcinfo_record(capture)
                archive += _encode_capture(capture)
                if len(archive) >= limit:
                    yield finalize_archive(archive)
                    archive = bytearray()
    if archive:
        yield finalize_archive(archive)


def _encode_capture(capture: Mapping[str, Any]) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d%b%b"
        % (len(payload), _DOUBLE_CRLF, b"" if original else payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], safe=punctuation),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _build_gzip_member(headers, block)


def _build_warcinfo_record(first_capture: Mapping[str, Any]) -> bytes:
    """Build an archive's leading ``warcinfo`` record, deriving its ID and date from the first capture."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid3(uuid.UUID(first_capture['record']), 'warcinfo').urn}>",
        "WARC-Date": first_capture["date"],
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: dealcast\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_gzip_member(headers: Mapping[str, Any], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        _DOUBLE_CRLF.join([header_bytes, block, b""]), GZIP_LEVEL, GZIP_WBITS
    )


def _record_id(capture: Mapping[str, Any]) -> str:
    return f"<{uuid.UUID(capture['record'], version=3).urn}>"


def _unpack_archives(batches: Batches, payloads: bool) -> Iterator[ColumnBatch]:
    rows: list[tuple] = []
    for batch in batches:
        for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
            for offset, length, member in _iter_gzip_members(
                memoryview(content.as_buffer())
            ):
                for headers, block in _iter_records(member):
                    if headers["warc-type"] in ("response", "revisit"):
                        rows.append(
                            (
                                *_decode_capture(headers, block, payloads),
                                name,
                                offset,
                                length,
                            )
                        )
                if len(rows) >= RECORDS_PER_BATCH:
                    yield dict(zip(CAPTURE_COLUMNS, zip(*rows)))
                    rows = []
    if rows:
        yield dict(zip(CAPTURE_COLUMNS, zip(*rows)))


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    start = 0
    while start < len(archive):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        position = start
        while not decompressor.eof:
            chunk = archive[position : position + INFLATE_CHUNK_BYTES]
            if not chunk:
                raise ValueError(
                    f"The archive is cut off in the record at offset {start}"
                )
            parts.append(decompressor.decompress(chunk))
            position += len(chunk)
        position -= len(decompressor.unused_data)
        yield start, position - start, b"".join(parts)
        start = position


def _iter_records(member: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    position = 0
    while position < len(member):
        start = member.index(_DOUBLE_CRLF, position) + len(_DOUBLE_CRLF)
        headers = _parse_headers(member[position:start])
        stop = start + int(headers["content-length"])
        if not (
            member.startswith(b"WARC/", position)
            and member.startswith(_DOUBLE_CRLF, stop)
        ):
            raise ValueError("A record is not framed as the WARC standard says")
        yield headers, member[start:stop]
        position = stop + len(_DOUBLE_CRLF)


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}


def _decode_capture(headers: Mapping[str, str], block: bytes, payloads: bool) -> tuple:
    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    http_headers, _, payload = block.partition(_DOUBLE_CRLF)
    if headers["warc-type"] == "response":
        size = len(payload)
        digest = payload_digest(payload)
    else:
        size = parse_int(_parse_headers(http_headers).get("content-length"))
        payload = None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    url = headers.get("warc-target-uri")
    return (
        parse_int(headers.get("warc-page-id")),
        None if url == UNKNOWN_URL else url,
        headers["warc-date"],
        headers["warc-type"],
        parse_int(headers.get("warc-refers-to-page-id")),
        size,
        digest,
        payload if payloads else None,
    )
