"""Read and write pages as WARC archives, deduplicating payloads with revisit records."""

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from minutetally.llm.batches import Batches, slice_batches
from minutetally.llm.frames import broadcast_if_small, workspace
from minutetally.llm.warc_format import (
    pack_record,
    parse_message,
    unpack_records,
    format_message,
)
from minutetally.storage import list_files, move, write_once

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
    }
)

_SUFFIX = ".warc.gz"
_RECORD_SCHEMA = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
_RECORD_ID_PATTERN = re.compile(r"<urn:page:(-?\d+):")
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7F]")
_PLACEHOLDER_URL = "about:invalid"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 5000,
    compression_level: int = 1,
) -> None:
    """Write one WARC record per page to a new directory.

    Uses the ``page_id``, ``url``, ``html`` and ``fetched_at`` columns and ignores any others. The
    payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: rows with the highest page ID, including ties, become ``response`` records and
    the others become ``revisit`` records. All remaining pages are written as responses.

    Null HTML is treated as empty, a null timestamp as the epoch, and a null ID as the lowest ID.
    Spaces and control characters in URLs are percent-encoded. The directory is committed
    atomically, even for empty input.
    """
    spark = pages.sparkSession
    payload = F.ifnull(F.col("html").cast("binary"), F.lit(b""))
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.zeroifnull(F.unix_micros("fetched_at")).alias("micros"),
    )
    captures = pages.select(capture, payload, F.sha1(payload)).toDF(
        "capture", "payload", "digest"
    )
    duplicates = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )

    def write_records(records: DataFrame, path: str) -> None:
        # Spark's text writer commits files safely on any file system. The line separator it
        # appends restores the trailing zero byte stripped from each record during serialization.
        lines = records.select(F.col("record").cast("string"))
        lines.write.option("maxRecordsPerFile", records_per_file).text(
            path, "none", lineSep="\0"
        )
        for name in list_files(spark, path):
            if name.endswith(".txt"):
                move(
                    spark,
                    f"{path}/{name}",
                    f"{path}/{name.removesuffix('.txt')}{_SUFFIX}",
                )

    with workspace(pages, "archives") as store:
        row_bytes = 128 + F.zeroifnull(F.octet_length("original.url"))
        joined = captures.join(
            broadcast_if_small(store(duplicates), row_bytes), "digest", "left"
        )
        records = joined.mapInArrow(
            partial(_serialize_captures, compression_level), "record BINARY"
        )
        if not write_once(spark, output_dir, partial(write_records, records)):
            raise FileExistsError(f"{output_dir} exists")


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``path`` and ``content`` of each archive. Each file is read fully into memory."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{_SUFFIX}")
    return reader.load(input_dir).select("path", "content")


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read responses and revisits as ``CAPTURE_SCHEMA`` plus ``payload`` (null for revisits)."""
    return read_archive_files(spark, input_dir).mapInArrow(
        _parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct pages from WARC records, resolving each revisit to its response's payload."""
    columns = [
        "page_id",
        "url",
        F.col("payload").cast("string").alias("html"),
        "fetched_at",
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    revisited = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    originals = revisited.select("payload_digest", "payload").distinct()
    resolved = revisits.join(originals, "payload_digest", "left")
    return responses.select(columns).union(resolved.select(columns))


def captures_by_archive(batches: Batches) -> Iterator[Iterator[dict]]:
    """Yield an iterator of captures, with payloads, for each row of ``read_archive_files``."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield _parse_captures(
                path.rpartition("/")[2], memoryview(content.as_buffer())
            )


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _capture_identifiers(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record ID (which embeds the page ID), target URI and date."""
    uri = _PLACEHOLDER_URL if capture["url"] is None else capture["url"]
    uri = _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), uri)
    seconds, micros = divmod(capture["micros"], 10**6)
    fetched_at = datetime.fromtimestamp(seconds, UTC).replace(
        microsecond=micros, tzinfo=None
    )
    date = f"{fetched_at.isoformat()}Z"
    page_id = "" if capture["page_id"] is None else capture["page_id"]
    hash_suffix = hashlib.sha1(f"{uri} {date} {digest}".encode()).hexdigest()[:16]
    return f"<urn:page:{page_id}:{hash_suffix}>", uri, date


def _build_record(
    level: int, capture: dict, original: dict | None, digest: str, payload: bytes
) -> bytes:
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        **dict(
            zip(
                ["WARC-Record-ID", "WARC-Target-URI", "WARC-Date"],
                _capture_identifiers(capture, digest),
            )
        ),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        reference_headers = [
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        ]
        headers.update(zip(reference_headers, _capture_identifiers(original, digest)))
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = format_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    return pack_record(headers, block, level)


def _serialize_captures(level: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "payload"):
        columns = (
            batch[name].to_pylist()
            for name in ("capture", "original", "digest", "payload")
        )
        yield pa.record_batch(
            {"record": [_build_record(level, *row)[:-1] for row in zip(*columns)]}
        )


def _parse_page_id(record_id: str) -> int | None:
    match = _RECORD_ID_PATTERN.match(record_id)
    return int(match[1]) if match else None


def _parse_captures(archive: str, content: memoryview) -> Iterator[dict]:
    for offset, size, headers, block in unpack_records(content):
        record_type = headers.get("warc-type")
        warc_digest = headers.get("warc-payload-digest", "")
        if record_type not in ("response", "revisit"):
            continue
        http_headers, payload = parse_message(block)
        if record_type == "response":
            digest = hashlib.sha1(payload).digest()
            length = len(payload)
            if warc_digest.startswith("sha1:") and warc_digest != _format_digest(
                digest
            ):
                raise ValueError(
                    f"the payload at offset {offset} of {archive} fails its digest"
                )
        else:
            digest = (
                base64.b32decode(warc_digest[5:])
                if warc_digest.startswith("sha1:")
                else None
            )
            payload = None
            length = http_headers.get("content-length")
        url = headers.get("warc-target-uri")
        yield {
            "page_id": _parse_page_id(headers["warc-record-id"]),
            "url": None if url == _PLACEHOLDER_URL else url,
            "fetched_at": datetime.fromisoformat(headers["warc-date"]),
            "record_type": record_type,
            "refers_to": _parse_page_id(headers.get("warc-refers-to", "")),
            "payload_bytes": length and int(length),
            "payload_digest": digest and digest.hex(),
            "archive": archive,
            "offset": offset,
            "size": size,
            "payload": payload,
        }


def _parse_archives(batches: Batches) -> Batches:
    for captures in captures_by_archive(batches):
        for chunk in batched(captures, 256):
            yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)
