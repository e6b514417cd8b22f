"""Read and write web pages as WARC archives, compressed per record with a shared dictionary.

One frame per record allows random access by offset. The dictionary recovers most of the lost
compression ratio, since markup and record headers repeat across pages.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.binary_files import FILE_BYTES, read_files, write_files
from reelmart.llm.documents import deduplicate_by_id, sanitize_text
from reelmart.llm.tasks import SLICE_SIZE, Columns, map_batches, map_slices, slices
from reelmart.llm.warc_format import (
    EMPTY_FRAME,
    EXTENSION,
    build_dictionary_frame,
    build_warcinfo_record,
    read_records,
    create_record_compressor,
    build_response_record,
    build_revisit_record,
    split_message,
)
from reelmart.operators.skew import join_lookup

RECORDS_SCHEMA = """
    file string, offset bigint, record_type string, page_id bigint, url string,
    refers_to bigint, payload_bytes bigint, payload_digest string, payload binary
"""

# A dictionary helps most at the start of a record, before back-references become available.
SAMPLED_PAYLOAD_BYTES = 8192


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    sample_pages: int = 2000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``.warc.zst`` files in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id gets the response record and the others get revisit records. The dictionary is trained on the
    records of at most ``sample_pages`` pages, and is omitted if the sample is too small.

    A null ``html`` becomes an empty payload, and long payloads are not truncated. A missing URL
    becomes ``urn:page:<id>``, and characters not allowed in a URI are percent-encoded. Null and
    duplicate ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty
    input produces a folder with no archives. ``captured_at`` defaults to the current time.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages = pages.select(
        F.col("page_id").cast("bigint"), sanitize_text("url").alias("url"), "html"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    captures = deduplicate_by_id(pages, "page_id", "html").select(
        "page_id", "url", payload
    )
    dictionary = _train_dictionary(captures, date, sample_pages, dictionary_bytes)

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row for batch in slices(batches, "payload") for row in batch.to_pylist()
        )
        records = (_build_capture_record(date, **row) for row in rows)
        return (
            [[content]]
            for content in _build_warc_files(
                records, date, dictionary, level, file_bytes
            )
        )

    files = map_batches(
        _with_originals(captures, min_revisit_bytes), build_files, "content binary"
    )
    write_files(files, folder, EXTENSION, EMPTY_FRAME)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's response and revisit records into a DataFrame with ``RECORDS_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) describe the full payload. For a revisit
    record, ``payload`` is null and ``refers_to`` is the id of the page that stores it. A corrupt
    file fails the job.
    """

    def parse_archives(batch: pa.RecordBatch) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for file, content in zip(
            batch["file"].to_pylist(), batch["content"].to_pylist()
        ):
            for offset, fields, block in read_records(content):
                if fields["warc-type"] in ("response", "revisit"):
                    rows.append((file, offset, *_parse_capture(fields, block)))
                    buffered_bytes += len(block)
                if buffered_bytes >= SLICE_SIZE:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    return map_slices(
        read_files(spark, folder, EXTENSION), parse_archives, RECORDS_SCHEMA, "content"
    )


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page for each duplicate payload of at least ``min_revisit_bytes``."""
    # Use SHA-256 as the join key: the records' SHA-1 digest is vulnerable to collision attacks.
    is_large = F.length("payload") >= min_revisit_bytes
    hashed_captures = captures.withColumn("key", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_captures.filter(is_large)
        .groupBy("key")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    return join_lookup(hashed_captures, originals.drop("pages"), "key", "left").drop(
        "key"
    )


def _train_dictionary(
    captures: DataFrame, date: str, sample_pages: int, size: int
) -> bytes:
    sample_hash = F.xxhash64("page_id")
    sample = (
        captures.filter(sample_hash % max(captures.count() // sample_pages, 1) == 0)
        .withColumn("payload", F.substring("payload", 1, SAMPLED_PAYLOAD_BYTES))
        .withColumn("url", F.substring("url", 1, SAMPLED_PAYLOAD_BYTES))
        .orderBy(sample_hash)
        .limit(sample_pages)
    )
    records = [
        _build_capture_record(date, **row) for row in sample.toArrow().to_pylist()
    ]
    # The dictionary is embedded in every file, so cap its size for small crawls.
    size = min(size, sum(map(len, records)) // 20)
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_capture_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    sha1 = hashlib.sha1(payload).digest()
    if original is None or original["page_id"] == page_id:
        return build_response_record(page_id, url, payload, sha1, date)
    size = len(payload)
    return build_revisit_record(
        page_id, url, size, sha1, date, original["page_id"], original["url"]
    )


def _build_warc_files(
    records: Iterable[bytes], date: str, dictionary: bytes, level: int, file_bytes: int
) -> Iterator[bytes]:
    """Pack records into files, one frame each, rolling over once a file reaches ``file_bytes``."""
    compress = create_record_compressor(dictionary, level).compress
    records = iter(records)
    for first in records:
        warcinfo = build_warcinfo_record(hashlib.sha1(first).hexdigest(), date)
        content = bytearray(
            build_dictionary_frame(dictionary) + compress(warcinfo) + compress(first)
        )
        while len(content) < file_bytes and (record := next(records, None)):
            content += compress(record)
        yield bytes(content)


def _parse_capture(fields: dict[str, str], block: bytes) -> tuple:
    """Parse a record into the ``RECORDS_SCHEMA`` columns from ``record_type`` onward."""
    record_type = fields["warc-type"]
    http_headers, payload = split_message(block)
    if record_type == "response":
        size = len(payload)
        sha1 = hashlib.sha1(payload).digest()
    else:
        size = _get_int_field(http_headers, "content-length")
        payload = None
        sha1 = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    page_id = _get_int_field(fields, "page-id")
    original_id = _get_int_field(fields, "refers-to-page-id")
    return (
        record_type,
        page_id,
        fields["warc-target-uri"],
        original_id,
        size,
        sha1.hex(),
        payload,
    )


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None
