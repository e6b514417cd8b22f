"""WARC 1.1 records, and the ``.warc.zst`` layout of the IIPC's Zstandard proposal."""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import zstandard

EXTENSION = ".warc.zst"

_FRAME_HEADER = "<II"
_FRAME_HEADER_BYTES = 8
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_READ_CHUNK_BYTES = 1 << 14

# An empty skippable frame, ignored by all Zstandard readers.
EMPTY_FRAME = struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, 0)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
_BLANK_LINE = b"\r\n\r\n"


def build_response_record(
    page_id: int, url: str | None, payload: bytes, sha1: bytes, date: str
) -> bytes:
    fields = _build_capture_fields("response", page_id, url, sha1, date)
    return _serialize_record(fields, _build_http_header(len(payload)) + payload)


def build_revisit_record(
    page_id: int,
    url: str | None,
    payload_size: int,
    sha1: bytes,
    date: str,
    original_id: int,
    original_url: str | None,
) -> bytes:
    """Build a revisit record for a payload of ``payload_size`` bytes stored with another page."""
    fields = _build_capture_fields("revisit", page_id, url, sha1, date) | {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(f"page {original_id} {sha1.hex()} {date}"),
        "WARC-Refers-To-Target-URI": _make_target_uri(original_id, original_url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_id,
    }
    return _serialize_record(fields, _build_http_header(payload_size))


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build an archive's leading warcinfo record. ``name`` must uniquely identify the archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"archive {name} {date}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: reelmart\r\nformat: WARC File Format 1.1\r\n"
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into headers, keyed by lowercase name, and a body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode("utf-8", "replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading skippable frame, or return empty bytes if there is no dictionary."""
    if not dictionary:
        return b""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)


def read_records(
    content: bytes, start: int = 0
) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield ``(offset, fields, block)`` for each record in a file, from byte offset ``start``.

    Each record must be a single frame. A truncated or corrupt file raises an error.
    """
    view = memoryview(content)
    decompressor = _create_decompressor(content)
    position = start
    while position < len(view):
        magic, size = struct.unpack_from(_FRAME_HEADER, view, position)
        if magic & ~0xF == _SKIPPABLE_MAGIC:
            position += _FRAME_HEADER_BYTES + size
            continue
        offset = position
        frame = decompressor.decompressobj()
        parts = []
        while not frame.eof and position < len(view):
            chunk = view[position : position + _READ_CHUNK_BYTES]
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        if not frame.eof:
            raise ValueError(f"the archive ends inside the record at {offset}")
        fields, body = split_message(b"".join(parts))
        yield offset, fields, body[: int(fields["content-length"])]
    if position > len(view):
        raise ValueError("the archive ends inside a skippable frame")


def _create_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    magic, size = struct.unpack_from(_FRAME_HEADER, content)
    if magic != _DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    dictionary = content[_FRAME_HEADER_BYTES : _FRAME_HEADER_BYTES + size]
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _build_capture_fields(
    record_type: str, page_id: int, url: str | None, sha1: bytes, date: str
) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(f"page {page_id} {sha1.hex()} {date}"),
        "WARC-Date": date,
        "WARC-Target-URI": _make_target_uri(page_id, url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


def _build_http_header(size: int) -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {size}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _make_record_id(name: str) -> str:
    """Return a deterministic id that task retries and revisits can recompute without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _make_target_uri(page_id: int, url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARACTERS) if url else f"urn:page:{page_id}"
