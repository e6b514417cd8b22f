"""Archives conform to the WARC and Zstandard formats and round-trip every page."""

import hashlib
import io
import random
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from reelmart.llm.warc import read_archives, write_archives
from reelmart.llm.warc_format import read_records
from reelmart.session import create_local_df
from tests.helpers import to_sorted_tuples
from tests.llm.corpora import random_words, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"

RNG = random.Random(3)
BOILERPLATE = " ".join(random_words(RNG, 150))

# Synthetic pages. Page 9 mimics a WARC record, and the URL of page 10 attempts header injection.
HTML = {
    page_id: f"<html>{BOILERPLATE}<p>{' '.join(random_words(RNG, 20))}"
    for page_id in range(100, 400)
}
HTML |= {
    1: None,
    2: "",
    3: "é" * 500,
    4: "é" * 500,
    5: "é" * 500,
    6: "x" * 999,
    7: "x" * 999,
}
HTML |= {
    8: "long " * 700_000,
    9: "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    10: "<p>",
}
URLS = {1: None, 10: "http://example.org/ä b\r\nWARC-Type: revisit"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (page_id, URLS.get(page_id, f"http://example.org/{page_id}"), html)
        for page_id, html in HTML.items()
    ]
    pages_df = create_local_df(
        spark, [*rows, rows[0], (None, "http://example.org", "<p>")], PAGES_SCHEMA
    )
    path = tmp_path_factory.mktemp("warc") / "crawl"
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    write_archives(
        with_conflicting_columns(pages_df).coalesce(2),
        str(path),
        captured_at,
        file_bytes=50_000,
    )
    return path


def test_pages_round_trip_and_large_duplicates_reference_last_copy(spark, folder):
    expected = []
    for page_id, html in sorted(HTML.items()):
        payload = (html or "").encode()
        size_and_digest = len(payload), hashlib.sha1(payload).hexdigest()
        if page_id in (3, 4):
            expected.append((page_id, "revisit", 5, *size_and_digest, None))
        else:
            expected.append((page_id, "response", None, *size_and_digest, payload))
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert (
        to_sorted_tuples(read_archives(spark, str(folder)).select(columns)) == expected
    )


def test_records_support_random_access_by_offset(spark, folder):
    headers = {}
    for row in (
        read_archives(spark, str(folder))
        .filter("page_id < 11")
        .drop("payload")
        .collect()
    ):
        _, headers[row.page_id], _ = next(
            read_records((folder / row.file).read_bytes(), row.offset)
        )
    assert (
        headers[3]["warc-refers-to"]
        == headers[5]["warc-record-id"]
        != headers[3]["warc-record-id"]
    )
    assert headers[3]["warc-refers-to-target-uri"] == "http://example.org/5"
    assert headers[1]["warc-target-uri"] == "urn:page:1"
    assert headers[10]["warc-target-uri"].startswith(
        "http://example.org/%C3%A4%20b%0D%0A"
    )
    assert headers[10]["warc-date"] == "2024-05-06T07:08:09Z"


def test_standard_zstd_reader_decompresses_with_embedded_dictionary(folder):
    files = [path.read_bytes() for path in folder.glob("*.warc.zst")]
    assert len(files) > 2
    bytes_with_dict = bytes_without_dict = 0
    for content in files:
        magic, dict_size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader
        text = reader(io.BytesIO(content), read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") and text.endswith(
            b"\r\n\r\n"
        )
        bytes_with_dict += len(content) - dict_size
        bytes_without_dict += sum(
            len(zstandard.compress(block)) for *_, block in read_records(content)
        )
    assert bytes_with_dict < bytes_without_dict / 2


def test_truncated_file_raises_error(folder):
    content = next(folder.glob("*.warc.zst")).read_bytes()
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(content[:-20]))


@pytest.mark.parametrize("rows", [[], [(1, "http://example.org", "<p>")]])
def test_writes_without_dictionary_when_too_few_pages(spark, tmp_path, rows):
    write_archives(create_local_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "crawl"))
    records_df = read_archives(spark, str(tmp_path / "crawl"))
    assert (
        to_sorted_tuples(records_df.selectExpr("page_id", "url", "string(payload)"))
        == rows
    )
