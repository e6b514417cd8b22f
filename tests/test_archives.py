"""Test ZIP archive extraction and ingestion. The corrupt archives are synthetic test data."""

import io
import re
import zipfile

import pytest

from reelmart.plans.ingestion import ArchiveWarehouse, DeliveryError, ingest_delivery
from reelmart.plans.staging import StagingArea
from reelmart.plans.warehouse import Warehouse
from reelmart.session import create_local_df, temporary_settings
from reelmart.sources import archives
from reelmart.sources.archives import read_archives, unpack
from reelmart.sources.tables import PendingWrite
from tests.helpers import (
    Stop,
    to_decimal_rating,
    fail_on_nth_call,
    to_sorted_tuples,
    make_zip_bytes,
)

MOVIES_CSV = "movieId,title,genres\n1,A (1990),X\n2,B,\n,No id,X\n"
RATINGS_CSV = "h\n1,1,4.0,0\n1,1,4.0,0\n2,99,0.45,86400\n3,1,5.05,0\n,1,,0\n"


def make_archives_df(spark, contents):
    return create_local_df(
        spark, list(enumerate(contents)), "archive_id bigint, zip_bytes binary"
    )


def export(movies=MOVIES_CSV, ratings=RATINGS_CSV):
    return make_zip_bytes({"x/movies.csv": movies, "x/ratings.csv": ratings})


def test_unpack_filters_members_by_suffix_and_keeps_first_per_basename(spark):
    members = {
        "old/ratings.csv": "first\r\n\r\nlast",
        "ratings.csv": "second",
        "x/featured_movies.csv": "é\n",
        "x/MOVIES.CSV": "no",
        "x/tags.csv": "no",
        "x/movies.csv": "",
    }
    assert to_sorted_tuples(
        unpack(make_archives_df(spark, [make_zip_bytes(members)])).lines()
    ) == [
        (0, "featured_movies.csv", 1, "é"),
        (0, "ratings.csv", 1, "first"),
        (0, "ratings.csv", 2, ""),
        (0, "ratings.csv", 3, "last"),
    ]


def test_unpack_splits_large_member_into_blocks(spark):
    lines = ["é" * (i % 7) for i in range(500)]
    archive = make_zip_bytes({"ratings.csv": "".join(f"{line}\r\n" for line in lines)})
    unpacked = unpack(make_archives_df(spark, [archive]), block_bytes=51)
    assert unpacked.blocks.count() > 50
    assert [row[2:] for row in to_sorted_tuples(unpacked.lines())] == list(
        enumerate(lines, 1)
    )


def test_corrupt_archives_are_reported_and_yield_no_lines(spark, tmp_path):
    valid_zip = make_zip_bytes(
        {"movies.csv": MOVIES_CSV, "ratings.csv": RATINGS_CSV}, zipfile.ZIP_STORED
    )
    contents = [
        b"",
        b"not a zip",
        valid_zip[:-30],
        valid_zip.replace(b"86400", b"86401"),
        valid_zip,
    ]
    staging = StagingArea(spark, str(tmp_path))
    for _ in range(2):
        staging.extract_archives(make_archives_df(spark, contents))
    assert to_sorted_tuples(
        staging.archive_members.read().groupBy("archive_id").count()
    ) == [(4, 10)]
    assert [row[0] for row in to_sorted_tuples(staging.unreadable_archives.read())] == [
        0,
        1,
        2,
        3,
    ]


def test_ingestion_isolates_failures_per_archive(
    spark, tmp_path, monkeypatch, many_partitions
):
    invalid_archives = {
        "unreadable": export()[:40],
        "missing_member": make_zip_bytes(
            {"featured_movies.csv": MOVIES_CSV, "ratings.csv": "h\nbad"}
        ),
        "malformed_rating": export(MOVIES_CSV + "1,A (1990),X\n", RATINGS_CSV + "\n"),
        "repeated_movie_id": export(
            MOVIES_CSV + "1,A (1990),X\n", RATINGS_CSV + ",1,3.0,0\n"
        ),
        "null_user_id": export(MOVIES_CSV + "1,,X\n", RATINGS_CSV + ",1,3.0,0\n"),
    }
    archives_df = make_archives_df(
        spark, [export(), export(), export("", "h"), *invalid_archives.values()]
    )
    warehouse = ArchiveWarehouse(spark, str(tmp_path))
    fail_on_nth_call(monkeypatch, PendingWrite, "publish", call=7)
    with pytest.raises(Stop):
        warehouse.ingest(archives_df)
    warehouse.ingest(archives_df)

    assert to_sorted_tuples(warehouse.summary()) == [
        (0, "loaded", 2, 2, 2, 3, to_decimal_rating(8.5)),
        (1, "loaded", 2, 2, 2, 3, to_decimal_rating(8.5)),
        (2, "loaded", 0, 0, 0, 0, to_decimal_rating(0)),
        *(
            (archive_id, status, *[None] * 5)
            for archive_id, status in enumerate(invalid_archives, 3)
        ),
    ]
    ids_df = warehouse.fact_ratings.read().select("archive_id", "rating_id")
    assert to_sorted_tuples(ids_df) == [
        (archive_id, rating_id) for archive_id in (0, 1) for rating_id in (1, 2, 3)
    ]
    for dimension in (warehouse.dim_movie, warehouse.dim_user, warehouse.dim_date):
        assert to_sorted_tuples(dimension.read().select("archive_id").distinct()) == [
            (0,),
            (1,),
        ]


def test_invalid_delivery_leaves_warehouse_unchanged(spark, tmp_path):
    warehouse_root = str(tmp_path / "warehouse")
    delivery_path = tmp_path / "export.zip"
    delivery_path.write_bytes(export())
    ingest_delivery(spark, str(delivery_path), warehouse_root)
    error_cases = {
        "unreadable": b"not a zip",
        "no ratings.csv": make_zip_bytes({"movies.csv": MOVIES_CSV}),
        "bad rating in line 7": export(ratings=RATINGS_CSV + "1,1,10.0,0\n"),
    }
    for message, content in error_cases.items():
        delivery_path.write_bytes(content)
        with pytest.raises(DeliveryError, match=message):
            ingest_delivery(spark, str(delivery_path), warehouse_root)
    assert Warehouse(spark, warehouse_root).ratings().count() == 3


def test_large_archives_are_streamed_from_their_path(spark, tmp_path, monkeypatch):
    lines = [str(i) for i in range(5000)]
    large_zip = make_zip_bytes({"x/ratings.csv": "\n".join(lines)}, zipfile.ZIP_STORED)
    # The third archive is intentionally truncated.
    files = {
        "a 100%.zip": large_zip,
        "b.zip": make_zip_bytes({"movies.csv": "m"}),
        "c.zip": large_zip[:-40],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr("reelmart.sources.archives.MAX_LOADED_MOUNTED_BYTES", 1000)
    with temporary_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        unpacked = unpack(read_archives(spark, str(tmp_path)))
    assert [line for *_, line in to_sorted_tuples(unpacked.lines())] == [*lines, "m"]
    assert [path[-5:] for path, _ in to_sorted_tuples(unpacked.unreadable())] == [
        "c.zip"
    ]


def test_zero_byte_part_fails_delivery(spark, tmp_path):
    parts_dir = tmp_path / "the parts"
    parts_dir.mkdir()
    (parts_dir / "1 é+%20.zip").write_bytes(export())
    (parts_dir / "2 é+%20.zip").write_bytes(b"")
    assert read_archives(spark, str(parts_dir)).count() == 2
    with pytest.raises(DeliveryError, match="2 .* is unreadable"):
        ingest_delivery(spark, str(parts_dir), str(tmp_path / "warehouse"))


@pytest.mark.parametrize("good_reads", [0, 3, 8])
def test_storage_error_is_not_reported_as_corrupt_archive(good_reads):
    read_counter = iter(range(100))

    class FlakyStream(io.BytesIO):
        def read(self, size=-1):
            if next(read_counter) == good_reads:
                raise ConnectionResetError
            return super().read(size)

    with pytest.raises(archives.StorageError):
        list(
            archives._read_archive_rows(
                archives._ArchiveReader(FlakyStream(export())), (".csv",), 100
            )
        )
