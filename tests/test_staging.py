"""Tests for loading CSV files into staging. The malformed lines are synthetic."""

import csv
import gzip

import pytest

from reelmart.operators.cleaning import rename_columns
from reelmart.plans.staging import StagingArea
from reelmart.session import temporary_settings
from reelmart.sources.text_lines import UnclosedQuoteError, read_lines, read_records
from tests.helpers import make_lines_df, to_decimal_rating, to_sorted_tuples

BAD_LINES = {
    "": "field_count",
    "1,2,3": "field_count",
    "1,2,3,5,4": "field_count",
    '1,"2,3,4': "field_count",
    "guest,x,x,x": "user_id",
    "1,2.0,3,4": "movie_id",
    '1,2,"3,5",4': "rating",
    "1,2,9.95,4": "rating",
    "1,2,NaN,4": "rating",
    "1,2,3,2024-02-11": "rating_timestamp",
}

RATING_FILES = {
    1: ["9,9,5.0,9", "1,2,0.45,3", '" 1 ","",,', "1,2,0.45,3"],
    2: ["header", "7,7,0.0,7", *BAD_LINES],
    3: ["nothing but a header"],
}


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, str(tmp_path / "staging"))


def test_movie_columns_are_resolved_by_header_name_per_file(spark, staging):
    bom_header = "\N{BYTE ORDER MARK}movieId,title,genres"
    files = {
        1: [bom_header, '1," Say ""Café"", Go ",A|B', "", "2,NA", 'x,"",\\,more'],
        2: ['"genres",shelf,movie_id,Title', "C,S1,1,ignored", "C,S1,1,ignored"],
    }
    for _ in range(2):
        staging.load_movies(make_lines_df(spark, files))
    assert to_sorted_tuples(staging.movies.read()) == [
        (1, None, None, "\\"),
        (1, 1, ' Say "Café", Go ', "A|B"),
        (1, 2, "NA", None),
        (2, 1, None, "C"),
        (2, 1, None, "C"),
    ]


def test_malformed_line_fails_only_its_own_file(spark, staging):
    for _ in range(2):
        staging.load_ratings(make_lines_df(spark, RATING_FILES))
    duplicate_row = (1, 1, 2, to_decimal_rating(0.5), 3)
    assert to_sorted_tuples(staging.ratings.read()) == [
        (1, 1, None, None, None),
        duplicate_row,
        duplicate_row,
    ]
    assert to_sorted_tuples(staging.failed_files.read()) == [
        (2, len(BAD_LINES), 3, "field_count")
    ]


def test_lenient_load_stages_valid_lines_and_quarantines_malformed_lines(
    spark, staging
):
    for _ in range(2):
        staging.load_ratings_leniently(make_lines_df(spark, RATING_FILES))
    expected = [
        (2, line_no, line, BAD_LINES[line]) for line_no, line in enumerate(BAD_LINES, 3)
    ]
    assert to_sorted_tuples(staging.quarantine.read()) == expected
    assert staging.ratings.read().count() == 4


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" * (line_no % 3) for line_no in range(1, 3000)]
    (tmp_path / "long.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "short.csv").write_bytes("é\r\n\r\na\rb".encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = to_sorted_tuples(read_lines(spark, str(tmp_path)))
    files = {
        "long.csv": lines,
        "packed.csv.gz": ["x", "y"],
        "short.csv": ["é", "", "a\rb"],
    }
    assert [
        (path.rpartition("/")[2], line_no, line) for path, line_no, line in rows
    ] == [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]


def test_source_columns_are_renamed_to_staging_names(spark):
    source_df = spark.range(1).selectExpr("id AS movieId", "id AS title")
    assert rename_columns(source_df).columns == ["movie_id", "title"]


def test_multiline_quoted_fields_are_preserved_across_file_splits(spark, tmp_path):
    titles = ["Two\nLines (1999)", 'A ""\r\n\n"b",\n1,x,y', "plain", "\n", "ends\r"]
    rows = [
        (movie_id, titles[movie_id % 5], titles[movie_id % 3]) for movie_id in range(60)
    ]
    with open(tmp_path / "movies.csv", "w", newline="") as file:
        csv.writer(file).writerows([("movieId", "title", "genres"), *rows])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        records_df = read_records(spark, str(tmp_path / "movies.csv"))
    staged_df = StagingArea(spark, str(tmp_path / "staging")).load_movies(records_df)
    assert to_sorted_tuples(staged_df.drop("file_id")) == rows


def test_file_with_unclosed_quote_is_rejected(spark, tmp_path):
    (tmp_path / "movies.csv").write_text('movieId,title\n1,"a\nb"\n2,"cut off\n3,c\n')
    with pytest.raises(UnclosedQuoteError, match="line 4"):
        read_records(spark, str(tmp_path))
