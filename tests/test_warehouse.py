"""Tests for the warehouse full refresh, key validation and table layout."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from reelmart.operators import cleaning, star
from reelmart.operators.keys import KeyViolationError
from reelmart.plans.warehouse import Warehouse
from reelmart.queries import warehouse as queries
from reelmart.queries.sql import warehouse as sql
from reelmart.session import temporary_settings
from reelmart.windows import ReportWindow
from tests.helpers import (
    sort_rows,
    make_movies_df,
    get_physical_plan,
    make_ratings_df,
    staged_ratings,
    to_decimal_rating,
    to_sorted_tuples,
)

MOVIES = [
    (1, "  Harbor (1994) ", "A|B"),
    (2, "   ", None),
    (None, "No id", "A"),
    (3, None, "A"),
]

RATINGS = [
    (1, 2, 0.5, "1995-01-01"),
    (1, 1, 5.0, "1995-01-31T23:59:59"),
    (2, 1, 3.3, "1995-04-01"),
    (2, 1, 3.3, "1995-04-01"),
    (3, 99, 2.0, "1995-04-01"),
    (3, None, 2.0, "1995-04-01"),
    (4, 1, 0.4, "1995-01-01"),
    (4, 1, None, "1995-01-01"),
    (None, 1, 3.0, None),
]

EXPECTED_SUMMARY = [
    ("clean_movies", 2, 1, 2, 0),
    ("clean_ratings", 6, None, None, 0),
    ("dim_date", 3, 19950101, 19950401, 0),
    ("dim_movie", 2, 1, 2, 0),
    ("dim_user", 3, 1, 3, 0),
    ("fact_ratings", 6, 1, 6, 0),
]


def build_test_warehouse(spark, root_dir) -> Warehouse:
    warehouse = Warehouse(spark, str(root_dir))
    warehouse.refresh(make_movies_df(spark, MOVIES), staged_ratings(spark, RATINGS))
    return warehouse


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return build_test_warehouse(spark, tmp_path_factory.mktemp("warehouse"))


def test_full_refresh_is_idempotent(spark, built):
    warehouse = Warehouse(spark, built.root)
    summary_df = warehouse.refresh(
        make_movies_df(spark, MOVIES), staged_ratings(spark, RATINGS)
    )
    assert to_sorted_tuples(summary_df) == EXPECTED_SUMMARY
    assert [warehouse.tables()[name].count() for name, *_ in EXPECTED_SUMMARY] == [
        row[1] for row in EXPECTED_SUMMARY
    ]


def test_fact_table_with_duplicate_ids_is_not_published(spark, tmp_path, monkeypatch):
    original_fn = star.fact_rows
    monkeypatch.setattr(
        star, "fact_rows", lambda df: original_fn(df).replace(2, 1, "rating_id")
    )
    with pytest.raises(KeyViolationError, match="rating_id is 1 in 2 rows"):
        build_test_warehouse(spark, tmp_path)
    assert not Warehouse(spark, str(tmp_path)).published()


@pytest.mark.parametrize(
    "movie, rating, violation",
    [
        ([MOVIES[0]], [], ("clean_movies", "movie_id", "repeated", "1", 2)),
        ([], [(None, 1, 3.0, 0)], ("dim_user", "user_id", "null", None, 1)),
    ],
)
def test_strict_refresh_aborts_on_key_violation(spark, built, movie, rating, violation):
    files_before = {name: df.inputFiles() for name, df in built.tables().items()}
    with pytest.raises(KeyViolationError, match=violation[1]):
        built.refresh(
            make_movies_df(spark, MOVIES + movie),
            staged_ratings(spark, RATINGS + rating),
        )
    assert {
        name: df.inputFiles() for name, df in built.tables().items()
    } == files_before
    assert to_sorted_tuples(built.key_violations.read()) == [violation]


def test_report_window_prunes_month_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.refresh_fact(make_ratings_df(spark, RATINGS))
    april_files = list(tmp_path.glob("fact/**/year_month=1995-04/*.parquet"))
    for file in april_files:
        file.write_bytes(b"damaged on purpose: reading this file would fail")
    first_quarter = ReportWindow(date(1995, 1, 1), date(1995, 4, 1))
    assert april_files and warehouse.ratings([first_quarter]).count() == 2


def test_first_month_does_not_scan_data_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.refresh_fact(make_ratings_df(spark, []))
    assert warehouse.first_month() is None
    warehouse.refresh_fact(make_ratings_df(spark, RATINGS))
    for file in tmp_path.glob("fact/**/*.parquet"):
        file.write_bytes(b"damaged on purpose: reading this file would fail")
    assert warehouse.first_month() == ReportWindow.month("1995-01")


def test_refresh_summary_includes_empty_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    summary_df = warehouse.refresh(make_movies_df(spark, []), staged_ratings(spark, []))
    assert to_sorted_tuples(summary_df) == [
        (name, 0, None, None, 0) for name, *_ in EXPECTED_SUMMARY
    ]


def test_fact_files_are_sorted_by_movie_id_for_predicate_pushdown(built):
    for path in built.fact_ratings.read().inputFiles():
        arrow_table = pq.ParquetFile(path.removeprefix("file:")).read()
        movie_ids = [(movie_id,) for movie_id in arrow_table["movie_id"].to_pylist()]
        assert movie_ids == sort_rows(movie_ids)
    assert "EqualTo(movie_id,1)" in get_physical_plan(
        built.fact_ratings.fetch(movie_id=1)
    )


def test_surrogate_keys_are_assigned_without_shuffling_ratings(built):
    plan = get_physical_plan(star.fact_rows(built.clean_ratings.read()))
    assert "Exchange" not in plan.partition("FileScan")[0]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_reporting_master_matches_with_and_without_broadcast(
    spark, built, tmp_path, threshold
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        warehouse = Warehouse(spark, str(tmp_path))
        warehouse.refresh_reporting_master(built.fact_ratings.read(), built.movies())
    assert to_sorted_tuples(
        warehouse.reporting_master.read().select("year_month", "title", "release_year")
    ) == [
        ("1995-01", "", None),
        ("1995-01", "Harbor (1994)", 1994),
        *[("1995-04", "Harbor (1994)", 1994)] * 2,
    ]


def test_dim_movie_keeps_min_row_per_id_and_quarantines_duplicates(spark, tmp_path):
    rows = [
        (1, "b", None),
        (1, " a", "X"),
        (1, "a ", None),
        (1, "a", None),
        (2, "a", ""),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    dim_movie_df = warehouse.refresh_dim_movie(make_movies_df(spark, rows))
    assert to_sorted_tuples(dim_movie_df) == [(1, "a", None), (2, "a", "")]
    assert to_sorted_tuples(cleaning.clean_movies(dim_movie_df)) == to_sorted_tuples(
        dim_movie_df
    )
    expected_duplicates = [(1, "a", None, 1), (1, "a", "X", 1), (1, "b", None, 1)]
    assert to_sorted_tuples(warehouse.set_aside_movies.read()) == expected_duplicates


def test_ratings_with_null_user_id_are_recorded(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    dim_user_df = warehouse.refresh_dim_user(
        make_ratings_df(spark, [(1, None, 3.0, 5), (None, 2, 3.0, 5)])
    )
    assert to_sorted_tuples(dim_user_df) == [(1,)]
    assert to_sorted_tuples(warehouse.ratings_without_user.read()) == [
        (None, 2, to_decimal_rating(3.0), 5)
    ]


@pytest.mark.parametrize("query", [queries.surrogate_key, queries.fact_ratings])
def test_fact_table_has_all_clean_ratings_with_sequential_ids(
    spark, odd_dir, odd_sql, query
):
    fact_rows = to_sorted_tuples(query(spark, odd_dir))
    clean_rows = to_sorted_tuples(odd_sql.sql(sql.CLEAN_RATINGS).to_arrow_table())
    assert [row[0] for row in fact_rows] == list(range(1, len(clean_rows) + 1))
    assert sort_rows(row[1:] for row in fact_rows) == clean_rows


@pytest.mark.parametrize(
    "query", [queries.reporting_master, queries.build_reporting_master]
)
def test_reporting_master_matches_fact_movie_join(spark, odd, odd_sql, query):
    master = query(spark, odd.folder).toArrow()
    expected = odd_sql.sql(sql.JOIN_FACT_MOVIE).to_arrow_table()
    assert to_sorted_tuples(master.select(expected.column_names)) == to_sorted_tuples(
        expected
    )
    ids = master["rating_id"].to_pylist()
    assert (
        len(set(ids)) == len(ids)
        and 1 <= min(ids)
        and max(ids) <= odd.ratings().count()
    )
    for title, year in set(to_sorted_tuples(master.select(["title", "release_year"]))):
        year_match = re.search(r"\((\d{4})\)\Z", title)
        assert year == (int(year_match[1]) if year_match else None)
