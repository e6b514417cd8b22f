"""Tests for querying the warehouse with SQL through catalog views."""

import pytest

from reelmart.plans.incremental import append_ratings
from reelmart.plans.maintenance import compact_partitions
from reelmart.plans.sql_views import register_views
from reelmart.plans.warehouse import Warehouse
from reelmart.sources.tables import Load
from tests.helpers import (
    make_movies_df,
    get_physical_plan,
    make_ratings_df,
    staged_ratings,
    to_sorted_tuples,
)

RATINGS_BY_TITLE_SQL = """
    SELECT title, year_month, count(*) FROM site_fact.fact_ratings
    JOIN site_dim.dim_movie USING (movie_id) GROUP BY ALL
"""


@pytest.fixture
def warehouse(spark, tmp_path):
    yield Warehouse(spark, str(tmp_path / "it's [a] `house`"))
    for layer in ("clean", "dim", "fact"):
        spark.sql(f"DROP DATABASE IF EXISTS site_{layer} CASCADE")


def test_views_pin_table_version_until_reregistered(spark, warehouse):
    movies_df = make_movies_df(spark, [(1, "a", "X")])
    warehouse.refresh(movies_df, staged_ratings(spark, [(1, 1, 3.0, "2024-01-05")]))
    assert len(register_views(warehouse, "site_")) == 6
    append_ratings(
        warehouse,
        make_ratings_df(spark, [(2, 1, 3.0, "2024-02-05")] * 2),
        Load("2024-02"),
    )
    assert to_sorted_tuples(spark.sql(RATINGS_BY_TITLE_SQL)) == [("a", "2024-01", 1)]

    register_views(warehouse, "site_")
    assert to_sorted_tuples(spark.sql(RATINGS_BY_TITLE_SQL)) == [
        ("a", "2024-01", 1),
        ("a", "2024-02", 2),
    ]
    february_df = spark.sql(
        "SELECT * FROM site_fact.fact_ratings WHERE year_month = '2024-02'"
    )
    assert "PartitionFilters: [isnotnull(year_month" in get_physical_plan(february_df)

    spark.sql("DROP DATABASE site_fact CASCADE")
    assert warehouse.ratings().count() == 3


def test_view_excludes_superseded_partitions(spark, warehouse):
    initial_rows = [(1, 1, 3.0, "2024-01-05"), (1, 1, 3.0, "2024-02-05")]
    warehouse.refresh_fact(make_ratings_df(spark, initial_rows))
    append_ratings(
        warehouse, make_ratings_df(spark, [(2, 1, 3.0, "2024-02-05")]), Load("2024-02")
    )
    assert compact_partitions(warehouse.fact_ratings)
    register_views(warehouse, "site_")
    assert to_sorted_tuples(
        spark.table("site_fact.fact_ratings").select("rating_id")
    ) == [(1,), (2,), (3,)]


def test_empty_table_view_preserves_schema(spark, warehouse):
    warehouse.refresh_fact(make_ratings_df(spark, []))
    assert register_views(warehouse, "site_") == ["site_fact.fact_ratings"]
    view_df = spark.table("site_fact.fact_ratings")
    assert view_df.isEmpty() and view_df.dtypes == warehouse.fact_ratings.read().dtypes
