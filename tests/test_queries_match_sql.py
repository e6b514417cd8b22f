"""Tests that queries expressible in SQL match their reference SQL on edge-case sample data."""

import importlib
import pkgutil

import pytest

from reelmart import queries
from reelmart.operators import skew
from reelmart.queries import sql
from tests.helpers import assert_same_rows, to_sorted_tuples

QUERIES = queries.discover_queries()

STATEMENTS = {
    name.lower(): statement
    for module_info in pkgutil.iter_modules(sql.__path__)
    if module_info.name != "shared"
    for name, statement in vars(
        importlib.import_module(f"{sql.__name__}.{module_info.name}")
    ).items()
    if name.isupper() and not name.startswith("_")
}


@pytest.mark.parametrize("name", ["join_fact_movie", "orphan_ratings"])
def test_results_do_not_depend_on_broadcasts(
    spark, odd_dir, odd_sql, no_broadcast, name
):
    expected = odd_sql.sql(STATEMENTS[name]).to_arrow_table()
    assert to_sorted_tuples(QUERIES[name](spark, odd_dir)) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "name", ["also_liked_recommendations", "next_movie_transitions"]
)
def test_results_do_not_depend_on_hot_key_threshold(
    spark, odd_dir, odd_sql, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 15)
    expected = odd_sql.sql(STATEMENTS[name]).to_arrow_table()
    assert_same_rows(
        to_sorted_tuples(QUERIES[name](spark, odd_dir)), to_sorted_tuples(expected)
    )


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in QUERIES.values())
