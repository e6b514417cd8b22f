"""Tests that physical plans scale to large datasets."""

from datetime import date

import pytest

from reelmart import queries
from reelmart.operators.periods import aggregate_movie_window_totals
from reelmart.plans import sql_reports
from reelmart.sources.datasets import SourceWithFeed
from reelmart.windows import ReportWindow
from tests.helpers import to_epoch_seconds, get_physical_plan

QUERIES = queries.discover_queries()

RANKINGS = [
    "top_10_movies_by_avg_rating",
    "least_10_movies_by_avg_rating",
    "top_5_genres_by_ratings",
    "least_5_genres_by_ratings",
]

ANALYSES = [
    "genre_trends",
    "user_engagement",
    "calendar_rollup",
    "cohort_retention",
    "movie_rating_spread",
    "movie_rating_timeline",
    "popularity_concentration",
    "rating_sessions",
    "reconcile_layers",
    "top_movies_per_genre",
    "user_profiles",
]


@pytest.mark.parametrize("name", RANKINGS)
def test_ranking_pushes_down_time_filter_and_prunes_columns(
    spark, odd_dir, capsys, name
):
    QUERIES[name](spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        f"GreaterThanOrEqual(rating_timestamp,{to_epoch_seconds('2023-01-01')})" in plan
    )
    assert f"LessThan(rating_timestamp,{to_epoch_seconds('2024-01-01')})" in plan
    assert "user_id" not in plan


@pytest.mark.parametrize("name", [*RANKINGS, "genre_trends", "reconcile_layers"])
def test_ratings_are_partially_aggregated_before_first_shuffle(
    spark, odd_dir, no_broadcast, name
):
    nodes = get_physical_plan(QUERIES[name](spark, odd_dir)).splitlines()
    (scan_index,) = [
        i for i, node in enumerate(nodes) if "FileScan" in node and "rating#" in node
    ]
    downstream_node = next(
        node
        for node in reversed(nodes[:scan_index])
        if "Exchange" in node or "Aggregate" in node
    )
    assert "partial_count" in downstream_node


@pytest.mark.parametrize("name", RANKINGS + ANALYSES)
def test_plan_avoids_single_partition_and_forced_broadcast(
    spark, odd_dir, no_broadcast, name
):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    for forbidden_operator in (
        "SinglePartition",
        "Broadcast",
        "Cartesian",
        "Python",
        "Arrow",
    ):
        assert forbidden_operator not in plan


def test_named_report_pushes_down_time_filter(spark, odd_dir, monkeypatch, capsys):
    original_write = sql_reports.write_report

    def explain_and_write(df, path):
        df.explain("formatted")
        return original_write(df, path)

    monkeypatch.setattr(sql_reports, "write_report", explain_and_write)
    QUERIES["custom_named_reports"](spark, odd_dir)
    assert (
        capsys.readouterr().out.count(
            f"LessThan(rating_timestamp,{to_epoch_seconds('2024-01-01')})"
        )
        == 2
    )


def test_restated_month_filter_is_pushed_down_to_feed_scan(odd, capsys):
    events_df = SourceWithFeed(odd, odd.table("rating_feed")).pending(
        [ReportWindow.month("2023-03")]
    )
    events_df.explain("formatted")
    assert (
        f"LessThan(rating_timestamp,{to_epoch_seconds('2023-04-01')})"
        in capsys.readouterr().out
    )


def test_very_long_window_does_not_broadcast_date_lookup(odd, no_broadcast):
    windows = [ReportWindow(date.min, date.max), ReportWindow.month("2023-03")]
    assert "Broadcast" not in get_physical_plan(
        aggregate_movie_window_totals(odd.ratings(), windows)
    )
