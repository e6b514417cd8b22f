"""Test that incremental merges are idempotent and safe to retry after a failure."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.plans import incremental
from reelmart.plans.catalogue import MovieHistory, validate_and_load_snapshots
from reelmart.plans.warehouse import Warehouse
from reelmart.session import create_local_df
from reelmart.sources.tables import Load, Table
from tests.helpers import (
    Stop,
    make_movies_df,
    make_ratings_df,
    staged_ratings,
    to_decimal_rating,
    fail_on_nth_call,
    to_sorted_tuples,
    unreadable,
)

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))


def test_append_to_existing_warehouse_is_idempotent(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))
    initial_rows = [(1, 1, 3.0, "2024-01-01"), (2, 1, 3.0, "2024-01-01")]
    warehouse.refresh(make_movies_df(spark, []), staged_ratings(spark, initial_rows))
    facts_before = to_sorted_tuples(warehouse.fact_ratings.read())
    late_rows = [(3, 1, 3.0, "2023-05-05"), (None, 1, 3.0, "2023-05-05")]
    incoming_df = make_ratings_df(spark, [initial_rows[0], *late_rows])

    fail_on_nth_call(monkeypatch, warehouse.fact_ratings, "commit")
    with pytest.raises(Stop):
        incremental.append_ratings(warehouse, incoming_df, Load("2024-02"))
    assert to_sorted_tuples(warehouse.fact_ratings.read()) == facts_before
    for _ in range(2):
        incremental.append_ratings(warehouse, incoming_df, Load("2024-02"))

    assert to_sorted_tuples(warehouse.fact_ratings.read())[:2] == facts_before
    summary = to_sorted_tuples(incremental.summarize_loads(warehouse))
    assert summary == [("2024-02", 3, 3, 5, 1, 1), ("initial", 2, 1, 2, 2, 1)]
    assert [month.start for month in incremental.get_appended_months(warehouse)] == [
        FEB
    ]


def test_merge_keeps_latest_rating_across_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    current_ratings = incremental.CurrentRatings(spark, str(tmp_path))
    current_ratings.merge(
        make_ratings_df(spark, [(1, movie, 3.0, 100) for movie in range(5)]),
        Load("export"),
    )
    newer, older = (1, 0, 0.5, 101), (1, 1, 5.0, 99)
    higher, lower = (1, 2, 3.3, 100), (1, 3, 1.0, 100)
    updates_df = make_ratings_df(
        spark, [newer, older, higher, lower, (2, 0, 2.0, 7), (None, 0, 2.0, 7)]
    )

    fail_on_nth_call(monkeypatch, current_ratings.table, "commit")
    with pytest.raises(Stop):
        current_ratings.merge(updates_df, Load("june"))
    assert current_ratings.table.read().count() == 5
    for load_name in ("june", "june", "june again"):
        current_ratings.merge(updates_df, Load(load_name))

    assert to_sorted_tuples(current_ratings.read()) == [
        (1, 0, to_decimal_rating(0.5), 101, 100),
        (1, 1, to_decimal_rating(3.0), 100, 99),
        (1, 2, to_decimal_rating(3.3), 100, 100),
        (1, 3, to_decimal_rating(3.0), 100, 100),
        (1, 4, to_decimal_rating(3.0), 100, 100),
        (2, 0, to_decimal_rating(2.0), 7, 7),
    ]


def test_merge_skips_reaggregation_for_most_unaffected_keys(
    spark, tmp_path, monkeypatch
):
    current_ratings = incremental.CurrentRatings(spark, str(tmp_path), buckets=1)
    current_ratings.merge(
        make_ratings_df(spark, [(user, 1, 3.0, 100) for user in range(2000)]),
        Load("export"),
    )
    input_row_counts = []
    original_latest_ratings = incremental._latest_ratings

    def latest_ratings_spy(df):
        input_row_counts.append(df.count())
        return original_latest_ratings(df)

    monkeypatch.setattr(incremental, "_latest_ratings", latest_ratings_spy)
    current_ratings.merge(
        make_ratings_df(spark, [(user, 1, 5.0, 101) for user in range(50)]),
        Load("june"),
    )
    assert sum(input_row_counts) < 400
    assert [row[2] for row in to_sorted_tuples(current_ratings.read())] == [5] * 50 + [
        3
    ] * 1950


def test_small_merge_reads_only_affected_bucket(spark, tmp_path):
    current_ratings = incremental.CurrentRatings(spark, str(tmp_path), buckets=5)
    current_ratings.merge(
        make_ratings_df(spark, [(user, 1, 3.0, 100) for user in range(40)]),
        Load("export"),
    )
    affected_bucket = (
        f"bucket={current_ratings.table.read().filter('user_id = 7').first().bucket}"
    )
    reopened_ratings = incremental.CurrentRatings(spark, str(tmp_path))
    with unreadable(
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != affected_bucket
    ):
        reopened_ratings.merge(make_ratings_df(spark, [(7, 1, 5.0, 101)]), Load("june"))
    assert [row[2] for row in to_sorted_tuples(reopened_ratings.read())] == [
        3 + 2 * (user == 7) for user in range(40)
    ]


def test_totals_merge_is_idempotent_and_reads_only_affected_partitions(spark, tmp_path):
    totals = incremental.MovieMonthTotals(spark, str(tmp_path))
    initial_rows = [
        (1, 1, 3.0, "2024-01-05"),
        (1, 1, 3.0, "2024-02-05"),
        (1, 2, 3.0, "2024-02-05"),
    ]
    totals.merge(make_ratings_df(spark, initial_rows), Load("export"))
    with unreadable(tmp_path.rglob("year_month=2024-01/*.parquet")):
        for _ in range(2):
            totals.merge(
                make_ratings_df(spark, [(1, 1, 4.0, "2024-02-29")]), Load("june")
            )
    assert to_sorted_tuples(totals.table.read(with_load_name=True)) == [
        ("2024-01", 1, 1, to_decimal_rating(3.0), "export"),
        ("2024-02", 1, 2, to_decimal_rating(7.0), "june"),
        ("2024-02", 2, 1, to_decimal_rating(3.0), "june"),
    ]


def test_rejected_snapshot_leaves_live_table_unchanged(spark, tmp_path):
    rows = [(1, "a", "X", JAN)] * 2 + [(1, " b ", "X", FEB), (1, None, "X", FEB)]
    rows += [(2, "c", "X", MAR), (2, "d", "X", MAR), (None, "e", "X", APR)]
    snapshots_df = create_local_df(spark, rows, schemas.MOVIE_SNAPSHOTS)
    live_table = Table(spark, str(tmp_path / "live"))
    log_table = Table(spark, str(tmp_path / "log"))

    validate_and_load_snapshots(
        snapshots_df.filter(F.col("snapshot_date") <= MAR), live_table, log_table
    )
    assert to_sorted_tuples(live_table.read()) == [(1, "b", "X")]
    for _ in range(2):
        assert to_sorted_tuples(
            validate_and_load_snapshots(snapshots_df, live_table, log_table)
        ) == [
            (JAN, 2, 2, 1, False, None, 0),
            (FEB, 2, 1, 0, True, FEB, 1),
            (MAR, 2, 2, 1, False, FEB, 1),
            (APR, 1, 0, 0, True, APR, 0),
        ]
    assert live_table.read().isEmpty() and live_table.version().number == 2


@pytest.mark.parametrize("merges", [[APR], [JAN, FEB, MAR, APR, APR], [FEB, APR]])
def test_scd2_history_is_independent_of_snapshot_batching(spark, tmp_path, merges):
    timelines = {
        1: [("a", None), (" a", None), ("a", ""), ("a", None)],
        2: [("b", "X"), (None, "X"), ("b", "X"), ("b", "X")],
        3: [("c", "X")] * 4,
    }
    rows = [
        (movie, *values, snapshot_date)
        for movie, timeline in timelines.items()
        for values, snapshot_date in zip(timeline, (JAN, FEB, MAR, APR))
    ]
    snapshots_df = create_local_df(spark, rows, schemas.MOVIE_SNAPSHOTS)
    history = MovieHistory(spark, str(tmp_path))
    for cutoff_date in merges:
        history.merge(snapshots_df.filter(F.col("snapshot_date") <= cutoff_date))
    assert to_sorted_tuples(history.read()) == [
        (1, JAN, MAR, "a", None, False),
        (1, MAR, APR, "a", "", False),
        (1, APR, None, "a", None, True),
        (2, JAN, FEB, "b", "X", False),
        (2, MAR, None, "b", "X", True),
        (3, JAN, None, "c", "X", True),
    ]
