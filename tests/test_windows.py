"""Tests for report windows and aggregation over overlapping windows."""

import random
from collections import Counter
from datetime import date, timedelta

from reelmart.operators.periods import aggregate_movie_window_totals
from reelmart.windows import (
    ReportWindow,
    add_months,
    merge_windows,
    months_between,
    time_in_windows,
)
from tests.helpers import to_epoch_seconds, sort_rows, make_ratings_df, to_sorted_tuples


def test_add_months_clamps_day_to_month_end():
    assert add_months(date(2003, 1, 31), 1) == date(2003, 2, 28)
    assert add_months(date(2024, 1, 15), -1) == date(2023, 12, 15)


def test_window_name_includes_end_date_unless_one_month_long():
    assert ReportWindow.month("2003-03").name == "2003-03-01"
    assert ReportWindow(date(2003, 1, 31), date(2003, 2, 28)).name == "2003-01-31"
    assert (
        ReportWindow(date(2003, 3, 1), date(2003, 5, 1)).name == "2003-03-01_2003-05-01"
    )
    assert ReportWindow(date(9999, 12, 1), date.max).name == "9999-12-01_9999-12-31"


def test_months_between_is_empty_for_reversed_range():
    assert months_between(date(2024, 3, 1), date(2024, 1, 1)) == []


def test_merge_windows_combines_adjacent_and_drops_empty_windows():
    months = [ReportWindow.month(month) for month in ("2023-04", "2023-01", "2023-02")]
    reversed_window = ReportWindow(date(2023, 9, 1), date(2023, 1, 1))
    merged_window = ReportWindow(date(2023, 1, 1), date(2023, 3, 1))
    assert merge_windows([*months, reversed_window]) == [merged_window, months[0]]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    start = to_epoch_seconds("2023-03-01")
    end = to_epoch_seconds("2023-04-01")
    ratings_df = make_ratings_df(
        spark, [(1, 1, 3.0, time) for time in (start - 1, start, end - 1, end)]
    )
    filtered_df = ratings_df.filter(
        time_in_windows("rating_time", [ReportWindow.month("2023-03")])
    )
    assert to_sorted_tuples(filtered_df.select("rating_time")) == [(start,), (end - 1,)]


def test_overlapping_windows_are_aggregated_independently(spark):
    rng = random.Random(2)

    def sample_date():
        return date(2023, 1, 1) + timedelta(days=rng.randrange(40))

    rows = [(rng.randrange(4), sample_date()) for _ in range(200)]
    windows = [ReportWindow(sample_date(), sample_date()) for _ in range(25)]
    ratings_df = make_ratings_df(
        spark, [(1, movie_id, 3.0, str(day)) for movie_id, day in rows]
    )
    expected = Counter(
        (window.start, window.end, movie_id)
        for window in set(windows)
        for movie_id, day in rows
        if window.start <= day < window.end
    )
    totals_df = aggregate_movie_window_totals(ratings_df, windows).select(
        "window_start", "window_end", "movie_id", "num_ratings"
    )
    assert to_sorted_tuples(totals_df) == sort_rows(
        (*key, count) for key, count in expected.items()
    )
