"""Tests for report output files, cursor tracking and failure recovery."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from reelmart import schemas
from reelmart.operators.rankings import RankingRules
from reelmart.plans import reporting
from reelmart.plans.ledger import Ledger, get_next_month, replay_runs
from reelmart.session import create_local_df
from reelmart.windows import ReportWindow, add_months
from tests.helpers import (
    DataFrameRatingSource,
    Stop,
    make_feed_df,
    make_movies_df,
    make_ratings_df,
    fail_on_nth_call,
    to_sorted_tuples,
    parse_utc,
)

TODAY = date(2003, 6, 15)
JANUARY = ReportWindow.month("2003-01")
MOVIE_HEADER = "title,num_ratings,avg_rating\n"


@pytest.fixture(scope="module")
def source(spark):
    movies = [
        (1, 'Say "Café", Go', "Comedy|Crime"),
        (2, "Same", "Crime|"),
        (3, "Same", "Drama"),
    ]
    ratings = [
        *[(1, 1, 4.5, "2003-01-09")] * 5,
        *[(None, 2, 4.5, "2003-01-31T23:59:59")] * 5,
        *[(1, 3, 5.0, "2003-01-20")] * 4,
        *[(1, 3, 1.0, "2003-04-01")] * 5,
        (1, 3, 1.0, "2003-06-01"),
    ]
    return DataFrameRatingSource(
        make_movies_df(spark, movies), make_ratings_df(spark, ratings)
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "reports")


def read_folder_contents(folder):
    return {file.name: file.read_text("utf-8") for file in Path(folder).iterdir()}


def test_report_files_contain_sorted_rankings(source, folder):
    for _ in range(2):
        reporting.write_reports(source, [JANUARY], folder)
    movies_csv = MOVIE_HEADER + '"Say ""Café"", Go",5,4.50\nSame,5,4.50\n'
    genre_header = "genre,total_ratings\n"
    assert read_folder_contents(folder) == {
        "top_10_movies_by_avg_rating_2003-01-01.csv": movies_csv,
        "least_10_movies_by_avg_rating_2003-01-01.csv": movies_csv,
        "top_5_genres_by_ratings_2003-01-01.csv": genre_header
        + "Crime,10\n,5\nComedy,5\nDrama,4\n",
        "least_5_genres_by_ratings_2003-01-01.csv": genre_header
        + "Drama,4\n,5\nComedy,5\nCrime,10\n",
    }


def test_custom_ranking_rules_change_row_limits_and_file_names(source, folder):
    reporting.write_reports(
        source, [JANUARY], folder, RankingRules(1, 2, min_ratings=4)
    )
    files = read_folder_contents(folder)
    assert (
        files["top_1_movies_by_avg_rating_2003-01-01.csv"]
        == MOVIE_HEADER + "Same,4,5.00\n"
    )
    assert files["least_2_genres_by_ratings_2003-01-01.csv"].count("\n") == 3


@pytest.mark.parametrize(
    "reported, expected",
    [([], "2003-01"), (["1999-12", "1998-01"], "2000-01"), (["2003-05"], "2003-05")],
)
def test_next_month_follows_cursor(source, ledger, reported, expected):
    ledger.record([ReportWindow.month(month) for month in reported])
    assert get_next_month(source, ledger, TODAY) == ReportWindow.month(expected)


def test_next_month_defaults_to_january_1995_without_ratings(spark, source, ledger):
    empty_source = DataFrameRatingSource(source.movies(), make_ratings_df(spark, []))
    assert get_next_month(empty_source, ledger, TODAY) == ReportWindow.month("1995-01")


def test_failed_month_is_retried_and_empty_month_advances_cursor(
    source, ledger, folder, monkeypatch
):
    fail_on_nth_call(monkeypatch, reporting, "write_ranking_files")
    with pytest.raises(Stop):
        reporting.report_next_month(source, ledger, folder, TODAY)
    assert ledger.cursor() is None
    runs = [
        reporting.report_next_month(source, ledger, folder, TODAY) for _ in range(2)
    ]
    assert [run.windows[0].year_month for run in runs] == ["2003-01", "2003-02"]
    assert ledger.cursor() == ReportWindow.month("2003-02")
    assert (
        read_folder_contents(folder)["top_10_movies_by_avg_rating_2003-02-01.csv"]
        == MOVIE_HEADER
    )


def test_backfill_matches_monthly_runs(
    spark, source, ledger, folder, tmp_path, monkeypatch
):
    monthly_ledger = Ledger(spark, str(tmp_path / "stepping"))
    monthly_dir = str(tmp_path / "stepped")
    for _ in range(5):
        reporting.report_next_month(source, monthly_ledger, monthly_dir, TODAY)
    fail_on_nth_call(monkeypatch, ledger, "record")
    with pytest.raises(Stop):
        reporting.backfill(source, ledger, folder, TODAY)
    reporting.backfill(source, ledger, folder, TODAY)
    assert (
        read_folder_contents(folder) == read_folder_contents(monthly_dir)
        and len(read_folder_contents(folder)) == 20
    )
    assert reporting.backfill(source, ledger, folder, TODAY).files == []
    assert ledger.months() == monthly_ledger.months() and ledger.entries().count() == 5


def test_backfill_fills_gaps_and_skips_reported_months(source, ledger, folder):
    ledger.record([JANUARY, ReportWindow.month("2003-04")])
    reporting.backfill(source, ledger, folder, TODAY)
    assert {name[-14:-7] for name in read_folder_contents(folder)} == {
        "2003-02",
        "2003-03",
        "2003-05",
    }


def test_report_requests_writes_separate_files_and_lists_invalid_requests(
    spark, source, folder
):
    raw_bounds = [
        ("2003-1", None),
        ("2003-01-01", "2003-5"),
        ("2003-5", "2003-1"),
        ("2003-2-30", ""),
    ]
    rows = [
        (run_id, parse_utc("2003-06-01"), *bounds, False)
        for run_id, bounds in enumerate(raw_bounds)
    ]
    runs_df = create_local_df(spark, rows, schemas.REPORT_RUNS)
    result_df = reporting.report_requests(source, runs_df, folder)
    assert to_sorted_tuples(result_df.select("run_id").distinct()) == [(0,), (1,)]
    files = read_folder_contents(folder)
    assert (
        files.pop("invalid_requests.csv")
        == "run_id,start_date,end_date\n3,2003-2-30,\n"
    )
    assert len(files) == 12
    assert (
        files["top_10_movies_by_avg_rating_2003-05-01_2003-01-01.csv"] == MOVIE_HEADER
    )


@pytest.mark.parametrize(
    "start, end", [("2003-02-30", None), ("2003-02", "soon"), ("", "2003-02")]
)
def test_manual_run_rejects_invalid_dates(source, folder, start, end):
    with pytest.raises(reporting.InvalidWindowError):
        reporting.report_range(source, folder, start, end)


def test_only_months_with_late_events_are_restated_and_only_once(
    spark, source, ledger, folder
):
    ledger_entries = [
        (month, parse_utc("2003-05-10")) for month in ("2003-01", "2003-04")
    ]
    ledger.append(create_local_df(spark, ledger_entries, schemas.REPORT_LEDGER))
    late_event = (1, 7, 3, 5.0, "2003-01-05", "2003-05-11")
    on_time_event = (2, 7, 3, 5.0, "2003-04-05", "2003-05-09")
    unreported_month_event = (3, 7, 3, 5.0, "2003-02-05", "2003-05-11")
    invalid_event = (4, 7, 3, 0.0, "2003-04-05", "2003-05-11")
    feed_df = make_feed_df(
        spark,
        [late_event, late_event, on_time_event, unreported_month_event, invalid_event],
    )

    assert reporting.restate_late_months(source, feed_df, ledger, folder).windows == [
        JANUARY
    ]
    files = read_folder_contents(folder)
    assert (
        len(files) == 4
        and "Same,5,5.00" in files["top_10_movies_by_avg_rating_2003-01-01.csv"]
    )
    assert reporting.restate_late_months(source, feed_df, ledger, folder).windows == []


@pytest.mark.parametrize("saved", [None, "2002-07", "2004-12"])
def test_replay_matches_sequential_runs(spark, source, ledger, saved):
    rng = random.Random(5)
    started_at = parse_utc("2003-01-15")
    runs = []
    expected = []
    cursor = ReportWindow.month(saved).start if saved else None
    for run_id in range(60):
        started_at += timedelta(days=rng.choice([0, 1, 1, 1, 70]))
        interrupted = rng.random() < 0.3
        next_month = add_months(cursor, 1) if cursor else JANUARY.start
        target_month = min(next_month, add_months(started_at.date().replace(day=1), -1))
        cursor = cursor if interrupted else target_month
        runs.append((run_id, started_at, None, None, interrupted))
        expected.append((run_id, target_month, cursor and str(cursor)[:7]))
    ledger.record([ReportWindow.month(saved)] if saved else [])

    replayed_df = replay_runs(
        create_local_df(spark, runs[::-1], schemas.REPORT_RUNS), source, ledger
    )
    assert (
        to_sorted_tuples(replayed_df.select("run_id", "window_start", "cursor_after"))
        == expected
    )
    assert ledger.cursor().start == cursor
