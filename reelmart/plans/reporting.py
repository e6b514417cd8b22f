"""Reporting jobs that write the four rankings as CSV for scheduled, manual and restated windows.

Each job reads the ratings once, regardless of the number of windows. Files are written before
progress is recorded, so an interrupted job reprocesses a month rather than skipping it. The same
applies to any ``named`` reports, which each job writes for each of its windows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import month_label
from reelmart.operators.cleaning import clean_events
from reelmart.operators.periods import (
    aggregate_movie_window_totals,
    with_requested_window,
)
from reelmart.operators.rankings import (
    RANKING_COLUMNS,
    DEFAULT_RULES,
    RankingRules,
    compute_all_rankings,
)
from reelmart.operators.star import with_year_month
from reelmart.plans.ledger import Ledger, get_next_month, get_pending_months
from reelmart.plans.sql_reports import NamedReports
from reelmart.scratch import materialize
from reelmart.session import create_local_df
from reelmart.sources.datasets import RatingSource, SourceWithFeed
from reelmart.sources.report_files import write_ranking_files, write_report
from reelmart.windows import ReportWindow

log = logging.getLogger(__name__)


class InvalidWindowError(ValueError):
    """Raised when a requested window bound is not a valid date."""


@dataclass(frozen=True)
class Reports:
    """Result of a reporting job: its windows, output file paths and rankings DataFrame."""

    windows: Sequence[ReportWindow]
    files: Sequence[str]
    rankings: DataFrame

    def entries(self) -> DataFrame:
        return self.rankings.select(*RANKING_COLUMNS)

    def entries_by_month(self) -> DataFrame:
        year_month = month_label("window_start").alias("year_month")
        return self.rankings.select(year_month, *RANKING_COLUMNS)


def write_reports(
    source: RatingSource,
    windows: Sequence[ReportWindow],
    folder: str,
    rules: RankingRules = DEFAULT_RULES,
    named: NamedReports | None = None,
) -> Reports:
    """Write the four rankings for each window to ``folder``, overwriting existing files."""
    if named and (
        conflicts := {*rules.movie_reports, *rules.genre_reports} & {*named.definitions}
    ):
        raise ValueError(
            f"these are the names of built-in rankings: {sorted(conflicts)}"
        )
    totals = aggregate_movie_window_totals(source.ratings(windows), windows)
    rankings = compute_all_rankings(
        totals, source.movies(), ["window_start", "window_end"], rules
    )
    rankings = materialize(rankings)
    files = write_ranking_files(rankings, windows, folder, rules)
    if named:
        files += named.write(rankings.sparkSession, windows, folder)
    log.info(
        "wrote %d report files for %d windows to %s", len(files), len(windows), folder
    )
    return Reports(windows, files, rankings)


def report_next_month(
    source: RatingSource,
    ledger: Ledger,
    folder: str,
    today: date,
    rules: RankingRules = DEFAULT_RULES,
    named: NamedReports | None = None,
) -> Reports:
    """Run the scheduled reports for the month after the cursor, then advance the cursor."""
    reports = write_reports(
        source, [get_next_month(source, ledger, today)], folder, rules, named
    )
    ledger.record(reports.windows)
    return reports


def backfill(
    source: RatingSource,
    ledger: Ledger,
    folder: str,
    today: date,
    rules: RankingRules = DEFAULT_RULES,
    named: NamedReports | None = None,
) -> Reports:
    """Write reports for all completed months missing from the ledger, then record them."""
    reports = write_reports(
        source, get_pending_months(source, ledger, today), folder, rules, named
    )
    ledger.record(reports.windows)
    return reports


def report_range(
    source: RatingSource,
    folder: str,
    start: str,
    end: str | None = None,
    rules: RankingRules = DEFAULT_RULES,
    named: NamedReports | None = None,
) -> Reports:
    """Run manual reports for ``[start, end)``, or for one month if ``end`` is omitted.

    Does not advance the cursor. Bounds must be formatted as ``yyyy-M-d`` or ``yyyy-M``; anything
    else raises ``InvalidWindowError``.
    """
    spark = source.movies().sparkSession
    raw_request = create_local_df(
        spark, [(start, end)], "start_date string, end_date string"
    )
    request = with_requested_window(raw_request).first()
    if request.mode != "manual":
        raise InvalidWindowError(
            f"expected dates as yyyy-M-d or yyyy-M, got {start!r} and {end!r}"
        )
    window = ReportWindow(request.window_start, request.window_end)
    return write_reports(source, [window], folder, rules, named)


def report_requests(
    source: RatingSource,
    runs: DataFrame,
    folder: str,
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Process all manual runs in a trigger log and return their rankings by ``run_id``.

    Duplicate windows are computed once. Runs with invalid date bounds are written to
    ``invalid_requests.csv``.
    """
    requests = with_requested_window(runs)
    invalid_runs = requests.filter(F.col("mode") == "invalid").select(
        "run_id", "start_date", "end_date"
    )
    write_report(invalid_runs.orderBy("run_id"), f"{folder}/invalid_requests.csv")

    window_cols = ["window_start", "window_end"]
    manual_runs = requests.filter(F.col("mode") == "manual").select(
        "run_id", *window_cols
    )
    windows = sorted(
        ReportWindow(*row)
        for row in manual_runs.select(*window_cols).distinct().collect()
    )
    reports = write_reports(source, windows, folder, rules)
    return manual_runs.join(reports.rankings, window_cols).select(
        "run_id", *RANKING_COLUMNS
    )


def restate_late_months(
    source: RatingSource,
    feed: DataFrame,
    ledger: Ledger,
    folder: str,
    rules: RankingRules = DEFAULT_RULES,
    loaded: Sequence[ReportWindow] = (),
    named: NamedReports | None = None,
) -> Reports:
    """Regenerate reports for months with late-arriving events since they were last reported.

    ``loaded`` lists the arrival windows whose events are already in ``source``. A restatement is
    recorded with the arrival time of its latest event rather than the run time, so events that
    arrive while the job is running trigger another restatement.
    """
    events = clean_events(feed)
    last_arrivals = (
        with_year_month(events)
        .groupBy("year_month")
        .agg(F.max("received_at").alias("at"))
    )
    last_reported = (
        ledger.entries().groupBy("year_month").agg(F.max("reported_at").alias("as_of"))
    )
    stale_months = materialize(
        last_arrivals.join(last_reported, "year_month")
        .filter(F.col("at") > F.col("as_of"))
        .select("year_month", F.col("at").alias("reported_at"))
    )
    windows = sorted(
        ReportWindow.month(label)
        for (label,) in stale_months.select("year_month").collect()
    )
    reports = write_reports(
        SourceWithFeed(source, feed, loaded), windows, folder, rules, named
    )
    if windows:
        ledger.append(stale_months)
    return reports
