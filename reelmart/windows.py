"""Report windows: half-open UTC date ranges."""

from __future__ import annotations

import calendar
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months(day: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def midnight_epoch(day: date) -> int:
    return calendar.timegm(day.timetuple())


@dataclass(frozen=True, order=True)
class ReportWindow:
    """The interval from midnight UTC on ``start`` (inclusive) to midnight on ``end`` (exclusive).

    A window with ``end <= start`` is valid and empty.
    """

    start: date
    end: date

    @classmethod
    def month_of(cls, day: date) -> ReportWindow:
        month_start = day.replace(day=1)
        return cls(month_start, add_months(month_start, 1))

    @classmethod
    def month(cls, year_month: str) -> ReportWindow:
        """Return the window for a calendar month in ``yyyy-MM`` format."""
        return cls.month_of(date.fromisoformat(f"{year_month}-01"))

    @property
    def year_month(self) -> str:
        return self.start.isoformat()[:7]

    @property
    def last_year_month(self) -> str:
        return (self.end - timedelta(days=1)).isoformat()[:7]

    @property
    def is_empty(self) -> bool:
        return self.end <= self.start

    @property
    def lasts_one_month(self) -> bool:
        return self.start < self.end.replace(day=1) and self.end == add_months(
            self.start, 1
        )

    @property
    def is_calendar_month(self) -> bool:
        return self.start.day == 1 and self.lasts_one_month

    @property
    def name(self) -> str:
        """The file name label: ``<start>`` for a one-month window, otherwise ``<start>_<end>``."""
        return f"{self.start}" if self.lasts_one_month else f"{self.start}_{self.end}"


def months_between(start: date, end: date) -> list[ReportWindow]:
    """Return the calendar months from the month of ``start`` to that of ``end``, inclusive."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [
        ReportWindow.month_of(add_months(start, offset)) for offset in range(num_months)
    ]


def merge_windows(windows: Iterable[ReportWindow]) -> list[ReportWindow]:
    """Merge overlapping or adjacent windows into a minimal list of disjoint windows."""
    merged: list[ReportWindow] = []
    for window in sorted(window for window in windows if not window.is_empty):
        if merged and window.start <= merged[-1].end:
            merged[-1] = ReportWindow(merged[-1].start, max(merged[-1].end, window.end))
        else:
            merged.append(window)
    return merged


def epoch_in_windows(column: str, windows: Iterable[ReportWindow]) -> Column:
    """Build a pushdown-compatible predicate for epoch seconds within any of the windows."""
    epoch = F.col(column)
    return _matches_any_window(
        merge_windows(windows),
        lambda w: (epoch >= midnight_epoch(w.start)) & (epoch < midnight_epoch(w.end)),
    )


def before(column: str, day: date) -> Column:
    """Build a predicate for timestamps before the start of ``day`` in UTC."""
    return F.col(column) < F.timestamp_seconds(F.lit(midnight_epoch(day)))


def time_in_windows(column: str, windows: Iterable[ReportWindow]) -> Column:
    """Build a pushdown-compatible predicate for timestamps within any of the windows."""
    return _matches_any_window(
        merge_windows(windows),
        lambda w: ~before(column, w.start) & before(column, w.end),
    )


def month_overlaps_windows(column: str, windows: Iterable[ReportWindow]) -> Column:
    """Build a predicate for ``yyyy-MM`` partitions that overlap any of the windows."""
    return _matches_any_window(
        merge_windows(windows),
        lambda w: F.col(column).between(w.year_month, w.last_year_month),
    )


def _matches_any_window(
    windows: Sequence[ReportWindow], predicate: Callable[[ReportWindow], Column]
) -> Column:
    # A balanced OR tree keeps the expression shallow even for hundreds of windows.
    if len(windows) <= 1:
        return predicate(windows[0]) if windows else F.lit(False)
    mid = len(windows) // 2
    return _matches_any_window(windows[:mid], predicate) | _matches_any_window(
        windows[mid:], predicate
    )
