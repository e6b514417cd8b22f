"""Assign ratings to periods without range joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import (
    month_add,
    month_label,
    parse_period,
    utc_date,
    utc_month,
)
from reelmart.functions.numbers import merged_totals, rating_totals
from reelmart.functions.text import null_if_empty
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.session import create_local_df
from reelmart.windows import ReportWindow, time_in_windows


def aggregate_movie_totals(ratings: DataFrame, *period_cols: Column | str) -> DataFrame:
    """Return the rating count and sum per period and movie.

    Most reports build on this. Partial aggregation reduces even the most rated movie to one row per
    task before the shuffle, and only these totals are joined to the catalogue.
    """
    return (
        filter_non_null_ids(ratings, "movie_id")
        .groupBy(*period_cols, "movie_id")
        .agg(*rating_totals())
    )


def movie_month_totals(ratings: DataFrame) -> DataFrame:
    return aggregate_movie_totals(
        ratings, utc_month("rating_time").alias("year_month")
    ).withColumn("year_month", month_label("year_month"))


def with_segment(df: DataFrame, day: Column, bounds: Sequence[date]) -> DataFrame:
    """Add ``segment``, the index i where ``bounds[i] <= day < bounds[i + 1]``, dropping other rows.

    The lookup is a binary search written as a SQL expression, which avoids a join.
    """
    epoch_days = [(bound - date(1970, 1, 1)).days for bound in bounds]

    def build_search(low: int, high: int) -> str:
        mid = (low + high) // 2
        if mid == low:
            return str(low)
        return f"if(_day < {epoch_days[mid]}, {build_search(low, mid)}, {build_search(mid, high)})"

    return (
        df.withColumn("_day", F.unix_date(day))
        .filter(F.col("_day").between(epoch_days[0], epoch_days[-1] - 1))
        .withColumn("segment", F.expr(build_search(0, len(epoch_days) - 1)))
        .drop("_day")
    )


def month_bounds(first_day: Column) -> dict[str, Column]:
    """Return the ``window_start`` and ``window_end`` columns for a calendar month."""
    return {"window_start": first_day, "window_end": month_add(first_day, 1)}


def aggregate_movie_window_totals(
    ratings: DataFrame, windows: Sequence[ReportWindow]
) -> DataFrame:
    """Return movie totals per ``(window_start, window_end)`` in one pass. Windows may overlap."""
    non_empty = sorted({window for window in windows if not window.is_empty})
    window_ratings = ratings.filter(time_in_windows("rating_time", non_empty))
    if len(non_empty) == 1:
        bounds = {"window_start": non_empty[0].start, "window_end": non_empty[0].end}
        # Cast from a string because Python dates before the year 1000 can't be used as literals.
        date_cols = {name: F.lit(str(day)).cast("date") for name, day in bounds.items()}
        return aggregate_movie_totals(window_ratings).withColumns(date_cols)
    if all(window.is_calendar_month for window in non_empty):
        totals = aggregate_movie_totals(
            window_ratings, utc_month("rating_time").alias("window_start")
        )
        return totals.withColumns(month_bounds(F.col("window_start")))
    return _aggregate_by_segments(window_ratings, non_empty)


def with_requested_window(runs: DataFrame) -> DataFrame:
    """Parse the user-entered ``start_date`` and ``end_date`` into a report window.

    ``mode`` is ``auto`` if the start is missing, ``invalid`` if either bound is not a valid date,
    and otherwise ``manual``, with ``window_start`` and ``window_end`` set. The end defaults to one
    month after the start.
    """
    start_text = null_if_empty("start_date")
    end_text = null_if_empty("end_date")
    start = parse_period(F.col("start_date"))
    end = F.when(end_text.isNull(), month_add(start, 1)).otherwise(
        parse_period(F.col("end_date"))
    )
    is_valid = start.isNotNull() & (end <= F.lit(date.max))
    mode = (
        F.when(start_text.isNull(), "auto")
        .when(is_valid, "manual")
        .otherwise("invalid")
    )
    return runs.withColumns(
        {
            "mode": mode,
            "window_start": F.when(is_valid, start),
            "window_end": F.when(is_valid, end),
        }
    )


def collect_months(df: DataFrame, day: Column) -> list[ReportWindow]:
    """Collect the distinct calendar months of ``day`` in chronological order."""
    months = (
        df.select(F.trunc(day, "month").alias("month")).distinct().dropna().collect()
    )
    return sorted(ReportWindow.month_of(row.month) for row in months)


def generate_dense_range(df: DataFrame, column: str) -> DataFrame:
    """Generate every day or month number from the column's minimum to its maximum, inclusive."""
    sequence_df = df.agg(F.sequence(F.min(column), F.max(column)).alias("steps"))
    return sequence_df.select(F.explode("steps").alias(column))


def _aggregate_by_segments(
    ratings: DataFrame, windows: Sequence[ReportWindow]
) -> DataFrame:
    """Aggregate ratings by the disjoint segments between window bounds, then roll up per window."""
    bounds = sorted(
        {bound for window in windows for bound in (window.start, window.end)}
    )
    bound_index = {bound: position for position, bound in enumerate(bounds)}
    segment_ranges = [
        (w.start, w.end, bound_index[w.start], bound_index[w.end] - 1) for w in windows
    ]
    window_segments = create_local_df(
        ratings.sparkSession,
        segment_ranges,
        "window_start date, window_end date, first int, last int",
    ).select(
        "window_start",
        "window_end",
        F.explode(F.sequence("first", "last")).alias("segment"),
    )
    segment_totals = aggregate_movie_totals(
        with_segment(ratings, utc_date("rating_time"), bounds), "segment"
    )
    totals = segment_totals.join(window_segments, "segment").drop("segment")
    if all(first == last for _, _, first, last in segment_ranges):
        return totals
    return totals.groupBy("window_start", "window_end", "movie_id").agg(
        *merged_totals()
    )
