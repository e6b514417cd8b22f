"""Persist the reporting job's progress and derive report windows from it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.functions import dates
from reelmart.operators.periods import with_requested_window
from reelmart.scratch import materialize
from reelmart.session import run_concurrently, create_local_df
from reelmart.sources.datasets import RatingSource
from reelmart.sources.tables import Table
from reelmart.windows import ReportWindow, add_months, midnight_epoch, months_between

# Start date for reporting when there are no ratings.
DEFAULT_FIRST_DAY = date(1995, 1, 1)


class Ledger:
    """An append-only table of reported months. The cursor is the latest reported month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = Table(spark, path)

    def entries(self) -> DataFrame:
        """Return one ``(year_month, reported_at)`` row for each time a month was reported."""
        return self._table.read_or_empty(schemas.REPORT_LEDGER)

    def cursor(self) -> ReportWindow | None:
        latest_month = self.entries().agg(F.max("year_month")).first()[0]
        return ReportWindow.month(latest_month) if latest_month else None

    def months(self) -> set[ReportWindow]:
        month_rows = self.entries().select("year_month").distinct().collect()
        return {ReportWindow.month(row.year_month) for row in month_rows}

    def append(self, entries: DataFrame) -> None:
        """Append entries by rewriting the small table, to avoid accumulating a directory per run."""
        entries = entries.select("year_month", "reported_at")
        self._table.replace(
            self.entries().union(entries) if self._table.exists() else entries
        )

    def record(self, months: Sequence[ReportWindow]) -> None:
        """Mark ``months`` as reported at the current timestamp."""
        if months:
            month_rows = [(month.year_month,) for month in months]
            entries = create_local_df(
                self.spark, month_rows, "year_month string"
            ).coalesce(1)
            self.append(entries.withColumn("reported_at", F.current_timestamp()))


def get_earliest_rating_time(ratings: DataFrame) -> DataFrame:
    """Return one row with the earliest rating time, or ``DEFAULT_FIRST_DAY`` if there is none."""
    default_time = F.timestamp_seconds(F.lit(midnight_epoch(DEFAULT_FIRST_DAY)))
    return ratings.agg(
        F.coalesce(F.min("rating_time"), default_time).alias("earliest_time")
    )


def get_last_finished_month(today: date) -> ReportWindow:
    return ReportWindow.month_of(add_months(today, -1))


def get_next_month(source: RatingSource, ledger: Ledger, today: date) -> ReportWindow:
    """Return the month after the cursor, or the first month with ratings if there is no cursor.

    The result is capped at the last complete month, so the job repeats that month once caught up.
    """
    cursor = ledger.cursor()
    first_day = cursor.end if cursor else _get_first_day(source)
    return min(ReportWindow.month_of(first_day), get_last_finished_month(today))


def get_pending_months(
    source: RatingSource, ledger: Ledger, today: date
) -> list[ReportWindow]:
    """Return the unreported complete months since the first rating, including empty months."""
    first_month, reported = run_concurrently(
        ledger.spark, source.first_month, ledger.months
    )
    all_months = (
        months_between(first_month.start, get_last_finished_month(today).start)
        if first_month
        else []
    )
    return [month for month in all_months if month not in reported]


def replay_runs(runs: DataFrame, source: RatingSource, ledger: Ledger) -> DataFrame:
    """Return each run's report window and resulting cursor, and save the progress to the ledger.

    Only an uninterrupted scheduled run advances the cursor: by one month, capped at the last month
    complete when it started. After k such runs, the cursor is therefore k plus the minimum of its
    initial value and ``latest month - j`` for each j-th run. This needs only a running count and a
    running minimum, so the runs do not have to be replayed sequentially.
    """
    saved_cursor = ledger.cursor()
    first_target = saved_cursor.end if saved_cursor else _get_first_day(source)
    initial_cursor = dates.month_number(F.lit(first_target)) - 1
    latest_month = dates.month_number(dates.utc_date("started_at")) - 1
    is_auto = F.col("mode") == "auto"
    advances_cursor = is_auto & ~F.col("interrupted")

    replayed = _with_running_aggregate(
        with_requested_window(runs),
        "k",
        advances_cursor.cast("int"),
        F.sum,
        _add_prior_total,
    )
    replayed = _with_running_aggregate(
        replayed,
        "slack",
        F.when(advances_cursor, latest_month - F.col("k")),
        F.min,
        F.least,
    )
    replayed = replayed.withColumn(
        "cursor", F.col("k") + F.least(initial_cursor, F.col("slack"))
    )
    cursor = F.col("cursor")
    target_month = dates.month_from_number(
        F.when(advances_cursor, cursor).otherwise(F.least(cursor + 1, latest_month))
    )
    has_cursor = (F.col("k") > 0) | F.lit(saved_cursor is not None)
    resolved = replayed.select(
        "run_id",
        "mode",
        F.when(is_auto, dates.month_label(target_month))
        .when(F.col("mode") == "manual", F.col("start_date"))
        .alias("label"),
        F.when(is_auto, target_month)
        .otherwise(F.col("window_start"))
        .alias("window_start"),
        F.when(is_auto, dates.month_add(target_month, 1))
        .otherwise(F.col("window_end"))
        .alias("window_end"),
        F.when(has_cursor, dates.month_label(dates.month_from_number(cursor))).alias(
            "cursor_after"
        ),
        F.when(advances_cursor, F.col("started_at")).alias("reported_at"),
    )
    resolved = materialize(resolved)
    new_entries = resolved.filter(F.col("reported_at").isNotNull())
    ledger.append(new_entries.withColumnRenamed("label", "year_month"))
    return resolved.drop("reported_at")


def _get_first_day(source: RatingSource) -> date:
    first_month = source.first_month()
    return first_month.start if first_month else DEFAULT_FIRST_DAY


def _with_running_aggregate(
    runs: DataFrame,
    output_col: str,
    value: Column,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate of ``value``, computed per month and combined with all prior months."""
    runs = runs.withColumn("_month", dates.utc_month("started_at"))
    prior_months_window = Window.orderBy("_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_aggs = runs.groupBy("_month").agg(
        agg_fn(agg_fn(value)).over(prior_months_window).alias("_earlier")
    )
    month_to_date = agg_fn(value).over(
        Window.partitionBy("_month").orderBy("started_at", "run_id")
    )
    return (
        runs.join(prior_aggs, "_month")
        .withColumn(output_col, combine_fn(month_to_date, F.col("_earlier")))
        .drop("_month", "_earlier")
    )


def _add_prior_total(value: Column, earlier: Column) -> Column:
    return value + F.coalesce(earlier, F.lit(0))
