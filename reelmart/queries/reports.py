"""Queries for the four rankings and the monthly reporting job that writes them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import rankings, star
from reelmart.operators.cleaning import clean_ratings
from reelmart.operators.periods import aggregate_movie_totals
from reelmart.operators.stacking import union_by_name
from reelmart.plans import ledger as progress
from reelmart.plans import reporting
from reelmart.plans.sql_reports import NamedReports, ReportError
from reelmart.plans.warehouse import Warehouse
from reelmart.queries.defaults import REPORT_MONTH, REPORT_YEAR, TODAY
from reelmart.scratch import scratch_folder
from reelmart.session import create_local_df
from reelmart.sources.datasets import StagedData
from reelmart.sources.report_files import read_report, read_report_lines, write_report

# Example analyst-written reports. Each applies its time window directly to stored columns, so that
# predicate pushdown can skip the rest of the table.
EXAMPLE_SQL_REPORTS = {
    "ratings_by_value": """
        SELECT rating AS label, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users
        FROM clean_ratings
        WHERE rating_epoch >= unix_timestamp(:start) AND rating_epoch < unix_timestamp(:end)
        GROUP BY label
        ORDER BY label
    """,
    "ratings_by_quarter": """
        SELECT 'Q' || quarter(rating_timestamp) AS label,
               count(*) AS num_ratings, count(DISTINCT user_id) AS num_users
        FROM clean_ratings
        WHERE rating_epoch >= unix_timestamp(:start) AND rating_epoch < unix_timestamp(:end)
        GROUP BY label
        ORDER BY label
    """,
}
EXAMPLE_MONTHLY_REPORTS = {
    "ratings_by_weekday": """
        SELECT trim(d.day_of_week) AS label,
               count(*) AS num_ratings, count(DISTINCT f.user_id) AS num_users
        FROM fact.fact_ratings f JOIN dim.dim_date d ON d.date = to_date(f.rating_time)
        WHERE f.year_month BETWEEN :start_month AND :end_month
          AND f.rating_time >= :start AND f.rating_time < :end
        GROUP BY label
        ORDER BY label
    """,
    "ratings_by_listing": """
        SELECT if(m.movie_id IS NULL, 'unlisted', 'listed') AS label,
               count(*) AS num_ratings, count(DISTINCT f.user_id) AS num_users
        FROM fact.fact_ratings f LEFT JOIN dim.dim_movie m ON m.movie_id = f.movie_id
        WHERE f.year_month BETWEEN :start_month AND :end_month
          AND f.rating_time >= :start AND f.rating_time < :end
        GROUP BY label
        ORDER BY label
    """,
}
EXAMPLE_FAULTY_REPORT = {"ratings_by_country": "SELECT country FROM fact.fact_ratings"}

log = logging.getLogger(__name__)


def top_10_movies_by_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report year's ten highest-rated movies with at least five ratings."""
    return rankings.rank_movies(
        *_load_year_totals_and_movies(spark, data_dir), best=True
    )


def least_10_movies_by_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report year's ten lowest-rated movies with at least five ratings."""
    return rankings.rank_movies(
        *_load_year_totals_and_movies(spark, data_dir), best=False
    )


def top_5_genres_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report year's five genres with the most ratings."""
    return rankings.rank_genres(
        *_load_year_totals_and_movies(spark, data_dir), most=True
    )


def least_5_genres_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report year's five genres with the fewest ratings, excluding unrated genres."""
    return rankings.rank_genres(
        *_load_year_totals_and_movies(spark, data_dir), most=False
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time rating count and mean for each movie with at least five ratings."""
    data = StagedData(spark, data_dir)
    return rankings.compute_movie_stats(
        aggregate_movie_totals(data.ratings()), data.movies()
    )


def min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that meet the minimum rating count for the report year's rankings."""
    return rankings.compute_movie_stats(*_load_year_totals_and_movies(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time rating count for each genre."""
    data = StagedData(spark, data_dir)
    totals = rankings.aggregate_genre_totals(
        aggregate_movie_totals(data.ratings()), data.movies()
    )
    return totals.select("genre", F.col("num_ratings").alias("total_ratings"))


def report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report year's four rankings from one ratings scan and return their entries."""
    data = StagedData(spark, data_dir)
    return reporting.write_reports(
        data, [REPORT_YEAR], _create_reports_folder(spark)
    ).entries()


def report_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one month's four rankings and return the lines read back from the files."""
    reports = reporting.write_reports(
        StagedData(spark, data_dir), [REPORT_MONTH], _create_reports_folder(spark)
    )
    return read_report_lines(spark, reports.files)


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full all-time movie ranking as a CSV report and read it back."""
    ranked_movies = movie_rating_stats(spark, data_dir).orderBy(
        F.desc("avg_rating"), "movie_id"
    )
    path = write_report(
        ranked_movies, f"{_create_reports_folder(spark)}/all_movies_by_avg_rating.csv"
    )
    return read_report(spark, path, ranked_movies.schema.toDDL()).fillna("", ["title"])


def custom_named_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two custom SQL reports for the report year and return the rows from their files."""

    def load_tables(session: SparkSession) -> dict[str, DataFrame]:
        staged_ratings = StagedData(session, data_dir).table("ratings")
        ratings = clean_ratings(
            staged_ratings.withColumn("rating_epoch", F.col("rating_timestamp"))
        )
        dim_user = star.build_user_dimension(ratings)
        dim_date = star.build_date_dimension(ratings)
        return {"clean_ratings": ratings, "dim_user": dim_user, "dim_date": dim_date}

    named_reports = NamedReports(EXAMPLE_SQL_REPORTS, load_tables)
    return _read_named_reports(
        spark,
        named_reports,
        named_reports.write(spark, [REPORT_YEAR], _create_reports_folder(spark)),
    )


def scheduled_named_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three scheduled SQL report runs: the second fails and the third retries it."""
    data = StagedData(spark, data_dir)
    warehouse_dir = scratch_folder(spark, "warehouse")
    warehouse = Warehouse(spark, warehouse_dir)
    ledger = _copy_ledger(data)
    results = []
    warehouse.refresh(data.table("movies"), data.table("ratings"), strict=False)
    reports_dir = f"{warehouse_dir}/reports"
    for run_no, extra_definitions in enumerate([{}, EXAMPLE_FAULTY_REPORT, {}], 1):
        definitions = EXAMPLE_MONTHLY_REPORTS | extra_definitions
        named_reports = NamedReports(
            definitions, lambda session: Warehouse(session, warehouse_dir).tables()
        )
        try:
            run = reporting.report_next_month(
                warehouse, ledger, reports_dir, TODAY, named=named_reports
            )
        except ReportError as exc:
            log.warning("run %d leaves the cursor where it was: %s", run_no, exc)
            continue
        run_columns = F.lit(run_no).alias("run_no"), F.lit(
            run.windows[0].year_month
        ).alias("year_month")
        reports_df = _read_named_reports(
            spark, named_reports, run.files[-len(definitions) :]
        )
        results.append(reports_df.select(*run_columns, "*"))
    return union_by_name(results)


def earliest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest cleaned rating's timestamp, where reporting starts without a cursor."""
    return progress.get_earliest_rating_time(StagedData(spark, data_dir).ratings())


def next_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next monthly reporting window, both with and without a saved cursor."""
    data = StagedData(spark, data_dir)
    ledgers = {"saved": _copy_ledger(data), "none": _create_ledger(spark)}
    months = {
        name: progress.get_next_month(data, ledger, TODAY)
        for name, ledger in ledgers.items()
    }
    rows = [
        (name, month.year_month, month.start, month.end)
        for name, month in months.items()
    ]
    schema = "cursor string, year_month string, window_start date, window_end date"
    return create_local_df(spark, rows, schema)


def advance_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job twice from an empty ledger and return the months it records."""
    data = StagedData(spark, data_dir)
    ledger = _create_ledger(spark)
    reports_dir = _create_reports_folder(spark)
    for _ in range(2):
        reporting.report_next_month(data, ledger, reports_dir, TODAY)
    return ledger.entries().select("year_month")


def monthly_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job once and return the rankings for the month after the saved cursor."""
    data = StagedData(spark, data_dir)
    reports = reporting.report_next_month(
        data, _copy_ledger(data), _create_reports_folder(spark), TODAY
    )
    return reports.entries_by_month()


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the rankings for all completed months that have not been reported yet."""
    data = StagedData(spark, data_dir)
    return reporting.backfill(
        data, _copy_ledger(data), _create_reports_folder(spark), TODAY
    ).entries_by_month()


def manual_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rankings for a manual run from ``2023-3`` to ``2023-5-15`` (end exclusive)."""
    data = StagedData(spark, data_dir)
    return reporting.report_range(
        data, _create_reports_folder(spark), "2023-3", "2023-5-15"
    ).entries()


def manual_window_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rankings for each manually requested date range."""
    data = StagedData(spark, data_dir)
    return reporting.report_requests(
        data, data.table("report_runs"), _create_reports_folder(spark)
    )


def replay_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all runs from an empty ledger and return each run's window and resulting cursor."""
    data = StagedData(spark, data_dir)
    return progress.replay_runs(data.table("report_runs"), data, _create_ledger(spark))


def restate_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the rankings for reported months affected by late-arriving ratings."""
    data = StagedData(spark, data_dir)
    feed = data.table("rating_feed")
    ledger = _copy_ledger(data)
    return reporting.restate_late_months(
        data, feed, ledger, _create_reports_folder(spark)
    ).entries_by_month()


def _load_year_totals_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = StagedData(spark, data_dir)
    return aggregate_movie_totals(data.ratings([REPORT_YEAR])), data.movies()


def _read_named_reports(
    spark: SparkSession, named_reports: NamedReports, paths: list[str]
) -> DataFrame:
    schema = "label string, num_ratings bigint, num_users bigint"
    return union_by_name(
        read_report(spark, path, schema).select(F.lit(name).alias("report"), "*")
        for name, path in zip(named_reports.definitions, paths, strict=True)
    )


def _create_reports_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "reports")


def _create_ledger(spark: SparkSession) -> progress.Ledger:
    return progress.Ledger(spark, scratch_folder(spark, "ledger"))


def _copy_ledger(data: StagedData) -> progress.Ledger:
    """Create a working copy of the saved ledger so that the input directory stays unchanged."""
    ledger = _create_ledger(data.spark)
    ledger.append(data.table("report_ledger"))
    return ledger
