"""Streaming jobs that maintain movie rankings and scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import month_label, parse_period, utc_date
from reelmart.functions.numbers import mean_rating, merged_totals
from reelmart.operators.cleaning import rename_to_fact_columns, clean_ratings
from reelmart.operators.numbering import get_top_k_rows
from reelmart.operators.periods import (
    month_bounds,
    collect_months,
    aggregate_movie_totals,
)
from reelmart.operators.rankings import (
    DEFAULT_RULES,
    RankingRules,
    compute_all_rankings,
    filter_min_support,
)
from reelmart.plans.incremental import MovieMonthTotals, RunningTotals, hash_bucket
from reelmart.scratch import materialize
from reelmart.session import run_concurrently
from reelmart.sources.report_files import write_ranking_files
from reelmart.sources.tables import Load, Table
from reelmart.streaming.job import StreamJob
from reelmart.streaming.revisions import compute_score_deltas
from reelmart.windows import ReportWindow, months_between


class MonthlyReports(StreamJob):
    """Maintains the four monthly rankings as a table and as CSV files.

    Each micro-batch is merged into the monthly per-movie totals, and only the affected months are
    re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        movies: DataFrame,
        rules: RankingRules = DEFAULT_RULES,
    ):
        super().__init__(spark, root)
        self.movies = materialize(movies)
        self.rules = rules
        self.totals = MovieMonthTotals(spark, f"{root}/movie_month_totals")
        self.rankings = Table(spark, f"{root}/rankings", partition_by="year_month")

    def merge(self, batch: DataFrame, load: Load) -> None:
        affected_months, _ = run_concurrently(
            self.spark,
            lambda: collect_months(batch, utc_date("rating_time")),
            lambda: self.totals.merge(batch, load),
        )
        partitions = [month.year_month for month in affected_months]
        totals = self.totals.table.read_partitions(partitions)
        rankings = compute_all_rankings(totals, self.movies, ["year_month"], self.rules)
        self.rankings.replace_partitions(rankings, partitions, load)

        bounds = month_bounds(parse_period(F.col("year_month")))
        stored_rankings = self.rankings.read_partitions(partitions).withColumns(bounds)
        write_ranking_files(
            stored_rankings, affected_months, f"{self.root}/reports", self.rules
        )

    def result(self) -> DataFrame:
        return self.rankings.read()


class TrendingMovies(StreamJob):
    """Ranks the most-rated movies over sliding windows of ``days``, starting each UTC midnight.

    Totals are kept per day, not per window, so each event is stored once instead of ``days`` times.
    A micro-batch re-ranks only the months in which an affected window starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        days: int = 7,
        rules: RankingRules = DEFAULT_RULES,
    ):
        super().__init__(spark, root)
        self.days = days
        self.rules = rules
        key_cols = ["year_month", "day", "movie_id"]
        self.totals = RunningTotals(spark, f"{root}/movie_day_totals", key_cols)
        self.chart = Table(spark, f"{root}/chart", partition_by="year_month")

    def merge(self, batch: DataFrame, load: Load) -> None:
        ratings = batch.withColumn("day", utc_date("rating_time"))
        deltas = aggregate_movie_totals(ratings, "day").withColumn(
            "year_month", month_label("day")
        )
        window_starts = ratings.select(self._window_starts())
        affected_months, _ = run_concurrently(
            self.spark,
            lambda: collect_months(window_starts, F.col("window_start")),
            lambda: self.totals.add(deltas, load),
        )
        partitions = [month.year_month for month in affected_months]
        window_totals = (
            self.totals.table.read_partitions(self._months_covered(affected_months))
            .select("*", self._window_starts())
            .withColumn("year_month", month_label("window_start"))
            .filter(F.col("year_month").isin(partitions))
            .groupBy("year_month", "window_start", "movie_id")
            .agg(*merged_totals())
        )
        candidates = filter_min_support(window_totals, self.rules.min_ratings)
        order_by = [F.desc("num_ratings"), "movie_id"]
        top_movies = get_top_k_rows(
            candidates, order_by, self.rules.movies, per=["window_start"]
        )
        columns = ["window_start", "place", "movie_id", "num_ratings", "avg_rating"]
        self.chart.replace_partitions(
            top_movies.select(*columns, "year_month"), partitions, load
        )

    def result(self) -> DataFrame:
        return self.chart.read().drop("year_month")

    def _months_covered(self, start_months: Sequence[ReportWindow]) -> set[str]:
        """Return the months overlapped by any window that starts in ``start_months``."""
        lookahead = timedelta(days=self.days - 2)
        spans = (
            months_between(month.start, month.end + lookahead) for month in start_months
        )
        return {month.year_month for span in spans for month in span}

    def _window_starts(self) -> Column:
        start_dates = F.array(
            *(F.date_sub("day", offset) for offset in range(self.days))
        )
        return F.explode(start_dates).alias("window_start")


class CurrentMovieScores(StreamJob):
    """Maintains each movie's mean rating, using only the latest rating from each user.

    A revised rating is applied as a delta from the one it replaces, so a movie's other ratings are
    never re-aggregated. Scores are hash-partitioned by movie into ``buckets`` buckets.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        super().__init__(spark, root)
        self.scores = RunningTotals(spark, f"{root}/scores", ["bucket", "movie_id"])
        self._bucket, self._buckets = hash_bucket(
            self.scores.table, "movie_id", buckets
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_score_deltas(rename_to_fact_columns(clean_ratings(stream)))

    def merge(self, batch: DataFrame, load: Load) -> None:
        self.scores.add(batch.select("*", self._bucket), load, buckets=self._buckets)

    def result(self) -> DataFrame:
        return self.scores.table.read().select(
            "movie_id",
            F.col("num_ratings").alias("num_users"),
            mean_rating().alias("avg_rating"),
        )
