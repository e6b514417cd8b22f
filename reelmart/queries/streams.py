"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.scratch import scratch_folder
from reelmart.sources.datasets import StagedData
from reelmart.streaming.charts import CurrentMovieScores, MonthlyReports, TrendingMovies
from reelmart.streaming.engagement import DailyEngagement, UserSessions
from reelmart.streaming.ingestion import FeedToMaster, RatingFileLoader


def stream_csv_to_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files incrementally and count clean, dropped and malformed lines per file."""
    job = RatingFileLoader(spark, scratch_folder(spark, "stream"))
    return job.catch_up(StagedData(spark, data_dir).stream("rating_csv_lines"))


def stream_feed_to_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events, join to movies and append to a denormalized reporting table."""
    data = StagedData(spark, data_dir)
    job = FeedToMaster(spark, scratch_folder(spark, "stream"), data.movies())
    return job.catch_up(data.stream("rating_feed"))


def stream_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the four ranking reports for each month, including late-arriving ratings."""
    data = StagedData(spark, data_dir)
    job = MonthlyReports(spark, scratch_folder(spark, "stream"), data.movies())
    return job.catch_up(data.stream("rating_feed"))


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 10 movies by rating count for each 7-day sliding window."""
    job = TrendingMovies(spark, scratch_folder(spark, "stream"))
    return job.catch_up(StagedData(spark, data_dir).stream("rating_feed"))


def stream_current_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's average rating, using only the latest rating from each user."""
    job = CurrentMovieScores(spark, scratch_folder(spark, "stream"))
    return job.catch_up(StagedData(spark, data_dir).stream("rating_feed"))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ratings by user, merging sessions when a late rating closes the gap."""
    job = UserSessions(spark, scratch_folder(spark, "stream"))
    return job.catch_up(StagedData(spark, data_dir).stream("rating_feed"))


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact daily counts of ratings, active users and first-seen users."""
    job = DailyEngagement(spark, scratch_folder(spark, "stream"))
    return job.catch_up(StagedData(spark, data_dir).stream("rating_feed"))
