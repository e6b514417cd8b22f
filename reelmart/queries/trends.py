"""Analyses of genres, movies and users over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import genres, monitoring, movies, users
from reelmart.sources.datasets import StagedData


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and average rating per genre and month."""
    data = StagedData(spark, data_dir)
    return genres.genre_trends(data.ratings(), data.movies())


def genre_weekday_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and weekday, with subtotals that avoid double counting."""
    data = StagedData(spark, data_dir)
    return genres.genre_weekday_cube(data.ratings(), data.movies())


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by average rating for each genre and year."""
    data = StagedData(spark, data_dir)
    return genres.top_movies_per_genre(data.ratings(), data.movies())


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by Bayesian average rating to limit the effect of small samples."""
    data = StagedData(spark, data_dir)
    return movies.weighted_ranking(data.ratings(), data.movies())


def monthly_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's monthly rank, month-over-month change and consecutive months ranked."""
    data = StagedData(spark, data_dir)
    return movies.monthly_rank_movers(data.ratings(), data.movies())


def movie_rating_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's daily rating count with cumulative and 30-day rolling averages."""
    return movies.rating_timeline(StagedData(spark, data_dir).ratings())


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, mode and standard deviation of each movie's ratings."""
    return movies.rating_spread(StagedData(spark, data_dir).ratings())


def release_decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by release decade and rating year."""
    data = StagedData(spark, data_dir)
    return movies.release_decade_stats(data.ratings(), data.movies())


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each year's ratings are among the most-rated movies."""
    return movies.popularity_concentration(StagedData(spark, data_dir).ratings())


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each movie's daily rating count."""
    return movies.rating_bursts(StagedData(spark, data_dir).ratings())


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users, rating count and ratings per user for each month."""
    return users.user_engagement(StagedData(spark, data_dir).ratings())


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rating count, user count and average rating by month, quarter, year and overall."""
    return users.calendar_rollup(StagedData(spark, data_dir).ratings())


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity metrics, average rating and most-rated genre."""
    data = StagedData(spark, data_dir)
    return users.user_profiles(data.ratings(), data.movies())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first rating month."""
    return users.cohort_retention(StagedData(spark, data_dir).ratings())


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per month."""
    return users.user_lifecycle(StagedData(spark, data_dir).ratings())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-day, 7-day and 30-day active user counts for each day."""
    return users.rolling_active_users(StagedData(spark, data_dir).ratings())


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings using a 30-minute inactivity gap."""
    return users.rating_sessions(StagedData(spark, data_dir).ratings())


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and in which direction, users revise their rating of a movie."""
    return users.rating_revisions(StagedData(spark, data_dir).ratings())


def monthly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each month's volume, growth, users, average rating, top movie and top genre."""
    data = StagedData(spark, data_dir)
    return monitoring.monthly_digest(data.ratings(), data.movies())
