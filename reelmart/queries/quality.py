"""Data quality checks on the raw data, and the impact of quality issues on the rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import monitoring, quality, ranking_changes
from reelmart.operators.cleaning import clean_events
from reelmart.operators.periods import movie_month_totals
from reelmart.operators.rankings import find_cutoff_ties
from reelmart.sources.datasets import StagedData


def check_unique_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and conflicting duplicate ratings with the same user, movie and timestamp."""
    return quality.find_duplicate_ratings(StagedData(spark, data_dir).table("ratings"))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged ratings as dropped, unmatched in the movie join, or reportable."""
    data = StagedData(spark, data_dir)
    return quality.reconcile_layers(data.table("ratings"), data.table("movies"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies that are missing from the movie dimension."""
    data = StagedData(spark, data_dir)
    return quality.orphan_ratings(data.ratings(), data.table("movies"))


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and value range of each staged column."""
    data = StagedData(spark, data_dir)
    movies_profile = quality.profile_columns("movies", data.table("movies"))
    return movies_profile.unionByName(
        quality.profile_columns("ratings", data.table("ratings"))
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue entries with duplicate titles, which split a movie's ratings across IDs."""
    data = StagedData(spark, data_dir)
    return quality.duplicate_titles(data.ratings(), data.movies())


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delay and duplicate deliveries in the rating feed for each day."""
    return quality.feed_lateness(StagedData(spark, data_dir).table("rating_feed"))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's events received by month end and 1, 7 and 30 days later."""
    return quality.month_completeness(StagedData(spark, data_dir).table("rating_feed"))


def genre_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank and misspelt genre tokens, with their canonical labels and rating counts."""
    data = StagedData(spark, data_dir)
    return quality.genre_label_variants(data.ratings(), data.movies())


def late_rating_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ranking entries added, removed or moved by late-arriving feed ratings."""
    data = StagedData(spark, data_dir)
    events = clean_events(data.table("rating_feed"))
    return ranking_changes.effect_of_late_ratings(data.ratings(), events, data.movies())


def flood_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ranking entries added, removed or moved by excluding one-day rating spikes."""
    data = StagedData(spark, data_dir)
    return ranking_changes.effect_of_removing_floods(data.ratings(), data.movies())


def repeat_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ranking entries added, removed or moved by counting one vote per user."""
    data = StagedData(spark, data_dir)
    return ranking_changes.effect_of_one_vote_per_user(data.ratings(), data.movies())


def ranking_cut_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly rankings whose cutoff excludes entries tied with the last ranked entry."""
    data = StagedData(spark, data_dir)
    return find_cutoff_ties(
        movie_month_totals(data.ratings()), data.movies(), ["year_month"]
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with unusually low or high rating volume for their weekday."""
    return monitoring.volume_anomalies(StagedData(spark, data_dir).ratings())


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each month's rating distribution against the preceding year."""
    return monitoring.rating_drift(StagedData(spark, data_dir).ratings())
