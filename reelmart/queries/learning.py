"""Machine learning queries that each train and apply a model in a single call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import (
    anomalies,
    churn,
    forecast,
    genre_inference,
    rating_bias,
    recommender,
    segments,
)
from reelmart.queries.defaults import TRAINING_CUTOFF
from reelmart.sources.datasets import StagedData
from reelmart.windows import before


def debiased_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores adjusted for per-user rating bias."""
    return rating_bias.debiased_movie_scores(StagedData(spark, data_dir).ratings())


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings before the cutoff and return actual and predicted ratings after it."""
    return rating_bias.predict_ratings(
        StagedData(spark, data_dir).ratings(), TRAINING_CUTOFF
    )


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user, based on ratings before the cutoff."""
    ratings = StagedData(spark, data_dir).ratings()
    return recommender.recommend_movies(
        ratings.filter(before("rating_time", TRAINING_CUTOFF))
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the genre distribution of their ratings."""
    data = StagedData(spark, data_dir)
    return segments.cluster_users_by_taste(data.ratings(), data.movies())


def predict_user_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active user's churn probability for the quarter after the cutoff."""
    return churn.predict_churn(StagedData(spark, data_dir).ratings(), TRAINING_CUTOFF)


def infer_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a genre for each popular movie from its audience rather than its own labels."""
    data = StagedData(spark, data_dir)
    return genre_inference.infer_genres(data.ratings(), data.movies())


def forecast_genre_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly rating counts per genre for the post-cutoff quarter."""
    data = StagedData(spark, data_dir)
    return forecast.forecast_genre_volume(
        data.ratings(), data.movies(), TRAINING_CUTOFF
    )


def score_suspicious_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account's rating behaviour, with the reason for it."""
    return anomalies.score_suspicious_raters(StagedData(spark, data_dir).ratings())
