"""Approximate queries based on data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import sketches
from reelmart.scratch import scratch_folder
from reelmart.sources.datasets import StagedData
from reelmart.sources.tables import Table


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per genre and month, then estimate distinct users per period from them."""
    data = StagedData(spark, data_dir)
    table = Table(spark, scratch_folder(spark, "audience-sketches"))
    stored_sketches = sketches.store_genre_audience_sketches(
        table, data.ratings(), data.movies()
    )
    return sketches.genre_audience(stored_sketches)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres."""
    data = StagedData(spark, data_dir)
    return sketches.audience_overlap(data.ratings(), data.movies())


def approx_rating_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time between a user's consecutive ratings, by year."""
    return sketches.rating_gap_quantiles(StagedData(spark, data_dir).ratings())


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: movies with at least 0.5% of a year's ratings."""
    return sketches.most_rated_movies(StagedData(spark, data_dir).ratings())
