"""Impact of adding or removing ratings on the monthly rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.movies import rating_bursts
from reelmart.functions.dates import month_label, utc_date, utc_month
from reelmart.functions.numbers import merged_totals, rating_precedence, rating_totals
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.operators.periods import movie_month_totals
from reelmart.operators.rankings import (
    DEFAULT_RULES,
    RankingRules,
    compute_all_rankings,
)
from reelmart.operators.skew import join_lookup
from reelmart.scratch import with_bounded_tasks, materialize


def effect_of_late_ratings(
    ratings: DataFrame, late_ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the ranking changes from restating the reports to include ``late_ratings``."""
    return ranking_changes(
        movie_month_totals(ratings), movie_month_totals(late_ratings), movies
    )


def effect_of_removing_floods(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ranking changes from excluding each movie's ratings on its burst days."""
    join_keys = ["movie_id", "rating_date"]
    dated_ratings = ratings.withColumn("rating_date", utc_date("rating_time"))
    burst_ratings = join_lookup(
        dated_ratings, rating_bursts(ratings).select(join_keys), join_keys, "left_semi"
    )
    adjustments = movie_month_totals(burst_ratings).withColumns(
        {"num_ratings": -F.col("num_ratings"), "rating_sum": -F.col("rating_sum")}
    )
    return ranking_changes(movie_month_totals(ratings), adjustments, movies)


@with_bounded_tasks()
def effect_of_one_vote_per_user(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ranking changes from keeping only the latest rating per user, movie and month."""
    adjustments = (
        filter_non_null_ids(ratings, "user_id", "movie_id")
        .groupBy(utc_month("rating_time").alias("month"), "movie_id", "user_id")
        .agg(
            *rating_totals(),
            F.max_by("rating", rating_precedence()).alias("last_rating"),
        )
        .filter(F.col("num_ratings") > 1)
        .select(
            month_label("month").alias("year_month"),
            "movie_id",
            (1 - F.col("num_ratings")).alias("num_ratings"),
            (F.col("last_rating") - F.col("rating_sum")).alias("rating_sum"),
        )
    )
    return ranking_changes(movie_month_totals(ratings), adjustments, movies)


def ranking_changes(
    totals: DataFrame,
    adjustments: DataFrame,
    movies: DataFrame,
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the entries that ``entered``, ``left`` or ``moved`` after applying ``adjustments``.

    Both versions are ranked in one pass, and only for the months that have adjustments.
    """
    adjustments = materialize(adjustments)
    affected_months = [
        month for (month,) in adjustments.select("year_month").distinct().collect()
    ]
    versioned_totals = (
        totals.filter(F.col("year_month").isin(affected_months))
        .withColumn("is_new", F.explode(F.lit([False, True])))
        .unionByName(adjustments.withColumn("is_new", F.lit(True)))
        .groupBy("year_month", "is_new", "movie_id")
        .agg(*merged_totals())
        .filter(F.col("num_ratings") > 0)
    )
    old_rank = F.col("old_place")
    new_rank = F.col("new_place")
    change = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .otherwise("moved")
    )
    return (
        compute_all_rankings(versioned_totals, movies, ["year_month", "is_new"], rules)
        .groupBy("year_month", "report", "movie_id", "name")
        .agg(
            F.max(F.when(~F.col("is_new"), F.col("place"))).alias("old_place"),
            F.max(F.when(F.col("is_new"), F.col("place"))).alias("new_place"),
        )
        .filter(~old_rank.eqNullSafe(new_rank))
        .withColumn("change", change)
    )
