"""Ratings by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import (
    month_label,
    utc_date,
    utc_month,
    utc_year,
    weekday_number,
)
from reelmart.functions.numbers import bit_mask, mean_rating, merged_totals
from reelmart.functions.text import distinct_genres
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.operators.numbering import get_top_k_rows
from reelmart.operators.periods import aggregate_movie_totals
from reelmart.operators.rankings import (
    DEFAULT_RULES,
    RankingRules,
    aggregate_genre_totals,
    filter_min_support,
)
from reelmart.operators.star import join_movies
from reelmart.scratch import with_bounded_tasks, materialize


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return one ``(movie_id, genre)`` row per distinct genre of each movie."""
    return movies.select(
        "movie_id", F.explode(distinct_genres("genres")).alias("genre")
    )


def genre_month_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate rating totals by genre and ``month`` (the first day of the month)."""
    totals = aggregate_movie_totals(ratings, utc_month("rating_time").alias("month"))
    return aggregate_genre_totals(totals, movies, per=["month"])


def genre_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count and mean per month and genre."""
    return genre_month_totals(ratings, movies).select(
        month_label("month").alias("year_month"),
        "genre",
        F.col("num_ratings").alias("total_ratings"),
        mean_rating().alias("avg_rating"),
    )


@with_bounded_tasks(fan_out=2)
def genre_weekday_cube(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a genre and weekday cube of rating count, user count and mean; null marks a subtotal.

    A plain cube over exploded genres would count a rating once per genre in its subtotals.
    Instead, every movie gets one extra row with a null genre. Weekdays are packed into a bitmask,
    so each user is shuffled once per genre rather than once per cell.
    """
    subtotal_rows = movies.select("movie_id", F.lit(None).cast("string").alias("genre"))
    genre_bridge = materialize(movie_genres(movies).unionByName(subtotal_rows))
    weekday_mask = bit_mask(weekday_number(utc_date("rating_time")))
    totals = (
        aggregate_movie_totals(ratings, weekday_mask.alias("weekdays"))
        .join(genre_bridge, "movie_id")
        .groupBy("genre", "weekdays")
        .agg(*merged_totals())
    )
    user_counts = (
        join_movies(filter_non_null_ids(ratings, "user_id"), genre_bridge)
        .groupBy("user_id", "genre")
        .agg(F.bit_or(weekday_mask).alias("weekdays"))
        .groupBy("genre", "weekdays")
        .agg(F.count("*").alias("users"))
    )
    weekday = F.col("weekday_no")
    return (
        totals.unionByName(user_counts, allowMissingColumns=True)
        .withColumn("weekday_no", F.explode(F.lit([*range(1, 8), None])))
        .filter(weekday.isNull() | (F.getbit("weekdays", weekday) == 1))
        .groupBy("genre", "weekday_no")
        .agg(*merged_totals(), F.coalesce(F.sum("users"), F.lit(0)).alias("num_users"))
        .withColumn("avg_rating", mean_rating())
        .drop("rating_sum")
    )


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top-rated movies per genre and rating year."""
    totals = aggregate_movie_totals(
        ratings, utc_year("rating_time").alias("rating_year")
    )
    candidates = (
        filter_min_support(totals, rules.min_ratings)
        .join(movies, "movie_id")
        .withColumn("genre", F.explode(distinct_genres("genres")))
    )
    group_cols = ["rating_year", "genre"]
    return get_top_k_rows(
        candidates, [F.desc("avg_rating"), "movie_id"], rules.movies, group_cols
    ).select(*group_cols, "place", "movie_id", "title", "num_ratings", "avg_rating")
