"""Approximate analytics using mergeable sketches, which shuffle bounded state instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.genres import movie_genres
from reelmart.functions.dates import month_label, utc_month, utc_year
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.operators.numbering import rank_rows
from reelmart.operators.sequences import get_consecutive_pairs
from reelmart.operators.star import join_movies
from reelmart.scratch import with_bounded_tasks
from reelmart.session import temporary_settings
from reelmart.sources.tables import Table

# Sketches of 2 ** 14 entries count distinct users with a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# With this many counters, the error of a frequent-items count is below 0.03% of all rows.
TRACKED_MOVIES = 10_000

# By default, a task falls back to sort-based aggregation at 128 sketches. 2048 take 32 MB.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}


def genre_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of user ids per genre and month, each at most 16 kB."""
    return (
        join_movies(filter_non_null_ids(ratings, "user_id"), movie_genres(movies))
        .groupBy("genre", utc_month("rating_time").alias("month"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
        .select("genre", month_label("month").alias("year_month"), "users")
    )


def store_genre_audience_sketches(
    table: Table, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Overwrite ``table`` with ``genre_audience_sketches`` and return the stored sketches."""
    with temporary_settings(table.spark, _SKETCH_AGGREGATION_CONF):
        return table.replace(genre_audience_sketches(ratings, movies))


def genre_audience(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct users per genre by month, year and overall."""
    periods = F.array("year_month", F.substring("year_month", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("genre", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    )


def audience_overlap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each genre pair using Theta sketches.

    Ratings are first aggregated to one sketch per genre, so the self-join emits one row per pair.
    """
    sketches = rank_rows(
        join_movies(filter_non_null_ids(ratings, "user_id"), movie_genres(movies))
        .groupBy("genre")
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users")),
        ["genre"],
    )
    preceding_ranks = F.explode(F.sequence(F.lit(0), F.col("place") - 1))
    left = sketches.toDF("genre_a", "users_a", "place_a")
    right = sketches.select("genre", "users", preceding_ranks).toDF(
        "genre_b", "users_b", "place_a"
    )
    union = F.theta_sketch_estimate(F.theta_union("users_a", "users_b", SKETCH_BITS))
    overlap = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return (
        left.join(right, "place_a")
        .select(
            "genre_a",
            "genre_b",
            union.alias("approx_either"),
            overlap.alias("approx_both"),
        )
        .withColumn("approx_both", F.least("approx_both", "approx_either"))
    )


@with_bounded_tasks()
def rating_gap_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate yearly percentiles of the seconds between a user's consecutive rating times.

    Each gap is assigned to the year of the later rating.
    """
    gap = F.unix_seconds("current") - F.unix_seconds("previous")
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        get_consecutive_pairs(ratings, "rating_time")
        .groupBy(utc_year("current").alias("rating_year"))
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.count("*").alias("num_gaps"),
            F.percentile_approx(gap, fractions, QUANTILE_ACCURACY).alias("gap_seconds"),
        )
        .select(
            "rating_year",
            "num_gaps",
            F.inline(F.arrays_zip("percentile", "gap_seconds")),
        )
        .select("rating_year", "percentile", "num_gaps", "gap_seconds")
    )


def most_rated_movies(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find movies with at least ``min_share`` of a year's ratings using a frequent-items sketch.

    The threshold is lowered by 10%, more than the sketch's maximum error, to avoid false negatives.
    """
    threshold = 0.9 * min_share
    max_tracked = max(TRACKED_MOVIES, round(50 / min_share))
    top_movies = F.call_function(
        "approx_top_k",
        F.col("movie_id"),
        F.lit(int(1 / threshold) + 1),
        F.lit(max_tracked),
    )
    return (
        filter_non_null_ids(ratings, "movie_id")
        .groupBy(utc_year("rating_time").alias("rating_year"))
        .agg(top_movies.alias("leaders"), F.count("*").alias("year_ratings"))
        .select("rating_year", F.inline("leaders"), "year_ratings")
        .toDF("rating_year", "movie_id", "approx_ratings", "year_ratings")
        .filter(F.col("approx_ratings") >= F.col("year_ratings") * threshold)
    )
