"""Ratings by movie.

Each analysis pre-aggregates the ratings by movie and day, month or rating value. Window functions
run over these totals, so popular movies do not cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.functions.numbers import (
    mean_rating,
    merged_totals,
    rounded_ratio,
    tenths,
    integer_divide,
)
from reelmart.functions.text import release_decade
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.operators.numbering import rank_rows
from reelmart.operators.periods import aggregate_movie_totals
from reelmart.operators.rankings import DEFAULT_RULES, filter_min_support
from reelmart.scratch import materialize

# For products of two counts, which can exceed 64 bits.
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def weighted_ranking(
    ratings: DataFrame, movies: DataFrame, prior_weight: int = 25
) -> DataFrame:
    """Rank every movie by Bayesian average, adding ``prior_weight`` ratings at the global mean."""
    totals = materialize(
        movies.select("movie_id", "title")
        .join(aggregate_movie_totals(ratings), "movie_id", "left")
        .fillna(0, ["num_ratings", "rating_sum"])
    )
    global_mean = totals.agg(*merged_totals()).select(mean_rating()).first()[0]
    sum_hundredths = (F.col("rating_sum") * 100).cast(_WIDE_DECIMAL_TYPE) + int(
        (global_mean or 0) * 100
    ) * prior_weight
    score = rounded_ratio(
        sum_hundredths, (F.col("num_ratings") + prior_weight) * 100, 4
    )
    scored = totals.filter(F.lit(global_mean is not None)).select(
        "movie_id", "title", "num_ratings", score.alias("score")
    )
    return rank_rows(scored, [F.desc("score"), "movie_id"])


def monthly_rank_movers(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = DEFAULT_RULES.min_ratings
) -> DataFrame:
    """Rank all eligible movies by monthly mean, with prior rank and consecutive months ranked."""
    month = dates.month_number(dates.utc_date("rating_time")).alias("month")
    eligible = (
        filter_min_support(aggregate_movie_totals(ratings, month), min_ratings)
        .join(movies.select("movie_id"), "movie_id")
        .select("month", "movie_id", "avg_rating")
    )
    ranked = rank_rows(eligible, [F.desc("avg_rating"), "movie_id"], per=["month"])

    window = Window.partitionBy("movie_id").orderBy("month")
    is_consecutive = F.lag("month").over(window).eqNullSafe(F.col("month") - 1)
    streak_start = F.max(F.when(F.col("previous_place").isNull(), F.col("month"))).over(
        window
    )
    return ranked.withColumn(
        "previous_place", F.when(is_consecutive, F.lag("place").over(window))
    ).select(
        dates.month_label(dates.month_from_number(F.col("month"))).alias("year_month"),
        "movie_id",
        "avg_rating",
        "place",
        "previous_place",
        (F.col("previous_place") - F.col("place")).alias("places_gained"),
        (F.col("month") - streak_start + 1).alias("months_in_a_row"),
    )


def rating_timeline(ratings: DataFrame, recent_days: int = 30) -> DataFrame:
    """Return each movie's count per day with ratings, plus cumulative and rolling count and mean."""
    return (
        _daily_totals(ratings)
        .withColumns(
            _totals_over("total", _day_range_window(Window.unboundedPreceding, 0))
        )
        .withColumns(_totals_over("recent", _day_range_window(1 - recent_days, 0)))
        .select(
            "movie_id",
            F.date_from_unix_date("day").alias("rating_date"),
            "day_ratings",
            "total_ratings",
            _mean_column("total"),
            "recent_ratings",
            _mean_column("recent"),
        )
    )


def rating_bursts(
    ratings: DataFrame, min_ratings: int = 20, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Find days on which a movie's rating count spikes.

    The count must reach both ``min_ratings`` and ``factor`` times the movie's average daily count
    over the preceding ``prior_days``.
    """
    day_count = F.col("day_ratings")
    prior_count = F.col("prior_ratings")
    return (
        _daily_totals(ratings)
        .withColumns(_totals_over("prior", _day_range_window(-prior_days, -1)))
        .filter(
            (day_count >= min_ratings)
            & (day_count * prior_days >= prior_count * factor)
        )
        .select(
            "movie_id",
            F.date_from_unix_date("day").alias("rating_date"),
            "day_ratings",
            "prior_ratings",
            _mean_column("day"),
            _mean_column("prior"),
        )
    )


def rating_spread(
    ratings: DataFrame, min_ratings: int = DEFAULT_RULES.min_ratings
) -> DataFrame:
    """Compute the exact quartiles, mode and sample standard deviation of each movie's ratings.

    A rating has at most 46 possible values, so all statistics are derived from a small histogram.
    """
    movie_window = Window.partitionBy("movie_id")
    histogram = (
        filter_non_null_ids(ratings, "movie_id")
        .groupBy("movie_id", "rating")
        .agg(F.count("*").alias("votes"))
        .withColumn("so_far", F.sum("votes").over(movie_window.orderBy("rating")))
        .withColumn("num_ratings", F.sum("votes").over(movie_window))
        .filter(F.col("num_ratings") >= min_ratings)
    )
    n = F.col("num_ratings")
    votes = F.col("votes")
    value = tenths(F.col("rating"))

    def quartile(q: int) -> Column:
        return F.min(F.when(F.col("so_far") * 4 >= n * q, F.col("rating")))

    total = F.sum(votes * value).cast(_WIDE_DECIMAL_TYPE)
    sum_squares = F.sum(votes * value * value).cast(_WIDE_DECIMAL_TYPE)
    variance = F.try_divide(
        (sum_squares * n - total * total).cast("double"), (n - 1.0) * n
    )
    return histogram.groupBy("movie_id", "num_ratings").agg(
        quartile(1).alias("lower_quartile"),
        quartile(2).alias("median_rating"),
        quartile(3).alias("upper_quartile"),
        F.max_by("rating", votes * 100 - value).alias("common_rating"),
        (F.sqrt(variance) / 10).alias("rating_stddev"),
    )


def release_decade_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movie count, rating count and mean per rating year and release decade."""
    decades = movies.select("movie_id", release_decade("title").alias("release_decade"))
    return (
        _yearly_totals(ratings)
        .join(decades, "movie_id")
        .groupBy("rating_year", "release_decade")
        .agg(F.count("*").alias("num_movies"), *merged_totals())
        .withColumn("avg_rating", mean_rating())
        .drop("rating_sum")
    )


def popularity_concentration(ratings: DataFrame) -> DataFrame:
    """Measure how concentrated each year's ratings are among the most rated movies.

    Returns the share of ratings going to the top 1% of movies, the number of movies that account
    for 80% of ratings, and the Gini index.

    Movies with equal rating counts are grouped into one tier. T ratings allow at most sqrt(2T)
    distinct counts, so each year's window partition stays small regardless of the number of movies.
    """
    count, tier_size = F.col("count"), F.col("movies")
    year_window = Window.partitionBy("rating_year")
    running_window = year_window.orderBy(F.desc("count"))
    tiers = (
        _yearly_totals(ratings)
        .groupBy("rating_year", F.col("num_ratings").alias("count"))
        .agg(F.count("*").alias("movies"))
        .withColumns(
            {
                "num_movies": F.sum(tier_size).over(year_window),
                "num_ratings": F.sum(tier_size * count).over(year_window),
                "movies_above": F.sum(tier_size).over(running_window) - tier_size,
                "ratings_above": F.sum(tier_size * count).over(running_window)
                - tier_size * count,
            }
        )
    )
    n = F.col("num_movies")
    total = F.col("num_ratings")
    movies_above = F.col("movies_above")

    def clamp_to_tier(movies_needed: Column) -> Column:
        return F.greatest(F.least(movies_needed, tier_size), F.lit(0))

    in_top_percent = clamp_to_tier(integer_divide(n + 99, 100) - movies_above)
    scaled_shortfall = total * 4 - F.col("ratings_above") * 5
    in_80_percent = clamp_to_tier(
        integer_divide(scaled_shortfall + count * 5 - 1, count * 5)
    )
    gini_term = (count * tier_size).cast(_WIDE_DECIMAL_TYPE) * (
        n - movies_above * 2 - tier_size
    )
    return tiers.groupBy("rating_year", "num_movies", "num_ratings").agg(
        (F.sum(in_top_percent * count) / total).alias("top_percent_share"),
        F.sum(in_80_percent).alias("movies_for_80_percent"),
        (F.sum(gini_term).cast("double") / (n.cast("double") * total)).alias("gini"),
    )


def _yearly_totals(ratings: DataFrame) -> DataFrame:
    return aggregate_movie_totals(
        ratings, dates.utc_year("rating_time").alias("rating_year")
    )


def _daily_totals(ratings: DataFrame) -> DataFrame:
    return aggregate_movie_totals(
        ratings, dates.utc_day_number("rating_time").alias("day")
    ).select(
        "movie_id",
        "day",
        F.col("num_ratings").alias("day_ratings"),
        tenths(F.col("rating_sum")).alias("day_tenths"),
    )


def _day_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("movie_id").orderBy("day").rangeBetween(start, end)


def _totals_over(prefix: str, window: WindowSpec) -> dict[str, Column]:
    return {
        f"{prefix}_{metric}": F.coalesce(F.sum(f"day_{metric}").over(window), F.lit(0))
        for metric in ("ratings", "tenths")
    }


def _mean_column(prefix: str) -> Column:
    mean = rounded_ratio(F.col(f"{prefix}_tenths"), F.col(f"{prefix}_ratings") * 10, 2)
    return mean.alias(f"{prefix}_avg")
