"""Anomaly scores for accounts with unusual rating behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.movies import rating_bursts
from reelmart.functions.dates import utc_date
from reelmart.operators.cleaning import MAX_RATING, MIN_RATING, filter_non_null_ids
from reelmart.operators.periods import aggregate_movie_totals
from reelmart.operators.skew import join_lookup
from reelmart.scratch import materialize

SIGNALS = (
    "peak_per_minute",
    "extreme_share",
    "flood_share",
    "disagreement",
    "monotony",
)

# Number of ratings at which an account's confidence factor is 0.5.
HALF_CONFIDENCE_RATINGS = 5

# Floor on the standard deviation, so a signal that is nearly always zero can't dominate the score.
MIN_SPREAD = 0.1


def score_suspicious_raters(ratings: DataFrame) -> DataFrame:
    """Return one row per user with five signals, an anomaly ``score`` and its ``main_signal``.

    * ``peak_per_minute``: the maximum number of ratings in one minute.
    * ``extreme_share``: the fraction of ratings at the minimum or maximum value.
    * ``flood_share``: the fraction given to a movie on a day when it had a rating burst.
    * ``disagreement``: the mean absolute deviation from each movie's mean rating.
    * ``monotony``: 1 for multiple identical ratings, decaying as their variance grows.

    Each signal is converted to a z-score across all users and floored at zero. The score is the
    L2 norm of those z-scores, scaled down for accounts with few ratings.
    """
    signals = materialize(_compute_signals(ratings))
    features = {name: F.col(name).cast("double") for name in SIGNALS}
    features["peak_per_minute"] = F.log("peak_per_minute")
    stats = signals.agg(
        *(F.array(F.avg(v), F.stddev_pop(v)) for v in features.values())
    ).first()
    z_scores = [
        F.greatest((value - mean) / max(stddev or 0, MIN_SPREAD), F.lit(0.0))
        for value, (mean, stddev) in zip(features.values(), stats)
    ]
    confidence = F.col("num_ratings") / (F.col("num_ratings") + HALF_CONFIDENCE_RATINGS)
    score = F.sqrt(sum(z * z for z in z_scores)) * confidence
    max_position = F.array_position(F.array(*z_scores), F.greatest(*z_scores)).cast(
        "int"
    )
    main_signal = F.when(
        F.col("score") > 0, F.element_at(F.lit(list(SIGNALS)), max_position)
    )
    return signals.withColumn("score", score).withColumn("main_signal", main_signal)


def _compute_signals(ratings: DataFrame) -> DataFrame:
    movie_mean = F.col("rating_sum").cast("double") / F.col("num_ratings")
    movie_means = aggregate_movie_totals(ratings).select(
        "movie_id", movie_mean.alias("consensus")
    )
    bursts = rating_bursts(ratings).select(
        "movie_id", "rating_date", F.lit(1).alias("flooded")
    )
    enriched = filter_non_null_ids(ratings, "user_id").withColumn(
        "rating_date", utc_date("rating_time")
    )
    enriched = join_lookup(enriched, movie_means, "movie_id", "left")
    enriched = join_lookup(enriched, bursts, ["movie_id", "rating_date"], "left")

    rating = F.col("rating").cast("double")
    by_minute = enriched.groupBy(
        "user_id", F.floor(F.unix_seconds("rating_time") / 60)
    ).agg(
        F.count("*").alias("ratings"),
        F.count_if(F.col("rating").isin(MIN_RATING, MAX_RATING)).alias("extremes"),
        F.count("flooded").alias("flooded"),
        F.sum(F.coalesce(F.abs(rating - F.col("consensus")), F.lit(0.0))).alias(
            "distance"
        ),
        F.sum(rating).alias("values"),
        F.sum(rating * rating).alias("squares"),
    )

    def mean(total_col: str) -> Column:
        return F.sum(total_col) / F.sum("ratings")

    variance = F.greatest(mean("squares") - mean("values") ** 2, F.lit(0.0))
    return by_minute.groupBy("user_id").agg(
        F.sum("ratings").alias("num_ratings"),
        F.max("ratings").alias("peak_per_minute"),
        mean("extremes").alias("extreme_share"),
        mean("flooded").alias("flood_share"),
        mean("distance").alias("disagreement"),
        F.when(F.sum("ratings") > 1, F.exp(-4 * variance))
        .otherwise(0.0)
        .alias("monotony"),
    )
