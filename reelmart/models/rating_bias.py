"""Baseline rating model: a global mean plus a movie bias and a user bias."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import rating_totals, tenths
from reelmart.operators.cleaning import MAX_RATING, MIN_RATING, filter_non_null_ids
from reelmart.operators.skew import RepeatedJoin, RoutedJoin, join_lookup
from reelmart.scratch import keeps_only_result, materialize
from reelmart.windows import before

_USER_MOVIE_KEY = ("user_id", "movie_id")


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model.

    ``movies`` and ``users`` hold an id, its bias (``offset``) and its rating count (``support``).
    """

    mean: float
    movies: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating to user-movie pairs. Unseen ids have zero bias."""
        scored = pairs.withColumn("predicted", F.lit(self.mean))
        for key, biases in (("movie_id", self.movies), ("user_id", self.users)):
            scored = join_lookup(scored, biases.select(key, "offset"), key, "left")
            adjusted = F.col("predicted") + F.coalesce("offset", F.lit(0.0))
            scored = scored.withColumn("predicted", adjusted).drop("offset")
        low = F.lit(float(MIN_RATING))
        high = F.lit(float(MAX_RATING))
        clipped = F.least(F.greatest("predicted", low), high)
        return scored.select(*pairs.columns, clipped.alias("predicted"))


def fit_bias_model(
    ratings: DataFrame, iterations: int = 10, damping: float = 5
) -> BiasModel:
    """Fit biases by alternating least squares, movies first, with user biases initialized to zero.

    ``damping`` is the regularization strength, equivalent to that many zero-residual ratings.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    scaled = filter_non_null_ids(ratings, *_USER_MOVIE_KEY).select(
        *_USER_MOVIE_KEY, tenths(F.col("rating")).alias("tenths")
    )
    training = materialize(scaled)
    mean = (
        training.agg(F.avg("tenths") / 10).first()[0]
        or float(MIN_RATING + MAX_RATING) / 2
    )
    residuals = training.select(
        *_USER_MOVIE_KEY, (F.col("tenths") / 10 - mean).alias("excess")
    )
    support = F.count("*").alias("support")
    bias = (F.sum(F.col("excess") - F.col("offset")) / (F.count("*") + damping)).alias(
        "offset"
    )

    def fit_movie_biases(with_user_biases: DataFrame) -> DataFrame:
        return materialize(with_user_biases.groupBy("movie_id").agg(bias, support))

    movie_biases = fit_movie_biases(residuals.withColumn("offset", F.lit(0.0)))
    with (
        RoutedJoin(residuals, "movie_id", home="user_id") as by_movie,
        RepeatedJoin(residuals, "user_id") as by_user,
    ):
        for _ in range(iterations - 1):
            user_biases = by_movie.join(movie_biases).groupBy("user_id").agg(bias)
            movie_biases = fit_movie_biases(by_user.join(user_biases))
    user_biases = (
        join_lookup(residuals, movie_biases, "movie_id")
        .groupBy("user_id")
        .agg(bias, support)
    )
    return BiasModel(mean, movie_biases, user_biases)


@keeps_only_result
def debiased_movie_scores(ratings: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each movie's mean rating adjusted for user bias."""
    model = fit_bias_model(ratings, iterations)
    score = (F.col("offset") + model.mean).alias("score")
    return model.movies.select("movie_id", F.col("support").alias("num_ratings"), score)


def predict_ratings(ratings: DataFrame, cutoff: date, iterations: int = 3) -> DataFrame:
    """Train on ratings before ``cutoff`` and return ``actual`` and ``predicted`` for the rest."""
    is_training = before("rating_time", cutoff)
    model = fit_bias_model(ratings.filter(is_training), iterations)
    holdout = (
        filter_non_null_ids(ratings.filter(~is_training), *_USER_MOVIE_KEY)
        .groupBy(*_USER_MOVIE_KEY)
        .agg(*rating_totals())
    )
    actual = F.col("rating_sum").cast("double") / F.col("num_ratings")
    return model.predict(holdout.select(*_USER_MOVIE_KEY, actual.alias("actual")))
