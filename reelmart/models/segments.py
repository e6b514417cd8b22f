"""User segmentation by the distribution of genres rated."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import distinct_genres
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.operators.numbering import rank_rows
from reelmart.operators.skew import join_lookup
from reelmart.operators.star import join_movies
from reelmart.scratch import with_bounded_tasks
from reelmart.session import run_concurrently


@with_bounded_tasks(fan_out=2)
def genre_profiles(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = 10
) -> DataFrame:
    """Return ``(user_id, profile)``, where ``profile`` is the user's array of genre shares.

    Only users with at least ``min_ratings`` ratings of movies that have a genre are included.
    """
    labels = movies.select(
        "movie_id", F.posexplode(distinct_genres("genres")).alias("position", "genre")
    )
    genre_index = rank_rows(labels.select("genre").distinct(), ["genre"])
    indexed_labels = join_lookup(labels, genre_index, "genre").drop("genre")
    counts = (
        join_movies(filter_non_null_ids(ratings, "user_id"), indexed_labels)
        .groupBy("user_id", "place")
        .agg(
            F.count("*").alias("votes"),
            F.count_if(F.col("position") == 0).alias("ratings"),
        )
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "votes"))).alias(
                "votes"
            ),
            F.sum("votes").alias("total"),
            F.sum("ratings").alias("ratings"),
        )
        .filter(F.col("ratings") >= min_ratings)
    )
    profile = F.transform(
        F.sequence(F.lit(1), F.lit(genre_index.count())),
        lambda index: F.coalesce(F.col("votes")[index], F.lit(0)) / F.col("total"),
    )
    return counts.select("user_id", profile.alias("profile"))


def cluster_users_by_taste(
    ratings: DataFrame,
    movies: DataFrame,
    num_segments: int = 8,
    num_runs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``(user_id, segment)`` from the lowest-cost of ``num_runs`` k-means runs."""
    profiles = genre_profiles(ratings, movies)
    min_hash, max_hash = profiles.agg(
        F.min(F.hash("profile")), F.max(F.hash("profile"))
    ).first()
    if min_hash == max_hash:
        # K-means can't handle fewer than two distinct profiles.
        return profiles.select("user_id", F.lit(0).alias("segment"))
    features = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(k=num_segments, tol=1e-3, predictionCol="segment")
    estimators = [k_means.copy({k_means.seed: seed + run}) for run in range(num_runs)]
    models = run_concurrently(
        ratings.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select("user_id", "segment")
