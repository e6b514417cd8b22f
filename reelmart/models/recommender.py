"""Personalized recommendations from a mixture model over movie communities.

Movies are grouped into communities with shared audiences. A user's preferences are the share of
their movies in each community, smoothed towards the global shares. A movie's score is
P(community | user) * P(movie | community).

All users therefore share the same ranking within a community. The best unrated movies are at the
top of a few rankings, so the exact top k can be found without scoring every user-movie pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.analytics.affinity import get_user_movie_pairs
from reelmart.operators.graphs import detect_audience_communities
from reelmart.operators.numbering import rank_rows
from reelmart.operators.skew import join_lookup, co_split_hot_keys
from reelmart.operators.stacking import union_by_name
from reelmart.operators.suggestions import best_unseen
from reelmart.scratch import with_bounded_tasks, materialize

# Label of the global ranking, the fallback for communities in which a user has no ratings.
_OVERALL = "overall"

# Rankings are joined in pages. Most users need only the first page of each.
_RANKS_PER_PAGE = 32


@with_bounded_tasks(fan_out=2)
def recommend_movies(
    ratings: DataFrame, k: int = 10, prior_weight: float = 1.0
) -> DataFrame:
    """Return each user's top ``k`` unrated movies as ``(user_id, place, movie_id, score)``."""
    user_movies = get_user_movie_pairs(ratings)
    ranking_key = F.explode(F.array(F.col("community").cast("string"), F.lit(_OVERALL)))
    memberships = detect_audience_communities(user_movies).withColumn(
        "community", ranking_key
    )
    rankings = materialize(
        rank_rows(memberships, [F.desc("degree"), "movie_id"], per=["community"])
    )

    preferences = materialize(
        _compute_user_preferences(user_movies, rankings, prior_weight)
    )
    splits = co_split_hot_keys(
        user_movies, _generate_candidates(preferences, rankings, k), "user_id"
    )
    return union_by_name(
        best_unseen(candidates, seen, F.max("score"), k) for seen, candidates in splits
    )


def _generate_candidates(
    preferences: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return ``(user_id, movie_id, score)`` for a superset of each user's top ``k`` unseen movies.

    The first ``seen + k`` entries of a ranking contain at least ``k`` unseen movies. The score at
    that depth is therefore a lower bound for the user's candidates from every ranking.
    """
    join_keys = ["community", "place"]
    depth = F.col("seen") + k
    score = F.col("weight") * F.col("degree")
    threshold = F.coalesce(F.max(score).over(Window.partitionBy("user_id")), F.lit(0.0))
    with_thresholds = materialize(
        join_lookup(
            preferences.withColumn("place", depth), rankings, join_keys, "left"
        ).select(*preferences.columns, threshold.alias("bar"))
    )
    page_start = (F.col("place") - (F.col("place") - 1) % _RANKS_PER_PAGE).alias("page")
    entries = F.collect_list(F.struct("place", "movie_id", "degree")).alias("entries")
    pages = rankings.groupBy("community", page_start).agg(entries)
    required_page = F.explode(F.sequence(F.lit(1), depth, F.lit(_RANKS_PER_PAGE)))
    return (
        join_lookup(
            with_thresholds.withColumn("page", required_page),
            pages,
            ["community", "page"],
        )
        .select(*with_thresholds.columns, F.inline("entries"))
        .filter((F.col("place") <= depth) & (score >= F.col("bar")))
        .select("user_id", "movie_id", score.alias("score"))
    )


def _compute_user_preferences(
    user_movies: DataFrame, rankings: DataFrame, prior_weight: float
) -> DataFrame:
    """Return the rated movie count (``seen``) and score ``weight`` per user and community.

    A movie's score is ``weight`` times its number of raters.
    """
    seen_counts = (
        join_lookup(user_movies, rankings.select("movie_id", "community"), "movie_id")
        .groupBy("user_id", "community")
        .agg(F.count("*").alias("seen"))
    )
    volumes = rankings.groupBy("community").agg(F.sum("degree").alias("volume"))
    total_seen = F.max("seen").over(Window.partitionBy("user_id"))
    affinity = F.when(F.col("community") == _OVERALL, 0.0).otherwise(
        F.col("seen") / F.col("volume")
    )
    weight = (affinity + prior_weight / max(user_movies.count(), 1)) / (
        total_seen + prior_weight
    )
    return join_lookup(seen_counts, volumes, "community").select(
        "user_id", "community", "seen", weight.alias("weight")
    )
