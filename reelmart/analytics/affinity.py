"""Movie affinity: audience overlap, rating transitions and frequent itemsets."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.operators.cooccurrence import symmetrize_pairs, count_cooccurrences
from reelmart.operators.graphs import detect_audience_communities, compute_page_rank
from reelmart.operators.itemsets import find_frequent_itemsets
from reelmart.operators.numbering import get_top_k_rows
from reelmart.operators.sequences import get_consecutive_pairs
from reelmart.operators.skew import join_lookup, prepare_lookup, co_split_hot_keys
from reelmart.operators.stacking import union_by_name
from reelmart.operators.suggestions import best_unseen
from reelmart.scratch import with_bounded_tasks, keeps_only_result, materialize

# A user likes a movie if any of their ratings of it is at least this high.
MIN_LIKED_RATING = Decimal("4.0")

_USER_MOVIE_KEY = ("user_id", "movie_id")


def get_user_movie_pairs(ratings: DataFrame) -> DataFrame:
    """Materialize and return the distinct, non-null ``(user_id, movie_id)`` pairs."""
    return materialize(
        filter_non_null_ids(ratings, *_USER_MOVIE_KEY)
        .select(*_USER_MOVIE_KEY)
        .distinct()
    )


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    return get_user_movie_pairs(
        ratings.filter(F.col("rating") >= F.lit(MIN_LIKED_RATING))
    )


@with_bounded_tasks(fan_out=2)
def similar_movies(ratings: DataFrame, k: int = 10, min_users: int = 5) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by exact Jaccard similarity of audiences."""
    union_size = F.col("users_a") + F.col("users_b") - F.col("common_users")
    pairs = count_cooccurrences(get_user_movie_pairs(ratings), min_users)
    neighbours = symmetrize_pairs(
        pairs.withColumn("similarity", F.col("common_users") / union_size)
    )
    return (
        get_top_k_rows(
            neighbours, [F.desc("similarity"), "partner_id"], k, per=["movie_id"]
        )
        .withColumnRenamed("partner_id", "similar_movie_id")
        .select("movie_id", "place", "similar_movie_id", "common_users", "similarity")
    )


@with_bounded_tasks(fan_out=3)
def also_liked(
    ratings: DataFrame, k: int = 10, neighbours: int = 20, min_users: int = 5
) -> DataFrame:
    """Recommend ``k`` unrated movies per user using item-based collaborative filtering.

    Each liked movie votes for its top ``neighbours``, weighted by how many users like both.
    """
    is_liked = (F.max("rating") >= F.lit(MIN_LIKED_RATING)).alias("is_liked")
    interactions = materialize(
        filter_non_null_ids(ratings, *_USER_MOVIE_KEY)
        .groupBy(*_USER_MOVIE_KEY)
        .agg(is_liked)
    )
    likes = interactions.filter("is_liked").select(*_USER_MOVIE_KEY)
    pairs = count_cooccurrences(likes, min_users)
    order_by = [F.desc("common_users"), "partner_id"]
    top_neighbours = get_top_k_rows(
        symmetrize_pairs(pairs), order_by, neighbours, per=["movie_id"]
    )
    neighbours_agg = F.collect_list(F.struct("partner_id", "common_users")).alias(
        "listed"
    )
    neighbour_lists, can_broadcast = prepare_lookup(
        top_neighbours.groupBy("movie_id")
        .agg(neighbours_agg)
        .select("movie_id", "listed.partner_id", "listed.common_users")
    )

    def recommend(rated: DataFrame, liked: DataFrame) -> DataFrame:
        votes = (
            join_lookup(liked, neighbour_lists, "movie_id") if can_broadcast else liked
        )
        candidates = votes.select(
            "user_id",
            F.posexplode("partner_id").alias("at", "movie_id"),
            "common_users",
        ).select(*_USER_MOVIE_KEY, F.get("common_users", "at").alias("common_users"))
        return best_unseen(candidates, rated, F.sum("common_users"), k)

    # Explode neighbour lists only after partitioning by user. Broadcast them if they are small
    # enough; otherwise join first and shuffle them as arrays.
    shuffle_input = (
        likes if can_broadcast else join_lookup(likes, neighbour_lists, "movie_id")
    )
    return union_by_name(
        recommend(*split)
        for split in co_split_hot_keys(interactions, shuffle_input, "user_id")
    )


def next_movie_transitions(ratings: DataFrame, min_users: int = 5) -> DataFrame:
    """Count users who rated one movie right after another, with the transition probability."""
    transitions = _count_transitions(ratings)
    outgoing = transitions.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    return (
        join_lookup(
            transitions.filter(F.col("weight") >= min_users), outgoing, "source"
        )
        .select("source", "target", "weight", F.col("weight") / F.col("outgoing"))
        .toDF("from_movie_id", "to_movie_id", "num_users", "share")
    )


@keeps_only_result
def influence_rank(
    ratings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for all rated movies over the movie-to-movie transition graph."""
    movies = (
        filter_non_null_ids(ratings, *_USER_MOVIE_KEY).select("movie_id").distinct()
    )
    ranks = compute_page_rank(movies, _count_transitions(ratings), iterations, damping)
    return ranks.toDF("movie_id", "score")


def frequent_movie_sets(
    ratings: DataFrame, min_users: int = 20, support_divisor: int = 1000
) -> DataFrame:
    """Find frequent itemsets of liked movies.

    A set must be liked by at least ``min_users`` users and by at least ``1 / support_divisor`` of
    all users with likes. ``lift`` is the ratio of its observed support to the support expected if
    its movies were liked independently.
    """
    likes = get_liked_pairs(ratings)
    total_users = max(1, likes.select("user_id").distinct().count())
    min_support = max(min_users, math.ceil(total_users / support_divisor))
    like_counts = (
        likes.groupBy("movie_id").count().filter(F.col("count") >= min_support)
    )
    items = find_frequent_itemsets(likes, min_support).withColumn(
        "movie_id", F.explode("movies")
    )
    expected_support = F.product(F.col("count") / total_users)
    return (
        join_lookup(items, like_counts, "movie_id")
        .groupBy("movies", "num_users")
        .agg((F.col("num_users") / total_users / expected_support).alias("lift"))
        .select(
            F.concat_ws(",", F.col("movies").cast("array<string>")).alias("movie_ids"),
            F.size("movies").alias("set_size"),
            "num_users",
            "lift",
        )
    )


@with_bounded_tasks()
def taste_communities(ratings: DataFrame) -> DataFrame:
    """Assign every rated movie to a community of movies with overlapping audiences.

    A community's id is the id of its movie with the most users. The number of communities is
    determined by the data.
    """
    movies = detect_audience_communities(get_user_movie_pairs(ratings))
    top_movie_id = F.min(F.struct(-F.col("degree"), "movie_id"))["movie_id"]
    communities = movies.groupBy("community").agg(
        top_movie_id.alias("name"), F.count("*").alias("size")
    )
    return (
        join_lookup(movies, communities, "community")
        .select("movie_id", "name", "size", "degree")
        .toDF("movie_id", "community_id", "community_size", "num_users")
    )


@with_bounded_tasks()
def _count_transitions(ratings: DataFrame) -> DataFrame:
    """Count users per pair of consecutively rated movies, as ``(source, target, weight)`` edges."""
    pairs = get_consecutive_pairs(ratings, "movie_id")
    return (
        pairs.groupBy("previous", "current").count().toDF("source", "target", "weight")
    )
