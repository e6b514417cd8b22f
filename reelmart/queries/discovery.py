"""Affinity and similarity queries: movies with shared audiences and similar accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import accounts, affinity
from reelmart.sources.datasets import StagedData


def next_movie_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which movies users tend to rate immediately after each movie."""
    return affinity.next_movie_transitions(StagedData(spark, data_dir).ratings())


def movie_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's centrality in the graph of users' movie-to-movie transitions."""
    return affinity.influence_rank(StagedData(spark, data_dir).ratings())


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each movie, by audience overlap."""
    return affinity.similar_movies(StagedData(spark, data_dir).ratings())


def also_liked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user, based on co-occurrence with their liked movies."""
    return affinity.also_liked(StagedData(spark, data_dir).ratings())


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of movies liked by the same users."""
    return affinity.frequent_movie_sets(StagedData(spark, data_dir).ratings())


def movie_taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of movies with a shared audience, as an alternative to genres."""
    return affinity.taste_communities(StagedData(spark, data_dir).ratings())


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who rated largely the same movies."""
    return accounts.similar_users(StagedData(spark, data_dir).ratings())


def lockstep_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that give the same ratings to the same movies on the same days."""
    return accounts.find_lockstep_groups(StagedData(spark, data_dir).ratings())
