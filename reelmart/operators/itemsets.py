"""Level-wise frequent itemset mining over projected baskets of movies.

Baskets contain only movies that appear in a frequent pair, so the support threshold bounds their
length regardless of how many movies a user rated. Each level extends only prefixes already known
to be frequent and merges identical projected baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.cooccurrence import count_cooccurrences
from reelmart.operators.skew import join_lookup
from reelmart.scratch import materialize


def find_frequent_itemsets(user_movies: DataFrame, min_users: int) -> DataFrame:
    """Return ``(movies, num_users)`` for each sorted, frequent itemset of two or more movies.

    ``user_movies`` must be materialized and contain distinct, non-null ``(user_id, movie_id)``.
    """
    level_itemsets = materialize(
        count_cooccurrences(user_movies, min_users).select(
            F.array("movie_a").alias("prefix"),
            F.col("movie_b").alias("last"),
            F.col("common_users").alias("num_users"),
        )
    )
    itemset = F.array_append("prefix", F.col("last"))
    frequent_movies = level_itemsets.select(
        F.explode(itemset).alias("movie_id")
    ).distinct()
    baskets = (
        join_lookup(user_movies, frequent_movies, "movie_id", "left_semi")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("movie_id")).alias("rest"))
        .select(
            F.array().cast("array<bigint>").alias("prefix"),
            "rest",
            F.lit(1).alias("users"),
        )
    )
    all_itemsets = level_itemsets
    while not level_itemsets.isEmpty():
        baskets = materialize(_project_baskets(baskets, level_itemsets))
        level_itemsets = materialize(
            _extend_prefixes(baskets, min_rest=1)
            .select("prefix", F.explode("rest").alias("last"), "users")
            .groupBy("prefix", "last")
            .agg(F.sum("users").alias("num_users"))
            .filter(F.col("num_users") >= min_users)
        )
        all_itemsets = all_itemsets.unionByName(level_itemsets)
    return all_itemsets.select(itemset.alias("movies"), "num_users")


def _project_baskets(baskets: DataFrame, level_itemsets: DataFrame) -> DataFrame:
    """Extend each prefix and prune ``rest`` to the frequent extensions of the new prefix."""
    extensions = level_itemsets.groupBy("prefix").agg(
        F.collect_list("last").alias("frequent")
    )
    return (
        join_lookup(_extend_prefixes(baskets, min_rest=2), extensions, "prefix")
        .withColumn("rest", F.sort_array(F.array_intersect("frequent", "rest")))
        .filter(F.size("rest") >= 2)
        .groupBy("prefix", "rest")
        .agg(F.sum("users").alias("users"))
    )


def _extend_prefixes(baskets: DataFrame, min_rest: int) -> DataFrame:
    """Emit a row per movie in ``rest``, appending it to ``prefix`` and keeping the later movies."""
    num_remaining = F.size("rest") - F.col("position") - 1
    return (
        baskets.select("*", F.posexplode("rest").alias("position", "movie_id"))
        .filter(num_remaining >= min_rest)
        .select(
            F.array_append("prefix", F.col("movie_id")).alias("prefix"),
            F.slice("rest", F.col("position") + 2, num_remaining).alias("rest"),
            "users",
        )
    )
