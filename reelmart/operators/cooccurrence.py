"""Exact movie co-occurrence counts (users in common) without a self-join.

A self-join of ratings on the user would produce n * n rows for a user with n movies, nearly all
for pairs that end up below the threshold. The counts are instead computed as a sparse matrix
product:

1. Movies with too few users are filtered out.
2. If large baskets dominate the cost, they are multiplied only over movies that appear in enough
   of them to reach the threshold without other users. Any other qualifying pair also occurs in a
   regular basket, so the remaining entries are deferred and looked up for just those pairs.
3. Movies are hash-partitioned into blocks of equal cost. A task multiplies one block by its users'
   baskets in NumPy, upper triangle only, and returns just the pairs that can qualify.
4. A movie too expensive for one block is sharded by user across several, and large baskets are
   shuffled in slices, so task and row sizes stay bounded despite skewed movies or users.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import join_lookup
from reelmart.operators.stacking import union_by_name
from reelmart.scratch import materialize
from reelmart.session import get_shuffle_partitions

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Disables pruning for sharded movies, where each task has only partial counts.
_ANY_COUNT = 0

# Batch size for counting, which uses about 80 bytes per product.
_PRODUCTS_AT_ONCE = 1 << 17

_USER_MOVIE_KEY = ("user_id", "movie_id")


@dataclass(frozen=True)
class BlockSizes:
    """Partition sizing settings. They do not affect the result."""

    products_per_block: int = 4_000_000
    min_products_per_task: int = 500_000
    movies_per_slice: int = 1024


def count_cooccurrences(
    user_movies: DataFrame, min_users: int, sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Return ``(movie_a, movie_b, common_users, users_a, users_b)`` for ``movie_a < movie_b``.

    ``user_movies`` must hold materialized, distinct, non-null ``(user_id, movie_id)`` rows. Every
    pair with at least ``min_users`` common users is returned.
    """
    entries, deferred = _split_entries(user_movies, min_users, sizes)
    has_pairs = F.col("basket") > 1
    all_entries = entries if deferred is None else union_by_name([entries, deferred])
    movies = materialize(
        all_entries.groupBy("movie_id")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("basket").isNull()).alias("spare"),
            F.sum(F.when(has_pairs, F.col("basket"))).alias("products"),
        )
        .where(F.col("users") >= min_users)
    )
    pairs = _count_pairs(entries.where(has_pairs), movies, min_users, sizes)
    for side in "ab":
        col_names = [f"{column}_{side}" for column in ("movie", "users", "spare")]
        pairs = join_lookup(
            pairs, movies.drop("products").toDF(*col_names), col_names[0]
        )
    pairs = pairs.where(F.col("common") + F.greatest("spare_a", "spare_b") >= min_users)
    if deferred is not None:
        pairs = _add_deferred_counts(materialize(pairs), deferred, user_movies)
    return pairs.where(F.col("common") >= min_users).select(
        "movie_a",
        "movie_b",
        F.col("common").alias("common_users"),
        "users_a",
        "users_b",
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, as ``movie_id`` and ``partner_id``."""
    directions = [
        F.struct(
            F.col(movie_col).alias("movie_id"), F.col(partner_col).alias("partner_id")
        )
        for movie_col, partner_col in (("movie_a", "movie_b"), ("movie_b", "movie_a"))
    ]
    return pairs.select(F.inline(F.array(*directions)), "*").drop("movie_a", "movie_b")


def _split_entries(
    user_movies: DataFrame, min_users: int, sizes: BlockSizes
) -> tuple[DataFrame, DataFrame | None]:
    """Return the entries to multiply, with their ``basket`` size, and any deferred entries.

    For each movie, either all or none of its entries from large baskets are deferred.
    """
    basket_size = F.count("*").alias("basket")
    baskets = materialize(user_movies.groupBy("user_id").agg(basket_size))
    entries = join_lookup(user_movies, baskets, "user_id")
    is_large = F.col("basket") > sizes.movies_per_slice
    cost = F.pow("basket", 2)
    if (
        baskets.agg(F.sum(F.when(is_large, cost).otherwise(-cost))).first()[0] or 0
    ) <= 0:
        return entries, None
    infrequent = (
        entries.where(is_large)
        .groupBy("movie_id")
        .count()
        .where(F.col("count") < min_users)
    )
    is_deferred = (is_large & F.col("count").isNotNull()).alias("is_set_aside")
    with_counts = join_lookup(entries, infrequent, "movie_id", "left")
    flagged = materialize(with_counts.select(*_USER_MOVIE_KEY, is_deferred))
    retained = flagged.where("NOT is_set_aside").select(*_USER_MOVIE_KEY)
    entries = join_lookup(
        retained, retained.groupBy("user_id").agg(basket_size), "user_id"
    )
    return entries, flagged.where("is_set_aside").select(*_USER_MOVIE_KEY)


def _add_deferred_counts(
    pairs: DataFrame, deferred: DataFrame, user_movies: DataFrame
) -> DataFrame:
    """Add to ``common`` the users who have a deferred entry for one movie and rated the other."""
    pair_key = ["movie_a", "movie_b"]
    a_has_deferred = F.col("spare_a") > 0
    directed_pairs = symmetrize_pairs(
        pairs.withColumn("pair", F.struct(*pair_key))
    ).where(a_has_deferred == (F.col("movie_id") < F.col("partner_id")))
    probes = join_lookup(directed_pairs, deferred, "movie_id").select(
        "pair.*", "user_id", F.col("partner_id").alias("movie_id")
    )
    match_counts = (
        join_lookup(probes, user_movies, _USER_MOVIE_KEY, "left_semi")
        .groupBy(*pair_key)
        .count()
    )
    common_users = F.col("common") + F.coalesce("count", F.lit(0))
    return pairs.join(match_counts, pair_key, "left").withColumn("common", common_users)


def _count_pairs(
    entries: DataFrame, movies: DataFrame, min_users: int, sizes: BlockSizes
) -> DataFrame:
    """Count ``(movie_a, movie_b, common)`` over ``entries`` for a superset of qualifying pairs."""
    total_products, max_deferred = movies.agg(F.sum("products"), F.max("spare")).first()
    total_products = total_products or 1
    num_tasks = get_shuffle_partitions(entries.sparkSession)
    num_tasks = min(num_tasks, math.ceil(total_products / sizes.min_products_per_task))
    num_blocks = num_tasks * math.ceil(
        total_products / num_tasks / sizes.products_per_block
    )
    num_shards = F.ceil(F.col("products") * 2 / sizes.products_per_block)
    # Even if a movie has no deferred entries, its partner's may still increase the pair's count.
    deferred_bound = (
        F.when(F.col("spare") > 0, F.col("spare")).otherwise(max_deferred).cast("int")
    )
    min_count = F.when(num_shards > 1, _ANY_COUNT).otherwise(min_users - deferred_bound)
    routes = movies.select(
        "movie_id", num_shards.alias("shards"), min_count.alias("needed")
    )

    shard = F.pmod(F.hash("user_id"), "shards")
    routed = join_lookup(entries, routes, "movie_id").withColumns(
        {
            "block": F.pmod(F.hash("movie_id") + shard, F.lit(num_blocks)).cast("int"),
            "slices": F.ceil(F.col("basket") / sizes.movies_per_slice),
        }
    )
    counts = materialize(
        _with_partners(routed)
        .repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(
            _count_block, "movie_a bigint, movie_b bigint, common bigint, needed int"
        )
    )
    is_partial = F.col("needed") == _ANY_COUNT
    merged_counts = (
        counts.where(is_partial).groupBy("movie_a", "movie_b").agg(F.sum("common"))
    )
    return counts.where(~is_partial).drop("needed").union(merged_counts)


def _with_partners(routed: DataFrame) -> DataFrame:
    """Add ``partners`` to each entry: its basket's higher movie ids, or each slice if large."""
    routing_cols = ["movie_id", "needed", "block"]
    higher_ids = F.slice("movies", F.col("position") + 2, F.size("movies")).alias(
        "partners"
    )
    small_baskets = (
        routed.where(F.col("slices") == 1)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct(routing_cols))).alias("entries"))
        .withColumn("movies", F.col("entries.movie_id"))
        .select("movies", F.posexplode("entries").alias("position", "entry"))
        .where(F.col("position") + 1 < F.size("movies"))
        .select("entry.*", higher_ids)
    )
    large_baskets = routed.where(F.col("slices") > 1)
    slice_id = F.pmod(F.xxhash64("movie_id"), "slices").alias("slice")
    slices = large_baskets.groupBy("user_id", slice_id).agg(
        F.collect_list("movie_id").alias("partners")
    )
    all_slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    sliced = large_baskets.withColumn("slice", all_slice_ids).join(
        slices, ["user_id", "slice"]
    )
    return small_baskets.union(sliced.select(*routing_cols, "partners"))


def _count_block(block: pa.Table) -> pa.Table:
    """Run ``_count_partners`` on batches of movies to limit memory use in large blocks."""
    block = block.combine_chunks()
    order = np.argsort(block["movie_id"].to_numpy())
    movies = block["movie_id"].to_numpy()[order]
    products = block["partners"].chunk(0).value_lengths().to_numpy()[order]
    batch_ids = (products.cumsum() - products)[
        np.searchsorted(movies, movies)
    ] // _PRODUCTS_AT_ONCE
    bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(order)]
    counts = [
        _count_partners(block.take(order[start:end])) for start, end in pairwise(bounds)
    ]
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(counts)


def _count_partners(block: pa.Table) -> pa.Table:
    """Count movie-partner pairs and keep those that meet the movie's ``needed`` threshold."""
    partners = block["partners"].combine_chunks()
    rows, row_ids = pd.factorize(block["movie_id"].to_numpy())
    columns, column_ids = pd.factorize(partners.flatten().to_numpy())
    min_counts = np.zeros(len(row_ids), np.int32)
    min_counts[rows] = block["needed"].to_numpy()

    pair_keys = np.repeat(rows << 32, partners.value_lengths().to_numpy()) | columns
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    is_frequent = counts >= min_counts[pair_keys >> 32]
    row, column = np.divmod(pair_keys[is_frequent], 1 << 32)
    a, b = row_ids[row], column_ids[column]
    result = {
        "movie_a": a,
        "movie_b": b,
        "common": counts[is_frequent],
        "needed": min_counts[row],
    }
    return pa.table(result).filter(a < b)
