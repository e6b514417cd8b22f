"""Test that co-occurrences and frequent itemsets match brute-force counts under any partitioning."""

import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmart.analytics.affinity import get_user_movie_pairs
from reelmart.operators import cooccurrence
from reelmart.operators.cooccurrence import BlockSizes, count_cooccurrences
from reelmart.operators.itemsets import find_frequent_itemsets
from tests.helpers import random_baskets, ratings_from_baskets, to_sorted_tuples

TINY_BLOCK_SIZES = BlockSizes(
    products_per_block=300, min_products_per_task=1000, movies_per_slice=6
)


def count_itemsets(baskets, size):
    return Counter(
        itemset
        for movies in baskets.values()
        for itemset in combinations(sorted(movies), size)
    )


@pytest.mark.parametrize(
    "min_users, sizes",
    [
        (3, BlockSizes()),
        (3, TINY_BLOCK_SIZES),
        (9, TINY_BLOCK_SIZES),
        (1, TINY_BLOCK_SIZES),
    ],
)
def test_cooccurrence_counts_are_exact(spark, min_users, sizes):
    baskets = random_baskets(8, users=120, movies=60, most=12)
    # Add several heavy users, and IDs at the bigint limits.
    baskets |= {-1: set(range(60)), -2: set(range(0, 60, 2)), -3: set(range(0, 60, 3))}
    baskets |= {2**62 + n: {-(2**63), 2**63 - 1} for n in range(3)}
    user_counts = count_itemsets(baskets, 1)
    expected = [
        (a, b, count, user_counts[a,], user_counts[b,])
        for (a, b), count in count_itemsets(baskets, 2).items()
        if count >= min_users
    ]
    user_movies_df = get_user_movie_pairs(ratings_from_baskets(spark, baskets))
    assert to_sorted_tuples(
        count_cooccurrences(user_movies_df, min_users, sizes)
    ) == sorted(expected)


def test_user_who_rated_every_movie_does_not_cause_pair_explosion(spark):
    heavy_user_df = spark.range(200_000).selectExpr("0L AS user_id", "id AS movie_id")
    light_users_df = spark.range(1, 3).selectExpr(
        "id AS user_id", "explode(array(5L, 6L)) AS movie_id"
    )
    user_movies_df = get_user_movie_pairs(heavy_user_df.union(light_users_df))
    assert to_sorted_tuples(count_cooccurrences(user_movies_df, min_users=3)) == [
        (5, 6, 3, 3, 3)
    ]


def test_shuffle_size_scales_linearly_with_many_heavy_users(spark, monkeypatch):
    shuffled_id_counts = []
    original_with_partners = cooccurrence._with_partners

    def with_partners_spy(routed_df):
        partners_df = original_with_partners(routed_df)
        shuffled_id_counts.append(partners_df.agg(F.sum(F.size("partners"))).first()[0])
        return partners_df

    monkeypatch.setattr(cooccurrence, "_with_partners", with_partners_spy)
    for size in (2000, 4000):
        # Twenty heavy users, plus one light user for every two of their movies.
        user_id_expr = f"explode(array(-1 - id div {size}, id div 2)) AS user_id"
        user_movies_df = get_user_movie_pairs(
            spark.range(20 * size).selectExpr(user_id_expr, "id AS movie_id")
        )
        assert count_cooccurrences(user_movies_df, min_users=2).count() == 10 * size
    assert shuffled_id_counts == [20_000, 40_000]


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = random_baskets(9, users=150, movies=12, most=12) | {-1: set(range(12))}
    counts = sum((count_itemsets(baskets, size) for size in range(2, 13)), Counter())
    expected = sorted(
        (list(movies), count) for movies, count in counts.items() if count >= 5
    )
    assert max(len(movies) for movies, _ in expected) >= 5
    assert (
        to_sorted_tuples(
            find_frequent_itemsets(
                get_user_movie_pairs(ratings_from_baskets(spark, baskets)), 5
            )
        )
        == expected
    )


def test_count_block_peak_memory_is_below_half_of_block_size():
    movie_ids = np.arange(40_000) % 400
    partners = pa.ListArray.from_arrays(
        np.arange(40_001) * 100, np.arange(4_000_000) % 100 + 400
    )
    min_counts = np.full(len(movie_ids), 5, np.int32)
    block = pa.table(
        {"movie_id": movie_ids, "needed": min_counts, "partners": partners}
    )
    tracemalloc.start()
    try:
        counts = cooccurrence._count_block(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts["common"].to_pylist() == [100] * 40_000
    assert peak_bytes < block.nbytes / 2
