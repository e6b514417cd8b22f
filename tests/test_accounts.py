"""Check similar users and lockstep groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelmart.analytics.accounts import find_lockstep_groups, similar_users
from reelmart.operators import matching, minhash
from reelmart.operators.overlaps import SearchThresholds, find_overlap_groups
from reelmart.session import create_local_df
from tests.helpers import (
    random_baskets,
    ratings_from_baskets,
    make_ratings_df,
    to_sorted_tuples,
)


def test_similar_users_has_high_recall_and_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(matching, "TILE_USERS", 2)
    rng = random.Random(12)
    baskets = random_baskets(12, users=100, movies=300, most=40)
    for user, movies in list(baskets.items()):
        sampled_movies = rng.sample(
            sorted(movies), round(len(movies) * rng.uniform(0.5, 0.9))
        )
        baskets[1000 + user] = {*sampled_movies, 2000 + user}
    source_user = next(user for user in range(100) if len(baskets[1000 + user]) > 15)
    baskets |= {-n: baskets[source_user] for n in range(1, 5)} | {
        5000: baskets[1000 + source_user]
    }
    eligible_users = sorted(
        user for user, movies in baskets.items() if len(movies) >= 10
    )
    overlaps = [
        (a, b, len(baskets[a] & baskets[b]), len(baskets[a] | baskets[b]))
        for a, b in combinations(eligible_users, 2)
    ]
    expected = {
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if 2 * shared >= union
    }

    actual = to_sorted_tuples(similar_users(ratings_from_baskets(spark, baskets)))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(expected) > 50 and len(actual) >= 0.95 * len(expected)


def test_slicing_large_set_preserves_lsh_buckets(spark):
    user_movies_df = spark.range(-200, 300).select(
        F.lit(1).alias("user_id"),
        F.col("id").alias("movie_id"),
        F.lit(500).alias("size"),
    )
    expected = to_sorted_tuples(
        minhash.assign_lsh_buckets(user_movies_df, k=4, bands=20)
    )
    assert len(set(expected)) == 20
    for slice_size in (3, 200):
        assert (
            to_sorted_tuples(
                minhash.assign_lsh_buckets(user_movies_df, 4, 20, slice_size)
            )
            == expected
        )


def test_lsh_meets_recall_target_for_worst_case_pairs(spark):
    """Check LSH collisions for 1,000 pairs of sets with 10 and 11 movies, 7 of them shared."""
    bands = minhash.bands_for_recall(0.98, k=4, min_size=10, min_similarity=0.5)
    user_movies_df = spark.range(2000).selectExpr(
        "id AS user_id",
        "10 + id % 2 AS size",
        "explode(sequence(id div 2 * 14 + id % 2 * 3, id div 2 * 14 + 9 + id % 2 * 4)) AS movie_id",
    )
    pair_id = F.expr("user_id div 2").alias("pair")
    bucket_counts_df = (
        minhash.assign_lsh_buckets(user_movies_df, 4, bands)
        .groupBy(pair_id, "bucket")
        .count()
    )
    assert (
        bucket_counts_df.filter(F.col("count") > 1).select("pair").distinct().count()
        >= 965
    )


def groups_by_brute_force(sets, min_shared):
    groups = {user: {user} for user in sets}
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= min_shared:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted((user, min(g), len(g)) for user, g in groups.items() if len(g) > 1)


@pytest.mark.parametrize("tile_users", [3, matching.TILE_USERS])
def test_lockstep_groups_match_brute_force(spark, monkeypatch, tile_users):
    monkeypatch.setattr(matching, "TILE_USERS", tile_users)
    actions = random_baskets(13, users=90, movies=150, most=12)
    # Add a clique whose members each skip an action, a chain, and a pair one action below the threshold.
    actions |= {200 + n: set(range(200, 207)) - {200 + n % 7} | {0} for n in range(20)}
    actions |= {300 + n: set(range(300 + 5 * n, 310 + 5 * n)) for n in range(6)}
    actions |= {
        400: {0, 400, 401, 402, 403},
        401: {0, 400, 401, 402, 404},
        402: {403, 404},
    }
    rows = [
        (user, action // 4, 1.0 + action % 2, action // 2 % 2 * 86_400 + user)
        for user, user_actions in actions.items()
        for action in user_actions
    ]
    groups_df = find_lockstep_groups(
        make_ratings_df(spark, rows + rows[::2]), limits=SearchThresholds(tile_users)
    )
    assert to_sorted_tuples(groups_df) == groups_by_brute_force(actions, 5)


@pytest.mark.parametrize(
    "min_shared, giant_elements", [(5, 100), (5, 6), (5, 0), (1, 6)]
)
def test_finds_overlaps_of_only_frequent_elements(spark, min_shared, giant_elements):
    rng = random.Random(14)
    sets = {user: set(rng.sample(range(36), rng.randint(5, 8))) for user in range(150)}
    # Some pairs also need one rare element to reach the overlap threshold.
    sets |= {
        1000 + user: {*sorted(sets[user])[:4], 100 + user} for user in range(0, 40, 2)
    }
    sets |= {user: sets[user] | {100 + user} for user in range(0, 40, 2)}
    expected = [row[:2] for row in groups_by_brute_force(sets, min_shared)]
    assert min_shared == 1 or len({group for _, group in expected}) > 10

    rows = [(user, element) for user, elements in sets.items() for element in elements]
    df = create_local_df(spark, rows, "user_id bigint, element int")
    assert (
        to_sorted_tuples(
            find_overlap_groups(df, min_shared, SearchThresholds(4, giant_elements))
        )
        == expected
    )


def test_finds_large_clique_in_skewed_data_without_pair_explosion(spark):
    """A naive self-join on element would produce billions of rows."""
    background_df = spark.range(90_000).selectExpr(
        "id AS user_id",
        "explode(array(0L, 1L, 2L, 10 + id % 300, 1000 + id div 300)) AS element",
    )
    clique_df = spark.range(-50_000, 0).selectExpr("id", "explode(sequence(-4L, 1L))")
    groups_df = find_overlap_groups(background_df.union(clique_df), min_shared=5)
    assert to_sorted_tuples(groups_df.groupBy("group_id").count()) == [
        (-50_000, 50_000)
    ]
