"""Test graph algorithms on graphs with known results."""

import random
from itertools import pairwise

import numpy as np
import pytest

from reelmart.analytics.affinity import taste_communities
from reelmart.operators.graphs import connected_components, compute_page_rank
from reelmart.session import create_local_df
from tests.helpers import assert_same_rows, ratings_from_baskets, to_sorted_tuples


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(10).sample(range(100), 100)
    edges = [*pairwise(chain), *((299, leaf) for leaf in range(200, 299))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (-2, -2)]
    expected = [(n, -3) for n in range(-3, 0)] + [(n, 0) for n in range(100)]
    expected += [(n, 200) for n in range(200, 300)]
    assert (
        to_sorted_tuples(
            connected_components(create_local_df(spark, edges, "a long, b long"))
        )
        == expected
    )


def test_page_rank_matches_power_iteration_without_broadcasts(spark, no_broadcast):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 2)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(3):
        scores = 0.15 / 5 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    edges_df = create_local_df(spark, edges, "source long, target long, weight long")
    ranks_df = compute_page_rank(spark.range(5), edges_df, iterations=3, damping=0.85)
    assert_same_rows(to_sorted_tuples(ranks_df), list(enumerate(scores.tolist())))


def test_planted_communities_are_recovered_despite_hub_movie(spark):
    rng = random.Random(11)
    hub_movie = 99
    isolated_movie = 500
    clusters = [list(range(start, start + 15)) for start in (0, 15, 30)]
    baskets = {
        user: {hub_movie, rng.randrange(45), *rng.sample(clusters[user % 3], 7)}
        for user in range(300)
    }
    rows = to_sorted_tuples(
        taste_communities(ratings_from_baskets(spark, baskets | {-1: {isolated_movie}}))
    )
    community_by_movie = {movie: community_id for movie, community_id, _, _ in rows}
    assert [
        len({community_by_movie[movie] for movie in cluster}) for cluster in clusters
    ] == [1, 1, 1]
    assert len({community_by_movie[cluster[0]] for cluster in clusters}) == 3
    assert rows[-1] == (isolated_movie, isolated_movie, 1, 1) and len(rows) == 47


@pytest.mark.parametrize("is_connected", [False, True])
def test_fifty_communities_of_unequal_popularity_are_recovered(spark, is_connected):
    rng, baskets = random.Random(12), {}
    for cluster_id in range(50):
        for _ in range(25 + 2 * cluster_id):
            noise_movies = (
                [rng.randrange(500)] if is_connected and rng.random() < 0.3 else []
            )
            baskets[len(baskets)] = {
                *rng.sample(range(10 * cluster_id, 10 * cluster_id + 10), 7),
                *noise_movies,
            }
    rows = to_sorted_tuples(taste_communities(ratings_from_baskets(spark, baskets)))
    assert len(rows) == 500
    assert all(
        movie // 10 == community_id // 10 and size == 10
        for movie, community_id, size, _ in rows
    )
