"""Test the Hilbert curve keys and compare nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from reelmart.llm import neighbours
from reelmart.llm.hilbert import hilbert_keys
from reelmart.llm.neighbours import SearchConfig, nearest_neighbours
from reelmart.session import create_local_df
from tests.helpers import assert_same_rows, to_sorted_tuples
from tests.llm.corpora import with_conflicting_columns


def make_embeddings_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    return with_conflicting_columns(df).coalesce(3)


def brute_force_neighbours(vectors: dict, query_ids, k: int = 5) -> list[tuple]:
    ids = np.array(list(vectors))
    embeddings = np.array(list(vectors.values()), float)
    expected = []
    for query_id in sorted(query_ids):
        query = np.array(vectors[query_id], float)
        scores = (embeddings * query).sum(axis=1) / (
            np.linalg.norm(embeddings, axis=1) * np.linalg.norm(query)
        )
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        expected += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return expected


def recall(actual, expected) -> float:
    pairs = [{(row[0], row[2]) for row in rows} for rows in (actual, expected)]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_clustered_vectors_meet_target_recall_with_narrow_windows(spark, monkeypatch):
    rng = np.random.default_rng(12)
    points = rng.normal(size=(300, 24)).repeat(10, axis=0) + 0.1 * rng.normal(
        size=(3000, 24)
    )
    vectors = dict(enumerate(points.tolist()))
    window_radii = []
    estimate_radius = neighbours._needed_reach
    monkeypatch.setattr(
        neighbours,
        "_needed_reach",
        lambda *args: window_radii.append(estimate_radius(*args)) or window_radii[0],
    )
    corpus_df = make_embeddings_df(spark, list(vectors.items()))
    config = SearchConfig(block_size=16, sample_size=100)
    actual = to_sorted_tuples(
        nearest_neighbours(corpus_df.filter("vec_id % 7 = 0"), corpus_df, search=config)
    )
    assert recall(actual, brute_force_neighbours(vectors, range(0, 3000, 7))) >= 0.95
    assert config.curves * 2 * window_radii[0] < len(vectors) / 3


def test_block_size_grows_with_window_radius_up_to_limit():
    config = SearchConfig(block_size=16)
    assert [config.block_size_for(radius, 64) for radius in (0, 30, 5000)] == [
        16,
        16,
        2500,
    ]
    assert config.block_size_for(10**9, 64) * 64 == neighbours.MAX_BLOCK_VALUES


def test_unclustered_vectors_meet_target_recall_with_small_batches(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_PRODUCTS_AT_ONCE", 200)
    vectors = dict(
        enumerate(np.random.default_rng(14).normal(size=(1500, 32)).tolist())
    )
    corpus_df = make_embeddings_df(spark, list(vectors.items()))
    result_df = nearest_neighbours(
        corpus_df.filter("vec_id % 25 = 0"),
        corpus_df,
        search=SearchConfig(block_size=4),
    )
    assert (
        recall(
            to_sorted_tuples(result_df),
            brute_force_neighbours(vectors, range(0, 1500, 25)),
        )
        >= 0.95
    )


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark, no_broadcast):
    vectors = dict.fromkeys(range(10, 50), [1.0, 2.0])
    vectors |= {1: [2.0, 4.0], 2: [-1.0, 0.0], 3: [0.0, 3.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 2.0]),
        (3, [0.0, 3.0]),
    ]
    corpus_df = make_embeddings_df(spark, rows)
    assert_same_rows(
        to_sorted_tuples(nearest_neighbours(corpus_df, corpus_df)),
        brute_force_neighbours(vectors, vectors),
    )


def test_small_corpus_returns_all_vectors_and_empty_corpus_returns_no_rows(spark):
    query_df = make_embeddings_df(spark, [(0, [1e300, 1e300])])
    corpus_df = make_embeddings_df(spark, [(1, [1e-300, 0.0]), (2, [-1.0, -1.0])])
    expected = [(0, 1, 1, 0.5**0.5), (0, 2, 2, -1.0)]
    assert_same_rows(
        to_sorted_tuples(nearest_neighbours(query_df, corpus_df)), expected
    )
    assert nearest_neighbours(query_df, make_embeddings_df(spark, [])).count() == 0
