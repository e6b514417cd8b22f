"""Seed counts prune documents sharing a few seeds by chance, but keep all that may share a passage."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import seed_tallies
from reelmart.llm.hidden_sources import (
    PassageSearchConfig,
    _filter_candidate_locations,
    seed_runs,
)
from reelmart.llm.seed_pairs import SharedSeeds
from reelmart.llm.seed_tallies import (
    find_keyed_candidates,
    pack_keyed_counts,
    find_sketch_candidates,
    pack_count_sketches,
)


@pytest.mark.parametrize(
    "most, slots, min_seeds", [(20, 64, 5), (255, 3, 150), (900, 2, 600)]
)
def test_sketch_candidates_match_brute_force(monkeypatch, most, slots, min_seeds):
    monkeypatch.setattr(seed_tallies, "_PAIRS_AT_ONCE", 100)
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, slots, 50_000, np.uint64)
    starts = rng.integers(0, 49_000, 200)
    ends = starts + rng.integers(0, most + 1, 200)
    is_open = rng.random(200) < 0.6
    group, doc_id = np.divmod(np.sort(rng.integers(0, 200, 200)), 20)
    counts = [Counter(hashes[start:end].tolist()) for start, end in zip(starts, ends)]
    expected = [
        (target, source)
        for source, target in combinations(range(200), 2)
        if group[source] == group[target]
        and doc_id[source] < doc_id[target]
        and is_open[target]
        if (counts[source] & counts[target]).total() >= min_seeds
    ]
    masks = find_sketch_candidates(
        group,
        doc_id,
        is_open,
        pack_count_sketches(hashes, starts, ends, most),
        min_seeds,
    )
    assert [set(np.flatnonzero(mask)) for mask in masks] == list(
        map(set, zip(*expected))
    )


def test_sketch_counts_sparse_seeds_in_context_and_excludes_other_documents():
    row = np.repeat([0, 1, 2], [1, 9, 1])
    position = np.array([5, *range(10, 17), 100, 200, 12])
    seeds = SharedSeeds(row, position, np.zeros_like(row), position, row > 0)
    _, (run,), _ = seed_runs(
        seeds, np.array([4, 5, 6]), PassageSearchConfig(50, 0.8, 4), 7
    ).to_pylist()
    assert sum(run["tally"]) == 8


@pytest.mark.parametrize(
    "most, names, min_seeds", [(20, 60, 5), (90, 900, 6), (900, 2, 600)]
)
def test_keyed_candidates_have_no_false_negatives(monkeypatch, most, names, min_seeds):
    monkeypatch.setattr(seed_tallies, "_RANGES_AT_ONCE", 50)
    rng = np.random.default_rng(5)
    hashes = rng.integers(0, names, 50_000, np.uint64)
    starts = rng.integers(0, 49_000, 200)
    ends = starts + rng.integers(0, most + 1, 200)
    is_open = rng.random(200) < 0.6
    group, doc_id = np.divmod(np.sort(rng.integers(0, 200, 200)), 20)
    counts = [Counter(hashes[start:end].tolist()) for start, end in zip(starts, ends)]
    expected = [
        (target, source)
        for source, target in combinations(range(200), 2)
        if group[source] == group[target]
        and doc_id[source] < doc_id[target]
        and is_open[target]
        if (counts[source] & counts[target]).total() >= min_seeds
    ]
    packed = pack_keyed_counts(hashes, starts, ends)
    is_target, is_source = find_keyed_candidates(
        group, doc_id, is_open, *packed, min_seeds
    )
    assert expected and all(
        is_target[target] and is_source[source] for target, source in expected
    )


def test_prunes_documents_sharing_only_one_common_seed():
    row, position = np.divmod(np.arange(500 * 12), 12)
    line_ids = np.append(np.arange(499), 7)
    seeds = SharedSeeds(
        row, position, np.where(position, -2 - line_ids[row], -1), position, row > 0
    )
    runs = seed_runs(
        seeds, np.arange(500), PassageSearchConfig(50, 0.8, 4), 7
    ).to_pylist()
    locations = [
        {"doc_id": doc_id, "is_open": True, **run}
        for doc_id, doc_runs in enumerate(runs)
        for run in doc_runs
    ]
    ((doc_ids, *_),) = _filter_candidate_locations(
        7, pa.RecordBatch.from_pylist(locations)
    )
    assert set(doc_ids.to_pylist()) == {7, 499}
