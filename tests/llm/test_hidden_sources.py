"""Test that the hidden-source search prunes candidate pairs without missing true sources."""

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import hidden_sources
from reelmart.llm.chaining import passages_between
from reelmart.llm.hidden_sources import (
    PassageSearchConfig,
    _iter_candidates,
    _filter_alignable_pairs,
    _search_passages,
    seed_runs,
)
from reelmart.llm.seed_pairs import SharedSeeds

REACH = PassageSearchConfig(min_words=50, min_identity=0.8, seed_words=4)


def get_candidate_pairs(
    words: np.ndarray, unmatched_mask: np.ndarray
) -> set[tuple[int, int]]:
    row_ids = np.arange(len(words))
    is_open = np.ones(len(words), bool)
    candidates = _iter_candidates(
        REACH, words, np.zeros_like(row_ids), row_ids, row_ids, is_open, unmatched_mask
    )
    return {pair for targets, sources in candidates for pair in zip(targets, sources)}


def test_repeated_word_seeds_are_grouped_into_runs():
    positions = np.arange(100, 148)
    zeros = np.zeros(48, np.int64)
    seeds = SharedSeeds(zeros, positions, zeros, zeros + 7, zeros == 0)
    (runs,) = seed_runs(seeds, np.array([5]), REACH, min_seeds=7).to_pylist()
    assert [(run["start"], run["end"]) for run in runs] == [
        (100, 119),
        (116, 135),
        (132, 151),
    ]


def test_two_short_shared_lines_do_not_trigger_all_pairs_comparison():
    words = np.random.default_rng(1).integers(1, 5000, (500, REACH.width()), np.uint32)
    unmatched_mask = np.zeros(words.shape, bool)
    words[:, 62:75], words[:, 130:143] = np.arange(5000, 5026).reshape(2, -1)
    unmatched_mask[:, 62:75] = True
    assert len(get_candidate_pairs(words, unmatched_mask)) < len(words)


@pytest.mark.parametrize("kinds", ["r", "i", "d", "rid"])
def test_rare_word_filter_finds_source_at_min_identity(monkeypatch, kinds):
    monkeypatch.setattr(
        hidden_sources, "_telling", lambda config, *counts: np.stack(counts) > 0
    )
    rng = np.random.default_rng(2)
    words = (300 ** rng.random((400, REACH.width()))).astype(np.uint32)
    sources = np.arange(200)
    targets = np.arange(200, 400)
    for source, target in zip(sources, targets):
        # Apply synthetic edits: replace, insert or delete words.
        edited = words[target, 50:100].tolist()
        for position in sorted(
            rng.choice(np.arange(1, 49), 10, replace=False), reverse=True
        ):
            edited[position : position + 1] = {
                "r": [999],
                "i": [999, edited[position]],
                "d": [],
            }[rng.choice([*kinds])]
        words[source, 55 : 55 + len(edited)] = edited
    unmatched_mask = np.zeros(words.shape, bool)
    unmatched_mask[targets, rng.integers(50, 100, 200)] = True
    assert set(zip(targets, sources)) <= get_candidate_pairs(words, unmatched_mask)
    assert (
        len(
            _filter_alignable_pairs(
                REACH, words[targets], words[sources], unmatched_mask[targets]
            )
        )
        == 200
    )


def test_contexts_with_same_match_pattern_are_aligned_once(monkeypatch):
    align_calls = []

    def spy_align(*args):
        align_calls.append(args)
        return passages_between(*args)

    monkeypatch.setattr(hidden_sources, "passages_between", spy_align)
    words = np.arange(1, 20 * REACH.width() + 1, dtype=np.uint32).reshape(20, -1)
    words[:, 62:122] = words[0, 62:122]
    common_fields = {
        "low": 0,
        "start": 62,
        "end": 70,
        "is_open": True,
        "is_holder": True,
    }
    contexts = [
        {
            "bucket": 0,
            "tile": 0,
            "doc_id": doc_id,
            **common_fields,
            "words": doc_words.tobytes(),
        }
        for doc_id, doc_words in enumerate(words)
    ]
    (passage_columns,) = _search_passages(REACH, pa.RecordBatch.from_pylist(contexts))
    assert sorted(zip(*passage_columns)) == [
        (doc_id, 62, 122, 1.0, 0) for doc_id in range(1, 20)
    ]
    assert len(align_calls) == 1
