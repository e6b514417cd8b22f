"""Documents sharing a common line are not replicated for pairwise comparison, and no source is missed."""

import random

import numpy as np
import pytest

from reelmart.llm import hidden_sources, rare_seeds
from reelmart.llm.chaining import passages_between
from reelmart.llm.hidden_sources import PassageSearchConfig
from reelmart.llm.passages import PassageSettings, _chain_documents
from reelmart.llm.rare_seeds import _may_hold_passage, _ngram_sizes
from reelmart.llm.tasks import map_buckets
from reelmart.session import create_local_df
from tests.llm.corpora import make_documents_df, random_words


def search(spark, monkeypatch, documents: list[list[str]]) -> tuple[set[tuple], int]:
    """Run the hidden-source search and return its passages and the number of contexts shuffled."""
    context_counts = []

    def spy_map_buckets(df, *args):
        context_counts.append(df.count() if "words" in df.columns else 0)
        return map_buckets(df, *args)

    monkeypatch.setattr(hidden_sources, "map_buckets", spy_map_buckets)
    monkeypatch.setattr(hidden_sources, "_TILE_SIDE", 4)
    monkeypatch.setattr(rare_seeds, "_CONTEXTS_PER_BUCKET", 30)
    documents_df = make_documents_df(spark, dict(enumerate(map(" ".join, documents))))
    settings = PassageSettings()
    runs_df = _chain_documents(documents_df.select("doc_id", "text"), settings).select(
        "doc_id", "runs"
    )
    known_spans_df = create_local_df(spark, [], "doc_id bigint, start int, end int")
    passages_df = hidden_sources.find_hidden_passages(
        documents_df.select("doc_id", "text"),
        runs_df,
        known_spans_df,
        settings.reach(),
        settings.min_seeds(),
    )
    return set(
        passages_df.select("doc_id", "start", "end", "source_id").collect()
    ), sum(context_counts)


def corrupt_seeds(rng: random.Random, passage: list[str]) -> list[str]:
    """Simulate corruption by replacing every fourth word."""
    return [
        word if i % 4 else random_words(rng, 1, "xyz")[0]
        for i, word in enumerate(passage)
    ]


def test_only_copy_and_source_are_compared_despite_common_line(spark, monkeypatch):
    rng = random.Random(21)
    common_line = random_words(rng, 14)
    documents = [[*common_line, f"mark{i}", *random_words(rng, 35)] for i in range(200)]
    documents.append(common_line + corrupt_seeds(rng, documents[120][14:]))
    assert search(spark, monkeypatch, documents) == ({(200, 0, 50, 120)}, 2)


def test_copies_sharing_common_line_are_matched_on_rarest_seeds(spark, monkeypatch):
    rng, num_pairs = random.Random(22), 150
    common_line = random_words(rng, 9)
    documents = [
        [*common_line, f"mark{i}", *random_words(rng, 40)] for i in range(num_pairs)
    ]
    documents += [tokens[:10] + corrupt_seeds(rng, tokens[10:]) for tokens in documents]
    passages, num_shuffled = search(spark, monkeypatch, documents)
    assert passages == {(num_pairs + i, 0, 50, i) for i in range(num_pairs)}
    assert num_shuffled <= 3 * len(documents)


@pytest.mark.parametrize(
    "reach",
    [
        PassageSearchConfig(50, 0.8, 4),
        PassageSearchConfig(15, 1.0, 3),
        PassageSearchConfig(20, 0.6, 1),
        PassageSearchConfig(30, 0.9, 6),
    ],
)
def test_shared_ngram_filter_accepts_all_aligned_passages(reach):
    rng = np.random.default_rng(23)
    width = reach.width()
    num_aligned = 0
    for _ in range(200):
        source, target = rng.integers(1, 2000, (2, width))
        passage = source[20 : 20 + reach.min_words + rng.integers(15)].tolist()
        num_edits = rng.integers(reach.edits() // 2, reach.edits() + 2)
        # Simulate corruption with random word substitutions, insertions and deletions.
        for i in sorted(
            rng.choice(len(passage), num_edits, replace=False), reverse=True
        ):
            passage[i : i + 1] = [[9999], [9999, passage[i]], []][rng.integers(3)]
        target[25 : 25 + len(passage)] = passage
        is_shared = np.zeros((1, len(_ngram_sizes(reach)), width), bool)
        for mask, size in zip(is_shared[0], _ngram_sizes(reach)):
            source_ngrams = {
                tuple(source[i : i + size]) for i in range(width - size + 1)
            }
            mask[:] = [
                tuple(target[i : i + size]) in source_ngrams for i in range(width)
            ]
        for start, end, _ in passages_between(target, source, *reach):
            endpoints = np.array([start, end - 1])
            num_aligned = num_aligned + 1
            assert _may_hold_passage(
                reach, is_shared.repeat(2, 0), endpoints, endpoints + 1
            ).all()
    assert num_aligned > 50
