"""Test chaining against a quadratic reference, and detection of exact and near-duplicate passages."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import chaining, hidden_sources
from reelmart.llm.chaining import (
    GAP_COST,
    Match,
    aligned_passages,
    chain_scores,
    edit_distance,
)
from reelmart.llm.documents import SPACED_WORD
from reelmart.llm.joins import join_findings
from reelmart.llm.passages import PassageSettings, find_passages, remove_passages
from reelmart.llm.seed_pairs import SharedSeeds, nearby_pairs
from reelmart.llm.words import Minimisers, TokenizedBatch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    spans_to_positions,
    random_words,
    make_dirty_documents_df,
    find_duplicate_positions,
    words,
)

MATCHES = st.builds(Match, st.integers(0, 300), st.integers(0, 300), st.integers(1, 20))
POSITIONS = st.tuples(st.integers(0, 2), st.integers(0, 20))
SHORT_TEXTS = st.lists(st.integers(0, 3), max_size=12)


def with_edits(rng: random.Random, passage: list[str], interval: int) -> list[str]:
    """Return a copy with one word replaced, deleted or inserted every ``interval`` words."""
    edited = list(passage)
    for position in reversed(range(interval, len(passage) - 3, interval)):
        edited[position : position + 1] = rng.choice(
            [["other"], [], [passage[position], "extra"]]
        )
    return edited


@settings(deadline=None, database=None)
@given(st.lists(MATCHES, min_size=1, max_size=25).map(sorted))
def test_chain_scores_match_brute_force(matches):
    expected = []
    for match in matches:
        gains = [
            score - GAP_COST * (match.target + match.source - sum(predecessor.ends()))
            for predecessor, score in zip(matches, expected)
            if predecessor.ends()[0] <= match.target
            and predecessor.ends()[1] <= match.source
        ]
        expected.append(match.length + 4 + max([0, *gains]))
    assert chain_scores(matches, bonus=4)[0] == pytest.approx(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(SHORT_TEXTS, SHORT_TEXTS)
def test_edit_distance_matches_full_dp_table(first, second):
    row = list(range(len(second) + 1))
    for i, first_word in enumerate(first, 1):
        previous_row, row = row, [i]
        for j, second_word in enumerate(second):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (first_word != second_word),
                )
            )
    assert edit_distance(first, second) == row[-1]


@pytest.mark.parametrize("every, expected", [(10, [(0, 99, 1 - 9 / 99)]), (3, [])])
def test_alignment_extends_in_both_directions_and_enforces_min_identity(
    every, expected
):
    source = np.arange(99)
    target = np.where(source % every == every - 1, -1, source)
    passages = aligned_passages(target, source, [Match(30, 30, every - 1)], 50, 0.8)
    assert list(passages) == expected


def test_short_matches_of_repeated_word_are_not_aligned(monkeypatch):
    align_calls = []

    def spy_align(*args):
        align_calls.append(args)
        return aligned_passages(*args)

    monkeypatch.setattr(chaining, "aligned_passages", spy_align)
    target = np.repeat([1, 2, 3], [9, 51, 9])
    source = np.repeat([4, 2, 5], [3, 50, 3])
    passages = chaining.passages_between(target, source, 50, 0.8, 4)
    assert sorted(passages) == [(9, 59, 1.0), (10, 60, 1.0)]
    assert len(align_calls) == 2


def test_finds_near_duplicates_without_false_positives(spark):
    rng = random.Random(9)
    passage = random_words(rng, 200)
    second_passage = random_words(rng, 70)
    long_text = random_words(rng, 30_000)
    tokens_by_doc = {
        1: random_words(rng, 20) + passage + random_words(rng, 100) + second_passage,
        2: random_words(rng, 30) + with_edits(rng, passage, 14) + random_words(rng, 30),
        3: second_passage + random_words(rng, 25) + passage[:60],
        4: passage[:90] + random_words(rng, 30) + passage[110:],
        5: random_words(rng, 30) + passage[100:149] + random_words(rng, 30),
        6: rng.sample(passage, 200),
        7: random_words(rng, 60) * 2,
        8: long_text,
        9: with_edits(rng, long_text, 25),
    }
    texts = {
        doc_id: " ".join(tokens) for doc_id, tokens in tokens_by_doc.items()
    } | EDGE_CASE_TEXTS
    passages = sorted(find_passages(make_dirty_documents_df(spark, texts)).collect())
    covered = {
        doc_id: spans_to_positions(p for p in passages if p.doc_id == doc_id)
        for doc_id in texts
    }
    assert {
        doc_id: positions for doc_id, positions in covered.items() if positions
    } == {
        2: set(range(30, len(tokens_by_doc[2]) - 30)),
        3: {*range(70), *range(95, 155)},
        4: {*range(90), *range(120, 210)},
        9: set(range(len(tokens_by_doc[9]))),
    }
    assert {(row.doc_id, row.source_id) for row in passages} == {
        (2, 1),
        (3, 1),
        (4, 1),
        (9, 8),
    }
    assert 0.9 < passages[0].identity < 0.95


def get_covered_positions(
    spark, tokens_by_doc: dict[int, list[str]]
) -> dict[int, set[int]]:
    """Return the word positions in duplicate passages by document, omitting documents with none."""
    texts = {doc_id: " ".join(tokens) for doc_id, tokens in tokens_by_doc.items()}
    passages = find_passages(make_documents_df(spark, texts)).collect()
    return {
        row.doc_id: spans_to_positions(p for p in passages if p.doc_id == row.doc_id)
        for row in passages
    }


def test_finds_short_duplicates_with_20_percent_of_words_replaced(spark):
    rng = random.Random(12)
    tokens_by_doc, expected = {}, {}
    for doc_id, (size, first_edit) in enumerate([(50, 1), (60, 2), (100, 2)] * 8):
        passage = random_words(rng, size)
        # Apply synthetic edits, either evenly spaced or concentrated towards the start.
        edit_positions = range(first_edit, size, 5 if doc_id % 2 else 4)[: size // 5]
        edited = [
            "other" if position in edit_positions else word
            for position, word in enumerate(passage)
        ]
        tokens_by_doc[doc_id] = random_words(rng, 20) + passage + random_words(rng, 20)
        tokens_by_doc[100 + doc_id] = (
            random_words(rng, 10) + edited + random_words(rng, 10)
        )
        expected[100 + doc_id] = set(range(10, 10 + size))
    assert get_covered_positions(spark, tokens_by_doc) == expected


def test_covers_short_segments_around_gaps_but_not_inserted_text(spark):
    rng = random.Random(14)
    first, second, third, fourth = (
        random_words(rng, size) for size in (101, 90, 200, 60)
    )
    tokens_by_doc = {
        1: first + second + third + fourth,
        2: first[:45] + first[56:],
        3: second[:45] + random_words(rng, 15) + second[45:],
        4: third[:160] + random_words(rng, 20) + third[180:],
        5: fourth[:30] + random_words(rng, 20) + fourth[30:],
    }
    assert get_covered_positions(spark, tokens_by_doc) == {
        2: set(range(90)),
        3: {*range(45), *range(60, 105)},
        4: {*range(160), *range(180, 200)},
    }


@pytest.mark.parametrize("tile_side", [3, 1000])
def test_partial_duplicates_do_not_hide_source(spark, monkeypatch, tile_side):
    monkeypatch.setattr(hidden_sources, "_TILE_SIDE", tile_side)
    rng = random.Random(15)
    tokens_by_doc, expected = {}, {}
    for edit_position in range(2, 50):
        passage = random_words(rng, 52)
        edited = [*passage[:edit_position], "other", *passage[edit_position + 1 :]]
        for tokens in [passage[:49], passage[3:]] * 4 + [passage, edited]:
            tokens_by_doc[len(tokens_by_doc)] = (
                random_words(rng, edit_position % 3)
                + tokens
                + random_words(rng, edit_position % 5)
            )
        expected[len(tokens_by_doc) - 1] = set(
            range(edit_position % 3, edit_position % 3 + 52)
        )
    assert get_covered_positions(spark, tokens_by_doc) == expected


def test_hidden_source_search_skips_documents_sharing_only_scattered_seeds(
    spark, monkeypatch
):
    fetched_ids = set()

    def spy_join_findings(docs_df, findings_df):
        fetched_ids.update(row.doc_id for row in findings_df.collect())
        return join_findings(docs_df, findings_df)

    monkeypatch.setattr(hidden_sources, "join_findings", spy_join_findings)
    rng = random.Random(17)
    phrases = {pair: random_words(rng, 4) for pair in combinations(range(12), 2)}
    tokens_by_doc = {doc_id: [] for doc_id in range(12)}
    for i, (pair, phrase) in enumerate(phrases.items(), 1):
        tokens_by_doc[-i] = phrase
        for doc_id in pair:
            tokens_by_doc[doc_id] += phrase + random_words(rng, 2)
    passage = random_words(rng, 52)
    tokens_by_doc |= {20: passage[:49], 21: passage[3:], 22: passage}
    tokens_by_doc[23] = [*passage[:26], "other", *passage[27:]]
    assert get_covered_positions(spark, tokens_by_doc) == {23: set(range(52))}
    assert fetched_ids == {20, 21, 22, 23}


def test_finds_all_near_duplicates_in_one_document(spark):
    rng = random.Random(16)
    passage = random_words(rng, 60)
    edited = [
        "other" if position % 12 == 6 else word for position, word in enumerate(passage)
    ]
    tokens_by_doc = {
        start: random_words(rng, 9) + passage[start : start + 20] + random_words(rng, 9)
        for start in range(0, 60, 10)
    }
    tokens_by_doc |= {
        100: passage,
        101: edited + random_words(rng, 80) + edited + random_words(rng, 20) + edited,
    }
    assert get_covered_positions(spark, tokens_by_doc) == {
        101: {*range(60), *range(140, 200), *range(220, 280)}
    }


def test_finds_passage_when_some_seeds_are_hot_keys(spark):
    rng = random.Random(13)
    boilerplate = random_words(rng, 3) * 100
    tokens_by_doc = dict.fromkeys(range(2, 1500), boilerplate)
    tokens_by_doc[0] = tokens_by_doc[1] = (
        random_words(rng, 20) + boilerplate[:20] + random_words(rng, 10)
    )
    texts = {doc_id: " ".join(tokens) for doc_id, tokens in tokens_by_doc.items()}
    result_df = remove_passages(make_documents_df(spark, texts)).select(
        "document.doc_id", "removed_words"
    )
    assert dict(result_df.collect()) == dict.fromkeys(tokens_by_doc, 300) | {
        0: 0,
        1: 50,
        2: 0,
    }


def test_finds_exact_duplicates_when_every_seed_first_occurs_elsewhere(
    spark, no_broadcast
):
    rng = random.Random(10)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(90))) for doc_id in range(70)
    }
    texts |= {100: "la " * 200, 101: "la " * 40}
    texts |= dict.fromkeys(range(200, 230), texts[3] + " c" * 9)
    exact_settings = PassageSettings(
        min_words=15, min_identity=1.0, seed_words=3, seed_window=6
    )
    rows = remove_passages(make_documents_df(spark, texts), exact_settings).collect()
    expected = find_duplicate_positions(
        {doc_id: words(text, SPACED_WORD) for doc_id, text in texts.items()}, 15
    )
    assert {
        row.document.doc_id: spans_to_positions(row.spans) for row in rows
    } == expected


@pytest.mark.parametrize("piece_words, stride", [(8, 4), (20, 20), (30, 10)])
def test_finds_near_duplicate_when_earlier_documents_quote_every_segment(
    spark, piece_words, stride
):
    rng = random.Random(11)
    passage = random_words(rng, 150)
    quotes = [
        passage[start : start + piece_words] for start in range(0, len(passage), stride)
    ]
    tokens_by_doc = {
        doc_id: random_words(rng, 20) + quote + random_words(rng, 20)
        for doc_id, quote in enumerate(quotes * 6)
    }
    tokens_by_doc[1000] = random_words(rng, 30) + passage + random_words(rng, 30)
    tokens_by_doc[1001] = (
        random_words(rng, 10) + with_edits(rng, passage, 12) + random_words(rng, 10)
    )
    texts = {doc_id: " ".join(tokens) for doc_id, tokens in tokens_by_doc.items()}
    passages = find_passages(make_documents_df(spark, texts)).collect()
    assert {(row.doc_id, row.source_id) for row in passages} == {(1001, 1000)}
    assert spans_to_positions(passages) == set(range(10, len(tokens_by_doc[1001]) - 10))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        POSITIONS, st.tuples(st.integers(-1, 1), st.integers(0, 12)), max_size=30
    )
)
def test_seed_pairs_match_brute_force(sources):
    seeds = [
        (*location, *source, source[1] % 3 > 0)
        for location, source in sorted(sources.items())
    ]
    first_occurrences = sorted(
        {(seed[0], *seed[2:]): SharedSeeds(*seed) for seed in seeds[::-1]}.values()
    )
    expected = [
        (left.row, left.position, right.position)
        for left, right in combinations(first_occurrences, 2)
        if left.row == right.row and 3 <= right.position - left.position <= 8
        if left.is_common or right.is_common
        if left.source_id != right.source_id
        or not 0 < right.source_position - left.source_position <= 8
    ]
    *int_columns, is_common = np.array(seeds, np.int64).reshape(-1, 5).T
    pairs_by_row = nearby_pairs(
        SharedSeeds(*int_columns, is_common > 0), 3, 3, 8
    ).to_pylist()
    actual = [
        (row, pair["left"], pair["right"])
        for row, pairs in enumerate(pairs_by_row)
        for pair in pairs
    ]
    assert sorted(actual) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["a", "of", "the", "harbour", "lighthouse"]), max_size=30)
)
def test_minimisers_select_one_seed_per_window_and_prefer_longer_words(tokens):
    minimisers = Minimisers(
        TokenizedBatch(pa.array([" ".join(tokens)]), SPACED_WORD), 3, 8, ample_bytes=15
    )
    capped_sizes = [
        min(len("".join(tokens[start : start + 3])), 15)
        for start in range(len(tokens) - 2)
    ]
    for window_start in range(len(tokens) - 7):
        (seed_start,) = minimisers.starts[
            (minimisers.left <= window_start) & (window_start + 8 <= minimisers.right)
        ]
        assert window_start <= seed_start <= window_start + 5
        assert capped_sizes[seed_start] == max(
            capped_sizes[window_start : window_start + 6]
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_passages(make_documents_df(spark, {})).count() == 0
