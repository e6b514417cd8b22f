"""Test the prefix-filtered contamination join against a brute-force comparison of all windows."""

import math
import random

import pytest

from reelmart.llm import decontamination
from reelmart.llm.decontamination import find_contamination
from reelmart.llm.documents import PLAIN_WORD
from reelmart.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    spans_to_positions,
    random_words,
    make_dirty_documents_df,
    with_conflicting_columns,
    words,
)

RNG = random.Random(11)
QUESTION = random_words(RNG, 30)

BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(random_words(RNG, 4) + QUESTION[5:16])),
    (9, "Two words"),
    (3, "LEAST"),
    (4, "la " * 12),
    (5, "a short item, of six words"),
    (6, None),
    (7, " ... "),
    (None, "one"),
]

TEXTS = EDGE_CASE_TEXTS | {
    1: ", ".join(
        random_words(RNG, 5) + QUESTION + random_words(RNG, 5) + QUESTION[20:]
    ),
    2: " ".join(QUESTION[:9]),
    3: " ".join(QUESTION[3:12] + ["changed"] + QUESTION[13:22]),
    4: " ".join(RNG.sample(QUESTION, 30)),
    5: "La! " * 25 + "two\nWORDS, a short item of six",
    6: " ".join(random_words(RNG, 20_000)) + " A short item of six words",
}


def brute_force_contamination(containment: float) -> dict[int, tuple]:
    expected = {}
    for doc_id, text in TEXTS.items():
        doc_words, hit_positions, matched_ids = words(text, PLAIN_WORD), set(), set()
        for item_id, item_words in (
            (i, words(t, PLAIN_WORD)) for i, t in BENCHMARK_ITEMS if i is not None
        ):
            window_size, ngram_size, item_vocab = (
                min(len(item_words), 10),
                min(len(item_words), 3),
                set(item_words),
            )
            doc_starts = [
                start
                for start in range(len(doc_words) - window_size + 1)
                if item_vocab & {*doc_words[start : start + window_size]}
            ]
            for item_start in range(len(item_words) - window_size + 1):
                for doc_start in doc_starts:
                    ngram_matches = [
                        doc_words[doc_start + offset : doc_start + offset + ngram_size]
                        == item_words[item_start + offset :][:ngram_size]
                        for offset in range(window_size - ngram_size + 1)
                    ]
                    if sum(ngram_matches) >= math.ceil(
                        containment * len(ngram_matches)
                    ):
                        hit_positions.update(range(doc_start, doc_start + window_size))
                        matched_ids.add(item_id)
        expected[doc_id] = (
            len(doc_words),
            len(hit_positions),
            hit_positions,
            sorted(matched_ids),
        )
    return expected


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def collect_by_document(result_df):
    return {
        row.doc_id: (
            row.n_words,
            row.n_hit,
            spans_to_positions(row.spans),
            row.item_ids,
        )
        for row in result_df.collect()
    }


def test_full_containment_matches_brute_force(spark):
    result_df = find_contamination(
        make_dirty_documents_df(spark, TEXTS), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    actual = collect_by_document(result_df)
    assert actual == brute_force_contamination(1.0) and result_df.count() == len(TEXTS)
    assert [actual[doc_id][1] for doc_id in range(1, 7)] == [40, 0, 0, 0, 27, 6]


def test_partial_containment_is_exact_with_saturated_prefilter(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(decontamination, "SIEVE_BITS", 64)
    input_dfs = make_documents_df(spark, TEXTS), make_benchmark_df(
        spark, BENCHMARK_ITEMS
    )
    actual = collect_by_document(find_contamination(*input_dfs, containment=0.6))
    assert actual == brute_force_contamination(0.6) and actual[3][1] == 19


@pytest.mark.parametrize(
    "texts, items", [({}, BENCHMARK_ITEMS), ({1: "two words"}, [])]
)
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    actual = collect_by_document(
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    assert actual == dict.fromkeys(texts, (2, 0, set(), []))
