"""Shared seeds resolve to their first occurrence, and hot seeds do not emit a row per occurrence."""

import random
from collections import defaultdict
from functools import partial

import pyarrow as pa
import pytest

from reelmart.llm import seeds
from reelmart.llm.passages import PassageSettings, _extract_seeds
from reelmart.llm.seed_pairs import match_pairs
from tests.helpers import get_physical_plan
from tests.llm.corpora import make_documents_df, random_words

SEEDER = partial(_extract_seeds, PassageSettings())


def test_hot_seeds_produce_one_row_per_document(spark):
    texts = dict.fromkeys(range(20), "la di da " * 50)
    batch = pa.record_batch({"doc_id": [0], "text": [texts[0]]})
    hot_seeds = spark.sparkContext.broadcast(pa.array(SEEDER(batch)[0]).unique())
    matched_df = seeds._match_hot_seeds(
        make_documents_df(spark, texts).select("doc_id", "text"), SEEDER, hot_seeds
    )
    assert sorted(row.doc_id for row in matched_df.collect()) == list(texts)


@pytest.mark.parametrize("documents, least_draws", [(30, 1), (30, 6), (0, 6)])
def test_hot_and_regular_seeds_match_brute_force(
    spark, monkeypatch, documents, least_draws
):
    monkeypatch.setattr(seeds, "_DRAWN_SHARE", 1.0)
    monkeypatch.setattr(seeds, "_MIN_HOT_DRAWS", least_draws)
    rng = random.Random(3)
    tokens_by_doc = {
        i - 9: rng.choices("abcd", k=rng.randrange(70)) for i in range(documents)
    }
    tokens_by_doc |= {100: ["alone"] * 40, 101: random_words(rng, 30)}
    locations_by_seed = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, entries in sorted(tokens_by_doc.items()):
        for position in range(len(entries) - 3):
            locations_by_seed[tuple(entries[position : position + 4])].append(
                (doc_id, position)
            )
    for entries in locations_by_seed.values():
        for doc_id, position in entries if entries[0][0] < entries[-1][0] else ():
            expected[doc_id].append((position, *entries[0], len(entries) > 2))
    documents_df = make_documents_df(
        spark, {doc_id: " ".join(tokens) for doc_id, tokens in tokens_by_doc.items()}
    )
    actual = seeds.shared_seeds(documents_df.select("doc_id", "text"), SEEDER).collect()
    assert sorted(
        (doc_id, sorted(map(tuple, matches))) for doc_id, matches in actual
    ) == sorted((doc_id, sorted(matches)) for doc_id, matches in expected.items())


def test_match_pairs_avoids_repeated_explode(spark):
    pairs_expr = (
        "array(named_struct('pair', id % 2, 'left', int(id), 'right', 9)) AS pairs"
    )
    matched_df = match_pairs(spark.range(3).selectExpr("id AS doc_id", pairs_expr))
    assert "inline(pairs" not in get_physical_plan(matched_df)
    assert sorted(map(tuple, matched_df.collect())) == [(2, 0, 2, 0), (2, 0, 9, 9)]
