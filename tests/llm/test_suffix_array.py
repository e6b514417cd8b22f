"""Check sparse suffix array deduplication against a brute-force comparison of all windows."""

import random

from reelmart.llm.documents import SPACED_WORD
from reelmart.llm.suffix_array import remove_repeats
from reelmart.session import temporary_settings
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    spans_to_positions,
    random_words,
    make_dirty_documents_df,
    find_duplicate_positions,
    words,
)


def check_against_brute_force(rows, texts, min_words):
    tokens_by_doc = {doc_id: words(text, SPACED_WORD) for doc_id, text in texts.items()}
    expected = find_duplicate_positions(tokens_by_doc, min_words)
    assert len(rows) == len(texts)
    assert {
        row.document.doc_id: spans_to_positions(row.spans) for row in rows
    } == expected
    for row in rows:
        doc_id, text = row.document.doc_id, row.document.text
        remaining_words = [
            word
            for i, word in enumerate(tokens_by_doc[doc_id])
            if i not in expected[doc_id]
        ]
        assert row.removed_words == len(expected[doc_id])
        assert (
            words(text, SPACED_WORD) == remaining_words
            if row.spans
            else text == texts[doc_id]
        )
    return expected


def test_removes_duplicate_passages_and_preserves_other_content(spark):
    rng = random.Random(7)
    passage = random_words(rng, 80)
    long_text = random_words(rng, 30_000)
    tokens_by_doc = {
        1: random_words(rng, 30) + passage + random_words(rng, 5),
        2: passage[:50],
        3: random_words(rng, 9) + passage[31:] + random_words(rng, 9),
        4: ["Keep"] + passage[10:70] + ["THIS\n"] + passage[:55],
        5: random_words(rng, 60) * 2,
        6: ["la"] * 300,
        7: random_words(rng, 3) + ["LA"] * 70,
        8: long_text,
        9: random_words(rng, 100) + long_text[-51:],
    }
    texts = {
        doc_id: " ".join(tokens) for doc_id, tokens in tokens_by_doc.items()
    } | EDGE_CASE_TEXTS
    rows = remove_repeats(make_dirty_documents_df(spark, texts)).collect()
    expected = check_against_brute_force(rows, texts, 50)
    assert [len(expected[doc_id]) for doc_id in tokens_by_doc] == [
        0,
        50,
        0,
        115,
        0,
        0,
        70,
        0,
        51,
    ]
    (deduplicated_doc,) = [row.document for row in rows if row.document.doc_id == 4]
    assert deduplicated_doc == (
        4,
        "Keep THIS\n ",
        *["mine"] * len(CONFLICTING_COLUMN_NAMES),
    )


def test_finds_duplicates_across_block_and_partition_boundaries(
    spark, many_partitions, no_broadcast
):
    rng = random.Random(8)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(90))) for doc_id in range(70)
    }
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}
    ):
        rows = remove_repeats(make_documents_df(spark, texts), min_words=15).collect()
    num_duplicate_words = sum(
        map(len, check_against_brute_force(rows, texts, 15).values())
    )
    assert 300 < num_duplicate_words < 2000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, {})).count() == 0
