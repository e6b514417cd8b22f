"""Test that each pipeline stage applies its filter and leaves clean documents unchanged."""

import random

import pytest

import corpus_pipeline
from reelmart.scratch import materialize
from reelmart.session import create_local_df
from tests.helpers import to_sorted_tuples
from tests.llm.corpora import random_words, with_conflicting_columns
from tests.llm.test_bpe import tiktoken_encoding

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

RNG = random.Random(13)
PASSAGE, QUESTION, OWN = (" ".join(random_words(RNG, count)) for count in (70, 15, 200))
CLEAN_TEXTS = {doc_id: " ".join(random_words(RNG, 120)) for doc_id in range(1, 6)}
CLEAN_TEXTS |= {6: f"{' '.join(random_words(RNG, 20_000))} {PASSAGE}"}
DIRTY_TEXTS = {
    10: None,
    11: "123 456",
    12: CLEAN_TEXTS[1],
    13: f"{PASSAGE}\n{OWN}",
    14: PASSAGE,
    15: f"{' '.join(random_words(RNG, 80))} {QUESTION}",
}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_local_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    texts = CLEAN_TEXTS | DIRTY_TEXTS
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    input_df = create_local_df(spark, [*rows, rows[1], (None,) * 5], DOCUMENTS_SCHEMA)
    docs_df = input_df = with_conflicting_columns(input_df).coalesce(2)
    *filter_stages, (_, encode_stage) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        filter_stages, [{10, 11}, {12}, {14}, {15}], strict=True
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, folder)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert to_sorted_tuples(docs_df.select("doc_id")) == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ]

    expected_texts = CLEAN_TEXTS | {13: OWN}
    columns = ["doc_id", "text", "n_chars", "spans"]
    assert to_sorted_tuples(docs_df.select(columns)) == [
        (doc_id, text, len(text), "mine") for doc_id, text in expected_texts.items()
    ]
    tokenize = tiktoken_encoding().encode_ordinary
    expected = [
        (doc_id, text, len(tokenize(text)), tokenize(text))
        for doc_id, text in expected_texts.items()
    ]
    assert to_sorted_tuples(encode_stage(spark, docs_df, folder)) == expected


def test_language_filter_keeps_all_rows_without_labels(spark, folder):
    docs_df = create_local_df(
        spark, [(1, "some words", None, None, None)], DOCUMENTS_SCHEMA
    )
    assert to_sorted_tuples(
        corpus_pipeline.keep_known_languages(spark, docs_df, folder)
    ) == to_sorted_tuples(docs_df)


def test_empty_corpus_returns_no_rows(spark, folder):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).count() == 0
