"""Test language identification by word frequency, with n-gram backoff for unknown words."""

import random

import pytest

from reelmart.llm.language import identify_languages, train_language_model
from reelmart.session import create_local_df
from tests.helpers import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

# Synthetic languages with overlapping alphabets.
LETTERS = {"aa": "abcdeé", "bb": "defghß", "cc": "ghiжзк"}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    ).coalesce(2)


def predict_languages(spark, model, texts):
    return [
        row[1:]
        for row in to_sorted_tuples(
            identify_languages(make_documents_df(spark, texts), model)
        )
    ]


def test_scores_use_word_frequencies_and_back_off_to_longest_known_ngrams(spark):
    rows = [
        ("aa", "ab ab, AB cd"),
        ("bb", "ab cd cd cd"),
        (None, "xy"),
        ("cc", None),
        ("dd", "12"),
    ]
    model = train_language_model(make_labelled_df(spark, rows), longest_ngram=3)
    assert model.languages == ["aa", "bb"]
    # "abdddd" backs off to its only known trigram " ab", and "xdx" to its only known letter "d".
    texts = ["ab", "cd-cd!", "ab cd", "abdddd", "xdx", "xyz"]
    assert predict_languages(spark, model, dict(enumerate(texts))) == [
        ("aa", pytest.approx(3 / 4)),
        ("bb", pytest.approx(9 / 10)),
        ("aa", 0.5),
        ("aa", pytest.approx(3 / 4)),
        ("bb", pytest.approx(3 / 4)),
        ("aa", 0.5),
    ]


def test_model_trained_on_sample_classifies_unseen_texts_and_handles_edge_cases(spark):
    rng = random.Random(4)
    train_labels = ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 5
    rows = [
        (lang, " ".join(random_words(rng, 60, LETTERS[lang]))) for lang in train_labels
    ]
    model = train_language_model(
        make_labelled_df(spark, rows), 30, features_per_size=200
    )
    assert all(len(features) <= 600 for features in model.features)

    test_labels = [*LETTERS] * 10
    texts = {
        doc_id: " ".join(random_words(rng, 8, LETTERS[lang]))
        for doc_id, lang in enumerate(test_labels)
    }
    mixed_language_words = random_words(rng, 9000, LETTERS["aa"]) + random_words(
        rng, 30_000, LETTERS["bb"]
    )
    texts[len(texts)] = " ".join(mixed_language_words)
    predictions = dict(
        zip(
            sorted(texts | EDGE_CASE_TEXTS),
            predict_languages(spark, model, texts | EDGE_CASE_TEXTS),
        )
    )
    assert [predictions[doc_id][0] for doc_id in texts] == [*test_labels, "bb"]
    assert [
        doc_id for doc_id, prediction in predictions.items() if prediction == ("und", 0)
    ] == [-7, -6, -5, -4]
    assert all(0 <= score <= 1 for _, score in predictions.values())


def test_model_with_many_languages_keeps_all_frequent_words(spark):
    rng = random.Random(5)
    vocabularies = {f"l{i}": random_words(rng, 400) for i in range(200)}
    rows = [(lang, " ".join(vocabulary)) for lang, vocabulary in vocabularies.items()]
    model = train_language_model(make_labelled_df(spark, rows), longest_ngram=1)
    assert set(model.features[0].to_pylist()) == set().union(*vocabularies.values())
    texts = {
        doc_id: " ".join(sorted(vocabulary)[-10:])
        for doc_id, vocabulary in enumerate(vocabularies.values())
    }
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        *vocabularies
    ]


def test_model_without_labels_keeps_all_rows_as_undetermined(spark):
    model = train_language_model(make_labelled_df(spark, []))
    docs_df = create_local_df(
        spark, [(None, "a"), (1, "b"), (1, "b")], "doc_id bigint, text string"
    )
    assert to_sorted_tuples(identify_languages(docs_df, model)) == [
        (None, "und", 0),
        *[(1, "und", 0)] * 2,
    ]
    assert predict_languages(spark, model, {}) == []
