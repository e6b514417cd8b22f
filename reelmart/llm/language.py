"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). A word in any language's
vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the mean
score of its longest known n-grams. Words are lower-cased runs of letters and combining marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    binary_array,
    expand_ranges,
    flatten_bytes,
    flatten_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    take_ranges,
)
from reelmart.llm.documents import sanitize_text
from reelmart.llm.tasks import Columns, map_slices
from reelmart.operators.numbering import get_top_k_rows
from reelmart.operators.skew import join_lookup
from reelmart.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Longest word stored in the model, which is broadcast and grows linearly with the language count.
MAX_WORD_LENGTH = 40

# The ``size`` value for whole-word features, as opposed to n-grams.
_WORD = 0


class SparseScores(NamedTuple):
    """Feature-by-language score matrix in CSR format. Missing entries default to ``lacking``."""

    offsets: np.ndarray
    languages: np.ndarray
    values: np.ndarray
    lacking: np.float32

    def table(self, features: np.ndarray, num_languages: int) -> np.ndarray:
        """Return a dense score matrix with a row per given feature and a column per language."""
        entries, feature_offsets = expand_ranges(
            self.offsets[features], self.offsets[features + 1]
        )
        table = np.full((len(features), num_languages), self.lacking)
        table[offsets_to_row_indices(feature_offsets), self.languages[entries]] = (
            self.values[entries]
        )
        return table


class LanguageModel(NamedTuple):
    """``scores[n]`` holds the per-language log frequencies of the n-grams in ``features[n]``."""

    languages: list[str]
    features: list[pa.Array]
    scores: list[SparseScores]


def train_language_model(
    documents: DataFrame,
    documents_per_language: int = 5000,
    features_per_size: int = 20_000,
    longest_ngram: int = 5,
) -> LanguageModel:
    """Train a model on ``(text, lang)``, ignoring rows with a null language or no letters.

    A language with more than ``documents_per_language`` rows is downsampled by text hash to about
    that many whole texts. Duplicate texts count once. Each language keeps its ``features_per_size``
    most frequent words and n-grams of each size.
    """
    labelled = documents.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    doc_counts = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    is_sampled = F.pmod(F.xxhash64("text"), F.col("documents")) < documents_per_language

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        return _count_features(batch, longest_ngram)

    with scratch_scope():
        sample = (
            join_lookup(labelled, doc_counts, "lang")
            .filter(is_sampled)
            .select("lang", "text")
        )
        schema = "lang string, size int, feature string, uses bigint"
        partial_counts = map_slices(sample.distinct(), count_batch, schema)
        count_agg = F.sum("uses").alias("uses")
        counts = materialize(
            partial_counts.groupBy("lang", "size", "feature").agg(count_agg)
        )
        totals = counts.groupBy("lang", "size").agg(count_agg).collect()
        languages = sorted({row.lang for row in totals})
        order_by = [F.desc("uses"), "feature"]
        top_features = get_top_k_rows(
            counts, order_by, features_per_size, per=["lang", "size"]
        ).toArrow()
    return _build_model(languages, totals, top_features, longest_ngram)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each ``(doc_id, text)`` row, using the full text.

    ``score`` is the top language's normalized likelihood, with ties broken by language name. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Null and duplicate ids pass through, and other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["doc_id"], *_predict_languages(
            batch["text"], LanguageModel(*broadcast_model.value)
        )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return map_slices(
        texts, predict_batch, "doc_id bigint, lang_pred string, score double"
    )


def _count_features(batch: pa.RecordBatch, longest_ngram: int) -> Iterator[Columns]:
    for language in pc.unique(batch["lang"]):
        tokens, _ = _tokenize(batch["text"].filter(pc.equal(batch["lang"], language)))
        words, token_of_word = _words(tokens.dictionary)
        word_counts = np.bincount(tokens.indices.to_numpy())[token_of_word]
        for size in range(longest_ngram + 1):
            features, word_of_feature = _extract_features(words, size)
            encoded = pc.dictionary_encode(features)
            counts = np.bincount(
                encoded.indices.to_numpy(), word_counts[word_of_feature]
            )
            num_rows = len(counts)
            yield pa.repeat(language, num_rows), np.full(
                num_rows, size
            ), encoded.dictionary, counts


def _build_model(
    languages: list[str],
    totals: list[tuple],
    top_features: pa.Table,
    longest_ngram: int,
) -> LanguageModel:
    model = LanguageModel(languages, [], [])
    total_counts = np.zeros((longest_ngram + 1, len(languages)))
    for language, size, count in totals:
        total_counts[size, languages.index(language)] = count
    for size, total in enumerate(total_counts):
        rows = top_features.filter(pc.field("size") == size)
        features = pc.dictionary_encode(rows["feature"].combine_chunks())
        language = pc.index_in(
            rows["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        frequency = rows["uses"].to_numpy() / total[language]
        # Score a feature missing from a language as if it were rarer than any in the model.
        missing_score = np.log(frequency.min(initial=1) / 4, dtype=np.float32)
        feature_ids = features.indices.to_numpy()
        order = np.argsort(feature_ids)
        offsets = lengths_to_offsets(np.bincount(feature_ids))
        values = np.log(frequency[order], dtype=np.float32)
        model.features.append(features.dictionary)
        model.scores.append(
            SparseScores(offsets, language[order], values, missing_score)
        )
    return model


def _predict_languages(
    texts: pa.Array, model: LanguageModel
) -> tuple[pa.Array, np.ndarray]:
    if not model.languages:
        return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
    tokens, text_of_token = _tokenize(texts)
    vocab_size = len(tokens.dictionary)
    token_ids = tokens.indices.to_numpy()
    words, token_of_word = _words(tokens.dictionary)
    word_scores = _score_words(words, model)
    token_scores = _sum_rows(
        word_scores, np.arange(len(words)), token_of_word, vocab_size
    )
    text_scores = _sum_rows(token_scores, token_ids, text_of_token, len(texts))
    words_per_token = np.bincount(token_of_word, minlength=vocab_size)
    has_words = np.bincount(text_of_token, words_per_token[token_ids], len(texts)) > 0
    best = np.where(has_words, text_scores.argmax(axis=1), len(model.languages))
    confidence = 1 / np.exp(text_scores - text_scores.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    return pa.array([*model.languages, UNDETERMINED]).take(best), confidence * has_words


def _score_words(words: pa.Array, model: LanguageModel) -> np.ndarray:
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    unscored = np.arange(len(words))
    for size in (_WORD, *range(len(model.features) - 1, 0, -1)):
        features, word_of_feature = _extract_features(words.take(unscored), size)
        rows = pc.index_in(features, model.features[size]).fill_null(-1).to_numpy()
        rows, word_of_feature = rows[rows >= 0], word_of_feature[rows >= 0]
        match_counts = np.bincount(word_of_feature, minlength=len(unscored))
        encoded = pc.dictionary_encode(pa.array(rows))
        table = model.scores[size].table(
            encoded.dictionary.to_numpy(), len(model.languages)
        )
        sums = _sum_rows(
            table, encoded.indices.to_numpy(), word_of_feature, len(unscored)
        )
        scores[unscored] = sums / np.maximum(match_counts, 1)[:, None]
        unscored = unscored[match_counts == 0]
    return scores


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace and return the tokens with each token's text index.

    Tokens are dictionary-encoded so that later steps run once per distinct token.
    """
    tokens, offsets = flatten_values(pc.ascii_split_whitespace(texts))
    return pc.dictionary_encode(tokens), offsets_to_row_indices(offsets)


def _words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split tokens into lower-cased words and return them with each word's token index."""
    lowered = pc.utf8_lower(tokens)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(has_non_alpha), r"^\pM+|[^\pL\pM]+\pM*", " "
    )
    parts = pc.ascii_split_whitespace(
        pc.replace_with_mask(lowered, has_non_alpha, cleaned)
    )
    words, offsets = flatten_values(parts)
    non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
    return words.take(non_empty), offsets_to_row_indices(offsets)[non_empty]


def _extract_features(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return whole words or their n-grams (space-padded if n > 1), with each one's word index."""
    if size == _WORD:
        short_indices = np.flatnonzero(
            pc.utf8_length(words).to_numpy() <= MAX_WORD_LENGTH
        )
        return words.take(short_indices), short_indices
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", words, "", " " * (size > 1))
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    bounds = np.searchsorted(char_offsets, offsets)
    starts, word_offsets = expand_ranges(
        bounds[:-1], np.maximum(bounds[1:] - size + 1, bounds[:-1])
    )
    ngrams = take_ranges(data, char_offsets[starts], char_offsets[starts + size])
    return binary_array(*ngrams, "string"), offsets_to_row_indices(word_offsets)


def _sum_rows(
    table: np.ndarray, rows: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``table[rows]`` within each of ``num_groups`` groups."""
    return np.stack(
        [np.bincount(groups, column[rows], num_groups) for column in table.T], axis=1
    )
