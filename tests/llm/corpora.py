"""Synthetic test corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = {
    -(2**63): "the least id",
    -7: None,
    -6: "",
    -5: " \t\r\n\x0b\x0c ",
    -4: "12 + 34 = 46 ...",
    -3: "One",
    -2: "ÉCOLE İstanbul Kelvin a b 漢字かな 👩‍👩‍👧 é \x00\x1f\x7f <|endoftext|> we'll",
    -1: "x" * 70_000,
    2**63 - 1: "The  LEAST\nid",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row rows count key node words hash mask fingerprint component_id score spans document start "
    "end window position place size ids content payload original removed_words n_hit _salt"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    df = create_local_df(spark, list(texts.items())[::-1], DOCUMENTS_SCHEMA)
    return with_conflicting_columns(df).coalesce(3)


def make_dirty_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with extra rows that must not affect results.

    Adds a row with a null id, an exact duplicate, and duplicate ids with null and empty text.
    """
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    rows = [*texts.items(), (None, text), (doc_id, text), (doc_id, None), (doc_id, "")]
    return with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    ).coalesce(3)


def find_duplicate_positions(
    tokens_by_doc: Mapping[int, list[str]], ngram_size: int
) -> dict[int, set[int]]:
    """Find, by brute force, the word positions covered by n-grams seen in an earlier document."""
    seen, covered = set(), {}
    for doc_id, tokens in sorted(tokens_by_doc.items()):
        ngrams = [
            tuple(tokens[start : start + ngram_size])
            for start in range(len(tokens) - ngram_size + 1)
        ]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        covered[doc_id] = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        seen.update(ngrams)
    return covered


def spans_to_positions(spans) -> set[int]:
    return {position for span in spans for position in range(span.start, span.end)}
