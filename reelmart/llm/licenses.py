"""Detect licence notices in text using a positional index. No Python code runs on executors.

Each text is scanned once to index the positions of words in the template vocabulary. Templates are
looked up by their anchor: the key-phrase word with the highest inverse document frequency (IDF).
Around each anchor hit, the template's postings are intersected with the text's postings by their
offset from the anchor.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.documents import PLAIN_WORD, texts_by_id, extract_words
from reelmart.llm.license_templates import MENTIONS, NOTICES, Template
from reelmart.operators.skew import join_lookup
from reelmart.scratch import keeps_only_result, materialize
from reelmart.session import create_local_df

_TEMPLATES_SCHEMA = """
    word string, label string, template string, lead int, weight double,
    phrases array<struct<drift: int, words: array<struct<offset: int, word: string>>>>,
    words array<struct<offset: int, word: string, weight: double>>
"""


@keeps_only_result
def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = (*MENTIONS, *NOTICES),
    min_score: float = 0.5,
    drift: int = 3,
) -> DataFrame:
    """Scan ``(doc_id, text)`` rows for licences and return ``(doc_id, n_words, matches)``.

    ``matches`` is a sorted array with one ``(start, label, score, template)`` per template match.
    ``start`` is a zero-based word offset, with words tokenized by ``PLAIN_WORD``. A match must
    contain every key phrase and at least ``min_score`` of the template's words, weighted by their
    IDF in the corpus. Words may be up to ``drift`` positions from their position in the template.

    Null or empty texts have zero words, and long texts are not truncated. Null and duplicate ids
    are handled as in ``deduplicate_by_id``. Other columns are ignored.
    """
    if not templates or not all(template.key_phrases() for template in templates):
        raise ValueError("there must be templates, each with a key phrase")
    vocabulary = sorted({word for template in templates for word in template.words()})
    index = materialize(_positional_index(texts_by_id(documents), vocabulary))
    idf = _inverse_frequencies(index, vocabulary)
    entries = [_index_entry(template, idf, drift) for template in templates]
    radius = max(len(template.words()) for template in templates) + drift
    hits = _find_anchor_hits(index, sorted({entry[0] for entry in entries}), radius)
    template_lookup = create_local_df(
        documents.sparkSession, entries, _TEMPLATES_SCHEMA
    )
    start = (
        F.greatest(F.col("position") - F.col("lead"), F.lit(0))
        .cast("bigint")
        .alias("start")
    )
    matches = (
        join_lookup(hits, template_lookup, "word")
        .filter(F.forall("phrases", _phrase_occurs_nearby))
        .withColumn("score", _matched_weight_fraction(drift))
        .filter(F.col("score") >= min_score)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct(start, "label", "score", "template")).alias(
                "matches"
            )
        )
    )
    return index.join(matches, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.sort_array("matches"), F.array()).alias("matches"),
    )


def _positional_index(texts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return ``(doc_id, n_words, postings)``: ordered ``(position, word)`` vocabulary postings."""
    postings = F.transform(
        "words",
        lambda word, position: F.when(word.isin(vocabulary), _posting(position, word)),
    )
    return texts.select(
        "doc_id", extract_words("text", PLAIN_WORD).alias("words")
    ).select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.array_compact(postings).alias("postings"),
    )


def _inverse_frequencies(
    index: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    words = index.select(F.explode(F.array_distinct("postings.word")).alias("word"))
    doc_freqs = dict(words.groupBy("word").count().collect())
    n_docs = index.count()
    return {
        word: math.log1p((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _index_entry(template: Template, idf: Mapping[str, float], drift: int) -> tuple:
    """Build a ``_TEMPLATES_SCHEMA`` row, with offsets relative to the rarest required word."""
    words = template.words()
    phrases = template.key_phrases()
    anchor = max(
        (pos for phrase in phrases for pos in phrase), key=lambda pos: idf[words[pos]]
    )
    # Cap the weights so an optional word absent from the corpus cannot outweigh the key phrases.
    weights = [min(idf[word], idf[words[anchor]]) for word in words]
    return (
        words[anchor],
        template.label,
        template.text,
        anchor,
        sum(weights),
        [
            (
                0 if anchor in phrase else drift,
                [(pos - anchor, words[pos]) for pos in phrase],
            )
            for phrase in phrases
        ],
        [(pos - anchor, word, weights[pos]) for pos, word in enumerate(words)],
    )


def _find_anchor_hits(
    index: DataFrame, anchors: Sequence[str], radius: int
) -> DataFrame:
    """Return ``(doc_id, position, word, nearby)`` for each occurrence of an anchor word.

    ``nearby`` includes all postings within ``radius``. Postings are split into blocks first to
    avoid copying a long text's entire posting list for every hit.
    """
    postings = F.col("postings")

    def build_block(start: Column) -> Column:
        block_postings = F.slice(postings, start + 1, radius)
        return F.struct(
            F.filter(
                block_postings, lambda posting: posting["word"].isin(anchors)
            ).alias("hits"),
            F.slice(
                postings, F.greatest(start - radius, F.lit(0)) + 1, 3 * radius
            ).alias("nearby"),
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.size(postings), F.lit(radius)), build_block
    )
    hit_blocks = F.filter(blocks, lambda block: F.size(block["hits"]) > 0)
    return index.select("doc_id", F.inline(hit_blocks)).select(
        "doc_id", F.inline("hits"), "nearby"
    )


def _phrase_occurs_nearby(phrase: Column) -> Column:
    def matches_at(origin: Column) -> Column:
        return F.forall(
            phrase["words"],
            lambda term: F.array_contains(
                "nearby", _posting(origin + term["offset"], term["word"])
            ),
        )

    position = F.col("position")
    return F.exists(
        F.sequence(position - phrase["drift"], position + phrase["drift"]), matches_at
    )


def _matched_weight_fraction(drift: int) -> Column:
    def is_missing(term: Column) -> Column:
        expected_position = F.col("position") + term["offset"]
        return ~F.exists(
            "nearby",
            lambda posting: (F.abs(posting["position"] - expected_position) <= drift)
            & (posting["word"] == term["word"]),
        )

    missing_terms = F.filter("words", is_missing)
    missing_weight = F.aggregate(
        missing_terms, F.lit(0.0), lambda acc, term: acc + term["weight"]
    )
    return 1 - missing_weight / F.col("weight")


def _posting(position: Column, word: Column) -> Column:
    return F.struct(position.alias("position"), word.alias("word"))
