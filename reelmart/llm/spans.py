"""Merge half-open spans of word positions and remove them from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.documents import let, deduplicate_by_id, sanitize_text
from reelmart.llm.joins import join_findings
from reelmart.operators.skew import join_lookup

SPANS_TYPE = "array<struct<start: int, end: int>>"

_WORD_WITH_SPACING = r"\s*+\S++\s*+"


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge spans into a sorted, disjoint ``SPANS_TYPE`` array that covers the same words."""

    def merge(spans: Column) -> Column:
        opening = F.filter(spans, lambda span, i: _precedes(F.get(spans, i - 1), span))
        closing = F.filter(spans, lambda span, i: _precedes(span, F.get(spans, i + 1)))
        return F.arrays_zip(opening["start"], closing["end"]).cast(SPANS_TYPE)

    # Zipping the sorted starts with the sorted ends preserves coverage and eliminates nested spans.
    return let(
        F.arrays_zip(F.sort_array(starts), F.sort_array(ends)).cast(SPANS_TYPE), merge
    )


def count_covered_words(spans: Column) -> Column:
    """Return the total length of the spans, which must be disjoint."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def repeated_windows(windows: DataFrame) -> DataFrame:
    """Return the rows whose ``window`` hash also occurs in an earlier document.

    ``windows`` should be materialized. ``source_id`` is the first document containing the hash.
    """
    sources = (
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter("source_id < last_id")
    )
    return join_lookup(windows, sources.drop("last_id"), "window").filter(
        "source_id < doc_id"
    )


def cut_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the word spans ``(doc_id, start, end)`` from documents.

    Returns ``(document, removed_words, spans)``, where ``document`` is a struct of all input
    columns with only ``text`` modified. Words are delimited by ASCII whitespace and are removed
    along with their trailing whitespace. Spans may overlap. Text without spans, including null
    text, is unchanged. Null and duplicate ids are handled as in ``deduplicate_by_id``.
    """
    bounds = F.collect_list("start"), F.collect_list("end")
    merged_spans = spans.groupBy("doc_id").agg(merge_spans(*bounds).alias("spans"))
    doc_structs = deduplicate_by_id(documents).select(
        "doc_id", F.struct("*").alias("document")
    )
    text = F.col("document.text")
    doc_spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    remaining_text = F.when(F.size(doc_spans) == 0, text).otherwise(
        _remove_spans_from_text(sanitize_text(text), doc_spans)
    )
    return join_findings(doc_structs, merged_spans, keep_others=True).select(
        F.col("document").withField("text", remaining_text).alias("document"),
        count_covered_words(doc_spans).alias("removed_words"),
        doc_spans.alias("spans"),
    )


def _precedes(span: Column, next_span: Column) -> Column:
    """Return true if there is a gap between the two spans or either one is null."""
    return F.coalesce(span["end"] < next_span["start"], F.lit(True))


def _remove_spans_from_text(text: Column, spans: Column) -> Column:
    def concat_remaining(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        parts = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.concat_ws("", F.flatten(parts))

    return let(
        F.regexp_extract_all(text, F.lit(_WORD_WITH_SPACING), 0), concat_remaining
    )
