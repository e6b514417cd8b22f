"""Exact substring deduplication across documents, using a sparse suffix array.

Only suffixes that start at a minimiser are indexed (Grabowski and Raniszewski, "Sampling the suffix
array with minimizers", 2015). Identical passages select the same minimisers, so every duplicate
appears as adjacent suffixes, whose match is then extended to the right and to the left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    ODD_CONSTANT,
    binary_array,
    flatten_bytes,
    flatten_values,
    offsets_to_row_indices,
    run_bounds,
    splitmix64_finalize,
    take_ranges,
)
from reelmart.llm.documents import SPACED_WORD, texts_by_id
from reelmart.llm.joins import join_findings, with_aggregates
from reelmart.llm.spans import cut_spans, repeated_windows
from reelmart.llm.tasks import Columns, map_slices
from reelmart.llm.words import Minimisers, TokenizedBatch, hash_shingles
from reelmart.scratch import keeps_only_result, materialize

_SUFFIXES_SCHEMA = (
    "head bigint, suffix binary, doc_id bigint, position int, before binary"
)
_MATCHES_SCHEMA = "doc_id bigint, start int, end int, window bigint"


def remove_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeats``. See ``cut_spans`` for the output format."""
    return cut_spans(documents, find_repeats(documents, min_words))


@keeps_only_result
def find_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``(doc_id, start, end)`` for word spans that also occur in an earlier document.

    Spans may overlap. They cover exactly the sequences of ``min_words`` words that occur in a
    document with a smaller id, so first occurrences and repeats within a single document are
    preserved. Whitespace and ASCII case are ignored, and words are compared by hash.

    Null, empty and short texts produce no spans, and long texts are not truncated. Null and
    duplicate ids are handled as in ``deduplicate_by_id``, and other columns are ignored.
    """
    texts = texts_by_id(documents)
    with_starts = join_findings(texts, _shared_starts(texts, min_words))
    suffixes = map_slices(
        with_starts, partial(_extract_suffixes, min_words), _SUFFIXES_SCHEMA
    )
    # Range-partition on the full sort key, not just the head, to avoid skew from common passages.
    sort_keys = ["head", "suffix", "doc_id", "position"]
    suffix_array = suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    matches = materialize(
        map_slices(
            suffix_array,
            partial(_find_block_matches, min_words),
            _MATCHES_SCHEMA,
            "suffix",
        )
    )
    is_resolved = F.col("window").isNull()
    span_columns = ["doc_id", "start", "end"]
    cross_block_matches = repeated_windows(matches.filter(~is_resolved))
    return (
        matches.filter(is_resolved)
        .select(span_columns)
        .union(cross_block_matches.select(span_columns))
    )


@keeps_only_result
def _shared_starts(texts: DataFrame, min_words: int) -> DataFrame:
    """Return ``(doc_id, positions)`` for the minimisers that occur in more than one document."""
    schema = "head bigint, doc_id bigint, position int"
    heads = materialize(
        map_slices(texts, partial(_extract_suffix_heads, min_words), schema)
    )
    return (
        with_aggregates(
            heads, "head", first_id=F.min("doc_id"), last_id=F.max("doc_id")
        )
        .filter("first_id < last_id")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("positions"))
    )


def _compute_minimisers(
    batch: pa.RecordBatch, min_words: int
) -> tuple[TokenizedBatch, Minimisers]:
    words = TokenizedBatch(batch["text"], SPACED_WORD)
    return words, Minimisers(words, max(min_words // 3, 1), min_words)


def _extract_suffix_heads(min_words: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    words, minimisers = _compute_minimisers(batch, min_words)
    doc_ids = batch["doc_id"].take(words.rows[minimisers.starts])
    yield minimisers.hashes, doc_ids, words.positions(minimisers.starts)


def _extract_suffixes(min_words: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each requested suffix and its left context, bounded by the windows that selected it."""
    words, minimisers = _compute_minimisers(batch, min_words)
    positions, offsets = flatten_values(batch["positions"])
    rows = offsets_to_row_indices(offsets)
    codes = words.codes()
    starts = words.offsets[rows] + positions.to_numpy()
    minimiser_indices = np.searchsorted(minimisers.starts, starts)
    yield (
        minimisers.hashes[minimiser_indices],
        binary_array(*take_ranges(codes, starts, minimisers.right[minimiser_indices])),
        batch["doc_id"].take(rows),
        positions,
        binary_array(*take_ranges(codes, minimisers.left[minimiser_indices], starts)),
    )


def _find_block_matches(min_words: int, block: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the duplicate spans within one block of the suffix array.

    The first and last head may continue in other blocks. Their windows with no earlier duplicate in
    this block are emitted with a hash, so that a later aggregation can resolve them.
    """
    heads, doc_ids, positions = (
        block[name].to_numpy() for name in ("head", "doc_id", "position")
    )
    contexts, left_lengths, right_lengths = _aligned_contexts(block, min_words)
    # Longest common prefix (LCP) of each suffix and the previous one.
    mismatches = np.ones((len(block), min_words + 1), bool)
    mismatches[1:, :-1] = contexts[1:, min_words:] != contexts[:-1, min_words:]
    lcp = mismatches.argmax(axis=1)
    # A window is indexed by its shift: the number of words it extends to the left of its suffix.
    shifts = np.arange(left_lengths.max() + 1)
    has_window = (shifts <= left_lengths[:, None]) & (
        min_words - shifts <= right_lengths[:, None]
    )
    is_duplicate = np.zeros_like(has_window)
    left_hashes = np.zeros(len(block), np.uint64)
    for shift in shifts:
        rows = np.flatnonzero(has_window[:, shift])
        lcp_groups = np.cumsum(lcp < min_words - shift)
        is_duplicate[rows, shift] = _has_earlier_duplicate(
            doc_ids[rows], lcp_groups[rows], left_hashes[rows]
        )
        left_hashes = splitmix64_finalize(
            left_hashes * ODD_CONSTANT + contexts[:, min_words - 1 - shift]
        )

    rows = np.flatnonzero(is_duplicate.any(axis=1))
    starts = positions[rows] - shifts[-1] + is_duplicate[rows, ::-1].argmax(axis=1)
    ends = positions[rows] - is_duplicate[rows].argmax(axis=1) + min_words
    yield doc_ids[rows], starts, ends, pa.nulls(len(rows))

    boundary_rows = np.flatnonzero((heads == heads[0]) | (heads == heads[-1]))
    row, shift = np.nonzero(has_window[boundary_rows] & ~is_duplicate[boundary_rows])
    hashes = hash_shingles(contexts[boundary_rows].T, min_words)[min_words - shift, row]
    starts = positions[boundary_rows[row]] - shift
    yield doc_ids[boundary_rows[row]], starts, starts + min_words, hashes.view(np.int64)


def _aligned_contexts(block: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Return word-code rows with suffixes at column ``width``, plus left and right word counts."""
    (before, before_offsets), (suffix, suffix_offsets) = (
        flatten_bytes(block[name]) for name in ("before", "suffix")
    )
    left_lengths = np.diff(before_offsets) // 4
    right_lengths = np.diff(suffix_offsets) // 4
    contexts = np.zeros((len(block), 2 * width), "<u4")
    columns = np.arange(width)
    contexts[:, :width][columns >= width - left_lengths[:, None]] = before.view("<u4")
    contexts[:, width:][columns < right_lengths[:, None]] = suffix.view("<u4")
    return contexts, left_lengths, right_lengths


def _has_earlier_duplicate(doc_ids: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose keys also occur with a smaller document id."""
    order = np.lexsort((doc_ids, *keys))
    bounds = run_bounds(*(key[order] for key in keys))
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(doc_ids[order[bounds[:-1]]], np.diff(bounds))
    return doc_ids > min_doc_ids
