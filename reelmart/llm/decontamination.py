"""Detect benchmark contamination in training documents with a prefix-filtered set similarity join.

Each benchmark window is represented as a set of shingles with their offsets. A document span that
contains ``t`` of a window's ``n`` shingles must contain one of any ``n - t + 1``, so the join uses
only that many, choosing the rarest in the corpus (Chaudhuri et al., 2006; Xiao et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import binary_array, take_ranges
from reelmart.llm.documents import (
    PLAIN_WORD,
    let,
    sanitize_text,
    texts_by_id,
    extract_words,
)
from reelmart.llm.spans import SPANS_TYPE, count_covered_words, merge_spans
from reelmart.llm.tasks import Columns, map_slices
from reelmart.llm.words import TokenizedBatch, hash_shingles
from reelmart.operators.skew import join_lookup
from reelmart.scratch import keeps_only_result, materialize

# The bitmap filter is the only broadcast and takes 16 MB regardless of benchmark size.
SIEVE_BITS = 1 << 27

_PROBES_SCHEMA = "doc_id bigint, n_words bigint, shingle bigint, position int, lead int, context string"


@keeps_only_result
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find text from ``(item_id, text)`` benchmark items in ``(doc_id, text)`` documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of the same length that has at least a ``containment`` fraction of
    its shingles at the same offsets (an exact match by default). Tokenization uses ``PLAIN_WORD``.

    Returns ``(doc_id, n_words, n_hit, spans, item_ids)``, where ``spans`` holds the merged matches,
    ``n_hit`` counts the words they cover, and ``item_ids`` lists the distinct matched items, sorted.

    Null and empty texts have no words, and long texts are not truncated. Items with a null id are
    dropped, and items that share an id count as one. Null and duplicate document ids are handled
    as in ``deduplicate_by_id``. Other columns are ignored.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    texts = texts_by_id(documents)
    item_windows = materialize(_item_windows(benchmark, window_words))
    schema = "window string, size int, width int, offset int, shingle bigint"
    windows = item_windows.select(F.col("window").alias("text")).distinct()
    shingles = materialize(
        map_slices(windows, partial(_window_shingles, shingle_words), schema)
    )
    widths = shingles.agg(F.collect_set("width")).first()[0]
    prefixes = materialize(
        _select_prefix_shingles(
            shingles, _count_shingle_frequencies(texts, shingles, widths), containment
        )
    )

    build_probes = partial(
        _build_probes, ShingleBitmapFilter(prefixes), widths, window_words
    )
    probes = materialize(map_slices(texts, build_probes, _PROBES_SCHEMA))
    doc_lengths = probes.filter(F.col("shingle").isNull()).select("doc_id", "n_words")
    occurrences = materialize(
        _find_occurrences(probes.filter(F.col("shingle").isNotNull()), prefixes)
    )
    spans = occurrences.groupBy("doc_id").agg(
        merge_spans(F.collect_list("start"), F.collect_list("end")).alias("spans")
    )
    item_ids = (
        join_lookup(occurrences, item_windows, "window")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hit_spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return doc_lengths.join(spans.join(item_ids, "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        count_covered_words(hit_spans).alias("n_hit"),
        hit_spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


class ShingleBitmapFilter:
    """A broadcast bitmap of shingle hashes that drops most non-matching shingles before a shuffle.

    The false positive rate grows with benchmark size. The subsequent join removes false positives.
    """

    def __init__(self, shingles: DataFrame):
        bit_index = F.col("shingle").bitwiseAND(SIEVE_BITS - 1)
        cells = (
            shingles.groupBy(F.shiftright(bit_index, 6).alias("cell"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(shingle & 63))")).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(SIEVE_BITS // 64, np.int64)
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self._bitmap = shingles.sparkSession.sparkContext.broadcast(bitmap)

    def sift(self, words: TokenizedBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of ``width``-word shingles that pass the filter."""
        starts = words.window_starts(width)
        hashes = hash_shingles(words.hashes, width).view(np.int64)[starts]
        cells = self._bitmap.value[(hashes & SIEVE_BITS - 1) >> 6]
        candidates = np.flatnonzero(cells >> (hashes & 63) & 1)
        return starts[candidates], hashes[candidates]


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda pos: F.concat_ws(" ", F.slice(words, pos, window_words))
        )

    windows = F.array_distinct(
        let(extract_words(sanitize_text("text"), PLAIN_WORD), build_windows)
    )
    return (
        benchmark.filter(F.col("item_id").isNotNull())
        .select("item_id", F.explode(windows).alias("window"))
        .filter(F.col("window") != "")
    )


def _window_shingles(shingle_words: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each window's shingles. A window shorter than ``shingle_words`` is a single shingle."""
    words = TokenizedBatch(batch["text"], PLAIN_WORD)
    sizes = np.diff(words.offsets)
    widths = np.minimum(sizes, shingle_words)
    for width in np.unique(widths).tolist():
        starts = words.window_starts(width)
        starts = starts[widths[words.rows[starts]] == width]
        rows = words.rows[starts]
        hashes = hash_shingles(words.hashes, width)[starts]
        windows = batch["text"].take(rows)
        yield windows, sizes[rows], widths[rows], words.positions(starts), hashes.view(
            np.int64
        )


def _count_shingle_frequencies(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the corpus frequency of each candidate shingle as ``(shingle, uses)``."""
    bitmap_filter = ShingleBitmapFilter(shingles)

    def count_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedBatch(batch["text"], PLAIN_WORD)
        return (
            np.unique(bitmap_filter.sift(words, width)[1], return_counts=True)
            for width in widths
        )

    counts = map_slices(
        texts.select("text"), count_shingles, "shingle bigint, uses bigint"
    )
    return counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that every match must contain at least one."""
    n_shingles = F.col("size") - F.col("width") + 1
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("uses"), "offset"
    )
    return (
        join_lookup(shingles, frequencies, "shingle", "left")
        .withColumn("needed", F.ceil(F.round(n_shingles * containment, 9)))
        .withColumn("rarity", F.row_number().over(by_frequency))
        .filter(
            (F.col("rarity") <= n_shingles - F.col("needed") + 1)
            & F.col("uses").isNotNull()
        )
        .drop("rarity", "uses")
    )


def _build_probes(
    sieve: ShingleBitmapFilter,
    widths: Sequence[int],
    window_words: int,
    batch: pa.RecordBatch,
) -> Iterator[Columns]:
    """Yield a word-count row per document and a probe row per shingle that passes the filter.

    Each probe carries the context an enclosing window could cover, starting ``lead`` words earlier.
    """
    words = TokenizedBatch(batch["text"], PLAIN_WORD)
    doc_lengths = np.diff(words.offsets)
    yield batch["doc_id"], doc_lengths, *[pa.nulls(len(doc_lengths))] * 4
    for width in widths:
        starts, hashes = sieve.sift(words, width)
        rows = words.rows[starts]
        positions = words.positions(starts)
        lead = np.minimum(positions, window_words - width)
        last = np.minimum(starts + window_words, words.offsets[rows + 1]) - 1
        context_buffers = take_ranges(
            words.data, words.starts[starts - lead], words.ends[last]
        )
        context = binary_array(*context_buffers, "string")
        yield batch["doc_id"].take(rows), doc_lengths[
            rows
        ], hashes, positions, lead, context


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``(doc_id, window, start, end)`` for in-bounds candidates with verified containment."""
    size, width, offset, n_words = map(F.col, ("size", "width", "offset", "n_words"))
    start = F.col("position") - offset
    is_long_enough = n_words >= size
    is_in_bounds = (start >= 0) & (start + size <= n_words) & (offset <= F.col("lead"))

    def count_shared_shingles(match_mask: Column) -> Column:
        positions = F.sequence(F.lit(1), size - width + 1)
        return F.size(
            F.filter(
                positions, lambda pos: F.array_min(F.slice(match_mask, pos, width))
            )
        )

    span = F.slice(
        extract_words("context", PLAIN_WORD), F.col("lead") - offset + 1, size
    )
    match_mask = F.zip_with(
        span, F.split("window", " "), lambda left, right: left.eqNullSafe(right)
    )
    is_contained = let(match_mask, count_shared_shingles) >= F.col("needed")
    return (
        join_lookup(probes, prefixes, "shingle")
        .filter(F.when(is_long_enough & is_in_bounds, is_contained))
        .select("doc_id", "window", start.alias("start"), (start + size).alias("end"))
    )
