"""Select candidate contexts and rare seeds among the many documents that contain the same line.

The short n-grams around the line are counted across all documents that contain it. An n-gram absent
from every earlier document costs an edit in any alignment, which prunes most contexts without
pairwise comparison. Each remaining query context (``is_open``) selects its rarest seeds until the
unselected ones cannot form a passage. A source context (``is_holder``) must contain a selected seed
and share enough n-grams with later query contexts.

Contexts stay in buckets, range-partitioned by document. Counting exchanges only packed hashes and
their totals between buckets. Hash collisions, and documents counted in two buckets, can only add
false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_bounds,
    splitmix64_finalize,
)
from reelmart.llm.tasks import Columns, map_buckets
from reelmart.scratch import keeps_only_result, materialize

if TYPE_CHECKING:
    from reelmart.llm.hidden_sources import PassageSearchConfig

# Returns hashes indexed by (context, kind, position) and a mask of the ones to count.
Hasher = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_LOCATION_COLUMNS = ["tile", "doc_id", "low", "start", "end"]
_LOCATIONS_SCHEMA = "tile bigint, doc_id bigint, low int, start int, end int"
_SELECTIONS_SCHEMA = (
    f"bucket int, {_LOCATIONS_SCHEMA}, words binary, is_holder boolean, chosen binary"
)
_SEEDS_SCHEMA = (
    f"{_LOCATIONS_SCHEMA}, seeds array<struct<seed: bigint, is_open: boolean>>"
)

_CONTEXTS_PER_BUCKET = 1 << 11

# If every fourth word next to a common line is edited, no longer n-grams stay intact.
_NGRAM_SIZES = 2, 3


@keeps_only_result
def rare_seeds(
    contexts: DataFrame, reach: PassageSearchConfig, count: int
) -> DataFrame:
    """Return the seeds of contexts that may be the source or target of a passage within a tile.

    ``count`` is the number of input contexts, and the result has ``_SEEDS_SCHEMA``. Every source of
    a query context lists at least one seed that the query context flags as ``is_open``.
    """
    buckets = count // _CONTEXTS_PER_BUCKET + 1
    partitioned = materialize(contexts).repartitionByRange(buckets, "doc_id", "start")
    partitioned = materialize(partitioned.withColumn("bucket", F.spark_partition_id()))
    with_totals = _with_totals(partitioned, partial(_hash_ngrams, reach), buckets)
    selections = materialize(
        map_buckets(with_totals, partial(_select_seeds, reach), _SELECTIONS_SCHEMA)
    )
    with_totals = _with_totals(selections, partial(_hash_query_ngrams, reach), buckets)
    return map_buckets(with_totals, partial(_list_seeds, reach), _SEEDS_SCHEMA)


def _with_totals(contexts: DataFrame, hasher: Hasher, buckets: int) -> DataFrame:
    """Union materialized contexts with per-hash document counts from earlier and later buckets."""
    schema = "bucket int, sender int, hashes binary, texts binary"
    counts = map_buckets(contexts, partial(_count, hasher, buckets), schema)
    totals = map_buckets(
        counts, _aggregate_counts, "bucket int, sender int, before binary, after binary"
    )
    return contexts.unionByName(totals, allowMissingColumns=True)


class _HashFrequencies:
    """A bucket's distinct hashes, each with its document count and its first and last document."""

    def __init__(self, hasher: Hasher, contexts: pa.RecordBatch):
        hashes, is_counted = hasher(contexts)
        self.distinct, self.number = np.unique(hashes, return_inverse=True)
        self.text = np.unique(contexts["doc_id"].to_numpy(), return_inverse=True)[1][
            :, None, None
        ]
        postings = np.sort((self.number << 32 | self.text)[is_counted])
        postings = postings[run_bounds(postings)[:-1]]
        bounds = run_bounds(postings >> 32)
        doc_idx = postings.astype(np.uint32)
        totals = np.zeros((3, len(self.distinct)), np.uint32)
        hash_idx = postings[bounds[:-1]] >> 32
        totals[:, hash_idx] = (
            np.diff(bounds),
            doc_idx[bounds[:-1]],
            doc_idx[bounds[1:] - 1],
        )
        self.texts, self.first, self.last = totals


def _count(hasher: Hasher, buckets: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield a bucket's distinct hashes and their document counts, range-partitioned by hash."""
    freqs = _HashFrequencies(hasher, batch)
    bucket = (freqs.distinct >> 32) * buckets >> 32
    bounds = run_bounds(bucket)
    packed = (
        binary_array(column.astype("<u4"), bounds)
        for column in (freqs.distinct, freqs.texts)
    )
    yield bucket[bounds[:-1]], pa.repeat(batch["bucket"][0], len(bounds) - 1), *packed


def _aggregate_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
    """For each sender bucket and hash, sum the document counts of earlier and of later senders."""
    batch = batch.sort_by("sender")
    hashes, offsets = flatten_bytes(batch["hashes"])
    order = np.argsort(hashes.view("<u4"), kind="stable")
    bounds = run_bounds(hashes.view("<u4")[order])
    cumsum = lengths_to_offsets(flatten_bytes(batch["texts"])[0].view("<u4")[order])
    run = offsets_to_row_indices(bounds)
    totals = np.empty((2, len(order)), "<u4")
    totals[:, order] = (
        cumsum[:-1] - cumsum[bounds[run]],
        cumsum[bounds[run + 1]] - cumsum[1:],
    )
    yield batch["sender"], batch["bucket"], *(
        binary_array(counts, offsets // 4) for counts in totals
    )


def _estimate_document_counts(
    hasher: Hasher, batch: pa.RecordBatch
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the contexts and upper bounds on each hash's earlier and later document counts."""
    contexts = batch.filter(batch["sender"].is_null())
    totals = batch.select(["sender", "before", "after"]).sort_by("sender")
    before, after = (
        flatten_bytes(column)[0].view("<u4") for column in totals.columns[1:]
    )
    freqs = _HashFrequencies(hasher, contexts)
    local_counts = freqs.texts[freqs.number]
    earlier_counts = before[freqs.number] + local_counts * (
        freqs.first[freqs.number] < freqs.text
    )
    later_counts = after[freqs.number] + local_counts * (
        freqs.last[freqs.number] > freqs.text
    )
    return contexts, earlier_counts, later_counts


def _select_seeds(
    reach: PassageSearchConfig, batch: pa.RecordBatch
) -> Iterator[Columns]:
    batch, earlier_counts, later_counts = _estimate_document_counts(
        partial(_hash_ngrams, reach), batch
    )
    low, start, end = (np.asarray(batch[name]) for name in ("low", "start", "end"))
    rows = np.flatnonzero(np.asarray(batch["is_open"]))
    start = start - low
    end = end - low
    rows = rows[
        _may_hold_passage(reach, earlier_counts[rows] > 0, start[rows], end[rows])
    ]
    is_selected = np.zeros_like(earlier_counts[:, -1], bool)
    is_source = _may_be_source(reach, batch, later_counts)
    is_selected[rows] = _select_rarest_seeds(
        reach, earlier_counts[rows], start[rows], end[rows]
    )
    candidates = np.flatnonzero(is_source | is_selected.any(axis=1))
    packed = binary_array(
        is_selected[candidates].ravel(), np.arange(len(candidates) + 1) * reach.width()
    )
    yield *batch.select(["bucket", *_LOCATION_COLUMNS, "words"]).take(
        candidates
    ).columns, is_source[candidates], packed


def _select_rarest_seeds(
    reach: PassageSearchConfig,
    earlier_counts: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Binary search for the fewest rarest seeds whose removal rules out a passage, else use all."""
    is_remaining = earlier_counts > 0
    is_shared = earlier_counts[:, -1] > 0
    rank = np.lexsort((earlier_counts[:, -1], ~is_shared)).argsort()
    low = np.zeros(len(earlier_counts), np.int64)
    high = is_shared.sum(axis=1)
    while (high - low > 1).any():
        mid = (low + high) // 2
        is_remaining[:, -1] = is_shared & (rank >= mid[:, None])
        is_possible = _may_hold_passage(reach, is_remaining, start, end)
        low = np.where(is_possible, mid, low)
        high = np.where(is_possible, high, mid)
    return rank < high[:, None]


def _list_seeds(reach: PassageSearchConfig, batch: pa.RecordBatch) -> Iterator[Columns]:
    batch, _, later_counts = _estimate_document_counts(
        partial(_hash_query_ngrams, reach), batch
    )
    seeds, is_selected = (array[:, -1] for array in _hash_query_ngrams(reach, batch))
    is_source = _may_be_source(reach, batch, later_counts[:, :-1])
    seed_idx = np.nonzero(is_selected | (later_counts[:, -1] > 0) & is_source[:, None])
    row = seed_idx[0]
    seed = seeds[seed_idx].view(np.int64)
    is_open = is_selected[seed_idx]
    order = np.lexsort((~is_open, seed, row))
    distinct = order[run_bounds(row[order], seed[order])[:-1]]
    entries = pa.StructArray.from_arrays(
        [seed[distinct], is_open[distinct]], ["seed", "is_open"]
    )
    bounds = run_bounds(row[distinct])
    locations = batch.select(_LOCATION_COLUMNS).take(row[distinct][bounds[:-1]])
    yield *locations.columns, list_array(entries, bounds)


def _may_be_source(
    reach: PassageSearchConfig, batch: pa.RecordBatch, later_counts: np.ndarray
) -> np.ndarray:
    """Flag the ``is_holder`` contexts that share enough n-grams with later documents."""
    is_source = np.array(batch["is_holder"])
    rows = np.flatnonzero(is_source)
    full_span = np.zeros_like(rows), np.full_like(rows, reach.width())
    is_source[rows] = _may_hold_passage(reach, later_counts[rows] > 0, *full_span)
    return is_source


def _may_hold_passage(
    reach: PassageSearchConfig,
    is_shared: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Flag the contexts whose shared n-grams allow a passage overlapping ``[start, end)``.

    For each edit count, ``unmatched`` holds the minimum number of leading words skipped by an
    alignment ending at each position. It is non-decreasing along a row, so the longest final match
    is optimal.
    """
    positions = np.arange(
        reach.width() + 1, dtype=np.min_scalar_type(-4 * reach.width())
    )
    unmatched = np.zeros((len(is_shared), len(positions)), positions.dtype)
    for i, size in enumerate(_ngram_sizes(reach)):
        breaks = np.where(is_shared[:, i], 0, positions[1:])[:, : len(positions) - size]
        np.maximum(unmatched[:, size:], breaks, out=unmatched[:, size:])
    unmatched = np.maximum.accumulate(unmatched, axis=1)
    match_starts = unmatched + np.arange(0, unmatched.size, len(positions))[:, None]
    is_valid_end = start[:, None] < positions
    end = end[:, None].astype(positions.dtype)
    is_possible = np.zeros(len(is_shared), bool)
    min_identity = reach.min_identity
    for edits in range(2 * reach.width()):
        min_matches = max(
            reach.min_words - edits,
            int(edits * min_identity / max(1 - min_identity, 1e-9)),
        )
        if min_matches > reach.width():
            break
        is_possible |= (
            is_valid_end
            & (unmatched <= positions - min_matches)
            & (unmatched < end + edits)
        ).any(1)
        np.minimum(unmatched[:, 1:], unmatched[:, :-1] + 1, out=unmatched[:, 1:])
        unmatched = unmatched.take(match_starts)
    return is_possible


def _ngram_sizes(reach: PassageSearchConfig) -> list[int]:
    """Return the sorted n-gram sizes to count. N-grams of the largest size are used as seeds."""
    return sorted({min(size, reach.seed_words) for size in _NGRAM_SIZES})


def _hash_ngrams(
    reach: PassageSearchConfig, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each n-gram with its tile and flag the complete ones, by (context, size, position)."""
    words = flatten_bytes(batch["words"])[0].view("<u4").reshape(-1, reach.width())
    padded = np.pad(words, ((0, 0), (0, max(_NGRAM_SIZES))))
    sizes = _ngram_sizes(reach)
    running_hash = splitmix64_finalize(batch["tile"].to_numpy().view(np.uint64))[
        :, None
    ]
    hashes = []
    is_complete = []
    for size in range(1, sizes[-1] + 1):
        last_word = padded[:, size - 1 : size - 1 + reach.width()]
        running_hash = splitmix64_finalize(running_hash + last_word)
        if size in sizes:
            hashes.append(running_hash)
            is_complete.append((words > 0) & (last_word > 0))
    return np.stack(hashes, axis=1), np.stack(is_complete, axis=1)


def _hash_query_ngrams(
    reach: PassageSearchConfig, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams as in ``_hash_ngrams``, counting only contexts that have selected seeds.

    The seeds are appended as an extra kind of hash, of which only the selected ones are counted.
    """
    hashes, is_complete = _hash_ngrams(reach, batch)
    is_selected = (
        flatten_bytes(batch["chosen"])[0].view(bool).reshape(-1, 1, reach.width())
    )
    is_query = is_complete & is_selected.any(axis=2, keepdims=True)
    return np.hstack([hashes, splitmix64_finalize(hashes[:, -1:])]), np.hstack(
        [is_query, is_selected]
    )
