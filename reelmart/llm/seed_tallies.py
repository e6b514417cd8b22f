"""Count sketches that give an upper bound on the number of seeds two text spans share.

A sketch hashes seeds into a small number of slots and counts them. In each slot, two spans share at
most the smaller of their counts, so sketches can rule out a passage without comparing words. Slot
collisions can only add false positives.

With many spans, collisions would make nearly every span match some other one. Counts are therefore
shuffled with their seed keys, and only keys shared with a candidate match are added to the sketch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelmart.llm.arrays import (
    binary_array,
    expand_ranges,
    flatten_bytes,
    offsets_to_row_indices,
    run_bounds,
    splitmix64_finalize,
)

_SLOTS = 64
_PAIRS_AT_ONCE = 1 << 13
_RANGES_AT_ONCE = 1 << 12

# Keyed counts are stored in one byte and saturate: this value means "at least this many".
_SATURATED_COUNT = 255


def pack_keyed_counts(
    hashes: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Pack the distinct 32-bit keys and their counts for each range of ``hashes``."""
    bounds, keys, counts = run_bounds(hashes), [], []
    for i in range(0, len(first) + 1, _RANGES_AT_ONCE):
        low = first[i : i + _RANGES_AT_ONCE]
        high = last[i : i + _RANGES_AT_ONCE]
        runs = np.searchsorted(bounds, low, "right") - 1, np.searchsorted(bounds, high)
        run, offsets = expand_ranges(*runs)
        row = offsets_to_row_indices(offsets)
        key = hashes[bounds[run]].astype("<u4")
        count = np.minimum(bounds[run + 1], high[row]) - np.maximum(
            bounds[run], low[row]
        )
        entries = np.sort((row << 32 | key) << 8 | np.minimum(count, _SATURATED_COUNT))
        distinct = run_bounds(entries >> 8)[:-1]
        count = np.minimum(
            np.add.reduceat(entries & _SATURATED_COUNT, distinct), _SATURATED_COUNT
        )
        offsets = np.searchsorted(entries[distinct] >> 40, np.arange(len(low) + 1))
        keys.append(binary_array((entries[distinct] >> 8).astype("<u4"), offsets))
        counts.append(binary_array(count.astype(np.uint8), offsets))
    return pa.concat_arrays(keys), pa.concat_arrays(counts)


def find_keyed_candidates(
    group: np.ndarray,
    doc_id: np.ndarray,
    is_open: np.ndarray,
    seed_keys: pa.Array,
    counts: pa.Array,
    min_seeds: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidates as in ``find_sketch_candidates``, from ``pack_keyed_counts`` output."""
    (count, offsets), min_seeds = flatten_bytes(counts), min(
        min_seeds, _SATURATED_COUNT
    )
    row = offsets_to_row_indices(offsets)
    keys = splitmix64_finalize(
        splitmix64_finalize(group.view(np.uint64))[row]
        + flatten_bytes(seed_keys)[0].view("<u4")
    )
    # Store the original index in the low bits so rows with the same key keep their order.
    index_bits = len(keys).bit_length()
    keys = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    order = (keys & (1 << index_bits) - 1).view(np.int64)
    bounds = run_bounds(keys >> index_bits)
    key_idx = np.empty_like(order)
    key_idx[order] = offsets_to_row_indices(bounds)

    def filter_by_min_seeds(is_counted: np.ndarray) -> np.ndarray:
        return is_counted & (np.bincount(row, count * is_counted) >= min_seeds)[row]

    doc_idx = offsets_to_row_indices(run_bounds(group, doc_id))[row]
    is_query = filter_by_min_seeds(
        is_open[row] & (doc_idx[order[bounds[:-1]]][key_idx] < doc_idx)
    )
    last_query_doc = np.maximum.reduceat((doc_idx * is_query)[order], bounds[:-1])
    candidates = np.flatnonzero(
        is_query | filter_by_min_seeds(doc_idx < last_query_doc[key_idx])
    )
    ranges = run_bounds(row[candidates])
    masks = np.zeros((2, len(group)), bool)
    if len(candidates):
        max_total = int(np.bincount(row[candidates], count[candidates]).max())
        sketches = pack_count_sketches(
            key_idx[candidates], ranges[:-1], ranges[1:], max_total, count[candidates]
        )
        rows = row[candidates[ranges[:-1]]]
        masks[:, rows] = find_sketch_candidates(
            group[rows], doc_id[rows], is_open[rows], sketches, min_seeds
        )
    return masks[0], masks[1]


def pack_count_sketches(
    hashes: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    most: int,
    uses: np.ndarray | int = 1,
) -> pa.Array:
    """Build a packed count sketch for each range of ``hashes``.

    ``uses`` gives the count of each hash. The total within a range must not exceed ``most``.
    """
    increments = np.zeros((len(hashes) + 1, _SLOTS), np.min_scalar_type(most))
    increments[np.arange(1, len(increments)), hashes % _SLOTS] = uses
    # Sum several slots as one uint64. Carries between slots cancel out in the subtraction.
    cumsum = increments.view(np.uint64).cumsum(axis=0)
    counts = cumsum[last] - cumsum[first]
    return binary_array(counts.ravel(), np.arange(len(counts) + 1) * counts.shape[1])


def find_sketch_candidates(
    group: np.ndarray,
    doc_id: np.ndarray,
    is_open: np.ndarray,
    sketches: pa.Array,
    min_seeds: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the candidate target rows and of their candidate source rows.

    A target is an ``is_open`` row that may share ``min_seeds`` seeds with a row of an earlier
    document. Rows are compared only within their group and must be sorted by group and document.
    """
    counts = flatten_bytes(sketches)[0].reshape(len(sketches), -1)
    counts = counts.view(f"u{counts.shape[1] // _SLOTS}")
    (first, last), (doc_first, doc_last) = _enclosing_run_bounds(
        group
    ), _enclosing_run_bounds(group, doc_id)
    is_target = _overlaps_any(
        counts, counts, first, np.where(is_open, doc_first, first), min_seeds
    )
    later_targets = np.searchsorted(np.flatnonzero(is_target), [doc_last, last])
    return is_target, _overlaps_any(
        counts, counts[is_target], *later_targets, min_seeds
    )


def _enclosing_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the run of identical rows that contains each row."""
    bounds = run_bounds(*columns)
    run = offsets_to_row_indices(bounds)
    return bounds[run], bounds[run + 1]


def _overlaps_any(
    left: np.ndarray,
    right: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    min_seeds: int,
) -> np.ndarray:
    """Flag ``left`` sketches that may share ``min_seeds`` seeds with any in ``right[first:last]``."""
    has_match = np.zeros(len(left), bool)
    rows = np.flatnonzero(first < last)
    scanned = 0
    while len(rows):
        step = max(_PAIRS_AT_ONCE // len(rows), 1)
        start = first[rows] + scanned
        right_idx, offsets = expand_ranges(start, np.minimum(start + step, last[rows]))
        left_idx = np.repeat(rows, np.diff(offsets))
        overlap = np.einsum(
            "ij->i", np.minimum(left.take(left_idx, 0), right.take(right_idx, 0))
        )
        has_match[left_idx[overlap >= min_seeds]] = True
        rows = rows[~has_match[rows] & (start + step < last[rows])]
        scanned = scanned + step
    return has_match
