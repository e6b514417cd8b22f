"""Match pairs of nearby seeds to find a source even when each seed first occurs elsewhere.

As a corpus grows, more of a passage's seeds also appear in unrelated earlier documents, but pairs
of nearby seeds remain rare. Like a single seed, a pair is matched only to its first occurrence, so
the cost scales with text length rather than with the number of duplicates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    ODD_CONSTANT,
    list_array,
    run_bounds,
    splitmix64_finalize,
)
from reelmart.llm.joins import with_aggregates
from reelmart.scratch import materialize

PAIRS_TYPE = "array<struct<pair: bigint, left: int, right: int>>"


class SharedSeeds(NamedTuple):
    """Seeds shared by several documents, each with its batch location and first occurrence."""

    row: np.ndarray
    position: np.ndarray
    source_id: np.ndarray
    source_position: np.ndarray
    is_common: np.ndarray

    def take(self, indices: np.ndarray) -> SharedSeeds:
        return SharedSeeds(*(values[indices] for values in self))

    def names(self) -> np.ndarray:
        """Hash each seed's first occurrence into a key shared by all of its occurrences."""
        return splitmix64_finalize(
            self.source_id.astype(np.uint64)
        ) + self.source_position.astype(np.uint64)


def nearby_pairs(
    seeds: SharedSeeds, num_rows: int, min_distance: int, max_distance: int
) -> pa.Array:
    """Return each row's pairs of distinct seeds within the distance bounds, as ``PAIRS_TYPE``.

    The seeds must be sorted by row and position. A pair is skipped if it cannot identify a new
    source: either neither seed occurs more than twice, or their first occurrences are already close
    together in the same document.
    """
    seeds = _distinct_by_row(seeds)
    row, position, source_id, source_position, is_common = seeds
    left = np.arange(len(row))
    pair_chunks = [np.zeros((2, 0), np.int64)]
    for step in range(1, max_distance + 1):
        left = left[left + step < len(row)]
        left = left[row[left] == row[left + step]]
        left = left[position[left + step] - position[left] <= max_distance]
        right = left + step
        source_gap = source_position[right] - source_position[left]
        is_known = (
            (source_id[left] == source_id[right])
            & (source_gap > 0)
            & (source_gap <= max_distance)
        )
        is_new = (is_common[left] | is_common[right]) & ~is_known
        meets_min_distance = position[right] - position[left] >= min_distance
        pair_chunks.append(np.stack([left, right])[:, is_new & meets_min_distance])
    pairs = np.hstack(pair_chunks)
    keys = seeds.names()
    left, right = pairs[:, np.argsort(pairs[0])]
    hashes = (splitmix64_finalize(keys[left]) * ODD_CONSTANT + keys[right]).view(
        np.int64
    )
    fields = [hashes, position[left], position[right]]
    entries = pa.StructArray.from_arrays(fields, ["pair", "left", "right"])
    return list_array(entries, np.searchsorted(row[left], np.arange(num_rows + 1)))


def match_pairs(documents: DataFrame) -> DataFrame:
    """Match both seeds of each pair to their positions in the first document containing the pair.

    Takes materialized ``(doc_id, pairs)`` rows and returns
    ``(doc_id, source_id, position, source_position)``.
    """
    repeated_pairs = with_aggregates(
        materialize(documents.select("doc_id", F.inline("pairs"))),
        "pair",
        source_id=F.min("doc_id"),
        source_left=F.min_by("left", "doc_id"),
        source_right=F.min_by("right", "doc_id"),
    ).filter("source_id < doc_id")
    positions = F.arrays_zip(
        F.array("left", "right"), F.array("source_left", "source_right")
    )
    matched = repeated_pairs.select("doc_id", "source_id", F.inline(positions))
    return matched.toDF("doc_id", "source_id", "position", "source_position")


def _distinct_by_row(seeds: SharedSeeds) -> SharedSeeds:
    """Keep each seed's first occurrence per row, so repeated lines generate no extra pairs."""
    keys = seeds.names()
    order = np.argsort(keys, kind="stable")
    return seeds.take(np.sort(order[run_bounds(keys[order], seeds.row[order])[:-1]]))
