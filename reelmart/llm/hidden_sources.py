"""Find sources that are masked by an even earlier document sharing some of the same seeds.

Seeds not covered by any passage are compared with each earlier candidate source in turn, one per
distinct context, until they are covered or the candidates are exhausted. Documents are grouped by
cell: a short range of the text in which their seeds first occur. Each contributes a context window,
its own words around the cell, aligned on the shared seeds. A line too short to be a passage is
cheap no matter how many texts contain it, because a text is only compared with candidates that
contain the rarest words a passage would require.

A cell too large for one task is pruned with ``rare_seeds``, and is partitioned by the remaining
seeds if that reduces replication. Cells that are still too large are split into tiles across tasks.

Chance seed matches grow with the corpus. Words are therefore fetched only where the seed counts of
two documents allow enough shared seeds for a passage, and for all documents in a large cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    ODD_CONSTANT,
    binary_array,
    expand_ranges,
    flatten_bytes,
    flatten_values,
    list_array,
    offsets_to_row_indices,
    run_bounds,
    splitmix64_finalize,
)
from reelmart.llm.chaining import MAX_SKIP, Passage, passages_between
from reelmart.llm.documents import SPACED_WORD
from reelmart.llm.joins import join_findings
from reelmart.llm.rare_seeds import rare_seeds
from reelmart.llm.seed_pairs import SharedSeeds
from reelmart.llm.seed_tallies import find_keyed_candidates, pack_keyed_counts
from reelmart.llm.spans import merge_spans
from reelmart.llm.tasks import Columns, bucket_count, map_buckets, map_slices
from reelmart.llm.words import TokenizedBatch
from reelmart.operators.skew import join_lookup
from reelmart.scratch import keeps_only_result, materialize

# The seeds spanning the words from ``start`` to ``end`` belong to a cell that begins at ``origin``.
# ``tally`` counts all shared seeds in that cell's context, for each cell listed in ``around``.
RUNS_TYPE = """
    array<struct<
        cell: bigint, origin: int, start: int, end: int,
        is_later: boolean, around: binary, tally: binary
    >>
"""

# ``is_open`` marks unresolved runs, which still need a source. ``is_holder`` marks candidate sources.
_LOCATIONS_SCHEMA = (
    "doc_id bigint, cell bigint, origin int, start int, end int, is_open boolean"
)
_CONTEXTS_SCHEMA = """
    bucket int, tile bigint, doc_id bigint, low int, start int, end int,
    is_open boolean, is_holder boolean, words binary
"""
_PASSAGES_SCHEMA = (
    "doc_id bigint, start int, end int, identity double, source_id bigint"
)

_CELL_SEEDS = 32
_TILE_SIDE = 1 << 13
_ROWS_PER_BATCH = 1 << 11
_HITS_PER_BATCH = 1 << 19
_PAIRS_AT_ONCE = 1 << 10
_COUNTS_PER_BATCH = 1 << 18

# A repeated word yields the same seed at every position. This many such positions share a context.
_FOLDED_PLACES = 16


class PassageSearchConfig(NamedTuple):
    """Passage thresholds and the resulting search window around a cell."""

    min_words: int
    min_identity: float
    seed_words: int

    def edits(self) -> int:
        """Return the maximum number of extra words in the source of a minimum-length passage."""
        return int(self.min_words / max(self.min_identity, 0.5)) - self.min_words

    def margin(self) -> int:
        return self.min_words + self.edits()

    def width(self) -> int:
        return (
            _CELL_SEEDS + _FOLDED_PLACES - 1 + self.seed_words - 1 + 2 * self.margin()
        )

    def drift(self) -> int:
        """Return the maximum offset between two contexts in a passage too short to split in two."""
        shift = (
            int(2 * self.min_words / max(self.min_identity, 0.5)) - 2 * self.min_words
        )
        return shift + _FOLDED_PLACES - 1

    def edit_costs(self) -> list[int]:
        """Return a high and a low edit cost, both lower bounds on a passage's matches per edit."""
        max_cost = int(round(self.min_identity / max(1 - self.min_identity, 0.1), 9))
        return sorted({max_cost, min(max_cost, 1)}, reverse=True)


def seed_runs(
    seeds: SharedSeeds, doc_ids: np.ndarray, reach: PassageSearchConfig, min_seeds: int
) -> pa.Array:
    """Return each row's runs of seeds that are dense enough for a passage, as ``RUNS_TYPE``.

    The seeds must be sorted by row and position.
    """
    first = np.arange(len(seeds.row) - min_seeds + 1)
    last = first + min_seeds - 1
    is_dense = np.zeros(len(seeds.row), bool)
    is_near = seeds.position[last] - seeds.position[first] < reach.margin()
    first = first[is_near & (seeds.row[first] == seeds.row[last])]
    for step in range(min_seeds):
        is_dense[first + step] = True
    cells = splitmix64_finalize(
        seeds._replace(source_position=seeds.source_position // _CELL_SEEDS).names()
    )
    row, position, source_id, source_position, _ = seeds.take(is_dense)
    cell = cells[is_dense]
    origin = position - source_position % _CELL_SEEDS
    segment_bounds = run_bounds(
        row, cell, np.cumsum(np.diff(position, prepend=0) > reach.edits())
    )
    segment = offsets_to_row_indices(segment_bounds)
    origin -= np.maximum(origin - origin[segment_bounds[segment]], 0) % _FOLDED_PLACES
    bounds = run_bounds(segment, origin)
    idx = bounds[:-1]
    end = position[bounds[1:] - 1] + reach.seed_words
    is_later = source_id[idx] < doc_ids[row[idx]]
    sort_keys = (seeds.row << 32) + seeds.position
    low = (row[idx] << 32) + origin[idx] - reach.margin()
    nearby_cells, seed_counts = pack_keyed_counts(
        cells, *np.searchsorted(sort_keys, [low, low + reach.width()])
    )
    fields = [
        cell[idx].view(np.int64),
        origin[idx],
        position[idx],
        end,
        is_later,
        nearby_cells,
        seed_counts,
    ]
    names = ["cell", "origin", "start", "end", "is_later", "around", "tally"]
    entries = pa.StructArray.from_arrays(fields, names)
    return list_array(entries, np.searchsorted(row[idx], np.arange(len(doc_ids) + 1)))


def find_hidden_passages(
    texts: DataFrame,
    runs: DataFrame,
    found: DataFrame,
    reach: PassageSearchConfig,
    min_seeds: int,
) -> DataFrame:
    """Find additional passages around the ``(doc_id, runs)`` not covered by those in ``found``."""
    candidate_runs = _find_candidate_runs(texts, runs, found, reach, min_seeds)
    num_runs = candidate_runs.agg(F.sum(F.size("runs"))).first()[0] or 0
    buckets = bucket_count(texts.sparkSession, num_runs, _ROWS_PER_BATCH)
    return map_buckets(
        _fetch_contexts(texts, candidate_runs, reach, buckets),
        partial(_search_passages, reach),
        _PASSAGES_SCHEMA,
    )


@keeps_only_result
def _find_candidate_runs(
    texts: DataFrame,
    runs: DataFrame,
    found: DataFrame,
    reach: PassageSearchConfig,
    min_seeds: int,
) -> DataFrame:
    """Return ``(doc_id, runs)`` for uncovered runs that may have a source, and for the sources."""
    bounds = F.collect_list("start"), F.collect_list("end")
    covered = found.groupBy("doc_id").agg(merge_spans(*bounds).alias("spans"))
    is_open = "is_later AND exists(spans, s -> s.start <= start AND `end` <= s.end) IS NOT TRUE"
    locations = materialize(
        runs.join(covered.hint("merge"), "doc_id", "left")
        .select("doc_id", "spans", F.inline("runs"))
        .withColumn("is_open", F.expr(is_open))
        .drop("spans", "is_later")
    )
    large_cells = materialize(
        locations.groupBy("cell")
        .agg(
            F.count("*").alias("runs"),
            F.max(F.expr("if(is_open, doc_id, NULL)")).alias("last_id"),
        )
        .filter(F.col("runs") > _TILE_SIDE)
    )
    skewed = join_lookup(locations, large_cells.filter("last_id IS NOT NULL"), "cell")
    skewed = skewed.filter("is_open OR doc_id < last_id")
    total_bytes = locations.agg(F.sum(F.length("tally"))).first()[0] or 0
    buckets = bucket_count(runs.sparkSession, total_bytes, _COUNTS_PER_BATCH)
    non_skewed = join_lookup(locations, large_cells.select("cell"), "cell", "left_anti")
    non_skewed = non_skewed.withColumn("bucket", F.pmod("cell", F.lit(buckets)))
    candidates = _assign_single_tile(
        map_buckets(
            non_skewed,
            partial(_filter_candidate_locations, min_seeds),
            _LOCATIONS_SCHEMA,
        )
    )
    if count := skewed.count():
        candidates = candidates.unionByName(
            _split_large_cells(texts, skewed, reach, count)
        )
    return _group_runs_by_document(candidates)


@keeps_only_result
def _split_large_cells(
    texts: DataFrame, places: DataFrame, reach: PassageSearchConfig, count: int
) -> DataFrame:
    """Prune the ``count`` locations in large cells, and assign cells and tiles to the rest."""
    contexts = _fetch_contexts(
        texts, _group_runs_by_document(_assign_single_tile(places)), reach, 1
    )
    candidates = rare_seeds(contexts, reach, count).withColumn(
        "origin", F.col("low") + reach.margin()
    )
    location_cols = ["tile", "doc_id", "origin", "start", "end"]
    strategy_cols = ["tile", "by_seed"]
    candidates = candidates.withColumn("is_open", F.array_max("seeds.is_open"))
    unsplit_plan = _plan_tiles(
        candidates, ["tile"], F.sum(F.size("seeds")).alias("listed")
    )
    by_seed = join_lookup(
        candidates, unsplit_plan.filter("listed < copies").select("tile"), "tile"
    )
    strategies = (
        candidates.select(*location_cols, F.lit(False), "tile", "is_open")
        .union(by_seed.select(*location_cols, F.lit(True), F.inline("seeds")))
        .toDF(*location_cols, "by_seed", "cell", "is_open")
    )
    cells = materialize(
        _plan_tiles(strategies, [*strategy_cols, "cell"]).filter(
            "open_runs > 0 AND runs > 1"
        )
    )
    cheapest = (
        cells.groupBy(strategy_cols)
        .agg(F.sum("copies").alias("copies"))
        .groupBy("tile")
        .agg(F.min_by("by_seed", F.struct("copies", "by_seed")).alias("by_seed"))
    )
    selected = join_lookup(
        strategies,
        join_lookup(cells, cheapest, strategy_cols),
        [*strategy_cols, "cell"],
    )
    return selected.drop(*strategy_cols, "runs", "open_runs", "copies")


def _plan_tiles(places: DataFrame, key: list[str], *extra_aggs: Column) -> DataFrame:
    """Compute each key's tile grid dimensions and the number of context copies they require."""
    counts = F.count("*").alias("runs"), F.count_if("is_open").alias("open_runs")
    return (
        places.groupBy(key)
        .agg(*counts, *extra_aggs)
        .withColumn("open_parts", F.ceil(F.col("open_runs") / _TILE_SIDE))
        .withColumn("holder_parts", F.ceil(F.col("runs") / _TILE_SIDE))
        .withColumn(
            "copies", F.expr("runs * open_parts + open_runs * (holder_parts - 1)")
        )
    )


def _assign_single_tile(places: DataFrame) -> DataFrame:
    return places.withColumns(
        dict.fromkeys(["open_parts", "holder_parts"], F.lit(1).cast("long"))
    )


def _group_runs_by_document(places: DataFrame) -> DataFrame:
    run = F.struct(
        "cell", "origin", "start", "end", "is_open", "open_parts", "holder_parts"
    )
    return places.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))


def _fetch_contexts(
    texts: DataFrame,
    candidate_runs: DataFrame,
    reach: PassageSearchConfig,
    buckets: int,
) -> DataFrame:
    """Return ``_CONTEXTS_SCHEMA`` rows for the given ``(doc_id, runs)``."""
    return map_slices(
        join_findings(texts, candidate_runs),
        partial(_extract_contexts, reach, buckets),
        _CONTEXTS_SCHEMA,
    )


def _filter_candidate_locations(
    min_seeds: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield ``_LOCATIONS_SCHEMA`` rows for possible targets and sources. Requires whole cells."""
    batch = batch.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
    cell, doc_id, is_open = (
        np.asarray(batch[name]) for name in ("cell", "doc_id", "is_open")
    )
    keyed_counts = batch["around"], batch["tally"]
    is_open, is_source = find_keyed_candidates(
        cell, doc_id, is_open, *keyed_counts, min_seeds
    )
    candidate_rows = np.flatnonzero(is_open | is_source)
    locations = batch.select(["doc_id", "cell", "origin", "start", "end"]).take(
        candidate_rows
    )
    yield *locations.columns, is_open[candidate_rows]


def _extract_contexts(
    reach: PassageSearchConfig, buckets: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield a ``_CONTEXTS_SCHEMA`` row per run and tile, zero-padded beyond the text's bounds."""
    batch = batch.sort_by("doc_id")
    words = TokenizedBatch(batch["text"], SPACED_WORD)
    codes = np.maximum(words.codes(), 1)
    entries, offsets = flatten_values(batch["runs"])
    runs = [offsets_to_row_indices(offsets), *map(np.asarray, entries.flatten())]
    for chunk in _batch_slices(len(entries)):
        row, cell, origin, start, end, is_open, open_parts, holder_parts = (
            c[chunk] for c in runs
        )
        doc_id = batch["doc_id"].to_numpy()[row]
        low = origin - reach.margin()
        first = words.offsets[row, None]
        last = words.offsets[row + 1, None]
        positions = first + low[:, None] + np.arange(reach.width())
        context = codes.take(positions, mode="clip") * (
            (first <= positions) & (positions < last)
        )
        is_holder = _is_first_occurrence(cell, context)
        # Send each run to its own tile. Replicate it down that grid column if it is a candidate
        # source, and along that grid row if it is unresolved.
        step, copy_offsets = expand_ranges(
            (1 - open_parts) * is_holder, 1 + (holder_parts - 1) * is_open
        )
        idx = offsets_to_row_indices(copy_offsets)
        run_hash = (
            splitmix64_finalize(
                splitmix64_finalize(doc_id.view(np.uint64)) + start.astype(np.uint64)
            )
            >> 2
        )[idx]
        run_hash = run_hash.view(np.int64)
        tile_row = (run_hash + np.minimum(step, 0)) % open_parts[idx]
        tile_column = ((run_hash >> 31) + np.maximum(step, 0)) % holder_parts[idx]
        tile = cell[idx] + tile_row * holder_parts[idx] + tile_column
        roles = is_open[idx] & (step >= 0), is_holder[idx] & (step <= 0)
        packed = binary_array(
            context[idx].ravel(), np.arange(len(idx) + 1) * reach.width()
        )
        yield tile % buckets, tile, doc_id[idx], low[idx], start[idx], end[
            idx
        ], *roles, packed


def _search_passages(
    reach: PassageSearchConfig, batch: pa.RecordBatch
) -> Iterator[Columns]:
    batch = batch.sort_by([(name, "ascending") for name in ("doc_id", "low", "start")])
    _, tile, doc_id, low, start, end, is_open, is_holder = map(
        np.array, batch.columns[:-1]
    )
    words = flatten_bytes(batch["words"])[0].view("<u4").reshape(len(tile), -1)
    source_rows = np.flatnonzero(is_holder)
    source_rows = source_rows[
        _is_first_occurrence(tile[source_rows], words[source_rows])
    ]
    positions = np.arange(reach.width())
    found = set()
    seen_pairs = set()
    cache = {}
    uncovered = ((start - low)[:, None] <= positions) & (
        positions < (end - low)[:, None]
    )
    for targets, sources in _iter_candidates(
        reach, words, tile, doc_id, source_rows, is_open, uncovered
    ):
        alignable = _filter_alignable_pairs(
            reach, words[targets], words[sources], uncovered[targets]
        )
        for target, source in zip(
            targets[alignable].tolist(), sources[alignable].tolist()
        ):
            if not is_open[target] or (target, source) in seen_pairs:
                continue
            seen_pairs.add((target, source))
            padding = int(np.argmax(words[target] > 0))
            target_words, source_words = (
                context[context > 0] for context in (words[target], words[source])
            )
            passages, remaining = (
                _align_cached(reach, target_words, source_words, cache),
                uncovered[target, padding:],
            )
            if any(remaining[first:last].any() for first, last, _ in passages):
                for first, last, identity in passages:
                    remaining[first:last] = False
                    span = low[target] + padding + first, low[target] + padding + last
                    found.add((doc_id[target], *span, identity, doc_id[source]))
                is_open[target] = remaining.any()
    if found:
        yield list(zip(*found))


def _align_cached(
    reach: PassageSearchConfig,
    target_words: np.ndarray,
    source_words: np.ndarray,
    cache: dict,
) -> list[Passage]:
    """Memoize ``passages_between`` on the word match matrix, which determines its result.

    Texts that repeat a line produce the same few match matrices across all their contexts.
    """
    cache_key = (
        len(target_words),
        len(source_words),
        sha256(np.packbits(target_words[:, None] == source_words)).digest(),
    )
    if cache_key not in cache:
        cache[cache_key] = list(passages_between(target_words, source_words, *reach))
    return cache[cache_key]


def _iter_candidates(
    reach: PassageSearchConfig,
    words: np.ndarray,
    tile: np.ndarray,
    doc_id: np.ndarray,
    source_rows: np.ndarray,
    is_open: np.ndarray,
    uncovered: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair unresolved rows with successive earlier sources until the caller clears ``is_open``."""
    index = _InvertedIndex(reach, words, tile, doc_id, source_rows)
    open_rows = np.flatnonzero(is_open)
    for chunk in _batch_slices(len(open_rows)):
        (target, first, last), step = (
            _plan_lookups(reach, index, open_rows[chunk], uncovered),
            1,
        )
        while len(target):
            hits, offsets = expand_ranges(first, np.minimum(first + step, last))
            pairs = np.sort(
                index.rows(hits) * len(words) + target[offsets_to_row_indices(offsets)]
            )
            sources, targets = np.divmod(pairs[run_bounds(pairs)[:-1]], len(words))
            for pair_chunk in _batch_slices(len(targets), _PAIRS_AT_ONCE):
                is_still_open = is_open[targets[pair_chunk]]
                yield targets[pair_chunk][is_still_open], sources[pair_chunk][
                    is_still_open
                ]
            first = first + step
            is_active = (first < last) & is_open[target]
            target, first, last = (arr[is_active] for arr in (target, first, last))
            step = max(min(4 * step, _HITS_PER_BATCH // (len(target) + 1)), 1)


class _InvertedIndex:
    """Maps each word, bigram and seed in a tile to its candidate source rows, in document order."""

    def __init__(
        self,
        reach: PassageSearchConfig,
        words: np.ndarray,
        tile: np.ndarray,
        doc_id: np.ndarray,
        source_rows: np.ndarray,
    ):
        self._words = words
        self._tile = splitmix64_finalize(tile.view(np.uint64))
        self._doc_id = doc_id
        # Each entry packs a hash into its high bits and a row index into its low bits.
        self._bits = len(words).bit_length()
        entries = [np.zeros(0, np.uint64)]
        for chunk, size in product(
            _batch_slices(len(source_rows)), {1, 2, reach.seed_words}
        ):
            keys = self._keys(source_rows[chunk], size)
            keys.sort()
            is_new = np.diff(keys, prepend=np.uint64(0)) > 0
            entries.append((keys | source_rows[chunk, None].view(np.uint64))[is_new])
        self._entries = np.concatenate(entries)
        self._entries.sort()

    def earlier(self, rows: np.ndarray, size: int) -> np.ndarray:
        """Return the entry range of earlier texts for the ``size``-gram at each row and position."""
        keys = self._keys(rows, size)
        doc_first_row = np.searchsorted(self._doc_id, self._doc_id[rows]).view(
            np.uint64
        )[:, None]
        order = np.argsort(keys | doc_first_row, axis=None)
        bounds = np.empty((2, keys.size), np.int32)
        for bound, values in zip(bounds, (keys, keys | doc_first_row)):
            bound[order] = np.searchsorted(self._entries, values.ravel()[order])
        return bounds.reshape(2, *keys.shape)

    def rows(self, hits: np.ndarray) -> np.ndarray:
        return (self._entries[hits] & (1 << self._bits) - 1).view(np.int64)

    def _keys(self, rows: np.ndarray, size: int) -> np.ndarray:
        words = self._words[rows]
        hashes = self._tile[rows, None]
        padded = np.pad(words, ((0, 0), (0, size - 1)))
        for offset in range(size):
            hashes = (
                hashes + padded[:, offset : offset + words.shape[1]]
            ) * ODD_CONSTANT
        is_complete = (words > 0) & (padded[:, size - 1 :] > 0)
        return ((hashes >> self._bits | 1) << self._bits) * is_complete


def _plan_lookups(
    reach: PassageSearchConfig,
    index: _InvertedIndex,
    rows: np.ndarray,
    uncovered: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return target rows with the ranges of index entries to scan for candidate sources.

    Each row uses its rarest bigrams, its rarest words or ``_telling``, whichever has the fewest hits.
    """
    bigram_bounds = index.earlier(rows, 2)
    rare_bigrams = _select_rarest_ngrams(
        reach, bigram_bounds[1] - bigram_bounds[0], uncovered[rows], 2
    )
    has_candidates = rare_bigrams.any(axis=1)
    rows = rows[has_candidates]
    bigram_bounds = bigram_bounds[:, has_candidates]
    bounds = [
        index.earlier(rows, 1),
        index.earlier(rows, reach.seed_words),
        bigram_bounds,
    ]
    first, last = np.stack(bounds, axis=2)
    hit_counts = last - first
    strategies = np.zeros((3, *first.shape), bool)
    strategies[0, :, 0] = _select_rarest_ngrams(
        reach, hit_counts[:, 0], uncovered[rows], 1
    )
    strategies[1, :, 1], strategies[1, :, 2] = _telling(
        reach, hit_counts[:, 1], hit_counts[:, 2]
    )
    strategies[2, :, 2] = rare_bigrams[has_candidates]
    cheapest = np.argmin(
        [(hit_counts * strategy).sum(axis=(1, 2)) for strategy in strategies], axis=0
    )
    selected = np.nonzero(strategies[cheapest, np.arange(len(rows))] & (hit_counts > 0))
    target = rows[selected[0]]
    first = first[selected]
    last = last[selected]
    distinct = np.unique(target << 32 | first, return_index=True)[1]
    return target[distinct], first[distinct], last[distinct]


def _select_rarest_ngrams(
    reach: PassageSearchConfig, uses: np.ndarray, uncovered: np.ndarray, size: int
) -> np.ndarray:
    """Select ``size``-grams to look up, rarest first, until the rest cannot form a passage."""
    is_remaining = uses > 0
    rows = np.arange(len(uses))
    max_count = 1
    while len(rows):
        starts, ends = _candidate_passage_bounds(
            reach, is_remaining[rows], uncovered[rows], size
        )
        is_possible = ends.any(axis=1)
        rows = rows[is_possible]
        is_inside = _mask_from_first(starts[is_possible]) & _mask_through_last(
            ends[is_possible]
        )
        is_remaining[rows] &= ~is_inside | (uses[rows] > max_count)
        max_count *= 3
    return (uses > 0) & ~is_remaining


def _telling(
    reach: PassageSearchConfig, seed_counts: np.ndarray, bigram_counts: np.ndarray
) -> np.ndarray:
    """Select the seeds and bigrams to look up, given how many earlier sources contain each.

    An alignment must extend beyond any window shorter than a passage, either through a seed outside
    it or a matching bigram at its boundary. Each row uses the window with the fewest candidates.
    """
    size = reach.min_words - 1
    positions = np.arange(reach.width())
    inside = positions, positions + size - reach.seed_words + 1
    before = positions - MAX_SKIP - 2, positions
    after = positions + size - 1, positions + size + MAX_SKIP + 1
    seed_cumsum, bigram_cumsum = (
        np.pad(counts, ((0, 0), (1, 0))).cumsum(1)
        for counts in (seed_counts, bigram_counts)
    )

    def sum_ranges(
        cumsum: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return cumsum.take(ends, 1, mode="clip") - cumsum.take(starts, 1, mode="clip")

    best = (
        sum_ranges(bigram_cumsum, *before)
        + sum_ranges(bigram_cumsum, *after)
        - sum_ranges(seed_cumsum, *inside)
    ).argmin(1)

    def is_in_range(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (starts[best, None] <= positions) & (positions < ends[best, None])

    return np.stack([~is_in_range(*inside), is_in_range(*before) | is_in_range(*after)])


def _candidate_passage_bounds(
    reach: PassageSearchConfig,
    is_shared: np.ndarray,
    uncovered: np.ndarray,
    size: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the possible start and end positions of a passage around uncovered words.

    ``is_shared`` marks the ``size``-grams that a source may contain. An edit breaks at most ``size``
    of them, or one fewer if it is an insertion in the source.
    """
    loss = max(size, (size - 1) / max(reach.min_identity, 0.01)) * (
        1 - reach.min_identity
    )
    allowed = np.arange(reach.width() + 1, dtype=np.float32) * loss
    mismatches = (
        np.pad(~is_shared, ((0, 0), (size, 0))).cumsum(1, np.int32).astype(np.float32)
    )
    may_start = _mask_through_last(uncovered)
    may_end = _mask_from_first(uncovered)
    if size == 1:
        may_start = may_start & is_shared
        may_end = may_end & is_shared
    before = np.where(
        may_start, allowed[:-1] - mismatches[:, size - 1 : -1] - 0.01, np.inf
    )
    after = np.where(
        may_end, allowed[1:] - mismatches[:, 1 : reach.width() + 1], -np.inf
    )
    span = reach.min_words - 1
    before = before[:, : reach.width() - span]
    after = after[:, span:]
    starts = before <= np.maximum.accumulate(after[:, ::-1], axis=1)[:, ::-1]
    ends = after >= np.minimum.accumulate(before, axis=1)
    return np.pad(starts, ((0, 0), (0, span))), np.pad(ends, ((0, 0), (span, 0)))


def _mask_from_first(mask: np.ndarray) -> np.ndarray:
    """Mark each row's positions from its first true value onward."""
    first = np.where(mask.any(axis=1), mask.argmax(axis=1), mask.shape[1]).astype(
        np.int32
    )
    return first[:, None] <= np.arange(mask.shape[1], dtype=np.int32)


def _mask_through_last(mask: np.ndarray) -> np.ndarray:
    """Mark each row's positions up to and including its last true value."""
    return _mask_from_first(mask[:, ::-1])[:, ::-1]


def _filter_alignable_pairs(
    reach: PassageSearchConfig,
    targets: np.ndarray,
    sources: np.ndarray,
    uncovered: np.ndarray,
) -> np.ndarray:
    """Return the indices of the pairs that may share a passage around uncovered words.

    Each pair is a column. Word codes are truncated to 16 bits, which can only add false positives.
    """
    drift = reach.drift()
    target_words, source_words = (
        arr.T.astype(np.uint16, order="C") for arr in (targets, sources)
    )
    source_words = np.pad(source_words, ((drift, drift), (0, 0)))
    has_match = np.zeros(target_words.shape, bool)
    for shift in range(2 * drift + 1):
        has_match |= target_words == source_words[shift : shift + reach.width()]
    has_match = (targets > 0) & has_match.T
    candidates = np.flatnonzero(
        has_match.sum(axis=1) >= int(reach.min_words * reach.min_identity)
    )
    starts, ends = _candidate_passage_bounds(
        reach, has_match[candidates], uncovered[candidates]
    )
    passes = ends.any(axis=1)
    for cost in reach.edit_costs():
        candidates = candidates[passes]
        starts = starts[passes]
        ends = ends[passes]
        if not len(candidates):
            return candidates
        scores = _best_alignment_scores(
            target_words.take(candidates, 1),
            source_words.take(candidates, 1),
            starts.T,
            ends.T,
            cost,
        )
        min_score_per_word = reach.min_identity - cost * (1 - reach.min_identity)
        passes = scores >= round(reach.min_words * min_score_per_word, 9)
    return candidates[passes]


def _best_alignment_scores(
    target_words: np.ndarray,
    source_words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    cost: int,
) -> np.ndarray:
    """Return each column's best banded alignment score between an allowed start and end.

    The score is the number of matches minus ``cost`` per edit. Unlike a count of shared words, it
    distinguishes texts that have a very small vocabulary.
    """
    band = len(source_words) - len(target_words) + 1
    dtype = np.min_scalar_type(-4 * (cost + 1) * len(source_words)).type
    sentinel = dtype(-len(source_words))
    scores = np.full((band, target_words.shape[1]), sentinel)
    best = np.full(target_words.shape[1], sentinel)
    start_scores = sentinel * ~starts
    steps = [1 << power for power in range((band - 1).bit_length())]
    for pos in range(
        starts.any(axis=1).argmax(), np.flatnonzero(ends.any(axis=1))[-1] + 1
    ):
        is_equal = source_words[pos : pos + band] == target_words[pos]
        next_scores = np.maximum(scores, start_scores[pos]) + (
            is_equal * dtype(1 + cost) - cost
        )
        best = np.maximum(
            best,
            np.where(ends[pos], (next_scores + sentinel * ~is_equal).max(0), sentinel),
        )
        np.maximum(next_scores[:-1], scores[1:] - cost, out=next_scores[:-1])
        for step in steps:
            np.maximum(
                next_scores[step:],
                next_scores[:-step] - step * cost,
                out=next_scores[step:],
            )
        scores = next_scores
    return best


def _is_first_occurrence(groups: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Mark the first row of each distinct combination of group and words, compared by hash."""
    weights = splitmix64_finalize(np.arange(1, words.shape[1] + 1, dtype=np.uint64))
    is_first = np.zeros(len(groups), bool)
    is_first[
        np.unique(words @ weights + groups.view(np.uint64), return_index=True)[1]
    ] = True
    return is_first


def _batch_slices(count: int, size: int = _ROWS_PER_BATCH) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]
