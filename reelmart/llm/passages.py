"""Find exact and near-duplicate passages from earlier documents using seed-chain-align.

Seeds are all short word n-grams, or their minimisers. Each occurrence of a seed is matched with its
first occurrence, so the number of matches is linear rather than quadratic. A document's matches are
chained per source before the source words around each chain are fetched and aligned.

If a seed occurs more than twice, its first occurrence may lie outside the copied passage. Seeds not
covered by a chain are therefore matched and chained again in pairs. Text around such seeds that is
still unaligned is reseeded with passage-length seeds. Anything these heuristics miss is checked in
``hidden_sources`` against the other earlier documents that contain its seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    binary_array,
    flatten_values,
    offsets_to_row_indices,
    run_bounds,
    take_ranges,
)
from reelmart.llm.chaining import Match, Passage, aligned_passages, chains, exact_blocks
from reelmart.llm.documents import SPACED_WORD, texts_by_id
from reelmart.llm.hidden_sources import (
    RUNS_TYPE,
    PassageSearchConfig,
    find_hidden_passages,
    seed_runs,
)
from reelmart.llm.joins import join_findings
from reelmart.llm.seed_pairs import PAIRS_TYPE, SharedSeeds, match_pairs, nearby_pairs
from reelmart.llm.seeds import SEEDS_PER_BATCH, group_seeds_by_document, shared_seeds
from reelmart.llm.spans import SPANS_TYPE, cut_spans, merge_spans, repeated_windows
from reelmart.llm.tasks import Columns, map_slices
from reelmart.llm.words import Minimisers, TokenizedBatch, hash_shingles
from reelmart.operators.skew import join_lookup
from reelmart.scratch import keeps_only_result, materialize

_CHAINS_SCHEMA = f"""
    doc_id bigint,
    chains array<struct<source_id: bigint, low: int, high: int, matches: array<array<int>>>>,
    doubts {SPANS_TYPE},
    pairs {PAIRS_TYPE},
    runs {RUNS_TYPE}
"""
_ALIGNMENTS_SCHEMA = "doc_id bigint, start int, end int, identity double, source_id bigint, window bigint"

# Roughly the mean word length in prose. Seeds of shorter words get the lowest priority in a window.
_AMPLE_WORD_BYTES = 5


class PassageSettings(NamedTuple):
    """Thresholds and seeding parameters for passage detection.

    A passage needs at least ``min_words`` words and ``min_identity`` by word-level edit distance.
    Seeds are ``seed_words`` words long, and every ``seed_window`` consecutive words contain one.
    Editing every fifth word leaves only 4-grams intact, so by default every 4-gram is a seed.
    Longer seeds or wider windows are cheaper but miss some edited passages.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    seed_window: int = 4

    def reach(self) -> PassageSearchConfig:
        return PassageSearchConfig(self.min_words, self.min_identity, self.seed_words)

    def seed_step(self) -> int:
        """Return the maximum distance between consecutive seeds in a text."""
        return self.seed_window - self.seed_words + 1

    def min_seeds(self) -> int:
        """Return the number of seeds guaranteed intact in a passage, or 1 if there is no guarantee.

        Each edit breaks at most ``seed_words`` seeds.
        """
        if self.seed_step() > 1:
            return 1
        n_intact = self.min_words * (1 - self.seed_words * (1 - self.min_identity))
        return max(ceil(round(n_intact, 9)) - self.seed_words + 1, 1)

    def min_chain(self) -> int:
        """Return the minimum chain span, based on the seeds guaranteed intact in a passage.

        With minimisers, require two that don't overlap, unless a verbatim passage may have fewer.
        """
        if self.seed_step() == 1:
            return self.min_seeds()
        guaranteed_span = self.min_words - self.seed_words - 2 * (self.seed_step() - 1)
        return min(self.seed_words, guaranteed_span) + 1


def remove_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove the spans found by ``find_passages``. See ``cut_spans`` for the output schema."""
    return cut_spans(documents, find_passages(documents, settings))


@keeps_only_result
def find_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return ``(doc_id, start, end, identity, source_id)`` word spans seen in earlier documents.

    Every verbatim passage is covered. Edited passages are aligned from their intact seeds (at least
    seven by default), regardless of which other documents share those seeds. Spans may overlap.
    The document with the smallest id keeps its copy, and repeats within a document are ignored.
    Words are compared by hash, ignoring whitespace and ASCII case.

    Null, empty or short texts have no passages, and long texts are not truncated. Null and
    duplicate ids are handled as in ``deduplicate_by_id``. Other columns are ignored.
    """
    if not 0 < settings.seed_words <= settings.seed_window <= settings.min_words:
        raise ValueError("a seed must fit into its window, and that into a passage")
    texts = texts_by_id(documents)
    chained = _chain_documents(texts, settings)
    aligned = _align_documents(
        texts, chained.filter("size(chains) + size(doubts) > 0"), settings
    )
    runs = chained.select("doc_id", "runs").filter("size(runs) > 0")
    hidden = find_hidden_passages(
        texts, runs, aligned, settings.reach(), settings.min_seeds()
    )
    return aligned.unionByName(hidden).distinct()


@keeps_only_result
def _align_documents(
    texts: DataFrame, chained: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return passages aligned from chains, plus verbatim passages found in ambiguous windows."""
    with_sources = _with_source_words(
        chained.select("doc_id", F.inline("chains")), texts
    )
    ambiguous = chained.groupBy("doc_id").agg(
        F.flatten(F.collect_list("doubts")).alias("doubts")
    )
    inputs = join_findings(texts, ambiguous).join(with_sources, "doc_id", "left")
    results = materialize(
        map_slices(inputs, partial(_align_batch, settings), _ALIGNMENTS_SCHEMA)
    )
    aligned = results.filter(F.col("window").isNull()).drop("window")
    long_seeds = results.filter(F.col("window").isNotNull()).drop(
        "source_id", "identity"
    )
    verbatim = (
        repeated_windows(long_seeds)
        .groupBy("doc_id", "source_id")
        .agg(merge_spans(F.collect_list("start"), F.collect_list("end")).alias("spans"))
        .select("doc_id", F.inline("spans"), F.lit(1.0).alias("identity"), "source_id")
    )
    return aligned.unionByName(verbatim)


@keeps_only_result
def _chain_documents(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return up to two ``(doc_id, chains, doubts, runs)`` rows per document, only one with runs."""
    seed_chains = _chain_single_seeds(texts, settings)
    pair_matches = match_pairs(seed_chains).withColumn("is_common", F.lit(False))
    pair_chains = _chain_matches(group_seeds_by_document(pair_matches), settings)
    return seed_chains.union(
        pair_chains.withColumn("runs", F.array().cast(RUNS_TYPE))
    ).drop("pairs")


@keeps_only_result
def _chain_single_seeds(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    return _chain_matches(
        shared_seeds(texts, partial(_extract_seeds, settings)), settings
    )


def _chain_matches(matches: DataFrame, settings: PassageSettings) -> DataFrame:
    """Chain ``(doc_id, seeds)`` rows into ``_CHAINS_SCHEMA`` rows."""
    return map_slices(
        matches,
        partial(_chain_batch, settings),
        _CHAINS_SCHEMA,
        "seeds",
        SEEDS_PER_BATCH,
    )


@keeps_only_result
def _with_source_words(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, chains)`` with each chain joined to the word codes of its source range."""
    join_keys = ["source_id", "low", "high"]
    ranges = found.groupBy("source_id").agg(
        F.collect_set(F.struct("low", "high")).alias("ranges")
    )
    sources = join_findings(
        texts.withColumnRenamed("doc_id", "source_id"), ranges, "source_id"
    )
    schema = "source_id bigint, low int, high int, words binary"
    excerpts = map_slices(sources, _extract_excerpts, schema)
    return (
        join_lookup(found, excerpts, join_keys)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("source_id", "matches", "words")).alias("chains"))
    )


def _extract_seeds(settings: PassageSettings, batch: pa.RecordBatch) -> Columns:
    words = TokenizedBatch(batch["text"], SPACED_WORD)
    size = settings.seed_words
    if settings.seed_step() == 1:
        starts = words.window_starts(size)
        hashes = hash_shingles(words.hashes, size)[starts].view(np.int64)
    else:
        seeds = Minimisers(words, size, settings.seed_window, _AMPLE_WORD_BYTES * size)
        starts, hashes = seeds.starts, seeds.hashes
    return (
        hashes,
        batch["doc_id"].to_numpy()[words.rows[starts]],
        words.positions(starts),
    )


def _chain_batch(settings: PassageSettings, batch: pa.RecordBatch) -> Iterator[Columns]:
    entries, offsets = flatten_values(batch["seeds"])
    seeds = SharedSeeds(
        offsets_to_row_indices(offsets), *map(np.asarray, entries.flatten())
    )
    seeds = seeds.take(np.argsort(seeds.row << 32 | seeds.position))
    row, position, source_id, source_position, _ = seeds
    doc_ids = batch["doc_id"].to_numpy()
    is_uncovered = np.ones(len(row), bool)
    doc_chains = [[] for _ in doc_ids]
    ambiguous_spans = [[] for _ in doc_ids]
    anchors = np.stack([row, source_id, source_position - position, position])
    min_chain = settings.min_chain()
    for i, source, matches in _matches_by_source(
        anchors[:, source_id < doc_ids[row]], settings
    ):
        doc_slice = slice(offsets[i], offsets[i + 1])
        for chain in chains(
            matches, settings.seed_words - 1, max_gap=settings.min_words
        ):
            start, end = chain[0].target, chain[-1].ends()[0]
            if end - start >= min_chain:
                doc_chains[i].append(
                    (source, *_within_source_range(chain, 2 * settings.min_words))
                )
            # A long chain made up mostly of matches also covers the seeds in its gaps.
            if sum(match.length for match in chain) >= max(
                settings.min_words, (end - start) / 2
            ):
                is_uncovered[doc_slice][
                    slice(*np.searchsorted(position[doc_slice], [start, end]))
                ] = False
    for i, start, end in _find_ambiguous_windows(seeds, settings):
        ambiguous_spans[i].append((start, end))
    max_distance = settings.min_words - settings.seed_words
    # Skip overlapping seeds, which would multiply the pairs without finding new sources.
    is_uncovered &= (
        source_position % max(settings.seed_words // settings.seed_step(), 1) == 0
    )
    pairs = nearby_pairs(
        seeds.take(is_uncovered), len(doc_ids), settings.seed_words, max_distance
    )
    runs = seed_runs(seeds, doc_ids, settings.reach(), settings.min_seeds())
    yield doc_ids, doc_chains, ambiguous_spans, pairs, runs


def _matches_by_source(
    anchors: np.ndarray, settings: PassageSettings
) -> Iterator[tuple[int, int, list[Match]]]:
    """Yield matches per row and source, given columns of (row, source id, diagonal, position).

    Consecutive seeds on a diagonal are merged into one match, from the start of the first seed to
    the start of the last. Document pairs whose seeds span less than the minimum chain are skipped.
    """
    if not anchors.size:
        return
    row, source_id, diagonal, position = anchors[:, np.lexsort(anchors[::-1])]
    segment_ids = np.cumsum(np.diff(position, prepend=0) > settings.seed_step())
    runs = run_bounds(row, source_id, diagonal, segment_ids)
    run_starts = runs[:-1]
    starts = position[run_starts]
    ends = position[runs[1:] - 1] + 1
    matches = np.stack([starts, starts + diagonal[run_starts], ends - starts], axis=1)
    pair_bounds = run_bounds(row[run_starts], source_id[run_starts])
    extent = np.maximum.reduceat(ends, pair_bounds[:-1]) - np.minimum.reduceat(
        starts, pair_bounds[:-1]
    )
    for i in np.flatnonzero(extent >= settings.min_chain()):
        anchor = run_starts[pair_bounds[i]]
        group = matches[pair_bounds[i] : pair_bounds[i + 1]]
        yield row[anchor], int(source_id[anchor]), sorted(
            map(Match._make, group.tolist())
        )


def _within_source_range(
    chain: list[Match], margin: int
) -> tuple[int, int, list[list[int]]]:
    """Return the source word range to fetch, and the chain with source positions relative to it.

    Ranges snap to a grid that scales with their length. This bounds the number of distinct ranges
    fetched from a source, however many documents copy from it.
    """
    low, high = max(chain[0].source - margin, 0), chain[-1].ends()[1] + margin
    grid_size = 1 << max((high - low).bit_length() - 3, 0)
    low, high = low - low % grid_size, high + -high % grid_size
    return (
        low,
        high,
        [[target, source - low, length] for target, source, length in chain],
    )


def _find_ambiguous_windows(
    seeds: SharedSeeds, settings: PassageSettings
) -> Iterator[tuple[int, int, int]]:
    """Return per-row start ranges of windows with all seeds shared and at least one common."""
    row, position, _, _, is_common = seeds
    step = settings.seed_step()
    last_seed_offset = settings.min_words - settings.seed_words
    bounds = run_bounds(row, np.cumsum(np.diff(position, prepend=0) > step))
    segment_ids = offsets_to_row_indices(bounds)
    first_pos = position[bounds[:-1]][segment_ids]
    last_pos = position[bounds[1:] - 1][segment_ids]
    starts = np.maximum(
        np.maximum(first_pos - step + 1, position - last_seed_offset), 0
    )
    ends = np.minimum(last_pos - last_seed_offset + step, position + 1)
    row, starts, ends = (
        values[is_common & (starts < ends)] for values in (row, starts, ends)
    )
    merged = run_bounds(row, np.cumsum(starts > np.roll(ends, 1)))
    return zip(
        row[merged[:-1]], starts[merged[:-1]].tolist(), ends[merged[1:] - 1].tolist()
    )


def _extract_excerpts(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = TokenizedBatch(batch["text"], SPACED_WORD)
    ranges, offsets = flatten_values(batch["ranges"])
    rows, (low, high) = offsets_to_row_indices(offsets), ranges.flatten()
    doc_starts = words.offsets[rows]
    doc_ends = words.offsets[rows + 1]
    bounds = doc_starts + low.to_numpy(), np.minimum(
        doc_starts + high.to_numpy(), doc_ends
    )
    codes = binary_array(*take_ranges(words.codes(), *bounds))
    yield batch["source_id"].take(rows), low, high, codes


def _align_batch(settings: PassageSettings, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield aligned passages, then the hashed ambiguous windows not covered by an exact block."""
    words = TokenizedBatch(batch["text"], SPACED_WORD)
    size = settings.min_words
    codes = words.codes()
    is_ambiguous = np.zeros(len(words.hashes), bool)
    passages = []
    for row, (doc_start, doc_end) in zip(
        batch.drop_columns("text").to_pylist(), pairwise(words.offsets)
    ):
        ambiguous_mask = is_ambiguous[doc_start : max(doc_end - size + 1, doc_start)]
        for span in row["doubts"]:
            ambiguous_mask[span["start"] : span["end"]] = True
        for chain in row["chains"] or ():
            aligned, verbatim = _align_chain(codes[doc_start:doc_end], chain, settings)
            passages += [
                (row["doc_id"], *passage, chain["source_id"], None)
                for passage in aligned
            ]
            for start, end, _ in verbatim:
                ambiguous_mask[start : end - size + 1] = False
    if passages:
        yield list(zip(*dict.fromkeys(passages)))
    windows = np.flatnonzero(is_ambiguous)
    starts = words.positions(windows)
    nulls = pa.nulls(len(windows))
    hashes = hash_shingles(words.hashes, size)[windows].view(np.int64)
    yield batch["doc_id"].take(
        words.rows[windows]
    ), starts, starts + size, nulls, nulls, hashes


def _align_chain(
    target: np.ndarray, chain: dict, settings: PassageSettings
) -> tuple[list[Passage], list[Passage]]:
    """Return all passages aligned from a chain, and the verbatim passages they contain."""
    source = np.frombuffer(chain["words"], "<u4")
    size = settings.min_words
    blocks = exact_blocks(
        target, source, list(map(Match._make, chain["matches"])), reach=size
    )
    passages = list(
        aligned_passages(target, source, blocks, size, settings.min_identity)
    )
    verbatim = [
        Passage(pos, pos + length, 1.0) for pos, _, length in blocks if length >= size
    ]
    for block in verbatim:
        if not any(
            start <= block.start and block.end <= end for start, end, _ in passages
        ):
            passages.append(block)
    return passages, verbatim
