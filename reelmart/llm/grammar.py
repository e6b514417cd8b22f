"""Re-Pair grammar compression of token ids (Larsson and Moffat, 2000), with random access."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import lengths_to_offsets, run_bounds, take_ranges

# Storing a rule costs three symbols, so a pair must occur at least four times to save space.
MIN_PAIR_COUNT = 4

# Compression stops after a pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.004

# Sampling interval of the position index, in symbols. Lookups start at the preceding sample.
SAMPLE_STEP = 256


class Grammar(NamedTuple):
    """A Re-Pair grammar. Terminal ``s`` encodes token id ``alphabet[s]``; higher symbols are rules.

    Rule ``r`` expands to the symbols ``left[r]`` and ``right[r]``, covering ``lengths[r]`` tokens.
    ``samples`` holds the uncompressed position of every ``SAMPLE_STEP``-th symbol of ``sequence``.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    samples: np.ndarray


def compress(token_ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing frequent symbol pairs with new symbols.

    Each pass creates many rules at once. A pair is replaced wherever it is more frequent than both
    overlapping pairs, since a greedy most-frequent-first order would also replace it first there.
    """
    is_used = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_used)
    sequence = (np.cumsum(is_used, dtype=np.int32) - 1)[token_ids]
    lengths = np.ones(len(alphabet), np.int64)
    left = right = np.zeros(0, np.int32)
    # Marks symbols that can still pair with the next. Merging never makes a rare pair more frequent.
    is_candidate = np.arange(len(sequence)) < len(sequence) - 1
    while is_candidate.any():
        positions, counts = _frequent_pairs(
            sequence, np.flatnonzero(is_candidate), len(lengths)
        )
        is_candidate = np.zeros(len(sequence), bool)
        is_candidate[positions] = True
        positions, counts = _remove_overlaps(positions, counts, len(sequence))
        first_positions = positions[lengths_to_offsets(counts)[:-1]]
        new_left = sequence[first_positions]
        new_right = sequence[first_positions + 1]
        # Write the new symbol at the pair's second position so it inherits that candidate flag.
        sequence[positions + 1] = np.repeat(
            len(lengths) + np.arange(len(counts)), counts
        )
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions] = False
        keep_indices = np.flatnonzero(keep_mask)
        sequence = sequence[keep_indices]
        is_candidate = is_candidate[keep_indices]
        if len(positions) < MIN_GAIN * len(sequence):
            break
    samples = lengths_to_offsets(lengths[sequence])[::SAMPLE_STEP]
    return Grammar(alphabet, left, right, lengths[len(alphabet) :], sequence, samples)


def expand(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Decode the token ids in ``[start, stop)``, expanding only rules that overlap the range."""
    n_terminals = len(grammar.alphabet)
    lengths = np.concatenate(
        [np.ones(n_terminals, np.int64), grammar.lengths], dtype=np.int64
    )
    first, last = np.searchsorted(grammar.samples, [start, stop], "right")
    symbols = grammar.sequence[(first - 1) * SAMPLE_STEP : last * SAMPLE_STEP].astype(
        np.intp
    )
    offsets = (
        lengths_to_offsets(lengths[symbols])[:-1]
        + int(grammar.samples[first - 1])
        - start
    )
    # Write each symbol at its offset. A rule is overwritten by its left child on the next pass.
    leaves = np.zeros(stop - start, np.intp)
    while len(symbols):
        in_range = np.flatnonzero((offsets >= 0) & (offsets < len(leaves)))
        leaves[offsets[in_range]] = symbols[in_range]
        expand_mask = (
            (symbols >= n_terminals)
            & (offsets < len(leaves))
            & (offsets + lengths[symbols] > 0)
        )
        expand_indices = np.flatnonzero(expand_mask)
        rules = symbols[expand_indices] - n_terminals
        offsets = offsets[expand_indices]
        symbols = np.concatenate(
            [grammar.left[rules], grammar.right[rules]], dtype=np.intp
        )
        offsets = np.concatenate([offsets, offsets + lengths[symbols[: len(rules)]]])
    return grammar.alphabet.astype("<u4")[leaves]


def _frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions (grouped by pair) and counts of pairs seen at least ``MIN_PAIR_COUNT`` times."""
    pairs = sequence[positions].astype(np.int64) * n_symbols + sequence[positions + 1]
    position_bits = len(sequence).bit_length()
    if (n_symbols * n_symbols).bit_length() + position_bits < 64:
        # Sorting packed values is several times faster than argsort.
        packed = np.sort(pairs << position_bits | positions)
        pairs = packed >> position_bits
        positions = packed & ((1 << position_bits) - 1)
    else:
        order = np.argsort(pairs, kind="stable")
        pairs, positions = pairs[order], positions[order]
    bounds = run_bounds(pairs)
    frequent = np.flatnonzero(np.diff(bounds) >= MIN_PAIR_COUNT)
    positions, offsets = take_ranges(positions, bounds[frequent], bounds[frequent + 1])
    return positions, np.diff(offsets)


def _remove_overlaps(
    positions: np.ndarray, counts: np.ndarray, sequence_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep occurrences that outrank both neighbours, then drop pairs below ``MIN_PAIR_COUNT``."""
    ranks = np.empty(len(counts), np.int32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
    padded_ranks = np.zeros(sequence_length + 2, np.int32)
    padded_ranks[positions + 1] = np.repeat(ranks, counts)
    prev_rank = padded_ranks[:-2]
    curr_rank = padded_ranks[1:-1]
    next_rank = padded_ranks[2:]
    # In a run of identical symbols the pair overlaps itself, so drop every second occurrence.
    repeats = np.flatnonzero((curr_rank == prev_rank) & (curr_rank > 0))
    runs = run_bounds(repeats - np.arange(len(repeats)))
    curr_rank[
        repeats[(repeats - np.repeat(repeats[runs[:-1]], np.diff(runs))) % 2 == 0]
    ] = 0
    local_maxima = np.flatnonzero(
        ((curr_rank > prev_rank) & (curr_rank > next_rank))[positions]
    )
    bounds = np.searchsorted(local_maxima, lengths_to_offsets(counts))
    frequent = np.flatnonzero(np.diff(bounds) >= MIN_PAIR_COUNT)
    selected, offsets = take_ranges(
        local_maxima, bounds[frequent], bounds[frequent + 1]
    )
    return positions[selected], np.diff(offsets)
