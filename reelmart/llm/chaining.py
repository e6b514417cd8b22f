"""Collinear chaining of matches between two texts, and extraction of aligned passages."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import true_ranges

# Penalty for each word a chain skips in either text. Each matched word scores 1.
GAP_COST = 0.05

# An alignment extends past its outer seeds while a two-word match follows within MAX_SKIP words.
MAX_SKIP = 4
_SKIPS = sorted(
    product(range(MAX_SKIP + 1), repeat=2), key=lambda skip: (max(skip), sum(skip))
)[1:]
_PAIR_STEPS = [(*skip, 2) for skip in _SKIPS]

# An edit near the end of a minimum-length passage leaves a one-word match after one of these skips.
_SINGLE_WORD_SKIPS = [(1, 1), (0, 1), (1, 0), (2, 2), (3, 3)]


class Match(NamedTuple):
    """A match of ``length`` words at offset ``target`` in one text and ``source`` in the other."""

    target: int
    source: int
    length: int

    def ends(self) -> tuple[int, int]:
        return self.target + self.length, self.source + self.length


class Passage(NamedTuple):
    start: int
    end: int
    identity: float


class PrefixMaximum:
    """A Fenwick tree for prefix-maximum queries (exclusive upper bound) in logarithmic time."""

    def __init__(self, size: int, least: tuple):
        self._tree = [least] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        tree, node = self._tree, index + 1
        # Stop early: each node covers the previous node's range, so its value is at least as large.
        while node < len(tree) and tree[node] < value:
            tree[node] = value
            node += node & -node

    def below(self, bound: int) -> tuple:
        best = self._tree[0]
        while bound:
            if self._tree[bound] > best:
                best = self._tree[bound]
            bound &= bound - 1
        return best


def chain_scores(matches: Sequence[Match], bonus: int) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match, and its predecessor's index (-1 if none).

    Matches must be sorted by target position, and each scores its length plus ``bonus``. The gap
    cost separates into one term per endpoint, so the best predecessor is a prefix maximum over
    source positions among matches that have ended in the target (Abouelhoda and Ohlebusch, 2005).
    """
    ends = [match.ends() for match in matches]
    source_ends = sorted({source for _, source in ends})
    end_ranks = [bisect_left(source_ends, source) for _, source in ends]
    bounds = [bisect_right(source_ends, match.source) for match in matches]
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = PrefixMaximum(len(source_ends), (0.0, -1))
    scores = []
    predecessors = []
    for match, bound in zip(matches, bounds):
        while ends[pending[-1]][0] <= match.target:
            idx = pending.pop()
            tree.offer(end_ranks[idx], (scores[idx] + GAP_COST * sum(ends[idx]), idx))
        best_score, best_idx = tree.below(bound)
        gain = best_score - GAP_COST * (match.target + match.source)
        scores.append(match.length + bonus + max(gain, 0))
        predecessors.append(best_idx if gain > 0 else -1)
    return scores, predecessors


def chains(matches: Sequence[Match], bonus: int, max_gap: int) -> Iterator[list[Match]]:
    """Group matches into chains, highest score first, with no gap longer than ``max_gap`` words."""
    if len(matches) == 1:
        yield list(matches)
        return
    scores, predecessors = chain_scores(matches, bonus)
    unused = set(range(len(matches)))
    for idx in sorted(unused, key=scores.__getitem__, reverse=True):
        chain: list[Match] = []
        while idx in unused and not (
            chain and max(_gap(matches[idx], chain[-1])) > max_gap
        ):
            unused.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def exact_blocks(
    target: np.ndarray, source: np.ndarray, chain: Sequence[Match], reach: int
) -> list[Match]:
    """Find exact-match blocks overlapping the chain's matches, up to ``reach`` words past them."""
    blocks = []
    for match in chain:
        shift, match_end = match.source - match.target, match.ends()[0]
        low = max(match.target - reach, 0, -shift)
        high = min(match_end + reach, len(target), len(source) - shift)
        starts, ends = true_ranges(
            target[low:high] == source[low + shift : high + shift]
        )
        blocks += [
            Match(start, start + shift, end - start)
            for start, end in zip((starts + low).tolist(), (ends + low).tolist())
            if start < match_end and end > match.target
        ]
    return blocks


def aligned_passages(
    target: np.ndarray,
    source: np.ndarray,
    blocks: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield target passages that meet the length and identity thresholds, given one chain's blocks.

    Identity is ``1 - word edits / alignment columns``. A passage starts and ends with matching
    words. It is split at any gap with more edits than a minimum-length passage allows, so that
    original text in the gap is not flagged as a duplicate. The thresholds apply to the whole
    passage, so the resulting segments can be arbitrarily short.
    """
    anchors = _remove_overlaps(blocks)
    if not anchors:
        return
    for single_skips in ((), _SINGLE_WORD_SKIPS):
        prefix = _extend_backward(target, source, anchors[0], single_skips)
        path = [
            *prefix,
            *anchors,
            *_extend_forward(target, source, anchors[-1], single_skips),
        ]
        if path[-1].ends()[0] - path[0].target >= min_words:
            break
    else:
        return
    edits = [0]
    for block, next_block in pairwise(path):
        target_end, source_end = block.ends()
        gaps = (
            target[target_end : next_block.target],
            source[source_end : next_block.source],
        )
        edits.append(edit_distance(*(gap.tolist() for gap in gaps)))
    max_gap_edits = round(min_words * (1 - min_identity), 9)
    for first, last, identity in _find_similar_segments(
        path, edits[1:], min_words, min_identity
    ):
        start = path[first].target
        for idx in range(first + 1, last + 1):
            if edits[idx] > max_gap_edits:
                end, next_start = _unmatched_bounds(
                    target, source, path[idx - 1], path[idx]
                )
                yield Passage(start, end, identity)
                start = next_start
        yield Passage(start, path[last].ends()[0], identity)


def passages_between(
    target: np.ndarray,
    source: np.ndarray,
    min_words: int,
    min_identity: float,
    seed_words: int,
) -> Iterator[Passage]:
    """Yield aligned passages of two short texts, seeded by all shared runs of ``seed_words``."""
    # Pad with a False column. In the flat matrix, a stride of row length + 1 follows a diagonal.
    matrix = np.zeros((len(target) + seed_words, len(source) + 1), bool)
    matrix[: len(target), :-1] = target[:, None] == source
    is_equal, stride = matrix.ravel(), len(source) + 2
    shifted = [is_equal[offset * stride :] for offset in range(seed_words)]
    is_seed = np.logical_and.reduce([mask[: len(shifted[-1])] for mask in shifted])
    edges = np.flatnonzero(np.pad(is_seed, (0, stride)) != np.pad(is_seed, (stride, 0)))
    starts, ends = edges[np.argsort(edges % stride, kind="stable")].reshape(-1, 2).T
    runs = np.stack([*np.divmod(starts, stride - 1), (ends - starts) // stride], axis=1)
    for chain in chains(
        sorted(map(Match._make, runs.tolist())), seed_words - 1, min_words
    ):
        blocks = [Match(i, j, length + seed_words - 1) for i, j, length in chain]
        if blocks[-1].ends()[0] - blocks[0].target >= min_words or _can_extend(
            matrix, blocks
        ):
            yield from aligned_passages(target, source, blocks, min_words, min_identity)


def edit_distance(first: Sequence[int], second: Sequence[int]) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    word_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    row_mask = (1 << len(first)) - 1
    v_plus, v_minus = row_mask, 0
    for word in second:
        match_mask = word_masks.get(word, 0)
        diag_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask | v_minus
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & row_mask
        v_minus = h_plus & diag_zero & row_mask
    return len(second) + v_plus.bit_count() - v_minus.bit_count()


def _gap(match: Match, next_match: Match) -> tuple[int, int]:
    target_end, source_end = match.ends()
    return next_match.target - target_end, next_match.source - source_end


def _can_extend(is_equal: np.ndarray, blocks: Sequence[Match]) -> bool:
    """Check the equality matrix for a match within ``MAX_SKIP`` of either end of the blocks."""
    (i, j, _), (target_end, source_end), reach = (
        blocks[0],
        blocks[-1].ends(),
        MAX_SKIP + 1,
    )
    before = is_equal[max(i - reach, 0) : i, max(j - reach, 0) : j]
    after = is_equal[target_end : target_end + reach, source_end : source_end + reach]
    return bool(np.count_nonzero(before) or np.count_nonzero(after))


def _remove_overlaps(blocks: Sequence[Match]) -> list[Match]:
    path: list[Match] = []
    for block in blocks:
        overlap = max(0, -min(_gap(path[-1], block))) if path else 0
        if overlap < block.length:
            path.append(
                Match(
                    block.target + overlap,
                    block.source + overlap,
                    block.length - overlap,
                )
            )
    return path


def _reverse_blocks(
    blocks: Sequence[Match], target: np.ndarray, source: np.ndarray
) -> list[Match]:
    """Map blocks to their positions in the reversed texts."""
    return [
        Match(
            len(target) - block.ends()[0], len(source) - block.ends()[1], block.length
        )
        for block in reversed(blocks)
    ]


def _extend_backward(
    target: np.ndarray,
    source: np.ndarray,
    first: Match,
    single_skips: Sequence[tuple[int, int]] = (),
) -> list[Match]:
    """Find matching blocks before ``first`` by running ``_extend_forward`` on the reversed texts."""
    (last,) = _reverse_blocks([first], target, source)
    return _reverse_blocks(
        _extend_forward(target[::-1], source[::-1], last, single_skips), target, source
    )


def _extend_forward(
    target: np.ndarray,
    source: np.ndarray,
    last: Match,
    single_skips: Sequence[tuple[int, int]] = (),
) -> list[Match]:
    """Find matching blocks after ``last``, allowing a few edits before each block."""
    steps = _PAIR_STEPS + [(*skip, 1) for skip in single_skips]
    target_end, source_end = last.ends()
    source_tail = source[source_end:].tolist()
    target_tail = target[target_end : target_end + 2 * len(source_tail)].tolist()
    blocks, i, j = [], 0, 0
    while True:
        target_window = target_tail[i : i + MAX_SKIP + 2]
        source_window = source_tail[j : j + MAX_SKIP + 2]
        if set(target_window).isdisjoint(source_window):
            return blocks
        for target_skip, source_skip, size in steps:
            run = target_window[target_skip : target_skip + size]
            if (
                run == source_window[source_skip : source_skip + size]
                and len(run) == size
            ):
                break
        else:
            return blocks
        i, j, length = i + target_skip, j + source_skip, 0
        while (
            i < len(target_tail)
            and j < len(source_tail)
            and target_tail[i] == source_tail[j]
        ):
            i, j, length = i + 1, j + 1, length + 1
        blocks.append(Match(target_end + i - length, source_end + j - length, length))


def _unmatched_bounds(
    target: np.ndarray, source: np.ndarray, block: Match, next_block: Match
) -> tuple[int, int]:
    """Return the target range left unmatched after extending both blocks into their gap."""
    forward = _extend_forward(
        target[: next_block.target], source[: next_block.source], block
    )
    target_end, source_end = block.ends()
    backward = _extend_backward(
        target[target_end:], source[source_end:], Match(*_gap(block, next_block), 1)
    )
    return [block, *forward][-1].ends()[0], (
        target_end + backward[0].target if backward else next_block.target
    )


def _find_similar_segments(
    path: Sequence[Match], gap_edits: Sequence[int], min_words: int, min_identity: float
) -> Iterator[tuple[int, int, float]]:
    """Yield the first and last block index and identity of maximal segments meeting the thresholds.

    A segment that overlaps the previous one is trimmed to start at that segment's last block.
    """
    lengths = np.array([block.length for block in path])
    columns = np.cumsum(lengths + [0, *(max(_gap(*pair)) for pair in pairwise(path))])
    edits = np.cumsum([0, *gap_edits])
    # A segment meets min_identity if the edit budget at its end is at least that at its start.
    edit_budget = (1 - min_identity) * columns - edits
    suffix_max = np.maximum.accumulate(edit_budget[::-1])
    start_budget = edit_budget - (1 - min_identity) * lengths - 1e-9
    last_indices = len(path) - 1 - np.searchsorted(suffix_max, start_budget)
    prev_last = -1
    for first, last in enumerate(last_indices.tolist()):
        if last > prev_last and path[last].ends()[0] - path[first].target >= min_words:
            width = columns[last] - columns[first] + lengths[first]
            yield max(first, prev_last), last, float(
                1 - (edits[last] - edits[first]) / width
            )
            prev_last = last
