"""Tokenize batches of text into arrays of word hashes for sliding-window operations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.arrays import (
    ODD_CONSTANT,
    expand_ranges,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_bounds,
    splitmix64_finalize,
)


class TokenizedBatch:
    """The words of a batch, split as in ``extract_words`` and indexed across all its texts.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and has the hash ``hashes[i]``. It belongs to the text
    ``rows[i]``, and text ``r`` holds the words from ``offsets[r]`` up to ``offsets[r + 1]``.
    """

    def __init__(self, texts: pa.Array, pattern: str):
        self.data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
        word_regex = re.compile(pattern)
        is_word_byte = bytes(
            bool(word_regex.fullmatch(chr(byte))) for byte in range(256)
        )
        in_word = np.frombuffer(self.data.tobytes().translate(is_word_byte), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.rows = offsets_to_row_indices(self.offsets)
        self.hashes = _hash_ranges(self.data, self.starts, self.ends)

    def codes(self) -> np.ndarray:
        """Return a 32-bit hash per word, enough to compare words that are already aligned."""
        return self.hashes.astype("<u4")

    def positions(self, words: np.ndarray) -> np.ndarray:
        """Convert batch-wide word indices to zero-based positions within their texts."""
        return words - self.offsets[self.rows[words]]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within one text."""
        text_starts = self.offsets[:-1]
        return expand_ranges(
            text_starts, np.maximum(self.offsets[1:] - size + 1, text_starts)
        )[0]


class Minimisers:
    """Selects the ``size``-word shingle with the smallest hash in each ``window_size``-word window.

    Identical windows select the same shingle regardless of position, and adjacent windows usually
    share one, so the density is about ``2 / (window_size - size + 2)`` (Roberts et al., 2004;
    Schleimer et al., 2003). Minimiser ``i`` starts at word ``starts[i]``, and the windows that
    selected it cover the words from ``left[i]`` up to ``right[i]``.

    Short words are frequent, so unrelated texts share sequences of them by chance. Shingles shorter
    than ``ample_bytes`` bytes therefore rank after all others, with the shortest last (based on
    Jain et al., 2020). Every window still selects a minimiser.
    """

    def __init__(
        self, words: TokenizedBatch, size: int, window_size: int, ample_bytes: int = 0
    ):
        hashes = hash_shingles(words.hashes, size)
        ranks = hashes >> 32
        if ample_bytes:
            byte_offsets = lengths_to_offsets(words.ends - words.starts)
            penalties = np.clip(
                ample_bytes - (byte_offsets[size:] - byte_offsets[:-size]), 0, 255
            )
            ranks = penalties.view(np.uint64) << 24 | ranks >> 8
        # Pack the position into the low 32 bits, which also breaks ties in favour of the leftmost.
        min_keys = ranks << 32 | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(window_size - size + 1):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        window_starts = words.window_starts(window_size)
        selected_starts = (min_keys[window_starts] & 0xFFFFFFFF).astype(np.int64)
        bounds = run_bounds(selected_starts)
        self.starts = selected_starts[bounds[:-1]]
        self.left = window_starts[bounds[:-1]]
        self.right = window_starts[bounds[1:] - 1] + window_size
        self.hashes = hashes[self.starts].view(np.int64)


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``size`` words, indexed by its first word."""
    hashes = word_hashes.astype(np.uint64, copy=False)
    for step in _doubling_steps(size):
        hashes = splitmix64_finalize(hashes[:-step] * ODD_CONSTANT + hashes[step:])
    return hashes


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``width`` by merging it with a shifted copy."""
    widths = [1 << power for power in range((width - 1).bit_length())]
    return [min(current_width, width - current_width) for current_width in widths]


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte ranges in 8-byte blocks. Most words fit in a single block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(
        block_indices: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        excess_bits = (np.maximum(start + 8 - end, 0) << 3).view(np.uint64)
        salt = (64 * block_indices + 1).view(np.uint64) + excess_bits
        return splitmix64_finalize((blocks[start] << excess_bits) + salt * ODD_CONSTANT)

    hashes = hash_blocks(np.zeros(1, np.int64), starts, ends)
    long_ranges = np.flatnonzero(ends - starts > 8)
    block_indices, offsets = expand_ranges(
        np.ones_like(long_ranges), (ends[long_ranges] - starts[long_ranges] + 7) // 8
    )
    range_ids = long_ranges[offsets_to_row_indices(offsets)]
    np.add.at(
        hashes,
        range_ids,
        hash_blocks(
            block_indices, starts[range_ids] + 8 * block_indices, ends[range_ids]
        ),
    )
    return hashes
