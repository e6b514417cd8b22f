"""Order vectors along multiple Hilbert curves, each with its own projection and shift."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

KEY_BITS = 63


class Curves(NamedTuple):
    """Hilbert curves, where curve ``c`` uses coordinates ``(vector - centre) @ projections[c]``."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        coordinates = (vectors - self.centre) @ self.projections[curve]
        # Approximate the normal CDF so that points are spread roughly evenly across cells.
        uniform = (np.tanh(0.85 * coordinates) + 1) / 2
        bits = min(KEY_BITS // coordinates.shape[1], 31)
        cells = (uniform + self.shifts[curve]) / 2 * (1 << bits)
        return hilbert_keys(cells.astype(np.int64), bits)


def fit_curves(
    sample: np.ndarray, num_curves: int, dimensions: int, seed: int = 0
) -> Curves:
    """Build curves from random projections scaled by the sample's standard deviation.

    The data span half of each axis of a curve's cube. Each curve uses a different shift, so
    neighbours split by a cell boundary on one curve share a cell on another (Liao et al., 2001).
    """
    rng = np.random.default_rng(seed)
    input_dim = sample.shape[1]
    axes = np.linalg.qr(
        rng.normal(size=(num_curves, input_dim, min(dimensions, input_dim)))
    )[0]
    std = (sample @ axes).std(axis=1, keepdims=True)
    shifts = (np.arange(num_curves) + 0.5) / num_curves
    return Curves(sample.mean(axis=0), axes / np.maximum(std, 1e-9), shifts)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code, so each output bit is their running parity.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
