"""Sort keys from shifted Hilbert curves over random projections of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 60


def compute_hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must be below ``2 ** bits``.

    This is a vectorised version of Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level) & 1 == 1
            swap_bits = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(should_reflect, low_mask, swap_bits)

    # The interleaved bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


@dataclass(frozen=True)
class Curve:
    """A projection matrix, and the corner and side length of the curve's bounding cube."""

    projection: np.ndarray
    corner: np.ndarray
    side: float

    @classmethod
    def fit(cls, sample: np.ndarray, num_axes: int, rng: np.random.Generator) -> Curve:
        """Fit a randomly shifted bounding cube twice as wide as the projected sample.

        Neighbours split by one curve's major cell boundaries then stay close on most other curves.
        """
        projection, _ = np.linalg.qr(rng.standard_normal((sample.shape[1], num_axes)))
        projected = sample @ projection
        width = float(np.ptp(projected, axis=0).max()) or 1.0
        shift = rng.random(projection.shape[1]) * width
        return cls(projection, projected.min(axis=0) - shift, 2 * width)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's Hilbert key, clipping out-of-bounds points to the bounding cube."""
        bits = _KEY_BITS // max(self.projection.shape[1], 2)
        coords = (points @ self.projection - self.corner) / self.side * 2**bits
        return compute_hilbert_keys(np.clip(coords, 0, 2**bits - 1), bits)
