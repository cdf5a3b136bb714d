"""Randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

# Number of grid axes and bits per axis, chosen so that a key fits in a signed 64-bit integer.
_AXES = 10
_BITS = 6

# Maximum shift, as a fraction of the grid's side length.
_SHIFT = 0.25


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = np.array(coords.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= swap_bits | low_mask * level_bit
            axis ^= swap_bits
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves over one vector space, each with its own projection and grid shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Draw random orthogonal axes, scaled by the sample's median absolute deviation for robustness to outliers."""
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        dim = sample.shape[1]
        projections = np.linalg.qr(rng.normal(size=(n_curves, dim, min(_AXES, dim)))).Q
        scale = np.median(
            np.abs((sample - centre) @ projections), axis=1, keepdims=True
        )
        shifts = rng.uniform(0, _SHIFT, (n_curves, projections.shape[2]))
        return cls(centre, projections / np.where(scale > 0, scale, 1), shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        keys = []
        for projection, shift in zip(self.projections, self.shifts):
            # The arctangent spreads most vectors evenly and keeps outliers inside the grid.
            normalized = 0.5 + np.arctan((vectors - self.centre) @ projection) / np.pi
            keys.append(
                hilbert_keys((normalized * (1 - _SHIFT) + shift) * 2**_BITS, _BITS)
            )
        return np.column_stack(keys)
