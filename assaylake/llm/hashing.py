"""Vectorized polynomial substring hashing, using differences of prefix sums modulo 2**64."""

import numpy as np

# Long arrays are hashed in slabs of this many values so that memory use does not grow with text length.
SLAB_SIZE = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class RollingHash:
    """Rolling hash with precomputed power tables. Create one per task. Slabs may overlap by `overlap` values."""

    def __init__(self, overlap: int = 0):
        self._powers = _powers(_BASE, SLAB_SIZE + overlap) * np.uint64(
            _MIX_MULTIPLIERS[0]
        )
        self._inverses = _powers(_BASE_INVERSE, SLAB_SIZE + overlap)

    def grams(self, slab: np.ndarray, length: int) -> np.ndarray:
        """Hash every n-gram of `length` values in one slab."""
        sums = self._prefix_sums(slab)
        hashes = sums[length:] - sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        return hashes

    def spans(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Hash spans of any length. `bounds` holds alternating start and stop offsets in ascending order."""
        sums, inverses = np.empty((2, len(bounds)), np.uint64)
        carry = 0
        for start in range(0, len(values) + 1, SLAB_SIZE):
            bounds_slice = slice(*np.searchsorted(bounds, [start, start + SLAB_SIZE]))
            slab_sums = self._prefix_sums(values[start : start + SLAB_SIZE])
            offsets = bounds[bounds_slice] - start
            scale = pow(_BASE, start, 1 << 64)
            sums[bounds_slice] = slab_sums[offsets] * np.uint64(scale) + np.uint64(
                carry
            )
            inverses[bounds_slice] = self._inverses[offsets] * np.uint64(
                pow(_BASE_INVERSE, start, 1 << 64)
            )
            carry = (carry + int(slab_sums[-1]) * scale) % (1 << 64)
        lengths = (bounds[1::2] - bounds[::2]).astype(np.uint64)
        return mix64((sums[1::2] - sums[::2]) * inverses[::2] + lengths)

    def _prefix_sums(self, slab: np.ndarray) -> np.ndarray:
        sums = np.empty(len(slab) + 1, np.uint64)
        sums[0] = 0
        np.multiply(slab, self._powers[: len(slab)], out=sums[1:])
        return np.cumsum(sums, out=sums)
