"""Candidate pair pruning with folded fingerprints (Sandes, Teodoro and Melo, 2020).

Each fingerprint is XOR-folded to four words. Folding never increases Hamming distance, so a pair whose folds are too
far apart can be pruned, and full fingerprints are compared only for the few pairs that remain.
"""

import numpy as np

_NUM_FOLDS = 4


class FoldedFingerprints:
    """XOR-folded rows of a matrix of unsigned words, used to prune pairs with a Tanimoto score below `threshold`."""

    def __init__(self, words: np.ndarray, threshold: float):
        self._folds = [
            np.bitwise_xor.reduce(words[:, offset::_NUM_FOLDS], axis=1)
            for offset in range(_NUM_FOLDS)
        ]
        self._leeway = np.bitwise_count(words).sum(axis=1) * (
            (1 - threshold) / (1 + threshold) + 1e-9
        )

    def may_reach(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return a mask over row pairs that is false only where the score is guaranteed to be below the threshold."""
        folded_distance = np.zeros(len(left_indices), np.int16)
        for fold in self._folds:
            folded_distance += np.bitwise_count(
                fold[left_indices] ^ fold[right_indices]
            )
        return (
            folded_distance <= self._leeway[left_indices] + self._leeway[right_indices]
        )
