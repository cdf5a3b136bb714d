"""NumPy reference for all-pairs fingerprint similarity, and test catalogs with edge-case fingerprints."""

import random

import numpy as np

from tests.rows import make_compound


def filter_comparable(compounds: list[dict]) -> list[dict]:
    """Return compounds that have a valid 1024-bit fingerprint with at least one bit set, sorted by `zinc_id`."""
    valid = (
        c
        for c in compounds
        if c["ecfp"] and len(c["ecfp"]) == 1024 and {1} <= set(c["ecfp"]) <= {0, 1}
    )
    return sorted(valid, key=lambda c: c["zinc_id"])


def tanimoto_matrix(compounds: list[dict]) -> np.ndarray:
    fingerprints = np.array([c["ecfp"] for c in compounds])
    intersections = fingerprints @ fingerprints.T
    popcounts = fingerprints.sum(axis=1)
    return intersections / (popcounts[:, None] + popcounts - intersections)


def make_edge_case_catalog(seed: int = 0) -> list[dict]:
    """Build a catalog of analog series (from one to nearly all bits set), many duplicates, and invalid fingerprints."""
    rng = random.Random(seed)
    bit_sets = []
    for popcount in (1, 2, 3, 4, 5, 8, 14, 16, 28, 31, 33, 45, 60, 64, 130, 900):
        on_bits = set(rng.sample(range(1024 if popcount > 60 else 120), popcount))
        for _ in range(14):
            bit_sets.append(set(on_bits))
            for _ in range(rng.randint(0, 1 + popcount // 10)):
                on_bits ^= {
                    (
                        rng.choice(sorted(on_bits))
                        if len(on_bits) > 1 and rng.random() < 0.5
                        else rng.randrange(120)
                    )
                }
    bit_sets += [bit_sets[150]] * 100 + [set(), set(), None]
    rng.shuffle(bit_sets)
    statuses = ["for-sale", "for-sale", "withdrawn", "on-demand", None]
    catalog = [
        make_compound(
            f"Z{i:04d}", on_bits, smiles=f"s{i}", purchasable=rng.choice(statuses)
        )
        for i, on_bits in enumerate(bit_sets)
    ]
    return [
        *catalog,
        {"zinc_id": "short", "ecfp": [1.0]},
        {"zinc_id": "two", "ecfp": [2.0] * 1024},
    ]
