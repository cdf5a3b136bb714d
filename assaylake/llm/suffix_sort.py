"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), to a given depth."""

import numpy as np

from assaylake.llm.buffers import change_mask

# Prefix length for the initial buckets: the number of bytes that fit in one sort key.
_GRAM_BYTES = 8


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return, for each suffix of the byte array `data`, the 1-based start index of its bucket in the suffix array.

    Suffixes of at least `depth` bytes share a bucket if and only if their first `depth` bytes are equal.

    Suffixes are first bucketed by their leading q-gram. Buckets with multiple suffixes are then sorted by the pointers
    of the suffixes at later offsets, each of which represents a whole substring. The updated pointers are the sort keys
    for the next level. Each level refines all unresolved buckets in one sort, and singleton buckets are not revisited.
    """
    size = len(data)
    sorted_depth = min(_GRAM_BYTES, depth)
    padded = np.concatenate([data, np.zeros(_GRAM_BYTES, np.uint8)])
    keys = np.ndarray(size, ">u8", padded, strides=1).astype(np.uint64) >> np.uint64(
        8 * (_GRAM_BYTES - sorted_depth)
    )
    pointers = np.zeros(size + depth, np.uint64)
    pointers[:size] = 1
    unresolved = _split_buckets(pointers, np.arange(size), keys)

    pointer_bits = max(size, 1).bit_length()
    while sorted_depth < depth and len(unresolved):
        next_depth = min(depth, sorted_depth * (64 // pointer_bits))
        keys = pointers[unresolved]
        for offset in range(sorted_depth, next_depth, sorted_depth):
            keys = (
                keys << np.uint64(pointer_bits)
                | pointers[unresolved + min(offset, next_depth - sorted_depth)]
            )
        unresolved = _split_buckets(pointers, unresolved, keys)
        sorted_depth = next_depth
    return pointers[:size].view(np.int64)


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by `keys`, update `pointers` in place, and return the `suffixes` still in non-singleton buckets."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_start = change_mask(keys[order])
    old_pointers = pointers[suffixes]
    idx = np.arange(len(suffixes), dtype=np.uint64)
    new_start = np.maximum.accumulate(idx * is_start)
    old_start = np.maximum.accumulate(idx * change_mask(old_pointers))
    pointers[suffixes] = old_pointers + new_start - old_start
    return suffixes[~(is_start & np.append(is_start, True)[1:])]
