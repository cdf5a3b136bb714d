"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of a text gets a rolling hash, and the minimum of each window of consecutive hashes is selected, taking the
rightmost on ties. Two texts with a common substring of `gram + window - 1` characters share a full window, and
therefore a fingerprint hash, whose positions locate the match.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.buffers import (
    RaggedArray,
    lengths_to_bounds,
    change_mask,
    iter_text_chunks,
)
from assaylake.llm.hashing import SLAB_SIZE, RollingHash

DEFAULT_GRAM, DEFAULT_WINDOW = 12, 16

# Hashes are compared by their upper 44 bits. The lower bits of a comparison key encode the position in the slab.
_POSITION_BITS = 20
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class Selections(NamedTuple):
    """The k-grams selected by winnowing. Positions and window indices are relative to the start of each text."""

    text: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    first_window: np.ndarray
    stop_window: np.ndarray


class Winnower:
    """Vectorized winnowing over multiple texts. Create one instance per batch."""

    def __init__(self, gram: int, window: int):
        if min(gram, window) < 1 or gram + window > _POSITION_MASK - SLAB_SIZE:
            raise ValueError(
                f"gram and window must be positive and together at most {_POSITION_MASK - SLAB_SIZE}"
            )
        self.gram = gram
        self.window = window
        self.span = gram + window - 1
        self._hasher = RollingHash(overlap=self.span)
        self._from_the_right = _POSITION_MASK - np.arange(
            SLAB_SIZE + self.span, dtype=np.uint64
        )

    def select(self, texts: RaggedArray) -> Selections:
        """Return the selected k-grams in order, ignoring windows that cross a text boundary."""
        values, bounds = texts
        n_windows = len(values) - self.span + 1
        slabs = [
            self._select_in_slab(values, base)
            for base in range(0, n_windows, SLAB_SIZE)
        ]
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        start, position, hashes = map(np.concatenate, zip(empty, *slabs))
        is_new = change_mask(position)
        start, position, hashes = start[is_new], position[is_new], hashes[is_new]
        text_idx = np.searchsorted(bounds, position, "right") - 1
        offsets = bounds[text_idx]
        stop = np.minimum(
            np.append(start, n_windows)[1:], bounds[text_idx + 1] - self.span + 1
        )
        start = np.maximum(start, offsets)
        columns = text_idx, position - offsets, hashes, start - offsets, stop - offsets
        return Selections(*(column[start < stop] for column in columns))

    def select_one(self, values: np.ndarray) -> tuple[int, int]:
        """Return the position and hash of the rightmost minimum, for a text with a k-gram but no full window."""
        hashes = self._hasher.grams(values, self.gram)
        position = len(hashes) - 1 - int(np.argmin(hashes[::-1] >> _POSITION_BITS))
        return position, int(hashes[position])

    def _select_in_slab(
        self, values: np.ndarray, base: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = self._hasher.grams(
            values[base : base + SLAB_SIZE + self.span - 1], self.gram
        )
        keys = hashes & ~np.uint64(_POSITION_MASK)
        keys |= self._from_the_right[: len(keys)]
        scratch, width = np.empty_like(keys), 1
        while width < self.window:
            step = min(width, self.window - width)
            keys, scratch = (
                np.minimum(keys[:-step], keys[step:], out=scratch[: len(keys) - step]),
                keys,
            )
            width += step
        start = np.flatnonzero(change_mask(keys))
        position = (~keys[start] & np.uint64(_POSITION_MASK)).astype(np.int64)
        return start + base, position + base, hashes[position]


def fingerprint(
    text: Column | str, gram: int = DEFAULT_GRAM, window: int = DEFAULT_WINDOW
) -> Column:
    """Return a struct of the selected `hashes` and their `positions` (0-based code point offsets), in text order.

    With the defaults, common substrings of 27 or more characters are always detected, and those under 12 are ignored.
    A text shorter than one window selects from its available k-grams, and a text shorter than a k-gram is hashed as a
    whole. Null and empty texts have no hashes.
    """
    # Validate the parameters on the driver instead of failing in a task.
    Winnower(gram, window)

    # Spark runs a projection's scalar UDFs in one Python worker, but starts a separate worker for each iterator UDF.
    @F.arrow_udf("hashes array<bigint>, positions array<int>")
    def winnow(texts: pa.Array) -> pa.Array:
        winnower = Winnower(gram, window)
        return pa.concat_arrays(
            [
                _compute_fingerprints(texts[rows].to_pylist(), winnower)
                for rows, _ in iter_text_chunks(texts)
            ]
        )

    return winnow(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def _compute_fingerprints(texts: list[str], winnower: Winnower) -> pa.StructArray:
    lengths = np.array([len(text) for text in texts])
    selected = winnower.select(
        RaggedArray(_code_points("".join(texts)), lengths_to_bounds(lengths))
    )
    short_rows = np.flatnonzero((lengths > 0) & (lengths < winnower.span))
    insert_idx = np.searchsorted(selected.text, short_rows)
    fallbacks = np.array(
        [_select_single_gram(texts[row], winnower) for row in short_rows], np.uint64
    ).reshape(-1, 2)
    hashes = (
        np.insert(selected.hash, insert_idx, fallbacks[:, 1]) >> _POSITION_BITS
    ).astype(np.int64)
    positions = np.insert(selected.position, insert_idx, fallbacks[:, 0]).astype(
        np.int32
    )
    bounds = np.searchsorted(
        np.insert(selected.text, insert_idx, short_rows), np.arange(len(texts) + 1)
    )
    list_arrays = [
        RaggedArray(values, bounds).to_arrow() for values in (hashes, positions)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])


def _select_single_gram(text: str, winnower: Winnower) -> tuple[int, int]:
    if len(text) < winnower.gram:
        return 0, xxhash.xxh3_64_intdigest(text.encode())
    return winnower.select_one(_code_points(text))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def with_fingerprints(
    documents: DataFrame, gram: int = DEFAULT_GRAM, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from each row's full `text`. Requires no shuffle.

    Rows are processed independently: IDs and other columns may hold any value, and duplicate rows are preserved.
    """
    return documents.withColumn("fingerprint", fingerprint("text", gram, window))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hash sets. Two empty fingerprints score 1."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """For each hash in `left` that is also in `right`, return its position in `left` and first position in `right`."""

    @F.arrow_udf("array<struct<left: int, right: int>>")
    def match(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        matches = []
        for left_fp, right_fp in zip(left_batch.to_pylist(), right_batch.to_pylist()):
            first_pos = dict(
                zip(reversed(right_fp["hashes"]), reversed(right_fp["positions"]))
            )
            matches.append(
                [
                    (pos, first_pos[h])
                    for h, pos in zip(left_fp["hashes"], left_fp["positions"])
                    if h in first_pos
                ]
            )
        return pa.array(
            matches, pa.list_(pa.struct([("left", pa.int32()), ("right", pa.int32())]))
        )

    return match(left, right)
