"""Flat NumPy views of Arrow columns, for vectorized processing of many texts per task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are processed in chunks of about this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18


class RaggedArray(NamedTuple):
    """Variable-length rows stored as a flat array plus offsets. Row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        bounds = self.bounds.tolist()
        return [self.values[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_bounds(values)[self.bounds])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(begins: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs that start wherever `begins` is true."""
    return np.append(np.flatnonzero(begins), len(begins))


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of a string or binary column. Nulls become empty rows."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
    """Yield `(row slice, chunk)` pairs of about `CHUNK_BYTES` each, in order and without splitting any text."""
    data, bounds = text_bytes(texts)
    chunk_bounds = run_bounds(change_mask(bounds[:-1] // CHUNK_BYTES)).tolist()
    for start, stop in zip(chunk_bounds, chunk_bounds[1:]):
        yield slice(start, stop), RaggedArray(
            data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
        )


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def matrix_from_arrow(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    flat = (
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    ).flatten()
    return flat.to_numpy().astype(np.float64).reshape(len(lists), width)
