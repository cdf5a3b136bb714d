"""Conversions between Arrow list arrays and NumPy matrices, for kernels that run on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_values(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list array into a 1-D NumPy array. Null floats become NaN."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    values = flatten_values(list_array)
    return values.reshape(len(list_array), len(values) // len(list_array))


def from_matrix(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to a list array. With `valid_mask`, rows fill its true positions and the rest are null."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), dtype=bool)
    offsets = np.concatenate([[0], np.cumsum(valid_mask) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))


def pack_rows(bit_matrix: np.ndarray) -> np.ndarray:
    """Pack each row of booleans into 64-bit words, most significant bit first."""
    return np.packbits(bit_matrix, axis=1).view(">i8").astype(np.int64)


def unpack_rows(words: np.ndarray) -> np.ndarray:
    """Unpack each row of 64-bit words into zeros and ones."""
    return np.unpackbits(words.astype(">i8").view(np.uint8), axis=1)
