"""Gap (delta) encoding of bit rows, to compress fingerprints that are shuffled several times.

Each set bit is stored as one byte holding its distance from the previous set bit, and a zero byte skips 255 positions.
Rows too dense to benefit are stored as plain bitmaps, which the decoder identifies by their length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_GAP = 255


def encode_gaps(bit_matrix: np.ndarray) -> pa.Array:
    """Encode each row of a boolean matrix as a byte string. The row width must be a multiple of 8."""
    n_rows, n_bits = bit_matrix.shape
    flat_indices = np.flatnonzero(bit_matrix)
    row_indices, positions = np.divmod(flat_indices, n_bits)
    n_skips, remainders = np.divmod(
        np.minimum(np.diff(flat_indices, prepend=-1) - 1, positions), _MAX_GAP
    )
    offsets = np.append(0, np.cumsum(n_skips + 1))
    gaps = np.zeros(offsets[-1], np.uint8)
    gaps[offsets[1:] - 1] = remainders + 1
    sparse = _to_binary_array(
        gaps, offsets[np.searchsorted(row_indices, np.arange(n_rows + 1))]
    )
    dense = _to_binary_array(
        np.packbits(bit_matrix), np.arange(n_rows + 1) * (n_bits // 8)
    )
    return pc.if_else(pc.less(pc.binary_length(sparse), n_bits // 8), sparse, dense)


def decode_gaps(encoded: pa.Array, n_bits: int) -> np.ndarray:
    """Decode the output of `encode_gaps` back into a boolean matrix."""
    encoded = encoded.cast(pa.large_binary())
    _, offsets, data = encoded.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        encoded.offset : encoded.offset + len(encoded) + 1
    ]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    bit_matrix = np.zeros((len(encoded), n_bits), bool)
    is_dense_row = lengths == n_bits // 8
    is_dense_byte = np.repeat(is_dense_row, lengths)
    bit_matrix[is_dense_row] = np.unpackbits(data[is_dense_byte]).reshape(-1, n_bits)

    gaps = data[~is_dense_byte]
    lengths = lengths * ~is_dense_row
    cumulative_gaps = np.append(
        0, np.cumsum(np.where(gaps, gaps, _MAX_GAP), dtype=np.int64)
    )
    row_bases = (
        np.arange(len(encoded)) * n_bits
        - 1
        - cumulative_gaps[lengths.cumsum() - lengths]
    )
    bit_matrix.ravel()[
        (cumulative_gaps[1:] + np.repeat(row_bases, lengths))[gaps > 0]
    ] = True
    return bit_matrix


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
