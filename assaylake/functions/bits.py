"""Conversions between the three bit fingerprint representations, and fingerprint similarity metrics.

* A *vector* is an `array<float>` of zeros and ones, the storage format used by catalogs.
* A *bitstring* is a string of `0` and `1` with element 0 leftmost, the exchange format used by tools.
* *Words* are a packed `array<bigint>` with element 0 in the most significant bit of the first word. They take 1/32 of
  the space of a vector and are the only representation that is shuffled or compared.

Each expression is defined once as a SQL string over a column name. The SQL function of the same name uses that string
too, so the two stay consistent. The metrics unroll their loop over words because lambdas do not support codegen.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType

from assaylake.functions.arrays import (
    flatten_values,
    from_matrix,
    pack_rows,
    unpack_rows,
)

N_BITS = 1024
WORD_BITS = 64


def n_words(n_bits: int) -> int:
    if n_bits < 1 or n_bits % WORD_BITS:
        raise ValueError(
            f"a packed fingerprint's width must be a positive multiple of {WORD_BITS}, got {n_bits}"
        )
    return n_bits // WORD_BITS


def is_bitstring_sql(text: str, n_bits: int = N_BITS) -> str:
    return rf"coalesce(rlike({text}, r'\A[01]{{{n_bits}}}\z'), false)"


def is_bit_vector_sql(vector: str, n_bits: int = N_BITS) -> str:
    non_binary_values = f"array_remove(array_remove({vector}, 0F), 1F)"
    return f"coalesce(array_size({vector}) = {n_bits} AND array_size({non_binary_values}) = 0, false)"


def to_bitstring_sql(vector: str, n_bits: int = N_BITS) -> str:
    digits = f"cast(cast({vector} AS array<int>) AS array<string>)"
    return f"CASE WHEN {is_bit_vector_sql(vector, n_bits)} THEN array_join({digits}, '') END"


def from_bitstring_sql(text: str, n_bits: int = N_BITS) -> str:
    values = f"cast(cast(split({text}, '') AS array<int>) AS array<float>)"
    return f"CASE WHEN {is_bitstring_sql(text, n_bits)} THEN {values} END"


def bitstring_to_words_sql(text: str, n_bits: int = N_BITS) -> str:
    n_words(n_bits)
    words = f"transform(regexp_extract_all({text}, '.{{{WORD_BITS}}}', 0), piece -> bigint(conv(piece, 2, -10)))"
    return f"CASE WHEN {is_bitstring_sql(text, n_bits)} THEN {words} END"


def words_to_vector_sql(words: str, n_bits: int = N_BITS) -> str:
    """Build SQL that unpacks words with a per-byte lookup table, so wide vectors never pass through Python."""
    lookup_table = ",".join(f"[{','.join(f'{byte:08b}')}]" for byte in range(256))
    byte = f"int(shiftright({words}[shiftright(_bit, 6)], 56 - (_bit & 63)) & 255)"
    bit_offsets = f"sequence(0, {n_words(n_bits) * WORD_BITS - 8}, 8)"
    return f"flatten(transform({bit_offsets}, _bit -> from_json('[{lookup_table}]', 'array<array<float>>')[{byte}]))"


def _popcount_sql(word_template: str, n_bits: int) -> str:
    """Build SQL that sums the set bits of `word_template` over all words, substituting the word index for `{i}`."""
    return (
        "("
        + " + ".join(
            f"bit_count({word_template.format(i=i)})" for i in range(n_words(n_bits))
        )
        + ")"
    )


def _bitwise_popcount_sql(left: str, operator: str, right: str, n_bits: int) -> str:
    return _popcount_sql(f"{left}[{{i}}] {operator} {right}[{{i}}]", n_bits)


def hamming_sql(left: str, right: str, n_bits: int = N_BITS) -> str:
    return _bitwise_popcount_sql(left, "^", right, n_bits)


def tanimoto_sql(left: str, right: str, n_bits: int = N_BITS) -> str:
    return f"{_bitwise_popcount_sql(left, '&', right, n_bits)} / greatest({_bitwise_popcount_sql(left, '|', right, n_bits)}, 1)"


def cosine_sql(left: str, right: str, n_bits: int = N_BITS) -> str:
    product = f"{_popcount_sql(left + '[{i}]', n_bits)} * {_popcount_sql(right + '[{i}]', n_bits)}"
    return f"{_bitwise_popcount_sql(left, '&', right, n_bits)} / sqrt(greatest({product}, 1))"


def is_bitstring(text: str, n_bits: int = N_BITS) -> Column:
    """Check that the string has exactly `n_bits` characters, each an ASCII 0 or 1. Never returns null."""
    return F.expr(is_bitstring_sql(text, n_bits))


def bitstring_error(text: str, n_bits: int = N_BITS) -> Column:
    """Return the error message for an invalid bitstring, or null if the input is valid or null."""
    message_prefix = F.lit(f"Invalid bitstring: expected {n_bits} chars of 0/1, got ")
    return F.when(
        ~is_bitstring(text, n_bits),
        F.concat(message_prefix, F.length(text), F.lit(" chars")),
    )


def is_bit_vector(vector: str, n_bits: int = N_BITS) -> Column:
    """Check that the vector has exactly `n_bits` values, each 0 or 1. Never returns null."""
    return F.expr(is_bit_vector_sql(vector, n_bits))


def to_bitstring(vector: str, n_bits: int = N_BITS) -> Column:
    """Convert a bit vector to a bitstring, returning null for invalid input."""
    return F.expr(to_bitstring_sql(vector, n_bits))


def from_bitstring(text: str, n_bits: int = N_BITS) -> Column:
    """Convert a bitstring to a bit vector, returning null for invalid input."""
    return F.expr(from_bitstring_sql(text, n_bits))


def bitstring_to_words(text: str, n_bits: int = N_BITS) -> Column:
    """Pack a bitstring into words, returning null for invalid input."""
    return F.expr(bitstring_to_words_sql(text, n_bits))


def words_to_bitstring(words: str, n_bits: int = N_BITS) -> Column:
    padded_words = ", ".join(
        f"lpad(bin({words}[{i}]), {WORD_BITS}, '0')" for i in range(n_words(n_bits))
    )
    return F.expr(f"concat({padded_words})")


def vector_to_words(vector: str, n_bits: int = N_BITS) -> Column:
    """Pack a bit vector into words, returning null for invalid input.

    This runs on every catalog scan, so it uses an Arrow UDF: one NumPy call per batch is several times faster than
    1,024 expression evaluations per row.
    """
    n_words(n_bits)

    def pack(vectors: pa.Array) -> pa.Array:
        valid_mask = pc.list_value_length(vectors).fill_null(0).to_numpy() == n_bits
        values = flatten_values(
            vectors if valid_mask.all() else vectors.filter(valid_mask)
        ).reshape(-1, n_bits)
        bit_matrix = values == 1
        is_binary = (bit_matrix | (values == 0)).all(axis=1)
        valid_mask[valid_mask] = is_binary
        return from_matrix(pack_rows(bit_matrix)[is_binary], valid_mask)

    # Marked non-deterministic only to stop a filter on the result from evaluating the UDF twice.
    return F.arrow_udf(pack, ArrayType(LongType())).asNondeterministic()(vector)


def words_to_vector(words: str, n_bits: int = N_BITS) -> Column:
    """Unpack words into a bit vector."""
    return F.expr(words_to_vector_sql(words, n_bits))


def set_bit_positions(
    words: str, n_bits: int = N_BITS, order: np.ndarray | None = None
) -> Column:
    """Return the sorted positions of set bits in non-null words. With `order`, bit `order[i]` maps to position `i`."""
    word_count = n_words(n_bits)

    def find_positions(packed: pa.Array) -> pa.Array:
        bit_matrix = unpack_rows(flatten_values(packed).reshape(-1, word_count)).view(
            bool
        )
        bit_matrix = bit_matrix if order is None else bit_matrix.take(order, axis=1)
        offsets = np.concatenate([[0], bit_matrix.sum(axis=1).cumsum()])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            (np.flatnonzero(bit_matrix) % n_bits).astype(np.int32),
        )

    return F.arrow_udf(find_positions, ArrayType(IntegerType()))(words)


def vector_popcount(vector: str) -> Column:
    """Count the values equal to 1. The vector does not have to be a valid bit vector."""
    return F.expr(f"array_size({vector}) - array_size(array_remove({vector}, 1F))")


def bitstring_popcount(text: str) -> Column:
    return F.expr(f"length({text}) - length(replace({text}, '1'))")


def popcount(words: str, n_bits: int = N_BITS) -> Column:
    return F.expr(_popcount_sql(words + "[{i}]", n_bits))


def hamming(left: str, right: str, n_bits: int = N_BITS) -> Column:
    """Return the Hamming distance (number of differing bits), which equals the squared Euclidean distance."""
    return F.expr(hamming_sql(left, right, n_bits))


def tanimoto(left: str, right: str, n_bits: int = N_BITS) -> Column:
    """Return the Tanimoto similarity (intersection over union of set bits), or 0 if no bits are set."""
    return F.expr(tanimoto_sql(left, right, n_bits))


def cosine(left: str, right: str, n_bits: int = N_BITS) -> Column:
    """Return the cosine similarity of two packed fingerprints, or 0 if either has no set bits."""
    return F.expr(cosine_sql(left, right, n_bits))
