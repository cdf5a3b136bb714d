"""Word tokenization and shingling. A word is a maximal run of characters other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.llm.buffers import (
    RaggedArray,
    lengths_to_bounds,
    change_mask,
    concat_ranges,
    iter_text_chunks,
)
from assaylake.llm.hashing import RollingHash, mix64


class WordSpans(NamedTuple):
    """The byte ranges of the words in a chunk of texts. Text `i` has the words from `bounds[i]` to `bounds[i + 1]`."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def find_words(texts: RaggedArray) -> WordSpans:
    in_word = (texts.values != 32) & (texts.values - np.uint8(9) > 4)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.bounds),
    )


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(find_words(chunk).bounds)
                    for _, chunk in iter_text_chunks(texts)
                ]
            )
        )

    return count_words(text)


def word_hashes(
    texts: RaggedArray, words: WordSpans, hasher: RollingHash
) -> RaggedArray:
    """Return the 64-bit hashes of each text's words, after lowercasing ASCII letters."""
    lowercased = texts.values | (
        (texts.values - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)
    )
    return RaggedArray(
        hasher.spans(lowercased, np.column_stack([words.starts, words.stops]).ravel()),
        words.bounds,
    )


def distinct_shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Return the sorted, deduplicated hashes of each text's `size`-word shingles.

    A text with fewer than `size` words produces one shingle, and a text with no words produces none.
    """
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    # Zero-pad between texts so that a short text still fills one shingle.
    offsets = words.bounds[:-1] + np.arange(len(counts)) * size
    padded = np.zeros(len(words.values) + (len(counts) + 1) * size, np.uint64)
    padded[concat_ranges(offsets, words.lengths)] = words.values
    factors = mix64(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    combined = sum(padded[i : i - size] * factor for i, factor in enumerate(factors))
    shingles = RaggedArray(
        mix64(combined[concat_ranges(offsets, counts)]), lengths_to_bounds(counts)
    )
    for row in shingles.rows():
        row.sort()
    is_first = change_mask(shingles.values)
    is_first[shingles.bounds[:-1][counts > 0]] = True
    return RaggedArray(
        shingles.values[is_first], lengths_to_bounds(is_first)[shingles.bounds]
    )


def shingle_sets(texts: pa.Array, size: int, hasher: RollingHash) -> list[np.ndarray]:
    """Compute `distinct_shingles` for a column of texts, returning one array per text."""
    chunks = (
        word_hashes(chunk, find_words(chunk), hasher)
        for _, chunk in iter_text_chunks(texts)
    )
    return [row for words in chunks for row in distinct_shingles(words, size).rows()]
