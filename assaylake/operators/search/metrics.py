"""NumPy kernels that score a bounded block of queries against a bounded block of items.

A metric reads the `query` column of the query block and the `item` column of the item block.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaylake.functions.arrays import to_matrix
from assaylake.functions.bits import N_BITS

# Maps a block of queries to a score matrix of shape (n_queries, n_items). NaN marks a pair that cannot match.
Scorer = Callable[[pa.Array], np.ndarray]

# Coordinates in a score matrix, as (query indices, item indices).
Pairs = tuple[np.ndarray, np.ndarray]

# Scores equal to this many decimals are tied, so floating-point summation order cannot affect the ranking.
TIE_DECIMALS = 9

# Minimum item and query counts at which it is faster to index the items by bit and look up only a query's set bits.
_LEAST_LISTED_ITEMS, _LEAST_LISTED_QUERIES = 256, 64


class Metric(ABC):
    """Base class for similarity and distance metrics between queries and items."""

    # Preferred number of items to preprocess and score per block.
    SLAB_ITEMS = 8_192

    @abstractmethod
    def against(self, items: pa.Array) -> Scorer:
        """Preprocess a block of items and return a scorer that can be reused across query blocks."""

    def cost(self, scores: np.ndarray) -> np.ndarray:
        """Convert scores to ranking costs, where lower is better."""
        return -np.round(scores, TIE_DECIMALS)

    def refine(
        self, queries: pa.Array, items: pa.Array, pairs: Pairs, scores: np.ndarray
    ) -> np.ndarray:
        """Return the final scores for the selected `pairs`."""
        return scores

    def query_bytes(self) -> int | None:
        """Return the size of a query in bytes, or None if it is not fixed."""
        return None


@dataclass(frozen=True)
class BitMetric(Metric):
    """Scores packed fingerprints from the popcounts of the intersection, the query and the item."""

    n_bits: int = N_BITS

    @abstractmethod
    def from_counts(
        self, overlap: np.ndarray, query_popcount: np.ndarray, item_popcount: np.ndarray
    ) -> np.ndarray:
        """Compute the score matrix from the popcounts."""

    def against(self, items: pa.Array) -> Scorer:
        item_words = np.ascontiguousarray(to_matrix(items).T).view(np.uint64)
        item_popcount = np.bitwise_count(item_words).sum(axis=0, dtype=np.int32)
        n_scored = 0

        @cache
        def get_bit_index() -> np.ndarray:
            octets = np.ascontiguousarray(to_matrix(items).view(np.uint8).T)
            return (
                np.stack([octets & (128 >> bit) != 0 for bit in range(8)], 1)
                .view(np.uint8)
                .reshape(-1, len(items))
            )

        def score(queries: pa.Array) -> np.ndarray:
            nonlocal n_scored
            n_scored += len(queries)
            query_words = to_matrix(queries).view(np.uint64)
            query_popcount = np.bitwise_count(query_words).sum(axis=1, dtype=np.int32)
            overlap = np.zeros((len(query_words), len(items)), np.int32)
            use_index = (
                len(items) >= _LEAST_LISTED_ITEMS and n_scored >= _LEAST_LISTED_QUERIES
            )
            if use_index and query_popcount.max() <= np.iinfo(np.uint8).max:
                for row, set_bits in enumerate(
                    np.unpackbits(query_words.view(np.uint8), axis=1).view(bool)
                ):
                    overlap[row] = get_bit_index()[set_bits].sum(axis=0, dtype=np.uint8)
            else:
                for query_word, item_word in zip(
                    query_words.T, item_words, strict=True
                ):
                    overlap += np.bitwise_count(query_word[:, None] & item_word)
            return self.from_counts(overlap, query_popcount[:, None], item_popcount)

        return score

    def query_bytes(self) -> int:
        return self.n_bits // 8


@dataclass(frozen=True)
class Hamming(BitMetric):
    def from_counts(
        self, overlap: np.ndarray, query_popcount: np.ndarray, item_popcount: np.ndarray
    ) -> np.ndarray:
        return query_popcount + item_popcount - overlap - overlap

    def cost(self, scores: np.ndarray) -> np.ndarray:
        return scores


@dataclass(frozen=True)
class Tanimoto(BitMetric):
    """Tanimoto similarity. Pairs scoring below `at_least` do not match."""

    at_least: float = 0.0

    def from_counts(
        self, overlap: np.ndarray, query_popcount: np.ndarray, item_popcount: np.ndarray
    ) -> np.ndarray:
        scores = overlap / np.maximum(query_popcount + item_popcount - overlap, 1)
        return np.where(scores >= self.at_least, scores, np.nan)


@dataclass(frozen=True)
class BitCosine(BitMetric):
    def from_counts(
        self, overlap: np.ndarray, query_popcount: np.ndarray, item_popcount: np.ndarray
    ) -> np.ndarray:
        return overlap / np.sqrt(np.maximum(query_popcount * item_popcount, 1))


class SquaredDistance(Metric):
    """Squared Euclidean distance between finite float vectors of equal length."""

    SLAB_ITEMS = 1_024

    def against(self, items: pa.Array) -> Scorer:
        # Mean-centring keeps the expansion below numerically stable for vectors far from the origin.
        mean = to_matrix(items).mean(axis=0, dtype=np.float64)
        item_matrix = to_matrix(items) - mean
        terms = np.column_stack(
            [
                -2 * item_matrix,
                np.square(item_matrix).sum(axis=1),
                np.ones(len(item_matrix)),
            ]
        )

        def score(queries: pa.Array) -> np.ndarray:
            query_matrix = to_matrix(queries) - mean
            return (
                np.column_stack(
                    [
                        query_matrix,
                        np.ones(len(query_matrix)),
                        np.square(query_matrix).sum(axis=1),
                    ]
                )
                @ terms.T
            )

        return score

    def cost(self, scores: np.ndarray) -> np.ndarray:
        return scores

    def refine(
        self, queries: pa.Array, items: pa.Array, pairs: Pairs, scores: np.ndarray
    ) -> np.ndarray:
        return np.square(
            to_matrix(queries)[pairs[0]].astype(np.float64) - to_matrix(items)[pairs[1]]
        ).sum(axis=1)


class Cosine(Metric):
    """Cosine similarity of float vectors. Null, zero or length-mismatched vectors score `UNDEFINED` and rank last."""

    UNDEFINED = -2.0

    def against(self, items: pa.Array) -> Scorer:
        item_groups = self._unit_vectors(items)

        def score(queries: pa.Array) -> np.ndarray:
            scores = np.full((len(queries), len(items)), self.UNDEFINED)
            for length, (rows, query_matrix) in self._unit_vectors(queries).items():
                if length in item_groups:
                    cols, item_matrix = item_groups[length]
                    scores[np.ix_(rows, cols)] = query_matrix @ item_matrix.T
            return scores

        return score

    @staticmethod
    def _unit_vectors(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Return the indices and L2-normalized values of the finite, non-zero vectors, grouped by dimension."""
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        groups = {}
        for length in np.unique(lengths[lengths > 0]):
            indices = np.flatnonzero(lengths == length)
            matrix = to_matrix(vectors.take(indices)).astype(np.float64)
            norms = np.linalg.norm(matrix, axis=1)
            is_valid = np.isfinite(norms) & (norms > 0)
            groups[length] = indices[is_valid], matrix[is_valid] / norms[is_valid, None]
        return groups


class TermProduct(Metric):
    """Dot product between lists of `(term, weight)` with positive weights. Pairs that share no term do not match.

    The most frequent terms would dominate the posting lists, so they are scored with a dense matrix product instead.
    """

    N_DENSE_TERMS = 128

    def against(self, items: pa.Array) -> Scorer:
        encoded = pc.list_flatten(items).field("term").dictionary_encode()
        by_frequency = np.argsort(
            -np.bincount(encoded.indices.to_numpy()), kind="stable"
        )
        vocab = {
            term: code
            for code, term in enumerate(
                encoded.dictionary.take(by_frequency).to_pylist()
            )
        }
        item_matrix, item_idx, codes, weights = self._split(
            items, np.argsort(by_frequency)[encoded.indices.to_numpy()]
        )
        posting_order = np.argsort(codes, kind="stable")
        item_idx, weights = item_idx[posting_order], weights[posting_order]
        n_postings = np.bincount(codes, minlength=len(vocab) + 1)
        offsets = np.cumsum(n_postings) - n_postings

        def score(queries: pa.Array) -> np.ndarray:
            query_codes = [
                vocab.get(term, len(vocab))
                for term in pc.list_flatten(queries).field("term").to_pylist()
            ]
            query_matrix, query_idx, sparse_codes, query_weights = self._split(
                queries, np.array(query_codes, np.int64)
            )
            sizes = n_postings[sparse_codes]
            posting_idx = np.arange(sizes.sum()) + np.repeat(
                offsets[sparse_codes] - np.cumsum(sizes) + sizes, sizes
            )
            flat_idx = np.repeat(query_idx * len(items), sizes) + item_idx[posting_idx]
            products = np.repeat(query_weights, sizes) * weights[posting_idx]
            scores = query_matrix @ item_matrix.T
            scores += np.bincount(flat_idx, products, scores.size).reshape(scores.shape)
            return np.where(scores > 0, scores, np.nan)

        return score

    def _split(self, term_lists: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split entries into a weight matrix for the dense terms and (row, code, weight) arrays for the sparse ones."""
        rows = pc.list_parent_indices(term_lists).to_numpy()
        weights = pc.list_flatten(term_lists).field("weight").to_numpy()
        is_dense = codes < self.N_DENSE_TERMS
        matrix = np.zeros((len(term_lists), self.N_DENSE_TERMS))
        matrix[rows[is_dense], codes[is_dense]] = weights[is_dense]
        return matrix, rows[~is_dense], codes[~is_dense], weights[~is_dense]


@dataclass(frozen=True)
class AsOf(Metric):
    """Point-in-time metric: query `(value, at)` matches item `(value, since, until)` only if `since <= at < until`."""

    inner: Metric

    def against(self, items: pa.Array) -> Scorer:
        score_values = self.inner.against(items.field("value"))
        valid_from = items.field("since").to_numpy()
        valid_to = items.field("until").to_numpy()

        def score(queries: pa.Array) -> np.ndarray:
            as_of = queries.field("at").to_numpy()[:, None]
            return np.where(
                (valid_from <= as_of) & (as_of < valid_to),
                score_values(queries.field("value")),
                np.nan,
            )

        return score

    def cost(self, scores: np.ndarray) -> np.ndarray:
        return self.inner.cost(scores)
