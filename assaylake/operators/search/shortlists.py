"""Task-local top-k selection, so each task emits only its best matches per query."""

import numpy as np
import pyarrow as pa

from assaylake.functions.arrays import to_matrix
from assaylake.operators.scaling.cells import pairs_by_key
from assaylake.operators.search.metrics import BitMetric, Metric, Pairs

# Number of elements per score matrix, sized to fit in the CPU cache.
MATRIX_CELLS = 1 << 17

# Minimum number of pairs at which scoring a bucket as a matrix is faster than scoring it pair by pair.
_MIN_MATRIX_CELLS = 1 << 13


class TopKBuffer:
    """Tracks the top `k[query]` distinct items per query, by index. Ties are broken by lowest item index."""

    def __init__(self, metric: Metric, k: np.ndarray):
        self.metric, self.k = metric, k
        self._bound = np.full(len(k), np.inf)
        self._parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._n_offered = 0

    def offer(
        self, query_idx: np.ndarray, item_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        candidates = np.flatnonzero(self.metric.cost(scores) <= self._bound[query_idx])
        self._parts.append(
            (query_idx[candidates], item_idx[candidates], scores[candidates])
        )
        self._n_offered += len(candidates)
        if self._n_offered > max(len(self._parts[0][0]), 2 * MATRIX_CELLS):
            self.best()

    def scan(
        self,
        query_values: pa.Array,
        item_values: pa.Array,
        query_idx: np.ndarray,
        item_idx: np.ndarray,
    ) -> None:
        """Score all query-item pairs and buffer the top-k candidates. `query_idx` and `item_idx` must be ascending."""
        for item_start in range(0, len(item_values), self.metric.SLAB_ITEMS):
            if item_start and 2 * self._n_offered > len(self._parts[0][0]):
                self.best()
            item_block = item_values.slice(item_start, self.metric.SLAB_ITEMS)
            scorer = self.metric.against(item_block)
            batch_size = max(1, MATRIX_CELLS // len(item_block))
            for start in range(0, len(query_values), batch_size):
                scores = scorer(query_values.slice(start, batch_size))
                batch_idx = query_idx[start : start + batch_size]
                rows, cols = _top_k_candidates(
                    self.metric.cost(scores), self.k[batch_idx], self._bound[batch_idx]
                )
                self.offer(
                    batch_idx[rows], item_idx[item_start + cols], scores[rows, cols]
                )

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compact the buffer to the current top-k matches and return their query indices, item indices and scores."""
        query_idx, item_idx, scores = map(np.concatenate, zip(*self._parts))
        costs = self.metric.cost(scores)
        order = np.lexsort((item_idx, costs, query_idx))
        order = order[
            (np.diff(query_idx[order], prepend=-1) != 0)
            | (np.diff(item_idx[order], prepend=-1) != 0)
        ]
        sorted_queries = query_idx[order]
        slots_left = (
            self.k[sorted_queries]
            - 1
            - (np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries))
        )
        kth_idx = order[slots_left == 0]
        top_idx = order[slots_left >= 0]
        self._bound[query_idx[kth_idx]] = costs[kth_idx]
        self._parts, self._n_offered = [
            (query_idx[top_idx], item_idx[top_idx], scores[top_idx])
        ], 0
        return self._parts[0]


class BucketTopKBuffer(TopKBuffer):
    """Top-k buffer for a cell's `(words, asks, answers)` rows, where `asks` marks queries and `answers` marks items."""

    def __init__(self, metric: BitMetric, k: np.ndarray, cell: pa.Table):
        super().__init__(metric, k)
        self.words = cell["words"].combine_chunks()
        self._matrix = to_matrix(self.words).view(np.uint64)
        self._asks = cell["asks"].to_numpy()
        self._answers = cell["answers"].to_numpy()

    def compare(self, rows: np.ndarray, buckets: np.ndarray) -> None:
        """Score and buffer the query-item pairs among `rows` that share a bucket. `rows` must be ascending."""
        _, codes, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
        is_query = self._asks[rows]
        is_item = self._answers[rows]
        is_large = (
            np.bincount(codes, is_query) * np.bincount(codes, is_item)
            >= _MIN_MATRIX_CELLS
        )
        order = np.argsort(codes, kind="stable")
        stops = np.cumsum(sizes)
        for stop, size in zip(stops[is_large], sizes[is_large]):
            members = rows[order[stop - size : stop]]
            query_idx = members[self._asks[members]]
            item_idx = members[self._answers[members]]
            self.scan(
                self.words.take(query_idx),
                self.words.take(item_idx),
                query_idx,
                item_idx,
            )
        for query_idx, item_idx in pairs_by_key(
            codes, is_query & ~is_large[codes], is_item
        ):
            self.offer_pairs(rows[query_idx], rows[item_idx])

    def offer_pairs(self, query_idx: np.ndarray, item_idx: np.ndarray) -> None:
        queries = self._matrix[query_idx]
        items = self._matrix[item_idx]
        popcounts = (
            np.bitwise_count(words).sum(axis=1, dtype=np.int32)
            for words in (queries & items, queries, items)
        )
        self.offer(query_idx, item_idx, self.metric.from_counts(*popcounts))


def _top_k_candidates(costs: np.ndarray, k: np.ndarray, bound: np.ndarray) -> Pairs:
    """Return the coordinates of a small superset of each row's `k` lowest costs that are within its `bound`."""
    if np.isfinite(bound).all():
        flat_idx = np.flatnonzero(costs <= bound.astype(costs.dtype)[:, None])
        if len(flat_idx) <= 2 * k.sum():
            return np.divmod(flat_idx, costs.shape[1])
    return _select_top_k(costs, k)


def _select_top_k(costs: np.ndarray, k: np.ndarray) -> Pairs:
    """Return the coordinates of each row's `k[row]` lowest costs, ignoring NaN. Ties are broken by lowest column."""
    k = np.minimum(k, costs.shape[1])
    max_k = int(k.max())
    lowest_costs = np.sort(np.partition(costs, max_k - 1, axis=1)[:, :max_k], axis=1)
    cutoff = np.nan_to_num(lowest_costs[np.arange(len(k)), k - 1], nan=np.inf)
    rows, cols = np.divmod(np.flatnonzero(costs <= cutoff[:, None]), costs.shape[1])
    # The rows are already sorted, so this only reorders columns within each row.
    cols = cols[np.lexsort((costs[rows, cols], rows))]
    within_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k[rows]
    return rows[within_k], cols[within_k]
