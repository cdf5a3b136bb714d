"""Exact similarity self-join on fingerprints, returning every pair whose Tanimoto similarity meets a threshold.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007) with adaptive prefix lengths (Wang, Li and Feng, 2012). Each
fingerprint's set bits are sorted by ascending frequency. A similar fingerprint can lack only a few of them (the
*slack*), so the first shared bit falls in the prefix of both, and only fingerprints in that bit's bucket need to be
compared. Fingerprints are shuffled to these buckets once, at about one byte per set bit. Within a task, each bucket is
partitioned by popcount, and large buckets are split recursively on the next shared bit while that reduces work. Tasks
emit only matching pairs, with no false negatives.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import bits
from assaylake.functions.arrays import flatten_values, pack_rows, unpack_rows
from assaylake.functions.gaps import decode_gaps, encode_gaps
from assaylake.operators.scaling.cells import copies, in_cells, pairs_by_key
from assaylake.operators.search.folds import FoldedFingerprints

# Approximate cost of splitting a bucket, in comparisons per member.
_SPLIT_COST = 16

# Number of entries a task processes per batch, and the maximum number that splitting one bucket may produce.
_ENTRIES_AT_ONCE, _MOST_ENTRIES = 1 << 17, 1 << 21

# Number of fingerprints unpacked per batch.
_UNPACK_BATCH_SIZE = 4_096


def find_similar_pairs(
    fingerprints: DataFrame,
    threshold: float,
    across: str | None = None,
    n_bits: int = bits.N_BITS,
) -> DataFrame:
    """Return each similar pair of `(id, words)` rows once, as `(left_id, right_id, tanimoto)` with `left_id < right_id`.

    If `across` names a boolean column, only pairs of a true row (left) and a false row (right) are returned. Deduplicate
    the fingerprints beforehand, and materialize the input because it is read several times.
    """
    return _find_pairs(fingerprints, threshold, across, n_bits, via_hubs=False)


def find_spanning_pairs(
    fingerprints: DataFrame, threshold: float, n_bits: int = bits.N_BITS
) -> DataFrame:
    """Return a subset of the similar pairs `(a_id, b_id)` that preserves their connected components.

    A large cluster of analogs has quadratically many pairs. Its members are therefore first compared with a single
    representative (the hub), and those that match the hub need not be compared with each other.
    """
    return _find_pairs(fingerprints, threshold, None, n_bits, via_hubs=True).toDF(
        "a_id", "b_id", "tanimoto"
    )


def _find_pairs(
    fingerprints: DataFrame,
    threshold: float,
    across: str | None,
    n_bits: int,
    via_hubs: bool,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and not above 1, got {threshold}"
        )
    bit_counts = _bit_frequencies(fingerprints, n_bits)
    bit_order = np.argsort(bit_counts, kind="stable")
    valid_df = fingerprints.select(
        "id", "words", *([F.col(across).alias("on_left")] if across else [])
    ).dropna()
    members = _assign_prefix_buckets(valid_df, threshold, bit_order)

    def match_cell(cell: pa.Table) -> Iterator[pa.Table]:
        return _CellJoin(cell, threshold, n_bits, via_hubs).pairs()

    n_members = fingerprints.count() + int(bit_counts.sum() * (1 - threshold))
    schema = valid_df.selectExpr(
        "id AS left_id", "id AS right_id", "0D AS tanimoto"
    ).schema
    return in_cells(members, n_members, ["id"], match_cell, schema, numbered=True)


def _threshold_as_fraction(threshold: float) -> tuple[int, int]:
    """Round the threshold down to a `(numerator, denominator)` pair for exact integer arithmetic."""
    return Fraction(math.floor(threshold * 1_000_000), 1_000_000).as_integer_ratio()


def _assign_prefix_buckets(
    fingerprints: DataFrame, threshold: float, bit_order: np.ndarray
) -> DataFrame:
    """Delta-encode each fingerprint in `bit_order` as `gaps` and replicate it to the bucket of each bit in its prefix.

    `asks` marks rows that can be the smaller of a pair, and `answers` the larger. In a two-sided join they mark the left
    and right side instead, so an oversized bucket does not replicate rows for same-side comparisons.
    """
    n_bits, (p, q) = len(bit_order), _threshold_as_fraction(threshold)

    @F.arrow_udf("binary")
    def to_gaps(words: pa.Array) -> pa.Array:
        return encode_gaps(
            unpack_rows(flatten_values(words).reshape(-1, bits.n_words(n_bits)))
            .view(bool)
            .take(bit_order, axis=1)
        )

    non_empty = fingerprints.withColumn("size", bits.popcount("words", n_bits)).filter(
        "size > 0"
    )
    encoded = non_empty.withColumns(
        {
            "ones": bits.set_bit_positions("words", n_bits, bit_order),
            "gaps": to_gaps("words"),
        }
    )
    prefix_expr = f"slice(ones, 1, int(size * {q - p}L div {q}) + 1)"
    if "on_left" in fingerprints.columns:
        is_query, is_item = "on_left", "NOT on_left"
    else:
        is_query = f"n_skipped <= size * {q - p}L div {q + p}"
        is_item = "true"
    return encoded.selectExpr(
        "*", f"posexplode({prefix_expr}) AS (n_skipped, bucket)"
    ).selectExpr(
        *fingerprints.drop("words").columns,
        "gaps",
        "bucket",
        f"{is_query} AS asks",
        f"{is_item} AS answers",
    )


class _Entries(NamedTuple):
    """Bucket entries, each a row of a cell acting as either the smaller or the larger fingerprint of a pair.

    `at` is the offset of the last bit in the `bucket` key, and `parent` is the size of the bucket it was split from.
    """

    row: np.ndarray
    smaller: np.ndarray
    bucket: np.ndarray
    at: np.ndarray
    slack: np.ndarray
    parent: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "_Entries":
        return _Entries(*(column[indices] for column in self))


class _CellJoin:
    """Finds the similar pairs in the buckets of one cell."""

    def __init__(self, cell: pa.Table, threshold: float, n_bits: int, via_hubs: bool):
        self.cell = cell.sort_by("id")
        self.threshold = threshold
        self.via_hubs = via_hubs
        self.n_bits = n_bits
        self.on_left = (
            self.cell["on_left"].to_numpy() if "on_left" in cell.column_names else None
        )
        gaps = self.cell["gaps"].combine_chunks()
        words = []
        set_bits = []
        for start in range(0, cell.num_rows, _UNPACK_BATCH_SIZE):
            unpacked = decode_gaps(gaps[start : start + _UNPACK_BATCH_SIZE], n_bits)
            words.append(pack_rows(unpacked).view(np.uint64))
            set_bits.append((np.flatnonzero(unpacked) % n_bits).astype(np.int32))
        self.words = np.concatenate(words)
        self.ones = np.concatenate(set_bits)
        self.sizes = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        self.stops = self.sizes.cumsum()
        self.folds = FoldedFingerprints(self.words, threshold)
        self.bits_up_to = pack_rows(np.tri(n_bits, dtype=bool)).view(np.uint64)

    def pairs(self) -> Iterator[pa.Table]:
        """Yield similar pairs by size class, where the smaller popcount of a pair is in `[min_size, 2 * min_size)`."""
        (p, q), sizes, bit = (
            _threshold_as_fraction(self.threshold),
            self.sizes,
            self.cell["bucket"].to_numpy(),
        )
        n_skipped = (
            np.bitwise_count(self.words & self.bits_up_to[bit]).sum(
                axis=1, dtype=np.int64
            )
            - 1
        )
        smaller_slack = sizes * (q - p) // (q + p)
        larger_slack = sizes * (q - p) // q
        if self.on_left is None:
            can_be_smaller = self.cell["asks"].to_numpy()
            can_be_larger = self.cell["answers"].to_numpy()
        else:
            can_be_smaller = n_skipped <= smaller_slack
            can_be_larger = n_skipped <= larger_slack
        for min_size in (1 << power for power in range(self.n_bits.bit_length())):
            in_class = (sizes >= min_size) & (
                np.array([sizes - larger_slack, sizes]) < 2 * min_size
            )
            role, row = np.nonzero(in_class & [can_be_larger, can_be_smaller])
            if not (is_smaller := role == 1).any():
                continue
            bucket = (
                bit[row]
                if self.on_left is None
                else 2 * bit[row] + (self.on_left[row] == is_smaller)
            )
            offsets = (self.stops - sizes + n_skipped)[row]
            slack = (
                np.where(is_smaller, smaller_slack[row], larger_slack[row])
                - n_skipped[row]
            )
            # The bucket key cannot have more bits than the minimum overlap of a similar pair in this size class.
            max_depth = math.ceil(Fraction(2 * p * min_size, p + q))
            entries = _Entries(
                row, is_smaller, bucket, offsets, slack, np.full(len(row), 2 * len(row))
            )
            yield from self._search(entries, 1, max_depth)

    def _search(
        self, entries: _Entries, depth: int, max_depth: int
    ) -> Iterator[pa.Table]:
        """Compare or recursively split buckets keyed by `depth` shared bits."""
        entries = entries.take(np.argsort(entries.bucket))
        bucket = np.cumsum(np.diff(entries.bucket, prepend=-1) != 0) - 1
        n_members = np.bincount(bucket)
        n_smaller = np.bincount(bucket, entries.smaller)
        n_pairs = n_smaller * (n_members - n_smaller)
        n_copies = np.bincount(bucket, entries.slack + 1)
        is_oversized = n_pairs > _SPLIT_COST * n_members
        # If the last split did not at least halve a bucket, it holds close analogs that more bits would not separate.
        # Splitting is also skipped if the replicated entries would outnumber the pairs.
        should_split = (is_oversized & (n_copies < np.minimum(n_pairs, _MOST_ENTRIES)))[
            bucket
        ]
        should_split &= (2 * n_members[bucket] <= entries.parent) & (max_depth > depth)
        entries = entries._replace(bucket=bucket, parent=n_members[bucket])
        should_compare = ~should_split & (n_pairs > 0)[bucket]
        yield from self._compare(
            entries.take(should_compare), is_oversized[bucket[should_compare]], depth
        )

        entries = entries.take(should_split)
        cumulative_copies = np.bincount(entries.bucket, entries.slack + 1).cumsum()
        batch_starts = np.flatnonzero(
            np.diff((cumulative_copies // _ENTRIES_AT_ONCE)[entries.bucket], prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(entries.row)]):
            yield from self._search(
                self._take_next_bit(entries.take(slice(start, stop))),
                depth + 1,
                max_depth,
            )

    def _take_next_bit(self, entries: _Entries) -> _Entries:
        """Replicate each entry to the sub-bucket of every candidate for the next shared bit."""
        indices, n_skipped = copies(
            np.minimum(entries.slack + 1, self.stops[entries.row] - entries.at - 1)
        )
        entries = entries.take(indices)
        offsets = entries.at + 1 + n_skipped
        bucket = entries.bucket * self.n_bits + self.ones[offsets]
        return entries._replace(
            bucket=bucket, at=offsets, slack=entries.slack - n_skipped
        )

    def _compare(
        self, entries: _Entries, is_oversized: np.ndarray, depth: int
    ) -> Iterator[pa.Table]:
        matches_hub = np.zeros(len(entries.row), bool)
        if self.via_hubs and is_oversized.any():
            hubs = entries.row[
                np.searchsorted(entries.bucket, entries.bucket[is_oversized])
            ]
            rows = entries.row[is_oversized]
            scores = self._tanimoto(hubs, rows)
            matches_hub[is_oversized] = scores >= self.threshold
            yield from self._close(hubs, rows, scores)
        is_smaller = entries.smaller
        is_larger = ~entries.smaller
        for left_mask, right_mask in (
            (is_smaller & ~matches_hub, is_larger),
            (is_smaller & matches_hub, is_larger & ~matches_hub),
        ):
            for left, right in pairs_by_key(entries.bucket, left_mask, right_mask):
                is_candidate = self.folds.may_reach(
                    entries.row[left], entries.row[right]
                )
                a = entries.row[left[is_candidate]]
                b = entries.row[right[is_candidate]]
                offsets = entries.at[left[is_candidate]]
                is_ordered = (self.sizes[a] < self.sizes[b]) | (
                    self.sizes[a] == self.sizes[b]
                ) & (a < b)
                a = a[is_ordered]
                b = b[is_ordered]
                offsets = offsets[is_ordered]
                # A pair can appear in many buckets. Deduplicate by emitting it only where no shared bit was skipped.
                shared_prefix = (
                    self.words[a] & self.words[b] & self.bits_up_to[self.ones[offsets]]
                )
                is_first = np.bitwise_count(shared_prefix).sum(axis=1) == depth
                yield from self._close(
                    a[is_first], b[is_first], self._tanimoto(a[is_first], b[is_first])
                )

    def _tanimoto(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(self.words[a] & self.words[b]).sum(
            axis=1, dtype=np.int64
        )
        return overlap / (self.sizes[a] + self.sizes[b] - overlap)

    def _close(
        self, a: np.ndarray, b: np.ndarray, scores: np.ndarray
    ) -> Iterator[pa.Table]:
        if (is_match := (scores >= self.threshold) & (a != b)).any():
            a = a[is_match]
            b = b[is_match]
            ids = self.cell["id"]
            swap = b < a if self.on_left is None else self.on_left[b]
            left_ids = ids.take(np.where(swap, b, a))
            right_ids = ids.take(np.where(swap, a, b))
            yield pa.table(
                {
                    "left_id": left_ids,
                    "right_id": right_ids,
                    "tanimoto": scores[is_match],
                }
            )


def _bit_frequencies(fingerprints: DataFrame, n_bits: int) -> np.ndarray:
    """Count how many fingerprints have each bit set."""
    n_words = bits.n_words(n_bits)

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_bits, np.int64)
        for batch in batches:
            totals += unpack_rows(
                flatten_values(batch["words"]).reshape(-1, n_words)
            ).sum(axis=0, dtype=np.int64)
        yield pa.record_batch({"bit": np.arange(n_bits), "n": totals})

    counts = np.zeros(n_bits, np.int64)
    for bit, n in (
        fingerprints.select("words")
        .mapInArrow(count_bits, "bit long, n long")
        .groupBy("bit")
        .sum("n")
        .collect()
    ):
        counts[bit] = n
    return counts
