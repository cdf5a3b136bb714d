"""Deduplication of long repeated substrings, using a suffix array built one bucket at a time.

A window is the first `min_bytes` bytes of a suffix. Suffixes only need to be sorted to that depth, and only in buckets
that contain more than one suffix:

1. Bucket each suffix by its window's anchor, the q-gram with the smallest hash. Equal windows have equal anchors, and
   adjacent suffixes usually do too, so a run of them is stored as a single row, called a piece.
2. Resolve buckets with one suffix per alignment immediately, and deduplicate identical pieces. No text is shuffled yet.
3. Shuffle the bytes of the remaining pieces by bucket and sort them by bucket-pointer refinement. A suffix that ends
   up in a singleton bucket is unique. Buckets too large for one task are instead refined by shuffling on the hashes of
   the q-grams at later offsets in their suffixes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.buffers import (
    RaggedArray,
    lengths_to_bounds,
    change_mask,
    concat_ranges,
    run_bounds,
    text_bytes,
    iter_text_chunks,
)
from assaylake.llm.keys import KEY_COLUMNS, wrap_with_row_key, row_key
from assaylake.llm.suffix_sort import bucket_pointers
from assaylake.llm.winnowing import Winnower
from assaylake.operators.scaling.joins import salted_join
from assaylake.operators.scaling.sizing import find_oversized_groups
from assaylake.settings import SHUFFLE_PARTITIONS, TILE_ROWS
from assaylake.sources.workspace import materialize

# A run of consecutive windows `[start, stop)` in one document.
_RUN_SCHEMA = "key_id long, key_tag int, start int, stop int"
_RUN_COLUMNS = [*KEY_COLUMNS, "start", "stop"]

# Maximum piece length in periodic text, as a multiple of the number of windows that one anchor can cover.
_MAX_PIECE_LENGTH = 4

# Target size in bytes of a batch of whole buckets that are sorted together.
_SORT_BYTES = 48 * 1024


def with_repeated_spans(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add `spans`: the maximal byte ranges `(start, stop)` of `text` covered by repeated substrings of `min_bytes`.

    A substring is repeated if it also occurs at any other position in any document, including overlapping positions.
    All occurrences are covered, and matches never cross document boundaries. Null, empty and short texts get no spans.
    Each row is a separate document regardless of `doc_id`, so duplicate rows match each other. Other columns pass
    through, and an existing `spans` column is replaced. Identical pieces are detected by comparing 128 bits of hash.
    """
    columns = (
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() != "spans"
    )
    return _join_repeated_spans(documents, min_bytes).select(*columns, "spans")


def remove_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the spans found by `with_repeated_spans` from `text`, keeping all rows and columns.

    A multi-byte character that a span partially covers is removed entirely. Null text stays null.
    """
    remaining = bytes_outside_spans(
        F.col("row.text"), F.col("spans"), whole_characters=True
    ).cast("string")
    columns = (
        (remaining if name == "text" else F.col("row")[name]).alias(name)
        for name in documents.columns
    )
    return _join_repeated_spans(documents, min_bytes).select(*columns)


def bytes_outside_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the concatenated bytes of `text` that lie outside `spans`."""

    def remove_spans(data: bytes, edges: list[int]) -> bytes:
        parts = (
            data[start:stop]
            for start, stop in zip([0, *edges[1::2]], [*edges[::2], len(data)])
        )
        return b"".join(
            (part.decode(errors="ignore").encode() for part in parts)
            if whole_characters
            else parts
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        edges = RaggedArray(
            np.column_stack(spans.flatten().flatten()).ravel(),
            2 * lengths_to_bounds(spans.value_lengths()),
        )
        pairs = zip(texts.to_pylist(), edges.rows())
        return pa.array(
            [
                remove_spans(data, bounds.tolist()) if len(bounds) else data
                for data, bounds in pairs
            ],
            pa.binary(),
        )

    return remove_spans_udf(text.cast("binary"), spans)


def _join_repeated_spans(documents: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, got {min_bytes}")
    rows = wrap_with_row_key(documents, "doc_id", "text")
    candidates = _pieces_in_shared_buckets(documents, min_bytes)
    unique_runs = _find_unique_windows(candidates, rows, min_bytes)
    runs = candidates.select(*_RUN_COLUMNS, F.lit(1).alias("sign")).unionByName(
        unique_runs.withColumn("sign", F.lit(-1))
    )
    document_runs = runs.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "stop", "sign")).alias("runs")
    )
    spans = document_runs.select(
        *KEY_COLUMNS, _covered_spans("runs", min_bytes).alias("spans")
    )
    return rows.join(spans.hint("merge"), KEY_COLUMNS, "left").select(
        "row", F.coalesce("spans", F.array()).alias("spans")
    )


def _anchor_bytes(min_bytes: int) -> int:
    return (min_bytes + 1) // 2


def _pieces_in_shared_buckets(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pieces whose anchor occurs more than once. Only these can contain a repeated window."""
    # Salts depend on the other rows in a batch, so sort to ensure that a retried task produces the same batches.
    texts = documents.select(*row_key("doc_id", "text"), "text").sortWithinPartitions(
        *KEY_COLUMNS
    )
    schema = f"{_RUN_SCHEMA}, anchor long, digest long, salt int, seen_twice boolean"
    pieces = texts.mapInArrow(partial(_generate_pieces, min_bytes=min_bytes), schema)
    piece_count = F.count("*").over(Window.partitionBy("anchor", "salt"))
    candidates = pieces.withColumn("company", piece_count).filter(
        "seen_twice OR company > 1"
    )
    return materialize(candidates.select(*_RUN_COLUMNS, "anchor", "digest"))


def _generate_pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield pieces salted 0, 1, 2, ... per anchor, so each `(anchor, salt)` key gets at most one piece per batch."""
    gram_size = _anchor_bytes(min_bytes)
    winnower = Winnower(gram_size, min_bytes - gram_size + 1)
    for batch in batches:
        chunks = [
            _split_by_anchor(chunk, rows.start, winnower)
            for rows, chunk in iter_text_chunks(batch["text"])
        ]
        row_idx, start, stop, anchor, digest, is_periodic = map(
            np.concatenate, zip(*chunks)
        )
        order = np.argsort(anchor, kind="stable")
        bucket_sizes = np.diff(run_bounds(change_mask(anchor[order])))
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx[order]) for name in KEY_COLUMNS},
                "start": start[order].astype(np.int32),
                "stop": stop[order].astype(np.int32),
                "anchor": anchor[order].view(np.int64),
                "digest": digest[order].view(np.int64),
                "salt": concat_ranges(np.zeros_like(bucket_sizes), bucket_sizes).astype(
                    np.int32
                ),
                "seen_twice": is_periodic[order]
                | np.repeat(bucket_sizes > 1, bucket_sizes),
            }
        )


def _split_by_anchor(
    texts: RaggedArray, first_row: int, winnower: Winnower
) -> tuple[np.ndarray, ...]:
    """Split texts into runs of windows with the same anchor. A run in which the anchor recurs may repeat itself."""
    selected = winnower.select(texts)
    runs = run_bounds(change_mask(selected.text, selected.hash))
    run_start = selected.first_window[runs[:-1]]
    run_stop = selected.stop_window[runs[1:] - 1]
    max_length = _MAX_PIECE_LENGTH * winnower.window
    piece_counts = -((run_start - run_stop) // max_length)
    run_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = (
        run_start[run_idx]
        + concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    )
    stop = np.minimum(start + max_length, run_stop[run_idx])
    text_idx = selected.text[runs[run_idx]]
    data = memoryview(texts.values)
    offsets = texts.bounds[text_idx]
    byte_ranges = zip(
        (offsets + start).tolist(), (offsets + stop + winnower.span - 1).tolist()
    )
    digest = np.array(
        [xxhash.xxh3_64_intdigest(data[low:high]) for low, high in byte_ranges],
        np.uint64,
    )
    return (
        text_idx + first_row,
        start,
        stop,
        selected.hash[runs[run_idx]],
        digest,
        np.diff(runs)[run_idx] > 1,
    )


def _find_unique_windows(
    candidates: DataFrame, rows: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the runs of windows in the candidate pieces that occur nowhere else."""
    spark = candidates.sparkSession
    merged = candidates.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct(*_RUN_COLUMNS)).alias("first")
    )
    distinct_pieces = materialize(merged.select("anchor", "copies", "first.*"))
    unresolved_anchors = (
        distinct_pieces.filter("copies = 1").select("anchor").distinct()
    )
    to_sort = salted_join(distinct_pieces, unresolved_anchors, ["anchor"], _RUN_COLUMNS)
    document_pieces = to_sort.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "stop", "anchor", "copies")).alias("pieces")
    )
    # Keep all columns of `rows` so that Spark reuses one shuffle of the documents for this join and the final one.
    pieces = rows.join(document_pieces.hint("merge"), KEY_COLUMNS).mapInArrow(
        partial(_extract_piece_bytes, min_bytes=min_bytes),
        f"{_RUN_SCHEMA}, anchor long, copies long, bytes binary",
    )

    def refine_within_partitions(df: DataFrame) -> DataFrame:
        by_bucket = df.repartition(
            SHUFFLE_PARTITIONS.of(spark), "anchor"
        ).sortWithinPartitions("anchor")
        return by_bucket.mapInArrow(
            partial(_refine_buckets, min_bytes=min_bytes), _RUN_SCHEMA
        )

    skewed_anchors = find_oversized_groups(
        distinct_pieces, ["anchor"], TILE_ROWS.of(spark), "parts"
    )
    if skewed_anchors is None:
        return refine_within_partitions(pieces)
    regular_pieces, skewed_pieces = (
        pieces.join(skewed_anchors, "anchor", how) for how in ("left_anti", "left_semi")
    )
    return refine_within_partitions(regular_pieces).unionByName(
        _refine_by_shuffle(skewed_pieces, min_bytes)
    )


def _extract_piece_bytes(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["row"].field("text")):
            piece_lists = batch["pieces"][rows]
            row_idx = np.repeat(
                np.arange(len(piece_lists)), piece_lists.value_lengths()
            )
            pieces = pa.RecordBatch.from_struct_array(piece_lists.flatten())
            data, offsets = texts.values.tobytes(), texts.bounds[row_idx]
            byte_ranges = zip(
                (offsets + pieces["start"]).tolist(),
                (offsets + pieces["stop"] + min_bytes - 1).tolist(),
            )
            yield pa.record_batch(
                {
                    **{name: batch[name][rows].take(row_idx) for name in KEY_COLUMNS},
                    **{name: pieces[name] for name in pieces.column_names},
                    "bytes": pa.array(
                        [data[low:high] for low, high in byte_ranges], pa.binary()
                    ),
                }
            )


def _refine_buckets(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for pieces in _rebatch_by_bucket(batches):
        data = text_bytes(pieces["bytes"])
        counts = data.lengths - min_bytes + 1
        suffixes, piece_idx = concat_ranges(data.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )
        buckets = bucket_pointers(data.values, min_bytes)[suffixes]
        is_unique = (
            np.bincount(buckets, pieces["copies"].to_numpy()[piece_idx])[buckets] == 1
        )
        suffixes, piece_idx = suffixes[is_unique], piece_idx[is_unique]
        runs = run_bounds(change_mask(suffixes - np.arange(len(suffixes)), piece_idx))
        piece_idx = piece_idx[runs[:-1]]
        start = (
            suffixes[runs[:-1]]
            - data.bounds[piece_idx]
            + pieces["start"].to_numpy()[piece_idx]
        )
        yield pa.record_batch(
            {
                **{name: pieces[name].take(piece_idx) for name in KEY_COLUMNS},
                "start": start.astype(np.int32),
                "stop": (start + np.diff(runs)).astype(np.int32),
            }
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup pieces sorted by anchor into batches of about `_SORT_BYTES`, without splitting any bucket."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        bucket_starts = np.flatnonzero(change_mask(batch["anchor"].to_numpy()))
        splits = bucket_starts[
            change_mask(text_bytes(batch["bytes"]).bounds[bucket_starts] // _SORT_BYTES)
        ].tolist()
        yield from (batch[start:stop] for start, stop in zip(splits, splits[1:]))
        remainder = batch[splits[-1] :]
    if remainder is not None:
        yield remainder


def _refine_by_shuffle(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Find unique windows in one distributed step, grouping by the hashes of the two q-grams that cover each window."""
    gram_size = _anchor_bytes(min_bytes)
    suffixes = pieces.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("stop") - F.col("start") - 1))
    )
    gram_hashes = [
        F.xxhash64(F.substring("bytes", F.col("offset") + shift + 1, gram_size))
        for shift in (0, min_bytes - gram_size)
    ]
    # In a singleton bucket, the minimum of each column is the value of its only suffix.
    buckets = suffixes.groupBy(*gram_hashes).agg(
        F.sum("copies").alias("copies"),
        *(F.min(name).alias(name) for name in KEY_COLUMNS),
        F.min(F.col("start") + F.col("offset")).alias("start"),
    )
    return buckets.filter("copies = 1").select(
        *KEY_COLUMNS, "start", (F.col("start") + 1).alias("stop")
    )


def _covered_spans(runs_col: str, min_bytes: int) -> Column:
    """Return the merged byte ranges of the windows that are in a run with sign 1 but not in any with sign -1."""

    @F.arrow_udf("array<struct<start: int, stop: int>>")
    def merge_spans_udf(runs: pa.Array) -> pa.Array:
        start, stop, sign = (column.to_numpy() for column in runs.flatten().flatten())
        # Offset each document into a disjoint range so that one sweep-line pass handles the whole batch.
        doc_offsets = np.arange(len(runs) + 1) << 32
        run_offsets = np.repeat(doc_offsets[:-1], runs.value_lengths())
        edges, edge_idx = np.unique(
            np.concatenate([run_offsets + start, run_offsets + stop]),
            return_inverse=True,
        )
        repeated = np.flatnonzero(
            np.cumsum(np.bincount(edge_idx, np.concatenate([sign, -sign]))) > 0
        )
        low = edges[repeated]
        high = edges[repeated + 1] + min_bytes - 1
        merged = run_bounds(low > np.append(-1, high)[:-1])
        low, high = low[merged[:-1]], high[merged[1:] - 1]
        spans = pa.StructArray.from_arrays(
            [low.astype(np.int32), high.astype(np.int32)], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(low, doc_offsets).astype(np.int32), spans
        )

    return merge_spans_udf(runs_col)
