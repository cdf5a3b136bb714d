"""Exact search for similarity edges between connected components in oversized buckets.

Oversized buckets have two causes, and neither needs an all-pairs comparison. Near-duplicates of one text mostly form a
single component already, and pairs within the largest component are skipped. Distinct texts that share a passage are
pruned because too few of their shingles occur in any other component. The rest are compared in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.buffers import RaggedArray, lengths_to_bounds, iter_text_chunks
from assaylake.llm.hashing import RollingHash
from assaylake.llm.resemblance import JaccardCriterion
from assaylake.llm.words import distinct_shingles, find_words, shingle_sets, word_hashes
from assaylake.operators.scaling.joins import lookup_join
from assaylake.settings import BUCKET_ROWS
from assaylake.sources.workspace import materialize

# When sizing tiles, a long text counts as one row per this many bytes.
_BYTES_PER_ROW = 2048

# Number of shingle columns per block when multiplying two incidence matrices.
_MATRIX_COLUMNS = 2048


def find_bucket_edges(
    members: DataFrame, texts: DataFrame, resemblance: JaccardCriterion
) -> DataFrame | None:
    """Return enough edges `(a, b)` to connect all components that have similar members in the same bucket.

    `members` is `(crowd, node, component)`, where `crowd` identifies the bucket, and `texts` is `(node, text)`.
    Returns None if there are no candidate pairs.
    """
    members = _filter_multi_component_buckets(members)
    if members.isEmpty():
        return None
    members = _filter_multi_component_buckets(
        lookup_join(
            members,
            _find_candidate_nodes(members, texts, resemblance),
            ["node"],
            ["crowd"],
        )
    )
    if members.isEmpty():
        return None

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, resemblance)

    assigned = lookup_join(
        texts, _assign_tiles(members), ["node"], ["node"]
    ).withColumn("partner", F.explode("partners"))
    tiles = assigned.select(
        "crowd",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        "block",
        "component",
        "text",
    )
    return tiles.groupBy("crowd", "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("crowd").agg(
        (F.min("component") != F.max("component")).alias("mixed")
    )
    return materialize(
        lookup_join(members, buckets.filter("mixed").drop("mixed"), ["crowd"], ["node"])
    )


def _find_candidate_nodes(
    members: DataFrame, texts: DataFrame, resemblance: JaccardCriterion
) -> DataFrame:
    """Return `(node, weight)` for members that share enough shingles with other components to possibly match."""
    nodes = lookup_join(
        texts, members.select("node", "component").distinct(), ["node"], ["node"]
    )
    weighted_nodes = nodes.withColumn(
        "weight", F.ceil(F.octet_length("text") / _BYTES_PER_ROW)
    )
    node_shingles = materialize(
        weighted_nodes.mapInArrow(
            partial(_shingle_batches, size=resemblance.shingle_words),
            "node long, component long, weight long, shingles array<long>",
        )
    )
    shingles = node_shingles.select(
        "node",
        "component",
        "weight",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("several")
    )
    shared_shingles = lookup_join(
        shingles, shingle_flags.filter("several").drop("several"), ["shingle"], ["node"]
    )
    counts = shared_shingles.groupBy("node", "weight", "size").count()
    return counts.filter(resemblance.reached(F.col("count"), F.col("size"))).select(
        "node", "weight"
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    hasher = RollingHash()
    for batch in batches:
        for rows, chunk in iter_text_chunks(batch["text"]):
            values, bounds = distinct_shingles(
                word_hashes(chunk, find_words(chunk), hasher), size
            )
            shingles = RaggedArray(values.view(np.int64), bounds).to_arrow()
            yield batch[rows].select(["node", "component", "weight"]).append_column(
                "shingles", shingles
            )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a `block` and the blocks to compare with (`partners`). Largest-component blocks come last."""
    block_rows = BUCKET_ROWS.of(members.sparkSession)
    components = members.groupBy("crowd", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = components.groupBy("crowd").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.max("weight") / block_rows).alias("inner_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_rows).alias("outer_blocks"),
    )
    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    return lookup_join(members, layouts, ["crowd"], ["node"]).select(
        "crowd",
        "node",
        "component",
        F.when(in_largest, n_outer + F.pmod(node_hash, n_inner))
        .otherwise(F.pmod(node_hash, n_outer))
        .alias("block"),
        F.sequence(
            F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        ).alias("partners"),
    )


def _compare_tile(tile: pa.Table, resemblance: JaccardCriterion) -> pa.Table:
    """Return a spanning forest of the components connected by matches between the tile's two blocks."""
    block = tile["block"].to_numpy()
    component = tile["component"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[column][0].as_py()) for column in ("low", "high")
    )
    component_ids, labels = np.unique(component, return_inverse=True)
    roots = np.arange(len(component_ids))
    if len(left) and len(right):
        sets = shingle_sets(
            tile["text"].combine_chunks(), resemblance.shingle_words, RollingHash()
        )
        sizes = np.array([len(shingles) for shingles in sets])
        sides = (
            RaggedArray(
                np.concatenate([sets[row] for row in side]),
                lengths_to_bounds(sizes[side]),
            )
            for side in (left, right)
        )
        overlap = _intersection_sizes(*sides)
        for row, is_match in zip(
            left,
            resemblance.reached(overlap, sizes[left, None] + sizes[right] - overlap),
        ):
            matched_roots = roots[labels[np.append(right[is_match], row)]]
            if matched_roots.min() != matched_roots.max():
                roots[np.isin(roots, matched_roots)] = matched_roots.min()
    is_merged = roots != np.arange(len(component_ids))
    return pa.table(
        {"a": component_ids[is_merged], "b": component_ids[roots[is_merged]]}
    )


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    common = np.intersect1d(left.values, right.values)
    counts = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    for left_block, right_block in zip(
        _iter_incidence_blocks(left, common), _iter_incidence_blocks(right, common)
    ):
        counts += (left_block @ right_block.T).astype(np.int64)
    return counts


def _iter_incidence_blocks(
    sets: RaggedArray, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column blocks of the binary incidence matrix of `sets` by `vocabulary`, which must be sorted."""
    order = np.argsort(sets.values)
    order = order[np.isin(sets.values[order], vocabulary)]
    rows = sets.owners[order]
    columns = np.searchsorted(vocabulary, sets.values[order])
    for start in range(0, len(vocabulary), _MATRIX_COLUMNS):
        entries = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        matrix = np.zeros(
            (len(sets.lengths), min(_MATRIX_COLUMNS, len(vocabulary) - start)),
            np.float32,
        )
        matrix[rows[entries], columns[entries] - start] = 1
        yield matrix
