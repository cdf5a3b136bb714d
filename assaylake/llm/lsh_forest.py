"""Near-duplicate detection with MinHash in an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the distinct shingle sets by its own sequence of MinHash values. Sets that share the first
`REGION_DEPTH` values form an LSH bucket (the `region` column). In a sparse bucket, all pairs of members are candidates.
In a dense bucket (the `crowd` column), each member is paired with the neighbour that has the longest common prefix.
Candidate pairs are verified on their full shingle sets, and the `crowds` module then runs an exact search for any
remaining edge between two components of a dense bucket.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.buffers import (
    RaggedArray,
    change_mask,
    matrix_to_arrow,
    run_bounds,
    iter_text_chunks,
)
from assaylake.llm.crowds import find_bucket_edges
from assaylake.llm.hashing import RollingHash, mix64
from assaylake.llm.keys import KEY_COLUMNS, wrap_with_row_key, row_key
from assaylake.llm.resemblance import JaccardCriterion
from assaylake.llm.words import distinct_shingles, find_words, word_hashes
from assaylake.operators.scaling.components import connected_components
from assaylake.operators.scaling.groups import top_k
from assaylake.operators.scaling.joins import lookup_join
from assaylake.operators.scaling.sizing import prepare_join_side
from assaylake.sources.workspace import materialize

# Number of MinHash values in the bucket key, and in the sort key within a bucket. The latter keeps one byte per value.
REGION_DEPTH = 4
_PATH_DEPTH = 4

# A bucket with more members than this is dense.
_MAX_SPARSE_MEMBERS = 6

# Number of longest-prefix neighbours from dense buckets to compare each set with before the exact search.
_DEEPEST_NEIGHBOURS = 3

_SIGNATURE_SCHEMA = "key_id long, key_tag int, doc_id long, n_shingles long, digest binary, regions array<long>, paths array<int>"


def required_tree_count(threshold: float, miss_chance: float) -> int:
    """Return the number of trees needed to miss a pair at the threshold with probability at most `miss_chance`."""
    if not 0 < miss_chance < 1:
        raise ValueError(f"miss_chance must lie between 0 and 1, got {miss_chance}")
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_chance) / math.log1p(-(threshold**REGION_DEPTH)))
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_chance: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for every row of `documents`.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least `threshold`. `component_id`
    is the smallest id in the connected component, and `kept` marks the document with that id. There are no false
    positive edges, and each true edge is missed with probability at most `miss_chance`.

    Texts without words, including nulls, have no shingles and no edges. Null ids sort last. Rows that share an id are
    separate documents unless their texts are also equal; such duplicate rows get the same result. Other columns are
    ignored.
    """
    return _assign_duplicate_groups(
        documents, JaccardCriterion(threshold, shingle_words), miss_chance, seed
    ).drop(*KEY_COLUMNS)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_chance: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, with all columns. Duplicate rows are reduced to one."""
    groups = _assign_duplicate_groups(
        documents, JaccardCriterion(threshold, shingle_words), miss_chance, seed
    )
    key_counts = groups.groupBy(*KEY_COLUMNS, "kept").count()
    duplicate_keys = prepare_join_side(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    )
    if duplicate_keys is None:
        return documents
    keyed_rows = wrap_with_row_key(documents, "doc_id", "text")
    kept_duplicate_keys = duplicate_keys.filter("kept")
    deduplicated = keyed_rows.join(duplicate_keys, KEY_COLUMNS, "left_anti")
    if not kept_duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_rows.join(
                kept_duplicate_keys, KEY_COLUMNS, "left_semi"
            ).dropDuplicates(KEY_COLUMNS)
        )
    return deduplicated.select("row.*")


def _assign_duplicate_groups(
    documents: DataFrame, resemblance: JaccardCriterion, miss_chance: float, seed: int
) -> DataFrame:
    texts = documents.select(
        *row_key("doc_id", "text"), F.col("doc_id").cast("long"), "text"
    )
    trees = required_tree_count(resemblance.threshold, miss_chance)
    compute_signatures = partial(
        _compute_signatures, size=resemblance.shingle_words, trees=trees, seed=seed
    )
    # Materialize so that the generated node ids stay stable.
    signatures = materialize(
        texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key_tag")
    canonical_row = F.min(
        F.struct(
            sort_key.alias("leader"),
            "node",
            *KEY_COLUMNS,
            "n_shingles",
            "regions",
            "paths",
        )
    )
    digest_groups = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), canonical_row.alias("eldest"))
    )
    distinct_sets = materialize(digest_groups.select("digest", "copies", "eldest.*"))

    labelled_sets = lookup_join(
        distinct_sets,
        _find_components(distinct_sets, texts, resemblance),
        ["node"],
        ["node"],
        "left",
    )
    group_members = labelled_sets.filter("copies > 1 OR component IS NOT NULL").select(
        "node", "digest", "leader", F.coalesce("component", "node").alias("component")
    )
    representatives = group_members.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    digest_representatives = lookup_join(
        group_members.drop("leader"), representatives, ["component"], ["node"]
    ).select("digest", "leader")
    assignments = lookup_join(
        signatures.drop("regions", "paths"),
        digest_representatives,
        ["digest"],
        ["node"],
        "left",
    )
    representative = F.coalesce("leader", sort_key)
    return assignments.select(
        *KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("kept"),
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], size: int, trees: int, seed: int
) -> Iterator[pa.RecordBatch]:
    hasher = RollingHash()
    n_permutations = trees * (REGION_DEPTH + _PATH_DEPTH)
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=n_permutations, dtype=np.uint32
        )
        | 1
    )
    for batch in batches:
        for rows, chunk in iter_text_chunks(batch["text"]):
            shingles = distinct_shingles(
                word_hashes(chunk, find_words(chunk), hasher), size
            )
            levels = _min_hashes(shingles, multipliers).reshape(
                REGION_DEPTH + _PATH_DEPTH, trees, -1
            )
            buckets = np.arange(trees, dtype=np.uint64)[:, None] << np.uint64(32)
            for level in levels[:REGION_DEPTH]:
                buckets = mix64(buckets + level)
            paths = np.uint32(0)
            for level in levels[REGION_DEPTH:]:
                paths = paths << np.uint32(8) | level & np.uint32(255)
            yield pa.record_batch(
                {
                    **{name: batch[name][rows] for name in (*KEY_COLUMNS, "doc_id")},
                    "n_shingles": shingles.lengths,
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(row) for row in shingles.rows()],
                        pa.binary(),
                    ),
                    "regions": matrix_to_arrow(buckets.view(np.int64).T),
                    "paths": matrix_to_arrow(paths.view(np.int32).T),
                }
            )


def _min_hashes(shingles: RaggedArray, multipliers: np.ndarray) -> np.ndarray:
    """Return MinHash values with shape (permutations, sets). Each odd multiplier permutes the 32-bit integers."""
    non_empty = np.flatnonzero(shingles.lengths)
    values = shingles.values.astype(np.uint32)
    starts = shingles.bounds[non_empty]
    min_hashes = np.zeros((len(multipliers), len(shingles.lengths)), np.uint32)
    permuted = np.empty_like(values)
    if len(non_empty):
        min_hashes[:, non_empty] = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
    return min_hashes


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, resemblance: JaccardCriterion
) -> DataFrame:
    """Return `(node, component)` for at least the sets that have an edge. A component's id is one of its node ids."""
    leaves = distinct_sets.select(
        "node",
        "n_shingles",
        F.inline(F.arrays_zip("regions", "paths")).alias("region", "path"),
    )
    sort_columns = ["region", "path", "node"]
    forest = leaves.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    neighbours = materialize(
        forest.mapInArrow(
            partial(_find_neighbours, resemblance=resemblance),
            "node long, other long, crowd long, depth int",
        )
    )
    candidate_nodes = prepare_join_side(
        neighbours.select(
            F.explode(F.array_compact(F.array("node", "other"))).alias("node")
        ).distinct()
    )
    if candidate_nodes is None:
        return distinct_sets.select("node", F.col("node").alias("component"))
    candidate_keys = prepare_join_side(
        distinct_sets.select(*KEY_COLUMNS, "node").join(candidate_nodes, "node")
    )
    texts = materialize(
        texts.join(candidate_keys, KEY_COLUMNS)
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    edges = resemblance.confirm(_candidates(neighbours), texts)
    components = _merge_components(
        distinct_sets.join(candidate_nodes, "node").select(
            "node", F.col("node").alias("component")
        ),
        edges,
    )
    dense_buckets = lookup_join(
        neighbours.filter("crowd IS NOT NULL").select("crowd", "node"),
        components,
        ["node"],
        ["crowd"],
    )
    cross_component_edges = find_bucket_edges(dense_buckets, texts, resemblance)
    return (
        components
        if cross_component_edges is None
        else _merge_components(components, cross_component_edges)
    )


def _candidates(neighbours: DataFrame) -> DataFrame:
    """Return distinct candidates `(a, b)`: sparse-bucket pairs, plus each set's top neighbours from dense buckets."""
    neighbour_pairs = neighbours.filter("other IS NOT NULL")
    dense_pairs = neighbour_pairs.filter("crowd IS NOT NULL").repartition("node")
    pair_depths = dense_pairs.groupBy("node", "other").agg(
        F.sum("depth").alias("depth")
    )
    top_neighbours = top_k(
        pair_depths,
        ["node"],
        [-F.col("depth"), F.xxhash64("node", "other")],
        _DEEPEST_NEIGHBOURS,
    )
    pairs = (
        neighbour_pairs.filter("crowd IS NULL")
        .select("node", "other")
        .unionByName(top_neighbours.select("node", "other"))
    )
    return pairs.selectExpr(
        "least(node, other) AS a", "greatest(node, other) AS b"
    ).distinct()


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel `(node, component)` after merging the components `a` and `b` of each edge."""
    component_mapping = connected_components(edges, "a", "b").toDF(
        "component", "merged"
    )
    joined = lookup_join(components, component_mapping, ["component"], ["node"], "left")
    return joined.select("node", F.coalesce("merged", "component").alias("component"))


def _find_neighbours(
    batches: Iterator[pa.RecordBatch], resemblance: JaccardCriterion
) -> Iterator[pa.RecordBatch]:
    """Yield sparse-bucket pairs and one row per dense-bucket member from a partition of the sorted forest."""
    for batch in batches:
        bucket, path, node, n_shingles = (
            batch[name].to_numpy() for name in ("region", "path", "node", "n_shingles")
        )
        bucket_sizes = np.diff(run_bounds(change_mask(bucket)))
        is_dense = bucket_sizes > _MAX_SPARSE_MEMBERS
        # The first and last buckets may span batches, so mark them as dense for the exact search to cover them.
        is_dense[[0, -1]] = True
        is_dense = np.repeat(is_dense, bucket_sizes)

        for offset in range(1, _MAX_SPARSE_MEMBERS):
            left = np.flatnonzero(
                (bucket[:-offset] == bucket[offset:]) & ~is_dense[offset:]
            )
            left = left[
                resemblance.sizes_allow(n_shingles[left], n_shingles[left + offset])
            ]
            dense_bucket = pa.nulls(len(left), pa.int64())
            depth = np.full(len(left), REGION_DEPTH, np.int32)
            yield pa.record_batch(
                {
                    "node": node[left],
                    "other": node[left + offset],
                    "crowd": dense_bucket,
                    "depth": depth,
                }
            )

        path_xor = (path[:-1] ^ path[1:]).view(np.uint32)
        shared_levels = sum(
            path_xor >> np.uint32(8 * level) == 0 for level in range(_PATH_DEPTH)
        )
        prefix_lengths = np.pad(
            np.where(bucket[:-1] == bucket[1:], REGION_DEPTH + shared_levels, 0), 1
        ).astype(np.int32)
        dense_idx = np.flatnonzero(is_dense)
        depth = np.maximum(prefix_lengths[dense_idx], prefix_lengths[dense_idx + 1])
        neighbour_idx = np.where(
            prefix_lengths[dense_idx] == depth, dense_idx - 1, dense_idx + 1
        )
        neighbour = pa.array(
            node[neighbour_idx],
            mask=(depth == 0)
            | ~resemblance.sizes_allow(
                n_shingles[dense_idx], n_shingles[neighbour_idx]
            ),
        )
        yield pa.record_batch(
            {
                "node": node[dense_idx],
                "other": neighbour,
                "crowd": bucket[dense_idx],
                "depth": depth,
            }
        )
