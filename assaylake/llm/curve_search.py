"""Approximate nearest neighbour search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Items and queries are range-partitioned and sorted by their key on each curve. A query's candidates are the items within
`reach` positions of it. Each ordering is split into equal-sized cells. A task scores one cell against the queries whose
windows overlap it, and the top results from all cells and curves are merged by exact distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.buffers import matrix_from_arrow, matrix_to_arrow
from assaylake.llm.hilbert import Curves
from assaylake.operators.scaling.blocks import with_global_running_counts
from assaylake.operators.scaling.groups import top_k
from assaylake.operators.scaling.joins import lookup_join
from assaylake.settings import TILE_ROWS
from assaylake.sources.workspace import materialize

_HITS_SCHEMA = "query_id long, vec_id long, score double"

# Target number of distances per batch, with a minimum query count to amortize each pass over the items.
_MATRIX_ENTRIES = 1 << 17
_MIN_QUERIES = 32

# A query is replicated to every cell in its windows, so cell size grows with `reach`, up to this many vector elements.
_CELLS_PER_REACH = 4
_CELL_ENTRIES = 1 << 21


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    curves: int = 8,
    reach: int | None = None,
    recall: float = 0.95,
    cell_rows: int = 512,
    sample_items: int = 4096,
    sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's approximate `k` nearest items.

    Both inputs are `(vec_id, embedding)`. The score is the Euclidean distance in double precision. Ties go to the
    smaller id, and an item with the same id as the query is excluded. The curves are fitted on at most `sample_items`
    items. `reach` defaults to the smallest window radius that achieves `recall` on at most `sample_queries` queries,
    measured against brute-force ground truth. For unstructured vectors, this covers a large part of the table.
    Windows are expanded to whole cells of at least `cell_rows` items.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, contains a null or non-finite value, or
    does not have the most common item dimension. Duplicate ids keep the smallest vector. Other columns are ignored.
    """
    if min(k, curves, cell_rows) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k, curves and cell_rows must be at least 1, and recall above 0 and up to 1"
        )
    items = _filter_valid_vectors(items)
    queries = _filter_valid_vectors(queries)
    most_common = (
        items.groupBy(F.size("vector").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common is None:
        return _best(items.sparkSession.createDataFrame([], _HITS_SCHEMA), k)
    dim = most_common["width"]
    queries = materialize(_deduplicate_vectors(queries, dim))
    # Among identical vectors, only those with the smallest ids can appear in any query's top k.
    items = materialize(
        top_k(_deduplicate_vectors(items, dim), ["vector"], ["vec_id"], k + 1).drop(
            "rank"
        )
    )

    fitted_curves = Curves.fit(
        matrix_from_arrow(_sample_vectors(items, sample_items, seed)["vector"], dim),
        curves,
        seed,
    )
    points = queries.withColumn("asks", F.lit(True)).unionByName(
        items.withColumn("asks", F.lit(False))
    )
    positions, n_items = _compute_curve_positions(points, fitted_curves)
    if reach is None:
        ground_truth = _best(
            _brute_force_search(
                _sample_vectors(queries, sample_queries, seed), items, k, dim
            ),
            k,
        )
        reach = _estimate_reach(recall, ground_truth, positions)

    def score_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["asks"].to_numpy()
        return _exact_top_k(tile.filter(is_query), tile.filter(~is_query), k, dim)

    cell_rows = max(cell_rows, min(reach // _CELLS_PER_REACH, _CELL_ENTRIES // dim))
    tiles = _tiles(positions, points, n_items, max(reach, k + 1), cell_rows)
    return _best(
        tiles.groupBy("curve", "cell", "part").applyInArrow(score_tile, _HITS_SCHEMA), k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall(
        "vector",
        lambda value: F.coalesce(
            F.abs(value.cast("double")) < float("inf"), F.lit(False)
        ),
    )
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    return top_k(
        vectors.filter(F.size("vector") == dim), ["vec_id"], ["vector"], 1
    ).drop("rank")


def _sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> pa.Table:
    return (
        vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id")
        .limit(max_rows)
        .toArrow()
    )


def _compute_curve_positions(
    points: DataFrame, fitted_curves: Curves
) -> tuple[DataFrame, int]:
    """Return `(vec_id, asks, curve, place)` and the item count.

    `asks` is true for queries, and `place` is the number of items before the point on the curve.
    """

    @F.arrow_udf("array<long>")
    def curve_keys(vectors: pa.Array) -> pa.Array:
        return matrix_to_arrow(
            fitted_curves.keys(matrix_from_arrow(vectors, len(fitted_curves.centre)))
        )

    keys = points.select(
        "vec_id", "asks", F.posexplode(curve_keys("vector")).alias("curve", "key")
    )
    counts, totals = with_global_running_counts(
        keys, ["curve", "key", "vec_id", "asks"], {"before": ~F.col("asks")}
    )
    n_items = totals["before"] // len(fitted_curves.shifts)
    position = F.col("before") - F.col("curve").cast("long") * n_items
    return (
        materialize(counts.select("vec_id", "asks", "curve", position.alias("place"))),
        n_items,
    )


def _brute_force_search(
    queries: pa.Table, items: DataFrame, k: int, dim: int
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_top_k(queries, pa.table(batch), k, dim).to_batches()

    return items.mapInArrow(score_batches, _HITS_SCHEMA)


def _estimate_reach(
    recall: float, ground_truth: DataFrame, positions: DataFrame
) -> int:
    """Estimate the window radius needed to achieve `recall`.

    `ground_truth` has at most `k` rows per sampled query, which bounds both broadcasts and the collected result.
    """
    queries = positions.filter("asks").selectExpr(
        "vec_id AS query_id", "curve", "place AS query_place"
    )
    pairs = positions.filter("NOT asks").join(
        F.broadcast(queries.join(F.broadcast(ground_truth), "query_id")),
        ["vec_id", "curve"],
    )
    gaps = pairs.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(F.col("place") - F.col("query_place"))).alias("gap")
    )
    gap_values = gaps.toArrow()["gap"].to_numpy()
    return (
        int(np.quantile(gap_values, recall, method="higher")) if len(gap_values) else 0
    )


def _tiles(
    positions: DataFrame, points: DataFrame, n_items: int, reach: int, cell_rows: int
) -> DataFrame:
    """Return the items and queries of every cell that overlaps a query window.

    Cells with too many queries are salted: queries are hashed into parts and items are replicated to every part.
    """
    radius = F.when(F.col("asks"), reach).otherwise(0)
    first = F.greatest(F.col("place") - radius, F.lit(0))
    last = F.least(F.col("place") + radius, F.lit(n_items - 1))
    cell = F.explode(
        F.sequence(F.floor(first / cell_rows), F.floor(last / cell_rows))
    ).alias("cell")
    members = positions.select("vec_id", "asks", "curve", cell)
    n_parts = F.ceil(F.count("*") / TILE_ROWS.of(positions.sparkSession)).cast("int")
    queried_cells = (
        members.filter("asks").groupBy("curve", "cell").agg(n_parts.alias("parts"))
    )
    tiles = lookup_join(members, queried_cells, ["curve", "cell"], ["vec_id"]).join(
        points.hint("merge"), ["vec_id", "asks"]
    )
    query_salt = F.array(F.pmod(F.hash("vec_id"), "parts"))
    all_salts = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.explode(F.when(F.col("asks"), query_salt).otherwise(all_salts)).alias(
        "part"
    )
    return tiles.select("curve", "cell", part, "asks", "vec_id", "vector")


def _exact_top_k(queries: pa.Table, items: pa.Table, k: int, dim: int) -> pa.Table:
    """Select candidates with a matrix product, allowing for rounding error, then rerank them by exact distance.

    The query norm does not affect the ranking and is omitted. One extra candidate is kept in case of a self-match.
    """
    query_ids = queries["vec_id"].to_numpy()
    item_ids = items["vec_id"].to_numpy()
    query_vecs = matrix_from_arrow(queries["vector"], dim)
    item_vecs = matrix_from_arrow(items["vector"], dim)
    query_sq_norms = np.square(query_vecs).sum(axis=1)
    item_sq_norms = np.square(item_vecs).sum(axis=1)
    tolerance = 8 * (dim + 2) * np.finfo(float).eps
    kth = min(k, len(item_vecs) - 1)
    hits = [(query_ids[:0], item_ids[:0], np.empty(0))]
    batch_size = max(_MIN_QUERIES, _MATRIX_ENTRIES // max(1, len(item_vecs)))
    for start in range(0, len(query_vecs) if len(item_vecs) else 0, batch_size):
        rows = slice(start, start + batch_size)
        approx_scores = -2 * query_vecs[rows] @ item_vecs.T
        approx_scores += (1 + tolerance / 2) * item_sq_norms
        cutoff = (
            np.partition(approx_scores, kth, axis=1)[:, kth]
            + tolerance * query_sq_norms[rows]
        )
        approx_scores -= tolerance * item_sq_norms
        query_idx, item_idx = np.divmod(
            np.flatnonzero(~(approx_scores > cutoff[:, None])), len(item_vecs)
        )
        not_self = query_ids[rows][query_idx] != item_ids[item_idx]
        query_idx = query_idx[not_self]
        item_idx = item_idx[not_self]
        distances = np.sqrt(
            np.square(query_vecs[rows][query_idx] - item_vecs[item_idx]).sum(axis=1)
        )
        order = np.lexsort((item_ids[item_idx], distances, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        hits.append(
            (
                query_ids[rows][query_idx[order]],
                item_ids[item_idx[order]],
                distances[order],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    distinct_hits = hits.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return top_k(distinct_hits, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )
