"""Approximate nearest neighbours for every row of a table, by fingerprint or by float vector."""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import bits
from assaylake.functions.arrays import from_matrix, to_matrix
from assaylake.operators.scaling.cells import in_cells
from assaylake.operators.scaling.groups import top_k
from assaylake.operators.scaling.joins import salted_join
from assaylake.operators.scaling.sizing import repartition_for_compute
from assaylake.operators.search.folds import FoldedFingerprints
from assaylake.operators.search.matching import Matcher
from assaylake.operators.search.metrics import SquaredDistance, Tanimoto
from assaylake.operators.search.minhash import MinHash
from assaylake.operators.search.shortlists import BucketTopKBuffer
from assaylake.settings import BUCKET_ROWS, CELL_ROWS, TILE_ROWS, Limit
from assaylake.sources.workspace import materialize

# Takes distinct points `(id, point)` and a count k. Returns each point's k nearest neighbours, including itself, as
# `(id, other, cost)`, where a lower cost is closer.
SearchFn = Callable[[DataFrame, int], DataFrame]

logger = logging.getLogger(__name__)

# Each LSH band shuffles a copy of every fingerprint, and deeper layouts need more bands. Beyond the maximum depth, the
# shuffle uses a shallow outer layout, and tasks subdivide its buckets with local bands that target the inner recall.
_DEEPEST_SHUFFLED = 4
_OUTER_DEPTH = 3
_INNER_RECALL = 0.8

# Number of fingerprints unpacked per batch for hashing.
_HASH_BATCH_SIZE = 8_192

# The cell count grows past the minimum only as cells fill up, because each probe replicates the query vector.
_LEAST_CELLS, _MOST_CELLS = 32, 1_024

# Sample sizes: training points per cell for fitting the centroids, and held-out queries for tuning the probe count.
_SAMPLED_PER_CELL, _TRIAL_QUERIES = 32, 512
_KMEANS_ITERATIONS = 8

# Above this dimensionality, the number of vectors per task is reduced proportionally.
_SHORT_VECTOR_DIMENSIONS = 64


def find_fingerprint_neighbours(
    fingerprints: DataFrame,
    k: int = 5,
    threshold: float = 0.6,
    recall: float = 0.95,
    n_bits: int = bits.N_BITS,
    layout: MinHash | None = None,
) -> DataFrame:
    """Find up to `k` neighbours per `(id, words)` row with Tanimoto similarity >= `threshold`, ranked best first.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs almost always. Which
    pairs are missed depends on `layout`. The default layout meets the recall target for the table's size while bounding
    the number of shuffled copies per fingerprint.
    """

    def search(points: DataFrame, n_neighbours: int) -> DataFrame:
        n_points = points.count()
        lsh = layout or MinHash.for_self_join(n_points, threshold, recall, n_bits)
        max_bucket_size = math.inf
        if layout is None and lsh.depth > _DEEPEST_SHUFFLED:
            lsh = MinHash.of_depth(
                _OUTER_DEPTH, threshold, recall, n_bits, _INNER_RECALL
            )
            max_bucket_size = BUCKET_ROWS.of(points.sparkSession)
        hashed = materialize(
            repartition_for_compute(points.toDF("id", "words"), "id").withColumn(
                "buckets", lsh.buckets("words")
            )
        )
        members = hashed.selectExpr(
            "id",
            "words",
            "explode(buckets) AS bucket",
            "true AS asks",
            "true AS answers",
        )
        self_matches = points.selectExpr("id", "id AS other", "-1D AS cost")
        match_cell = partial(
            _find_neighbours_in_cell,
            Tanimoto(n_bits, threshold),
            n_neighbours,
            lsh.bands,
            max_bucket_size,
        )
        matches = in_cells(
            members, n_points * lsh.bands, ["id"], match_cell, self_matches.schema
        )
        matches = matches.union(self_matches).repartition("id").distinct()
        return top_k(matches, ["id"], ["cost", "other"], n_neighbours).drop("rank")

    neighbours = _search_deduplicated(
        fingerprints.select("id", F.col("words").alias("point")), k, search
    )
    return neighbours.select(
        "id", "neighbour_id", "rank", (-F.col("cost")).alias("tanimoto")
    )


class _PrefilteredTopKBuffer(BucketTopKBuffer):
    """Top-k buffer that prefilters pairs on folded fingerprints before scoring the full fingerprints."""

    def __init__(self, metric: Tanimoto, k: int, cell: pa.Table):
        super().__init__(metric, np.full(cell.num_rows, k), cell)
        self._folds = FoldedFingerprints(self._matrix, metric.at_least)

    def offer_pairs(self, query_idx: np.ndarray, item_idx: np.ndarray) -> None:
        is_candidate = self._folds.may_reach(query_idx, item_idx) & (
            query_idx != item_idx
        )
        super().offer_pairs(query_idx[is_candidate], item_idx[is_candidate])


def _find_neighbours_in_cell(
    metric: Tanimoto, k: int, bands_used: int, crowd: float, cell: pa.Table
) -> Iterator[pa.Table]:
    """Find each row's nearest neighbours in its bucket. Buckets larger than `crowd` are split with additional bands."""
    cell = cell.sort_by("id")
    buffer = _PrefilteredTopKBuffer(metric, k, cell)
    _, buckets, sizes = np.unique(
        cell["bucket"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(small_bucket_rows := np.flatnonzero(sizes[buckets] <= crowd)):
        buffer.compare(small_bucket_rows, buckets[small_bucket_rows])
    for bucket in np.flatnonzero(sizes > crowd):
        rows = np.flatnonzero(buckets == bucket)
        inner_lsh = MinHash.for_self_join(
            len(rows), metric.at_least, _INNER_RECALL, metric.n_bits
        )
        batches = np.array_split(rows, math.ceil(len(rows) / _HASH_BATCH_SIZE))
        for keys in np.concatenate(
            [inner_lsh.keys(buffer.words.take(batch), bands_used) for batch in batches]
        ).T:
            buffer.compare(rows, keys)
    rows, neighbour_rows, scores = buffer.best()
    matches = pa.table(
        {
            "id": cell["id"].take(rows),
            "other": cell["id"].take(neighbour_rows),
            "cost": -scores,
        }
    )
    yield matches.filter(rows != neighbour_rows)


def find_vector_neighbours(
    vectors: DataFrame, dimensions: int, k: int = 5, recall: float = 0.9
) -> DataFrame:
    """Find `k` approximate nearest neighbours per `(id, vector)` row, ranked by ascending squared Euclidean `distance`.

    Uses an inverted file (IVF) search: each vector is assigned to the cell of its nearest k-means centroid and compared
    with all vectors in its nearest cells. The probe count needed to reach `recall` is tuned against an exact search for
    a bounded sample. Unclustered data needs to probe a large fraction of the cells, so comparisons grow quadratically
    with table size. Small tables are searched exactly. Rows whose vector is not `dimensions` finite values are excluded.
    """
    if not 0 < recall < 1:
        raise ValueError(f"recall must lie between 0 and 1, got {recall}")

    tile_rows = Limit(
        CELL_ROWS.key,
        math.ceil(
            CELL_ROWS.default
            * _SHORT_VECTOR_DIMENSIONS
            / max(dimensions, _SHORT_VECTOR_DIMENSIONS)
        ),
    )
    exact_matcher = Matcher(SquaredDistance(), "id", "other", tile_rows=tile_rows)
    cell_matcher = Matcher(SquaredDistance(), "id", "other", ["cell"], tile_rows)

    def search(points: DataFrame, n_neighbours: int) -> DataFrame:
        spark = points.sparkSession
        n_points = points.count()
        queries = points.toDF("id", "query")
        items = points.toDF("other", "item")
        if n_points <= TILE_ROWS.of(spark):
            return exact_matcher.best(queries, items, n_neighbours).selectExpr(
                "id", "other", "score AS cost"
            )
        n_cells = min(
            max(_LEAST_CELLS, 2 * n_points // tile_rows.of(spark)), _MOST_CELLS
        )
        centroids, n_probes = _fit_centroids(
            points, n_cells, exact_matcher, n_neighbours, recall
        )
        logger.info("each vector visits %d of %d cells", n_probes, len(centroids))
        candidates = cell_matcher.shortlist(
            queries.withColumn(
                "cell", F.explode(_nearest_cells("query", centroids, n_probes))
            ),
            items.withColumn("cell", _nearest_cells("item", centroids, 1)[0]),
            n_neighbours,
        )
        matches = materialize(
            top_k(
                candidates.drop("cell"), ["id"], ["score", "other"], n_neighbours
            ).drop("rank")
        )

        # The cells probed for an outlier may contain too few points. Fall back to exact search for those few queries.
        incomplete = materialize(
            matches.groupBy("id")
            .count()
            .filter(F.col("count") < min(n_neighbours, n_points))
        )
        if not incomplete.isEmpty():
            fallback = exact_matcher.best(
                queries.join(incomplete, "id", "left_semi"), items, n_neighbours
            ).drop("rank")
            matches = matches.join(incomplete, "id", "left_anti").unionByName(fallback)
        return matches.selectExpr("id", "other", "score AS cost")

    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_vectors = vectors.filter((F.array_size("vector") == dimensions) & is_finite)
    neighbours = _search_deduplicated(
        valid_vectors.select("id", F.col("vector").alias("point")), k, search
    )
    return neighbours.withColumnRenamed("cost", "distance")


def _search_deduplicated(df: DataFrame, k: int, search: SearchFn) -> DataFrame:
    """Run `search` on deduplicated points, then join the results back to all input rows.

    Ties are broken by smallest id, so only the first `k + 1` duplicates of a point can appear as neighbours.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    df = materialize(df)
    eligible = top_k(df, ["point"], ["id"], k + 1)
    points = materialize(
        eligible.groupBy("point").agg(
            F.min("id").alias("id"), F.collect_list("id").alias("ids")
        )
    )
    id_mapping = points.select(
        F.col("id").alias("other"), F.explode("ids").alias("neighbour_id")
    )
    matches = search(points.select("id", "point"), k + 1).join(id_mapping, "other")
    neighbour_lists = matches.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("cost", "neighbour_id"))).alias("near")
    )
    per_point = points.join(neighbour_lists, "id").select("point", "near")
    neighbours = F.slice(
        F.filter("near", lambda entry: entry["neighbour_id"] != F.col("id")), 1, k
    )
    exploded = salted_join(df, per_point, ["point"], ["id"]).select(
        "id", F.posexplode(neighbours).alias("place", "entry")
    )
    return exploded.select(
        "id", "entry.neighbour_id", (F.col("place") + 1).alias("rank"), "entry.cost"
    )


def _fit_centroids(
    points: DataFrame,
    n_cells: int,
    exact_matcher: Matcher,
    n_neighbours: int,
    recall: float,
) -> tuple[np.ndarray, int]:
    """Fit up to `n_cells` k-means centroids and return them with the probe count needed to reach `recall`."""
    sample = (
        points.orderBy(F.xxhash64("id"), "id")
        .limit(_TRIAL_QUERIES + _SAMPLED_PER_CELL * n_cells)
        .toArrow()
    )
    n_holdout = min(_TRIAL_QUERIES, sample.num_rows // 2)
    train_points = to_matrix(sample["point"][n_holdout:]).astype(np.float64)
    centroids = train_points[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _centroid_distances(train_points, centroids).argmin(axis=1)
        centroids = np.array(
            [train_points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    holdout_queries = points.sparkSession.createDataFrame(sample[:n_holdout]).toDF(
        "id", "query"
    )
    ground_truth = exact_matcher.best(
        holdout_queries.withColumn(
            "route", _nearest_cells("query", centroids, len(centroids))
        ),
        points.toDF("other", "item").withColumn(
            "home", _nearest_cells("item", centroids, 1)[0]
        ),
        n_neighbours,
    )
    probe_histogram = (
        ground_truth.filter("id != other")
        .groupBy(F.expr("array_position(route, home)"))
        .count()
        .collect()
    )
    if not probe_histogram:
        return centroids, len(centroids)
    n_probes, n_found = np.array(probe_histogram).T
    # Reserve a third of the allowed miss rate as a margin for sampling error.
    return centroids, int(
        np.quantile(
            n_probes, recall + (1 - recall) / 3, weights=n_found, method="inverted_cdf"
        )
    )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return SquaredDistance().against(from_matrix(centroids))(from_matrix(points))


def _nearest_cells(vector_col: str, centroids: np.ndarray, n_cells: int) -> Column:
    """Return the indices of the `n_cells` nearest centroids, nearest first."""

    @F.arrow_udf("array<int>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        order = np.argsort(
            _centroid_distances(to_matrix(vectors), centroids), axis=1, kind="stable"
        )
        return from_matrix(order[:, :n_cells].astype(np.int32))

    return find_nearest.asNondeterministic()(vector_col)
