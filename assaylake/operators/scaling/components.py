"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.settings import BLOCK_ROWS
from assaylake.sources.workspace import materialize, materialize_with_totals


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return `(node, component)` for every node with an edge. A component's label is an arbitrary member node.

    Each iteration labels every node with its lowest-hash neighbour and merges nodes that share a label. The graph
    shrinks by a constant factor per iteration regardless of its shape, so long chains need logarithmically many
    iterations, and no adjacency list is ever collected. Once the remaining edges fit in one block, the map-side
    combine alone completes the contraction.
    """
    max_local_edges = BLOCK_ROWS.of(edges.sparkSession)
    edges = edges.select(F.col(src_col).alias("a"), F.col(dst_col).alias("b"))
    label_history = []
    for seed in count():
        hashes = {f"{end}_hash": F.xxhash64(end, F.lit(seed)) for end in "ab"}
        edges, (n_edges,) = materialize_with_totals(edges, F.count("*"))
        if n_edges <= max_local_edges:
            break
        edges = materialize(
            edges.withColumns(hashes).mapInArrow(_contract_batches, edges.schema)
        )
        endpoints = edges.withColumns(hashes).withColumn(
            "node", F.explode(F.array("a", "b"))
        )
        min_endpoint = F.least(
            *(
                F.struct(F.col(f"{end}_hash").alias("hash"), F.col(end).alias("name"))
                for end in "ab"
            )
        )
        labels = materialize(
            endpoints.groupBy("node").agg(F.min(min_endpoint)["name"].alias("name"))
        )
        label_history.append(labels)
        relabelled = (
            edges.join(labels.toDF("a", "x"), "a")
            .join(labels.toDF("b", "y"), "b")
            .filter("x != y")
        )
        edges = relabelled.selectExpr(
            "least(x, y) AS a", "greatest(x, y) AS b"
        ).distinct()

    components = (
        edges.withColumns(hashes)
        .coalesce(1)
        .mapInArrow(_contract_partition, edges.schema)
        .toDF("node", "name")
    )
    for labels in reversed(label_history):
        joined = labels.join(components.toDF("name", "later"), "name", "left")
        components = joined.select("node", F.coalesce("later", "name").alias("name"))
    return components.toDF("node", "component")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield from _contract_batches(iter([pa.concat_batches(all_batches)]))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the lowest-hash node reachable within its batch, as a map-side combine."""
    for batch in batches:
        encoded = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(encoded.dictionary), np.int64)
        hashes[codes] = np.concatenate([batch["a_hash"], batch["b_hash"]])
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[codes].reshape(2, -1)
        root = np.arange(len(hash_order))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = encoded.dictionary.take(hash_order)
        yield pa.record_batch({"a": nodes, "b": nodes.take(root)})
