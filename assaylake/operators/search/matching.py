"""Exact matching of a query table against an item table, without materializing the cross join.

Scores are computed as small matrices inside tasks, and each task emits only candidates for the final result.
If the query table is small enough, it is broadcast and the items are scanned without a shuffle. Otherwise both sides
are partitioned into bounded-size tiles, so even a single skewed group is spread over many evenly sized tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from assaylake.operators.scaling.groups import top_k
from assaylake.operators.scaling.sizing import collect_if_small, prepare_join_side
from assaylake.operators.search.metrics import Metric, Pairs
from assaylake.operators.search.shortlists import MATRIX_CELLS, TopKBuffer
from assaylake.settings import SHUFFLE_PARTITIONS, TILE_ROWS, Limit

# Number of matches a task buffers before emitting a batch.
_MATCH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Matcher:
    """Scores the `query` column of one table against the `item` column of another, for rows with equal `on` join keys.

    `query_key` and `item_key` identify the rows of each side, and `item_key` breaks ties. Each result row contains the
    `score` and all other query and item columns. Narrow rows allow a larger `tile_rows`, which reduces replication.
    """

    metric: Metric
    query_key: str
    item_key: str
    on: Sequence[str] = ()
    tile_rows: Limit = TILE_ROWS

    def best(self, queries: DataFrame, items: DataFrame, k: int | str) -> DataFrame:
        """Return the top `k` items per query with a 1-based `rank`. `k` is an integer or a query column name."""
        queries = queries.withColumn(
            "_k", F.lit(k) if isinstance(k, int) else F.col(k)
        ).filter("_k > 0")
        collected = self._fetch(queries)
        if isinstance(k, int):
            max_k = k
        else:
            max_k = (
                queries.agg(F.max("_k")).first()[0]
                if collected is None
                else pc.max(collected["_k"]).as_py()
            )
        order_by = ["_cost", self.item_key]
        ranked = top_k(
            self._candidates(queries, items, collected),
            [self.query_key],
            order_by,
            max_k or 0,
        )
        return ranked.filter("rank <= _k").drop("_k", "_cost")

    def shortlist(self, queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
        """Return an unranked superset of the top `k` items per query and group."""
        return self.all(queries.withColumn("_k", F.lit(k)), items).drop("_k")

    def all(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return all pairs that match under the metric."""
        return self._candidates(queries, items, self._fetch(queries)).drop("_cost")

    def _fetch(self, queries: DataFrame) -> pa.Table | None:
        return (
            None
            if self.on
            else collect_if_small(queries, {"query": self.metric.query_bytes()})
        )

    def _candidates(
        self, queries: DataFrame, items: DataFrame, collected: pa.Table | None
    ) -> DataFrame:
        query_fields = [field for field in queries.schema if field.name != "query"]
        item_fields = [
            field for field in items.schema if field.name not in ("item", *self.on)
        ]
        score_fields = [StructField(name, DoubleType()) for name in ("score", "_cost")]
        schema = StructType(
            [
                StructField(field.name, field.dataType)
                for field in query_fields + item_fields
            ]
            + score_fields
        )
        kernel = _MatchKernel(
            self.metric,
            self.item_key,
            [f.name for f in query_fields],
            [f.name for f in item_fields],
        )
        if collected is None:
            query_tiles, item_tiles = self._tiles(queries, items)
            return query_tiles.cogroup(item_tiles).applyInArrow(
                lambda left, right: kernel.match(left, right), schema
            )
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            collected.combine_chunks()
        )
        tile_rows = self.tile_rows.of(queries.sparkSession)

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in _coalesce_batches(batches, tile_rows):
                for matches in kernel.match_in_parts(broadcast_queries.value, tile):
                    yield from matches.to_batches()

        return items.mapInArrow(match_partition, schema)

    def _tiles(
        self, queries: DataFrame, items: DataFrame
    ) -> tuple[GroupedData, GroupedData]:
        """Group both sides by tile, hashing each row to one tile on its side and replicating it across the other's."""
        spark = queries.sparkSession
        join_keys = list(self.on)
        tagged = queries.select(*join_keys, F.lit(True).alias("_asks")).union(
            items.select(*join_keys, F.lit(False))
        )
        tile_counts = tagged.groupBy(*join_keys).agg(
            F.ceil(F.count_if("_asks") / self.tile_rows.of(spark))
            .cast("int")
            .alias("_n_query_tiles"),
            F.ceil(F.count_if(~F.col("_asks")) / self.tile_rows.of(spark))
            .cast("int")
            .alias("_n_item_tiles"),
        )
        large_groups = (
            prepare_join_side(
                tile_counts.filter("_n_query_tiles > 1 OR _n_item_tiles > 1")
            )
            if join_keys
            else None
        )
        default_counts = (
            {"_n_query_tiles": 1, "_n_item_tiles": 1}
            if join_keys
            else tile_counts.first().asDict()
        )
        tile_keys = [*join_keys, "_query_tile", "_item_tile"]

        def n_tiles(side: str) -> Column:
            name = f"_n_{side}_tiles"
            return F.greatest(
                F.lit(default_counts[name]) if large_groups is None else F.col(name),
                F.lit(1),
            )

        def group_by_tile(
            df: DataFrame, key: str, side: str, other_side: str
        ) -> GroupedData:
            df = (
                df if large_groups is None else df.join(large_groups, join_keys, "left")
            ).withColumns(
                {
                    f"_{side}_tile": F.pmod(F.hash(key), n_tiles(side)),
                    f"_{other_side}_tile": F.explode(
                        F.sequence(F.lit(0), n_tiles(other_side) - 1)
                    ),
                }
            )
            # Use a fixed partition count because tiles take far longer to process than their byte size suggests.
            df = df.repartition(SHUFFLE_PARTITIONS.of(spark), *tile_keys)
            # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
            return df.toDF(*df.columns).groupBy(*tile_keys)

        return group_by_tile(queries, self.query_key, "query", "item"), group_by_tile(
            items, self.item_key, "item", "query"
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least `n_rows` rows. The last table may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class _MatchKernel:
    """Matches one block of queries against one block of items within a task."""

    metric: Metric
    item_key: str
    query_columns: list[str]
    item_columns: list[str]

    def match(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        batches = list(self.match_in_parts(queries, items))
        empty = np.empty(0, np.int64)
        return (
            pa.concat_tables(batches)
            if batches
            else self._rows(queries, items, (empty, empty), np.empty(0))
        )

    def match_in_parts(self, queries: pa.Table, items: pa.Table) -> Iterator[pa.Table]:
        if not queries.num_rows or not items.num_rows:
            return
        items = items.sort_by(self.item_key)
        item_values = items["item"].combine_chunks()
        if "_k" in queries.column_names:
            yield from self._best(queries, items, item_values)
            return
        scorer = self.metric.against(item_values)
        batch_size = max(1, MATRIX_CELLS // items.num_rows)
        for start in range(0, queries.num_rows, batch_size):
            batch = queries.slice(start, batch_size)
            query_values = batch["query"].combine_chunks()
            scores = scorer(query_values).astype(np.float64, copy=False)
            pairs = np.nonzero(~np.isnan(scores))
            yield self._rows(
                batch,
                items,
                pairs,
                self.metric.refine(query_values, item_values, pairs, scores[pairs]),
            )

    def _best(
        self, queries: pa.Table, items: pa.Table, item_values: pa.Array
    ) -> Iterator[pa.Table]:
        cumulative_matches = np.minimum(
            queries["_k"].to_numpy(), len(item_values)
        ).cumsum()
        batch_starts = np.flatnonzero(
            np.diff(cumulative_matches // _MATCH_BATCH_SIZE, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, queries.num_rows]):
            batch = queries.slice(start, stop - start)
            query_values = batch["query"].combine_chunks()
            buffer = TopKBuffer(self.metric, batch["_k"].to_numpy())
            buffer.scan(
                query_values,
                item_values,
                np.arange(len(query_values)),
                np.arange(len(item_values)),
            )
            rows, cols, scores = buffer.best()
            yield self._rows(
                batch,
                items,
                (rows, cols),
                self.metric.refine(query_values, item_values, (rows, cols), scores),
            )

    def _rows(
        self, queries: pa.Table, items: pa.Table, pairs: Pairs, scores: np.ndarray
    ) -> pa.Table:
        left = queries.select(self.query_columns).take(pairs[0])
        right = items.select(self.item_columns).take(pairs[1])
        names = [*self.query_columns, *self.item_columns, "score", "_cost"]
        return pa.table(
            [*left.columns, *right.columns, scores, self.metric.cost(scores)],
            names=names,
        )
