"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups are assigned, largest first, to the least-loaded shard. The schedule depends only on the number of groups of each
size, and a corpus of n bytes has fewer than sqrt(2n) distinct sizes. The heap-based scheduler therefore runs on the
size histogram, and each group looks up its shard by its rank among the groups of the same size.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.keys import KEY_COLUMNS, wrap_with_row_key, row_key
from assaylake.operators.scaling.blocks import with_global_running_counts
from assaylake.operators.scaling.joins import salted_join
from assaylake.sources.workspace import materialize

_SHARD_RANGES_TYPE = pa.list_(pa.struct([("shard", pa.int32()), ("stop", pa.int64())]))
_SCHEDULE_SCHEMA = pa.schema(
    [("group_size", pa.int64()), ("turns", _SHARD_RANGES_TYPE)]
)


def schedule_groups(
    histogram: Iterable[tuple[int, int]], shards: int
) -> Iterator[tuple[int, Counter]]:
    """Yield per-shard group counts for each `(size, count)`, given largest first. Ties go to the lowest shard ID."""
    heap = [(0, shard) for shard in range(shards)]
    for size, count in histogram:
        assigned = Counter()
        if count > 8 * shards:
            assigned = _bulk_assign_groups(heap, size, count)
            heap = sorted(
                (load + size * assigned[shard], shard) for load, shard in heap
            )
        for _ in range(count - assigned.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            assigned[shard] += 1
        yield size, +assigned


def _bulk_assign_groups(heap: list[tuple[int, int]], size: int, count: int) -> Counter:
    """Assign groups in bulk, up to the highest target load that all shards can reach with `count` groups."""

    def groups_needed(target_load: int) -> Counter:
        return Counter(
            {shard: max(0, -((load - target_load) // size)) for load, shard in heap}
        )

    targets = range(heap[0][0], heap[0][0] + size * count + 1)
    return groups_needed(
        targets[
            bisect_right(
                targets, count, key=lambda target: groups_needed(target).total()
            )
            - 1
        ]
    )


def assign_shards(
    documents: DataFrame, shards: int, group: Column | str | None = None
) -> DataFrame:
    """Return `(doc_id, size, text_crc32, shard, slot)` for each `(doc_id, text)` row, without shuffling the text.

    `size` is the text's length in UTF-8 bytes plus one for a separator. Rows with the same `group` (the text by
    default) go to the same shard; nulls form one group. `slot` numbers each shard's rows consecutively from 0, ordered
    by group. Shard loads differ by at most the size of the largest group.

    Null text is treated as empty. Duplicate rows and rows with a null ID each get their own slot. Groups of equal size
    are ordered by digest, so the result is independent of the input partitioning. Other columns are ignored.
    """
    return _compute_shard_assignments(documents, shards, group).drop(*KEY_COLUMNS)


def write_shards(
    documents: DataFrame, path: str, shards: int, group: Column | str | None = None
) -> None:
    """Write the rows as Parquet to the new directory `path`, partitioned into `shard=N` subdirectories.

    Every task writes to every shard, so no shard is bottlenecked on one task. An existing `shard` column is replaced.
    """
    assignments = (
        _compute_shard_assignments(documents, shards, group)
        .select(*KEY_COLUMNS, "shard")
        .distinct()
    )
    columns = (
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() != "shard"
    )
    sharded = wrap_with_row_key(documents, "doc_id", _group_digest(group)).join(
        assignments, KEY_COLUMNS
    )
    sharded.select(*columns, "shard").write.partitionBy("shard").parquet(path)


def _group_digest(group: Column | str | None) -> Column:
    group_key = (
        F.coalesce("text", F.lit("")) if group is None else F.to_json(F.struct(group))
    )
    return F.unhex(F.md5(group_key))


def _compute_shard_assignments(
    documents: DataFrame, shards: int, group: Column | str | None
) -> DataFrame:
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    data = F.coalesce("text", F.lit("")).cast("binary")
    digest = _group_digest(group)
    rows = materialize(
        documents.select(
            *row_key("doc_id", digest),
            "doc_id",
            (F.length(data).cast("long") + 1).alias("size"),
            F.crc32(data).alias("text_crc32"),
            digest.alias("group"),
        )
    )
    group_sizes = rows.groupBy("group").agg(
        F.sum("size").alias("group_size"), F.count("*").alias("members")
    )
    ranked, _ = with_global_running_counts(
        group_sizes.withColumn("order", -F.col("group_size")),
        ["order", "group"],
        {"rank": F.lit(1)},
    )
    shard_range = F.filter("turns", lambda entry: entry["stop"] > F.col("rank"))[0]
    groups = salted_join(
        ranked, _build_schedule_table(ranked, shards), ["group_size"], ["group"]
    )
    groups = materialize(
        groups.select("group", "members", shard_range["shard"].alias("shard"))
    )

    row_counts = dict(groups.groupBy("shard").agg(F.sum("members")).collect())
    shard_offsets = accumulate(
        (row_counts.get(shard, 0) for shard in range(shards)), initial=0
    )
    sharded = salted_join(rows, groups.drop("members"), ["group"], KEY_COLUMNS)
    numbered, _ = with_global_running_counts(
        sharded, ["shard", "group", "doc_id", "text_crc32"], {"before": F.lit(1)}
    )
    slot = F.col("before") - F.expr(
        f"array({', '.join(f'{offset}L' for offset in shard_offsets)})[shard]"
    )
    return numbered.select(
        *KEY_COLUMNS, "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def _build_schedule_table(groups: DataFrame, shards: int) -> DataFrame:
    """Build a lookup table from group size to its shards, each with an exclusive upper bound on global group rank."""
    histogram = (
        groups.groupBy("group_size")
        .count()
        .toArrow()
        .sort_by([("group_size", "descending")])
    )
    sizes, counts = (map(int, column.to_numpy()) for column in histogram.columns)

    def iter_entries() -> Iterator[dict]:
        rank = 0
        for size, assigned in schedule_groups(zip(sizes, counts), shards):
            stops = [
                rank + running_count for running_count in accumulate(assigned.values())
            ]
            yield {"group_size": size, "turns": list(zip(assigned, stops))}
            rank = stops[-1]

    tables = (
        pa.Table.from_pylist(list(batch), _SCHEDULE_SCHEMA)
        for batch in batched(iter_entries(), 10_000)
    )
    return groups.sparkSession.createDataFrame(
        pa.concat_tables([_SCHEDULE_SCHEMA.empty_table(), *tables])
    )
