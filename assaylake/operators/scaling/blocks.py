"""Running aggregates over ordered groups of any size.

A plain window sends a whole group to one task. Here a large group is split into consecutive blocks, the window runs
within each block, and the aggregate of the preceding blocks is joined in from a table with one row per block. Groups
of ordinary size are not split and skip that extra pass.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assaylake.operators.scaling.sizing import (
    find_oversized_groups,
    prepare_join_side,
    sort_partition_count,
    task_count,
)
from assaylake.settings import BLOCK_ROWS
from assaylake.sources.workspace import materialize

BLOCK = "_block"

# Sentinel block ID for groups that are not split.
_UNSPLIT_BLOCK_ID = -(2**63)

# Up to this many blocks, processing a group in a single task is faster than running the extra passes.
_SPLIT_THRESHOLD_BLOCKS = 5


class _RunningAggregate(NamedTuple):
    """A running aggregate: how its values are aggregated, and how two partial results are combined."""

    name: str
    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @property
    def carried(self) -> str:
        return f"_carried_{self.name}"


@dataclass(frozen=True)
class BlockLayout:
    """Describes how a table's groups are split into blocks. Each row stores its block ID in the `BLOCK` column.

    `keys` must not be null; wrap nullable keys in a struct. `split` lists the blocks of the groups that were split,
    and is None if no group was split.
    """

    keys: list[str]
    split: DataFrame | None

    def running(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        *,
        within: Sequence[str] = (),
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        minima: Mapping[str, Column] | None = None,
        backward: bool = False,
    ) -> DataFrame:
        """Add aggregates over the group's strictly preceding rows, or its following rows if `backward` is set.

        `within` adds grouping columns; results are undefined where any of them is null. Sums start at 0. Maxima and
        minima start at null and ignore nulls.
        """
        aggregates = [
            *(
                _RunningAggregate(name, value.cast("long"), F.sum, _null_safe_add)
                for name, value in (sums or {}).items()
            ),
            *(
                _RunningAggregate(name, value, F.max, F.greatest)
                for name, value in (maxima or {}).items()
            ),
            *(
                _RunningAggregate(name, value, F.min, F.least)
                for name, value in (minima or {}).items()
            ),
        ]
        block_keys = [*self.keys, BLOCK, *within]
        prefixes = (
            None
            if self.split is None
            else _compute_block_prefixes(
                df, [*self.keys, *within], aggregates, backward
            )
        )
        if prefixes is not None:
            df = df.join(prefixes, block_keys, "left")

        def build_running_column(agg: _RunningAggregate) -> Column:
            in_block = agg.aggregate(agg.value).over(
                _preceding_rows_window(block_keys, order_by, backward)
            )
            return agg.combine(
                in_block, F.lit(None) if prefixes is None else F.col(agg.carried)
            )

        results = df.withColumns(
            {agg.name: build_running_column(agg) for agg in aggregates}
        )
        return results.drop(*(agg.carried for agg in aggregates))

    def join(
        self, df: DataFrame, per_group: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join one row per group to `df`, replicating it to each block so that large groups stay distributed."""
        if self.split is None:
            return df.join(per_group, self.keys, how)
        per_block = per_group.join(self.split, self.keys, "left").withColumn(
            BLOCK, F.coalesce(BLOCK, F.lit(_UNSPLIT_BLOCK_ID))
        )
        return df.join(per_block, [*self.keys, BLOCK], how)


def split_by_position(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> tuple[DataFrame, BlockLayout]:
    """Split large groups by `position_col`, which starts near 0, and deduplicate every group by position.

    The partition count is derived from the row count. A task sorts its rows once per window and holds all those
    sorts at once, so a fixed partition count, or one based on compressed size, would exhaust its memory.
    """
    spark = df.sparkSession
    block_size = BLOCK_ROWS.of(spark)
    out_of_range = ~F.col(position_col).between(0, _SPLIT_THRESHOLD_BLOCKS * block_size)
    n_rows, n_out_of_range = df.agg(F.count("*"), F.count_if(out_of_range)).first()
    large_groups = (
        prepare_join_side(df.filter(out_of_range).select(*keys).distinct())
        if n_out_of_range
        else None
    )

    def assign_blocks(large_df: DataFrame) -> DataFrame:
        return materialize(
            large_df.withColumn(BLOCK, F.expr(f"`{position_col}` div {block_size}"))
        )

    blocked_df, layout = _split_large_groups(
        df, list(keys), large_groups, assign_blocks
    )
    # Partitioning by a constant block ID would make Spark shuffle the rows again.
    partition_keys = [*keys] if large_groups is None else [*keys, BLOCK]
    return (
        blocked_df.repartition(
            sort_partition_count(spark, n_rows), *partition_keys
        ).dropDuplicates([*partition_keys, position_col]),
        layout,
    )


def split_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sized_like: DataFrame | None = None,
) -> tuple[DataFrame, BlockLayout]:
    """Split large groups into blocks by range partitioning on arbitrary sort columns.

    Group sizes are counted on `sized_like`, if given: a cheaper table with at least as many rows in every group.
    """
    sizing_df = df if sized_like is None else sized_like
    large_groups = find_oversized_groups(
        sizing_df,
        keys,
        _SPLIT_THRESHOLD_BLOCKS * BLOCK_ROWS.of(df.sparkSession),
        "_parts",
    )
    return _split_large_groups(
        df,
        list(keys),
        large_groups,
        lambda large_df: _assign_range_blocks(large_df, [*keys, *order_by]),
    )


def with_running_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Sum each of `counts` over the preceding rows of the group. Keys may be null."""
    df, layout = split_by_range(
        df.withColumn("_group", F.struct(*keys)), ["_group"], order_by
    )
    return layout.running(df, order_by, sums=counts).drop("_group", BLOCK)


def with_global_running_counts(
    df: DataFrame, order_by: Sequence[str], counts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Sum each of `counts` over all preceding rows of the whole table. Also return the grand totals."""
    blocked_df = _assign_range_blocks(df, order_by)
    values = {
        name: F.coalesce(value.cast("long"), F.lit(0)) for name, value in counts.items()
    }
    per_block = blocked_df.groupBy(BLOCK).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    block_sums = {row[BLOCK]: row for row in per_block.collect()}
    columns, totals = {}, {}
    for name, value in values.items():
        ordered_sums = (
            block_sums[block][name] if block in block_sums else 0
            for block in range(max(block_sums, default=0) + 1)
        )
        *offsets, totals[name] = accumulate(ordered_sums, initial=0)
        offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[{BLOCK}]")
        columns[name] = _null_safe_add(
            offset, F.sum(value).over(_preceding_rows_window([BLOCK], order_by))
        )
    return blocked_df.withColumns(columns).drop(BLOCK), totals


def _split_large_groups(
    df: DataFrame,
    keys: list[str],
    large_groups: DataFrame | None,
    assign_blocks: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, BlockLayout]:
    unsplit_df = df.withColumn(BLOCK, F.lit(_UNSPLIT_BLOCK_ID))
    if large_groups is None:
        return unsplit_df, BlockLayout(keys, None)
    split_df = assign_blocks(df.join(large_groups, keys, "left_semi"))
    layout = BlockLayout(keys, split_df.select(*keys, BLOCK).distinct())
    return (
        unsplit_df.join(large_groups, keys, "left_anti").unionByName(split_df),
        layout,
    )


def _assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Range boundaries come from a random sample. Materializing fixes them, so every later pass sees the same blocks.
    return materialize(
        df.repartitionByRange(task_count(df), *order_by).withColumn(
            BLOCK, F.spark_partition_id()
        )
    )


def _compute_block_prefixes(
    df: DataFrame, keys: list[str], aggregates: list[_RunningAggregate], backward: bool
) -> DataFrame | None:
    """For each block, aggregate the preceding blocks of its group."""
    # The optimizer pushes this filter below the union, so only the rows of split groups are read.
    split_df = df.filter(F.col(BLOCK) != _UNSPLIT_BLOCK_ID)
    totals = split_df.groupBy(*keys, BLOCK).agg(
        *(agg.aggregate(agg.value).alias(agg.carried) for agg in aggregates)
    )
    window = _preceding_rows_window(keys, [BLOCK], backward)
    prefixes = totals.withColumns(
        {
            agg.carried: agg.aggregate(F.col(agg.carried)).over(window)
            for agg in aggregates
        }
    )
    return prepare_join_side(
        prefixes.dropna("all", subset=[agg.carried for agg in aggregates])
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str], backward: bool = False
) -> WindowSpec:
    ordering = map(F.desc if backward else F.asc, order_by)
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
