"""Size checks that guard every broadcast, and task counts that scale with data size."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from assaylake.settings import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    SHUFFLE_PARTITIONS,
    SORT_ROWS,
)
from assaylake.sources.workspace import materialize_with_totals

# Target input bytes per compute-heavy task: while cores are idle, and once all are busy.
_BYTES_PER_IDLE_CORE = 4 * 1024
_BYTES_PER_TASK = 1024 * 1024

# Target rows per sort task while cores are idle.
_ROWS_PER_IDLE_CORE = 5_000


class SizedFrame(NamedTuple):
    """A materialized DataFrame, its row count, and whether it is within the broadcast limits."""

    rows: DataFrame
    n_rows: int
    fits: bool


def task_count(df: DataFrame) -> int:
    """Return the number of tasks for compute-heavy work on `df`, based on Spark's size estimate."""
    spark = df.sparkSession
    n_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_tasks = max(
        min(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_IDLE_CORE),
        n_bytes // _BYTES_PER_TASK,
        2,
    )
    return min(n_tasks, SHUFFLE_PARTITIONS.of(spark))


def sort_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for sorting `n_rows` that keeps partition size bounded as the table grows."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_IDLE_CORE
    )
    return max(min_partitions, n_rows // SORT_ROWS.of(spark) + 1)


def repartition_for_compute(
    df: DataFrame,
    *keys: str,
    sized_like: DataFrame | None = None,
    whole_waves: bool = False,
) -> DataFrame:
    """Repartition compute-heavy rows that adaptive execution would coalesce because of their small byte size.

    Spark overestimates the size of join output; pass `sized_like` to use another table's estimate. For long tasks
    that outnumber the cores, `whole_waves` rounds up to a multiple of the core count so none idles in the last wave.
    """
    n_tasks = task_count(df if sized_like is None else sized_like)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if whole_waves and n_tasks > cores:
        n_tasks += -n_tasks % cores
    return df.repartition(n_tasks, *keys)


def materialize_with_size(df: DataFrame) -> SizedFrame:
    """Materialize `df` and measure its size in the same pass."""
    materialized, (n_rows, n_bytes) = materialize_with_totals(df, *_size_aggregates())
    return SizedFrame(
        materialized, n_rows, _within_broadcast_limits(df.sparkSession, n_rows, n_bytes)
    )


def prepare_join_side(df: DataFrame) -> DataFrame | None:
    """Materialize a typically small join side, with a broadcast hint if it is small enough. Return None if empty.

    A larger side gets no hint and is joined by shuffle, where adaptive execution splits skewed partitions.
    """
    df, n_rows, can_broadcast = materialize_with_size(df)
    if n_rows == 0:
        return None
    return F.broadcast(df) if can_broadcast else df


def collect_if_small(
    df: DataFrame, column_bytes: Mapping[str, int | None] | None = None
) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it exceeds the broadcast limits.

    The sizing pass is skipped if `column_bytes` gives the size of every non-numeric column.
    """
    known_sizes = column_bytes or {}
    sizes = [
        8 if isinstance(field.dataType, NumericType) else known_sizes.get(field.name)
        for field in df.schema
    ]
    if None in sizes:
        n_rows, n_bytes = df.agg(*_size_aggregates()).first()
        return (
            df.toArrow()
            if _within_broadcast_limits(df.sparkSession, n_rows, n_bytes or 0)
            else None
        )
    max_rows = min(
        BROADCAST_ROWS.of(df.sparkSession),
        BROADCAST_BYTES.of(df.sparkSession) // sum(sizes),
    )
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], most: int, name: str
) -> DataFrame | None:
    """Return groups with more than `most` rows, or None if there are none.

    The column `name` holds the number of splits each group needs.
    """
    split_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / most).cast("int").alias(name)
    )
    return prepare_join_side(split_counts.filter(F.col(name) > 1))


def _size_aggregates() -> tuple[Column, Column]:
    """Return aggregate expressions for the row count and the size in bytes when serialized as JSON."""
    return F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))


def _within_broadcast_limits(spark: SparkSession, n_rows: int, n_bytes: int) -> bool:
    return n_rows <= BROADCAST_ROWS.of(spark) and n_bytes <= BROADCAST_BYTES.of(spark)
