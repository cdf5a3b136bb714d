"""Equi-joins for skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.scaling.sizing import (
    SizedFrame,
    materialize_with_size,
    find_oversized_groups,
)
from assaylake.settings import BLOCK_ROWS, Limit


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: Limit = BLOCK_ROWS,
) -> DataFrame:
    """Inner or left join `facts`, in which any key may be hot, to a `lookup` with few rows per key.

    The rows of a hot key are salted by the hash of `salt_by`, and only that key's lookup rows are replicated.
    Finding hot keys costs one pass over the key columns of `facts`, so materialize `facts` if it is expensive.
    `lookup` is never broadcast: its size is not measured, and Spark's estimate for derived tables can be far too low.
    """
    on = list(on)
    hot_keys = find_oversized_groups(
        facts, on, rows_per_salt.of(facts.sparkSession), "_salts"
    )
    if hot_keys is None:
        return facts.join(lookup.hint("merge"), on, how)
    hot_keys = hot_keys.select(F.struct(*on).alias("_key"), "_salts")
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, F.struct(*on) == F.col("_key"), "left")

    facts = with_salt_counts(facts).select(
        *facts.columns, F.pmod(F.hash(*salt_by), n_salts).alias("_salt")
    )
    lookup = with_salt_counts(lookup).select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return facts.join(lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Materialize `lookup` and use a broadcast join if it is small enough, otherwise `salted_join`."""
    return join_sized_lookup(facts, materialize_with_size(lookup), on, salt_by, how)


def join_sized_lookup(
    facts: DataFrame,
    lookup: SizedFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like `lookup_join`, using a `lookup` whose size is already known."""
    if lookup.fits:
        return facts.join(F.broadcast(lookup.rows), list(on), how)
    return salted_join(facts, lookup.rows, on, salt_by, how)


def filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose keys occur in `other`, or drop them with `left_anti`. Key comparison is null-safe."""
    other_keys = other.select(*(F.col(key).alias(f"_wanted_{key}") for key in keys))
    return df.join(
        other_keys,
        reduce(and_, (F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys)),
        how,
    )


def sharded_cross_join(
    cells: DataFrame, categories: DataFrame, n_shards: int = 16
) -> DataFrame:
    """Cross join `cells` and `categories` to build the full grid for a zero-filled report.

    Categories are hashed into shards and cells are replicated to each, so no task or broadcast holds a whole side.
    """
    replicated = cells.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    sharded = categories.withColumn(
        "_shard", F.pmod(F.hash(*categories.columns), F.lit(n_shards))
    )
    return replicated.join(sharded, "_shard").drop("_shard")
