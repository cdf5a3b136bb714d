"""Per-group selections and statistics that reduce their input before it is shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.scaling.blocks import with_running_counts

# Up to this rank, Spark limits each input partition to its top rows before shuffling for a ranking window.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls rank lowest."""
    latest_first = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in order_by)
    )
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1.

    `order_by` takes expressions without a sort direction. They are sorted ascending, nulls first.
    """
    if k <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(F.col(rank_col) <= k)
    ranked = with_running_counts(
        df.withColumn("_order", F.struct(*order_by)),
        keys,
        ["_order"],
        {rank_col: F.lit(1)},
    )
    return (
        ranked.filter(F.col(rank_col) < k)
        .withColumn(rank_col, (F.col(rank_col) + 1).cast("int"))
        .drop("_order")
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column | str],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the exact median of each of `values` per group, ignoring nulls. Groups with only nulls are omitted.

    Spark's built-in `median` holds a group's distinct values in one buffer. This counts each distinct value instead,
    and finds the median from the cumulative counts. `weight_col` optionally gives each row's frequency weight.
    """
    measures = F.explode(
        F.create_map(
            *(part for name, value in values.items() for part in (F.lit(name), value))
        )
    )
    series_keys = [*keys, "_measure"]
    counts = (
        df.select(
            *keys,
            measures.alias("_measure", "_value"),
            (F.col(weight_col) if weight_col else F.lit(1)).alias("_n")
        )
        .filter(F.col("_value").isNotNull())
        .groupingSets([[*series_keys, "_value"], series_keys], *series_keys, "_value")
        .agg(F.sum("_n").alias("_n"))
    )
    # Each series' subtotal row has a null value and sorts first, so the running sum propagates it to the other rows.
    is_total = F.col("_value").isNull()
    cumulative_counts = with_running_counts(
        counts,
        series_keys,
        ["_value"],
        {
            "_total": F.when(is_total, F.col("_n")),
            "_below": F.when(~is_total, F.col("_n")),
        },
    )
    median_rows = cumulative_counts.filter(
        ~is_total & F.expr("2 * _below <= _total AND 2 * (_below + _n) >= _total")
    )
    return median_rows.groupBy(*keys).agg(
        *(
            F.avg(F.when(F.col("_measure") == name, F.col("_value"))).alias(name)
            for name in values
        )
    )


def combine_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Combine summaries that each have one row per key into one row per key. Null keys match each other."""
    unioned = summaries[0]
    for summary in summaries[1:]:
        unioned = unioned.unionByName(summary, allowMissingColumns=True)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )
