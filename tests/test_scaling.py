import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.operators.scaling.blocks import (
    BLOCK,
    split_by_position,
    split_by_range,
    with_global_running_counts,
)
from assaylake.operators.scaling.components import connected_components
from assaylake.operators.scaling.groups import exact_medians, top_k
from assaylake.operators.scaling.joins import sharded_cross_join, salted_join
from assaylake.operators.scaling.sizing import (
    collect_if_small,
    materialize_with_size,
    prepare_join_side,
)
from tests.comparison import assert_same_rows
from tests.conftest import (
    NO_BROADCAST_CONF,
    SPLIT_GROUPS_CONF,
    configured,
    recorded_jobs,
)
from tests.rows import make_df


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed DataFrame where about half the rows have key 0. Positions have gaps, and some values are null."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice([0, rng.randrange(60)]),
            position,
            rng.choice("ab"),
            rng.choice([None, *map(float, range(40))]),
        )
        for position in rng.sample(range(-20, 900), 500)
    ]
    return make_df(spark, "key int, position bigint, part string, value double", rows)


@pytest.mark.usefixtures("either_limits")
@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("by_range", [False, True])
def test_running_aggregates_match_native_window(skewed, by_range, backward):
    blocked_df, blocks = (
        split_by_range(skewed, ["key"], ["position"])
        if by_range
        else split_by_position(skewed, ["key"], "position")
    )
    value = F.col("value")
    actual_df = blocks.running(
        blocked_df,
        ["position"],
        within=["part"],
        sums={"s": value},
        maxima={"hi": value},
        minima={"lo": value},
        backward=backward,
    )
    order = F.desc("position") if backward else F.asc("position")
    window = (
        Window.partitionBy("key", "part")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = {
        "s": F.zeroifnull(F.sum(value).over(window)).cast("long"),
        "hi": F.max(value).over(window),
        "lo": F.min(value).over(window),
    }
    assert_same_rows(
        actual_df.select(*skewed.columns, *expected_cols),
        skewed.withColumns(expected_cols),
    )


def test_hot_key_is_split_into_bounded_blocks(spark, skewed):
    with configured(spark, SPLIT_GROUPS_CONF):
        for (blocked_df, _), max_block_rows in (
            (split_by_position(skewed, ["key"], "position"), 13),
            (split_by_range(skewed, ["key"], ["position"]), 100),
        ):
            assert (
                blocked_df.groupBy("key", BLOCK).count().agg(F.max("count")).first()[0]
                <= max_block_rows
            )


def test_global_running_counts_and_totals(skewed):
    counts_df, totals = with_global_running_counts(
        skewed, ["position"], {"n": F.lit(1), "hot": F.col("key") == 0}
    )
    rows = sorted(skewed.collect(), key=lambda row: row.position)
    expected = [
        (row.position, i, sum(r.key == 0 for r in rows[:i]))
        for i, row in enumerate(rows)
    ]
    assert_same_rows(counts_df.select("position", "n", "hot"), expected)
    assert totals == {"n": 500, "hot": sum(row.key == 0 for row in rows)}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limits", [SPLIT_GROUPS_CONF, {**SPLIT_GROUPS_CONF, **NO_BROADCAST_CONF}]
)
def test_salted_join_matches_unsalted_join(spark, skewed, how, limits):
    facts = skewed.withColumn("key", F.when(F.col("position") % 5 != 0, F.col("key")))
    lookup = make_df(
        spark,
        "key int, label string",
        [(0, "x"), (0, "y"), (7, "z"), (None, "never"), (999, "unused")],
    )
    with configured(spark, limits):
        assert_same_rows(
            salted_join(facts, lookup, ["key"], ["position"], how),
            facts.join(lookup, "key", how),
        )


@pytest.mark.usefixtures("either_limits")
def test_exact_medians(skewed):
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    groups = defaultdict(list)
    for row in df.dropna(subset="value").collect():
        groups[row.key].append(row.value)
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(exact_medians(df, ["key"], {"median": "value"}), expected)


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark, skewed):
    order = [-F.col("value"), "position"]
    expected = top_k(skewed, ["key"], order, 20).toArrow()
    with configured(
        spark, {**SPLIT_GROUPS_CONF, "spark.sql.optimizer.windowGroupLimitThreshold": 5}
    ):
        assert_same_rows(top_k(skewed, ["key"], order, 20), expected)


def test_sharded_cross_join_returns_each_pair_once(spark):
    assert_same_rows(
        sharded_cross_join(spark.range(3).toDF("a"), spark.range(40).toDF("b")),
        [(a, b) for a in range(3) for b in range(40)],
    )


@pytest.mark.parametrize("limit", [settings.BROADCAST_ROWS, settings.BROADCAST_BYTES])
def test_skips_broadcast_and_collect_above_size_limit(spark, skewed, limit):
    def has_broadcast_hint() -> bool:
        return (
            "broadcast"
            in prepare_join_side(skewed)._jdf.queryExecution().analyzed().toString()
        )

    assert (
        has_broadcast_hint()
        and collect_if_small(skewed).num_rows
        == collect_if_small(skewed, {"part": 1}).num_rows
        == 500
    )
    with configured(spark, {limit.key: 499}):
        assert (
            not has_broadcast_hint()
            and collect_if_small(skewed) is None
            and collect_if_small(skewed, {"part": 1}) is None
        )


@pytest.mark.parametrize("batch", [5, 10_000])
def test_connected_components_of_long_chain_star_and_clique(spark, batch):
    chain = [(i, i + 1) for i in range(400)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    clique = [(a, b) for a in range(2000, 2012) for b in range(2000, 2012)]
    edges = make_df(
        spark,
        "a int, b int",
        random.Random(0).sample(chain + star + clique, 843) + [(5000, 5000)],
    )
    nodes_by_component = defaultdict(set)
    with configured(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch,
            settings.BLOCK_ROWS.key: batch,
        },
    ):
        for node, component in connected_components(edges, "a", "b").collect():
            nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(401)),
        set(range(1000, 1300)),
        set(range(2000, 2012)),
        {5000},
    ]
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


@pytest.mark.parametrize(("most_bytes", "fits"), [(80, True), (79, False)])
def test_materializes_and_measures_size_in_one_job(spark, most_bytes, fits):
    with configured(spark, {settings.BROADCAST_BYTES.key: most_bytes}), recorded_jobs(
        spark
    ) as jobs:
        materialized = materialize_with_size(spark.range(0, 10, numPartitions=7))
    assert (len(jobs), materialized.n_rows, materialized.fits) == (1, 10, fits)
    assert_same_rows(materialized.rows, spark.range(10))


def test_range_partition_sampling_does_not_double_count_rows(skewed):
    materialized = materialize_with_size(skewed.repartitionByRange(3, "position"))
    assert (
        materialized.n_rows
        == materialize_with_size(materialized.rows.orderBy("value")).n_rows
        == 500
    )


@pytest.mark.parametrize("condition", ["false", "id < 0"])
def test_prepare_join_side_returns_none_for_empty_input(spark, condition):
    empty_df = spark.range(10).filter(condition)
    assert (
        prepare_join_side(empty_df) is None
        and prepare_join_side(empty_df.distinct().join(spark.range(5), "id")) is None
    )
