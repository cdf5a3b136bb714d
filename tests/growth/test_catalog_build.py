from assaylake.functions import bits
from assaylake.operators.catalog.records import build_catalog_rows
from assaylake.operators.chemistry.graph import with_graph
from assaylake.operators.chemistry.recipe import FeaturizationConfig
from assaylake.operators.scaling import sizing
from tests.comparison import assert_same_rows, get_executed_plan
from tests.rows import make_df, make_structures_df


def test_catalog_is_sorted_before_unpacking_vectors(spark, capsys):
    records = make_df(
        spark,
        "raw_structures",
        [{"record_id": n, "smiles": "C" * n} for n in range(1, 5)],
    )
    build_catalog_rows(
        records, FeaturizationConfig(make_df(spark, "atom_types", []))
    ).sortWithinPartitions("zinc_id").explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [zinc_id") == 1
    assert plan.index("AS ecfp") < plan.index("Sort [zinc_id")


def test_graph_partition_count_rounds_up_to_multiple_of_cores(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sizing, "task_count", lambda rows: cores + 1)
    assert (
        with_graph(
            make_structures_df(spark, ["C", "CC"]), "record_id"
        ).rdd.getNumPartitions()
        == 2 * cores
    )


def test_fingerprints_are_packed_before_join_shuffle(spark):
    records = make_structures_df(spark, ["CCO", "CCO", "c1ccccc1", "C(", "", None])
    config = FeaturizationConfig(make_df(spark, "atom_types", []))
    packed = config.describe(records.union(records), "record_id", packed=True)
    subplan = get_executed_plan(packed).split("AS words")[1]
    assert "SortMergeJoin" not in subplan and subplan.index(
        "posexplode(tokens"
    ) < subplan.index("Exchange")
    unpacked = packed.withColumn("bitstring", bits.words_to_bitstring("words")).drop(
        "words"
    )
    assert_same_rows(unpacked, config.describe(records.union(records), "record_id"))
