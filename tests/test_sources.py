from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.sources import workspace
from assaylake.sources.inputs import (
    CSV_OPTIONS,
    MissingColumnsError,
    read_with_schema_check,
    read_table,
)
from assaylake.sources.tables import (
    KeyedTable,
    RevisionedTable,
    TableNotFoundError,
    Warehouse,
)
from tests.comparison import assert_same_rows
from tests.conftest import configured, recorded_jobs
from tests.rows import make_df


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_records_round_trip_with_schema_check_in_every_format(
    spark, medium_data, tmp_path, file_format
):
    records = read_table(spark, medium_data, "raw_structures")
    options = {
        **(CSV_OPTIONS if file_format == "csv" else {}),
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    options |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    records.selectExpr("1 AS extra", *reversed(records.columns)).write.save(
        str(tmp_path / "whole"), file_format, **options
    )
    records.drop("smiles").write.save(str(tmp_path / "partial"), file_format, **options)
    assert_same_rows(
        read_with_schema_check(
            spark, str(tmp_path / "whole"), "raw_structures", file_format
        ),
        records,
    )
    with pytest.raises(MissingColumnsError, match="smiles"):
        read_with_schema_check(
            spark, str(tmp_path / "partial"), "raw_structures", file_format
        )


def test_replace_overwrites_rows_and_schema(spark, warehouse):
    table = warehouse.table("things")
    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        table.read()
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0").selectExpr("string(id) AS text"))
    table.register()
    assert spark.table("things").columns == ["text"]
    assert_same_rows(spark.sql("SELECT * FROM things"), [("1",), ("2",)])
    assert len(table.superseded_paths()) == 1


def test_schema_is_cached_and_refreshed_after_external_write(spark, warehouse):
    writer = warehouse.table("things")
    reader = warehouse.table("things")
    writer.replace(
        spark.range(3)
        .withColumn("pair", F.array("id", "id"))
        .withMetadata("id", {"unit": "mg"})
    )
    inferred_schema = reader.read().schema
    with recorded_jobs(spark) as jobs:
        assert writer.read().schema == reader.read().schema == inferred_schema
    assert not jobs
    writer.replace(spark.range(1).selectExpr("string(id) AS text"))
    assert_same_rows(reader.read(), [("0",)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("things")
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert not table.exists()
    table.replace(spark.range(2))
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_append_is_idempotent_per_tag(spark, warehouse):
    table = warehouse.table("things")
    for tag in ("a-1", "a-1", "a-2", None):
        table.append(spark.range(1), tag)
    assert table.read().count() == 3


@pytest.mark.parametrize("pending", [1, 64])
def test_upsert_keeps_highest_version_regardless_of_order_or_compaction(
    spark, warehouse, pending
):
    table = KeyedTable(warehouse, "things", ["key"], ["version"])
    batches = [
        [("a", 2, "new"), ("a", 1, "old"), (None, 1, "x")],
        [("a", 1, "old"), ("b", 1, "b")],
        [(None, 3, "y")],
    ]
    with configured(spark, {settings.PENDING_BATCHES.key: pending}):
        for batch in batches:
            table.upsert(make_df(spark, "key string, version int, value string", batch))
    assert_same_rows(table.read(), [("a", 2, "new"), ("b", 1, "b"), (None, 3, "y")])
    assert len(table.current_versions()) == min(pending, 3)


def test_compaction_skips_base_version_larger_than_new_batches(spark, warehouse):
    table = RevisionedTable(warehouse, "things", ["id"])
    with configured(spark, {settings.PENDING_BATCHES.key: 2}):
        for size, value in ((50_000, "old"), (2, "newer"), (1, "newest")):
            table.put(spark.range(size).selectExpr("id", f"'{value}' AS value"))
    assert [version.number for version in table.current_versions()] == [1, 4]
    assert_same_rows(
        table.read().groupBy("value").count(),
        [("old", 49_998), ("newer", 1), ("newest", 1)],
    )


def test_put_keeps_latest_revision_per_key(spark, warehouse):
    table = RevisionedTable(warehouse, "things", ["id"])
    table.put(spark.range(2).selectExpr("id", "'z' AS value"))
    table.put(spark.range(1).selectExpr("id", "'a' AS value"))
    assert_same_rows(table.read(), [(0, "a", 2), (1, "z", 1)])


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="table name"):
        warehouse.table("../elsewhere")


def test_rejects_glob_pattern_in_warehouse_path(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Warehouse(spark, str(tmp_path / "tables[1]"))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(workspace.scratch_folder(spark)).parent == checkpoint_dir


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_rejects_temp_dir_fallback_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace._temporary_folder(master)


def count_scanned_rows(df) -> int:
    """Collect `df` and return the number of rows output by its Parquet scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize("key", ["id", "format_string('key%07d', id)"])
def test_lookup_skips_parquet_pages_between_keys(spark, warehouse, key):
    n_rows, table = 400_000, warehouse.table("sorted")
    ids_df = spark.range(0, n_rows, numPartitions=1)
    table.replace(ids_df.selectExpr(f"{key} AS key", "id"))
    boundary_ids = [*range(12), *range(n_rows - 12, n_rows)]
    matched_df = table.read_matching(
        ids_df.filter(ids_df.id.isin(boundary_ids)).selectExpr(f"{key} AS key"), ["key"]
    )
    assert count_scanned_rows(matched_df) < n_rows / 5
    assert sorted(row.id for row in matched_df.collect()) == boundary_ids
