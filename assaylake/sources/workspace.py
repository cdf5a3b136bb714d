"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession

from assaylake.sources.files import StorageFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Minimum checkpoint bytes per task once there are enough tasks to use every core.
_MIN_TASK_BYTES = 4 * 1024 * 1024

_TOTALS_OBSERVATION = "assaylake_totals"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlsplit(configured_dir).path.strip("./") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="assaylake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/assaylake-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and truncate its lineage. Excess small partitions are coalesced on read."""
    spark = df.sparkSession
    shared_folder(spark)
    checkpointed = df.checkpoint()
    parallelism = spark.sparkContext.defaultParallelism
    rdd = checkpointed._jdf.queryExecution().logical().rdd()
    if rdd.getNumPartitions() <= parallelism:
        return checkpointed
    num_partitions = max(
        parallelism,
        StorageFolder(spark, rdd.getCheckpointFile().get()).size() // _MIN_TASK_BYTES,
    )
    return (
        checkpointed.coalesce(num_partitions)
        if num_partitions < rdd.getNumPartitions()
        else checkpointed
    )


def materialize_with_totals(
    df: DataFrame, *totals: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize `df` and compute the integer aggregates `totals` in the same pass. Null totals are returned as 0."""
    observed = df.observe(
        _TOTALS_OBSERVATION,
        *(total.alias(f"total_{i}") for i, total in enumerate(totals)),
    )
    checkpointed = materialize(observed)
    # Read metrics from the executed plan: `Observation` waits for a listener event that may be dropped under load.
    metrics = observed._jdf.queryExecution().observedMetrics().get(_TOTALS_OBSERVATION)
    values = (
        map(metrics.get().get, range(len(totals)))
        if metrics.isDefined()
        else checkpointed.agg(*totals).first()
    )
    return checkpointed, [value or 0 for value in values]
