import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from assaylake import settings
from assaylake.session import get_session
from assaylake.sources.tables import Warehouse

# Low thresholds force the test data through the code paths for oversized groups and tables too large to broadcast.
SPLIT_GROUPS_CONF = {
    settings.BLOCK_ROWS.key: 7,
    settings.TILE_ROWS.key: 16,
    settings.BUCKET_ROWS.key: 6,
    settings.CELL_ROWS.key: 16,
}
NO_BROADCAST_CONF = {
    settings.BROADCAST_ROWS.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("sql")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@contextmanager
def configured(spark: SparkSession, values: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recorded_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@pytest.fixture(params=["whole groups", "split groups"])
def either_limits(request, spark) -> Iterator[None]:
    """Run a test with default and low row limits. Limits control partitioning and must not affect results."""
    with configured(
        spark, SPLIT_GROUPS_CONF if request.param == "split groups" else {}
    ):
        yield
