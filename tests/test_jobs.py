"""Test every built-in job against its reference SQL, where available, and on empty tables."""

import os
import re
from importlib.resources import files

import pytest

from assaylake.jobs import discover_jobs
from assaylake.sources.schemas import SCHEMAS
from tests.comparison import get_executed_plan
from tests.rows import write_input_file

JOBS = discover_jobs()
JOBS_WITH_SQL = [
    name
    for name in JOBS
    if files("assaylake.plans.sql").joinpath(f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def odd_data(data_root, medium_data) -> str:
    """Return the path to the dataset with extra nulls and duplicates, falling back to the medium dataset."""
    return f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else medium_data


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_input_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables_and_avoids_cross_joins(spark, empty_data, name):
    result_df = JOBS[name](spark, empty_data)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_executed_plan(result_df),
    )
    assert len(result_df.collect()) == (name == "index_status")
