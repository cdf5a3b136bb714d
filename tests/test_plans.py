"""Test the physical plan properties that determine whether a job scales."""

import re

from assaylake.operators.search.exact import search_by_structure
from assaylake.plans import chemistry, clinical, conversations, search
from assaylake.sources.inputs import read_table
from tests.comparison import get_executed_plan
from tests.conftest import SPLIT_GROUPS_CONF, configured


def test_tokens_are_never_shuffled(spark, small_data):
    plan = get_executed_plan(chemistry.structure_atoms(spark, small_data))
    assert plan.count("Exchange") == 1 and plan.index("posexplode(tokens") < plan.index(
        "Exchange"
    )


def test_fingerprint_job_parses_structures_once_without_python_udfs(spark, small_data):
    plan = get_executed_plan(chemistry.circular_fingerprint(spark, small_data))
    assert plan.count("posexplode(tokens") == 1 and "Python" not in plan
    assert "ReadSchema: struct<record_id:bigint,smiles:string>" in plan


def test_exact_search_shuffles_only_top_k_per_partition(spark, small_data):
    plan = get_executed_plan(search.search_by_bitstring(spark, small_data))
    assert plan.count("Exchange") == 1 and plan.count("ArrowEvalPython") == 1
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit.*Partial.*MapInArrow.*FileScan", plan
    )


def test_indexed_search_pushes_down_zinc_id_filter(spark, small_data):
    scans = re.findall(
        "FileScan.*", get_executed_plan(search.indexed_search(spark, small_data))
    )
    assert (
        [scan for scan in scans if "zinc_id" in scan]
        == [scan for scan in scans if "PushedFilters: [In(zinc_id" in scan]
        != []
    )


def test_tool_jobs_push_down_event_kind_filter(spark, small_data):
    assert "PushedFilters: [In(kind, [final,tool_result])" in get_executed_plan(
        conversations.pair_tool_results(spark, small_data)
    )


def test_top_k_limit_is_applied_before_shuffle(spark, small_data):
    plan = get_executed_plan(clinical.latest_trials(spark, small_data))
    assert (
        re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)
        and "EqualTo(phase,III)" in plan
    )


def test_single_structure_search_avoids_nested_loop_join(spark, small_data):
    plan = get_executed_plan(
        search_by_structure("CCO", read_table(spark, small_data, "compounds"))
    )
    assert "NestedLoop" not in plan and "MapInArrow" in plan


def test_skewed_request_windows_are_partitioned_by_block(spark, small_data):
    with configured(spark, SPLIT_GROUPS_CONF):
        windows = re.findall(
            r"Window \[.*",
            get_executed_plan(conversations.segment_turns(spark, small_data)),
        )
    assert windows and all("_block" in window for window in windows)
