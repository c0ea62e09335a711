"""Physical plans: filters and columns reach the scan, no Python or pairwise joins."""

from __future__ import annotations

import os

import pytest

from bundlelake.plans import analytics, resources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_type_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(resources.flat_observations(spark, sf001))
    assert "PushedFilters: [IsNotNull(resource_type), EqualTo(resource_type,Observation)]" in plan
    scan = [line for line in plan.splitlines() if "staged_resources" in line][0]
    assert "load_timestamp" not in scan and "source_file" not in scan


@pytest.mark.parametrize("query", [
    analytics.encounters_by_org_class, analytics.readmission_30d, analytics.wait_time,
    analytics.provider_efficiency, analytics.cohort_compare, analytics.chronic_prevalence,
    analytics.fact_encounter, analytics.encounters_by_specialty,
    resources.coverage_all, resources.careplan_careteam,
    resources.care_team_participants, resources.claim_info_by_sequence,
    resources.patient_extension_map, analytics.monthly_utilization,
])
def test_no_python_and_no_pairwise_joins(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{query.__name__}: {node}"


def test_directory_joins_are_broadcast(spark, sf001):
    plan = _plan(analytics.encounters_by_org_class(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_tables_folder_comes_from_environment(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.01"))
