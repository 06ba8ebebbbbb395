"""Physical plans of the jobs: no cartesian products, no row-at-a-time Python UDFs,
and pruned scans where only a few columns are needed."""

from __future__ import annotations

import pytest

from pyroframe.plans import jobs

JOBS = [jobs.season_frp_summary, jobs.column_summary_job, jobs.null_report, jobs.duplicate_flags,
        jobs.exact_sample, jobs.weighted_split, jobs.scatter_sample, jobs.frp_histogram, jobs.frp_box_stats,
        jobs.list_cell_quarantine, jobs.standardize_features, jobs.dbscan_labels, jobs.compare_models,
        jobs.delivery_validation_report, jobs.merge_deliveries]


def executed_plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python_rows(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_projection_reaches_the_scan(spark, sf0001):
    plan = jobs.weighted_split(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<obs_id:bigint>" in plan
