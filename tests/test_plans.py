"""Physical plans: column pruning and filters reach the scan; the feature table needs no Python."""

from __future__ import annotations

import re

import pytest

from loanscope.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", _plan(df))


def test_narrow_jobs_read_only_their_columns(spark, sf001):
    assert _read_schemas(jobs.split_profile(spark, sf001)) == ["loan_id:bigint,split:string,target:int"]
    elig = _read_schemas(jobs.amortization_eligible(spark, sf001))
    assert elig == ["loan_id:bigint,ProductType:string,InterestOnlyFlag:string,BalloonIndicator:string"]


def test_normal_loans_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.normal_training_loans(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and "EqualTo(split,train)" in pushed[0] and "EqualTo(target,0)" in pushed[0]


def test_feature_table_plan_has_no_python(spark, sf001):
    plan = _plan(jobs.build_loan_features(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_series_features_shuffle_once_per_input(spark, sf001):
    plan = _plan(jobs.balance_window_stats_job(spark, sf001))
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "Window" not in plan


def test_scaled_and_flagged_loans_read_few_columns(spark, sf001):
    for job in (jobs.robust_scale, jobs.risk_flags_job, jobs.numeric_sentinels):
        assert all(schema.count(":") <= 10 for schema in _read_schemas(job(spark, sf001)))


@pytest.mark.parametrize("job", [jobs.balance_pct_change, jobs.forward_fill_balance, jobs.expected_principal, jobs.shortfall_series])
def test_series_are_computed_once_per_loan(spark, sf0001, job):
    """No filter repeats the expression of the array that is exploded."""
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "transform(" in line]
