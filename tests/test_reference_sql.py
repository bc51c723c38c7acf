"""Every job with a reference SQL statement returns the same rows as the SQL.

The SQL runs in DuckDB on the same Parquet tables; rows are matched on the
job's key and values compared with a relative tolerance of 1e-6.
"""

from __future__ import annotations

import pytest

from loanscope.plans import jobs
from loanscope.plans.reference_sql import REFERENCE_SQL
from loanscope.streaming import performance as streams

from .frames import compare, duck, duck_frame

JOBS = {
    "split_profile": (jobs.split_profile, ["split"]),
    "normal_training_loans": (jobs.normal_training_loans, ["loan_id"]),
    "ingest_origination": (jobs.ingest_origination, ["loan_id"]),
    "ingest_performance": (jobs.ingest_performance, ["loan_id", "month"]),
    "merge_performance_corrections": (jobs.merge_performance_corrections, ["loan_id", "month"]),
    "stream_performance_latest": (streams.stream_performance_latest, ["loan_id", "month"]),
    "numeric_sentinels": (jobs.numeric_sentinels, ["loan_id"]),
    "category_sentinels": (jobs.category_sentinels, ["loan_id"]),
    "label_encode_categories": (jobs.label_encode_categories, ["loan_id"]),
    "median_impute_static": (jobs.median_impute_static, ["loan_id"]),
    "static_interactions": (jobs.static_interactions_job, ["loan_id"]),
    "risk_flags": (jobs.risk_flags_job, ["loan_id"]),
    "debt_flags": (jobs.debt_flags_job, ["loan_id"]),
    "debt_burden": (jobs.debt_burden_job, ["loan_id"]),
    "amortization_eligible": (jobs.amortization_eligible, ["loan_id"]),
    "build_loan_panel": (jobs.build_loan_panel, ["loan_id"]),
    "forward_fill_balance": (jobs.forward_fill_balance, ["loan_id", "month"]),
    "balance_pct_change": (jobs.balance_pct_change, ["loan_id", "month"]),
    "sampled_month_balances": (jobs.sampled_month_balances, ["loan_id", "window"]),
    "balance_window_stats": (jobs.balance_window_stats_job, ["loan_id"]),
    "last_observed_measures": (jobs.last_observed_measures, ["loan_id"]),
    "ltv_stats": (jobs.ltv_stats, ["loan_id"]),
    "ltv_drift": (jobs.ltv_drift, ["loan_id"]),
    "negative_equity": (jobs.negative_equity, ["loan_id"]),
    "deferred_balance_slope": (jobs.deferred_balance_slope, ["loan_id"]),
    "maturity_pressure": (jobs.maturity_pressure, ["loan_id"]),
    "panel_quality_profile": (jobs.panel_quality_profile, ["split"]),
    "late_report_profile": (jobs.late_report_profile, ["MonthlyReportingPeriod"]),
    "expected_principal": (jobs.expected_principal, ["loan_id", "t"]),
    "shortfall_series": (jobs.shortfall_series, ["loan_id", "t"]),
    "shortfall_stats": (jobs.shortfall_stats, ["loan_id"]),
    "shortfall_exceedance": (jobs.shortfall_exceedance, ["loan_id"]),
    "interest_only_count": (jobs.interest_only_count, ["loan_id"]),
    "zero_payment_streak": (jobs.zero_payment_streak, ["loan_id"]),
    "delinquency_count": (jobs.delinquency_count, ["loan_id"]),
    "amortization_lag": (jobs.amortization_lag, ["loan_id"]),
    "early_payment_trend": (jobs.early_payment_trend, ["loan_id"]),
    "early_delinquency_first_six": (jobs.early_delinquency_first_six, ["loan_id"]),
    "stream_delinquency_count": (streams.stream_delinquency_count, ["loan_id"]),
    "stream_last_balance": (streams.stream_last_balance, ["loan_id"]),
    "trend_shortfall_interaction": (jobs.trend_shortfall_interaction, ["loan_id"]),
    "delinquency_score_metrics": (jobs.delinquency_score_metrics, ["split"]),
    "top_delinquent_loans": (jobs.top_delinquent_loans, ["rank"]),
    "repayment_score_summary": (jobs.repayment_score_summary, ["split", "detector"]),
    "minmax_scale_scores": (jobs.minmax_scale_scores, ["loan_id"]),
    "servicer_delinquency_profile": (jobs.servicer_delinquency_profile, ["servicer"]),
    "weighted_fusion_scores": (jobs.weighted_fusion_scores, ["loan_id"]),
    "robust_scale": (jobs.robust_scale, ["loan_id"]),
    "standard_scale": (jobs.standard_scale, ["loan_id"]),
    "column_score_metrics": (jobs.column_score_metrics, ["Feature"]),
    "knn_neighbors": (jobs.knn_neighbors, ["loan_id", "rank"]),
    "knn_distance_score": (jobs.knn_distance_score, ["loan_id"]),
    "lof_score": (jobs.lof_score, ["loan_id"]),
    "lof_test_submission": (jobs.lof_test_submission, ["Id"]),
    "lof_grid_search": (jobs.lof_grid_search, ["candidate_id"]),
    "feature_manifest": (jobs.feature_manifest, ["feature_index"]),
}

# Neighbour ids may swap between equally distant neighbours; distances and ranks may not.
IGNORE = {"knn_neighbors": ["neighbor_id"]}


def test_every_reference_statement_has_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)


def _check(spark, data_dir, name):
    job, keys = JOBS[name]
    got = job(spark, data_dir).toPandas()
    want = duck_frame(duck(data_dir), REFERENCE_SQL[name])
    drop = IGNORE.get(name, [])
    problems = compare(got.drop(columns=drop), want[list(got.columns)].drop(columns=drop), keys)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
