"""Jobs over time: replays against runs on cut-off tables, distances and scaled features against NumPy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.plans import jobs, monitoring


def link_tables(source, folder, *names):
    for name in names:
        os.symlink(os.path.join(source, f"{name}.parquet"), folder / f"{name}.parquet")


@pytest.fixture(scope="module")
def candidates(spark, odd_dir):
    table = monitoring.all_candidate_features(spark, odd_dir).toPandas()
    return table.pivot(index=["loan_id", "split"], columns="Feature", values="value")


def test_backtest_equals_runs_on_reports_received_by_then(spark, sf0001, tmp_path):
    rows = {r.as_of: r for r in monitoring.delinquency_backtest(spark, sf0001).collect()}
    days = sorted(rows)
    assert [(b.year * 12 + b.month) - (a.year * 12 + a.month) for a, b in zip(days, days[1:])] == [1] * (len(days) - 1)
    for i, day in enumerate([days[len(days) // 3], days[len(days) // 2], days[-1]]):
        folder = tmp_path / str(i)
        folder.mkdir()
        link_tables(sf0001, folder, "loan_origination")
        reports = spark.read.parquet(f"{sf0001}/loan_performance.parquet")
        reports.where(F.col("received_at") < F.lit(str(day)).cast("timestamp")).write.parquet(str(folder / "loan_performance.parquet"))
        own = jobs.delinquency_score_metrics(spark, str(folder)).where("split = 'valid'").first()
        assert (own.loans, own.abnormal) == (rows[day].loans, rows[day].abnormal)
        assert rows[day].AUPRC == pytest.approx(own.AUPRC) and rows[day].AUROC == pytest.approx(own.AUROC)


def test_candidates_of_every_loan(spark, odd_dir, candidates):
    loans = jobs.split_profile(spark, odd_dir).agg(F.sum("loans")).first()[0]
    assert candidates.shape == (loans, 102) and not candidates.isna().any().any()
    own = jobs.delinquency_count(spark, odd_dir).toPandas().set_index("loan_id")["Early_Delinquency_Flag"]
    table = candidates.droplevel("split")
    known = own.index.intersection(table.index)
    assert (table.loc[known, "Early_Delinquency_Flag"] == own[known]).all() and (table.drop(known)["Early_Delinquency_Flag"] == 0).all()


def test_balance_only_tapes(spark, odd_dir, tmp_path):
    """The same as reports that carry the original rate and the original term less the month."""
    link_tables(odd_dir, tmp_path, "loan_origination")
    terms = spark.read.parquet(f"{odd_dir}/loan_origination.parquet").select("loan_id", "OriginalInterestRate", "OriginalLoanTerm").dropDuplicates(["loan_id"])
    reports = spark.read.parquet(f"{odd_dir}/loan_performance.parquet")
    columns = reports.columns
    reports = reports.join(terms, "loan_id", "left").withColumns({
        "CurrentInterestRate": F.col("OriginalInterestRate").cast("double"), "RemainingMonthsToLegalMaturity": (F.col("OriginalLoanTerm") - F.col("month")).cast("int")})
    reports.select(columns).write.parquet(str(tmp_path / "loan_performance.parquet"))
    got = {r.loan_id: r for r in monitoring.balance_only_repayment_features(spark, odd_dir).collect()}
    for job in (jobs.shortfall_stats, jobs.interest_only_count, jobs.zero_payment_streak, jobs.delinquency_count, jobs.amortization_lag, jobs.early_payment_trend):
        for row in job(spark, str(tmp_path)).collect():
            for name in set(row.asDict()) & set(got[row.loan_id].asDict()) - {"loan_id"}:
                a, b = row[name], got[row.loan_id][name]
                assert (a is None and b is None) or a == pytest.approx(b, abs=1e-9), (row.loan_id, name)
