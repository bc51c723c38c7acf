"""Fusion, searches and exports recomputed from what the jobs return; settings that once went wrong."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.functions.columns import trim_space
from loanscope.plans import jobs
from loanscope.plans.loan_data import LoanData
from loanscope.sources import tables


@pytest.fixture(scope="module")
def fused(spark, sf0001):
    return jobs.fusion_ensemble_scores(spark, sf0001).toPandas()


def test_fused_score_is_the_weighted_mean_of_scaled_scores(spark, sf0001, fused):
    weights = {r["detector"]: r["weight"] for r in tables.read_fusion_weights(spark, sf0001).collect()}
    valid = fused[fused["split"] == "valid"]
    total = np.zeros(len(fused))
    for name, weight in weights.items():
        low, high = valid[name].min(), valid[name].max()
        total += weight / sum(weights.values()) * ((fused[name] - low) / ((high - low) or 1.0)).to_numpy()
    np.testing.assert_allclose(fused["fused"], total, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(fused["clipped"], np.clip(total, 0, 1), rtol=1e-9, atol=1e-12)


def test_missing_score_stays_missing(spark):
    rows = [(1, "valid", 0.0, 1.0), (2, "valid", 1.0, 3.0), (3, "test", None, 2.0)]
    got = jobs.fuse(spark.createDataFrame(rows, "loan_id long, split string, a double, b double"), {"a": 1.0, "b": 1.0}).orderBy("loan_id").collect()
    assert got[2].fused is None and got[2].clipped is None


def test_weight_search_starts_from_the_configured_weights(spark, sf0001):
    log = jobs.fusion_weight_search(spark, sf0001, trials=6).toPandas()
    weights = {r["detector"]: r["weight"] for r in tables.read_fusion_weights(spark, sf0001).collect()}
    first = log[log["trial"] == 0].iloc[0]
    assert {n: pytest.approx(w) for n, w in weights.items()} == {n: first[f"Weight_{n}"] for n in weights}
    assert len(log) == 6 and log[log["best"]]["AUPRC"].iloc[0] == log["AUPRC"].max()


def test_grid_candidates_may_repeat_a_setting(spark, sf0001, tmp_path):
    shutil.copy(os.path.join(sf0001, "loan_origination.parquet"), tmp_path)
    grid = [(1, 5, "manhattan"), (2, 5, "manhattan"), (3, 9, "manhattan")]
    spark.createDataFrame(grid, "candidate_id int, n_neighbors int, metric string").write.parquet(str(tmp_path / "lof_grid.parquet"))
    got = {r.candidate_id: r for r in jobs.lof_grid_search(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 2, 3] and got[1].AUPRC == got[2].AUPRC is not None


def test_exported_table_equals_the_built_one(spark, sf0001):
    built = jobs.build_loan_features(spark, sf0001).toPandas().sort_values("loan_id")
    exported = jobs.export_feature_tables(spark, sf0001).toPandas().sort_values("loan_id")
    np.testing.assert_allclose(exported[built.columns[3:]].to_numpy(float), built[built.columns[3:]].to_numpy(float), rtol=1e-9)


def test_lateness_does_not_depend_on_the_session_time_zone(spark, sf0001):
    read = lambda job, key: job(spark, sf0001).toPandas().sort_values(key).reset_index(drop=True)
    wanted = [read(jobs.late_report_profile, "MonthlyReportingPeriod"), read(jobs.panel_quality_profile, "split")]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [read(jobs.late_report_profile, "MonthlyReportingPeriod"), read(jobs.panel_quality_profile, "split")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(a.equals(b) for a, b in zip(wanted, got))


def test_all_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\t9 \n",), (" a b ",), (None,)], "c string")
    assert [r[0] for r in df.select(trim_space(F.col("c"))).collect()] == ["9", "a b", None]


def test_review_curve_counts_found_loans(spark, sf0001):
    fused = jobs.weighted_fusion_scores(spark, sf0001).where("split = 'valid'").toPandas()
    labels = LoanData(spark, sf0001).splits.where("target is not null").toPandas()
    loans = fused.merge(labels[["loan_id", "target"]], on="loan_id")
    loans["fused"] = loans["fused"].round(9)
    loans = loans.sort_values(["fused", "loan_id"], ascending=[False, True])
    curve = jobs.review_capacity_curve(spark, sf0001).toPandas().sort_values("percent")
    assert list(curve["percent"]) == list(range(1, 101))
    for r in curve.itertuples():
        top = loans.head(-(-r.percent * len(loans) // 100))
        assert (r.reviewed, r.found) == (len(top), top["target"].sum()) and r.threshold == pytest.approx(top["fused"].iloc[-1])
        assert r.recall == pytest.approx(r.found / loans["target"].sum())


def test_impact_covers_corrected_loans_and_their_reported_scores(spark, sf0001):
    got = jobs.correction_score_impact(spark, sf0001).toPandas().set_index("loan_id")
    data = LoanData(spark, sf0001)
    known = {r.loan_id for r in data.splits.collect()} & {r.loan_id for r in tables.read_corrections(spark, sf0001).collect()}
    assert set(got.index) == known and len(got) == len(known)
    before = data.repayment.toPandas().set_index("loan_id")
    seen = [i for i in got.index if i in before.index]
    np.testing.assert_allclose(got.loc[seen, "flag_before"].astype(float), before.loc[seen, "Early_Delinquency_Flag"].astype(float))
    merged = jobs.merge_performance_corrections(spark, sf0001).where("corrected").toPandas().groupby("loan_id").size()
    assert got["corrected_months"].sum() == merged.sum()


def test_own_detectors_join_the_leaderboard(spark, sf0001):
    def broken():
        raise ValueError("made up for the test")

    board = jobs.custom_detector_leaderboard(spark, sf0001).toPandas().set_index("Detector")
    assert len(board) == 7 and board["AUPRC"].notna().all()
    other = jobs.custom_detector_leaderboard(spark, sf0001, {"broken": broken}).toPandas().set_index("Detector")
    assert other.loc["broken", "rank"] == 5 and other.loc["broken", "loans"] == 0
    assert other.loc["knn_k50", "AUPRC"] == board.loc["knn_k50", "AUPRC"]


def test_repayment_scores_are_computed_once_for_their_detectors(spark, sf0001, monkeypatch):
    computed, scores = spark.sparkContext.accumulator(0), jobs._scores_with_split

    def counted(value):
        computed.add(1)
        return value

    monkeypatch.setattr(jobs, "_scores_with_split", lambda data: scores(data).withColumn("amort_short_mean", F.udf(counted, "double")("amort_short_mean")))
    monkeypatch.setattr(jobs, "built_in_detectors", lambda refs, valid: {})
    assert jobs.custom_detector_leaderboard(spark, sf0001).count() == 3
    assert computed.value == LoanData(spark, sf0001).repayment.count()
