"""Small cases with answers worked out by hand from the feature definitions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanscope.operators import cleaning
from loanscope.operators.detectors import lof_scores
from loanscope.operators.panel import (
    build_panel, forward_fill_expr, pct_change_expr, series_features, slope_by_position_expr,
)
from loanscope.operators.repayment import repayment_exprs, repayment_features, with_steps
from loanscope.operators.scaling import fit_minmax, fit_robust
from loanscope.plans.loan_data import LoanData
from loanscope.sources.tables import PANEL_MEASURES

# Balances of one eligible loan per case: rate 0, remaining months 12, 11, 10, ...
REPAYMENT_CASES = {
    1: [1100, 1000, 900, 800],                              # on schedule
    2: [1100, 1100, 1100, 1100],                            # never pays
    3: [1100, 1000, 1000, 1000],                            # stops paying
    4: [1100, 1100, 1100, 900],                             # starts late
    5: [1100, 1100, None, 1100],                            # a missing balance
    6: [1100, 0, 0, 0],                                     # paid off
    7: [1100, 1100, 1100, 900, 750, 600, 450, 300, 150],   # recovers
}
# (amort_short_mean, amort_short_50, io_payment_count, Zero_Payment_Streak,
#  Early_Delinquency_Flag, Amortization_Lag, Early_Payment_Trend)
REPAYMENT_EXPECTED = {
    1: (0.0, 0.0, 0, 0, 0, 0, 0.0),
    2: (1.0, 1.0, 3, 3, 3, 3, 0.0),
    3: (2 / 3, 2 / 3, 2, 2, 2, 0, -50.0),
    4: (2 / 3, 2 / 3, 2, 0, 2, 2, 100.0),
    5: (None, 1 / 3, 1, 0, 1, 1, 0.0),
    6: (0.0, 0.0, 0, 2, 0, 0, 0.0),
    7: (0.25, 0.25, 2, 0, 0, 2, 32.857143),
}


def _reports(spark, cases):
    rows = []
    for loan, balances in cases.items():
        for m, b in enumerate(balances):
            vals = {c: None for c in PANEL_MEASURES}
            vals.update(CurrentActualUPB=b, InterestBearingUPB=b, CurrentInterestRate=0.0,
                        RemainingMonthsToLegalMaturity=float(12 - m), CurrentNonInterestBearingUPB=0.0,
                        MonthlyReportingPeriod=float(202001 + m), LoanAge=float(m))
            rows.append((loan, m, *[None if vals[c] is None else float(vals[c]) for c in PANEL_MEASURES]))
    schema = "loan_id long, month int, " + ", ".join(f"{c} double" for c in PANEL_MEASURES)
    return spark.createDataFrame(rows, schema)


def test_repayment_known_answers(spark):
    panel = build_panel(_reports(spark, REPAYMENT_CASES))
    elig = spark.createDataFrame([(k, 1) for k in REPAYMENT_CASES], "loan_id long, eligible int")
    names = ["amort_short_mean", "amort_short_50", "io_payment_count", "Zero_Payment_Streak",
             "Early_Delinquency_Flag", "Amortization_Lag", "Early_Payment_Trend", "early_delinquency_first6"]
    got = {r["loan_id"]: r for r in repayment_features(with_steps(panel), elig, names).collect()}
    for loan, want in REPAYMENT_EXPECTED.items():
        row = got[loan]
        for name, w in zip(names, want):
            v = row[name]
            if w is None:
                assert v is None, (loan, name, v)
            else:
                assert v is not None and math.isclose(v, w, rel_tol=1e-6, abs_tol=1e-6), (loan, name, v, w)
    # the documented reading (first six due steps) counts the early misses of the recovering loan
    assert got[7]["early_delinquency_first6"] == 2


def test_ineligible_and_unknown_loans_get_zero(spark):
    panel = build_panel(_reports(spark, {2: REPAYMENT_CASES[2], 9: REPAYMENT_CASES[2]}))
    elig = spark.createDataFrame([(2, 0)], "loan_id long, eligible int")
    got = {r["loan_id"]: r for r in repayment_features(with_steps(panel), elig).collect()}
    for loan in (2, 9):
        assert got[loan]["Early_Delinquency_Flag"] == 0
        assert got[loan]["amort_short_mean"] == 0.0


def test_shortfall_stays_in_unit_interval(spark):
    rng = np.random.default_rng(1)
    cases = {i: [float(x) if rng.random() > 0.1 else None for x in np.cumsum(rng.normal(-50, 80, size=10)) + 5000]
             for i in range(40)}
    steps = with_steps(build_panel(_reports(spark, cases))).select(F.explode("steps").alias("s")).select("s.S")
    vals = [r["S"] for r in steps.collect() if r["S"] is not None]
    assert vals and all(0.0 <= v <= 1.0 for v in vals)


def test_array_helpers(spark):
    df = spark.createDataFrame([([None, 5.0, None, 7.0], [0.0, None, 20.0, 30.0])],
                               "a array<double>, b array<double>")
    r = df.select(F.expr(forward_fill_expr("a")).alias("f")).select(
        "f", F.expr(pct_change_expr("f")).alias("c")).collect()[0]
    assert r["f"] == [0.0, 5.0, 5.0, 7.0]
    np.testing.assert_allclose(r["c"], [5e9, 0.0, 0.4], rtol=1e-9)
    slope = df.select(F.expr(slope_by_position_expr("b")).alias("s")).collect()[0]["s"]
    assert math.isclose(slope, 10.0, rel_tol=1e-12)


def test_label_encoding_sorted_vocabulary_with_unknown(spark):
    train = spark.createDataFrame([("Y",), ("N",), (None,)], "flag string")
    apply = spark.createDataFrame([(None,), ("N",), ("X",), ("Y",)], "flag string")
    got = [r["flag"] for r in cleaning.label_encode(train, apply, ["flag"]).collect()]
    assert got == [0, 1, 2, 3]


def test_median_fill_interpolates_and_defaults_to_zero(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None)],
                               "x double, y double")
    med = cleaning.fit_medians(df, ["x", "y"])
    assert med == {"x": 2.5, "y": 0.0}
    filled = cleaning.apply_medians(df, med).collect()
    assert filled[-1]["x"] == 2.5 and filled[0]["y"] == 0.0


@pytest.mark.parametrize("values, probe, expected", [
    ([1, 2, 3, 10, 20, 30], 30.0, 1.540984),
    ([0, 0, 0, 0, 0, 5], 5.0, 5.0),
])
def test_robust_scaler(spark, values, probe, expected):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    scaler = fit_robust(df, ["x"])
    out = scaler.transform(spark.createDataFrame([(probe,)], "x double"), ["x"]).collect()[0]["x"]
    assert math.isclose(out, expected, rel_tol=1e-6)


def test_minmax_is_not_clipped(spark):
    scaler = fit_minmax(spark.createDataFrame([(2.0,), (4.0,)], "x double"), ["x"])
    assert scaler.transform(spark.createDataFrame([(6.0,)], "x double"), ["x"]).collect()[0]["x"] == 2.0


def test_lof_known_answer(spark):
    refs = spark.createDataFrame([(i, [float(v)]) for i, v in enumerate([0, 1, 3, 7])], "loan_id long, vec array<double>")
    q = spark.createDataFrame([(100, [20.0])], "loan_id long, vec array<double>")
    score = lof_scores(refs, q, 2, "euclidean").collect()[0]["lof_score"]
    assert math.isclose(score, 3.0, rel_tol=1e-6)


def test_label_encoding_by_join_equals_literal_maps(spark, monkeypatch):
    train = spark.createDataFrame([("Y", "b"), ("N", "a"), (None, "c")], "flag string, name string")
    apply = spark.createDataFrame([(1, None, "c"), (2, "N", "z"), (3, "X", "a"), (4, "Y", None)],
                                  "id int, flag string, name string")
    small = {r["id"]: (r["flag"], r["name"]) for r in cleaning.label_encode(train, apply, ["flag", "name"]).collect()}
    monkeypatch.setattr(cleaning, "LITERAL_VOCABULARY_LIMIT", 0)
    large = {r["id"]: (r["flag"], r["name"]) for r in cleaning.label_encode(train, apply, ["flag", "name"]).collect()}
    # code-point order puts UNKNOWN before lower-case names: UNKNOWN 0, a 1, b 2, c 3
    assert small == large == {1: (0, 3), 2: (1, 0), 3: (2, 1), 4: (3, 0)}


def test_slopes_read_their_series_once(spark):
    slope, trend = slope_by_position_expr("balances"), repayment_exprs("paid")["Early_Payment_Trend"]
    assert slope.count("balances") == trend.count("paid") == 1
    rows = spark.createDataFrame([(1, [1.0, None, 5.0, 7.0]), (2, [None, 3.0]), (3, [4.0, 4.0, 4.0]), (4, [])], "id int, balances array<double>")
    assert [r[0] for r in rows.orderBy("id").select(F.expr(slope)).collect()] == [pytest.approx(2.0), None, 0.0, None]


def test_panel_features_are_those_of_the_series_and_of_repayment(spark, odd_dir):
    data = LoanData(spark, odd_dir)
    apart = series_features(data.panel).join(data.repayment, on="loan_id", how="full")
    got = data.panel_features.select(apart.columns)
    assert got.count() == apart.count() and got.exceptAll(apart).isEmpty()
