"""Wide tables (one column per month and measure) round-trip to the same panel as the long reports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from loanscope.plans.loan_data import LoanData, WideLoanData
from loanscope.sources.tables import PANEL_MEASURES
from loanscope.sources.wide import ingest_wide_loans, monthly_columns, panel_from_wide, read_wide_loans, wide_from_panel


def test_monthly_columns_order_months_as_numbers():
    cols = ["Id", "10_UPB", "2_UPB", "0_UPB", "CreditScore", "1_Rate", "x_1"]
    assert monthly_columns(cols) == {"UPB": {10: "10_UPB", 2: "2_UPB", 0: "0_UPB"}, "Rate": {1: "1_Rate"}}


def test_wide_csv_round_trip_equals_long_panel(spark, sf0001):
    d = LoanData(spark, sf0001)
    panel = d.panel
    t_max = panel.agg(F.max("T")).collect()[0][0]
    wide = wide_from_panel(panel, PANEL_MEASURES, t_max).join(d.splits, on="loan_id")
    scratch = tempfile.mkdtemp(prefix="wide-test-")
    paths = {}
    for split in ("train", "valid", "test"):
        part = wide.where(F.col("split") == split).drop("split").withColumnRenamed("loan_id", "Id")
        if split == "test":
            part = part.drop("target")
        paths[split] = os.path.join(scratch, split)
        part.write.option("header", True).csv(paths[split])
    back = panel_from_wide(read_wide_loans(spark, paths), PANEL_MEASURES)
    want = {r["loan_id"]: r for r in panel.collect()}
    got = {r["loan_id"]: r for r in back.collect()}
    assert set(got) == set(want)
    for loan, w in want.items():
        g = got[loan]
        assert g["T"] == t_max and g["n_reported"] == w["n_reported"]
        for m in PANEL_MEASURES:
            assert g[m] == list(w[m]) + [None] * (t_max - w["T"]), (loan, m)


def test_broken_lines_are_kept_with_a_reason(spark, tmp_path):
    # made-up lines, most of them broken on purpose
    (tmp_path / "train.csv").write_text(
        "index,target,CreditScore,Channel,0_InterestBearingUPB,1_InterestBearingUPB\n"
        "1,0,720.0,R,1000,990\n2,1,,B,500,\n3,0,many,R,1,1\n4,0,700\n,0,700,R,1,1\n6,7,700,R,1,1\n7,0,700,R,1,1,1\n")
    (tmp_path / "test.csv").write_text("index,CreditScore,0_InterestBearingUPB\n9,650,10\n")
    found = ingest_wide_loans(spark, {"train": str(tmp_path / "train.csv"), "test": str(tmp_path / "test.csv")})
    rows = {r["loan_id"]: r for r in found.published.collect()}
    assert sorted(rows) == [1, 2, 9]
    assert (rows[1]["CreditScore"], rows[2]["CreditScore"], rows[9]["target"], rows[9]["Channel"]) == (720.0, None, None, None)
    assert found.published.select("loan_id").count() == 3
    assert sorted((r["line"], r["quarantine_reason"]) for r in found.quarantined.collect()) == [
        (",0,700,R,1,1", "no key"), ("3,0,many,R,1,1", "no number: CreditScore"), ("4,0,700", "wrong number of values"),
        ("6,7,700,R,1,1", "target not null, 0 or 1"), ("7,0,700,R,1,1,1", "wrong number of values")]


def test_schedule_follows_the_original_terms_without_monthly_ones(spark):
    wide = spark.createDataFrame(
        [(1, "train", 0, "FRM", 6.0, 360, 1000.0, 1000.0, 900.0)],
        "loan_id long, split string, target int, ProductType string, OriginalInterestRate double, OriginalLoanTerm int, "
        "`0_InterestBearingUPB` double, `1_InterestBearingUPB` double, `2_InterestBearingUPB` double")
    row = WideLoanData(wide).repayment.collect()[0]
    assert row["amort_short_mean"] == pytest.approx(0.5) and row["Early_Delinquency_Flag"] == 1     # nothing paid in the first month, all in the second
