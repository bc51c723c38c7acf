"""Corrections merged into a table that is kept between runs."""

import os

from pyspark.sql import functions as F

from loanscope.plans import jobs


def test_a_kept_table_equals_a_fresh_run_after_restated_reports(spark, sf0001, tmp_path):
    reports = spark.read.parquet(f"{sf0001}/loan_performance.parquet")
    # Made up for the test: a tenth of the loan-months is restated later, some measures without a value.
    restated = reports.where("loan_id % 10 = 3").withColumns({
        "received_at": F.col("received_at") + F.expr("interval 90 days"), "CurrentActualUPB": F.lit(None).cast("double"),
        "EstimatedLTV": F.lit(55.0), "CurrentInterestRate": F.col("CurrentInterestRate") - 1})
    kept = str(tmp_path / "kept")
    for name, rows in (("before", reports), ("after", reports.unionByName(restated))):
        folder = tmp_path / name
        folder.mkdir()
        for table in ("loan_origination", "performance_corrections"):
            os.symlink(f"{sf0001}/{table}.parquet", folder / f"{table}.parquet")
        rows.write.parquet(str(folder / "loan_performance.parquet"))
        upserted = jobs.merge_performance_corrections(spark, str(folder), kept)
        fresh = jobs.merge_performance_corrections(spark, str(folder))
        assert upserted.count() == fresh.count() and upserted.exceptAll(fresh).count() == 0


def test_opening_a_table_adds_nothing(spark, sf0001, tmp_path):
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names)
    jobs.merge_performance_corrections(spark, sf0001, str(tmp_path))
    before = files()
    jobs.merge_performance_corrections(spark, sf0001, str(tmp_path)).count()
    assert files() == before
