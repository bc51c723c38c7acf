"""The performance stream: restart from saved progress equals an uninterrupted run and the batch job."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanscope.plans import jobs
from loanscope.plans.loan_data import LoanData
from loanscope.plans.reference_sql import INGEST_PERFORMANCE
from loanscope.sources import tables
from loanscope.sources.bucket_table import BucketTable
from loanscope.streaming.performance import (
    DELINQUENCY_SCHEMA, LAST_BALANCE_SCHEMA, current_reports_table, delinquency_counts, last_balances, quarantine_table, run_performance_stream,
)

from .frames import compare, duck, duck_frame


def _arrival_parts(spark, data_dir, parts=4):
    """The performance table cut into ``parts`` slices in arrival order (latest arrivals last)."""
    raw = spark.read.parquet(tables.table_path(data_dir, "loan_performance"))
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "loan_id", "month")))
    return [ranked.where(F.col("_part") == p).drop("_part") for p in range(1, parts + 1)]


def _deliver(part, feed, name):
    part.coalesce(1).write.parquet(os.path.join(feed, name))


@pytest.fixture
def feed():
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    os.makedirs(os.path.join(scratch, "feed"))
    return scratch


def test_restart_equals_uninterrupted_and_batch(spark, sf0001, feed):
    files = os.path.join(feed, "feed", "*")
    parts = _arrival_parts(spark, sf0001)
    origination = tables.read_origination_raw(spark, sf0001)
    known = origination.select("loan_id")
    options = {"known_loans": known, "result": (DELINQUENCY_SCHEMA, delinquency_counts(origination))}
    out_a, out_b = os.path.join(feed, "a"), os.path.join(feed, "b")

    # interrupted: the first half of the files, stop, then the rest (same progress)
    for i, part in enumerate(parts):
        _deliver(part, os.path.join(feed, "feed"), f"part-{i}")
        if i in (1, 3):
            run_performance_stream(spark, files, out_a, os.path.join(feed, "progress-a"), **options)
    # uninterrupted, one file per micro-batch
    run_performance_stream(spark, files, out_b, os.path.join(feed, "progress-b"), max_files_per_trigger=1, **options)

    key = ["loan_id", "month"]
    a, b = (current_reports_table(spark, out).read().toPandas() for out in (out_a, out_b))
    assert not compare(a, b, key)
    want = duck_frame(duck(sf0001), INGEST_PERFORMANCE)
    assert not compare(a, want[list(a.columns)], key)
    flags = LoanData(spark, sf0001).repayment.select("loan_id", "Early_Delinquency_Flag").toPandas()
    for out in (out_a, out_b):
        assert not compare(BucketTable(spark, os.path.join(out, "result"), DELINQUENCY_SCHEMA).read().toPandas(), flags, ["loan_id"])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_invalid_reports_are_quarantined_and_times_kept(spark, feed, zone):
    row = lambda loan, month, balance, micros, name: (loan, month, 202001, balance, None, 0.0, 80.0, balance, 1, 300, name, micros)
    rows = [row(1, 0, 5.0, 10, "a"), row(1, 0, 6.0, 20, "b"), row(1, -1, 5.0, 10, "c"), row(2, 0, -5.0, 10, "d"), row(9, 0, 5.0, 10, "e"), row(9, 0, 5.0, 10, "e")]
    names = tables.PERFORMANCE_SCHEMA.names
    frame = spark.createDataFrame(rows, ", ".join(f"{f.name} {'long' if f.name == 'received_at' else f.dataType.simpleString()}" for f in tables.PERFORMANCE_SCHEMA))
    frame.withColumn("received_at", F.timestamp_micros("received_at")).select(names).write.parquet(os.path.join(feed, "reports.parquet"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        run_performance_stream(spark, os.path.join(feed, "reports.parquet"), feed, os.path.join(feed, "progress"),
                               known_loans=spark.createDataFrame([(1,), (2,)], "loan_id long"), result=(LAST_BALANCE_SCHEMA, last_balances))
        kept = current_reports_table(spark, feed).read().select("loan_id", "servicer_name", F.unix_micros("received_at")).collect()
        rejected = quarantine_table(spark, feed).read().select("servicer_name", "quarantine_reason").collect()
        last = BucketTable(spark, os.path.join(feed, "result"), LAST_BALANCE_SCHEMA).read().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in kept] == [(1, "b", 20)] and [tuple(r) for r in last] == [(1, 0, 6.0)]
    assert sorted(map(tuple, rejected)) == [("c", "negative month"), ("d", "negative balance"), ("e", "unknown loan_id")]


def test_corrections_rewrite_only_what_changes(spark, sf0001, feed):
    versions = lambda: set(glob.glob(os.path.join(feed, "table", "current", "*", "*")))
    first = jobs.merge_performance_corrections(spark, sf0001, os.path.join(feed, "table")).toPandas()
    written = versions()
    again = jobs.merge_performance_corrections(spark, sf0001, os.path.join(feed, "table")).toPandas()
    assert versions() == written and not compare(first, again, ["loan_id", "month"])
    # a correction made up for the test
    data = os.path.join(feed, "later")
    for name in ("loan_performance", "loan_origination"):
        os.makedirs(data, exist_ok=True)
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    loan, month = first.loc[0, ["loan_id", "month"]]
    late = spark.createDataFrame([(10**9, int(loan), int(month), 123.0, "2031-01-01")], "correction_id long, loan_id long, month int, CurrentActualUPB double, t string")
    late = late.select("correction_id", "loan_id", "month", "CurrentActualUPB", *(F.lit(None).cast("double").alias(c) for c in ("InterestBearingUPB", "CurrentNonInterestBearingUPB", "EstimatedLTV")),
                       F.lit("late").alias("reason"), F.col("t").cast("timestamp").alias("received_at"))
    late.write.parquet(os.path.join(data, "performance_corrections.parquet"))
    changed = jobs.merge_performance_corrections(spark, data, os.path.join(feed, "table")).where((F.col("loan_id") == int(loan)) & (F.col("month") == int(month))).first()
    assert changed.CurrentActualUPB == 123.0 and changed.corrected and len(versions() - written) == 1
