"""Structured Streaming over the monthly performance feed.

Every micro-batch is checked like a batch delivery: reports with a negative month, a
negative balance or an unknown loan go to a quarantine table with the reason, the others
are upserted into one table of current reports, where the latest arrival of a loan-month
wins.  There is no lateness cutoff.  Results per loan are kept in a table of their own and
recomputed for the loans that a batch touches.

Upserts are numbered by batch, so a batch that runs again after a stop leaves the same
tables; progress lives in the checkpoint location.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from loanscope.functions.columns import nans_to_nulls
from loanscope.operators.panel import build_panel
from loanscope.operators.repayment import amortization_eligible, repayment_features, with_steps
from loanscope.sources import sinks, tables
from loanscope.sources.bucket_table import BucketTable
from loanscope.sources.ingest import performance_reason
from loanscope.sources.tables import PERFORMANCE_SCHEMA

QUARANTINE_SCHEMA = StructType([*PERFORMANCE_SCHEMA, StructField("quarantine_reason", StringType())])
LAST_BALANCE_SCHEMA = StructType([StructField("loan_id", LongType()), StructField("month_last", IntegerType()), StructField("balance_last", DoubleType())])
DELINQUENCY_SCHEMA = StructType([StructField("loan_id", LongType()), StructField("Early_Delinquency_Flag", IntegerType())])


def current_reports_table(spark: SparkSession, out_dir: str) -> BucketTable:
    return BucketTable(spark, os.path.join(out_dir, "reports"), PERFORMANCE_SCHEMA)


def quarantine_table(spark: SparkSession, out_dir: str) -> BucketTable:
    return BucketTable(spark, os.path.join(out_dir, "quarantine"), QUARANTINE_SCHEMA)


def last_balances(reports: DataFrame) -> DataFrame:
    """Each loan's latest month with a reported balance, and that balance."""
    reported = F.when(F.col("CurrentActualUPB").isNotNull(), F.struct("month", "CurrentActualUPB"))
    last = reports.groupBy("loan_id").agg(F.max(reported).alias("_l"))
    return last.select("loan_id", F.col("_l.month").alias("month_last"), F.col("_l.CurrentActualUPB").alias("balance_last"))


def delinquency_counts(origination: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Delinquency counts of reports, given the loans' product terms."""
    eligible = amortization_eligible(tables.dedupe_origination(origination))
    return lambda reports: repayment_features(with_steps(build_panel(reports)), eligible, ["Early_Delinquency_Flag"]).select(
        "loan_id", F.col("Early_Delinquency_Flag").cast("int"))


def run_performance_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, known_loans: DataFrame | None = None,
                           result: tuple[StructType, Callable[[DataFrame], DataFrame]] | None = None,
                           max_files_per_trigger: int | None = None) -> None:
    """Process every file available now (resuming from ``checkpoint``) and stop.

    ``source`` is a file, a folder or a pattern.  With ``known_loans`` invalid and orphan
    reports are quarantined; without it every report is kept.  ``result`` names the schema
    and the function of a per-loan table kept in the folder ``result``.
    """
    current, rejected = current_reports_table(spark, out_dir), quarantine_table(spark, out_dir)
    derived = BucketTable(spark, os.path.join(out_dir, "result"), result[0]) if result else None

    def take(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch
        if known_loans is not None:
            checked = performance_reason(batch, known_loans)
            valid = checked.where("quarantine_reason is null")
            rejected.upsert(checked.where("quarantine_reason is not null"), DataFrame.distinct, batch_id)
        current.upsert(valid, tables.latest_reports, batch_id)
        if derived:
            loans = valid.select("loan_id").distinct()
            fresh = sinks.lineage_cut(result[1](current.read().join(loans, "loan_id", "left_semi")))
            derived.upsert(fresh, lambda rows: rows.join(loans, "loan_id", "left_anti").unionByName(fresh), batch_id)
        batch.unpersist()

    reader = spark.readStream.schema(PERFORMANCE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream reads folders and patterns only; a pattern of one name also finds a single file.
    pattern = source if "*" in source else f"{source[:-1]}[{source[-1]}]"
    query = (nans_to_nulls(reader.parquet(pattern)).writeStream.foreachBatch(take)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _run(spark: SparkSession, data_dir: str, name: str, **options) -> str:
    base = sinks.work_dir(spark, name)
    run_performance_stream(spark, tables.table_path(data_dir, "loan_performance"), os.path.join(base, "tables"), os.path.join(base, "progress"), **options)
    return os.path.join(base, "tables")


def stream_performance_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid report per loan-month, maintained from the stream (invalid reports quarantined)."""
    known = tables.read_origination_raw(spark, data_dir).select("loan_id")
    return current_reports_table(spark, _run(spark, data_dir, "stream_performance_latest", known_loans=known)).read()


def stream_last_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's latest month with a reported balance, and that balance."""
    out = _run(spark, data_dir, "stream_last_balance", result=(LAST_BALANCE_SCHEMA, last_balances))
    return BucketTable(spark, os.path.join(out, "result"), LAST_BALANCE_SCHEMA).read()


def stream_delinquency_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's delinquency count, kept current as reports (late ones included) arrive."""
    counts = delinquency_counts(tables.read_origination_raw(spark, data_dir))
    out = _run(spark, data_dir, "stream_delinquency_count", result=(DELINQUENCY_SCHEMA, counts))
    return BucketTable(spark, os.path.join(out, "result"), DELINQUENCY_SCHEMA).read()
