"""Validate, deduplicate and publish the delivered tapes.

Each ingest returns the published table and the quarantined rows (with a
reason).  ``publish_*`` writes both with overwrite semantics, so a rerun after a
stop leaves the same tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.sources.sinks import write_parquet
from loanscope.sources.tables import BALANCE_COLUMNS, PERFORMANCE_SCHEMA, SPLITS, dedupe_origination, latest_reports

CORRECTED_MEASURES = ["CurrentActualUPB", "InterestBearingUPB", "CurrentNonInterestBearingUPB", "EstimatedLTV"]


@dataclass
class Ingested:
    published: DataFrame
    quarantined: DataFrame


def _reason(checks: list[tuple[F.Column, str]]) -> F.Column:
    expr = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(why)).otherwise(expr)
    return expr


def ingest_origination(raw: DataFrame) -> Ingested:
    """One typed row per loan_id of the valid rows; invalid rows are quarantined.

    Invalid: split not exactly train, valid or test; target not NULL, 0 or 1.
    A test row's target is published as NULL.  Values are otherwise kept as
    delivered (NaN already read as NULL), so later steps see the raw text.
    """
    reason = _reason([
        (~F.col("split").isin(*SPLITS) | F.col("split").isNull(), "split not train, valid or test"),
        (F.col("target").isNotNull() & ~F.col("target").isin(0, 1), "target not null, 0 or 1"),
    ])
    tagged = raw.withColumn("quarantine_reason", reason)
    good = tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    good = good.withColumn("target", F.when(F.col("split") == "test", F.lit(None).cast("int")).otherwise(F.col("target")))
    published = dedupe_origination(good).select(*raw.columns)
    quarantined = tagged.where(F.col("quarantine_reason").isNotNull())
    return Ingested(published, quarantined)


def performance_reason(perf: DataFrame, known_loans: DataFrame) -> DataFrame:
    """Adds ``quarantine_reason`` (NULL for a valid report).  ``known_loans`` is ``(loan_id)``."""
    known = known_loans.select("loan_id").distinct().withColumn("_known", F.lit(True))
    neg_balance = None
    for c in BALANCE_COLUMNS:
        cond = F.col(c) < 0
        neg_balance = cond if neg_balance is None else (neg_balance | cond)
    j = perf.join(known, on="loan_id", how="left")
    reason = _reason([
        (F.col("month") < 0, "negative month"),
        (neg_balance, "negative balance"),
        (F.col("_known").isNull(), "unknown loan_id"),
    ])
    return j.withColumn("quarantine_reason", reason).drop("_known")


def ingest_performance(perf_raw: DataFrame, known_loans: DataFrame) -> Ingested:
    """The latest valid report per (loan_id, month); invalid and orphan reports quarantined."""
    tagged = performance_reason(perf_raw, known_loans)
    good = tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    return Ingested(latest_reports(good).select(*perf_raw.columns), tagged.where(F.col("quarantine_reason").isNotNull()))


_CORRECTION = T.StructType([T.StructField("received_at", T.TimestampType()), T.StructField("correction_id", T.LongType()), T.StructField("value", T.DoubleType())])
# Arrival comes first, so the largest report is the latest.
_REPORT = T.StructType([PERFORMANCE_SCHEMA["received_at"], *(f for f in PERFORMANCE_SCHEMA if f.name not in ("loan_id", "month", "received_at"))])
#: A loan-month with its latest report and, per corrected measure, the latest correction that gives a value.
MERGED_SCHEMA = T.StructType([PERFORMANCE_SCHEMA[c] for c in ("loan_id", "month", "received_at")] + [T.StructField("report", _REPORT)]
                             + [T.StructField(m, _CORRECTION) for m in CORRECTED_MEASURES])


def as_sources(rows: DataFrame) -> DataFrame:
    """Reports or corrections as rows that ``latest_values`` can merge."""
    corrections = "correction_id" in rows.columns
    given = lambda m: F.when(F.col(m).isNotNull(), F.struct("received_at", "correction_id", F.col(m).alias("value"))) if corrections else F.lit(None).cast(_CORRECTION)
    return rows.select("loan_id", "month", "received_at", (F.lit(None).cast(_REPORT) if corrections else F.struct(*_REPORT.names)).alias("report"),
                       *(given(m).alias(m) for m in CORRECTED_MEASURES))


def latest_values(sources: DataFrame) -> DataFrame:
    """One row per loan-month: the latest report as a whole, and per measure the latest correction.

    Merging rows again, or merged rows with more sources, gives the same as merging all at
    once; nothing of a replaced report remains.
    """
    return sources.groupBy("loan_id", "month").agg(*(F.max(c).alias(c) for c in MERGED_SCHEMA.names[2:]))


def corrected_reports(merged: DataFrame) -> DataFrame:
    """The performance table with corrected values; ``corrected`` where any comes from a correction.

    A correction holds if it arrived with the report or later, or if the report has no value.
    """
    def holds(m: str) -> Column:
        late = F.coalesce(F.col(f"{m}.received_at") >= F.col("report.received_at"), F.lit(True))
        return F.col(m).isNotNull() & (late | F.col(f"report.{m}").isNull())

    def value(c: str) -> Column:
        if c in ("loan_id", "month", "received_at"):
            return F.col(c)
        return F.when(holds(c), F.col(f"{c}.value")).otherwise(F.col(f"report.{c}")) if c in CORRECTED_MEASURES else F.col(f"report.{c}")

    return merged.select(*(value(c).alias(c) for c in PERFORMANCE_SCHEMA.names), F.greatest(*map(holds, CORRECTED_MEASURES)).alias("corrected"))


def split_known(rows: DataFrame, known_loans: DataFrame) -> Ingested:
    """Rows of known loans, and the others with the reason for quarantine."""
    known = known_loans.select("loan_id").distinct()
    orphans = rows.join(known, on="loan_id", how="left_anti").withColumn("quarantine_reason", F.lit("unknown loan_id"))
    return Ingested(rows.join(known, on="loan_id", how="left_semi"), orphans)


def publish(result: Ingested, out_dir: str, name: str) -> tuple[str, str]:
    """Write the published table and its quarantine under ``out_dir`` (overwrite: reruns are idempotent)."""
    pub = write_parquet(result.published, os.path.join(out_dir, name))
    quar = write_parquet(result.quarantined, os.path.join(out_dir, f"{name}_quarantine"))
    return pub, quar
