"""Readers for the loan tapes and the small settings tables.

Every reader declares its schema, so all splits and all deliveries share one
layout, and turns NaN into NULL on read.  Paths are arguments; a ``data_dir``
holds one Parquet dataset per table name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.functions.columns import nans_to_nulls

ORIGINATION_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("CreditScore", T.IntegerType()),
    T.StructField("FirstPaymentDate", T.IntegerType()),
    T.StructField("FirstTimeHomebuyerFlag", T.StringType()),
    T.StructField("MaturityDate", T.IntegerType()),
    T.StructField("MSA", T.IntegerType()),
    T.StructField("MI_Pct", T.IntegerType()),
    T.StructField("NumberOfUnits", T.IntegerType()),
    T.StructField("OccupancyStatus", T.StringType()),
    T.StructField("OriginalCLTV", T.IntegerType()),
    T.StructField("OriginalDTI", T.IntegerType()),
    T.StructField("OriginalUPB", T.DoubleType()),
    T.StructField("OriginalLTV", T.IntegerType()),
    T.StructField("OriginalInterestRate", T.DoubleType()),
    T.StructField("Channel", T.StringType()),
    T.StructField("PPM_Flag", T.StringType()),
    T.StructField("ProductType", T.StringType()),
    T.StructField("PropertyState", T.StringType()),
    T.StructField("PropertyType", T.StringType()),
    T.StructField("PostalCode", T.IntegerType()),
    T.StructField("LoanPurpose", T.StringType()),
    T.StructField("OriginalLoanTerm", T.IntegerType()),
    T.StructField("NumberOfBorrowers", T.IntegerType()),
    T.StructField("SellerName", T.StringType()),
    T.StructField("ServicerName", T.StringType()),
    T.StructField("SuperConformingFlag", T.StringType()),
    T.StructField("PreHARP_Flag", T.DoubleType()),
    T.StructField("ProgramIndicator", T.StringType()),
    T.StructField("ReliefRefinanceIndicator", T.DoubleType()),
    T.StructField("PropertyValMethod", T.IntegerType()),
    T.StructField("InterestOnlyFlag", T.StringType()),
    T.StructField("BalloonIndicator", T.StringType()),
])

PERFORMANCE_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("MonthlyReportingPeriod", T.IntegerType()),
    T.StructField("CurrentActualUPB", T.DoubleType()),
    T.StructField("CurrentInterestRate", T.DoubleType()),
    T.StructField("CurrentNonInterestBearingUPB", T.DoubleType()),
    T.StructField("EstimatedLTV", T.DoubleType()),
    T.StructField("InterestBearingUPB", T.DoubleType()),
    T.StructField("LoanAge", T.IntegerType()),
    T.StructField("RemainingMonthsToLegalMaturity", T.IntegerType()),
    T.StructField("servicer_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CORRECTIONS_SCHEMA = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("CurrentActualUPB", T.DoubleType()),
    T.StructField("InterestBearingUPB", T.DoubleType()),
    T.StructField("CurrentNonInterestBearingUPB", T.DoubleType()),
    T.StructField("EstimatedLTV", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# The monthly measures carried by a performance report, in panel order.
PANEL_MEASURES = [
    "CurrentActualUPB",
    "CurrentInterestRate",
    "CurrentNonInterestBearingUPB",
    "EstimatedLTV",
    "InterestBearingUPB",
    "LoanAge",
    "MonthlyReportingPeriod",
    "RemainingMonthsToLegalMaturity",
]
BALANCE_COLUMNS = ["CurrentActualUPB", "InterestBearingUPB", "CurrentNonInterestBearingUPB"]
SPLITS = ["train", "valid", "test"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return nans_to_nulls(spark.read.schema(schema).parquet(path))


def read_origination_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The origination tape as delivered (copies kept), NaN as NULL."""
    return _read(spark, table_path(data_dir, "loan_origination"), ORIGINATION_SCHEMA)


def read_performance_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance reports as delivered (copies, restatements kept), NaN as NULL."""
    return _read(spark, table_path(data_dir, "loan_performance"), PERFORMANCE_SCHEMA)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late restatements of loan-months, NaN as NULL."""
    return _read(spark, table_path(data_dir, "performance_corrections"), CORRECTIONS_SCHEMA)


def read_fusion_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "fusion_weights")).select(
        F.col("detector").cast("string"), F.col("weight").cast("double"))


def read_lof_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "lof_grid")).select(
        F.col("candidate_id").cast("int"), F.col("n_neighbors").cast("int"), F.col("metric").cast("string"))


def read_sentinel_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "sentinel_codes")).select(
        F.col("column_name").cast("string"), F.col("code").cast("string"),
        F.col("kind").cast("string"), F.col("applied_by_default").cast("boolean"))


def dedupe_origination(raw: DataFrame) -> DataFrame:
    """One row per loan_id.  Rows sharing a loan_id are exact copies, so the maximum of each
    column is that row's value; columns that nobody asks for are then neither aggregated nor read."""
    return raw.groupBy("loan_id").agg(*(F.max(c).alias(c) for c in raw.columns if c != "loan_id"))


def latest_reports(perf: DataFrame) -> DataFrame:
    """The current report per (loan_id, month): the one with the latest received_at.

    Copies (equal loan_id, month, received_at) collapse.  The struct max orders by
    received_at first and then by the remaining fields, so the choice never
    depends on row order.
    """
    rest = [c for c in perf.columns if c not in ("loan_id", "month", "received_at")]
    return (
        perf.groupBy("loan_id", "month")
        .agg(F.max(F.struct("received_at", *rest)).alias("_r"))
        .select("loan_id", "month", *[F.col(f"_r.{c}").alias(c) for c in rest], F.col("_r.received_at").alias("received_at"))
        .select(*perf.columns)
    )

