"""End-to-end jobs over a folder of loan tapes.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that publish
files write them under the session's checkpoint directory (see
``loanscope.sources.sinks``).  The jobs are grouped as the data flows:
ingestion, cleaning and static features, the monthly panel and its series
features, repayment against schedule, scaling, detectors, evaluation, fusion
and tuning.
"""

from __future__ import annotations

import logging
import os
import random
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.functions.columns import clip01, trim_space
from loanscope.functions.quantiles import approx_column_quantiles, column_medians, grouped_quantiles
from loanscope.functions.ranking import ordered_sums, ranking_metrics
from loanscope.operators import cleaning
from loanscope.operators.detectors import (
    knn_distance_from, knn_distance_scores, lof_scores, lof_scores_for_ks, mahalanobis_scores, near_distances,
    one_class_scores, pca_reconstruction_scores,
)
from loanscope.operators.forest import fit_forest, forest_scores, grow_forest, step_functions, step_scores
from loanscope.operators.neighbors import knn_join
from loanscope.operators.panel import (
    MONTH_WINDOWS, balance_window_stats, build_panel, explode_panel, explode_series, forward_fill, last_present, ltv_stats_exprs,
    maturity_pressure_expr, negative_equity_exprs, pct_change_expr, slope_by_position_expr,
    with_sampled_windows,
)
from loanscope.operators.repayment import explode_steps, repayment_features, with_steps
from loanscope.operators.scaling import fit_minmax, fit_pca, fit_standard, pca_variance_table
from loanscope.operators.static_features import (
    debt_burden, debt_flags, risk_flags, static_interactions,
)
from loanscope.plans.features import FEATURE_NAMES, build_features, feature_groups, feature_vectors
from loanscope.plans.loan_data import RISK_COLUMNS, LoanData
from loanscope.sources import ingest, sinks, tables
from loanscope.sources.bucket_table import BucketTable

log = logging.getLogger(__name__)

REPAYMENT_SCORES = ["Early_Delinquency_Flag", "amort_short_mean", "Zero_Payment_Streak"]


# ====================================================================== ingestion

def ingest_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one typed row per loan; quarantine rows with a bad split or label."""
    res = ingest.ingest_origination(tables.read_origination_raw(spark, data_dir))
    pub, _ = ingest.publish(res, sinks.work_dir(spark, "ingest_origination"), "loan_origination")
    return spark.read.parquet(pub)


def ingest_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid report per loan-month; quarantine invalid and orphan reports."""
    res = ingest.ingest_performance(tables.read_performance_raw(spark, data_dir),
                                    tables.read_origination_raw(spark, data_dir).select("loan_id"))
    pub, _ = ingest.publish(res, sinks.work_dir(spark, "ingest_performance"), "loan_performance")
    return spark.read.parquet(pub)


def merge_performance_corrections(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert late corrections into the current performance table (latest arrival wins per measure).

    ``table_dir`` keeps the table between runs: it is filled from the reports once, and later
    runs rewrite only the buckets that new reports or corrections change.
    """
    d = LoanData(spark, data_dir)
    folder = table_dir or sinks.work_dir(spark, "merge_performance_corrections")
    corrections = ingest.split_known(tables.read_corrections(spark, data_dir), d.origination_raw.select("loan_id"))
    current = BucketTable(spark, os.path.join(folder, "current"), ingest.MERGED_SCHEMA)
    current.upsert(ingest.as_sources(d.current).unionByName(ingest.as_sources(corrections.published)), ingest.latest_values)
    quarantined = BucketTable(spark, os.path.join(folder, "quarantine"), corrections.quarantined.schema)
    quarantined.upsert(corrections.quarantined, DataFrame.distinct)
    return ingest.corrected_reports(current.read())


def normal_training_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    normal = (F.col("split") == "train") & (F.col("target") == 0)
    return d.loans_with(["OriginalUPB", "OriginalInterestRate"], where=normal)


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    return d.splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count("target").alias("labeled"),
        F.count_if(F.col("target") == 1).alias("abnormal"),
        F.count_if((F.col("target") == 0) & (F.col("split") == "train")).alias("normal_train"),
    ).select(
        "split", "loans", "labeled", "abnormal",
        F.when(F.col("labeled") > 0, F.col("abnormal") / F.col("labeled")).alias("anomaly_rate"),
        "normal_train",
    )


# ====================================================================== cleaning and static features

def numeric_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    codes = {k: int(v) for k, v in cleaning.sentinel_map(tables.read_sentinel_codes(spark, data_dir)).items()
             if k in d.loans.columns}
    out = cleaning.numeric_sentinels(d.loans, codes)
    cols = ["loan_id"]
    for c in codes:
        cols += [c, f"{c}_missing"]
    return out.select(*cols)


def category_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    out = cleaning.category_sentinels(d.loans_with(cleaning.CATEGORY_SENTINEL_COLUMNS))
    cols = ["loan_id"]
    for c in cleaning.CATEGORY_SENTINEL_COLUMNS:
        cols += [c, f"{c}_missing"]
    return out.select(*cols)


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    loans = cleaning.category_sentinels(d.loans)
    cols = cleaning.string_columns(d.loans)
    enc = cleaning.label_encode(loans.where(F.col("split") == "train"), loans, cols)
    return enc.select("loan_id", *cols)


def median_impute_static(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    cols = cleaning.numeric_columns(d.loans)
    return d.loans_imputed(cols).select("loan_id", *[F.col(c).cast("double").alias(c) for c in cols])


def static_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    return static_interactions(d.loans_imputed(["OriginalLTV", "OriginalDTI", "OriginalUPB", "CreditScore", "OriginalInterestRate"])).select("loan_id", "LTV_x_DTI", "UPB_per_CreditScore", "InterestRate_x_LTV")


def risk_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    return risk_flags(d.loans_imputed(["NumberOfBorrowers", "OriginalDTI", "CreditScore", "OriginalLTV"])).select("loan_id", "Single_Borrower_Flag",
                                              "High_DTI_and_Low_CreditScore_Flag", "High_LTV_Flag")


def debt_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    return debt_flags(d.loans_imputed(["OriginalDTI", "NumberOfBorrowers"])).select("loan_id", "DTI_HighRisk_Flag", "DTI_MidRisk_Flag", "Borrowers_Risk_Flag")


def debt_burden_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    return debt_burden(d.loans_imputed(["NumberOfBorrowers", "OriginalDTI", "OriginalLTV"])).select("loan_id", "BorrowerCount_Ajusted_DTI", "Affordability_Index")


def amortization_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return LoanData(spark, data_dir).eligibility


# ====================================================================== panel and series features

def build_loan_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return LoanData(spark, data_dir).panel


def forward_fill_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = forward_fill(LoanData(spark, data_dir).panel)
    return explode_series(p, F.col("balance_filled"), "month", "balance_filled")


def balance_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    p = forward_fill(LoanData(spark, data_dir).panel)
    changes = explode_series(p, F.expr(pct_change_expr("balance_filled")), "_i", "pct_change")
    return changes.select("loan_id", (F.col("_i") + 1).alias("month"), "pct_change")


def sampled_month_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    p = with_sampled_windows(forward_fill(LoanData(spark, data_dir).panel))
    parts = [F.struct(F.lit(w).alias("window"), F.col(f"{w}_months").alias("months"),
                      F.col(f"{w}_values").alias("balances")) for w in MONTH_WINDOWS]
    return p.select("loan_id", F.explode(F.array(*parts)).alias("_w")).where(F.col("_w.months").isNotNull()).select(
        "loan_id", "_w.window", F.col("_w.months").cast("array<int>").alias("months"), "_w.balances")


def balance_window_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_window_stats(LoanData(spark, data_dir).panel)


def last_observed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    p = LoanData(spark, data_dir).panel
    ms = ["CurrentActualUPB", "InterestBearingUPB", "EstimatedLTV", "RemainingMonthsToLegalMaturity"]
    return p.select("loan_id", *[F.expr(last_present(m)).cast("double").alias(f"{m}_last") for m in ms])


def ltv_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    p = LoanData(spark, data_dir).panel
    return p.select("loan_id", *[F.expr(e).cast("double").alias(n) for n, e in ltv_stats_exprs().items()])


def ltv_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    last = d.panel.select("loan_id", F.expr(last_present("EstimatedLTV")).alias("EstimatedLTV_last_val"))
    medians = d.medians(["OriginalLTV"])
    orig = cleaning.apply_medians(d.loans_nulled, medians).select("loan_id", F.col("OriginalLTV").alias("_oltv"))
    j = last.join(orig, on="loan_id", how="left").withColumn(
        "_oltv", F.coalesce(F.col("_oltv"), F.lit(medians["OriginalLTV"])))
    change = F.col("EstimatedLTV_last_val") - F.col("_oltv")
    return j.select("loan_id", "EstimatedLTV_last_val", change.alias("LTV_Change"),
                    (change / (F.abs(F.col("_oltv")) + 1e-9)).alias("LTV_Change_Rate"))


def negative_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = LoanData(spark, data_dir).panel
    e = negative_equity_exprs()
    return p.select("loan_id",
                    F.expr(e["Negative_Equity_Flag"]).cast("int").alias("Negative_Equity_Flag"),
                    F.expr(e["Ever_Negative_Equity"]).cast("int").alias("Ever_Negative_Equity"),
                    F.expr(e["Negative_Equity_Share"]).cast("double").alias("Negative_Equity_Share"))


def deferred_balance_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    p = LoanData(spark, data_dir).panel
    return p.select("loan_id", F.expr(slope_by_position_expr("CurrentNonInterestBearingUPB")).cast("double")
                    .alias("CurrentNonInterestBearingUPB_slope_full"))


def maturity_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    p = LoanData(spark, data_dir).panel
    return p.select("loan_id", F.expr(maturity_pressure_expr()).cast("double").alias("MaturityPressure_Index"))


def late_days() -> Column:
    """Days from 00:00 UTC of the month after a report's period to its arrival, in any session time zone."""
    first = F.make_date(F.floor(F.col("MonthlyReportingPeriod") / 100).cast("int"), F.col("MonthlyReportingPeriod") % 100, F.lit(1))
    return F.unix_micros("received_at") / 86400e6 - F.unix_date(F.add_months(first, 1))


def panel_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: copies, restatements, gaps, missing balances and late reports of the feed."""
    d = LoanData(spark, data_dir)
    raw = d.performance_raw
    splits = d.loans.select("loan_id", "split")
    cols = raw.columns
    # NaN is already NULL on read, so NaN equals NaN in the distinct count
    per_month = raw.groupBy("loan_id", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
        F.max(F.struct("received_at", F.col("InterestBearingUPB").isNull().alias("ib_null"))).alias("_latest"),
        F.count_if(late_days() > 31).alias("late"),
    )
    per_loan = per_month.groupBy("loan_id").agg(
        F.sum("rows").alias("reports"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("copies"),
        F.count_if(F.col("distinct_rows") >= 2).alias("restated"),
        (F.max("month") + 1 - F.count_if(F.col("month") >= 0)).alias("gaps"),
        F.max(F.when(F.col("month") == 0, 1).otherwise(0)).alias("has0"),
        F.count_if(F.col("_latest.ib_null")).alias("null_bal"),
        F.sum("late").alias("late"),
    )
    j = per_loan.join(splits, on="loan_id", how="left").withColumn("split", F.coalesce("split", F.lit("unknown")))
    return j.groupBy("split").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("reports").cast("long").alias("reports"),
        F.sum("copies").cast("long").alias("copies"),
        F.sum("restated").cast("long").alias("restated_loan_months"),
        F.sum("gaps").cast("long").alias("gap_months"),
        F.count_if(F.col("has0") == 0).alias("leading_gap_loans"),
        F.sum("null_bal").cast("long").alias("null_balance_months"),
        F.sum("late").cast("long").alias("late_reports"),
    )


def late_report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness in days per reporting period: count, maximum, exact p99, and reports over 31 days."""
    raw = LoanData(spark, data_dir).performance_raw
    late = raw.select("MonthlyReportingPeriod", late_days().alias("late_days")).cache()
    base = late.groupBy("MonthlyReportingPeriod").agg(
        F.count(F.lit(1)).alias("reports"), F.max("late_days").alias("max_late_days"),
        F.count_if(F.col("late_days") > 31).alias("late_31"))
    p99 = grouped_quantiles(late, ["MonthlyReportingPeriod"], "late_days", [0.99]).select(
        "MonthlyReportingPeriod", F.col("quantile").alias("p99_late_days"))
    return base.join(p99, on="MonthlyReportingPeriod", how="left").select(
        "MonthlyReportingPeriod", "reports", "max_late_days", "p99_late_days", "late_31")


# ====================================================================== repayment

def _steps_long(d: LoanData) -> DataFrame:
    return explode_steps(d.steps)


def expected_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps_long(LoanData(spark, data_dir)).select("loan_id", "t", "E")


def shortfall_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps_long(LoanData(spark, data_dir))


def _repay(cols: list[str]):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return LoanData(spark, data_dir).repayment.select("loan_id", *cols)
    return job


shortfall_stats = _repay(["amort_short_mean", "amort_short_std", "Cumulative_Shortfall", "Shortfall_Volatility"])
shortfall_exceedance = _repay(["amort_short_70", "amort_short_50"])
interest_only_count = _repay(["io_payment_count"])
zero_payment_streak = _repay(["Zero_Payment_Streak"])
delinquency_count = _repay(["Early_Delinquency_Flag"])
amortization_lag = _repay(["Amortization_Lag"])
early_payment_trend = _repay(["Early_Payment_Trend"])
early_delinquency_first_six = _repay(["early_delinquency_first6"])


def trend_shortfall_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    trend = balance_window_stats(d.panel).select("loan_id", "CurrentActualUPB_w_main_trend")
    j = trend.join(d.repayment.select("loan_id", "amort_short_mean"), on="loan_id", how="inner").cache()
    train = j.join(d.splits.where(F.col("split") == "train"), on="loan_id", how="left_semi")
    med = column_medians(train, ["CurrentActualUPB_w_main_trend", "amort_short_mean"])
    filled = cleaning.apply_medians(j, med)
    return filled.select("loan_id", (F.col("CurrentActualUPB_w_main_trend") * F.col("amort_short_mean"))
                         .alias("UPB_trend_x_amort_short_mean"))


def _scores_with_split(d: LoanData) -> DataFrame:
    return d.repayment.select("loan_id", *REPAYMENT_SCORES).join(d.splits, on="loan_id", how="left")


def delinquency_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    s = _scores_with_split(d).where(F.col("split").isin("train", "valid"))
    m = ranking_metrics(s, "Early_Delinquency_Flag", "target", by=["split"])
    return m.select("split", F.col("n").alias("loans"), F.col("positives").alias("abnormal"), "AUPRC", "AUROC")


def top_delinquent_loans(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The review queue: most delinquent recent months first (a top-k report)."""
    d = LoanData(spark, data_dir)
    s = _scores_with_split(d).where(F.col("split").isin("valid", "test"))
    order = [F.col("Early_Delinquency_Flag").desc(), F.col("amort_short_mean").desc_nulls_last(), F.col("loan_id").asc()]
    top = s.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "loan_id", "split",
                      "Early_Delinquency_Flag", "amort_short_mean")


def repayment_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    s = _scores_with_split(d).withColumn("split", F.coalesce("split", F.lit("unknown")))
    long = s.select("split", F.explode(F.array(*[
        F.struct(F.lit(n).alias("detector"), F.col(n).cast("double").alias("v")) for n in REPAYMENT_SCORES
    ])).alias("_d")).select("split", "_d.detector", "_d.v")
    return long.groupBy("split", "detector").agg(
        F.count("v").alias("n"), F.min("v").alias("min_score"), F.max("v").alias("max_score"),
        F.avg("v").alias("mean_score"))


def minmax_scale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    s = _scores_with_split(d).where(F.col("split").isin("valid", "test"))
    scaler = fit_minmax(s.where(F.col("split") == "valid"), ["Early_Delinquency_Flag"])
    return scaler.transform(s, ["Early_Delinquency_Flag"]).select(
        "loan_id", "split", F.col("Early_Delinquency_Flag").alias("scaled"))


def servicer_delinquency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servicers compared by the delinquency of the loans they currently report.

    The per-loan result is computed first, so the grouping by servicer (one
    servicer may file a large share of all reports) aggregates one row per loan
    with map-side partial sums.
    """
    d = LoanData(spark, data_dir)
    last = d.current.where(F.col("month") >= 0).groupBy("loan_id").agg(
        F.max_by("servicer_name", "month").alias("_s"))
    per_loan = (last.join(d.repayment.select("loan_id", "Early_Delinquency_Flag"), on="loan_id", how="inner")
                .join(d.splits.select("loan_id", "target"), on="loan_id", how="left")
                .withColumn("servicer", F.lower(trim_space(F.col("_s")))))
    return per_loan.groupBy("servicer").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("Early_Delinquency_Flag").alias("mean_delinquency"),
        F.avg(F.when(F.col("Early_Delinquency_Flag") >= 3, 1.0).otherwise(0.0)).alias("severe_share"),
        F.avg("target").alias("abnormal_rate"),
    )


# ====================================================================== scaling on the risk vector

def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return LoanData(spark, data_dir).risk_scaled.select("loan_id", *RISK_COLUMNS)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    scaler = fit_standard(d.risk_rows.where(F.col("split") == "train"), RISK_COLUMNS)
    return scaler.transform(d.risk_rows, RISK_COLUMNS).select("loan_id", *RISK_COLUMNS)


def approx_train_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass quartile sketches per risk column (rank error below 1e-4)."""
    d = LoanData(spark, data_dir)
    train = d.loans_nulled.where(F.col("split") == "train")
    q = approx_column_quantiles(train, RISK_COLUMNS, [0.25, 0.5, 0.75], accuracy=10_000)
    return q.select("Feature", "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))


def column_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    valid = d.loans_nulled.where(F.col("split") == "valid")
    long = valid.select("target", F.explode(F.array(*[
        F.struct(F.lit(c).alias("Feature"), F.col(c).cast("double").alias("v")) for c in RISK_COLUMNS
    ])).alias("_f")).select("_f.Feature", "_f.v", "target")
    m = ranking_metrics(long, "v", "target", by=["Feature"])
    return m.select("Feature", F.col("n").alias("n_loans"), "AUPRC", "AUROC")


def pca_variance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    model = fit_pca(d.reference_vectors, "vec", RISK_COLUMNS)
    return spark.createDataFrame(pca_variance_table(model),
                                 "component int, explained_variance double, share double, cumulative_share double, kept boolean")


# ====================================================================== neighbours and detectors

def _scored_rows(d: LoanData) -> DataFrame:
    return d.risk_vectors.where(F.col("split").isin("valid", "test"))


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    q = d.risk_vectors.where(F.col("split") == "valid")
    nb = knn_join(q, d.reference_vectors, 15, "manhattan")
    return nb.select(F.col("query_id").alias("loan_id"), "neighbor_id", "rank", "distance")


def _with_split(d: LoanData, scores: DataFrame) -> DataFrame:
    return scores.join(d.risk_vectors.select("loan_id", "split"), on="loan_id", how="inner")


def lof_score(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    s = lof_scores(d.reference_vectors, _scored_rows(d), 50, "euclidean")
    return _with_split(d, s).select("loan_id", "split", "lof_score")


def pca_lof_score(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    model = fit_pca(d.reference_vectors, "vec", RISK_COLUMNS)
    k = model.keep_variance(0.95)
    proj = d.risk_vectors.select("loan_id", "split", "target", model.project("vec", k, "vec"))
    refs = cleaning.normal_only(proj)
    s = lof_scores(refs, proj.where(F.col("split").isin("valid", "test")), 50, "euclidean")
    return _with_split(d, s).select("loan_id", "split", "lof_score")


def knn_distance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    s = knn_distance_scores(d.reference_vectors, _scored_rows(d), 50, "euclidean")
    return _with_split(d, s).select("loan_id", "split", "knn_score", "knn_mean")


def pca_reconstruction_score(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    model = fit_pca(d.reference_vectors, "vec", RISK_COLUMNS)
    return pca_reconstruction_scores(model, _scored_rows(d), 3, keep=["loan_id", "split"])


def isolation_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-tree isolation forest on the risk vector of normal training loans; every loan with a vector scored."""
    d = LoanData(spark, data_dir)
    nodes = fit_forest(d.reference_vectors, n_trees=200, max_samples=256, seed=42)
    return forest_scores(nodes, d.risk_vectors, out="score").select("loan_id", "split", "target", "score")


def mahalanobis_score(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    return mahalanobis_scores(d.reference_vectors, d.risk_vectors, len(RISK_COLUMNS),
                              keep=["loan_id", "split", "target"])


def one_class_svm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LoanData(spark, data_dir)
    return one_class_scores(d.reference_vectors, d.risk_vectors, len(RISK_COLUMNS), nu=0.05,
                            keep=["loan_id", "split", "target"])


def lof_test_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF (15, Manhattan) on test loans, min-max scaled over those scores, clipped; written as Id,target."""
    d = LoanData(spark, data_dir)
    test = d.risk_vectors.where(F.col("split") == "test")
    s = lof_scores(d.reference_vectors, test, 15, "manhattan").cache()
    scaler = fit_minmax(s, ["lof_score"])
    scaled = scaler.transform(s, ["lof_score"])
    sub = scaled.select(F.col("loan_id").alias("Id"),
                        F.least(F.greatest(F.col("lof_score"), F.lit(0.0)), F.lit(1.0)).alias("target"))
    path = sinks.write_csv(sub, os.path.join(sinks.work_dir(spark, "lof_test_submission"), "submission"))
    return spark.read.schema("Id long, target double").option("header", True).csv(path)


def built_in_detectors(refs: DataFrame, valid: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Detectors fitted on ``refs``; each scores ``valid`` when called (``loan_id, score``)."""
    @cache
    def euclidean_50() -> DataFrame:
        # one search of the valid loans at k = 50 serves both the LOF and the k-NN detector
        return sinks.stored(near_distances(refs, valid, 50, "euclidean"), "near_distances")

    return {
        "lof_k15_manhattan": lambda: lof_scores(refs, valid, 15, "manhattan").withColumnRenamed("lof_score", "score"),
        "lof_k50_euclidean": lambda: lof_scores(refs, valid, 50, "euclidean", query_distances=euclidean_50())
        .withColumnRenamed("lof_score", "score"),
        "knn_k50": lambda: knn_distance_from(euclidean_50()).select("loan_id", F.col("knn_score").alias("score")),
        "pca_recon_k3": lambda: pca_reconstruction_scores(fit_pca(refs, "vec", RISK_COLUMNS), valid, 3).select("loan_id", "score"),
    }


def rank_detectors(labels: DataFrame, detectors: dict[str, Callable[[], DataFrame]], folder: str) -> DataFrame:
    """Rank detectors by AUPRC over ``labels`` (``loan_id, target``).

    Each detector is a function without arguments that returns ``loan_id, score``.  The
    scores of those that succeed and the leaderboard are written below ``folder``; one that
    fails is logged and keeps its row without metrics.
    """
    spark = labels.sparkSession
    rows = []
    for name, make in detectors.items():
        try:
            path = sinks.write_parquet(make().select("loan_id", "score").join(labels, on="loan_id", how="inner"), os.path.join(folder, "scores", name))
            scored = spark.read.parquet(path)
            m = ranking_metrics(scored.withColumn("score", F.round("score", 9)), "score", "target").first()
            rows.append((name, m["n"] if m else 0, m["AUPRC"] if m else None, m["AUROC"] if m else None))
        except Exception:  # a failing detector is reported, the others go on
            log.exception("detector %s failed", name)
            rows.append((name, 0, None, None))
    board = spark.createDataFrame(rows, "Detector string, loans long, AUPRC double, AUROC double")
    w = Window.orderBy(F.col("AUPRC").desc_nulls_last(), F.col("Detector"))
    board = board.withColumn("rank", F.row_number().over(w).cast("int"))
    sinks.write_csv(board, os.path.join(folder, "leaderboard"), single_file=True)
    return board


def detector_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several detectors fitted on R, ranked by valid AUPRC; a failing detector gets NULL metrics."""
    d = LoanData(spark, data_dir)
    valid = d.risk_vectors.where(F.col("split") == "valid").cache()
    refs = d.reference_vectors.cache()
    board = rank_detectors(valid.select("loan_id", "target"), built_in_detectors(refs, valid), sinks.work_dir(spark, "detector_leaderboard"))
    refs.unpersist()
    valid.unpersist()
    return board.drop("loans")


def custom_detector_leaderboard(spark: SparkSession, data_dir: str,
                                custom: dict[str, Callable[[], DataFrame]] | None = None) -> DataFrame:
    """The built-in detectors ranked together with the caller's (default: the three repayment scores)."""
    d = LoanData(spark, data_dir)
    valid = d.risk_vectors.where(F.col("split") == "valid").cache()
    refs = d.reference_vectors.cache()
    if custom is None:
        # every detector reads the scores anew, so they are computed once
        scores = sinks.stored(_scores_with_split(d).select("loan_id", "split", *REPAYMENT_SCORES), "repayment_scores")
        scores = cleaning.apply_medians(scores, column_medians(scores.where(F.col("split") == "train"), ["amort_short_mean"]))
        custom = {name: lambda name=name: scores.select("loan_id", F.col(name).cast("double").alias("score")) for name in REPAYMENT_SCORES}
    labels = d.splits.where(F.col("split") == "valid").select("loan_id", "target")
    board = rank_detectors(labels, built_in_detectors(refs, valid) | custom, sinks.work_dir(spark, "custom_detector_leaderboard"))
    refs.unpersist()
    valid.unpersist()
    return board


# ====================================================================== tuning

def lof_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (n_neighbors, metric) of the grid table; one neighbour search per metric at its largest k."""
    d = LoanData(spark, data_dir)
    grid = tables.read_lof_grid(spark, data_dir).collect()
    valid = d.risk_vectors.where(F.col("split") == "valid").cache()
    refs = d.reference_vectors.cache()
    labels = valid.select("loan_id", "target")
    parts = []
    for metric in sorted({r["metric"] for r in grid}):
        cands = [r for r in grid if r["metric"] == metric]
        s = lof_scores_for_ks(refs, valid, sorted({r["n_neighbors"] for r in cands}), metric)
        parts.append(s.withColumn("metric", F.lit(metric)))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    m = ranking_metrics(allp.join(labels, on="loan_id", how="inner"), "lof_score", "target", by=["k", "metric"])
    g = spark.createDataFrame([(r["candidate_id"], r["n_neighbors"], r["metric"]) for r in grid],
                              "candidate_id int, n_neighbors int, metric string")
    m = m.select(F.col("k").alias("n_neighbors"), "metric", "AUPRC", "AUROC")
    return g.join(m, on=["n_neighbors", "metric"], how="left").select(*g.columns, "AUPRC", "AUROC")


def lof_parameter_search(spark: SparkSession, data_dir: str, trials: int = 50, seed: int = 42) -> DataFrame:
    """Seeded search over k in 5..100 and four metrics, maximising valid AUPRC; sorted trial log.

    Trials are drawn up front (distinct settings) and evaluated as one table job
    per metric: a single neighbour search at the metric's largest k serves every
    k of that metric.  A failed or non-finite trial scores 0.
    """
    rng = random.Random(seed)
    metrics = ["euclidean", "manhattan", "chebyshev", "cosine"]
    space = [(k, m) for k in range(5, 101) for m in metrics]
    chosen = rng.sample(space, min(trials, len(space)))
    d = LoanData(spark, data_dir)
    valid = d.risk_vectors.where(F.col("split") == "valid").cache()
    refs = d.reference_vectors.cache()
    labels = valid.select("loan_id", "target")
    results = {}
    for m in metrics:
        ks = sorted({k for k, mm in chosen if mm == m})
        if not ks:
            continue
        try:
            s = lof_scores_for_ks(refs, valid, ks, m).join(labels, on="loan_id", how="inner")
            for r in ranking_metrics(s, "lof_score", "target", by=["k"]).collect():
                results[(r["k"], m)] = (r["AUPRC"], r["AUROC"], "COMPLETE")
        except Exception:  # a failed trial scores 0 and the search goes on
            log.exception("trials with metric %s failed", m)
            for k in ks:
                results[(k, m)] = (0.0, None, "FAIL")
    rows = []
    for i, (k, m) in enumerate(chosen):
        ap, auc, state = results.get((k, m), (0.0, None, "FAIL"))
        ap = 0.0 if ap is None or ap != ap else ap
        rows.append((i, float(ap), auc, m, int(k), state))
    trials_log = spark.createDataFrame(rows, "number int, value double, AUROC double, params_metric string, "
                                      "params_n_neighbors int, state string")
    return trials_log.orderBy(F.col("value").desc(), "number")


# ====================================================================== feature table

def build_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, _ = build_features(LoanData(spark, data_dir))
    return feats


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and, beside it, the zero-based positions of its columns; returns the positions."""
    return _write_feature_table(spark, data_dir, sinks.work_dir(spark, "feature_manifest"))[1]


def _write_feature_table(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """``features`` (Parquet by split) and ``feature_names`` (CSV) in the folder ``out``."""
    feats, model = build_features(LoanData(spark, data_dir))
    store = sinks.write_parquet(feats, os.path.join(out, "features"), partition_by=["split"])
    manifest = spark.createDataFrame([(n, i) for i, n in enumerate(model.names)], "feature_name string, feature_index int")
    sinks.write_csv(manifest, os.path.join(out, "feature_names"), single_file=True)
    return spark.read.parquet(store).select("split", "loan_id", "target", *model.names), manifest


def export_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features, labels and ids per split as Parquet (partitioned by split) plus CSVs and the manifest."""
    out = sinks.work_dir(spark, "export_feature_tables")
    feats, _ = _write_feature_table(spark, data_dir, out)
    for split in tables.SPLITS:
        own = feats.where(F.col("split") == split)
        sinks.write_csv(own.drop("target"), os.path.join(out, "csv", split, "features"))
        if split != "test":
            sinks.write_csv(own.select("loan_id", "split", "target"), os.path.join(out, "csv", split, "labels"))
    return feats


# ====================================================================== fusion

def _fusion_inputs(spark: SparkSession, data_dir: str, pca: bool = False):
    d = LoanData(spark, data_dir)
    feats, model = build_features(d)
    feats = sinks.lineage_cut(feats)
    vecs = feature_vectors(feats, model.names)
    if pca:
        pm = fit_pca(cleaning.normal_only(vecs), "vec", model.names)
        k = pm.keep_variance(0.95)
        vecs = vecs.select("split", "loan_id", "target", pm.project("vec", k, "vec"))
    refs = cleaning.normal_only(vecs)
    scored = vecs.where(F.col("split").isin("valid", "test"))
    lof = lof_scores(refs, scored, 50, "euclidean")
    name = "PCA_LOF_k50" if pca else "LOF_k50"
    scores = feats.where(F.col("split").isin("valid", "test")).select(
        "loan_id", "split", "target", *REPAYMENT_SCORES).join(
        lof.withColumnRenamed("lof_score", name), on="loan_id", how="left")
    return sinks.lineage_cut(scores), name


def detector_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and test loans with one score column per detector, stored by key and read back.

    The three repayment scores (their robust-scaled feature values) and LOF
    (50 neighbours, Euclidean) on the feature table are assembled by loan_id (a detector without a score for a
    loan leaves NULL there), written as Parquet partitioned by split, and
    reloaded.  Fusion and weight searches can start from this table instead of
    recomputing every detector.
    """
    scores, lof_name = _fusion_inputs(spark, data_dir)
    out = sinks.work_dir(spark, "detector_score_table")
    path = sinks.write_parquet(scores, os.path.join(out, "scores"), partition_by=["split"])
    return spark.read.parquet(path).select("loan_id", "split", "target", *REPAYMENT_SCORES, lof_name)


def fuse(scores: DataFrame, weights: dict[str, float], fit_split: str = "valid") -> DataFrame:
    """Min-max each present score on ``fit_split``, weight (renormalised over present detectors), clip."""
    present = {k: v for k, v in weights.items() if k in scores.columns}
    total = sum(present.values())
    if total <= 0:
        raise ValueError("no fusion weight for any present detector")
    cols = list(present)
    scaler = fit_minmax(scores.where(F.col("split") == fit_split), cols)
    scaled = scaler.transform(scores, cols)
    fused = F.lit(0.0)
    for c, w in present.items():
        fused = fused + F.lit(w / total) * F.col(c)
    return scaled.withColumn("fused", fused).withColumn("clipped", clip01(F.col("fused")))


def _weights(spark: SparkSession, data_dir: str) -> dict[str, float]:
    return {r["detector"]: float(r["weight"]) for r in tables.read_fusion_weights(spark, data_dir).collect()}


def weighted_fusion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three repayment scores fused with the configured weights (absent detectors dropped)."""
    d = LoanData(spark, data_dir)
    s = _scores_with_split(d).cache()
    med = column_medians(s.where(F.col("split") == "train"), ["amort_short_mean"])
    s = cleaning.apply_medians(s, med)
    out = fuse(s.where(F.col("split").isin("valid", "test")), _weights(spark, data_dir))
    return out.select("loan_id", "split", "fused", "clipped")


def _fusion_job(spark: SparkSession, data_dir: str, pca: bool) -> DataFrame:
    scores, lof_name = _fusion_inputs(spark, data_dir, pca)
    weights = _weights(spark, data_dir)
    if "LOF_k50" in weights and lof_name != "LOF_k50":
        weights[lof_name] = weights.pop("LOF_k50")
    fused = sinks.lineage_cut(fuse(scores, weights))
    valid = fused.where(F.col("split") == "valid")
    m = ranking_metrics(valid, "fused", "target").collect()[0]
    out = sinks.work_dir(spark, "pca_fusion_ensemble_scores" if pca else "fusion_ensemble_scores")
    sinks.write_csv(fused.where(F.col("split") == "test").select(F.col("loan_id").alias("Id"),
                                                                  F.col("clipped").alias("target")),
                    os.path.join(out, "submission"))
    used = {k: v for k, v in weights.items() if k in scores.columns}
    total = sum(used.values())
    report = [("AUPRC", m["AUPRC"]), ("AUROC", m["AUROC"])] + [(f"Weight_{k}", v / total) for k, v in used.items()]
    long = spark.createDataFrame(report, "Metric string, Value double")
    sinks.write_csv(long, os.path.join(out, "metrics"), single_file=True)
    # the same figures as one wide row: AUPRC, AUROC, Weight_<detector>...
    wide = long.groupBy().pivot("Metric", [name for name, _ in report]).agg(F.first("Value"))
    sinks.write_csv(wide, os.path.join(out, "summary"), single_file=True)
    cols = ["loan_id", "split", "target", *REPAYMENT_SCORES, lof_name, "fused", "clipped"]
    return fused.select(*cols)


def fusion_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fusion_job(spark, data_dir, pca=False)


def pca_fusion_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fusion_job(spark, data_dir, pca=True)


def fusion_weight_search(spark: SparkSession, data_dir: str, trials: int = 100, seed: int = 42, pca: bool = False) -> DataFrame:
    """Seeded search of four weights in [0, 1] maximising valid AUPRC; the best weights score test.

    The configured weights are trial 0.  Round one draws 60 % of the trials uniformly,
    round two perturbs the best so far.  Each round is one job: every valid loan is scored under every trial's
    weights (the trial table is a bounded parameter list) and AUPRC is grouped
    by trial.  All-zero weights score 0.
    """
    scores, lof_name = _fusion_inputs(spark, data_dir, pca)
    dets = [*REPAYMENT_SCORES, lof_name]
    scaler = fit_minmax(scores.where(F.col("split") == "valid"), dets)
    scaled = sinks.lineage_cut(scaler.transform(scores, dets))
    valid = scaled.where(F.col("split") == "valid")
    rng = random.Random(seed)
    log = []

    def evaluate(cands: list[list[float]]) -> list[float]:
        arr = F.array(*[F.struct(F.lit(i).alias("trial"), *[F.lit(float(w)).alias(f"w{j}") for j, w in enumerate(c)])
                        for i, c in enumerate(cands)])
        ex = valid.select("target", *dets, F.explode(arr).alias("_t"))
        fused = F.lit(0.0)
        wsum = F.lit(0.0)
        for j, c in enumerate(dets):
            fused = fused + F.col(f"_t.w{j}") * F.coalesce(F.col(c), F.lit(0.0))
            wsum = wsum + F.col(f"_t.w{j}")
        ex = ex.select(F.col("_t.trial").alias("trial"), "target", F.try_divide(fused, wsum).alias("score"))
        res = {r["trial"]: r["AUPRC"] for r in ranking_metrics(ex, "score", "target", by=["trial"]).collect()}
        return [0.0 if sum(c) == 0 or res.get(i) is None else float(res[i]) for i, c in enumerate(cands)]

    configured = _weights(spark, data_dir)
    configured[lof_name] = configured.get("LOF_k50", 0.0)
    first = [[configured.get(name, 0.0) for name in dets]]
    first += [[rng.random() for _ in dets] for _ in range(int(trials * 0.6) - 1)]
    for c, v in zip(first, evaluate(first)):
        log.append((c, v))
    best = max(log, key=lambda t: t[1])[0]
    second = [[min(1.0, max(0.0, w + rng.gauss(0, 0.1))) for w in best] for _ in range(trials - len(first))]
    if second:
        for c, v in zip(second, evaluate(second)):
            log.append((c, v))
    best_c, best_v = max(log, key=lambda t: t[1])
    weights = dict(zip(dets, best_c))
    test = fuse(scores, weights).where(F.col("split") == "test")
    out = sinks.work_dir(spark, "pca_fusion_weight_search" if pca else "fusion_weight_search")
    sinks.write_csv(test.select(F.col("loan_id").alias("Id"), F.col("clipped").alias("target")),
                    os.path.join(out, "submission"))
    rows = [(i, float(v), *[float(w) / (sum(c) or 1.0) for w in c], bool(c is best_c)) for i, (c, v) in enumerate(log)]
    schema = "trial int, AUPRC double, " + ", ".join(f"Weight_{n} double" for n in dets) + ", best boolean"
    return spark.createDataFrame(rows, schema).orderBy(F.col("AUPRC").desc(), "trial")


def pca_fusion_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight search with LOF run on the principal components that keep 95 % of the variance."""
    return fusion_weight_search(spark, data_dir, pca=True)


def review_capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal valid loans found by reviewing the top 1 to 100 percent by fused score."""
    d = LoanData(spark, data_dir)
    fused = weighted_fusion_scores(spark, data_dir).where(F.col("split") == "valid").select("loan_id", F.round("fused", 9).alias("fused"))
    loans = fused.join(d.splits.where("target is not null").select("loan_id", "target"), on="loan_id")
    ranked = ordered_sums(loans, [F.desc("fused"), F.asc("loan_id")], "target").persist()
    n, abnormal = ranked.agg(F.count("*"), F.sum("target")).first()
    steps = spark.range(1, 101).select(F.col("id").cast("int").alias("percent"), F.expr(f"(id * {n} + 99) div 100").alias("reviewed"))
    found = ranked.select(F.col("position").alias("reviewed"), F.col("running").alias("found"), F.col("fused").alias("threshold"))
    return steps.join(found, on="reviewed").select(
        "percent", "reviewed", "found", (F.col("found") / F.col("reviewed")).alias("precision"),
        F.try_divide("found", F.lit(abnormal or 0)).alias("recall"), "threshold")


def correction_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment scores of corrected loans before and after their corrections."""
    d = LoanData(spark, data_dir)
    fixes = ingest.split_known(tables.read_corrections(spark, data_dir), d.origination_raw.select("loan_id")).published
    loans = fixes.select("loan_id").distinct()
    reports = d.current.join(loans, on="loan_id", how="left_semi")
    merged = sinks.lineage_cut(ingest.corrected_reports(ingest.latest_values(ingest.as_sources(reports).unionByName(ingest.as_sources(fixes)))))

    def scores(rows: DataFrame, when: str) -> DataFrame:
        found = repayment_features(with_steps(build_panel(rows)), d.eligibility, ["Early_Delinquency_Flag", "amort_short_mean"])
        return found.select("loan_id", F.col("Early_Delinquency_Flag").cast("int").alias(f"flag_{when}"), F.col("amort_short_mean").alias(f"short_mean_{when}"))

    months = merged.groupBy("loan_id").agg(F.count_if("corrected").alias("corrected_months"))
    both = months.join(scores(reports, "before"), on="loan_id", how="left").join(scores(merged.drop("corrected"), "after"), on="loan_id", how="left")
    return both.select("loan_id", "corrected_months", "flag_before", "flag_after", "short_mean_before", "short_mean_after")


# ====================================================================== screening

def _feature_table(spark: SparkSession, data_dir: str):
    feats, model = build_features(LoanData(spark, data_dir))
    return sinks.lineage_cut(feats), model.names


def screen_features(spark: SparkSession, data_dir: str, n_trees: int = 200, seed: int = 42) -> DataFrame:
    """Each feature alone: isolation forest on normal training loans, AUPRC and AUROC on valid.

    All forests are fitted in one job grouped by (feature, tree) and scored in
    one pass; the per-feature robust rescaling of the original is an affine map
    per feature, which leaves an isolation forest's splits unchanged, so the
    scaled table is used directly.
    """
    feats, names = _feature_table(spark, data_dir)
    long = feats.select("split", "loan_id", "target", F.explode(F.array(*[
        F.struct(F.lit(n).alias("Feature"), F.lit(i).alias("Index"), F.array(F.col(n)).alias("vec"))
        for i, n in enumerate(names)])).alias("_f")).select("split", "loan_id", "target", "_f.*")
    steps = step_functions(grow_forest(cleaning.normal_only(long), n_trees=n_trees, seed=seed, vec="vec", group="Feature"))
    scored = step_scores(steps, long.where(F.col("split") == "valid").withColumn("value", F.col("vec")[0]), "value", "Feature")
    m = ranking_metrics(scored, "score", "target", by=["Feature"])
    idx = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "Feature string, Index int")
    return idx.join(m.select("Feature", "AUPRC", "AUROC"), on="Feature", how="left").orderBy(
        F.col("AUPRC").desc_nulls_last(), "Index")


def evaluate_feature_groups(spark: SparkSession, data_dir: str, n_trees: int = 200, seed: int = 42) -> DataFrame:
    feats, names = _feature_table(spark, data_dir)
    groups = {g: cols for g, cols in feature_groups(names).items() if cols}
    long = feats.select("split", "loan_id", "target", F.explode(F.array(*[
        F.struct(F.lit(g).alias("Group"), F.array(*[F.col(c) for c in cols]).alias("vec"))
        for g, cols in groups.items()])).alias("_g")).select("split", "loan_id", "target", "_g.*")
    nodes = fit_forest(cleaning.normal_only(long), n_trees=n_trees, seed=seed, vec="vec", group="Group")
    scored = forest_scores(nodes, long.where(F.col("split") == "valid"), vec="vec", group="Group")
    m = ranking_metrics(scored, "score", "target", by=["Group"])
    sizes = spark.createDataFrame([(g, len(c)) for g, c in groups.items()], "Group string, Num_Features int")
    return sizes.join(m.select("Group", "AUPRC", "AUROC"), on="Group", how="left")


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and test loans ranked by recent delinquency (the analyst's review queue)."""
    return top_delinquent_loans(spark, data_dir)


__all__ = [n for n in dir() if not n.startswith("_")] + ["FEATURE_NAMES"]
