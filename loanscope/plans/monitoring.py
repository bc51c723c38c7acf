"""Jobs that watch loans, features and scores over time.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.functions.ranking import ordered_sums
from loanscope.operators.panel import build_panel
from loanscope.operators.repayment import RECENT_STEPS, repayment_exprs, repayment_features, with_original_terms, with_steps
from loanscope.operators.scaling import fit_standard
from loanscope.plans.features import FEATURE_NAMES, candidate_features, long_features
from loanscope.plans.loan_data import LoanData
from loanscope.sources import sinks

MONTHS = ["InterestBearingUPB", "CurrentInterestRate", "RemainingMonthsToLegalMaturity"]


# ====================================================================== delinquency as it was known

def next_month(at: Column) -> Column:
    """First day (UTC) of the month after a timestamp, in any session time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def flags_over_time(reports: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Delinquency count of every loan from each month in which it had new reports: ``loan_id, as_of, flag``.

    A report holds from the month after its arrival until a later one for the same loan-month
    does.  A loan is only computed anew in months that change it.
    """
    version = Window.partitionBy("loan_id", "month").orderBy("since")
    held = reports.groupBy("loan_id", "month", next_month(F.col("received_at")).alias("since")).agg(
        F.max_by(F.struct(*MONTHS), "received_at").alias("values")).withColumn("until", F.lead("since").over(version))
    changes = held.select("loan_id", F.col("since").alias("as_of")).distinct()
    known = changes.join(held, on="loan_id").where("since <= as_of and (until is null or until > as_of)")
    # The panel is keyed by loan; here every loan has one panel per change.
    panel = build_panel(known.select(F.struct("loan_id", "as_of").alias("loan_id"), "month", "values.*"), MONTHS)
    flag = F.expr(repayment_exprs()["Early_Delinquency_Flag"])
    counted = with_steps(panel).select("loan_id.loan_id", "loan_id.as_of", flag.alias("flag")).join(eligibility, on="loan_id", how="left")
    return counted.select("loan_id", "as_of", F.when(F.col("eligible") == 1, F.col("flag")).otherwise(0).alias("flag"))


def delinquency_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the delinquency count told abnormal valid loans apart, month by month, from the reports received by then.

    Returns ``as_of`` (first day of a month, UTC), ``loans`` and ``abnormal`` (with a report by
    then), ``AUPRC`` and ``AUROC``; both are null unless there are loans of both kinds.  Reports
    that arrive later, restatements included, change no earlier row.
    """
    d = LoanData(spark, data_dir)
    labels = d.splits.where("split = 'valid' and target is not null").select("loan_id", "target")
    flags = flags_over_time(d.performance_raw.where("month >= 0").join(labels, on="loan_id", how="left_semi"), d.eligibility.select("loan_id", "eligible"))
    # A change moves a loan from its last count to its new one; running sums give every month's counts.
    own = Window.partitionBy("loan_id").orderBy("as_of")
    moves = flags.withColumn("last", F.lag("flag").over(own)).join(labels, on="loan_id")
    moves = moves.select("as_of", "target", F.explode(F.array(F.struct("flag", F.lit(1).alias("n")), F.struct(F.col("last").alias("flag"), F.lit(-1).alias("n")))).alias("_m"))
    moves = moves.select("as_of", "target", "_m.*").where("flag is not null").groupBy("as_of", "flag").agg(
        F.sum(F.when(F.col("target") == 1, F.col("n")).otherwise(0)).alias("p"), F.sum(F.when(F.col("target") == 0, F.col("n")).otherwise(0)).alias("n"))
    # From here on there is one row per month and count.
    span = d.performance_raw.agg(F.min("received_at").alias("a"), F.max("received_at").alias("b")).where("a is not null")
    months = span.select(F.explode(F.sequence(next_month(F.col("a")), next_month(F.col("b")), F.expr("interval 1 month"))).alias("as_of"))
    grid = months.select("as_of", F.explode(F.sequence(F.lit(0), F.lit(RECENT_STEPS))).alias("flag")).join(moves, on=["as_of", "flag"], how="left")
    so_far = Window.partitionBy("flag").orderBy("as_of")
    counts = grid.select("as_of", "flag", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in "pn"))
    above, all_flags = Window.partitionBy("as_of").orderBy(F.col("flag").desc()), Window.partitionBy("as_of")
    ranked = counts.select("*", F.sum("p").over(above).alias("tp"), F.sum("n").over(above).alias("fp"), F.sum("p").over(all_flags).alias("abnormal"), F.sum("n").over(all_flags).alias("normal"))
    return ranked.groupBy("as_of").agg(
        F.first(F.col("abnormal") + F.col("normal")).alias("loans"), F.first("abnormal").alias("abnormal_loans"),
        F.sum(F.try_divide("p", "abnormal") * F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))).alias("ap"),
        F.sum(F.col("n") * (F.col("tp") - F.col("p") / 2)).alias("area"),
    ).withColumnRenamed("abnormal_loans", "abnormal").select("as_of", "loans", "abnormal", *(F.when((F.col("abnormal") > 0) & (F.col("abnormal") < F.col("loans")), value).alias(name) for name, value in (
        ("AUPRC", F.col("ap")), ("AUROC", F.try_divide("area", F.col("abnormal") * (F.col("loans") - F.col("abnormal")))))))


def balance_only_repayment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment features for tapes that report balances but neither current rate nor remaining term."""
    d = LoanData(spark, data_dir)
    panel = build_panel(d.current, ["InterestBearingUPB"])
    steps = with_steps(with_original_terms(panel, d.loans_with(["OriginalInterestRate", "OriginalLoanTerm"])))
    return repayment_features(steps, d.eligibility, ["amort_short_mean", "amort_short_70", "amort_short_50", "amort_short_std", "io_payment_count",
                                                     "Zero_Payment_Streak", "Early_Delinquency_Flag", "Amortization_Lag", "Early_Payment_Trend"])


# ====================================================================== features

def all_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 102 unscaled features of every loan, one row each; the wide table is written beside."""
    features, names = candidate_features(LoanData(spark, data_dir))
    path = sinks.write_parquet(features.select("loan_id", "split", *names), os.path.join(sinks.work_dir(spark, "all_candidate_features"), "features"))
    return long_features(spark.read.parquet(path), names)


def feature_table_standard_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default features with mean 0 and deviation 1 over train loans, one row each; the wide table is written beside."""
    features = candidate_features(LoanData(spark, data_dir))[0]
    scaled = fit_standard(features.where(F.col("split") == "train"), FEATURE_NAMES).transform(features, FEATURE_NAMES)
    path = sinks.write_parquet(scaled.select("loan_id", "split", *FEATURE_NAMES), os.path.join(sinks.work_dir(spark, "feature_table_standard_scaled"), "features"))
    return long_features(spark.read.parquet(path), FEATURE_NAMES)


def distribution_distances(rows: DataFrame, base: str, others: list[str]) -> DataFrame:
    """Two-sample distance of every feature between the split ``base`` and each of ``others``.

    ``rows`` has ``Feature, split, value``; every feature has one value per loan.  The distance
    is the largest difference between the shares of loans with at most a value.  Each value
    gets the whole number by which it moves that difference.  These sum to zero over a
    feature, so one running sum in order of split, feature and value serves them all.
    """
    sizes = {r["split"]: r["n"] for r in rows.where(F.col("Feature") == rows.agg(F.min("Feature")).first()[0]).groupBy("split").agg(F.count("*").alias("n")).collect()}
    counts = rows.groupBy("Feature", "value").agg(*(F.count_if(F.col("split") == s).alias(f"in_{s}") for s in (base, *others)))
    moved = F.array(*(F.struct(F.lit(s).alias("split"), F.lit(sizes.get(s, 0)).cast("long").alias("loans"),
                               (F.col(f"in_{base}") * sizes.get(s, 0) - F.col(f"in_{s}") * sizes.get(base, 0)).alias("moved")) for s in others))
    summed = ordered_sums(counts.select("Feature", "value", F.explode(moved).alias("_m")).select("Feature", "value", "_m.*"), [F.col("split"), F.col("Feature"), F.col("value")], "moved")
    most = summed.groupBy("Feature", "split", "loans").agg(F.max(F.abs("running")).alias("most"))
    return most.select("Feature", "split", "loans", F.try_divide(F.col("most").cast("double"), F.col("loans").cast("double") * sizes.get(base, 0)).alias("ks_distance"))


def feature_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the distribution of each default feature has moved from train to valid and test loans."""
    features = candidate_features(LoanData(spark, data_dir))[0]
    rows = long_features(features, FEATURE_NAMES).select("Feature", "split", F.round("value", 6).alias("value"))
    return distribution_distances(rows, "train", ["valid", "test"])
