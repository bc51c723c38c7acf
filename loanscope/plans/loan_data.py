"""Shared, lazily built views of one set of loan tapes.

A ``LoanData`` holds the session and a data folder and builds each derived table
at most once: the deduplicated origination table, the current reports, the
per-loan panel, the repayment step arrays, the imputed static values and the
scaled risk vectors.  Every view is a DataFrame plan; nothing is collected
except fitted statistics (medians, quartiles, vocabularies).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import cleaning
from loanscope.operators.panel import build_panel, series_features
from loanscope.operators.repayment import REPAYMENT_FEATURES, amortization_eligible, repayment_features, with_original_terms, with_steps
from loanscope.operators.scaling import ColumnScaler, fit_robust
from loanscope.sources import tables
from loanscope.sources.sinks import stored
from loanscope.sources.wide import monthly_columns, panel_from_wide

# The six origination risk columns that make up the detectors' vector.
RISK_COLUMNS = ["CreditScore", "OriginalDTI", "OriginalLTV", "OriginalCLTV", "OriginalInterestRate", "OriginalUPB"]
REPAYMENT_NAMES = [*REPAYMENT_FEATURES, "early_delinquency_first6"]


class LoanData:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    # ----------------------------------------------------------- raw inputs
    @cached_property
    def origination_raw(self) -> DataFrame:
        return tables.read_origination_raw(self.spark, self.data_dir)

    @cached_property
    def loans(self) -> DataFrame:
        """One row per loan_id (copies removed), raw values, NaN as NULL."""
        return tables.dedupe_origination(self.origination_raw)

    def loans_with(self, cols: list[str], where: Column | None = None) -> DataFrame:
        """One row per loan_id of just these columns (plus loan_id), optionally filtered.

        Rows sharing a loan_id are exact copies, so deduplicating the projection
        gives the same rows as projecting the deduplicated table, and a filter
        on the loan's own values may run before the deduplication: the scan
        reads only the columns asked for and receives the filter.
        """
        keep = ["loan_id"] + [c for c in cols if c != "loan_id"]
        raw = self.origination_raw if where is None else self.origination_raw.where(where)
        return tables.dedupe_origination(raw.select(*keep))

    @cached_property
    def performance_raw(self) -> DataFrame:
        return tables.read_performance_raw(self.spark, self.data_dir)

    @cached_property
    def current(self) -> DataFrame:
        """Latest report per loan-month, hash-partitioned by loan_id.

        A loan-month holds about one report, so combining before the shuffle
        saves little; partitioning by loan_id once serves both the per-month
        pick and every later per-loan grouping (the panel), which then needs
        no second shuffle of the largest table.
        """
        return tables.latest_reports(self.performance_raw.repartition("loan_id"))

    @cached_property
    def splits(self) -> DataFrame:
        return self.loans_with(["split", "target"])

    # ----------------------------------------------------------- panel
    @cached_property
    def panel(self) -> DataFrame:
        return build_panel(self.current)

    def scheduled(self, panel: DataFrame) -> DataFrame:
        """The panel with the repayment steps of every loan."""
        return with_steps(panel)

    @cached_property
    def steps(self) -> DataFrame:
        return self.scheduled(self.panel)

    @cached_property
    def eligibility(self) -> DataFrame:
        return amortization_eligible(self.loans_with(["ProductType", "InterestOnlyFlag", "BalloonIndicator"]))

    @cached_property
    def repayment(self) -> DataFrame:
        """Repayment features per loan with reports (0 for ineligible or unknown loans)."""
        return repayment_features(self.steps, self.eligibility, REPAYMENT_NAMES)

    @cached_property
    def panel_features(self) -> DataFrame:
        """Series and repayment features per loan with reports, in one pass over the panel."""
        given = self.panel.columns
        series = series_features(self.panel, keep=[c for c in given if c != "loan_id"])
        return repayment_features(self.scheduled(series), self.eligibility, REPAYMENT_NAMES, keep=[c for c in series.columns if c not in given])

    # ----------------------------------------------------------- cleaned statics
    @cached_property
    def loans_nulled(self) -> DataFrame:
        """Numeric sentinels (default codes) replaced by NULL, with flags."""
        return cleaning.numeric_sentinels(self.loans)

    def medians(self, cols: list[str]) -> dict[str, float]:
        """Training medians of the given origination columns, sentinels left out."""
        return cleaning.fit_medians(self.loans_nulled.where(F.col("split") == "train"), cols)

    def loans_imputed(self, cols: list[str]) -> DataFrame:
        """All loans, the given columns as doubles with sentinels and nulls filled by training medians."""
        return cleaning.apply_medians(self.loans_nulled, self.medians(cols))

    # ----------------------------------------------------------- risk vectors
    @cached_property
    def risk_rows(self) -> DataFrame:
        """Loans whose six risk columns are all present and not sentinels."""
        df = self.loans_nulled
        cond = F.lit(True)
        for c in RISK_COLUMNS:
            cond = cond & F.col(c).isNotNull()
        return df.where(cond).select("loan_id", "split", "target", *[F.col(c).cast("double").alias(c) for c in RISK_COLUMNS])

    @cached_property
    def risk_scaler(self) -> ColumnScaler:
        return fit_robust(self.risk_rows.where(F.col("split") == "train"), RISK_COLUMNS)

    @cached_property
    def risk_scaled(self) -> DataFrame:
        """``loan_id, split, target`` and the six robust-scaled values."""
        return self.risk_scaler.transform(self.risk_rows, RISK_COLUMNS)

    @cached_property
    def risk_vectors(self) -> DataFrame:
        """``loan_id, split, target, vec array<double>``."""
        return self.risk_scaled.select("loan_id", "split", "target", F.array(*RISK_COLUMNS).alias("vec"))

    @cached_property
    def reference_vectors(self) -> DataFrame:
        """R: scaled vectors of normal training loans."""
        return cleaning.normal_only(self.risk_vectors)


class WideLoanData(LoanData):
    """The same views of a wide table (``sources.wide.read_wide_loans``): one row per loan, months as columns.

    Origination columns that the table lacks are NULL.  Without monthly interest rates or
    remaining terms, the schedule follows the original rate and term.  A loan has as many
    months as the table.  Views of single reports (``current``) need the long tables.
    The table is written to the work folder once, as text files would be parsed for every view.
    """

    def __init__(self, wide: DataFrame):
        super().__init__(wide.sparkSession, "")
        self.wide = stored(wide.dropDuplicates(["loan_id"]), "wide_loans")

    @cached_property
    def origination_raw(self) -> DataFrame:
        return self.wide.select(*((F.col(f.name) if f.name in self.wide.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                  for f in tables.ORIGINATION_SCHEMA))

    @cached_property
    def performance_raw(self) -> DataFrame:
        raise AttributeError("a wide table holds no single reports")

    @cached_property
    def panel(self) -> DataFrame:
        return panel_from_wide(self.wide, tables.PANEL_MEASURES)

    def scheduled(self, panel: DataFrame) -> DataFrame:
        given = {"CurrentInterestRate", "RemainingMonthsToLegalMaturity"} <= monthly_columns(self.wide.columns).keys()
        return with_steps(panel if given else with_original_terms(panel, self.loans_with(["OriginalInterestRate", "OriginalLoanTerm"])))
