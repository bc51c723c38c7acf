"""Repayment against schedule.

For each monthly step t = 1..T-1 of a loan's panel:

* B is InterestBearingUPB, never filled: a gap or a NULL is missing;
* r = CurrentInterestRate[t] / 1200, n = max(RemainingMonthsToLegalMaturity[t], 1),
  g = (1 + r)^n;
* scheduled payment P = B[t-1]·r·g/(g-1) when r > 0 and g > 1, else B[t-1]/(n + 1e-9);
* expected principal E = max(P - r·B[t-1], 0);
* observed principal O = max(B[t-1] - B[t], 0);
* shortfall S = clip((E - O) / (|E| + 1e-9), 0, 1).

A missing input makes the dependent value missing.  The step array is built once
per loan with higher-order functions; every repayment feature reads it.
Loans that do not follow a fixed schedule (see ``amortization_eligible``) and
loans unknown to the origination table get 0 for every feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.operators.panel import computed_once, explode_series

# Thresholds of the repayment features.
DUE_EPS = 1e-6          # E above this means principal was due
PAID_EPS = 1e-6         # O above this means principal was paid
DELINQUENT_SHORTFALL = 0.01
EXCEEDANCE_LEVELS = {"amort_short_70": 0.70, "amort_short_50": 0.50}
RECENT_STEPS = 6

REPAYMENT_FEATURES = [
    "amort_short_mean", "amort_short_70", "amort_short_50", "amort_short_std",
    "io_payment_count", "Zero_Payment_Streak", "Early_Delinquency_Flag",
    "Amortization_Lag", "Early_Payment_Trend", "Cumulative_Shortfall", "Shortfall_Volatility",
]
INT_FEATURES = {"io_payment_count", "Zero_Payment_Streak", "Early_Delinquency_Flag", "Amortization_Lag",
                "early_delinquency_first6"}


def amortization_eligible(loans: DataFrame) -> DataFrame:
    """``loan_id, eligible, amort_mask_not_applicable`` from the raw origination text.

    Eligible: upper-cased ProductType is exactly 'FRM' (white space matters; NULL
    fails) and neither upper-cased InterestOnlyFlag nor BalloonIndicator is 'Y'
    (a NULL flag passes).
    """
    return loans.select("loan_id", eligible_flag(loans).alias("eligible")).withColumn(
        "amort_mask_not_applicable", (1 - F.col("eligible")).cast("int"))


def eligible_flag(loans: DataFrame) -> Column:
    def not_y(c: str) -> Column:
        if c not in loans.columns:
            return F.lit(True)
        return ~F.upper(F.col(c)).eqNullSafe("Y")

    frm = F.lit(True) if "ProductType" not in loans.columns else F.upper(F.col("ProductType")).eqNullSafe("FRM")
    return F.when(frm & not_y("InterestOnlyFlag") & not_y("BalloonIndicator"), 1).otherwise(0).cast("int")


# ------------------------------------------------------------------ step array

def _steps_expr(ib: str, rate: str, rem: str) -> str:
    """array<struct<t, E, O, S>> for t = 1..T-1 (empty when T < 2)."""
    # lambda variables must not share a name with a column: SQL names ignore case
    steps = "filter(sequence(1, greatest(T - 1, 1)), k -> k <= T - 1)"
    raw = (f"transform({steps}, k -> named_struct('t', k, 'b0', get({ib}, k - 1), 'b1', get({ib}, k), "
           f"'r', get({rate}, k) / 1200D, "
           f"'n', CASE WHEN get({rem}, k) IS NULL THEN NULL WHEN get({rem}, k) < 1 THEN 1D ELSE get({rem}, k) END))")
    with_g = ("transform({raw}, x -> named_struct('t', x.t, 'b0', x.b0, 'b1', x.b1, 'r', x.r, 'n', x.n, "
              "'g', pow(1D + x.r, x.n)))").format(raw=raw)
    with_e = ("transform({a}, x -> named_struct('t', x.t, "
              "'E', CASE WHEN x.b0 IS NULL OR x.r IS NULL OR x.n IS NULL THEN NULL "
              "ELSE greatest(CASE WHEN x.r > 0 AND x.g > 1 THEN x.b0 * x.r * x.g / (x.g - 1) "
              "ELSE x.b0 / (x.n + 1e-9) END - x.r * x.b0, 0D) END, "
              "'O', CASE WHEN x.b0 IS NULL OR x.b1 IS NULL THEN NULL ELSE greatest(x.b0 - x.b1, 0D) END))").format(a=with_g)
    with_s = ("transform({a}, x -> named_struct('t', x.t, 'E', x.E, 'O', x.O, "
              "'S', CASE WHEN x.E IS NULL OR x.O IS NULL THEN NULL "
              "ELSE least(greatest((x.E - x.O) / (abs(x.E) + 1e-9), 0D), 1D) END))").format(a=with_e)
    return with_s


def with_steps(panel: DataFrame, ib: str = "InterestBearingUPB", rate: str = "CurrentInterestRate",
               rem: str = "RemainingMonthsToLegalMaturity") -> DataFrame:
    """Adds ``steps``: the E/O/S array of every loan, regardless of eligibility."""
    return panel.withColumn("steps", F.expr(_steps_expr(ib, rate, rem)))


def with_original_terms(panel: DataFrame, loans: DataFrame) -> DataFrame:
    """The panel with rate and remaining term derived from the origination row.

    For tapes that report balances only: every month has the original rate, and the original
    term less the month.  Loans without such a row have neither.
    """
    terms = loans.select("loan_id", F.col("OriginalInterestRate").cast("double").alias("_rate"), F.col("OriginalLoanTerm").cast("double").alias("_term"))
    months = F.sequence(F.lit(0), F.col("T") - 1)
    return panel.join(terms, on="loan_id", how="left").withColumns({
        "CurrentInterestRate": F.transform(months, lambda m: F.col("_rate")),
        "RemainingMonthsToLegalMaturity": F.transform(months, lambda m: F.col("_term") - m),
    }).drop("_rate", "_term")


def explode_steps(panel_with_steps: DataFrame) -> DataFrame:
    """Long view ``(loan_id, t, E, O, S)``."""
    return explode_series(panel_with_steps, F.col("steps"), "_i", "_s").select(
        "loan_id", F.col("_s.t").cast("int").alias("t"), "_s.E", "_s.O", "_s.S")


# ------------------------------------------------------------------ features

def _count(arr: str, pred: str) -> str:
    return f"size(filter({arr}, x -> {pred}))"


def _slope_on_index(arr: str, y: str) -> str:
    """Least-squares slope of ``y`` on 0, 1, ... (gaps closed); 0 with fewer than two points."""
    num = f"aggregate(transform(pts, (x, i) -> (i - (m - 1) / 2D) * (x.{y} - y0)), 0D, (s, v) -> s + v)"
    slope = computed_once("y0", f"get(pts, 0).{y}", f"{num} / (m * (m * m - 1) / 12D)")
    return computed_once("pts", arr, computed_once("m", "size(pts)", f"CASE WHEN m >= 2 THEN {slope} ELSE 0D END"))


def repayment_exprs(steps: str = "steps", recent: int = RECENT_STEPS) -> dict[str, str]:
    """Expressions of every repayment feature over the step array (before the eligibility mask)."""
    n_steps = f"size({steps})"
    present_s = f"filter({steps}, x -> x.S IS NOT NULL)"
    s_vals = f"transform({present_s}, x -> x.S)"
    any_missing = f"exists({steps}, x -> x.S IS NULL)"
    mean_all = f"CASE WHEN {n_steps} = 0 OR {any_missing} THEN NULL ELSE aggregate({s_vals}, 0D, (a, v) -> a + v) / {n_steps} END"
    welford = ("aggregate({a}, named_struct('n', 0D, 'm', 0D, 'q', 0D), (a, x) -> named_struct('n', a.n + 1D, "
               "'m', a.m + (x - a.m) / (a.n + 1D), 'q', a.q + (x - a.m) * (x - (a.m + (x - a.m) / (a.n + 1D)))), "
               "a -> CASE WHEN a.n > 0 THEN sqrt(a.q / a.n) END)").format(a=s_vals)
    due_s = f"filter({steps}, x -> x.E > {DUE_EPS} AND x.S IS NOT NULL)"
    due_o = f"filter({steps}, x -> x.E > {DUE_EPS} AND x.O IS NOT NULL)"
    trailing_break = f"array_position(transform(reverse({steps}), x -> coalesce(x.O < {PAID_EPS}, false)), false)"
    first_pay = f"array_position(transform({due_o}, x -> x.O > {PAID_EPS}), true)"
    exprs = {
        "amort_short_mean": mean_all,
        "amort_short_std": welford,
        "Cumulative_Shortfall": f"aggregate({s_vals}, 0D, (a, v) -> a + v)",
        "io_payment_count": _count(steps, f"x.E > {DUE_EPS} AND x.O < {PAID_EPS}"),
        "Zero_Payment_Streak": f"CASE WHEN {trailing_break} = 0 THEN {n_steps} ELSE {trailing_break} - 1 END",
        "Early_Delinquency_Flag": _count(f"slice(reverse({due_s}), 1, {recent})", f"x.S > {DELINQUENT_SHORTFALL}"),
        "early_delinquency_first6": _count(f"slice({due_s}, 1, {recent})", f"x.S > {DELINQUENT_SHORTFALL}"),
        "Amortization_Lag": f"CASE WHEN {first_pay} > 0 THEN {first_pay} - 1 ELSE size({due_o}) END",
        "Early_Payment_Trend": _slope_on_index(f"slice({due_o}, 1, {recent})", "O"),
    }
    for name, level in EXCEEDANCE_LEVELS.items():
        exprs[name] = f"CASE WHEN {n_steps} = 0 THEN 0D ELSE {_count(steps, f'x.S > {level}')} / {n_steps} END"
    return exprs


def repayment_features(panel_with_steps: DataFrame, eligibility: DataFrame,
                       names: list[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Per loan with reports: the columns ``keep`` and the repayment features, 0 for ineligible or unknown loans.

    ``eligibility`` is ``(loan_id, eligible)``; both inputs are keyed by loan_id, so
    the join co-partitions with the panel's grouping.
    """
    exprs = repayment_exprs()
    exprs["Shortfall_Volatility"] = "_vol"
    names = list(names or REPAYMENT_FEATURES)
    joined = panel_with_steps.join(eligibility.select("loan_id", "eligible"), on="loan_id", how="left")
    base = joined.select(
        "loan_id", *keep,
        F.coalesce(F.col("eligible"), F.lit(0)).alias("_elig"),
        *[F.expr(e).alias(n) for n, e in exprs.items() if n != "Shortfall_Volatility"],
    )
    vol_div = F.abs(F.col("amort_short_mean")) + 1e-9
    base = base.withColumn(
        "Shortfall_Volatility",
        F.when(F.col("amort_short_mean").isNotNull() & (vol_div > 1e-6), F.col("amort_short_std") / vol_div).otherwise(0.0),
    )
    out = []
    for n in names:
        masked = F.when(F.col("_elig") == 1, F.col(n)).otherwise(F.lit(0))
        out.append((masked.cast("int") if n in INT_FEATURES else masked.cast("double")).alias(n))
    return base.select("loan_id", *keep, *out)
