"""Monthly panel per loan and the series features computed along it.

The current reports (latest per loan-month) are grouped once by ``loan_id`` into
month-ordered arrays of length T = 1 + the loan's largest month, with NULL where
a month has no report.  Every series feature is then a higher-order array
expression on that row: no further shuffle, no Python, and a loan's state is
bounded by its panel length.

Windows over months (``w_main`` and friends) are sets of month positions, not
Spark windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.sources.tables import PANEL_MEASURES

# Month positions sampled by the balance trend features.
MONTH_WINDOWS = {
    "w_main": [0, 3, 6, 9, 12],
    "w_alt1": [0, 2, 4, 6, 8, 10, 12],
    "w_alt2": [0, 3, 6, 9],
}
WINDOW_STATS = ["trend", "vol", "dmean", "dstd"]


def build_panel(current: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row per loan: ``loan_id, T, n_reported`` and one ``array<double>`` per measure.

    ``current`` holds at most one report per (loan_id, month).  Item i of each
    array is the measure at month i (months ordered as numbers); NULL where the
    month has no report or the value is missing.
    """
    measures = list(measures or PANEL_MEASURES)
    grouped = current.where(F.col("month") >= 0).groupBy("loan_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("month").cast("int").alias("month"), *[F.col(m).cast("double").alias(m) for m in measures]))).alias("_reports"))
    grouped = grouped.select("loan_id", "_reports", (F.element_at("_reports", -1)["month"] + 1).alias("T"), F.size("_reports").alias("n_reported"))
    # months without a report join the others as empty ones, so that each measure is a field of one array
    absent = F.array_except(F.sequence(F.lit(0), F.col("T") - 1), F.col("_reports.month"))
    empty = F.transform(absent, lambda at: F.struct(at.alias("month"), *[F.lit(None).cast("double").alias(m) for m in measures]))
    months = F.when(F.col("T") == F.col("n_reported"), F.col("_reports")).otherwise(F.sort_array(F.concat("_reports", empty)))
    filled = grouped.select("loan_id", "T", "n_reported", months.alias("_months"))
    return filled.select("loan_id", "T", "n_reported", *[F.col("_months")[m].alias(m) for m in measures])


def explode_panel(panel: DataFrame, measures: list[str]) -> DataFrame:
    """Long view ``(loan_id, month, measure...)`` with one row for every month 0..T-1."""
    return explode_series(panel, F.arrays_zip(*[F.col(m) for m in measures]), "month", "_z").select(
        "loan_id", "month", *[F.col(f"_z.{m}").alias(m) for m in measures])


def explode_series(panel: DataFrame, series: Column, position: str, value: str) -> DataFrame:
    """``loan_id``, position (from 0) and value of every item of a computed array.

    Spark tests the array of an inner explode for emptiness first, and computes it anew for
    each test, at every place where its expression reads a computed array.  The outer form has no such test.
    """
    return panel.select("loan_id", F.posexplode_outer(series).alias(position, value)).where(F.col(position).isNotNull())


# ---------------------------------------------------------------- array helpers

def computed_once(name: str, value: str, expr: str) -> str:
    """``expr``, in which ``name`` stands for ``value``; written out inside a lambda, it would be computed for every item."""
    return f"get(transform(array({value}), {name} -> {expr}), 0)"


def _mean(arr: str) -> str:
    return f"try_divide(aggregate({arr}, 0D, (s, x) -> s + x), size({arr}))"


def _std(arr: str) -> str:
    """Population deviation in one pass (Welford): stable, and exactly 0 for a flat array."""
    step = ("(a, x) -> named_struct('n', a.n + 1D, 'm', a.m + (x - a.m) / (a.n + 1D), "
            "'q', a.q + (x - a.m) * (x - (a.m + (x - a.m) / (a.n + 1D))))")
    return f"aggregate({arr}, named_struct('n', 0D, 'm', 0D, 'q', 0D), {step}, a -> sqrt(try_divide(a.q, a.n)))"


def present(arr: str) -> str:
    return f"filter({arr}, x -> x IS NOT NULL)"


def last_present(arr: str) -> str:
    """Latest non-missing value of an array, NULL if there is none."""
    return f"try_element_at({present(arr)}, -1)"


def forward_fill_expr(arr: str, leading: str = "0D") -> str:
    """Carry the last present value forward; ``leading`` before the first one."""
    return (f"transform({arr}, (x, i) -> coalesce(x, try_element_at(filter(slice({arr}, 1, i + 1), "
            f"v -> v IS NOT NULL), -1), {leading}))")


def forward_fill(panel: DataFrame, measure: str = "CurrentActualUPB", out: str = "balance_filled") -> DataFrame:
    """Adds ``out``: the measure carried forward, 0 over a leading gap."""
    return panel.withColumn(out, F.expr(forward_fill_expr(measure)))


def pct_change_expr(arr: str) -> str:
    """(x[m] - x[m-1]) / (|x[m-1]| + 1e-9) for m = 1..len-1."""
    return (f"transform(filter(sequence(1, greatest(size({arr}) - 1, 1)), m -> m < size({arr})), "
            f"m -> (get({arr}, m) - get({arr}, m - 1)) / (abs(get({arr}, m - 1)) + 1e-9))")


def sample_months_expr(arr_len: str, months: list[int]) -> str:
    lits = ", ".join(str(m) for m in months)
    return f"filter(array({lits}), m -> m < {arr_len})"


def with_sampled_windows(panel: DataFrame, filled: str = "balance_filled") -> DataFrame:
    """Adds ``<window>_months`` and ``<window>_values`` (NULL when fewer than two months exist)."""
    out = panel
    for w, months in MONTH_WINDOWS.items():
        ms = sample_months_expr("T", months)
        out = out.withColumn(f"{w}_months", F.expr(f"CASE WHEN size({ms}) >= 2 THEN {ms} END"))
        out = out.withColumn(f"{w}_values", F.expr(f"transform({w}_months, m -> get({filled}, m))"))
    return out


def window_stats_exprs(values: str, prefix: str) -> dict[str, str]:
    """trend, vol, dmean, dstd of one sampled path; NULL when the path is NULL."""
    changes = pct_change_expr(values)
    first = f"get({values}, 0)"
    last = f"element_at({values}, -1)"
    return {
        f"{prefix}_trend": f"({last} - {first}) / (abs({first}) + 1 + 1e-9)",
        f"{prefix}_vol": f"{_std(values)} / (abs({_mean(values)}) + 1 + 1e-9)",
        f"{prefix}_dmean": _mean(changes),
        f"{prefix}_dstd": _std(changes),
    }


def balance_window_stats(panel: DataFrame, measure: str = "CurrentActualUPB") -> DataFrame:
    """The 12 ``<measure>_<window>_<stat>`` columns per loan (forward-filled, sampled)."""
    p = with_sampled_windows(forward_fill(panel, measure, "_filled"), "_filled")
    exprs = {}
    for w in MONTH_WINDOWS:
        exprs.update(window_stats_exprs(f"{w}_values", f"{measure}_{w}"))
    return p.select("loan_id", *[F.expr(e).cast("double").alias(n) for n, e in exprs.items()])


def ltv_stats_exprs(ltv: str = "EstimatedLTV") -> dict[str, str]:
    pv = present(ltv)
    guard = f"size({pv}) > 0"
    return {
        "EstimatedLTV_max": f"array_max({pv})",
        "EstimatedLTV_std": f"CASE WHEN {guard} THEN {_std(pv)} END",
        "LTV_Volatility_Rate": f"CASE WHEN {guard} THEN {_std(pv)} / (abs({_mean(pv)}) + 1e-9) END",
    }


def negative_equity_exprs(ltv: str = "EstimatedLTV") -> dict[str, str]:
    pv = present(ltv)
    return {
        "Negative_Equity_Flag": f"CASE WHEN coalesce({last_present(ltv)} >= 100, false) THEN 1 ELSE 0 END",
        "Ever_Negative_Equity": f"CASE WHEN exists({pv}, x -> x >= 100) THEN 1 ELSE 0 END",
        "Negative_Equity_Share": f"size(filter({pv}, x -> x >= 100)) / T",
    }


def slope_by_position_expr(arr: str) -> str:
    """Least-squares slope of present values on their array position; NULL with < 2 points.

    Centred on the first value so that a flat series gives exactly 0.
    """
    pts = f"filter(transform({arr}, (v, i) -> named_struct('x', CAST(i AS DOUBLE), 'y', v)), p -> p.y IS NOT NULL)"
    num = "aggregate(pts, 0D, (s, p) -> s + (p.x - xm) * (p.y - y0))"
    den = "aggregate(pts, 0D, (s, p) -> s + (p.x - xm) * (p.x - xm))"
    slope = computed_once("xm", "aggregate(pts, 0D, (s, p) -> s + p.x) / size(pts)", computed_once("y0", "get(pts, 0).y", f"{num} / {den}"))
    return computed_once("pts", pts, f"CASE WHEN size(pts) >= 2 THEN {slope} END")


def maturity_pressure_expr(upb: str = "CurrentActualUPB", rem: str = "RemainingMonthsToLegalMaturity") -> str:
    return f"{last_present(upb)} / (abs({last_present(rem)}) + 1)"


def series_features(panel: DataFrame, measures: Sequence[str] = ("CurrentActualUPB",), keep: Sequence[str] = ()) -> DataFrame:
    """All panel-only series features per loan, with window statistics of ``measures`` and the columns ``keep``."""
    p, windows = panel, []
    for measure in measures:
        p = with_sampled_windows(forward_fill(p, measure, "_filled"), "_filled")
        stats = {n: e for w in MONTH_WINDOWS for n, e in window_stats_exprs(f"{w}_values", f"{measure}_{w}").items()}
        p = p.withColumns({n: F.expr(e).cast("double") for n, e in stats.items()})
        windows += stats
    exprs: dict[str, str] = {}
    exprs.update(ltv_stats_exprs())
    exprs.update(negative_equity_exprs())
    exprs["EstimatedLTV_last_val"] = last_present("EstimatedLTV")
    exprs["CurrentNonInterestBearingUPB_slope_full"] = slope_by_position_expr("CurrentNonInterestBearingUPB")
    exprs["MaturityPressure_Index"] = maturity_pressure_expr()
    cols = []
    for n, e in exprs.items():
        c = F.expr(e)
        cols.append((c.cast("int") if n in ("Negative_Equity_Flag", "Ever_Negative_Equity") else c.cast("double")).alias(n))
    return p.select("loan_id", *keep, *windows, *cols)
