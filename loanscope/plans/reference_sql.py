"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated exactly.

Each constant is one query over the input tables registered as views under
their own names (``loan_origination``, ``loan_performance``,
``performance_corrections``, ``fusion_weights``, ``lof_grid``,
``sentinel_codes``).  The tests run the Spark job and the matching SQL on the
same tables and compare the rows.  The SQL is written for clarity, not speed:
it is an independent statement of what each job returns, including the
brute-force neighbour searches.

``REFERENCE_SQL`` maps a job name to its SQL.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------- shared pieces

_ORIGINATION_COLUMNS = [
    "loan_id", "split", "target", "CreditScore", "FirstPaymentDate", "FirstTimeHomebuyerFlag", "MaturityDate",
    "MSA", "MI_Pct", "NumberOfUnits", "OccupancyStatus", "OriginalCLTV", "OriginalDTI", "OriginalUPB",
    "OriginalLTV", "OriginalInterestRate", "Channel", "PPM_Flag", "ProductType", "PropertyState", "PropertyType",
    "PostalCode", "LoanPurpose", "OriginalLoanTerm", "NumberOfBorrowers", "SellerName", "ServicerName",
    "SuperConformingFlag", "PreHARP_Flag", "ProgramIndicator", "ReliefRefinanceIndicator", "PropertyValMethod",
    "InterestOnlyFlag", "BalloonIndicator",
]
_ORIGINATION_DOUBLES = {"OriginalUPB", "OriginalInterestRate", "PreHARP_Flag", "ReliefRefinanceIndicator"}
_NUMERIC_COLUMNS = [
    "CreditScore", "FirstPaymentDate", "MaturityDate", "MSA", "MI_Pct", "NumberOfUnits", "OriginalCLTV",
    "OriginalDTI", "OriginalUPB", "OriginalLTV", "OriginalInterestRate", "PostalCode", "OriginalLoanTerm",
    "NumberOfBorrowers", "PreHARP_Flag", "ReliefRefinanceIndicator", "PropertyValMethod",
]
_STRING_COLUMNS = [
    "FirstTimeHomebuyerFlag", "OccupancyStatus", "Channel", "PPM_Flag", "ProductType", "PropertyState",
    "PropertyType", "LoanPurpose", "SellerName", "ServicerName", "SuperConformingFlag", "ProgramIndicator",
    "InterestOnlyFlag", "BalloonIndicator",
]
_CATEGORY_SENTINEL_COLUMNS = ["FirstTimeHomebuyerFlag", "OccupancyStatus", "LoanPurpose", "Channel", "PropertyType"]
_RISK = ["CreditScore", "OriginalDTI", "OriginalLTV", "OriginalCLTV", "OriginalInterestRate", "OriginalUPB"]
_PERF_DOUBLES = ["CurrentActualUPB", "CurrentInterestRate", "CurrentNonInterestBearingUPB", "EstimatedLTV",
                 "InterestBearingUPB"]


def _nan_null(c: str) -> str:
    # NaN test by text: DuckDB folds isnan() to false from Parquet statistics, which do not record NaN.
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END AS {c}"


# One row per loan_id (copies are exact), NaN read as NULL.
_LOANS = "loans AS (SELECT DISTINCT " + ", ".join(
    _nan_null(c) if c in _ORIGINATION_DOUBLES else c for c in _ORIGINATION_COLUMNS) + " FROM loan_origination)"

# Numeric unknown-value codes applied by default made NULL.
_NULLED = ("nulled AS (SELECT * REPLACE ("
           "CASE WHEN CreditScore = 9999 THEN NULL ELSE CreditScore END AS CreditScore, "
           "CASE WHEN OriginalDTI = 999 THEN NULL ELSE OriginalDTI END AS OriginalDTI, "
           "CASE WHEN OriginalLTV = 999 THEN NULL ELSE OriginalLTV END AS OriginalLTV) FROM loans)")

# Interpolated train medians (0 when train has no value) and the imputed doubles.
_MEDIANS = "med AS (SELECT " + ", ".join(
    f"coalesce(quantile_cont(CAST({c} AS DOUBLE), 0.5), 0) AS {c}" for c in _NUMERIC_COLUMNS
) + " FROM nulled WHERE split = 'train')"
_IMPUTED = "imputed AS (SELECT n.loan_id, n.split, n.target, " + ", ".join(
    f"coalesce(CAST(n.{c} AS DOUBLE), m.{c}) AS {c}" for c in _NUMERIC_COLUMNS
) + " FROM nulled n CROSS JOIN med m)"

_STATIC = ",\n".join([_LOANS, _NULLED, _MEDIANS, _IMPUTED])

# Risk vectors: the six columns present and not sentinels, robust-scaled over train.
_RISK_ROWS = "risk_rows AS (SELECT loan_id, split, target, " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in _RISK) + " FROM nulled WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in _RISK) + ")"
_RISK_Q = "risk_q AS (SELECT " + ", ".join(
    f"quantile_cont({c}, [0.25, 0.5, 0.75]) AS q_{c}" for c in _RISK) + " FROM risk_rows WHERE split = 'train')"
_RISK_SCALED = "scaled AS (SELECT r.loan_id, r.split, r.target, " + ", ".join(
    f"(r.{c} - q.q_{c}[2]) / CASE WHEN q.q_{c}[3] - q.q_{c}[1] = 0 THEN 1 ELSE q.q_{c}[3] - q.q_{c}[1] END AS {c}"
    for c in _RISK) + " FROM risk_rows r CROSS JOIN risk_q q)"
_REFS = "refs AS (SELECT * FROM scaled WHERE split = 'train' AND target = 0)"
_VECTORS = ",\n".join([_LOANS, _NULLED, _RISK_ROWS, _RISK_Q, _RISK_SCALED, _REFS])

_DISTANCES = {
    "manhattan": " + ".join(f"abs(a.{c} - b.{c})" for c in _RISK),
    "euclidean": "sqrt(" + " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in _RISK) + ")",
    "cosine": ("CASE WHEN ({na}) = 0 OR ({nb}) = 0 THEN 1.0 ELSE "
               "least(greatest(1 - ({dot}) / (sqrt({na}) * sqrt({nb})), 0), 2) END").format(
        dot=" + ".join(f"a.{c} * b.{c}" for c in _RISK),
        na=" + ".join(f"a.{c} * a.{c}" for c in _RISK),
        nb=" + ".join(f"b.{c} * b.{c}" for c in _RISK)),
}

# Latest report per loan-month, NaN read as NULL.
_PERF = "perf AS (SELECT loan_id, month, MonthlyReportingPeriod, " + ", ".join(
    _nan_null(c) for c in _PERF_DOUBLES) + (", LoanAge, RemainingMonthsToLegalMaturity, servicer_name, received_at "
                                           "FROM loan_performance)")
_CURRENT = ("cur AS (SELECT * FROM perf QUALIFY row_number() OVER "
            "(PARTITION BY loan_id, month ORDER BY received_at DESC) = 1)")
_PANEL_T = "lt AS (SELECT loan_id, max(month) + 1 AS T FROM cur GROUP BY loan_id)"
_GRID = ("grid AS (SELECT g.loan_id, g.month, c.* EXCLUDE (loan_id, month) FROM "
         "(SELECT loan_id, unnest(range(0, T)) AS month FROM lt) g LEFT JOIN cur c USING (loan_id, month))")
_REPORTS = ",\n".join([_PERF, _CURRENT, _PANEL_T, _GRID])

# Repayment steps t = 1..T-1: expected (E) and observed (O) principal and shortfall (S).
_STEPS = """s0 AS (
  SELECT loan_id, month AS t, lag(InterestBearingUPB) OVER w AS b0, InterestBearingUPB AS b1,
         CurrentInterestRate / 1200.0 AS r,
         CASE WHEN RemainingMonthsToLegalMaturity IS NULL THEN NULL
              WHEN RemainingMonthsToLegalMaturity < 1 THEN 1.0
              ELSE CAST(RemainingMonthsToLegalMaturity AS DOUBLE) END AS n
  FROM grid WINDOW w AS (PARTITION BY loan_id ORDER BY month)
  QUALIFY month >= 1),
s1 AS (SELECT *, pow(1 + r, n) AS g FROM s0),
s2 AS (
  SELECT loan_id, t,
         CASE WHEN b0 IS NULL OR r IS NULL OR n IS NULL THEN NULL
              ELSE greatest(CASE WHEN r > 0 AND g > 1 THEN b0 * r * g / (g - 1) ELSE b0 / (n + 1e-9) END - r * b0, 0)
         END AS E,
         CASE WHEN b0 IS NULL OR b1 IS NULL THEN NULL ELSE greatest(b0 - b1, 0) END AS O
  FROM s1),
steps AS (
  SELECT *, CASE WHEN E IS NULL OR O IS NULL THEN NULL
                 ELSE least(greatest((E - O) / (abs(E) + 1e-9), 0), 1) END AS S
  FROM s2)"""

_ELIGIBLE = """elig AS (
  SELECT loan_id,
         CASE WHEN upper(ProductType) = 'FRM'
                   AND NOT coalesce(upper(InterestOnlyFlag) = 'Y', false)
                   AND NOT coalesce(upper(BalloonIndicator) = 'Y', false) THEN 1 ELSE 0 END AS eligible
  FROM loans)"""

# Per-loan repayment features before the eligibility mask.
_REPAY_RAW = """ranked AS (
  SELECT *,
         CASE WHEN E > 1e-6 AND S IS NOT NULL THEN
              row_number() OVER (PARTITION BY loan_id, (E > 1e-6 AND S IS NOT NULL) ORDER BY t DESC) END AS last_rank,
         CASE WHEN E > 1e-6 AND S IS NOT NULL THEN
              row_number() OVER (PARTITION BY loan_id, (E > 1e-6 AND S IS NOT NULL) ORDER BY t) END AS first_rank,
         CASE WHEN E > 1e-6 AND O IS NOT NULL THEN
              row_number() OVER (PARTITION BY loan_id, (E > 1e-6 AND O IS NOT NULL) ORDER BY t) - 1 END AS due_pos
  FROM steps),
agg AS (
  SELECT loan_id,
         count(*) AS n_steps,
         count(S) AS n_s,
         avg(S) AS mean_s,
         stddev_pop(S) AS std_s,
         sum(S) AS sum_s,
         count(*) FILTER (WHERE S > 0.70) AS over70,
         count(*) FILTER (WHERE S > 0.50) AS over50,
         count(*) FILTER (WHERE E > 1e-6 AND O < 1e-6) AS io_count,
         max(t) FILTER (WHERE NOT coalesce(O < 1e-6, false)) AS last_break,
         count(*) FILTER (WHERE last_rank <= 6 AND S > 0.01) AS recent_delinquent,
         count(*) FILTER (WHERE first_rank <= 6 AND S > 0.01) AS first_delinquent,
         min(due_pos) FILTER (WHERE O > 1e-6) AS first_pay,
         count(due_pos) AS n_due,
         count(due_pos) FILTER (WHERE due_pos < 6) AS n_early,
         regr_slope(O, due_pos) FILTER (WHERE due_pos < 6) AS early_slope
  FROM ranked GROUP BY loan_id),
repay_raw AS (
  SELECT lt.loan_id, lt.T,
         CASE WHEN coalesce(a.n_steps, 0) > 0 AND a.n_s = a.n_steps THEN a.mean_s END AS amort_short_mean,
         a.std_s AS amort_short_std,
         coalesce(a.sum_s, 0) AS Cumulative_Shortfall,
         CASE WHEN coalesce(a.n_steps, 0) = 0 THEN 0.0 ELSE a.over70 / a.n_steps END AS amort_short_70,
         CASE WHEN coalesce(a.n_steps, 0) = 0 THEN 0.0 ELSE a.over50 / a.n_steps END AS amort_short_50,
         coalesce(a.io_count, 0) AS io_payment_count,
         (lt.T - 1) - coalesce(a.last_break, 0) AS Zero_Payment_Streak,
         coalesce(a.recent_delinquent, 0) AS Early_Delinquency_Flag,
         coalesce(a.first_delinquent, 0) AS early_delinquency_first6,
         CASE WHEN a.first_pay IS NOT NULL THEN a.first_pay ELSE coalesce(a.n_due, 0) END AS Amortization_Lag,
         CASE WHEN coalesce(a.n_early, 0) >= 2 THEN a.early_slope ELSE 0.0 END AS Early_Payment_Trend
  FROM lt LEFT JOIN agg a USING (loan_id)),
repay AS (
  SELECT r.loan_id,
         CASE WHEN e.eligible = 1 THEN r.amort_short_mean ELSE 0.0 END AS amort_short_mean,
         CASE WHEN e.eligible = 1 THEN r.amort_short_std ELSE 0.0 END AS amort_short_std,
         CASE WHEN e.eligible = 1 THEN r.Cumulative_Shortfall ELSE 0.0 END AS Cumulative_Shortfall,
         CASE WHEN e.eligible = 1 THEN
              CASE WHEN r.amort_short_mean IS NOT NULL AND abs(r.amort_short_mean) + 1e-9 > 1e-6
                   THEN r.amort_short_std / (abs(r.amort_short_mean) + 1e-9) ELSE 0.0 END
              ELSE 0.0 END AS Shortfall_Volatility,
         CASE WHEN e.eligible = 1 THEN r.amort_short_70 ELSE 0.0 END AS amort_short_70,
         CASE WHEN e.eligible = 1 THEN r.amort_short_50 ELSE 0.0 END AS amort_short_50,
         CAST(CASE WHEN e.eligible = 1 THEN r.io_payment_count ELSE 0 END AS INTEGER) AS io_payment_count,
         CAST(CASE WHEN e.eligible = 1 THEN r.Zero_Payment_Streak ELSE 0 END AS INTEGER) AS Zero_Payment_Streak,
         CAST(CASE WHEN e.eligible = 1 THEN r.Early_Delinquency_Flag ELSE 0 END AS INTEGER) AS Early_Delinquency_Flag,
         CAST(CASE WHEN e.eligible = 1 THEN r.early_delinquency_first6 ELSE 0 END AS INTEGER)
              AS early_delinquency_first6,
         CAST(CASE WHEN e.eligible = 1 THEN r.Amortization_Lag ELSE 0 END AS INTEGER) AS Amortization_Lag,
         CASE WHEN e.eligible = 1 THEN r.Early_Payment_Trend ELSE 0.0 END AS Early_Payment_Trend
  FROM repay_raw r LEFT JOIN elig e USING (loan_id))"""

_REPAYMENT = ",\n".join([_LOANS, _REPORTS, _STEPS, _ELIGIBLE, _REPAY_RAW])


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _metrics(source: str, by: str) -> str:
    """AUPRC and AUROC per ``by`` over ``source(by, s, y)`` with the step-sum definitions."""
    return f"""sg AS (SELECT {by}, s, sum(y) AS p, count(*) - sum(y) AS n FROM {source} GROUP BY {by}, s),
run AS (
  SELECT {by}, s, p, n,
         sum(p) OVER (PARTITION BY {by} ORDER BY s DESC) AS tp,
         sum(n) OVER (PARTITION BY {by} ORDER BY s DESC) AS fp,
         sum(p) OVER (PARTITION BY {by}) AS P_tot,
         sum(n) OVER (PARTITION BY {by}) AS N_tot
  FROM sg),
met AS (
  SELECT {by}, CAST(sum(p + n) AS BIGINT) AS n_rows, CAST(sum(p) AS BIGINT) AS positives,
         CASE WHEN max(P_tot) > 0 AND max(N_tot) > 0 THEN sum(p / P_tot * tp / (tp + fp)) END AS AUPRC,
         CASE WHEN max(P_tot) > 0 AND max(N_tot) > 0
              THEN sum(n * (tp - p / 2.0)) / (max(P_tot) * max(N_tot)) END AS AUROC
  FROM run GROUP BY {by})"""


def _lof(queries: str, k: str, metric: str, out: str = "lof") -> str:
    """Novelty LOF of the rows of ``queries`` against ``refs`` by brute force (k may be an expression)."""
    d = _DISTANCES[metric]
    return f"""kk AS (SELECT least({k}, (SELECT count(*) FROM refs) - 1) AS k),
rr AS (
  SELECT a.loan_id AS o, b.loan_id AS nb, {d} AS dist
  FROM refs a JOIN refs b ON a.loan_id <> b.loan_id),
rr_ranked AS (SELECT *, row_number() OVER (PARTITION BY o ORDER BY dist, nb) AS rk FROM rr),
kd AS (SELECT o, dist AS kdist FROM rr_ranked WHERE rk = (SELECT k FROM kk)),
ref_lrd AS (
  SELECT x.o, 1 / (avg(greatest(x.dist, kd.kdist)) + 1e-10) AS lrd
  FROM rr_ranked x JOIN kd ON kd.o = x.nb
  WHERE x.rk <= (SELECT k FROM kk) GROUP BY x.o),
qr AS (
  SELECT a.loan_id AS p, b.loan_id AS nb, {d} AS dist
  FROM {queries} a CROSS JOIN refs b),
qr_ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY dist, nb) AS rk FROM qr),
{out} AS (
  SELECT q.p AS loan_id,
         avg(l.lrd) / (1 / (avg(greatest(q.dist, kd.kdist)) + 1e-10)) - 1.5 AS lof_score
  FROM qr_ranked q JOIN kd ON kd.o = q.nb JOIN ref_lrd l ON l.o = q.nb
  WHERE q.rk <= (SELECT k FROM kk) GROUP BY q.p)"""


# ---------------------------------------------------------------------------- origination and cleaning

SPLIT_PROFILE = _with(_LOANS) + """
SELECT split, count(*) AS loans, count(target) AS labeled, count(*) FILTER (WHERE target = 1) AS abnormal,
       CASE WHEN count(target) > 0 THEN count(*) FILTER (WHERE target = 1) / count(target) END AS anomaly_rate,
       count(*) FILTER (WHERE split = 'train' AND target = 0) AS normal_train
FROM loans GROUP BY split"""

NORMAL_TRAINING_LOANS = _with(_LOANS) + """
SELECT loan_id, OriginalUPB, OriginalInterestRate FROM loans WHERE split = 'train' AND target = 0"""

INGEST_ORIGINATION = _with(_LOANS) + "SELECT " + ", ".join(
    "CASE WHEN split = 'test' THEN NULL ELSE target END AS target" if c == "target" else c
    for c in _ORIGINATION_COLUMNS
) + " FROM loans WHERE split IN ('train', 'valid', 'test') AND (target IS NULL OR target IN (0, 1))"

NUMERIC_SENTINELS = _with(_LOANS) + """
SELECT loan_id,
       CASE WHEN CreditScore = 9999 THEN NULL ELSE CreditScore END AS CreditScore,
       CASE WHEN CreditScore = 9999 THEN 1 ELSE 0 END AS CreditScore_missing,
       CASE WHEN OriginalDTI = 999 THEN NULL ELSE OriginalDTI END AS OriginalDTI,
       CASE WHEN OriginalDTI = 999 THEN 1 ELSE 0 END AS OriginalDTI_missing,
       CASE WHEN OriginalLTV = 999 THEN NULL ELSE OriginalLTV END AS OriginalLTV,
       CASE WHEN OriginalLTV = 999 THEN 1 ELSE 0 END AS OriginalLTV_missing
FROM loans"""

_CATEGORY_NULLED = "cs AS (SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN trim({c}) IN ('9', '99') THEN NULL ELSE {c} END AS {c}" for c in _CATEGORY_SENTINEL_COLUMNS
) + ") FROM loans)"

CATEGORY_SENTINELS = _with(_LOANS) + "SELECT loan_id, " + ", ".join(
    f"CASE WHEN trim({c}) IN ('9', '99') THEN NULL ELSE {c} END AS {c}, "
    f"CASE WHEN trim({c}) IN ('9', '99') THEN 1 ELSE 0 END AS {c}_missing"
    for c in _CATEGORY_SENTINEL_COLUMNS
) + " FROM loans"

LABEL_ENCODE_CATEGORIES = _with(_LOANS, _CATEGORY_NULLED, *[
    f"v_{c} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM "
    f"(SELECT DISTINCT coalesce({c}, 'MISSING') AS v FROM cs WHERE split = 'train' UNION SELECT 'UNKNOWN'))"
    for c in _STRING_COLUMNS
]) + "SELECT cs.loan_id, " + ", ".join(
    f"coalesce((SELECT code FROM v_{c} WHERE v = coalesce(cs.{c}, 'MISSING')), "
    f"(SELECT code FROM v_{c} WHERE v = 'UNKNOWN')) AS {c}"
    for c in _STRING_COLUMNS
) + " FROM cs"

MEDIAN_IMPUTE_STATIC = _with(_STATIC) + "SELECT loan_id, " + ", ".join(_NUMERIC_COLUMNS) + " FROM imputed"

STATIC_INTERACTIONS = _with(_STATIC) + """
SELECT loan_id, OriginalLTV * OriginalDTI AS LTV_x_DTI,
       OriginalUPB / (CreditScore + 1 + 1e-9) AS UPB_per_CreditScore,
       OriginalInterestRate * OriginalLTV AS InterestRate_x_LTV
FROM imputed"""

RISK_FLAGS = _with(_STATIC) + """
SELECT loan_id,
       CASE WHEN NumberOfBorrowers = 1 THEN 1 ELSE 0 END AS Single_Borrower_Flag,
       CASE WHEN OriginalDTI > 43 AND CreditScore < 650 THEN 1 ELSE 0 END AS High_DTI_and_Low_CreditScore_Flag,
       CASE WHEN OriginalLTV >= 95 THEN 1 ELSE 0 END AS High_LTV_Flag
FROM imputed"""

DEBT_FLAGS = _with(_STATIC) + """
SELECT loan_id,
       CASE WHEN OriginalDTI > 43 THEN 1 ELSE 0 END AS DTI_HighRisk_Flag,
       CASE WHEN OriginalDTI > 36 AND OriginalDTI <= 43 THEN 1 ELSE 0 END AS DTI_MidRisk_Flag,
       CASE WHEN NumberOfBorrowers = 1 THEN 1 ELSE 0 END AS Borrowers_Risk_Flag
FROM imputed"""

DEBT_BURDEN = _with(_STATIC) + """
SELECT loan_id, OriginalDTI / sqrt(greatest(NumberOfBorrowers, 1)) AS BorrowerCount_Ajusted_DTI,
       (OriginalDTI / 43) * (OriginalLTV / 80) AS Affordability_Index
FROM imputed"""

AMORTIZATION_ELIGIBLE = _with(_LOANS, _ELIGIBLE) + """
SELECT loan_id, eligible, 1 - eligible AS amort_mask_not_applicable FROM elig"""

# ---------------------------------------------------------------------------- ingestion

_PERF_OUT = ("loan_id, month, MonthlyReportingPeriod, CurrentActualUPB, CurrentInterestRate, "
             "CurrentNonInterestBearingUPB, EstimatedLTV, InterestBearingUPB, LoanAge, "
             "RemainingMonthsToLegalMaturity, servicer_name, received_at")

INGEST_PERFORMANCE = _with(_PERF) + f"""
SELECT {_PERF_OUT} FROM perf
WHERE month >= 0
  AND NOT coalesce(CurrentActualUPB < 0 OR InterestBearingUPB < 0 OR CurrentNonInterestBearingUPB < 0, false)
  AND loan_id IN (SELECT loan_id FROM loan_origination)
QUALIFY row_number() OVER (PARTITION BY loan_id, month ORDER BY received_at DESC) = 1"""

MERGE_PERFORMANCE_CORRECTIONS = _with(_PERF, _CURRENT) + """,
fixes AS (
  SELECT loan_id, month, received_at, 1 AS src, correction_id AS cid,
         """ + ", ".join(_nan_null(c) for c in
                         ["CurrentActualUPB", "InterestBearingUPB", "CurrentNonInterestBearingUPB", "EstimatedLTV"]) + """
  FROM performance_corrections WHERE loan_id IN (SELECT loan_id FROM loan_origination)),
src AS (
  SELECT loan_id, month, received_at, 0 AS src, -1 AS cid,
         CurrentActualUPB, InterestBearingUPB, CurrentNonInterestBearingUPB, EstimatedLTV FROM cur
  UNION ALL
  SELECT loan_id, month, received_at, src, cid,
         CurrentActualUPB, InterestBearingUPB, CurrentNonInterestBearingUPB, EstimatedLTV FROM fixes),
merged AS (
  SELECT loan_id, month, max(received_at) AS received_at,
         last(CurrentActualUPB ORDER BY received_at, src, cid) FILTER (WHERE CurrentActualUPB IS NOT NULL)
           AS CurrentActualUPB,
         last(InterestBearingUPB ORDER BY received_at, src, cid) FILTER (WHERE InterestBearingUPB IS NOT NULL)
           AS InterestBearingUPB,
         last(CurrentNonInterestBearingUPB ORDER BY received_at, src, cid)
           FILTER (WHERE CurrentNonInterestBearingUPB IS NOT NULL) AS CurrentNonInterestBearingUPB,
         last(EstimatedLTV ORDER BY received_at, src, cid) FILTER (WHERE EstimatedLTV IS NOT NULL) AS EstimatedLTV,
         coalesce(last(src ORDER BY received_at, src, cid) FILTER (WHERE CurrentActualUPB IS NOT NULL), 0)
         + coalesce(last(src ORDER BY received_at, src, cid) FILTER (WHERE InterestBearingUPB IS NOT NULL), 0)
         + coalesce(last(src ORDER BY received_at, src, cid)
                    FILTER (WHERE CurrentNonInterestBearingUPB IS NOT NULL), 0)
         + coalesce(last(src ORDER BY received_at, src, cid) FILTER (WHERE EstimatedLTV IS NOT NULL), 0) AS n_fixed
  FROM src GROUP BY loan_id, month)
SELECT m.loan_id, m.month, c.MonthlyReportingPeriod, m.CurrentActualUPB, c.CurrentInterestRate,
       m.CurrentNonInterestBearingUPB, m.EstimatedLTV, m.InterestBearingUPB, c.LoanAge,
       c.RemainingMonthsToLegalMaturity, c.servicer_name, m.received_at, m.n_fixed > 0 AS corrected
FROM merged m LEFT JOIN cur c USING (loan_id, month)"""

STREAM_PERFORMANCE_LATEST = INGEST_PERFORMANCE

# ---------------------------------------------------------------------------- panel and series

BUILD_LOAN_PANEL = _with(_REPORTS) + """
SELECT loan_id, CAST(max(lt.T) AS INTEGER) AS T, CAST(count(g.MonthlyReportingPeriod) AS INTEGER) AS n_reported,
""" + ",\n".join(
    f"  list(CAST(g.{m} AS DOUBLE) ORDER BY g.month) AS {m}"
    for m in ["CurrentActualUPB", "CurrentInterestRate", "CurrentNonInterestBearingUPB", "EstimatedLTV",
              "InterestBearingUPB", "LoanAge", "MonthlyReportingPeriod", "RemainingMonthsToLegalMaturity"]
) + "\nFROM grid g JOIN lt USING (loan_id) GROUP BY loan_id"

_FILLED = """filled AS (
  SELECT loan_id, month,
         coalesce(last_value(CurrentActualUPB IGNORE NULLS) OVER (
           PARTITION BY loan_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS x
  FROM grid)"""

FORWARD_FILL_BALANCE = _with(_REPORTS, _FILLED) + """
SELECT loan_id, CAST(month AS INTEGER) AS month, x AS balance_filled FROM filled"""

BALANCE_PCT_CHANGE = _with(_REPORTS, _FILLED) + """
SELECT loan_id, CAST(month AS INTEGER) AS month,
       (x - lag(x) OVER w) / (abs(lag(x) OVER w) + 1e-9) AS pct_change
FROM filled WINDOW w AS (PARTITION BY loan_id ORDER BY month)
QUALIFY month >= 1"""

_SAMPLED = """windows(window_name, m) AS (
  SELECT * FROM (VALUES ('w_main', 0), ('w_main', 3), ('w_main', 6), ('w_main', 9), ('w_main', 12),
    ('w_alt1', 0), ('w_alt1', 2), ('w_alt1', 4), ('w_alt1', 6), ('w_alt1', 8), ('w_alt1', 10), ('w_alt1', 12),
    ('w_alt2', 0), ('w_alt2', 3), ('w_alt2', 6), ('w_alt2', 9))),
points AS (
  SELECT f.loan_id, w.window_name, f.month, f.x,
         count(*) OVER (PARTITION BY f.loan_id, w.window_name) AS n_points
  FROM filled f JOIN windows w ON f.month = w.m),
sampled AS (SELECT * FROM points WHERE n_points >= 2)"""

SAMPLED_MONTH_BALANCES = _with(_REPORTS, _FILLED, _SAMPLED) + """
SELECT loan_id, window_name AS "window", list(CAST(month AS INTEGER) ORDER BY month) AS months,
       list(x ORDER BY month) AS balances
FROM sampled GROUP BY loan_id, window_name"""

BALANCE_WINDOW_STATS = _with(_REPORTS, _FILLED, _SAMPLED) + """,
changes AS (
  SELECT *, (x - lag(x) OVER w) / (abs(lag(x) OVER w) + 1e-9) AS c
  FROM sampled WINDOW w AS (PARTITION BY loan_id, window_name ORDER BY month)),
stats AS (
  SELECT loan_id, window_name,
         (arg_max(x, month) - arg_min(x, month)) / (abs(arg_min(x, month)) + 1 + 1e-9) AS trend,
         stddev_pop(x) / (abs(avg(x)) + 1 + 1e-9) AS vol,
         avg(c) AS dmean, stddev_pop(c) AS dstd
  FROM changes GROUP BY loan_id, window_name)
SELECT lt.loan_id, """ + ",\n".join(
    f"  max(s.{stat}) FILTER (WHERE s.window_name = '{w}') AS CurrentActualUPB_{w}_{stat}"
    for w in ["w_main", "w_alt1", "w_alt2"] for stat in ["trend", "vol", "dmean", "dstd"]
) + "\nFROM lt LEFT JOIN stats s USING (loan_id) GROUP BY lt.loan_id"

LAST_OBSERVED_MEASURES = _with(_PERF, _CURRENT) + """
SELECT loan_id, """ + ",\n".join(
    f"  CAST(arg_max({m}, month) FILTER (WHERE {m} IS NOT NULL) AS DOUBLE) AS {m}_last"
    for m in ["CurrentActualUPB", "InterestBearingUPB", "EstimatedLTV", "RemainingMonthsToLegalMaturity"]
) + "\nFROM cur GROUP BY loan_id"

LTV_STATS = _with(_PERF, _CURRENT) + """
SELECT loan_id, max(EstimatedLTV) AS EstimatedLTV_max, stddev_pop(EstimatedLTV) AS EstimatedLTV_std,
       stddev_pop(EstimatedLTV) / (abs(avg(EstimatedLTV)) + 1e-9) AS LTV_Volatility_Rate
FROM cur GROUP BY loan_id"""

LTV_DRIFT = _with(_STATIC, _PERF, _CURRENT) + """,
last_ltv AS (
  SELECT loan_id, arg_max(EstimatedLTV, month) FILTER (WHERE EstimatedLTV IS NOT NULL) AS v
  FROM cur GROUP BY loan_id)
SELECT l.loan_id, l.v AS EstimatedLTV_last_val,
       l.v - coalesce(i.OriginalLTV, m.OriginalLTV) AS LTV_Change,
       (l.v - coalesce(i.OriginalLTV, m.OriginalLTV)) / (abs(coalesce(i.OriginalLTV, m.OriginalLTV)) + 1e-9)
         AS LTV_Change_Rate
FROM last_ltv l LEFT JOIN imputed i USING (loan_id) CROSS JOIN med m"""

NEGATIVE_EQUITY = _with(_PERF, _CURRENT) + """
SELECT loan_id,
       CASE WHEN coalesce(arg_max(EstimatedLTV, month) FILTER (WHERE EstimatedLTV IS NOT NULL) >= 100, false)
            THEN 1 ELSE 0 END AS Negative_Equity_Flag,
       CASE WHEN count(*) FILTER (WHERE EstimatedLTV >= 100) > 0 THEN 1 ELSE 0 END AS Ever_Negative_Equity,
       count(*) FILTER (WHERE EstimatedLTV >= 100) / (max(month) + 1) AS Negative_Equity_Share
FROM cur GROUP BY loan_id"""

DEFERRED_BALANCE_SLOPE = _with(_PERF, _CURRENT) + """
SELECT loan_id,
       CASE WHEN count(CurrentNonInterestBearingUPB) >= 2
            THEN regr_slope(CurrentNonInterestBearingUPB, month) END AS CurrentNonInterestBearingUPB_slope_full
FROM cur GROUP BY loan_id"""

MATURITY_PRESSURE = _with(_PERF, _CURRENT) + """
SELECT loan_id,
       arg_max(CurrentActualUPB, month) FILTER (WHERE CurrentActualUPB IS NOT NULL)
       / (abs(arg_max(RemainingMonthsToLegalMaturity, month)
              FILTER (WHERE RemainingMonthsToLegalMaturity IS NOT NULL)) + 1) AS MaturityPressure_Index
FROM cur GROUP BY loan_id"""

PANEL_QUALITY_PROFILE = _with(_LOANS) + """,
raw AS (
  SELECT loan_id, month, MonthlyReportingPeriod, """ + ", ".join(_nan_null(c) for c in _PERF_DOUBLES) + """,
         LoanAge, RemainingMonthsToLegalMaturity, servicer_name, received_at
  FROM loan_performance),
lm AS (
  SELECT loan_id, month, count(*) AS rows_n,
         count(DISTINCT (MonthlyReportingPeriod, CurrentActualUPB, CurrentInterestRate, CurrentNonInterestBearingUPB,
                         EstimatedLTV, InterestBearingUPB, LoanAge, RemainingMonthsToLegalMaturity, servicer_name,
                         received_at)) AS distinct_n,
         arg_max(InterestBearingUPB IS NULL, received_at) AS latest_null,
         count(*) FILTER (WHERE epoch(received_at) - epoch(make_timestamptz(MonthlyReportingPeriod // 100,
                  MonthlyReportingPeriod % 100, 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH) > 31 * 86400) AS late
  FROM raw GROUP BY loan_id, month),
pl AS (
  SELECT loan_id, sum(rows_n) AS reports, sum(rows_n - distinct_n) AS copies,
         count(*) FILTER (WHERE distinct_n >= 2) AS restated, max(month) + 1 - count(*) AS gaps,
         max(CASE WHEN month = 0 THEN 1 ELSE 0 END) AS has0,
         count(*) FILTER (WHERE latest_null) AS null_bal, sum(late) AS late
  FROM lm GROUP BY loan_id)
SELECT coalesce(l.split, 'unknown') AS split, count(*) AS loans, CAST(sum(reports) AS BIGINT) AS reports,
       CAST(sum(copies) AS BIGINT) AS copies, CAST(sum(restated) AS BIGINT) AS restated_loan_months,
       CAST(sum(gaps) AS BIGINT) AS gap_months, count(*) FILTER (WHERE has0 = 0) AS leading_gap_loans,
       CAST(sum(null_bal) AS BIGINT) AS null_balance_months, CAST(sum(late) AS BIGINT) AS late_reports
FROM pl LEFT JOIN loans l USING (loan_id) GROUP BY coalesce(l.split, 'unknown')"""

LATE_REPORT_PROFILE = """
WITH late AS (
  SELECT MonthlyReportingPeriod,
         (epoch_us(received_at) - epoch_us(make_timestamptz(MonthlyReportingPeriod // 100,
           MonthlyReportingPeriod % 100, 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH)) / 86400e6 AS d
  FROM loan_performance)
SELECT MonthlyReportingPeriod, count(*) AS reports, max(d) AS max_late_days,
       quantile_cont(d, 0.99) AS p99_late_days, count(*) FILTER (WHERE d > 31) AS late_31
FROM late GROUP BY MonthlyReportingPeriod"""

# ---------------------------------------------------------------------------- repayment

EXPECTED_PRINCIPAL = _with(_REPORTS, _STEPS) + "SELECT loan_id, CAST(t AS INTEGER) AS t, E FROM steps"
SHORTFALL_SERIES = _with(_REPORTS, _STEPS) + "SELECT loan_id, CAST(t AS INTEGER) AS t, E, O, S FROM steps"


def _repay_select(cols: list[str]) -> str:
    return _with(_REPAYMENT) + "SELECT loan_id, " + ", ".join(cols) + " FROM repay"


SHORTFALL_STATS = _repay_select(["amort_short_mean", "amort_short_std", "Cumulative_Shortfall",
                                 "Shortfall_Volatility"])
SHORTFALL_EXCEEDANCE = _repay_select(["amort_short_70", "amort_short_50"])
INTEREST_ONLY_COUNT = _repay_select(["io_payment_count"])
ZERO_PAYMENT_STREAK = _repay_select(["Zero_Payment_Streak"])
DELINQUENCY_COUNT = _repay_select(["Early_Delinquency_Flag"])
AMORTIZATION_LAG = _repay_select(["Amortization_Lag"])
EARLY_PAYMENT_TREND = _repay_select(["Early_Payment_Trend"])
EARLY_DELINQUENCY_FIRST_SIX = _repay_select(["early_delinquency_first6"])
STREAM_DELINQUENCY_COUNT = DELINQUENCY_COUNT

STREAM_LAST_BALANCE = _with(_PERF, _CURRENT) + """
SELECT loan_id, CAST(max(month) FILTER (WHERE CurrentActualUPB IS NOT NULL) AS INTEGER) AS month_last,
       arg_max(CurrentActualUPB, month) FILTER (WHERE CurrentActualUPB IS NOT NULL) AS balance_last
FROM cur GROUP BY loan_id"""

_TREND = """trend AS (
  SELECT loan_id, (arg_max(x, month) - arg_min(x, month)) / (abs(arg_min(x, month)) + 1 + 1e-9) AS tr
  FROM sampled WHERE window_name = 'w_main' GROUP BY loan_id)"""

TREND_SHORTFALL_INTERACTION = _with(_REPAYMENT, _FILLED, _SAMPLED, _TREND) + """,
both_f AS (SELECT r.loan_id, t.tr, r.amort_short_mean AS sm FROM repay r LEFT JOIN trend t USING (loan_id)),
fmed AS (
  SELECT coalesce(quantile_cont(tr, 0.5), 0) AS m_tr, coalesce(quantile_cont(sm, 0.5), 0) AS m_sm
  FROM both_f WHERE loan_id IN (SELECT loan_id FROM loans WHERE split = 'train'))
SELECT loan_id, coalesce(tr, m_tr) * coalesce(sm, m_sm) AS UPB_trend_x_amort_short_mean
FROM both_f CROSS JOIN fmed"""

_SCORED = "scored AS (SELECT r.*, l.split, l.target FROM repay r LEFT JOIN loans l USING (loan_id))"

DELINQUENCY_SCORE_METRICS = _with(_REPAYMENT, _SCORED) + """,
src AS (SELECT split, CAST(Early_Delinquency_Flag AS DOUBLE) AS s, target AS y FROM scored
        WHERE split IN ('train', 'valid') AND target IS NOT NULL),
""" + _metrics("src", "split") + """
SELECT split, n_rows AS loans, positives AS abnormal, AUPRC, AUROC FROM met"""

TOP_DELINQUENT_LOANS = _with(_REPAYMENT, _SCORED) + """
SELECT CAST(row_number() OVER (ORDER BY Early_Delinquency_Flag DESC, amort_short_mean DESC NULLS LAST, loan_id)
            AS INTEGER) AS rank,
       loan_id, split, Early_Delinquency_Flag, amort_short_mean
FROM scored WHERE split IN ('valid', 'test')
ORDER BY Early_Delinquency_Flag DESC, amort_short_mean DESC NULLS LAST, loan_id LIMIT 20"""

REPAYMENT_SCORE_SUMMARY = _with(_REPAYMENT, _SCORED) + """,
long AS (
  SELECT coalesce(split, 'unknown') AS split, 'Early_Delinquency_Flag' AS detector,
         CAST(Early_Delinquency_Flag AS DOUBLE) AS v FROM scored
  UNION ALL SELECT coalesce(split, 'unknown'), 'amort_short_mean', amort_short_mean FROM scored
  UNION ALL SELECT coalesce(split, 'unknown'), 'Zero_Payment_Streak', CAST(Zero_Payment_Streak AS DOUBLE) FROM scored)
SELECT split, detector, count(v) AS n, min(v) AS min_score, max(v) AS max_score, avg(v) AS mean_score
FROM long GROUP BY split, detector"""

MINMAX_SCALE_SCORES = _with(_REPAYMENT, _SCORED) + """,
fit AS (SELECT min(Early_Delinquency_Flag) AS lo, max(Early_Delinquency_Flag) AS hi FROM scored
        WHERE split = 'valid')
SELECT loan_id, split,
       (Early_Delinquency_Flag - lo) / CASE WHEN hi = lo OR hi IS NULL THEN 1 ELSE hi - lo END AS scaled
FROM scored CROSS JOIN fit WHERE split IN ('valid', 'test')"""

SERVICER_DELINQUENCY_PROFILE = _with(_REPAYMENT, _SCORED) + """,
last_servicer AS (SELECT loan_id, lower(trim(servicer_name)) AS servicer FROM cur
                  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY month DESC) = 1)
SELECT servicer, count(*) AS loans, avg(Early_Delinquency_Flag) AS mean_delinquency,
       avg(CASE WHEN Early_Delinquency_Flag >= 3 THEN 1.0 ELSE 0.0 END) AS severe_share,
       avg(target) AS abnormal_rate
FROM last_servicer JOIN scored USING (loan_id) GROUP BY servicer"""

WEIGHTED_FUSION_SCORES = _with(_REPAYMENT, _SCORED) + """,
sm_med AS (SELECT coalesce(quantile_cont(amort_short_mean, 0.5), 0) AS m FROM scored WHERE split = 'train'),
filled AS (
  SELECT loan_id, split, CAST(Early_Delinquency_Flag AS DOUBLE) AS d, coalesce(amort_short_mean, m) AS sm,
         CAST(Zero_Payment_Streak AS DOUBLE) AS z
  FROM scored CROSS JOIN sm_med),
fit AS (SELECT min(d) AS d0, max(d) AS d1, min(sm) AS s0, max(sm) AS s1, min(z) AS z0, max(z) AS z1
        FROM filled WHERE split = 'valid'),
w AS (
  SELECT sum(weight) FILTER (WHERE detector = 'Early_Delinquency_Flag') AS wd,
         sum(weight) FILTER (WHERE detector = 'amort_short_mean') AS ws,
         sum(weight) FILTER (WHERE detector = 'Zero_Payment_Streak') AS wz
  FROM fusion_weights),
fused AS (
  SELECT loan_id, split,
         (coalesce(wd, 0) * (d - d0) / CASE WHEN d1 = d0 THEN 1 ELSE d1 - d0 END
          + coalesce(ws, 0) * (sm - s0) / CASE WHEN s1 = s0 THEN 1 ELSE s1 - s0 END
          + coalesce(wz, 0) * (z - z0) / CASE WHEN z1 = z0 THEN 1 ELSE z1 - z0 END)
         / (coalesce(wd, 0) + coalesce(ws, 0) + coalesce(wz, 0)) AS fused
  FROM filled CROSS JOIN fit CROSS JOIN w WHERE split IN ('valid', 'test'))
SELECT loan_id, split, fused, least(greatest(fused, 0), 1) AS clipped FROM fused"""

# ---------------------------------------------------------------------------- scaling and metrics

ROBUST_SCALE = _with(_VECTORS) + "SELECT loan_id, " + ", ".join(_RISK) + " FROM scaled"

STANDARD_SCALE = _with(_LOANS, _NULLED, _RISK_ROWS) + """,
st AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _RISK) + """
       FROM risk_rows WHERE split = 'train')
SELECT loan_id, """ + ", ".join(
    f"({c} - m_{c}) / CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END AS {c}" for c in _RISK
) + " FROM risk_rows CROSS JOIN st"

COLUMN_SCORE_METRICS = _with(_LOANS, _NULLED) + """,
src AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS Feature, CAST({c} AS DOUBLE) AS s, target AS y FROM nulled "
    f"WHERE split = 'valid' AND target IS NOT NULL AND {c} IS NOT NULL" for c in _RISK
) + "),\n" + _metrics("src", "Feature") + """
SELECT Feature, n_rows AS n_loans, AUPRC, AUROC FROM met"""

# ---------------------------------------------------------------------------- neighbours and detectors

KNN_NEIGHBORS = _with(_VECTORS) + f""",
pairs AS (
  SELECT a.loan_id, b.loan_id AS neighbor_id, {_DISTANCES['manhattan']} AS distance
  FROM scaled a CROSS JOIN refs b WHERE a.split = 'valid')
SELECT loan_id, neighbor_id, CAST(rank AS INTEGER) AS rank, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY distance, neighbor_id) AS rank FROM pairs)
WHERE rank <= 15"""

KNN_DISTANCE_SCORE = _with(_VECTORS) + f""",
pairs AS (
  SELECT a.loan_id, a.split, {_DISTANCES['euclidean']} AS distance
  FROM scaled a CROSS JOIN refs b WHERE a.split IN ('valid', 'test')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY distance) AS rk FROM pairs)
SELECT loan_id, split, max(distance) AS knn_score, avg(distance) AS knn_mean
FROM ranked WHERE rk <= 50 GROUP BY loan_id, split"""

LOF_SCORE = _with(_VECTORS, "queries AS (SELECT * FROM scaled WHERE split IN ('valid', 'test'))",
                  _lof("queries", "50", "euclidean")) + """
SELECT l.loan_id, q.split, l.lof_score FROM lof l JOIN queries q USING (loan_id)"""

LOF_TEST_SUBMISSION = _with(_VECTORS, "queries AS (SELECT * FROM scaled WHERE split = 'test')",
                            _lof("queries", "15", "manhattan")) + """,
fit AS (SELECT min(lof_score) AS lo, max(lof_score) AS hi FROM lof)
SELECT loan_id AS Id,
       least(greatest((lof_score - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END, 0), 1) AS target
FROM lof CROSS JOIN fit"""

_GRID_DISTANCE = ("CASE g.metric WHEN 'manhattan' THEN {man} WHEN 'cosine' THEN {cos} ELSE {euc} END").format(
    man=_DISTANCES["manhattan"], cos=_DISTANCES["cosine"], euc=_DISTANCES["euclidean"])

LOF_GRID_SEARCH = _with(_VECTORS) + f""",
metrics AS (SELECT DISTINCT metric FROM lof_grid),
cand AS (
  SELECT candidate_id, n_neighbors, metric,
         least(n_neighbors, (SELECT count(*) FROM refs) - 1) AS k FROM lof_grid),
rr AS (
  SELECT g.metric, a.loan_id AS o, b.loan_id AS nb, {_GRID_DISTANCE} AS dist
  FROM refs a JOIN refs b ON a.loan_id <> b.loan_id CROSS JOIN metrics g),
rr_ranked AS (SELECT *, row_number() OVER (PARTITION BY metric, o ORDER BY dist, nb) AS rk FROM rr),
kd AS (
  SELECT c.candidate_id, r.o, r.dist AS kdist
  FROM cand c JOIN rr_ranked r ON r.metric = c.metric AND r.rk = c.k),
ref_lrd AS (
  SELECT c.candidate_id, x.o, 1 / (avg(greatest(x.dist, kd.kdist)) + 1e-10) AS lrd
  FROM cand c JOIN rr_ranked x ON x.metric = c.metric AND x.rk <= c.k
  JOIN kd ON kd.candidate_id = c.candidate_id AND kd.o = x.nb
  GROUP BY c.candidate_id, x.o),
qr AS (
  SELECT g.metric, a.loan_id AS p, a.target, b.loan_id AS nb, {_GRID_DISTANCE} AS dist
  FROM scaled a CROSS JOIN refs b CROSS JOIN metrics g WHERE a.split = 'valid'),
qr_ranked AS (SELECT *, row_number() OVER (PARTITION BY metric, p ORDER BY dist, nb) AS rk FROM qr),
lof AS (
  SELECT c.candidate_id, q.p, any_value(q.target) AS y,
         avg(l.lrd) / (1 / (avg(greatest(q.dist, kd.kdist)) + 1e-10)) - 1.5 AS s
  FROM cand c JOIN qr_ranked q ON q.metric = c.metric AND q.rk <= c.k
  JOIN kd ON kd.candidate_id = c.candidate_id AND kd.o = q.nb
  JOIN ref_lrd l ON l.candidate_id = c.candidate_id AND l.o = q.nb
  GROUP BY c.candidate_id, q.p),
src AS (SELECT candidate_id, s, y FROM lof WHERE y IS NOT NULL),
""" + _metrics("src", "candidate_id") + """
SELECT c.candidate_id, c.n_neighbors, c.metric, m.AUPRC, m.AUROC
FROM cand c LEFT JOIN met m USING (candidate_id)"""

# ---------------------------------------------------------------------------- feature table

FEATURE_NAMES_DEFAULT = [
    "CreditScore", "FirstPaymentDate", "FirstTimeHomebuyerFlag", "MaturityDate", "MSA", "MI_Pct", "NumberOfUnits",
    "OccupancyStatus", "OriginalCLTV", "OriginalDTI", "OriginalUPB", "OriginalLTV", "OriginalInterestRate",
    "Channel", "PPM_Flag", "ProductType", "PropertyState", "PropertyType", "PostalCode", "LoanPurpose",
    "OriginalLoanTerm", "NumberOfBorrowers", "SellerName", "ServicerName", "SuperConformingFlag", "PreHARP_Flag",
    "ProgramIndicator", "ReliefRefinanceIndicator", "PropertyValMethod", "InterestOnlyFlag", "BalloonIndicator",
    "LTV_x_DTI", "UPB_per_CreditScore", "InterestRate_x_LTV", "Single_Borrower_Flag",
    "High_DTI_and_Low_CreditScore_Flag", "DTI_HighRisk_Flag", "DTI_MidRisk_Flag", "Borrowers_Risk_Flag",
    "BorrowerCount_Ajusted_DTI", "Affordability_Index", "LTV_Change", "High_LTV_Flag", "amort_short_mean",
    "amort_short_70", "amort_short_50", "amort_short_std", "io_payment_count", "Zero_Payment_Streak",
    "Early_Delinquency_Flag", "Amortization_Lag", "Early_Payment_Trend", "UPB_trend_x_amort_short_mean",
    "CurrentNonInterestBearingUPB_slope_full", "MaturityPressure_Index",
] + [f"CurrentActualUPB_{w}_{s}" for w in ("w_main", "w_alt1", "w_alt2") for s in ("trend", "vol", "dmean", "dstd")]

FEATURE_MANIFEST = "SELECT * FROM (VALUES " + ", ".join(
    f"('{n}', {i})" for i, n in enumerate(FEATURE_NAMES_DEFAULT)) + ") AS t(feature_name, feature_index)"

REFERENCE_SQL: dict[str, str] = {
    "split_profile": SPLIT_PROFILE,
    "normal_training_loans": NORMAL_TRAINING_LOANS,
    "ingest_origination": INGEST_ORIGINATION,
    "ingest_performance": INGEST_PERFORMANCE,
    "merge_performance_corrections": MERGE_PERFORMANCE_CORRECTIONS,
    "stream_performance_latest": STREAM_PERFORMANCE_LATEST,
    "numeric_sentinels": NUMERIC_SENTINELS,
    "category_sentinels": CATEGORY_SENTINELS,
    "label_encode_categories": LABEL_ENCODE_CATEGORIES,
    "median_impute_static": MEDIAN_IMPUTE_STATIC,
    "static_interactions": STATIC_INTERACTIONS,
    "risk_flags": RISK_FLAGS,
    "debt_flags": DEBT_FLAGS,
    "debt_burden": DEBT_BURDEN,
    "amortization_eligible": AMORTIZATION_ELIGIBLE,
    "build_loan_panel": BUILD_LOAN_PANEL,
    "forward_fill_balance": FORWARD_FILL_BALANCE,
    "balance_pct_change": BALANCE_PCT_CHANGE,
    "sampled_month_balances": SAMPLED_MONTH_BALANCES,
    "balance_window_stats": BALANCE_WINDOW_STATS,
    "last_observed_measures": LAST_OBSERVED_MEASURES,
    "ltv_stats": LTV_STATS,
    "ltv_drift": LTV_DRIFT,
    "negative_equity": NEGATIVE_EQUITY,
    "deferred_balance_slope": DEFERRED_BALANCE_SLOPE,
    "maturity_pressure": MATURITY_PRESSURE,
    "panel_quality_profile": PANEL_QUALITY_PROFILE,
    "late_report_profile": LATE_REPORT_PROFILE,
    "expected_principal": EXPECTED_PRINCIPAL,
    "shortfall_series": SHORTFALL_SERIES,
    "shortfall_stats": SHORTFALL_STATS,
    "shortfall_exceedance": SHORTFALL_EXCEEDANCE,
    "interest_only_count": INTEREST_ONLY_COUNT,
    "zero_payment_streak": ZERO_PAYMENT_STREAK,
    "delinquency_count": DELINQUENCY_COUNT,
    "amortization_lag": AMORTIZATION_LAG,
    "early_payment_trend": EARLY_PAYMENT_TREND,
    "early_delinquency_first_six": EARLY_DELINQUENCY_FIRST_SIX,
    "stream_delinquency_count": STREAM_DELINQUENCY_COUNT,
    "stream_last_balance": STREAM_LAST_BALANCE,
    "trend_shortfall_interaction": TREND_SHORTFALL_INTERACTION,
    "delinquency_score_metrics": DELINQUENCY_SCORE_METRICS,
    "top_delinquent_loans": TOP_DELINQUENT_LOANS,
    "repayment_score_summary": REPAYMENT_SCORE_SUMMARY,
    "minmax_scale_scores": MINMAX_SCALE_SCORES,
    "servicer_delinquency_profile": SERVICER_DELINQUENCY_PROFILE,
    "weighted_fusion_scores": WEIGHTED_FUSION_SCORES,
    "robust_scale": ROBUST_SCALE,
    "standard_scale": STANDARD_SCALE,
    "column_score_metrics": COLUMN_SCORE_METRICS,
    "knn_neighbors": KNN_NEIGHBORS,
    "knn_distance_score": KNN_DISTANCE_SCORE,
    "lof_score": LOF_SCORE,
    "lof_test_submission": LOF_TEST_SUBMISSION,
    "lof_grid_search": LOF_GRID_SEARCH,
    "feature_manifest": FEATURE_MANIFEST,
}
