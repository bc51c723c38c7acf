"""Fitted scalers and principal components.

Fit on one DataFrame, apply to any other.  Only the statistics reach the driver:
quartiles, means, deviations, or a d x d covariance matrix.  Spark ML's own
scalers differ on details that matter here (RobustScaler zeroes a column with
zero range, StandardScaler uses the sample deviation, MinMaxScaler maps a
constant column to 0.5, PCA does not centre), so these are written out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.functions.quantiles import column_quantiles


@dataclass
class ColumnScaler:
    """x -> (x - center) / scale per column; a zero scale is replaced by 1."""

    center: dict[str, float]
    scale: dict[str, float]

    def transform(self, df: DataFrame, cols: Sequence[str] | None = None, keep_others: bool = True) -> DataFrame:
        cols = list(cols or self.center)
        exprs = {}
        for c in cols:
            s = self.scale[c]
            s = 1.0 if (s is None or s == 0 or not np.isfinite(s)) else float(s)
            exprs[c] = (F.col(c).cast("double") - F.lit(float(self.center[c]))) / F.lit(s)
        return df.withColumns(exprs) if keep_others else df.select(*[exprs[c].alias(c) for c in cols])


def fit_robust(train: DataFrame, cols: Sequence[str]) -> ColumnScaler:
    """Median and interquartile range (linearly interpolated, exact) of each column."""
    q = column_quantiles(train, list(cols), [0.25, 0.5, 0.75])
    center, scale = {}, {}
    for c in cols:
        q1, med, q3 = q[c]
        center[c] = 0.0 if med is None else med
        rng = 0.0 if q1 is None or q3 is None else q3 - q1
        scale[c] = 1.0 if rng == 0 else rng
    return ColumnScaler(center, scale)


def fit_standard(train: DataFrame, cols: Sequence[str]) -> ColumnScaler:
    """Mean and population standard deviation of each column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"), F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    r = train.agg(*aggs).collect()[0]
    # The mean of equal values can be off by rounding, so a constant column is told by its range.
    flat = {c for c in cols if r[f"lo_{c}"] == r[f"hi_{c}"]}
    center = {c: ((r[f"lo_{c}"] if c in flat else r[f"m_{c}"]) or 0.0) for c in cols}
    scale = {c: (1.0 if c in flat or not r[f"s_{c}"] else r[f"s_{c}"]) for c in cols}
    return ColumnScaler(center, scale)


def fit_minmax(fit_df: DataFrame, cols: Sequence[str]) -> ColumnScaler:
    """Minimum and range of each column; a constant column keeps divisor 1 (maps to 0)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    r = fit_df.agg(*aggs).collect()[0]
    center, scale = {}, {}
    for c in cols:
        lo, hi = r[f"lo_{c}"], r[f"hi_{c}"]
        center[c] = 0.0 if lo is None else float(lo)
        scale[c] = 1.0 if lo is None or hi == lo else float(hi - lo)
    return ColumnScaler(center, scale)


def robust_scale(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return fit_robust(train, cols).transform(df, cols)


def standard_scale(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return fit_standard(train, cols).transform(df, cols)


def minmax_scale(fit_df: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return fit_minmax(fit_df, cols).transform(df, cols)


# ------------------------------------------------------------------ PCA

@dataclass
class PCAModel:
    """Centred principal components of a set of rows."""

    cols: list[str]
    mean: np.ndarray
    eigenvalues: np.ndarray          # descending, covariance with divisor n - 1
    components: np.ndarray           # d x d, column i is component i
    n: int
    kept: int = field(default=0)

    def shares(self) -> np.ndarray:
        tot = float(self.eigenvalues.sum())
        return self.eigenvalues / tot if tot > 0 else np.zeros_like(self.eigenvalues)

    def keep_variance(self, threshold: float = 0.95) -> int:
        """Smallest count whose cumulative share exceeds ``threshold``."""
        cum = np.cumsum(self.shares())
        above = np.nonzero(cum > threshold)[0]
        return int(above[0] + 1) if len(above) else len(cum)

    def project(self, vec: str, k: int, out: str = "pcs") -> F.Column:
        """Column expression: (x - mean) projected on the first k components."""
        mean = F.array(*[F.lit(float(v)) for v in self.mean])
        centred = F.zip_with(F.col(vec), mean, lambda a, b: a - b)
        comps = [F.array(*[F.lit(float(v)) for v in self.components[:, i]]) for i in range(k)]
        return F.array(*[
            F.aggregate(F.zip_with(centred, comp, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
            for comp in comps
        ]).alias(out)

    def reconstruction_error(self, vec: str, k: int, out: str = "score") -> F.Column:
        """(‖x - mean‖² − ‖projection on k components‖²) / d."""
        mean = F.array(*[F.lit(float(v)) for v in self.mean])
        centred = F.zip_with(F.col(vec), mean, lambda a, b: a - b)
        total = F.aggregate(centred, F.lit(0.0), lambda s, v: s + v * v)
        proj = F.lit(0.0)
        for i in range(k):
            comp = F.array(*[F.lit(float(v)) for v in self.components[:, i]])
            dot = F.aggregate(F.zip_with(centred, comp, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
            proj = proj + dot * dot
        return ((total - proj) / F.lit(float(len(self.cols)))).alias(out)


def covariance(df: DataFrame, vec: str, d: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, mean and covariance (divisor n - 1) of an ``array<double>`` column.

    Two passes: the mean by aggregation, then per-partition centred Gram matrices
    in NumPy (Arrow batches), summed entry by entry in Spark.  Only d + d² numbers
    reach the driver.
    """
    means = df.select(F.posexplode(vec).alias("i", "v")).groupBy("i").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("m")).collect()
    if not means:
        return 0, np.zeros(d), np.zeros((d, d))
    n = int(max(r["n"] for r in means))
    mu = np.zeros(d)
    for r in means:
        mu[r["i"]] = r["m"]

    def gram(batches):
        import pandas as pd

        acc = np.zeros((d, d))
        for b in batches:
            if len(b) == 0:
                continue
            x = np.vstack(b[vec].to_numpy()).astype(float) - mu
            acc += x.T @ x
        ii, jj = np.triu_indices(d)
        yield pd.DataFrame({"i": ii.astype("int32"), "j": jj.astype("int32"), "s": acc[ii, jj]})

    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                           T.StructField("s", T.DoubleType())])
    sums = df.select(vec).mapInPandas(gram, schema).groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    cov = np.zeros((d, d))
    for r in sums:
        cov[r["i"], r["j"]] = cov[r["j"], r["i"]] = r["s"]
    cov /= max(n - 1, 1)
    return n, mu, cov


def fit_pca(df: DataFrame, vec: str, cols: Sequence[str]) -> PCAModel:
    d = len(cols)
    n, mu, cov = covariance(df, vec, d)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    vecs = vecs[:, order]
    return PCAModel(list(cols), mu, vals, vecs, n)


def pca_variance_table(model: PCAModel, threshold: float = 0.95) -> list[tuple]:
    shares = model.shares()
    cum = np.cumsum(shares)
    m = model.keep_variance(threshold)
    return [(i + 1, float(model.eigenvalues[i]), float(shares[i]), float(cum[i]), bool(i < m))
            for i in range(len(shares))]
