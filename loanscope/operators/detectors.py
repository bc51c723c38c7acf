"""Anomaly detectors fitted on a reference set R (normal training loans).

Every detector returns one row per scored row, ``id`` and a score where higher
means more anomalous.  Vectors are ``array<double>`` columns.

* ``lof_scores``: novelty local outlier factor (Breunig et al. 2000) from exact
  searches (R on R without self, queries on R) that return distances and sums, not
  neighbours.  ``lof_scores_for_ks`` scores many neighbour counts from the same searches.
* ``knn_distance_scores``: k-th and mean neighbour distance (Ramaswamy et al. 2000).
* ``pca_reconstruction_scores``: mean squared residual after projecting on the
  top principal components of R.
* ``mahalanobis_scores``: squared Mahalanobis distance under a robust covariance
  found by concentration steps (Rousseeuw and Van Driessen 1999), less its
  training quantile.
* ``one_class_scores``: an RBF one-class boundary approximated with random
  Fourier features (Rahimi and Recht 2007) and a linear one-class objective.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.operators.neighbors import ReferenceCells, normalize_metric, unit
from loanscope.operators.scaling import PCAModel, covariance
from loanscope.sources.sinks import stored

LOF_EPS = 1e-10
LOF_OFFSET = 1.5


def reference_cells(refs: DataFrame, k: int, metric: str, id_col: str = "loan_id", vec: str = "vec") -> ReferenceCells:
    """References placed for searches of up to ``k`` neighbours."""
    return ReferenceCells(vectors(refs, "rid", metric, id_col, vec), k, normalize_metric(metric))


def vectors(df: DataFrame, name: str, metric: str, id_col: str, vec: str) -> DataFrame:
    """The id as ``name`` and ``vec``, of length 1 for cosine unless it is zero."""
    found = df.select(F.col(id_col).cast("long").alias(name), F.col(vec).cast("array<double>").alias("vec"))
    return found.withColumn("vec", unit("vec")) if metric == "cosine" else found


def lof_scores_for_ks(refs: DataFrame, queries: DataFrame, ks: Sequence[int], metric: str,
                      id_col: str = "loan_id", vec: str = "vec",
                      query_distances: DataFrame | None = None) -> DataFrame:
    """``k, id, lof_score`` for every requested neighbour count (each capped at |R| - 1).

    A first search gives k-th distances; with those known, a second one sums over the
    neighbours where they are found, so no list of neighbours is stored or joined.
    ``query_distances`` may pass in the first search of the queries (``near_distances`` at
    the largest count), when another detector has already run it.
    """
    n_r = refs.count()
    if n_r < 2:
        raise ValueError("LOF needs at least two reference rows")
    caps = sorted({min(int(k), n_r - 1) for k in ks})
    cells = reference_cells(refs, caps[-1], metric, id_col, vec)
    q = vectors(queries, "qid", metric, id_col, vec)
    if query_distances is None:
        query_distances = cells.distances(q)

    def with_kth(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
        return rows.join(found.select(F.col("qid").alias(key), F.array(*[F.get("near", F.lit(k - 1)) for k in caps]).alias("kth")), key)

    own = cells.refs.select(F.col("rid").alias("qid"), "vec")
    placed = stored(with_kth(cells.refs, cells.distances(own, exclude_self=True), "rid"), "kth_distances")
    means = cells.neighbour_means(placed.select(F.col("rid").alias("qid"), "vec", "kth"), placed.withColumn("density", F.col("kth")), caps, exclude_self=True)
    density = means.groupBy(F.col("qid").alias("rid")).agg(
        F.array(*[F.max(F.when(F.col("i") == i, 1.0 / (F.col("reach") + LOF_EPS))) for i in range(len(caps))]).alias("density"))
    placed = stored(placed.join(density, "rid"), "reference_densities")
    found = cells.neighbour_means(with_kth(q, query_distances, "qid"), placed, caps)
    wanted = F.array(*[F.array(*[F.lit(int(k)) for k in ks if min(int(k), n_r - 1) == cap]) for cap in caps])
    return found.select(F.explode(wanted[F.col("i")]).alias("k"), F.col("qid").alias(id_col),
                        (F.col("density") * (F.col("reach") + LOF_EPS) - LOF_OFFSET).alias("lof_score"))


def lof_scores(refs: DataFrame, queries: DataFrame, k: int, metric: str,
               id_col: str = "loan_id", vec: str = "vec", query_distances: DataFrame | None = None) -> DataFrame:
    """``id, lof_score`` = mean neighbour lrd / own lrd − 1.5 (k capped at |R| − 1)."""
    return lof_scores_for_ks(refs, queries, [k], metric, id_col, vec, query_distances).drop("k")


def near_distances(refs: DataFrame, queries: DataFrame, k: int, metric: str = "euclidean",
                   id_col: str = "loan_id", vec: str = "vec") -> DataFrame:
    """``qid`` and ``near``, its distances to the k nearest references in ascending order."""
    return reference_cells(refs, k, metric, id_col, vec).distances(vectors(queries, "qid", metric, id_col, vec))


def knn_distance_scores(refs: DataFrame, queries: DataFrame, k: int, metric: str = "euclidean",
                        id_col: str = "loan_id", vec: str = "vec") -> DataFrame:
    """``id, knn_score, knn_mean``: distance to the k-th nearest reference and mean over the k."""
    return knn_distance_from(near_distances(refs, queries, k, metric, id_col, vec), id_col)


def knn_distance_from(found: DataFrame, id_col: str = "loan_id") -> DataFrame:
    """k-th and mean distance per query from ``near_distances``."""
    total = F.aggregate("near", F.lit(0.0), lambda total, d: total + d)
    return found.select(F.col("qid").alias(id_col), F.element_at("near", -1).alias("knn_score"), (total / F.size("near")).alias("knn_mean"))


def pca_reconstruction_scores(model: PCAModel, queries: DataFrame, k: int, vec: str = "vec",
                              keep: Sequence[str] = ("loan_id",)) -> DataFrame:
    k = min(k, len(model.cols))
    return queries.select(*keep, model.reconstruction_error(vec, k, "score"))


# ------------------------------------------------------------------ Mahalanobis

def _mahalanobis_col(vec: str, mu: np.ndarray, prec: np.ndarray) -> F.Column:
    mean = F.array(*[F.lit(float(v)) for v in mu])
    centred = F.zip_with(F.col(vec), mean, lambda a, b: a - b)
    total = F.lit(0.0)
    for i in range(len(mu)):
        row = F.array(*[F.lit(float(v)) for v in prec[i]])
        dot = F.aggregate(F.zip_with(centred, row, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        total = total + centred[i] * dot
    return total


def fit_robust_covariance(refs: DataFrame, d: int, vec: str = "vec", steps: int = 5,
                          support_fraction: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Mean and pseudo-inverse covariance after concentration steps.

    Start from all rows; each step keeps the h rows with the smallest squared
    distance (cut at an exact-enough approximate quantile) and refits.  Every
    step is two aggregations; only d + d² numbers reach the driver.
    """
    n, mu, cov = covariance(refs, vec, d)
    frac = support_fraction or (n + d + 1) / (2.0 * max(n, 1))
    cur = refs
    for _ in range(steps):
        prec = np.linalg.pinv(cov)
        scored = refs.withColumn("_d2", _mahalanobis_col(vec, mu, prec))
        cut = scored.agg(F.percentile_approx("_d2", frac, 10000)).collect()[0][0]
        if cut is None:
            break
        cur = scored.where(F.col("_d2") <= cut).drop("_d2")
        n2, mu2, cov2 = covariance(cur, vec, d)
        if n2 <= d:
            break
        if np.allclose(mu2, mu) and np.allclose(cov2, cov):
            mu, cov = mu2, cov2
            break
        mu, cov = mu2, cov2
    return mu, np.linalg.pinv(cov)


def mahalanobis_scores(refs: DataFrame, queries: DataFrame, d: int, contamination: float = 0.1261,
                       vec: str = "vec", keep: Sequence[str] = ("loan_id",)) -> DataFrame:
    """Squared robust Mahalanobis distance less its (1 − contamination) training quantile."""
    mu, prec = fit_robust_covariance(refs, d, vec)
    d2 = _mahalanobis_col(vec, mu, prec)
    offset = refs.select(d2.alias("_d2")).agg(F.percentile_approx("_d2", 1 - contamination, 10000)).collect()[0][0]
    return queries.select(*keep, (d2 - F.lit(float(offset or 0.0))).alias("score"))


# ------------------------------------------------------------------ one-class boundary

def one_class_scores(refs: DataFrame, queries: DataFrame, d: int, nu: float = 0.05, n_features: int = 256,
                     iterations: int = 30, seed: int = 42, vec: str = "vec",
                     keep: Sequence[str] = ("loan_id",)) -> DataFrame:
    """Approximate RBF one-class boundary; higher score = farther outside.

    γ = 1 / (d · variance of all cells) as for the kernel solver's default.
    Random Fourier features z(x) = sqrt(2/D) cos(Wx + b) make the kernel
    linear.  The dual problem, the shortest mean of any share ν of the mapped
    training rows, is solved by conditional-gradient steps: each moves w
    towards the mean of the ν rows that lie lowest along w.  ρ is the
    ν-quantile of w·z over the training rows, so a share ν lies outside.
    Score = ρ − w·z(x).
    """
    stats = refs.select(F.explode(vec).alias("v")).agg(F.var_pop("v").alias("var")).collect()[0]
    gamma = 1.0 / (d * (float(stats["var"] or 1.0) or 1.0))
    rng = np.random.default_rng(seed)
    directions = rng.normal(scale=np.sqrt(2 * gamma), size=(d, n_features))
    phases = rng.uniform(0, 2 * np.pi, size=n_features)

    def mapped(rows: pd.Series) -> np.ndarray:
        return np.sqrt(2.0 / n_features) * np.cos(np.vstack(rows.to_numpy()).astype(float) @ directions + phases)

    def along(w: np.ndarray) -> F.Column:
        return F.pandas_udf(lambda rows: pd.Series(mapped(rows) @ w), "double")(F.col(vec))

    def mean_below(w: np.ndarray, cut: float) -> np.ndarray:
        """Mean of the mapped training rows that lie at most at ``cut`` along ``w``."""
        def sums(batches):
            total = np.zeros(n_features + 1)
            for batch in batches:
                if len(batch):
                    z = mapped(batch[vec])
                    z = z[z @ w <= cut]
                    total += np.append(z.sum(axis=0), len(z))
            yield pd.DataFrame({"i": np.arange(n_features + 1), "v": total})

        parts = train.mapInPandas(sums, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").toPandas()["v"].to_numpy()
        return parts[:-1] / max(parts[-1], 1.0)

    def lowest(w: np.ndarray) -> float:
        return float(train.agg(F.percentile_approx(along(w), nu, 10_000)).first()[0] or 0.0)

    train = refs.select(vec).cache()
    w = mean_below(np.zeros(n_features), 0.0)
    for step in range(iterations):
        w += 2.0 / (step + 3) * (mean_below(w, lowest(w)) - w)
    rho = lowest(w)
    train.unpersist()
    return queries.select(*keep, (F.lit(rho) - along(w)).alias("score"))
