"""Detectors checked against NumPy on the loan tables, and by planted outliers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loanscope.operators.detectors import mahalanobis_scores, one_class_scores
from loanscope.plans import jobs
from loanscope.plans.loan_data import RISK_COLUMNS

from .frames import duck


@pytest.fixture(scope="module")
def scaled(spark, sf001):
    """Robust-scaled risk vectors with split and target, as NumPy arrays."""
    pdf = jobs.robust_scale(spark, sf001).toPandas()
    labels = duck(sf001).sql("SELECT DISTINCT loan_id, split, target FROM loan_origination").df()
    pdf = pdf.merge(labels, on="loan_id")
    return pdf


def _reference(pdf):
    r = pdf[(pdf["split"] == "train") & (pdf["target"] == 0)]
    return r[RISK_COLUMNS].to_numpy(float)


def test_pca_variance_profile_matches_numpy(spark, sf001, scaled):
    x = _reference(scaled)
    vals = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False, ddof=1)))[::-1]
    got = jobs.pca_variance_profile(spark, sf001).orderBy("component").toPandas()
    np.testing.assert_allclose(got["explained_variance"], vals, rtol=1e-8)
    share = vals / vals.sum()
    np.testing.assert_allclose(got["cumulative_share"], np.cumsum(share), rtol=1e-8)
    m = int(np.argmax(np.cumsum(share) > 0.95)) + 1
    assert got["kept"].tolist() == [i < m for i in range(6)]


def test_pca_reconstruction_matches_numpy(spark, sf001, scaled):
    x = _reference(scaled)
    mu = x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False, ddof=1))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    q = scaled[scaled["split"].isin(["valid", "test"])]
    c = q[RISK_COLUMNS].to_numpy(float) - mu
    want = ((c ** 2).sum(axis=1) - ((c @ top) ** 2).sum(axis=1)) / 6
    got = jobs.pca_reconstruction_score(spark, sf001).toPandas().set_index("loan_id").loc[q["loan_id"], "score"]
    np.testing.assert_allclose(got.to_numpy(), want, rtol=1e-7, atol=1e-9)


def test_pca_lof_matches_numpy(spark, sf001, scaled):
    x = _reference(scaled)
    ids = scaled[(scaled["split"] == "train") & (scaled["target"] == 0)]["loan_id"].to_numpy()
    mu = x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False, ddof=1))
    order = np.argsort(vals)[::-1]
    share = np.cumsum(vals[order] / vals.sum())
    comps = vecs[:, order[: int(np.argmax(share > 0.95)) + 1]]
    rp = (x - mu) @ comps
    q = scaled[scaled["split"].isin(["valid", "test"])]
    qp = (q[RISK_COLUMNS].to_numpy(float) - mu) @ comps
    k = 50

    def knn(a, b, same):
        d = np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))
        if same:
            np.fill_diagonal(d, np.inf)
        idx = np.array([np.lexsort((ids, row))[:k] for row in d])
        return idx, np.take_along_axis(d, idx, axis=1)

    ridx, rd = knn(rp, rp, True)
    kd = rd[:, -1]
    lrd_r = 1 / (np.maximum(rd, kd[ridx]).mean(axis=1) + 1e-10)
    qidx, qd = knn(qp, rp, False)
    lrd_q = 1 / (np.maximum(qd, kd[qidx]).mean(axis=1) + 1e-10)
    want = lrd_r[qidx].mean(axis=1) / lrd_q - 1.5
    got = jobs.pca_lof_score(spark, sf001).toPandas().set_index("loan_id").loc[q["loan_id"], "lof_score"]
    np.testing.assert_allclose(got.to_numpy(), want, rtol=1e-6)


def _planted(spark, seed=0, n=600, d=4, outliers=5):
    rng = np.random.default_rng(seed)
    normal = rng.normal(size=(n, d))
    far = rng.normal(size=(outliers, d)) + 8.0
    rows = [(i, [float(v) for v in x]) for i, x in enumerate(normal)]
    refs = spark.createDataFrame(rows, "loan_id long, vec array<double>")
    qrows = rows[:100] + [(10_000 + i, [float(v) for v in x]) for i, x in enumerate(far)]
    return refs, spark.createDataFrame(qrows, "loan_id long, vec array<double>"), {10_000 + i for i in range(outliers)}


def _top(pdf, n):
    return set(pdf.sort_values("score", ascending=False)["loan_id"].head(n))


def test_mahalanobis_ranks_planted_outliers_first(spark):
    refs, q, planted = _planted(spark)
    got = mahalanobis_scores(refs, q, 4).toPandas()
    assert _top(got, len(planted)) == planted


def test_one_class_ranks_planted_outliers_first(spark):
    refs, q, planted = _planted(spark)
    got = one_class_scores(refs, q, 4, iterations=30).toPandas()
    assert _top(got, len(planted)) == planted


def test_approx_quartiles_within_rank_error(spark, sf001):
    got = jobs.approx_train_quartiles(spark, sf001).toPandas().set_index("Feature")
    con = duck(sf001)
    for c in RISK_COLUMNS:
        code = {"CreditScore": 9999, "OriginalDTI": 999, "OriginalLTV": 999}.get(c)
        where = f"AND {c} <> {code}" if code else ""
        vals = np.sort(con.sql(
            f"SELECT {c} FROM (SELECT DISTINCT * FROM loan_origination) WHERE split = 'train' AND {c} IS NOT NULL "
            f"AND lower(CAST({c} AS VARCHAR)) <> 'nan' {where}").df()[c].to_numpy(float))
        n = len(vals)
        assert got.loc[c, "n"] == n
        for q, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            lo = vals[max(0, math.floor((q - 0.001) * (n - 1)))]
            hi = vals[min(n - 1, math.ceil((q + 0.001) * (n - 1)))]
            assert lo <= got.loc[c, col] <= hi, (c, q)


def test_one_class_boundary_leaves_its_share_outside(spark):
    refs, _, _ = _planted(spark, n=2000)
    outside = (one_class_scores(refs, refs, 4, nu=0.05).toPandas()["score"] > 0).mean()
    assert 0.03 <= outside <= 0.07


def test_robust_distance_resists_a_cluster_in_training(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(size=(800, 3)), rng.normal(size=(200, 3)) * 0.1 + 9])
    refs = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)], "loan_id long, vec array<double>")
    got = mahalanobis_scores(refs, refs, 3).toPandas().sort_values("loan_id")["score"].to_numpy()
    assert got[800:].min() > np.quantile(got[:800], 0.99)
