"""Whitening of vectors by their leading principal components.

The components come from Chebyshev-filtered subspace iteration.  One pass multiplies the
covariance with a narrow block of directions: every task centres its rows and returns a
matrix of dimensions by directions, whatever the number of rows.  A polynomial recurrence
over such passes damps the unwanted part of the spectrum, then the block is made orthogonal
and turned to the best directions within it, until the residuals certify the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.sources.sinks import stored

#: Directions iterated beyond the wanted ones, degree of the filter, and most rounds.
GUARD, DEGREE, ROUNDS = 28, 8, 40
#: Residual, relative to the largest eigenvalue, that certifies a component.
CERTIFIED = 1e-14
#: Steps into which one unit of a component is cut before the statistics.
STEPS = 256


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is complete and finite, with ``x``, its components in whole steps.

    Vectors of another length than the longest are dropped as well.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    rows = df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    return rows.where(F.size(vector) == longest).withColumn("x", F.transform(values, lambda v: F.floor(v * STEPS)))


def matrix(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["x"].to_numpy()).astype(np.int64)


def summed(rows: DataFrame, part, shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """Sum over all rows of the array that ``part`` makes of a batch of vectors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(matrix(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    out = np.zeros(shape, np.int64 if kind == "long" else float)
    for r in rows.select("x").mapInPandas(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect():
        out.flat[r["at"]] = r["value"]
    return out


@dataclass
class Whitening:
    n: int
    sums: np.ndarray
    values: np.ndarray
    #: One column per component.
    directions: np.ndarray
    trace: float
    #: Largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float


def fit(rows: DataFrame, k: int) -> Whitening:
    """Leading components of the different vectors ``x``: at most ``k``, fewer if the rest has no variance."""
    rows = stored(rows.select("x").distinct(), "different_vectors")
    first = rows.first()
    d = len(first["x"]) if first else 0
    counts = summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), (d + 1,), "long")
    n, sums = int(counts[-1]), counts[:-1]
    if n < 2:
        return Whitening(n, sums, np.zeros(0), np.zeros((d, 0)), 0.0, 0.0)
    mean = sums / n

    def times(block: np.ndarray) -> np.ndarray:
        """The covariance times a block of directions."""
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return summed(rows, part, block.shape) / n

    trace = float(summed(rows, lambda x: ((x - mean) ** 2).sum(axis=0), (d,)).sum() / n)
    block = np.linalg.qr(np.random.default_rng(3).normal(size=(d, min(d, k + GUARD))))[0]
    least = np.inf
    for _ in range(ROUNDS):
        moved = times(block)
        values, turn = np.linalg.eigh((block.T @ moved + moved.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, moved = block @ turn, moved @ turn
        residual = np.linalg.norm(moved - block * values, axis=0)[:k].max() / max(values[0], 1e-300)
        # Rounding sets a floor; the best directions are kept when the residual stops falling.
        if residual < least:
            best, stale = (values[:k], block[:, :k]), 0
        else:
            stale += 1
        least = min(least, residual)
        if least <= CERTIFIED or stale or block.shape[1] == d:
            break
        # The filter is small between 0 and the least value of the block, and grows fast above it.
        half = max(values[-1], 1e-12 * values[0]) / 2
        scale = half / (values[0] - half)
        start, before, now = scale, block, (moved - half * block) * (scale / half)
        for _ in range(DEGREE - 1):
            after = 1 / (2 / start - scale)
            before, now = now, 2 * after / half * (times(now) - half * now) - scale * after * before
            scale = after
        block = np.linalg.qr(now)[0]
    values, directions = best
    kept = values > 1e-12 * trace
    values, directions = values[kept], directions[:, kept]

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ directions / np.sqrt(values)
        return white.T @ white

    error = np.abs(summed(rows, spread, (len(values),) * 2) / n - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, values, directions, trace, float(error))


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 4) -> DataFrame:
    """Coordinates of every complete vector along its corpus's ``k`` leading components, each with variance 1.

    Returns one row per input row and component: the key, ``component`` (from 1, by falling
    variance), ``n`` (different vectors the fit rests on), ``deviation`` (squared distance from
    the mean, times n squared; null if it outgrows 64 bits), ``whitened``, ``explained`` (share
    of the variance) and ``identity_error``.  Vectors that are null, empty or hold a null or
    non-finite component are dropped.  Repeated vectors count once in the fit.  Without two
    different vectors there is no component and the result is empty.
    """
    rows = whole_vectors(df, vector).select(F.col(key).alias("key"), "x")
    model = fit(rows, k)
    mean, axes = model.sums / max(model.n, 1), model.directions / np.sqrt(model.values)
    explained = model.values / model.trace if model.trace else model.values

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = len(model.values)
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = matrix(batch)
            white = (x - mean) @ axes
            far = model.n * x - model.sums
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            deviation = pd.array(np.where(fits, (far ** 2).sum(axis=1), 0), "Int64")
            deviation[~fits] = None
            yield pd.DataFrame({
                "key": batch["key"].repeat(count).to_numpy(), "component": np.tile(np.arange(1, count + 1), len(x)), "n": model.n,
                "deviation": deviation.repeat(count), "whitened": white.ravel(), "explained": np.tile(explained, len(x)), "identity_error": model.identity_error})

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInPandas(run, f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    return found.withColumnRenamed("key", key)
