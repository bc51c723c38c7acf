"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt to shards, and each shard gets one tree.  The largest inner product
becomes the smallest Euclidean distance once every vector carries an extra coordinate
that lifts all of them to the same length, so the triangle inequality holds.  A query
visits leaves from the nearest bound on; it stops when the bound, multiplied by
``relax``, exceeds its k-th distance.  ``relax`` 1 is exact, more visits fewer leaves.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, LEAF_ROWS, QUERY_ROWS = 16_384, 512, 2048
#: Slack for rounding when a bound is compared with a distance.
ROUNDING = 1e-9


def build_tree(ids: np.ndarray, vectors: np.ndarray, longest: float) -> dict[str, np.ndarray]:
    """A shard's tree: vantage points, and per leaf its rows and its distance range to each vantage point above it."""
    lift = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
    lifted = np.column_stack([vectors, lift])
    points, leaves = [], []

    def split(rows: np.ndarray, above: list[tuple[int, np.ndarray]]) -> None:
        if len(rows) <= LEAF_ROWS:
            leaves.append((np.sort(rows), above))
            return
        points.append(lifted[rows[len(rows) // 2]])
        distance = np.sqrt(((lifted[rows] - points[-1]) ** 2).sum(axis=1))
        node, order = len(points) - 1, np.argsort(distance, kind="stable")
        for half in np.array_split(order, 2):
            inherited = [(p, d[half]) for p, d in above]
            split(rows[half], [*inherited, (node, distance[half])])

    split(np.argsort(ids, kind="stable"), [])
    low, high = np.zeros((len(leaves), len(points))), np.full((len(leaves), len(points)), np.inf)
    for leaf, (_, above) in enumerate(leaves):
        for p, d in above:
            low[leaf, p], high[leaf, p] = d.min(), d.max()
    order = np.concatenate([np.array(sorted(rows, key=ids.__getitem__)) for rows, _ in leaves])
    return {"ids": ids[order], "vectors": vectors[order], "ends": np.cumsum([len(rows) for rows, _ in leaves]),
            "points": np.array(points).reshape(len(points), lifted.shape[1]), "low": low, "high": high, "longest": np.array(longest)}


def search_tree(tree: dict[str, np.ndarray], ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of each query's best k (id -1: none) and the number of pairs compared."""
    n, ends = len(queries), tree["ends"]
    starts = np.concatenate([[0], ends[:-1]])
    lengths = (queries ** 2).sum(axis=1)
    bounds = np.zeros((n, len(ends)))
    for p, point in enumerate(tree["points"]):
        distance = np.sqrt(np.maximum(((queries - point[:-1]) ** 2).sum(axis=1) + point[-1] ** 2, 0))[:, None]
        np.maximum(bounds, np.maximum(tree["low"][:, p] - distance, distance - tree["high"][:, p]), out=bounds)
    order = np.argsort(bounds, axis=1, kind="stable")
    best_ids, best = np.full((n, k), -1), np.full((n, k), -np.inf)
    active, compared = np.arange(n), 0
    for step in range(len(ends)):
        leaf = order[active, step]
        farthest = np.sqrt(np.maximum(lengths[active] + tree["longest"] - 2 * best[active, -1], 0))
        near = bounds[active, leaf] * relax <= farthest * (1 + ROUNDING) + ROUNDING
        active, leaf = active[near], leaf[near]
        if not len(active):
            break
        by_leaf = np.argsort(leaf, kind="stable")
        for group in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            rows, here = active[group], slice(starts[leaf[group[0]]], ends[leaf[group[0]]])
            compared += len(rows) * (here.stop - here.start)
            # A matrix product screens; what may enter is measured pair by pair, so that copies of a vector tie exactly.
            screen = queries[rows] @ tree["vectors"][here].T
            q, v = np.nonzero(screen >= (best[rows, -1] - ROUNDING * lengths.max() ** 0.5 * tree["longest"] ** 0.5)[:, None])
            q, v = rows[q], v + here.start
            other = tree["ids"][v] != ids[q]
            q, v = q[other], v[other]
            scores = (queries[q] * tree["vectors"][v]).sum(axis=1)
            entering = np.unique(q)
            owner = np.concatenate([np.repeat(entering, k), q])
            all_scores, all_ids = np.concatenate([best[entering].ravel(), scores]), np.concatenate([best_ids[entering].ravel(), tree["ids"][v]])
            top = np.lexsort((all_ids, -all_scores, owner))
            first = np.searchsorted(owner[top], entering)
            top = top[first[:, None] + np.arange(k)]
            best[entering], best_ids[entering] = all_scores[top], all_ids[top]
    best_ids[best == -np.inf] = -1
    return best_ids, best, compared


def nearest(df: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, the query's own key left out.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's key and ``score`` (in double
    precision); equal scores rank by key.  Vectors that are null, empty or zero, or hold a
    null or non-finite component, take no part; vectors of different lengths are never
    compared.  Fewer candidates than ``k`` are all returned.
    """
    def usable(rows: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        rows = rows.select(F.col(key).cast("long").alias("_id"), values.alias("_vector")).where("_id is not null and size(_vector) > 0")
        finite = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("_vector", lambda x: x != 0)).withColumn("_size", F.size("_vector"))

    rows, asked = usable(df), usable(queries)
    square = F.aggregate("_vector", F.lit(0.0), lambda total, x: total + x * x)
    n, longest = rows.agg(F.count("*"), F.max(square)).first()
    n_asked = asked.count()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-n_asked // QUERY_ROWS) or 1
    deal = lambda many: F.pmod(F.xxhash64("_id"), F.lit(many)).cast("int")

    def build(batch: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(batch["_id"].to_numpy(), np.stack(batch["_vector"].to_numpy()).astype(float), longest * (1 + ROUNDING))
        return pd.DataFrame({"_size": batch["_size"].iloc[:1], "_shard": batch["_shard"].iloc[:1], "_tree": [pickle.dumps(tree)]})

    def search(block: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "found_id", "score"]
        if block.empty or trees.empty:
            return pd.DataFrame(columns=columns)
        ids = block["_id"].to_numpy()
        found, scores, _ = search_tree(pickle.loads(trees["_tree"].iloc[0]), ids, np.stack(block["_vector"].to_numpy()).astype(float), k, relax)
        out = pd.DataFrame({"query_id": np.repeat(ids, k), "found_id": found.ravel(), "score": scores.ravel()})
        return out[out["found_id"] != -1]

    every = lambda many, name: F.explode(F.sequence(F.lit(0), F.lit(many - 1))).alias(name)
    trees = rows.withColumn("_shard", deal(shards)).groupBy("_size", "_shard").applyInPandas(build, "_size int, _shard int, _tree binary")
    trees = trees.select("*", every(blocks, "_block")).groupBy("_size", "_shard", "_block")
    asked = asked.withColumn("_block", deal(blocks)).select("*", every(shards, "_shard")).groupBy("_size", "_shard", "_block")
    found = asked.cogroup(trees).applyInPandas(search, "query_id long, found_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("found_id").alias(key), "score")
