"""The vantage-point search against a scan of all pairs."""

import numpy as np
import pytest

from loanscope.llm import vantage_search

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


@pytest.mark.parametrize("shard_rows", [10_000, 60])
def test_exact_search_with_copies_and_odd_vectors(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vantage_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vantage_search, "LEAF_ROWS", 16)
    monkeypatch.setattr(vantage_search, "QUERY_ROWS", 20)
    vectors = np.random.default_rng(2).normal(size=(300, 6)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [(i, [float(x) for x in v], "x", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 6, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6]
    df = spark.createDataFrame(rows + [(1000 + i, v, "x", 1) for i, v in enumerate(odd)] + [(2000, [1.0, 2.0], "x", 1)], SCHEMA)
    got = {}
    for r in vantage_search.nearest(df, df.where("vec_id % 5 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 300, 5))
    wide = vectors.astype(float)
    for query, found in got.items():
        scores = (wide * wide[query]).sum(axis=1)
        expected = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
        assert [i for i, _ in found] == expected
        assert np.allclose([s for _, s in found], scores[expected])


def test_recall_when_relaxed_and_few_rows(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 8)) * 4
    ids, vectors = np.arange(4000), np.repeat(centres, 200, axis=0) + rng.normal(size=(4000, 8)) * 0.3
    longest = (vectors ** 2).sum(axis=1).max()
    tree = vantage_search.build_tree(ids, vectors, longest)
    true, _, _ = vantage_search.search_tree(tree, ids[::40], vectors[::40], 10, 1.0)
    found, _, _ = vantage_search.search_tree(tree, ids[::40], vectors[::40], 10, 1.5)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(true, found)]) >= 0.9
    df = spark.createDataFrame([(0, [1.0], "", 1), (1, [2.0], "", 1)], SCHEMA)
    assert [tuple(r) for r in vantage_search.nearest(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 2.0)]
    assert vantage_search.nearest(df.limit(0), df.limit(0)).count() == 0
