"""Quality counts, whitening and ranked search against plain versions of the same rules."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from loanscope.llm import line_frequency, ranked_search, whitening

DOCS = "doc_id long, text string, source string, words int, item long"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    inside = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_those_of_plain_python(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "#c", "É&", "日本", "d|d", "longer"])
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a a", "\x0bx\x0c y\r\n\n x", "a\xa0b c", "\n".join(["same line"] * 5)]
    texts += ["".join(word() + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.choice([5, 60, 400]))) for _ in range(30)]
    texts.append(" ".join(str(i) for i in range(30_000)) + " 5 6 7")
    df = spark.createDataFrame([(i, t, "s", 1, 1) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: tuple(r)[1:6] for r in line_frequency.judge(df).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_documents_of_boilerplate_are_rejected(spark):
    # Made up for the test.
    rng = random.Random(6)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu = own(60)
    rows = [(i, f"{menu}\n{own(200 if i else 5)}", "site", 1, 1) for i in range(line_frequency.MOST_TEXTS + 1)]
    rows += [(100 + i, f"{menu}\n{own(5)}", f"other{i}", 1, 1) for i in range(20)]
    rows += [(200 + i, "copied " + " ".join(str(n) + "x" for n in range(70)), "site", 1, 1) for i in range(40)]
    got = {r.doc_id: r for r in line_frequency.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i, r in got.items() if not r.kept] == [0]
    assert menu not in got[3].cleaned and got[3].cleaned in rows[3][1] and got[105].cleaned == rows[line_frequency.MOST_TEXTS + 6][1]


def test_whitened_coordinates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 40)) * np.linspace(2, 1, 40)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[5].tolist()) for i in range(50)]
    odd = [(2000, None), (2001, [None] * 40), (2002, [float("nan")] * 40), (2003, [float("inf")] * 40), (2004, [1.0]), (2005, [])]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).toPandas()
    x = np.floor(vectors * 256).astype(np.int64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    white = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert len(table) == 950 and np.array_equal(table.loc[1000], table.loc[5])
    own = table.loc[:899].to_numpy()
    assert np.allclose(own * np.sign(own[0]), white * np.sign(white[0]), atol=1e-9)
    assert np.allclose(got.drop_duplicates("component").sort_values("component")["explained"], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-10)
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {900}
    assert got.set_index("vec_id").loc[7, "deviation"].iloc[0] == ((900 * x[7] - x.sum(axis=0)) ** 2).sum()


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]])
def test_nothing_to_whiten(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert whitening.whiten(df).count() == 0


def plain_ranks(docs, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(terms(t)) for i, t in docs}
    n, length = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 25 + 75 * c.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("places, passes", [(2_000_000, 20_000_000), (3, 400)])
def test_ranks_equal_those_of_a_plain_search(spark, monkeypatch, places, passes):
    monkeypatch.setattr(ranked_search, "PLACES", places)
    monkeypatch.setattr(ranked_search, "PASS_CHARS", passes)
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["The", "the", "of", "Élan", "x9", "a-b", "日本", "w" + str(rng.randrange(60))]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(80)] + [(90, None), (91, ""), (92, "...")]
    docs += [(100 + i, docs[3][1]) for i in range(15)]
    items = [(i, text(rng.choice([1, 6, 30]))) for i in range(12)] + [(50, None), (51, "unheard of-"), (52, "zzz")]
    df = spark.createDataFrame([(i, t, "s", 1, 1) for i, t in docs], DOCS)
    got = ranked_search.search(df, spark.createDataFrame(items, "item_id long, text string")).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, got)) == plain_ranks(docs, items, 10)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
