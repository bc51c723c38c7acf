"""Near-duplicate groups against all pairs of full shingle sets, and connected groups against a plain search."""

import os
import random
import re
import subprocess
import sys
import tempfile

import pytest
from pyspark import cloudpickle

from loanscope.llm import groups, minhash

SCHEMA = "doc_id long, text string, component_id string, _low int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(nodes, linked):
    group = {n: n for n in nodes}
    for a, b in linked:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {n: new if g == old else g for n, g in group.items()}
    return group


@pytest.mark.parametrize("block", [512, 16])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdeÉ.", k=5))
    texts = [None, "", " \n", "one", "One", "a b c", "a b c d e", "A b\tc d e ", "a b c d e f"]
    for copies in (60, 5, 5, 2, 2, 2):
        base = [word() for _ in range(rng.choice([80, 200]))]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                own[rng.randrange(len(own))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(own))
    texts += [" ".join(word() for _ in range(100)) for _ in range(30)] + [texts[20]] * 40
    ids = list(range(5, 5 + len(texts)))
    rng.shuffle(ids)
    sets = dict(zip(ids, map(shingles, texts)))
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = plain_groups(ids, linked)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], SCHEMA)
    got = {r.doc_id: r for r in minhash.near_duplicates(df).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_connected_groups_of_chains_stars_and_copies(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (200, 201), (201, 200)]
    links += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    rng.shuffle(links)
    expected = plain_groups({n for a, b in links for n in (a, b) if a != b}, [x for x in links if x[0] != x[1]])
    got = groups.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(expected) and {r.node: r.group for r in got} == expected


def test_task_functions_need_no_installed_package():
    # A function that is pickled by name would ask the workers for the package.
    code = "import pickle, sys; f = pickle.loads(sys.stdin.buffer.read()); assert 'loanscope' not in sys.modules; assert len(f(4)[0]) == 24"
    pickled = cloudpickle.dumps(lambda bands: minhash.hash_functions(bands))
    subprocess.run([sys.executable, "-c", code], input=pickled, check=True, cwd=tempfile.gettempdir(), env={**os.environ, "PYTHONPATH": ""})
