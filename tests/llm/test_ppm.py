"""Text probabilities against plain counting and a plain byte model."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanscope.llm import ppm

SCHEMA = "doc_id long, text string, score string, n_words int"


def plain_model(texts):
    """Counts of every byte after every context of up to four bytes."""
    seen = defaultdict(Counter)
    for t in texts:
        data = bytes([ppm.BEFORE] * ppm.ORDER) + t.lower().encode() + bytes([ppm.CLOSE])
        for i in range(ppm.ORDER, len(data)):
            for k in range(ppm.ORDER + 1):
                seen[data[i - k:i]][data[i]] += 1

    def chance(context, byte):
        excluded, p = set(), 1.0
        for k in range(ppm.ORDER, -1, -1):
            counts = {b: n for b, n in seen.get(context[ppm.ORDER - k:], {}).items() if b not in excluded}
            if counts:
                whole = sum(counts.values()) + len(counts)
                if byte in counts:
                    return p * counts[byte] / whole
                p *= len(counts) / whole
                excluded |= counts.keys()
        return p / (ppm.SYMBOLS - len(excluded))

    return chance


@pytest.mark.parametrize("frequent_words, frequent_sequences", [(1 << 17, 1 << 20), (3, 20)])
def test_scores_equal_plain_counting(spark, monkeypatch, frequent_words, frequent_sequences):
    monkeypatch.setattr(ppm, "FREQUENT_WORDS", frequent_words)
    monkeypatch.setattr(ppm, "FREQUENT_SEQUENCES", frequent_sequences)
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choices("abcé", k=rng.randint(1, 3))) for _ in range(rng.randint(0, 30)))
    texts = [text() for _ in range(60)] + [None, "", "\n ", "zebra ab ab", "AB ab"]
    learned = [t or "" for i, t in enumerate(texts) if i % 3]
    chance = plain_model(learned)
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    counts = Counter(w for t in learned for w in split(t))
    n, v = sum(counts.values()), len(counts)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in ppm.score(df, F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words, data = split(t), bytes([ppm.BEFORE] * ppm.ORDER) + (t or "").lower().encode() + bytes([ppm.CLOSE])
        assert (got[i].n_words, got[i].n_known, got[i].train_words) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert got[i].word_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert got[i].score == pytest.approx(sum(math.log10(chance(data[j - ppm.ORDER:j], data[j])) for j in range(ppm.ORDER, len(data))))


def test_nothing_to_learn_from_and_no_rows(spark):
    df = spark.createDataFrame([(1, "ab", "x", 1)], SCHEMA)
    row = ppm.score(df, F.lit(False)).first()
    assert (row.n_known, row.train_words) == (0, 0) and row.score == pytest.approx(-3 * math.log10(ppm.SYMBOLS))
    assert ppm.score(df.limit(0), F.lit(True)).count() == 0
