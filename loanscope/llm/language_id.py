"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language and hash bucket on Spark.  Only the matrix of
log-probabilities (buckets x languages) reaches the driver and goes to every task, which
scores its texts in NumPy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.words import slices

UNDETERMINED = "und"
GRAM = 3
BUCKETS = 1 << 15
#: Labelled documents per language that a model learns from at most.
TRAINING_ROWS = 20_000
_WORD_CHARACTERS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    languages: list[str]
    priors: np.ndarray
    #: One row of bucket log-probabilities per language.
    weights: np.ndarray


def has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for m in _WORD_CHARACTERS.finditer(text) for c in m[0])


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of the texts, and where each text's n-grams begin.

    Texts are lower-cased and framed by spaces, so each has at least one n-gram.
    """
    framed = [f" {t.lower()} ".ljust(GRAM) for t in texts]
    chars = np.frombuffer("".join(framed).encode("utf-32-le", "replace"), np.uint32)
    codes = np.zeros(len(chars) - GRAM + 1, np.uint32)
    for k in range(GRAM):
        codes = (codes ^ chars[k:len(codes) + k]) * np.uint32(0x9E3779B1)
        codes ^= codes >> np.uint32(15)
    ends = np.cumsum([len(t) for t in framed])
    inside = np.ones(len(codes), bool)
    for k in range(1, GRAM):  # n-grams that would run into the next text
        inside[ends[:-1] - k] = False
    starts = np.concatenate([[0], ends[:-1]]) - np.arange(len(texts)) * (GRAM - 1)
    return (codes[inside] % np.uint32(BUCKETS)).astype(np.int32), starts


def fit(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", most_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from labelled rows, up to about ``most_rows`` per language, chosen by a hash of the key."""
    rows = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(lang).alias("_lang")).where("_lang is not null and _text is not null")
    sizes = {r["_lang"]: r["count"] for r in rows.groupBy("_lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS)))
    share: Column = F.lit(1.0)
    for name, n in sizes.items():
        if n > most_rows:
            share = F.when(F.col("_lang") == name, most_rows / n).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("_lang")["_text"]:
                total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                texts = texts.tolist()
                for start, end in slices(texts):
                    total += np.bincount(gram_buckets(texts[start:end])[0], minlength=BUCKETS)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bucket": at, "n": total[at]})

    counted = chosen.select("_lang", "_text").mapInPandas(count, "lang string, bucket int, n long")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.ones((len(languages), BUCKETS))
    counts[np.searchsorted(languages, sums["lang"]), sums["bucket"]] += sums["n"]
    priors = np.array([sizes[name] for name in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), np.log(counts / counts.sum(axis=1, keepdims=True)))


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``_language`` (struct of ``lang`` and ``score``, the posterior of that language) to every row.

    Whole texts are scored.  Null texts and texts without a letter are ``und`` with score
    0, as is everything when nothing could be learned.
    """
    shared = df.sparkSession.sparkContext.broadcast((model.languages, model.priors, model.weights))

    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        languages, priors, weights = shared.value
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        at = np.flatnonzero([bool(languages) and has_letter(t) for t in texts])
        spoken = texts.iloc[at].tolist()
        for start, end in slices(spoken):
            buckets, starts = gram_buckets(spoken[start:end])
            logs = np.stack([np.add.reduceat(w[buckets], starts) for w in weights]) + priors[:, None]
            best = logs.argmax(axis=0)
            names[at[start:end]] = np.array(languages, object)[best]
            scores[at[start:end]] = 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)
        return pd.DataFrame({"lang": names, "score": scores})

    return df.withColumn("_language", classify(F.col(text)))
