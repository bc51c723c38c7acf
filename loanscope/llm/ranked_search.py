"""Ranked lexical search of a whole corpus for a set of items.

The search runs in reverse: an inverted index over the items' terms goes to every task,
each document's term counts stream through it, and every task keeps a bounded list of the
best documents per item.  The lists are merged at the end, so no index of the corpus is
ever built.  Scores are whole numbers and don't depend on how the rows are dealt.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.words import letter_words, slices
from loanscope.sources.sinks import stored

#: Letters of items whose index goes to the tasks at once; more items take several passes.
PASS_CHARS = 20_000_000
#: Characters of documents scored together, and places of the index read together.
SLICE_CHARS, PLACES = 500_000, 2_000_000


class ItemIndex:
    """Terms of a set of items, and for each term the items that hold it and how often."""

    def __init__(self, texts: list[str | None]):
        counts = [Counter(letter_words(text)) for text in texts]
        self.terms = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(counts)), 1)}
        postings = sorted((self.terms[term], item, times) for item, own in enumerate(counts) for term, times in own.items())
        self.item, self.times = (np.array([p[i] for p in postings], np.int64) for i in (1, 2))
        self.start = np.searchsorted([p[0] for p in postings], np.arange(len(self.terms) + 2))
        self.items = len(texts)

    def term_counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each text, and its different indexed terms: text, term and occurrences."""
        words = [letter_words(text) for text in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        known = np.fromiter(map(self.terms.get, chain.from_iterable(words), repeat(0)), np.int64, sizes.sum())
        width = len(self.terms) + 1
        pairs, times = np.unique(np.repeat(np.arange(len(texts)), sizes)[known > 0] * width + known[known > 0], return_counts=True)
        return sizes, pairs // width, pairs % width, times

    def scores(self, text: np.ndarray, term: np.ndarray, worth: np.ndarray, texts: int) -> np.ndarray:
        """Sum of ``worth`` over every item's terms, repeats included, as a table of texts by items."""
        total = np.zeros(texts * self.items, np.int64)
        found = self.start[term + 1] - self.start[term]
        ends = np.cumsum(found)
        start = 0
        while start < len(term):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PLACES, "right")))
            many = found[start:end]
            at = np.repeat(self.start[term[start:end]] - np.cumsum(many) + many, many) + np.arange(many.sum())
            np.add.at(total, np.repeat(text[start:end], many) * self.items + self.item[at], np.repeat(worth[start:end], many) * self.times[at])
            start = end
        return total.reshape(texts, self.items)


def corpus_counts(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents that hold each indexed term."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, totals = np.zeros(len(index.terms) + 1, np.int64), np.zeros(2, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in slices(texts):
                sizes, _, term, _ = index.term_counts(texts[start:end])
                held += np.bincount(term, minlength=len(held))
                totals += np.count_nonzero(sizes), sizes.sum()
        term = np.flatnonzero(held)
        yield pd.DataFrame({"term": np.concatenate([[-2, -1], term]), "n": np.concatenate([totals, held[term]])})

    counts = {r.term: r.n for r in docs.select("text").mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(t, 0) for t in range(len(index.terms) + 1)])


def best_documents(docs: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """The ``k`` best documents of every item found by each task: ``item`` (its place in the index), ``id`` and ``score``."""
    documents, length, held = corpus_counts(docs, index)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.zeros((3, 0), np.int64)  # item, score, id
        least = np.zeros(index.items, np.int64)
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["id"].to_numpy(np.int64)
            for start, end in slices(texts, SLICE_CHARS):
                sizes, text, term, times = index.term_counts(texts[start:end])
                # Whole numbers of any size, as the product outgrows 64 bits for large corpora.
                longer = np.array([25 + 75 * n * documents // max(length, 1) for n in sizes.tolist()], np.int64)
                worth = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * longer[text]))
                table = index.scores(text, term, worth, end - start)
                row, item = np.nonzero((table > 0) & (table >= least))
                best = np.concatenate([best, [item, table[row, item], ids[start:end][row]]], axis=1)
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                least[best[0][rank == k - 1]] = best[1][rank == k - 1]
                best = best[:, rank < k]
        yield pd.DataFrame({"item": best[0], "score": best[1], "id": best[2]})

    return docs.mapInPandas(run, "item long, score long, id long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
           item_text: str = "text") -> DataFrame:
    """Rank all documents for every item: the item's key, ``rank`` (from 1), the document's key and ``score``.

    Terms are runs of letters, digits and non-ASCII characters; A-Z are lower-cased.  A term
    counts more the fewer documents hold it, and less the longer the document is.  Documents
    without a term in common with an item are not ranked for it; equal scores rank by key.
    Null and empty texts have no terms.  Document keys are whole numbers, and a row with a
    null key takes no part.  Rows that repeat an item's key are searched one by one.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    items = items.select(F.col(item_key).alias("key"), F.col(item_text).alias("text"))
    passes = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARS))
    if passes > 1:
        items = stored(items.withColumn("pass", F.floor(F.rand(7) * passes)), "search_items")
    found = None
    for turn in range(passes):
        rows = (items.where(F.col("pass") == turn) if passes > 1 else items).select("key", "text").collect()
        keys = items.sparkSession.createDataFrame([(i, r.key) for i, r in enumerate(rows)], f"item long, key {items.schema['key'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "id")
        best = best_documents(docs, ItemIndex([r.text for r in rows]), k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best = stored(best.join(F.broadcast(keys), "item").select(F.col("key").alias(item_key), "rank", F.col("id").alias(key), "score"), "ranked")
        found = best if found is None else found.unionByName(best)
    return found
