"""Verbatim passages of a test set inside training documents, by suffix arrays.

Every task builds word suffix arrays over shards of its documents and binary-searches
every suffix of the test items in them.  A suffix is compared by its first ``window``
words, so a search yields all places of that passage; neighbouring places join to the
longest verbatim stretches.  Words that no item uses end a run, and only suffixes with
enough known words ahead enter the array: the others cannot match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.words import letter_words, slices
from loanscope.sources.sinks import stored

WINDOW = 10
#: Item words sent to the tasks at once; a larger test set is searched in several passes.
PASS_WORDS = 2_000_000


def passes(items: DataFrame, most: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items with their words, in portions of about ``most`` words."""
    portion, held = [], 0
    for item, text in items.toLocalIterator():
        if words := letter_words(text):
            portion.append((item, words))
            held += len(words)
        if held >= most:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion


class TestSuffixes:
    """Different windows of the items as fixed-width search keys, and the items of each."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        owners: dict[tuple[int, ...], dict[object, None]] = {}
        for item, words in items:
            ids = [number(w) for w in words]
            for i in range(max(1, len(ids) - window + 1)):
                owners.setdefault(tuple(ids[i:i + window]), {})[item] = None
        self.window = window
        self.items = [list(o) for o in owners.values()]
        self.lengths = np.array([len(w) for w in owners])
        first = np.zeros((len(owners), window), ">u4")
        for row, ids in zip(first, owners):
            row[:len(ids)] = ids
        last = first.copy()
        last[np.arange(len(owners)), self.lengths - 1] += 1
        self.first, self.last = as_keys(first), as_keys(last)

    def places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which windows occur in a shard (0: unknown word or end of a text), and the windows."""
        ends = np.flatnonzero(np.append(ids, 0) == 0)
        at = np.flatnonzero(ids)
        at = at[ends[np.searchsorted(ends, at)] - at >= self.lengths.min()]
        padded = np.append(ids, np.zeros(self.window, ids.dtype)).astype(">u4")
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.window)[at]
        suffixes[np.logical_or.accumulate(suffixes == 0, axis=1)] = 0
        keys = as_keys(suffixes)
        order = np.argsort(keys, kind="stable")
        keys, array = keys[order], at[order]
        low, high = np.searchsorted(keys, self.first), np.searchsorted(keys, self.last)
        found = high - low
        within = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        return array[np.repeat(low, found) + within], np.repeat(np.arange(len(found)), found)


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort in the same order."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}")[:, 0]


def search(texts: list[str | None], tests: TestSuffixes) -> Iterator[tuple[int, list[tuple[int, int]], list[object]]]:
    """Number of words, verbatim stretches (start, length) and items of each text."""
    words = [letter_words(t) for t in texts]
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ids = np.fromiter(map(tests.vocabulary.get, chain.from_iterable((*w, b"") for w in words), repeat(0)), np.int64, starts[-1])
    at, windows = tests.places(ids)
    covered = np.zeros(len(ids) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + tests.lengths[windows], -1)
    edges = np.diff((np.cumsum(covered) > 0).astype(np.int8), prepend=0)
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(starts, at, "right") - 1
    pairs = np.unique(owner * len(tests.items) + windows)
    stretch_of, window_of = np.searchsorted(starts, begin, "right") - 1, pairs // len(tests.items)
    for i, w in enumerate(words):
        a, b = np.searchsorted(stretch_of, [i, i + 1])
        c, d = np.searchsorted(window_of, [i, i + 1])
        found = dict.fromkeys(chain.from_iterable(tests.items[k] for k in pairs[c:d] % len(tests.items)))
        yield len(w), [(int(s) - starts[i], int(e - s)) for s, e in zip(begin[a:b], end[a:b])], list(found)


def find_passages(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Find every occurrence of ``window`` consecutive item words in whole texts.

    An item with fewer words is one window.  Returns one row per input row: the key,
    ``n_words``, ``stretches`` (array of start and length in words), ``n_hit`` (words
    inside them) and ``items`` (keys of the items found).  Null and empty texts and items
    have no words; without items nothing is hit.  A test set above ``PASS_WORDS`` words is
    searched in several passes whose results are joined per row.
    """
    source = df.select(F.col(key), F.col(text).alias("_text"))
    several = (items.agg(F.sum(F.length(item_text))).first()[0] or 0) >= PASS_WORDS
    if several:  # a row's own id joins its results; rows may repeat a key
        source = stored(source.withColumn("_row", F.monotonically_increasing_id()), "passage_texts")
    else:
        source = source.withColumn("_row", F.lit(0).cast("long"))
    items = items.select(F.col(item_key).alias("_item"), F.col(item_text).alias("_text"))
    kinds = source.schema[0].dataType.simpleString(), items.schema[0].dataType.simpleString()

    def searched(portion: list[tuple[object, list[bytes]]]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tests = TestSuffixes(portion, window) if portion else None
            for batch in batches:
                keys, texts = batch.iloc[:, 0].to_numpy(), batch.iloc[:, 1].tolist()
                for start, end in slices(texts):
                    rows = search(texts[start:end], tests) if tests else ((len(letter_words(t)), [], []) for t in texts[start:end])
                    out = pd.DataFrame(rows, columns=["n_words", "stretches", "items"])
                    out["stretches"] = [[{"start": s, "length": n} for s, n in x] for x in out["stretches"]]
                    out.insert(0, key, keys[start:end])
                    out.insert(0, "_row", batch["_row"].to_numpy()[start:end])
                    yield out

        return source.mapInPandas(run, f"_row long, `{key}` {kinds[0]}, n_words long, stretches array<struct<start: long, length: long>>, items array<{kinds[1]}>")

    portions = [searched(p) for p in passes(items, PASS_WORDS)] or [searched([])]
    found = portions[0]
    if len(portions) > 1:
        for more in portions[1:]:
            found = found.unionByName(more)
        found = found.groupBy("_row", key, "n_words").agg(F.flatten(F.collect_list("stretches")).alias("stretches"),
                                                  F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("stretches", lambda s: F.sequence(s.start, s.start + s.length - 1)))))
    simple = F.aggregate("stretches", F.lit(0).cast("long"), lambda n, s: n + s.length)
    return found.select(key, "n_words", "stretches", (hit.cast("long") if len(portions) > 1 else simple).alias("n_hit"), "items")
