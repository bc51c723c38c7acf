"""Licence scan by a positional index of rare words.

Each notice template is indexed by its rarest words (by document frequency in the corpus)
and their positions: so many that a notice without any of them lacks too much weight.
They propose where a template would begin; there all its words are compared, and it
counts only if its mandatory key phrase stands in its place.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.words import letter_words

#: Phrases whose every place is counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: (label, notice, key phrase that must stand in its place).
TEMPLATES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
#: Share of a template's weight that must be in place.
LEAST_SHARE = 0.75


def word_rarity(df: DataFrame, text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency over the whole corpus of the words that templates use."""
    wanted = {w for _, notice, _ in TEMPLATES for w in letter_words(notice)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        rows = 0
        for batch in batches:
            rows += len(batch)
            for value in batch["_text"]:
                found.update(wanted.intersection(letter_words(value)))
        yield pd.DataFrame({"word": [b"", *found], "n": [rows, *found.values()]})

    sums = df.select(F.col(text).alias("_text")).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    seen = {bytes(r["word"]): r["n"] for r in sums}
    return {w: math.log((1 + seen.get(b"", 0)) / (1 + seen.get(w, 0))) + 0.01 for w in wanted}


class TemplateIndex:
    """Positional postings of the templates' rarest words."""

    def __init__(self, rarity: dict[bytes, float]):
        self.rarity = rarity
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.notices, self.weights, self.phrases = [], [], []
        for t, (_, notice, phrase) in enumerate(TEMPLATES):
            words, key = letter_words(notice), letter_words(phrase)
            self.notices.append(words)
            self.weights.append(sum(rarity[w] for w in words))
            self.phrases.append((next(i for i in range(len(words)) if words[i:i + len(key)] == key), key))
            left = self.weights[t]
            for i in sorted(range(len(words)), key=lambda i: -rarity[words[i]]):
                self.postings[words[i]].append((t, i))
                left -= rarity[words[i]]
                if left < (LEAST_SHARE - 1e-9) * self.weights[t]:
                    break

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Labels found in a text with the best share of template weight in place."""
        starts = {(t, at - i) for at, word in enumerate(words) if word in self.postings for t, i in self.postings[word]}
        found: dict[str, float] = {}
        for t, start in starts:
            in_place = sum(self.rarity[w] for at, w in enumerate(self.notices[t], start) if 0 <= at < len(words) and words[at] == w)
            share, (i, key) = in_place / self.weights[t], self.phrases[t]
            if share >= LEAST_SHARE and words[max(start + i, 0):start + i + len(key)] == key:
                found[TEMPLATES[t][0]] = max(found.get(TEMPLATES[t][0], 0.0), min(share, 1.0))
        return found


def phrase_places(words: list[bytes]) -> dict[str, list[int]]:
    """Word positions at which each counted phrase begins."""
    line, places = b" " + b" ".join(words) + b" ", {}
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at = line.find(sought)
        while at >= 0:
            places.setdefault(label, []).append(line.count(b" ", 0, at))
            at = line.find(sought, at + 1)
    return places


def scan(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns one row per input row: the key, ``n_words``, ``places`` (word positions where
    counted phrases begin), ``phrase_labels``, ``labels`` (with those of templates; both
    sorted) and ``score`` (best share of a template in place; 1 if only a phrase was
    found, else 0).  A null or empty text has no words and no labels.
    """
    rarity = word_rarity(df, text)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(rarity)
        for batch in batches:
            rows = []
            for value in batch["_text"]:
                words = letter_words(value)
                places, matched = phrase_places(words), index.matches(words)
                rows.append((len(words), sorted(p for at in places.values() for p in at), sorted(places),
                             sorted({*places, *matched}), max(matched.values(), default=float(bool(places)))))
            out = pd.DataFrame(rows, columns=["n_words", "places", "phrase_labels", "labels", "score"])
            out.insert(0, key, batch[key].to_numpy())
            yield out

    source = df.select(F.col(key), F.col(text).alias("_text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInPandas(run, f"`{key}` {kind}, n_words long, places array<long>, phrase_labels array<string>, labels array<string>, score double")
