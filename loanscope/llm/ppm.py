"""Text probability by prediction by partial matching (PPM) and by word frequencies.

The byte-context trie is pretrained: Spark counts all byte sequences of the training texts
and deals them to tasks by the last two bytes of context, so each task holds every longer
context that ends in them.  It gives each sequence of the corpus its probability; those of
at least one in ``FREQUENT_SEQUENCES`` go to every task, the others are joined.  A byte is coded in its longest
known context; where it was not seen there, an escape (estimated by the number of
different bytes seen) leads to the next shorter context, without the bytes already
excluded.  Word counts stay distributed: only words of at least one in
``FREQUENT_WORDS`` go to every task, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.words import slices, word_hashes
from loanscope.sources.sinks import lineage_cut

#: Bytes of context.
ORDER = 4
FREQUENT_SEQUENCES = 1 << 20
#: Parts of the trie, by the last two bytes of context.
TRIE_PARTS = 1024
FREQUENT_WORDS = 1 << 17
#: Different sequences a counting task holds before it hands them on.
HELD = 1 << 21
#: Bytes that UTF-8 never uses close a text and stand before it.
CLOSE, BEFORE = 0xFF, 0xFE
SYMBOLS = 257
#: The end of a text counts as a word.
END_WORD = np.int64(0)


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code of every byte with its context (the byte lowest), and where each text begins."""
    parts = [bytes([BEFORE] * ORDER) + (t or "").encode().lower() + bytes([CLOSE]) for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    codes = np.zeros(len(data) - ORDER, np.int64)
    for k in range(ORDER + 1):
        codes = codes << 8 | data[k:len(codes) + k]
    ends = np.cumsum([len(p) for p in parts])
    inside = np.ones(len(codes), bool)
    for k in range(1, ORDER + 1):  # sequences that would run into the next text
        inside[ends[:-1] - k] = False
    return codes[inside], np.concatenate([[0], ends[:-1]]) - np.arange(len(texts)) * ORDER


def counted(rows: DataFrame, kinds: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Counts of words (``kind`` 0) and byte sequences (``kind`` 1) over all rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {kind: [] for kind in kinds}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            codes, n = (np.concatenate(x) for x in zip(*held[kind]))
            order = np.argsort(codes, kind="stable")
            starts = np.flatnonzero(np.diff(codes[order], prepend=codes[order[0]] - 1))
            return codes[order][starts], np.add.reduceat(n[order], starts)

        for batch in batches:
            texts = batch["_text"].tolist()
            for start, end in slices(texts):
                for kind in kinds:
                    codes = sequences(texts[start:end])[0] if kind else np.append(word_hashes(texts[start:end])[0].view(np.int64), np.full(end - start, END_WORD))
                    held[kind].append(np.unique(codes, return_counts=True))
                    if sum(len(codes) for codes, _ in held[kind]) > HELD:
                        codes, n = merged(kind)
                        yield pd.DataFrame({"kind": kind, "code": codes, "n": n})
                        held[kind] = []
        for kind in held:
            if held[kind]:
                codes, n = merged(kind)
                yield pd.DataFrame({"kind": kind, "code": codes, "n": n})

    return rows.mapInPandas(run, "kind int, code long, n long").groupBy("kind", "code").agg(F.sum("n").alias("n"))


def probabilities(learned: DataFrame, others: DataFrame) -> DataFrame:
    """Training count ``n`` and log-probability ``log`` of every sequence of either table (``code``, ``n``)."""
    low = lambda codes, k: codes & (1 << 8 * (k + 1)) - 1
    short = learned.groupBy(F.col("code").bitwiseAND(0xFFFF).alias("code")).agg(F.sum("n").alias("n")).toPandas()

    def summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own, owner = np.unique(codes, return_inverse=True)
        return own, np.bincount(owner, n, len(own))

    def level(codes: np.ndarray, n: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        return summed(low(codes[n > 0], k), n[n > 0])

    shortest = [level(short["code"].to_numpy(np.int64), short["n"].to_numpy(np.float64), k) for k in (0, 1)]

    def run(part: pd.DataFrame) -> pd.DataFrame:
        codes, n = summed(part["code"].to_numpy(), part["n"].to_numpy(np.float64))
        trie = Trie(shortest + [level(codes, n, k) for k in range(2, ORDER + 1)])
        return pd.DataFrame({"code": codes, "n": n.astype(np.int64), "log": trie.log10(codes)})

    context = F.shiftright("code", 8).bitwiseAND(0xFFFF)
    return learned.unionByName(others).groupBy(F.pmod(F.xxhash64(context), F.lit(TRIE_PARTS))).applyInPandas(run, "code long, n long, log double")


class Trie:
    """Log-probabilities of all known sequences and escapes, per context length."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.codes = [codes for codes, _ in levels]
        self.logs = [np.log10(n) for _, n in levels]
        self.contexts, self.totals, self.kinds = [], [], []
        for codes, n in levels:
            contexts, owner = np.unique(codes >> 8, return_inverse=True)
            self.contexts.append(contexts)
            self.totals.append(np.bincount(owner, n, len(contexts)))
            self.kinds.append(np.bincount(owner, minlength=len(contexts)).astype(float))
        # Below a context, the next shorter one is used without the bytes that the longer one knows.
        self.shared = [np.zeros(0)]
        for k in range(1, len(levels)):
            codes, _ = levels[k]
            lower = np.searchsorted(self.codes[k - 1], codes & (1 << 8 * k) - 1)
            owner = np.searchsorted(self.contexts[k], codes >> 8)
            self.shared.append(np.bincount(owner, levels[k - 1][1][lower], len(self.contexts[k])))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of the last byte of each sequence after the others."""
        out = np.zeros(len(codes))
        left = np.arange(len(codes))
        above = np.full(len(codes), -1)  # the next longer context, if it is known
        for k in range(len(self.codes) - 1, -1, -1):
            if not len(self.codes[k]) or not len(left):
                continue
            own = codes[left] & (1 << 8 * (k + 1)) - 1
            context = np.minimum(np.searchsorted(self.contexts[k], own >> 8), len(self.contexts[k]) - 1)
            known = self.contexts[k][context] == own >> 8
            total, kinds = self.totals[k][context], self.kinds[k][context]
            if k + 1 < len(self.codes):
                below = known & (above >= 0)
                total[below] -= self.shared[k + 1][above[below]]
                kinds[below] -= self.kinds[k + 1][above[below]]
            at = np.minimum(np.searchsorted(self.codes[k], own), len(self.codes[k]) - 1)
            found = self.codes[k][at] == own
            out[left[found]] += self.logs[k][at[found]] - np.log10(total[found] + kinds[found])
            escape = known & ~found & (total + kinds > 0) & (kinds > 0)
            out[left[escape]] += np.log10(kinds[escape] / (total[escape] + kinds[escape]))
            above = np.where(known, context, -1)[~found]
            left = left[~found]
        rest = SYMBOLS - (self.kinds[0][0] if len(self.codes[0]) else 0)
        out[left] -= np.log10(max(rest, 1))
        return out


def score(df: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by the trie and by word frequencies learned where ``training`` holds.

    A-Z are lower-cased.  Returns one row per input row: the key, ``n_words`` (with the
    end of the text as a word), ``n_known`` (seen in training), ``train_words``,
    ``word_score`` (log10, add-one) and ``score`` (log10 probability of the bytes).  A null
    text is empty; without training rows every byte is equally likely.
    """
    rows = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"), training.alias("_training"))
    counts = lineage_cut(counted(rows.where("_training").select("_text")))
    words = counts.where("kind = 0")
    n, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") >= max(n, 1) / FREQUENT_WORDS).toPandas().sort_values("code")
    unlearned = counted(rows.where(~F.coalesce("_training", F.lit(False))).select("_text"), (1,)).select("code", F.lit(0).cast("long").alias("n"))
    logs = lineage_cut(probabilities(counts.where("kind = 1").select("code", "n"), unlearned))
    total = logs.agg(F.sum("n")).first()[0] or 0
    common = logs.where(F.col("n") >= max(total, 1) / FREQUENT_SEQUENCES).select("code", "log").toPandas().sort_values("code")
    model = df.sparkSession.sparkContext.broadcast((common["code"].to_numpy(np.int64), common["log"].to_numpy(), frequent["code"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, chances, known, numbers = model.value
        for batch in batches:
            texts = batch["_text"].tolist()
            for start, end in slices(texts):
                codes, starts = sequences(texts[start:end])
                place = np.minimum(np.searchsorted(sequence, codes), max(len(sequence) - 1, 0))
                held = sequence[place] == codes if len(sequence) else np.zeros(len(codes), bool)
                scores = np.add.reduceat(np.where(held, chances[place], 0.0) if len(sequence) else np.zeros(len(codes)), starts)
                owner = np.repeat(np.arange(end - start), np.diff(np.append(starts, len(codes))))
                # A sequence has five bytes; its text's number stands above them.
                apart, times = np.unique(owner[~held] << 8 * (ORDER + 1) | codes[~held], return_counts=True)
                bounds = np.searchsorted(apart >> 8 * (ORDER + 1), np.arange(end - start + 1))
                apart &= (1 << 8 * (ORDER + 1)) - 1
                hashes, first = word_hashes(texts[start:end])
                hashes = np.insert(hashes.view(np.int64), first[1:], END_WORD)
                first = first + np.arange(len(first))
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                common = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                logs = np.where(common, np.log10(numbers[at] + 1.0), 0.0) if len(known) else np.zeros(len(hashes))
                yield pd.DataFrame({
                    "_key": batch["_key"].to_numpy()[start:end], "_words": np.diff(first), "_common": np.add.reduceat(common.astype(np.int64), first[:-1]),
                    "_logs": np.add.reduceat(logs, first[:-1]), "_score": scores,
                    "_codes": [apart[a:b] for a, b in zip(bounds[:-1], bounds[1:])], "_times": [times[a:b] for a, b in zip(bounds[:-1], bounds[1:])],
                    "_rare": [hashes[a:b][~common[a:b]] for a, b in zip(first[:-1], first[1:])]})

    kind = rows.schema[0].dataType.simpleString()
    scored = rows.select("_key", "_text").mapInPandas(run, f"_key {kind}, _words long, _common long, _logs double, _score double, _codes array<long>, _times array<long>, _rare array<long>")
    scored = lineage_cut(scored.withColumn("_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.explode("_rare").alias("code")).join(words, "code").groupBy("_row").agg(
        F.count("*").alias("_rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("_rare_logs"))
    sequences_left = scored.select("_row", F.explode(F.arrays_zip("_codes", "_times")).alias("_s")).select("_row", F.col("_s._codes").alias("code"), F.col("_s._times").alias("_times"))
    scores_left = sequences_left.join(logs.select("code", "log"), "code").groupBy("_row").agg(F.sum(F.col("log") * F.col("_times")).alias("_rare_score"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scored.join(rare, "_row", "left").join(scores_left, "_row", "left").select(
        F.col("_key").alias(key), F.col("_words").alias("n_words"), (F.col("_common") + zero("_rare_known")).alias("n_known"), F.lit(n).cast("long").alias("train_words"),
        (F.col("_logs") + zero("_rare_logs") - F.col("_words") * F.log10(F.lit(float(n + different + 1)))).alias("word_score"), (F.col("_score") + zero("_rare_score")).alias("score"))
