"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each document gets minima of many hash functions over its word shingles.  Runs of minima
form band keys, which propose candidates; of the minima themselves only the low bits are
kept, packed in bit planes.  Candidates that hang together are compared inside one task
or, for a large group, in pairs of blocks: similarity is estimated from equal bits,
corrected for chance, and links are confirmed on full sets from the most similar pair
down.  A pair whose documents are already connected needs no further check.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.groups import connected, first_of_copies
from loanscope.llm.words import STEP, mixed, slices, word_hashes
from loanscope.sources.sinks import lineage_cut

SHINGLE = 5
#: Minima of a band, and the chance that a pair at the threshold shares no band.
BAND_ROWS, MISSED = 6, 3e-7
#: Low bits kept of every minimum.
BITS = 2
#: Documents compared with each other in one task at most.
BLOCK = 512
#: Standard deviations by which an estimate may lie below the threshold and still be checked.
DEVIATIONS = 5


def bands_for(percent: int) -> int:
    """Bands that a threshold needs; a multiple of four, so that bit planes fill whole bytes."""
    shared = min(percent / 100, 0.99) ** BAND_ROWS
    return 4 * math.ceil(math.log(MISSED) / math.log1p(-shared) / 4)


def hash_functions(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of one hash function per minimum."""
    random = np.random.default_rng(11)
    return random.integers(1, 1 << 32, bands * BAND_ROWS, np.uint32) | np.uint32(1), random.integers(0, 1 << 32, bands * BAND_ROWS, np.uint32)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's different word shingles; A-Z are lower-cased, white space parts words."""
    words, first = word_hashes(texts)
    for a, b in zip(first[:-1], first[1:]):
        own, size = words[a:b], min(SHINGLE, b - a)
        if not size:
            yield own
            continue
        shingles = np.zeros(len(own) - size + 1, np.uint64)
        for k in range(size):
            shingles = (shingles + own[k:k + len(shingles)]) * STEP
        yield np.unique(mixed(shingles))


def signature(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys, and the low bits of the minima in one plane per bit."""
    bands = len(factors) // BAND_ROWS
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for start in range(0, len(values), 2048):
        np.minimum(least, (values[start:start + 2048] * factors + offsets).min(axis=0), out=least)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in least.reshape(bands, BAND_ROWS).T:
        keys = mixed(keys * STEP + column)
    low = mixed(least.astype(np.uint64))  # a multiplier leaves the lowest bits of a hash too regular
    return keys.view(np.int64), b"".join(np.packbits((low >> np.uint64(b)) & np.uint64(1)).tobytes() for b in range(BITS))


def signatures(df: DataFrame, key: str, text: str, bands: int) -> DataFrame:
    """Number of shingles, a digest of the whole set, band keys and packed low bits per document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        functions = hash_functions(bands)
        for batch in batches:
            texts = batch["_text"].tolist()
            for start, end in slices(texts):
                rows = []
                for shingles in shingle_sets(texts[start:end]):
                    keys, low = signature(shingles, *functions) if len(shingles) else (None, None)
                    rows.append((len(shingles), hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None, keys, low))
                out = pd.DataFrame(rows, columns=["_size", "_digest", "_bands", "_low"])
                out.insert(0, "_id", batch["_id"].to_numpy()[start:end])
                yield out

    rows = df.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    return rows.mapInPandas(run, "_id long, _size long, _digest binary, _bands array<long>, _low binary")


def estimated(low: np.ndarray) -> np.ndarray:
    """Similarity of all pairs of a block, from the share of minima whose low bits agree."""
    planes = low.reshape(len(low), BITS, -1)
    equal = np.zeros((len(low), len(low)))
    for column in range(planes.shape[2]):
        differ = np.zeros((len(low), len(low)), np.uint8)
        for plane in range(BITS):
            differ |= planes[:, None, plane, column] ^ planes[None, :, plane, column]
        equal += 8 - np.bitwise_count(differ)
    chance = 0.5 ** BITS
    return (equal / (8 * planes.shape[2]) - chance) / (1 - chance)


def confirmed_links(ids: np.ndarray, texts: list[str], low: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of a block which full sets put in one group."""
    least = percent / 100 - DEVIATIONS * (percent / 100 * (1 - percent / 100) / (8 * low.shape[1] // BITS)) ** 0.5 / (1 - 0.5 ** BITS)
    likely = np.triu(estimated(low), 1)
    a, b = np.nonzero(likely >= least)
    order = np.argsort(-likely[a, b], kind="stable")
    sets = [s for start, end in slices(texts) for s in shingle_sets(texts[start:end])]
    group, links = np.arange(len(ids)), []
    for i, j in zip(a[order], b[order]):
        if group[i] != group[j]:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``percent`` % alike.

    Returns one row per input row: the key, ``n_shingles`` and ``component_id`` (smallest
    key reachable over links).  A text of fewer words is one shingle; a null or empty text
    has none and is linked with nothing.  Rows that repeat a key stay repeated.
    """
    rows = lineage_cut(first_of_copies(lineage_cut(signatures(df, key, text, bands_for(percent))), "_id", "_digest"))
    different = rows.where("_id = _first and _size > 0").dropDuplicates(["_id"])
    bands = different.select("_id", F.explode("_bands").alias("_band"))
    hubs = bands.groupBy("_band").agg(F.min("_id").alias("_hub"), F.max("_id").alias("_last")).where("_hub < _last")
    candidates = connected(bands.join(hubs.select("_band", "_hub"), "_band").select(F.col("_id").alias("a"), F.col("_hub").alias("b")))
    links = connected(candidate_links(df, different, candidates, key, text, percent))
    found = rows.join(links.select(F.col("node").alias("_first"), "group"), "_first", "left")
    return found.select(F.col("_id").alias(key), F.col("_size").alias("n_shingles"), F.coalesce("group", "_first").alias("component_id"))


def candidate_links(df: DataFrame, different: DataFrame, candidates: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Confirm links inside groups of candidates; a group above ``BLOCK`` is compared in pairs of blocks."""
    sizes = candidates.groupBy("group").agg(F.ceil(F.count("*") * 2 / BLOCK).cast("int").alias("_blocks"))
    packs = max(1, candidates.count() * 2 // BLOCK)
    member = candidates.join(sizes, "group").select(F.col("node").alias("_id"), F.col("group").alias("_group"), F.when(F.col("_blocks") <= 2, 1).otherwise(F.col("_blocks")).alias("_blocks"))
    member = member.join(different.select("_id", "_low"), "_id")
    texts = df.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text")).dropDuplicates(["_id"])
    block = F.pmod(F.xxhash64("_id"), F.col("_blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda o: F.struct(F.least(o, block).alias("i"), F.greatest(o, block).alias("j")))
    spread = member.join(texts, "_id").select("*", F.explode(others).alias("_pair"))
    # Small groups share a task's frame; each pair of blocks of a large group has its own.
    place = F.when(F.col("_blocks") == 1, F.pmod(F.xxhash64("_group"), F.lit(packs))).otherwise(F.xxhash64("_group", "_pair"))

    def confirm(frame: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, own in frame.groupby(["_group", "_i", "_j"]):
            low = np.frombuffer(b"".join(own["_low"]), np.uint8).reshape(len(own), -1)
            links += confirmed_links(own["_id"].to_numpy(), own["_text"].tolist(), low, percent)
        return pd.DataFrame(links, columns=["a", "b"])

    framed = spread.select("_id", "_group", "_low", "_text", F.col("_pair.i").alias("_i"), F.col("_pair.j").alias("_j"), place.alias("_place"))
    return framed.groupBy("_place").applyInPandas(confirm, "a long, b long")
