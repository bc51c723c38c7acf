"""Copies and connected groups of very uneven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.sources.sinks import lineage_cut

#: Copies of one value are spread over so many join keys.
SALTS = 32
#: Half a megabyte.
FILTER_BITS = 1 << 22


def first_of_copies(df: DataFrame, key: str, *digest: str) -> DataFrame:
    """Add ``_first``: the smallest key among rows with equal digest columns (the own key if a digest is null)."""
    firsts = df.where(F.greatest(*(F.col(d).isNotNull() for d in digest)) if len(digest) > 1 else F.col(digest[0]).isNotNull())
    firsts = firsts.groupBy(*digest).agg(F.min(key).alias("_copied"), F.count("*").alias("_copies")).where("_copies > 1")
    spread = firsts.select(*digest, "_copied", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int"))
    return salted.join(spread, [*digest, "_salt"], "left").select(*df.columns, F.coalesce("_copied", key).alias("_first"))


def with_membership(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Add ``_maybe``: false only where ``key`` is not in ``members`` (one column of that name).

    A fixed bitmap of ``FILTER_BITS`` bits goes to every task, so rows that a join would
    not match can stay out of its shuffle.
    """
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(FILTER_BITS)) + 1
    maps = members.select(place.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_map"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("held._map"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    joined = df.alias("rows").join(F.broadcast(maps.alias("held")), F.bitmap_bucket_number(place) == F.col("held._bucket"), "left")
    return joined.select(*(F.col(f"rows.`{c}`") for c in df.columns), F.coalesce(held, F.lit(False)).alias("_maybe"))


def connected(links: DataFrame) -> DataFrame:
    """Connected groups of ``links`` (``a``, ``b``): one row per linked node with ``node`` and the smallest node ``group``.

    Every round moves links to the smallest neighbour, first from larger and then from
    smaller nodes, until each group is a star.  A node with very many links is only ever
    the key of an aggregate or of a join with one row per node, which Spark can split.
    """
    def moved(sides: DataFrame) -> DataFrame:
        smallest = sides.groupBy("a").agg(F.min("b").alias("least"))
        return sides.join(smallest, "a")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = lineage_cut(edges)
    before, now = None, state(edges)
    while before != now:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = moved(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        stars = moved(larger)
        smaller = stars.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        edges = lineage_cut(smaller)
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
