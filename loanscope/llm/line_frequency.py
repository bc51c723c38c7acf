"""Quality rules for documents, with DataFrame functions only.

Simple counts judge every text on its own.  Beyond them, a line that many documents of one
host share is boilerplate: lines are normalised and hashed, the different texts that hold
one are counted per host, and lines above the limit are removed.  A document that loses
most of its letters that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.groups import with_membership
from loanscope.sources.sinks import stored

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
#: Fewest words, and largest share of words, in percent, inside repeated runs of three words.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: A line of more different texts of one host is boilerplate.
MOST_TEXTS = 10
#: Least share of letters that the removal leaves of a document.
LEAST_LEFT = 0.5
#: Lines of which more than one in so many are copies go to every task.
HOT = 1000


def with_counts(df: DataFrame, text: str) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A null text counts as an empty one.  Runs of three words are compared by hash.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.split(F.regexp_replace(whole, f"^[{SPACE}]+|[{SPACE}]+$", ""), f"[{SPACE}]+")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    df = df.select("*", F.when(whole.rlike(f"[^{SPACE}]"), words).otherwise(F.array().cast("array<string>")).alias("words"), lines.alias("lines"),
                   F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    # Hash and place of a run share one number, so sorting brings equal runs together.
    bits = F.ceil(F.log2(F.size("words") + F.lit(1))).cast("int")
    df = df.withColumn("bits", F.pow(F.lit(2), bits).cast("long"))
    run = lambda word, at: F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2))
    runs = F.transform(F.col("words"), lambda word, at: run(word, at) - F.pmod(run(word, at), "bits") + at)
    df = df.withColumn("runs", F.sort_array(F.slice(runs, 1, F.greatest(F.size("words") - 2, F.lit(0)))))
    same = lambda a, b: F.coalesce((a - F.pmod(a, "bits")) == (b - F.pmod(b, "bits")), F.lit(False))
    twice = F.filter("runs", lambda own, at: same(own, F.get("runs", at + 1)) | (F.when(at > 0, same(own, F.get("runs", at - 1))).otherwise(False)))
    df = df.withColumn("places", F.sort_array(F.transform(twice, lambda own: F.pmod(own, "bits"))))
    covered = F.transform("places", lambda own, at: F.least(F.lit(3).cast("long"), F.coalesce(F.get("places", at + 1) - own, F.lit(3).cast("long"))))
    return df.select("*", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                     (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                     F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"))


def normalised(line: Column) -> Column:
    """Lower-case letters, with one space for everything between them."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}]+", " "))


def boilerplate(df: DataFrame) -> DataFrame:
    """Per document the places of its boilerplate lines, ``gone``, and the share of its letters that remains, ``left``."""
    lines = df.select("id", "host", F.xxhash64("text").alias("own"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.withColumn("line", normalised(F.col("line"))).where("line <> ''")
    lines = stored(lines.select("id", "own", F.xxhash64("host", "line").alias("line"), "pos", F.length("line").alias("letters")), "host_lines")
    # Copies of a text count once.
    texts = lines.groupBy("line", "own").agg(F.count("*").alias("copies"))
    common = texts.groupBy("line").agg(F.count("*").alias("texts"), F.sum("copies").alias("copies")).where(F.col("texts") > MOST_TEXTS).select("line", "copies")
    common = stored(common, "common_lines")
    # Fewer than HOT different lines can each hold more than one in HOT of all lines.
    hot = F.col("copies") > lines.count() / HOT
    held = lines.join(F.broadcast(common.where(hot)), "line").unionByName(
        with_membership(lines, "line", common.where(~hot).select("line")).where("_maybe").drop("_maybe").join(common.where(~hot), "line"))
    gone = held.groupBy("id").agg(F.collect_set("pos").alias("gone"), F.sum("letters").alias("lost"))
    return gone.join(lines.groupBy("id").agg(F.sum("letters").alias("letters")), "id").select("id", "gone", (1 - F.col("lost") / F.col("letters")).alias("left"))


def judge(df: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Judge every document by its own counts and by the lines it shares with others of its host.

    Returns one row per input row: the key, the counts of ``with_counts``, ``base_failed``
    (too few words or too many inside repeats), ``left`` (share of letters outside boilerplate
    lines), ``cleaned`` (the text without those lines) and ``kept``.  A null or empty text
    fails for its lack of words; documents with a null host share one host; a row with a null
    key has no boilerplate.  Keys should be unique: rows that repeat one count as one document.
    """
    rows = df.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(host).alias("host"))
    shared = boilerplate(rows.where("id is not null and text is not null"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = with_counts(rows.select("id", "text"), "text").select("id", "text", *counts).join(shared, "id", "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.coalesce("left", F.lit(1.0))
    lines = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("gone", at))
    cleaned = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return judged.select(F.col("id").alias(key), *counts, failed.alias("base_failed"), left.alias("left"), cleaned.alias("cleaned"), (~failed & (left >= LEAST_LEFT)).alias("kept"))
