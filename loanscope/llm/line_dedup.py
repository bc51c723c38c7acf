"""Fuzzy line deduplication with DataFrame functions only.

Lines are normalised to lower-case letters and digits, and equal lines fall together.  Each
different line gets a SimHash fingerprint in blocks: every block is the SimHash of its own
share of the line's character runs.  An edit only disturbs the blocks that its runs fall
in, so by the pigeonhole principle two lines keep a block in common as long as their edits
leave one share alone.  All lines that share two blocks are compared by edit distance, and
of every connected group only the first occurrence in the corpus stays.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.groups import connected, with_membership
from loanscope.sources.sinks import stored

#: Letters of a run in short lines, one from every letter; other lines have runs of two words.
SHORT_RUN = 8
#: Lines of fewer letters are short.
SHORT = 64
#: Blocks of a fingerprint, by kind of line.
SHORT_BLOCKS, LONG_BLOCKS = 64, 10
#: Shares into which the runs of the shortest lines of either kind are dealt; twice the length has twice the shares.
SHORT_SHARES, LONG_SHARES = 32, 16
#: Letters a word has on average where a script puts no space between words.
UNSPACED = 16
#: Least share of characters that two lines have in common, by edit distance.
ALIKE = 0.9
#: Shorter normalised lines always stay: they repeat by chance.
LEAST_CHARS = 20
#: Lines with so many blocks must have two in common to be compared.
SEVERAL = 4
#: Blocks of more lines are common: sharing one of them says little.
COMMON = 64
#: Bits of a block from which its marks are taken.
MARKS = (0, 20)
#: Lines of which more than one in so many are copies go to every task.
HOT = 1000

#: The lowest and the highest bit of seven bytes.
LOW, HIGH = 0x01010101010101, 0x80808080808080


def simhash(hashes: Column) -> Column:
    """The 56 bits that more than half of the hashes have set."""
    def plane(bit: int) -> Column:
        # One sum counts eight bits, each in a byte of its own.
        sums = F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(LOW)))
        above = (sums + (F.lit(127) - F.floor(F.size(hashes) / 2)) * F.lit(LOW)).bitwiseAND(F.lit(HIGH))
        return F.shiftleft(F.shiftrightunsigned(above, 7), bit)

    bits = plane(0)
    for bit in range(1, 8):
        bits = bits.bitwiseOR(plane(bit))
    # Most shares hold up to three runs.
    a, b, c = (F.get(hashes, i) for i in range(3))
    some = F.when(F.size(hashes) == 1, a).when(F.size(hashes) == 2, a.bitwiseAND(b)).when(F.size(hashes) == 3, a.bitwiseAND(b).bitwiseOR(a.bitwiseAND(c)).bitwiseOR(b.bitwiseAND(c)))
    return F.when(F.size(hashes) <= 3, some.bitwiseAND(F.lit((1 << 56) - 1))).otherwise(bits)


def share_count(length: Column, least: int, fewest: int) -> Column:
    """Number of shares: twice the length has twice as many."""
    return (fewest * F.pow(F.lit(2), F.greatest(F.floor(F.log2(length / least)), F.lit(0)))).cast("long")


def share_hashes(runs: str, number: str) -> Column:
    """SimHash of every share that holds one of the runs."""
    share = lambda run: F.pmod(run, number)
    def block(own: Column) -> Column:
        held = F.filter(runs, lambda run: share(run) == own)
        return F.xxhash64(F.transform(F.array(held), simhash)[0], own, F.col(number))
    return F.transform(F.array_distinct(F.transform(runs, share)), block)


def with_fingerprint(lines: DataFrame) -> DataFrame:
    """Add ``blocks``, the SimHash of every share that holds a run of ``line``.

    Lines near a change in the number of shares are dealt both ways, and lines near the
    limit between short and long have blocks of both kinds, so lines of near length always
    have one way in common.
    """
    length = F.col("length")
    lines = lines.withColumn("words", F.split("line", " "))
    short = (length >= UNSPACED * F.size("words")) | (length * ALIKE < SHORT)
    letters = F.regexp_extract_all("line", F.lit(f"(?=(.{{{SHORT_RUN}}}))"), F.lit(1))
    lines = lines.select("*", F.when(short, F.transform(letters, lambda run: F.xxhash64(run))).alias("by_letter"),
                         F.when(length >= SHORT, F.transform("words", lambda word, at: F.xxhash64(word, F.get("words", at + 1)))).alias("by_word"),
                         *(share_count(own, least, fewest).alias(f"{kind}_{side}") for kind, least, fewest in (("letter", 16, SHORT_SHARES), ("word", SHORT, LONG_SHARES))
                           for side, own in (("low", length), ("high", length / ALIKE))))
    ways = [(kind, side, number) for kind, number in (("letter", SHORT_BLOCKS), ("word", LONG_BLOCKS)) for side in ("low", "high")]
    wanted = lambda kind, side: F.lit(side == "low") | (F.col(f"{kind}_low") != F.col(f"{kind}_high"))
    kept = lambda kind, side, number: F.array_distinct(F.filter(f"by_{kind}", lambda run: F.pmod(run, f"{kind}_{side}") < number))
    dealt = lines.select("*", *(F.when(wanted(kind, side), kept(kind, side, number)).alias(f"{kind}_{side}_runs") for kind, side, number in ways))
    hashed = [F.coalesce(share_hashes(f"{kind}_{side}_runs", f"{kind}_{side}"), F.array().cast("array<long>")) for kind, side, _ in ways]
    return dealt.select(*(c for c in lines.columns if not c.startswith(("by_", "word", "letter"))), F.concat(*hashed).alias("blocks"))


def normalised(line: Column) -> Column:
    """Lower-case letters and digits, with one space for everything between them."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))


def lines_of(df: DataFrame) -> DataFrame:
    """Place, two digests, length and fingerprint of every line long enough to compare."""
    lines = df.select("id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.select("id", "pos", normalised(F.col("line")).alias("line")).where(F.length("line") >= LEAST_CHARS)
    lines = lines.select("*", F.xxhash64("line").alias("digest"), F.xxhash64(F.lit(1), "line").alias("second"), F.length("line").alias("length"))
    return with_fingerprint(lines).drop("line")


def blocks_of(lines: DataFrame) -> DataFrame:
    """Different lines by block that they share with another, and whether the block is ``common``."""
    # Each block sets one bit of two numbers.  At a block, a line has the bits of its other blocks, so
    # lines that share a second one always have a bit in common, even if that block has the bit of the first.
    bit = lambda block, bits: f"shiftleft(1L, CAST(pmod(shiftright({block}, {bits}), 64) AS INT))"
    marks = (F.expr(f"aggregate(blocks, named_struct('once', 0L, 'twice', 0L), (m, b) -> named_struct('once', m.once | {bit('b', bits)}, 'twice', m.twice | (m.once & {bit('b', bits)})))")
             .alias(f"marks_{bits}") for bits in MARKS)
    rows = lines.select("blocks", "digest", "length", F.size("blocks").alias("size"), *marks)
    rows = rows.select(F.explode("blocks").alias("block"), *rows.columns[1:])
    rows = rows.withColumns({f"marks_{bits}": F.expr(f"marks_{bits}.twice | (marks_{bits}.once & ~{bit('block', bits)})") for bits in MARKS})
    shared = rows.groupBy("block").agg(F.min("digest").alias("least"), F.max("digest").alias("most"), F.count("*").alias("n")).where("least < most")
    shared = stored(shared.select("block", (F.col("n") > COMMON).alias("common")), "shared_blocks")
    rows = with_membership(rows, "block", shared.select("block")).where("_maybe").drop("_maybe")
    return rows.join(shared, "block").dropDuplicates(["block", "digest"])


def keys_of(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines by the keys on which all that share two blocks meet: rare blocks, and pairs of common ones.

    A rare block holds few lines, however large the table.
    """
    lines = rows.where("common").groupBy("digest").agg(F.sort_array(F.collect_list("block")).alias("commons"), F.first("length").alias("length"))
    pairs = F.expr("flatten(transform(commons, (x, i) -> transform(slice(commons, i + 2, size(commons)), y -> xxhash64(x, y))))")
    rare = rows.where("not common").drop("common").withColumnRenamed("block", "key")
    return rare, lines.where(F.size("commons") > 1).select(F.explode(pairs).alias("key"), "digest", "length")


def near(a: str, b: str) -> Column:
    """Whether two lines of different groups are of near length."""
    lengths = F.col(f"{a}.length"), F.col(f"{b}.length")
    return (F.col(f"{a}.group") != F.col(f"{b}.group")) & (F.least(*lengths) >= F.greatest(*lengths) * ALIKE - 1e-9)


def ordered(met: DataFrame, a: str, b: str, *others: Column) -> DataFrame:
    """The digests of both lines as ``a`` < ``b``."""
    digests = F.col(f"{a}.digest"), F.col(f"{b}.digest")
    return met.select(F.least(*digests).alias("a"), F.greatest(*digests).alias("b"), *others)


def hub_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of every line with two others of each of its keys, which join most copies of one text."""
    hub = F.struct(F.xxhash64("digest").alias("order"), "digest", "length", F.col("digest").alias("group"))
    hubs = rows.groupBy("key").agg(F.min(hub).alias("least"), F.max(hub).alias("most")).where("least <> most")
    met = rows.withColumn("group", F.col("digest")).alias("x").join(hubs.select("key", F.explode(F.array("least", "most")).alias("hub")), "key")
    return ordered(met.where(near("x", "hub")), "x", "hub").distinct()


def all_pairs(rows: DataFrame, rare: DataFrame, common: DataFrame, groups: DataFrame) -> DataFrame:
    """Every pair of lines that share two blocks, or one if either has few, and are in different groups.

    ``n`` is larger for lines that share more.
    """
    groups = groups.withColumnRenamed("node", "digest")
    grouped = lambda lines: lines.join(groups, "digest", "left").withColumn("group", F.coalesce("group", "digest"))
    rare, common = grouped(rare), grouped(common)

    several = F.lit(True)
    for bits in MARKS:
        several = several & (F.col(f"x.marks_{bits}").bitwiseAND(F.col(f"y.marks_{bits}")) != 0)
    enough = several | (F.least("x.size", "y.size") < SEVERAL)
    met = rare.alias("x").join(rare.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.digest") < F.col("y.digest")))
    on_rare = ordered(met.where(near("x", "y") & enough), "x", "y", F.lit(1).alias("n"))

    # Lines of the largest group need only meet the others, so a text with very many copies is no square.
    largest = common.groupBy("key", "group").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("group", "n").alias("largest"), F.count("*").alias("groups"))
    others = common.join(largest.where("groups > 1"), "key").where("group <> largest")
    on_common = ordered(others.alias("x").join(common.alias("y"), "key").where(near("x", "y")), "x", "y", F.lit(1).alias("n"))

    own = grouped(rows.where("common"))
    on_one = ordered(own.where(F.col("size") < SEVERAL).alias("x").join(own.alias("y"), "block").where(near("x", "y")), "x", "y", F.lit(1).alias("n"))
    return on_rare.unionByName(on_common).unionByName(on_one).groupBy("a", "b").agg(F.sum("n").alias("n"))


def texts_of(df: DataFrame, pairs: DataFrame, first: DataFrame) -> DataFrame:
    """The normalised lines that occur in pairs, their numbers and how often they have each letter, by digest."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    places = stored(first.join(wanted, "digest").groupBy("place.id").agg(F.collect_list(F.struct("place.pos", "digest")).alias("lines")), "near_places")
    texts = with_membership(df, "id", places.select("id")).where("_maybe").drop("_maybe").dropDuplicates(["id"])
    split = texts.join(places, "id").select(F.split("text", "\n").alias("all"), F.explode("lines").alias("at"))
    lines = split.select("at.digest", normalised(F.element_at("all", F.col("at.pos") + 1)).alias("line"))
    counts = F.array(*(F.length("line") - F.length(F.replace("line", F.lit(c))) for c in ascii_lowercase))
    return stored(lines.select("*", F.trim(F.regexp_replace("line", r"\P{N}+", " ")).alias("numbers"), counts.alias("letters")), "near_lines")


def alike(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs whose normalised lines are alike by edit distance and do not give different numbers."""
    side = lambda name: lines.select(F.col("digest").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("line", "numbers")))
    a, b = F.col("line_a"), F.col("line_b")
    most = F.floor((1 - ALIKE) * F.greatest(F.length(a), F.length(b)) + 1e-9).cast("int")
    # One edit changes two of the letter counts by one at most, so most pairs need no text.
    counts = lambda name: lines.select(F.col("digest").alias(name), F.length("line").alias(f"length_{name}"), F.col("letters").alias(f"letters_{name}"))
    apart = F.aggregate(F.zip_with("letters_a", "letters_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, d: total + d)
    pairs = pairs.join(counts("a"), "a").join(counts("b"), "b").where(apart <= 2 * (1 - ALIKE) * F.greatest("length_a", "length_b") + 1e-6).select("a", "b")
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("most", most)
    # Word by word the distance can only come out larger, and is found much faster.
    words = F.split(a, " "), F.split(b, " ")
    by_word = F.aggregate(F.zip_with(*words, lambda x, y: F.when(x == y, 0).otherwise(F.levenshtein(x, y))), F.lit(0), lambda total, d: total + d)
    near = (F.size(words[0]) == F.size(words[1])) & (by_word <= F.col("most"))
    same = (F.col("numbers_a") == F.col("numbers_b")) | (F.col("numbers_a") == "") | (F.col("numbers_b") == "")
    return both.where(same & F.when(near, True).otherwise(F.expr("levenshtein(line_a, line_b, most) >= 0"))).select("a", "b")


def groups_of(df: DataFrame, lines: DataFrame, first: DataFrame) -> DataFrame:
    """Connected groups of alike lines, by digest.

    Lines with common blocks first meet two others of each key, and every line then meets the
    one with which it shares most.  That joins most copies of one text, so few of all pairs are
    left in different groups; those are compared last.
    """
    rows = stored(blocks_of(lines), "blocks")
    rare, common = (stored(keys, "keys") for keys in keys_of(rows))
    pairs = stored(hub_pairs(common), "near_pairs")
    links = stored(alike(pairs, texts_of(df, pairs, first)), "links")

    pairs = stored(all_pairs(rows, rare, common, connected(links)), "near_pairs")
    texts = texts_of(df, pairs, first)
    sides = pairs.select(F.explode(F.array("a", "b")).alias("digest"), "a", "b", "n")
    nearest = sides.groupBy("digest").agg(F.max_by(F.struct("a", "b"), F.struct("n", "a", "b")).alias("pair")).select("pair.*").distinct()
    links = links.unionByName(stored(alike(nearest, texts), "links"))

    groups = connected(links)
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("group").alias(f"group_{side}")), side, "left")
    left = pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).join(nearest, ["a", "b"], "left_anti").select("a", "b")
    return connected(links.unionByName(stored(alike(left, texts), "links")))


def repeated_lines(df: DataFrame) -> DataFrame:
    """Positions (from 0) of the lines that repeat an earlier one, per document: ``id`` and ``repeated``."""
    lines = stored(lines_of(df), "lines")
    place = F.struct("id", "pos")
    first = stored(lines.groupBy("digest", "second").agg(F.min(place).alias("place"), F.count("*").alias("copies")), "first_lines")
    groups = stored(groups_of(df, lines, first).withColumnRenamed("node", "digest"), "line_groups")
    earliest = first.join(groups, "digest").groupBy("group").agg(F.min("place").alias("kept"))
    kept = first.join(groups.join(earliest, "group").drop("group"), "digest", "left").withColumn("kept", F.coalesce("kept", "place"))
    repeats = stored(kept.where("copies > 1 or kept <> place"), "repeats")
    # Fewer than HOT different lines can each hold more than one in HOT of all lines.
    hot = F.col("copies") > lines.count() / HOT
    keys, lines = ["digest", "second"], lines.select("id", "pos", "digest", "second")
    common = lines.join(F.broadcast(repeats.where(hot)), keys)
    others = with_membership(lines, "digest", repeats.where(~hot).select("digest")).where("_maybe").drop("_maybe").join(repeats.where(~hot), keys)
    return common.unionByName(others).where(F.col("kept") != place).groupBy("id").agg(F.collect_set("pos").alias("repeated"))


def without_repeated_lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """Every input row as the struct ``row``, its text without repeated lines, and their number ``dropped``."""
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    repeated = stored(repeated_lines(rows.select("id", "text").where("id is not null")), "repeated_lines")
    rows = with_membership(rows, "id", repeated.select("id"))
    joined = rows.where("_maybe").join(repeated, "id", "left")
    lines = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("repeated", at))
    left = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    changed = joined.select(F.col("row").withField(f"`{text}`", left).alias("row"), F.coalesce(F.size("repeated"), F.lit(0)).alias("dropped"))
    return rows.where(~F.col("_maybe")).select("row", F.lit(0).alias("dropped")).unionByName(changed)


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove lines that are alike to an earlier line of the corpus (by key, then position).

    Returns every input row with all its columns, the text without those lines, and
    ``_dropped``, their number; an input column of that name gives way to it.  Lines of
    under ``LEAST_CHARS`` letters stay, a null text stays null, and a document of nothing
    but repeated lines keeps an empty text.  An empty table stays empty.  Keys should be
    unique; rows that repeat one count as one document, a null key is left as it is.
    """
    return without_repeated_lines(df, key, text).select(*(F.col(f"row.`{c}`") for c in df.columns if c != "_dropped"), F.col("dropped").alias("_dropped"))
