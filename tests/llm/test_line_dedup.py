"""Repeated lines: runs that edited copies share, and what stays of small corpora."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from loanscope.llm import groups, line_dedup

SCHEMA = "doc_id long, text string, _line string, a int"


def edited_copy(line, changes, rng):
    """Words replaced in the line, or letters if it is short."""
    parts = line.split(" ") if len(line) >= 64 else list(line)
    for at in rng.sample(range(len(parts)), changes):
        parts[at] = "z" * len(parts[at]) if len(line) >= 64 else "z"
    return (" " if len(line) >= 64 else "").join(parts)


@pytest.mark.parametrize("words, changes", [(4, 1), (4, 2), (8, 3), (14, 1), (30, 3), (150, 14), (1000, 90)])
def test_edited_copies_share_a_block(spark, words, changes):
    rng = random.Random(words)
    lines = [" ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 8))) for _ in range(words)) for _ in range(200)]
    rows = [(i, line) for i, own in enumerate(lines) for line in (own, edited_copy(own, changes, rng))]
    prints = line_dedup.with_fingerprint(spark.createDataFrame(rows, "id int, line string").withColumn("length", F.length("line")))
    assert prints.groupBy("id").agg(F.collect_list("blocks").alias("b")).where("arrays_overlap(b[0], b[1])").count() >= 180


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_left_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(8):
        base = " ".join("".join(rng.choices("abcdefghijk", k=rng.randint(3, 8))) for _ in range(rng.choice([5, 20, 30])))
        texts += [edited_copy(base, rng.choice([0, 1, 1, 2]), rng) for _ in range(rng.choice([1, 2, 7]))]
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if distance(a, b) <= int(0.1 * max(len(a), len(b)) + 1e-9):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id for r in line_dedup.drop_repeated_lines(df).where("_dropped = 0").collect()}
    assert got == set(group)


@pytest.mark.parametrize("common", [4, 64])
def test_copies_are_found_among_many_lines_with_the_same_runs(spark, monkeypatch, common):
    # Every line is a choice of one phrase from each set, so no run of words belongs to one line and its copy alone.
    monkeypatch.setattr(line_dedup, "COMMON", common, raising=False)
    rng = random.Random(3)
    phrases = [[" ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(4)) for _ in range(4)] for _ in range(4)]
    lines = [" ".join(chosen) for chosen in itertools.product(*phrases)]
    copies = [line[:at] + "z" + line[at + 1:] for line in lines for at in [7 * rng.randrange(16) + 2]]
    df = spark.createDataFrame(list(enumerate(lines + copies)), "doc_id long, text string")
    dropped = {r.doc_id for r in line_dedup.drop_repeated_lines(df).where("_dropped = 1").collect()}
    assert dropped <= set(range(256, 512)) and len(dropped) >= 250


def test_lines_that_give_other_numbers_stay(spark):
    # Made up for the test.
    line = "revenue of the northern branch in {} was {} million and the board was content with the result of the year"
    df = spark.createDataFrame([(1, line.format(2019, 300)), (2, line.format(2020, 517)), (3, line.format(2019, 300) + "!")], "doc_id long, text string")
    assert [r._dropped for r in line_dedup.drop_repeated_lines(df).orderBy("doc_id").collect()] == [0, 0, 1]


def test_columns_with_names_of_the_operator_stay(spark):
    # Made up for the test.
    names = ["id", "row", "dropped", "repeated", "_maybe", "_id", "_repeated", "digest"]
    df = spark.createDataFrame([(i, "the same line of text in two documents", *names) for i in (1, 2)], ["doc_id", "text", *names])
    rows = line_dedup.drop_repeated_lines(df).orderBy("doc_id").collect()
    assert [r._dropped for r in rows] == [0, 1] and all(r[n] == n for r in rows for n in names)


def test_short_lines_with_one_edit_are_repeated(spark):
    # Lines and their misspelt copies are made up for the test.
    lines = ["the quick brown fox jumps over it", "subscribe to our weekly newsletter", "今天天气很好我们一起去公园散步吧然后回家吃晚饭看电视"]
    edited = ["the quick brown fax jumps over it", "subscribe to our weekly newspetter", "今天天气很好我们一起去公园跑步吧然后回家吃晚饭看电视"]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(lines + edited)], SCHEMA)
    assert [r._dropped for r in line_dedup.drop_repeated_lines(df).orderBy("doc_id").collect()] == [0, 0, 0, 1, 1, 1]


def test_one_line_of_each_group_stays(spark):
    rng = random.Random(8)
    line = lambda n=60: " ".join("".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(n))
    common, other, long = line(), line(), line(40_000)
    edited = common[:-1] + "x"
    texts = {9: f"{common}\n{line()}\nYes.", 1: f"Yes.\n{common.upper()}!\n{other}", 5: f"{edited}\n\nYes.", 7: None, 8: "", 3: other, 4: f"{long}\n{other} 12", 6: long, 2: "\n\n"}
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(df).collect()}
    assert all(got[i].text == texts[i] for i in (1, 7, 8, 2))
    assert got[9].text == "\n".join(texts[9].split("\n")[1:]) and got[4].text == long
    assert got[3].text == "" and got[6].text == "" and got[5].text == "\nYes."
    assert [got[i]._dropped for i in sorted(got)] == [0, 0, 1, 1, 1, 1, 0, 0, 1]
    assert got[1]._line == "x"


@pytest.mark.parametrize("texts", [[], [None], ["unlike anything else in this table at all"]])
def test_nothing_to_drop(spark, texts):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    assert [r.text for r in line_dedup.drop_repeated_lines(df).collect()] == texts


def test_membership_filter_never_misses_a_member(spark, monkeypatch):
    monkeypatch.setattr(groups, "FILTER_BITS", 1 << 17)
    df = spark.range(-3000, 3000).withColumn("_map", F.lit("x"))
    got = groups.with_membership(df, "id", df.where("id % 10 = 0").select("id")).collect()
    assert len(got) == 6000 and all(r._maybe for r in got if r.id % 10 == 0)
    assert sum(r._maybe for r in got) < 700
    assert not any(r._maybe for r in groups.with_membership(df, "id", df.where("false").select("id")).collect())


def test_lines_that_share_two_blocks_meet_even_if_those_have_one_mark(spark):
    # Blocks 1 and 65 set the same bit of the first number, and all small ones that of the second.
    blocks = {1: [1, 65, 2, 3], 2: [1, 65, 4, 5], 3: [2, 3 << 40, 5 << 30, 7 << 50]}
    rows = line_dedup.blocks_of(spark.createDataFrame([(i, 100, b) for i, b in blocks.items()], "digest long, length int, blocks array<long>"))
    alone = spark.createDataFrame([], "node long, group long")
    assert {(r.a, r.b) for r in line_dedup.all_pairs(rows, *line_dedup.keys_of(rows), alone).collect()} == {(1, 2)}
