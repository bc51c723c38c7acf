"""Per-document operators against plain statements of their results, on small odd tables."""

import os
import random
import re

import pytest

from loanscope.llm import language_id, license_scan, passages, sentencepiece_bpe, url_filter

#: A clashing name for every column that the operators work with.
SCHEMA = "doc_id long, text string, lang string, score double, n_words long, items string, ids string"


def documents(spark, texts, lang=None):
    rows = [(i, t, lang[i] if lang else None, 0.5, 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_coding_equals_the_library(spark, model):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(3)
    parts = ["the", " ", "  ", "\n", "ing", "é", "日本", "😀", "▁", "</s>", "<0x41>", "tion", "q", "\t", "a" * 90]
    texts = ["", None, " ", "x" * 500, "word " * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]
    library = SentencePieceProcessor(model_proto=model)
    for row in sentencepiece_bpe.encode_and_decode(documents(spark, texts), model).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert list(row.ids) == ids and row.decoded == library.decode(ids)


def test_urls_are_judged_by_rules_then_terms(spark):
    cases = {
        "http://Sub.Example.ORG/es/x?y": ("sub.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://a.org/": ("a.org", "/", "org/", "allow"), "https://a.org?x": ("a.org", "", None, "allow"),
        "http://myorg/": ("myorg", "/", None, "allow"), "https://x.com/de/porn": ("x.com", "/de/porn", "com/de/", "block"),
        "https://x.net/xxx/": ("x.net", "/xxx/", None, "block"), "https://x.net/sussex/adults": ("x.net", "/sussex/adults", None, "allow"),
        "https://x.net/casino-casino": ("x.net", "/casino-casino", None, "allow"), "https://poker.net/casino": ("poker.net", "/casino", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "a\nb://h\nx/p": ("h\nx", "/p", None, "allow"),
    }
    urls = list(cases)
    df = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for row in url_filter.judge_urls(df).collect():
        assert (row.host, row.path, row.rule, row.verdict) == cases[urls[row.page_id]], urls[row.page_id]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": ["tion", "the", "ing", "er"], "bb": ["ch", "ung", "der", "ü"], "cc": ["eau", "qu", "é", "ou"]}
    text = lambda name: " ".join("".join(rng.choices(syllables[name], k=3)) for _ in range(30))
    langs = [name for name in syllables for _ in range(30)]
    fitted = language_id.fit(documents(spark, [text(n) for n in langs], langs))
    unseen = [text(n) for n in langs] + [None, "", "12 ½ !", "tionthe " * 400_000]
    got = {r.doc_id: r._language for r in language_id.predict(documents(spark, unseen), fitted).collect()}
    assert [got[i].lang for i in range(len(unseen))] == [*langs, "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.fit(documents(spark, ["a", None], [None, "aa"]))
    assert language_id.predict(documents(spark, ["abc"]), nothing).first()._language.lang == "und"


def test_licence_phrases_and_notices(spark):
    texts = ["CC-BY cc by, Cc by", "Licensed under the Apache License, Version 2.0.", "apache license of version two", None, "",
             "x " * 50_000 + "This work is licensed under the GNU General Public License, version 3. All rights reserved", "accc by by cc"]
    got = {r.doc_id: r for r in license_scan.scan(documents(spark, texts)).collect()}
    assert list(got[0].places) == [0, 2, 4] and got[0].labels == ["cc-by"] and got[0].n_words == 6
    assert got[1].labels == ["apache-2.0"] and got[1].score == pytest.approx(1)
    assert got[5].labels == ["gpl", "gpl-3.0", "reserved"] and got[5].places == [50_007, 50_012]
    assert all(got[i].labels == [] and got[i].score == 0 for i in (2, 3, 4, 6))


def plain_passages(text, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, content in items:
        own = split(content)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(words), len(hit), found


@pytest.mark.parametrize("pass_words", [10**6, 8])
def test_passages_equal_a_plain_search(spark, monkeypatch, pass_words):
    monkeypatch.setattr(passages, "PASS_WORDS", pass_words)
    monkeypatch.setattr(passages.passes, "__defaults__", (pass_words,))
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choices(["a", "B", "c.", "Éa", "d-e"], k=n))
    items = [(i, text(rng.randint(1, 12))) for i in range(3, 12)] + [(20, None), (21, ""), (22, "a a a a a a a"), (22, "a a a a a a a")]
    texts = [text(rng.randint(0, 60)) for _ in range(80)] + [None, "", "a " * 3000, "zzz"]
    frame = spark.createDataFrame(items, "item_id long, text string")
    for row in passages.find_passages(documents(spark, texts), frame, window=5).collect():
        assert (row.n_words, row.n_hit, set(row["items"])) == plain_passages(texts[row.doc_id], items, 5)


@pytest.mark.parametrize("pass_words", [10_000, 3])
def test_rows_that_repeat_a_key_keep_their_own_passages(spark, monkeypatch, pass_words):
    monkeypatch.setattr(passages, "PASS_WORDS", pass_words)
    df = spark.createDataFrame([(1, "a b c d"), (1, "d c b a"), (None, "e f g h"), (None, "h g f e")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d"), (2, "e f g h")], "item_id long, text string")
    got = passages.find_passages(df, items, window=4).collect()
    assert sorted((str(r.doc_id), r.n_hit) for r in got) == [("1", 0), ("1", 4), ("None", 0), ("None", 4)]


def test_passages_without_items(spark):
    frame = spark.createDataFrame([], "item_id long, text string")
    row = passages.find_passages(documents(spark, ["a b"]), frame).first()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])


def test_all_notices_of_one_text_are_found(spark):
    notices = "\n".join(notice for _, notice, _ in license_scan.TEMPLATES)
    df = spark.createDataFrame([(0, notices)] + [(i, "plain words of a text under the sun") for i in range(1, 30)], "doc_id long, text string")
    labels = {r.doc_id: set(r.labels) for r in license_scan.scan(df).collect()}
    assert labels[0] >= {label for label, _, _ in license_scan.TEMPLATES} and not labels[1]
