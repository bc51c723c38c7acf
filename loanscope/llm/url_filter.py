"""URL filter: host and path rules first, a weighted term vocabulary for the rest.

An Aho-Corasick automaton finds the terms of a URL in one pass.  A hit counts where it
stands alone between non-letters.  One strict term, or several different soft terms,
reject the URL.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that reject a URL on their own.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "warez", "keygen")
#: Terms that reject a URL only together with others.
SOFT_TERMS = ("adult", "sex", "nude", "erotic", "casino", "poker", "betting", "jackpot", "viagra", "pills", "torrent", "crack")
SOFT_HITS = 2
#: (host and path prefix, verdict); a rule also holds for all subdomains of its host.
HOST_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return ascii_lower(host), path


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, else nulls."""
    rule = verdict = F.lit(None).cast("string")
    for prefix, says in sorted(rules, key=lambda r: len(r[0])):  # the longest is asked first
        name, slash, rest = prefix.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, prefix).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def term_hits(strict: Iterable[str], soft: Iterable[str]):
    """A function of URLs: numbers of strict hits and of different soft terms."""
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("strict_hits int, soft_hits int")
    def count(urls: pd.Series) -> pd.DataFrame:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in (*strict, *soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        strict_terms, rows = set(strict), []
        for url in urls:
            text = f" {(url or '').lower()} "
            found = [term for end, term in automaton.iter(text)
                     if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()]
            rows.append((sum(t in strict_terms for t in found), len(set(found) - strict_terms)))
        return pd.DataFrame(rows, columns=["strict_hits", "soft_hits"])

    return count


def judge_urls(df: DataFrame, key: str = "page_id", url: str = "url", rules: Iterable[tuple[str, str]] = HOST_RULES,
               strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS, soft_hits: int = SOFT_HITS) -> DataFrame:
    """Judge every URL.

    Returns one row per input row: the key, ``host``, ``path``, ``rule`` (null where none
    fits), ``verdict`` (allow or block), ``strict_hits`` and ``soft_hits``.  A null URL or
    one without ``://`` has an empty host and path; a null URL is allowed.  Repeated rows
    stay repeated, and other columns of the input are not read.
    """
    host, path = url_parts(F.col("_url"))
    parts = df.select(F.col(key), F.col(url).cast("string").alias("_url")).select(
        key, host.alias("host"), path.alias("path"), term_hits(strict, soft)("_url").alias("_hits"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    hits = F.col("_hits")
    by_terms = F.when((hits.strict_hits >= 1) | (hits.soft_hits >= soft_hits), "block").otherwise("allow")
    return parts.select(key, "host", "path", rule.alias("rule"), F.coalesce(verdict, by_terms).alias("verdict"),
                        hits.strict_hits.alias("strict_hits"), hits.soft_hits.alias("soft_hits"))
