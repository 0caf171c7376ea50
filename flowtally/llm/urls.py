"""Rejects web addresses by host rules and by a weighted vocabulary.

Host rules come first: each allows or blocks a host with all its subdomains,
from a path on; the longest rule that fits decides. Every other address is
searched for the vocabulary's terms in one pass of an Aho-Corasick automaton.
A term counts only between characters that are neither letters nor digits. A
strict term rejects alone; soft terms reject when enough different ones occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HostRule:
    host: str
    path: str
    verdict: str


HOST_RULES = (
    HostRule("com", "/", "allow"),
    HostRule("example.com", "/en/", "block"),
    HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"),
    HostRule("net", "/fr/", "block"),
)

#: Terms that mark an unwanted page alone.
STRICT_TERMS = (
    "blackjack", "camgirls", "casino", "escorts", "hentai", "pokies", "porn", "porno", "redtube",
    "sexcams", "slots", "viagra", "warez", "xhamster", "xnxx", "xvideos", "xxx",
)

#: Terms that also occur on ordinary pages.
SOFT_TERMS = (
    "adult", "bet", "betting", "bonus", "cam", "cams", "cheap", "cialis", "crack", "dating",
    "discount", "erotic", "escort", "free", "gamble", "girls", "hot", "keygen", "live", "loan",
    "loans", "naked", "nude", "pharmacy", "pills", "poker", "replica", "sex", "sexy", "torrent",
    "win", "x",
)

#: Different soft terms that reject together.
SOFT_LIMIT = 2


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for a null or an address without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_rule(host: Column, path: Column, rules: tuple[HostRule, ...] = HOST_RULES) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, else null."""
    out = F.lit(None).cast("struct<name:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        named = F.struct(F.lit(r.host + r.path).alias("name"), F.lit(r.verdict).alias("verdict"))
        out = F.when(fits, named).otherwise(out)
    return out


def vocabulary_hits(
    url: Column, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS
) -> Column:
    """How many different ``strict`` and ``soft`` terms the address holds. Case
    doesn't matter; null has none."""
    weights = {t: "strict" for t in strict} | {t: "soft" for t in soft if t not in strict}

    @F.arrow_udf("strict int, soft int")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for column in batches:
            rows = []
            for value in column.to_pylist():
                url, found = (value or "").lower(), set()
                for last, term in automaton.iter(url) if url else ():
                    first = last - len(term)
                    if not (first >= 0 and url[first].isalnum() or url[last + 1 : last + 2].isalnum()):
                        found.add(term)
                n = sum(weights[t] == "strict" for t in found)
                rows.append({"strict": n, "soft": len(found) - n})
            yield pa.array(rows, pa.struct([("strict", pa.int32()), ("soft", pa.int32())]))

    return count(url)


def judge_url(
    url: str | Column,
    rules: tuple[HostRule, ...] = HOST_RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> Column:
    """``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (``allow``
    or ``block``) of a web address. A null or empty address is allowed."""
    url = F.col(url) if isinstance(url, str) else url
    host, path = url_host(url), url_path(url)
    rule, hits = host_rule(host, path, rules), vocabulary_hits(url, strict, soft)
    rejected = (hits["strict"] > 0) | (hits["soft"] >= soft_limit)
    verdict = F.coalesce(rule["verdict"], F.when(rejected, "block").otherwise("allow"))
    return F.struct(
        host.alias("host"), path.alias("path"), rule["name"].alias("rule"), verdict.alias("verdict")
    )
