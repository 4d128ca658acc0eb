"""Decides by their addresses which web pages to read: site rules first, then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that rule a page out on their own.
STRICT_TERMS = (
    "camgirls", "casino", "casinos", "cialis", "escorts", "fetish", "hardcore", "hentai", "jackpot", "milf",
    "malware", "nudes", "onlyfans", "phishing", "porn", "porno", "pornstar", "roulette", "sexcam", "sportsbook",
    "striptease", "torrents", "viagra", "warez", "xxx",
)
# Words that also stand in honest addresses: only several different ones together rule a page out.
SOFT_TERMS = (
    "ads", "adult", "adults", "affiliate", "banner", "bet", "bets", "betting", "bingo", "bonus", "cams", "cash", "cheap",
    "clicks", "coupon", "crack", "crypto", "dating", "deals", "discount", "drugs", "farm", "free", "gambling", "hot",
    "keygen", "loans", "lottery", "mature", "naked", "nude", "payday", "pharmacy", "pills", "poker", "popup", "prize",
    "replica", "seo", "sex", "sexy", "slots", "spam", "steroids", "teens", "track", "tracker", "tracking", "webcam",
    "win", "winner", "x",
)


class SiteRule(NamedTuple):
    """A verdict on a host, its subdomains and the paths below ``site``, written ``host/path``."""

    verdict: str
    site: str


RULES = (
    SiteRule("block", "net/"),
    SiteRule("allow", "example.net/en/"),
    SiteRule("block", "example.com/de/"),
    SiteRule("allow", "org/fr/"),
)


class Vocabulary(NamedTuple):
    """Terms to look for; ``least_soft`` different soft ones weigh as much as one strict one."""

    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    least_soft: int = 2


@lru_cache(maxsize=8)
def _automaton(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for weight, terms in ((1, vocabulary.soft), (vocabulary.least_soft, vocabulary.strict)):
        for term in terms:
            found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def terms_in(address: str, vocabulary: Vocabulary = Vocabulary()) -> dict[str, int]:
    """Different terms of the vocabulary in an address, with their weights.

    A term counts only where no letter stands next to it: ``sex`` isn't in ``essex``.
    """
    text = unquote(address).lower()
    hits = {}
    if vocabulary.strict or vocabulary.soft:
        for last, (term, weight) in _automaton(vocabulary).iter(text):
            start = last + 1 - len(term)
            if not text[last + 1 : last + 2].isalpha() and not (start and text[start - 1].isalpha()):
                hits[term] = weight
    return hits


def by_host(rules: Iterable[SiteRule]) -> dict[str, list[tuple[str, SiteRule]]]:
    """Path prefixes and rules of each host."""
    table: dict[str, list[tuple[str, SiteRule]]] = {}
    for rule in rules:
        host, slash, path = rule.site.partition("/")
        table.setdefault(host, []).append((slash + path, rule))
    return table


def rule_for(host: str, path: str, table: dict[str, list[tuple[str, SiteRule]]]) -> SiteRule | None:
    """The longest rule that fits; of equally long ones that of the longer host."""
    best = None
    while True:
        for prefix, rule in table.get(host, ()):
            if path.startswith(prefix) and (best is None or len(rule.site) > len(best.site)):
                best = rule
        _, dot, host = host.partition(".")
        if not dot:
            return best


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty where ``://`` is missing."""
    known = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(known, r"(?s)^.*?://([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(known, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_pages(
    pages: DataFrame, rules: Sequence[SiteRule] = RULES, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """``page_id, host, path, rule, verdict, terms`` of each page.

    The longest rule that fits decides.  Without one, the terms found in host and path
    do: ``block`` when their weights reach that of one strict term, else ``allow``.

    The rules travel with each task, so they are meant to be a list kept by hand or a
    blocklist of up to some hundred thousand sites.  Pages without an address are
    allowed, with empty host and path.  Repeated rows are answered as they come.
    """
    table = by_host(rules)

    @F.arrow_udf("struct<rule:string,verdict:string,terms:array<string>>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
            rule, hits = rule_for(host, path, table), terms_in(host + path, vocabulary)
            verdict = rule.verdict if rule else "block" if sum(hits.values()) >= vocabulary.least_soft else "allow"
            rows.append({"rule": rule and rule.site, "verdict": verdict, "terms": sorted(hits)})
        return pa.array(rows, pa.struct([("rule", pa.string()), ("verdict", pa.string()), ("terms", pa.list_(pa.string()))]))

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parts.withColumn("found", judge("host", "path")).select("page_id", "host", "path", "found.*")
