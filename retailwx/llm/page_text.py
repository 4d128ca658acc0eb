"""Main text of web pages, by deducing the template that the pages of a host share.

Elements and telling names rule out menus, forms and the like.  What is left on a page can
still hold text of the template, in containers whose names tell nothing.  The words of the
template are those that recur alike and in order on the pages of the host.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.llm.tables import stored
from retailwx.session import broadcast_if_small

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that divide a page; others stay inside the text of their container.
CONTAINERS = frozenset(
    "html head body main article section nav header footer aside div form ul ol dl table figure menu dialog".split()
)
INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var wbr ins del".split()
)
# Elements, and words in their class, id or role, that hold something other than the article.
OTHER_ELEMENTS = frozenset("head nav header footer aside form menu dialog".split())
OTHER_WORDS = re.compile(
    r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|nav[a-z]*|menu|header|footer|sidebar|breadcrumbs?|comments?"
    r"|respond|replies|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|widget|disqus"
)
# Words that may stand beside them in a name: "site-header" is a header, "has-sidebar" no sidebar.
PLACE_WORDS = frozenset(
    "site page main top bottom primary secondary global mobile block box bar list links items section wrapper"
    " container inner group panel post posts article articles text icons buttons form slot unit reader readers user users visitor visitors thread area tree count".split()
)
# Elements whose names describe the page or the article, not something beside it.
PAGE_ELEMENTS = frozenset("html body main article".split())

# How often the words between those of the template are searched for nested parts of it.
DEPTH = 2

Path = tuple[str, ...]


def page_parts(page: str) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """Pieces of text with the containers around them and whether they are link text.

    A container is its element with its class, id and role.  Block elements add a line
    end, which later counts as white space between blocks.
    """
    path: list[tuple[str, str]] = []
    names: tuple[str, ...] = ()
    at, in_link = 0, False
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            yield names, page[at : found.start()], in_link
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag == "a":
                in_link = not found["end"]
            continue
        yield names, "\n", in_link
        if tag not in CONTAINERS:
            continue
        if not found["end"]:
            words = " ".join("".join(m) for m in _NAMED.findall(found["attributes"]))
            path.append((tag, f"{tag} {words}".strip().lower()))
        elif any(tag == open_tag for open_tag, _ in path):
            while path.pop()[0] != tag:
                pass
        names = tuple(name for _, name in path)
    if at < len(page):
        yield names, page[at:], in_link


def _names_other(name: str) -> bool:
    words = [w for w in re.split(r"[\W\d_]+", name) if w]
    other = [bool(OTHER_WORDS.fullmatch(w)) for w in words]
    return any(other) and all(o or w in PLACE_WORDS for o, w in zip(other, words))


@lru_cache(maxsize=50_000)
def is_other(container: str) -> bool:
    """Whether a container's element, or a whole name in its class, id or role, tells that it holds no article."""
    element, _, names = container.partition(" ")
    return element in OTHER_ELEMENTS or element not in PAGE_ELEMENTS and any(map(_names_other, names.split()))


def article_slots(paths: Iterable[Path]) -> set[Path]:
    """The main and article elements of a page.

    Articles in a container with a telling name, such as comments, count only on pages
    that have no others.
    """
    slots = {
        p for p in paths
        if p and p[-1].partition(" ")[0] in ("main", "article")
        and not any(c.partition(" ")[0] in OTHER_ELEMENTS for c in p)
    }
    return {p for p in slots if p[-1].partition(" ")[0] == "main" or not any(map(is_other, p))} or slots


class Line(NamedTuple):
    """A stretch of text between block elements, with the containers around it."""

    path: Path
    text: str
    in_article: bool


def page_lines(page: str) -> list[Line]:
    """The lines of a page that its own elements, names and links don't rule out.

    On a page with main or article elements only these count.  Text right inside a
    container is left out where most of it is links, unless nothing else is there.
    """
    pieces = list(page_parts(page))
    slots = article_slots({names for names, _, _ in pieces})
    holders = {slot[:depth] for slot in slots for depth in range(1, len(slot) + 1)}

    @lru_cache(maxsize=None)
    def judge(names: Path) -> tuple[bool, bool]:
        above = {names[:depth] for depth in range(1, len(names) + 1)}
        slot = above & slots
        kept = (not slots or bool(slot)) and not any(is_other(a[-1]) for a in above - holders)
        return kept, any(a[-1].partition(" ")[0] == "article" for a in slot)

    sizes: dict[Path, list[int]] = defaultdict(lambda: [0, 0])
    lines, held = [], []
    for names, text, in_link in [*pieces, ((), "\n", False)]:
        if text == "\n":
            joined = " ".join(html.unescape("".join(t for _, t in held)).split())
            if joined:
                lines.append(Line(held[0][0], joined, judge(held[0][0])[1]))
            held = []
        elif judge(names)[0]:
            held.append((names, text))
            sizes[names][in_link] += len(text.strip())

    def is_menu(line: Line) -> bool:
        plain, links = sizes[line.path]
        return links > plain and not line.in_article and line.path[-1:] and line.path[-1].partition(" ")[0] not in PAGE_ELEMENTS

    return [line for line in lines if not is_menu(line)] or lines


def tokens_of(line: Line) -> list[int]:
    """A number for each word of a line within its containers."""
    place = "\t".join(line.path)
    return [
        int.from_bytes(blake2b(f"{place}\t{word}".encode(errors="replace"), digest_size=8).digest(), "big", signed=True)
        for word in line.text.split()
    ]


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z]+://([^/?#]*)", 1))


def roles(words: Iterable[int], template: Container[int], depth: int) -> Iterator[tuple[int, int]]:
    """The role of each word of a page, and the role of the template's word before it.

    The same word can belong to a notice and to the article.  A word that is not in the
    template by itself is therefore told apart by the template's word before it, then by
    the word of the nested part before it, and so on down to ``depth``.
    """
    above = [0] * (depth + 1)
    for word in words:
        role, level = word, 0
        while level < depth and role not in template:
            role = (above[level] * 6364136223846793005 + role + 2**63) % 2**64 - 2**63
            level += 1
        yield role, above[depth - 1] if depth else 0
        if role in template:
            above[level:] = [role] + [0] * (depth - level)


def _page_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each page outside its articles, since articles may share passages."""
    for batch in batches:
        words = [
            [t for line in page_lines(page or "") if not line.in_article for t in tokens_of(line)]
            for page in batch.column("html").to_pylist()
        ]
        columns = [*(batch.column(n) for n in ("host", "a", "b")), pa.array(words, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["host", "a", "b", "words"])


def _recurring(pages: DataFrame, hosts: DataFrame, depth: int, least_pages: int, least_words: int) -> DataFrame:
    """Words that share their occurrences with the template or with a part of it: ``host, role, part``.

    A word's occurrence vector holds its count on every page of the host.  Each page has two
    random numbers, and a word's sums of count times number stand for the vector: words with
    equal sums form an equivalence class.  Words that come equally often on every page are
    the template.  Between two of its words there can be parts that only some pages have, or
    that a page repeats: classes of several words on most pages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, int, int], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
            for host, a, b, words, known in zip(*(c.to_pylist() for c in batch.columns)):
                template = frozenset(known or ())
                found = Counter(r for r in roles(words, template, depth) if r[0] not in template)
                for (role, above), times in found.items():
                    total = sums[host, role, above]
                    for i, value in enumerate((1, times, times * a, times * b)):
                        total[i] += value
            rows = [(*key, *total) for key, total in sums.items()]
            yield _batch(rows, "host role above seen times a b")

    whole = F.col("times") % F.col("pages") == 0
    each = F.expr("times div pages")
    everywhere = whole & (F.col("a") == each * F.col("all_a")) & (F.col("b") == each * F.col("all_b"))
    nested = F.lit(depth > 0) & (2 * F.col("seen") > F.col("pages")) & (F.size("class") >= least_words)
    return (
        pages.mapInArrow(count, "host string, role long, above long, seen long, times long, a long, b long")
        .groupBy("host", "role", "above").agg(*[F.sum(c).alias(c) for c in ("seen", "times", "a", "b")])
        .where(F.col("seen") >= least_pages)
        .groupBy("host", "above", "seen", "times", "a", "b").agg(F.collect_list("role").alias("class"))
        .join(hosts, "host").where(everywhere | nested)
        .select("host", F.explode("class").alias("role"),
                F.when(everywhere, F.lit(0)).otherwise(F.xxhash64("above", "a", "b")).alias("part"))
    )


def _in_order(pages: DataFrame, depth: int) -> DataFrame:
    """``host, role`` of the recurring words that keep their place among those of their part.

    Words of a template come in one order.  A word of the articles that happens to recur
    as often has other neighbours on other pages.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for host, words, known, found in zip(*(batch.column(n).to_pylist() for n in ("host", "words", "known", "found"))):
                parts = {f["role"]: f["part"] for f in found}
                last: dict[int, int] = {}
                before, after = defaultdict(set), defaultdict(set)
                for role, _ in roles(words, frozenset(known or ()), depth):
                    if role in parts:
                        previous = last.get(parts[role], 0)
                        before[role].add(previous)
                        after[previous].add(role)
                        last[parts[role]] = role
                rows.update((host, r, sum(before[r]) % 2**62, sum(after[r]) % 2**62) for r in before)
            yield _batch(list(rows), "host role before after")

    same = [F.min(c) == F.max(c) for c in ("before", "after")]
    return (
        pages.mapInArrow(neighbours, "host string, role long, before long, after long")
        .groupBy("host", "role").agg((same[0] | same[1]).alias("ordered")).where("ordered").select("host", "role")
    )


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    """Rows of a host and whole numbers."""
    columns = zip(*rows) if rows else [[]] * len(names.split())
    kinds = [pa.string(), *[pa.int64()] * (len(names.split()) - 1)]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names.split())


def host_templates(pages: DataFrame, least_pages: int = 3, least_words: int = 3) -> DataFrame:
    """The words of each host's template: ``host, template``.

    Words that recur alike and in order are found first over whole pages, then between the
    words found before, since a word can have one role in the template and others beside it.
    What recurs can't be told from fewer than ``least_pages`` pages.
    """
    # Below 2^31, so that sums over four billion pages fit.
    numbers = [F.pmod(F.xxhash64(F.lit(i), "page_id", "url"), F.lit(2**31 - 1)).alias(n) for i, n in enumerate("ab")]
    words = stored(
        pages.select(host_of(F.col("url")).alias("host"), "html", *numbers)
        .mapInArrow(_page_words, "host string, a long, b long, words array<long>"),
        "page-words",
    )
    hosts = words.groupBy("host").agg(
        F.count("*").alias("pages"), F.sum("a").alias("all_a"), F.sum("b").alias("all_b")
    ).where(F.col("pages") >= least_pages)
    words = words.where(F.size("words") > 0)
    found = pages.sparkSession.createDataFrame([], "host string, role long")
    for depth in range(DEPTH + 1):
        template = found.groupBy("host").agg(F.array_sort(F.collect_list("role")).alias("known"))
        known = words.join(broadcast_if_small(template, max_rows=50_000), "host", "left").select("host", "a", "b", "words", "known")
        recurring = stored(_recurring(known, hosts, depth, least_pages, least_words), "recurring-words")
        parts = recurring.groupBy("host").agg(F.collect_list(F.struct("role", "part")).alias("found"))
        ordered = _in_order(known.join(broadcast_if_small(parts, max_rows=50_000), "host"), depth)
        found = stored(found.unionByName(ordered), "template-words")
    return found.groupBy("host").agg(F.array_sort(F.collect_list("role")).alias("template"))


def main_text(page: str | None, template: Iterable[int] = ()) -> str:
    """The article of a page: its lines without those made of words of the template alone.

    Where nothing else is left, as on copies of one page, the template doesn't count.
    """
    lines, known = page_lines(page or ""), frozenset(template)
    own = lines
    if known:
        words = [[] if line.in_article else tokens_of(line) for line in lines]
        found = (role in known for role, _ in roles(chain.from_iterable(words), known, DEPTH))
        own = [line for line, held in zip(lines, words) if not all([next(found) for _ in held]) or line.in_article]
    return " ".join(line.text for line in own or lines)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of each page.

    Character references are decoded and white space becomes single spaces; nothing
    else of the article is dropped.  A null or empty page gives an empty text, a page
    without a host template is read by its own elements alone.  Repeated rows are
    answered as they come.  Rows with a null url count as one host.
    """
    templates = broadcast_if_small(host_templates(pages), max_rows=50_000)

    @F.arrow_udf("string")
    def read(page: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array((main_text(p, t or ()) for p, t in zip(page.to_pylist(), template.to_pylist())), pa.string())

    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    return rows.join(templates, "host", "left").select("page_id", "url", read("html", "template").alias("text"))
