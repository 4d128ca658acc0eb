from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailwx.llm import queries, url_filter
from retailwx.llm.url_filter import SiteRule, Vocabulary

# Made-up addresses with the verdicts they must get.
ADDRESSES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("no-scheme.net/casino", "", "", None, "allow"),
    ("https://Shop.Example.NET/EN/a", "shop.example.net", "/EN/a", "net/", "block"),
    ("https://shop.example.net/en/a?x=1#y", "shop.example.net", "/en/a", "example.net/en/", "allow"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://a.org/fr/xxx", "a.org", "/fr/xxx", "org/fr/", "allow"),
    ("http://a.org/de/xxx", "a.org", "/de/xxx", None, "block"),
    ("http://a.org/%78xx/1", "a.org", "/%78xx/1", None, "block"),
    ("http://essex.org/casinopolis", "essex.org", "/casinopolis", None, "allow"),
    ("http://cheap-cheap.org/", "cheap-cheap.org", "/", None, "allow"),
    ("http://cheap.org/pills2", "cheap.org", "/pills2", None, "block"),
    ("http://a.com:80/de/\nx://b", "a.com:80", "/de/\nx://b", None, "allow"),
    ("http://a.example.com/de/", "a.example.com", "/de/", "example.com/de/", "block"),
    ("://net/", "net", "/", "net/", "block"),
    ("http://ÀB.İ.org/", "Àb.İ.org", "/", None, "allow"),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, a[0], "x") for i, a in enumerate(ADDRESSES)] + [(0, None, "x"), (None, "http://a.org/" + "a" * 200_000, "x")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("verdict", F.lit("y"))


def test_rules_then_terms(pages):
    got = Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages).collect())
    want = Counter((i, *a[1:]) for i, a in enumerate(ADDRESSES))
    want.update([(0, "", "", None, "allow"), (None, "a.org", "/" + "a" * 200_000, None, "allow")])
    assert got == want


def by_hand(host, path, rules):
    fits = [
        r for r in rules
        if ("." + host).endswith("." + r.site.split("/")[0]) and path.startswith("/" + r.site.split("/", 1)[1])
    ]
    return max(fits, key=lambda r: (len(r.site), len(r.site.split("/")[0])), default=None)


def test_longest_rule_wins():
    rules = [SiteRule("block", s) for s in ("com/", "a.com/", "com/b/", "a.com/b/c", "b.a.com/", "com/b", "x.org/")]
    for host in ("com", "a.com", "b.a.com", "ba.com", "org", "x.org", ""):
        for path in ("", "/", "/b", "/b/", "/b/c/d", "/bc"):
            assert url_filter.rule_for(host, path, url_filter.by_host(rules)) == by_hand(host, path, rules)


def test_other_vocabulary(pages):
    words = Vocabulary(strict=(), soft=("essex", "polis", "casinopolis", "org"), least_soft=3)
    assert url_filter.terms_in("essex.org/casinopolis", words) == {"essex": 1, "org": 1, "casinopolis": 1}
    blocked = url_filter.judge_pages(pages, (), words).where("verdict = 'block'").collect()
    assert [r.host for r in blocked] == ["essex.org"]
    assert url_filter.judge_pages(pages, (), Vocabulary((), ())).where("verdict = 'block'").isEmpty()


def test_all_pages_are_judged(spark, data_dir):
    got = queries.page_verdicts(spark, f"{data_dir}/sf0.001")
    assert got.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert got.count() == spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").count()
    assert url_filter.judge_pages(spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").limit(0)).count() == 0
