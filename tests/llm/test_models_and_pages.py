import html
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retailwx.llm import page_text, quality_model, toxicity
from retailwx.llm.labelled import fold


def area_under_curve(score, label):
    order = np.argsort(score, kind="stable")
    rank = np.empty(len(score))
    rank[order] = np.arange(1, len(score) + 1)
    for value in np.unique(score):
        rank[score == value] = rank[score == value].mean()
    ones = label == 1
    return (rank[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())


def held_out(spark, folder, scored, name, folds, left_out):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.select("doc.doc_id", "score").join(labels, "doc_id").where(fold(F.col("doc_id"), folds) == left_out)
    pairs = np.array([(r["score"], r[name]) for r in rows.collect()])
    return pairs[:, 0], pairs[:, 1]


def test_fold_is_the_checksum_of_the_id(spark):
    got = spark.range(50).select("id", fold(F.col("id"), 5).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 5 for r in got)


def test_quality_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    model = quality_model.fit_quality_model(docs, labels, fold(F.col("doc_id"), 4) != 2)
    score, label = held_out(spark, folder, quality_model.with_quality(docs, model), "quality", 4, 2)
    assert area_under_curve(score, label) > 0.97
    assert ((score >= 0.7) == label).mean() > 0.97


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    model = toxicity.fit_toxicity_model(docs, labels, fold(F.col("doc_id"), 5) != 0)
    score, label = held_out(spark, folder, toxicity.with_toxicity(docs, model), "toxic", 5, 0)
    assert area_under_curve(score, label) > 0.95
    assert ((score >= 0.5) == label).mean() > 0.95


def test_models_without_labels(docs, spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").limit(0)
    assert quality_model.keep_good(docs, labels).count() == docs.count()
    model = toxicity.fit_toxicity_model(docs, labels)
    assert {r.score for r in toxicity.with_toxicity(docs, model).collect()} == {0.0}


def test_odd_documents_get_scores(docs, no_docs, spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet")
    for scored in (
        quality_model.with_quality(docs, quality_model.fit_quality_model(docs, labels)),
        toxicity.with_toxicity(docs, toxicity.fit_toxicity_model(docs, labels)),
    ):
        assert scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality_model.keep_good(no_docs, labels).columns == docs.columns


def test_trees_learn_a_step():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = quality_model.fit_trees(x[:2000], y[:2000])
    assert ((trees.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97


def test_statistics_of_empty_texts_are_zero():
    got = quality_model.document_statistics(pa.array([None, "", "Ab ab, ab"]))
    assert not got[:2].any() and got[2, 3] == 2 / 3


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><nav>";</script></head><body>
<div class="top-links"><a href="/a{i}">Link {i}</a> <a href="/b">More</a></div><nav><ul><li>Menu {i}</li></ul></nav>
<article class="post"><h1>Title {i}</h1><p>First <b>bo</b>ld &amp; text{i}<br>next<p>Second&nbsp;&eacute;
<aside>Advert</aside><form>Mail me</form><!-- hidden <p> --></article>
<div id="comments"><p>Reader {i} says no</p></div><footer>&copy; 2024</footer></body></html>"""


def test_article_of_a_page(spark):
    """Invented pages of one host, plus odd ones."""
    pages = [(i, f"https://News.example.com/{i}", PAGE.replace("{i}", str(i))) for i in range(12)]
    plain = [(20, "https://other.example.com/", "<p>Loose<p>text</body>"), (21, None, None), (22, "x", ""),
             (23, "https://other.example.com/2", "5 < 6 <b title='a>b'>bold</b> <unclosed"), (None, None, "<div><p>hey")]
    frame = spark.createDataFrame(pages + plain, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = {r.page_id: r.text for r in page_text.extract_pages(frame).collect()}
    for i in range(12):
        assert got[i] == f"Title {i} First bold & text{i} next Second é"
    assert [got[i] for i in (20, 21, 22, 23, None)] == ["Loose text", "", "", "5 < 6 bold", "hey"]
    assert page_text.extract_pages(frame.limit(0)).count() == 0


def extracted(spark, pages):
    rows = [(i, f"http://h.example.com/{i}", page) for i, page in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in sorted(page_text.extract_pages(frame).collect(), key=lambda r: r.page_id)]


@pytest.mark.parametrize("n", [1, 2, 8])
def test_menus_without_telling_names(spark, n):
    """A list of links is a menu by its content, however few pages the host has."""
    page = '<body><div class="x1"><a href="/">Home</a> <a href="/n">News</a></div><div class="x2"><p>Words {i}</p></div></body>'
    assert extracted(spark, [page.replace("{i}", str(i)) for i in range(n)]) == [f"Words {i}" for i in range(n)]


@pytest.mark.parametrize("around", ["<body>{}</body>", "<body><main>{}</main></body>"])
def test_text_of_the_template(spark, around):
    """Made-up pages with a notice, a share line and varying articles, in containers without telling names."""
    page = (
        "<div><p>We use cookies to make this site better. <b>Read more</b></div><div><h1>News {i}</h1>"
        "<p>On day {i} the shop sold the {i}th umbrella{more}.</p></div><div><div>All rights reserved</div></div>"
    )
    pages = [around.format(page.replace("{i}", str(i)).replace("{more}", " of the year" * (i % 2))) for i in range(8)]
    want = [f"News {i} On day {i} the shop sold the {i}th umbrella{' of the year' * (i % 2)}." for i in range(8)]
    assert extracted(spark, pages) == want


def test_words_of_the_template_that_articles_use_too(spark):
    """Made-up pages whose articles repeat words of the notice, in the same container."""
    page = "<body><div><p>We use cookies to make this site better.</p><p>Day {i}: {more}</p></div></body>"
    mores = [" ".join(["this site"] * (i % 3) + ["to make"] * (i % 2) + [f"word{i}"]) for i in range(8)]
    pages = [page.replace("{i}", str(i)).replace("{more}", more) for i, more in enumerate(mores)]
    assert extracted(spark, pages) == [f"Day {i}: {more}" for i, more in enumerate(mores)]


def test_parts_of_the_template_on_some_pages(spark):
    """Made-up pages, most with a notice, and with a varying number of entries under the article."""
    def page(i):
        notice = "<p>Orders placed today ship tomorrow</p>" * (i % 4 > 0)
        entries = f"<p>Written by a guest</p><p>Guest{i}</p>" * (i % 3 + 1)
        return f"<body><div>Welcome</div><div>{notice}<p>Story {i}</p></div><div>{entries}</div></body>"

    want = [" ".join([f"Story {i}"] + [f"Guest{i}"] * (i % 3 + 1)) for i in range(8)]
    assert extracted(spark, [page(i) for i in range(8)]) == want


def test_passages_that_articles_share_stay(spark):
    page = "<body><article><p>Words {i}</p><p>This text is free to copy.</p></article></body>"
    want = [f"Words {i} This text is free to copy." for i in range(6)]
    assert extracted(spark, [page.replace("{i}", str(i)) for i in range(6)]) == want
    assert extracted(spark, ["<body><div>The same page</div></body>"] * 4) == ["The same page"] * 4


@pytest.mark.parametrize("inner", ["main", "article", "div"])
def test_link_in_a_wrapper_leaves_the_article(spark, inner):
    page = f'<body><div id="page"><a href="#c">Skip to content</a><{inner}><p>Words {{i}}</p></{inner}></div></body>'
    rows = [(i, f"http://h.example.com/{i}", page.replace("{i}", str(i))) for i in range(6)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_pages(frame).collect()} == {i: f"Words {i}" for i in range(6)}


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><p>Words</p></body>',
    '<body class="sidebar"><p>Words</p></body>',
    '<body><main class="has-sidebar"><p>Words</p></main></body>',
    '<body><article class="post comments-open"><p>Words</p></article></body>',
    '<body><div class="has-sidebar"><p>Words</p></div></body>',
    '<body><div class="widget"><article><p>Words</p></article></div></body>',
    '<body><div class="social"><main><p>Words</p></main></div><div class="related"><article>More</article></div></body>',
])
def test_names_of_the_page_leave_its_article(page):
    assert page_text.main_text(page) == "Words"


@pytest.mark.parametrize("name", ["sidebar", "site-header", "cookie-banner", "related-posts", "widget-3", "ad", "x comments",
                                  "reader-comments", "comment-thread", "user-comments"])
def test_names_of_other_parts(name):
    other = f'<div class="{name}"><p>Other</p></div>'
    assert page_text.main_text(f"<body>{other}<div><p>Words</p></div></body>") == "Words"
    assert page_text.main_text(f"<body><main><p>Words</p>{other}</main></body>") == "Words"


def test_buttons_are_no_text():
    assert page_text.main_text("<body><article>Words<button>Share</button></article></body>") == "Words"


def test_comments_that_are_articles():
    comments = '<div id="comments"><article class="comment">Reader says no</article></div>'
    assert page_text.main_text(f"<body><article>Words</article>{comments}</body>") == "Words"


def test_pages_of_the_table(spark, data_dir):
    """Every article equals what its element holds, read by a simple pattern."""
    import re

    frame = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    source = {r.page_id: r.html for r in frame.collect()}
    for r in page_text.extract_pages(frame).collect():
        inside = re.search("<article>(.*)</article>", source[r.page_id], re.S)[1]
        inside = re.sub("</?(b|a|i|em|span)\\b[^>]*>", "", inside)
        assert r.text == " ".join(html.unescape(re.sub("<[^>]*>", " ", inside)).split())
