"""Corpus operators over web pages."""

from __future__ import annotations

import base64
import hashlib
import html
import os
import re

from starmart.llm import page_text, url_filter, web_archives

#: Made-up pages of one template, with a null page, a null URL, and a repeated row.
ARTICLE = (
    "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><div class='ad'>Buy</div>"
    "<article><h1>News &amp; more</h1><p><b>First</b>\n  part<br>two.<p>Second.{}</article><div id='comments'><p>Nice!</div><footer>&copy;</footer></body></html>"
)
PAGES = [
    (1, "http://www.Example.com/en/a?b", ARTICLE.format("")), (2, "http://www.example.com/en/b", ARTICLE.format("<p>Third.")), (3, "https://a.example.net/es/x#y", None),
    (4, None, ARTICLE.format("")), (5, "no address", ""), (5, "no address", ""), (6, "http://example.com", "<p>alone"), (7, "http://other.org/en/", ARTICLE.format("")),
]


def pages(spark):
    return spark.createDataFrame([(*page, "own") for page in PAGES], "page_id long, url string, html string, host string")


def test_main_text(spark):
    found = sorted((row.page_id, row.text, row.n_chars) for row in page_text.extract_text(pages(spark)).collect())
    article = "News & more First part two. Second."
    texts = [(1, article), (2, article + " Third."), (3, ""), (4, article), (5, ""), (5, ""), (6, "alone"), (7, article)]
    assert found == [(key, text, len(text)) for key, text in texts]


def test_each_template_of_a_host_keeps_its_text(spark):
    # Made-up pages of one host: optional parts that never nest in each other, and pages with and without an article.
    bodies = ["<div><p>A</div>", "<article><p>B</article>", "<div><section><p>C</section></div>", "<div>D</div><article>E</article>"]
    rows = [(n, "http://one.example.com/", f"<html><body>{body}</body></html>") for n, body in enumerate(bodies)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {row.page_id: row.text for row in found.collect()} == {0: "A", 1: "B", 2: "C", 3: "E"}


def test_template_text_goes_and_marked_articles_stay(spark):
    # Made-up pages: a notice without any mark beside each story, and class words around and within articles.
    repeated = [f"<div><h1>Title {n}</h1><p>Story {n}</p></div>{'<p>Extra</p>' * (n == 1)}<div>Write to us.</div>" for n in range(3)]
    marked = [
        '<main class="has-sidebar"><p>A</main>', '<article class="comments-open"><p class="notice">Old</p>B<p>C</article>', '<div class="has-sidebar"><p>D</div>',
        '<article><ul><li class="promo"><p>Buy</p><p>now</p><li>E</ul><div class="comments"><article class="comment">Nice</article></div></article>',
        '<div class="sidebar-right"><article>F</article></div>',
    ]
    rows = [(n, "http://one.example.com/", body) for n, body in enumerate(repeated)] + [(10 + n, f"http://{n}.example.com/", body) for n, body in enumerate(marked)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    expected = {n: f"Title {n} Story {n}{' Extra' * (n == 1)}" for n in range(3)} | {10: "A", 11: "B C", 12: "D", 13: "E", 14: "F"}
    assert {row.page_id: row.text for row in found.collect()} == expected


def test_only_the_wrapper_tells_template_text(spark, monkeypatch):
    # Made-up pages without an article; 120 of them, so that their wrappers are aligned in turn.
    rows = [(n, "http://one.example.com/", f"<div>Join us</div><div><p>Story {n}</div>") for n in range(120)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {row.text for row in page_text.extract_text(df).collect()} == {f"Story {n}" for n in range(120)}
    anything = page_text.infer_wrappers(df.selectExpr("'one.example.com' AS host", "html")).selectExpr("host", """'["#"]' AS wrapper""")
    monkeypatch.setattr(page_text, "infer_wrappers", lambda pages: anything)
    assert {row.text for row in page_text.extract_text(df).collect()} == {f"Join us Story {n}" for n in range(120)}


def test_articles_that_pages_share_stay_whole(spark):
    shared = "<article><h1>Same title</h1><p>Same beginning.<p>{}</article>"  # made-up near copies of one article
    rows = [(n, "http://one.example.com/", shared.format(f"End {n}.")) for n in range(4)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {row.text for row in found.collect()} == {f"Same title Same beginning. End {n}." for n in range(4)}


def test_very_long_pages_are_aligned():
    a, b = ([f"{name}{n}" for n in range(20_000)] for name in "ab")
    wrapper = page_text.aligned(["html", *a], ["html", *b])
    assert wrapper[0] == "html" and len(wrapper) == 40_001


def test_wrapper_covers_optional_and_repeated_parts():
    streams = [page_text.folded([token for token, _ in page_text.read_page(page)]) for page in (ARTICLE.format(""), ARTICLE.format("<p>x<p>y").replace("</html>", ""))]
    wrapper = page_text.aligned(*streams)
    assert ("?", "/html") in wrapper and any(item[0] == "+" for item in wrapper if isinstance(item, tuple))


def test_archives_return_what_was_written(spark):
    found = sorted((row.page_id, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to or 0) for row in web_archives.archive_pages(pages(spark)).collect())
    raw = [(key, (html or "").encode()) for key, _, html in PAGES]
    last = {payload: max(key for key, other in raw if other == payload) for _, payload in raw}
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert found == sorted((key, len(p), digest(p), "response" if last[p] == key else "revisit", 0 if last[p] == key else last[p]) for key, p in raw)


def test_url_rules_and_models(spark):
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.filter_urls(pages(spark)).collect()}
    assert url_filter.filter_urls(pages(spark)).count() == len(PAGES)
    assert found[1] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert found[3] == ("a.example.net", "/es/x", "net/es/", "block")
    assert found[6][:3] == ("example.com", "", None) and found[4][:3] == found[5][:3] == ("", "", None)


def test_url_models_learn_from_the_rules(spark):
    rows = [(n, f"http://good{n % 7}.com/story/{n}") for n in range(200)] + [(500 + n, f"http://casino{n % 7}.net/es/win/{n}") for n in range(200)]
    rows += [(1000, "http://good1.org/story/5"), (1001, "http://casino2.org/es/win/7")]
    found = {row.page_id: row.verdict for row in url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (found[1000], found[1001]) == ("allow", "block")


def test_empty_tables(spark):
    none = pages(spark).limit(0)
    assert page_text.extract_text(none).count() == url_filter.filter_urls(none).count() == web_archives.archive_pages(none).count() == 0


def test_all_pages_equal_a_plain_reading_of_their_articles(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    table = spark.read.parquet(f"{folder}/pages.parquet")
    expected = {}
    for row in table.collect():  # one article to a page, made of headings and paragraphs
        article = re.search(r"<article>(.*?)</article>", row.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1|br)>", article[1]) if article else []
        texts = (" ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split()) for block in blocks)
        expected[row.page_id] = " ".join(filter(None, texts))
    assert {row.page_id: row.text for row in page_text.extract_text(table).collect()} == expected
