"""Url rules and main-text extraction."""

from __future__ import annotations

import html
import re

from fareline.llm import main_text, url_filter


def verdict(url, rules):
    """The longest rule that fits, found by trying all."""
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=("allow", None, None))
    return host, path, best[1] and best[1] + best[2], best[0]


def test_urls_against_trying_every_rule(spark, data_root):
    #: Made up for the test: ports, queries, missing parts, capitals, lookalike hosts.
    urls = [None, "", "no scheme", "http://", "http://NET", "http://net/", "HTTP://A.Example.NET/en/x?y#z", "http://example.net/en"]
    urls += ["http://notnet/x", "http://x.org:80/fr/", "http://x.org/fr/a://b.net/", "http://a.example.com/de/\n/x", "x://É.net/é", "//a.net/"]
    urls += [r.url for r in spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet")).select("url").collect()]
    pages = spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, rule string, key string")
    many = [("block", f"h{i}.example.org", f"/{'a' * (i % 7)}") for i in range(500)] + list(url_filter.RULES)
    for rules in (list(url_filter.RULES), many, []):
        found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
        assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in found) == sorted(
            (i, h, p, r or "", v) for i, u in enumerate(urls) for h, p, r, v in [verdict(u, rules)] * 2
        )


def test_articles_of_real_pages(spark, data_root):
    pages = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
    sources = {r.page_id: r.html for r in pages.collect()}
    for r in main_text.extract_main_text(pages).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", sources[r.page_id], re.DOTALL)[1]
        assert r.text == " ".join(html.unescape(re.sub(r"</?(p|h1|br)>", " ", re.sub(r"</?b>", "", article))).split())


def test_another_layout_and_odd_pages(spark):
    #: Made up for the test.
    page = """<body><div id="menu"><a href=/>Home</a></div><script>if (a<b) "</p>"</script><main><h1>On &lt;trees&gt;</h1>
    <p>Trees grow <b>slow</b>ly, and most of them live for a very long time &amp; stand still.</p><p>They do.</p></main>
    <div class="comments"><p>I like trees very much, thank you for the text!</p></div><footer>All rights reserved</footer>"""
    odd = [None, "", "<", "<p", "<!--", "<div class='x", "<script>", "</p></p>", "<nav><a>x</a></nav>", "<p>" * 3000]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate([page, *odd])], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found[0] == (
        "On <trees> Trees grow slowly, and most of them live for a very long time & stand still. They do."
    )
    assert all(found[i + 1] is not None for i in range(len(odd))) and found[1] == found[2] == found[9] == ""


def test_parsing_of_closed_pictures_open_paragraphs_and_quotes():
    page = "<article><p title=it's>One<svg/> two <svg viewBox='0 0'/>three<aside class=side><p>Four<p>Five</aside><p id='a>b'>Six"
    found = [(text, "in:aside" in features, "in:article" in features) for text, features in main_text.blocks(page)]
    assert found == [("One two three", False, True), ("Four", True, True), ("Five", True, True), ("Six", False, True)]
