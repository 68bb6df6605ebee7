"""Page and vector jobs on small rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ordwise.llm import html_text, url_templates, vector_search, web_archive

PAGES = "page_id long, url string, html string, text string"


def test_main_text_leaves_furniture_out():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
      <div class="ad">Buy this now</div><article><h1>Head &amp; line</h1><p><b>First   part<br>goes on.
      <p>Short.</p><div class=advert>Inside</div><p>Last one.</article><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "Head & line\n\nFirst part goes on.\n\nShort.\n\nLast one."


def test_main_text_without_article_element():
    text = "A sentence of the article that is long enough to stand out. " * 5
    page = f"<div><a href=x>Home</a> <a href=y>News</a></div><p>{text}</p><p>End.</p><form>Mail</form><p>Tail</p>"
    assert html_text.main_text(page) == f"{text.strip()}\n\nEnd."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("attributes", ['class="layout with-sidebar"', 'id="search-results"', 'class="widget"'])
def test_main_text_inside_elements_named_like_furniture(attributes):
    text = "A sentence of the article that is long enough to stand out. " * 5
    for inner in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
        page = f"<body><div {attributes}>{inner}</div><div class='ad'>Buy this</div></body>"
        assert html_text.main_text(page) == text.strip()
    form = f"<form><nav>Menu</nav><main><p>{text}</p></main></form>"
    assert html_text.main_text(form) == text.strip()
    each = "".join(f"<div class='elementor-widget'><p>{i} {text}</p></div>" for i in range(3))
    assert html_text.main_text(f"<body>{each}</body>").count("\n\n") == 2


@pytest.mark.parametrize("container", ["body", "div"])
@pytest.mark.parametrize("between", ["<div class='ad'>Buy this</div>", "<aside>See also</aside>"])
def test_main_text_goes_on_after_an_advert(container, between):
    long, closing = "A long paragraph. " * 170, "This closing paragraph is short."
    page = f"<{container}><p>{long}</p>{between}<p>{closing}</p></{container}>"
    assert html_text.main_text(page) == f"{long.strip()}\n\n{closing}"


SENTENCES = "A sentence of the article that is long enough to stand out. " * 5


@pytest.mark.parametrize("comments", [
    "<section class='comments'><article><p>{}</p></article></section>", "<div id='post-comments'><p>{}</p></div>",
    "<ol class='comment-list'><li id='comment-17'><article class='comment-body'><p>{}</p></article></ol>",
    "<div class='sidebar-right'><p>{}</p></div>", "<aside><p>{}</p></aside>"])
@pytest.mark.parametrize("page", ["<body><article><p>{}</p></article>{}</body>", "<body><div><p>{}</p></div>{}</body>",
                                  "<body><main><p>{}</p>{}</main></body>"])
def test_main_text_without_longer_comments_and_sidebars(page, comments):
    """The remarks of readers are made up for the test."""
    assert html_text.main_text(page.format(SENTENCES, comments.format("I think otherwise. " * 200))) == SENTENCES.strip()


@pytest.mark.parametrize("container", ["body", "div"])
def test_main_text_keeps_a_short_paragraph_after_links(container):
    links = "".join(f"<li><a href='{i}'>Source {i}</a></li>" for i in range(4))
    page = f"<{container}><ul>{links}</ul><p>{SENTENCES * 4}</p><ul>{links}</ul><p>The end.</p><ul>{links}</ul></{container}>"
    assert html_text.main_text(page).split("\n\n") == [
        (SENTENCES * 4).strip(), *(f"Source {i}" for i in range(4)), "The end."]


def test_archives_give_back_every_page(spark, tmp_path):
    long = "ü" * 700
    rows = [(1, "http://a/", long, "x"), (2, None, long, "x"), (3, "http://a/\r\nb c", "short", None),
            (4, "http://b/", "short", None), (5, "http://c/", None, None), (6, "http://d/", long, None)]
    index = web_archive.write_archives(spark.createDataFrame(rows, PAGES).repartition(2), str(tmp_path / "warc"))
    got = {r.page_id: r for r in web_archive.read_records(index).collect()}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        revisit = page_id in (1, 2)
        assert tuple(got[page_id]) == (page_id, len(payload), hashlib.sha1(payload).hexdigest(),
                                       "revisit" if revisit else "response", 6 if revisit else None)
    assert [r.page_id for r in web_archive.read_records(index.filter("page_id = 4")).collect()] == [4]


def test_url_rules_and_templates(spark):
    urls = {0: "https://WWW.Example.net/en/1?x", 1: "http://example.net/de/1#t", 2: "http://a.example.com/de/9",
            3: "http://b.org", 4: None, 5: "no scheme", 6: "http://fr.org/fr/"}
    spam = {10 + i: f"http://shop.example.com/buy-{i}" for i in range(40)}
    pages = spark.createDataFrame([(i, u, None, None) for i, u in (urls | spam).items()], PAGES)
    rules = (*url_templates.RULES, *((f"shop.example.com", f"/buy-{i}", "block") for i in range(1, 4)))
    got = {r.page_id: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == (
        "www.example.net", "/en/1", "example.net/en/", "allow")
    assert (got[1].rule, got[1].verdict, got[2].verdict, got[6].verdict) == ("net/", "block", "block", "allow")
    assert all((got[i].path, got[i].rule, got[i].verdict) == ("", None, "allow") for i in (3, 4, 5))
    assert {got[i].template for i in spam} == {"/*"}
    assert {got[i].verdict for i in spam} == {"block"}


def test_nearest_vectors_equal_brute_force(spark):
    x = np.random.default_rng(0).standard_normal((600, 24)).astype(np.float32)
    x[100:140] = x[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [
        (1000, None, 1), (1001, [0.0] * 24, 1), (1002, [float("nan")] * 24, 1), (1003, [None, 1.0], 1), (1020, [2.0], 1)]
    coded = vector_search.encode(spark.createDataFrame(rows, "vec_id long, embedding array<float>, length int"))
    found: dict[int, list] = {}
    for r in vector_search.nearest(coded.filter("vec_id % 20 = 0"), coded).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for q, neighbours in found.items():
        score = (x.astype(float) * x[q].astype(float)).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:20]
        hits += len({i for i, _ in neighbours} & set(order))
        assert all(abs(score[i] - s) < 1e-9 for i, s in neighbours)
    assert hits >= 0.99 * 20 * len(found)
