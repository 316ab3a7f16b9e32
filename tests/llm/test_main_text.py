"""Main text of pages (all pages are made up for the tests, or come from the test tables)."""

import html
import re
import time

import pytest

from streamgauge.llm.main_text import is_main, learn_blocks, page_texts, text_blocks
from streamgauge.llm.page_examples import labelled_pages

TREE = learn_blocks(labelled_pages())
LONG = "many words make up this long paragraph of the page and it goes on and on " * 4


def extracted(page):
    return "\n".join(text for text, row in zip(*text_blocks(page), strict=True) if is_main(TREE, row))


def test_labelled_pages_are_learned():
    for page in labelled_pages():
        texts, rows = text_blocks(page)
        assert [is_main(TREE, row) for row in rows] == [text.startswith("+") for text in texts]


def test_article_without_its_surroundings():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href="/">Home</a></nav>
    <article><h1>A &amp; B</h1><!-- <p>no</p> --><p class="lead">x&nbsp;<b>y</b>
    z<p>Yes.</p><div class='ad-slot'>Buy now, it is cheap</div><script>var a = "</p><p>";</script><p>1 < 2
    </article><section id="comments"><p>I agree with all of this.</p></section><footer>&copy; us</footer>"""
    assert extracted(page) == "A & B\nx y z\nYes.\n1 < 2"


def test_page_without_an_article_element():
    page = f"<div><a href=1>One</a> <a href=2>Two</a></div><p>{LONG}</p><p>{LONG}</p><div><a href=3>Three</a></div>"
    assert extracted(page) == "\n".join([LONG.strip()] * 2)


def test_odd_pages():
    for page in (None, "", "<", "<p", "<!--", "<script>", "</div></p>", "<a>" * 1000, "<div>" * 2000 + "&#0;"):
        assert "<p" not in extracted(page)
    assert extracted("<article>" + "<p>word</p>" * 20_000) == "\n".join(["word"] * 20_000)


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post comments-open"><p>The text.</p></article><article>Next</article>',
        "<div class='content has-sidebar'><article><p>The text.</p></article><div class=sidebar>Other</div></div>",
        "<form id=login><article><p>The text.</p></article></form>",
        "<head><title>T</title><meta name=a><body><article><p>The text.</p></article>",
        "<head><title>T</title><article><p>The text.</p></article>",
        "<article><a title=it's>The</a> <i title=isn't>text.</i></article>",
        '<article><p class=x">The text.</p><p title="a > b"></p></article>',
        "<article><select><p>The text.</p></article>",
        "<article><p>The text.</p></article><section class=comments><article>I have read all of this text.</article></section>",
        "<article><!--> <p>The text.</p><!-- <p>no</p> --!></ no></article>",
    ],
)
def test_unusual_markup_keeps_the_article(page):
    assert extracted(page).split("\n")[0] == "The text."
    assert not {"Other", "I have read all of this text.", "no", "T"} & set(extracted(page).split("\n"))


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div>x", "<!", "<a b=\"", "<select>", "<button", "<div></section>", "<svg></svg", "</ ", "<p a='"])
def test_broken_pages_take_time_in_proportion(part):
    start = time.monotonic()
    text_blocks("<section>" + part * 100_000)
    assert time.monotonic() - start < 20


def test_null_page_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", None), (2, None, "<article>A</article>")], "page_id long, url string, html string")
    for name, rows in (("some", pages), ("none", pages.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/pages.parquet")
    assert {tuple(x) for x in page_texts(spark, f"{tmp_path}/some").collect()} == {(1, "u", "", 0), (2, None, "A", 1)}
    assert page_texts(spark, f"{tmp_path}/none").count() == 0


def test_every_page_gives_its_article(spark, sf001):
    for row in page_texts(spark, sf001).join(spark.read.parquet(f"{sf001}/pages.parquet"), "page_id").collect():
        article = re.search("<article>(.*?)</article>", row.html, re.DOTALL)[1].replace("<br>", " ")
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split("</?(?:p|h1)>", article))
        assert row.text == "\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
