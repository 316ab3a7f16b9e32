"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks of text at its block-level tags. Each block is
described by its word count and link density and those of the blocks before and
after it, and by where it stands: inside or outside the page's article, and under
an element that names itself as a menu, advert, comment list and so on. A
decision tree learned from a small labelled table says which blocks are kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.llm.page_examples import labelled_pages

#: A quoted value stands right after an equals sign only; what is never closed goes on to the page's end.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
TOKEN = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)", re.DOTALL
)
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "title", "noscript", "template", "textarea", "svg", "iframe", "select", "button"}
#: Those of them that last to the end of the page if they are never closed.
RAW = {"script", "style", "title", "textarea"}
#: Elements that don't end a block of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = set("article main section div nav header footer aside form ul ol table dialog body".split())
#: Elements, and words in class or id, that mark what surrounds an article.
SURROUNDINGS = set(
    "nav footer aside form dialog ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies login menu modal navbar navigation newsletter notice popup promo related reply replies "
    "share sidebar social sponsor sponsored subscribe widget".split()
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


class _Element:
    """An open container. ``mark`` is 1 if a part of its names is a surrounding's, and 2 if a whole name or its tag is."""

    __slots__ = ("article", "mark", "name", "parent", "surrounding", "words")

    def __init__(self, name: str, parent: _Element | None, attributes: str):
        self.name, self.parent, self.words, self.surrounding = name, parent, 0, False
        #: The outermost article that it lies in, which may be itself.
        self.article = parent.article if parent and parent.article else self if name in ("article", "main") else None
        inside = self.article not in (None, self)
        whole = {word for value in NAMED.findall(attributes) for word in value.strip("\"'").lower().split()}
        parts = {name} | {part for word in whole for part in re.split("[^a-z]+", word)}
        aside = SURROUNDINGS if inside else SURROUNDINGS | {"header"}
        self.mark = 0 if name == "body" or not parts & aside else 2 if (whole | {name}) & aside else 1


class _Block:
    def __init__(self, within: _Element | None):
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.within = within


def text_blocks(page: str | None) -> tuple[list[str], np.ndarray]:
    """The page's blocks of text in order, and one row of features for each.

    Character references are decoded and white space becomes single spaces. The
    time grows with the page's length, however broken its markup is.
    """
    elements: list[_Element] = []
    within, still_open, unclosed = None, Counter(), set()
    blocks, links, at = [_Block(None)], 0, 0
    page = page or ""
    while at < len(page):
        token = TOKEN.search(page, at)
        text = html.unescape(page[at : token.start() if token else len(page)])
        blocks[-1].parts.append(text)
        if links:
            blocks[-1].linked.append(text)
        if not token:
            break
        at, (closing, name, attributes) = token.end(), (token[1], (token[2] or "").lower(), token[3] or "")
        if name in HIDDEN:
            if not closing and not attributes.endswith("/") and name not in unclosed:
                end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, at)
                if end:
                    at = end.start()
                elif name in RAW:
                    break
                else:
                    unclosed.add(name)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            blocks[-1].parts.append(" ")
        elif name and name not in INLINE:
            if name in CONTAINERS and not closing:
                within = _Element(name, within, attributes)
                elements.append(within)
                still_open[name] += 1
            elif name in CONTAINERS and still_open[name]:
                found = None
                while found != name:
                    found, within = within.name, within.parent
                    still_open[found] -= 1
            links = 0
            blocks.append(_Block(within))
    full = [(" ".join("".join(b.parts).split()), b) for b in blocks]
    full = [(text, block) for text, block in full if text]
    _mark_surroundings(elements, full)
    return [text for text, _ in full], _features(full)


def _mark_surroundings(elements: list[_Element], full: list[tuple[str, _Block]]) -> None:
    """Set which elements surround the article. Neither the longest article nor what it lies in does, whatever its class.

    Articles under a whole name of a surrounding, such as single comments, are only
    taken for the longest if there are no others.
    """
    for text, block in full:
        if block.within and block.within.article:
            block.within.article.words += text.count(" ") + 1
    strong: dict[_Element | None, bool] = {None: False}
    for element in elements:
        strong[element] = element.mark == 2 or strong[element.parent]
    articles = [x for x in elements if x.article is x]
    longest = max(articles, key=lambda x: (not strong[x], x.words), default=None)
    while longest:
        longest.mark, longest = 0, longest.parent
    for element in elements:
        element.surrounding = element.mark > 0 or (element.parent is not None and element.parent.surrounding)


def _features(full: list[tuple[str, _Block]]) -> np.ndarray:
    """Surrounding; article; words and link density of the block before, the block and the one after."""
    words = np.array([0, *(text.count(" ") + 1 for text, _ in full), 0], float)
    linked = np.array([0, *(len("".join(b.linked).split()) for _, b in full), 0], float)
    density = linked / np.maximum(words, 1)
    inside = np.array([bool(b.within and b.within.article) for _, b in full], float)
    # 1 inside the article, -1 outside of it, 0 on a page without one.
    article = 2 * inside - 1 if inside.any() else inside
    around = [x[k : k + len(full)] for k in range(3) for x in (words, density)]
    return np.stack([[float(bool(b.within and b.within.surrounding)) for _, b in full], article, *around], axis=1)


def grow_tree(rows: np.ndarray, main: np.ndarray, depth: int = 6):
    """A decision tree as nested (feature, cut, below, above), with the share of main rows in its leaves."""
    best = (_impurity(main), None)
    for feature in range(rows.shape[1]) if depth and 0 < main.mean() < 1 else ():
        values = np.unique(rows[:, feature])
        for cut in (values[:-1] + values[1:]) / 2:
            below = rows[:, feature] <= cut
            best = min(best, (_impurity(main[below]) + _impurity(main[~below]), (feature, cut)), key=lambda x: x[0])
    if best[1] is None:
        return float(main.mean())
    feature, cut = best[1]
    below = rows[:, feature] <= cut
    return feature, cut, grow_tree(rows[below], main[below], depth - 1), grow_tree(rows[~below], main[~below], depth - 1)


def _impurity(main: np.ndarray) -> float:
    return len(main) * main.mean() * (1 - main.mean())


def is_main(tree, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, cut, below, above = tree
        tree = below if row[feature] <= cut else above
    return tree >= 0.5


def learn_blocks(pages: list[str]):
    """The decision tree for pages whose main blocks start with +."""
    found = [text_blocks(page) for page in pages]
    main = np.array([text.startswith("+") for texts, _ in found for text in texts])
    return grow_tree(np.concatenate([rows for _, rows in found]), main)


def main_text(tree) -> Callable[[Column], Column]:
    """A function of an HTML column: its main blocks, joined by line breaks (empty if there are none)."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        found = (zip(*text_blocks(page), strict=True) for page in pages)
        return pd.Series(["\n".join(text for text, row in blocks if is_main(tree, row)) for blocks in found], dtype=object)

    return extract


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    found = pages.select("page_id", "url", main_text(learn_blocks(labelled_pages()))(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
