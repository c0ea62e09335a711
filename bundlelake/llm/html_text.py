"""Extract the main text of web pages by the ratio of text to tags.

A streaming parser turns the page into blocks of text. Each block's ratio of
characters to tags is smoothed with its neighbours' by a Gaussian, and the
ratios are clustered into two groups by a threshold. The high group marks the
content. The article or main element around most of it is taken, or else the
smallest element that holds all of it, and its blocks are joined.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.storage import read_table

# Elements that never belong to the main text.
LEFT_OUT = frozenset("""head nav footer aside form script style noscript template button select textarea
    dialog iframe object svg canvas menu""".split())
# Whole names in class, id or role that mark such parts, in lower case with hyphens.
LEFT_OUT_NAMES = frozenset("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer header menu modal nav navbar
    navigation newsletter notice popup promo promotion related replies respond search share sharing sidebar social
    sponsor sponsored subscribe toolbar widget
    ad-banner ad-container ad-slot cookie-banner cookie-consent cookie-notice main-menu main-nav nav-bar nav-menu
    newsletter-signup page-footer related-articles related-links related-posts search-box search-form share-buttons
    share-links site-footer site-header site-nav social-links social-media social-share widget-area""".split())
COMMENT_NAMES = frozenset("""comment comments comment-body comment-form comment-list comments-area comments-section
    disqus replies respond""".split())
# Their ids are targets of links and tell what the text is about.
LINK_TARGETS = frozenset("h1 h2 h3 h4 h5 h6 section p dt dd a".split())
# Elements that end a line of text.
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table
    tbody td tfoot th thead title tr ul""".split())
CONTAINERS = frozenset("article body div main section table td".split())
# An element without end tag ends where the next of its kind begins.
SELF_ENDING = frozenset("p li dd dt td th tr option".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SMOOTHING = 1.0
CONTENT_SHARE = 0.75

_NAME_JOINTS = re.compile(r"(?<=[a-z])(?=[A-Z])|_")


def _names(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """The names in class, id and role of an element, in lower case with hyphens."""
    kinds = ("class", "role") if tag in LINK_TARGETS else ("class", "id", "role")
    return {_NAME_JOINTS.sub("-", name).lower() for k, v in attrs if v and k in kinds for name in v.split()}


class _Part:
    """An element that its name, or being a form, marks as not belonging to the main text."""

    def __init__(self, place: tuple[int, int], outer: int, in_article: bool) -> None:
        self.place, self.outer, self.in_article = place, outer, in_article
        self.size, self.articles, self.mains = 0, 0, 0


class _Blocks(HTMLParser):
    """Collects (text, tags, element) of each block outside the parts that are left out.

    Parts that begin at a place in ``kept`` are not left out.
    """

    def __init__(self, kept: frozenset[tuple[int, int]] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.kept = kept
        self.parts = [_Part((0, 0), 0, False)]  # the first is the page outside of all others
        self._inside = [0]  # part of each open element, -1 in elements that never count
        self.blocks: list[tuple[str, int, int]] = []
        self.parents = [-1]  # of the containers, by number
        self.kinds = [""]  # their tags
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, left out
        self._text: list[str] = []
        self._tags = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, self._tags, self._open[-1][1]))
        self._text, self._tags = [], 0

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:], self._inside[i:]
                return
            if tag in SELF_ENDING and self._open[i][0] in CONTAINERS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._tags += 1
        if tag in EMPTY:
            return
        if tag in SELF_ENDING:
            self._close(tag)
        _, container, out = self._open[-1]
        names, part = _names(tag, attrs), self._inside[-1]
        named = tag not in ("html", "body") and bool(names & COMMENT_NAMES) or (
            tag not in ("html", "body", "article", "main") and bool(names & LEFT_OUT_NAMES))
        page_header = tag == "header" and not any(t in ("article", "main") for t, *_ in self._open)
        if page_header or tag in LEFT_OUT and tag != "form":
            out, part = True, -1
        elif part >= 0 and (named or tag == "form") and self.getpos() not in self.kept:
            self.parts.append(_Part(self.getpos(), part, any(t == "article" for t, *_ in self._open)))
            out, part = True, len(self.parts) - 1
        elif part >= 0:
            self.parts[part].articles += tag == "article"
            self.parts[part].mains += tag == "main"
        if tag in CONTAINERS:
            self.parents.append(container)
            self.kinds.append(tag)
            container = len(self.parents) - 1
        # Inner elements of a part that is left out may have its name.
        if out or tag in CONTAINERS or tag in SELF_ENDING or tag in LEFT_OUT or tag == "header":
            self._open.append((tag, container, out))
            self._inside.append(part)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe", "object", "canvas"):  # others stay open whatever the slash says
            self._close(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._inside[-1] >= 0:
            self.parts[self._inside[-1]].size += len(data.strip())
        if not self._open[-1][2]:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()

    def wrongly_left_out(self) -> frozenset[tuple[int, int]]:
        """Places of the parts that hold the article, or most of the text and no article stands beside them."""
        page = self.parts[0]
        articles, mains = page.articles, page.mains
        for part in reversed(self.parts[1:]):  # outer parts come first
            outer = self.parts[part.outer]
            outer.size, outer.articles, outer.mains = (
                outer.size + part.size, outer.articles + part.articles, outer.mains + part.mains)
        return frozenset(p.place for p in self.parts[1:]
                         if not articles and (p.articles or p.mains and not mains)
                         or 2 * p.size > page.size and (p.in_article or not articles))


def content_blocks(ratios: np.ndarray) -> np.ndarray:
    """Which blocks are content: smooth the text-to-tag ratios and split them into two clusters."""
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach / SMOOTHING) ** 2 / 2)
    around = np.pad(ratios, 3, mode="edge")
    smooth = np.convolve(around, weights / weights.sum(), mode="valid")
    threshold = smooth.mean()
    for _ in range(20):
        high = smooth >= threshold
        if high.all():
            break
        threshold = (smooth[high].mean() + smooth[~high].mean()) / 2
    return smooth >= threshold


def _parsed(html: str, kept: frozenset[tuple[int, int]] = frozenset()) -> _Blocks:
    parser = _Blocks(kept)
    parser.feed(html)
    parser.close()
    return parser


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by spaces; empty if there is none."""
    parser = _parsed(html or "")
    if kept := parser.wrongly_left_out():
        parser = _parsed(html or "", kept)
    if not parser.blocks:
        return ""
    sizes = np.array([len(text) for text, *_ in parser.blocks], dtype=float)
    content = content_blocks(sizes / (1 + np.array([tags for _, tags, _ in parser.blocks])))
    held: dict[int, float] = defaultdict(float)
    for i in np.flatnonzero(content):
        element = parser.blocks[i][2]
        while element >= 0:
            held[element] += sizes[i]
            element = parser.parents[element]
    # Containers are numbered from the outside to the inside.
    total = sizes[content].sum()
    around = [max(e for e, size in held.items() if size >= CONTENT_SHARE * total)]
    while parser.parents[around[-1]] >= 0:
        around.append(parser.parents[around[-1]])
    outermost = {parser.kinds[e]: e for e in around}
    article = outermost.get("article", outermost.get("main", max(e for e, size in held.items() if size >= total)))
    inside = {article}
    for element in range(article + 1, len(parser.parents)):
        if parser.parents[element] in inside:
            inside.add(element)
    return " ".join(text for text, _, element in parser.blocks if element in inside)


def extract_text(pages: DataFrame) -> DataFrame:
    """(``page_id``, ``url``, ``text``, ``n_chars``) for each row of ``pages``.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Character
    references are decoded, white space in a block becomes one space. Null and
    empty pages, and those without text outside menus and the like, have an empty text.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select("page_id", "url", text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
