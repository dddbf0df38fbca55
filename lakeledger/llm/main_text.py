"""The main text of web pages, found by scoring the page's tree.

Every paragraph gives points for its length and its commas to the elements around it, fewer the
further up. Scores are discounted by the share of text that lies in links. The element with
the best score holds the article; siblings with a fair score belong to it too. What the
page itself marks as a menu, header, footer, sidebar, notice, advert, form or comments does not count.
Class names and ids are weaker marks than tags, for wrappers of the article are often called after
what stands beside it; an element so named counts if it holds most of the page's points.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.texts import slices

# Comments, elements whose content is no text, and tags; what is cut off at the page's end counts as whole.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|button)\b[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
CONTAINERS = frozenset("html body div section article main aside nav header footer form fieldset dialog menu table tbody thead tfoot tr td th ul ol dl blockquote figure details center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption caption summary legend title head option".split())
ARTICLES = frozenset(("article", "main"))
ASIDE_TAGS = frozenset("nav aside footer form fieldset dialog menu title head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
# Words in class names and ids that speak for something beside the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo promoted promotion related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
# With one of these words, a header is that of an article.
ARTICLE_NAMES = frozenset("article entry post story".split())
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def stands_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's tag, role or styles say that it is no part of an article."""
    if tag in ASIDE_TAGS or (tag == "header" and not in_article):
        return True
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true") or (name == "role" and value.lower() in ASIDE_ROLES):
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.IGNORECASE):
            return True
    return False


def named_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's class names or id suggest that it is no part of an article."""
    if not attributes or tag in ("html", "body", *ARTICLES):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id"):
            words = {word.lower() for word in NAME_WORDS.findall("".join(values))}
            found = words & ASIDE_NAMES
            if found and not (found == {"header"} and (in_article or words & ARTICLE_NAMES)):
                return True
    return False


def points(text: str, in_links: int) -> float:
    """What a block of text counts for."""
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - in_links / len(text))


class Page:
    """The containers of a page and the blocks of text in them, in page order."""

    def __init__(self, html: str):
        self.tags, self.parents, self.blocks = ["page"], [0], []
        aside, inside, named = [False], [False], [False]
        at, place, links, quiet, doubtful = 0, 0, 0, False, False
        doubts: list[bool] = []  # per block, whether its own names speak against it
        text: list[str] = []
        linked = 0

        def close():
            nonlocal text, linked
            joined = " ".join(unescape("".join(text)).split())
            if joined and not quiet and not aside[at]:
                self.blocks.append((at, joined, min(linked, len(joined))))
                doubts.append(doubtful)
            text, linked = [], 0

        for found in MARKUP.finditer(html):
            if found.start() > place:
                text.append(html[place : found.start()])
                linked += (found.start() - place) * (links > 0)
            place = found.end()
            tag = (found[3] or "").lower()
            if tag == "a":
                links = 0 if found[2] else 1
            elif tag == "br":
                text.append(" ")
            elif tag in BLOCKS:
                close()
                links = 0
                single = not found[2] and tag not in CONTAINERS
                quiet = single and stands_aside(tag, found[4], True)
                doubtful = single and named_aside(tag, found[4], True)
                if tag in CONTAINERS and not found[2]:
                    self.tags.append(tag)
                    self.parents.append(at)
                    aside.append(aside[at] or stands_aside(tag, found[4], inside[at]))
                    named.append(named_aside(tag, found[4], inside[at]))
                    inside.append(inside[at] or tag in ARTICLES)
                    at = len(self.tags) - 1
                elif tag in CONTAINERS:
                    open_ = at
                    while open_ and self.tags[open_] != tag:
                        open_ = self.parents[open_]
                    at = self.parents[open_] if open_ else at
        text.append(html[place:])
        close()
        if any(named) or any(doubts):
            self.drop_named(named, doubts)

    def drop_named(self, named: list[bool], doubts: list[bool]) -> None:
        """Drop what its names speak against, from the inside out, unless it holds most of the points still left.

        On a page that marks its article, such an element stays only if it holds that, too.
        """
        marked = [tag in ARTICLES for tag in self.tags]
        any_article = any(marked)
        for at in range(len(self.tags) - 1, 0, -1):
            marked[self.parents[at]] |= marked[at]
        worth = [points(text, in_links) for _, text, in_links in self.blocks]
        left, held, gone = sum(worth), [0.0] * len(self.tags), [False] * len(self.tags)
        kept = []
        for block, value, doubtful in zip(self.blocks, worth, doubts):
            if doubtful and 2 * value <= left:
                left -= value
            else:
                held[block[0]] += value
                kept.append(block)
        for at in range(len(self.tags) - 1, 0, -1):
            if named[at] and (2 * held[at] <= left + 1e-9 or (any_article and not marked[at])):
                left -= held[at]
                gone[at] = True
            else:
                held[self.parents[at]] += held[at]
        for at in range(1, len(gone)):
            gone[at] = gone[at] or gone[self.parents[at]]
        self.blocks = [block for block in kept if not gone[block[0]]]

    def best(self) -> set[int]:
        """The containers that hold the article: the best one, or the article element around it, and siblings with at least a fifth of its score."""
        score, size, linked = ([0.0] * len(self.tags) for _ in range(3))
        for at, text, in_links in self.blocks:
            size[at] += len(text)
            linked[at] += in_links
            value = points(text, in_links)
            for share in (1, 0.5, 0.25, 0.125):
                score[at] += value * share
                at = self.parents[at]
        for at in range(len(self.tags) - 1, 0, -1):
            size[self.parents[at]] += size[at]
            linked[self.parents[at]] += linked[at]
        score = [value * (1 - links / most) if most else 0.0 for value, links, most in zip(score, linked, size)]
        best = max(range(len(score)), key=score.__getitem__)
        above = best
        while above and self.tags[above] not in ARTICLES:
            above = self.parents[above]
        best = above or best  # the page may say itself where the article begins and ends
        return {best} | {at for at in range(1, len(score)) if best and self.parents[at] == self.parents[best] and score[at] >= 0.2 * score[best]}

    def text(self) -> str:
        """The article's blocks, one a line."""
        if not self.blocks:
            return ""
        chosen = self.best()
        within = [at in chosen for at in range(len(self.tags))]
        for at in range(1, len(within)):
            within[at] = within[at] or within[self.parents[at]]
        return "\n".join(text for at, text, _ in self.blocks if within[at])


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add the column ``text`` to every page: its article, one block a line, with single spaces.

    The whole page is read. Null and empty pages, and pages of nothing but menus and the like, get
    an empty text. The HTML column is left out of the result; a former column ``text`` is replaced.
    """
    kept = [name for name in pages.columns if name not in (html_column, "text")]

    def extract(batches):
        for batch in slices(batches, html_column):
            texts = [Page(html).text() if html else "" for html in batch.column(html_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(texts, pa.string())], [*kept, "text"])

    columns = [F.col(f"`{name}`") for name in kept]
    return pages.select(*columns, F.col(f"`{html_column}`")).mapInArrow(extract, pages.select(*columns, F.lit("").alias("text")).schema)
