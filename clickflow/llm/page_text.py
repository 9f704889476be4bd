"""Main text of web pages from flat text blocks.

A page is read once into its text blocks in order.  Each block is described by
its number of words and share of linked characters, those of the blocks before
and after it, whether an element around it is named as something other than
content (surely, as for a menu, an advert or reader comments, or perhaps, as for an alert or
something related), and whether it lies in the page's article.  Where names leave it open, the
blocks around it decide: a line among links belongs to a menu, the same line among text doesn't.  A name doesn't count on an element that holds most of the page's text: such
a wrapper is named after its layout.  A decision tree trained on the small table below picks the blocks of
the main text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as part of the page.  The head is not among them, since its end tag may be missing and
# all that it may hold is.
UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "iframe", "object"}
# Elements that begin and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section summary table tbody td
tfoot th thead tr ul""".split())
# Elements that hold blocks and end where their end tag says.
HOLDERS = {"article", "aside", "blockquote", "details", "dialog", "div", "dl", "figure", "footer", "form", "header", "main", "menu",
           "nav", "ol", "search", "section", "table", "ul"}
# Elements whose end tag may be missing, and the elements that end them then; any other block ends a paragraph too.
ENDED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
ARTICLE = {"article", "main"}
OTHER_TAGS = {"aside", "dialog", "footer", "menu", "nav", "search"}
# Words in class, id and role that name something other than content.
OTHER_NAMES = set("""ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
complementary contentinfo cookie cookies dialog disqus footer form login menu modal nav navbar navigation newsletter notice
popup promo promotion promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget widgets""".split())
# Those that may as well name a part of the main text.
UNSURE_NAMES = {"alert", "banner", "notice", "related", "search", "share", "sharing", "social", "toolbar", "widget"}
# Names of what readers wrote, which may be longer than the main text.
READER_NAMES = {"comment", "comments", "disqus", "replies"}
# Class names that tell what a page has, such as "no-sidebar", and not what the element is.
ABOUT_PAGE = re.compile(r"\b(?:has|have|no|with|without)[-_][\w-]*")

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "named", "in_article")
# Labelled blocks: the features above, then 1 for main text.  ``links`` are shares of linked characters; ``named`` is 1 for a
# sure name, 0.5 for an unsure one and 0 for none; ``in_article`` is 1 inside an article, 0 outside the page's article and 0.5 on pages without one.
LABELLED = np.array([
    # Pages with an article: titles, paragraphs, short lines and lists inside it.
    [9, 0, 6, 0, 80, 0, 0, 1, 1], [80, 0, 9, 0, 60, 0.1, 0, 1, 1], [60, 0.1, 80, 0, 3, 0, 0, 1, 1], [3, 0, 60, 0, 45, 0, 0, 1, 1],
    [2, 0, 12, 1, 150, 0, 0, 1, 1], [1, 0, 4, 1, 0, 0, 0, 1, 1], [12, 0.6, 70, 0, 40, 0, 0, 1, 1], [4, 1, 50, 0, 30, 0, 0, 1, 1],
    [250, 0.02, 8, 0, 12, 0.2, 0, 1, 1], [15, 0, 20, 0, 25, 0.5, 0, 1, 1], [6, 0, 1, 1, 7, 0, 0, 1, 1], [30, 0.3, 2, 0, 5, 1, 0, 1, 1],
    # Named elements inside and outside it: adverts, comments, share bars, menus, footers, notices.
    [8, 0, 90, 0, 70, 0, 1, 1, 0], [45, 0, 90, 0, 30, 0, 1, 1, 0], [120, 0, 30, 0, 45, 0.1, 1, 1, 0], [3, 1, 60, 0, 3, 1, 1, 1, 0],
    [1, 1, 0, 0, 1, 1, 1, 0, 0], [2, 1, 1, 1, 2, 1, 1, 0, 0], [9, 0, 1, 1, 11, 0, 1, 0, 0], [12, 0.1, 110, 0, 0, 0, 1, 0, 0],
    [70, 0, 12, 0, 60, 0, 1, 0, 0], [25, 0.2, 200, 0, 10, 1, 1, 0, 0],
    # Outside the page's article without a telling name.
    [5, 0, 0, 0, 1, 1, 0, 0, 0], [40, 0, 3, 1, 9, 0, 0, 0, 0], [14, 0.5, 90, 0, 4, 1, 0, 0, 0], [85, 0.1, 60, 0, 0, 0, 0, 0, 0],
    # Pages without an article: long or surrounded text against link lists and short lines among them.
    [90, 0, 5, 0, 70, 0, 0, 0.5, 1], [70, 0.1, 90, 0, 40, 0, 0, 0.5, 1], [35, 0.05, 70, 0, 6, 0, 0, 0.5, 1], [22, 0, 40, 0, 55, 0, 0, 0.5, 1],
    [6, 0, 35, 0, 65, 0, 0, 0.5, 1], [8, 0, 3, 1, 90, 0, 0, 0.5, 1], [28, 0.2, 3, 1, 3, 1, 0, 0.5, 1], [160, 0.15, 0, 0, 0, 0, 0, 0.5, 1],
    [2, 1, 3, 1, 2, 1, 0, 0.5, 0], [4, 1, 60, 0, 5, 1, 0, 0.5, 0], [12, 0.9, 8, 0.9, 10, 1, 0, 0.5, 0], [40, 0.8, 5, 1, 35, 0.9, 0, 0.5, 0],
    [3, 0, 2, 1, 4, 1, 0, 0.5, 0], [7, 0, 4, 1, 2, 0, 0, 0.5, 0], [6, 0.3, 5, 0.5, 0, 0, 0, 0.5, 0], [5, 0, 0, 0, 3, 1, 0, 0.5, 0],
    [50, 0.05, 60, 0, 5, 1, 0, 0.5, 1], [110, 0.1, 30, 0, 2, 0, 0, 0.5, 1], [75, 0.2, 4, 1, 8, 0, 0, 0.5, 1], [25, 0.9, 3, 1, 4, 0, 0, 0.5, 0],
    [80, 0.85, 4, 1, 6, 1, 0, 0.5, 0], [130, 0.9, 10, 1, 12, 0, 0, 0.5, 0], [9, 0.95, 50, 0, 60, 0, 0, 0.5, 0],
    # The same without an article where an element is named.
    [65, 0, 40, 0, 30, 0, 1, 0.5, 0], [10, 0, 80, 0, 60, 0, 1, 0.5, 0], [3, 1, 2, 1, 90, 0, 1, 0.5, 0],
    # Unsure names: part of the text among text, a list of links or its heading beside links.
    [25, 0, 60, 0, 45, 0, 0.5, 1, 1], [12, 0, 80, 0, 70, 0, 0.5, 1, 1], [45, 0, 8, 0, 60, 0.1, 0.5, 1, 1], [9, 0, 40, 0.1, 35, 0, 0.5, 1, 1],
    [6, 1, 60, 0, 7, 1, 0.5, 1, 0], [7, 1, 6, 1, 8, 1, 0.5, 1, 0], [3, 0, 70, 0, 6, 1, 0.5, 1, 0], [2, 0, 45, 0, 3, 1, 0.5, 1, 0],
    [9, 0, 44, 0, 22, 0, 0.5, 1, 1], [22, 0, 44, 0, 22, 0, 0.5, 1, 1], [8, 0, 15, 0, 12, 0, 0.5, 1, 1], [15, 0, 10, 0, 18, 0, 0.5, 1, 1],
    [4, 0, 60, 0, 45, 0, 0.5, 1, 1], [5, 0, 20, 0, 30, 0, 0.5, 1, 1], [2, 0, 40, 0, 50, 0, 0.5, 1, 1],
    [1, 0, 80, 0, 2, 1, 0.5, 1, 0], [1, 0, 45, 0, 3, 1, 0.5, 1, 0], [2, 0, 20, 0, 2, 1, 0.5, 1, 0], [2, 1, 2, 1, 90, 0, 0.5, 1, 0], [3, 1, 4, 1, 45, 0, 0.5, 1, 0],
    [40, 0, 60, 0, 50, 0, 0.5, 0.5, 1], [14, 0, 70, 0, 55, 0, 0.5, 0.5, 1], [3, 0, 50, 0, 5, 1, 0.5, 0.5, 0],
    [10, 0, 0, 0, 60, 0, 0.5, 0, 0], [16, 0, 3, 1, 5, 0, 0.5, 0, 0], [5, 1, 90, 0, 4, 1, 0.5, 0, 0],
    # Single links that are no part of an article, or in a named element.
    [1, 1, 0, 0, 5, 0, 1, 0, 0], [3, 1, 10, 0, 12, 0, 1, 0, 0], [2, 1, 20, 0, 30, 0, 0, 0, 0], [6, 1, 0, 0, 40, 0, 0, 0, 0],
    [4, 1, 30, 0, 40, 0, 1, 1, 0], [6, 1, 30, 0, 40, 0, 1, 0.5, 0], [1, 1, 40, 0, 40, 0, 1, 1, 0],
    # The last lines of an article before a menu or footer.
    [5, 0, 60, 0, 3, 1, 0, 1, 1], [12, 0, 40, 0, 1, 1, 0, 1, 1], [3, 0, 5, 0, 4, 1, 0, 1, 1], [20, 0.1, 9, 1, 6, 1, 0, 1, 1], [2, 0, 3, 1, 2, 1, 0, 1, 1],
    # Text without links or telling names inside an article, whatever is around it.
    *([words, 0, 3 if before else 30, before, 4 if after else 40, after, 0, 1, 1] for words in (2, 12, 45, 150) for before in (0, 1) for after in (0, 1)),
    # Lines of links inside an article without a telling name: a menu among other links, a reference among text.
    [5, 1, 4, 1, 6, 1, 0, 1, 0], [3, 1, 5, 1, 4, 1, 0, 1, 0], [8, 1, 7, 1, 9, 1, 0, 1, 0], [6, 1, 45, 0, 60, 0, 0, 1, 1],
    [5, 1, 12, 0, 20, 0, 0, 1, 1], [4, 1, 9, 0, 8, 0, 0, 1, 1], [3, 1, 15, 0, 30, 0, 0, 1, 1], [7, 1, 20, 0, 9, 0, 0, 1, 1],
    [3, 1, 4, 1, 90, 0, 0, 1, 0], [2, 1, 3, 1, 45, 0, 0, 1, 0], [4, 1, 80, 0, 5, 1, 0, 1, 0], [3, 1, 45, 0, 3, 1, 0, 1, 0],
])


def grow_tree(rows: np.ndarray, depth: int = 8):
    """A decision tree over rows of features ending in a 0/1 label: a label, or (feature, limit, below, above)."""
    x, y = rows[:, :-1], rows[:, -1]
    if depth == 0 or len(set(y)) == 1:
        return int(2 * y.sum() >= len(y))
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            parts = [y[x[:, f] < limit], y[x[:, f] >= limit]]
            impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in parts)
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, f, limit
    if best is None:
        return int(2 * y.sum() >= len(y))
    _, f, limit = best
    return f, float(limit), grow_tree(rows[x[:, f] < limit], depth - 1), grow_tree(rows[x[:, f] >= limit], depth - 1)


def varied(rows: np.ndarray) -> np.ndarray:
    """The labelled blocks again beside much shorter and much longer neighbours, so that no limit rests on the length of a few."""
    before, after = (FEATURES.index(name) for name in ("words_before", "words_after"))
    scales = [np.where(np.arange(rows.shape[1]) == before, b, np.where(np.arange(rows.shape[1]) == after, a, 1.0))
              for b in (0.1, 1, 10) for a in (0.1, 1, 10)]
    return np.concatenate([rows * scale for scale in scales])


@lru_cache(maxsize=1)
def block_tree():
    return grow_tree(varied(LABELLED))


def is_main_text(features: tuple[float, ...], tree=None) -> bool:
    node = block_tree() if tree is None else tree
    while isinstance(node, tuple):
        f, limit, below, above = node
        node = below if features[f] < limit else above
    return bool(node)


class Container:
    """An element whose name or attributes call it something other than content."""

    def __init__(self, by_readers: bool, sure: bool):
        self.by_readers, self.sure, self.has_title, self.unlinked = by_readers, sure, False, 0

    def is_wrapper(self, unlinked: int) -> bool:
        """Whether it holds most of the page's ``unlinked`` characters, so that its name can't speak for its text."""
        return 2 * self.unlinked > unlinked and (self.has_title or not self.by_readers)


class BlockReader(HTMLParser):
    """Collects the text blocks of one page: ``(text, linked characters, named, in_article, named containers)``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool, tuple[Container, ...]]] = []
        # Element, whether its tag or one around it is for other than content, in an article, named containers around.
        self.open: list[tuple[str, bool, bool, tuple[Container, ...]]] = []
        self.parts: list[str] = []
        self.linked, self.unseen, self.in_link = 0, "", False

    def around(self) -> tuple[str, bool, bool, tuple[Container, ...]]:
        return self.open[-1] if self.open else ("", False, False, ())

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, named, inside, containers = self.around()
            self.blocks.append((text, self.linked, named, inside, containers))
            for container in containers:
                container.unlinked += max(0, len(text) - self.linked)
        self.parts, self.linked = [], 0

    def end_unclosed(self, tag: str) -> None:
        """Ends the paragraph or list item that an element can't lie in."""
        if self.open and self.open[-1][0] == "p":
            self.open.pop()
        if self.open and tag in ENDED_BY.get(self.open[-1][0], ()):
            self.open.pop()

    def handle_starttag(self, tag, attrs):
        if self.unseen == "button" and tag in BLOCKS and tag != "div":
            self.unseen = ""  # its end tag is missing
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "body":
            self.end_block()
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            self.end_unclosed(tag)
            self.in_link = False
            _, named, inside, containers = self.around()
            if tag == "h1":
                for container in containers:
                    container.has_title = True
            if tag in HOLDERS or tag == "p" or tag in ENDED_BY:
                names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
                words = set(re.split(r"[^a-z]+", ABOUT_PAGE.sub(" ", names)))
                sure = tag == "form" or bool(words & OTHER_NAMES - UNSURE_NAMES) or "header" in words and not inside
                other = sure or bool(words & UNSURE_NAMES)
                named = named or tag in OTHER_TAGS or tag == "header" and not inside
                if tag in ARTICLE and not inside:
                    named, inside, containers = False, True, ()
                    sure = other = bool(words & {"comment", "comments", "ad", "ads", "related", "promo", "sponsored"})
                if other:
                    containers = (*containers, Container(bool(words & READER_NAMES), sure))
                self.open.append((tag, named, inside, containers))

    def handle_endtag(self, tag):
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
            if at is not None:
                del self.open[at:]

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.in_link else 0


def main_text(html: str | None) -> str:
    """The main text of one page, one line per block; empty for null, empty and text-free pages."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    blocks = reader.blocks
    has_article = any(b[3] for b in blocks)
    sizes = [(0.0, 0.0), *((float(len(t.split())), min(1.0, linked / len(t))) for t, linked, *_ in blocks), (0.0, 0.0)]
    unlinked = sum(max(0, len(t) - linked) for t, linked, *_ in blocks)
    kept = []
    for i, (text, _, named, inside, containers) in enumerate(blocks, 1):
        name = max([float(named), *(1.0 if c.sure else 0.5 for c in containers if not c.is_wrapper(unlinked))])
        region = float(inside) if has_article else 0.5
        if is_main_text((*sizes[i], *sizes[i - 1], *sizes[i + 1], name, region)):
            kept.append(text)
    return "\n".join(kept)


def page_text(html: Column) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each row of ``pages``; columns beside ``page_id, url, html`` are ignored."""
    return pages.select("page_id", "url", page_text(pages["html"]).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
