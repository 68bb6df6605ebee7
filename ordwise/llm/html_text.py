"""Main text of HTML pages by line-block distribution.

Markup is stripped into lines, one per block element, and each line counts
the characters outside links. Sums over a sliding window of lines rise
sharply where the article starts (the surge) and fall back to nothing where
it ends (the dive); the lines between are the main text. Where a page marks its
article with ``article`` or ``main``, lines outside it count as empty.

Reader comments are left out whatever they hold, each marked as an article included.
Menus, footers and sidebars are left out unless they hold the page's article. Other furniture
(adverts, forms, notices) also stays where hardly any text is outside it, as then
its name belongs to the layout. Furniture leaves empty lines behind, so the
sums dive at it, but not where the element around it holds article lines too. A list of links
between two paragraphs of one element belongs to the text.

A page's html is parsed whole, inside a task, batch by batch. NULL or
textless html gives an empty string. Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise.tables import load

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
NEVER_TEXT = frozenset(
    "head script style noscript template button select textarea iframe object svg canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ENDS_ARTICLE = frozenset("nav footer form dialog menu".split())  # where they stand straight in the body
# whole class names, ids and roles that mark furniture
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted promotion related share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget complementary contentinfo search alert ad-banner ad-container ad-slot ad-unit comment-body comment-list "
    "comments-area cookie-banner cookie-notice main-menu main-nav nav-menu related-posts search-form share-buttons "
    "site-footer site-header site-nav social-share".split())
# names of comment sections, of single comments and of sidebars, such as post-comments, comment-17 or sidebar-right
COMMENTS = re.compile(r"(?!(?:has|with|no|show)-)(?:[a-z]+-)?(?:comments?|commentlist|disqus)"
                      r"(?:-(?:area|body|container|content|form|list|respond|section|thread|wrap|wrapper|[0-9]+))?")
SIDEBAR = re.compile(r"(?!(?:has|with|no|show|layout)-)(?:[a-z]+-)?sidebar(?:-[a-z0-9]+)?")
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
WINDOW, PEAK_SHARE = 3, 0.2


class _Element:
    """An open or closed element, with what it holds."""

    __slots__ = ("tag", "parent", "article", "furniture", "marked", "plain", "longest", "left_out",
                 "comments", "aside")

    def __init__(self, tag: str, parent: _Element | None, furniture: bool = False, comments: bool = False,
                 aside: bool = False) -> None:
        self.tag, self.parent, self.furniture = tag, parent, furniture
        self.comments = comments or (parent is not None and parent.comments)
        self.aside = aside  # beside the article, however long
        self.article = tag in ("article", "main") or (parent is not None and parent.article)
        self.marked = self.left_out = False  # holds an article; is left out
        self.plain = self.longest = 0  # characters outside links: all, and of the longest line right in it


class _Lines(HTMLParser):
    """Collects (text, characters outside links, element) per block, and a line without text per furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str | None, int, _Element]] = []
        self.parts: list[str] = []
        self.plain = 0
        self.links = 0
        self.skip: str | None = None
        self.depth = 0
        self.top = _Element("", None)
        self.elements = [self.top]

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                holder = self.top
                while holder.parent and holder.tag not in BLOCKS and not holder.furniture:
                    holder = holder.parent
                self.lines.append((text, self.plain, holder))
                for e in (holder, holder.parent):
                    if e:
                        e.longest = max(e.longest, self.plain)
                holder.plain += self.plain
            self.parts = []
        self.plain = 0

    def handle_starttag(self, tag, attrs):
        if self.skip == "head" and tag == "body":
            self.skip = None  # a head left open ends where the body starts
        if self.skip:
            self.depth += tag == self.skip
            return
        if tag in NEVER_TEXT:
            if tag not in ("script", "style", "button", "svg"):
                self.end_line()
            self.skip, self.depth = tag, 1
            return
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag in BLOCKS:
                self.end_line()
            return
        names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().replace("_", "-").split()}
        comments = tag not in ("html", "body", "main") and any(map(COMMENTS.fullmatch, names))
        whole = tag in ("html", "body", "article", "main")
        aside = not whole and (tag in ("aside", "nav", "menu", "footer") or any(map(SIDEBAR.fullmatch, names)))
        named = comments or not FURNITURE.isdisjoint(names)
        furniture = comments or aside or (not whole and (
            named or tag in ENDS_ARTICLE or (tag == "header" and not self.top.article)))
        if tag in BLOCKS or furniture:
            self.end_line()
            while self.top.parent and (self.top.tag == "p" or (
                    self.top.tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th"))):
                self.top = self.top.parent  # these may be left open
        if tag == "a":
            self.links = 1
        self.top = _Element(tag, self.top, furniture, comments, aside)
        self.elements.append(self.top)
        if furniture:
            self.lines.append((None, 0, self.top))
        if tag in ("article", "main") and not named and not self.top.comments:
            e = self.top
            while e and not e.marked:
                e.marked, e = True, e.parent

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # as browsers do, the slash is ignored

    def handle_endtag(self, tag):
        if self.skip:
            if tag == self.skip:
                self.depth -= 1
            elif tag in ("body", "html") or (tag in ("article", "main") and self.top.article):
                self.depth = 0  # an element left open ends with its container
            if self.depth:
                return
            left_open = tag != self.skip
            self.skip = None
            if not left_open:
                return
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            self.end_line()
        e = self.top
        while e.parent and e.tag != tag:
            if e.tag in ("article", "main") and tag not in ("article", "main", "body", "html"):
                return  # a stray end tag doesn't end the article
            if e.tag in BLOCKS and tag not in BLOCKS:
                return
            e = e.parent
        if e.parent:
            if e.furniture:
                self.end_line()
            self.top = e.parent

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)
            if not self.links:
                self.plain += len(data) - data.count(" ")


def page_lines(html: str) -> list[tuple[str, int]]:
    """(text, characters that count) per line: those outside links, or all inside a marked article."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    for e in reversed(parser.elements[1:]):
        e.parent.plain += e.plain
    total = parser.elements[0].plain
    for e in parser.elements[1:]:
        layout = e.plain > total / 2 and total - e.plain < PEAK_SHARE * e.plain
        e.left_out = e.parent.left_out or e.comments or (e.furniture and not e.marked and (e.aside or not layout))
    lines = [line for line in parser.lines if (line[0] is None) == line[2].left_out]
    if any(e.article for text, _, e in lines if text):
        return [line for text, _, e in lines if text or not e.article for line in (
            [(text, len(text))] if e.article else [("", 0)] * (1 if text else WINDOW))]
    article_line = PEAK_SHARE * max((plain for text, plain, _ in lines if text), default=0)
    result: list[tuple[str, int]] = []
    last, last_at = None, 0  # element and position of the last text outside links, after an article line of that element
    for text, plain, e in lines:
        if text:
            result.append((text, plain))
            if plain:
                place = e.parent if e.tag in PARAGRAPHS else e
                if place is last and all(t for t, _ in result[last_at:]):
                    result[last_at:] = [(t, max(n, 1)) for t, n in result[last_at:]]
                if place is last or plain >= article_line:
                    last, last_at = place, len(result)
        elif e.parent.longest < max(article_line, 1) or (
                e.tag in ENDS_ARTICLE and e.parent.tag in ("", "html", "body")):
            result += [("", 0)] * WINDOW
    return result


def main_text(html: str | None, window: int = WINDOW, peak_share: float = PEAK_SHARE) -> str:
    """Text between the surges and dives of the window sums, blocks two newlines apart.

    A run of non-zero sums is kept if its highest sum reaches ``peak_share``
    of the page's highest, so short stray lines between menus are left out
    and no paragraph of an article is.
    """
    if not html:
        return ""
    lines = page_lines(html)
    sizes = [plain for _, plain in lines]
    sums = [sum(sizes[i:i + window]) for i in range(len(sizes))]
    least = peak_share * max(sums, default=0)
    kept: list[str] = []
    surge = None
    for i, total in enumerate([*sums, 0]):
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            if max(sums[surge:i]) >= least:
                while not sizes[surge]:  # a window sees the article before it starts
                    surge += 1
                kept += [text for text, _ in lines[surge:i] if text]
            surge = None
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars for every row of ``pages`` (page_id, url, html)."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            text = [main_text(h.as_py()) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(text, pa.string()),
                 pa.array(map(len, text), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        batches, "page_id long, url string, text string, n_chars long")


def run_extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(load(spark, tables_dir, "pages"))
