"""Find the main text of web pages by how text length is spread over their lines.

Markup is stripped so that every block of text becomes a line, and line lengths are summed over
a sliding window. These sums surge where the article starts and dive where it ends. Menus, adverts
and the like count as empty lines, and so do the edges of page sections.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3

SECTIONS = frozenset("address article aside blockquote body dialog div dl fieldset figure footer form header main menu nav ol "
                     "section table ul".split())
BLOCKS = SECTIONS | frozenset("caption dd details dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary tbody td tfoot th "
                              "thead tr".split())
BREAKS = frozenset("br hr html head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose text isn't part of what a page says.
UNREAD = frozenset("audio button canvas datalist embed iframe noscript object script select style svg template textarea title "
                   "video".split())
# Elements around an article, and words in class, id or role that mark such elements.
AROUND = frozenset("aside dialog footer form menu nav".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices notification pager pagination popup promo promotion recommended related replies respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words like these say that a page has such a part, not that the element is one.
DESCRIBING = re.compile(r"(?i)(?:has|with|no|without)[-_]")
# An element that starts ends an open one of these kinds, unless an element of the second list lies between.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}


@dataclass(eq=False, slots=True)
class Element:
    """An open or closed element and the lines in it."""
    tag: str
    around: bool
    parent: Element | None
    first: int
    end: int = 0


class Line(NamedTuple):
    text: str
    length: int
    element: Element


class LineReader(HTMLParser):
    """Splits a page into lines, each with the length of its text outside links and the element around it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines, self.open = [], Element("", False, None, 0)
        self.parts, self.length, self.unread, self.in_link = [], 0, None, False
        self.feed(html)
        if not self.rawdata.startswith("<!--"):
            self.close()
        self.end_line()
        while self.open:
            self.open.end, self.open = len(self.lines), self.open.parent

    def end_line(self, edge: bool = False) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            length = len(text) if self.open.tag in HEADINGS else self.length
            self.lines.append(Line(text, 0 if self.open.around else length, self.open))
        self.parts, self.length = [], 0
        if edge:
            self.lines += [Line("", 0, self.open)] * (WINDOW - 1)

    def handle_starttag(self, tag, attrs):
        if self.unread:
            return
        if tag in UNREAD:
            self.unread = tag
        elif tag == "a":
            self.in_link = True
        elif tag in BREAKS:
            self.end_line()
        elif tag in BLOCKS:
            self.end_line(tag in SECTIONS)
            if self.open.tag == "p":
                self.leave(("p",))
            if tag in ENDS:
                self.leave(*ENDS[tag])
            self.open = Element(tag, self.is_around(tag, attrs), self.open, len(self.lines))

    def is_around(self, tag: str, attrs) -> bool:
        """Whether an element belongs to the page around the article. An article's own header belongs to the article."""
        if self.open.around or tag in AROUND:
            return True
        if tag == "header":
            return all(element.tag != "article" for element in ancestors(self.open))
        if tag in ("body", "main", "article"):
            return False
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).split()
        return any(word.lower() in AROUND_WORDS for name in names if not DESCRIBING.match(name) for word in WORDS.findall(name))

    def leave(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of the given kinds, and all inside it."""
        for element in ancestors(self.open):
            if element.tag in tags:
                while self.open is not element.parent:
                    self.open.end, self.open = len(self.lines), self.open.parent
                return
            if element.tag in within:
                return

    def handle_endtag(self, tag):
        if self.unread:
            self.unread = None if tag == self.unread else self.unread
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_line(tag in SECTIONS)
            self.in_link = False
            self.leave((tag,))

    def handle_data(self, data):
        if not self.unread:
            self.parts.append(data)
            self.length += 0 if self.in_link else len(data.strip())


def ancestors(element: Element | None) -> Iterator[Element]:
    """The element and all around it, from the inside."""
    while element:
        yield element
        element = element.parent


def surges(lengths: list[int]) -> list[tuple[int, int]]:
    """Where the sums over the sliding window surge from zero and dive to it again, as places (first, end)."""
    before = [0] * WINDOW + [*accumulate(lengths, initial=0)] + [sum(lengths)] * WINDOW
    sums = [after - earlier for earlier, after in zip(before, before[WINDOW:])]
    found, first = [], 0
    for at, (earlier, now) in enumerate(pairwise(sums), 1 - WINDOW):
        if now and not earlier:
            first = at + WINDOW - 1
        elif earlier and not now:
            found.append((first, at))
    return found


def article_lines(lines: list[Line]) -> tuple[int, int]:
    """The lines from the surge to the dive of the article, as places (first, end).

    The hill with the most text is the article's core. If it lies in an ``article`` or ``main`` element,
    the surge and the dive are those of this element. Otherwise an article may be spread over
    several sections: the element around them takes over while they hold much text besides the core.
    """
    before = [0, *accumulate(line.length for line in lines)]
    length = lambda first, end: before[end] - before[first]
    hills = surges([line.length for line in lines])
    if not hills:
        return 0, 0
    first, end = max(hills, key=lambda hill: (length(*hill), -hill[0]))
    around = [element for element in ancestors(lines[first].element) if element.end >= end]
    for tag in ("article", "main"):
        for element in around:
            if element.tag == tag:
                return element.first, element.end
    for element in around:
        if length(first, end) < length(element.first, element.end) < length(first, end) * 4 / 3:
            break
        first, end = element.first, element.end
    filled = [at for at in range(first, end) if lines[at].length]
    titles = [at for at in range(filled[-1]) if lines[at].length and lines[at].element.tag == "h1"]
    return min(filled[:1] + titles[-1:]), filled[-1] + 1


def main_text(html: str | None) -> str:
    """The article of a page; see ``extract_text``."""
    lines = LineReader(html or "").lines
    first, end = article_lines(lines)
    return " ".join(line.text for line in lines[first:end] if line.text and not line.element.around)


def extract_text(html: Column) -> Column:
    """Text column with the article of a page, without the menus, notices, adverts, forms and comments around or in it.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one space in page order. Nothing else is dropped, and whole pages are read however long
    they are. The text is empty for a null or empty page and for one without an article. Sections
    of a page that hold much text each, equal ones too, count as one article. Unclosed and misplaced tags are read as browsers do, roughly.
    """
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
