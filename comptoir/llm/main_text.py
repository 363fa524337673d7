"""Main text of web pages by line-block distribution.

Markup is stripped first: each block element becomes a line, and parts that
say what they are (menus, forms, adverts, scripts, comments ...) become none.
The text lengths of a few neighbouring lines are then summed up in a sliding
window. The sums surge where the article begins and dive to nothing where it
ends or a list of links interrupts it; the heaviest stretch between such
points is kept whole, with all text of the container that it lies in. Where
the page marks its article, only marked lines have weight, and the mark is the
container.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Lines whose lengths are summed up.
WINDOW = 3

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MARKS = ("article", "main")
#: Elements that are never part of the article.
ASIDE = frozenset("""aside audio button canvas datalist dialog footer form head iframe map menu nav noscript object script select
style svg template textarea title video""".split())
#: Words in class, id or role that say the same of any element.
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification outbrain pagination popup promo promotion
recommended related reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe taboola toolbar
widget""".split())
#: The part of a name that tells what a page has or lacks, as in has-sidebar, not what the element is.
FEATURE = re.compile(r"(?<![a-z])(?:has|no|not|with|without)[^a-z\s]\S*")


class _Line(NamedTuple):
    text: str
    linked: int             # characters in links
    inside: bool            # of an article or main element
    place: tuple[str, ...]  # names of the containers around it, from the outermost on


class _Element(NamedTuple):
    tag: str
    number: int   # in page order
    hidden: bool  # never part of the article, whatever is in it
    aside: str    # the names that say so, if only they do
    container: str | None  # names of an element that lays out the page; those without names are of one kind


class _Lines(HTMLParser):
    """Collects the line of each block in page order.

    ``shown`` are names that hide nothing on this page. ``unseen`` counts the
    characters of each article that only names hide, by (names, article).
    """

    def __init__(self, shown: frozenset[str] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.unseen: Counter[tuple[frozenset[str], int]] = Counter()
        self._shown, self._count = shown, 0
        self._open: list[_Element] = []
        self._text: list[str] = []
        self._linked = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            inside = any(e.tag in MARKS for e in self._open)
            self.lines.append(_Line(text, self._linked, inside, tuple(e.container for e in self._open if e.container is not None)))
        self._text, self._linked = [], 0

    def _element(self, tag: str, attrs) -> _Element:
        self._count += 1
        inside = any(e.tag in MARKS for e in self._open)
        if tag in ASIDE or tag == "header" and not inside:
            return _Element(tag, self._count, True, "", None)
        if tag in ("html", "body"):
            return _Element(tag, self._count, False, "", None)
        if tag in MARKS:
            return _Element(tag, self._count, False, "", f"<{tag}>")
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        aside = not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", FEATURE.sub("", named))) and named not in self._shown
        return _Element(tag, self._count, False, named if aside else "", named if tag in ("div", "td") else None)

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in BLOCKS:
            self._end_line()
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th") and self._open and tag in [e.tag for e in self._open]:
                self._close_same(tag)
        elif tag == "br":
            self._text.append(" ")
        if tag not in VOID:
            self._open.append(self._element(tag, attrs))

    def _close_same(self, tag: str) -> None:
        """An element of this kind ends where the next begins, unless a container lies between."""
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k].tag == tag:
                del self._open[k:]
                return
            if self._open[k].tag in BLOCKS:
                return

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k].tag == tag:
                del self._open[k:]
                return

    def handle_data(self, data: str) -> None:
        if any(e.hidden for e in self._open):
            return
        asides = [k for k, e in enumerate(self._open) if e.aside]
        if asides:
            article = next((e.number for e in self._open[asides[-1]:] if e.tag in MARKS), None)
            if article:
                self.unseen[frozenset(self._open[k].aside for k in asides), article] += len(data.strip())
            return
        self._text.append(data)
        if any(e.tag == "a" for e in self._open):
            self._linked += len(data.strip())

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment that isn't closed hides the rest of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_bogus_comment(self, i: int, report: bool = True) -> int:
        end = super().parse_bogus_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>``, which HTML takes for a comment whatever it holds."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def close(self) -> None:
        super().close()
        self._end_line()


def _read(html: str, shown: frozenset[str] = frozenset()) -> _Lines:
    parser = _Lines(shown)
    parser.feed(html)
    parser.close()
    return parser


def main_text(html: str | None) -> str:
    """The article of a page, its blocks parted by an empty line; empty for a null or a page without text.

    A single article that outweighs all that would be kept without it isn't an
    aside, whatever the elements around it are called.
    """
    page = _read(html or "")
    text = _article(page.lines)
    if page.unseen:
        (names, _), size = page.unseen.most_common(1)[0]
        if size > len(text):
            return _article(_read(html, names).lines)
    return text


def _article(lines: list[_Line]) -> str:
    marked = any(line.inside for line in lines)
    length = np.array([len(line.text) * (line.inside or not marked) for line in lines], dtype=int)
    # Lines of links alone weigh nothing, unless nothing else is marked.
    weight = length * np.array([line.linked < 0.8 * len(line.text) for line in lines], dtype=int)
    if marked and not weight.any():
        weight = length
    if not weight.any():
        return ""
    sums = np.convolve(weight, np.ones(WINDOW, dtype=int))[:len(weight)]  # of a line and those just before it
    dives = np.flatnonzero(sums == 0)
    stretches = [s for s in np.split(np.arange(len(weight)), dives) if weight[s].any()]
    best = max(stretches, key=lambda s: weight[s].sum())
    places = Counter()
    for k in best:
        places[lines[k].place] += int(weight[k])
    home = places.most_common(1)[0][0]
    if marked:  # the outermost mark holds the article, with its lists of links
        home = home[:next(k for k, name in enumerate(home) if name in (f"<{tag}>" for tag in MARKS)) + 1]
        return "\n\n".join(line.text for line in lines if line.place[:len(home)] == home)
    # The page itself holds everything, so of it only what stands directly in it counts.
    near = np.array([line.place[:len(home)] == home if home else not line.place for line in lines])
    near[best] = True
    heavy = np.flatnonzero(near & (weight > 0))
    return "\n\n".join(line.text for line in lines[heavy[0]:heavy[-1] + 1])


def extract_main_text(html: Column) -> Column:
    """``main_text`` of a column of pages; a null page has an empty text, and repeated rows have the same."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(page) for page in pages], dtype=object), StringType())(html)
