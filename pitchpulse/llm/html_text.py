"""Main text of web pages: parser events, text-to-tag ratios and threshold clustering."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements that never hold article text.
SKIPPED = {"head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside",
           "form", "button", "select", "textarea", "iframe", "object", "svg", "canvas", "dialog",
           "menu", "audio", "video", "title"}
# Words of class names, ids and roles for what stands beside an article.
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor",
               "sponsored", "promo", "promotion", "banner", "sidebar", "menu", "nav", "navbar",
               "navigation", "breadcrumb", "breadcrumbs", "header", "footer", "masthead", "cookie",
               "cookies", "consent", "notice", "notices", "alert", "alerts", "popup", "modal",
               "newsletter", "subscribe", "comment", "comments", "disqus", "respond", "reply",
               "replies", "share", "sharing", "social", "related", "recommended", "widget",
               "widgets", "search", "login", "signup", "contentinfo", "complementary"}
# Words that may stand beside them in a name without changing what it means.
PLAIN_WORDS = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "form",
               "global", "inner", "left", "links", "list", "main", "outer", "page", "post", "posts",
               "right", "section", "site", "slot", "top", "unit", "wrap", "wrapper"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
REGIONS = {"article", "main"}
SECTIONS = {"article", "main", "div", "section"}
# Elements whose end tag may be left out: what their start ends, and within what.
CELLS, ROWS, GROUPS = ("td", "th"), ("tr",), ("thead", "tbody", "tfoot")
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)),
        "dd": (("dt", "dd"), ("dl",)), "option": (("option",), ("select",)),
        **dict.fromkeys(CELLS, (CELLS, ("table",))),
        **dict.fromkeys(ROWS, (CELLS + ROWS, ("table",))),
        **dict.fromkeys(GROUPS, (CELLS + ROWS + GROUPS, ("table",)))}
# A paragraph ends where any of these starts.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
                  "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
                  "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
SMOOTHING = np.exp(-0.5 * np.arange(3) ** 2)  # weights at a distance of 0, 1 and 2 lines
# Share of all content that a section must hold to be the article.
MOST = 0.9
SHOWN, DOUBTFUL, HIDDEN = 0, 1, 2


def beside_article(name: str) -> bool:
    """Whether a whole class name, id or role says that an element is not article text.

    ``cookie-notice`` and ``sidebar_2`` do; ``notice-period`` and ``has-sidebar``,
    which hold other words as well, do not.
    """
    words = [w for w in re.split(r"[-_\d]+", name.lower()) if w]
    return any(w in ASIDE_WORDS for w in words) and \
        all(w in ASIDE_WORDS or w in PLAIN_WORDS for w in words)


class _Place(NamedTuple):
    """Where text stands: how visible, in which section, in which article, in a main element."""

    state: int = SHOWN
    section: int = 0
    article: int = 0
    main: bool = False


class _Line(NamedTuple):
    place: _Place
    text: str
    tags: int


class _Lines(HTMLParser):
    """Collects a line for every block of text that is not hidden.

    An article inside a hidden element is doubtful: it may be a reader's comment,
    or the page's article behind a menu that was never closed.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open: list[tuple[str, _Place]] = []
        self.at: dict[str, list[int]] = defaultdict(list)  # where each kind of tag is open
        self.blocks: list[int] = []  # where elements other than inline ones are open
        self.parts: list[str] = []
        self.tags = 0
        self.outer = [0]  # the section around each section; 0 is the page itself

    def place(self) -> _Place:
        return self.open[-1][1] if self.open else _Place()

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(_Line(self.place(), text, self.tags))
        self.parts, self.tags = [], 0

    def innermost(self, tags: tuple[str, ...]) -> int:
        return max((self.at[t][-1] for t in tags if self.at[t]), default=-1)

    def close_from(self, position: int) -> None:
        while len(self.open) > position:
            tag, _ = self.open.pop()
            self.at[tag].pop()
            if self.blocks and self.blocks[-1] == len(self.open):
                self.blocks.pop()

    def handle_starttag(self, tag, attrs) -> None:
        if tag not in INLINE:
            self.flush()
        self.tags += 1
        if tag in ENDS_PARAGRAPH:
            self.end_within(("p",), CELLS + ("caption", "button", "object"))
        if tag in ENDS:
            self.end_within(*ENDS[tag])
        if tag in VOID:
            return
        state, section, article, main = self.place()
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).split()
        beside = tag in SKIPPED or \
            tag not in ("html", "body") and any(map(beside_article, names))
        if tag in REGIONS:
            state = DOUBTFUL if beside or state else SHOWN
        elif beside:
            state = HIDDEN
        if tag in SECTIONS and not article:
            self.outer.append(section)
            section = len(self.outer) - 1
            article = section if tag == "article" else 0
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.at[tag].append(len(self.open))
        self.open.append((tag, _Place(state, section, article, main or tag == "main")))

    def end_within(self, tags: tuple[str, ...], limits: tuple[str, ...]) -> None:
        """End all ``tags`` that are open inside the innermost of ``limits``."""
        limit = self.innermost(limits)
        while (position := self.innermost(tags)) > limit:
            self.close_from(position)

    def handle_startendtag(self, tag, attrs) -> None:
        if tag not in INLINE:
            self.flush()
        self.tags += 1

    def handle_endtag(self, tag) -> None:
        if tag not in INLINE:
            self.flush()
        self.tags += 1
        position = self.innermost((tag,))
        if position >= 0 and (tag not in INLINE or not self.blocks or position > self.blocks[-1]):
            self.close_from(position)

    def handle_data(self, data) -> None:
        if self.place().state != HIDDEN:
            self.parts.append(data)


def _content(lines: list[_Line], sections: np.ndarray) -> np.ndarray:
    """Which lines are content: a smoothed text-to-tag ratio at or above the spread of all.

    Lines are smoothed with the neighbouring lines of their own section.
    """
    order = np.argsort(sections, kind="stable")
    own = sections[order]
    ratio = np.array([len(x.text) / max(1, x.tags) for x in lines])[order]
    total, weight = ratio.copy(), np.ones(len(lines))
    for far in (1, 2):
        same = (own[far:] == own[:-far]) * SMOOTHING[far]
        total[far:] += same * ratio[:-far]
        weight[far:] += same
        total[:-far] += same * ratio[far:]
        weight[:-far] += same
    smooth = np.empty(len(lines))
    smooth[order] = total / weight
    return smooth >= min(smooth.std(), smooth.max())


def _densest(lines: list[_Line], sections: list[int], outer: list[int]) -> list[_Line]:
    """The lines of the smallest section that holds nearly all content.

    If all its content lies in sections inside it, it is a layout: then sections
    before and after all content, such as lists of links, go.
    """
    content = _content(lines, np.array(sections))
    held = [0] * len(outer)
    for x, section, dense in zip(lines, sections, content):
        held[section] += len(x.text) * bool(dense)
    for section in range(len(outer) - 1, 0, -1):  # outer sections have smaller numbers
        held[outer[section]] += held[section]
    chosen = max(i for i, size in enumerate(held) if size >= MOST * held[0])
    part = [-1] * len(outer)  # the section right inside the chosen one
    part[chosen] = chosen
    for section in range(chosen + 1, len(outer)):
        around = outer[section]
        part[section] = section if around == chosen else part[around]
    inside = [i for i, section in enumerate(sections) if part[section] >= 0]
    dense = [i for i in inside if content[i]]
    if all(part[sections[i]] != chosen for i in dense):
        inside = [i for i in inside if held[part[sections[i]]] or dense[0] < i < dense[-1]]
    return [lines[i] for i in inside]


def _length(lines: list[_Line]) -> int:
    return sum(len(x.text) for x in lines)


def main_text(html: str | None) -> str:
    """The page's article: white space runs as one space, blocks joined by one space.

    The parser's events become lines, one per block; menus, adverts, comments
    and the like are left out by their element or their whole class name.  A page's only
    ``article`` (or else its ``main`` element) is returned whole.  On other pages, and
    among several articles, the ratio of text to tags decides: each line's ratio is
    smoothed, lines at or above the spread of all ratios are content, and the
    smallest section that holds nearly all content is the article, with its short lines,
    lists and tables.  Null and pages without text give ``""``.  Time and memory
    grow with the page's length, whatever its tags.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    shown = [x for x in parser.lines if x.place.state == SHOWN]
    doubtful = [x for x in parser.lines if x.place.state == DOUBTFUL]
    if not any(x.place.article or x.place.main for x in shown) and \
            _length(doubtful) > _length(shown):
        shown = doubtful
    lines, main = [x for x in shown if x.place.article], [x for x in shown if x.place.main]
    if 2 * _length([x for x in main if x.place.article]) < _length(main):
        lines = main  # its articles are only teasers
    elif len({x.place.article for x in lines}) > 1:
        numbers = {a: i for i, a in enumerate(sorted({x.place.article for x in lines}), 1)}
        lines = _densest(lines, [numbers[x.place.article] for x in lines], [0] * (len(numbers) + 1))
    elif not lines and shown:
        lines = _densest(shown, [x.place.section for x in shown], parser.outer)
    return " ".join(x.text for x in lines)


@F.pandas_udf(StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` (see :func:`main_text`) and ``n_chars``, its code points.

    Existing columns of these names are replaced; other columns stay.  Pages
    are independent: the work is a map over rows without a shuffle.
    """
    return pages.withColumn("text", _main_text(F.col(html_col).cast("string"))) \
        .withColumn("n_chars", F.length("text").cast("long"))
