"""Main text of web pages.

Elements such as menus, adverts, forms and comments are boilerplate by their
tag or name, but names mislead: a page's whole text may lie in one form.  So the
lengths of the page's lines are summed over short windows.  Where the sums
surge is the main text, and no form or element with a misleading name that holds
the surge is removed, unless there is an article element elsewhere.  If the
surge lies in an article element, the text of such elements is the page's text;
otherwise all text that is not boilerplate is.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|head|template|noscript|svg|iframe|select|textarea|object)\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)",
    re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>|[^>]*\Z)|<[!?][^>]*(?:>|\Z)""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr ins del img".split())
VOID = frozenset("br hr img input meta link wbr source area base col embed track".split())
ARTICLE = frozenset({"article", "main"})
BOILERPLATE = frozenset("nav aside footer dialog menu button".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|cookies?|consent|notice|sidebar|menu|nav\w*|breadcrumbs?|footer|social|share|sharing|related|promo\w*|newsletter|subscribe|popup|modal|widget|"
    r"complementary|contentinfo|masthead|site-header|page-header)(?:$|[\s_-])", re.I)


COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies))(?:$|[\s_-])", re.I)
LAYOUT_NAMES = re.compile(r"(?<![\w-])(?:with|has|no|without)-[\w-]+", re.I)  # they tell what a container has beside its text
SURE, LIKELY = "sure", "likely"
MAX_DEPTH = 50  # nested boilerplate elements that are told apart
WINDOW = 3   # lines whose lengths are summed
SURGE = 3    # so many times what is left must an element's text be to count as main text


class Line(NamedTuple):
    """A block of text, whether it lies in an article element, and the boilerplate elements around it."""

    text: str
    in_article: bool
    within: tuple[int, ...]


def _lines(page: str) -> tuple[list[Line], set[int]]:
    """The page's lines without markup, and which elements around them are surely boilerplate."""
    page = HIDDEN.sub(" ", page)
    tags = list(TAG.finditer(page))
    closes: dict[int, int] = {}  # place of an opening tag -> place of the tag that closes it
    opened: dict[str, list[int]] = {}
    for i, tag in enumerate(tags):
        name = (tag[2] or "").lower()
        if tag[1]:
            if opened.get(name):
                closes[opened[name].pop()] = i
        elif name and name not in VOID:
            opened.setdefault(name, []).append(i)

    lines: list[Line] = []
    sure: set[int] = set()
    line: list[str] = []
    within: list[int] = []  # places of the tags that opened boilerplate elements
    depth = at = 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            lines.append(Line(text, depth > 0, tuple(within)))

    for i, tag in enumerate(tags):
        line.append(page[at:tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        kind = None
        if name and not tag[1] and i in closes and name != "body":
            kind = _boilerplate(name, tag[3], depth > 0)
        if kind or name and name not in INLINE or within and closes[within[-1]] == i:
            end_line()
        while within and closes[within[-1]] <= i:
            within.pop()
        if kind and len(within) < MAX_DEPTH:
            within.append(i)
            if kind == SURE:
                sure.add(i)
        if name in ARTICLE:
            depth = max(0, depth + (-1 if tag[1] else 1))
    line.append(page[at:])
    end_line()
    return lines, sure


def _boilerplate(name: str, attributes: str, in_article: bool) -> str | None:
    """Whether an element is boilerplate surely (by its tag, or as comments) or likely (a form, or by its name)."""
    names = [LAYOUT_NAMES.sub("", m[1].strip("\"'")) for m in NAMED.finditer(attributes)] if name not in INLINE else []
    if name in BOILERPLATE or name == "header" and not in_article or any(map(COMMENT_NAMES.search, names)):
        return SURE
    return LIKELY if name == "form" or name not in ARTICLE and any(map(BOILERPLATE_NAMES.search, names)) else None


def _surge(lengths: list[int]) -> tuple[int, int]:
    """The greatest sum of lengths over a window of lines, and the longest line in it."""
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    first = max(range(len(sums)), key=sums.__getitem__, default=0)
    return max(sums, default=0), max(range(first, min(first + WINDOW, len(lengths))), key=lengths.__getitem__, default=0)


def main_text(page: str | None) -> str:
    """The main text of one page; blocks are joined by one space.  None and pages without text give an empty text."""
    if not page:
        return ""
    lines, sure = _lines(page)
    main: set[int] = set()
    if not any(line.in_article and not line.within for line in lines):
        left, _ = _surge([0 if line.within else len(line.text) for line in lines])
        most, place = _surge([0 if sure.intersection(line.within) else len(line.text) for line in lines])
        main = set(lines[place].within) if most > SURGE * left else main
    lines = [line for line in lines if main.issuperset(line.within)]
    inside, outside = (_surge([len(line.text) if line.in_article == i else 0 for line in lines])[0] for i in (True, False))
    return " ".join(line.text for line in lines if line.in_article or inside < outside)


@F.arrow_udf(StringType())
def extract_text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column function: the main text of each page's HTML.  NULL gives an empty text."""
    for batch in pages:
        yield pa.array([main_text(page.as_py()) for page in batch], pa.string())
