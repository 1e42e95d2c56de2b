"""Main text of web pages by composite text density.

Every element of a page has a density: its characters per tag, lowered where much
of its text or many of its tags are links. A menu is dense in links, an article in
text. The densities of an element's children are summed; the element with the
largest sum holds the main text. Parts of a page that are named as something other
than the article (menus, forms, adverts, comments and the like) are left out first,
unless they are wrapped around the article itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
LEFT_OUT = {"aside", "audio", "button", "canvas", "dialog", "footer", "head", "iframe", "input", "menu", "nav", "noscript", "object",
            "script", "select", "style", "svg", "template", "textarea", "title", "video"}
#: Left out like parts with such a name, unless wrapped around the article.
MAY_WRAP = {"form"}
LEFT_OUT_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
#: Words in an element's class or id that name it as something other than the article.
LEFT_OUT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
                  "cookies", "consent", "disqus", "footer", "gdpr", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
                  "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: A class that begins or ends with one of these tells how the page is set up (has-banner, comments-open), not what the element is.
STATES_BEFORE = {"has", "is", "no", "not", "show", "supports", "with", "without"}
STATES_AFTER = {"allowed", "closed", "disabled", "enabled", "off", "on", "open"}
#: An opening tag closes these open elements, up to the nearest of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}


class Element:
    """An element with its children (elements and texts) and the counts that its density needs."""

    __slots__ = ("tag", "children", "parent", "skip", "named", "chars", "link_chars", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, skip: bool = False, named: bool = False):
        """`skip` leaves the element out; `named` tells that only its name says so."""
        self.tag, self.parent, self.skip, self.named = tag, parent, skip or named, named and not skip
        self.children: list[Element | str] = []

    def above(self) -> Iterator[Element]:
        """The elements around this one, from the inside out."""
        element = self.parent
        while element is not None:
            yield element
            element = element.parent


def _names_other_part(value: str) -> bool:
    """Whether a class or id attribute names an element as something other than the article."""
    for name in value.split():
        words = [w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w]
        if words and words[0] not in STATES_BEFORE and words[-1] not in STATES_AFTER and not LEFT_OUT_NAMES.isdisjoint(words):
            return True
    return False


class PageTree(HTMLParser):
    """Builds the element tree of a page; tolerant of missing and surplus end tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.headings: list[Element] = []
        self.articles: list[Element] = []
        self.feed(html)
        self.close()
        self._keep_wrappers()

    def _keep_wrappers(self) -> None:
        """Take parts back in that are named as something else but hold the page's heading or its only article."""
        outside = any(not any(e.skip for e in a.above()) for a in self.articles)
        for inner in self.headings + ([] if outside else self.articles[:1]):
            for e in inner.above():
                if e.named:
                    e.skip = False

    def _inside(self, tags: set[str]) -> bool:
        element: Element | None = self.open
        while element is not None and element.tag not in tags:
            element = element.parent
        return element is not None

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT or tag == "header" and not self._inside({"article", "main"}):
            return True
        return tag not in ("html", "body", "article", "main") and any(
            name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value or "")
            for name, value in attrs)

    def _named(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag in MAY_WRAP or tag not in ("html", "body", "article", "main") and any(
            name == "role" and (value or "").lower() in LEFT_OUT_ROLES or name in ("class", "id") and _names_other_part(value or "")
            for name, value in attrs)

    def _close(self, tags: set[str], within: set[str]) -> None:
        element: Element | None = self.open
        while element is not None and element.tag not in tags:
            if element.tag in within:
                return
            element = element.parent
        if element is not None and element.parent is not None:
            self.open = element.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self._inside({tag}) and (tag == "html" or self.open.tag != "html"):
            return
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag not in INLINE:
            self._close({"p"}, {"td", "th", "li", "button", "object", "table"})
        element = Element(tag, self.open, self._left_out(tag, attrs), self._named(tag, attrs))
        self.open.children.append(element)
        if tag in ("h1", "main"):
            self.headings.append(element)
        elif tag == "article":
            self.articles.append(element)
        if tag not in VOID:
            self.open = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"td", "th", "table", "body"} - {tag} if tag in INLINE or tag == "p" else set())

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)


def _elements(root: Element) -> list[Element]:
    """All elements that are not left out, parents before children."""
    found = [root]
    for element in found:
        found += [c for c in element.children if isinstance(c, Element) and not c.skip]
    return found


def measure(root: Element) -> list[Element]:
    """Set every element's composite density and the sum of its children's; text right inside an element counts as a child."""
    elements = _elements(root)
    own: dict[int, int] = {}
    for e in reversed(elements):
        inner = [c for c in e.children if isinstance(c, Element) and not c.skip]
        own[id(e)] = sum(len("".join(c.split())) for c in e.children if isinstance(c, str))
        e.chars = own[id(e)] + sum(c.chars for c in inner)
        e.tags = sum(c.tags + 1 for c in inner)
        e.link_chars = e.chars if e.tag == "a" else sum(c.link_chars for c in inner)
        e.link_tags = sum(c.link_tags + (c.tag == "a") for c in inner)
    share = root.link_chars / max(root.chars, 1)
    for e in elements:
        chars, links, tags, link_tags = e.chars, max(e.link_chars, 1), max(e.tags, 1), max(e.link_tags, 1)
        base = math.log(chars * e.link_chars / max(chars - e.link_chars, 1) + share * chars + math.e)
        weight = math.log(max(chars / links * tags / link_tags, 1)) / math.log(base) if base > 1.0001 else math.log(max(chars / links * tags / link_tags, 1)) + 1
        e.density = chars / tags * min(weight, 50) if chars else 0.0
    for e in elements:
        e.total = own[id(e)] + sum(c.density for c in e.children if isinstance(c, Element) and not c.skip)
    return elements


def main_elements(root: Element) -> list[Element]:
    """Every outermost element below the body that is as dense as the sparsest element between the body and the one with
    the largest density sum. Lists of links beside the main text are left out."""
    best = max(measure(root), key=lambda e: e.total)
    below = [e for e in (best, *best.above()) if e.tag not in ("html", "body")]
    if not below:
        return [best]
    threshold = min(e.density for e in below)
    for e in below[1:]:
        for c in e.children:
            if isinstance(c, Element) and not c.skip and c not in below and 2 * c.link_chars > c.chars:
                c.skip = True
    found, stack = [], [below[-1].parent]
    while stack:
        e = stack.pop()
        if e.tag not in ("html", "body") and e.density >= threshold:
            found.append(e)
        else:
            stack += [c for c in reversed(e.children) if isinstance(c, Element) and not c.skip]
    return found


def blocks(element: Element) -> Iterator[str]:
    """Text of each block in page order, white space runs as one space; blocks without text are passed over."""
    pieces: list[str] = []
    stack: list = [element]
    while stack:
        item = stack.pop()
        if item is None:
            text = " ".join("".join(pieces).split())
            pieces.clear()
            if text:
                yield text
        elif isinstance(item, str):
            pieces.append(item)
        elif item.tag == "br":
            pieces.append(" ")
        elif not item.skip:
            edge = [] if item.tag in INLINE else [None]
            stack += [*edge, *reversed(item.children), *edge]


def page_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    return "\n".join(line for e in main_elements(PageTree(html or "").root) for line in blocks(e))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a column `text` with each page's main text. All rows stay, and all columns but an earlier `text`. Null html is empty."""

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([page_text(x.as_py()) for x in column], pa.string())

    return pages.withColumn("text", run(F.col(html)))
