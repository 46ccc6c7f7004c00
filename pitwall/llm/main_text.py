"""The main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered the more of both
lie in links. The lowest density between the body and its densest element is the
threshold. In every part of the page that reaches it, the subtree whose children
have the largest sum of densities is content, and so is all of the article (or
else the main element) around the largest of them: titles, lists and tables are
short but belong to it. Without such an element, it is all of the smallest
element that holds every part found. Links, emphasis and other elements
within a line count as tags of the block they are in.

Elements that never hold an article (menus, footers, forms, adverts, reader
comments and the like) are left out first, by tag or by a class, id or role that
says so as a whole.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote holds a value only after "="; elsewhere it is a stray character of the tag.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""", re.S)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, or never text of the page.
OPAQUE = frozenset(
    "script style title textarea noscript template iframe svg object canvas video audio"
    " annotation annotation-xml".split()
)
#: Elements that never belong to an article.
APART = frozenset("head nav footer aside form button select dialog menu".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body main article section header hgroup div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody"
    " tfoot tr blockquote pre figure figcaption address details summary fieldset center hr".split()
)
#: Words for what is no part of an article. A class, id or role marks such an element if it
#: has one of them and otherwise only words for any part of a page: "related-posts" does,
#: "related-work" does not.
NOISE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent"
    " gdpr notice notices alert comment comments disqus respond replies sidebar related recommended recommendations"
    " share sharing social menu nav navbar navigation breadcrumb breadcrumbs footer subscribe subscription newsletter"
    " signup login popup modal overlay widget pagination pager toolbar masthead search".split()
)
PARTS = frozenset(
    "area bar block body bottom box btn buttons center col column container content entry fixed form global group header"
    " inline inner items left link links list main outer page panel post posts primary region right row secondary"
    " section site sticky text top unit wrap wrapper".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_KEPT_WHOLE = frozenset(("html", "body", "main", "article"))
#: What an opening tag closes if it is still open, up to the elements that hold it.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_ENDS_PARAGRAPH = ({"p"}, {"td", "th", "table", "li", "div", "article", "section", "body"})


def _is_noise(name: str) -> bool:
    """Whether a whole class, id or role names something that is no part of an article."""
    words = {word.lower() for word in _NAME_WORDS.findall(name)}
    return not words.isdisjoint(NOISE) and words <= NOISE | PARTS


class _Page:
    """Elements in page order, each with its parent, and the pieces of text with element and block."""

    def __init__(self, html: str):
        self.parent, self.tags, self.link_tags, self.chars, self.link_chars = [-1], [1], [0], [0], [0]
        self.text: list[tuple[int, int, str]] = []
        self.whole: dict[int, str] = {}  # articles and main elements
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # name, element, left out, in a link
        self._block = 0
        self._read(html)
        for node in range(len(self.parent) - 1, 0, -1):
            above = self.parent[node]
            for counts in (self.tags, self.link_tags, self.chars, self.link_chars):
                counts[above] += counts[node]

    def _read(self, html: str) -> None:
        at = 0
        while found := _TAG.search(html, at):
            self._add_text(html[at : found.start()])
            at = found.end()
            if not found[2]:
                continue
            name = found[2].lower()
            if found[1]:
                self._close(name)
            elif name in OPAQUE:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                self._start(name, found[3])
        self._add_text(html[at:])

    def _add_text(self, raw: str) -> None:
        _, node, left_out, in_link = self._open[-1]
        if raw and not left_out:
            text = unescape(raw)
            self.text.append((self._block, node, text))
            size = len(text.strip())
            self.chars[node] += size
            if in_link:
                self.link_chars[node] += size

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self._pop(*_ENDS_PARAGRAPH)
            self._block += 1
        if name in _CLOSES:
            self._pop(*_CLOSES[name])
        _, above, left_out, in_link = self._open[-1]
        if name in VOID or name in ("td", "th"):
            self._add_text(" ")
        if name in VOID:
            if not left_out:
                self.tags[above] += 1
            return
        left_out = left_out or self._apart(name, attributes)
        in_link = in_link or name == "a"
        node = above
        if not left_out and name in BLOCKS:
            node = len(self.parent)
            self.parent.append(above)
            if name in ("article", "main"):
                self.whole[node] = name
            for counts, first in ((self.tags, 1), (self.link_tags, 0), (self.chars, 0), (self.link_chars, 0)):
                counts.append(first)
        elif not left_out:
            self.tags[above] += 1
            self.link_tags[above] += name == "a"
        self._open.append((name, node, left_out, in_link))

    def _apart(self, name: str, attributes: str) -> bool:
        if name in _KEPT_WHOLE:
            return False
        if name in APART or (name == "header" and not any(o[0] in ("article", "main") for o in self._open)):
            return True
        # Headings often have the words of their title as id.
        return bool(attributes) and name not in _HEADINGS and any(
            _is_noise(own) for value in _NAMED.findall(attributes) for own in value.strip("\"'").split()
        )

    def _pop(self, names: set[str], holders: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in names:
                del self._open[depth:]
                self._block += 1
                return
            if self._open[depth][0] in holders:
                return

    def _close(self, name: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            own = self._open[depth][0]
            if own == name:
                del self._open[depth:]
                break
            if own in BLOCKS and name not in BLOCKS and name not in APART:
                break  # a stray end tag inside the line does not end a block around it
        if name in BLOCKS:
            self._block += 1

    def densities(self) -> list[float]:
        """Composite text density of every element."""
        share = self.link_chars[0] / max(self.chars[0], 1)
        out = []
        for chars, tags, link_chars, link_tags in zip(
            self.chars, self.tags, self.link_chars, self.link_tags, strict=True
        ):
            if not chars:
                out.append(0.0)
                continue
            base = log(chars / max(chars - link_chars, 1) * link_chars + share * chars + e)
            free = chars / max(link_chars, 1) * tags / max(link_tags, 1)
            out.append(chars / tags * max(log(free), 0.0) / log(base) if base > 1.0001 and free > 1 else chars / tags)
        return out

    def content(self) -> list[bool]:
        """Whether each element is part of the main text."""
        density, number = self.densities(), len(self.parent)
        sums = [0.0] * number
        for node in range(1, number):
            sums[self.parent[node]] += density[node]
        for node in range(number):
            sums[node] = sums[node] or density[node]
        node = max(range(number), key=density.__getitem__)
        threshold = density[node]
        while node > 0:
            node = self.parent[node]
            threshold = min(threshold, density[node])
        best = list(range(number))  # the element with the largest sum in each subtree
        for node in range(number - 1, 0, -1):
            above = self.parent[node]
            if sums[best[node]] >= sums[best[above]]:
                best[above] = best[node]
        chosen = {best[node] for node in range(number) if density[node] >= threshold > 0}
        if chosen:
            chosen.add(self._around(best[0], chosen))
        inside = [False] * number
        for node in range(number):
            inside[node] = node in chosen or (node > 0 and inside[self.parent[node]])
        return inside

    def _above(self, node: int) -> list[int]:
        """An element and all that hold it, from the inside out."""
        out = [node]
        while node > 0:
            node = self.parent[node]
            out.append(node)
        return out

    def _around(self, densest: int, chosen: set[int]) -> int:
        """The outermost article around an element, or else main element, or else what holds all chosen elements."""
        above = self._above(densest)
        for name in ("article", "main"):
            if found := [node for node in above if self.whole.get(node) == name]:
                return found[-1]
        shared = set(above).intersection(*(self._above(node) for node in chosen))
        return max(shared)  # elements are numbered in page order, so the innermost comes last


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if there is none."""
    if not html:
        return ""
    page = _Page(html)
    inside = page.content()
    blocks: dict[int, list[str]] = {}
    for block, node, text in page.text:
        if inside[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page as column `text`, replacing one of that name. Null pages have an empty text."""

    @F.arrow_udf("string")
    def extract(values: pa.Array) -> pa.Array:
        return pa.array([main_text(value.as_py()) for value in values], pa.string())

    return pages.withColumn(text, extract.asNondeterministic()(html))
