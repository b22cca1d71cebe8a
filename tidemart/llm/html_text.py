"""The main text of web pages by two passes over their blocks.

A page is cut at block-level tags.  The first pass decides the clear cases: blocks
within menus, headers, footers, sidebars, notices, adverts, forms and comments are
boilerplate, and so are blocks made of links outside the article; long blocks with
the usual share of stop words are text.  Where no block has them, the page is taken
to be in another language, and long blocks are text without them.  What is left,
such as titles, short lines and lists of names, is ambiguous.  In the second pass it
takes the label of the nearest decided block on the same side of the article's
border; text wins a tie, and where nothing near is decided, what lies in the article
is text and what lies outside is not.

Article elements count only if they hold at least half of the page's long blocks;
otherwise they are teasers, and the whole page is read as one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemart.llm.quality import COMMON_WORDS

#: Elements whose contents are never text.
UNSEEN = "script|style|noscript|template|textarea|select|button|svg|math|iframe|object|canvas|title"
#: The rest of a tag; quotes count only where an attribute's value begins.  A tag that never ends takes the rest of the page.
TAG_END = r"(?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b{TAG_END}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)({TAG_END})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"([a-z-]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)
#: Elements that stand within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
BOILERPLATE = frozenset(["nav", "footer", "aside", "form", "dialog", "menu", "head"])
ROLES = frozenset(["navigation", "contentinfo", "complementary", "search", "menu", "menubar", "dialog", "alert", "alertdialog", "banner"])
#: Parts of a class or id that mark boilerplate.
MARKS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices popup modal overlay "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead topbar toolbar comment comments disqus reply replies respond share sharing "
    "social newsletter subscribe subscription signup login related recommended widget pagination pager skip".split()
)
#: Parts that turn such a class into a state of the page: "has-sidebar" isn't a sidebar.
STATES = frozenset("has with no without".split())
STOP_WORDS = frozenset(w for words in COMMON_WORDS.values() for w in words)
LONG_CHARS, STOP_SHARE, LINK_SHARE = 70, 0.15, 0.5


@dataclass
class Block:
    text: str
    links: int  # characters within links
    article: int  # the number of the article that it lies in, 0 outside
    boilerplate: bool

    @property
    def long(self) -> bool:
        return len(self.text) >= LONG_CHARS and not self.boilerplate and self.links <= LINK_SHARE * len(self.text)

    def label(self) -> bool | None:
        """True for text, False for boilerplate, None if that isn't clear."""
        if self.boilerplate:
            return False
        if self.links > LINK_SHARE * len(self.text):
            return None if self.article else False
        if not self.long:
            return None
        words = self.text.lower().split()
        return True if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) else None


def is_marked(value: str) -> bool:
    """Whether one of the names in a class or id is that of boilerplate."""
    names = (re.split("[_-]+", name) for name in value.split())
    return any(not MARKS.isdisjoint(parts) and STATES.isdisjoint(parts) for parts in names)


def is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in BOILERPLATE or (name == "header" and not in_article):
        return True
    if not attributes or name in ARTICLE or name in ("html", "body"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and "display:none" in value.replace(" ", "")):
            return True
        if (key == "role" and value in ROLES) or (key in ("class", "id") and is_marked(value)):
            return True
        if key in ("class", "id") and value == "header" and not in_article:
            return True
    return False


def blocks(html: str) -> Iterator[Block]:
    """The page's blocks of text in order, with character references decoded and white space evened out."""
    stack: list[tuple[str, int, bool]] = []  # open elements: name, article, boilerplate
    unclosed: Counter[str] = Counter()  # names of the open elements
    parts: list[str] = []
    links = in_link = articles = at = 0
    article, boilerplate = 0, False

    def text_of(piece: str) -> None:
        nonlocal links
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            parts.append(piece)
            links += len(piece.strip()) if in_link else 0

    def finished() -> Iterator[Block]:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            yield Block(text, links, article, boilerplate)
        parts.clear()
        links = 0

    for token in TOKEN.finditer(html):
        text_of(html[at : token.start()])
        at = token.end()
        closing, name, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            if name == "a":
                in_link = 0 if closing else 1
            elif not closing and name not in EMPTY and attributes and is_boilerplate(name, attributes, article > 0):
                stack.append((name, article, boilerplate))
                unclosed[name] += 1
                yield from finished()
                boilerplate = True
                continue
            if not (closing and stack and stack[-1][0] == name):
                continue
        yield from finished()
        if closing:
            if unclosed[name]:
                while stack:
                    open_name, article, boilerplate = stack.pop()
                    unclosed[open_name] -= 1
                    if open_name == name:
                        break
                in_link = 0
        elif name not in EMPTY:
            if name == "p" and stack and stack[-1][0] == "p":  # a paragraph ends where the next one begins
                _, article, boilerplate = stack.pop()
                unclosed[name] -= 1
            stack.append((name, article, boilerplate))
            unclosed[name] += 1
            if not boilerplate:
                boilerplate = is_boilerplate(name, attributes, article > 0)
            if name in ARTICLE and not article:
                articles += 1
                article = articles
    text_of(html[at:])
    yield from finished()


def main_text(html: str | None) -> str:
    """The blocks of text, one a line; empty for a null page or one without text."""
    found = list(blocks(html or ""))
    inside, outside = (sum(len(b.text) for b in found if b.long and bool(b.article) == within) for within in (True, False))
    with_article = inside >= outside and any(b.article for b in found)
    if not with_article:
        found = [replace(b, article=0) for b in found]
    labels = [b.label() for b in found]
    if True not in labels:
        labels = [True if b.long else label for b, label in zip(found, labels, strict=True)]
    kept = []
    before: dict[int, tuple[int, bool]] = {}
    after: list[tuple[int, bool] | None] = [None] * len(found)
    following: dict[int, tuple[int, bool]] = {}
    # Boilerplate elements are decided by their tags and say nothing about the text beside them.
    speaks = [label is not None and not b.boilerplate for b, label in zip(found, labels, strict=True)]
    for i in reversed(range(len(found))):
        after[i] = following.get(found[i].article)
        if speaks[i]:
            following[found[i].article] = (i, labels[i])
    for i, (block, label) in enumerate(zip(found, labels, strict=True)):
        if with_article and not block.article:
            continue
        if label is None:
            near = [(abs(i - n[0]), not n[1]) for n in (before.get(block.article), after[i]) if n]
            label = not min(near)[1] if near else block.article > 0
        if speaks[i]:
            before[block.article] = (i, labels[i])
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extracted(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and ``text``, the main text of the whole page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.large_string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts.cast(pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
