"""Lenient single-pass parsing of an HTML page into text blocks and hashed element subtrees."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64

# Standard HTML elements: void elements, block elements that start a new text block, and
# boilerplate elements whose content is never part of an article's text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form menu nav noscript object select svg template
    video""".split()
)
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply search share sidebar social sponsor sponsored subscribe toolbar topbar""".split()
)
MENU_LINK_DENSITY = 0.8
# Containers delimit a section of the page; entries hold one item of a larger structure.
CONTAINER_TAGS = frozenset("address center details div fieldset header section".split())
ENTRY_TAGS = frozenset("caption dd dt h1 h2 h3 h4 h5 h6 li td th thead tr".split())
MAX_ENTRY_CHARS = 60
# The open elements that each start tag implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]++|=)*+)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A name like "has-sidebar" describes the surrounding layout, not the element itself.
_STATE_NAME = re.compile(r"\b(?:has|no|with|without)[-_]\S+")


class BlockKind(IntEnum):
    """The category of a block element: prose, container, or short cell, list item or heading."""

    PROSE = 0
    BOX = 1
    ENTRY = 2


class Subtree(NamedTuple):
    """A block element, with the hash of its tags and text and the index range of its blocks."""

    digest: int
    first: int
    end: int
    in_article: bool
    kind: BlockKind


class Block(NamedTuple):
    """A run of text. ``furniture`` is true if it is marked up as boilerplate, such as a menu or ad.

    Outside an article, text with a high link density is also boilerplate, unless it is a headline.
    """

    text: str
    furniture: bool
    in_article: bool
    is_headline: bool


@dataclass(slots=True)
class _Element:
    tag: str
    first: int
    furniture: bool
    in_article: bool
    in_link: bool
    nearest_block: str
    hasher: xxh3_64 = field(default_factory=xxh3_64)


class Page:
    """A parsed page, with its ``blocks`` in document order and the ``subtrees`` that contain them.

    Unclosed tags end with their parent, and unmatched end tags are ignored. Hashes cover tag names
    and text but not attributes, which often vary between instances of the same template.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", 0, False, False, False, "")]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked: list[str] = []
        self._writer = self._open[0]
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            if tag := markup["tag"]:
                if markup["end"]:
                    self._end(tag.lower())
                else:
                    self._start(tag.lower(), markup["attributes"])
        self._text(html[position:])
        while len(self._open) > 1:
            self._close()
        self._end_block()

    def _text(self, text: str) -> None:
        element = self._open[-1]
        # Drop inline boilerplate, such as a button, without splitting the surrounding block.
        if not element.furniture or element.nearest_block:
            self._pending.append(unescape(text))
            self._writer = element
            if element.in_link:
                self._linked.append(self._pending[-1])

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            while (nearest_block := self._open[-1].nearest_block) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(nearest_block)
        if tag in VOID_TAGS or (not is_block and attributes.endswith("/")):
            if tag == "br":
                self._text(" ")
            return
        parent = self._open[-1]
        is_article, is_boilerplate = _classify_element(
            tag, attributes, parent.in_article
        )
        nearest_block = (
            tag if is_block else "" if is_boilerplate else parent.nearest_block
        )
        # Exempt <main>: some sites wrap the whole page in a form or a container named for its sidebar.
        inherits_boilerplate = parent.furniture and tag != "main"
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        flags = (
            inherits_boilerplate or is_boilerplate,
            parent.in_article or is_article,
            in_link,
        )
        self._open.append(_Element(tag, len(self.blocks), *flags, nearest_block))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and self._close() != tag:
            continue

    def _close(self) -> str:
        is_block = self._open[-1].tag in BLOCK_TAGS
        if is_block:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.hasher.update(element.tag.encode())
        self._open[-1].hasher.update(element.hasher.digest())
        if is_block and len(self.blocks) > element.first:
            digest = element.hasher.intdigest() >> 1
            end = len(self.blocks)
            kind = self._kind(element)
            self.subtrees.append(
                Subtree(digest, element.first, end, element.in_article, kind)
            )
        return element.tag

    def _kind(self, element: _Element) -> BlockKind:
        if element.tag in ENTRY_TAGS or self._open[-1].nearest_block in ENTRY_TAGS:
            blocks = self.blocks[element.first : element.first + MAX_ENTRY_CHARS + 1]
            if sum(len(block.text) for block in blocks) <= MAX_ENTRY_CHARS:
                return BlockKind.ENTRY
        return BlockKind.BOX if element.tag in CONTAINER_TAGS else BlockKind.PROSE

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self._open[-1].hasher.update(text.encode())
            element = self._writer
            is_headline = element.nearest_block == "h1"
            is_boilerplate = element.furniture
            if self._linked and not (
                is_boilerplate or element.in_article or is_headline
            ):
                is_boilerplate = _count_alphanumeric(
                    "".join(self._linked)
                ) >= MENU_LINK_DENSITY * _count_alphanumeric(text)
            self.blocks.append(
                Block(text, is_boilerplate, element.in_article, is_headline)
            )
        self._pending.clear()
        self._linked.clear()


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Return ``(is_article, is_boilerplate)`` based on an element's tag and attributes."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    is_article = tag in ("article", "main") or attrs.get("role") in ("article", "main")
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return False, True
    if not attrs or tag in ("html", "body", "main"):
        return is_article, False
    if "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "")):
        return False, True
    names = _STATE_NAME.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    # An article's classes often name its topics, as in "tag-social", so match whole names only.
    tokens = names.split() if is_article else re.findall("[a-z]+", names)
    return is_article, not BOILERPLATE_KEYWORDS.isdisjoint(tokens) or (
        "header" in tokens and not in_article
    )
