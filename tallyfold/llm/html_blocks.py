"""Parse an HTML page into leaf text blocks, each with its path of ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in text flow.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | frozenset(
    """blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr
    ul""".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    """address article aside body center details dialog div fieldset footer form header hgroup html
    legend main menu nav section summary""".split()
)
BREAK_TAGS = frozenset(["br", "hr"])
VOID_TAGS = BREAK_TAGS | frozenset(
    "area base col embed img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class name tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion footer header login
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended
    related replies reply search share sharing sidebar signup social sponsor sponsored subscribe
    teaser toolbar topbar widget""".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())

# Declaration levels: how explicitly the markup identifies an element as article content.
UNDECLARED, BY_NAME, BY_MAIN, BY_ARTICLE = range(4)

# Class names such as "has-sidebar" or "tag-social" describe the page, not the element itself.
DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)[-_]\S*|\b(?:has|no|with|without)[-_]\S*"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Unterminated markup extends to the end of input, as in a browser. The pattern does not backtrack.
MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<raw>script|style|textarea|title)(?![^\s/>]) .*? (?:</(?P=raw)\b[^>]*+>|\Z)
           | (?P<tag>/?[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | !(?=--) .*? (?:-->|\Z)
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Children inherit ``is_furniture`` (boilerplate) and ``declared``."""

    tag: str
    parent: Element | None = None
    names: frozenset[str] = frozenset()
    depth: int = 0
    is_furniture: bool = False
    declared: int = UNDECLARED

    def child(self, tag: str, names: frozenset[str]) -> Element:
        """Create a child element from a start tag and its class, id and role tokens."""
        is_boilerplate = self.is_furniture
        declaration_level = self.declared
        has_boilerplate_hint = tag in BOILERPLATE_TAGS or not names.isdisjoint(
            BOILERPLATE_NAMES
        )
        if tag == "main":
            is_boilerplate = False
            declaration_level = max(declaration_level, BY_MAIN)
        elif tag in HEADINGS and self._is_article_header():
            is_boilerplate = False
        elif tag not in ("html", "body"):
            is_boilerplate |= has_boilerplate_hint
            if tag == "article":
                declaration_level = BY_ARTICLE
            elif not names.isdisjoint(CONTENT_NAMES):
                declaration_level = max(declaration_level, BY_NAME)
        return Element(
            tag, self, names, self.depth + 1, is_boilerplate, declaration_level
        )

    def _is_article_header(self) -> bool:
        is_header = self.tag == "header" or "header" in self.names
        return is_header and self.declared >= BY_MAIN and not self.parent.is_furniture


class Block(NamedTuple):
    """Text between two block-level tags, with its link density (fraction of text inside links)."""

    text: str
    link_share: float
    element: Element


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    leading_text, *parts = MARKUP_PATTERN.split(html)
    parser.add_text(leading_text)
    for tag, attributes, text in zip(
        parts[1::4], parts[2::4], parts[3::4], strict=True
    ):
        if tag and tag[0] == "/":
            parser.close(tag[1:].lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


@dataclass(slots=True)
class _OpenElement:
    tag: str
    element: Element
    is_unseen: bool
    in_link: bool


class _BlockParser:
    """Tracks the stack of open elements, recovering from common missing or unmatched end tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", Element(""), False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if (is_block or tag in BREAK_TAGS) and not self._stack[-1].is_unseen:
            self.end_block()
        if tag in VOID_TAGS or (tag in NON_TEXT_TAGS and attributes.endswith("/")):
            return
        if tag == "a" or is_block:
            self.close("p" if is_block else "a")
        while (current := self._stack[-1]).element.tag in IMPLIED_END_TAGS.get(tag, ()):
            self.close(current.element.tag)
        names, is_hidden, is_link = (
            _read(attributes) if attributes else (frozenset(), False, False)
        )
        element = current.element.child(tag, names) if is_block else current.element
        skip_text = current.is_unseen or is_hidden or tag in NON_TEXT_TAGS
        self._stack.append(
            _OpenElement(tag, element, skip_text, current.in_link or is_link)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags.get(tag):
            current = self._stack[-1]
            if current.tag in BLOCK_TAGS and not current.is_unseen:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1
            if current.tag == tag:
                return

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.is_unseen:
            self._pieces.append(text := unescape(text))
            if current.in_link:
                self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._link_chars / len(text), 1.0)
            self.blocks.append(Block(text, link_density, self._stack[-1].element))
        self._pieces, self._link_chars = [], 0


def _read(attributes: str) -> tuple[frozenset[str], bool, bool]:
    """Parse an element's attribute string into ``(name_tokens, is_hidden, is_link)``."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_names = " ".join(
        [attrs[key] for key in ("class", "id", "role", "itemprop") if key in attrs]
    )
    name_tokens = (
        NAME_WORD_PATTERN.findall(DESCRIPTIVE_NAME_PATTERN.sub("", raw_names))
        if raw_names
        else ()
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or ("style" in attrs and bool(HIDDEN_STYLE_PATTERN.search(attrs["style"])))
    )
    return frozenset(map(str.lower, name_tokens)), is_hidden, "href" in attrs
