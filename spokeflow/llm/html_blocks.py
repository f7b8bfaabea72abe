"""Parse an HTML page into a flat list of text blocks with shallow text features."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "zone",
)
# Block zones, derived from the enclosing markup, from least to most likely to be main content.
IN_FURNITURE, BESIDE_ARTICLE, UNMARKED, IN_ARTICLE = range(4)

# HTML tags grouped by their role in text layout.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set("""
    audio button canvas iframe noembed noframes noscript object script select style svg template
    textarea title video
    """.split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tokens in an element's class, id or role attribute that indicate its type of content.
_ADVERT_NAMES = set(
    "ad ads adsbygoogle advert advertisement adverts sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | set("""
    alert banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo
    cookie cookies copyright dialog footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo recommended related replies reply share sharing
    sidebar signup social subscribe toolbar
    """.split())
_ARTICLE_NAMES = set("article entry main post story".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP = re.compile(r"<[A-Za-z/!?]")
# Python rejects integer strings with thousands of digits; no code point is that large anyway.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,}")
# For writing systems without spaces, count roughly one word per three characters.
_BYTES_PER_LONG_WORD = 10


@dataclass
class _BoilerplateCandidate:
    """An element whose markup suggests boilerplate, with statistics about its content."""

    outer: _BoilerplateCandidate | None
    words: int = 0
    has_headline: bool = False


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block_depth: int = 0
    unseen: bool = False
    in_link: bool = False
    in_heading: bool = False
    in_article: bool = False
    furniture: _BoilerplateCandidate | None = None


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


class _BlockParser(HTMLParser):
    """Parser that collects text blocks in document order and auto-closes unclosed elements."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self.furniture: list[_BoilerplateCandidate] = []
        self._open = [_Element()]
        self._depths = defaultdict(list)
        self._pieces, self._linked = [], []

    def read(self, html: str) -> None:
        """Parse a full page. As in a browser, an unterminated tag or comment produces no text."""
        self.feed(
            _OVERSIZED_CHAR_REF.sub("&#0", html.removeprefix("\N{BYTE ORDER MARK}"))
        )
        if not _MARKUP.match(self.rawdata):
            self.close()
        self._end_block(at_end=True)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                block := self._block()
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(block.block_depth)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )

    def handle_endtag(self, tag):
        depth = self._depths[tag][-1] if self._depths[tag] else 0
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depth and (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or depth > self._open[-1].block_depth
        ):
            self._close_from(depth)

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._linked.append(data)

    def _end_block(self, at_end: bool = False) -> None:
        """Flush the buffered text into a block. Tags inside hidden elements do not split blocks."""
        if not self._pieces or self._open[-1].unseen and not at_end:
            return
        words = "".join(self._pieces).split()
        link_words = "".join(self._linked).split()
        self._pieces, self._linked = [], []
        if words:
            text, element = " ".join(words), self._open[-1]
            word_count = max(len(words), len(text.encode()) // _BYTES_PER_LONG_WORD)
            link_density = sum(map(len, link_words)) / (len(text) - len(words) + 1)
            self.blocks.append(_Block(text, word_count, link_density, element))
            if element.furniture:
                element.furniture.words += word_count

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        tokens = set()
        is_hidden = False
        if attributes and tag not in ("html", "body"):
            # Heading ids are generated from the heading text, so they do not indicate a role.
            keys = (
                ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
            )
            attribute_text = " ".join(attributes.get(key, "") for key in keys)
            tokens = {word.lower() for word in _NAME_WORDS.findall(attribute_text)}
            is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
                attributes.get("style", "")
            )
        boilerplate_roles = (
            (tokens & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS)
            if is_block
            else set()
        )
        if parent.in_article:
            boilerplate_roles.discard("header")
        boilerplate = parent.furniture
        if boilerplate_roles:
            self.furniture.append(boilerplate := _BoilerplateCandidate(boilerplate))
        if boilerplate and tag in ("h1", "main"):
            boilerplate.has_headline = True
        is_inline_advert = not is_block and tokens & _ADVERT_NAMES
        return _Element(
            tag,
            len(self._open) if is_block else parent.block_depth,
            bool(
                parent.unseen or tag in _IGNORED_TAGS or is_hidden or is_inline_advert
            ),
            parent.in_link or tag == "a" and "href" in attributes,
            parent.in_heading or tag in _HEADING_TAGS,
            parent.in_article
            or is_block
            and not _ARTICLE_NAMES.isdisjoint(tokens | {tag}),
            boilerplate,
        )


def text_blocks(html: str) -> list[tuple]:
    """Return a tuple of text and ``FEATURES`` values for each block, in document order.

    A form or a layout element with a sidebar-like name sometimes wraps the whole page, so an
    element that contains the headline and most of the words is not treated as boilerplate.
    """
    parser = _BlockParser()
    parser.read(html)
    for candidate in reversed(parser.furniture):
        if candidate.outer:
            candidate.outer.words += candidate.words
            candidate.outer.has_headline |= candidate.has_headline
    total_words = sum(block.words for block in parser.blocks)

    def is_boilerplate(block: _Block) -> bool:
        container = block.element.furniture
        return bool(container) and not (
            container.has_headline and 2 * container.words > total_words
        )

    has_article = any(
        block.element.in_article and not is_boilerplate(block)
        for block in parser.blocks
    )

    def classify_zone(block: _Block) -> int:
        if is_boilerplate(block):
            return IN_FURNITURE
        if block.element.in_article:
            return IN_ARTICLE
        return BESIDE_ARTICLE if has_article else UNMARKED

    padding = [_Block("", 0, 0.0, _Element())]
    return [
        (
            block.text,
            *(
                value
                for b in (block, prev_block, next_block)
                for value in (b.words, b.link_density)
            ),
            int(block.element.in_heading),
            classify_zone(block),
        )
        for prev_block, block, next_block in zip(
            padding + parser.blocks, parser.blocks, parser.blocks[1:] + padding
        )
    ]
