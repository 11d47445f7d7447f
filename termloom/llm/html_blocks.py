"""Parse a web page into a sequence of text blocks, the leaves of its block-level element tree.

The parser is single-pass and never rejects malformed markup: unclosed, misnested and unmatched tags
are repaired much as browsers do. Non-rendered content, such as scripts and hidden elements, is skipped.
An element's tag and its class, id and role values are encoded as bit flags, so a tag path of any
depth fits in a single integer.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by layout and parsing behavior.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
INLINE_TAGS = frozenset(
    "a b cite code em font i ins label small span strong time".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = "script style title textarea noscript noframes template iframe svg select datalist".split()
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
}

# Common keywords in class, id and role attributes, grouped by the page section they indicate.
SECTION_KEYWORDS = {
    "content": "article body content entry main post prose story text".split(),
    "menu": "breadcrumb crumbs links menu nav navbar navigation pager pagination skip tabs toc toolbar".split(),
    "header": "banner brand head header logo masthead top topbar".split(),
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal".split(),
    "sidebar": "aside complementary rail side sidebar widget".split(),
    "related": "more popular recommend related teaser trending".split(),
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice notification overlay paywall popup".split(),
    "advert": "ad adbox ads adsbygoogle adslot adv advert promo sponsor".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "comments": "comment discussion disqus feedback replies reply respond responses thread".split(),
    "byline": "author byline meta share sharing social tags".split(),
}
LANDMARK_TAGS = frozenset("article aside dialog footer form header main nav".split())
# Section keywords at least this long also match as prefixes.
MIN_STEM_LETTERS = 5
N_NAME_BUCKETS = 32

NAMED_FLAGS = (
    *sorted(BLOCK_TAGS | INLINE_TAGS),
    *(f".{section}" for section in SECTION_KEYWORDS),
    "hidden",
    "named",
)
N_FLAGS = len(NAMED_FLAGS) + N_NAME_BUCKETS
FLAG_MASKS = {name: 1 << bit for bit, name in enumerate(NAMED_FLAGS)}
LANDMARK_MASK = sum(
    FLAG_MASKS[name]
    for name in (*LANDMARK_TAGS, *(f".{section}" for section in SECTION_KEYWORDS))
)

ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
          | [!?][^>]*>?
          | ({"|".join(NON_RENDERED_TAGS)})(?=[\s/>]){ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?:\s[^>]*)?>|\Z))
          | (/?)([a-z][^\s/>]*)({ATTRIBUTES})>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RELEVANT_ATTRIBUTE = re.compile(r"(?i)(?:class|id|role|style)\s*=|hidden")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
INVISIBLE_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    ``landmark`` holds the flags of the nearest landmark, and ``n_chars`` counts the non-link
    characters inside a block-level element.
    """

    tag: str
    traits: int = 0
    path: int = 0
    landmark: int = 0
    depth: int = 0
    container: Element | None = None
    n_chars: int = 0


class Block(NamedTuple):
    """A text block.

    ``path`` holds the ancestor flags shared by all of its text, and ``common_depth`` is the depth
    of its lowest common ancestor with the previous block.
    """

    text: str
    element: Element
    path: int
    link_share: float
    common_depth: int


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    tokens = iter(MARKUP.split(html))
    parser.add_text(next(tokens))
    for _, slash, tag, attributes, text in zip(*[tokens] * 5):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _BlockParser:
    def __init__(self) -> None:
        self._open = [Element("")]
        self._block = self._open[0]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._blocks: list[Block] = []
        self._runs: list[str] = []
        self._path = -1
        self._n_linked = 0
        self._common_depth = 0

    def add_text(self, text: str) -> None:
        path = self._open[-1].path
        if path & FLAG_MASKS["hidden"]:
            return
        self._runs.append(text := _decode_entities(text))
        if text and not text.isspace():
            self._path &= path
            self._n_linked += len(text) if path & FLAG_MASKS["a"] else 0

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            while self._block.tag == "p" or self._block.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_from(self._places[self._block.tag][-1])
        elif tag == "br":
            self._runs.append(" ")
        elif tag == "a":
            self.end("a")
        is_self_closing = attributes[-2:] in ('"/', " /", "/") and not is_block
        if is_self_closing or tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._open[-1]
        flags = FLAG_MASKS.get(tag, 0)
        if attributes and RELEVANT_ATTRIBUTE.search(attributes):
            flags |= _attribute_flags(attributes)
        landmark = flags if flags & LANDMARK_MASK else parent.landmark
        element = Element(
            tag,
            flags,
            parent.path | flags,
            landmark,
            self._block.depth + 1,
            self._block,
        )
        self._places[tag].append(len(self._open))
        self._open.append(element)
        if is_block:
            self._block = element

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        # An inline end tag cannot close an element opened outside the current block.
        if (positions := self._places[tag]) and (
            tag in BLOCK_TAGS or self._open[positions[-1]].container is self._block
        ):
            self._close_from(positions[-1])

    def finish(self) -> list[Block]:
        self._end_block()
        self._close_from(1)
        return self._blocks

    def _close_from(self, position: int) -> None:
        while len(self._open) > position:
            element = self._open.pop()
            self._places[element.tag].pop()
            if element is self._block:
                self._block = element.container
                self._block.n_chars += element.n_chars
        self._common_depth = min(self._common_depth, self._block.depth)

    def _end_block(self) -> None:
        if self._path != -1:
            text = " ".join("".join(self._runs).split())
            n_link_chars = min(self._n_linked, len(text))
            self._blocks.append(
                Block(
                    text,
                    self._block,
                    self._path,
                    n_link_chars / len(text),
                    self._common_depth,
                )
            )
            self._block.n_chars += len(text) - n_link_chars
            self._path, self._n_linked, self._common_depth = -1, 0, self._block.depth
        self._runs.clear()


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight, already outside the Unicode range.
        return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))


@lru_cache(maxsize=4_096)
def _attribute_flags(attributes: str) -> int:
    flags = 0
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and INVISIBLE_STYLE.search(value)):
            flags |= FLAG_MASKS["hidden"]
        elif name in ("class", "id", "role"):
            for word in NAME_WORD.findall(value):
                flags |= FLAG_MASKS["named"] | _word_flag(word.lower())
    return flags


@lru_cache(maxsize=65_536)
def _word_flag(word: str) -> int:
    """Return the section flag of the longest matching keyword, or a hash bucket flag if none matches."""
    matches = [
        (len(keyword), FLAG_MASKS[f".{section}"])
        for section, keywords in SECTION_KEYWORDS.items()
        for keyword in keywords
        if word == keyword
        or (len(keyword) >= MIN_STEM_LETTERS and word.startswith(keyword))
    ]
    return (
        max(matches)[1]
        if matches
        else 1 << len(NAMED_FLAGS) + zlib.crc32(word.encode()) % N_NAME_BUCKETS
    )
