"""Split an HTML page into leaf blocks of visible text, each with its ancestor path.

Malformed markup is handled as in browsers: end tags may be missing or unmatched, and an
unterminated tag consumes the rest of the input. Parsing never raises and runs in linear time.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element categories: block (breaks the text), void (has no content), raw text (content is
# not markup) and non-text (renders no text of its own).
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python limits the length of parsed integers. Eight digits already exceed the maximum code point.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_MARKER = "[hidden]"
# Above this size, only structural names are added to a path, to bound the cost of deep nesting.
_LONG_PATH_THRESHOLD = 200
_STRUCTURAL_NAMES = BLOCK_TAGS | {"a", _HIDDEN_MARKER}


class Block(NamedTuple):
    """A block of text. ``path`` holds the names of the elements that enclose all of it.

    An element's names are its tag and the dot-prefixed words of its class, id and role.
    ``own_share`` is the block's fraction of the page's non-link text, and ``sibling_share`` also
    includes its siblings. ``in_core`` is true inside the element whose children hold the most
    non-link text.
    """

    text: str
    path: frozenset[str]
    link_share: float
    own_share: float
    sibling_share: float
    in_core: bool


def split_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _ParserState(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
    parser.add_text(html[position:])
    return parser.finish()


@dataclass(slots=True)
class _BlockContainer:
    """A block element, with its block index range and its children's non-link character count."""

    tag: str
    parent: _BlockContainer | None
    first: int
    end: int = sys.maxsize
    prose: int = 0


class _Element(NamedTuple):
    tag: str
    path: frozenset[str]
    box: _BlockContainer


class _ParserState:
    """The stack of open elements and the text buffer for the current block."""

    def __init__(self):
        self._blocks: list[tuple[str, frozenset[str], int, _BlockContainer]] = []
        self._stack = [_Element("", frozenset(), _BlockContainer("", None, 0))]
        self._open: dict[str, list[_BlockContainer]] = defaultdict(list)
        self._texts: list[str] = []
        self._path: frozenset[str] | None = None
        self._linked = 0

    def add_text(self, text: str) -> None:
        path = self._stack[-1].path
        if _HIDDEN_MARKER in path:
            return
        if "&" in text:
            text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        self._texts.append(text)
        if visible_chars := len(text.strip()):
            self._path = path if self._path is None else self._path & path
            self._linked += visible_chars if "a" in path else 0

    def end_block(self) -> None:
        if self._path is not None:
            text = " ".join("".join(self._texts).split())
            non_link_chars = max(len(text) - self._linked, 0)
            container = self._stack[-1].box
            parent = container.parent or container
            parent.prose += non_link_chars
            self._blocks.append((text, self._path, non_link_chars, parent))
        self._texts, self._path, self._linked = [], None, 0

    def finish(self) -> list[Block]:
        self.end_block()
        total = sum(non_link_chars for _, _, non_link_chars, _ in self._blocks) or 1
        core = max(
            (parent for *_, parent in self._blocks), key=lambda c: c.prose, default=None
        )
        blocks = []
        for i, (text, path, non_link_chars, parent) in enumerate(self._blocks):
            shares = (
                1 - non_link_chars / len(text),
                non_link_chars / total,
                parent.prose / total,
            )
            blocks.append(
                Block(text, path, *shares, in_core=core.first <= i < core.end)
            )
        return blocks

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._stack[-1].box.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop_through(open_tag)
        elif tag == "br":
            self._texts.append(" ")
        elif tag == "a":
            self.close(tag)
        if (
            tag in VOID_TAGS
            or tag == "head"
            or (tag in NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            return
        parent = self._stack[-1]
        names = (
            _parse_element_names(tag, attributes)
            if len(attributes) > 200
            else _cached_element_names(tag, attributes)
        )
        if len(parent.path) > _LONG_PATH_THRESHOLD:
            names &= _STRUCTURAL_NAMES
        path = parent.path if names <= parent.path else parent.path | names
        container = (
            _BlockContainer(tag, parent.box, len(self._blocks))
            if tag in BLOCK_TAGS
            else parent.box
        )
        self._stack.append(_Element(tag, path, container))
        self._open[tag].append(container)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self._texts.append(" ")
        if not self._open[tag] or tag in ("body", "html"):
            return
        # A misnested inline end tag may implicitly close a paragraph, but no other block element.
        opened_in = self._open[tag][-1]
        current = self._stack[-1].box
        is_in_scope = opened_in is current or (
            current.tag == "p" and opened_in is current.parent
        )
        if is_in_scope or tag in BLOCK_TAGS or tag in NON_TEXT_TAGS:
            self._pop_through(tag)

    def _pop_through(self, tag: str) -> None:
        while True:
            closed_tag, _, container = self._stack.pop()
            self._open[closed_tag].pop()
            if closed_tag in BLOCK_TAGS:
                container.end = len(self._blocks)
            if closed_tag == tag:
                return


def _parse_element_names(tag: str, attributes: str) -> frozenset[str]:
    names = {tag, _HIDDEN_MARKER} if tag in NON_TEXT_TAGS else {tag}
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            names.add(_HIDDEN_MARKER)
        elif name in ("class", "id", "role"):
            names.update("." + word.lower() for word in _NAME_WORD.findall(value))
    # Ignore page-level names such as "has-sidebar", which don't describe any particular block.
    return frozenset(() if tag in ("body", "html") else names)


_cached_element_names = lru_cache(maxsize=4096)(_parse_element_names)
