"""Parse HTML pages into trees of block elements, with visible text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import numpy as np

# HTML tag categories for text extraction: inline elements, void elements, elements whose content is never
# rendered as text, and the open elements that each start tag implicitly closes.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
_INVISIBLE_TAGS = frozenset("iframe noscript select svg template".split())
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "li": ("p", "li"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Matches a comment, raw text element, tag or declaration. Each may be truncated by the end of the page, so a
# match never fails partway through and the scan runs in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
           | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{20,};?")
_NAMING_ATTRIBUTES = frozenset(["aria-label", "class", "id", "itemprop", "role"])
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STEM_LENGTH = 4


@dataclass
class Forest:
    """The DOM nodes of a batch of pages, in document order. Each page has a root whose parent is -1."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    marks: list[list[str]] = field(
        default_factory=list
    )  # markup tokens: the tag name, then attribute tokens
    texts: list[str] = field(
        default_factory=list
    )  # empty unless the node is a text block
    link_chars: list[int] = field(default_factory=list)

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> "Forest":
        """Parse full pages, tolerating malformed HTML. Null pages are treated as empty."""
        forest = cls()
        for html in pages:
            _TreeBuilder(forest).read(html or "")
        return forest

    def add(
        self, parent: int, markup_tokens: list[str], text: str = "", link_chars: int = 0
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.marks.append(markup_tokens)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1

    @cached_property
    def levels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The node indices and parent indices at each depth, roots first."""
        nodes = np.argsort(self.depths, kind="stable")
        level_ends = np.bincount(self.depths).cumsum()[:-1]
        return list(
            zip(
                np.split(nodes, level_ends),
                np.split(np.array(self.parents)[nodes], level_ends),
            )
        )

    @cached_property
    def page_ranges(self) -> list[range]:
        """The range of node indices for each page."""
        starts = [*self.levels[0][0].tolist(), len(self.parents)]
        return list(map(range, starts, starts[1:]))

    @cached_property
    def roots(self) -> np.ndarray:
        """The index of each node's page root."""
        return np.repeat(self.levels[0][0], [len(nodes) for nodes in self.page_ranges])

    def gathered(self, values: np.ndarray, agg_fn: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree, including the node itself."""
        aggregates = np.array(values, float)
        for nodes, parents in self.levels[:0:-1]:
            agg_fn.at(aggregates, parents, aggregates[nodes])
        return aggregates


class _TreeBuilder:
    """Parse one page into a forest. End tags also close open descendants; unmatched end tags are ignored."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.open, self.open_tags = [("", forest.add(-1, ["#page"]))], Counter()
        self.invisible_depth, self.in_link = 0, False
        self.parts = []
        self.link_chars = 0
        self.leading_marks = []

    def read(self, html: str) -> None:
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._text(html[position : markup.start()])
            position = markup.end()
            if markup["slash"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
        self._text(html[position:])
        self._end_block()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self.in_link |= tag == "a"
            if not self.parts:
                self.leading_marks += _extract_markup_tokens(tag, attributes)
        elif tag in _INVISIBLE_TAGS:
            if not attributes.endswith("/"):
                self._push(tag, self.open[-1][1])
        elif not self.invisible_depth:
            self._end_block()
            if tag not in _VOID_TAGS:
                while self.open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    self._pop()
                self._push(
                    tag,
                    self.forest.add(
                        self.open[-1][1], _extract_markup_tokens(tag, attributes)
                    ),
                )

    def _end_tag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if self.open_tags[tag]:
            if tag not in _INVISIBLE_TAGS:
                self._end_block()
                self.in_link = False
            while self._pop() != tag:
                pass

    def _text(self, data: str) -> None:
        if "&" in data:
            data = unescape(
                _OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", data)
            )
        if not self.invisible_depth and (self.parts or data.strip()):
            self.parts.append(data)
            self.link_chars += len(data) * self.in_link

    def _push(self, tag: str, node: int) -> None:
        self.open.append((tag, node))
        self.open_tags[tag] += 1
        self.invisible_depth += tag in _INVISIBLE_TAGS

    def _pop(self) -> str:
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        self.invisible_depth -= tag in _INVISIBLE_TAGS
        return tag

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            markup_tokens = [
                "#text",
                *self.leading_marks,
                *["#copyright"] * ("©" in text),
            ]
            self.forest.add(
                self.open[-1][1], markup_tokens, text, min(self.link_chars, len(text))
            )
        self.parts, self.link_chars, self.leading_marks = [], 0, []


def _extract_markup_tokens(tag: str, attributes: str) -> list[str]:
    markup_tokens = [tag]
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            for part in _NAME_PART_PATTERN.findall(value):
                markup_tokens += [f".{part.lower()}", f"{part[:_STEM_LENGTH].lower()}*"]
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            markup_tokens.append(".hidden")
    return markup_tokens
