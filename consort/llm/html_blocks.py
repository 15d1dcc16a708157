"""Segmentation of a web page into visible text blocks, each linked to its DOM element."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements (no end tag), and elements whose content is not page text.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video""".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Browsers treat "<![" as the start of a comment and an overlong numeric character reference as an
# invalid character. The standard library parser raises an error on both.
_MARKED_SECTION_PATTERN = re.compile(r"<!\[(?!CDATA\[)")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """A DOM node.

    Attributes:
        names: The ``class``, ``id``, ``role`` and ``itemprop`` values, which indicate its purpose.
        box: The nearest block-level ancestor, or the element itself if it is block-level.
    """

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ) -> None:
        self.tag, self.parent = tag, parent
        self.classes = attributes.get("class") or ""
        # A heading's id only repeats its text, so ignore it.
        name_attrs = () if tag in HEADINGS else ("id", "role", "itemprop")
        attr_values = (attributes.get(name) or "" for name in name_attrs)
        self.names = (
            " ".join([self.classes, *attr_values]).strip() if attributes else ""
        )
        self.depth = parent.depth + 1 if parent else 0
        self.box = parent.box if parent and tag not in _BLOCK_TAGS else self
        self.in_link = (
            tag == "a" and "href" in attributes or bool(parent and parent.in_link)
        )
        self.is_unseen = bool(
            (parent and parent.is_unseen)
            or tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )


@dataclass
class Block:
    """Text between two line breaks, with whitespace collapsed and markup removed.

    Attributes:
        element: The element that directly contains all the text, or else the block-level element.
        link_share: Link density, i.e. the fraction of the text inside links.
    """

    text: str
    element: Element
    link_share: float

    @property
    def prose(self) -> float:
        """The character count discounted by link density, reaching zero at 50% linked text."""
        return len(self.text) * max(0.0, 1 - 2 * self.link_share)


class Page(HTMLParser):
    """A parsed page with elements and blocks in document order. Tolerates malformed HTML."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("", {}, None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self.feed(
            _LONG_CHAR_REF_PATTERN.sub(
                r"&#\1", _MARKED_SECTION_PATTERN.sub("<! [", html)
            )
        )
        # Flush any unparsed input as text, unless it is a truncated tag or comment.
        if not re.match("<[!/?A-Za-z]", self.rawdata):
            self.close()
        self._end_block()

    @cached_property
    def spans(self) -> dict[Element, tuple[int, int]]:
        """The first and last block index of each element that contains a block."""
        spans: dict[Element, tuple[int, int]] = {}
        for index, block in enumerate(self.blocks):
            spans[block.element] = spans.get(block.element, (index,))[0], index
        for element in reversed(self.elements[1:]):
            if span := spans.get(element):
                first, last = spans.get(element.parent, span)
                spans[element.parent] = min(first, span[0]), max(last, span[1])
        return spans

    def within(self, roots: Iterable[Element]) -> set[Element]:
        """Return ``roots`` and all their descendants."""
        descendants = set(roots)
        for element in self.elements if descendants else ():
            if element.parent in descendants:
                descendants.add(element)
        return descendants

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._break_line()
        if tag in _VOID_TAGS:
            return
        if (
            tag in _BLOCK_TAGS
            and self._current.is_unseen == self._current.box.is_unseen
        ):
            while (
                open_tag := self._current.box.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        self._current = Element(tag, dict(attrs), self._current)
        self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._break_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append((data, self._current))

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def _break_line(self) -> None:
        if self._pieces and not self._current.is_unseen:
            self._end_block()

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(data for data, _ in fragments).split()):
            sizes = [
                (len(data.strip()), parent)
                for data, parent in fragments
                if not data.isspace()
            ]
            first = sizes[0][1]
            element = (
                first if all(parent is first for _, parent in sizes) else first.box
            )
            link_chars = sum(size for size, parent in sizes if parent.in_link)
            self.blocks.append(
                Block(text, element, link_chars / sum(size for size, _ in sizes))
            )


def include_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return ``elements`` and all their ancestors."""
    ancestors: set[Element] = set()
    for element in elements:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def lowest_common_ancestor(
    left: Element, right: Element, max_steps: int
) -> tuple[Element | None, int]:
    """Return the lowest common ancestor and the tree distance between the two elements.

    Returns ``(None, max_steps + 1)`` if they are more than ``max_steps`` apart.
    """
    for distance in range(max_steps + 1):
        if left is right:
            return left, distance
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return None, max_steps + 1
