"""Represent a web page as block elements, their text blocks, and a token sequence.

A token is a start tag, an end tag or a block's text, hashed together with its DOM path. The same
tag or text therefore produces different tokens under different paths.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from xxhash import xxh64_intdigest

from formbook.llm.outlines import (
    FLOW_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    BoilerplateHint,
)

_MAX_LABEL_CHARS = 60


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning the page's text blocks from ``first`` to ``stop`` (exclusive).

    Attributes:
        role: The start token, shared by all elements with the same DOM path.
        box: The nearest layout container (tag not in ``FLOW_TAGS``), including this element.
        article: The nearest ``<article>``, including this element, if any.
        entry: Likewise, the nearest container pairing a label with text, e.g. a signed comment.
        marked: Whether its own tag or attributes identify it as boilerplate.
        doubtful: Whether the only sign of boilerplate is a name that could also be a topic.
        furniture: Whether it or an ancestor is marked as boilerplate.
    """

    tag: str
    role: int
    parent: "Element | None"
    first: int
    stop: int = 0
    box: "Element | None" = None
    article: "Element | None" = None
    entry: "Element | None" = None
    marked: bool = False
    doubtful: bool = False
    furniture: bool = False

    def around(self, block: "Block") -> "Element":
        """Return the lowest common ancestor of this element and the block."""
        element = self
        while not element.first <= block.index < element.stop:
            element = element.parent
        return element


@dataclass(slots=True, eq=False)
class Block:
    """A run of text between block boundaries; ``prose`` is its non-link character count."""

    index: int
    element: Element
    token: int
    text: str
    prose: int

    @property
    def is_heading(self) -> bool:
        """Whether the block is a title or a subheading."""
        return self.element.tag in HEADING_TAGS

    @property
    def is_links(self) -> bool:
        """Whether the block's link density exceeds 75%."""
        return 4 * self.prose < len(self.text)

    @property
    def is_label(self) -> bool:
        """Whether the block is short, standalone text without sentence-ending punctuation."""
        is_standalone = self.element.tag == "p" or self.element.tag not in FLOW_TAGS
        return (
            is_standalone
            and len(self.text) <= _MAX_LABEL_CHARS
            and self.text[-1] not in ".!?"
        )


def _hash_token(content: str, path_hash: int) -> int:
    return xxh64_intdigest(content.encode(), path_hash) >> 1


class Page:
    """The ``elements``, ``blocks`` and ``tokens`` of a page's outline, in document order."""

    def __init__(self, outline: str):
        self._current = Element("body", _hash_token("<body", 0), None, 0)
        self._current.box = self._current
        self.elements, self.blocks, self.tokens = (
            [self._current],
            [],
            [self._current.role],
        )
        self._named: list[Element] = []
        for event in json.loads(outline):
            match event:
                case [tag, name, hint]:
                    self._start_element(tag, name, hint)
                case [text, non_link_chars]:
                    self._add_block(text, non_link_chars)
                case []:
                    self._end_element()
        while self._current:
            self._end_element()
        self._mark_named()
        for element in self.elements[1:]:
            element.furniture = element.marked or element.parent.furniture
            element.entry = element if self._is_entry(element) else element.parent.entry

    def is_frame(self, element: Element) -> bool:
        """Return whether the element contains all of the page's text."""
        return element.stop - element.first == len(self.blocks)

    def tally(self, metric: Callable[[Block], int]) -> Callable[[Element], int]:
        """Return a function that sums ``metric`` over an element's blocks in constant time."""
        prefix_sums = list(accumulate(map(metric, self.blocks), initial=0))
        return lambda element: prefix_sums[element.stop] - prefix_sums[element.first]

    def _start_element(self, tag: str, name: str, hint: BoilerplateHint) -> None:
        path_segment = f"<{tag} {name} {hint}"
        parent = self._current
        element = Element(
            tag, _hash_token(path_segment, parent.role), parent, len(self.blocks)
        )
        element.box = parent.box if tag in FLOW_TAGS else element
        element.article = element if tag == "article" else parent.article
        is_content_header = tag == "header" and (
            parent.article or parent.tag in ("main", "section")
        )
        is_attribution = tag == "footer" and parent.tag in ("blockquote", "figure")
        element.marked = tag in BOILERPLATE_TAGS and not (
            is_content_header or is_attribution
        )
        element.doubtful = hint == BoilerplateHint.MAYBE and not element.marked
        if hint:
            self._named.append(element)
        self.elements.append(element)
        self.tokens.append(element.role)
        self._current = element

    def _end_element(self) -> None:
        closed, self._current = self._current, self._current.parent
        closed.stop = len(self.blocks)
        self.tokens.append(closed.role ^ 1)

    def _add_block(self, text: str, non_link_chars: int) -> None:
        token = _hash_token(f">{text}", self._current.role)
        self.blocks.append(
            Block(len(self.blocks), self._current, token, text, non_link_chars)
        )
        self.tokens.append(token)

    def _mark_named(self) -> None:
        """Mark elements with boilerplate hints, except wrappers such as a page-wide form.

        A wrapper contains explicit main content, or an ``<h1>`` and most of the non-link text.
        """

        def is_main_content(block: Block) -> bool:
            element = block.element
            return (
                element.box.tag == "main"
                or element.tag == "h1"
                and element.article is not None
            )

        count_prose = self.tally(lambda block: block.prose)
        count_main = self.tally(is_main_content)
        count_h1 = self.tally(lambda block: block.element.tag == "h1")
        total_prose = count_prose(self.elements[0])
        for element in self._named:
            is_wrapper = (
                count_main(element)
                or count_h1(element)
                and 2 * count_prose(element) > total_prose
            )
            element.marked |= not is_wrapper

    def _is_entry(self, element: Element) -> bool:
        if element.tag in FLOW_TAGS or element.stop - element.first < 2:
            return False
        first, second = self.blocks[element.first : element.first + 2]
        second_last, last = self.blocks[element.stop - 2 : element.stop]
        return not first.is_heading and any(
            label.is_label and label.element.role != text.element.role
            for label, text in ((first, second), (last, second_last))
        )
