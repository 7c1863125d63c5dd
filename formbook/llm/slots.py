"""Extract a page's article using the slots of its host's template.

The template identifies the slot that holds the article for the page's layout. The article is the
region around that slot and its headline, and every block in it is kept unless classified as a
widget. The same steps apply to hosts of any size: for elements missing from the template, the
page's own text is used as a fallback for the host's. Tags and names can lower a slot's score, but
never exclude one that the template has identified as an article slot. Within the region, an
ambiguous boilerplate name, which could also be a topic name, is ignored if the template shows that
the element holds page-specific prose.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from itertools import takewhile
from math import ceil
from statistics import median_high

from formbook.llm.layouts import Template
from formbook.llm.markup import Block, Element, Page
from formbook.llm.outlines import (
    FLOW_TAGS,
    BOILERPLATE_WORDS,
    names_furniture,
    split_identifier,
)

# Weight per character of prose: in a heading, in boilerplate, anywhere else, and in the slot that
# follows a headline. Inside an <article> the weight is multiplied by _ARTICLE_FACTOR.
_IN_HEADING = 1
_IN_FURNITURE = 16
_ANYWHERE = 128
_AFTER_HEADLINE = 512
_ARTICLE_FACTOR = 3
# Headings that start a page's comment section.
_COMMENT_SECTION_PATTERN = re.compile(
    r"\d+ (comments?|responses?|reply|replies)|(reader )?comments( \(\d+\))?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)


def score_slots(page: Page) -> dict[int, int]:
    """Score each slot by how likely it is to hold the article, based on this page alone.

    Text spread over many entries, such as comments, is averaged over those entries.
    """
    has_article_tag = any(
        el.tag == "article" and not el.furniture for el in page.elements
    )
    lead_slots = _slots_after_headlines(page)
    scores = Counter()
    entries = defaultdict(set)
    for block in page.blocks:
        element = block.element
        if block.is_heading:
            weight = _IN_HEADING
        elif element.role in lead_slots:
            weight = _AFTER_HEADLINE
        elif element.furniture:
            weight = 0 if has_article_tag and not element.article else _IN_FURNITURE
        else:
            weight = _ANYWHERE
        scores[element.role] += (
            block.prose * weight * (_ARTICLE_FACTOR if element.article else 1)
        )
        entries[element.role].add(element.entry)
    return {role: ceil(score / len(entries[role])) for role, score in scores.items()}


def _slots_after_headlines(page: Page) -> set[int]:
    """Return the slots from each top-level heading up to its first sentence.

    If that sentence is boilerplate, also include slots up to the first non-boilerplate sentence.
    """

    def belongs_to_headline(headline: Element, block: Block) -> bool:
        # When several columns sit under a banner, don't favour the first over the others.
        box = block.element.box
        ancestor = headline.around(block)
        in_column = page.is_frame(ancestor) and ancestor not in (box, box.parent)
        return (
            block.element.article is headline.article
            if headline.article
            else not in_column
        )

    top_level = min((b.element.tag for b in page.blocks if b.is_heading), default="h2")
    slots, headline, is_first = set(), None, False
    for block in page.blocks:
        element = block.element
        if element.tag == min(top_level, "h2") and not names_furniture(block.text):
            headline, is_first = element, True
        elif headline and not (block.is_heading or block.is_links):
            if (is_first or not element.furniture) and belongs_to_headline(
                headline, block
            ):
                slots.add(element.role)
            if not block.is_label:
                headline, is_first = headline if element.furniture else None, False
    return slots


def main_text(page: Page, template: Template) -> str:
    """Return the article text, one block per line."""
    body = _find_article_blocks(page, template)
    return (
        "\n".join(b.text for b in _ArticleRegion(page, template, body).blocks())
        if body
        else ""
    )


def _find_article_blocks(page: Page, template: Template) -> list[Block]:
    """Return the blocks in the page's article slot, or an empty list if it has no such slot."""
    scores = score_slots(page)

    def score_element(element: Element) -> float:
        node = template.nodes.get(element.role)
        if node is None:
            return 0 if element.furniture else scores[element.role]
        if element.role in template.article_slots and (
            node.varies or not element.furniture
        ):
            return template.article_slots[element.role]
        # An article may leave its usual slot empty, and be just a list or a title.
        in_article = element.box.role in template.article_boxes or element.article
        is_candidate = in_article or element.tag == "h1"
        return (
            scores[element.role]
            if is_candidate and node.varies and not element.furniture
            else 0
        )

    best = max(
        (block.element for block in page.blocks), key=score_element, default=None
    )
    if best is None or not score_element(best):
        return []
    return _drop_teasers(page, [b for b in page.blocks if b.element.role == best.role])


def _drop_teasers(page: Page, blocks: list[Block]) -> list[Block]:
    """Keep the slot's blocks whose ``<article>`` has the page title, or all blocks if none does."""
    titled_articles = {
        block.element.article for block in page.blocks if block.element.tag == "h1"
    }
    return [
        block for block in blocks if block.element.article in titled_articles
    ] or blocks


class _ArticleRegion:
    """The region of a page around ``body``, the blocks of its article slot."""

    def __init__(self, page: Page, template: Template, body: list[Block]):
        self._page = page
        self._template = template
        self._body = body
        box = body[0].element.around(body[-1]).box
        self._box = box.article or box
        self._printed, self._stock = self._repeated_blocks()
        self._headline = self._find_headline()

    def blocks(self) -> list[Block]:
        """Return the article's blocks in page order."""
        region = self._before_discussion(self._region())
        headline = self._headline
        candidates = self._outside_widgets(region)
        candidate_indices = {block.index for block in candidates}
        result = []
        for block in reversed(candidates):
            is_orphan_heading = (
                block.is_heading and block.index + 1 not in candidate_indices
            )
            suspect = (
                block in self._printed or is_orphan_heading and block is not region[-1]
            )
            if (
                not suspect
                or block is headline
                or result
                and self._introduces(block, result[-1])
            ):
                result.append(block)
        if headline and headline.index < region[0].index:
            result.append(headline)
        return result[::-1]

    def _repeated_blocks(self) -> tuple[set[Block], set[Block]]:
        """Return the template's static blocks, and their union with repeated low-novelty blocks.

        Text that appears on no more pages than the article itself is treated as part of a
        duplicated article rather than as template text.
        """
        template = self._template
        slot = self._template.nodes.get(self._body[0].element.role)
        slot_pages = slot.group.pages if slot and slot.varies else None
        page_counts = (template.pages(block.token) for block in self._body)
        copies = median_high(
            [pages for pages in page_counts if pages != slot_pages] or [1]
        )
        valid = template.nested(self._page.tokens)
        novelty = slot.novelty if slot else 1

        def is_static(block: Block) -> bool:
            pages = template.pages(block.token)
            return block.token in valid and copies < pages == template.pages(
                block.element.box.role
            )

        def is_low_novelty(block: Block) -> bool:
            node = template.nodes[block.element.role]
            return copies < node.group.pages and node.novelty <= novelty / 2

        repeated = [
            block for block in self._page.blocks if block.token in template.classes
        ]
        static_blocks = set(filter(is_static, repeated))
        return static_blocks, static_blocks.union(filter(is_low_novelty, repeated))

    def _find_headline(self) -> Block | None:
        """Find the nearest highest-level heading leading up to the text, or a label right above."""
        box = self._box

        def is_candidate(block: Block) -> bool:
            element = block.element
            if not block.is_heading:
                is_content_label = block.is_label and not (
                    block.is_links or block in self._stock
                )
                return (
                    block.index == box.first - 1
                    and is_content_label
                    and shares_wrapper(block)
                )
            if block in self._printed:
                return False
            if element.tag == "h1":
                node = self._template.nodes.get(element.role)
                return not element.furniture or (
                    node.varies if node else shares_wrapper(block)
                )
            is_near = block.index >= box.first - 1 or element.parent.stop >= box.stop
            return (
                is_near and not element.furniture and block.index <= self._body[0].index
            )

        def shares_wrapper(block: Block) -> bool:
            is_eligible = (
                not block.element.furniture or block.element.box.tag == "header"
            )
            return is_eligible and not self._page.is_frame(box.around(block))

        def rank(block: Block) -> tuple:
            level = block.element.tag if block.is_heading else "label"
            return level, block.index < box.first, abs(block.index - box.first)

        return min(
            filter(is_candidate, self._page.blocks[: box.stop]), key=rank, default=None
        )

    def _region(self) -> list[Block]:
        """Return all blocks from the article's start to its end, including widgets."""
        blocks = self._page.blocks
        box = self._box
        headline = self._headline
        if headline is None or box.tag == "article":
            return blocks[box.first : box.stop]
        ancestor = box.around(headline)
        is_section = box.tag == "section"
        if not self._page.is_frame(ancestor):
            # If the box has its own title, a headline above it may be the site title unless it is
            # known to vary.
            is_trusted = is_section or headline.element.role in self._template.nodes
            container = (
                ancestor if is_trusted or not blocks[box.first].is_heading else box
            )
            return blocks[container.first : container.stop]

        # The common ancestor of the headline and the text is the page frame. Neither the frame nor
        # the columns beside the text belong to the article.
        start = min(headline.index, self._body[0].index)
        if is_section:
            return blocks[start:]
        wrappers = _with_ancestors([box]) - _with_ancestors([ancestor])
        columns_start = min((wrapper.first for wrapper in wrappers), default=box.first)
        preceding = blocks[start : box.first]
        lead = [
            b for b in preceding if b.index < columns_start or b.element.box in wrappers
        ]
        return [*lead, *blocks[max(start, box.first) : box.stop]]

    def _before_discussion(self, region: list[Block]) -> list[Block]:
        """Truncate the region at the first comment section heading after the article slot."""

        def is_article(block: Block) -> bool:
            after_body = (
                block.index > self._body[-1].index and not block.element.furniture
            )
            return not (
                after_body
                and block.is_heading
                and _COMMENT_SECTION_PATTERN.fullmatch(block.text)
            )

        return list(takewhile(is_article, region))

    def _outside_widgets(self, region: list[Block]) -> list[Block]:
        """Filter out the region's widgets and its leading and trailing menus.

        Static text in a list or table that also holds other text is treated as article content.
        """
        widgets, passages = self._widgets_and_passages()
        count_dynamic = self._page.tally(lambda block: block not in self._printed)
        candidates = [block for block in region if block.element not in widgets]
        in_passages = (block for block in candidates if block.element in passages)
        self._printed -= {
            block for block in in_passages if count_dynamic(passages[block.element])
        }

        first_index = min(
            block.index for block in (self._headline, self._body[0]) if block
        )
        last_index = max(
            b.index for b in candidates if b is self._body[-1] or not b.is_links
        )

        def is_outside_article(block: Block) -> bool:
            if block.index < first_index:
                return (
                    block.is_links
                    or self._headline is not None
                    and block in self._stock
                )
            in_semantic_tag = (
                block.element.article or block.element.box.tag == "section"
            )
            return block.index > last_index and not in_semantic_tag

        return [block for block in candidates if not is_outside_article(block)]

    def _widgets_and_passages(self) -> tuple[set[Element], dict[Element, Element]]:
        """Return the elements in widgets, and a map from those in flow content to its root."""
        page, is_widget = self._page, self._widget_test()
        false_positives, sections = self._misnamed()
        protected = _with_ancestors(
            b.element for b in (self._headline, *self._body) if b
        )
        ancestors = _with_ancestors([self._box])
        widgets = set()
        passages = {}
        for element in page.elements:
            if element in ancestors or element.first == element.stop:
                continue
            if element.parent in passages or element.tag in FLOW_TAGS:
                passages[element] = passages.get(element.parent, element)
            if element not in protected:
                is_cell = element.tag in ("td", "th") and element.parent in passages
                is_flagged = (
                    element.marked and not is_cell and element not in false_positives
                )
                is_text = element in passages or element in sections
                if (
                    is_flagged
                    or element.parent in widgets
                    or not is_text
                    and is_widget(element)
                ):
                    widgets.add(element)
        return widgets, passages

    def _misnamed(self) -> tuple[set[Element], set[Element]]:
        """Return ambiguously named boxes of mostly page-specific prose, and the sections in them.

        A box must be in the template to qualify, unless the article continues after it. Such a box
        is a section of the article, and is returned in both sets.
        """
        page, box = self._page, self._box
        if not (
            ambiguous := [element for element in page.elements if element.doubtful]
        ):
            return set(), set()

        def prose_chars(block: Block) -> int:
            return (
                block.prose
                if block.element.tag in FLOW_TAGS and block not in self._stock
                else 0
            )

        prose_len = page.tally(prose_chars)
        text_len = page.tally(lambda block: len(block.text))
        content_blocks = (
            b for b in page.blocks[box.first : box.stop] if not b.element.furniture
        )
        last_index = max(
            (b.index for b in content_blocks if prose_chars(b)), default=-1
        )
        prose_boxes = [el for el in ambiguous if 2 * prose_len(el) > text_len(el)]
        sections = {el for el in prose_boxes if el.stop <= last_index}
        return (
            sections.union(el for el in prose_boxes if el.role in self._template.nodes),
            sections,
        )

    def _widget_test(self) -> Callable[[Element], bool]:
        """Build a predicate that classifies a box as a widget from the template or its contents."""
        page = self._page
        role_counts = Counter(element.role for element in self._page.elements)
        content = {b for b in page.blocks if not b.is_heading and b not in self._stock}
        n_text = page.tally(lambda b: not b.is_heading)
        n_content = page.tally(content.__contains__)
        n_prose = page.tally(lambda b: b in content and not b.is_links)
        n_flow = page.tally(lambda b: b in content and b.element.tag in FLOW_TAGS)

        def is_widget(box: Element) -> bool:
            first_block = page.blocks[box.first]
            after_body = box.first > self._body[-1].index
            if (
                after_body
                and first_block.is_heading
                and names_furniture(first_block.text)
            ):
                return True
            if first_block in self._printed:
                if box.stop - box.first == 1:
                    return False
                if names_furniture(first_block.text) or not (
                    first_block.is_heading or n_flow(box)
                ):
                    return True
            if n_text(box) and not (n_content if box.tag == "section" else n_prose)(
                box
            ):
                return True
            is_repeated = role_counts[box.role] > 1 or self._template.repeats(box.role)
            return after_body and is_repeated and box.entry is box

        return is_widget

    def _introduces(self, block: Block, next_block: Block) -> bool:
        """Check whether ``block`` is a heading or label for the next retained block."""
        if block.is_heading:
            return (
                not next_block.is_heading or next_block.element.tag > block.element.tag
            )
        precedes_content = (
            next_block.index == block.index + 1 and next_block not in self._printed
        )
        return (
            precedes_content
            and block.is_label
            and BOILERPLATE_WORDS.isdisjoint(split_identifier(block.text))
        )


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
