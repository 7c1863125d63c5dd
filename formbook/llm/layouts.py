"""Build a host's template tree from its equivalence classes and select an article slot per layout.

Every frequent tag is a tree node, and its slot holds the text directly inside it. A node that
appears on fewer pages than its parent is optional, and branches that never co-occur are
alternative layouts. Slots are selected greedily by descending weight. A slot that mostly co-occurs
with already selected slots is secondary content; any other is the article slot of its own layout.
"""

import json
from dataclasses import dataclass
from functools import lru_cache


@dataclass(frozen=True, eq=False)
class EquivalenceClass:
    """Tokens that always co-occur, with their page frequency ``pages`` and total ``count``."""

    tokens: list[int]
    pages: int
    count: int


@dataclass(eq=False)
class TemplateNode:
    """A template tag, with text statistics for its slot aggregated over the host's pages.

    Attributes:
        position: Mean position of the tag's first occurrence on a page.
        prose: Number of non-link characters.
        pull: Non-link characters, weighted by each page's evidence that they are article text.
        repeated: Non-link characters that duplicate the text of another occurrence.
        constant: Non-link characters in text that appears on every page with this slot.
    """

    group: EquivalenceClass
    parent: int | None
    position: float
    prose: int
    pull: int
    repeated: float = 0
    constant: int = 0

    @property
    def novelty(self) -> float:
        """The fraction of non-link text that remains after deduplication."""
        return 1 - self.repeated / self.prose if self.prose else 0

    @property
    def varies(self) -> bool:
        """Whether most of the non-link text changes from page to page."""
        return 2 * self.constant < self.prose

    @property
    def weight(self) -> float:
        """The slot's mean article score per page, discounted for duplicate text."""
        return self.pull * self.novelty / self.group.pages


class Template:
    """A host's template: ``classes`` by token, ``nodes`` by role, and ``article_slots``."""

    def __init__(self, class_records: list[dict]):
        self.classes: dict[int, EquivalenceClass] = {}
        self.nodes: dict[int, TemplateNode] = {}
        text_members = []
        for record in class_records:
            tokens = [member["token"] for member in record["members"]]
            group = EquivalenceClass(tokens, record["pages"], record["count"])
            self.classes.update(dict.fromkeys(tokens, group))
            for member in record["members"]:
                if "slot" in member:
                    text_members.append((member, group))
                else:
                    location = (
                        member.get("parent"),
                        member.get("first", 0) / group.pages,
                    )
                    totals = member["prose"], member.get("pull", 0)
                    self.nodes[member["token"]] = TemplateNode(
                        group, *location, *totals
                    )
        for member, group in text_members:
            slot = self.nodes[member["slot"]]
            slot.repeated += member["prose"] * (1 - 1 / group.count)
            slot.constant += member["prose"] * (group.pages == slot.group.pages)
        self.article_slots = self._article_slots()
        self.article_boxes = {self.nodes[role].parent for role in self.article_slots}

    @staticmethod
    @lru_cache(maxsize=256)
    def parse(template_json: str | None) -> "Template":
        """Parse an inferred template from JSON. Null or empty input gives an empty template."""
        return Template(json.loads(template_json or "[]"))

    def pages(self, token: int) -> int:
        """Return the number of pages containing the token, or 1 if it is infrequent."""
        return self.classes[token].pages if token in self.classes else 1

    def repeats(self, role: int) -> bool:
        """Return whether the element occurs more than once on any page."""
        return (
            role in self.classes and self.classes[role].count > self.classes[role].pages
        )

    def nested(self, tokens: list[int]) -> dict[int, EquivalenceClass]:
        """Map a page's tokens to their equivalence classes, keeping only valid classes.

        A class is valid if every occurrence is ordered and properly nested, meaning that it ends
        before the next tag of any enclosing class.
        """
        next_index, invalid = {}, set()
        for token in tokens:
            group = self.classes.get(token)
            if group is None or group in invalid:
                continue
            if token != group.tokens[next_index.setdefault(group, 0)]:
                invalid.add(group)
                del next_index[group]
                continue
            while token in self.nodes and next(reversed(next_index)) is not group:
                invalid.add(next_index.popitem()[0])
            next_index[group] += 1
            if next_index[group] == len(group.tokens):
                del next_index[group]
        invalid.update(next_index)
        page_classes = {
            token: self.classes[token] for token in tokens if token in self.classes
        }
        return {
            token: group
            for token, group in page_classes.items()
            if group not in invalid
        }

    def _article_slots(self) -> dict[int, float]:
        """Select article slots, discounting weights by minimum overlap with higher-ranked ones."""
        candidates = [(role, node) for role, node in self.nodes.items() if node.weight]
        selected = {}
        for role, node in sorted(
            candidates, key=lambda item: (-item[1].weight, item[1].position)
        ):
            overlap = (
                sum(self._pages_together(role, other) for other in selected)
                / node.group.pages
            )
            if overlap <= 1 / 2:
                selected[role] = node.weight * (1 - overlap)
        return selected

    def _pages_together(self, role_a: int, role_b: int) -> int:
        """Return a lower bound on pages with both nodes, using their lowest common ancestor."""
        if self.classes[role_a] is self.classes[role_b]:
            return self.pages(role_a)
        ancestors_a = set(self._path(role_a))
        common_ancestor = next(
            role for role in self._path(role_b) if role in ancestors_a
        )
        return max(
            0, self.pages(role_a) + self.pages(role_b) - self.pages(common_ancestor)
        )

    def _path(self, role: int | None) -> list[int]:
        path = []
        while role is not None:
            path.append(role)
            role = self.nodes[role].parent
        return path
