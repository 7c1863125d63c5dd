"""Parse HTML, including malformed markup, into an outline of block elements and their text.

Parsing is the most expensive extraction step, and most of a page's bytes are scripts, attributes
and inline markup. An outline omits those, so it is cheap to store and reload.
"""

import json
import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that make up body text, as opposed to layout containers.
FLOW_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption details summary "
    "table caption thead tbody tfoot tr th".split()
)
BOILERPLATE_TAGS = frozenset("nav aside header footer menu dialog".split())
_BLOCK_TAGS = (
    FLOW_TAGS
    | BOILERPLATE_TAGS
    | frozenset("div section article main td center form fieldset".split())
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video "
    "button select textarea label".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Boilerplate keyword sets, in order: advert terms, strong indicators, ambiguous terms that could
# also start a topic name, and the full set.
_ADVERT_WORDS = frozenset("ad ads advert adverts advertisement sponsored".split())
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "promo nav navbar breadcrumb breadcrumbs footer sidebar widget newsletter popup comment "
    "comments".split()
)
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset("share cookie modal".split())
BOILERPLATE_WORDS = (
    _STRONG_BOILERPLATE_WORDS
    | _AMBIGUOUS_BOILERPLATE_WORDS
    | frozenset(
        "sponsor banner navigation menu pagination masthead contentinfo complementary related social "
        "subscribe cookies consent notice alert dialog replies".split()
    )
)
# Words ignored when matching boilerplate names, since they only describe position or structure.
_LAYOUT_WORDS = frozenset(
    "site page main top bottom left right inner outer inline primary secondary box bar block area "
    "list item wrap wrapper container panel section slot unit links buttons icons posts articles "
    "stories post article entry content body text form signup thread user reader".split()
)

_HINT_ATTRIBUTES = ("class", "id", "role", "style")
_LONG_CHAR_REF_PATTERN = re.compile("&#([0-9]{9,})")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateHint(IntEnum):
    """How strongly an element's attributes indicate boilerplate."""

    NOT = 0
    MAYBE = 1
    PLAINLY = 2


def outline(html: str | None) -> str:
    """Parse HTML into a JSON list of events in document order; null input gives an empty list.

    An element opens with ``[tag, name, hint]`` and closes with ``[]`` or at the end of the page. A
    text block is ``[text, non_link_chars]``.
    """
    return json.dumps(
        _OutlineParser(html or "").events, ensure_ascii=False, separators=(",", ":")
    )


def split_identifier(name: str) -> list[str]:
    """Split an identifier such as ``cookie-bar`` or ``topNav`` into lowercase words."""
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]


def names_furniture(name: str) -> bool:
    """Return whether a name consists of boilerplate keywords, ignoring layout words.

    For example, ``related-posts`` matches but ``related-work`` does not.
    """
    keywords = set(split_identifier(name)) - _LAYOUT_WORDS
    return bool(keywords) and keywords <= BOILERPLATE_WORDS


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, classes: str, identifier: str, role: str, style: str
) -> tuple[str, BoilerplateHint]:
    """Return the element's normalized name for DOM paths and its boilerplate hint."""
    names = [*classes.split(), *identifier.split(), *role.split()]
    boilerplate_names = set(filter(names_furniture, names))
    class_prefix = set() if tag == "article" else set(split_identifier(classes)[:1])
    # A section's ID is usually an anchor generated from its heading.
    is_anchor = tag == "section" and boilerplate_names == {identifier}
    is_anchor = is_anchor and _STRONG_BOILERPLATE_WORDS.isdisjoint(
        split_identifier(identifier)
    )
    if tag in HEADING_TAGS:
        hint = BoilerplateHint.NOT
    elif (
        tag == "form"
        or class_prefix & _STRONG_BOILERPLATE_WORDS
        or _HIDDEN_STYLE_PATTERN.search(style)
    ):
        hint = BoilerplateHint.PLAINLY
    elif boilerplate_names:
        hint = BoilerplateHint.MAYBE if is_anchor else BoilerplateHint.PLAINLY
    else:
        hint = (
            BoilerplateHint.MAYBE
            if class_prefix & _AMBIGUOUS_BOILERPLATE_WORDS
            else BoilerplateHint.NOT
        )
    # Drop extra names and numeric suffixes, as in "post post-17", which tend to vary across pages.
    return re.sub(r"[-_][0-9]+", "", names[0]) if names else "", hint


def _should_skip_element(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether an element is non-text content, hidden, or an inline advert."""
    classes = (attributes.get("class") or "").split() if tag == "span" else ()
    return (
        tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or not _ADVERT_WORDS.isdisjoint(classes)
    )


def _normalize_html(html: str) -> str:
    """Rewrite ``<![`` comments and overlong character references, which make HTMLParser raise."""
    normalized = _LONG_CHAR_REF_PATTERN.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    )
    return normalized.replace("<![", "<! [")


class _OutlineParser(HTMLParser):
    """HTML parser that collects a page's outline in ``events``."""

    def __init__(self, html: str):
        super().__init__()
        self.events: list[tuple] = []
        self._path = ["body"]
        self._open = Counter()
        self._unread = Counter()
        self._unread_tag: str | None = None
        self._parts = []
        self._linked = 0
        self._in_link = False
        self.feed(_normalize_html(html))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread_tag:
            self._unread[tag] += 1
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
        elif _should_skip_element(tag, attributes := dict(attrs)):
            self._unread_tag, self._unread = tag, Counter([tag])
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._path[-1] == "p" or self._path[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end_element()
            self._start_element(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._unread_tag and self._unread[tag]:
            self._unread[tag] -= 1
            if not self._unread[self._unread_tag]:
                self._unread_tag = None
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._unread_tag = None
            self._end_block()
            self._in_link = False
            while self._end_element() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._unread_tag:
            self._parts.append(data)
            if self._in_link and self._path[-1] not in HEADING_TAGS:
                self._linked += len(data) + 1

    def _start_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        name_and_hint = _classify_element(
            tag, *(attributes.get(key) or "" for key in _HINT_ATTRIBUTES)
        )
        self.events.append((tag, *name_and_hint))
        self._path.append(tag)
        self._open[tag] += 1

    def _end_element(self) -> str:
        self.events.append(())
        self._open[self._path[-1]] -= 1
        return self._path.pop()

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.events.append((text, max(0, len(text) - self._linked)))
        self._parts, self._linked = [], 0
