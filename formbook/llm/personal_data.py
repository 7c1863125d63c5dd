"""Detection and masking of personal data (PII).

A regular expression matches a candidate span, a validator such as a checksum confirms it, and
context words raise or lower its score. The four base kinds are reported whenever they are valid;
the other kinds must also meet the minimum score.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.columns import ColumnOrName, as_column
from formbook.llm.batches import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 40
_CONTEXT_WEIGHT = 0.3
# Context words that suggest a number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release isbn sku serial order invoice tracking".split()
)
# Every pattern below requires one of these characters.
_PREFILTER_PATTERN = "[0-9@]"

# Country codes from the ISO 13616 registry, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# The country code fixes the length, so a trailing amount isn't matched as part of the IBAN.
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    account = account.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in account[4:] + account[:4])
    return int(number) % 97 == 1


def _is_card(text: str, shortest: int, longest: int) -> bool:
    digits = _extract_digits(text)
    return shortest <= len(digits) <= longest and passes_luhn(digits)


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class _Recognizer:
    """Regex-based recognizer for one kind of PII.

    The first capture group of ``pattern`` is the candidate; a match without it only skips text.
    """

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    context: str

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text):
            if match[1] and self.is_valid(match[1]):
                start, end = match.span(1)
                before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
                after = text[end : end + _CONTEXT_CHARACTERS]
                nearby_words = set(
                    re.findall(r"[^\W\d_]+", f"{before} {after}".lower())
                )
                context_sign = bool(nearby_words & set(self.context.split())) - bool(
                    nearby_words & _NEGATIVE_CONTEXT_WORDS
                )
                score = min(1.0, round(self.score + context_sign * _CONTEXT_WEIGHT, 2))
                yield Span(self.kind, start, end, score)


_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex carte karte kreditkarte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone call mobile cell fax téléphone telefon handy teléfono móvil"
)

# Skipping runs that aren't followed by @, and matching only from the start of a digit run, keeps
# the scan linear while finding the same spans as trying every position.
_RECOGNIZERS = (
    _Recognizer(
        kind="email",
        pattern=r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        is_valid=bool,
        score=0.9,
        context="email mail contact write courriel correo kontakt",
    ),
    _Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])([0-9]+(?:\.[0-9]+){3})",
        is_valid=_is_ip_address,
        score=0.6,
        context="ip address host server client login adresse dirección",
    ),
    _Recognizer(
        kind="card",
        pattern=r"([0-9](?:[ -]?[0-9])+)",
        is_valid=partial(_is_card, shortest=16, longest=19),
        score=0.7,
        context=_CARD_CONTEXT_WORDS,
    ),
    _Recognizer(
        kind="phone",
        pattern=r"(\+[0-9][ ().0-9-]+[0-9])",
        is_valid=lambda text: 8 <= len(_extract_digits(text)) <= 15,
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
    ),
    _Recognizer(
        kind="iban",
        pattern=f"(?=[A-Z][A-Z][0-9])(?<![A-Za-z0-9])({_IBAN_PATTERN})(?![A-Za-z0-9])",
        is_valid=passes_mod_97,
        score=0.8,
        context="iban account bank transfer compte konto cuenta",
    ),
    _Recognizer(
        kind="short_card",
        pattern=r"(?<![0-9+])(?<![0-9][ -])([34](?:[ -]?[0-9])+)",
        is_valid=partial(_is_card, shortest=13, longest=15),
        score=0.4,
        context=_CARD_CONTEXT_WORDS,
    ),
    _Recognizer(
        kind="ssn",
        pattern=r"(?<![0-9-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])",
        is_valid=_is_social_security_number,
        score=0.4,
        context="ssn social security taxpayer",
    ),
    _Recognizer(
        kind="local_phone",
        pattern=r"\+[ ().0-9-]+|(\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8})+)",
        is_valid=lambda text: 9 <= len(_extract_digits(text)) <= 12,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def _find_spans(text: str | None, min_score: float) -> list[Span]:
    spans = (
        (span for recognizer in _RECOGNIZERS for span in recognizer.spans(text))
        if text
        else ()
    )
    return [
        span for span in spans if span.kind in BASE_KINDS or span.score >= min_score
    ]


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, replacing those that cannot contain a match with None."""
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def personal_data(text: ColumnOrName, min_score: float = MIN_SCORE) -> Column:
    """Return the PII detected in the text as an array of :class:`Span`, by kind and then by start.

    Spans of one kind are the leftmost non-overlapping matches; spans of different kinds may
    overlap. Substrings of a candidate that fails validation are not retried. Null or empty text
    has no spans. Text of any length is scanned in full, in linear time.
    """
    span_type = pa.struct(
        zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()))
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_spans(text, min_score) for text in _prefilter_texts(texts)],
            pa.list_(span_type),
        )

    return map_texts(
        text,
        detect_batch,
        "array<struct<kind string, start long, end long, score double>>",
    )


def _mask_text(text: str | None, min_score: float) -> str | None:
    parts, cursor = [], 0
    for span in sorted(
        _find_spans(text, min_score), key=lambda span: (span.start, -span.end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:] if parts else None


def masked(text: ColumnOrName, min_score: float = MIN_SCORE) -> Column:
    """Replace each :func:`personal_data` span with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_text(text, min_score) for text in _prefilter_texts(texts)],
            texts.type,
        )

    # The UDF returns null for unchanged texts, so only modified ones are sent back from Python.
    return F.coalesce(
        map_texts(text, mask_batch, "string"), as_column(text).cast("string")
    )
