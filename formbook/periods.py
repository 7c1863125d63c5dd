"""Year ranges and race days as job arguments."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.schemas import YEAR


@dataclass(frozen=True)
class YearRange:
    """Racing years from ``first`` to ``last``, inclusive."""

    first: int
    last: int

    def __post_init__(self) -> None:
        for year in (self.first, self.last):
            if not isinstance(year, int) or not 1000 <= year <= 9999:
                raise ValueError(f"a year must be a four-digit integer, not {year!r}")
        if self.first > self.last:
            raise ValueError(f"the year range {self} is reversed")

    @classmethod
    def parse(cls, text: str) -> "YearRange":
        """Parse a range such as ``2010-2023`` or a single year such as ``2023``."""
        match = re.fullmatch(r"([0-9]{4})(?:-([0-9]{4}))?", text)
        if not match:
            raise ValueError(f"a year range looks like 2010-2023, not {text!r}")
        return cls(int(match[1]), int(match[2] or match[1]))

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    @classmethod
    def joined(cls, ranges: Iterable["YearRange"]) -> list["YearRange"]:
        """Merge overlapping and adjacent ranges."""
        merged = []
        for years in sorted(ranges, key=lambda years: years.first):
            if merged and years.first <= merged[-1].last + 1:
                previous = merged.pop()
                years = cls(previous.first, max(previous.last, years.last))
            merged.append(years)
        return merged

    def covers(self, other: "YearRange") -> bool:
        """Return whether this range fully contains ``other``."""
        return self.first <= other.first and other.last <= self.last

    def steps(self, step_size: int) -> list["YearRange"]:
        """Split the range into subranges that start ``step_size`` years apart.

        Consecutive subranges share a boundary year, so strings that sort between two years are
        not missed.
        """
        first_years = range(self.first, self.last, step_size) or [self.first]
        return [
            YearRange(first, min(first + step_size, self.last)) for first in first_years
        ]

    def condition(self) -> Column:
        """Return a filter for raw rows in this range. Comparing strings allows predicate pushdown."""
        return F.col(YEAR).between(str(self.first), str(self.last))


DEFAULT_YEARS = YearRange(2010, 2023)

# Models and betting angles are trained on races through this date and evaluated on later ones.
DEFAULT_TRAIN_THROUGH = date(2021, 12, 31)

DEFAULT_RACE_DAY = "20230101"


def parse_race_day(text: str) -> date:
    """Parse a ``yyyyMMdd`` date, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"a race day looks like 20230101, not {text!r}")
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as error:
        raise ValueError(f"{text} is not a real date") from error
