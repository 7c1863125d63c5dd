"""Parse numbers stored as text in the source. Malformed values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.columns import ColumnOrName, as_column


def parse_int(text: ColumnOrName) -> Column:
    """Parse ASCII digits as a 32-bit integer, allowing an optional sign and surrounding spaces."""
    trimmed = F.trim(text)
    # The cast alone would ignore leading and trailing tabs, newlines and other control characters.
    # Checking only the ends is much cheaper than a regex match.
    has_valid_ends = (
        (trimmed >= "+")
        & (F.substring(trimmed, -1, 1) >= "0")
        & ~trimmed.contains("\x7f")
    )
    return F.when(has_valid_ends, trimmed.try_cast("int"))


def parse_positive_int(text: ColumnOrName) -> Column:
    """Parse with :func:`parse_int`; null unless positive, as the source uses zeros for missing."""
    return F.nullif(F.greatest(parse_int(text), F.lit(0)), F.lit(0))


def from_tenths(tenths: ColumnOrName) -> Column:
    """Convert integer tenths to a decimal value, e.g. 25 to 2.5."""
    return as_column(tenths) / 10


def to_tenths(value: ColumnOrName) -> Column:
    """Convert to integer tenths, inverting :func:`from_tenths`. Tenths sum exactly in any order."""
    return F.rint(as_column(value) * 10).cast("long")


def clock_seconds(clock: ColumnOrName) -> Column:
    """Convert a race time encoded as minutes, seconds and tenths to seconds, e.g. 1345 to 94.5."""
    clock = as_column(clock)
    return F.floor(clock / 1000) * 60 + from_tenths(clock % 1000)
