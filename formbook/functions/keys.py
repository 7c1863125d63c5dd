"""Identifiers and dates derived from the raw key columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.columns import ColumnOrName, as_column
from formbook.schemas import HORSE, MONTH_DAY, RACE_KEY, YEAR

OTHER_YEARS = "other"

_FOUR_DIGITS = r"\A[0-9]{4}\z"


def race_id() -> Column:
    """Concatenate the four race key columns without a separator; null if any of them is null."""
    return F.concat(*RACE_KEY)


def horse_race_id() -> Column:
    """Build a start's ID from its race ID and horse ID, separated by an underscore."""
    return F.concat(race_id(), F.lit("_"), HORSE)


def race_date() -> Column:
    """Parse the race date; null unless year and month-day are four digits and form a valid date."""
    year, month_day = F.col(YEAR), F.col(MONTH_DAY)
    is_well_formed = (
        year.rlike(_FOUR_DIGITS) & month_day.rlike(_FOUR_DIGITS) & (year != "0000")
    )
    iso_date = F.concat_ws("-", year, month_day.substr(1, 2), month_day.substr(3, 2))
    return F.when(is_well_formed, iso_date.try_cast("date"))


def is_known(identifier: ColumnOrName) -> Column:
    """Check that an ID is not null, blank or all zeros."""
    identifier = as_column(identifier)
    return identifier.isNotNull() & identifier.rlike("[^0 ]")


def known_id_or_null(identifier: ColumnOrName) -> Column:
    """Replace blank and all-zero IDs with null."""
    return F.when(is_known(identifier), as_column(identifier))


def year_partition_value(year: ColumnOrName = YEAR) -> Column:
    """Return the raw year as a partition value, or ``other`` if it is null or malformed."""
    year = as_column(year)
    return F.when(year.rlike(_FOUR_DIGITS), year).otherwise(OTHER_YEARS)


def race_year_partition_value() -> Column:
    """Apply :func:`year_partition_value` to the year in ``race_id``, for rows with no race key."""
    return year_partition_value(F.substring("race_id", 1, 4))
