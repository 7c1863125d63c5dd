"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down below joins."""
    return all_of(as_column(column).isNotNull() for column in columns)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly 0."""
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of a numeric array, or null if the array is null or empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return F.try_divide(total, F.size(values))
