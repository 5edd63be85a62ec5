"""Ratios that handle division by zero and round as they would in exact arithmetic.

Every ratio is a single division of two integers. The quotient is therefore the double nearest to
the true value, so ``round`` and ``bround`` correctly detect a tie such as 12.345.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, try_divide, when

from tallyfold.functions.columns import ColumnOrName, as_column

# ASCII digits with an optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null on division by zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 on division by zero or null input."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return ratio(as_column(numerator) * 100, denominator)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a decimal monetary amount to a whole number of cents."""
    return as_column(amount) * 100


def divide_money(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a decimal monetary amount by ``count``, returning null if ``count`` is 0."""
    return ratio(to_cents(amount), as_column(count) * 100)


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change between decimal amounts, or null if ``previous`` is null or 0."""
    return percent(to_cents(current) - to_cents(previous), to_cents(previous))


def total(amount: ColumnOrName) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a :func:`total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]


def round_float_noise(value: ColumnOrName) -> Column:
    """Round off floating-point error so a value equal to a threshold does not exceed it."""
    return F.round(value, 9)


def parse_finite_number(text: ColumnOrName) -> Column:
    """Trim ``text`` and parse it as a finite decimal number, returning null if it is invalid."""
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    return when(trimmed.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
