"""Format numbers as strings for summary reports. Rounding is half-even and nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, lit

from tallyfold.functions.columns import ColumnOrName


def format_decimal(value: ColumnOrName, scale: int) -> Column:
    """Format a number with ``scale`` decimal places, e.g. ``0.8120``."""
    return bround(value, scale).cast(f"decimal(30,{scale})").cast("string")


def format_percent(fraction: ColumnOrName, scale: int) -> Column:
    """Format a fraction between 0 and 1 as a percentage, e.g. ``81.25%``."""
    return concat(format_decimal(bround(fraction, scale + 2) * 100, scale), lit("%"))


def format_count(count: ColumnOrName) -> Column:
    """Format an integer with thousands separators, e.g. ``1,204``."""
    return format_number(count, 0)
