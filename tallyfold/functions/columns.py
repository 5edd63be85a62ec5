"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single ``expr`` call, regardless of length."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def lookup(key: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    cases = [
        when(as_column(key) == map_key, lit(value))
        for map_key, value in mapping.items()
    ]
    return coalesce(*cases, lit(None))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into the given rows, whose values are columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))
