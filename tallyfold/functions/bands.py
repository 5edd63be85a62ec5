"""Bin numeric values into labelled bands or equal-width bins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, element_at, floor, lit, when

from tallyfold.functions.columns import ColumnOrName, as_column


def band_number(
    value: ColumnOrName, edges: Sequence[float | Column], *, edge_goes_lower: bool
) -> Column:
    """Return the 1-based band of ``value`` for ascending ``edges``; null maps to the last band."""
    value = as_column(value)
    cases = [
        when(value <= edge if edge_goes_lower else value < edge, band)
        for band, edge in enumerate(edges, start=1)
    ]
    return coalesce(*cases, lit(len(edges) + 1))


def band_label(band: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label for a 1-based band number."""
    return element_at(lit(list(labels)), as_column(band))


def grid_index(
    value: Column, estimate: Column, edge_fn: Callable[[Column], Column]
) -> Column:
    """Return the equal-width bin index ``i`` such that ``edge_fn(i) <= value < edge_fn(i + 1)``.

    ``estimate`` is the computed position, which floating-point error can leave off by one bin:
    0.29 * 100 is 28.999... Comparing the value with the actual bin edges corrects this.
    """
    idx = floor(estimate)
    return (
        when(value < edge_fn(idx), idx - 1)
        .when(value >= edge_fn(idx + 1), idx + 1)
        .otherwise(idx)
    )
