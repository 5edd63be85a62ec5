"""Exact quantiles without shuffling a whole column into one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. Instead, this module
uses a sketch to bracket each target rank. A second scan keeps only the values inside the brackets
(a fraction of a percent) and counts the rest. A distributed running total ranks the candidates.
If the randomised sketch misses a target rank, the search is retried with wider brackets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from tallyfold.operators.running import running_total
from tallyfold.operators.sketches import limit_partial_sketches, quantile_estimates
from tallyfold.session import materialize

# Bracket half-width as a fraction of the row count, about six times the sketch's error bound.
# In a small series that is too few rows to cover both values needed for interpolation, so the
# bracket spans the whole series.
MARGIN = 0.002
SMALL_SERIES_ROWS = 2000
WIDENING = 8


def exact_quantiles(
    values: DataFrame, fractions: Sequence[Fraction], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute exact quantiles of ``value`` per ``series``.

    ``series`` must have low cardinality, such as column names or labels.

    Returns one row per series that has a non-null value, with ``value_count``, the aggregates in
    ``extra_aggs``, and two arrays aligned with ``fractions``, which must be in ascending order:
    ``quantiles``, interpolated linearly at position ``fraction * (value_count - 1)``, and
    ``floors``, the values at or just before those positions.
    """
    if list(fractions) != sorted(fractions):
        raise ValueError("the fractions must ascend")
    values = values.filter(col("value").isNotNull())
    margin = MARGIN
    while True:
        result = _quantiles_within_brackets(values, fractions, extra_aggs, margin)
        arrow_table = result.toArrow()
        if not arrow_table["quantiles"].combine_chunks().flatten().null_count:
            return values.sparkSession.createDataFrame(arrow_table, result.schema)
        if margin >= 1:
            raise RuntimeError("the values changed between two scans")
        margin *= WIDENING


def _quantiles_within_brackets(
    values: DataFrame,
    fractions: Sequence[Fraction],
    extra_aggs: Sequence[Column],
    margin: float,
) -> DataFrame:
    """Compute quantiles for one margin, returning null for any that fall outside the brackets."""
    brackets = _brackets(fractions, margin).alias("brackets")
    summary = materialize(
        limit_partial_sketches(values)
        .groupBy("series")
        .agg(count("*").alias("value_count"), brackets, *extra_aggs)
    )
    snapped = _snap_to_bracket(len(fractions))
    candidates = (
        values.join(broadcast(summary.select("series", "brackets")), "series")
        .groupBy(
            "series", snapped.alias("value"), (snapped == col("value")).alias("genuine")
        )
        .count()
    )
    ranked = running_total(
        candidates, ["value", "genuine"], "count", restart_by=["series"]
    )
    stats = summary.drop("brackets")
    floors, quantiles = zip(*map(_interpolate_quantile, fractions), strict=True)
    return (
        ranked.join(broadcast(stats), "series")
        .groupBy(*stats.columns)
        .agg(array(*floors).alias("floors"), array(*quantiles).alias("quantiles"))
    )


def _brackets(fractions: Sequence[Fraction], margin: float) -> Column:
    """Aggregate into a flat array of alternating lower and upper bounds, one pair per fraction."""
    bounds = [
        min(max(q + offset, 0), 1) for q in fractions for offset in (-margin, margin)
    ]
    full_range = array(*[F.min("value"), F.max("value")] * len(fractions))
    is_small = count("*") < SMALL_SERIES_ROWS
    return when(is_small, full_range).otherwise(quantile_estimates("value", bounds))


def _snap_to_bracket(num_brackets: int) -> Column:
    """Snap values outside the brackets up to the next lower bound, or infinity if there is none.

    This preserves sort order, so the value at any position inside a bracket is unchanged.
    """
    value, bounds = col("value"), col("brackets")
    lower_indices = range(0, 2 * num_brackets, 2)
    cases = [
        when(value <= bounds[i + 1], greatest(value, bounds[i])) for i in lower_indices
    ]
    return coalesce(*cases, lit(float("inf")))


def _interpolate_quantile(fraction: Fraction) -> tuple[Column, Column]:
    """Build aggregates over the ranked values for the floor and the interpolated quantile."""
    numerator_sql = f"CAST(value_count - 1 AS DECIMAL(19)) * {fraction.numerator}"
    position = expr(f"{numerator_sql} div {fraction.denominator}")
    weight = expr(
        f"DOUBLE({numerator_sql} % {fraction.denominator}) / {fraction.denominator}"
    )
    floor = _value_at(position)
    ceiling = _value_at(position + ceil(weight))
    return floor, floor + (ceiling - floor) * weight


def _value_at(position: Column) -> Column:
    """Build an aggregate for the value at a position, or null if it is outside the brackets."""
    candidate = F.min(when(col("running_total") > position, struct("value", "genuine")))
    return when(candidate["genuine"], candidate["value"])
