"""Fixed-size sketches for approximate distinct counts and quantiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    when,
    xxhash64,
)

from tallyfold.functions.columns import ColumnOrName, as_column, double_array

# 2**14 registers take 8 KB and give a standard error of 0.8%.
REGISTER_BITS = 14

# The KLL sketch is exact up to this many values. Beyond that it takes 200 KB and its rank error is
# within 0.035% at 99% confidence; the probability of three times that error is negligible.
QUANTILE_SKETCH_SIZE = 8192

MAX_PARTIAL_SKETCHES = 8192


def limit_partial_sketches(df: DataFrame) -> DataFrame:
    """Coalesce input partitions without a shuffle to cap the number of partial sketches per group.

    Every task emits one sketch per group. With a million splits, merging them would be more work
    for the group's single reducer than the scan was for any executor.
    """
    return df.coalesce(MAX_PARTIAL_SKETCHES)


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    column = as_column(column)
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), REGISTER_BITS)


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    An unmerged sketch's estimate depends on insertion order. Unioning the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def quantile_estimates(column: ColumnOrName, fractions: Iterable[float]) -> Column:
    """Aggregate into an array of approximate quantiles, or null if there are no non-null values."""
    sketch = kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(sketch, double_array(fractions))
    return when(count(column) > 0, estimates)
