"""DataFrame reshaping helpers shared by several reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, inline, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], dtype: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``series`` (the column name) and ``value`` (cast to ``dtype``).

    The long format lets one aggregation profile all columns in a single scan.
    """
    typed = df.select(*keep, *[col(name).cast(dtype) for name in columns])
    return typed.unpivot(list(keep), list(columns), "series", "value")


def name_value_rows(
    df: DataFrame, exprs: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Return single-row or aggregate expressions as name/value rows, in the given order."""
    arrays = df.select(
        lit(list(exprs)).alias(name_col), array(*exprs.values()).alias(value_col)
    )
    return arrays.select(inline(arrays_zip(name_col, value_col)))


def pad_missing_groups(df: DataFrame, key_col: str, keys: range) -> DataFrame:
    """Append a null-filled row for each key so that a later groupBy includes empty groups."""
    spine = df.sparkSession.range(keys.start, keys.stop, numPartitions=1)
    return union_by_name([df, spine.select(col("id").cast("int").alias(key_col))])
