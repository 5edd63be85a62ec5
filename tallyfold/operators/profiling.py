"""Column profiling: data types, missing values, frequencies, distributions and control totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    length,
    lit,
    sequence,
    stddev_samp,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

from tallyfold.functions.bands import grid_index
from tallyfold.functions.columns import explode_rows
from tallyfold.functions.numbers import percent, ratio, total
from tallyfold.operators.quantiles import exact_quantiles
from tallyfold.operators.reshape import unpivot_columns, union_by_name
from tallyfold.operators.running import running_total
from tallyfold.operators.sketches import limit_partial_sketches, quantile_estimates
from tallyfold.session import materialize
from tallyfold.sources.tables import create_local_table

QUARTILES = {"q25": Fraction(1, 4), "q50": Fraction(1, 2), "q75": Fraction(3, 4)}


def preview(df: DataFrame, key_col: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows ordered by key, since a DataFrame has no inherent row order."""
    return df.orderBy(key_col).limit(num_rows)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, null count and blank count in a single scan."""
    profiles = []
    for name, dtype in df.dtypes:
        is_blank = trim(name) == "" if dtype == "string" else lit(False)
        profiles.append(
            {
                "column_name": name,
                "data_type": dtype,
                "row_count": count("*"),
                "null_count": count_if(isnull(name)),
                "blank_count": count_if(is_blank),
            }
        )
    return df.agg(explode_rows(profiles)).withColumn(
        "has_missing", col("null_count") > 0
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, percentage of all rows and frequency rank of each non-null column value.

    Ranks use a distributed running total, so a high-cardinality column cannot overload one task.
    """
    counts = materialize(
        unpivot_columns(df, columns, "string").groupBy("series", "value").count()
    )
    num_rows = counts.filter(col("series") == columns[0]).agg(F.sum("count")).scalar()
    non_null = counts.dropna().withColumns({"rarity": -col("count"), "one": lit(1)})
    ranked = running_total(
        non_null, ["rarity", "value"], "one", restart_by=["series"]
    ).select(
        col("series").alias("column_name"),
        col("value").alias("column_value"),
        col("count").alias("row_count"),
        percent("count", num_rows).alias("share_pct"),
        col("running_total").cast("int").alias("frequency_rank"),
    )
    return ranked.orderBy("column_name", "frequency_rank")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of numeric columns."""
    moments = [avg("value").alias("mean"), stddev_samp("value").alias("std_dev")]
    values = unpivot_columns(df, columns, "double")
    summary = exact_quantiles(
        values, list(QUARTILES.values()), [*moments, *_extremes()]
    )
    return _row_per_column(summary, columns, ["mean", "std_dev"])


def approximate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count, min and max, and quartiles within 0.1% rank error, in one scan."""
    summary = (
        unpivot_columns(limit_partial_sketches(df), columns, "double")
        .groupBy("series")
        .agg(
            count("value").alias("value_count"),
            quantile_estimates("value", QUARTILES.values()).alias("quantiles"),
            *_extremes(),
        )
    )
    return _row_per_column(summary, columns, [])


def histogram(df: DataFrame, column: str, by: str, bins: int) -> DataFrame:
    """Compute an equal-width density histogram over each class's range, including empty bins.

    ``by`` must be a low-cardinality, non-null label column. The last bin includes the maximum, and
    a class with one distinct value gets a range of width 1 centred on that value.
    """
    counts = materialize(df.filter(col(column).isNotNull()).groupBy(by, column).count())
    padding = when(F.min(column) == F.max(column), 0.5).otherwise(0.0)
    ranges = (
        counts.groupBy(by)
        .agg(
            (F.min(column) - padding).alias("low"),
            (F.max(column) + padding).alias("high"),
        )
        .withColumn("width", (col("high") - col("low")) / bins)
    )

    def bin_edge(idx: Column) -> Column:
        return col("low") + idx * col("width")

    raw_idx = grid_index(
        col(column), ratio(col(column) - col("low"), "width"), bin_edge
    )
    binned = counts.join(broadcast(ranges), by).select(
        *ranges.columns,
        least(raw_idx, lit(bins - 1)).cast("int").alias("bin_index"),
        "count",
    )
    all_bins = ranges.withColumn("bin_index", explode(sequence(lit(0), lit(bins - 1))))
    idx = col("bin_index")
    class_row_count = F.sum("row_count").over(Window.partitionBy(by))
    return (
        union_by_name([binned, all_bins])
        .groupBy(*all_bins.columns)
        .agg(total("count").alias("row_count"))
        .select(
            by,
            "bin_index",
            bin_edge(idx).alias("bin_start"),
            when(idx < bins - 1, bin_edge(idx + 1))
            .otherwise(col("high"))
            .alias("bin_end"),
            "row_count",
            ratio("row_count", class_row_count * col("width")).alias("density"),
        )
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics per table and column for reconciling a load with its source."""
    fields = [
        (name, column, dtype)
        for name, df in tables.items()
        for column, dtype in df.dtypes
    ]
    column_metadata = create_local_table(
        next(iter(tables.values())).sparkSession,
        [(ordinal, *field) for ordinal, field in enumerate(fields)],
        "place int, table_name string, column_name string, kind string",
    )
    row_specs = {name: [] for name in tables}
    for ordinal, (name, column, dtype) in enumerate(fields):
        row_specs[name].append({"place": ordinal, **_number_or_text(column, dtype)})
    is_null = isnull("number") & isnull("text")
    stats = (
        union_by_name(
            df.select(explode_rows(row_specs[name])) for name, df in tables.items()
        )
        .groupBy("place", "number", "text")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(length("text") * col("count")).alias("text_length"),
            F.min("number").alias("earliest"),
            F.max("number").alias("latest"),
        )
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    ts_cols = ["earliest", "latest"]
    return (
        column_metadata.join(broadcast(stats), "place", "left")
        .fillna(0, [*count_cols, "text_length"])
        .select(
            "table_name",
            "column_name",
            *count_cols,
            when(col("kind") == "string", col("text_length")).alias("text_length"),
            *[
                when(col("kind") == "timestamp", timestamp_micros(c)).alias(c)
                for c in ts_cols
            ],
        )
    )


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the row count of each named table."""
    return union_by_name(
        df.agg(lit(name).alias(name_col), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _number_or_text(name: str, dtype: str) -> dict[str, Column]:
    """Encode a column as a bigint ``number`` if possible (far cheaper to group), else ``text``."""
    if dtype not in ("int", "bigint", "timestamp"):
        return {"number": lit(None).cast("bigint"), "text": col(name).cast("string")}
    number = unix_micros(name) if dtype == "timestamp" else col(name).cast("bigint")
    return {"number": number, "text": lit(None).cast("string")}


def _extremes() -> list[Column]:
    return [F.min("value").alias("min_value"), F.max("value").alias("max_value")]


def _row_per_column(
    summary: DataFrame, columns: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    """Format a summary as one row per column, including columns with no non-null values."""
    names = create_local_table(
        summary.sparkSession, [(name,) for name in columns], "series string"
    )
    return names.join(broadcast(summary), "series", "left").select(
        col("series").alias("column_name"),
        coalesce("value_count", lit(0)).alias("value_count"),
        *extra_cols,
        "min_value",
        *[col("quantiles")[idx].alias(name) for idx, name in enumerate(QUARTILES)],
        "max_value",
    )
