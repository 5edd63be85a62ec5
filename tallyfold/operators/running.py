"""Distributed running totals for data that is too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from tallyfold.functions.numbers import total
from tallyfold.session import materialize

SLICE = "range_slice"


def with_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into balanced slices and add the partition ID as ``range_slice``."""
    return df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice ID for windowing. Hashing would put several slices in one task."""
    num_partitions = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced.repartitionById(num_partitions, SLICE)


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    *,
    restart_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``: the sum of ``value_col`` up to and including each row.

    A global window would run in one task. Instead, each range slice is summed independently and
    offset by the total of the preceding slices. ``order_by`` must uniquely identify a row, and
    ``restart_by`` must define a bounded set of non-null groups: the offsets are broadcast, and
    there is at most one per slice plus one per group.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    sliced = materialize(with_range_slices(df, [*restart_by, *order_by]))
    slice_keys = [*restart_by, SLICE]
    frame = (Window.unboundedPreceding, Window.currentRow)
    offset_window = Window.partitionBy(*restart_by).orderBy(SLICE).rowsBetween(*frame)
    slice_window = (
        Window.partitionBy(*slice_keys).orderBy(*order_by).rowsBetween(*frame)
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(total(value_col).alias("own"))
        .select(
            *slice_keys,
            (F.sum("own").over(offset_window) - col("own")).alias("carried"),
        )
    )
    return repartition_by_slice(sliced.join(broadcast(offsets), slice_keys)).select(
        *df.columns,
        (col("carried") + F.sum(value_col).over(slice_window)).alias("running_total"),
    )
