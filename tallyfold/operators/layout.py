"""Partitioning for iterative algorithms that scan the same rows many times."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Small inputs use a capped number of small partitions; large inputs use as many large as needed.
SMALL_PARTITION_ROWS = 4_000
MAX_SMALL_PARTITIONS = 8
LARGE_PARTITION_ROWS = 500_000


def repartition_by_row_count(df: DataFrame, row_count: int, key: str) -> DataFrame:
    """Hash-partition ``df`` by a unique ``key``, deriving the partition count from ``row_count``.

    Adaptive query execution sizes partitions by bytes, which leaves cores idle when per-row work
    is expensive. This partitioning also depends only on the data, not the cluster or input files.
    """
    num_small_partitions = min(
        math.ceil(row_count / SMALL_PARTITION_ROWS), MAX_SMALL_PARTITIONS
    )
    return df.repartition(
        max(num_small_partitions, math.ceil(row_count / LARGE_PARTITION_ROWS), 1), key
    )
