"""Join helper that handles skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_totals(
    rows: DataFrame, totals_df: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``totals_df``, which is aggregated to one row per ``key``.

    Adaptive query execution splits a skewed partition only if both sides of the join read directly
    from a shuffle. Totals that are already partitioned by the key would skip that shuffle, leaving
    the hot key in a single task. The rebalance hint forces a shuffle on the smaller side.
    """
    return rows.join(totals_df.hint("rebalance"), key, how)
