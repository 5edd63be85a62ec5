"""Daily fraud KPIs, computed in full or maintained incrementally in a stored table.

The KPIs are ratios of five daily counters. The counters are additive, so late-arriving rows can
be merged into a day without rescanning that day's earlier rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from tallyfold.functions.dates import calendar_days_between, lookback_start
from tallyfold.functions.numbers import percent, ratio, sum_columns, total
from tallyfold.operators.reshape import union_by_name
from tallyfold.session import materialize
from tallyfold.sources.incremental import UpsertTable

COUNTERS = (
    "total_transactions",
    "fraud_cases",
    "recovered_cases",
    "timed_cases",
    "case_days",
)
RATES = ("fraud_rate_pct", "recovery_rate_pct", "avg_case_turnaround_days")
KPI_COLUMNS = ("report_date", "total_transactions", "fraud_cases", *RATES)
STORED_SCHEMA = ", ".join(
    ["report_date date"]
    + [f"{name} bigint" for name in COUNTERS]
    + [f"{name} double" for name in RATES]
)


def daily_counters(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the additive counters and any ``extra_aggs`` by transaction date."""
    is_fraud = col("is_fraud") == 1
    turnaround_days = when(
        is_fraud, calendar_days_between("flagged_time", "resolved_time")
    )
    return (
        transactions.filter(col("transaction_time").isNotNull())
        .groupBy(to_date("transaction_time").alias("report_date"))
        .agg(
            count("*").alias("total_transactions"),
            count_if(is_fraud).alias("fraud_cases"),
            count_if(is_fraud & (col("is_recovered") == 1)).alias("recovered_cases"),
            count(turnaround_days).alias("timed_cases"),
            total(turnaround_days).alias("case_days"),
            *extra_aggs,
        )
    )


def with_rates(counters: DataFrame) -> DataFrame:
    """Add the fraud rate, the recovery rate and the mean case turnaround."""
    return counters.withColumns(
        {
            "fraud_rate_pct": percent("fraud_cases", "total_transactions"),
            "recovery_rate_pct": percent("recovered_cases", "fraud_cases"),
            "avg_case_turnaround_days": ratio("case_days", "timed_cases"),
        }
    )


def daily_kpis(transactions: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Compute the KPIs for each day in the lookback window, latest first."""
    recent = transactions.filter(
        col("transaction_time") >= lookback_start(as_of, days=days)
    )
    return (
        with_rates(daily_counters(recent))
        .select(*KPI_COLUMNS)
        .orderBy(desc("report_date"))
    )


class DailyKpiTable:
    """A daily KPI table refreshed incrementally from loads of the transaction table.

    The high-water mark is committed in the same write as the counts, so a repeated or restarted
    refresh never double-counts. Each source load must become visible atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{STORED_SCHEMA}, loaded_through timestamp, refreshed boolean"
        self._table = UpsertTable(spark, path, schema, ["report_date"])

    def refresh(self, transactions: DataFrame) -> bool:
        """Build the table or upsert counts from new loads; return whether the table changed."""
        batch_id = self._table.next_batch_id()
        is_first_build = batch_id == 0
        new_rows = transactions if is_first_build else self._unseen(transactions)
        new_counts = materialize(
            daily_counters(new_rows, F.max("loaded_at").alias("loaded_through"))
        )
        if not is_first_build and new_counts.isEmpty():
            return False
        merged = (
            union_by_name([new_counts, self._table.lookup(new_counts, batch_id)])
            .groupBy("report_date")
            .agg(
                *sum_columns(*COUNTERS),
                F.max("loaded_through").alias("loaded_through"),
                lit(not is_first_build).alias("refreshed"),
            )
        )
        self._table.write(with_rates(merged), batch_id)
        return True

    def read(self) -> DataFrame:
        """Return the KPIs for all days; ``refreshed`` flags days updated after the first build."""
        return self._table.read().select(*KPI_COLUMNS, "refreshed")

    def _unseen(self, transactions: DataFrame) -> DataFrame:
        """Return rows past the high-water mark, using a literal so the scan skips older files."""
        high_water_mark = (
            self._table.read().agg(unix_micros(F.max("loaded_through"))).first()[0]
        )
        if high_water_mark is None:
            return transactions
        return transactions.filter(
            col("loaded_at") > timestamp_micros(lit(high_water_mark))
        )
