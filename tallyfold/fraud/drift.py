"""Detect drift in each account's weekly fraud rate relative to its rolling baseline.

Transactions are aggregated to one row per account and week before any window function runs, so
each window partition is bounded by the number of weeks, even for high-volume accounts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from tallyfold.functions.dates import timestamp_literal, lookback_start, week_start
from tallyfold.functions.numbers import round_float_noise, percent

BASELINE_WEEKS = 4

# Drift thresholds, in percentage points, above which an account gets ALERT or WATCH status.
ALERT_DRIFT = 1.5
WATCH_DRIFT = 0.8


def weekly_counts(transactions: DataFrame) -> DataFrame:
    """Count total and fraudulent transactions per account and week. Weeks start on Monday."""
    return (
        transactions.filter(col("transaction_time").isNotNull())
        .groupBy("account_id", week_start("transaction_time").alias("week_start"))
        .agg(
            count("*").alias("total_txns"),
            count_if(col("is_fraud") == 1).alias("fraud_txns"),
        )
    )


def drift_status(rate: Column, baseline: Column) -> Column:
    """Classify a rate by its absolute drift from the baseline; a null baseline gives ``Normal``."""
    drift = round_float_noise(F.abs(rate - baseline))
    return (
        when(drift > ALERT_DRIFT, "ALERT - Threshold Drift")
        .when(drift > WATCH_DRIFT, "WATCH")
        .otherwise("Normal")
    )


def drift_history(transactions: DataFrame) -> DataFrame:
    """Compare each account's weekly fraud rate with the mean of its previous four active weeks."""
    rate = percent("fraud_txns", "total_txns")
    baseline_window = (
        Window.partitionBy("account_id")
        .orderBy("week_start")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    rates = weekly_counts(transactions).select(
        "account_id",
        "week_start",
        "total_txns",
        rate.alias("fraud_rate_pct"),
        avg(rate).over(baseline_window).alias("rolling_avg_fraud_rate"),
    )
    status = drift_status(col("fraud_rate_pct"), col("rolling_avg_fraud_rate"))
    return rates.withColumn("drift_status", status)


def threshold_drift(
    transactions: DataFrame, as_of: datetime, weeks: int = 5
) -> DataFrame:
    """Return the drift report for the week of ``as_of``, largest absolute drift first."""
    recent = transactions.filter(
        col("transaction_time") >= lookback_start(as_of, weeks=weeks)
    )
    rate = col("fraud_rate_pct")
    baseline = col("rolling_avg_fraud_rate")
    return (
        drift_history(recent)
        .filter(col("week_start") == week_start(timestamp_literal(as_of)))
        .select(
            "account_id",
            "week_start",
            F.round(rate, 2).alias("current_fraud_rate"),
            F.round(round_float_noise(baseline), 2).alias("rolling_avg_fraud_rate"),
            F.round(round_float_noise(rate - baseline), 2).alias("drift"),
            "drift_status",
        )
        .orderBy(F.abs(coalesce("drift", lit(0.0))).desc(), "account_id")
    )
