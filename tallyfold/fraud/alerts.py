"""Reports on fraud alerts and their associated cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    isnull,
)

from tallyfold.functions.bands import band_label, band_number
from tallyfold.functions.columns import flag, lookup
from tallyfold.functions.dates import (
    clock_hours_between,
    timestamp_literal,
    lookback_start,
)
from tallyfold.functions.numbers import divide_money, percent, ratio

CONFIRMED = "CONFIRMED"
FALSE_POSITIVE = "FALSE_POSITIVE"

# Exclusive upper bounds and labels of the amount buckets.
AMOUNT_LIMITS = (50, 200, 1000)
AMOUNT_BUCKETS = ("Under $50", "$50-$200", "$200-$1K", "Over $1K")

# Target case resolution time in hours, by priority.
SLA_TARGET_HOURS = {"P1": 4, "P2": 24, "P3": 72}


def reviewed_scores(alerts: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``score`` and ``label`` for scored alerts reviewed as confirmed or false positive."""
    outcome = col("alert_outcome")
    return alerts.filter(
        outcome.isin(CONFIRMED, FALSE_POSITIVE) & col("fraud_score").isNotNull()
    ).select(
        col("fraud_score").alias("score"),
        flag(outcome == CONFIRMED).alias("label"),
        *extra_cols,
    )


def false_positive_mix(
    alerts: DataFrame, as_of: datetime, months: int = 1
) -> DataFrame:
    """Aggregate false positives by transaction type and amount bucket, most frequent first."""
    bucket = band_label(
        band_number("amount", AMOUNT_LIMITS, edge_goes_lower=False), AMOUNT_BUCKETS
    )
    count = F.count("*")
    return (
        alerts.filter(col("alert_outcome") == FALSE_POSITIVE)
        .filter(col("alert_date") >= lookback_start(as_of, months=months))
        .groupBy("transaction_type", bucket.alias("amount_bucket"))
        .agg(
            count.alias("false_positive_count"),
            percent(count, F.sum(count).over(Window.partitionBy())).alias(
                "pct_of_total_fp"
            ),
            avg("fraud_score").alias("avg_fraud_score"),
            divide_money(F.sum("amount"), F.count("amount")).alias("avg_txn_amount"),
        )
        .orderBy(desc("false_positive_count"), "transaction_type", "amount_bucket")
    )


def sla_compliance(alerts: DataFrame, as_of: datetime, months: int = 1) -> DataFrame:
    """Compute SLA compliance by priority for resolved cases opened in the lookback window.

    Cases whose priority has no SLA target count as neither compliant nor breached.
    """
    resolution_hours = clock_hours_between("opened_at", "resolved_at")
    target_hours = lookup("priority_tier", SLA_TARGET_HOURS)
    case_count = F.count("*")
    within_sla_count = count_if(resolution_hours <= target_hours)
    return (
        alerts.filter(col("case_id").isNotNull() & col("resolved_at").isNotNull())
        .filter(col("opened_at") >= lookback_start(as_of, months=months))
        .groupBy("priority_tier")
        .agg(
            case_count.alias("total_cases"),
            within_sla_count.alias("within_sla"),
            count_if(resolution_hours > target_hours).alias("breached_sla"),
            F.round(percent(within_sla_count, case_count), 2).alias(
                "sla_compliance_pct"
            ),
            F.round(ratio(F.sum(resolution_hours), case_count), 1).alias(
                "avg_resolution_hours"
            ),
            target_hours.alias("sla_target_hours"),
        )
        .orderBy(asc_nulls_last("priority_tier"))
    )


def sla_breaches(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Return cases that breached their SLA. Open cases are measured up to ``as_of``."""
    end_time = coalesce("resolved_at", timestamp_literal(as_of))
    return (
        alerts.filter(
            col("case_id").isNotNull() & col("priority_tier").isin(*SLA_TARGET_HOURS)
        )
        .select(
            "alert_id",
            "case_id",
            "priority_tier",
            "opened_at",
            lookup("priority_tier", SLA_TARGET_HOURS).alias("sla_target_hours"),
            clock_hours_between("opened_at", end_time).alias("case_hours"),
            isnull("resolved_at").alias("still_open"),
        )
        .filter(col("case_hours") > col("sla_target_hours"))
    )
