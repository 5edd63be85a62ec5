"""Detection of accounts with anomalous chargeback rates.

Chargebacks and alerts are aggregated to one row per transaction before joining to transactions.
This avoids join fan-out and lets adaptive query execution handle skew from a hot transaction ID.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyfold.fraud.alerts import FALSE_POSITIVE
from tallyfold.functions.columns import flag
from tallyfold.functions.dates import lookback_start
from tallyfold.functions.numbers import (
    to_cents,
    round_float_noise,
    percent,
    sum_columns,
    total,
)
from tallyfold.operators.joins import join_totals
from tallyfold.operators.reshape import union_by_name
from tallyfold.session import materialize

# Thresholds for high and moderate anomalies, as multiples of the mean rate.
HIGH_FACTOR = 2.0
MODERATE_FACTOR = 1.5
NORMAL = "Normal"


def chargeback_totals() -> list[Column]:
    """Return aggregate expressions for the chargeback count, total amount and recovered amount."""
    recovered_amount = when(col("is_recovered") == 1, col("chargeback_amount"))
    return [
        count("chargeback_id").alias("chargebacks"),
        total("chargeback_amount").alias("charged"),
        total(recovered_amount).alias("recovered"),
    ]


def chargeback_anomaly(
    transactions: DataFrame, chargebacks: DataFrame, as_of: datetime, months: int = 3
) -> DataFrame:
    """Compute chargeback and recovery rates for accounts with chargebacks, highest rate first.

    A transaction counts once for each of its chargebacks, and once if it has none.
    """
    disputes = chargebacks.groupBy("transaction_id").agg(*chargeback_totals())
    weight = coalesce("chargebacks", lit(1))
    recent = transactions.filter(
        col("transaction_time") >= lookback_start(as_of, months=months)
    )
    accounts = (
        join_totals(recent, disputes, "transaction_id")
        .groupBy("account_id")
        .agg(
            F.sum(weight).alias("total_transactions"),
            F.sum(col("amount") * weight).cast("double").alias("total_volume"),
            total("chargebacks").alias("total_chargebacks"),
            percent(total("chargebacks"), F.sum(weight)).alias("chargeback_rate_pct"),
            percent(to_cents(F.sum("recovered")), to_cents(F.sum("charged"))).alias(
                "recovery_rate_pct"
            ),
        )
    )
    rate_cols = ("chargeback_rate_pct", "recovery_rate_pct")
    return (
        _with_anomaly_flag(accounts, "chargeback_rate_pct")
        .filter(col("total_chargebacks") > 0)
        .withColumns({name: F.round(name, 2) for name in rate_cols})
        .orderBy(desc("chargeback_rate_pct"), "account_id")
    )


def account_watchlist(
    transactions: DataFrame,
    chargebacks: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    months: int = 3,
) -> DataFrame:
    """Return accounts with an anomalous dispute rate, based on deduplicated transactions."""
    risk_signals = (
        union_by_name([chargebacks.select("transaction_id", "chargeback_id"), alerts])
        .groupBy("transaction_id")
        .agg(
            count("chargeback_id").alias("chargebacks"),
            count("alert_id").alias("alerts"),
            count_if(col("alert_outcome") == FALSE_POSITIVE).alias("false_positives"),
            count_if(isnotnull("case_id") & isnull("resolved_at")).alias("open_cases"),
        )
    )
    deduped_transactions = (
        transactions.filter(col("account_id").isNotNull())
        .filter(col("transaction_time") >= lookback_start(as_of, months=months))
        .groupBy("transaction_id", "account_id")
        .agg(F.max(flag(col("is_fraud") == 1)).alias("is_fraud"))
    )
    disputed_count = count_if(col("chargebacks") > 0)
    accounts = (
        join_totals(deduped_transactions, risk_signals, "transaction_id")
        .groupBy("account_id")
        .agg(
            count("*").alias("total_transactions"),
            F.sum("is_fraud").alias("fraud_transactions"),
            disputed_count.alias("disputed_transactions"),
            percent(disputed_count, count("*")).alias("dispute_rate_pct"),
            *sum_columns("alerts", "false_positives", "open_cases"),
        )
    )
    return _with_anomaly_flag(accounts, "dispute_rate_pct").filter(
        col("anomaly_flag") != NORMAL
    )


def _with_anomaly_flag(accounts: DataFrame, rate_col: str) -> DataFrame:
    """Add ``anomaly_flag`` by comparing each account's rate with the unweighted mean rate."""
    accounts = materialize(accounts)
    mean_rate = lit(accounts.agg(avg(rate_col)).first()[0]).cast("double")
    return accounts.withColumn(
        "anomaly_flag",
        when(
            round_float_noise(col(rate_col) - mean_rate * HIGH_FACTOR) > 0,
            "HIGH ANOMALY",
        )
        .when(
            round_float_noise(col(rate_col) - mean_rate * MODERATE_FACTOR) > 0,
            "MODERATE",
        )
        .otherwise(NORMAL),
    )
