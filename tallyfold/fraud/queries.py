"""Entry points that load the input tables and run the fraud operations reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.fraud import accounts, alerts, daily, drift
from tallyfold.functions.dates import DEFAULT_AS_OF, timestamp_literal, week_start
from tallyfold.operators import evaluation, tiers
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source, load_table, load_tables


def daily_kpis(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the daily fraud rate, recovery rate and case turnaround for the last 30 days."""
    return daily.daily_kpis(load_table(spark, source, "account_transactions"), as_of)


def refresh_daily_kpis(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    history_until: datetime = DEFAULT_AS_OF - timedelta(weeks=1),
) -> DataFrame:
    """Incrementally refresh the stored daily KPIs and return them.

    A new table is first backfilled from the loads before ``history_until``. Later loads are then
    merged in until a refresh finds no new data.
    """
    table_path = OutputFolder.for_job(spark, out_dir, "daily-kpis").path("daily_kpis")
    table = daily.DailyKpiTable(spark, table_path)
    transactions = load_table(spark, source, "account_transactions")
    table.refresh(
        transactions.filter(col("loaded_at") < timestamp_literal(history_until))
    )
    while table.refresh(transactions):
        transactions = load_table(spark, source, "account_transactions")
    return table.read()


def threshold_drift(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each account's fraud rate this week with its previous four active weeks."""
    return drift.threshold_drift(
        load_table(spark, source, "account_transactions"), as_of
    )


def drift_history(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the drift report for every account and week."""
    return drift.drift_history(load_table(spark, source, "account_transactions"))


def false_positive_mix(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate the past month's false-positive alerts by transaction type and amount bucket."""
    return alerts.false_positive_mix(load_table(spark, source, "fraud_alerts"), as_of)


def sla_compliance(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the past month's case resolution times with each priority's SLA target."""
    return alerts.sla_compliance(load_table(spark, source, "fraud_alerts"), as_of)


def chargeback_anomaly(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each account's three-month chargeback rate with the mean across all accounts."""
    tables = load_tables(spark, source, "account_transactions", "chargebacks")
    return accounts.chargeback_anomaly(*tables, as_of)


def account_watchlist(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return anomalous accounts with their fraud, dispute, alert and open-case metrics."""
    tables = load_tables(
        spark, source, "account_transactions", "chargebacks", "fraud_alerts"
    )
    return accounts.account_watchlist(*tables, as_of)


def alert_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute precision, recall, F1 and false positives at 80 alert score thresholds."""
    return evaluation.threshold_sweep(_load_reviewed_scores(spark, source)).select(
        *evaluation.SWEEP_COLUMNS
    )


def alert_best_threshold(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the alert threshold that maximizes F1 with the default of 0.50."""
    return evaluation.threshold_tradeoff(
        evaluation.threshold_sweep(_load_reviewed_scores(spark, source))
    )


def alert_roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC-AUC of the alert score."""
    return evaluation.roc_auc(_load_reviewed_scores(spark, source))


def alert_classification_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-class precision, recall and F1 of the alert score at the default threshold."""
    is_flagged = col("score") >= evaluation.DEFAULT_THRESHOLD
    report = evaluation.classification_report(
        _load_reviewed_scores(spark, source), is_flagged
    )
    return report.drop("predicted", "correct")


def alert_kpi_summary(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the formatted detection KPIs of the alert score at its best threshold."""
    scored = _load_reviewed_scores(spark, source)
    kpis = evaluation.detection_kpis(
        evaluation.threshold_sweep(scored), evaluation.roc_auc(scored)
    )
    return OutputFolder.for_job(spark, out_dir, "alert-kpis").write_summary(
        "kpi_summary", kpis
    )


def alert_risk_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate confirmed fraud by exact quintile of the alert score."""
    return tiers.tier_outcomes(_load_reviewed_scores(spark, source)).withColumnsRenamed(
        {
            "row_count": "alerts",
            "positives": "confirmed",
            "positive_rate_pct": "confirmed_rate_pct",
        }
    )


def weekly_alert_roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the approximate ROC-AUC of the alert score for each week."""
    dated_alerts = load_table(spark, source, "fraud_alerts").filter(
        col("alert_date").isNotNull()
    )
    scored = alerts.reviewed_scores(
        dated_alerts, week_start("alert_date").alias("week_start")
    )
    return evaluation.approximate_roc_auc(scored, "week_start")


def alert_review_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each scored alert a risk tier based on approximate quintiles."""
    scored = (
        load_table(spark, source, "fraud_alerts")
        .filter(col("fraud_score").isNotNull())
        .select("alert_id", col("fraud_score").alias("score"))
    )
    return tiers.with_approximate_tiers(scored).withColumnRenamed(
        "score", "fraud_score"
    )


def _load_reviewed_scores(spark: SparkSession, source: Source) -> DataFrame:
    return alerts.reviewed_scores(load_table(spark, source, "fraud_alerts"))
