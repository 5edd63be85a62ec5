"""Publish the five fraud operations reports for one point in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfold.fraud import queries
from tallyfold.functions.dates import DEFAULT_AS_OF
from tallyfold.operators.profiling import row_counts
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source

REPORTS = {
    "fraud_daily_kpis": queries.daily_kpis,
    "fraud_threshold_drift": queries.threshold_drift,
    "fraud_false_positive_mix": queries.false_positive_mix,
    "fraud_sla_compliance": queries.sla_compliance,
    "fraud_chargeback_anomaly": queries.chargeback_anomaly,
}


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the five fraud operations reports.

    Writes each report to a separate table and returns the row counts of the written tables.
    """
    out = OutputFolder.for_job(spark, out_dir, "fraud-monitoring")
    reports = {
        name: build_report(spark, source, as_of)
        for name, build_report in REPORTS.items()
    }
    return row_counts(out.write_all(tables=reports), "report_name")
