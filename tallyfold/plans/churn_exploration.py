"""Profile the raw subscriber table and show which groups churn most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.churn import exploration
from tallyfold.operators import profiling
from tallyfold.session import run_concurrently
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source, load_table

KEY_ATTRIBUTES = ("contract", "internet_service", "senior_citizen")


def run(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """Profile the subscribers and their churn.

    Writes the table's profile and the churn rates by group, and returns the key findings.
    """
    out = OutputFolder.for_job(spark, out_dir, "churn-exploration")
    raw = load_table(spark, source, "telco_customers")
    findings, _ = run_concurrently(
        spark,
        lambda: _publish_counts(raw, out),
        lambda: out.write_summary(
            "numeric_summary", exploration.describe_numeric_features(raw)
        ),
    )
    return findings


def _publish_counts(raw: DataFrame, out: OutputFolder) -> DataFrame:
    outputs = out.write_all(
        summaries={
            "preview": profiling.preview(raw, "customer_id"),
            "column_profile": profiling.column_profile(raw),
            "churn_counts": exploration.value_counts(raw, ["churn"]),
            "churn_by_attribute": exploration.churn_by_attribute(raw, KEY_ATTRIBUTES),
            "churn_by_tenure": exploration.churn_by_tenure(raw),
            "key_findings": exploration.key_findings(raw),
        }
    )
    null_counts = (
        outputs["column_profile"]
        .filter("has_missing")
        .select("column_name", "null_count")
    )
    out.write_summary("missing_values", null_counts)
    return outputs["key_findings"]
