"""Publish the nine funnel, cohort, experiment and operations reports for one point in time."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.commerce import queries
from tallyfold.commerce.experiments import DEFAULT_TEST, SPLIT_MISMATCH
from tallyfold.functions.dates import DEFAULT_AS_OF
from tallyfold.operators.profiling import row_counts
from tallyfold.session import run_concurrently
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    test_name: str = DEFAULT_TEST,
) -> DataFrame:
    """Publish the nine shop and experiment reports.

    Writes each report to a separate table and returns the row counts of the written tables.
    """
    out = OutputFolder.for_job(spark, out_dir, "commerce-reports")
    shop_reports, experiment_reports = run_concurrently(
        spark,
        lambda: _publish_shop_reports(spark, source, as_of, out),
        lambda: _publish_experiment(spark, source, test_name, out),
    )
    return row_counts(shop_reports | experiment_reports, "report_name")


def _publish_shop_reports(
    spark: SparkSession, source: Source, as_of: datetime, out: OutputFolder
) -> dict[str, DataFrame]:
    return out.write_all(
        tables={
            "funnel_by_channel": queries.funnel_by_channel(spark, source, as_of),
            "cart_abandonment": queries.cart_abandonment(spark, source, as_of),
            "cohort_retention_long": queries.cohort_retention_long(spark, source),
            "repeat_rate_by_channel": queries.repeat_rate_by_channel(spark, source),
            "weekly_revenue": queries.weekly_revenue(spark, source, as_of),
            "seller_delivery": queries.seller_delivery(spark, source),
        }
    )


def _publish_experiment(
    spark: SparkSession, source: Source, test_name: str, out: OutputFolder
) -> dict[str, DataFrame]:
    """Write the A/B test reports.

    The sample ratio mismatch (SRM) check is written first, as a mismatch invalidates the results.
    """
    srm_check = out.write_table(
        "ab_srm_check", queries.split_check(spark, source, test_name)
    )
    if not srm_check.filter(col("split_check") == SPLIT_MISMATCH).isEmpty():
        log.warning(
            "test %s has a sample ratio mismatch; read its split check first", test_name
        )
    outputs = out.write_all(
        tables={
            "ab_variant_metrics": queries.variant_metrics(spark, source, test_name),
            "ab_z_test": queries.z_test(spark, source, test_name),
        }
    )
    return {"ab_srm_check": srm_check, **outputs}
