"""Build the master table of delivered orders and write the CSV exports for the dashboard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyfold.commerce import cohorts, orders
from tallyfold.commerce.queries import ORDER_TABLES
from tallyfold.operators.profiling import row_counts
from tallyfold.session import materialize
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source, load_table

log = logging.getLogger(__name__)


def run(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """Export orders, cohort retention and monthly KPIs for the dashboard.

    Returns the monthly KPIs, read back from the output file.
    """
    out = OutputFolder.for_job(spark, out_dir, "dashboard-export")
    inputs = {name: load_table(spark, source, name) for name in ORDER_TABLES}
    master = materialize(
        orders.order_master(*inputs.values()).select(*orders.DASHBOARD_COLUMNS)
    )
    buyer_months = cohorts.months_by_buyer(master, orders.PERSON_ID)
    cohort_cells = materialize(cohorts.cohort_cells(buyer_months))
    tables_to_count = {**inputs, "delivered_orders": master, "persons": buyer_months}
    outputs = out.write_all(
        exports={"orders": orders.order_extract(master)},
        summaries={
            "load_summary": row_counts(tables_to_count, "subject"),
            "cohort_retention": cohorts.retention_grid(cohort_cells),
            "cohort_heatmap": cohorts.retention_heatmap(cohort_cells),
            "monthly_kpis": orders.monthly_kpis(master).drop("revenue_growth_pct"),
        },
    )
    log.info("dashboard rows: %s", dict(outputs["load_summary"].collect()))
    return outputs["monthly_kpis"]
