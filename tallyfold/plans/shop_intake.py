"""Ingest the shop exports from any source and flag broken references and invalid values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tallyfold.commerce.orders import (
    DELIVERY_DATE,
    PERSON_ID,
    PURCHASE_TIME,
    filter_delivered,
)
from tallyfold.operators.joins import join_totals
from tallyfold.operators.profiling import row_counts
from tallyfold.operators.reshape import union_by_name
from tallyfold.plans.ingest import store_shop_tables
from tallyfold.sources.tables import Source, create_local_table


def run(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """Write the four shop tables for downstream jobs and run data quality checks on them.

    No rows are dropped. Each table's failing rows are written to ``flagged_<table>`` with the
    name of the failed check. Returns a summary with one row per check.
    """
    output, tables = store_shop_tables(spark, source, out_dir, "shop-intake")
    failures = failing_rows(tables)
    flagged_tables = output.write_all(
        tables={
            f"flagged_{table}": union_by_name(
                df.withColumn("check_name", lit(check))
                for check, df in table_failures.items()
            )
            for table, table_failures in failures.items()
        }
    )
    flags = union_by_name(
        flagged_tables[f"flagged_{table}"].select(
            lit(table).alias("table_name"), "check_name"
        )
        for table in failures
    )
    failure_counts = {
        row[:2]: row["count"] for row in flags.groupBy(*flags.columns).count().collect()
    }
    table_row_counts = dict(row_counts(tables, "table_name").collect())
    summary = [
        (table, check, table_row_counts[table], failure_counts.get((table, check), 0))
        for table, table_failures in failures.items()
        for check in table_failures
    ]
    schema = (
        "table_name string, check_name string, stored_rows bigint, flagged_rows bigint"
    )
    return output.write_summary(
        "intake_summary", create_local_table(spark, summary, schema)
    )


def failing_rows(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, DataFrame]]:
    """Return the failing rows, keyed by table and check name. A row may fail several checks."""
    customers = tables["shop_customers"]
    orders = tables["shop_orders"]
    items = tables["order_items"]
    reviews = tables["order_reviews"]
    has_valid_amounts = (col("price") >= 0) & (col("freight_value") >= 0)
    return {
        "shop_customers": {"no_person": customers.filter(isnull(PERSON_ID))},
        "shop_orders": {
            "unknown_customer": _unmatched(orders, customers, "customer_id"),
            "no_items": _unmatched(orders, items, "order_id"),
            "no_delivery_date": filter_delivered(orders).filter(isnull(DELIVERY_DATE)),
            "delivered_before_purchase": orders.filter(
                col(DELIVERY_DATE) < col(PURCHASE_TIME)
            ),
        },
        "order_items": {
            "unknown_order": _unmatched(items, orders, "order_id"),
            "bad_amount": items.filter(~has_valid_amounts.eqNullSafe(True)),
        },
        "order_reviews": {
            "unknown_order": _unmatched(reviews, orders, "order_id"),
            "duplicate_row": reviews.exceptAll(reviews.distinct()),
        },
    }


def _unmatched(df: DataFrame, reference_df: DataFrame, join_key: str) -> DataFrame:
    reference_keys = reference_df.select(join_key).distinct()
    return join_totals(df, reference_keys, join_key, "left_anti").select(df.columns)
