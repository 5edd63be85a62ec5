"""Entry points that load the input tables and build each commerce report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfold.commerce import buyers, cohorts, experiments, funnel, orders, sellers
from tallyfold.commerce.experiments import DEFAULT_TEST
from tallyfold.functions.dates import DEFAULT_AS_OF
from tallyfold.session import materialize
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source, load_table, load_tables

BUYER_TABLES = ("shop_orders", "shop_customers")
ORDER_TABLES = (*BUYER_TABLES, "order_items")
SELLER_TABLES = ("shop_orders", "order_items", "order_reviews")
EXPERIMENT_TABLES = ("ab_test_assignments", "shop_orders")


def funnel_by_channel(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report conversion from product view to order per channel, over three months."""
    return funnel.funnel_by_channel(load_table(spark, source, "user_sessions"), as_of)


def approximate_funnel(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the three-month funnel with sketches, to avoid a large shuffle of session IDs."""
    return funnel.approximate_funnel(load_table(spark, source, "user_sessions"), as_of)


def cart_abandonment(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report abandoned cart revenue per channel and stage, over three months."""
    return funnel.cart_abandonment(load_table(spark, source, "user_sessions"), as_of)


def channel_scorecard(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report traffic, conversion, buyers and revenue per channel, over three months."""
    tables = load_tables(spark, source, "user_sessions", *ORDER_TABLES)
    return funnel.channel_scorecard(*tables, as_of)


def cohort_retention_long(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly retention of customer accounts by the month of their first delivered order."""
    accounts = cohorts.months_by_account(load_table(spark, source, "shop_orders"))
    return cohorts.retention_long(cohorts.cohort_cells(accounts))


def cohort_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct active persons per cohort and month since first purchase."""
    return cohorts.cohort_counts(_load_person_cohort_cells(spark, source))


def cohort_count_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot active person counts to one column per month since first purchase."""
    return cohorts.count_matrix(materialize(_load_person_cohort_cells(spark, source)))


def cohort_retention_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Report active persons and retention as one wide row per cohort."""
    return cohorts.retention_matrix(_load_person_cohort_cells(spark, source))


def cohort_retention_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Report person-level retention in long format, including empty cells."""
    return cohorts.retention_grid(_load_person_cohort_cells(spark, source))


def cohort_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Report person-level retention for the earliest 18 cohorts over their first 12 months."""
    return cohorts.retention_heatmap(_load_person_cohort_cells(spark, source))


def repeat_rate_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Report the repeat-purchase rate and lifetime value of customer accounts per channel."""
    return buyers.repeat_rate_by_channel(*load_tables(spark, source, *ORDER_TABLES))


def repeat_order_rate_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Report the repeat-purchase rate based on distinct orders rather than order lines."""
    tables = load_tables(spark, source, *ORDER_TABLES)
    return buyers.repeat_rate_by_channel(*tables, distinct_orders=True)


def repeat_buyers_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Count persons who place a second order, overall and within 30 days, per channel."""
    return buyers.repeat_buyers_by_channel(*load_tables(spark, source, *BUYER_TABLES))


def active_buyers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per week, per month and overall from stored daily sketches."""
    daily_sketches = buyers.daily_buyer_sketches(
        *load_tables(spark, source, *BUYER_TABLES)
    )
    out = OutputFolder.for_job(spark, out_dir, "active-buyers")
    return buyers.active_buyers(out.write_table("daily_buyer_sketches", daily_sketches))


def split_check(
    spark: SparkSession, source: Source, test_name: str = DEFAULT_TEST
) -> DataFrame:
    """Check an experiment for a sample ratio mismatch."""
    return experiments.split_check(
        load_table(spark, source, "ab_test_assignments"), test_name
    )


def variant_metrics(
    spark: SparkSession, source: Source, test_name: str = DEFAULT_TEST
) -> DataFrame:
    """Report conversion, revenue and uplift per variant within 14 days of assignment."""
    tables = load_tables(spark, source, *EXPERIMENT_TABLES, "order_items")
    return experiments.variant_metrics(*tables, test_name)


def z_test(
    spark: SparkSession, source: Source, test_name: str = DEFAULT_TEST
) -> DataFrame:
    """Run a two-proportion z-test of an experiment's variant B against its control."""
    return experiments.z_test(
        *load_tables(spark, source, *EXPERIMENT_TABLES), test_name
    )


def experiment_readout(spark: SparkSession, source: Source) -> DataFrame:
    """Report the sample ratio check, user conversion and significance for all experiments."""
    return experiments.readout(*load_tables(spark, source, *EXPERIMENT_TABLES))


def weekly_revenue(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report weekly orders, customers, revenue and growth over six months."""
    return orders.weekly_revenue(
        *load_tables(spark, source, "shop_orders", "order_items"), as_of
    )


def order_master(spark: SparkSession, source: Source) -> DataFrame:
    """Return one analysis-ready row per delivered order."""
    return orders.cast_decimals_to_double(_load_order_master(spark, source))


def export_orders(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's order extract as CSV, then read it back and return it."""
    out = OutputFolder.for_job(spark, out_dir, "orders-export")
    return out.write_export(
        "orders", orders.order_extract(_load_order_master(spark, source))
    )


def monthly_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly orders, revenue, buyers, on-time rate and growth."""
    return orders.monthly_kpis(_load_order_master(spark, source))


def seller_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Report delivery time, on-time rate and review score for sellers with at least ten orders."""
    return sellers.seller_delivery(*load_tables(spark, source, *SELLER_TABLES))


def export_seller_scorecard(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the seller scorecard, counting each order once, then read it back and return it."""
    scorecard = sellers.seller_scorecard(*load_tables(spark, source, *SELLER_TABLES))
    out = OutputFolder.for_job(spark, out_dir, "seller-scorecard")
    return out.write_export("seller_scorecard", scorecard)


def _load_order_master(spark: SparkSession, source: Source) -> DataFrame:
    return orders.order_master(*load_tables(spark, source, *ORDER_TABLES))


def _load_person_cohort_cells(spark: SparkSession, source: Source) -> DataFrame:
    persons = cohorts.months_by_person(*load_tables(spark, source, *BUYER_TABLES))
    return cohorts.cohort_cells(persons)
