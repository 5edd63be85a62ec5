"""Check that each exact report matches its reference SQL query."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tallyfold.cards import queries as cards
from tallyfold.churn import queries as churn
from tallyfold.commerce import queries as commerce
from tallyfold.fraud import queries as fraud
from tallyfold.plans import (
    churn_exploration,
    commerce_reports,
    dashboard_export,
    fraud_monitoring,
)
from tallyfold.segmentation import queries as segmentation
from tallyfold.sources.tables import load_table
from tallyfold.sqltext import load_reference_sql
from tests.support import assert_matches_sql, run_sql

REPORTS = {
    "fraud/daily_kpis": fraud.daily_kpis,
    "fraud/refreshed_daily_kpis": fraud.refresh_daily_kpis,
    "fraud/threshold_drift": fraud.threshold_drift,
    "fraud/drift_history": fraud.drift_history,
    "fraud/false_positive_mix": fraud.false_positive_mix,
    "fraud/sla_compliance": fraud.sla_compliance,
    "fraud/chargeback_anomaly": fraud.chargeback_anomaly,
    "fraud/account_watchlist": fraud.account_watchlist,
    "fraud/alert_threshold_sweep": fraud.alert_threshold_sweep,
    "fraud/alert_best_threshold": fraud.alert_best_threshold,
    "fraud/alert_roc_auc": fraud.alert_roc_auc,
    "fraud/alert_kpi_summary": fraud.alert_kpi_summary,
    "fraud/alert_classification_report": fraud.alert_classification_report,
    "fraud/alert_risk_tiers": fraud.alert_risk_tiers,
    "commerce/funnel_by_channel": commerce.funnel_by_channel,
    "commerce/cart_abandonment": commerce.cart_abandonment,
    "commerce/channel_scorecard": commerce.channel_scorecard,
    "commerce/cohort_retention_long": commerce.cohort_retention_long,
    "commerce/cohort_counts": commerce.cohort_counts,
    "commerce/cohort_retention_grid": commerce.cohort_retention_grid,
    "commerce/cohort_retention_matrix": commerce.cohort_retention_matrix,
    "commerce/cohort_heatmap": commerce.cohort_heatmap,
    "commerce/repeat_rate_by_channel": commerce.repeat_rate_by_channel,
    "commerce/repeat_order_rate_by_channel": commerce.repeat_order_rate_by_channel,
    "commerce/repeat_buyers_by_channel": commerce.repeat_buyers_by_channel,
    "commerce/split_check": commerce.split_check,
    "commerce/variant_metrics": commerce.variant_metrics,
    "commerce/z_test": commerce.z_test,
    "commerce/experiment_readout": commerce.experiment_readout,
    "commerce/weekly_revenue": commerce.weekly_revenue,
    "commerce/order_master": commerce.order_master,
    "commerce/order_extract": commerce.export_orders,
    "commerce/monthly_kpis": commerce.monthly_kpis,
    "commerce/seller_delivery": commerce.seller_delivery,
    "commerce/seller_scorecard": commerce.export_seller_scorecard,
    "cards/quality_report": cards.quality_report,
    "cards/distinct_payments": cards.distinct_payments,
    "cards/class_balance": cards.class_balance,
    "cards/amount_histogram": cards.amount_histogram,
    "cards/measure_summary": cards.describe_numeric_features,
    "churn/clean_subscribers": churn.clean_subscribers,
    "churn/encoded_subscribers": churn.encoded_subscribers,
    "churn/column_profile": churn.column_profile,
    "churn/measure_summary": churn.describe_measures,
    "churn/value_counts": churn.value_counts,
    "churn/churn_by_attribute": churn.churn_by_attribute,
    "churn/churn_by_tenure": churn.churn_by_tenure,
    "segmentation/clean_lines": segmentation.clean_lines,
    "segmentation/rfm_by_customer": segmentation.rfm_by_customer,
    "segmentation/scaled_rfm": segmentation.scaled_rfm,
    "plans/monthly_export": dashboard_export.run,
    "plans/churn_findings": churn_exploration.run,
    "plans/fraud_report_sizes": fraud_monitoring.run,
    "plans/commerce_report_sizes": commerce_reports.run,
}

# Reports that use joins, and the key columns that may contain duplicates in their input tables.
REPORTS_WITH_JOINS = [
    "fraud/chargeback_anomaly",
    "fraud/account_watchlist",
    "commerce/channel_scorecard",
    "commerce/cohort_counts",
    "commerce/repeat_buyers_by_channel",
    "commerce/variant_metrics",
    "commerce/experiment_readout",
    "commerce/monthly_kpis",
    "commerce/seller_delivery",
    "commerce/seller_scorecard",
]
DUPLICATE_KEY_COLUMNS = {
    "account_transactions": ["transaction_id", "account_id"],
    "chargebacks": ["transaction_id"],
    "fraud_alerts": ["transaction_id"],
    "user_sessions": ["session_id"],
    "shop_orders": ["customer_id"],
    "shop_customers": ["customer_unique_id"],
    "order_items": ["order_id", "seller_id"],
    "order_reviews": ["order_id"],
    "ab_test_assignments": ["user_id"],
}


@pytest.fixture(scope="module")
def skewed_source(spark, data_root, tmp_path_factory):
    """Copy the tables, setting each non-unique key to one hot value in about a third of rows."""
    source_dir = f"{data_root}/sf0.001"
    skewed_dir = tmp_path_factory.mktemp("skewed")
    order = (
        load_table(spark, source_dir, "shop_orders")
        .filter("order_status = 'delivered'")
        .first()
    )
    buyer_id = order["customer_id"]
    hot_keys = {
        "order_id": order["order_id"],
        "customer_id": buyer_id,
        "user_id": buyer_id,
        "session_id": "s",
    }
    for name, keys in DUPLICATE_KEY_COLUMNS.items():
        df = spark.read.parquet(f"{source_dir}/{name}.parquet")
        for key in keys:
            is_hot = pmod(F.hash(lit(key), *df.columns), lit(3)) == 0
            df = df.withColumn(
                key, when(is_hot, hot_keys.get(key, 1)).otherwise(col(key))
            )
        pq.write_table(df.toArrow(), skewed_dir / f"{name}.parquet")
    return str(skewed_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_JOINS)
def test_report_matches_reference_sql_with_skewed_join_keys(spark, skewed_source, name):
    statement = load_reference_sql(*name.split("/"))
    assert_matches_sql(REPORTS[name](spark, skewed_source), skewed_source, statement)


def test_cohort_count_matrix_matches_pivoted_counts(spark, source):
    rows = run_sql(source, load_reference_sql("commerce", "cohort_counts")).fetchall()
    counts = {(cohort, offset): customers for cohort, offset, customers in rows}
    cohorts, offsets = (sorted(set(axis)) for axis in zip(*counts, strict=True))
    matrix = commerce.cohort_count_matrix(spark, source)
    assert matrix.columns == ["cohort_month", *[f"m{offset}" for offset in offsets]]
    assert matrix.collect() == [
        (cohort, *[counts.get((cohort, offset)) for offset in offsets])
        for cohort in cohorts
    ]
