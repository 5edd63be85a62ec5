"""Verify the physical plan properties that the reports rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tallyfold.commerce import experiments, orders
from tallyfold.commerce import queries as commerce
from tallyfold.fraud import queries as fraud
from tallyfold.operators.joins import join_totals
from tallyfold.session import materialize, temporary_settings
from tallyfold.sources.incremental import IndexedAppendTable
from tallyfold.sources.tables import load_tables
from tallyfold.streaming.job import append_and_load_history

# Lower the thresholds so Spark plans a few thousand rows as it would billions on a cluster.
SCALED_DOWN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan(spark, medium_source, capsys):
    """Return a function that captures a report's formatted plan with auto-broadcast disabled."""

    def explain(report):
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            report(spark, medium_source).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (fraud.daily_kpis, "transaction_time"),
        (fraud.threshold_drift, "transaction_time"),
        (fraud.false_positive_mix, "alert_date"),
        (fraud.sla_compliance, "opened_at"),
        (commerce.funnel_by_channel, "session_date"),
        (commerce.approximate_funnel, "session_date"),
        (commerce.cart_abandonment, "session_date"),
        (commerce.weekly_revenue, "order_purchase_timestamp"),
    ],
)
def test_lookback_filter_is_pushed_down_to_scan(plan, report, column):
    assert f"GreaterThanOrEqual({column}," in plan(report)


@pytest.mark.parametrize(
    "report",
    [
        commerce.order_master,
        commerce.channel_scorecard,
        commerce.cohort_retention_grid,
        commerce.repeat_rate_by_channel,
        commerce.experiment_readout,
        commerce.z_test,
        commerce.seller_delivery,
        commerce.funnel_by_channel,
        fraud.alert_threshold_sweep,
        fraud.alert_roc_auc,
    ],
)
def test_plan_has_no_cross_join_broadcast_expand_or_python_udf(plan, report):
    assert not re.search("Cartesian|NestedLoop|Broadcast|Expand|Python", plan(report))


def test_review_comment_column_is_pruned(plan):
    assert "review_comment_message" not in plan(commerce.seller_delivery)


def test_first_orders_window_limit_is_applied_before_each_shuffle(plan):
    assert (
        plan(commerce.repeat_buyers_by_channel).count("row_number(), 2, Partial") == 2
    )


@pytest.mark.parametrize(
    "report", [fraud.alert_best_threshold, commerce.cohort_retention_long]
)
def test_source_table_is_scanned_once(plan, report):
    assert plan(report).count("ReadSchema") == 1


def test_hot_customer_key_triggers_aqe_skew_join(spark, large_source, capsys):
    table_names = ("ab_test_assignments", *commerce.ORDER_TABLES)
    assignments_df, orders_df, customers_df, items_df = load_tables(
        spark, large_source, *table_names
    )
    skewed_key = when(F.hash("order_id") > 0, 1).otherwise(col("customer_id"))
    orders_df = materialize(
        orders_df.withColumn("customer_id", skewed_key).repartition(4)
    )
    with temporary_settings(spark, SCALED_DOWN_CONFIG):
        for joined_df in (
            orders.order_master(orders_df, customers_df, items_df),
            experiments.readout(assignments_df, orders_df),
            join_totals(
                orders_df, customers_df.groupBy("customer_id").count(), "customer_id"
            ),
        ):
            joined_df.collect()
            joined_df.explain()
            assert "skew=true" in capsys.readouterr().out


def test_hot_key_in_stream_history_triggers_aqe_skew_join(spark, tmp_path, capsys):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000).select(skewed_key, xxhash64("id").alias("value"))
    history_table = IndexedAppendTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"]
    )
    history_table.write(df, 0)
    with temporary_settings(spark, SCALED_DOWN_CONFIG):
        history_df = append_and_load_history(history_table, df.limit(50), 1)
        assert len(history_df.collect()) == 50 + 30_025
        history_df.explain()
    assert "skew=true" in capsys.readouterr().out
