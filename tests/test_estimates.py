"""Check that approximate results stay within their documented error bounds."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyfold.cards import queries as cards
from tallyfold.commerce import buyers, funnel
from tallyfold.commerce import queries as commerce
from tallyfold.commerce.orders import CHANNEL, PERSON_ID, PURCHASE_TIME
from tallyfold.fraud import queries as fraud
from tallyfold.functions.dates import DEFAULT_AS_OF
from tallyfold.operators import profiling, tiers
from tallyfold.sources.tables import load_table, create_local_table
from tallyfold.sqltext import load_reference_sql
from tests.support import collect_by_key, make_table, pairwise_auc, run_sql


def test_funnel_estimates(spark, large_source):
    exact = collect_by_key(commerce.funnel_by_channel(spark, large_source), CHANNEL)
    estimated = collect_by_key(
        commerce.approximate_funnel(spark, large_source), CHANNEL
    )
    assert estimated.keys() == exact.keys()
    for channel, row in exact.items():
        for stage in ("sessions", *funnel.STAGES):
            assert estimated[channel][stage] == pytest.approx(row[stage], rel=0.03)


def test_funnel_estimates_ignore_duplicates_and_row_order(spark, large_source):
    sessions = load_table(spark, large_source, "user_sessions")
    variants = [
        sessions,
        sessions.union(sessions).repartition(5),
        sessions.orderBy("session_id"),
    ]
    baseline, *results = [
        collect_by_key(
            funnel.approximate_funnel(df, DEFAULT_AS_OF).drop("logged_rows"), CHANNEL
        )
        for df in variants
    ]
    assert all(result == baseline for result in results)


def test_active_buyers_from_daily_sketches(spark, large_source, tmp_path):
    exact = run_sql(
        large_source, load_reference_sql("commerce", "exact_active_buyers")
    ).fetchall()
    estimates = commerce.active_buyers(spark, large_source, str(tmp_path))
    assert all("daily_buyer_sketches" in file for file in estimates.inputFiles())
    actual = collect_by_key(estimates, "period_type", "period_start")
    assert len(actual) == len(exact)
    for period_type, start, order_count, buyer_count in exact:
        assert actual[period_type, start][2:] == (
            order_count,
            pytest.approx(buyer_count, rel=0.03),
        )


def test_quartile_estimates(spark, large_source):
    payments = pd.read_parquet(f"{large_source}/card_payments.parquet")
    actual = cards.approximate_quartiles(spark, large_source).collect()
    assert len(actual) == 30
    for name, count, min_value, *quartiles, max_value in actual:
        values = payments[name].dropna()
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate).mean() <= quantile + 0.001
            assert (values <= estimate).mean() >= quantile - 0.001


def test_weekly_roc_auc(spark, source):
    alerts = pd.read_parquet(f"{source}/fraud_alerts.parquet")
    alerts["label"] = alerts["alert_outcome"].map({"CONFIRMED": 1, "FALSE_POSITIVE": 0})
    alerts = alerts.dropna(subset=["label", "fraud_score", "alert_date"])
    weeks = alerts.groupby(alerts["alert_date"].dt.to_period("W").dt.start_time.dt.date)
    actual = collect_by_key(fraud.weekly_alert_roc_auc(spark, source), "week_start")
    assert len(actual) == len(weeks)
    for week_start, week in weeks:
        has_both_classes = week["label"].nunique() == 2
        exact_auc = (
            pairwise_auc(week["label"], week["fraud_score"])
            if has_both_classes
            else None
        )
        counts = (week["label"].sum(), (1 - week["label"]).sum())
        assert actual[week_start][1:] == (*counts, pytest.approx(exact_auc, abs=0.005))


def test_review_queue_tiers(spark, large_source):
    queue = (
        fraud.alert_review_queue(spark, large_source).orderBy("fraud_score").toPandas()
    )
    alerts = load_table(spark, large_source, "fraud_alerts")
    assert len(queue) == alerts.where(col("fraud_score").isNotNull()).count()
    assert (np.diff(queue["tier_order"]) >= 0).all()
    assert (queue.groupby("fraud_score")["tier_order"].nunique() == 1).all()
    for tier in range(1, 5):
        lower_scores = queue["fraud_score"][queue["tier_order"] <= tier]
        assert len(lower_scores) / len(queue) >= tier / 5 - 0.001
        assert (lower_scores < lower_scores.max()).sum() / len(
            queue
        ) <= tier / 5 + 0.001


def test_funnel_counts_empty_session_id_and_reports_zero_for_unreached_stages(spark):
    rows = [
        {"session_id": ""},
        {"session_id": "", "viewed_product": 1},
        {"session_id": "a"},
    ] * 2
    sessions = make_table(spark, "user_sessions", rows, session_date="2024-05-01")
    actual = funnel.approximate_funnel(sessions, DEFAULT_AS_OF)
    assert actual.collect() == [(None, 6, 2, 1, 0, 0, 0, 0.0)]


def test_active_buyers_deduplicates_per_period_and_excludes_unknown_buyers(spark):
    order_dates = {1: "2024-04-30", 2: "2024-05-01", 3: "2024-06-03"}
    rows = [
        {"customer_id": account, PURCHASE_TIME: day}
        for account, day in order_dates.items()
    ]
    orders = make_table(spark, "shop_orders", rows, order_status="delivered")
    accounts = [{"customer_id": account, PERSON_ID: 7} for account in (1, 2)]
    sketches = buyers.daily_buyer_sketches(
        orders, make_table(spark, "shop_customers", accounts)
    )
    actual = collect_by_key(
        buyers.active_buyers(sketches), "period_type", "period_start"
    )
    assert actual["week", date(2024, 4, 29)][2:] == (2, 1)
    assert actual["month", date(2024, 6, 1)][2:] == (1, 0)
    assert actual["all", date(2024, 4, 30)][2:] == (3, 1)


def test_quartile_estimates_of_constant_and_all_null_columns(spark):
    df = create_local_table(spark, [(2.5, None)] * 3, "constant double, empty double")
    assert sorted(profiling.approximate_quartiles(df, df.columns).collect()) == [
        ("constant", 3, *[2.5] * 5),
        ("empty", 0, *[None] * 5),
    ]


def test_tied_scores_share_one_approximate_tier(spark):
    df = create_local_table(
        spark, [(0.1,)] * 70 + [(n / 100,) for n in range(20, 50)], "score double"
    )
    tier_counts = tiers.with_approximate_tiers(df).groupBy("risk_tier").count()
    assert dict(tier_counts.collect()) == {"Low": 70, "Mid-High": 10, "High": 20}
