"""Edge case tests for the fraud reports, using handwritten rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyfold.fraud import accounts, alerts, daily, drift
from tallyfold.functions.dates import DEFAULT_AS_OF
from tests.support import assert_same_rows, collect_by_key, make_table


def make_transactions(spark, rows):
    defaults = {
        "transaction_id": 1,
        "account_id": 1,
        "transaction_time": "2024-05-28 12:00",
    }
    return make_table(
        spark, "account_transactions", rows, **defaults, loaded_at="2024-05-29"
    )


def make_week_rows(day, fraud_count, row_count, account=1):
    return [
        {
            "account_id": account,
            "transaction_time": day,
            "is_fraud": int(index < fraud_count),
        }
        for index in range(row_count)
    ]


def test_daily_kpis_use_calendar_days_and_return_null_rates_without_fraud(spark):
    case = {
        "is_fraud": 1,
        "flagged_time": "2024-05-01 23:50",
        "resolved_time": "2024-05-02 00:10",
    }
    rows = [
        {"transaction_time": "2024-04-30 23:59:59"},
        {"transaction_time": None},
        {"transaction_time": "2024-05-01", **case},
        {"transaction_time": "2024-05-01", "is_fraud": 1, "is_recovered": 1},
        {"transaction_time": "2024-06-03", "is_recovered": 1},
    ]
    later, earlier = daily.daily_kpis(
        make_transactions(spark, rows), DEFAULT_AS_OF
    ).collect()
    assert earlier[1:] == (2, 2, 100.0, 50.0, 1.0)
    assert later[1:] == (1, 0, 0.0, None, None)


def test_incremental_refresh_matches_full_recompute(spark, tmp_path):
    transactions = make_transactions(
        spark,
        [
            {"transaction_time": "2024-05-01", "loaded_at": "2024-05-02"},
            {"transaction_time": "2024-05-02", "loaded_at": "2024-05-02"},
            {
                "transaction_time": "2024-05-01",
                "loaded_at": "2024-05-20",
                "is_fraud": 1,
            },
            {"transaction_time": "2024-05-20", "loaded_at": "2024-05-20"},
            {"transaction_time": None, "loaded_at": "2024-05-21"},
        ],
    )
    assert daily.DailyKpiTable(spark, str(tmp_path)).refresh(
        transactions.filter(F.day("loaded_at") == 2)
    )
    restarted = daily.DailyKpiTable(spark, str(tmp_path))
    assert [restarted.refresh(transactions), restarted.refresh(transactions)] == [
        True,
        False,
    ]
    stored = restarted.read().orderBy("report_date").collect()
    assert [row["refreshed"] for row in stored] == [True, False, True]
    assert_same_rows(
        [row[:-1] for row in stored],
        daily.daily_kpis(transactions, DEFAULT_AS_OF).collect(),
    )


def test_drift_skips_inactive_weeks_and_is_normal_without_history(spark):
    rows = [
        *make_week_rows("2024-04-25 23:59", 1, 1),
        *make_week_rows("2024-04-26", 1, 4),
        *make_week_rows("2024-05-27", 1, 2),
        *make_week_rows("2024-06-03", 1, 1),
        *make_week_rows("2024-05-27", 1, 1, account=None),
        *make_week_rows("2024-05-20", 1, 1, account=3),
    ]
    actual = collect_by_key(
        drift.threshold_drift(make_transactions(spark, rows), DEFAULT_AS_OF),
        "account_id",
    )
    assert actual.keys() == {1, None}
    assert actual[1][2:] == (50.0, 25.0, 25.0, "ALERT - Threshold Drift")
    assert actual[None][2:] == (100.0, None, None, "Normal")


@pytest.mark.parametrize(
    ("frauds", "status"), [(22, "Normal"), (23, "WATCH"), (29, "WATCH")]
)
def test_drift_thresholds_are_exclusive(spark, frauds, status):
    rows = make_week_rows("2024-05-20", 14, 1000) + make_week_rows(
        "2024-05-27", frauds, 1000
    )
    assert (
        drift.threshold_drift(make_transactions(spark, rows), DEFAULT_AS_OF).first()[-1]
        == status
    )


def test_reports_respect_as_of_time(spark):
    transactions = make_transactions(spark, make_week_rows("2023-01-04", 0, 1))
    assert drift.threshold_drift(transactions, DEFAULT_AS_OF).isEmpty()
    assert drift.threshold_drift(transactions, datetime(2023, 1, 8, 23)).count() == 1


def test_unknown_priority_neither_meets_nor_breaches_sla(spark):
    cases = make_table(
        spark,
        "fraud_alerts",
        [{"priority_tier": "P1"}, {"priority_tier": "P4"}, {"case_id": None}],
        case_id=1,
        opened_at="2024-05-10 09:00",
        resolved_at="2024-05-10 13:59",
    )
    assert alerts.sla_compliance(cases, DEFAULT_AS_OF).collect() == [
        ("P1", 1, 1, 0, 100.0, 4.0, 4),
        ("P4", 1, 0, 0, 0.0, 4.0, None),
    ]


def test_amount_buckets_include_lower_bound(spark):
    amounts = [{"amount": amount} for amount in (-1, 49.99, 50, 200, 1000, None)]
    false_positives = make_table(
        spark,
        "fraud_alerts",
        amounts,
        alert_outcome="FALSE_POSITIVE",
        alert_date="2024-04-30",
    )
    mix = alerts.false_positive_mix(false_positives, DEFAULT_AS_OF)
    counts = dict(mix.select("amount_bucket", "false_positive_count").collect())
    assert counts == {"Under $50": 2, "$50-$200": 1, "$200-$1K": 1, "Over $1K": 2}


@pytest.fixture
def disputed(spark):
    """Account 1 has one transaction with two chargebacks; account 2 has no chargebacks."""
    rows = [{"amount": 10}, {"transaction_id": 2, "account_id": 2}]
    chargeback_rows = [{"chargeback_id": 1, "is_recovered": 1}, {"chargeback_id": 2}]
    chargebacks = make_table(
        spark, "chargebacks", chargeback_rows, transaction_id=1, chargeback_amount=5
    )
    return make_transactions(spark, rows), chargebacks


def test_transaction_is_counted_once_per_chargeback(disputed):
    actual = accounts.chargeback_anomaly(*disputed, DEFAULT_AS_OF).collect()
    assert actual == [(1, 2, 20.0, 2, 100.0, 50.0, "MODERATE")]


def test_watchlist_ignores_duplicate_transactions(spark, disputed):
    transactions, chargebacks = disputed
    fraud_alerts = make_table(
        spark, "fraud_alerts", [{"alert_id": 1, "transaction_id": 1, "case_id": 1}]
    )
    actual = accounts.account_watchlist(
        transactions.union(transactions), chargebacks, fraud_alerts, DEFAULT_AS_OF
    )
    assert actual.collect() == [(1, 1, 0, 1, 100.0, 1, 0, 1, "MODERATE")]
