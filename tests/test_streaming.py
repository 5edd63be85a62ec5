"""Tests for streaming job correctness with late-arriving data, restarts and replayed batches."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pytest

from tallyfold.cards import models
from tallyfold.commerce.experiments import SPLIT_MISMATCH, SPLIT_OK
from tallyfold.commerce.orders import PERSON_ID, PURCHASE_TIME
from tallyfold.fraud import drift
from tallyfold.fraud.alerts import SLA_TARGET_HOURS
from tallyfold.functions.dates import DEFAULT_AS_OF
from tallyfold.sources import incremental
from tallyfold.sources.schemas import CARD_COMPONENTS
from tallyfold.sources.tables import stream_table
from tallyfold.streaming import cases, customers, experiments, fraud
from tests.support import assert_same_rows, make_table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a streaming job batch by batch and collects its result.

    After each batch, the job stops and its last checkpoint commit is deleted to simulate a crash
    just after writing its tables. A new instance then resumes from the checkpoint. Tables are
    compacted after only two batches, so that a third batch looks up keys in compacted files.
    """
    monkeypatch.setattr(incremental, "MERGED_AT_ONCE", 2)

    def run_batches(job_cls, batches_by_table, *job_args):
        def resume_job():
            job = job_cls(spark, f"{tmp_path}/job")
            streams = [
                stream_table(spark, str(tmp_path), name) for name in batches_by_table
            ]
            job.start(*streams, *job_args).awaitTermination()
            return job

        for batch in zip(*batches_by_table.values(), strict=True):
            for name, rows in zip(batches_by_table, batch, strict=True):
                batch_df = make_table(spark, name, rows).coalesce(1)
                batch_df.write.parquet(f"{tmp_path}/{name}", mode="append")
            commits_dir = Path(resume_job().path("checkpoint")) / "commits"
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
        return resume_job().read().collect()

    return run_batches


def test_late_transactions_update_earlier_daily_kpis(run):
    day1_txn, day2_txn = ({"transaction_time": f"2024-05-0{day}"} for day in (1, 2))
    batches = [
        [day1_txn, day2_txn],
        [{}],
        [{**day1_txn, "is_fraud": 1, "is_recovered": 1}],
    ]
    assert_same_rows(
        run(fraud.DailyKpis, {"account_transactions": batches}),
        [
            (date(2024, 5, 1), 2, 1, 50.0, 100.0, None),
            (date(2024, 5, 2), 1, 0, 0.0, None, None),
        ],
    )


def test_drift_matches_backfill_regardless_of_arrival_order(spark, run):
    rng = Random(6)
    rows = [
        {
            "account_id": rng.choice([1, 1, None, rng.randrange(40)]),
            "transaction_time": datetime(2024, 1, 1)
            + timedelta(days=rng.randrange(90)),
            "is_fraud": rng.choice([0, 1, None]),
        }
        for _ in range(300)
    ]
    history_df = drift.drift_history(make_table(spark, "account_transactions", rows))
    latest_by_account = {
        row["account_id"]: row for row in history_df.orderBy("week_start").collect()
    }
    del latest_by_account[None]
    actual = run(
        fraud.ThresholdDrift, {"account_transactions": [rows[i::3] for i in range(3)]}
    )
    assert_same_rows(actual, list(latest_by_account.values()))


def test_each_sla_breach_is_emitted_once(run):
    case = {
        "case_id": 5,
        "priority_tier": "P1",
        "opened_at": datetime(2024, 5, 30, 19, 59),
    }
    batches = [
        [
            {"alert_id": 1, **case},
            {"alert_id": 2, **case, "resolved_at": "2024-05-30 23:59"},
        ],
        [
            {"alert_id": 3, **case, "priority_tier": "P4"},
            {"alert_id": 4, **case, "case_id": None},
        ],
    ]
    actual = run(fraud.SlaBreaches, {"fraud_alerts": batches}, DEFAULT_AS_OF)
    assert actual == [(1, *case.values(), 4, 5, True)]


def test_sla_breach_job_with_trigger_interval_rejects_fixed_as_of_time(spark, tmp_path):
    job = fraud.SlaBreaches(spark, str(tmp_path), interval="1 minute")
    with pytest.raises(ValueError, match="fixed as-of time"):
        job.start(make_table(spark, "fraud_alerts", []), None)


def test_backlog_matches_daily_counts_regardless_of_event_order(run):
    rng, events, ages_by_day_tier = Random(8), [], defaultdict(list)
    for alert_id in range(120):
        opened_at = datetime(2024, 5, 20) + timedelta(minutes=30 * rng.randrange(600))
        resolved_at = rng.choice(
            [None, *[opened_at + timedelta(hours=rng.randrange(-30, 120))] * 9]
        )
        tier, opened_at = rng.choice(["P1", "P2", "P3", "p1", None]), (
            opened_at if alert_id % 10 else None
        )
        for event_type, time, event_tier in (
            (cases.OPENED, opened_at, tier),
            (cases.RESOLVED, resolved_at, None),
        ):
            event = {
                "alert_id": alert_id,
                "event_type": event_type,
                "event_time": time,
                "priority_tier": event_tier,
            }
            events += [event] * rng.randint(1, 2)
        for day in (date(2024, 5, day_of_month) for day_of_month in range(1, 31)):
            is_open = (
                opened_at
                and opened_at.date() <= day
                and not (resolved_at and resolved_at.date() <= day)
            )
            if is_open and tier in SLA_TARGET_HOURS:
                ages_by_day_tier[day, tier].append(
                    24 * (day.day - opened_at.day + 1) - opened_at.hour
                )
    rng.shuffle(events)
    expected = [
        (
            day,
            tier,
            len(ages),
            sum(age > SLA_TARGET_HOURS[tier] for age in ages),
            sum(ages) / len(ages),
        )
        for (day, tier), ages in ages_by_day_tier.items()
    ]
    batches_by_table = {"case_events": [events[i::3] for i in range(3)]}
    assert_same_rows(run(cases.CaseBacklog, batches_by_table, DEFAULT_AS_OF), expected)


def test_chargebacks_join_transactions_regardless_of_arrival_order(run):
    def make_transaction(transaction_id, account_id):
        return {
            "transaction_id": transaction_id,
            "account_id": account_id,
            "is_recovered": 1,
        }

    def make_chargeback(chargeback_id, transaction_id, amount, is_recovered=None):
        ids = {"chargeback_id": chargeback_id, "transaction_id": transaction_id}
        return {**ids, "chargeback_amount": amount, "is_recovered": is_recovered}

    batches_by_table = {
        "account_transactions": [
            [make_transaction(1, 10), make_transaction(1, 10), make_transaction(3, 30)],
            [
                make_transaction(1, 10),
                make_transaction(2, 10),
                make_transaction(2, None),
            ],
            [make_transaction(2, 20), make_transaction(4, 10)],
        ],
        "chargebacks": [
            [
                make_chargeback(1, 2, 5, is_recovered=1),
                make_chargeback(2, 99, 1),
                make_chargeback(3, None, 1),
            ],
            [],
            [make_chargeback(4, 1, None), make_chargeback(5, 2, 7)],
        ],
    }
    assert_same_rows(
        run(fraud.ChargebackRates, batches_by_table),
        [(10, 3, 3, 100.0, 12.0, 5.0), (20, 1, 2, 200.0, 12.0, 5.0)],
    )


def test_duplicate_payments_are_scored_once(spark, run, tmp_path):
    def make_payment(payment_id, **overrides):
        components = dict.fromkeys(CARD_COMPONENTS, float(payment_id % 2))
        row = {
            "payment_id": payment_id,
            "time_s": 0,
            "amount": 1.0,
            "class_label": payment_id % 2,
        }
        return {**row, **components, **overrides}

    train_df = make_table(
        spark, "card_payments", [make_payment(payment_id) for payment_id in range(40)]
    )
    models.fit_scoring_forest(train_df).save(f"{tmp_path}/forest")
    unlabelled = make_payment(101, class_label=None)
    batches = [
        [unlabelled, unlabelled, make_payment(103, amount=None)],
        [unlabelled, make_payment(102)],
    ]
    assert_same_rows(
        run(fraud.CardScoring, {"card_payments": batches}, f"{tmp_path}/forest"),
        [(101, 0, 1.0, None, 1.0, True), (102, 0, 1.0, 0, 0.0, False)],
    )


def test_repeated_session_adds_only_new_funnel_stages(run):
    view_session = {
        "session_id": "a",
        "session_date": "2024-05-01",
        "viewed_product": 1,
    }
    batches = [
        [view_session, {"session_id": "b"}],
        [{**view_session, "order_placed": 1}, {**view_session, "session_id": ""}],
    ]
    actual = run(customers.DailyFunnel, {"user_sessions": batches})
    assert actual == [(date(2024, 5, 1), None, 2, 2, 0, 0, 1, 50.0)]


def test_sample_ratio_monitor_counts_distinct_users_per_variant(run):
    def make_assignment(test_name, variant, user_id):
        return {"test_name": test_name, "test_variant": variant, "user_id": user_id}

    batches = [
        [
            make_assignment("x", "A", 1),
            make_assignment("x", "b", 2),
            make_assignment("y", "C", 1),
        ],
        [
            make_assignment("x", "A", 1),
            *[make_assignment("x", "B", user_id) for user_id in (1, 2, 3)],
        ],
    ]
    assert_same_rows(
        run(experiments.SampleRatioMonitor, {"ab_test_assignments": batches}),
        [
            ("x", "A", 1, 25.0, 50.0, SPLIT_MISMATCH),
            ("x", "B", 3, 75.0, 50.0, SPLIT_MISMATCH),
            ("y", "C", 1, 100.0, 100.0, SPLIT_OK),
        ],
    )


def test_conversion_attribution_matches_brute_force_join(run):
    rng = Random(7)

    def sample_user_and_time():
        offset = timedelta(days=rng.randrange(200), microseconds=rng.randrange(2))
        return rng.randrange(4), datetime(1969, 10, 1) + offset

    assignment_events = [
        (*sample_user_and_time(), rng.choice(["A", "B", None])) for _ in range(60)
    ]
    order_events = [(*sample_user_and_time(), order_id) for order_id in range(300)]
    assignments = [
        {
            "user_id": user_id,
            "assigned_at": assigned_at,
            "test_variant": variant,
            "test_name": "x",
        }
        for user_id, assigned_at, variant in assignment_events + assignment_events[:10]
    ]
    orders = [
        {
            "customer_id": user_id,
            PURCHASE_TIME: ordered_at,
            "order_id": order_id,
            "order_status": "delivered",
        }
        for user_id, ordered_at, order_id in order_events
    ]
    expected = {
        ("x", variant, order_id, user_id, ordered_at)
        for user_id, assigned_at, variant in assignment_events
        for customer_id, ordered_at, order_id in order_events
        if variant
        and customer_id == user_id
        and assigned_at <= ordered_at <= assigned_at + timedelta(days=14)
    }
    batches_by_table = {
        "ab_test_assignments": [assignments[:25], assignments[25:50], assignments[50:]],
        "shop_orders": [orders[i::3] for i in range(3)],
    }
    assert_same_rows(
        run(experiments.ConversionAttribution, batches_by_table), list(expected)
    )


def test_invoice_split_across_batches_is_counted_once(run):
    def make_line(customer_id, invoice, invoice_date):
        defaults = {"description": "", "quantity": 1, "price": 2.5}
        return {
            "customer_id": customer_id,
            "invoice": invoice,
            "invoice_date": invoice_date,
            **defaults,
        }

    batches = [
        [make_line(1, "1", "2024-01-05"), make_line(2, "2", "2024-01-02")],
        [
            make_line(1, "1", "2024-01-05"),
            make_line(1, "0", "2024-01-01"),
            make_line(2, "C3", "2024-02-01"),
        ],
    ]
    assert_same_rows(
        run(customers.CustomerPurchases, {"retail_lines": batches}),
        [(1, datetime(2024, 1, 5), 1, 2, 7.5), (2, datetime(2024, 1, 2), 4, 1, 2.5)],
    )


def test_late_first_order_reassigns_cohort_and_removes_stale_counts(spark, run):
    def make_order(customer_id, order_date):
        return {
            "customer_id": customer_id,
            PURCHASE_TIME: order_date,
            "order_status": "delivered",
        }

    customer_rows = [
        {"customer_id": 1, PERSON_ID: 7},
        {"customer_id": 2, PERSON_ID: 7},
        {"customer_id": 3},
    ]
    batches = [
        [
            make_order(1, "2024-03-01"),
            make_order(1, "2024-04-01"),
            make_order(3, "2024-04-01"),
        ],
        [make_order(2, "2024-03-09")],
        [make_order(2, "2024-01-31")],
    ]
    customers_df = make_table(spark, "shop_customers", customer_rows)
    actual = run(customers.CohortCounts, {"shop_orders": batches}, customers_df)
    assert sorted(actual) == [("2024-01", 0, 1), ("2024-01", 2, 1), ("2024-01", 3, 1)]


def test_running_job_updates_table_as_files_arrive(spark, tmp_path):
    def append_transaction(day):
        batch_df = make_table(
            spark, "account_transactions", [{"transaction_time": day}]
        )
        batch_df.write.parquet(f"{tmp_path}/account_transactions", mode="append")

    append_transaction("2024-05-01")
    job = fraud.DailyKpis(spark, f"{tmp_path}/job", interval="100 milliseconds")
    query = job.start(stream_table(spark, str(tmp_path), "account_transactions"))
    try:
        query.processAllAvailable()
        assert job.read().count() == 1
        append_transaction("2024-04-01")
        query.processAllAvailable()
        assert job.read().count() == 2
    finally:
        query.stop()
