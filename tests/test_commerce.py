"""Edge-case tests for the commerce reports, using handwritten input rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest

from tallyfold.commerce import buyers, cohorts, experiments, funnel, orders, sellers
from tallyfold.commerce.orders import (
    CHANNEL,
    DELIVERY_DATE,
    PERSON_ID,
    ESTIMATED_DELIVERY_DATE,
    PURCHASE_TIME,
)
from tallyfold.functions.dates import DEFAULT_AS_OF
from tests.support import collect_by_key, make_table

START = datetime(2024, 3, 1)


def shop_orders(spark, rows):
    rows_with_ids = [
        {"order_id": order_id, **row} for order_id, row in enumerate(rows, start=1)
    ]
    defaults = {"customer_id": 1, "order_status": "delivered", PURCHASE_TIME: START}
    return make_table(spark, "shop_orders", rows_with_ids, **defaults)


def order_items(spark, rows):
    return make_table(spark, "order_items", rows, order_id=1, price=10, freight_value=1)


def make_customers(spark, rows=({},)):
    return make_table(spark, "shop_customers", rows, **{"customer_id": 1, PERSON_ID: 1})


def make_assignments(spark, rows):
    defaults = {
        "user_id": 1,
        "test_name": "test",
        "test_variant": "A",
        "assigned_at": START,
    }
    return make_table(spark, "ab_test_assignments", rows, **defaults)


def make_sessions(spark, rows):
    return make_table(
        spark, "user_sessions", rows, session_id="a", session_date="2024-02-29"
    )


def test_funnel_stages_are_counted_independently(spark):
    rows = [
        {"viewed_product": 1},
        {"order_placed": 1},
        {"session_id": "b", "order_placed": 1},
    ]
    actual = funnel.funnel_by_channel(make_sessions(spark, rows), DEFAULT_AS_OF).first()
    assert actual == (None, 2, 1, 50.0, 0, 0.0, 0, None, 2, 100.0, -2)


def test_cart_abandonment_ignores_null_flags_and_values(spark):
    abandoned = {"added_to_cart": 1, "order_placed": 0}
    rows = [
        {CHANNEL: "unpriced", **abandoned},
        {CHANNEL: "mixed", **abandoned, "cart_value": 0.30},
        {CHANNEL: "mixed", "added_to_cart": 1, "checkout_started": 0, "cart_value": 7},
    ]
    actual = collect_by_key(
        funnel.cart_abandonment(make_sessions(spark, rows), DEFAULT_AS_OF), CHANNEL
    )
    assert actual["unpriced"][1:] == (None, 1, None, 0.0, 0.0, None)
    assert actual["mixed"][1:] == (0.3, 1, 0.3, 7.0, 0.0, 0.05)


def test_order_master_keeps_orders_with_missing_customer_items_or_dates(spark):
    orders_df = shop_orders(
        spark,
        [{DELIVERY_DATE: START, ESTIMATED_DELIVERY_DATE: START}, {"customer_id": 9}],
    )
    items_df = order_items(spark, [{}, {"price": None}])
    actual = collect_by_key(
        orders.order_master(orders_df, make_customers(spark), items_df), "order_id"
    )
    assert actual[1][-5:] == (10, 2, 2, 12, 1)
    assert actual[2][5:] == (*[None] * 8, 0)


@pytest.mark.parametrize(("distinct_orders", "repeaters"), [(False, 1), (True, 0)])
def test_multi_item_order_counts_as_repeat_unless_deduplicated(
    spark, distinct_orders, repeaters
):
    tables = (
        shop_orders(spark, [{}]),
        make_customers(spark),
        order_items(spark, [{}, {"price": None}]),
    )
    actual = buyers.repeat_rate_by_channel(
        *tables, distinct_orders=distinct_orders
    ).first()
    assert (actual["repeat_customers"], actual["avg_customer_ltv"]) == (repeaters, 11.0)


@pytest.mark.parametrize(
    ("extra", "early"), [(timedelta(0), 1), (timedelta(microseconds=1), 0)]
)
def test_30_day_repeat_window_is_inclusive_and_spans_accounts(spark, extra, early):
    second_order = {PURCHASE_TIME: START + timedelta(days=30) + extra}
    orders_df = shop_orders(
        spark, [second_order, {"customer_id": 2}, {PURCHASE_TIME: "2024-05-30"}]
    )
    customers_df = make_customers(spark, [{CHANNEL: "later"}, {"customer_id": 2}])
    assert buyers.repeat_buyers_by_channel(orders_df, customers_df).first()[:4] == (
        None,
        1,
        1,
        early,
    )


def test_cohort_retention_reports_keep_empty_cells(spark):
    order_rows = [
        {PURCHASE_TIME: "2024-01-31 23:59"},
        {PURCHASE_TIME: "2024-03-01", "customer_id": 2},
        {PURCHASE_TIME: "2024-02-10", "customer_id": 3},
        {PURCHASE_TIME: "2023-01-01", "customer_id": 4},
    ]
    customer_rows = [{}, {"customer_id": 2}, {"customer_id": 3, PERSON_ID: 3}]
    activity_df = cohorts.months_by_person(
        shop_orders(spark, order_rows), make_customers(spark, customer_rows)
    )
    cells = cohorts.cohort_cells(activity_df)
    assert cohorts.retention_matrix(cells).collect() == [
        ("2024-01", 1, [0, 2], [1, 1], [1.0, 1.0]),
        ("2024-02", 1, [0, 2], [1, None], [1.0, None]),
    ]
    assert cohorts.retention_grid(cells).collect()[-1] == ("2024-02", 2, None)
    heatmap = cohorts.retention_heatmap(cells, cohorts=1, months=3)
    assert heatmap.collect() == [("2024-01", 1.0, None, 1.0)]


def test_item_review_join_fans_out_in_seller_delivery_but_not_scorecard(spark):
    orders_df = shop_orders(
        spark, [{DELIVERY_DATE: "2024-03-04", ESTIMATED_DELIVERY_DATE: "2024-03-04"}]
    )
    review_rows = [{"review_score": score} for score in (5, 2, None)]
    reviews_df = make_table(spark, "order_reviews", review_rows, order_id=1)
    tables = orders_df, order_items(spark, [{"seller_id": 7}] * 2), reviews_df
    assert sellers.seller_delivery(*tables, min_orders=1).first() == (
        7,
        1,
        3.0,
        6,
        600.0,
        3.5,
    )
    assert sellers.seller_scorecard(*tables, min_orders=1).first() == (
        7,
        1,
        22.0,
        3.0,
        100.0,
        3.5,
    )
    assert sellers.seller_delivery(*tables).isEmpty()


def test_attribution_window_bounds_are_inclusive(spark):
    epsilon = timedelta(microseconds=1)
    window = timedelta(days=14)
    times = [START - epsilon, START, START + window, START + window + epsilon]
    actual = experiments.variant_metrics(
        make_assignments(spark, [{}, {"test_variant": None, "assigned_at": None}]),
        shop_orders(spark, [{PURCHASE_TIME: time} for time in times]),
        order_items(spark, [{"order_id": 2}]),
        "test",
    )
    assert actual.collect() == [
        ("A", 1, 2, 200.0, 11.0, 11.0, 0.0),
        (None, 1, 0, 0.0, None, None, -100.0),
    ]


def test_attribution_with_skewed_users_matches_brute_force(spark, many_partitions):
    rng = Random(4)

    def generate_event():
        return rng.choice([1, 1, 2, 3]), START + timedelta(days=rng.randrange(900))

    assignments = [(*generate_event(), rng.choice("AB")) for _ in range(150)]
    purchases = [generate_event() for _ in range(400)]
    actual = experiments.variant_metrics(
        make_assignments(
            spark,
            [
                {"user_id": u, "assigned_at": t, "test_variant": v}
                for u, t, v in assignments
            ],
        ),
        shop_orders(
            spark,
            [{"customer_id": user, PURCHASE_TIME: time} for user, time in purchases],
        ),
        order_items(spark, [{"order_id": i, "price": i} for i in range(1, 401)]),
        "test",
    )
    for row in actual.collect():
        matched_ids = [
            order_id
            for user, assigned_at, variant in assignments
            for order_id, (buyer, time) in enumerate(purchases, start=1)
            if (user, variant) == (buyer, row["test_variant"])
            and 0 <= (time - assigned_at).days <= 14
        ]
        assert row["conversions"] == len(set(matched_ids))
        assert row["total_revenue"] == sum(matched_ids) + len(matched_ids)


@pytest.mark.parametrize(
    ("variants", "order_count", "figures"),
    [
        ("AB", 0, (0.0, 0.0, 0.0, 0.0, None)),
        ("AB", 2, (200.0, 200.0, 0.0, 2.0, None)),
        ("A", 1, (100.0, None, None, None, None)),
        ("", 1, (None,) * 5),
    ],
)
def test_z_test_without_variance_is_not_significant(
    spark, variants, order_count, figures
):
    assignments_df = make_assignments(
        spark, [{"test_variant": variant} for variant in variants]
    )
    actual = experiments.z_test(
        assignments_df, shop_orders(spark, [{}] * order_count), "test"
    )
    assert actual.collect() == [(*figures, experiments.NOT_SIGNIFICANT)]


@pytest.mark.parametrize(("control_users", "significant"), [(55, True), (56, False)])
def test_lift_is_significant_only_without_sample_ratio_mismatch(
    spark, control_users, significant
):
    users = [
        {"user_id": user, "test_variant": "AB"[user >= control_users]}
        for user in range(100)
    ]
    orders_df = shop_orders(spark, [{"customer_id": user} for user in range(80, 100)])
    actual = collect_by_key(
        experiments.readout(make_assignments(spark, users), orders_df), "test_variant"
    )
    assert actual["A"]["z_score"] is None
    assert actual["B"]["z_score"] > 5
    assert actual["B"]["significant"] == actual["B"]["split_ok"] == significant
