"""Delivery times, on-time rates and review scores per seller.

Before joining, order lines are aggregated per order and seller, and reviews per order. This avoids
many-to-many fan-out: the product of the line and review counts is used as a weight instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from tallyfold.commerce.orders import (
    DELIVERY_DATE,
    PURCHASE_TIME,
    filter_delivered,
    line_totals,
    on_time_flag,
)
from tallyfold.functions.dates import calendar_days_between
from tallyfold.functions.numbers import percent, ratio

MIN_ORDERS = 10


def seller_delivery(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Compute seller metrics weighted by (order line, review) pairs, lowest on-time rate first.

    The on-time percentage divides on-time pairs by distinct orders, so it can exceed 100;
    :func:`seller_scorecard` gives the true rate.
    """
    line_count = col("item_count")
    weight = line_count * coalesce("reviews", lit(1))
    on_time_count = F.sum(weight * col("on_time"))
    avg_days = ratio(F.sum(weight * col("delivery_days")), F.sum(weight))
    avg_score = ratio(
        F.sum(line_count * col("score_sum")), F.sum(line_count * col("scores"))
    )
    return (
        _seller_orders(orders, items, reviews)
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            F.round(avg_days, 1).alias("avg_delivery_days"),
            on_time_count.alias("on_time_deliveries"),
            F.round(percent(on_time_count, count("*")), 2).alias(
                "on_time_delivery_pct"
            ),
            F.round(avg_score, 2).alias("avg_review_score"),
        )
        .filter(col("total_orders") >= min_orders)
        .orderBy("on_time_delivery_pct", "seller_id")
    )


def seller_scorecard(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Compute metrics for each non-null seller ID, counting each order once per seller."""
    return (
        _seller_orders(orders, items.filter(col("seller_id").isNotNull()), reviews)
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("order_value").cast("double").alias("revenue"),
            avg("delivery_days").alias("avg_delivery_days"),
            percent(F.sum("on_time"), count("*")).alias("on_time_pct"),
            avg(ratio("score_sum", "scores")).alias("avg_review_score"),
        )
        .filter(col("total_orders") >= min_orders)
    )


def _seller_orders(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per seller and delivered order with a non-null delivery date."""
    deliveries = (
        filter_delivered(orders)
        .filter(col(DELIVERY_DATE).isNotNull())
        .select(
            "order_id",
            calendar_days_between(PURCHASE_TIME, DELIVERY_DATE).alias("delivery_days"),
            on_time_flag().alias("on_time"),
        )
    )
    review_totals = reviews.groupBy("order_id").agg(
        count("*").alias("reviews"),
        count("review_score").alias("scores"),
        F.sum("review_score").alias("score_sum"),
    )
    deliveries_with_reviews = deliveries.join(review_totals, "order_id", "left")
    return line_totals(items, "seller_id").join(deliveries_with_reviews, "order_id")
