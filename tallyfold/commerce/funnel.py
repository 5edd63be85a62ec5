"""Session-to-order funnel conversion and drop-off per acquisition channel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    when,
)

from tallyfold.commerce.orders import (
    CHANNEL,
    PURCHASE_TIME,
    filter_delivered,
    line_totals,
    cast_decimals_to_double,
)
from tallyfold.functions.columns import flag
from tallyfold.functions.dates import lookback_start
from tallyfold.functions.numbers import divide_money, percent, total
from tallyfold.operators.reshape import union_by_name
from tallyfold.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    limit_partial_sketches,
)

# Maps each funnel stage's count column to the flag column set when a session reaches that stage.
STAGES = {
    "product_views": "viewed_product",
    "cart_adds": "added_to_cart",
    "checkouts": "checkout_started",
    "orders": "order_placed",
}

# The share of abandoned revenue that a win-back campaign is expected to recover.
WINBACK_SHARE = Decimal("0.15")


def stage_counts(sessions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count distinct sessions per group, in total and independently for each stage.

    Pre-aggregating to one row per session avoids the five-fold row expansion that five
    distinct counts would cause, and combines the rows of a hot session ID before the shuffle.
    """
    stage_flags = [
        F.max(flag(col(column) == 1)).alias(stage) for stage, column in STAGES.items()
    ]
    return (
        sessions.groupBy(*group_cols, "session_id")
        .agg(*stage_flags)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("sessions"),
            *[F.sum(stage).alias(stage) for stage in STAGES],
        )
    )


def stage_rate(stage_col: str, base_col: str) -> Column:
    """Return ``stage_col`` as a percentage of ``base_col``, rounded to two decimal places."""
    return F.round(percent(stage_col, base_col), 2)


def funnel_by_channel(
    sessions: DataFrame, as_of: datetime, months: int = 3
) -> DataFrame:
    """Compute sessions and conversion rates at each stage, best-converting channel first."""
    return (
        stage_counts(_filter_recent_sessions(sessions, as_of, months), [CHANNEL])
        .select(
            CHANNEL,
            "sessions",
            "product_views",
            stage_rate("product_views", "sessions").alias("view_rate_pct"),
            "cart_adds",
            stage_rate("cart_adds", "product_views").alias("cart_rate_pct"),
            "checkouts",
            stage_rate("checkouts", "cart_adds").alias("checkout_rate_pct"),
            "orders",
            stage_rate("orders", "sessions").alias("overall_cvr_pct"),
            (col("cart_adds") - col("orders")).alias("cart_abandonment_count"),
        )
        .orderBy(desc("overall_cvr_pct"), CHANNEL)
    )


def approximate_funnel(
    sessions: DataFrame, as_of: datetime, months: int = 3
) -> DataFrame:
    """Estimate funnel counts to within about 1%, shuffling sketches instead of session IDs."""
    ids = {"sessions": col("session_id")} | {
        stage: when(col(column) == 1, col("session_id"))
        for stage, column in STAGES.items()
    }
    estimates = [
        distinct_estimate(distinct_sketch(id_)).alias(name) for name, id_ in ids.items()
    ]
    return (
        limit_partial_sketches(_filter_recent_sessions(sessions, as_of, months))
        .groupBy(CHANNEL)
        .agg(count("*").alias("logged_rows"), *estimates)
        .withColumn("overall_cvr_pct", percent("orders", "sessions"))
    )


def cart_abandonment(
    sessions: DataFrame,
    as_of: datetime,
    months: int = 3,
    winback_share: Decimal = WINBACK_SHARE,
) -> DataFrame:
    """Sum abandoned cart revenue by channel and drop-off stage, without deduplicating sessions."""

    def sum_cart_value(condition: Column) -> Column:
        return F.sum(when(condition, col("cart_value")).otherwise(0))

    is_abandoned = _dropped_off("added_to_cart", "order_placed")
    revenue = sum_cart_value(is_abandoned)
    cart_count = count_if(is_abandoned)
    return cast_decimals_to_double(
        _filter_recent_sessions(sessions, as_of, months)
        .groupBy(CHANNEL)
        .agg(
            revenue.alias("total_abandoned_revenue"),
            cart_count.alias("abandoned_sessions"),
            F.round(divide_money(revenue, cart_count), 2).alias(
                "avg_abandoned_cart_value"
            ),
            sum_cart_value(_dropped_off("added_to_cart", "checkout_started")).alias(
                "lost_pre_checkout"
            ),
            sum_cart_value(_dropped_off("checkout_started", "order_placed")).alias(
                "lost_at_checkout"
            ),
            F.round(revenue * lit(winback_share), 2).alias("recoverable_margin_est"),
        )
        .orderBy(desc_nulls_first("total_abandoned_revenue"), CHANNEL)
    )


def channel_scorecard(
    sessions: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    as_of: datetime,
    months: int = 3,
) -> DataFrame:
    """Summarize traffic, cart abandonment, buyers and revenue per channel."""
    abandoned_value = when(
        _dropped_off("added_to_cart", "order_placed"), col("cart_value")
    )
    session_totals = (
        _filter_recent_sessions(sessions, as_of, months)
        .groupBy(CHANNEL, "session_id")
        .agg(
            F.max(flag(col("order_placed") == 1)).alias("converted"),
            F.sum(abandoned_value).alias("abandoned"),
        )
    )
    buyer_totals = (
        filter_delivered(orders)
        .filter(col(PURCHASE_TIME) >= lookback_start(as_of, months=months))
        .join(line_totals(items), "order_id", "left")
        .groupBy("customer_id")
        .agg(count("*").alias("orders"), F.sum("order_value").alias("spend"))
        .join(customers.select("customer_id", CHANNEL), "customer_id")
    )
    return cast_decimals_to_double(
        union_by_name([session_totals, buyer_totals])
        .groupBy(CHANNEL)
        .agg(
            count("session_id").alias("sessions"),
            total("converted").alias("converted_sessions"),
            percent(total("converted"), count("session_id")).alias("conversion_pct"),
            total("abandoned").alias("abandoned_revenue"),
            count("customer_id").alias("buyers"),
            total("orders").alias("delivered_orders"),
            total("spend").alias("revenue"),
            divide_money(total("spend"), count("customer_id")).alias(
                "revenue_per_buyer"
            ),
        )
    )


def _filter_recent_sessions(
    sessions: DataFrame, as_of: datetime, months: int
) -> DataFrame:
    return sessions.filter(col("session_date") >= lookback_start(as_of, months=months))


def _dropped_off(from_stage: str, to_stage: str) -> Column:
    """Match sessions that reached ``from_stage`` but not ``to_stage``. Null flags do not match."""
    return (col(from_stage) == 1) & (col(to_stage) == 0)
