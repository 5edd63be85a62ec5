"""Repeat-purchase metrics and active buyer counts per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_union_agg,
    lit,
    min_by,
    row_number,
    to_date,
    when,
)

from tallyfold.commerce.orders import (
    CHANNEL,
    PERSON_ID,
    PURCHASE_TIME,
    filter_delivered,
    line_totals,
)
from tallyfold.functions.columns import explode_rows
from tallyfold.functions.dates import month_start, week_start
from tallyfold.functions.numbers import divide_money, percent
from tallyfold.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    limit_partial_sketches,
)


def repeat_rate_by_channel(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    *,
    distinct_orders: bool = False,
) -> DataFrame:
    """Compute the repeat-purchase rate and lifetime value of customer accounts per channel.

    An account with at least two order lines is a repeat customer, even if the lines belong to the
    same order. With ``distinct_orders``, at least two orders are required.
    """
    purchase_count = count("*") if distinct_orders else F.sum("item_count")
    accounts = (
        filter_delivered(orders)
        .join(line_totals(items), "order_id")
        .groupBy("customer_id")
        .agg(
            (purchase_count > 1).alias("repeats"),
            F.sum("complete_value").alias("spend"),
        )
        .withColumn("repeat_spend", when(col("repeats"), col("spend")))
    )
    lifetime_values = [
        F.round(divide_money(F.sum(spend), count(spend)), 2).alias(name)
        for name, spend in (
            ("avg_customer_ltv", "spend"),
            ("repeat_customer_ltv", "repeat_spend"),
        )
    ]
    customer_count = count("*")
    repeat_count = count_if("repeats")
    return (
        accounts.join(customers, "customer_id")
        .groupBy(CHANNEL)
        .agg(
            customer_count.alias("total_customers"),
            repeat_count.alias("repeat_customers"),
            F.round(percent(repeat_count, customer_count), 2).alias(
                "repeat_purchase_rate_pct"
            ),
            *lifetime_values,
        )
        .orderBy(desc("repeat_purchase_rate_pct"), CHANNEL)
    )


def repeat_buyers_by_channel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count persons who reorder, overall and within 30 days, by their first order's channel."""
    by_account = _first_two_orders(filter_delivered(orders), "customer_id")
    by_person = _first_two_orders(
        by_account.join(customers.filter(col(PERSON_ID).isNotNull()), "customer_id"),
        PERSON_ID,
    )
    persons = by_person.groupBy(PERSON_ID).agg(
        min_by(CHANNEL, "turn").alias(CHANNEL),
        (count("*") > 1).alias("repeats"),
        (F.max(PURCHASE_TIME) <= F.min(PURCHASE_TIME) + expr("INTERVAL 30 DAYS")).alias(
            "soon"
        ),
    )
    buyer_count = count("*")
    repeat_count = count_if("repeats")
    repeat_30d_count = count_if(col("repeats") & col("soon"))
    return persons.groupBy(CHANNEL).agg(
        buyer_count.alias("buyers"),
        repeat_count.alias("repeat_buyers"),
        repeat_30d_count.alias("repeat_30d_buyers"),
        percent(repeat_count, buyer_count).alias("repeat_rate_pct"),
        percent(repeat_30d_count, buyer_count).alias("retention_30d_pct"),
    )


def daily_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the delivered order count and an HLL sketch of distinct persons per purchase date."""
    customer_orders = filter_delivered(orders).join(customers, "customer_id", "left")
    return (
        limit_partial_sketches(customer_orders)
        .groupBy(to_date(PURCHASE_TIME).alias("purchase_date"))
        .agg(count("*").alias("orders"), distinct_sketch(PERSON_ID).alias("buyers"))
    )


def active_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up order counts and estimated distinct persons per week, per month and overall."""
    periods = {
        "week": week_start("purchase_date"),
        "month": month_start("purchase_date"),
        "all": lit(None).cast("date"),
    }
    period_rows = explode_rows(
        {"period_type": name, "start": start} for name, start in periods.items()
    )
    return (
        daily_sketches.select("*", period_rows)
        .groupBy("period_type", "start")
        .agg(
            coalesce("start", F.min("purchase_date")).alias("period_start"),
            F.sum("orders").alias("orders"),
            distinct_estimate(hll_union_agg("buyers")).alias("unique_customers"),
        )
        .drop("start")
    )


def _first_two_orders(orders: DataFrame, buyer_col: str) -> DataFrame:
    """Return each buyer's two earliest orders. Spark applies the limit per task before shuffling."""
    order_rank = row_number().over(
        Window.partitionBy(buyer_col).orderBy(PURCHASE_TIME, "order_id")
    )
    return orders.withColumn("turn", order_rank).filter(col("turn") <= 2)
