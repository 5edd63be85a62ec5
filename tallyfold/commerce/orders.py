"""Delivered orders with their customers and line totals, and the revenue reports built on them.

Order lines are aggregated per order before joining, so every join has unique keys on one side and
orders never fan out.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, lag

from tallyfold.functions.columns import flag
from tallyfold.functions.dates import lookback_start, format_month, week_start
from tallyfold.functions.numbers import growth_percent, divide_money, total

PURCHASE_TIME = "order_purchase_timestamp"
DELIVERY_DATE = "order_delivered_customer_date"
ESTIMATED_DELIVERY_DATE = "order_estimated_delivery_date"
PERSON_ID = "customer_unique_id"
CHANNEL = "acquisition_channel"

# The columns of the dashboard's order extract, in file order.
EXPORT_COLUMNS = (
    "order_id",
    PERSON_ID,
    PURCHASE_TIME,
    "order_month",
    "order_value",
    "item_count",
    "delivered_on_time",
    "customer_state",
)

# The order master columns needed to build all dashboard exports.
DASHBOARD_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name != "order_month")


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Keep delivered orders; only these count as revenue."""
    return orders.filter(col("order_status") == "delivered")


def on_time_flag() -> Column:
    """Return 1 if the order arrived by its estimated date, or 0 if late or either date is null."""
    return flag(col(DELIVERY_DATE) <= col(ESTIMATED_DELIVERY_DATE))


def line_totals(items: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum the lines of each order using exact decimal arithmetic.

    ``order_value`` treats a null price or freight value as 0. ``complete_value`` and
    ``complete_lines`` include only lines where both are non-null.
    """
    line_value = col("price") + col("freight_value")
    return items.groupBy("order_id", *extra_group_cols).agg(
        total("price").alias("total_revenue"),
        total("freight_value").alias("total_freight"),
        count("*").alias("item_count"),
        (total("price") + total("freight_value")).alias("order_value"),
        F.sum(line_value).alias("complete_value"),
        count(line_value).alias("complete_lines"),
    )


def order_master(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Build one row per delivered order, including orders with no matching customer or lines."""
    totals = line_totals(items).drop("complete_value", "complete_lines")
    return (
        filter_delivered(orders)
        .drop("order_status")
        .join(customers, "customer_id", "left")
        .join(totals, "order_id", "left")
        .withColumn("delivered_on_time", on_time_flag())
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for tools that do not support decimals."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def order_extract(master: DataFrame) -> DataFrame:
    """Build the order-level extract for the dashboard."""
    with_month = master.withColumn("order_month", format_month(PURCHASE_TIME))
    return cast_decimals_to_double(with_month.select(*EXPORT_COLUMNS))


def monthly_kpis(master: DataFrame) -> DataFrame:
    """Compute orders, revenue, buyers, on-time rate and revenue growth per purchase month."""
    revenue = total("order_value")
    prev_revenue = lag("revenue").over(Window.orderBy("order_month"))
    return cast_decimals_to_double(
        master.groupBy(format_month(PURCHASE_TIME).alias("order_month"))
        .agg(
            count("*").alias("orders"),
            revenue.alias("revenue"),
            divide_money(revenue, count("order_value")).alias("avg_order_value"),
            count_distinct(PERSON_ID).alias("unique_customers"),
            avg("delivered_on_time").alias("on_time_rate"),
        )
        .withColumn(
            "revenue_growth_pct", F.round(growth_percent("revenue", prev_revenue), 2)
        )
        .orderBy("order_month")
    )


def weekly_revenue(
    orders: DataFrame, items: DataFrame, as_of: datetime, months: int = 6
) -> DataFrame:
    """Compute weekly orders, customers, revenue and growth over the lookback period, latest first.

    Orders without lines are excluded, and ``avg_order_value`` is the mean value of an order line.
    """
    revenue = F.sum("complete_value")
    prev_revenue = lag("gross_revenue").over(Window.orderBy("week_start"))
    return cast_decimals_to_double(
        filter_delivered(orders)
        .filter(col(PURCHASE_TIME) >= lookback_start(as_of, months=months))
        .join(line_totals(items), "order_id")
        .groupBy(week_start(PURCHASE_TIME).alias("week_start"))
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("unique_customers"),
            revenue.alias("gross_revenue"),
            F.round(divide_money(revenue, F.sum("complete_lines")), 2).alias(
                "avg_order_value"
            ),
        )
        .withColumn(
            "wow_revenue_growth_pct",
            F.round(growth_percent("gross_revenue", prev_revenue), 2),
        )
        .orderBy(desc("week_start"))
    )
