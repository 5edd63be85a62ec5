"""A/B tests: sample ratio checks, conversion within the attribution window, and significance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    first,
    lit,
    nullif,
    sqrt,
    struct,
    unix_micros,
    when,
)

from tallyfold.commerce.orders import PURCHASE_TIME, filter_delivered, line_totals
from tallyfold.functions.columns import explode_rows
from tallyfold.functions.numbers import (
    round_float_noise,
    divide_money,
    percent,
    ratio,
    total,
)
from tallyfold.operators.reshape import union_by_name
from tallyfold.operators.running import running_total

DEFAULT_TEST = "discount_strategy_q1_2024"
CONTROL = "A"
VARIANTS = ("A", "B", "C")

ATTRIBUTION_DAYS = 14
MICROS_PER_DAY = 86_400_000_000

# Maximum deviation of a variant's share of users from its expected share, in percentage points.
SPLIT_TOLERANCE = 5

# The two-sided critical value of the normal distribution at the 5% level.
CRITICAL_Z = 1.96

# Status labels used in the reports.
SPLIT_MISMATCH = "WARNING — Sample Ratio Mismatch"
SPLIT_OK = "Split OK"
SIGNIFICANT = "Statistically Significant (p < 0.05)"
NOT_SIGNIFICANT = "Not Significant — Do Not Ship"


def split_status(share_pct: Column, expected_pct: Column, tolerance: float) -> Column:
    """Label whether a variant's share of users is within ``tolerance`` of the expected share."""
    is_mismatch = round_float_noise(F.abs(share_pct - expected_pct)) > tolerance
    return when(is_mismatch, SPLIT_MISMATCH).otherwise(SPLIT_OK)


def z_score(
    conversions: Column,
    users: Column,
    control_conversions: Column,
    control_users: Column,
) -> Column:
    """Compute the two-proportion z statistic, or null unless 0 < pooled rate < 1."""
    pooled = ratio(conversions + control_conversions, users + control_users)
    variance = (
        pooled * (1 - pooled) * (ratio(lit(1), users) + ratio(lit(1), control_users))
    )
    lift = ratio(conversions, users) - ratio(control_conversions, control_users)
    return when(variance > 0, ratio(lift, sqrt(variance)))


def split_check(
    assignments: DataFrame, test_name: str, tolerance: float = SPLIT_TOLERANCE
) -> DataFrame:
    """Distinct users per variant of a 50/50 test, with a warning for a sample ratio mismatch."""
    share = percent(
        "users_assigned", F.sum("users_assigned").over(Window.partitionBy())
    )
    return (
        _filter_by_test(assignments, test_name)
        .groupBy("test_variant")
        .agg(count_distinct("user_id").alias("users_assigned"))
        .withColumn("pct_of_total", share)
        .withColumn(
            "split_check", split_status(col("pct_of_total"), lit(50), tolerance)
        )
    )


def variant_metrics(
    assignments: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    test_name: str,
    window_days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """Compute conversions, revenue and uplift over the first variant in the attribution window.

    An order counts as one conversion per variant, while its lines count once for each assignment
    whose window contains it. ``avg_order_value`` is the mean value of an order line.
    """
    timeline = _build_attribution_timeline(
        _filter_by_test(assignments, test_name), orders, items, window_days
    )
    open_windows = nullif("running_total", lit(0))
    revenue = F.sum(col("complete_value") * open_windows)
    variants = timeline.groupBy("test_variant").agg(
        count_distinct("user_id").alias("users"),
        total(when(open_windows > 0, col("orders"))).alias("conversions"),
        divide_money(revenue, F.sum(col("complete_lines") * open_windows)).alias(
            "line_value"
        ),
        revenue.cast("double").alias("total_revenue"),
    )
    sort_order = asc_nulls_last("test_variant")
    rate = percent("conversions", "users")
    control_rate = first(rate).over(Window.orderBy(sort_order))
    uplift = round_float_noise(percent(rate - control_rate, control_rate))
    return variants.select(
        "test_variant",
        "users",
        "conversions",
        F.round(rate, 4).alias("conversion_rate_pct"),
        F.round("line_value", 2).alias("avg_order_value"),
        "total_revenue",
        F.round(uplift, 2).alias("relative_uplift_pct"),
    ).orderBy(sort_order)


def z_test(assignments: DataFrame, orders: DataFrame, test_name: str) -> DataFrame:
    """Return a single-row z-test of variant B against A on all-time delivered orders per user."""
    user_variants = (
        _filter_by_test(assignments, test_name)
        .filter(col("test_variant").isin("A", "B"))
        .groupBy("user_id")
        .agg(*[bool_or(col("test_variant") == name).alias(name) for name in "AB"])
    )
    order_counts = (
        select_purchases(orders).groupBy("user_id").agg(F.count("*").alias("orders"))
    )
    users_a, users_b = (F.sum(when(col(name), 1)) for name in "AB")
    conversions_a, conversions_b = (
        total(when(col(name), col("orders"))) for name in "AB"
    )
    rate_a = percent(conversions_a, users_a)
    rate_b = percent(conversions_b, users_b)
    metrics = user_variants.join(order_counts, "user_id", "left").agg(
        F.round(rate_a, 4).alias("conversion_rate_a_pct"),
        F.round(rate_b, 4).alias("conversion_rate_b_pct"),
        F.round(round_float_noise(rate_b - rate_a), 4).alias("absolute_lift_pct"),
        F.round(ratio(conversions_a + conversions_b, users_a + users_b), 6).alias(
            "pooled_p"
        ),
        z_score(conversions_b, users_b, conversions_a, users_a).alias("z_score"),
    )
    significance = when(F.abs("z_score") >= CRITICAL_Z, SIGNIFICANT).otherwise(
        NOT_SIGNIFICANT
    )
    return metrics.withColumns(
        {"z_score": F.round("z_score", 4), "significance": significance}
    )


def readout(
    assignments: DataFrame, orders: DataFrame, window_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Report the sample ratio check, user conversion and significance per test and variant.

    Only a user's earliest assignment in a test counts, so an order joins at most one row per test.
    """
    first_assignments = (
        filter_valid_assignments(assignments)
        .filter(col("assigned_at").isNotNull())
        .groupBy("test_name", "user_id")
        .agg(F.min(struct("assigned_at", "test_variant")).alias("earliest"))
        .select("test_name", "user_id", "earliest.*")
    )
    elapsed_micros = col("at") - unix_micros("assigned_at")
    variant_keys = ["test_name", "test_variant"]
    converted_users = (
        first_assignments.join(select_purchases(orders), "user_id")
        .filter(elapsed_micros.between(0, window_days * MICROS_PER_DAY))
        .select(*variant_keys, col("user_id").alias("converted_id"))
        .distinct()
    )
    variants = (
        union_by_name([first_assignments, converted_users])
        .groupBy(*variant_keys)
        .agg(
            F.count("user_id").alias("users"),
            F.count("converted_id").alias("converted_users"),
        )
    )
    test_window = Window.partitionBy("test_name")
    is_control = col("test_variant") == CONTROL
    variant_counts = [col("converted_users"), col("users")]
    control_counts = [
        F.max(when(is_control, count)).over(test_window) for count in variant_counts
    ]
    results = with_split_check(variants, "users").select(
        *variants.columns,
        ratio(*variant_counts).alias("conversion_rate"),
        bool_and(col("split_check") == SPLIT_OK).over(test_window).alias("split_ok"),
        when(~is_control, z_score(*variant_counts, *control_counts)).alias("z_score"),
    )
    meets_threshold = coalesce(F.abs("z_score") >= CRITICAL_Z, lit(False))
    return results.withColumn("significant", col("split_ok") & meets_threshold)


def filter_valid_assignments(assignments: DataFrame) -> DataFrame:
    """Keep assignments with a non-null test name and user ID, and a known variant."""
    non_null = assignments.filter(
        col("test_name").isNotNull() & col("user_id").isNotNull()
    )
    return non_null.filter(col("test_variant").isin(*VARIANTS))


def with_split_check(variants: DataFrame, users_col: str) -> DataFrame:
    """Add each variant's share of its test's users, the expected even share and the split status."""
    test_window = Window.partitionBy("test_name")
    shares = {
        "pct_of_total": percent(users_col, F.sum(users_col).over(test_window)),
        "expected_pct": percent(lit(1), F.count("*").over(test_window)),
    }
    status = split_status(col("pct_of_total"), col("expected_pct"), SPLIT_TOLERANCE)
    return variants.withColumns(shares).withColumn("split_check", status)


def select_purchases(orders: DataFrame) -> DataFrame:
    """Select delivered orders with ``user_id`` and the purchase time ``at`` (epoch microseconds)."""
    return filter_delivered(orders).select(
        "order_id",
        col("customer_id").alias("user_id"),
        unix_micros(PURCHASE_TIME).alias("at"),
    )


def _filter_by_test(assignments: DataFrame, test_name: str) -> DataFrame:
    return assignments.filter(col("test_name") == test_name)


def _build_attribution_timeline(
    assignments: DataFrame, orders: DataFrame, items: DataFrame, window_days: int
) -> DataFrame:
    """Build a timeline of assignments and purchases per user and variant, counting open windows.

    Joining assignments to orders directly would be many-to-many. Instead, a sweep line emits +1 at
    the start of each window and -1 just after its end. Each user's deltas sum to zero, so a single
    global running total gives the open window count, and a skewed user can span multiple tasks.
    Assignments with a null timestamp emit both deltas at the same key and net to zero.
    """
    window_start = unix_micros("assigned_at")
    window_end = window_start + window_days * MICROS_PER_DAY
    keys = ["user_id", "test_variant"]
    deltas = assignments.select(
        *keys,
        explode_rows(
            [{"at": window_start, "step": 1}, {"at": window_end + 1, "step": -1}]
        ),
    )
    bounds = assignments.groupBy(*keys).agg(
        F.min(window_start).alias("opens"), F.max(window_end).alias("ends")
    )
    candidate_orders = (
        select_purchases(orders)
        .join(bounds, "user_id")
        .filter(col("at").between(col("opens"), col("ends")))
        .join(line_totals(items), "order_id", "left")
    )
    events = (
        union_by_name([deltas, candidate_orders])
        .groupBy(*keys, "at")
        .agg(
            total("step").alias("step"),
            F.count("order_id").alias("orders"),
            F.sum("complete_value").alias("complete_value"),
            F.sum("complete_lines").alias("complete_lines"),
        )
    )
    return running_total(events, [*keys, "at"], "step")
