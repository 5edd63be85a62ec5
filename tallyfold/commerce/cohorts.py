"""Monthly acquisition cohorts and their retention, in long, wide and heatmap formats.

Orders are aggregated to a set of active months per buyer. The set's size is bounded by the number
of calendar months, regardless of how many orders or accounts the buyer has. Everything downstream
of :func:`cohort_cells` operates on one row per cohort and month offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrays_zip,
    bround,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyfold.commerce.orders import PERSON_ID, PURCHASE_TIME, filter_delivered
from tallyfold.functions.dates import month_start, format_month, calendar_months_between
from tallyfold.functions.numbers import percent, ratio

OFFSET = "months_since_acquisition"


def months_by_buyer(
    purchases: DataFrame, buyer_col: str, time_col: str = PURCHASE_TIME
) -> DataFrame:
    """Collect the distinct purchase ``months`` for each non-null value of ``buyer_col``."""
    months = collect_set(month_start(time_col)).alias("months")
    return purchases.filter(col(buyer_col).isNotNull()).groupBy(buyer_col).agg(months)


def months_by_account(orders: DataFrame) -> DataFrame:
    """Collect the ``months`` in which each customer account had a delivered order."""
    return months_by_buyer(filter_delivered(orders), "customer_id")


def months_by_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Collect the ``months`` in which each known person had a delivered order on any account."""
    accounts = months_by_account(orders).join(customers, "customer_id")
    active_months = accounts.select(PERSON_ID, explode("months").alias("month"))
    return months_by_buyer(active_months, PERSON_ID, "month")


def cohort_memberships(buyers: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per buyer and active month, with the ``cohort`` and month offset."""
    return (
        buyers.withColumn("cohort", array_min("months"))
        .select("cohort", explode("months").alias("month"), *extra_cols)
        .select(
            "cohort",
            calendar_months_between("cohort", "month").alias(OFFSET),
            *extra_cols,
        )
    )


def cohort_cells(buyers: DataFrame) -> DataFrame:
    """Count active ``customers`` per cohort and offset, given one row of ``months`` per buyer."""
    return (
        cohort_memberships(buyers)
        .groupBy("cohort", OFFSET)
        .agg(F.count("*").alias("customers"))
    )


def cohort_counts(cells: DataFrame) -> DataFrame:
    """Return the non-empty cells, with the cohort formatted as ``YYYY-MM``."""
    return cells.select(_cohort_month(), OFFSET, "customers")


def retention_long(cells: DataFrame) -> DataFrame:
    """Return the non-empty cells with their cohort size and retention percentage."""
    return cells.select(
        col("cohort").alias("cohort_month"),
        _cohort_size().alias("cohort_customers"),
        OFFSET,
        col("customers").alias("active_customers"),
        F.round(percent("customers", _cohort_size()), 2).alias("retention_rate_pct"),
    ).orderBy("cohort_month", OFFSET)


def count_matrix(cells: DataFrame) -> DataFrame:
    """Pivot active buyers per cohort into columns ``m0``, ``m1``, ..., one per observed offset.

    Materialize ``cells`` first: it is read twice, because the pivot has to collect the offsets.
    """
    pivoted = (
        cells.groupBy(_cohort_month())
        .pivot(OFFSET)
        .sum("customers")
        .orderBy("cohort_month")
    )
    return pivoted.withColumnsRenamed(
        {offset: f"m{offset}" for offset in pivoted.columns[1:]}
    )


def retention_matrix(cells: DataFrame) -> DataFrame:
    """Return one row per cohort, with arrays over all observed offsets and null for empty cells."""
    by_cohort = cells.groupBy("cohort").agg(
        map_from_entries(collect_list(struct(OFFSET, "customers"))).alias("active")
    )
    offsets = flatten(collect_list(map_keys("active")).over(Window.partitionBy()))
    cohort_size = try_element_at("active", lit(0))
    active_counts = transform(
        "month_offsets", lambda offset: try_element_at("active", offset)
    )
    return (
        by_cohort.withColumn("month_offsets", sort_array(array_distinct(offsets)))
        .select(
            _cohort_month(),
            cohort_size.alias("cohort_size"),
            "month_offsets",
            active_counts.alias("customers"),
            transform(
                active_counts, lambda count: _retention(count, cohort_size)
            ).alias("retention"),
        )
        .orderBy("cohort_month")
    )


def retention_grid(cells: DataFrame) -> DataFrame:
    """Return the retention matrix in long format, including rows for empty cells."""
    offset_rates = arrays_zip(
        col("month_offsets").alias(OFFSET), col("retention").alias("retention_rate")
    )
    return retention_matrix(cells).select("cohort_month", inline(offset_rates))


def retention_heatmap(
    cells: DataFrame, cohorts: int = 18, months: int = 12
) -> DataFrame:
    """Return retention for the earliest cohorts' first months, in columns ``m0``, ``m1``, ..."""
    counts = [
        F.max(when(col(OFFSET) == month, col("customers"))) for month in range(months)
    ]
    rates = [
        _retention(count, counts[0]).alias(f"m{month}")
        for month, count in enumerate(counts)
    ]
    return (
        cells.groupBy(_cohort_month())
        .agg(*rates)
        .orderBy("cohort_month")
        .limit(cohorts)
    )


def _cohort_month() -> Column:
    return format_month("cohort").alias("cohort_month")


def _cohort_size() -> Column:
    return min_by("customers", OFFSET).over(Window.partitionBy("cohort"))


def _retention(active_count: Column, cohort_size: Column) -> Column:
    return bround(ratio(active_count, cohort_size), 4)
