"""Compute each customer's recency, frequency and monetary value (RFM) from raw invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, log1p

from tallyfold.functions.dates import elapsed_days
from tallyfold.functions.numbers import total
from tallyfold.operators.scaling import Standardiser
from tallyfold.session import materialize

MEASURES = ("recency", "frequency", "monetary")
FEATURES = tuple(f"{measure}_z" for measure in MEASURES)


def filter_valid_sales(invoice_lines: DataFrame) -> DataFrame:
    """Filter to valid sales to known customers and add a ``revenue`` column."""
    return invoice_lines.filter(_is_sale()).withColumn(
        "revenue", col("quantity") * col("price")
    )


def cleaning_summary(invoice_lines: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Summarise :func:`filter_valid_sales` in one row: lines removed, lines kept and customers.

    ``line_counts`` holds the ``count`` of valid lines per customer, so no column of
    ``invoice_lines`` is read.
    """
    valid_count = total("count")
    return line_counts.agg(
        (invoice_lines.count() - valid_count).alias("rows_removed"),
        valid_count.alias("rows_kept"),
        count("*").alias("customers"),
    )


def rfm_by_customer(sales: DataFrame) -> DataFrame:
    """Return days since last purchase, distinct invoice count and total revenue per customer."""
    return rfm_from_totals(purchase_totals(sales))


def purchase_totals(sales: DataFrame) -> DataFrame:
    """Materialize each customer's last purchase time, invoice count, revenue and line ``count``.

    Spark aggregates by invoice first, which spreads a hot customer key, such as a wholesaler,
    across all tasks.
    """
    totals = sales.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        count_distinct("invoice").alias("frequency"),
        F.sum("revenue").alias("monetary"),
        count("*").alias("count"),
    )
    return materialize(totals)


def rfm_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the RFM measures from the output of :func:`purchase_totals`."""
    return with_recency(totals).select("customer_id", *MEASURES)


def with_recency(totals: DataFrame) -> DataFrame:
    """Add ``recency``: whole days from ``last_purchase`` to the latest one overall, plus one."""
    latest_purchase = totals.agg(F.max("last_purchase")).scalar()
    return totals.withColumn(
        "recency", elapsed_days("last_purchase", latest_purchase) + 1
    )


def fit_scaler(rfm_df: DataFrame) -> Standardiser:
    """Fit a standard scaler on the log-transformed RFM measures."""
    return Standardiser.fit(_with_logarithms(rfm_df), FEATURES)


def with_points(rfm_df: DataFrame, scaler: Standardiser | None = None) -> DataFrame:
    """Add standardised RFM features, log-transformed so that high spenders do not dominate.

    If no ``scaler`` is given, one is fitted on ``rfm_df``.
    """
    scaler = scaler or fit_scaler(rfm_df)
    return _with_logarithms(rfm_df).withColumns(
        {name: scaler.scaled(name) for name in FEATURES}
    )


def _with_logarithms(rfm_df: DataFrame) -> DataFrame:
    return rfm_df.withColumns(dict(zip(FEATURES, map(log1p, MEASURES), strict=True)))


def _is_sale() -> Column:
    return (
        col("customer_id").isNotNull()
        & col("description").isNotNull()
        & (col("quantity") > 0)
        & (col("price") > 0)
        & ~col("invoice").startswith("C")
    )
