"""Exploratory analysis of churn rates by subscriber segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, lit, when

from tallyfold.churn.subscribers import (
    CATEGORICAL_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    churn_flag,
    with_numeric_charges,
)
from tallyfold.functions.bands import band_label, band_number
from tallyfold.functions.columns import explode_rows
from tallyfold.functions.numbers import percent, total
from tallyfold.operators import profiling
from tallyfold.operators.reshape import unpivot_columns, pad_missing_groups

ATTRIBUTES = ("senior_citizen", *CATEGORICAL_COLUMNS)

# Inclusive upper bound of each tenure band, in months. The first band starts at month 1.
TENURE_BANDS = {"0-6 months": 6, "6-12 months": 12, "1-2 years": 24, "2+ years": 72}


def value_counts(subscribers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value in the given categorical columns to expose inconsistent spellings."""
    return profiling.value_counts(subscribers, columns).withColumnRenamed(
        "row_count", "customers"
    )


def describe_numeric_features(subscribers: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles for numeric columns and total charges."""
    return profiling.describe(with_numeric_charges(subscribers), NUMERIC_COLUMNS)


def churn_by_attribute(
    subscribers: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute customer counts and churn per attribute value in one scan, highest churn first."""
    return (
        unpivot_columns(
            subscribers.withColumn(LABEL, churn_flag()),
            attributes,
            "string",
            keep=[LABEL],
        )
        .filter(col("value").isNotNull())
        .groupBy(
            col("series").alias("attribute_name"), col("value").alias("attribute_value")
        )
        .agg(*_churn_aggregates())
        .orderBy("attribute_name", desc("churn_rate_pct"), "attribute_value")
    )


def churn_by_tenure(subscribers: DataFrame) -> DataFrame:
    """Compute customer counts and churn for every tenure band, excluding out-of-range tenures."""
    banded_df = subscribers.select(
        _tenure_band().alias("bucket_order"), churn_flag().alias(LABEL)
    )
    band_name = band_label("bucket_order", list(TENURE_BANDS)).alias("tenure_bucket")
    return (
        pad_missing_groups(
            banded_df.dropna(), "bucket_order", range(1, len(TENURE_BANDS) + 1)
        )
        .groupBy("bucket_order")
        .agg(band_name, *_churn_aggregates())
        .orderBy("bucket_order")
    )


def key_findings(subscribers: DataFrame) -> DataFrame:
    """Compute row, column and null counts and the churn rates of key segments in one scan."""
    segment_conditions = {
        "churn_pct": lit(True),
        "month_to_month_churn_pct": col("contract") == "Month-to-month",
        "two_year_churn_pct": col("contract") == "Two year",
        "new_churn_pct": _tenure_band() == 1,
        "loyal_churn_pct": _tenure_band() == len(TENURE_BANDS),
        "fiber_churn_pct": col("internet_service") == "Fiber optic",
        "no_internet_churn_pct": col("internet_service") == "No",
    }
    findings = {
        "customers": count("*"),
        "columns": lit(len(subscribers.columns)),
        "missing_values": sum(count_if(isnull(name)) for name in subscribers.columns),
    }
    for name, condition in segment_conditions.items():
        findings[name] = percent(
            F.sum(when(condition, churn_flag())), count_if(condition)
        )
    return subscribers.agg(
        explode_rows(
            {"finding": name, "finding_value": value.cast("double")}
            for name, value in findings.items()
        )
    )


def _tenure_band() -> Column:
    *edges, max_tenure = TENURE_BANDS.values()
    band = band_number("tenure", edges, edge_goes_lower=True)
    return when(col("tenure").between(1, max_tenure), band)


def _churn_aggregates() -> list[Column]:
    return [
        count(LABEL).alias("customers"),
        total(LABEL).alias("churned"),
        percent(total(LABEL), count(LABEL)).alias("churn_rate_pct"),
    ]
