"""Clean and encode the subscriber table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyfold.functions.columns import flag
from tallyfold.functions.numbers import parse_finite_number, percent
from tallyfold.operators.encoding import OneHotEncoding
from tallyfold.sources.schemas import SCHEMAS

LABEL = "churn_label"
NUMERIC_COLUMNS = ("senior_citizen", "tenure", "monthly_charges", "total_charges")
CATEGORICAL_COLUMNS = tuple(
    name
    for name in SCHEMAS["telco_customers"]
    if name not in ("customer_id", *NUMERIC_COLUMNS, "churn")
)


def churn_flag() -> Column:
    """Return 1 for churned subscribers and 0 otherwise, including null or misspelt labels."""
    return flag(col("churn") == "Yes")


def with_numeric_charges(subscribers: DataFrame) -> DataFrame:
    """Parse ``total_charges`` as a finite number, setting invalid values to null."""
    return subscribers.withColumn("total_charges", parse_finite_number("total_charges"))


def clean(subscribers: DataFrame) -> DataFrame:
    """Parse ``total_charges`` and drop rows where it is missing or invalid."""
    return with_numeric_charges(subscribers).dropna(subset=["total_charges"])


def cleaning_summary(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return one row with the counts dropped and kept by :func:`clean` and the cleaned churn rate.

    ``raw_df`` is only counted, so none of its columns are read.
    """
    cleaned_count = count("*")
    return cleaned_df.agg(
        (raw_df.count() - cleaned_count).alias("rows_dropped"),
        cleaned_count.alias("customers_kept"),
        percent(F.sum(churn_flag()), cleaned_count).alias("churn_rate_pct"),
    )


def fit_encoding(cleaned_df: DataFrame) -> OneHotEncoding:
    """Fit the one-hot feature encoding on cleaned subscribers."""
    return OneHotEncoding.fit(cleaned_df, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)


def encode(cleaned_df: DataFrame, encoding: OneHotEncoding) -> DataFrame:
    """Return each subscriber's label and features, with ``feature_names`` as column metadata."""
    return cleaned_df.select(
        "customer_id",
        churn_flag().alias(LABEL),
        encoding.features().alias(
            "features", metadata={"feature_names": encoding.feature_names}
        ),
        encoding.active_levels().alias("active_levels"),
    )
