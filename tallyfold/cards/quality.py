"""Validate and profile raw card payments. Failed checks are reported but do not fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyfold.functions.columns import explode_rows
from tallyfold.functions.numbers import percent, ratio, total
from tallyfold.operators import profiling
from tallyfold.sources.schemas import CARD_COMPONENTS

LABEL = "class_label"
FEATURE_COLUMNS = ("time_s", *CARD_COMPONENTS, "amount")

# Class names for labels 0 and 1.
CLASS_NAMES = ("Legitimate", "Fraud")


def count_duplicates(payments: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``.

    Quality checks and deduplication can share this single shuffle. Map-side partial aggregation
    collapses heavily duplicated rows within each task first.
    """
    return payments.groupBy(*payments.columns).agg(count("*").alias("copies"))


def filter_labelled(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null amount and a valid class label."""
    return payments.filter(col("amount").isNotNull() & col(LABEL).isin(0, 1))


def quality_report(duplicate_counts: DataFrame) -> DataFrame:
    """Check duplicates, negative amounts and label cardinality from :func:`count_duplicates`."""
    counts_by_label = duplicate_counts.groupBy(LABEL).agg(
        F.sum("copies").alias("raw"),
        count("*").alias("kept"),
        F.sum(when(col("amount") < 0, col("copies"))).alias("negative"),
    )
    checks = [
        ("duplicate_rows", total("raw") - total("kept"), 0),
        ("negative_amounts", total("negative"), 0),
        ("class_values", count(LABEL), len(CLASS_NAMES)),
    ]
    total_rows = total("raw")
    return counts_by_label.agg(
        explode_rows(
            {
                "check_name": name,
                "observed": observed,
                "passed": observed == expected,
                "total_rows": total_rows,
            }
            for name, observed, expected in checks
        )
    )


def class_balance(distinct_payments: DataFrame) -> DataFrame:
    """Return the count, percentage, balanced weight and imbalance ratio of each class."""
    counts = [count_if(col(LABEL) == label) for label in (0, 1)]
    return distinct_payments.agg(
        explode_rows(
            {
                LABEL: label,
                "class_name": name,
                "payments": counts[label],
                "share_pct": percent(counts[label], count("*")),
                "balanced_weight": ratio(counts[0] + counts[1], counts[label] * 2),
                "other_class_ratio": ratio(counts[1 - label], counts[label]),
            }
            for label, name in enumerate(CLASS_NAMES)
        )
    )


def amount_histogram(distinct_payments: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a density histogram of payment amounts for each class."""
    histogram = profiling.histogram(
        filter_labelled(distinct_payments), "amount", LABEL, bins
    )
    return histogram.withColumnRenamed("row_count", "payments").orderBy(
        LABEL, "bin_index"
    )
