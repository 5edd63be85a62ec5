"""Cluster customers, evaluate the clusters, and build business labels and profiles for them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, bround, col, count, median, rint, when

from tallyfold.functions.columns import lookup
from tallyfold.functions.numbers import to_cents, percent
from tallyfold.operators.kmeans import Clustering, fit_kmeans
from tallyfold.operators.layout import repartition_by_row_count
from tallyfold.operators.pca import PrincipalAxes
from tallyfold.operators.scaling import Standardiser
from tallyfold.operators.silhouette import silhouettes
from tallyfold.segmentation import rfm
from tallyfold.segmentation.rfm import FEATURES, MEASURES
from tallyfold.session import materialize
from tallyfold.sources.tables import create_local_table

# Five segments are few enough to act on; the sweep over k shows the cost in cluster quality.
NUM_SEGMENTS = 5
SWEEP_COUNTS = range(2, 11)

# Segment labels in reporting order, each mapped to its recommended action.
RECOMMENDATIONS = {
    "Champions": "Reward with loyalty perks; use for referrals and new-product testing.",
    "Loyal Customers": "Upsell premium lines; early access to new inventory.",
    "Potential Loyalists": "Frequency incentives to build the repeat-purchase habit.",
    "New / One-Time Buyers": "Onboarding sequence; drive a second purchase within 30 days.",
    "At Risk / Churned": "Win-back: personalised discount + re-engagement emails.",
}
CHAMPIONS, LOYAL, POTENTIAL, NEW, AT_RISK = RECOMMENDATIONS

# Thresholds for a segment's mean recency in days and its mean invoice count.
RECENT_DAYS, LAPSED_DAYS = 60, 150
FEW_INVOICES, MANY_INVOICES = 2, 10


def customer_points(invoice_lines: DataFrame) -> DataFrame:
    """Materialize each customer's RFM measures and scaled features for iterative clustering."""
    return materialize_points(
        rfm.rfm_by_customer(rfm.filter_valid_sales(invoice_lines))
    )


def materialize_points(
    customers: DataFrame, scaler: Standardiser | None = None
) -> DataFrame:
    """Like :func:`customer_points`, but starting from precomputed RFM measures."""
    features_df = rfm.with_points(customers, scaler)
    return materialize(
        repartition_by_row_count(features_df, customers.count(), "customer_id")
    )


def fit_segments(
    features_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> Clustering:
    """Fit k-means with ten initialisations and return the best clustering."""
    return fit_kmeans(features_df, FEATURES, [num_segments])[num_segments]


def with_segment(features_df: DataFrame, clustering: Clustering) -> DataFrame:
    """Add each customer's ``segment`` and their ``squared_distance`` to its centroid."""
    assignments = features_df.withColumn("segment", clustering.nearest())
    return assignments.withColumn(
        "squared_distance", clustering.squared_distance(col("segment"))
    )


def sweep_report(
    features_df: DataFrame,
    clusterings: Mapping[int, Clustering],
    selected_k: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return the inertia and mean silhouette score for each k.

    Both are null unless there are more than k distinct points.
    """
    valid_clusterings = {
        k: clustering for k, clustering in clusterings.items() if clustering.has_spread
    }
    silhouette_by_k = {}
    if valid_clusterings:
        mean_scores = features_df.agg(
            *map(avg, silhouettes(features_df, list(valid_clusterings.values())))
        ).first()
        silhouette_by_k = dict(zip(valid_clusterings, mean_scores, strict=True))
    rows = [
        (
            k,
            clustering.inertia if k in valid_clusterings else None,
            silhouette_by_k.get(k),
            k == selected_k,
        )
        for k, clustering in clusterings.items()
    ]
    schema = "k int, inertia double, silhouette double, chosen boolean"
    return create_local_table(features_df.sparkSession, rows, schema)


def component_table(spark: SparkSession, pca: PrincipalAxes) -> DataFrame:
    """Return the loadings and explained variance ratio of each principal component."""
    components = enumerate(
        zip(pca.loadings, pca.explained_ratios, strict=True), start=1
    )
    loadings_ddl = ", ".join(f"{measure}_loading double" for measure in MEASURES)
    return create_local_table(
        spark,
        [(number, *loadings, ratio) for number, (loadings, ratio) in components],
        f"component int, {loadings_ddl}, explained_variance_ratio double",
    )


def segment_labels(assignments: DataFrame) -> DataFrame:
    """Return each segment's mean RFM measures and label.

    The first matching rule sets the label, and several segments may share one.
    """
    is_recent = col("avg_recency") < RECENT_DAYS
    label = (
        when(is_recent & (col("avg_frequency") > MANY_INVOICES), CHAMPIONS)
        .when(col("avg_recency") > LAPSED_DAYS, AT_RISK)
        .when(is_recent & (col("avg_frequency") <= FEW_INVOICES), NEW)
        .when(col("avg_monetary") > col("median_monetary"), LOYAL)
        .otherwise(POTENTIAL)
    )
    return (
        _mean_measures(assignments, "segment")
        .drop("total_revenue")
        .withColumn(
            "median_monetary", median("avg_monetary").over(Window.partitionBy())
        )
        .withColumn("segment_label", label)
    )


def segment_names(assignments: DataFrame) -> dict[int, str]:
    """Map each non-empty segment's ID to its label, ordered by ID."""
    return dict(
        sorted(segment_labels(assignments).select("segment", "segment_label").collect())
    )


def with_label(assignments: DataFrame) -> DataFrame:
    """Add each customer's ``segment_label``."""
    label = lookup("segment", segment_names(assignments))
    return assignments.withColumn("segment_label", label.cast("string"))


def segment_profiles(customers: DataFrame) -> DataFrame:
    """Return the customer count, averages, revenue share and recommended action per label.

    Labels with no customers have null metrics.
    """
    labels_df = create_local_table(
        customers.sparkSession,
        [
            (order, *entry)
            for order, entry in enumerate(RECOMMENDATIONS.items(), start=1)
        ],
        "label_order int, segment_label string, recommendation string",
    )
    metric_cols = [*[f"avg_{measure}" for measure in MEASURES], "total_revenue"]
    numerators = {
        "revenue": rint(to_cents(bround("total_revenue", 2))),
        "customers": "customers",
    }
    share_cols = [
        bround(
            percent(numerator, F.sum(numerator).over(Window.partitionBy())), 1
        ).alias(f"pct_of_{name}")
        for name, numerator in numerators.items()
    ]
    return (
        labels_df.join(
            broadcast(_mean_measures(customers, "segment_label")),
            "segment_label",
            "left",
        )
        .select(
            "label_order",
            "segment_label",
            "customers",
            *[bround(name, 2).alias(name) for name in metric_cols],
            *share_cols,
            "recommendation",
        )
        .orderBy("label_order")
    )


def _mean_measures(customers: DataFrame, group_col: str) -> DataFrame:
    return customers.groupBy(group_col).agg(
        count("*").alias("customers"),
        *[avg(measure).alias(f"avg_{measure}") for measure in MEASURES],
        F.sum("monetary").alias("total_revenue"),
    )
