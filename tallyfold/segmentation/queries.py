"""Entry points that load the input table and run each segmentation step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.kmeans import fit_kmeans
from tallyfold.operators.pca import PrincipalAxes
from tallyfold.operators.silhouette import silhouettes
from tallyfold.segmentation import rfm, segments
from tallyfold.segmentation.rfm import FEATURES
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source, load_table


def clean_lines(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write and return the valid sales to known customers.

    Also writes a summary with counts of removed rows, retained rows and customers.
    """
    output = OutputFolder.for_job(spark, out_dir, "clean-lines")
    invoice_lines = _lines(spark, source)
    sales = output.write_table("clean_lines", rfm.filter_valid_sales(invoice_lines))
    line_counts = sales.groupBy("customer_id").count()
    output.write_summary(
        "cleaning_summary", rfm.cleaning_summary(invoice_lines, line_counts)
    )
    return sales


def rfm_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recency, frequency and monetary value of each customer."""
    return rfm.rfm_by_customer(rfm.filter_valid_sales(_lines(spark, source)))


def scaled_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's log-transformed, standardised RFM features."""
    return rfm.with_points(rfm_by_customer(spark, source)).select(
        "customer_id", *FEATURES
    )


def cluster_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's features and segment from the best of ten k-means runs (k=5)."""
    return _assigned(spark, source).drop(*rfm.MEASURES)


def cluster_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inertia and silhouette score for 2 to 10 clusters."""
    features_df = segments.customer_points(_lines(spark, source))
    return segments.sweep_report(
        features_df, fit_kmeans(features_df, FEATURES, segments.SWEEP_COUNTS)
    )


def customer_silhouettes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's segment and silhouette score, which ranges from -1 to 1."""
    features_df = segments.customer_points(_lines(spark, source))
    clustering = segments.fit_segments(features_df)
    (score,) = silhouettes(features_df, [clustering])
    assignments = segments.with_segment(features_df, clustering)
    return assignments.select("customer_id", "segment", score.alias("silhouette"))


def principal_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return the two principal components of the scaled features and their explained variance."""
    return segments.component_table(
        spark, PrincipalAxes.fit(scaled_rfm(spark, source), FEATURES)
    )


def principal_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project each customer onto the two principal components."""
    features_df = scaled_rfm(spark, source)
    return features_df.select(
        "customer_id", *PrincipalAxes.fit(features_df, FEATURES).projections()
    )


def segment_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segment's mean RFM measures and business label."""
    return segments.segment_labels(_assigned(spark, source))


def segment_profiles(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write a business profile per segment label as CSV and return the data read back."""
    profiles = segments.segment_profiles(segments.with_label(_assigned(spark, source)))
    output = OutputFolder.for_job(spark, out_dir, "segment-profiles")
    return output.write_summary("segment_profiles", profiles)


def _lines(spark: SparkSession, source: Source) -> DataFrame:
    return load_table(spark, source, "retail_lines")


def _assigned(spark: SparkSession, source: Source) -> DataFrame:
    features_df = segments.customer_points(_lines(spark, source))
    return segments.with_segment(features_df, segments.fit_segments(features_df))
