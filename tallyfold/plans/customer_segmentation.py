"""Segment retail customers by recency, frequency and monetary value, and export the assignments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.kmeans import fit_kmeans
from tallyfold.operators.pca import PrincipalAxes
from tallyfold.segmentation import rfm, segments
from tallyfold.session import run_concurrently
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source, load_table

log = logging.getLogger(__name__)


def run(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """Cluster the retail customers into five named segments.

    Writes the k-means sweep, PCA projection, segment profiles and segmented customers, and returns
    the segmented customers.
    """
    out = OutputFolder.for_job(spark, out_dir, "customer-segmentation")
    lines = load_table(spark, source, "retail_lines")
    purchases = rfm.purchase_totals(rfm.filter_valid_sales(lines))
    points = segments.materialize_points(rfm.rfm_from_totals(purchases))
    models, pca, cleaning_summary = run_concurrently(
        spark,
        lambda: fit_kmeans(points, rfm.FEATURES, segments.SWEEP_COUNTS),
        lambda: PrincipalAxes.fit(points, rfm.FEATURES),
        lambda: out.write_summary(
            "cleaning_summary", rfm.cleaning_summary(lines, purchases)
        ),
    )
    log.info("cleaned invoice lines: %s", cleaning_summary.first().asDict())
    segmented = segments.with_label(
        segments.with_segment(points, models[segments.NUM_SEGMENTS])
    )
    customers = segmented.select(
        "customer_id", *rfm.MEASURES, "segment", "segment_label"
    )
    outputs = out.write_all(
        exports={
            "customers_with_segments": customers,
            "projection": segmented.select(
                "customer_id", *pca.projections(), "segment_label"
            ),
        },
        summaries={
            "cluster_sweep": segments.sweep_report(points, models),
            "principal_components": segments.component_table(spark, pca),
            "segment_profiles": segments.segment_profiles(customers),
        },
    )
    return outputs["customers_with_segments"]
