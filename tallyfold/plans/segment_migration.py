"""Assign current customers to historical segments and report migration between segments."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyfold.functions.columns import lookup
from tallyfold.functions.dates import timestamp_literal
from tallyfold.operators import kmeans
from tallyfold.operators.scaling import Standardiser
from tallyfold.segmentation import rfm, segments
from tallyfold.session import run_concurrently
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source, load_table

# Three months before the reports' default as-of date.
DEFAULT_CUT_OFF = datetime(2024, 2, 29, tzinfo=UTC)

MODEL_FOLDER = "model_segments"


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation model: the scaler and each segment's ID, centroid and label."""

    scaler: Standardiser
    numbers: list[int]
    centres: list[list[float]]
    labels: list[str]

    @classmethod
    def load(cls, folder: OutputFolder) -> SegmentModel:
        """Load the model saved in ``folder``."""
        params = folder.read_settings(MODEL_FOLDER)
        return cls(Standardiser(**params.pop("scaler")), **params)

    def save(self, folder: OutputFolder) -> None:
        """Save the model, overwriting any existing one."""
        folder.write_settings(MODEL_FOLDER, asdict(self))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` and its ``segment_label``; nulls if there are no segments."""
        centroid_index = (
            kmeans.nearest(rfm.FEATURES, self.centres) if self.centres else lit(None)
        )
        return rfm.with_points(customers, self.scaler).withColumns(
            {
                "segment": lookup(centroid_index, dict(enumerate(self.numbers))).cast(
                    "int"
                ),
                "segment_label": lookup(
                    centroid_index, dict(enumerate(self.labels))
                ).cast("string"),
            }
        )


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Fit segments on sales before ``cut_off`` and assign current customers to them.

    Writes the model, each customer's previous and current segment, and customer counts by previous
    and current label. Returns the customer assignments. New customers have no previous segment.
    """
    output = OutputFolder.for_job(spark, out_dir, "segment-migration")
    sales = rfm.filter_valid_sales(load_table(spark, source, "retail_lines"))
    previous_segments, current_rfm = run_concurrently(
        spark,
        lambda: _segment_and_save(
            sales.filter(col("invoice_date") < timestamp_literal(cut_off)), output
        ),
        lambda: rfm.rfm_by_customer(sales),
    )
    assignments = (
        SegmentModel.load(output)
        .assign(current_rfm)
        .join(previous_segments, "customer_id", "left")
    )
    segment_cols = ["previous_segment", "previous_label", "segment", "segment_label"]
    customers = output.write_export(
        "customers_with_segments",
        assignments.select("customer_id", *rfm.MEASURES, *segment_cols),
    )
    label_cols = ["previous_label", "segment_label"]
    transitions = customers.groupBy(*label_cols).agg(count("*").alias("customers"))
    output.write_summary("segment_moves", transitions.orderBy(*label_cols))
    return customers


def _segment_and_save(sales: DataFrame, output: OutputFolder) -> DataFrame:
    """Fit and save a segment model on ``sales``, and return each customer's segment and label."""
    customers = rfm.rfm_by_customer(sales)
    scaler = rfm.fit_scaler(customers)
    features_df = segments.materialize_points(customers, scaler)
    clustering = segments.fit_segments(features_df)
    assignments = segments.with_segment(features_df, clustering)
    labels = segments.segment_names(assignments)
    centroids = clustering.means[list(labels)].tolist()
    SegmentModel(scaler, list(labels), centroids, list(labels.values())).save(output)
    return assignments.select(
        "customer_id",
        col("segment").alias("previous_segment"),
        lookup("segment", labels).cast("string").alias("previous_label"),
    )
