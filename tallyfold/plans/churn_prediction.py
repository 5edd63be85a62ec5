"""Train the churn model, tune its threshold, rank its features and publish its metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyfold.churn import exploration, model, subscribers
from tallyfold.churn.model import ChurnModel
from tallyfold.operators import evaluation
from tallyfold.session import run_concurrently
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source, load_table

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train, evaluate and save the churn model.

    Writes the data overview, the model and its reports, and returns the metrics summary.
    ``max_training_rows`` caps the size of the training set.
    """
    out = OutputFolder.for_job(spark, out_dir, "churn-prediction")
    raw = load_table(spark, source, "telco_customers")
    split = model.split_subscribers(subscribers.clean(raw))
    churn_model, _ = run_concurrently(
        spark,
        lambda: ChurnModel.fit(split, max_training_rows),
        lambda: _publish_overview(raw, out),
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: _publish_model_reports(split, churn_model, out),
        lambda: churn_model.save(out),
    )
    return metrics


def _publish_overview(raw: DataFrame, out: OutputFolder) -> None:
    cleaned = subscribers.clean(raw)
    outputs = out.write_all(
        summaries={
            "cleaning_summary": subscribers.cleaning_summary(raw, cleaned),
            "churn_counts": exploration.value_counts(cleaned, ["churn"]),
            "churn_by_contract": exploration.churn_by_attribute(cleaned, ["contract"]),
        }
    )
    log.info("cleaned subscribers: %s", outputs["cleaning_summary"].first().asDict())


def _publish_model_reports(
    split: DataFrame, churn_model: ChurnModel, out: OutputFolder
) -> DataFrame:
    holdout_scores = model.held_out_scores(split, churn_model)
    outputs = out.write_all(
        summaries={
            "threshold_sweep": evaluation.threshold_sweep(holdout_scores),
            "feature_importance": churn_model.top_features(out.spark),
            "risk_tiers": model.risk_tiers(holdout_scores),
        }
    )
    metrics = model.metrics_summary(
        outputs["threshold_sweep"],
        evaluation.roc_auc(holdout_scores),
        outputs["risk_tiers"],
        churn_model.importance_share("contract"),
    )
    return out.write_summary("metrics_summary", metrics)
