"""Validate card payments, train a baseline and a random forest, and tune the decision threshold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyfold.cards import models, quality
from tallyfold.cards.models import ModelInput
from tallyfold.operators import evaluation, splitting
from tallyfold.session import materialize, run_concurrently, materialize_as_parquet
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source, load_table

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train and evaluate the card fraud models.

    Writes the data and model reports, and returns the random forest's KPI summary, with undefined
    ratios reported as 0. ``max_training_rows`` caps the size of the training set.
    """
    out = OutputFolder.for_job(spark, out_dir, "fraud-detection")
    raw = load_table(spark, source, "card_payments")
    payments = materialize_as_parquet(
        splitting.with_random_draw(quality.count_duplicates(raw), raw.columns),
        "drawn-payments",
    )
    *_, kpis = run_concurrently(
        spark,
        lambda: publish_quality_report(payments, out),
        lambda: _publish_class_overview(payments, out),
        lambda: _publish_model_reports(payments, out, max_training_rows),
    )
    return kpis


def publish_quality_report(payments: DataFrame, out: OutputFolder) -> None:
    """Write the quality report for payments with duplicate counts and warn on each failed check."""
    for check in out.write_summary(
        "quality_report", quality.quality_report(payments)
    ).collect():
        if not check["passed"]:
            log.warning(
                "check %s failed: observed %d", check["check_name"], check["observed"]
            )


def _publish_class_overview(payments: DataFrame, out: OutputFolder) -> None:
    out.write_all(
        summaries={
            "class_balance": quality.class_balance(payments),
            "amount_histogram": quality.amount_histogram(payments),
        }
    )


def _publish_model_reports(
    payments: DataFrame, out: OutputFolder, max_training_rows: int | None
) -> DataFrame:
    split = splitting.stratified_split(quality.filter_labelled(payments), quality.LABEL)
    data = ModelInput.of(split, max_training_rows)
    classifiers = models.fit_classifiers(data)
    holdout_scores = {
        name: materialize(data.held_out_scores(clf))
        for name, clf in classifiers.items()
    }
    forest_scores = holdout_scores[models.FOREST]
    sweep = evaluation.threshold_sweep(forest_scores)
    auc = evaluation.roc_auc(forest_scores).fillna(0.0, "roc_auc")
    outputs = out.write_all(
        summaries={
            "classification_reports": models.classification_reports(holdout_scores),
            "threshold_sweep": sweep,
            "threshold_tradeoff": evaluation.threshold_tradeoff(sweep),
            "kpi_summary": evaluation.detection_kpis(sweep, auc),
            "feature_importance": models.top_feature_importances(
                out.spark, classifiers[models.FOREST]
            ),
        }
    )
    return outputs["kpi_summary"]
