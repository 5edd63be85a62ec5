"""Entry points that load the card payments table and run its reports and models.

``max_training_rows`` limits the number of rows used to fit a model. There is no limit by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfold.cards import models, quality
from tallyfold.cards.models import ModelInput
from tallyfold.operators import classifiers, evaluation, profiling, splitting
from tallyfold.session import materialize_as_parquet
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.schemas import CARD_COMPONENTS
from tallyfold.sources.tables import Source, load_table

SPLIT_COLUMNS = ("payment_id", "time_s", "amount", quality.LABEL)
MODEL_COLUMNS = (*SPLIT_COLUMNS, *CARD_COMPONENTS)


def quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate rows, negative amounts and unexpected labels without dropping any rows."""
    return quality.quality_report(
        quality.count_duplicates(_load_payments(spark, source))
    )


def distinct_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Drop exact duplicate payments, keeping rows that share an id but differ in other columns."""
    return _load_payments(spark, source).distinct()


def class_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return class counts, the fraud rate and balanced class weights."""
    return quality.class_balance(distinct_payments(spark, source))


def amount_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute 50-bin density histograms of legitimate and fraudulent payment amounts."""
    return quality.amount_histogram(distinct_payments(spark, source))


def describe_numeric_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for all 30 features."""
    return profiling.describe(_load_payments(spark, source), quality.FEATURE_COLUMNS)


def approximate_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quartiles for all 30 features in a single scan, with bounded rank error."""
    return profiling.approximate_quartiles(
        _load_payments(spark, source), quality.FEATURE_COLUMNS
    )


def stratified_split(spark: SparkSession, source: Source) -> DataFrame:
    """Assign labelled payments to an 80/20 train/test split, stratified by class."""
    return _load_split_payments(spark, source, SPLIT_COLUMNS).drop("draw")


def training_features(spark: SparkSession, source: Source) -> DataFrame:
    """Standardise time and amount and add class weights, using training set statistics only."""
    return ModelInput.of(_load_split_payments(spark, source, SPLIT_COLUMNS)).rows.drop(
        "draw"
    )


def logistic_coefficients(
    spark: SparkSession, source: Source, max_training_rows: int | None = None
) -> DataFrame:
    """Fit the class-balanced logistic baseline with no held-out set and return its coefficients."""
    payments = _load_payments_with_draw(spark, source, MODEL_COLUMNS)
    model_input = ModelInput.of(
        payments.withColumn("split_name", lit(splitting.TRAIN)), max_training_rows
    )
    return models.coefficients(
        spark, classifiers.fit_logistic(model_input.training_set)
    )


def logistic_scores(
    spark: SparkSession, source: Source, max_training_rows: int | None = None
) -> DataFrame:
    """Predict the fraud probability of every labelled payment with the logistic baseline."""
    model_input = _build_model_input(spark, source, max_training_rows)
    return model_input.scores(classifiers.fit_logistic(model_input.training_set))


def forest_scores(
    spark: SparkSession, source: Source, max_training_rows: int | None = None
) -> DataFrame:
    """Predict the fraud probability of every labelled payment with the random forest."""
    model_input = _build_model_input(spark, source, max_training_rows)
    return model_input.scores(classifiers.fit_forest(model_input.training_set))


def model_comparison(
    spark: SparkSession, source: Source, max_training_rows: int | None = None
) -> DataFrame:
    """Compare per-class metrics of the logistic baseline and random forest on the same test set."""
    model_input = _build_model_input(spark, source, max_training_rows)
    scores_by_model = {
        name: model_input.held_out_scores(model)
        for name, model in models.fit_classifiers(model_input).items()
    }
    return (
        models.classification_reports(scores_by_model)
        .withColumnRenamed("report_row", "class_name")
        .filter(col("class_name").isin(*evaluation.CLASS_NAMES))
        .select(
            "model_name",
            "class_name",
            "support",
            "predicted",
            "correct",
            *evaluation.SCORES,
        )
    )


def threshold_tuning(
    spark: SparkSession, source: Source, max_training_rows: int | None = None
) -> DataFrame:
    """Evaluate 80 decision thresholds on the forest's held-out scores and flag the best F1."""
    model_input = _build_model_input(spark, source, max_training_rows)
    scored_df = model_input.held_out_scores(
        classifiers.fit_forest(model_input.training_set)
    )
    sweep = evaluation.threshold_sweep(scored_df)
    return sweep.select(*evaluation.SWEEP_COLUMNS, "is_best", "fp_change")


def threshold_validation(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Tune the random forest's threshold on the validation set and evaluate it on the test set.

    Writes both threshold sweeps and a summary comparing the selected threshold with 0.50.
    Returns the sweeps.
    """
    output = OutputFolder.for_job(spark, out_dir, "threshold-validation")
    payments = _load_payments_with_draw(spark, source, MODEL_COLUMNS)
    split_df = splitting.stratified_split(
        payments, quality.LABEL, splitting.TEST_AND_VALIDATION
    )
    model_input = ModelInput.of(split_df, max_training_rows)
    forest = classifiers.fit_forest(model_input.training_set)
    split_scores = [
        model_input.held_out_scores(forest, split_name)
        for split_name in (splitting.VALIDATION, splitting.TEST)
    ]
    sweeps = output.write_summary(
        "threshold_sweeps", evaluation.validated_sweep(*split_scores)
    )
    output.write_summary("chosen_threshold", evaluation.validation_summary(sweeps))
    return sweeps


def feature_importance(
    spark: SparkSession, source: Source, max_training_rows: int | None = None
) -> DataFrame:
    """Return the random forest's 15 most important features."""
    forest = classifiers.fit_forest(
        _build_model_input(spark, source, max_training_rows).training_set
    )
    return models.top_feature_importances(spark, forest)


def train_scoring_forest(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train and save a random forest for scoring new payments, and return its top features."""
    forest = models.fit_scoring_forest(_load_payments(spark, source), max_training_rows)
    classifiers.save(forest, OutputFolder(spark, out_dir).path("scoring_forest"))
    return models.top_feature_importances(spark, forest)


def _load_payments(spark: SparkSession, source: Source) -> DataFrame:
    return load_table(spark, source, "card_payments")


def _load_payments_with_draw(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Materialize distinct labelled payments with ``draw`` and only the columns used downstream."""
    payments = models.add_random_draw(distinct_payments(spark, source))
    return materialize_as_parquet(payments.select(*columns, "draw"), "drawn-payments")


def _load_split_payments(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> DataFrame:
    return splitting.stratified_split(
        _load_payments_with_draw(spark, source, columns), quality.LABEL
    )


def _build_model_input(
    spark: SparkSession, source: Source, max_training_rows: int | None
) -> ModelInput:
    return ModelInput.of(
        _load_split_payments(spark, source, MODEL_COLUMNS), max_training_rows
    )
