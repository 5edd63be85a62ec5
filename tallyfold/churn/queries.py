"""Entry points that load the subscriber table and run its reports and the churn model.

``max_training_rows`` limits the number of rows used to fit the model. There is no limit by default.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyfold.churn import exploration, model, subscribers
from tallyfold.churn.model import ChurnModel
from tallyfold.operators import evaluation, profiling, splitting
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import Source, load_table

log = logging.getLogger(__name__)


def clean_subscribers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write and return the subscribers with valid numeric total charges.

    Also writes a summary of the rows dropped, the customers kept and their churn rate.
    """
    output = OutputFolder.for_job(spark, out_dir, "clean-subscribers")
    raw_df = _load_raw_subscribers(spark, source)
    cleaned_df = output.write_table("clean_subscribers", subscribers.clean(raw_df))
    output.write_summary(
        "cleaning_summary", subscribers.cleaning_summary(raw_df, cleaned_df)
    )
    return cleaned_df


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report the data type and missing values of each column in the subscriber table."""
    return profiling.column_profile(_load_raw_subscribers(spark, source))


def describe_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for numeric subscriber columns."""
    return exploration.describe_numeric_features(_load_raw_subscribers(spark, source))


def value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each value of the churn label and the categorical columns."""
    return exploration.value_counts(
        _load_raw_subscribers(spark, source),
        [*subscribers.CATEGORICAL_COLUMNS, "churn"],
    )


def churn_by_attribute(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the churn rate for each value of every subscriber attribute."""
    return exploration.churn_by_attribute(_load_raw_subscribers(spark, source))


def churn_by_tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the churn rate for each of the four tenure bands."""
    return exploration.churn_by_tenure(_load_raw_subscribers(spark, source))


def encoded_subscribers(spark: SparkSession, source: Source) -> DataFrame:
    """Encode cleaned subscribers as numeric features; names are logged and stored as metadata."""
    cleaned_df = _load_cleaned_subscribers(spark, source)
    encoding = subscribers.fit_encoding(cleaned_df)
    log.info("subscriber features: %s", encoding.feature_names)
    return subscribers.encode(cleaned_df, encoding)


def churn_scores(
    spark: SparkSession, source: Source, max_training_rows: int | None = None
) -> DataFrame:
    """Predict the churn probability of every cleaned subscriber with gradient-boosted trees."""
    return model.churn_scores(*_split_and_train(spark, source, max_training_rows))


def top_features(
    spark: SparkSession, source: Source, max_training_rows: int | None = None
) -> DataFrame:
    """Return the churn model's top 12 features by mean gain per split."""
    _, churn_model = _split_and_train(spark, source, max_training_rows)
    return churn_model.top_features(spark)


def risk_tiers(
    spark: SparkSession, source: Source, max_training_rows: int | None = None
) -> DataFrame:
    """Compute actual churn for each quintile of predicted risk among held-out subscribers."""
    return model.risk_tiers(
        model.held_out_scores(*_split_and_train(spark, source, max_training_rows))
    )


def threshold_sweep(
    spark: SparkSession, source: Source, max_training_rows: int | None = None
) -> DataFrame:
    """Evaluate 80 decision thresholds on the held-out churn scores and flag the best F1."""
    test_scores = model.held_out_scores(
        *_split_and_train(spark, source, max_training_rows)
    )
    return evaluation.threshold_sweep(test_scores).select(
        *evaluation.SWEEP_COLUMNS, "is_best"
    )


def threshold_validation(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Tune the churn threshold on the validation set and evaluate it on the test set.

    Uses a stratified 60/20/20 train/validation/test split. Writes both threshold sweeps and a
    summary comparing the selected threshold with 0.50. Returns the sweeps.
    """
    output = OutputFolder.for_job(spark, out_dir, "churn-threshold-validation")
    split_df = model.split_subscribers(
        _load_cleaned_subscribers(spark, source), splitting.TEST_AND_VALIDATION
    )
    churn_model = ChurnModel.fit(split_df, max_training_rows)
    validation_scores = model.held_out_scores(
        split_df, churn_model, splitting.VALIDATION
    )
    test_scores = model.held_out_scores(split_df, churn_model, splitting.TEST)
    sweeps = output.write_summary(
        "threshold_sweeps", evaluation.validated_sweep(validation_scores, test_scores)
    )
    output.write_summary("chosen_threshold", evaluation.validation_summary(sweeps))
    return sweeps


def retention_targets(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    model_dir: str | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Score active subscribers with a saved churn model and write them with their risk tiers.

    If ``model_dir`` is None, a model is first trained and saved to the output folder.
    """
    output = OutputFolder.for_job(spark, out_dir, "retention-targets")
    cleaned_df = _load_cleaned_subscribers(spark, source)
    if model_dir is None:
        ChurnModel.fit(model.split_subscribers(cleaned_df), max_training_rows).save(
            output
        )
    churn_model = ChurnModel.load(OutputFolder(spark, model_dir or output.root))
    return output.write_table(
        "retention_targets", model.retention_targets(cleaned_df, churn_model)
    )


def _load_raw_subscribers(spark: SparkSession, source: Source) -> DataFrame:
    return load_table(spark, source, "telco_customers")


def _load_cleaned_subscribers(spark: SparkSession, source: Source) -> DataFrame:
    return subscribers.clean(_load_raw_subscribers(spark, source))


def _split_and_train(
    spark: SparkSession, source: Source, max_training_rows: int | None
) -> tuple[DataFrame, ChurnModel]:
    split_df = model.split_subscribers(_load_cleaned_subscribers(spark, source))
    return split_df, ChurnModel.fit(split_df, max_training_rows)
