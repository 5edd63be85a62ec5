"""Train and evaluate fraud models on card payments. Test rows never leak into training.

Preparing model input scans the deduplicated payments several times, so materialize them first.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from tallyfold.cards.quality import LABEL, FEATURE_COLUMNS, filter_labelled
from tallyfold.functions.columns import flag
from tallyfold.operators import classifiers, evaluation, splitting
from tallyfold.operators.classifiers import Classifier, Forest, TrainingSet
from tallyfold.operators.reshape import union_by_name
from tallyfold.operators.scaling import Standardiser
from tallyfold.operators.splitting import ClassCounts
from tallyfold.session import materialize, run_concurrently
from tallyfold.sources.tables import create_local_table

# Maps features on a different scale from the components to their standardised column names.
SCALED_COLUMN_NAMES = {"time_s": "time_scaled", "amount": "amount_scaled"}

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"


@dataclass(frozen=True)
class ModelInput:
    """Payments with a ``split_name`` column, scaled using training set statistics.

    ``counts`` holds the training class counts. Models are fitted on at most ``max_training_rows``
    training rows, or all of them if None. The limit does not apply to scaling, scoring or reports.
    """

    rows: DataFrame
    counts: ClassCounts
    max_training_rows: int | None = None

    @classmethod
    def of(
        cls, split_df: DataFrame, max_training_rows: int | None = None
    ) -> ModelInput:
        """Standardise time and amount in all rows, and add class weights to the training rows."""
        aggregates = [
            *ClassCounts.aggregates(LABEL),
            *Standardiser.aggregates(list(SCALED_COLUMN_NAMES)),
        ]
        negatives, positives, *scaler_stats = (
            splitting.training_rows(split_df).agg(*aggregates).first()
        )
        scaler = Standardiser.of(list(SCALED_COLUMN_NAMES), scaler_stats)
        counts = ClassCounts(LABEL, negatives, positives)
        scaled_columns = {
            name: scaler.scaled(feature)
            for feature, name in SCALED_COLUMN_NAMES.items()
        }
        weight = when(col("split_name") == splitting.TRAIN, counts.balanced_weight())
        return cls(
            split_df.withColumns({**scaled_columns, "class_weight": weight}),
            counts,
            max_training_rows,
        )

    @cached_property
    def training_set(self) -> TrainingSet:
        """The training set, built once and shared by all models."""
        train_df = splitting.training_rows(self.rows)
        return _build_balanced_training_set(
            train_df, self.counts, _scaled_features(), self.max_training_rows
        )

    def scores(self, model: Classifier) -> DataFrame:
        """Return every payment with its fraud probability and predicted label."""
        return classifiers.with_score(self.rows, model, _scaled_features()).select(
            "payment_id",
            "amount",
            LABEL,
            "split_name",
            col("score").alias("fraud_probability"),
            flag(_predicts_fraud()).alias("predicted_label"),
        )

    def held_out_scores(
        self, model: Classifier, split_name: str = splitting.TEST
    ) -> DataFrame:
        """Return ``label`` and ``score`` for a held-out split (the test split by default)."""
        held_out_df = self.rows.filter(col("split_name") == split_name)
        scored_df = classifiers.with_score(held_out_df, model, _scaled_features())
        return scored_df.select(col(LABEL).alias("label"), "score")


def add_random_draw(distinct_payments: DataFrame) -> DataFrame:
    """Filter to labelled payments and add a pseudo-random ``draw`` for splitting and sampling."""
    return splitting.with_random_draw(
        filter_labelled(distinct_payments), distinct_payments.columns
    )


def split_payments(distinct_payments: DataFrame) -> DataFrame:
    """Assign labelled payments to an 80/20 train/test split, stratified by class."""
    return splitting.stratified_split(add_random_draw(distinct_payments), LABEL)


def fit_classifiers(model_input: ModelInput) -> dict[str, Classifier]:
    """Fit the logistic baseline and random forest concurrently and return them keyed by name."""
    training_set = model_input.training_set
    logistic, forest = run_concurrently(
        model_input.rows.sparkSession,
        lambda: classifiers.fit_logistic(training_set),
        lambda: classifiers.fit_forest(training_set),
    )
    return {LOGISTIC: logistic, FOREST: forest}


def classification_reports(scores_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Build a classification report from each model's held-out scores and union the results."""
    return union_by_name(
        evaluation.classification_report(scored_df, _predicts_fraud()).select(
            lit(name).alias("model_name"), "*"
        )
        for name, scored_df in scores_by_model.items()
    )


def coefficients(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """Return the logistic baseline's intercept and feature coefficients."""
    feature_coefficients = zip(
        FEATURE_COLUMNS, model.coefficients.toArray().tolist(), strict=True
    )
    rows = [("intercept", model.intercept), *feature_coefficients]
    return create_local_table(spark, rows, "feature_name string, coefficient double")


def top_feature_importances(
    spark: SparkSession, forest: Forest, top_n: int = 15
) -> DataFrame:
    """Return the random forest's top features by impurity-based importance."""
    return classifiers.top_features(
        spark, FEATURE_COLUMNS, classifiers.impurity_importances(forest), top_n
    )


def fit_scoring_forest(
    payments: DataFrame, max_training_rows: int | None = None
) -> Forest:
    """Fit a random forest on deduplicated labelled payments, up to ``max_training_rows`` if set.

    Trees are insensitive to scaling, so features are left unscaled and scoring needs only the
    saved model.
    """
    with_draw_df = add_random_draw(materialize(filter_labelled(payments).distinct()))
    training_set = _build_balanced_training_set(
        with_draw_df,
        ClassCounts.of(with_draw_df, LABEL),
        array(*FEATURE_COLUMNS),
        max_training_rows,
    )
    return classifiers.fit_forest(training_set)


def score_payments(payments: DataFrame, forest: Forest) -> DataFrame:
    """Score batch or streaming payments with a scoring forest, dropping rows with a null amount."""
    valid_df = payments.filter(col("amount").isNotNull())
    return classifiers.with_score(valid_df, forest, array(*FEATURE_COLUMNS)).select(
        "payment_id",
        "time_s",
        "amount",
        LABEL,
        col("score").alias("fraud_probability"),
        (col("score") >= evaluation.DEFAULT_THRESHOLD).alias("flagged"),
    )


def _build_balanced_training_set(
    train_df: DataFrame, counts: ClassCounts, features: Column, max_rows: int | None
) -> TrainingSet:
    sample_df, counts = splitting.bounded_sample(train_df, counts, max_rows)
    return TrainingSet.of(
        sample_df, counts.rows, features, LABEL, counts.balanced_weight()
    )


def _scaled_features() -> Column:
    return array(
        *[SCALED_COLUMN_NAMES.get(feature, feature) for feature in FEATURE_COLUMNS]
    )


def _predicts_fraud() -> Column:
    return col("score") > evaluation.DEFAULT_THRESHOLD
