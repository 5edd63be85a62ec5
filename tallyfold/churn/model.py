"""The churn model: class-weighted gradient-boosted trees and their feature encoding."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyfold.churn import subscribers
from tallyfold.churn.subscribers import LABEL
from tallyfold.functions.columns import flag
from tallyfold.functions.formats import format_decimal, format_percent
from tallyfold.functions.numbers import ratio
from tallyfold.operators import classifiers, splitting, tiers
from tallyfold.operators.classifiers import BoostedTrees, TrainingSet
from tallyfold.operators.encoding import OneHotEncoding
from tallyfold.operators.evaluation import DEFAULT_THRESHOLD
from tallyfold.operators.reshape import name_value_rows
from tallyfold.operators.splitting import ClassCounts
from tallyfold.session import materialize, run_concurrently
from tallyfold.sources.outputs import OutputFolder

TREES_FOLDER = "model_trees"
ENCODING_FOLDER = "model_encoding"

# Fill value for numeric nulls. It is below all real values, so a tree split can isolate nulls.
MISSING_SENTINEL = -1e300


@dataclass(frozen=True)
class ChurnModel:
    """The fitted one-hot encoding and gradient-boosted trees used to score cleaned subscribers."""

    encoding: OneHotEncoding
    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        split_df: DataFrame,
        max_training_rows: int | None = None,
        **gbt_params: float,
    ) -> ChurnModel:
        """Fit the model on the training rows from :func:`split_subscribers`.

        The trees are fitted on at most ``max_training_rows`` rows, or all of them if None.
        ``gbt_params`` overrides the hyperparameters of :func:`classifiers.fit_boosted_trees`.
        """
        train_df = splitting.training_rows(split_df)
        encoding, counts = run_concurrently(
            split_df.sparkSession,
            lambda: subscribers.fit_encoding(train_df),
            lambda: ClassCounts.of(train_df, LABEL),
        )
        sample_df, counts = splitting.bounded_sample(
            train_df, counts, max_training_rows
        )
        features = encoding.features(MISSING_SENTINEL)
        weight = counts.positive_weight()
        training_set = TrainingSet.of(sample_df, counts.rows, features, LABEL, weight)
        return cls(encoding, classifiers.fit_boosted_trees(training_set, **gbt_params))

    @classmethod
    def load(cls, folder: OutputFolder) -> ChurnModel:
        """Load the model saved in ``folder``."""
        encoding = OneHotEncoding(**folder.read_settings(ENCODING_FOLDER))
        trees = classifiers.load(
            folder.spark, folder.path(TREES_FOLDER), GBTClassificationModel
        )
        return cls(encoding, trees)

    def save(self, folder: OutputFolder) -> None:
        """Save the trees and their encoding, overwriting any existing model."""
        folder.write_settings(ENCODING_FOLDER, asdict(self.encoding))
        classifiers.save(self.trees, folder.path(TREES_FOLDER))

    def with_score(self, cleaned_df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted churn probability."""
        return classifiers.with_score(
            cleaned_df, self.trees, self.encoding.features(MISSING_SENTINEL)
        )

    @cached_property
    def importances(self) -> list[float]:
        """Each feature's mean gain per split, normalised by the sum over all features."""
        return classifiers.mean_gain_importances(self.trees)

    def importance_share(self, column: str) -> float:
        """Return the total importance of a categorical column's one-hot features."""
        return sum(
            (self.importances[index] for index in self.encoding.positions(column)), 0.0
        )

    def top_features(self, spark: SparkSession, top_n: int = 12) -> DataFrame:
        """Return the most important features, with the contract type's share of importance."""
        top_df = classifiers.top_features(
            spark, self.encoding.feature_names, self.importances, top_n
        )
        return top_df.withColumn(
            "contract_share", lit(self.importance_share("contract"))
        )


def split_subscribers(
    cleaned_df: DataFrame,
    held_out_fractions: Mapping[str, Fraction] = splitting.TEST_ONLY,
) -> DataFrame:
    """Label the cleaned subscribers and assign a stratified split, holding out 20% by default."""
    with_draw_df = splitting.with_random_draw(
        cleaned_df.withColumn(LABEL, subscribers.churn_flag()), ["customer_id"]
    )
    return splitting.stratified_split(with_draw_df, LABEL, held_out_fractions)


def churn_scores(split_df: DataFrame, model: ChurnModel) -> DataFrame:
    """Return every subscriber's churn probability and predicted label."""
    return model.with_score(split_df).select(
        "customer_id",
        LABEL,
        "split_name",
        col("score").alias("churn_probability"),
        flag(col("score") >= DEFAULT_THRESHOLD).alias("predicted_label"),
    )


def held_out_scores(
    split_df: DataFrame, model: ChurnModel, split_name: str = splitting.TEST
) -> DataFrame:
    """Return ``label`` and ``score`` for a held-out split, materialized so inference runs once."""
    scored_df = model.with_score(splitting.held_out_rows(split_df, split_name))
    return materialize(scored_df.select(col(LABEL).alias("label"), "score"))


def risk_tiers(scored_df: DataFrame) -> DataFrame:
    """Compute actual churn for each quintile of predicted risk, given held-out scores."""
    return tiers.tier_outcomes(scored_df).withColumnsRenamed(
        {
            "row_count": "customers",
            "positives": "churned",
            "positive_rate_pct": "churn_rate_pct",
        }
    )


def retention_targets(cleaned_df: DataFrame, model: ChurnModel) -> DataFrame:
    """Score active subscribers and assign each to one of five churn risk tiers."""
    output_columns = ("customer_id", "contract", "monthly_charges")
    scored_df = model.with_score(
        cleaned_df.filter(subscribers.churn_flag() == 0)
    ).select(*output_columns, "score")
    return tiers.with_exact_tiers(materialize(scored_df)).select(
        *output_columns, col("score").alias("churn_probability"), "risk_tier"
    )


def metrics_summary(
    sweep: DataFrame, auc: DataFrame, tier_rates: DataFrame, contract_share: float
) -> DataFrame:
    """Return nine formatted summary metrics for a churn model."""

    def metric_at(threshold_condition: Column, name: str) -> Column:
        return F.max(when(threshold_condition, col(name)))

    def format_tier_churn_rate(tier_name: str) -> Column:
        tier_df = tier_rates.filter(col("risk_tier") == tier_name)
        return format_percent(tier_df.select(ratio("churned", "customers")).scalar(), 1)

    is_default = col("threshold") == DEFAULT_THRESHOLD
    is_best = col("is_best")
    metrics = {
        "ROC-AUC": format_decimal(auc.select("roc_auc").scalar(), 3),
        "Recall@0.50": format_percent(metric_at(is_default, "recall_score"), 1),
        "Precision@0.50": format_percent(metric_at(is_default, "precision_score"), 1),
        "F1-opt threshold": format_decimal(metric_at(is_best, "threshold"), 2),
        "Recall@F1-opt": format_percent(metric_at(is_best, "recall_score"), 1),
        "Precision@F1-opt": format_percent(metric_at(is_best, "precision_score"), 1),
        "Contract importance share": format_percent(lit(contract_share), 1),
        "High-tier churn": format_tier_churn_rate(tiers.RISK_TIERS[-1]),
        "Low-tier churn": format_tier_churn_rate(tiers.RISK_TIERS[0]),
    }
    return name_value_rows(sweep, metrics, "metric", "metric_value")
