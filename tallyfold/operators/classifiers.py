"""Class-weighted binary classifiers, trained with MLlib except for trees on large datasets."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLReadable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.operators.boosting import boost
from tallyfold.operators.ensemble import Ensemble
from tallyfold.operators.forest import fit_random_forest
from tallyfold.operators.layout import repartition_by_row_count
from tallyfold.operators.splitting import SEED
from tallyfold.session import materialize
from tallyfold.sources import storage
from tallyfold.sources.tables import create_local_table

log = logging.getLogger(__name__)

# The maximum tree depth that MLlib supports.
MAX_TREE_DEPTH = 30

# MLlib holds all forest nodes as objects in one process and needs more passes as the node count
# grows. Above this row count, an equivalent forest is trained as distributed subtrees instead.
MLLIB_FOREST_ROWS = 50_000

# MLlib's boosting passes start faster but cost more per row, which dominates above this row count.
MLLIB_BOOSTING_ROWS = 500_000

# Declaring the number of classes saves MLlib a scan and stays correct even if one class is absent.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Classifier = ProbabilisticClassificationModel | Ensemble
Forest = RandomForestClassificationModel | Ensemble
BoostedTrees = GBTClassificationModel | Ensemble


@dataclass(frozen=True)
class TrainingSet:
    """``size`` training rows of ``features``, ``label`` and ``weight``, materialized for reuse."""

    stored: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, size: int, features: Column, label_col: str, weight: Column
    ) -> TrainingSet:
        """Build a training set that is partitioned and sorted by the ``draw`` column.

        MLlib seeds its sampling per partition. Partitioning that depends only on the data makes
        the model reproducible on any cluster, and stays balanced regardless of input skew.
        """
        if not size:
            raise ValueError("there are no rows to train on")
        projected_df = df.select(
            "draw", features.alias("features"), label_col, weight.alias("weight")
        )
        training_df = (
            repartition_by_row_count(projected_df, size, "draw")
            .sortWithinPartitions("draw", "features")
            .select(
                col("features").cast("array<double>"),
                col(label_col)
                .cast("double")
                .alias("label", metadata=BINARY_LABEL_METADATA),
                "weight",
            )
        )
        return cls(materialize(training_df), size)

    @property
    def rows(self) -> DataFrame:
        """The training rows with features converted to vectors, which only MLlib requires."""
        return self.stored.withColumn("features", array_to_vector("features"))


def fit_logistic(
    training: TrainingSet, max_iterations: int = 1000
) -> LogisticRegressionModel:
    """Fit a logistic regression, minimizing total weighted log loss plus half the squared L2 norm.

    MLlib divides the loss by the total weight, which equals the row count for balanced weights,
    so the penalty is scaled to match. With a single class there is no minimum, and the model
    predicts that class for every row.
    """
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / training.size,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-8,
    )
    model = estimator.fit(training.rows)
    if math.isfinite(model.intercept):
        return model
    log.warning(
        "the training rows have one label only, so the logistic score is constant"
    )
    # With two-class metadata, MLlib assumes a constant label is 1. Clear it to infer from the data.
    return estimator.fit(training.rows.withMetadata("label", {}))


def fit_forest(training: TrainingSet, trees: int = 100, seed: int = SEED) -> Forest:
    """Fit a random forest of deep trees, each on a bootstrap sample of the full training set."""
    if training.size > MLLIB_FOREST_ROWS:
        return fit_random_forest(
            training.stored, training.size, trees, MAX_TREE_DEPTH, seed
        )
    return RandomForestClassifier(
        weightCol="weight",
        numTrees=trees,
        featureSubsetStrategy="sqrt",
        maxDepth=MAX_TREE_DEPTH,
        cacheNodeIds=True,
        seed=seed,
    ).fit(training.rows)


def fit_boosted_trees(
    training: TrainingSet,
    trees: int = 300,
    depth: int = 4,
    learning_rate: float = 0.05,
    max_bins: int = 256,
    seed: int = SEED,
) -> BoostedTrees:
    """Fit gradient-boosted trees using up to ``max_bins`` quantile bins per feature.

    Every tree is trained on all rows. Progress is checkpointed to the shared directory.
    """
    if training.size > MLLIB_BOOSTING_ROWS:
        return boost(
            training.stored, training.size, trees, depth, learning_rate, max_bins
        )
    return GBTClassifier(
        weightCol="weight",
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        maxBins=max_bins,
        seed=seed,
    ).fit(training.rows)


def impurity_importances(forest: Forest) -> list[float]:
    """Return each feature's share of the impurity decrease, averaged over the trees."""
    if isinstance(forest, Ensemble):
        return forest.importances
    return forest.featureImportances.toArray().tolist()


def mean_gain_importances(model: BoostedTrees) -> list[float]:
    """Return each feature's mean split gain over all trees (0 if unused), normalized to sum to 1.

    MLlib's importances use total gain, which favors features with many candidate splits.
    """
    if isinstance(model, Ensemble):
        return model.importances
    split_features = np.array(
        re.findall(r"If \(feature (\d+)", model.toDebugString), int
    )
    split_counts = np.bincount(split_features, minlength=model.numFeatures)
    mean_gains = model.featureImportances.toArray() / np.maximum(split_counts, 1)
    return (mean_gains / (mean_gains.sum() or 1.0)).tolist()


def save(model: Classifier, path: str) -> None:
    """Save a model, overwriting any existing model at ``path``."""
    if isinstance(model, Ensemble):
        model.save(path, mode="overwrite")
    else:
        model.write().overwrite().save(path)


def load(spark: SparkSession, path: str, mllib_type: type[MLReadable]) -> Classifier:
    """Load a tree model as ``mllib_type`` if MLlib trained it, otherwise as an ``Ensemble``."""
    is_mllib = storage.exists(spark, f"{path}/metadata")
    return (mllib_type if is_mllib else Ensemble).load(path)


def with_score(df: DataFrame, model: Classifier, features: Column) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, to a batch or streaming DataFrame."""
    if isinstance(model, Ensemble):
        return df.withColumn("score", model.probability(features))
    predictions_df = model.transform(
        df.withColumn("features", array_to_vector(features))
    )
    return predictions_df.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def top_features(
    spark: SparkSession, names: Sequence[str], importances: Sequence[float], count: int
) -> DataFrame:
    """Return the ``count`` most important features with their rank, breaking ties by name."""
    ranked = sorted(
        zip(names, importances, strict=True), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        (rank, name, float(score))
        for rank, (name, score) in enumerate(ranked[:count], 1)
    ]
    return create_local_table(
        spark, rows, "importance_rank int, feature_name string, importance double"
    )
