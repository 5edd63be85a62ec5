"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon used for the density features is learned from the labelled data, so it covers the same
languages and slang. It is cross-fitted: each training row's features come from an out-of-fold
lexicon, so the trees learn how reliable the lexicon is on unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from tallyfold.llm.batches import (
    as_bytes,
    to_list_array,
    run_start_mask,
    sliced_udf,
    slice_by_bytes,
)
from tallyfold.llm.corpus import (
    draw,
    lowest,
    checkpoint_and_free_shuffle,
    text_or_empty,
)
from tallyfold.llm.toxicity_features import (
    STRENGTH_THRESHOLDS,
    Lexicon,
    dense_features,
    normalize_words,
    word_terms,
)
from tallyfold.operators.layout import repartition_by_row_count

FOLDS, CALIBRATION_FOLD = 5, 0
FOLD_LABEL_PAIRS = [(fold, label) for fold in range(FOLDS) for label in (0, 1)]
COUNT_BATCH_BYTES = 1 << 21

# z-score for the Wilson lower bound on the toxic fraction of the texts that contain a term.
WILSON_Z = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. With fewer than two classes, it has no trees and predicts ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 40_000,
    lexicon_size: int = 50_000,
    n_trees: int = 25,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``toxic``) marks as 0 or 1.

    Training uses at most ``max_training_rows`` labelled ids, sampled by hash, and keeps the
    ``lexicon_size`` strongest terms. Null ids and labels are skipped, an id or text with conflicting
    labels is treated as toxic, and texts are deduplicated. One of five folds is held out from the
    trees for calibration, unless either split would then be missing a class.
    """
    sample = _training_sample(docs, labels, max_training_rows)
    label_counts = {
        row[:2]: row["count"]
        for row in sample.groupBy("fold", "label").count().collect()
    }
    fold_counts = np.array(
        [label_counts.get(fold_label, 0) for fold_label in FOLD_LABEL_PAIRS]
    ).reshape(FOLDS, 2)
    prior = float(fold_counts[:, 1].sum() / max(fold_counts.sum(), 1))
    if prior in (0, 1):
        return ToxicityModel(prior)
    lexicon = _learn_lexicon(sample, fold_counts, lexicon_size)
    features_df = sample.select(
        "draw", "fold", "label", _features(lexicon, col("fold"))
    )
    features_df = checkpoint_and_free_shuffle(
        repartition_by_row_count(
            features_df, fold_counts.sum(), "draw"
        ).sortWithinPartitions("draw")
    )
    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, maxBins=128, seed=0
    )
    calibration_counts = fold_counts[CALIBRATION_FOLD]
    if not (
        calibration_counts.all()
        and (fold_counts.sum(axis=0) - calibration_counts).all()
    ):
        return ToxicityModel(prior, lexicon, gbt.fit(features_df))
    is_calibration_fold = col("fold") == CALIBRATION_FOLD
    trees = gbt.fit(features_df.filter(~is_calibration_fold))
    isotonic = IsotonicRegression(featuresCol="raw_score", predictionCol="score")
    calibration = isotonic.fit(
        _with_raw_score(features_df.filter(is_calibration_fold), trees)
    )
    return ToxicityModel(prior, lexicon, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` is toxic.

    Scores depend only on the text and require no shuffle. Null text is scored as empty text, whose
    features are all 0. Features include the strongest words as well as densities, so insults are
    not diluted in long texts. Duplicate rows and null ids each produce an output row, other columns
    are ignored, and empty input returns an empty result.
    """
    if model.trees is None:
        return docs.select("doc_id", lit(model.prior).alias("score"))
    features_df = docs.select("doc_id", _features(model.lexicon, lit(FOLDS)))
    scored = _with_raw_score(features_df, model.trees)
    if model.calibration is None:
        return scored.select("doc_id", col("raw_score").alias("score"))
    return model.calibration.transform(scored).select("doc_id", "score")


def _training_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    label = col("toxic").cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sampled_labels = lowest(doc_labels, draw("doc_id"), max_rows, "doc_id", "label")
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    distinct_texts = texts.groupBy("text").agg(F.max("label").alias("label"))
    fold = pmod(xxhash64("text"), lit(FOLDS))
    return checkpoint_and_free_shuffle(
        distinct_texts.withColumns({"draw": draw("text"), "fold": fold})
    )


def _learn_lexicon(
    sample: DataFrame, fold_counts: np.ndarray, max_terms: int
) -> Lexicon:
    """Build a lexicon of the terms that are strongly overrepresented in toxic texts."""
    count_columns = [_count_column_name(*fold_label) for fold_label in FOLD_LABEL_PAIRS]
    schema = ", ".join(["term long", *(f"{name} int" for name in count_columns)])
    partial_counts = sample.mapInArrow(_count_terms, schema)
    doc_freqs = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )

    def compute_strength(held_out_fold: int) -> Column:
        folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        n_clean, n_toxic = (
            sum(col(_count_column_name(fold, label)) for fold in folds)
            for label in (0, 1)
        )
        prior = float(
            (fold_counts[folds, 1].sum() + 1) / (fold_counts[folds].sum() + 2)
        )
        return greatest(
            (_wilson_lower_bound(n_toxic, n_clean) - prior) / (1 - prior), lit(0.0)
        )

    strengths = (
        array(*map(compute_strength, range(FOLDS + 1)))
        .cast("array<float>")
        .alias("strengths")
    )
    max_strength = array_max("strengths")
    candidate_terms = doc_freqs.filter(
        sum(col(_count_column_name(fold, 1)) for fold in range(FOLDS)) > 1
    )
    strong_terms = candidate_terms.select("term", strengths).filter(
        max_strength >= STRENGTH_THRESHOLDS[0]
    )
    table = strong_terms.orderBy(max_strength.desc(), "term").limit(max_terms).toArrow()
    terms = table["term"].to_numpy().view(np.uint64)
    strengths_by_fold = (
        table["strengths"].combine_chunks().flatten().to_numpy().reshape(-1, FOLDS + 1)
    )
    order = np.argsort(terms)
    return Lexicon(terms[order], strengths_by_fold[order])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by fold and label for every batch slice."""
    for batch in batches:
        for chunk in (
            batch[rows] for rows in slice_by_bytes(batch["text"], COUNT_BATCH_BYTES)
        ):
            words = normalize_words(as_bytes(chunk["text"]))
            word_ids, terms = word_terms(words)
            distinct_terms, term_ids = np.unique(terms, return_inverse=True)
            word_doc_keys = word_ids * np.int64(len(chunk)) + words.owners()
            word_indices, doc_indices = np.divmod(_distinct(word_doc_keys), len(chunk))
            term_doc_keys = (
                term_ids.reshape(terms.shape)[word_indices] * len(chunk)
                + doc_indices[:, None]
            )
            term_indices, doc_indices = np.divmod(
                _distinct(term_doc_keys.ravel()), len(chunk)
            )
            fold_label_indices = (
                2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
            )
            counts = np.zeros((len(FOLD_LABEL_PAIRS), len(distinct_terms)), np.int32)
            np.add.at(
                counts.ravel(),
                fold_label_indices[doc_indices] * len(distinct_terms) + term_indices,
                np.int32(1),
            )
            columns = {
                _count_column_name(*fold_label): row
                for fold_label, row in zip(FOLD_LABEL_PAIRS, counts, strict=True)
            }
            yield pa.record_batch({"term": distinct_terms.view(np.int64), **columns})


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _count_column_name(fold: int, label: int) -> str:
    return f"{('clean', 'toxic')[label]}_{fold}"


def _wilson_lower_bound(successes: Column, failures: Column) -> Column:
    trials, z = successes + failures, WILSON_Z
    spread = sqrt(successes * failures / greatest(trials, lit(1)) + z**2 / 4)
    return (successes + z**2 / 2 - z * spread) / (trials + z**2)


def _features(lexicon: Lexicon, held_out_fold: Column) -> Column:
    def extract_features(texts: pa.Array, held_out_folds: pa.Array) -> pa.Array:
        features = dense_features(texts, held_out_folds.to_numpy(), lexicon)
        return to_list_array(
            features.ravel(), features.shape[1] * np.arange(len(texts) + 1)
        )

    feature_array = sliced_udf(extract_features, "array<double>")(
        text_or_empty(), held_out_fold
    )
    return array_to_vector(feature_array).alias("features")


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )
