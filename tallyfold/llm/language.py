"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are TF-IDF vectors of hashed n-grams. The weights are learned by FTRL-Proximal with
elastic-net penalties (McMahan et al., 2013), and temperature scaling calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from tallyfold.llm.batches import (
    as_strings,
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
    run_start_mask,
    segment_sums,
    sliced_udf,
    slice_by_bytes,
)
from tallyfold.llm.corpus import (
    draw,
    lowest,
    configure_text_session,
    quoted_column,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
SPACE = np.uint32(ord(" "))
MULTIPLIER = np.uint32(0x9E3779B1)

# Every fifth sampled row per language is held out from training to select the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.05, 20, 121)

FITTED_SCHEMA = "cells array<long>, weights array<float>, temperature double"


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` has its ``features`` and ``values`` at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and values of one row."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.features[row_slice], self.values[row_slice]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by ``weights.T``, giving one output column per row of ``weights``."""
        sums = [
            segment_sums(row[self.features] * self.values, self.bounds)
            for row in weights
        ]
        return np.stack(sums, axis=1).astype(np.float64)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with per-weight learning rates ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, rows: SparseRows, labels: np.ndarray, classes: int, order: Sequence[int]
    ) -> np.ndarray:
        """Train online on the rows in ``order`` and return softmax weights by class and feature."""
        z, grad_sq_sum = np.zeros((2, NUM_FEATURES, classes), np.float32)
        for row in np.tile(order, self.epochs):
            active, values = rows.row(row)
            active_z = z[active]
            old_sq_sum = grad_sq_sum[active]
            weights = self._weights(active_z, old_sq_sum)
            error = softmax(values @ weights)
            error[labels[row]] -= 1
            gradient = np.outer(values, error)
            grad_sq_sum[active] = new_sq_sum = old_sq_sum + gradient**2
            sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha
            z[active] = active_z + gradient - sigma * weights
        return np.ascontiguousarray(self._weights(z, grad_sq_sum).T)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the closed-form minimiser, which is exactly 0 wherever ``abs(z) <= l1``."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with 1 MB of ``weights`` per language, regardless of corpus size."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its calibrated probability."""
        if not self.languages:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        probs = softmax(tf_idf(texts, self.idf).times(self.weights) / self.temperature)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False)
        predicted = np.where(is_classifiable, probs.argmax(axis=1), len(self.languages))
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predicted),
            score=np.where(is_classifiable, probs.max(axis=1), 0.0),
        )


def fit(
    docs: DataFrame, *, max_training_rows: int = 6000, ftrl: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies use all those rows. The weights and temperature are fitted on a hash-based
    sample of at most ``max_training_rows``, balanced across languages. A single task collects the
    sample, trains on it and returns only the nonzero weights. If no row qualifies, the model has
    no languages and always predicts ``und``.
    """
    if max_training_rows < 1:
        raise ValueError("the fit needs a training row or more")
    configure_text_session(docs.sparkSession)
    labelled = docs.select(
        "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter())
    lang_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    languages = list(lang_counts)
    if not languages:
        return LanguageModel([], np.ones(0), np.zeros((0, NUM_FEATURES)), 1.0)
    idf = _inverse_document_frequencies(labelled, sum(lang_counts.values()))

    def extract_features(texts: pa.Array) -> pa.Array:
        bounds, features, values = tf_idf(texts, idf)
        return to_struct_array(
            features=to_list_array(features, bounds),
            values=to_list_array(values, bounds),
        )

    # Scale the sampling priority by the language's row count so that languages are sampled evenly.
    lang_count = map_from_arrays(lit(languages), lit(list(lang_counts.values())))[
        col("lang")
    ]
    priority = draw("doc_id", "text") * lang_count
    vector = sliced_udf(extract_features, "features array<int>, values array<float>")(
        "text"
    ).alias("vector")
    sample = lowest(labelled, priority, max_training_rows, "lang", vector).coalesce(1)
    fitted = sample.mapInArrow(
        partial(_train, languages, ftrl), FITTED_SCHEMA
    ).toArrow()
    flat_indices, nonzero_weights, temperature = (
        column[0] for column in fitted.columns
    )
    weights = np.zeros((len(languages), NUM_FEATURES), np.float32)
    weights.ravel()[flat_indices.values.to_numpy()] = nonzero_weights.values.to_numpy()
    return LanguageModel(languages, idf, weights, temperature.as_py())


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on the full ``text``.

    Text that is null, empty or has no letters gets ``und`` with score 0. Ties between languages are
    broken in code point order. All rows are kept, including duplicates, and existing columns with
    the same names are overwritten. Empty input returns an empty result.
    """
    return with_struct_fields(docs, _prediction(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. A model with no languages drops only texts without letters.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    allowed_languages = model.languages if languages is None else list(languages)
    temp_name = unique_column_name(docs, "found")
    prediction = col(temp_name)
    is_accepted = prediction["lang_pred"].isin(allowed_languages) & (
        prediction["score"] >= min_score
    )
    scored = docs.withColumn(temp_name, _prediction(model))
    return scored.filter(is_accepted).select(*map(quoted_column, docs.columns))


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed 1-, 2- and 3-grams of each lower-cased word, including word boundaries.

    Every non-letter ASCII character is a word separator. Each key packs the text index into its
    high bits and the feature into its low bits, so a whole slice is counted with a single sort.
    """
    padded = [f" {text.lower()} " for text in as_strings(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    in_word = (code_points > 127) | (code_points - np.uint32(ord("a")) < 26)
    code_points = np.where(in_word, code_points, SPACE)
    text_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
    key_prefixes = np.repeat(text_prefixes[:-1], [len(text) for text in padded])
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset, is_ngram in enumerate(
        [in_word, in_word[:-1] | in_word[1:], in_word[1:-1]]
    ):
        hashes = (hashes[:-1] ^ code_points[offset:]) * MULTIPLIER
        keys.append(
            (key_prefixes[: len(hashes)] | hashes >> (32 - FEATURE_BITS))[is_ngram]
        )
    keys = np.concatenate(keys)
    keys.sort()
    starts = np.flatnonzero(run_start_mask(keys))
    distinct = keys[starts]
    counts = np.diff(starts, append=len(keys))
    features = (distinct & (NUM_FEATURES - 1)).view(np.int32)
    return SparseRows(
        np.searchsorted(distinct, text_prefixes), features, counts.astype(np.float32)
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
    bounds, features, counts = ngram_counts(texts)
    values = (1 + np.log(counts)) * idf[features]
    norms = np.sqrt(segment_sums(values**2, bounds))
    return SparseRows(bounds, features, values / np.repeat(norms, np.diff(bounds)))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no rows.

    Labels are smoothed as in Platt scaling to avoid overconfidence on a small, error-free sample.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    classes = logits.shape[1]
    targets = np.eye(classes)[labels] * (1 - smoothing) + smoothing / classes

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(TEMPERATURES, key=loss))


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _prediction(model: LanguageModel) -> Column:
    return sliced_udf(model.predict, "lang_pred string, score double")(
        text_or_empty(), _has_letter()
    )


def _inverse_document_frequencies(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for texts in (batch["text"] for batch in batches):
            for rows in slice_by_bytes(texts):
                np.add.at(doc_freqs, ngram_counts(texts[rows]).features, 1)
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": seen, "holders": doc_freqs[seen]})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _train(
    languages: list[str], ftrl: Ftrl, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on the whole sample's ``lang`` and ``vector`` and yield one ``FITTED_SCHEMA`` row."""
    sample = pa.concat_batches(list(batches))
    features, values = sample["vector"].flatten()
    bounds = lengths_to_offsets(features.value_lengths())
    rows = SparseRows(
        bounds, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
    labels = np.array(
        [languages.index(language) for language in sample["lang"].to_pylist()]
    )
    is_holdout = _stratified_holdout_mask(labels, CALIBRATION_STRIDE)
    order = np.random.default_rng(0).permutation(np.flatnonzero(~is_holdout))
    weights = ftrl.fit(rows, labels, len(languages), order)
    holdout_rows = map(rows.row, np.flatnonzero(is_holdout))
    logits = np.array(
        [weights[:, active] @ row_values for active, row_values in holdout_rows],
        np.float64,
    )
    flat_indices = np.flatnonzero(weights)
    yield pa.record_batch(
        {
            "cells": to_list_array(flat_indices, [0, len(flat_indices)]),
            "weights": to_list_array(
                weights.ravel()[flat_indices], [0, len(flat_indices)]
            ),
            "temperature": [fit_temperature(logits, labels[is_holdout])],
        }
    )


def _stratified_holdout_mask(labels: np.ndarray, stride: int) -> np.ndarray:
    is_holdout = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        is_holdout[np.flatnonzero(labels == label)[stride - 1 :: stride]] = True
    return is_holdout
