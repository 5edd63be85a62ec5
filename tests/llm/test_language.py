"""Test language identification: features, training, calibration and held-out accuracy."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyfold.llm import language, queries
from tallyfold.llm.corpus import in_fold
from tallyfold.llm.language import Ftrl
from tests.llm.support import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_labelled_rows(seed, num_rows):
    rng = Random(seed)
    langs = rng.choices(list(SYLLABLES), [10, 2, 1], k=num_rows)
    return [
        (n, generate_text(rng, rng.randint(3, 40), lang), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*make_labelled_rows(1, 600), *make_edge_case_rows()])
    )
    return language.fit(docs, max_training_rows=90)


def test_ngram_counts_match_reference():
    texts = ["Aba aba, b", "", "7", "éÉé"]
    offsets, _, counts = language.ngram_counts(pa.array(texts))
    for row, words in enumerate([["aba", "aba", "b"], [], [], ["ééé"]]):
        padded = [(f" {word} ", n) for word in words for n in (1, 2, 3)]
        ngrams = Counter(
            word[i : i + n] for word, n in padded for i in range(len(word) + 1 - n)
        )
        del ngrams[" "]
        assert sorted(counts[offsets[row] : offsets[row + 1]]) == sorted(
            ngrams.values()
        )


def test_l1_penalty_sparsifies_weights_without_losing_accuracy():
    _, texts, langs = zip(*make_labelled_rows(2, 200), strict=True)
    features = language.tf_idf(
        pa.array(texts), np.ones(language.NUM_FEATURES, np.float32)
    )
    labels = np.unique(langs, return_inverse=True)[1]
    dense, sparse = (
        Ftrl(l1=l1).fit(features, labels, 3, range(200)) for l1 in (0, 0.3)
    )
    assert np.count_nonzero(sparse) < np.count_nonzero(dense) / 2
    assert (features.times(sparse).argmax(axis=1) == labels).all()


def test_fit_temperature_recovers_sampling_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (20_000, 3))
    labels = (logits / 3 + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(logits, labels) == pytest.approx(3, rel=0.08)


def test_small_training_sample_covers_rare_languages(spark, model):
    actual = language.predict_language(
        make_documents(spark, make_labelled_rows(3, 200)), model
    ).collect()
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in actual
    )


def test_prediction_does_not_truncate_long_text(spark, model):
    text = "ka " + "12 " * 400_000 + generate_text(Random(0), 300, "sh")
    assert (
        language.predict_language(make_documents(spark, [(1, text)]), model).first()[
            "lang_pred"
        ]
        == "sh"
    )


def test_rows_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    actual = language.predict_language(docs, model).collect()
    assert [row["lang_pred"] for row in actual] == [
        *["und"] * 3,
        *["ka"] * 4,
        "und",
        "und",
        "ka",
    ]
    assert all((row["score"] == 0) == (row["lang_pred"] == "und") for row in actual)
    rows_with_letters = [
        row for row, pred in zip(docs.collect(), actual) if pred["lang_pred"] == "ka"
    ]
    assert language.filter_by_language(docs, model).collect() == rows_with_letters
    assert language.filter_by_language(docs, model, languages=["lu"]).collect() == []


def test_model_fit_without_labels_predicts_undetermined(spark, model):
    docs = make_documents(spark, [(1, "words"), (2, "123")])
    untrained_model = language.fit(docs)
    assert (
        language.predict_language(docs, untrained_model)
        .select("lang_pred", "score")
        .collect()
        == [("und", 0)] * 2
    )
    assert language.filter_by_language(docs, untrained_model).select(
        "doc_id"
    ).collect() == [(1,)]
    assert language.predict_language(make_documents(spark, []), model).collect() == []


def test_held_out_labels_do_not_leak(spark, tmp_path):
    docs = make_documents(spark, make_labelled_rows(5, 200))
    tampered_df = docs.withColumn(
        "lang", when(in_fold(4, 2), "xx").otherwise(col("lang"))
    )
    for name, df in (("plain", docs), ("tampered", tampered_df)):
        df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    results = [
        queries.languages(spark, f"{tmp_path}/{name}") for name in ("plain", "tampered")
    ]
    assert_same_rows(*(result.collect() for result in results))


def test_held_out_accuracy_meets_threshold(spark, medium_source):
    ground_truth = pd.read_parquet(f"{medium_source}/documents.parquet")
    actual = (
        queries.languages(spark, medium_source)
        .toPandas()
        .merge(ground_truth, validate="1:1")
    )
    held_out = actual[actual["held_out"]]
    assert len(actual) == len(ground_truth)
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98
