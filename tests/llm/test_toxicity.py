"""Tests for toxicity feature extraction and classification. All insults are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyfold.llm import queries, toxicity
from tallyfold.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    dense_features,
    normalize_words,
)
from tallyfold.sources.tables import create_local_table
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import pairwise_auc

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_synthetic_corpus(seed, size):
    """Yield (doc_id, text) rows, adding three toxic words to every fifth text.

    The toxic words share a stem that is not in any built-in word list.
    """
    rng = Random(seed)
    for doc_id in range(size):
        words = generate_text(rng, rng.randint(5, 120)).split()
        if doc_id % 5 == 0:
            words += [f"grobz{generate_text(rng, 1)}" for _ in range(3)]
        yield doc_id, " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(900)]
    edge_labels = [
        (None, 1),
        (1, None),
        (5, 0),
        (9003, 0),
        (9003, 0),
        (9000, 0),
        (77_777, 1),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*make_synthetic_corpus(1, 900), *make_edge_case_rows()])
    )
    return toxicity.fit(
        docs,
        create_local_table(spark, labels + edge_labels, LABELS_SCHEMA),
        max_training_rows=600,
        n_trees=4,
    )


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(
        normalize_words([b"grob"]).hashes(), np.array([[0.0, 0.75]], np.float32)
    )
    texts = ["YOU “1d1ot”, a b c d e gr0b!", "you", "grob sooo", ""]
    actual = pd.DataFrame(
        dense_features(pa.array(texts), np.array([1, 1, 0, 1]), lexicon),
        columns=FEATURE_NAMES,
    )
    expected = {
        "words": [8, 1, 2, 0],
        "capitals_rate": [3 / 32, 0, 0, 0],
        "punctuation_rate": [2 / 32, 0, 0, 0],
        "stand_in_rate": [2 / 8, 0, 0, 0],
        "stretched_rate": [0, 0, 1 / 2, 0],
        "spaced_out_rate": [3 / 8, 0, 0, 0],
        "second_person_density": [1 / 8, 1, 0, 0],
        "second_person_proximity": [1 / 8, 0, 0, 0],
        "insult_density": [1 / 8, 0, 0, 0],
        "lexicon_density_0.7": [1 / 8, 0, 0, 0],
        "lexicon_density_0.85": [0, 0, 0, 0],
        "strongest_1": [0.75, 0, 0, 0],
    }
    assert actual[list(expected)].to_dict("list") == expected
    assert not actual.iloc[3].any()


def test_detects_unseen_variants_of_learned_stem(spark, model):
    scores = toxicity.score(
        make_documents(spark, make_synthetic_corpus(2, 200)), model
    ).collect()
    assert all((score >= 0.3) == (doc_id % 5 == 0) for doc_id, score in scores)


def test_edge_cases_score_low_and_long_text_is_not_truncated(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, f"{make_edge_case_rows()[-1][1]} GROBZA gr0bzi grobzo"),
    ]
    scores = toxicity.score(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()
    assert [row["doc_id"] for row in scores] == [row[0] for row in rows]
    assert all(0 <= row["score"] < 0.3 for row in scores[:-1])
    assert 0.3 <= scores[-1]["score"] <= 1
    assert toxicity.score(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, expected", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, expected):
    docs = make_documents(spark, [(1, "one"), (2, None)])
    constant_model = toxicity.fit(
        docs, create_local_table(spark, labels, LABELS_SCHEMA)
    )
    assert toxicity.score(docs, constant_model).collect() == [
        (1, expected),
        (2, expected),
    ]


def test_fit_on_two_rows_skips_calibration_but_ranks_correctly(spark):
    docs = make_documents(spark, [(1, "fine"), (2, "YOU IDIOT")])
    small_model = toxicity.fit(
        docs, create_local_table(spark, [(1, 0), (2, 1)], LABELS_SCHEMA), n_trees=2
    )
    clean_score, toxic_score = (
        row["score"] for row in toxicity.score(docs, small_model).collect()
    )
    assert small_model.calibration is None
    assert 0 <= clean_score < toxic_score <= 1


def test_held_out_scores_are_accurate_and_calibrated(spark, large_source):
    scores = queries.toxicity_scores(spark, large_source).toPandas()
    assert len(scores) == len(pd.read_parquet(f"{large_source}/documents.parquet"))
    assert scores["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores["doc_id"]
    ]
    held_out = scores[scores["held_out"]].merge(
        pd.read_parquet(f"{large_source}/labels.parquet")
    )
    assert pairwise_auc(held_out["toxic"], held_out["score"]) >= 0.97
    assert (held_out["predicted"] == held_out["toxic"]).mean() >= 0.98
    assert held_out["score"].mean() == pytest.approx(held_out["toxic"].mean(), abs=0.02)
