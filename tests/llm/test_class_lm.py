"""Test the class-based language model against a per-token reference implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from tallyfold.llm import class_lm, corpus, queries, sharded_exchange
from tallyfold.llm.class_lm import END_TOKEN
from tallyfold.llm.exchange import best_classes, class_bigrams, exchange_clustering
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

NUM_CLASSES = 5


def tokenize(text):
    return [*split_words(text), END_TOKEN]


def unigram_score(counts, total, tokens):
    return sum(
        math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for t in tokens
    )


def compute_reference_scores(train_texts, rows, word_classes):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    class_counts = Counter()
    vocab_sizes = Counter(map(word_classes.get, counts))
    for token, count in counts.items():
        class_counts[word_classes[token]] += count
    transitions = Counter(
        p
        for text in train_texts
        for p in pairwise(map(word_classes.get, [END_TOKEN, *tokenize(text)]))
    )

    def token_probability(prev_token, token):
        prev_class = word_classes[prev_token]
        token_class = word_classes[token]
        pseudocount = (
            NUM_CLASSES * (class_counts[token_class] + 1) / (total + NUM_CLASSES)
        )
        transition = (transitions[prev_class, token_class] + pseudocount) / (
            class_counts[prev_class] + NUM_CLASSES
        )
        emission = (counts[token] + 0.1) / (
            class_counts[token_class] + 0.1 * (vocab_sizes[token_class] + 1)
        )
        return transition if token == END_TOKEN else transition * emission

    for doc_id, text, *_ in rows:
        tokens = tokenize(text)
        score = math.fsum(
            math.log10(token_probability(*pair))
            for pair in pairwise([END_TOKEN, *tokens])
        )
        n_known = sum(token in counts for token in tokens)
        base_score = unigram_score(counts, total, tokens)
        yield doc_id, len(tokens), n_known, base_score, score, 10 ** (
            -score / len(tokens)
        )


def get_word_classes(model, words):
    vocab_classes = dict(model.vocabulary.select("word", "class").collect())
    suffix_classes = dict(model.endings.collect())
    return {
        word: vocab_classes.get(
            word, suffix_classes.get(word[-3:], model.default_class)
        )
        for word in words
    }


def log_likelihood(bigrams, assignments):
    pair_counts = class_bigrams(bigrams, assignments, NUM_CLASSES)
    nonzero_counts = pair_counts[pair_counts > 0]
    class_counts = pair_counts.sum(axis=1)[pair_counts.any(axis=1)]
    return nonzero_counts @ np.log(nonzero_counts) - 2 * class_counts @ np.log(
        class_counts
    )


def count_bigrams(sequence):
    bigrams = np.zeros((max(sequence) + 1,) * 2)
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    return bigrams


def test_exchange_clustering_reaches_local_optimum():
    rng = np.random.default_rng(0)
    bigrams = count_bigrams(
        np.repeat(rng.integers(20, size=300), rng.integers(1, 3, size=300))
    )
    assignments = exchange_clustering(bigrams, NUM_CLASSES, max_sweeps=50)
    best_score = log_likelihood(bigrams, assignments)
    for unit in range(1, 20):
        for target in range(1, NUM_CLASSES):
            candidate = np.where(np.arange(20) == unit, target, assignments)
            assert log_likelihood(bigrams, candidate) <= best_score + 1e-6


def test_exchange_clustering_recovers_parts_of_speech():
    rng = np.random.default_rng(1)
    sentences = rng.integers(6, size=(400, 5)) + [-5, 1, 7, 13, 19]
    assignments = exchange_clustering(
        count_bigrams(sentences.clip(0).ravel()), NUM_CLASSES, max_sweeps=50
    )
    pos_classes = assignments[1:].reshape(4, 6)
    assert (pos_classes == pos_classes[:, :1]).all()
    assert sorted([assignments[0], *pos_classes[:, 0]]) == list(range(NUM_CLASSES))


def test_best_classes_matches_brute_force():
    rng = np.random.default_rng(2)
    bigrams = count_bigrams(
        np.repeat(rng.integers(40, size=600), rng.integers(1, 3, size=600))
    )
    assignments = np.append(0, rng.integers(1, NUM_CLASSES, size=39))
    one_hot = np.eye(NUM_CLASSES)[assignments]
    pair_counts = class_bigrams(bigrams, assignments, NUM_CLASSES)
    actual = best_classes(
        pair_counts,
        assignments,
        bigrams @ one_hot,
        bigrams.T @ one_hot,
        bigrams.diagonal(),
    )
    for unit in range(1, 40):
        candidates = [
            np.where(np.arange(40) == unit, target, assignments)
            for target in range(1, NUM_CLASSES)
        ]
        assert actual[unit] == 1 + np.argmax(
            [log_likelihood(bigrams, candidate) for candidate in candidates]
        )


def test_distinguishes_many_words_with_same_suffix_by_context(spark):
    # Synthetic words share a suffix, but even and odd IDs appear in different contexts.
    templates = ["see the {}ing", "{}ing is fun"]
    train_rows = [(n, templates[n % 2].format(n)) for n in range(3000)]
    swapped_rows = [(n, templates[1 - n % 2].format(n)) for n in range(3000)]
    model = class_lm.fit(make_documents(spark, train_rows * 5))
    train_scores, swapped_scores = (
        dict(
            class_lm.score(make_documents(spark, rows), model)
            .select("doc_id", "score")
            .collect()
        )
        for rows in (train_rows, swapped_rows)
    )
    assert sum(train_scores[n] > swapped_scores[n] + 1 for n in range(3000)) == 3000


def test_sharded_clustering_reaches_local_optimum(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "SHARD_TOKENS", 100)
    monkeypatch.setattr(sharded_exchange, "START_UNITS", 4)
    monkeypatch.setattr(sharded_exchange, "MERGED_KEYS", 8)
    rng = Random(3)
    texts = [
        " ".join(f"{prefix}{rng.randrange(4)}" for prefix in "abccd") for _ in range(50)
    ]
    docs = make_documents(spark, enumerate(texts)).repartition(4)
    model = class_lm.fit(docs, classes=NUM_CLASSES, min_count=1, max_sweeps=50)
    tokens = [token for text in texts for token in tokenize(text)]
    words, sequence = np.unique(tokens, return_inverse=True)
    word_classes = get_word_classes(model, words.tolist())
    bigrams = count_bigrams(sequence)
    assignments = np.array(list(word_classes.values()))
    for unit in range(1, len(words)):
        for target in range(1, NUM_CLASSES):
            candidate = np.where(np.arange(len(words)) == unit, target, assignments)
            assert (
                log_likelihood(bigrams, candidate)
                <= log_likelihood(bigrams, assignments) + 1e-6
            )
    expected = list(compute_reference_scores(texts, enumerate(texts), word_classes))
    assert_same_rows(class_lm.score(docs, model).collect(), expected)


def test_sweeps_avoid_python_reserialization_of_empty_partitions(spark, monkeypatch):
    rng = Random(4)
    docs = make_documents(
        spark, enumerate(generate_text(rng, 40, "lu") for _ in range(30))
    )
    expected = class_lm.fit(
        docs, classes=NUM_CLASSES, max_sweeps=2
    ).vocabulary.collect()
    partition_by = RDD.partitionBy
    union = RDD.union
    serializer_matches = []

    def spy_union(left, right):
        # If the serializers differ, union reserializes every partition in Python.
        serializer_matches.append(left._jrdd_deserializer == right._jrdd_deserializer)
        return union(left, right)

    monkeypatch.setattr(
        RDD, "partitionBy", lambda rdd, count: partition_by(rdd, count + 6)
    )
    monkeypatch.setattr(RDD, "union", spy_union)
    actual = class_lm.fit(docs, classes=NUM_CLASSES, max_sweeps=2).vocabulary.collect()
    assert_same_rows(actual, expected)
    assert set(serializer_matches) == {True}


@pytest.mark.parametrize("shipped_words", [0, 60, 10_000])
def test_edge_case_scores_match_reference_for_any_broadcast_size(spark, shipped_words):
    rng = Random(5)
    train_rows = [
        *make_edge_case_rows(),
        *enumerate(generate_text(rng, 40, "lu") for _ in range(30)),
        (40, "x" * 99),
    ]
    rows = [
        *train_rows,
        (50, f"{'X' * 99} Unseen KA\x1cki É"),
        (51, generate_text(rng, 9, "sh")),
    ]
    model = class_lm.fit(
        with_conflicting_columns(make_documents(spark, train_rows)),
        classes=NUM_CLASSES,
        shipped_words=shipped_words,
    )
    words = sorted({token for row in rows for token in tokenize(row[1])})
    word_classes = get_word_classes(model, words)
    actual = class_lm.score(
        with_conflicting_columns(make_documents(spark, rows)), model
    )
    assert len(model.tables.common_words) <= shipped_words
    assert_same_rows(
        actual.collect(),
        list(
            compute_reference_scores([row[1] for row in train_rows], rows, word_classes)
        ),
    )


def test_empty_input_gives_uniform_model_and_no_scores(spark):
    model = class_lm.fit(make_documents(spark, []), classes=10)
    actual = class_lm.score(make_documents(spark, [(1, "two words")]), model)
    assert_same_rows(actual.collect(), [(1, 3, 0, 0.0, -3.0, 10.0)])
    assert class_lm.score(make_documents(spark, []), model).collect() == []


def test_outperforms_unigram_baseline_on_held_out_texts(spark, medium_source):
    docs = pd.read_parquet(f"{medium_source}/documents.parquet")
    actual = docs.merge(
        queries.language_model_scores(spark, medium_source).toPandas(), validate="1:1"
    )
    assert actual["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in docs["doc_id"]
    ]
    counts = Counter(
        token
        for text in actual["text"][~actual["held_out"]]
        for token in tokenize(text)
    )
    total = counts.total()
    assert (actual["train_tokens"] == total).all()
    expected = [unigram_score(counts, total, tokenize(text)) for text in actual["text"]]
    assert actual["base_score"].tolist() == pytest.approx(expected)
    held_out = actual[actual["held_out"]]
    assert (held_out["score"] > held_out["base_score"]).mean() >= 0.9


def test_scratch_files_are_smaller_than_input_text(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        corpus, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    # Each synthetic word occurs only once, so all of them are written to scratch storage.
    texts = [" ".join(f"rareword{row}x{n}" for n in range(200)) for row in range(100)]
    docs = make_documents(spark, enumerate(texts))
    scores = class_lm.score(docs, class_lm.fit(docs, max_sweeps=1, shipped_words=0))
    assert [row["n_known"] for row in scores.collect()] == [201] * 100
    for purpose in ("token-chunks", "score-parts"):
        stored_bytes = sum(
            file.stat().st_size for file in (tmp_path / purpose).iterdir()
        )
        assert 0 < stored_bytes < sum(map(len, texts))
