"""Test cached token counts against SentencePiece and Hugging Face tokenizers."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256

import pandas as pd
import pytest
import sentencepiece
import tokenizers

from tallyfold.llm import queries, token_counts
from tallyfold.llm.corpus import tokenizer_file
from tallyfold.llm.token_counts import CACHE_SCHEMA, TokenCounter, count_tokens
from tallyfold.sources.tables import create_local_table
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(tokenizer_file(queries.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def measure(counter):
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=counter.model)
    return lambda text: (len((text or "").encode()), len(tokenizer.encode(text or "")))


@pytest.mark.parametrize("broadcast_misses", [0, 100])
def test_counts_edge_case_rows_and_caches_each_text_once(
    spark, counter, measure, tmp_path, monkeypatch, broadcast_misses
):
    monkeypatch.setattr(token_counts, "BROADCAST_MISSES", broadcast_misses)
    rows = [*make_edge_case_rows(), (1, "<s> Text </s>"), (2, "<s> text </s>")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = count_tokens(docs, counter, f"{tmp_path}/cache")
    assert_same_rows(actual.collect(), [(row[0], *measure(row[1])) for row in rows])
    assert spark.read.parquet(f"{tmp_path}/cache").count() == len(
        {row[1] or "" for row in rows}
    )


def test_reuses_cache_hits_and_appends_only_misses(spark, counter, measure, tmp_path):
    # Seed the cache with a duplicated fake count to verify that hits are not re-tokenized.
    cached_rows = [(sha256(b"known").digest(), 777, counter.version)] * 2
    cache_path = f"{tmp_path}/cache"
    create_local_table(spark, cached_rows, CACHE_SCHEMA).write.parquet(
        cache_path, partitionBy="tokenizer_digest"
    )
    docs = make_documents(spark, [(1, "known"), (2, "new"), (3, "new")])
    for _ in range(2):
        actual = sorted(count_tokens(docs, counter, cache_path).collect())
        assert actual == [(1, 5, 777), (2, *measure("new")), (3, *measure("new"))]
        assert spark.read.parquet(cache_path).count() == 3


def test_shared_cache_isolates_counts_by_tokenizer(spark, counter, measure, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    text = "1234567890 <|endoftext|>"
    expected = len(
        tokenizers.Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False)
    )
    docs = make_documents(spark, [(1, text)])
    actual = [
        count_tokens(docs, token_counter, str(tmp_path)).first()["n_tokens"]
        for token_counter in (counter, TokenCounter.from_file(path))
    ]
    assert actual == [measure(text)[1], expected]
    assert actual[0] != actual[1]
    assert replace(counter, model=counter.model + b"\0").version != counter.version


def test_empty_input_returns_no_rows(spark, counter):
    assert count_tokens(make_documents(spark, []), counter).collect() == []


def test_report_flags_texts_exceeding_context_window(spark, medium_source, measure):
    rows = pd.read_parquet(f"{medium_source}/documents.parquet").itertuples()
    expected = [
        (row.doc_id, *(sizes := measure(row.text)), sizes[1] > 4096) for row in rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.document_token_counts(spark, medium_source).collect(), expected
    )
