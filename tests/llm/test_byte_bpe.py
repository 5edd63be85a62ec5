"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

from __future__ import annotations

import base64
import struct
from hashlib import sha256

import pandas as pd
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import byte_bpe, queries
from tallyfold.llm.byte_bpe import ByteBpe
from tallyfold.llm.corpus import tokenizer_file
from tallyfold.sources.tables import create_local_table
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

GPT2_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
FRAGMENTS = [
    *"ab1 \n\t\x1c\x85 　.'、漢é😀",
    "'s",
    "'ll",
    "  ",
    "\r\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(tokenizer_file(queries.ENCODING_RANKS))


@pytest.fixture(scope="module")
def cut_everywhere(vocabulary):
    return ByteBpe(vocabulary.ranks, chunk_chars=1)


@pytest.fixture(scope="module")
def library(vocabulary):
    lines = map(bytes.split, vocabulary.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_chunking_at_every_safe_boundary_preserves_token_ids(
    cut_everywhere, library, text
):
    assert cut_everywhere.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("unit", ["ab", "\n", " ", "漢字、"])
def test_round_trips_long_runs_of_whitespace_or_non_whitespace(vocabulary, unit):
    text = "x" + unit * 1_200_000 + "y"
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, library):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    actual = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"] == (row["text"] or "").encode()
        assert row["record"] == "extra"


def test_decode_returns_raw_bytes_and_preserves_nulls(spark, vocabulary, library):
    first_id, *_ = library.encode_ordinary("😀")
    ids_df = create_local_table(
        spark, [([first_id],), (None,), ([],)], "token_ids array<int>"
    )
    actual = [row["decoded"] for row in byte_bpe.decode(ids_df, vocabulary).collect()]
    assert actual == [library.decode_single_token_bytes(first_id), None, b""]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert byte_bpe.round_trip(make_documents(spark, []), vocabulary).collect() == []


def test_checksums_match_tiktoken(spark, medium_source, library):
    expected = []
    for row in pd.read_parquet(f"{medium_source}/documents.parquet").itertuples():
        ids = library.encode_ordinary(row.text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        expected.append(
            (row.doc_id, len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    assert_same_rows(
        queries.encoding_checksums(spark, medium_source).collect(), expected
    )
