"""Tests for the word hashing and batch slicing utilities used by most operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm.batches import segment_sums, slice_by_bytes
from tallyfold.llm.words import Words
from tests.llm.support import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé\x00\x1c  \t\n\v", max_size=60), max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    tokenized = Words([text.encode() for text in texts])
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    words = [b"x" * offset + b"y" + b"x" * (99 - offset) for offset in range(100)]
    assert len(set(Words(words).hashes().tolist())) == 100


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["ab", "cd", "", "x" * 50, "ef", "ghi", "j"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in slice_by_bytes(texts, 4)
    ] == [(0, 3), (3, 4), (4, 5), (5, 7)]


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
