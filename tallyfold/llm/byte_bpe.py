"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyfold.llm.batches import (
    as_strings,
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
    sliced_udf,
)
from tallyfold.llm.corpus import text_or_empty, with_struct_fields

# The GPT-2 split pattern with possessive quantifiers. It produces the same matches, and consumes
# any amount of trailing whitespace in a chunk without backtracking.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Split points that no SPLIT_PATTERN match or lookahead crosses: before the last whitespace
# character preceding non-whitespace, and between a letter or digit and punctuation.
SAFE_BOUNDARY = r"\s(?=\S)|(?<=[\p{L}\p{N}])\p{P}"

DECODE_BATCH_SIZE = 1 << 16


@dataclass
class ByteBpe:
    """A byte-level BPE tokenizer, serialized with tasks so executors do not need the rank file.

    Texts longer than ``chunk_chars`` are encoded in chunks that end at a ``boundary``, which gives
    the same ids as encoding them whole. A custom ``pattern`` needs a compatible ``boundary``.
    """

    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN
    boundary: str = SAFE_BOUNDARY
    chunk_chars: int = 32_768

    @classmethod
    def from_file(cls, path: str | Path, **options) -> ByteBpe:
        """Read a ``.tiktoken`` file: one base64 token and its rank on each line."""
        return cls(Path(path).read_bytes(), **options)

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids, treating special-token strings as ordinary text."""
        encode = self._encoding.encode_to_numpy
        return np.concatenate(
            [encode(chunk, disallowed_special=()) for chunk in self.chunks(text)]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which may contain incomplete UTF-8 sequences."""
        starts = range(0, len(ids), DECODE_BATCH_SIZE)
        batches = (ids[start : start + DECODE_BATCH_SIZE].tolist() for start in starts)
        return b"".join(map(self._encoding.decode_bytes, batches))

    def chunks(self, text: str) -> Iterator[str]:
        """Split text at the first safe boundary after every ``chunk_chars`` characters."""
        start = 0
        while match := self._boundary.search(text, start + self.chunk_chars):
            yield text[start : match.start()]
            start = match.start()
        yield text[start:]

    @cached_property
    def _boundary(self) -> regex.Pattern:
        return regex.compile(self.boundary)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = (line.split() for line in self.ranks.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "local", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for the full ``text`` of each row, without a shuffle.

    Null or empty text yields no tokens. All rows are preserved, including duplicates, and existing
    columns with the same names are overwritten. Empty input returns an empty DataFrame.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded = [tokenizer.encode(text) for text in as_strings(texts)]
        return to_struct_array(
            token_ids=_to_id_list_array(encoded), n_tokens=_lengths(encoded)
        )

    return with_struct_fields(
        docs,
        sliced_udf(encode_batch, "token_ids array<int>, n_tokens long")(
            text_or_empty()
        ),
    )


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``decoded`` column with the raw bytes of ``token_ids``, or null if the array is null.

    An out-of-vocabulary id fails the job, since it means the ids came from a different vocabulary.
    """

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        id_arrays = (row.values for row in id_lists)
        decoded = [
            None if ids is None else tokenizer.decode(ids.to_numpy())
            for ids in id_arrays
        ]
        return pa.array(decoded, pa.binary())

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, tokenizer: ByteBpe, *, keep_ids: bool = True
) -> DataFrame:
    """Like ``encode``, but also decode the ids in the same task and add checksums of both.

    ``ids_sha256`` hashes the ids as little-endian unsigned 32-bit integers and ``decoded_sha256``
    hashes the decoded bytes. If ``keep_ids`` is false, the ids are not returned from the UDF.
    """

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encoded = [tokenizer.encode(text) for text in as_strings(texts)]
        return to_struct_array(
            n_tokens=_lengths(encoded),
            ids_sha256=[sha256(ids.astype("<u4")).hexdigest() for ids in encoded],
            decoded_sha256=[
                sha256(tokenizer.decode(ids)).hexdigest() for ids in encoded
            ],
            **({"token_ids": _to_id_list_array(encoded)} if keep_ids else {}),
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", token_ids array<int>"
    return with_struct_fields(
        docs, sliced_udf(round_trip_batch, schema)(text_or_empty())
    )


def _lengths(encoded: list[np.ndarray]) -> np.ndarray:
    return np.array([len(ids) for ids in encoded], np.int64)


def _to_id_list_array(encoded: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(encoded).astype(np.int32), lengths_to_offsets(_lengths(encoded))
    )
