"""Token counting with a cache keyed by text digest and tokenizer digest."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from importlib import metadata
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length

from tallyfold.llm.batches import as_strings, sliced_udf
from tallyfold.llm.corpus import digest, checkpoint_and_free_shuffle, text_or_empty
from tallyfold.operators.joins import join_totals
from tallyfold.session import scratch_folder
from tallyfold.sources import storage
from tallyfold.sources.tables import create_local_table

LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}
CACHE_SCHEMA = "text_digest binary, n_tokens long, tokenizer_digest string"

# Maximum number of cache misses (32-byte digests) to broadcast when filtering the scanned texts.
# Above this, a shuffle join is used.
BROADCAST_MISSES = 100_000


@dataclass
class TokenCounter:
    """Counts tokens without special tokens, truncation or padding. Serialized with each task."""

    library: str
    model: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path) -> TokenCounter:
        """Read a sentencepiece ``.model`` or a tokenizers ``.json``."""
        path = Path(path)
        if path.suffix not in LIBRARIES:
            raise ValueError(f"{path.name} is none of {', '.join(LIBRARIES)}")
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """The tokenizer's cache key: a digest of the library name, library version and model."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return sha256(release.encode() + self.model).hexdigest()

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        return pa.array(
            [len(self._encode(text)) for text in as_strings(texts)], pa.int64()
        )

    @cached_property
    def _encode(self) -> Callable:
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.model).encode
        tokenizer = tokenizers.Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False)


def count_tokens(
    docs: DataFrame, counter: TokenCounter, cache: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, tokenizing each text at most once.

    Only distinct texts missing from ``cache`` for this tokenizer are tokenized, and their counts are
    appended to it. The cache is a Parquet folder that any number of runs and tokenizers can share;
    by default a new one is created in the shared folder. It remains usable after a failed run.

    Null text is treated as empty. No other normalization is applied, since it could change a count.
    Texts are never truncated. Duplicate rows and null ids each produce an output row, other columns
    are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    version = counter.version
    cache = cache or scratch_folder(spark, "token-counts")
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        digest(text_or_empty()).alias("text_digest"),
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    doc_digests = checkpoint_and_free_shuffle(
        texts.select("doc_id", n_bytes, "text_digest")
    )
    distinct_digests = doc_digests.select("text_digest").distinct()
    cache_misses = checkpoint_and_free_shuffle(
        distinct_digests.join(
            read_cached_counts(spark, cache, version), "text_digest", "left_anti"
        )
    )
    if n_misses := cache_misses.count():
        uncached_texts = texts.dropDuplicates(["text_digest"]).join(
            broadcast(cache_misses) if n_misses <= BROADCAST_MISSES else cache_misses,
            "text_digest",
            "left_semi",
        )
        uncached_texts.select(
            "text_digest",
            sliced_udf(counter.count, "long")("text").alias("n_tokens"),
            lit(version).alias("tokenizer_digest"),
        ).write.parquet(cache, mode="append", partitionBy="tokenizer_digest")
    doc_counts = join_totals(
        doc_digests, read_cached_counts(spark, cache, version), "text_digest"
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")


def read_cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Read a tokenizer's ``n_tokens`` per ``text_digest``, deduplicating entries across runs."""
    if storage.exists(spark, cache):
        entries = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    else:
        entries = create_local_table(spark, [], CACHE_SCHEMA)
    tokenizer_entries = entries.filter(col("tokenizer_digest") == version)
    return tokenizer_entries.groupBy("text_digest").agg(
        F.max("n_tokens").alias("n_tokens")
    )
