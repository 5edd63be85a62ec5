"""Queries that run each corpus operator on a source folder's full tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from tallyfold.llm import (
    byte_bpe,
    class_lm,
    exact_dedup,
    extraction,
    language,
    mixing,
    near_dedup,
    search,
    token_counts,
    toxicity,
)
from tallyfold.llm.corpus import in_fold, load, tokenizer_file

TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 4096
QUERY_STRIDE = 100
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_RANKS = "byte_bpe_50k.tiktoken"
TRAINING_MIX = mixing.MixConfig(weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of documents not ``held_out``."""
    docs = load(spark, source, "documents")
    labels = load(spark, source, "labels")
    model = toxicity.fit(docs, labels.filter(~_held_out_quarter()))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", _held_out_quarter(), "score", predicted
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on the documents not ``held_out``."""
    docs = load(spark, source, "documents")
    model = language.fit(docs.filter(~_held_out_quarter()))
    predictions = language.predict_language(docs, model)
    return predictions.select("doc_id", _held_out_quarter(), "lang_pred", "score")


def document_token_counts(
    spark: SparkSession,
    source: str,
    *,
    tokenizers: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents that exceed the context window."""
    counter = token_counts.TokenCounter.from_file(
        tokenizer_file(COUNTING_TOKENIZER, tokenizers)
    )
    counts = token_counts.count_tokens(load(spark, source, "documents"), counter, cache)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = load(spark, source, "pages")
    extracted = extraction.extract(pages, extraction.fit(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return mixing.mix_report(load(spark, source, "documents"), TRAINING_MIX)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a class-based language model trained on the 90% not ``held_out``."""
    docs = load(spark, source, "documents")
    held_out = in_fold(10, 0)
    model = class_lm.fit(docs.filter(~held_out))
    return class_lm.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    vectors = search.quantize_embeddings(load(spark, source, "embeddings"))
    query_vectors = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search.top_k(search.build_index(vectors), query_vectors, k=10)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_dedup.near_duplicates(load(spark, source, "documents"))


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    docs = load(spark, source, "documents").select("doc_id", "text")
    return exact_dedup.exact_duplicates(docs).drop("row_key")


def encoding_checksums(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and checksums of its ids and decoded text."""
    vocabulary = byte_bpe.ByteBpe.from_file(tokenizer_file(ENCODING_RANKS, tokenizers))
    checksums = byte_bpe.round_trip(
        load(spark, source, "documents"), vocabulary, keep_ids=False
    )
    return checksums.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _held_out_quarter() -> Column:
    return in_fold(4, 2).alias("held_out")
