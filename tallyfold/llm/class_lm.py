"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Text is ASCII-lowercased, split on ASCII whitespace and terminated with one end token.
Exchange clustering operates on units. Each word that meets a minimum count is its own unit, with
no cap on vocabulary size. Rarer words have too few contexts to cluster well, so they share one unit
per suffix. The bigrams and the vocabulary (each word's exact count and class) stay distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    desc,
    floor,
    get,
    inline,
    lag,
    lit,
    log10,
    log2,
    make_valid_utf8,
    mode,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode,
    right,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from tallyfold.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
    segment_sums,
    sliced_udf,
    slice_by_bytes,
)
from tallyfold.llm.corpus import (
    materialize_compressed,
    checkpoint_and_free_shuffle,
    text_or_empty,
    with_struct_fields,
)
from tallyfold.llm.sharded_exchange import cluster, pack, unpack
from tallyfold.operators.joins import join_totals
from tallyfold.operators.workers import gc_freeze_imports

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
SUFFIX_CHARS = 3
COUNT_BATCH_BYTES = 1 << 23
SHARD_TOKENS = 1 << 22
NO_CLASS = -1

# Longer words are never broadcast, which bounds the size of the data sent to each task.
MAX_BROADCAST_WORD_BYTES = 32

PARTIAL_SCORE_SCHEMA = """
    n_tokens long, n_known long, log_counts double, log_classes double,
    rare array<string>, before array<int>, after array<int>
"""


@dataclass(frozen=True)
class BroadcastTables:
    """Lookup tables sent to every scoring task. Their size is bounded by the model parameters.

    ``log_steps[c, d]`` is log10 of P(d | c) divided by the smoothed count of class ``d``.
    """

    log_steps: np.ndarray
    common_words: pa.Array
    common_counts: np.ndarray
    common_classes: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: ``vocabulary`` has the ``count`` and ``class`` of all ``n_types`` tokens.

    An out-of-vocabulary word gets the most common class for its suffix, as listed in ``endings``,
    falling back to ``default_class`` if the suffix is also unknown.
    """

    vocabulary: DataFrame
    endings: DataFrame
    default_class: int
    n_tokens: int
    n_types: int
    smoothing: float
    tables: BroadcastTables


def fit(
    docs: DataFrame,
    *,
    classes: int = 48,
    min_count: int = 5,
    max_sweeps: int = 20,
    smoothing: float = 0.1,
    shipped_words: int = 300_000,
) -> ClassModel:
    """Count all tokens and bigrams in ``docs`` and cluster the units into ``classes``.

    Words seen fewer than ``min_count`` times are grouped by suffix; a value of 1 disables this.
    ``smoothing`` is a pseudo-count added to each word in a class and to one unseen word.
    Up to ``shipped_words`` words are broadcast and the rest are joined, with the same result
    either way. With no documents, the model has a uniform distribution over the classes.
    """
    if classes < 2 or smoothing <= 0:
        raise ValueError("the model needs two classes or more and a positive smoothing")
    texts = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
    chunks = texts.mapInArrow(
        _encode, "word array<string>, count array<int>, tokens binary"
    )
    chunks = materialize_compressed(
        chunks.withColumn("chunk", monotonically_increasing_id()), "token-chunks"
    )
    counts = chunks.select(inline(arrays_zip("word", "count")))
    counts = checkpoint_and_free_shuffle(
        counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens = counts.agg(F.sum("count")).first()[0] or 0
    n_shards = max(math.ceil(n_tokens / SHARD_TOKENS), 1)
    words = checkpoint_and_free_shuffle(_with_unit_ids(counts, min_count, n_shards))
    assignments, bigram_counts = cluster(
        checkpoint_and_free_shuffle(_unit_sequences(chunks, words)),
        n_shards,
        classes,
        max_sweeps,
    )
    vocabulary = checkpoint_and_free_shuffle(
        words.join(assignments.hint("shuffle_hash"), "unit").drop("unit")
    )
    suffix_classes = vocabulary.groupBy(_word_suffix().alias("ending")).agg(
        mode("class", deterministic=True).alias("ending_class")
    )
    vocab_sizes = np.zeros(classes)
    for class_id, size in vocabulary.groupBy("class").count().collect():
        vocab_sizes[class_id] = size
    frequent_words = _most_frequent_words(vocabulary, shipped_words)
    tables = BroadcastTables(
        _log_transitions(bigram_counts, vocab_sizes, smoothing),
        frequent_words["word"].combine_chunks(),
        frequent_words["count"].to_numpy(),
        frequent_words["class"].to_numpy(),
    )
    largest_class = 1 + int(vocab_sizes[1:].argmax())
    return ClassModel(
        vocabulary,
        suffix_classes,
        largest_class,
        n_tokens,
        int(vocab_sizes.sum()),
        smoothing,
        tables,
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the log10 probability (``score``) and ``perplexity`` of each row's full text.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``,
    the log10 probability under a unigram model with the same smoothing.

    Null or empty text is scored as just the end token. Duplicate rows and rows with null ids are
    preserved, and count ties are broken by code point. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    score_batch = partial(_compute_partial_scores, model.tables, model.smoothing)
    partial_scores = sliced_udf(score_batch, PARTIAL_SCORE_SCHEMA, COUNT_BATCH_BYTES)(
        make_valid_utf8(text_or_empty())
    )
    scored = with_struct_fields(docs.select("doc_id", "text"), partial_scores).drop(
        "text"
    )
    scored = materialize_compressed(
        scored.withColumn("row", monotonically_increasing_id()), "score-parts"
    )
    rare_scores = _score_rare_tokens(scored, model)
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    unigram_total = model.n_tokens + model.smoothing * (model.n_types + 1)
    joined = scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * float(np.log10(unigram_total))).alias(
            "base_score"
        ),
        (log_counts + col("log_classes") + zeroifnull("rare_log_classes")).alias(
            "score"
        ),
    )
    return joined.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text, appending a trailing space so that the split yields the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _word_suffix() -> Column:
    return right("word", lit(SUFFIX_CHARS))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each chunk of texts into a row of distinct words, counts and indices."""
    gc_freeze_imports()
    for texts in (batch["text"] for batch in batches):
        for rows in slice_by_bytes(texts, COUNT_BATCH_BYTES):
            tokens = tokenize(texts[rows]).flatten().dictionary_encode()
            word_indices = tokens.indices.to_numpy()
            offsets = lengths_to_offsets([len(tokens.dictionary)])
            yield pa.record_batch(
                {
                    "word": to_list_array(tokens.dictionary, offsets),
                    "count": to_list_array(
                        np.bincount(word_indices).astype(np.int32), offsets
                    ),
                    "tokens": [pack(word_indices)],
                }
            )


def _with_unit_ids(counts: DataFrame, min_count: int, n_shards: int) -> DataFrame:
    """Add each word's ``unit`` id. The end token is unit 0."""
    is_own_unit = (col("count") >= min_count) | (col("word") == END_TOKEN)
    # Words never contain spaces, so a leading space keeps suffix keys from colliding with words.
    unit_key = when(is_own_unit, col("word")).otherwise(
        concat(lit(" "), _word_suffix())
    )
    keyed_counts = counts.withColumn("name", unit_key)
    is_end = col("name") == END_TOKEN
    shard_window = Window.partitionBy("shard").orderBy(~is_end, desc("total"), "name")
    rank_in_shard = row_number().over(shard_window).cast("long") - 1
    units = (
        keyed_counts.groupBy("name")
        .agg(F.sum("count").alias("total"))
        .withColumn(
            "shard", when(is_end, 0).otherwise(pmod(xxhash64("name"), lit(n_shards)))
        )
        .select("name", (rank_in_shard * n_shards + col("shard")).alias("unit"))
    )
    return keyed_counts.join(units.hint("shuffle_hash"), "name").drop("name")


def _unit_sequences(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """Convert each chunk's tokens to a packed sequence of unit ids."""

    def map_to_unit_ids(chunk: pa.Table, mapping: pa.Table) -> pa.Table:
        unit_ids = np.zeros(len(mapping), np.int64)
        unit_ids[mapping["number"].to_numpy()] = mapping["unit"].to_numpy()
        return pa.table({"units": [pack(unit_ids[unpack(chunk["tokens"][0].as_py())])]})

    unit_mapping = (
        chunks.select(
            col("chunk").alias("source"), posexplode("word").alias("number", "word")
        )
        .join(words.hint("shuffle_hash"), "word")
        .select("source", "number", "unit")
    )
    cogrouped = (
        chunks.select("chunk", "tokens")
        .groupBy("chunk")
        .cogroup(unit_mapping.groupBy("source"))
    )
    return cogrouped.applyInArrow(map_to_unit_ids, "units binary")


def _log_transitions(
    bigram_counts: np.ndarray, vocab_sizes: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute ``log_steps``, smoothing towards the class prior with one pseudo-count per class."""
    class_counts = bigram_counts.sum(axis=1)
    n_classes = len(bigram_counts)
    prior = (class_counts + 1) / (class_counts.sum() + n_classes)
    transitions = (bigram_counts + n_classes * prior) / (
        class_counts[:, None] + n_classes
    )
    n_outcomes = np.concatenate([[1], vocab_sizes[1:] + 1])
    return np.log10(transitions / (class_counts + smoothing * n_outcomes))


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` top short words, taking whole frequency bands to avoid a sort."""
    band = floor(8 * log2("count"))
    short_words = vocabulary.filter(octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    bands = sorted(short_words.groupBy(band).count().collect(), reverse=True)
    n_top_bands = int(
        np.searchsorted(np.cumsum([size for _, size in bands]), limit, side="right")
    )
    return short_words.filter(
        band >= bands[n_top_bands - 1][0] if n_top_bands else lit(False)
    ).toArrow()


def _compute_partial_scores(
    tables: BroadcastTables, smoothing: float, texts: pa.Array
) -> pa.Array:
    """Score texts, excluding the count and transition terms of ``rare`` (non-broadcast) tokens.

    ``before`` and ``after`` hold the previous and next class of each rare token. A transition
    between two rare tokens is attributed to the second.
    """
    token_lists = tokenize(texts)
    offsets = token_lists.offsets.to_numpy()
    tokens = token_lists.flatten().dictionary_encode()
    words = tokens.dictionary
    word_indices = tokens.indices.to_numpy()
    lookup_indices = (
        pc.index_in(words, tables.common_words).fill_null(-1).to_numpy()[word_indices]
    )
    classes = np.append(tables.common_classes, NO_CLASS).astype(np.int32)[
        lookup_indices
    ]
    prev_classes = np.roll(classes, 1)
    next_classes = np.roll(classes, -1)
    prev_classes[offsets[:-1]], next_classes[offsets[1:] - 1] = 0, NO_CLASS
    is_rare = lookup_indices < 0
    log_transitions = np.where(
        is_rare | (prev_classes == NO_CLASS), 0, tables.log_steps[prev_classes, classes]
    )
    log_counts = np.append(np.log10(tables.common_counts + smoothing), 0)
    n_tokens = np.diff(offsets).astype(np.int64)
    n_known = segment_sums(~is_rare, offsets)
    rare_offsets = lengths_to_offsets(n_tokens - n_known)
    return to_struct_array(
        n_tokens=n_tokens,
        n_known=n_known,
        log_counts=segment_sums(log_counts[lookup_indices], offsets),
        log_classes=segment_sums(log_transitions, offsets),
        rare=to_list_array(words.take(word_indices[is_rare]), rare_offsets),
        before=to_list_array(prev_classes[is_rare], rare_offsets),
        after=to_list_array(next_classes[is_rare], rare_offsets),
    )


def _score_rare_tokens(scored: DataFrame, model: ClassModel) -> DataFrame:
    """Join rare tokens to their counts and classes, and sum their score terms per ``row``."""
    log_transitions = lit(model.tables.log_steps.ravel())
    n_classes = len(model.tables.log_steps)
    token_class = coalesce(
        when(col("word") == END_TOKEN, 0),
        "class",
        "ending_class",
        lit(model.default_class),
    )
    prev_rare_class = lag("class").over(Window.partitionBy("row").orderBy("position"))
    prev_class, next_class = (
        nullif(col(name), lit(NO_CLASS)) for name in ("before", "after")
    )
    transition_in = get(log_transitions, col("before") * n_classes + col("class"))
    transition_out = get(log_transitions, col("class") * n_classes + next_class)
    tokens = posexplode(arrays_zip("rare", "before", "after")).alias(
        "position", "token"
    )
    return (
        scored.select("row", tokens)
        .select(
            "row",
            "position",
            col("token.rare").alias("word"),
            "token.before",
            "token.after",
        )
        .join(model.vocabulary.hint("shuffle_hash"), "word", "left")
        .withColumn("ending", _word_suffix())
        .transform(join_totals, model.endings, "ending")
        .withColumn("class", token_class)
        .withColumn("before", coalesce(prev_class, prev_rare_class))
        .groupBy("row")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(zeroifnull("count") + model.smoothing)).alias(
                "rare_log_counts"
            ),
            F.sum(transition_in + zeroifnull(transition_out)).alias("rare_log_classes"),
        )
    )
