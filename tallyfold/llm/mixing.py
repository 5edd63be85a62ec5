"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its shuffled documents, repeated once per epoch. A document's virtual
finish time is its source's cumulative word count, including the document, divided by the source's
target. Sorting all entries by that time interleaves the sources so that every prefix has the target
proportions. The mix is the longest prefix within the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    first,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyfold.llm.corpus import (
    WORD_PATTERN,
    quoted_column,
    row_key,
    checkpoint_and_free_shuffle,
    text_or_empty,
)
from tallyfold.operators.running import SLICE, running_total, repartition_by_slice

# Each source is split into this many hash-range buckets (the ``stretch`` column) per output slice,
# so few buckets span a slice boundary. At most MAX_ROUTES bucket routes are broadcast.
STRETCHES_PER_SLICE, MAX_ROUTES = 16, 1 << 20


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last. The mix targets
    ``budget_share`` times the corpus word count and uses a document at most ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a mix needs weights and a budget of 0 or more, and an epoch"
            )

    def weight(self, source: Column, source_index: Column) -> Column:
        """Return a source's weight, looked up by name or by its zero-based ``source_index``."""
        if isinstance(self.weights, Mapping):
            cases = [
                when(source.eqNullSafe(name), float(w))
                for name, w in self.weights.items()
            ]
            return coalesce(*cases, lit(0.0))
        weight_index = (source_index % len(self.weights)).cast("int")
        return get(lit([float(weight) for weight in self.weights]), weight_index)


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how much each input row contributes to the mix.

    Returns ``doc_id``, ``size`` (word count of the full text), ``source_size``, ``target`` (per
    source), ``taken`` (words contributed across all copies), ``copies`` and ``source``.

    Null or empty text has size 0, and null counts as a separate source. Sources with no words or
    zero weight contribute nothing. Duplicate rows and null ids are treated as ordinary documents.
    Ties in finish time are broken by the shuffled order, which depends only on ids, texts and the
    seed, so reruns are deterministic. Other columns are ignored. Empty input gives an empty result.
    """
    queue = build_mix_queue(docs.select("doc_id", "source", "text"), config)
    report_cols = ["doc_id", "size", "source_size", "target"]
    copy_counts = queue.groupBy("entry", "source", *report_cols).agg(
        count_if("is_taken").alias("copies")
    )
    selected_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(*report_cols, selected_words, "copies", "source")


def mix_documents(
    docs: DataFrame, config: MixConfig, *, max_routes: int = MAX_ROUTES
) -> DataFrame:
    """Return the mix in queue order, with as many full copies of each row as ``mix_report`` lists.

    Output partitions are consecutive slices with roughly equal word counts. Rows are bucketed by
    source and seeded hash, and a broadcast table of at most ``max_routes`` buckets routes them
    directly to their slices, so their text is shuffled once. Rows in other buckets fall back to a
    join to find their slices. Both paths give the same result, and extra columns are preserved.
    """
    sort_cols = ["running_total", "epoch", "draw"]
    bucket = _bucket_key(col("draw"), _slice_count(docs))
    queue = checkpoint_and_free_shuffle(
        build_mix_queue(docs, config).select(
            "row_key", "size", bucket, SLICE, *sort_cols
        )
    )
    selected = queue.filter(col(SLICE).isNotNull()).select("row_key", SLICE, *sort_cols)
    payloads = _assign_to_slices(
        docs, config.seed, _build_bucket_routes(queue, max_routes), selected
    )
    partitioned = repartition_by_slice(
        payloads.unionByName(selected, allowMissingColumns=True)
    )
    payload_first_window = (
        Window.partitionBy(SLICE, "row_key")
        .orderBy(asc_nulls_first("epoch"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = partitioned.withColumn(
        "document", first("document").over(payload_first_window)
    )
    entries = filled.filter(col("epoch").isNotNull())
    return entries.sortWithinPartitions(*sort_cols, "row_key").select("document.*")


def build_mix_queue(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one entry per row and epoch, with the ``running_total`` of words and ``is_taken``.

    ``range_slice`` is the index of the output slice, or null for entries that are not selected.
    """
    shuffled = _shuffle_with_running_total(docs, config.seed)
    sources, budget = _source_targets(shuffled, config)
    cumulative_words = (
        col("epoch") * col("source_size") + col("running_total") - col("source_start")
    )
    entries = (
        shuffled.join(sources, "source_key")
        .withColumn("epoch", explode(lit(list(range(config.max_epochs)))))
        .withColumn(
            "finish",
            coalesce(try_divide(cumulative_words, "target"), lit(float("inf"))),
        )
        .drop("source_key", "source_start", "running_total")
    )
    queue = running_total(entries, ["finish", "epoch", "draw", "entry"], "size")
    is_selected = (col("target") > 0) & (col("running_total") <= budget)
    slice_id = floor(col("running_total") / (budget + 1) * _slice_count(docs)).cast(
        "int"
    )
    return queue.withColumns(
        {"is_taken": is_selected, SLICE: when(is_selected, slice_id)}
    )


def _slice_count(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _seeded_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", text_or_empty())


def _bucket_key(hash_col: Column, num_slices: int) -> Column:
    """Return a key that buckets documents by source and hash range."""
    bucket_width = 2.0**64 / (num_slices * STRETCHES_PER_SLICE)
    return xxhash64(col("source").cast("string"), floor(hash_col / bucket_width)).alias(
        "stretch"
    )


def _build_bucket_routes(queue: DataFrame, max_routes: int) -> DataFrame:
    """Return the ``slices`` of each large bucket that spans no slice boundary in any epoch.

    Large means over ``1 / max_routes`` of the mix's words, so fewer than ``max_routes`` qualify.
    """
    slice_id = coalesce(SLICE, lit(-1))
    word_count = F.sum(when(slice_id >= 0, col("size"))).alias("words")
    in_single_slice = (F.min(slice_id) == F.max(slice_id)).alias("is_whole")
    buckets = (
        queue.groupBy("stretch", "epoch")
        .agg(F.max(SLICE).alias(SLICE), in_single_slice, word_count)
        .groupBy("stretch")
        .agg(
            collect_set(SLICE).alias("slices"),
            bool_and("is_whole").alias("is_whole"),
            F.sum("words").alias("words"),
        )
    )
    is_large = col("words") * float(max_routes) > (
        queue.agg(word_count).first()[0] or 0
    )
    return buckets.filter(col("is_whole") & is_large).select("stretch", "slices")


def _assign_to_slices(
    docs: DataFrame, seed: int, routes: DataFrame, selected: DataFrame
) -> DataFrame:
    """Return each row as ``row_key`` and a ``document`` struct, for every slice that uses it."""
    payloads = docs.select(
        row_key(docs).alias("row_key"),
        struct(*map(quoted_column, docs.columns)).alias("document"),
        _bucket_key(_seeded_hash(seed), _slice_count(docs)),
    )
    routes = broadcast(routes)
    routed = payloads.join(routes, "stretch").select(
        "row_key", "document", explode("slices").alias(SLICE)
    )
    unrouted = (
        payloads.join(routes, "stretch", "left_anti")
        .drop("stretch")
        .dropDuplicates(["row_key"])
    )
    return routed.unionByName(
        unrouted.join(selected.select("row_key", SLICE).distinct(), "row_key")
    )


def _shuffle_with_running_total(docs: DataFrame, seed: int) -> DataFrame:
    """Order rows by source and seeded hash, and add a running total of their word counts.

    The total is computed over range slices, so even a very large source is spread across tasks.
    """
    source = col("source").cast("string")
    doc_sizes = docs.select(
        "doc_id",
        source.alias("source"),
        coalesce(concat(lit("0"), source), lit("1")).alias("source_key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        _seeded_hash(seed).alias("draw"),
        row_key(docs).alias("row_key"),
        monotonically_increasing_id().alias("entry"),
    )
    return checkpoint_and_free_shuffle(
        running_total(
            checkpoint_and_free_shuffle(doc_sizes),
            ["source_key", "draw", "row_key", "entry"],
            "size",
        )
    )


def _source_targets(shuffled: DataFrame, config: MixConfig) -> tuple[DataFrame, float]:
    """Return each source's ``target`` word count and the total word budget."""
    source_sizes = shuffled.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"),
        F.min(col("running_total") - col("size")).alias("source_start"),
        lit(1).alias("one"),
    )
    weight = config.weight(col("source"), col("running_total") - 1)
    sources = checkpoint_and_free_shuffle(
        running_total(source_sizes, ["source_key"], "one").withColumn("weight", weight)
    )
    budget = config.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * config.max_epochs
    target = least(cap, col("weight") * _words_per_weight(sources, cap, budget)).alias(
        "target"
    )
    return sources.select("source_key", "source_size", "source_start", target), budget


def _words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the word budget per unit of weight, redistributing the excess of capped sources."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_rate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate
