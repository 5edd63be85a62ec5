"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id,
or "name". Adjacent names are then paired and named in the same way until each text has a single
name (after Karp, Miller and Rosenberg, 1972). Hashes only determine where a value is sorted. Names
come from comparing the values themselves, so two different texts never get the same identity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyfold.llm.corpus import (
    ascii_lower,
    filter_by_row_keys,
    row_key,
    checkpoint_and_free_shuffle,
    text_or_empty,
)
from tallyfold.operators.joins import join_totals

BLOCK_BYTES = 1024
SORT_BUCKETS = 1 << 24

# Sample 1% of rows to detect hot values that would skew a bucket. This only affects where they are
# named. A hot value makes up at least 1 / FREQUENT_VALUES of the sample, which caps their number.
PROBE_ONE_IN, FREQUENT_VALUES = 100, 4096

# Fully identical rows are collapsed into one row with a count, then expanded in runs of this size.
REPEATS_PER_RUN = 1024


def exact_duplicates(docs: DataFrame, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group rows whose full texts are equal after lowercasing A-Z.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size``, ``kept``, ``text_sha256`` (of the lowercased text) and ``row_key``.

    Null text is treated as empty. Exactly one row per group is kept, even if rows are identical or
    tie for the largest id. Null ids rank lowest, and other columns only act as tie-breakers.
    Doubling the text length adds one level of naming. Empty input produces an empty result.
    """
    identities = text_identities(docs, block_bytes)
    return join_totals(
        _explode_repeats(identities),
        _aggregate_duplicate_groups(identities),
        "identity",
    ).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((col("row_key") == col("keeper.row_key")) & (col("repeat") == 1)).alias(
            "kept"
        ),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as kept, with all their original columns."""
    return filter_by_row_keys(
        docs,
        _aggregate_duplicate_groups(text_identities(docs, block_bytes)).select(
            "keeper.row_key"
        ),
    )


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Compute each distinct row's text ``identity``: a struct of its final level and name."""
    sample = docs.sample(fraction=1 / PROBE_ONE_IN, seed=0)
    levels = [
        _assign_names(
            _split_into_blocks(docs, block_bytes),
            _split_into_blocks(sample, block_bytes),
        )
    ]
    while not (unresolved := levels[-1].filter(col("width") > 1)).isEmpty():
        sample = unresolved.filter(xxhash64("row_key") % PROBE_ONE_IN == 0)
        levels.append(
            _assign_names(
                _pair_adjacent_names(unresolved), _pair_adjacent_names(sample)
            )
        )
    resolved_by_level = [
        named_blocks.filter(col("width") == 1).withColumn(
            "identity", struct(lit(level).alias("level"), "name")
        )
        for level, named_blocks in enumerate(levels)
    ]
    return checkpoint_and_free_shuffle(
        reduce(DataFrame.unionByName, resolved_by_level)
        .groupBy("row_key", "doc_id", "text_sha256", "identity")
        .agg(F.sum("repeats").alias("repeats"))
    )


def _aggregate_duplicate_groups(identities: DataFrame) -> DataFrame:
    return identities.groupBy("identity").agg(
        F.max(struct("doc_id", "row_key")).alias("keeper"),
        F.sum("repeats").alias("group_size"),
    )


def _explode_repeats(df: DataFrame) -> DataFrame:
    """Explode each row into ``repeats`` copies, numbered from 1 in the ``repeat`` column.

    All runs after a row's first are repartitioned across tasks to avoid skew.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run_length = lit(REPEATS_PER_RUN)
    extra_runs = (
        df.filter(col("repeats") > run_length)
        .withColumn("start", explode(sequence(run_length + 1, "repeats", run_length)))
        .repartition(num_partitions, "row_key", "start")
    )
    runs = df.withColumn("start", lit(1)).unionByName(extra_runs)
    run_end = least("repeats", col("start") + run_length - 1)
    return runs.withColumn("repeat", explode(sequence("start", run_end)))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into ``width`` blocks indexed by ``position``.

    Only the first block carries the document's metadata.
    """
    texts = docs.select(
        "doc_id",
        row_key(docs).alias("row_key"),
        ascii_lower(text_or_empty()).cast("binary").alias("text"),
    ).withColumns(
        {
            "text_sha256": sha2("text", 256),
            "width": greatest(ceil(length("text") / block_bytes), lit(1)).cast("int"),
        }
    )

    def split_text(text: Column) -> Column:
        starts = sequence(lit(1), col("width") * block_bytes, lit(block_bytes))
        return transform(starts, lambda start: substring(text, start, block_bytes))

    # Bind the text to a lambda variable to avoid copying it out of the row for every block.
    blocks = transform(array("text"), split_text)[0]
    is_first = col("position") == 0
    return texts.select(
        "*", posexplode_outer(blocks).alias("position", "value")
    ).select(
        "row_key",
        "width",
        "position",
        "value",
        when(is_first, col("doc_id")).alias("doc_id"),
        when(is_first, col("text_sha256")).alias("text_sha256"),
        is_first.cast("long").alias("repeats"),
    )


def _pair_adjacent_names(named_blocks: DataFrame) -> DataFrame:
    """Halve each sequence by pairing adjacent names, padding odd-length sequences with null."""
    is_left = col("position") % 2 == 0
    return named_blocks.groupBy(
        "row_key",
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ).agg(
        struct(
            F.max(when(is_left, col("name"))).alias("left"),
            F.max(when(~is_left, col("name"))).alias("right"),
        ).alias("value"),
        F.max("doc_id").alias("doc_id"),
        F.max("text_sha256").alias("text_sha256"),
        F.sum("repeats").alias("repeats"),
    )


def _assign_names(blocks: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer ``name`` shared only by equal values.

    A name encodes the value's hash bucket and its rank within that bucket. To avoid skew, frequent
    values get negative names from a separate sort, and their rows are salted across all buckets.
    """
    is_frequent = col("frequent_name").isNotNull()
    salted_hash = when(
        is_frequent, xxhash64("row_key", "position", spark_partition_id())
    )
    bucketed = blocks.join(
        broadcast(_frequent_names(sample)), "value", "left"
    ).withColumns(
        {
            "bucket": pmod(salted_hash.otherwise(xxhash64("value")), lit(SORT_BUCKETS)),
            "value": when(~is_frequent, col("value")),
        }
    )
    rank = dense_rank().over(
        Window.partitionBy("bucket").orderBy(asc_nulls_last("value"))
    )
    name = coalesce("frequent_name", shiftleft("bucket", 32) + rank)
    return checkpoint_and_free_shuffle(
        bucketed.withColumn("name", name).drop("value", "bucket", "frequent_name")
    )


def _frequent_names(sample: DataFrame) -> DataFrame:
    counts = sample.groupBy("value").count()
    sample_size = counts.agg(F.sum("count")).scalar()
    frequent = counts.filter(
        (col("count") > 1) & (col("count") * FREQUENT_VALUES >= sample_size)
    )
    rank = row_number().over(Window.orderBy("value"))
    return frequent.select("value", (-rank).cast("long").alias("frequent_name"))
