"""Exact top-k inner-product search over a sharded, impact-ordered index."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyfold.llm.batches import to_list_array, concat_ranges
from tallyfold.llm.corpus import checkpoint_and_free_shuffle
from tallyfold.llm.impact_index import IndexShard

SHARD_SCHEMA = ", ".join(
    ["shard long", *(f"{name} array<long>" for name in IndexShard._fields)]
)

# Below this squared norm, the inner product of two vectors fits in 64 bits.
MAX_SQUARED_LENGTH = 9e18


@dataclass(frozen=True)
class Index:
    """An index of up to ``n_shards`` shards, one per row, checkpointed to the shared folder."""

    shards: DataFrame
    n_shards: int


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each ``embedding`` value x to floor(scale * x).

    Rows with a null id, a null vector or a null or non-finite component are dropped. The job fails
    if a vector's norm is large enough for its scores to overflow 64 bits. Other columns are ignored.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    fits_int64 = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < MAX_SQUARED_LENGTH
    )
    overflow_error = raise_error(
        lit("a vector's scores would overflow; choose a smaller scale")
    )
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        when(fits_int64, transform(scaled, lambda x: floor(x)))
        .otherwise(overflow_error)
        .alias("vector"),
    )


def build_index(vectors: DataFrame, *, shard_rows: int = 4096) -> Index:
    """Index every row, sharding by row position so that duplicate vectors do not cause skew."""

    def build_shard(rows: pa.Table) -> pa.Table:
        shard = IndexShard.build(rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]))
        arrays = {
            name: to_list_array(values, [0, len(values)])
            for name, values in shard._asdict().items()
        }
        return pa.table({"shard": rows["shard"][:1], **arrays})

    sharded, n_shards = _assign_partitions(
        vectors.select("vec_id", "vector"), shard_rows, "shard"
    )
    return Index(
        checkpoint_and_free_shuffle(
            sharded.groupBy("shard").applyInArrow(build_shard, SHARD_SCHEMA)
        ),
        n_shards,
    )


def top_k(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Each query block is cogrouped with each shard, and each bounded-size group returns that shard's
    exact top ``k`` by inner product. Ties go to the smaller id, and a query with fewer than ``k``
    candidates returns them all. Shorter and empty vectors are zero-padded. Duplicate candidates are
    ranked separately. Queries are deduplicated, but different vectors with the same id each get
    their own ranking. The result is empty if there are no queries or no candidates.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")

    def search_block(shards: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shards) or not len(block):
            return pa.table({})
        shard = IndexShard(
            *(shards[name][0].values.to_numpy() for name in IndexShard._fields)
        )
        block_queries = zip(
            block["query_id"].to_pylist(), _to_matrix(block["vector"]), strict=True
        )
        results = [
            shard.search(vector, k, query_id if skip_own_id else None)
            for query_id, vector in block_queries
        ]
        query_indices = np.repeat(
            np.arange(len(block)), [len(hits.ids) for hits in results]
        )
        return pa.table(
            {
                "query_id": block["query_id"].take(query_indices),
                "slot": block["slot"].take(query_indices),
                "vec_id": np.concatenate([hits.ids for hits in results]),
                "score": np.concatenate([hits.scores for hits in results]),
            }
        )

    distinct_queries = queries.select(
        col("vec_id").alias("query_id"), "vector"
    ).distinct()
    blocks, n_blocks = _assign_partitions(distinct_queries, block_rows, "block")
    n_groups = n_blocks * index.n_shards
    shards = _group_by_shard_and_block(
        index.shards.withColumn("block", _explode_range(n_blocks)), n_groups
    )
    blocks = _group_by_shard_and_block(
        blocks.withColumn("shard", _explode_range(index.n_shards)), n_groups
    )
    shard_hits = shards.cogroup(blocks).applyInArrow(
        search_block, "query_id long, slot long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("slot").orderBy(desc("score"), "vec_id")
    )
    ranked = shard_hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _assign_partitions(
    df: DataFrame, target_rows: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Add a unique ``slot`` and a partition id, with about ``target_rows`` rows per partition."""
    with_slots = checkpoint_and_free_shuffle(
        df.withColumn("slot", monotonically_increasing_id())
    )
    n_partitions = max(math.ceil(with_slots.count() / target_rows), 1)
    return (
        with_slots.withColumn(partition_col, pmod(xxhash64("slot"), lit(n_partitions))),
        n_partitions,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1).cast("long")))


def _group_by_shard_and_block(df: DataFrame, n_groups: int) -> GroupedData:
    """Group with a fixed partition count so AQE does not coalesce small but compute-heavy groups."""
    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten()
    )
    return matrix
