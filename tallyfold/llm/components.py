"""Distributed connected components for graphs whose edges do not fit in one task or machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit

from tallyfold.llm.corpus import checkpoint_and_free_shuffle

EDGE_BATCH_SIZE = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id in its connected component.

    Takes edges as the integer columns ``node`` and ``other``. Returns ``node`` and ``component``,
    omitting the root (smallest node) of each component.

    Each iteration contracts the edges within each task into stars, then applies pointer jumping.
    Edges are initially partitioned by both endpoints. Once they point to a local minimum they are
    partitioned by child node, so the centre of a large star does not cause skew.
    """
    edges = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    ).distinct()
    while True:
        edges = checkpoint_and_free_shuffle(
            edges.mapInArrow(_contract_edge_batches, "node long, parent long")
        )
        non_star_nodes = checkpoint_and_free_shuffle(_find_non_star_nodes(edges))
        if non_star_nodes.isEmpty():
            return edges.distinct().withColumnRenamed("parent", "component")
        grandparents = non_star_nodes.select(col("node").alias("parent"), "lowest")
        updated_edges = edges.join(grandparents, "parent", "left").select(
            "node", coalesce("lowest", "parent").alias("parent")
        )
        edges = updated_edges.repartition("node").sortWithinPartitions("node")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column, defaulting to ``node`` for nodes not in ``components``."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or a parent and a child, and their ``lowest`` parent."""
    parent_nodes = edges.select(col("parent").alias("node"), lit(None).alias("parent"))
    node_stats = (
        edges.unionByName(parent_nodes)
        .groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            F.max("parent").alias("highest"),
            bool_or(col("parent").isNull()).alias("has_child"),
        )
    )
    is_non_star = col("has_child") | (col("lowest") < col("highest"))
    return node_stats.filter(col("lowest").isNotNull() & is_non_star).select(
        "node", "lowest"
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= EDGE_BATCH_SIZE:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Connect each node directly to the smallest node reachable through ``edges``."""
    endpoints = np.stack([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(endpoints.shape)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    is_child = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})
