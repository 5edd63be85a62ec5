"""Decision tree ensembles over binned features, serialized to a few bytes per node.

The root is node 1, and the children of node ``n`` are ``2n`` (left) and ``2n + 1`` (right). A row
goes right if its bin index for the node's ``feature`` is greater than the node's ``bin``.
"""

from __future__ import annotations

import json
import sys
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyfold.operators.binning import to_bins

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT, LEAF = 1, -1
STORED_NODE_DTYPE = np.dtype([("value", "<f8"), ("feature", "<i4"), ("bin", "<u2")])
NODE_DTYPE = np.dtype([("id", "<i8"), ("gain", "<f8"), *STORED_NODE_DTYPE.descr])

# Differences between means within this tolerance are treated as rounding error.
MEAN_TOLERANCE = 1e-12
SCORED_ROWS = 100_000

# Nodes with more rows than this use a mask over all rows. Smaller nodes are traversed together.
POOLED_ROWS = 4_000

# Pooled rows descend this many levels at a time before those at a leaf are filtered out.
POOLED_STEPS = 3
SAVED_SCHEMA = "position int, content binary"


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A random forest (leaf values are averaged) or boosted trees (they sum to half the logit)."""

    trees: list[bytes]
    cuts: list[np.ndarray]
    importances: list[float]
    is_boosted: bool

    @classmethod
    def load(cls, path: str) -> Ensemble:
        """Load an ensemble written by :meth:`save`."""
        model_df = SparkSession.active().read.schema(SAVED_SCHEMA).parquet(path)
        header, *trees = (
            bytes(content) for _, content in sorted(model_df.toLocalIterator())
        )
        cuts, importances, is_boosted = json.loads(header)
        return cls(
            trees, [np.array(edges, float) for edges in cuts], importances, is_boosted
        )

    def save(self, path: str, mode: str = "error") -> None:
        """Write the ensemble to Parquet as a header row followed by one row per tree."""
        spark = SparkSession.active()
        cuts = [edges.tolist() for edges in self.cuts]
        header = json.dumps([cuts, self.importances, self.is_boosted])
        rdd = spark.sparkContext.parallelize(enumerate([header.encode(), *self.trees]))
        spark.createDataFrame(rdd, SAVED_SCHEMA).write.parquet(path, mode=mode)

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1. Each task deserializes one tree at a time."""
        trees = self.trees
        cuts = self.cuts
        is_boosted = self.is_boosted
        # Deep trees grow with the training set, so use larger chunks to amortize deserialization.
        chunk_rows = max([SCORED_ROWS, *map(len, trees)])

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for bins in _iter_binned_chunks(batches, cuts, chunk_rows):
                total = sum(_leaf_values(tree, bins) for tree in trees)
                yield pa.array(
                    (1 + np.tanh(total)) / 2 if is_boosted else total / len(trees)
                )

        # Mark the UDF nondeterministic so Spark does not rerun it for every filter on its result.
        return arrow_udf(score, "double").asNondeterministic()(
            features.cast("array<double>")
        )


def serialize_tree(nodes: np.ndarray) -> bytes:
    """Serialize and compress a tree. Nodes are sorted by id, so no child pointers are needed."""
    sorted_nodes = nodes[np.argsort(nodes["id"])]
    return zlib.compress(
        b"".join(sorted_nodes[name].tobytes() for name in STORED_NODE_DTYPE.names),
        level=4,
    )


def split_gains(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> np.ndarray:
    """Return squared error reduction from each side's (weight, weighted sum); 0 if one is empty."""
    (left_weight, left_sum), (right_weight, right_sum) = left, right
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = np.abs(left_sum / left_weight - right_sum / right_weight)
        gains = mean_diff**2 * (
            left_weight * right_weight / (left_weight + right_weight)
        )
    return np.where(
        (left_weight > 0) & (right_weight > 0) & (mean_diff > MEAN_TOLERANCE),
        gains,
        0.0,
    )


def normalize_to_unit_sum(values: np.ndarray) -> np.ndarray:
    """Scale values to sum to 1, unless all are 0."""
    return values / (values.sum() or 1.0)


def _iter_binned_chunks(
    batches: Iterator[pa.Array], cuts: Sequence[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Yield (features, rows) bin arrays of at least ``min_rows`` rows, then any remainder."""
    buffer = []
    for features in batches:
        buffer.append(to_bins(features, cuts))
        if sum(bins.shape[1] for bins in buffer) >= min_rows:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def _child_links(
    features: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's left child and the highest bin routed to it. Leaves are self-loops."""
    split_nodes = np.flatnonzero(features != LEAF)
    left_children = np.arange(len(features))
    bounds = np.full_like(thresholds, np.iinfo(thresholds.dtype).max)
    left_children[split_nodes], bounds[split_nodes] = np.arange(
        1, len(features), 2
    ), thresholds.take(split_nodes)
    return left_children, bounds


def _leaf_values(tree: bytes, bins: np.ndarray) -> np.ndarray:
    """Traverse a serialized tree and return the leaf value for each row."""
    content = zlib.decompress(tree)
    num_nodes = len(content) // STORED_NODE_DTYPE.itemsize
    values, features, thresholds = (
        np.frombuffer(content, dtype, num_nodes, num_nodes * offset)
        for dtype, offset in STORED_NODE_DTYPE.fields.values()
    )
    (left_children, thresholds), num_rows = (
        _child_links(features, thresholds),
        bins.shape[1],
    )
    predictions = np.empty(num_rows)
    stack = [(0, np.ones(num_rows, bool))]
    pooled_rows = {}
    while stack:
        node, mask = stack.pop()
        if features[node] == LEAF:
            predictions[np.flatnonzero(mask)] = values[node]
        elif np.count_nonzero(mask) <= POOLED_ROWS:
            pooled_rows[node] = np.flatnonzero(mask)
        else:
            left_child = left_children[node]
            right_mask = mask & (bins[features[node]] > int(thresholds[node]))
            stack += [(left_child, mask ^ right_mask), (left_child + 1, right_mask)]
    row_indices = np.concatenate([np.zeros(0, np.intp), *pooled_rows.values()])
    nodes = np.repeat(list(pooled_rows), list(map(len, pooled_rows.values())))
    feature_offsets = features.clip(0) * np.intp(num_rows)
    while len(row_indices):
        for _ in range(POOLED_STEPS):
            row_bins = bins.take(feature_offsets.take(nodes) + row_indices)
            nodes = left_children.take(nodes) + (row_bins > thresholds.take(nodes))
        predictions[row_indices] = values.take(nodes)
        active = np.flatnonzero(features.take(nodes) != LEAF)
        row_indices = row_indices.take(active)
        nodes = nodes.take(active)
    return predictions
