"""Distributed training of a random forest of deep trees (based on Panda et al., 2009).

Large nodes are split level by level, using histograms aggregated over all blocks. The rows of a
smaller node are shuffled to one task, which builds its entire subtree. The number of passes is
therefore bounded by the depth, regardless of the number of nodes. Each tree is trained on a
bootstrap sample of all rows. Randomness comes from hashing row and node IDs, so the result does
not depend on where a split is computed.

With imbalanced labels, most splits separate only a few rows. Histograms are therefore built only
for the smaller child, over all features, and subtracted from the parent's to get the larger one's.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from tallyfold.operators.binning import BinnedRows, Block
from tallyfold.operators.ensemble import (
    LEAF,
    NODE_DTYPE,
    ROOT,
    Ensemble,
    serialize_tree,
    normalize_to_unit_sum,
    split_gains,
)
from tallyfold.operators.workers import gc_freeze_imports

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A bin index takes five bits, so three are packed into one 16-bit word.
BINS, BIN_SHIFTS = 32, (0, 5, 10)
BLOCK_ROWS, BRANCH_ROWS = 500_000, 500_000

# With at least this many rows, the three bins of a word are counted in one joint histogram.
JOINT_ROWS = 8_000

# Below this count, raw rows are smaller than their histogram, so they are shuffled unaggregated.
HISTOGRAM_MIN_ROWS = 700

# At most this many nodes per level are split with block-wide bitmasks. The rest use row indices.
MAX_MASKED_NODES = 256

# Within a subtree, nodes with more rows than this are split individually; the rest are batched.
POOLED_ROWS = 4_000

# Number of trees whose subtrees share a shuffle. Shuffle files are cleaned up between batches.
TREES_PER_SHUFFLE = 10

# Poisson probabilities of a row's bootstrap count, scaled to sum to 2 ** 16.
POISSON_WEIGHTS = (24109, 24109, 12055, 4018, 1005, 201, 33, 5, 1)

# Maps a feature and a split bin to a bitmask of the block's rows that lie above that bin.
SplitMaskFn = Callable[[int, int], np.ndarray]
# Sampled rows: their packed bin words and packed labels (2 * bootstrap count + label).
RowChunk = tuple[np.ndarray, np.ndarray]
# A node's partial aggregate: the histogram so far (or 0) and the rows not yet added to it.
PartialHistogram = tuple[np.ndarray | int, RowChunk]


@dataclass(frozen=True)
class PartialTree:
    """A tree under construction: finalized ``nodes``, and ``open`` nodes with sample counts."""

    seed: np.uint64
    width: int
    depth: int
    weights: np.ndarray
    nodes: list[np.ndarray]
    open: dict[int, float]


def fit_random_forest(
    df: DataFrame, size: int, trees: int, depth: int, seed: int
) -> Ensemble:
    """Fit a random forest using Gini impurity and sqrt(feature count) candidates per node."""
    binned = BinnedRows.of(df, size, BINS, BLOCK_ROWS)
    blocks = binned.blocks.map(lambda block: (block, _pack_bins(block[1])))
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    partial_trees = [
        PartialTree(
            tree_seed,
            len(binned.cuts),
            depth,
            binned.weights,
            [np.zeros(0, NODE_DTYPE)],
            {ROOT: size},
        )
        for tree_seed in np.random.SeedSequence(seed % 2**64).generate_state(
            trees, np.uint64
        )
    ]
    if size > BRANCH_ROWS:
        _grow_top_levels(blocks, partial_trees)
    fitted_trees = []
    for start in range(0, trees, TREES_PER_SHUFFLE):
        fitted_trees += _finish_trees(
            blocks.keys(), partial_trees[start : start + TREES_PER_SHUFFLE]
        )
    blocks.unpersist()
    serialized_trees, gains = zip(*fitted_trees, strict=True)
    return Ensemble(
        list(serialized_trees),
        binned.cuts,
        normalize_to_unit_sum(sum(gains)).tolist(),
        is_boosted=False,
    )


def _grow_top_levels(blocks: RDD, partial_trees: list[PartialTree]) -> None:
    """Split the large nodes of all trees, with one pass per level."""
    nodes_by_tree = {tree_id: [ROOT] for tree_id in range(len(partial_trees))}
    parents = {}
    while nodes_by_tree:
        level_hists = _count_level(blocks, partial_trees, nodes_by_tree)
        nodes_by_tree = {}
        for tree_id, hists in level_hists.items():
            if parent_hists := parents.get(tree_id):
                hists |= {
                    node ^ 1: parent_hists[node // 2] - hist
                    for node, hist in hists.items()
                }
            tree = partial_trees[tree_id]
            parents[tree_id] = {
                node: hist for node, hist in hists.items() if _is_large(tree, node)
            }
            if smaller_children := _split_large_nodes(tree, parents[tree_id]):
                nodes_by_tree[tree_id] = smaller_children


def _is_large(tree: PartialTree, node: int) -> bool:
    return tree.open.get(node, 0) > BRANCH_ROWS


def _count_level(
    blocks: RDD,
    partial_trees: list[PartialTree],
    nodes_by_tree: Mapping[int, list[int]],
) -> dict[int, dict[int, np.ndarray]]:
    """Compute a (feature, label, bin) histogram for each node in ``nodes_by_tree``."""

    def aggregate_block(
        entry: tuple[Block, np.ndarray],
    ) -> Iterator[tuple[tuple[int, int], PartialHistogram]]:
        gc_freeze_imports()
        block, words = entry
        sides = _make_split_mask_fn(block)
        for tree_id, nodes in nodes_by_tree.items():
            for node, chunk in _pieces(
                partial_trees[tree_id], nodes, block, words, sides
            ):
                yield (tree_id, node), _compact_histogram(0, chunk)

    merged_rdd = blocks.flatMap(aggregate_block).reduceByKey(
        _merge_histograms, blocks.context.defaultParallelism
    )
    hists = merged_rdd.mapValues(
        lambda acc: acc[0] + _count_rows(*acc[1])
    ).collectAsMap()
    merged_rdd.cleanShuffleDependencies()
    return {
        tree_id: {node: hists[tree_id, node] for node in nodes}
        for tree_id, nodes in nodes_by_tree.items()
    }


def _compact_histogram(hist: np.ndarray | int, chunk: RowChunk) -> PartialHistogram:
    """Aggregate ``chunk`` into ``hist`` if that saves space.

    Node and block counts both scale with the row count, so a histogram for every (node, block)
    pair would take quadratic space.
    """
    words, packed_labels = chunk
    if len(packed_labels) < HISTOGRAM_MIN_ROWS:
        return hist, chunk
    return hist + _count_rows(words, packed_labels), (
        words[:0].copy(),
        packed_labels[:0].copy(),
    )


def _merge_histograms(
    first: PartialHistogram, second: PartialHistogram
) -> PartialHistogram:
    chunk = tuple(map(np.concatenate, zip(first[1], second[1], strict=True)))
    return _compact_histogram(first[0] + second[0], chunk)


def _split_large_nodes(tree: PartialTree, hists: Mapping[int, np.ndarray]) -> list[int]:
    """Split the nodes in ``hists`` and return the smaller child of each that has a large child."""
    nodes = np.array(list(hists))
    features = _sample_features(tree, nodes)
    candidate_hists = np.array(
        [hist[subset] for hist, subset in zip(hists.values(), features, strict=True)]
    )
    finalized, children, sizes = _split_nodes(tree, nodes, features, candidate_hists)
    for node in hists:
        del tree.open[node]
    tree.nodes[:] = [np.concatenate([*tree.nodes, finalized])]
    tree.open.update(zip(children.tolist(), sizes.tolist(), strict=True))
    return [
        2 * node + _is_right_smaller(hists[node], feature, split_bin)
        for node, feature, split_bin in finalized[["id", "feature", "bin"]].tolist()
        if _is_large(tree, 2 * node) or _is_large(tree, 2 * node + 1)
    ]


def _is_right_smaller(hist: np.ndarray, feature: int, split_bin: int) -> bool:
    """Return whether fewer samples lie above ``split_bin`` than at or below it."""
    return bool(
        hist[feature, :, split_bin + 1 :].sum()
        < hist[feature, :, : split_bin + 1].sum()
    )


def _finish_trees(
    blocks: RDD, partial_trees: list[PartialTree]
) -> list[tuple[bytes, np.ndarray]]:
    """Build all remaining subtrees and return each serialized tree with its feature importances."""

    def build_subtree(
        entry: tuple[tuple[int, int], Iterable[tuple]],
    ) -> tuple[int, np.ndarray]:
        gc_freeze_imports()
        (tree_id, node), chunks = entry
        return tree_id, _grow_branch(partial_trees[tree_id], node, chunks)

    def assemble_tree(node_arrays: Iterable[np.ndarray]) -> tuple[bytes, np.ndarray]:
        nodes = np.concatenate(list(node_arrays))
        nodes = nodes[np.argsort(nodes["id"])]
        splits = nodes[nodes["feature"] != LEAF]
        return serialize_tree(nodes), normalize_to_unit_sum(
            np.bincount(splits["feature"], splits["gain"], num_features)
        )

    num_features = partial_trees[0].width
    parallelism = blocks.context.defaultParallelism
    sizes = {
        (tree_id, node): n
        for tree_id, tree in enumerate(partial_trees)
        for node, n in tree.open.items()
    }
    # Assign subtrees to partitions round-robin in size order to balance the rows per task.
    size_ranks = {
        subtree: rank for rank, subtree in enumerate(sorted(sizes, key=sizes.get))
    }
    num_partitions = parallelism * max(
        math.ceil(sum(sizes.values()) / (parallelism * 4 * BLOCK_ROWS)), 1
    )
    chunks_rdd = blocks.flatMap(
        partial(_route_rows_to_branches, partial_trees)
    ).groupByKey(num_partitions, size_ranks.get)
    top_nodes_rdd = blocks.context.parallelize(
        enumerate(np.concatenate(tree.nodes) for tree in partial_trees), 1
    )
    trees_rdd = (
        chunks_rdd.map(build_subtree)
        .union(top_nodes_rdd)
        .groupByKey(len(partial_trees))
        .mapValues(assemble_tree)
    )
    trees_by_id = trees_rdd.collectAsMap()
    trees_rdd.cleanShuffleDependencies(blocking=True)
    return [trees_by_id[tree_id] for tree_id in range(len(partial_trees))]


def _bootstrap_counts(tree: PartialTree, ids: np.ndarray) -> np.ndarray:
    """Return how many times each row appears in the tree's bootstrap sample."""
    lookup_table = b"".join(
        bytes([count]) * weight for count, weight in enumerate(POISSON_WEIGHTS)
    )
    hashes = ids * (tree.seed | 1)
    hashes >>= 48
    return np.frombuffer(lookup_table, np.uint8).take(hashes.view(np.int64))


def _sample_features(tree: PartialTree, nodes: np.ndarray) -> np.ndarray:
    """Sample each node's candidate features by taking those with the lowest SplitMix64 hashes."""
    keys = nodes[:, None] * tree.width + np.arange(tree.width)
    hashes = keys.astype(np.uint64) * 0x9E3779B97F4A7C15 + tree.seed
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return hashes.argsort(axis=1)[:, : math.ceil(math.sqrt(tree.width))]


def _make_split_mask_fn(block: Block) -> SplitMaskFn:
    """Return a split mask function cached across trees, so routing costs one bit per row."""
    return cache(lambda feature, split_bin: np.packbits(block[1][feature] > split_bin))


def _iter_node_rows(
    tree: PartialTree, nodes: Iterable[int], block: Block, sides: SplitMaskFn
) -> Iterator[tuple]:
    """Yield (node, sampled row indices, bootstrap counts) for the unsplit ``nodes`` in a block."""
    finalized = np.concatenate(tree.nodes, dtype=NODE_DTYPE)[
        ["id", "feature", "bin"]
    ].tolist()
    splits = {
        node: (feature, split_bin)
        for node, feature, split_bin in finalized
        if feature != LEAF
    }
    path_nodes = {node >> shift for node in nodes for shift in range(node.bit_length())}
    ids, bins, _ = block
    mask_stack = [(ROOT, np.packbits(np.ones(len(ids), bool)))] if path_nodes else []
    index_stack = []
    while mask_stack:
        node, mask = mask_stack.pop()
        if node not in splits or np.count_nonzero(mask) * MAX_MASKED_NODES < len(ids):
            index_stack.append((node, _mask_to_indices(mask)))
            continue
        right_mask = mask & sides(*splits[node])
        children = (2 * node, mask ^ right_mask), (2 * node + 1, right_mask)
        mask_stack += [
            (child, child_mask) for child, child_mask in children if child in path_nodes
        ]
    while index_stack:
        node, row_idx = index_stack.pop()
        if not len(row_idx):
            continue
        if node in splits:
            feature, split_bin = splits[node]
            right_mask = bins[feature].take(row_idx) > split_bin
            children = (2 * node, ~right_mask), (2 * node + 1, right_mask)
            index_stack += [
                (child, row_idx[child_mask])
                for child, child_mask in children
                if child in path_nodes
            ]
        else:
            sample_counts = _bootstrap_counts(tree, ids.take(row_idx))
            in_bag_idx = np.flatnonzero(sample_counts > 0)
            yield node, row_idx.take(in_bag_idx), sample_counts.take(in_bag_idx)


def _mask_to_indices(mask: np.ndarray) -> np.ndarray:
    """Convert a bitmask to row indices, unpacking only the nonzero bytes if it is sparse."""
    if 16 * np.count_nonzero(mask) > len(mask):
        return np.flatnonzero(np.unpackbits(mask).view(bool))
    byte_idx = np.flatnonzero(mask != 0)
    bit_idx = np.flatnonzero(np.unpackbits(mask.take(byte_idx)).view(bool))
    return 8 * byte_idx.take(bit_idx >> 3) + (bit_idx & 7)


def _pieces(
    tree: PartialTree,
    nodes: Iterable[int],
    block: Block,
    words: np.ndarray,
    sides: SplitMaskFn,
) -> Iterator[tuple[int, RowChunk]]:
    for node, row_idx, sample_counts in _iter_node_rows(tree, nodes, block, sides):
        yield node, (
            words.take(row_idx, axis=0),
            2 * sample_counts + block[2].take(row_idx),
        )


def _pack_bins(bins: np.ndarray) -> np.ndarray:
    """Pack three bin indices into each 16-bit word, returning a (row, word) array."""
    groups = np.resize(bins, (3, math.ceil(len(bins) / 3), bins.shape[1]))
    shifted = (
        group.astype(np.uint16) << shift
        for group, shift in zip(groups, BIN_SHIFTS, strict=True)
    )
    return sum(shifted).T.copy()


def _unpack_bins(words: np.ndarray) -> np.ndarray:
    """Unpack words into a (feature, row) array of bin indices."""
    word_cols = words.T.copy()
    return np.concatenate(
        [(word_cols >> shift).astype(np.uint8) & BINS - 1 for shift in BIN_SHIFTS]
    )


def _count_rows(words: np.ndarray, packed_labels: np.ndarray) -> np.ndarray:
    """Build a chunk's (feature, label, bin) histogram, weighted by bootstrap count."""
    if len(packed_labels) < JOINT_ROWS:
        return _count_per_feature(words, packed_labels)
    labels = packed_labels & 1
    majority_label = int(2 * np.count_nonzero(labels) > len(labels))
    minority_idx = np.flatnonzero(labels != majority_label)
    hist = _count_rows(
        words.take(minority_idx, axis=0), packed_labels.take(minority_idx)
    )
    sample_counts = (packed_labels >> 1).astype(np.int32)
    num_words = words.shape[1]
    sample_counts[minority_idx] = 0
    for word_idx, word_col in enumerate(words.T):
        joint_hist = np.zeros((BINS, BINS, BINS), np.int32)
        np.add.at(joint_hist.reshape(-1), word_col.astype(np.intp), sample_counts)
        lower_hist = joint_hist.sum(axis=0, dtype=np.int32)
        upper_hist = joint_hist.sum(axis=(1, 2), dtype=np.int32)
        hist[word_idx::num_words, majority_label] = (
            lower_hist.sum(axis=0),
            lower_hist.sum(axis=1),
            upper_hist,
        )
    return hist


def _count_per_feature(words: np.ndarray, packed_labels: np.ndarray) -> np.ndarray:
    hist_idx = _unpack_bins(words) + (packed_labels & 1) * BINS
    sample_counts = (packed_labels >> 1).astype(float)
    hists = [np.bincount(indices, sample_counts, 2 * BINS) for indices in hist_idx]
    return np.array(hists, float).reshape(-1, 2, BINS)


def _split_nodes(
    tree: PartialTree, nodes: np.ndarray, features: np.ndarray, hists: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Finalize ``nodes`` as splits or leaves from their (candidate feature, label, bin) histograms.

    Returns the node records followed by their leaf children, the open child IDs, and their sizes.
    """

    def apply_class_weights(class_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positive_weight = class_counts[1] * tree.weights[1]
        return class_counts[0] * tree.weights[0] + positive_weight, positive_weight

    left = np.moveaxis(hists, 2, 0).cumsum(axis=-1).reshape(2, len(nodes), -1)
    totals = left[:, :, -1]
    # For binary labels, the squared error is half the Gini impurity.
    gains = split_gains(
        apply_class_weights(left), apply_class_weights(totals[:, :, None] - left)
    )
    node_idx = np.arange(len(nodes))
    best = gains.argmax(axis=1)
    node_idx = node_idx[gains[node_idx, best] > 0]
    best = best[node_idx]
    children = (2 * nodes[node_idx, None] + [0, 1]).ravel()
    sizes = np.stack(
        [left[:, node_idx, best], totals[:, node_idx] - left[:, node_idx, best]], axis=2
    ).reshape(2, -1)
    is_open = sizes.all(axis=0) & (children < 1 << tree.depth)
    total_weight, positive_weight = apply_class_weights(
        np.hstack([totals, sizes[:, ~is_open]])
    )
    finalized = np.zeros(len(total_weight), NODE_DTYPE)
    finalized["id"], finalized["feature"] = (
        np.concatenate([nodes, children[~is_open]]),
        LEAF,
    )
    finalized["value"] = positive_weight / np.where(total_weight > 0, total_weight, 1)
    finalized["value"][node_idx], finalized["gain"][node_idx] = 0, gains[node_idx, best]
    finalized["feature"][node_idx], finalized["bin"][node_idx] = (
        features[node_idx, best // BINS],
        best % BINS,
    )
    return finalized, children[is_open], sizes[:, is_open].sum(axis=0)


def _route_rows_to_branches(
    partial_trees: list[PartialTree], block: Block
) -> Iterator[tuple]:
    """Yield a block's sampled rows in chunks keyed by (tree ID, open node)."""
    words = _pack_bins(block[1])
    sides = _make_split_mask_fn(block)
    for tree_id, tree in enumerate(partial_trees):
        for node, chunk in _pieces(tree, tree.open, block, words, sides):
            yield (tree_id, node), chunk


def _grow_branch(
    tree: PartialTree, root: int, chunks: Iterable[RowChunk]
) -> np.ndarray:
    """Build the subtree at ``root`` from all of its rows and return its nodes.

    At each split, only the smaller child's rows are copied and counted. The rest stay in place.
    """
    stack = [(root, *map(np.concatenate, zip(*chunks, strict=True)), None)]
    small_nodes = {}
    node_arrays = []
    while stack:
        node, words, packed_labels, hist = stack.pop()
        if len(packed_labels) <= POOLED_ROWS:
            small_nodes[node] = words, packed_labels
            continue
        hist = _count_rows(words, packed_labels) if hist is None else hist
        word_cols = words.T.copy()
        active_mask = np.ones(len(packed_labels), bool)
        children = [node]
        while node in children and np.count_nonzero(active_mask) > POOLED_ROWS:
            nodes = np.array([node])
            features = _sample_features(tree, nodes)
            finalized, children, _ = _split_nodes(tree, nodes, features, hist[features])
            node_arrays.append(finalized)
            if not (children := children.tolist()):
                break
            feature = int(finalized["feature"][0])
            split_bin = int(finalized["bin"][0])
            right_is_smaller, (slot, word_idx) = _is_right_smaller(
                hist, feature, split_bin
            ), divmod(feature, len(word_cols))
            right_mask = (
                word_cols[word_idx] & BINS - 1 << BIN_SHIFTS[slot]
            ) > split_bin << BIN_SHIFTS[slot]
            row_idx = np.flatnonzero(
                active_mask & (right_mask if right_is_smaller else ~right_mask)
            )
            chunk = words.take(row_idx, axis=0), packed_labels.take(row_idx)
            smaller_child = 2 * node + right_is_smaller
            child_hist = _count_rows(*chunk)
            if smaller_child in children:
                stack.append((smaller_child, *chunk, child_hist))
            node, hist, active_mask[row_idx] = (
                smaller_child ^ 1,
                hist - child_hist,
                False,
            )
        if node in children:
            small_nodes[node] = words.compress(
                active_mask, axis=0
            ), packed_labels.compress(active_mask)
    if small_nodes:
        node_arrays += _grow_small_nodes(tree, small_nodes)
    return np.concatenate(node_arrays, dtype=NODE_DTYPE)


def _grow_small_nodes(
    tree: PartialTree, chunks_by_node: Mapping[int, RowChunk]
) -> Iterator[np.ndarray]:
    """Build the subtrees of many small nodes in one batch, yielding one level at a time."""
    nodes = np.array(sorted(chunks_by_node))
    words, packed_labels = map(
        np.concatenate, zip(*map(chunks_by_node.get, nodes), strict=True)
    )
    bins, row_idx = _unpack_bins(words), np.arange(len(packed_labels))
    node_idx = np.repeat(
        np.arange(len(nodes)), [len(chunks_by_node[node][1]) for node in nodes]
    )
    sample_counts, label_offsets = (packed_labels >> 1).astype(float), (
        packed_labels & 1
    ) * BINS
    while len(nodes):
        features, hist_offsets = (
            _sample_features(tree, nodes),
            node_idx * (2 * BINS) + label_offsets,
        )
        hists = [
            np.bincount(
                hist_offsets + bins.take(row_idx + offsets.take(node_idx)),
                sample_counts,
                len(nodes) * 2 * BINS,
            )
            for offsets in features.T * len(packed_labels)
        ]
        node_hists = np.reshape(hists, (-1, len(nodes), 2, BINS)).swapaxes(0, 1)
        finalized, children, _ = _split_nodes(tree, nodes, features, node_hists)
        yield finalized
        row_bins = bins.take(
            row_idx
            + (finalized["feature"] * np.intp(len(packed_labels))).take(node_idx)
        )
        child_slots = 2 * node_idx + (row_bins > finalized["bin"].take(node_idx))
        next_node_idx = np.full(2 * len(nodes), -1)
        next_node_idx[2 * nodes.searchsorted(children // 2) + children % 2] = range(
            len(children)
        )
        nodes, node_idx = children, next_node_idx.take(child_slots)
        active_idx = np.flatnonzero(node_idx >= 0)
        if len(active_idx) < len(node_idx):
            row_arrays = node_idx, row_idx, sample_counts, label_offsets
            node_idx, row_idx, sample_counts, label_offsets = (
                array.take(active_idx) for array in row_arrays
            )
