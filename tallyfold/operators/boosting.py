"""Histogram-based gradient-boosted trees, aggregated by Spark over distributed row blocks.

The trees match MLlib's GBT: the first fits the labels encoded as -1 and 1, and each later tree fits
the log loss gradient. Each pass is cheaper per row because features with few bins are bundled, and
histogram subtraction means only the smaller of two sibling nodes needs to be aggregated.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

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

BLOCK_ROWS, SLICE_ROWS = 2_000_000, 65_536
BUNDLE_BITS = 10

# Intervals, in trees, at which the updated margins are persisted and checkpointed.
STORED_TREES, CHECKPOINTED_TREES = 5, 50

# Gradients are quantized to multiples of this unit so that sums do not depend on summation order.
GRADIENT_UNIT = 2.0**-24

# The low bits of a packed sum hold a slice's row count, and the high bits hold its gradient sum.
COUNT_BITS = SLICE_ROWS.bit_length()

# The root pass also builds child histograms for this many of the previous root's best splits.
SPECULATIVE_SPLITS = 4

# Location of each feature's packed bin index: (bundle, bit offset, bit width).
BitFields = Sequence[tuple[int, int, int]]
# Path from the root to a node: (feature, threshold bin, goes right) for each split.
Path = tuple[tuple[int, int, bool], ...]
# Rows that share a label: the label, packed bins of shape (bundles, rows), and margins.
RowSlice = tuple[int, np.ndarray, np.ndarray]


def boost(
    rows: DataFrame,
    size: int,
    trees: int,
    depth: int,
    learning_rate: float,
    max_bins: int,
) -> Ensemble:
    """Fit boosted trees without row subsampling. Feature importance is the mean gain per split."""
    binned = BinnedRows.of(rows, size, max_bins, BLOCK_ROWS)
    fields = _fields(binned.cuts)
    slices = binned.blocks.flatMap(partial(_slice_block, fields))
    slices.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    fitted_trees = []
    pending_trees = []
    speculative_paths = []
    for iteration in range(trees):
        previous_slices = slices
        if len(pending_trees) == STORED_TREES:
            slices = _store(
                slices, fields, pending_trees, iteration % CHECKPOINTED_TREES == 0
            )
            pending_trees = []
        histogram_fn = partial(_aggregate_histograms, slices, fields, pending_trees)
        tree, speculative_paths = _grow_tree(
            histogram_fn, fields, binned.weights, depth, speculative_paths
        )
        if previous_slices is not slices:
            previous_slices.unpersist()
        # The first tree fits the labels, so rescale it: at margin 0 the gradient is twice the label.
        tree["value"] *= learning_rate if iteration else 1 / 2
        tree["gain"] *= 1 if iteration else 1 / 4
        fitted_trees.append(tree)
        pending_trees.append(tree)
    slices.unpersist()
    splits = np.concatenate([tree[tree["feature"] != LEAF] for tree in fitted_trees])
    total_gains = np.bincount(splits["feature"], splits["gain"], len(fields))
    mean_gains = total_gains / np.bincount(
        splits["feature"], minlength=len(fields)
    ).clip(1)
    return Ensemble(
        list(map(serialize_tree, fitted_trees)),
        binned.cuts,
        normalize_to_unit_sum(mean_gains).tolist(),
        is_boosted=True,
    )


def _fields(cuts: Sequence[np.ndarray]) -> BitFields:
    """Assign each feature a bit field in the first bundle with enough free bits."""
    fields, used_bits = [], [0] * len(cuts)
    for bits in (len(edges).bit_length() for edges in cuts):
        bundle = next(
            i
            for i, used in enumerate(used_bits)
            if not used or used + bits <= BUNDLE_BITS
        )
        fields.append((bundle, used_bits[bundle], bits))
        used_bits[bundle] += bits
    return fields


def _slice_block(fields: BitFields, block: Block) -> Iterator[RowSlice]:
    _, bins, labels = block
    codes = np.zeros((max(fields)[0] + 1, len(labels)), np.uint16)
    for feature_bins, (bundle, shift, _) in zip(bins, fields, strict=True):
        codes[bundle] |= feature_bins.astype(np.uint16) << shift
    for label in np.unique(labels).tolist():
        row_indices = np.flatnonzero(labels == label)
        for chunk in np.array_split(
            row_indices, math.ceil(len(row_indices) / SLICE_ROWS)
        ):
            yield label, codes.take(chunk, axis=1), np.zeros(len(chunk))


def _store(
    slices: RDD, fields: BitFields, trees: list[np.ndarray], checkpoint: bool
) -> RDD:
    """Apply ``trees`` to the margins and persist the result. The next pass materializes it."""
    updated_slices = slices.map(partial(_advance, fields, trees))
    updated_slices.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if checkpoint:
        updated_slices.checkpoint()
    return updated_slices


def _goes_right(
    fields: BitFields, codes: np.ndarray, feature: int, threshold: int
) -> np.ndarray:
    bundle, shift, bits = fields[feature]
    return (codes[bundle] & ((1 << bits) - 1 << shift)) > (threshold << shift)


def _advance(fields: BitFields, trees: list[np.ndarray], rows: RowSlice) -> RowSlice:
    """Add each tree's predictions to the margins. Trees must list parents before children."""
    label, codes, margins = rows
    for tree in trees:
        node_ids = np.full(len(margins), ROOT, np.min_scalar_type(tree["id"].max()))
        for node_id, feature, threshold in tree[["id", "feature", "bin"]].tolist():
            if feature != LEAF:
                offsets = node_ids + _goes_right(
                    fields, codes, feature, threshold
                ).view(np.uint8)
                node_ids += (node_ids == node_id).view(np.uint8) * offsets
        margins = margins + np.bincount(tree["id"], tree["value"]).take(node_ids)
    return label, codes, margins


def _aggregate_histograms(
    slices: RDD, fields: BitFields, pending_trees: list[np.ndarray], paths: list[Path]
) -> np.ndarray:
    """Return per-bin row counts and sums of gradient magnitudes for each path and label."""
    return slices.mapPartitions(
        partial(_build_histograms, fields, pending_trees, paths)
    ).reduce(np.add)


def _build_histograms(
    fields: BitFields,
    pending_trees: list[np.ndarray],
    paths: list[Path],
    slices: Iterable[RowSlice],
) -> Iterator[np.ndarray]:
    gc_freeze_imports()
    num_codes = 1 << max(shift + bits for _, shift, bits in fields)
    bundle_histograms = np.zeros((max(fields)[0] + 1, len(paths), 2, 2, num_codes))
    for rows in slices:
        for path_index, node_data in enumerate(
            _node_terms(fields, pending_trees, paths, rows)
        ):
            _accumulate_rows(bundle_histograms[:, path_index, rows[0]], *node_data)
    by_code = np.moveaxis(bundle_histograms, -1, 1).copy()
    by_feature = [
        by_code[bundle]
        .reshape(-1, 1 << bits, 1 << shift, len(paths), 2, 2)
        .sum(0)
        .sum(1)
        for bundle, shift, bits in fields
    ]
    yield np.moveaxis(np.concatenate(by_feature), 0, -1)


def _node_terms(
    fields: BitFields,
    pending_trees: list[np.ndarray],
    paths: list[Path],
    rows: RowSlice,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bin codes and packed gradients of each path's rows, skipping rows on no path."""
    label, codes, margins = rows
    if () in paths:
        terms = _pack_gradient_terms(label, _advance(fields, pending_trees, rows)[2])
        for path in paths:
            if path:
                row_indices = _rows_on_path(fields, codes, path)
                yield codes.take(row_indices, axis=1), terms.take(row_indices)
            else:
                yield codes, terms
        return
    rows_by_path = [_rows_on_path(fields, codes, path) for path in paths]
    active_rows = np.concatenate(rows_by_path)
    ends = np.cumsum(list(map(len, rows_by_path)))[:-1]
    codes, margins = codes.take(active_rows, axis=1), margins.take(active_rows)
    terms = _pack_gradient_terms(
        label, _advance(fields, pending_trees, (label, codes, margins))[2]
    )
    yield from zip(np.split(codes, ends, axis=1), np.split(terms, ends), strict=True)


def _rows_on_path(fields: BitFields, codes: np.ndarray, path: Path) -> np.ndarray:
    path_mask = np.ones(codes.shape[1], bool)
    for feature, threshold, is_right in path:
        right_mask = _goes_right(fields, codes, feature, threshold)
        path_mask &= right_mask if is_right else ~right_mask
    return np.flatnonzero(path_mask)


def _pack_gradient_terms(label: int, margins: np.ndarray) -> np.ndarray:
    """Pack each row's gradient magnitude into the high bits and a count of 1 into the low bits."""
    gradients = np.rint(4 / GRADIENT_UNIT / (1 + np.exp((4 * label - 2) * margins)))
    return gradients.astype(np.int64) << COUNT_BITS | 1


def _accumulate_rows(
    histograms: np.ndarray, codes: np.ndarray, terms: np.ndarray
) -> None:
    """Add one slice's row counts and gradients to each bundle's histogram in a single pass."""
    packed_sums = np.zeros((len(codes), histograms.shape[-1]), np.int64)
    for bundle_codes, bundle_sums in zip(codes, packed_sums, strict=True):
        np.add.at(bundle_sums, bundle_codes.astype(np.intp), terms)
    histograms[:, 0] += packed_sums & (1 << COUNT_BITS) - 1
    histograms[:, 1] += packed_sums >> COUNT_BITS


def _grow_tree(
    histogram_fn: Callable[[list[Path]], np.ndarray],
    fields: BitFields,
    weights: np.ndarray,
    depth: int,
    speculative_paths: list[Path],
) -> tuple[np.ndarray, list[Path]]:
    """Return a tree of mean gradients and speculative paths for the next. A hit saves a pass."""

    def apply_class_weights(by_label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        negative = by_label[0] * weights[0]
        positive = by_label[1] * weights[1]
        return positive[0] + negative[0], (positive[1] - negative[1]) * GRADIENT_UNIT

    def make_leaf(node_id: int, totals: np.ndarray) -> tuple:
        weight, gradient_sum = apply_class_weights(totals)
        return node_id, 0, gradient_sum / (weight or 1), LEAF, 0

    num_bins = [1 << bits for _, _, bits in fields]
    feature_ids = np.repeat(np.arange(len(fields)), num_bins)
    offsets = np.cumsum([0, *num_bins[:-1]])
    nodes = []
    histograms = {}
    frontier = {ROOT: ()}
    pending_paths = [(), *speculative_paths]
    while frontier:
        for path, histogram in zip(
            pending_paths,
            histogram_fn(pending_paths) if pending_paths else (),
            strict=True,
        ):
            histograms[path] = histogram
            if path:
                parent_path, (feature, threshold, side) = path[:-1], path[-1]
                histograms[(*parent_path, (feature, threshold, not side))] = (
                    histograms[parent_path] - histogram
                )
        parents = frontier
        frontier = {}
        pending_paths = []
        for node_id, path in parents.items():
            by_feature = np.split(histograms[path], offsets[1:], axis=-1)
            left_stats = np.concatenate(
                [hist.cumsum(axis=-1) for hist in by_feature], axis=-1
            )
            child_stats = left_stats, left_stats[..., -1:] - left_stats
            gains = split_gains(*map(apply_class_weights, child_stats))
            is_right_smaller = child_stats[1][:, 0].sum(axis=0) < left_stats[:, 0].sum(
                axis=0
            )
            ranked = np.argsort(-gains, kind="stable")
            best_per_feature = ranked[
                np.sort(np.unique(feature_ids[ranked], return_index=True)[1])
            ]
            splits = [
                (
                    int(feature_ids[i]),
                    int(i - offsets[feature_ids[i]]),
                    bool(is_right_smaller[i]),
                )
                for i in best_per_feature[:SPECULATIVE_SPLITS]
            ]
            if node_id == ROOT:
                speculative_paths = [(split,) for split in splits]
            best, (feature, threshold, _) = best_per_feature[0], splits[0]
            if not gains[best] or not depth:
                nodes.append(make_leaf(node_id, left_stats[..., -1]))
                continue
            nodes.append((node_id, gains[best], 0, feature, threshold))
            if len(path) + 1 == depth:
                nodes += [
                    make_leaf(2 * node_id + side, stats[..., best])
                    for side, stats in enumerate(child_stats)
                ]
                continue
            frontier |= {
                2 * node_id + side: (*path, (feature, threshold, side))
                for side in (False, True)
            }
            if (smaller_child_path := (*path, splits[0])) not in histograms:
                pending_paths.append(smaller_child_path)
    return np.array(nodes, NODE_DTYPE), speculative_paths
