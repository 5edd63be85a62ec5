"""Discretize training features into quantile bins, stored in blocks for fast histogram building."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum quantiles per feature in a partition summary. Bin edges are chosen from these summaries.
SUMMARY_VALUES = 8192

# Row ids, bin indices of shape (features, rows), and labels.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BinnedRows:
    """Binned training ``blocks``, per-feature bin edges (``cuts``) and both class ``weights``."""

    blocks: RDD
    size: int
    cuts: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, num_rows: int, max_bins: int, block_rows: int
    ) -> BinnedRows:
        """Bin materialized training rows and repartition evenly across cores in bounded blocks."""
        class_weights = np.ones(2)
        weight_ranges_df = df.groupBy("label").agg(F.min("weight"), F.max("weight"))
        for label, min_weight, max_weight in weight_ranges_df.collect():
            if min_weight != max_weight:
                raise ValueError("all training rows of a label need the same weight")
            class_weights[int(label)] = min_weight
        cuts_df = (
            df.mapInArrow(
                _summarize_partition, "feature long, value double, weight double"
            )
            .groupBy("feature")
            .applyInArrow(
                lambda group: _compute_bin_edges(group, max_bins),
                "feature long, cuts array<double>",
            )
        )
        cuts = [np.array(edges, float) for _, edges in sorted(cuts_df.collect())]
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        batches_df = (
            df.withColumn("id", xxhash64(monotonically_increasing_id()))
            .mapInArrow(
                partial(_bin_batches, cuts), "ids binary, bins binary, labels binary"
            )
            .repartition(num_cores * math.ceil(num_rows / (num_cores * block_rows)))
        )
        return cls(
            batches_df.rdd.mapPartitions(partial(_batches_to_block, _bin_dtype(cuts))),
            num_rows,
            cuts,
            class_weights,
        )


def to_bins(features: pa.Array, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Return each value's bin index (the number of edges below it), shaped (features, rows)."""
    columns = features.flatten().to_numpy().reshape(len(features), len(cuts)).T
    return np.array(list(map(np.searchsorted, cuts, columns)), _bin_dtype(cuts))


def _bin_dtype(cuts: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, cuts)))


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's quantiles in a partition, with the weight of each quantile interval."""
    feature_chunks, weights = [], []
    for batch in batches:
        feature_chunks.append(
            batch["features"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        )
        weights.append(batch["weight"].to_numpy().copy())
    if not feature_chunks:
        return
    weights = np.concatenate(weights)
    rows_by_weight = {
        weight: np.flatnonzero(weights == weight) for weight in np.unique(weights)
    }
    for feature, column_chunks in enumerate(zip(*feature_chunks, strict=True)):
        values, cum_weights = _cumulative_weights(
            np.concatenate(column_chunks), rows_by_weight
        )
        if not np.isfinite(values).all():
            raise ValueError("training features must not be NaN or infinite")
        if len(values) > SUMMARY_VALUES:
            indices = np.unique(
                cum_weights.searchsorted(
                    np.linspace(0, cum_weights[-1], SUMMARY_VALUES)
                )
            )
            values = values[indices]
            cum_weights = cum_weights[indices]
        columns = [
            np.full(len(values), feature),
            values,
            np.diff(cum_weights, prepend=0),
        ]
        yield pa.record_batch(columns, ["feature", "value", "weight"])


def _cumulative_weights(
    column: np.ndarray, rows_by_weight: Mapping[float, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their cumulative weights, given row indices grouped by weight.

    Sorting just the values in each weight group is several times faster than argsorting all rows.
    """
    value_counts = [
        np.unique(column.take(rows), return_counts=True)
        for rows in rows_by_weight.values()
    ]
    values = np.unique(
        np.concatenate([group_values for group_values, _ in value_counts])
    )
    totals = np.zeros(len(values))
    for weight, (group_values, counts) in zip(
        rows_by_weight, value_counts, strict=True
    ):
        totals[values.searchsorted(group_values)] += weight * counts
    return values, totals.cumsum()


def _compute_bin_edges(summaries: pa.Table, max_bins: int) -> pa.Table:
    """Use value midpoints as edges, reduced to roughly equal-weight bins if over ``max_bins``."""
    sorted_summaries = summaries.sort_by("weight")
    values, inverse = np.unique(
        sorted_summaries["value"].to_numpy(), return_inverse=True
    )
    cuts = values[:-1] / 2 + values[1:] / 2
    if len(values) > max_bins:
        cum_weights = np.bincount(
            inverse, sorted_summaries["weight"].to_numpy()
        ).cumsum()
        steps = np.arange(max_bins - 1)
        targets = (steps + 1) * cum_weights[-1] / max_bins
        nearest = np.searchsorted(
            (cum_weights[:-1] + cum_weights[1:]) / 2, targets, side="right"
        )
        # If a frequent value spans several target quantiles, later ones use the next unused edges.
        cut_indices = np.maximum.accumulate(nearest - steps) + steps
        cuts = cuts[cut_indices[cut_indices < len(cuts)]]
    return pa.table({"feature": summaries["feature"][:1], "cuts": [cuts]})


def _bin_batches(
    cuts: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy().astype(np.uint8)
        columns = batch["id"].to_numpy(), to_bins(batch["features"], cuts), labels
        yield pa.record_batch(
            [[column.tobytes()] for column in columns], ["ids", "bins", "labels"]
        )


def _batches_to_block(bin_dtype: np.dtype, batches: Iterable[tuple]) -> Iterator[Block]:
    chunks = [
        (
            np.frombuffer(ids, np.uint64),
            np.frombuffer(bins, bin_dtype).reshape(-1, len(labels)),
            np.frombuffer(labels, np.uint8),
        )
        for ids, bins, labels in batches
    ]
    if chunks:
        yield tuple(map(np.hstack, zip(*chunks, strict=True)))
