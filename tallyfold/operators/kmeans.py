"""K-means that fits multiple random starts and values of k in shared passes over the data.

MLlib fits one run at a time, so ten starts for each of nine values of k would scan the points
thousands of times. Here one scan samples the next k-means++ centre for every run, and then one
scan per Lloyd iteration updates every run that has not yet converged.

The points must be standardised and low-dimensional.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, expr, xxhash64

from tallyfold.operators.splitting import SEED

log = logging.getLogger(__name__)

NUM_STARTS = 10
MAX_ITERATIONS = 300

# A run has converged when the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-4

# Points whose squared distance is below this are treated as identical.
ZERO_DISTANCE_TOLERANCE = 1e-18

# Scales each centre's step towards its cluster mean. Any factor below 2 lowers the inertia, and
# over-relaxation converges in fewer scans than plain Lloyd steps.
OVERRELAXATION_FACTOR = 1.6

# Points are rounded to this many decimals before hashing, so that sampling does not depend on the
# floating-point summation order of their features.
SAMPLING_DECIMALS = 6


@dataclass(frozen=True)
class Clustering:
    """Clusters formed by assigning each point to the nearest of ``centres``.

    ``sizes``, ``means`` and ``scatter`` (within-cluster sum of squares) are per-cluster statistics.
    """

    features: Sequence[str]
    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each point to its cluster mean."""
        return float(self.scatter.sum())

    @property
    def has_spread(self) -> bool:
        """Whether there are more distinct points than clusters."""
        return self.inertia > ZERO_DISTANCE_TOLERANCE * self.sizes.sum()

    @property
    def has_converged(self) -> bool:
        """Whether the centres match their cluster means within ``TOLERANCE``."""
        return ((self.means - self.centres) ** 2).sum() <= TOLERANCE

    def nearest(self) -> Column:
        """Return the index of each point's cluster."""
        return nearest(self.features, self.centres.tolist())

    def squared_distance(self, cluster: Column) -> Column:
        """Return each point's squared distance to the mean of the given cluster."""
        return _squared_distances(self.features, self.means.tolist())[cluster]


def nearest(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centre nearest to each point, with ties going to the lowest index."""
    distances = _squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def fit_kmeans(
    points_df: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int],
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering from :func:`fit_starts` for each k."""
    results = fit_starts(points_df, features, k_values, num_starts, seed)
    return {k: _best_clustering(clusterings) for k, clusterings in results.items()}


def fit_starts(
    points_df: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int],
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
) -> dict[int, list[Clustering]]:
    """Fit ``num_starts`` clusterings per k, initialised from all points and run to convergence.

    ``points_df`` is scanned once per initial centre and per iteration, so it should be
    materialized. The result for each k is independent of the other k values and of partitioning.
    """
    empty_clusterings = {
        k: _build_clustering(features, np.zeros((k, len(features))), [])
        for k in k_values
    }
    results = {
        k: [clustering] * num_starts for k, clustering in empty_clusterings.items()
    }
    active_runs = _init_centres(
        points_df,
        features,
        [(k, start) for k in results for start in range(num_starts)],
        seed,
    )
    for _ in range(MAX_ITERATIONS):
        if not active_runs:
            return results
        log.debug("a k-means scan advances %d starts", len(active_runs))
        sums = _cluster_sums(points_df, features, list(active_runs.values()))
        next_runs = {}
        for ((k, start), centres), cluster_rows in zip(
            active_runs.items(), sums, strict=True
        ):
            results[k][start] = _build_clustering(features, centres, cluster_rows)
            new_centres = _next_centres(
                results[k][start], max(row["farthest"] for row in cluster_rows)
            )
            if new_centres is not None:
                next_runs[k, start] = new_centres
        active_runs = next_runs
    log.warning(
        "%d k-means starts still moved after %d scans", len(active_runs), MAX_ITERATIONS
    )
    return results


def _squared_distances(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    def build_distance_sql(centre: Sequence[float]) -> str:
        diffs = [
            f"(`{name}` - {coord!r}D)"
            for name, coord in zip(features, centre, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(build_distance_sql, centres))})")


def _best_clustering(clusterings: Sequence[Clustering]) -> Clustering:
    """Return the first clustering with the lowest inertia, allowing for summation-order error."""
    min_inertia = min(clustering.inertia for clustering in clusterings)
    return next(
        clustering
        for clustering in clusterings
        if clustering.inertia <= min_inertia * (1 + 1e-9)
    )


def _init_centres(
    points_df: DataFrame,
    features: Sequence[str],
    runs: Sequence[tuple[int, int]],
    seed: int,
) -> dict[tuple[int, int], np.ndarray]:
    """Initialise each (k, start) run with k-means++ (Arthur and Vassilvitskii, 2007).

    Returns an empty dict if there are no points.
    """
    centres_by_run = {run: np.empty((0, len(features))) for run in runs}
    while pending_runs := [run for run in runs if len(centres_by_run[run]) < run[0]]:
        rngs = [
            np.random.default_rng([seed, *run, len(centres_by_run[run])])
            for run in pending_runs
        ]
        sampled_points = _sample_points(
            points_df, features, [centres_by_run[run] for run in pending_runs], rngs
        )
        if not sampled_points:
            return {}
        for run, point in zip(pending_runs, sampled_points, strict=True):
            centres_by_run[run] = np.vstack([centres_by_run[run], point])
    return {
        run: centres[np.lexsort(centres.T)] for run, centres in centres_by_run.items()
    }


def _sample_points(
    points_df: DataFrame,
    features: Sequence[str],
    centres_by_run: Sequence[np.ndarray],
    rngs: Sequence[np.random.Generator],
) -> list[list[float]]:
    """Sample one point per run in one scan, weighted by squared distance to its nearest centre.

    Each point gets an exponentially distributed key with its weight as the rate, and the smallest
    key is selected. Keys are derived from a hash of the point, so they are deterministic across
    tasks and retries.
    """
    multipliers = [rng.integers(2**64, dtype=np.uint64) | 1 for rng in rngs]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes, *columns = (column.to_numpy() for column in batch.columns)
            points, candidates = np.column_stack(columns), []
            for centres, multiplier in zip(centres_by_run, multipliers, strict=True):
                uniform = ((hashes.view(np.uint64) * multiplier >> 12) + 0.5) / 2**52
                sq_distances = [
                    ((points - centre) ** 2).sum(axis=1) for centre in centres
                ] or [1.0]
                keys = -np.log(uniform) / (
                    np.min(sq_distances, axis=0) + ZERO_DISTANCE_TOLERANCE
                )
                candidates.append([keys.min(), *points[keys.argmin()]])
            yield pa.record_batch(
                {"run": range(len(centres_by_run)), "winner": candidates}
            )

    point_hash = xxhash64(*[F.round(name, SAMPLING_DECIMALS) for name in features])
    candidates_df = points_df.select(point_hash, *features).mapInArrow(
        sample_partition, "run bigint, winner array<double>"
    )
    return [
        sample[1:]
        for _, sample in sorted(
            candidates_df.groupBy("run").agg(F.min("winner")).collect()
        )
    ]


def _cluster_sums(
    points_df: DataFrame, features: Sequence[str], centres_by_run: Sequence[np.ndarray]
) -> list[list[Row]]:
    """Sum the points' offsets from their centre for each run's non-empty clusters, in one scan.

    ``farthest`` holds the run's largest squared distance, followed by that point's coordinates.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [
            np.zeros((centres.shape[1] + 2, len(centres))) for centres in centres_by_run
        ]
        farthest = [[-1.0] for _ in centres_by_run]
        for batch in filter(len, batches):
            points = np.column_stack([column.to_numpy() for column in batch.columns])
            for run, centres in enumerate(centres_by_run):
                cluster = (
                    points @ (-2 * centres.T) + (centres**2).sum(axis=1)
                ).argmin(axis=1)
                offsets = points - centres[cluster]
                sq_distances = np.einsum("ij,ij->i", offsets, offsets)
                terms = [None, sq_distances, *offsets.T]
                sums[run] += [
                    np.bincount(cluster, term, len(centres)) for term in terms
                ]
                farthest_idx = sq_distances.argmax()
                farthest[run] = max(
                    farthest[run], [sq_distances[farthest_idx], *points[farthest_idx]]
                )
        rows = [
            {
                "run": run,
                "cluster": cluster,
                "sums": cluster_sums,
                "farthest": farthest[run],
            }
            for run in range(len(centres_by_run))
            for cluster, cluster_sums in enumerate(sums[run].T.tolist())
            if cluster_sums[0]
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    schema = "run bigint, cluster bigint, sums array<double>, farthest array<double>"
    size, sum_of_squares, *offset_sums = (
        F.sum(col("sums")[index]) for index in range(len(features) + 2)
    )
    cluster_rows = (
        points_df.select(*features)
        .mapInArrow(sum_partition, schema)
        .groupBy("run", "cluster")
        .agg(
            size.alias("size"),
            sum_of_squares.alias("squares"),
            array(*offset_sums).alias("offsets"),
            F.max("farthest").alias("farthest"),
        )
        .collect()
    )
    return [
        list(rows)
        for _, rows in groupby(sorted(cluster_rows), key=lambda row: row["run"])
    ]


def _build_clustering(
    features: Sequence[str], centres: np.ndarray, sums: Sequence[Row]
) -> Clustering:
    """Build a :class:`Clustering` from ``centres`` and the sums of its non-empty clusters."""
    sizes = np.zeros(len(centres))
    scatter = np.zeros(len(centres))
    means = centres.copy()
    for row in sums:
        shift = np.array(row["offsets"]) / row["size"]
        sizes[row["cluster"]] = row["size"]
        means[row["cluster"]] += shift
        scatter[row["cluster"]] = max(row["squares"] - row["size"] * shift @ shift, 0.0)
    return Clustering(features, centres, sizes, means, scatter)


def _next_centres(
    clustering: Clustering, farthest: Sequence[float]
) -> np.ndarray | None:
    """Return new centres, or None if converged. Reseeds an empty cluster at the farthest point."""
    sq_distance, *farthest_point = farthest
    if not clustering.sizes.all() and sq_distance > ZERO_DISTANCE_TOLERANCE:
        centres = clustering.means.copy()
        centres[clustering.sizes.argmin()] = farthest_point
        return centres
    if clustering.has_converged:
        return None
    return clustering.centres + OVERRELAXATION_FACTOR * (
        clustering.means - clustering.centres
    )
