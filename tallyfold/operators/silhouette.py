"""Approximate Euclidean silhouette scores without computing all pairwise distances.

MLlib's evaluator is linear only because it uses squared distances, which give different scores.
This module aggregates each cluster into grid cells and compares each point with the cells. Every
point is scored and contributes as a neighbour, and the cost is linear in the number of points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    lit,
    posexplode,
    var_pop,
    width_bucket,
)

from tallyfold.operators.kmeans import Clustering
from tallyfold.sources.tables import create_local_table

# A cluster's grid spans GRID_EXTENT root-mean-square radii on each side of its mean, in GRID_STEPS
# buckets plus an overflow bucket at each end. This bounds the number of cells to broadcast.
GRID_EXTENT = 4.0
GRID_STEPS = 16

# Maximum number of point-to-cell distances that a task holds in memory at once.
BLOCK_DISTANCES = 100_000


def silhouettes(points: DataFrame, clusterings: Sequence[Clustering]) -> list[Column]:
    """Return one column per clustering that estimates each point's silhouette score.

    A point scores 0 if it is in a singleton cluster or there is no other cluster.
    """
    cells = _cell_summaries(points, clusterings)
    sc = points.sparkSession.sparkContext
    return [
        _silhouette(clustering, sc.broadcast(cells[cells[:, 0] == clustering_id, 1:]))
        for clustering_id, clustering in enumerate(clusterings)
    ]


def _cell_summaries(points: DataFrame, clusterings: Sequence[Clustering]) -> np.ndarray:
    """Collect each cell's clustering ID, cluster, count, variance and centroid in a single scan."""
    features = clusterings[0].features
    cluster_stats = create_local_table(
        points.sparkSession,
        [
            (
                clustering_id,
                cluster,
                mean.tolist(),
                float(np.sqrt(scatter / max(size, 1))) or 1.0,
            )
            for clustering_id, c in enumerate(clusterings)
            for cluster, (mean, scatter, size) in enumerate(
                zip(c.means, c.scatter, c.sizes)
            )
        ],
        "number int, cluster int, mean array<double>, radius double",
    )
    assignments = posexplode(
        array(*[clustering.nearest() for clustering in clusterings])
    )
    cell_indices = [
        width_bucket(
            (col(name) - col("mean")[idx]) / col("radius"),
            lit(-GRID_EXTENT),
            lit(GRID_EXTENT),
            GRID_STEPS,
        )
        for idx, name in enumerate(features)
    ]
    variance = sum(var_pop(name) for name in features)
    cell_stats = array("number", "cluster", count("*"), variance, *map(avg, features))
    summary = (
        points.select(*features, assignments.alias("number", "cluster"))
        .join(broadcast(cluster_stats), ["number", "cluster"])
        .groupBy("number", "cluster", *cell_indices)
        .agg(cell_stats.alias("figures"))
        .select("figures")
    )
    return np.array(sorted(summary.toArrow()["figures"].to_pylist())).reshape(
        -1, len(features) + 4
    )


def _silhouette(clustering: Clustering, cells: Broadcast) -> Column:
    cluster_ids = np.arange(len(clustering.centres))

    @arrow_udf("double")
    def silhouette(cluster: pa.Array, *coordinates: pa.Array) -> pa.Array:
        (cell_labels, counts, variances), means = (
            cells.value[:, :3].T,
            cells.value[:, 3:],
        )
        cell_weights = (cell_labels[:, None] == cluster_ids) * counts[:, None]
        sizes = cell_weights.sum(axis=0)
        # For a point outside a cell, only variance orthogonal to the line between them adds distance.
        constant = (means**2).sum(axis=1) + variances * (1 - 1 / len(coordinates))
        coefs = np.vstack([-2 * means.T, constant, np.ones(len(means))])

        def sum_distances_by_cluster(block: np.ndarray) -> np.ndarray:
            sq_dist = (
                np.column_stack([block, np.ones(len(block)), (block**2).sum(axis=1)])
                @ coefs
            )
            return np.sqrt(np.abs(sq_dist, out=sq_dist), out=sq_dist) @ cell_weights

        labels = cluster.to_numpy()
        batch = np.column_stack([column.to_numpy() for column in coordinates])
        blocks = np.array_split(batch, len(batch) * len(means) // BLOCK_DISTANCES + 1)
        dist_sums = np.vstack([sum_distances_by_cluster(block) for block in blocks])
        intra = dist_sums[np.arange(len(labels)), labels] / np.maximum(
            sizes[labels] - 1, 1
        )
        is_other_cluster = (sizes > 0) & (cluster_ids != labels[:, None])
        inter = np.where(
            is_other_cluster, dist_sums / np.maximum(sizes, 1), np.inf
        ).min(axis=1)
        scale = np.maximum(intra, inter)
        is_defined = (sizes[labels] > 1) & np.isfinite(inter) & (scale > 0)
        return pa.array(
            np.divide(inter - intra, scale, np.zeros(len(labels)), where=is_defined)
        )

    return silhouette(clustering.nearest(), *clustering.features)
