"""One shard of an impact-ordered index, searched score-at-a-time (Anh and Moffat, 2006).

Each vector component is quantized to a small signed level, its impact. Rows with the same level
in a dimension form a segment, which contributes the same amount to each of their scores.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyfold.llm.batches import run_start_mask, concat_ranges

MAX_LEVEL = 31

# Candidates are pruned after reading these fractions of a query's postings. The search stops early
# once at most RESCORED_PER_RESULT candidates remain per requested result.
EARLY_STOP_FRACTIONS = np.array([0.25, 0.5, 0.7, 0.85, 1.0])
RESCORED_PER_RESULT = 20


class SearchResult(NamedTuple):
    """The top-k ids, their exact scores, and the number of postings read."""

    ids: np.ndarray
    scores: np.ndarray
    postings_read: int


class IndexShard(NamedTuple):
    """An index shard as flat arrays: row ids, components, segments and their ordered ``postings``."""

    ids: np.ndarray
    components: np.ndarray
    steps: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> IndexShard:
        """Index integer vectors with a quantization step per dimension. Level 0 has no postings."""
        steps = np.maximum(-(-np.abs(vectors).max(axis=0) // MAX_LEVEL), 1)
        levels = np.rint(vectors / steps).astype(np.int64)
        rows, dimensions = np.nonzero(levels)
        segments = dimensions * (2 * MAX_LEVEL + 1) + levels[rows, dimensions]
        order = np.argsort(segments, kind="stable")
        starts = np.flatnonzero(run_start_mask(segments[order]))
        row = rows[order[starts]]
        dimension = dimensions[order[starts]]
        impacts = levels[row, dimension] * steps[dimension]
        bounds = np.append(starts, len(order))
        return cls(ids, vectors.ravel(), steps, dimension, impacts, bounds, rows[order])

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> SearchResult:
        """Return the top ``k`` by inner product, excluding ``exclude_id``. Smaller ids win ties."""
        num_dims = len(self.steps)
        query = np.pad(query[:num_dims], (0, max(num_dims - len(query), 0)))
        vectors = self.components.reshape(len(self.ids), num_dims)
        eligible = np.flatnonzero(self.ids != exclude_id)
        segment_scores = query[self.dimensions] * self.impacts.astype(np.float64)
        order = np.argsort(-np.abs(segment_scores))[: np.count_nonzero(segment_scores)]
        sizes = np.diff(self.bounds)[order]
        stops = np.searchsorted(
            np.cumsum(sizes), EARLY_STOP_FRACTIONS * sizes.sum(), side="right"
        )
        # Allow slightly more than half a step per dimension to also cover floating-point error.
        error_bound = 0.501 * (np.abs(query) @ self.steps.astype(np.float64))
        partial_scores = np.zeros(len(self.ids))
        candidates = eligible
        cursor = 0
        for stop in stops if len(eligible) > k else ():
            rows = self.postings[
                concat_ranges(self.bounds[order[cursor:stop]], sizes[cursor:stop])
            ]
            contributions = np.repeat(
                segment_scores[order[cursor:stop]], sizes[cursor:stop]
            )
            partial_scores += np.bincount(rows, contributions, len(partial_scores))
            cursor = stop
            # The minimum of any k exact scores is a lower bound on the k-th best. Prune rows that
            # cannot reach it even with the best unread segment in every dimension.
            max_remaining = np.zeros(num_dims)
            np.maximum.at(
                max_remaining,
                self.dimensions[order[cursor:]],
                segment_scores[order[cursor:]],
            )
            top_rows = candidates[np.argpartition(partial_scores[candidates], -k)[-k:]]
            threshold = (vectors[top_rows] @ query).min()
            candidates = candidates[
                partial_scores[candidates] + max_remaining.sum() + error_bound
                >= threshold
            ]
            if len(candidates) <= RESCORED_PER_RESULT * k:
                break
        ids = self.ids[candidates]
        scores = vectors[candidates] @ query
        top_k = np.lexsort([ids, -scores])[:k]
        return SearchResult(ids[top_k], scores[top_k], int(sizes[:cursor].sum()))
