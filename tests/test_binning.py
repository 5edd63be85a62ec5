"""Tests for the summary statistics used to choose bin edges for tree models."""

from __future__ import annotations

import numpy as np
import pytest

from tallyfold.operators import binning


def test_cumulative_weights_from_grouped_counts_match_direct_sums():
    rng = np.random.default_rng(4)
    weights = rng.choice([0.51, 24.3], size=500, p=[0.9, 0.1])
    column = (rng.normal(size=500) + 3 * (weights > 1)).round(1)
    indices_by_weight = {
        weight: np.flatnonzero(weights == weight) for weight in np.unique(weights)
    }
    values, cumulative = binning._cumulative_weights(column, indices_by_weight)
    assert values.tolist() == sorted(set(column))
    assert cumulative == pytest.approx(
        [weights[column <= value].sum() for value in values]
    )
