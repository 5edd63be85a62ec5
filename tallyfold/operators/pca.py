"""Principal component analysis (PCA) of a few columns, using a single covariance aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop


@dataclass(frozen=True)
class PrincipalAxes:
    """Unit-length principal axes, in descending order of explained variance.

    Each axis is oriented so that its largest-magnitude loading is positive.
    """

    features: Sequence[str]
    means: Sequence[float]
    loadings: Sequence[Sequence[float]]
    explained_ratios: Sequence[float]

    @classmethod
    def fit(
        cls, points_df: DataFrame, features: Sequence[str], num_components: int = 2
    ) -> PrincipalAxes:
        """Compute the top ``num_components`` principal axes of ``points_df``."""
        cov_exprs = [array(*[covar_pop(x, y) for y in features]) for x in features]
        means, covariances = points_df.agg(
            array(*map(avg, features)), array(*cov_exprs)
        ).first()
        variances, eigenvectors = np.linalg.eigh(
            np.nan_to_num(np.array(covariances, dtype=float))
        )
        variances = np.maximum(variances[::-1], 0)
        axes = eigenvectors.T[::-1][:num_components]
        loadings = [
            (axis * np.sign(axis[np.abs(axis).argmax()])).tolist() for axis in axes
        ]
        explained_ratios = variances[:num_components] / (variances.sum() or 1.0)
        return cls(
            features,
            [mean or 0.0 for mean in means],
            loadings,
            explained_ratios.tolist(),
        )

    def projections(self) -> list[Column]:
        """Return each point's projections onto the axes as columns ``pc1``, ``pc2``, ..."""
        centred = [
            col(name) - mean
            for name, mean in zip(self.features, self.means, strict=True)
        ]
        coordinates = [sum(map(mul, centred, axis)) for axis in self.loadings]
        return [
            value.alias(f"pc{number}")
            for number, value in enumerate(coordinates, start=1)
        ]
