"""Standardise columns using statistics fitted on a reference DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, stddev_pop

# A standard deviation below this fraction of the mean is rounding error in a constant column.
NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Standardiser:
    """Z-score scaler using the population stddev; MLlib's scaler uses the sample stddev."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardiser:
        """Fit the scaler on the given columns in a single scan."""
        return cls.of(columns, df.agg(*cls.aggregates(columns)).first())

    @staticmethod
    def aggregates(columns: Sequence[str]) -> list[Column]:
        """Return the aggregates for :meth:`of`, so callers can compute them in a shared scan."""
        return [array(avg(name), stddev_pop(name), F.min(name)) for name in columns]

    @classmethod
    def of(
        cls, columns: Sequence[str], stats: Sequence[Sequence[float]]
    ) -> Standardiser:
        """Build a scaler from :meth:`aggregates` results. Constant columns get a stddev of 1."""
        means, stddevs = {}, {}
        for name, (mean, stddev, min_value) in zip(columns, stats, strict=True):
            has_variance = mean is not None and stddev > NOISE_TOLERANCE * abs(mean)
            means[name], stddevs[name] = (
                (mean, stddev) if has_variance else (min_value or 0.0, 1.0)
            )
        return cls(means, stddevs)

    def scaled(self, name: str) -> Column:
        """Return the z-score of the named column."""
        return (col(name) - self.means[name]) / self.deviations[name]
