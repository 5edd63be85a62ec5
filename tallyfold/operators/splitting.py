"""Deterministic, exactly stratified train/test splits and class weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyfold.functions.numbers import ratio
from tallyfold.operators.quantiles import exact_quantiles

SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Holdout splits, each mapped to the fraction of every class that it receives.
TEST_ONLY = {TEST: Fraction(1, 5)}
TEST_AND_VALIDATION = {**TEST_ONLY, VALIDATION: Fraction(1, 5)}


def with_random_draw(
    df: DataFrame, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``draw``, a pseudo-random number that depends only on the seed and the row's key.

    Unlike ``rand``, it is stable across retries and file layouts. It keeps the 53 bits of the
    hash that a double can represent exactly.
    """
    row_hash = xxhash64(lit(seed), *key_cols)
    return df.withColumn("draw", shiftrightunsigned(row_hash, 11).cast("double"))


def stratified_split(
    df: DataFrame, label_col: str, holdouts: Mapping[str, Fraction] = TEST_ONLY
) -> DataFrame:
    """Add ``split_name``, holding out the rows with the lowest ``draw`` values in each class.

    Each holdout fraction is accurate to within one row. The cutoffs are exact quantiles of
    ``draw``, so no class is sorted or ranked and the rows themselves are not shuffled. ``df`` is
    scanned three times. A class with only one row goes to the training set.
    """
    cutoffs = exact_quantiles(
        _draws_by_label(df, label_col), list(accumulate(holdouts.values()))
    )
    cases = [
        when((col(label_col) == row["series"]) & (col("draw") <= cutoff), name)
        for row in cutoffs.filter(col("value_count") > 1).collect()
        for name, cutoff in zip(holdouts, row["floors"], strict=True)
    ]
    return df.withColumn("split_name", coalesce(*cases, lit(TRAIN)))


def bounded_sample(
    df: DataFrame, counts: ClassCounts, max_rows: int | None
) -> tuple[DataFrame, ClassCounts]:
    """Downsample to at most ``max_rows`` rows and return the sample with its class counts.

    Keeps the lowest ``draw`` values in each class, or all rows if ``max_rows`` is None. The
    minority class may fill half of the sample, so that few of its rows are dropped.
    """
    if max_rows is not None and max_rows < 2:
        raise ValueError("a training sample needs room for a row of each label")
    if max_rows is None or counts.rows <= max_rows:
        return df, counts
    positives = min(counts.positives, max(max_rows // 2, max_rows - counts.negatives))
    quotas = [(max_rows - positives, counts.negatives), (positives, counts.positives)]
    sample = df
    for label, (quota, size) in enumerate(quotas):
        if quota < size:
            in_class = col(counts.label) == label
            draws = _draws_by_label(df.filter(in_class), counts.label)
            (cutoff,) = exact_quantiles(draws, [Fraction(quota - 1, size - 1)]).first()[
                "floors"
            ]
            sample = sample.filter(~in_class | (col("draw") <= cutoff))
    return sample, ClassCounts(counts.label, max_rows - positives, positives)


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split_name") == TRAIN)


def held_out_rows(df: DataFrame, split_name: str = TEST) -> DataFrame:
    """Return the rows in the given holdout split."""
    return df.filter(col("split_name") == split_name)


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for a binary (0/1) label, with weights that correct for class imbalance."""

    label: str
    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str) -> ClassCounts:
        """Count the rows of each class in ``df``."""
        return cls(label_col, *df.agg(*cls.aggregates(label_col)).first())

    @staticmethod
    def aggregates(label_col: str) -> list[Column]:
        """Return the negative and positive count aggregates, for use in a shared scan."""
        return [count_if(col(label_col) == label) for label in (0, 1)]

    @property
    def rows(self) -> int:
        """Total row count across both classes."""
        return self.negatives + self.positives

    def balanced_weight(self) -> Column:
        """Return sample weights that sum to half the total row count in each class."""
        class_count = when(col(self.label) == 1, self.positives).otherwise(
            self.negatives
        )
        return ratio(lit(self.rows), class_count * 2.0)

    def positive_weight(self) -> Column:
        """Return a weight of 1 for negatives and ``negatives / positives`` for positives."""
        imbalance_ratio = ratio(lit(self.negatives), lit(self.positives))
        return when(col(self.label) == 1, imbalance_ratio).otherwise(1.0)


def _draws_by_label(df: DataFrame, label_col: str) -> DataFrame:
    return df.select(col(label_col).alias("series"), col("draw").alias("value"))
