"""Bucket ``score`` into five risk tiers by quintile. Boundary scores fall in the lower tier."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyfold.functions.bands import band_label, band_number
from tallyfold.functions.numbers import percent
from tallyfold.operators.quantiles import exact_quantiles
from tallyfold.operators.reshape import pad_missing_groups
from tallyfold.operators.sketches import limit_partial_sketches, quantile_estimates

# Tier names from the lowest scores to the highest.
RISK_TIERS = ("Low", "Low-Mid", "Mid", "Mid-High", "High")

QUINTILES = [Fraction(i, len(RISK_TIERS)) for i in range(1, len(RISK_TIERS))]


def with_exact_tiers(scored: DataFrame) -> DataFrame:
    """Add ``tier_order`` and ``risk_tier`` using exact, linearly interpolated quintiles.

    No score lies between an interpolated edge and the score just below it, so using that score
    as the edge gives the same tiers without any rounding error.
    """
    scores = scored.select(lit("score").alias("series"), col("score").alias("value"))
    summary = exact_quantiles(scores, QUINTILES).first()
    return _with_tiers(scored, summary["floors"] if summary else [])


def with_approximate_tiers(scored: DataFrame) -> DataFrame:
    """Add ``tier_order`` and ``risk_tier`` using approximate quintiles (within 0.1% rank error)."""
    edges = (
        limit_partial_sketches(scored)
        .agg(quantile_estimates("score", QUINTILES))
        .first()[0]
    )
    return _with_tiers(scored, edges or [])


def tier_outcomes(scored: DataFrame) -> DataFrame:
    """Summarise row count, positives and score range per exact tier, including empty tiers."""
    tiered = with_exact_tiers(scored).select("tier_order", "label", "score")
    row_count = count("score")
    positive_count = count_if(col("label") == 1)
    return (
        pad_missing_groups(tiered, "tier_order", range(1, len(RISK_TIERS) + 1))
        .groupBy("tier_order")
        .agg(
            band_label("tier_order", RISK_TIERS).alias("risk_tier"),
            row_count.alias("row_count"),
            positive_count.alias("positives"),
            percent(positive_count, row_count).alias("positive_rate_pct"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .orderBy("tier_order")
    )


def _with_tiers(scored: DataFrame, edges: Sequence[float]) -> DataFrame:
    tier = band_number("score", edges, edge_goes_lower=True)
    return scored.withColumns(
        {"tier_order": tier, "risk_tier": band_label(tier, RISK_TIERS)}
    )
