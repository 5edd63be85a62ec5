"""Check classifier metrics against their mathematical definitions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyfold.operators import evaluation
from tallyfold.sources.tables import create_local_table
from tests.support import collect_by_key, pairwise_auc

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_scored_table(spark, rows):
    return create_local_table(spark, rows, "label int, score double")


def compute_kpis(df):
    sweep = evaluation.threshold_sweep(df)
    auc = evaluation.roc_auc(df)
    return [row["kpi_value"] for row in evaluation.detection_kpis(sweep, auc).collect()]


def test_sweep_is_exact_at_threshold_boundaries(spark):
    adjacent_scores = [
        math.nextafter(step / 100, target) for step in range(101) for target in (-1, 2)
    ]
    scores = [*adjacent_scores, *[step / 100 for step in range(101)], -5.0, 1e300]
    rows = [(int(index % 3 == 0), score) for index, score in enumerate(scores)]
    sweep = evaluation.threshold_sweep(make_scored_table(spark, rows)).collect()
    assert [row["threshold"] for row in sweep] == [step / 100 for step in range(10, 90)]
    for row in sweep:
        outcomes = [(label, score >= row["threshold"]) for label, score in rows]
        expected = [
            outcomes.count(pair)
            for pair in ((1, True), (0, True), (1, False), (0, False))
        ]
        assert list(row[1:5]) == expected


def test_optimal_threshold_breaks_ties_by_lowest_value(spark):
    sweep = evaluation.threshold_sweep(
        make_scored_table(spark, [(1, 0.45), (0, 0.2), (0, 0.95)])
    )
    settings = collect_by_key(evaluation.threshold_tradeoff(sweep), "setting")
    assert settings["optimal"]["threshold"] == 0.21
    assert (settings["optimal"]["recall_change"], settings["optimal"]["fp_change"]) == (
        1.0,
        0,
    )
    assert settings["default"]["f1_score"] == 0.0


def test_roc_auc_counts_ties_as_half_across_partitions(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 3000)
    scores = np.where(
        rng.random(3000) < 0.35, 0.5, (rng.normal(size=3000) + labels).round(2)
    )
    actual = evaluation.roc_auc(
        make_scored_table(spark, zip(labels.tolist(), scores.tolist()))
    ).first()
    assert actual[:2] == (labels.sum(), 3000 - labels.sum())
    assert actual["roc_auc"] == pytest.approx(pairwise_auc(labels, scores), abs=1e-12)


def test_approximate_roc_auc_stays_within_error_bound_at_any_scale(spark):
    rng = np.random.default_rng(3)
    groups = {}
    for size in (2, 3, 7, 50, 333, 1001, 9000):
        labels = np.arange(size) % 2
        noisy_scores = rng.normal(size=size) + labels
        groups |= {
            f"plain {size}": (labels, noisy_scores),
            f"narrow {size}": (labels, 0.5 + noisy_scores * 1e-9),
            f"tied {size}": (labels, noisy_scores.round()),
        }
    rows = [
        (name, int(y), float(s))
        for name, group in groups.items()
        for y, s in zip(*group)
    ]
    rows.append(("one class", 1, 0.5))
    df = create_local_table(spark, rows, "name string, label int, score double")
    actual = collect_by_key(evaluation.approximate_roc_auc(df, "name"), "name")
    assert actual["one class"][1:] == (1, 0, None)
    for name, (labels, scores) in groups.items():
        assert actual[name]["positives"] == labels.sum()
        assert actual[name]["roc_auc"] == pytest.approx(
            pairwise_auc(labels, scores), abs=0.005
        )


def test_formatted_kpis_match_confusion_matrix(spark):
    rows = [(1, 0.9)] * 74 + [(0, 0.9)] * 5 + [(1, 0.0)] * 21 + [(0, 0.0)] * 56_646
    expected = ["77.89%", "93.67%", "0.0088%", "0.8506", "0.8894", "74", "5", "21"]
    assert compute_kpis(make_scored_table(spark, rows)) == expected


def test_empty_input_returns_zero_metrics_and_null_auc(spark):
    empty_df = make_scored_table(spark, [])
    assert compute_kpis(empty_df) == [
        "0.00%",
        "0.00%",
        "0.0000%",
        "0.0000",
        None,
        "0",
        "0",
        "0",
    ]
    report = evaluation.classification_report(empty_df, col("score") >= 0.5).collect()
    assert [row[1:] for row in report] == [(0, 0, 0, 0, 0, 0)] * 5


def test_classification_report_averages(spark):
    df = make_scored_table(spark, [(1, 0.5), (0, 0.9), (0, 0.1), (0, 0.2)])
    report = collect_by_key(
        evaluation.classification_report(df, col("score") >= 0.5), "report_row"
    )
    assert report["Fraud"][1:5] == pytest.approx((1 / 2, 1, 2 / 3, 1))
    assert report["Legit"][1:5] == pytest.approx((1, 2 / 3, 4 / 5, 3))
    assert report["accuracy"][1:5] == (0.75, 0.75, 0.75, 4)
    assert report["macro avg"]["precision_score"] == 0.75
    assert report["weighted avg"]["precision_score"] == 0.875
