"""Tests comparing bundled-histogram boosting, and the churn reports that use it, with MLlib."""

from __future__ import annotations

import gc
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier

from tallyfold.churn import model, queries, subscribers
from tallyfold.churn.model import ChurnModel
from tallyfold.churn.subscribers import LABEL
from tallyfold.operators import boosting, classifiers
from tallyfold.operators.ensemble import LEAF, NODE_DTYPE
from tallyfold.plans import churn_prediction
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    assert_sweep_matches,
    make_table,
    pairwise_auc,
)

TREES, DEPTH = 4, 3


@pytest.fixture(scope="module")
def telco(spark, tmp_path_factory):
    """Write synthetic subscribers who churn more on monthly contracts and with high charges."""
    rng, rows = np.random.default_rng(5), []
    for customer_id in range(3_000):
        charges = rng.uniform(20, 120)
        contract = int(rng.integers(3))
        rows.append(
            {
                "customer_id": customer_id,
                "contract": ("Month-to-month", "One year", "Two year")[contract],
                "tenure": int(rng.integers(72)) if customer_id % 20 else None,
                "monthly_charges": charges,
                "churn": (
                    "Yes" if rng.random() < charges / 150 / (1 + contract) else "No"
                ),
            }
        )
    folder = tmp_path_factory.mktemp("telco")
    customers_df = make_table(spark, "telco_customers", rows, total_charges="1")
    customers_df.write.parquet(f"{folder}/telco_customers.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def split(spark, telco):
    return model.split_subscribers(
        subscribers.clean(load_table(spark, telco, "telco_customers"))
    )


@pytest.fixture(scope="module")
def by_mllib(split):
    return ChurnModel.fit(split, trees=TREES, depth=DEPTH)


@pytest.fixture(scope="module")
def scores(split, by_mllib):
    return model.churn_scores(split, by_mllib).toPandas().set_index("customer_id")


@pytest.fixture
def by_histograms(monkeypatch):
    """Force histogram boosting at any input size, checkpoint early, and fail on MLlib GBT fits."""
    fit_small = partial(classifiers.fit_boosted_trees, trees=TREES, depth=DEPTH)
    monkeypatch.setattr(classifiers, "fit_boosted_trees", fit_small)
    monkeypatch.setattr(classifiers, "MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(boosting, "STORED_TREES", 2)
    monkeypatch.setattr(boosting, "CHECKPOINTED_TREES", 2)
    monkeypatch.setattr(GBTClassifier, "fit", None)


@pytest.mark.usefixtures("by_histograms")
def test_feature_importances_match_mllib(spark, telco, by_mllib):
    actual, expected = (
        dict(ranked.select("feature_name", "importance").collect())
        for ranked in (queries.top_features(spark, telco), by_mllib.top_features(spark))
    )
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.usefixtures("by_histograms")
def test_churn_job_auc_matches_mllib(spark, telco, scores, tmp_path):
    metrics = dict(churn_prediction.run(spark, telco, str(tmp_path)).collect())
    test = scores[scores["split_name"] == "test"]
    assert (
        metrics["ROC-AUC"]
        == f"{pairwise_auc(test[LABEL], test['churn_probability']):.3f}"
    )


def test_threshold_validation_matches_mllib(spark, telco, request):
    with pytest.MonkeyPatch.context() as patch:
        fit_small = partial(classifiers.fit_boosted_trees, trees=TREES, depth=DEPTH)
        patch.setattr(classifiers, "fit_boosted_trees", fit_small)
        expected = queries.threshold_validation(spark, telco).collect()
    request.getfixturevalue("by_histograms")
    assert_same_rows(queries.threshold_validation(spark, telco).collect(), expected)


@pytest.mark.usefixtures("by_histograms")
def test_threshold_sweep_matches_mllib(spark, telco, scores):
    test = scores[scores["split_name"] == "test"]
    sweep = queries.threshold_sweep(spark, telco).toPandas()
    assert_sweep_matches(sweep, test[LABEL], test["churn_probability"])


@pytest.mark.usefixtures("by_histograms")
def test_retention_targets_overwrites_saved_model(
    spark, telco, by_mllib, scores, tmp_path
):
    by_mllib.save(OutputFolder(spark, str(tmp_path)))
    targets = queries.retention_targets(spark, telco, str(tmp_path))
    retained_scores = scores["churn_probability"][scores[LABEL] == 0].to_dict()
    actual = dict(targets.select("customer_id", "churn_probability").collect())
    assert actual == pytest.approx(retained_scores, abs=1e-6)
    assert ChurnModel.load(OutputFolder(spark, str(tmp_path))).trees.is_boosted


@pytest.mark.usefixtures("by_histograms")
def test_risk_tiers_match_mllib(spark, telco, scores):
    test = scores[scores["split_name"] == "test"]
    edges = test["churn_probability"].quantile([0.2, 0.4, 0.6, 0.8])
    tier = pd.Categorical(np.searchsorted(edges, test["churn_probability"]), range(5))
    expected = test[LABEL].groupby(tier, observed=False).agg(["size", "sum"])
    actual = queries.risk_tiers(spark, telco).toPandas()[["customers", "churned"]]
    assert actual.to_numpy().tolist() == expected.to_numpy().tolist()


@pytest.mark.usefixtures("by_histograms")
def test_churn_scores_match_mllib(spark, telco, scores):
    actual = queries.churn_scores(spark, telco).select(
        "customer_id", "churn_probability"
    )
    assert dict(actual.collect()) == pytest.approx(
        scores["churn_probability"].to_dict(), abs=1e-6
    )


def test_worker_freezes_gc_only_on_first_pass(request):
    request.addfinalizer(gc.unfreeze)
    gc.unfreeze()
    batch = (1, np.array([[0, 1, 1]], np.uint16), np.zeros(3))
    sentinels = []
    for _ in range(2):
        sentinels.append([])
        (histograms,) = boosting._build_histograms(
            [(0, 0, 1)], [], [(), ((0, 0, True),)], [batch]
        )
        assert histograms[:, 1, 0].tolist() == [[1, 2], [0, 2]]
    collectable_ids = set(map(id, gc.get_objects()))
    assert [id(sentinel) in collectable_ids for sentinel in sentinels] == [False, True]


@pytest.mark.usefixtures("by_histograms")
def test_margins_are_checkpointed_lazily(split, monkeypatch):
    original_store, stored_rdds = boosting._store, []

    def spy_store(*args):
        stored_rdds.append(original_store(*args))
        assert not stored_rdds[-1].isCheckpointed()
        return stored_rdds[-1]

    monkeypatch.setattr(boosting, "_store", spy_store)
    ChurnModel.fit(split, trees=5)
    assert [(rdd.isCheckpointed(), rdd.is_cached) for rdd in stored_rdds] == [
        (True, False)
    ] * 2


def test_packed_sum_does_not_overflow_on_full_slice_of_max_gradients(
    request, monkeypatch
):
    request.addfinalizer(gc.unfreeze)
    size = boosting.SLICE_ROWS
    batch = 1, np.ones((1, size), np.uint16), np.full(size, -50.0)
    monkeypatch.setattr(np, "bincount", None)
    (histograms,) = boosting._build_histograms([(0, 0, 1)], [], [()], [batch] * 3)
    assert histograms[0, 1].tolist() == [
        [0, 3 * size],
        [0, 3 * size * 4 / boosting.GRADIENT_UNIT],
    ]


def test_pending_trees_are_applied_only_to_rows_in_requested_nodes(
    request, monkeypatch
):
    request.addfinalizer(gc.unfreeze)
    rng = np.random.default_rng(6)
    fields = [(0, 0, 2), (0, 2, 2)]
    batch = 0, np.arange(1_600, dtype=np.uint16)[None] % 16, rng.normal(size=1_600)
    pending = [
        np.array(
            [(1, 0, 0, 1, 1), (2, 0, -0.3, LEAF, 0), (3, 0, 0.4, LEAF, 0)], NODE_DTYPE
        )
    ]
    paths = [((0, 0, False),), ((0, 3, True),), ((0, 0, True), (1, 2, True))]
    (expected,) = boosting._build_histograms(fields, pending, [(), *paths], [batch])
    original_advance = boosting._advance
    row_counts = []

    def spy_advance(*args):
        row_counts.append(len(args[-1][2]))
        return original_advance(*args)

    monkeypatch.setattr(boosting, "_advance", spy_advance)
    (histograms,) = boosting._build_histograms(fields, pending, paths, [batch])
    assert histograms.tolist() == expected[1:].tolist()
    assert histograms[:, 0, 0, :4].sum(axis=1).tolist() == [400, 0, 300]
    assert row_counts == [700]
