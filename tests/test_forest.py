"""Tests for the distributed random forest and the card reports that use it."""

from __future__ import annotations

import pickle
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.ml.classification import RandomForestClassifier

from tallyfold.cards import models, queries
from tallyfold.cards.models import ModelInput
from tallyfold.cards.quality import LABEL
from tallyfold.operators import classifiers, ensemble, forest
from tallyfold.operators.ensemble import LEAF, NODE_DTYPE, ROOT
from tallyfold.plans import fraud_detection
from tallyfold.session import temporary_settings
from tallyfold.sources.schemas import CARD_COMPONENTS
from tallyfold.sources.tables import load_table, stream_table
from tallyfold.streaming.fraud import CardScoring
from tests.support import assert_same_rows, pairwise_auc


def write_payments(output_dir, size):
    """Write synthetic payments with 10% fraud, a strong signal in v3 and a weaker one in v7."""
    rng = np.random.default_rng(3)
    labels = (np.arange(size) % 10 == 0).astype(np.int32)
    pdf = pd.DataFrame(rng.normal(size=(size, 28)), columns=list(CARD_COMPONENTS))
    pdf = pdf.assign(v3=pdf["v3"] + 4 * labels, v7=pdf["v7"] - 2 * labels)
    pdf = pdf.assign(payment_id=np.arange(size), time_s=0, amount=rng.random(size))
    pdf.assign(**{LABEL: labels}).to_parquet(output_dir / "card_payments.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def payments(tmp_path_factory):
    return write_payments(tmp_path_factory.mktemp("payments"), 3_000)


@pytest.fixture
def few_trees(monkeypatch):
    """Limit the forest to ten trees and fail if MLlib is used to train it."""
    monkeypatch.setattr(
        classifiers, "fit_forest", partial(classifiers.fit_forest, trees=10)
    )
    monkeypatch.setattr(RandomForestClassifier, "fit", None)


@pytest.fixture
def branched(monkeypatch, few_trees):
    """Force the custom distributed trainer regardless of row count."""
    monkeypatch.setattr(classifiers, "MLLIB_FOREST_ROWS", 0)


@pytest.mark.usefixtures("few_trees")
def test_threshold_validation_on_large_dataset(spark, tmp_path):
    sweeps = queries.threshold_validation(
        spark, write_payments(tmp_path, 90_000)
    ).toPandas()
    assert len(sweeps) == 160
    assert (sweeps["true_positives"] + sweeps["false_negatives"] == 1_800).all()
    assert (sweeps["false_positives"] + sweeps["true_negatives"] == 16_200).all()
    assert (sweeps["f1_score"][sweeps["is_chosen"]] > 0.9).tolist() == [True, True]


def test_each_split_minimizes_gini_impurity():
    rng = np.random.default_rng(1)
    class_weights = np.array([0.6, 3.0])
    max_depth = 6
    bins = rng.integers(forest.BINS, size=(7, 300), dtype=np.uint8)
    ids = rng.integers(2**64, size=300, dtype=np.uint64)
    labels = (rng.random(300) < 0.2).astype(np.uint8)
    partial_tree = forest.PartialTree(
        np.uint64(7),
        7,
        max_depth,
        class_weights,
        [np.zeros(0, NODE_DTYPE)],
        {ROOT: 300},
    )
    ((_, chunk),) = forest._route_rows_to_branches([partial_tree], (ids, bins, labels))
    sample_weights = forest._bootstrap_counts(partial_tree, ids) * class_weights[labels]

    def impurity(mask):
        negative, positive = np.bincount(labels[mask], sample_weights[mask], 2)
        return negative * positive / (negative + positive or 1)

    node_masks = {ROOT: sample_weights > 0}
    for node in np.sort(forest._grow_branch(partial_tree, ROOT, [chunk]), order="id"):
        mask = node_masks.pop(node["id"])
        sampled_bins = bins[
            forest._sample_features(partial_tree, np.array([node["id"]]))[0]
        ]
        splits = [
            feature_bins > split_bin
            for feature_bins in sampled_bins
            for split_bin in range(forest.BINS)
        ]
        min_impurity = min(
            impurity(mask & right) + impurity(mask & ~right) for right in splits
        )
        if node["feature"] == LEAF:
            assert node["id"] >> max_depth == 1 or min_impurity == pytest.approx(
                impurity(mask)
            )
            assert node["value"] == pytest.approx(
                np.average(labels[mask], weights=sample_weights[mask])
            )
        else:
            right = bins[node["feature"]] > node["bin"]
            assert impurity(mask & right) + impurity(mask & ~right) == pytest.approx(
                min_impurity
            )
            assert node["gain"] == pytest.approx(impurity(mask) - min_impurity)
            node_masks |= {
                2 * node["id"]: mask & ~right,
                2 * node["id"] + 1: mask & right,
            }
    assert not node_masks


def make_noisy_block(size):
    """Build a synthetic block with seven features and random labels, so that trees grow deep."""
    rng = np.random.default_rng(2)
    bins = rng.integers(forest.BINS, size=(7, size), dtype=np.uint8)
    ids = rng.integers(2**64, size=size, dtype=np.uint64)
    return ids, bins, (rng.random(size) < 0.2).astype(np.uint8)


def grow_full_tree(block):
    partial_tree = forest.PartialTree(
        np.uint64(7), 7, 30, np.ones(2), [np.zeros(0, NODE_DTYPE)], {ROOT: 1}
    )
    ((_, chunk),) = forest._route_rows_to_branches([partial_tree], block)
    return np.sort(forest._grow_branch(partial_tree, ROOT, [chunk]), order="id")


def test_split_masks_are_cached_across_trees():
    ids, bins, _ = block = make_noisy_block(1_003)
    split_mask_fn = forest._make_split_mask_fn(block)
    top_nodes = np.array([(1, 0, 0, 2, 9), (3, 0, 0, 4, 20)], NODE_DTYPE)
    for seed in np.random.SeedSequence(1).generate_state(5, np.uint64):
        partial_tree = forest.PartialTree(seed, 7, 30, np.ones(2), [top_nodes], {6: 1})
        ((_, row_indices, _),) = forest._iter_node_rows(
            partial_tree, [6], block, split_mask_fn
        )
        in_node = (
            (bins[2] > 9)
            & (bins[4] <= 20)
            & (forest._bootstrap_counts(partial_tree, ids) > 0)
        )
        assert row_indices.tolist() == np.flatnonzero(in_node).tolist()
    assert split_mask_fn.cache_info().misses == 2


@pytest.mark.parametrize("pooled_rows", [0, 50])
def test_branch_is_independent_of_pooling_threshold(monkeypatch, pooled_rows):
    expected = grow_full_tree(make_noisy_block(1_003))
    monkeypatch.setattr(forest, "POOLED_ROWS", pooled_rows)
    assert grow_full_tree(make_noisy_block(1_003)).tolist() == expected.tolist()


@pytest.mark.parametrize("joint_rows", [1, 2_000])
@pytest.mark.parametrize("flipped", [0, 1])
def test_packed_rows_produce_correct_feature_histograms(
    monkeypatch, joint_rows, flipped
):
    monkeypatch.setattr(forest, "JOINT_ROWS", joint_rows)
    ids, bins, labels = make_noisy_block(1_003)
    labels = labels ^ flipped
    bootstrap_counts = (ids % 4).astype(np.uint8)
    expected = np.zeros((7, 2, forest.BINS))
    np.add.at(
        expected,
        (np.arange(7)[:, None], labels, bins),
        np.tile(bootstrap_counts, (7, 1)),
    )
    histograms = forest._count_rows(
        forest._pack_bins(bins), 2 * bootstrap_counts + labels
    )
    assert histograms[:7].tolist() == expected.tolist()


def test_only_smaller_child_of_split_is_counted(monkeypatch):
    count_rows, sample_counts = forest._count_rows, []

    def spy_count_rows(packed_bins, packed_labels):
        sample_counts.append(int((packed_labels >> 1).sum()))
        return count_rows(packed_bins, packed_labels)

    monkeypatch.setattr(forest, "POOLED_ROWS", 0)
    monkeypatch.setattr(forest, "_count_rows", spy_count_rows)
    tree = grow_full_tree(make_noisy_block(1_003))
    root_count, *child_counts = sample_counts
    assert len(child_counts) <= (tree["feature"] != LEAF).sum()
    assert max(child_counts) <= root_count / 2


@pytest.mark.parametrize("pooled_rows", [0, 50, 2_000])
def test_leaf_values_match_row_by_row_traversal(monkeypatch, pooled_rows):
    monkeypatch.setattr(ensemble, "POOLED_ROWS", pooled_rows)
    _, bins, _ = block = make_noisy_block(1_003)
    tree = grow_full_tree(block)
    nodes = {node["id"]: node for node in tree}
    expected = []
    for row in bins.T:
        node = nodes[ROOT]
        while node["feature"] != LEAF:
            node = nodes[2 * node["id"] + (row[node["feature"]] > node["bin"])]
        expected.append(node["value"])
    assert (
        ensemble._leaf_values(ensemble.serialize_tree(tree), bins).tolist() == expected
    )


@pytest.mark.usefixtures("branched")
def test_trees_are_independent_of_branch_size(spark, payments, monkeypatch):
    data = ModelInput.of(
        models.split_payments(queries.distinct_payments(spark, payments))
    )
    baseline = classifiers.fit_forest(data.training_set)
    monkeypatch.setattr(forest, "BRANCH_ROWS", 40)
    assert classifiers.fit_forest(data.training_set).trees == baseline.trees
    assert len(set(baseline.trees)) == 10
    assert (
        pairwise_auc(*zip(*data.held_out_scores(baseline).collect(), strict=True))
        > 0.95
    )


@pytest.mark.usefixtures("branched")
def test_streaming_scores_from_saved_forest_match_batch(spark, payments, tmp_path):
    df = load_table(spark, payments, "card_payments")
    model = models.fit_scoring_forest(df)
    model.save(f"{tmp_path}/forest")
    df.union(df).write.parquet(f"{tmp_path}/card_payments")
    job = CardScoring(spark, f"{tmp_path}/job")
    stream_df = stream_table(spark, str(tmp_path), "card_payments", files_per_batch=1)
    job.start(stream_df, f"{tmp_path}/forest").awaitTermination()
    assert_same_rows(job.read().collect(), models.score_payments(df, model).collect())


@pytest.mark.usefixtures("branched")
def test_deep_trees_score_every_payment(spark, payments):
    scores = queries.forest_scores(spark, payments).toPandas()
    assert sorted(scores["payment_id"]) == list(range(3_000))
    assert scores["fraud_probability"].between(0, 1).all()
    for split_name, min_auc in (("train", 0.999), ("test", 0.95)):
        split_scores = scores[scores["split_name"] == split_name]
        assert (
            pairwise_auc(split_scores[LABEL], split_scores["fraud_probability"])
            > min_auc
        )


@pytest.mark.usefixtures("branched")
def test_sweep_covers_all_held_out_frauds(spark, payments):
    sweep = queries.threshold_tuning(spark, payments).toPandas()
    assert (sweep["true_positives"] + sweep["false_negatives"]).tolist() == [60] * 80
    assert sweep.index[sweep["is_best"]].tolist() == [sweep["f1_score"].idxmax()]
    assert sweep["f1_score"].max() > 0.85


@pytest.mark.usefixtures("branched")
def test_fraud_job_publishes_kpis(spark, payments, tmp_path):
    kpis = dict(fraud_detection.run(spark, payments, str(tmp_path)).collect())
    assert (
        int(kpis["True Positives (Caught Fraud)"]) + int(kpis["Missed Fraud (FN)"])
        == 60
    )
    assert float(kpis["ROC-AUC"]) > 0.95


@pytest.mark.usefixtures("branched")
def test_forest_and_baseline_use_same_test_set(spark, payments):
    report = queries.model_comparison(spark, payments).toPandas()
    assert sorted(report["support"]) == [60, 60, 540, 540]
    assert report.groupby("model_name")["predicted"].sum().tolist() == [600, 600]
    assert (report["recall_score"] > 0.6).all()


@pytest.mark.usefixtures("branched")
def test_informative_features_rank_first(spark, payments):
    ranked = queries.feature_importance(spark, payments).toPandas()
    assert ranked["feature_name"][:2].tolist() == ["v3", "v7"]
    assert 0.5 < ranked["importance"].sum() <= 1


@pytest.mark.usefixtures("branched")
def test_histogram_pass_never_counts_both_siblings(spark, payments, monkeypatch):
    expected = queries.model_comparison(spark, payments).collect()
    count_level = forest._count_level
    counted_nodes = set()

    def spy_count_level(blocks, partial_trees, nodes_by_tree):
        counted_nodes.update(
            (tree, node) for tree, nodes in nodes_by_tree.items() for node in nodes
        )
        return count_level(blocks, partial_trees, nodes_by_tree)

    monkeypatch.setattr(forest, "BRANCH_ROWS", 1_000)
    monkeypatch.setattr(forest, "_count_level", spy_count_level)
    assert_same_rows(queries.model_comparison(spark, payments).collect(), expected)
    assert len(counted_nodes) > 10
    assert not any((tree, node ^ 1) in counted_nodes for tree, node in counted_nodes)


@pytest.mark.usefixtures("branched")
def test_feature_importance_is_independent_of_histogram_strategy(
    spark, payments, monkeypatch
):
    expected = queries.feature_importance(spark, payments).collect()
    for name, threshold in (
        ("BRANCH_ROWS", 2_000),
        ("POOLED_ROWS", 50),
        ("JOINT_ROWS", 100),
    ):
        monkeypatch.setattr(forest, name, threshold)
    assert queries.feature_importance(spark, payments).collect() == expected


@pytest.mark.parametrize("steps", [1, 5])
def test_traversal_handles_leaves_at_different_depths(monkeypatch, steps):
    monkeypatch.setattr(ensemble, "POOLED_STEPS", steps)
    leaves = [(node, 0, node / 10, LEAF, 0) for node in (3, 4, 5)]
    tree = ensemble.serialize_tree(
        np.array([(1, 0, 0, 0, 300), (2, 0, 0, 1, 0), *leaves], NODE_DTYPE)
    )
    bins = np.array([[301, 300, 0, 65_535], [0, 0, 65_535, 65_535]], np.uint16)
    assert ensemble._leaf_values(tree, bins).tolist() == [0.3, 0.4, 0.5, 0.3]


@pytest.mark.parametrize("block_count", [1, 4, 100])
def test_histogram_shuffle_is_smaller_than_input(spark, monkeypatch, block_count):
    ids, bins, labels = block = make_noisy_block(6_000)
    top_nodes = np.array([(1, 0, 0, 2, 9), (3, 0, 0, 4, 20)], NODE_DTYPE)
    partial_tree = forest.PartialTree(np.uint64(7), 7, 30, np.ones(2), [top_nodes], {})
    chunks = zip(
        *(np.array_split(array, block_count, axis=-1) for array in block), strict=True
    )
    blocks = spark.sparkContext.parallelize(
        [(chunk, forest._pack_bins(chunk[1])) for chunk in chunks], 4
    )
    reduce_by_key, shuffled = RDD.reduceByKey, []

    def spy_reduce_by_key(rdd, *args):
        shuffled.extend(rdd.collect())
        return reduce_by_key(rdd, *args)

    monkeypatch.setattr(RDD, "reduceByKey", spy_reduce_by_key)
    histograms = forest._count_level(blocks, [partial_tree], {0: [2, 7]})[0]
    for node, in_node in ((2, bins[2] <= 9), (7, (bins[2] > 9) & (bins[4] > 20))):
        expected = np.zeros((7, 2, forest.BINS))
        bootstrap_counts = forest._bootstrap_counts(partial_tree, ids) * in_node
        np.add.at(
            expected,
            (np.arange(7)[:, None], labels, bins),
            np.tile(bootstrap_counts, (7, 1)),
        )
        assert histograms[node][:7].tolist() == expected.tolist()
    assert len(pickle.dumps(shuffled)) < len(pickle.dumps(block))


def test_large_tree_is_deserialized_once_for_multiple_arrow_batches(spark, monkeypatch):
    _, bins, _ = block = make_noisy_block(1_003)
    tree = ensemble.serialize_tree(grow_full_tree(block))
    bin_edges = [np.arange(forest.BINS - 1) + 0.5] * 7
    df = spark.createDataFrame(
        zip(bins.T[:200].tolist()), "features array<int>"
    ).coalesce(1)

    def report_batch_size(_, batch_bins):
        return np.full(batch_bins.shape[1], float(batch_bins.shape[1]))

    monkeypatch.setattr(ensemble, "SCORED_ROWS", 10)
    monkeypatch.setattr(ensemble, "_leaf_values", report_batch_size)
    score = ensemble.Ensemble([tree], bin_edges, [], is_boosted=False).probability(
        df["features"]
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        assert [batch_size for (batch_size,) in df.select(score).collect()] == [
            200
        ] * 200


@pytest.mark.parametrize("size", [5, 20_003])
def test_row_lookup_for_small_nodes_avoids_full_block_scan(size):
    full_block = make_noisy_block(20_003)
    ids, bins, _ = block = tuple(array[..., :size] for array in full_block)
    tree = grow_full_tree(full_block)
    split_mask_fn = forest._make_split_mask_fn(block)
    tree["value"] = tree["id"]
    leaves = tree["id"][tree["feature"] == LEAF].tolist()
    partial_tree = forest.PartialTree(np.uint64(7), 7, 30, np.ones(2), [tree], {})
    actual = np.zeros(size)
    node_rows = list(forest._iter_node_rows(partial_tree, leaves, block, split_mask_fn))
    for node, row_indices, _ in node_rows:
        actual[row_indices] += node
    expected = ensemble._leaf_values(ensemble.serialize_tree(tree), bins) * (
        forest._bootstrap_counts(partial_tree, ids) > 0
    )
    assert actual.tolist() == expected.tolist()
    assert len(node_rows) <= size
    assert (
        split_mask_fn.cache_info().hits + split_mask_fn.cache_info().misses
        < len(leaves) / 4
    )
