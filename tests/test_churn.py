"""Tests for subscriber data cleaning, exploratory reports and churn model behavior."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tallyfold.churn import exploration, model, queries, subscribers
from tallyfold.churn.model import ChurnModel
from tallyfold.churn.subscribers import LABEL
from tallyfold.operators import classifiers, splitting
from tallyfold.operators.tiers import RISK_TIERS
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    assert_sweep_matches,
    make_table,
    pairwise_auc,
)

# The behavior tested here does not depend on the tree count; the job tests cover the full model.
NUM_TREES = 6


def make_telco_customers(spark, rows):
    rows_with_ids = [
        {"customer_id": customer_id, **row} for customer_id, row in enumerate(rows)
    ]
    return make_table(
        spark, "telco_customers", rows_with_ids, total_charges="1", churn="No"
    )


def save_and_read_tree_nodes(spark, churn_model, folder):
    churn_model.save(OutputFolder(spark, str(folder)))
    trees = pd.read_parquet(folder / model.TREES_FOLDER / "data")
    return pd.json_normalize(trees["nodeData"])


@pytest.fixture(scope="module")
def split(spark):
    """Build a train/test split where churn is high only for monthly contracts or null tenure."""
    rows = []
    for contract in ("Month-to-month", "One year", "Two year", None):
        for tenure in (None, 1, 20, 60):
            num_churned = 17 if contract == "Month-to-month" or tenure is None else 2
            labels = ["Yes"] * num_churned + [None] * (20 - num_churned)
            rows += [
                {"contract": contract, "tenure": tenure, "churn": label}
                for label in labels
            ]
    return model.split_subscribers(subscribers.clean(make_telco_customers(spark, rows)))


@pytest.fixture(scope="module")
def fitted(split):
    return ChurnModel.fit(split, trees=NUM_TREES)


@pytest.fixture
def few_trees(monkeypatch):
    """Reduce the boosted model used by the reports to ``NUM_TREES`` trees."""
    fit_small = partial(classifiers.fit_boosted_trees, trees=NUM_TREES)
    monkeypatch.setattr(classifiers, "fit_boosted_trees", fit_small)


def test_cleaning_writes_summary_csv(spark, source, tmp_path):
    cleaned = queries.clean_subscribers(spark, source, str(tmp_path)).toPandas()
    (summary_path,) = (tmp_path / "cleaning_summary").glob("*.csv")
    num_dropped = len(pd.read_parquet(f"{source}/telco_customers.parquet")) - len(
        cleaned
    )
    expected = [num_dropped, len(cleaned), 100 * (cleaned["churn"] == "Yes").mean()]
    assert pd.read_csv(summary_path).iloc[0].tolist() == pytest.approx(expected)


def test_cleaning_summary_counts_dropped_rows(spark):
    rows = [
        {"total_charges": " "},
        {"total_charges": " 5 ", "churn": "Yes"},
        {"churn": "yes"},
    ]
    raw_df = make_telco_customers(spark, rows)
    assert subscribers.cleaning_summary(raw_df, subscribers.clean(raw_df)).first() == (
        1,
        2,
        50.0,
    )


def test_tenure_bands_include_upper_bound(spark):
    df = make_telco_customers(
        spark, [{"tenure": months} for months in (None, -1, 0, 1, 6, 7, 72, 73)]
    )
    actual = exploration.churn_by_tenure(df).collect()
    assert [row["customers"] for row in actual] == [2, 1, 0, 1]
    assert actual[2] == (3, "1-2 years", 0, 0, None)


def test_feature_names_are_stored_in_column_metadata(spark, medium_source):
    encoded = queries.encoded_subscribers(spark, medium_source)
    names = encoded.schema["features"].metadata["feature_names"]
    row = encoded.first()
    indicators = list(zip(names, row["features"], strict=True))[
        len(subscribers.NUMERIC_COLUMNS) :
    ]
    assert [name for name, value in indicators if value] == row["active_levels"]


def test_trees_distinguish_closely_spaced_large_values(spark):
    rows = [
        {
            "total_charges": str(charges),
            "churn": "Yes" if 10_007 <= charges < 10_013 else "No",
        }
        for charges in [*range(10_000, 10_040)] * 8
    ]
    split = model.split_subscribers(
        subscribers.clean(make_telco_customers(spark, rows))
    )
    scores = model.churn_scores(split, ChurnModel.fit(split, trees=1)).collect()
    assert all(row["predicted_label"] == row[LABEL] for row in scores)


@pytest.mark.parametrize("max_training_rows", [None, 100])
def test_max_training_rows_limits_fit_but_not_scoring(
    spark, split, tmp_path, max_training_rows
):
    churn_model = ChurnModel.fit(split, max_training_rows, trees=1)
    nodes = save_and_read_tree_nodes(spark, churn_model, tmp_path)
    num_training_rows = split.where("split_name = 'train'").count()
    assert nodes["rawCount"].max() == (max_training_rows or num_training_rows)
    assert model.churn_scores(split, churn_model).dropna().count() == split.count()


def test_nulls_and_unseen_categories_are_scored(spark, fitted):
    rows = [
        {"contract": "Two year", "tenure": 1},
        {"contract": "Two year"},
        {"contract": "Weekly"},
    ]
    scored = fitted.with_score(
        subscribers.clean(make_telco_customers(spark, rows))
    ).orderBy("customer_id")
    baseline, null_tenure, unseen_category = (row["score"] for row in scored.collect())
    assert 0 <= baseline < 0.5 < null_tenure <= 1
    assert 0 <= unseen_category <= 1


def test_fit_is_independent_of_test_rows(split, fitted):
    is_test = col("split_name") == "test"
    overrides = {LABEL: 1, "tenure": 999, "contract": "Another"}
    perturbed_df = split.withColumns(
        {
            name: when(is_test, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    assert_same_rows(
        model.churn_scores(split, fitted).collect(),
        model.churn_scores(
            split, ChurnModel.fit(perturbed_df, trees=NUM_TREES)
        ).collect(),
    )


def test_save_load_round_trip_preserves_scores(spark, split, fitted, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    for _ in range(2):
        fitted.save(folder)
    assert_same_rows(
        model.churn_scores(split, fitted).collect(),
        model.churn_scores(split, ChurnModel.load(folder)).collect(),
    )


def test_contract_share_sums_one_hot_importances(spark, fitted):
    ranked = fitted.top_features(spark).toPandas()
    contract_importances = ranked["importance"][
        ranked["feature_name"].str.startswith("contract_")
    ]
    assert ranked["importance"].sum() == pytest.approx(1)
    assert ranked["contract_share"][0] == pytest.approx(contract_importances.sum())


def test_importances_match_mean_split_gains_of_saved_model(spark, fitted, tmp_path):
    splits = save_and_read_tree_nodes(spark, fitted, tmp_path).query("leftChild >= 0")
    gains = splits["gain"] * splits["impurityStats"].str[0]
    means = gains.groupby(splits["split.featureIndex"]).mean()
    expected = means.reindex(range(len(fitted.importances)), fill_value=0) / means.sum()
    assert fitted.importances == pytest.approx(expected.tolist())


@pytest.mark.usefixtures("few_trees")
def test_model_reports_are_consistent_with_scores(spark, medium_source, tmp_path):
    report = queries.churn_scores(spark, medium_source)
    assert report.schema.simpleString() == (
        "struct<customer_id:bigint,churn_label:int,split_name:string,"
        "churn_probability:double,predicted_label:int>"
    )
    scores = report.toPandas().set_index("customer_id", verify_integrity=True)
    assert (scores["predicted_label"] == (scores["churn_probability"] >= 0.5)).all()
    test = scores[scores["split_name"] == "test"]
    assert (
        (test[LABEL].value_counts() - scores[LABEL].value_counts() / 5).abs() <= 1
    ).all()
    assert pairwise_auc(test[LABEL], test["churn_probability"]) >= 0.7

    sweep = queries.threshold_sweep(spark, medium_source).toPandas()
    assert_sweep_matches(sweep, test[LABEL], test["churn_probability"])
    assert sweep.index[sweep["is_best"]].tolist() == [sweep["f1_score"].idxmax()]

    tiers = queries.risk_tiers(spark, medium_source).toPandas()
    quintile = pd.qcut(test["churn_probability"], 5, labels=False)
    assert tiers["risk_tier"].tolist() == list(RISK_TIERS)
    expected = test[LABEL].groupby(quintile).agg(["size", "sum"]).to_numpy()
    assert (tiers[["customers", "churned"]].to_numpy() == expected).all()

    targets = queries.retention_targets(spark, medium_source, str(tmp_path)).toPandas()
    retained_scores = scores["churn_probability"][scores[LABEL] == 0]
    assert (
        targets.set_index("customer_id")["churn_probability"].to_dict()
        == retained_scores.to_dict()
    )

    ranked = queries.top_features(spark, medium_source)
    assert ranked.schema.simpleString() == (
        "struct<importance_rank:int,feature_name:string,importance:double,contract_share:double>"
    )
    loaded_model = ChurnModel.load(OutputFolder(spark, str(tmp_path)))
    assert_same_rows(ranked.collect(), loaded_model.top_features(spark).collect())


@pytest.mark.usefixtures("few_trees")
def test_threshold_is_tuned_on_validation_set(spark, medium_source, tmp_path):
    sweeps = queries.threshold_validation(
        spark, medium_source, str(tmp_path)
    ).toPandas()
    cleaned = subscribers.clean(load_table(spark, medium_source, "telco_customers"))
    split = model.split_subscribers(cleaned, splitting.TEST_AND_VALIDATION)
    scores = model.churn_scores(split, ChurnModel.fit(split)).toPandas()
    sweeps_by_split = {
        name: group.sort_values("threshold", ignore_index=True)
        for name, group in sweeps.groupby("split_name")
    }
    assert set(sweeps_by_split) == {"validation", "test"}
    best_index = sweeps_by_split["validation"]["f1_score"].idxmax()
    for name, sweep in sweeps_by_split.items():
        split_df = scores[scores["split_name"] == name]
        assert_sweep_matches(sweep, split_df[LABEL], split_df["churn_probability"])
        assert sweep.index[sweep["is_chosen"]].tolist() == [best_index]
    assert list((tmp_path / "chosen_threshold").glob("*.csv"))


@pytest.mark.usefixtures("few_trees")
def test_shuffled_labels_give_chance_level_auc(spark, medium_source, tmp_path):
    df = pd.read_parquet(
        f"{medium_source}/telco_customers.parquet", dtype_backend="pyarrow"
    )
    df["churn"] = df["churn"].array[np.random.default_rng(0).permutation(len(df))]
    df.to_parquet(tmp_path / "telco_customers.parquet")
    test = (
        queries.churn_scores(spark, str(tmp_path))
        .where("split_name = 'test'")
        .toPandas()
    )
    assert pairwise_auc(test[LABEL], test["churn_probability"]) == pytest.approx(
        0.5, abs=0.09
    )
