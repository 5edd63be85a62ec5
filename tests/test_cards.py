"""Tests for card payment quality checks and fraud models, using a reference fit and holdout data."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tallyfold.cards import models, quality, queries
from tallyfold.cards.models import ModelInput
from tallyfold.cards.quality import LABEL, FEATURE_COLUMNS
from tallyfold.operators import classifiers, splitting
from tallyfold.plans import fraud_detection
from tallyfold.sources.schemas import CARD_COMPONENTS
from tests.support import (
    assert_same_rows,
    assert_sweep_matches,
    make_table,
    pairwise_auc,
)


def load_valid_payments(source):
    payments = pd.read_parquet(f"{source}/card_payments.parquet").drop_duplicates()
    return payments[payments["amount"].notna() & payments[LABEL].isin([0, 1])]


class ReferenceLogisticRegression:
    """Class-balanced, L2-regularized logistic regression fitted with Newton's method."""

    def __init__(self, train):
        self.train = train
        self.labels = train[LABEL].to_numpy(int)
        self.weights = len(train) / (2 * np.bincount(self.labels)[self.labels])
        design = self.design(train)
        penalty = np.diag([0.0] + [1.0] * len(FEATURE_COLUMNS))
        self.best = np.zeros(design.shape[1])
        for _ in range(50):
            probs = self.predict(train)
            gradient = (
                design.T @ (self.weights * (probs - self.labels)) + penalty @ self.best
            )
            hessian = (design.T * self.weights * probs * (1 - probs)) @ design + penalty
            self.best -= np.linalg.solve(hessian, gradient)

    def design(self, df):
        values = df[list(FEATURE_COLUMNS)].astype(float)
        for name in models.SCALED_COLUMN_NAMES:
            values[name] = (values[name] - self.train[name].mean()) / self.train[
                name
            ].std(ddof=0)
        return np.column_stack([np.ones(len(df)), values])

    def predict(self, df):
        return np.exp(-np.logaddexp(0, -self.design(df) @ self.best))

    def objective(self, coefficients):
        margins = (2 * self.labels - 1) * (self.design(self.train) @ coefficients)
        return (
            self.weights @ np.logaddexp(0, -margins) + (coefficients[1:] ** 2).sum() / 2
        )


def test_quality_checks_distinguish_duplicate_rows_from_duplicate_ids(spark):
    rows = [{"amount": -1.0}] * 3 + [{"amount": 2.0, LABEL: 0}, {}]
    payments = make_table(spark, "card_payments", rows, payment_id=1)
    assert quality.quality_report(quality.count_duplicates(payments)).collect() == [
        ("duplicate_rows", 2, False, 5),
        ("negative_amounts", 3, False, 5),
        ("class_values", 1, False, 5),
    ]


def test_scaling_and_class_weights_use_only_training_rows(spark, source):
    df = queries.training_features(spark, source).toPandas()
    assert len(df) == len(load_valid_payments(source))
    train = df[df["split_name"] == "train"]
    assert (
        (train[LABEL].value_counts() - 0.8 * df[LABEL].value_counts()).abs() <= 1
    ).all()
    for name, scaled_name in models.SCALED_COLUMN_NAMES.items():
        expected = (df[name] - train[name].mean()) / train[name].std(ddof=0)
        assert np.allclose(df[scaled_name], expected, atol=1e-9)
    assert np.allclose(train.groupby(LABEL)["class_weight"].sum(), len(train) / 2)
    assert df["class_weight"].count() == len(train)


def test_logistic_coefficients_minimize_reference_loss(spark, source):
    reference = ReferenceLogisticRegression(load_valid_payments(source))
    actual = dict(queries.logistic_coefficients(spark, source).collect())
    coefs = np.array([actual[name] for name in ("intercept", *FEATURE_COLUMNS)])
    assert reference.objective(coefs) == pytest.approx(
        reference.objective(reference.best), rel=1e-4
    )


def test_logistic_scores_match_reference_model(spark, source):
    scores = queries.logistic_scores(spark, source).toPandas()
    df = load_valid_payments(source).merge(
        scores, on=["payment_id", "amount", LABEL], validate="1:1"
    )
    reference = ReferenceLogisticRegression(df[df["split_name"] == "train"])
    assert np.allclose(df["fraud_probability"], reference.predict(df), atol=0.005)
    assert (df["predicted_label"] == (df["fraud_probability"] > 0.5)).all()


def test_forest_meets_minimum_auc_on_test_set(spark, large_source):
    scores = queries.forest_scores(spark, large_source).toPandas()
    assert len(scores) == len(load_valid_payments(large_source))
    assert scores["fraud_probability"].between(0, 1).all()
    test = scores[scores["split_name"] == "test"]
    assert pairwise_auc(test[LABEL], test["fraud_probability"]) >= 0.92


def test_forest_is_independent_of_test_rows_and_partitioning(spark, medium_source):
    split = models.split_payments(queries.distinct_payments(spark, medium_source))
    is_test = col("split_name") == "test"
    perturbed_df = split.repartition(5).withColumns(
        {
            LABEL: when(is_test, 1 - col(LABEL)).otherwise(col(LABEL)),
            "amount": when(is_test, 1e6).otherwise(col("amount")),
        }
    )
    results = []
    for data in map(ModelInput.of, (split, perturbed_df)):
        forest = classifiers.fit_forest(data.training_set, trees=5)
        results.append(data.scores(forest).where(~is_test).collect())
    assert_same_rows(*results)


def test_both_models_are_compared_on_the_same_rows(spark, medium_source):
    report = queries.model_comparison(spark, medium_source).toPandas()
    assert len(report) == 4
    assert (report.groupby("class_name")["support"].nunique() == 1).all()
    totals = report.groupby("model_name")[["support", "predicted"]].sum()
    assert (totals["support"] == totals["predicted"]).all()
    assert (
        report[report["model_name"] == models.LOGISTIC]["recall_score"] >= 0.5
    ).all()


def test_most_discriminative_features_rank_in_top_five(spark, medium_source):
    payments = load_valid_payments(medium_source)
    means = payments.groupby(LABEL)[list(FEATURE_COLUMNS)].mean()
    effect_sizes = (means.loc[1] - means.loc[0]).abs() / payments[
        list(FEATURE_COLUMNS)
    ].std()
    ranked = queries.feature_importance(spark, medium_source).toPandas()
    assert ranked["importance_rank"].tolist() == list(range(1, 16))
    assert ranked["importance"].is_monotonic_decreasing
    assert set(effect_sizes.nlargest(2).index) <= set(ranked["feature_name"][:5])


def test_tuning_marks_one_best_threshold(spark, medium_source):
    sweep = queries.threshold_tuning(spark, medium_source).toPandas()
    assert sweep.index[sweep["is_best"]].tolist() == [sweep["f1_score"].idxmax()]
    assert sweep["f1_score"].max() >= 0.4


def test_both_models_learn_injected_signal_despite_dirty_rows(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(500):
        row = dict(zip(CARD_COMPONENTS, rng.normal(size=28).tolist(), strict=True))
        row |= {"payment_id": i // 2, "amount": i - 5.0, LABEL: int(i % 10 == 0)}
        rows.append(row | {"v3": row["v3"] + 5 * row[LABEL]})
    dirty_rows = [
        rows[0],
        rows[1] | {"amount": None},
        rows[2] | {LABEL: None},
        rows[3] | {LABEL: 2},
    ]
    payments = make_table(spark, "card_payments", rows + dirty_rows, time_s=0)
    data = ModelInput.of(models.split_payments(payments.distinct()))
    fitted = models.fit_classifiers(data)
    for model in fitted.values():
        labels, scores = zip(*data.held_out_scores(model).collect(), strict=True)
        assert (len(labels), sum(labels)) == (100, 10)
        assert pairwise_auc(labels, scores) > 0.95
    assert (
        models.top_feature_importances(spark, fitted[models.FOREST]).first()[
            "feature_name"
        ]
        == "v3"
    )


def make_card_payments(spark, frauds):
    rows = [
        {"payment_id": n, "time_s": n, "amount": 1.0, LABEL: int(n < frauds)}
        for n in range(10)
    ]
    return make_table(
        spark, "card_payments", rows, **dict.fromkeys(CARD_COMPONENTS, 0.0)
    )


def test_both_models_score_zero_without_fraud_examples(spark, caplog):
    data = ModelInput.of(models.split_payments(make_card_payments(spark, frauds=0)))
    for model in models.fit_classifiers(data).values():
        assert [row["fraud_probability"] for row in data.scores(model).collect()] == [
            0.0
        ] * 10
    assert "one label only" in caplog.text


@pytest.mark.parametrize("frauds", [0, 1])
def test_job_reports_all_kpis_when_test_set_has_no_fraud(spark, tmp_path, frauds):
    make_card_payments(spark, frauds).write.parquet(f"{tmp_path}/card_payments.parquet")
    kpis = dict(fraud_detection.run(spark, str(tmp_path)).collect())
    false_positives = int(kpis.pop("False Positives (Noise)"))
    assert false_positives <= 2 * frauds
    assert kpis.pop("False Positive Rate") == f"{false_positives / 2:.4%}"
    assert list(kpis.values()) == ["0.00%", "0.00%", "0.0000", "0.0000", "0", "0"]


def test_downsampled_fit_rebalances_weights_and_scores_all_payments(
    spark, medium_source
):
    split = models.split_payments(queries.distinct_payments(spark, medium_source))
    data = ModelInput.of(split, max_training_rows=400)
    weights = dict(data.training_set.rows.groupBy("label").sum("weight").collect())
    assert weights == pytest.approx({0: 200, 1: 200})
    scores = data.scores(classifiers.fit_forest(data.training_set, trees=5))
    assert scores.dropna().count() == len(load_valid_payments(medium_source))


def test_stratified_split_ignores_duplicates_and_row_order(
    spark, medium_source, tmp_path
):
    payments = spark.read.parquet(f"{medium_source}/card_payments.parquet")
    payments.union(payments).repartition(3).write.parquet(
        f"{tmp_path}/card_payments.parquet"
    )
    split = queries.stratified_split(spark, medium_source)
    assert split.schema.simpleString() == (
        "struct<payment_id:bigint,time_s:bigint,amount:double,class_label:int,split_name:string>"
    )
    assert_same_rows(
        queries.stratified_split(spark, str(tmp_path)).collect(), split.collect()
    )
    sizes = split.toPandas().value_counts([LABEL, "split_name"]).unstack()
    assert sizes.to_numpy().sum() == len(load_valid_payments(medium_source))
    assert ((sizes["test"] - sizes.sum(axis=1) / 5).abs() <= 1).all()


@pytest.fixture
def small_forest(monkeypatch):
    """Reduce the random forest used by the reports from 100 trees to 10."""
    monkeypatch.setattr(
        classifiers, "fit_forest", partial(classifiers.fit_forest, trees=10)
    )


@pytest.mark.usefixtures("small_forest")
def test_shuffled_labels_give_chance_level_auc(spark, large_source, tmp_path):
    df = pd.read_parquet(
        f"{large_source}/card_payments.parquet", dtype_backend="pyarrow"
    )
    df[LABEL] = df[LABEL].array[np.random.default_rng(0).permutation(len(df))]
    df.to_parquet(tmp_path / "card_payments.parquet")
    test = (
        queries.forest_scores(spark, str(tmp_path))
        .where("split_name = 'test'")
        .toPandas()
    )
    assert pairwise_auc(test[LABEL], test["fraud_probability"]) == pytest.approx(
        0.5, abs=0.07
    )


@pytest.mark.usefixtures("small_forest")
def test_threshold_is_tuned_on_validation_set_and_evaluated_on_test_set(
    spark, medium_source, tmp_path
):
    sweeps = queries.threshold_validation(
        spark, medium_source, str(tmp_path)
    ).toPandas()
    payments = models.add_random_draw(queries.distinct_payments(spark, medium_source))
    data = ModelInput.of(
        splitting.stratified_split(payments, LABEL, splitting.TEST_AND_VALIDATION)
    )
    scores = data.scores(classifiers.fit_forest(data.training_set)).toPandas()
    sweeps_by_split = dict(list(sweeps.groupby("split_name")))
    assert sweeps_by_split.keys() == {"validation", "test"}
    best_threshold = sweeps["threshold"][
        sweeps_by_split["validation"]["f1_score"].idxmax()
    ]
    for name, sweep in sweeps_by_split.items():
        split_df = scores[scores["split_name"] == name]
        assert (
            (split_df[LABEL].value_counts() - scores[LABEL].value_counts() / 5).abs()
            <= 1
        ).all()
        assert_sweep_matches(sweep, split_df[LABEL], split_df["fraud_probability"])
        assert sweep["threshold"][sweep["is_chosen"]].tolist() == [best_threshold]
    (summary,) = map(pd.read_csv, (tmp_path / "chosen_threshold").glob("*.csv"))
    test_f1 = sweeps_by_split["test"].set_index("threshold")["f1_score"]
    actual = summary.loc[
        0, ["chosen_threshold", "chosen_test_f1_score", "default_test_f1_score"]
    ]
    assert actual.tolist() == pytest.approx(
        [best_threshold, test_f1[best_threshold], test_f1[0.5]]
    )
