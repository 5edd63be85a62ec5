"""Compare k-means, silhouette scores and PCA with brute-force results, and test segment rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tallyfold.operators.kmeans import TOLERANCE, fit_kmeans, fit_starts
from tallyfold.operators.pca import PrincipalAxes
from tallyfold.operators.silhouette import silhouettes
from tallyfold.plans import segment_migration
from tallyfold.segmentation import queries, rfm, segments
from tallyfold.segmentation.rfm import FEATURES
from tallyfold.session import materialize
from tallyfold.sources.tables import load_table, create_local_table
from tests.support import collect_by_key, make_table


def pairwise_distances(points, targets):
    return np.sqrt(
        sum((a[:, None] - b) ** 2 for a, b in zip(points.T, targets.T, strict=True))
    )


def best_of_ten_inertia(points, k):
    rng = np.random.default_rng(k)
    best_inertia = np.inf
    for _ in range(10):
        centroids = points[rng.choice(len(points), k, replace=False)]
        prev_labels = None
        while not np.array_equal(
            labels := pairwise_distances(points, centroids).argmin(axis=1), prev_labels
        ):
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
            prev_labels = labels
        best_inertia = min(
            best_inertia, (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()
        )
    return best_inertia


def exact_silhouettes(points, labels):
    membership = labels[:, None] == np.unique(labels)
    dist_sums = pairwise_distances(points, points) @ membership
    sizes = membership.sum(axis=0)
    intra_dist = dist_sums[membership] / np.maximum(membership @ sizes - 1, 1)
    inter_dist = np.where(membership, np.inf, dist_sums / sizes).min(axis=1)
    return np.where(
        membership @ sizes > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def make_point_table(spark, points):
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return materialize(
        create_local_table(spark, np.asarray(points, float).tolist(), schema)
    )


def test_recency_uses_whole_days_and_only_valid_sales(spark):
    rows = [
        {"customer_id": 1, "invoice_date": "2024-01-03 00:10"},
        {"customer_id": 2, "invoice_date": "2024-01-01 00:11", "invoice": "c1"},
        {"customer_id": 2, "invoice_date": "2024-01-01 00:00"},
        {"customer_id": 2, "invoice_date": "2024-01-01 00:00"},
        {"customer_id": 3, "invoice_date": "2024-09-09", "invoice": "C1"},
        {"customer_id": None, "invoice_date": "2024-09-09"},
    ]
    defaults = {"invoice": "1", "description": "", "quantity": 2, "price": 1.5}
    lines_df = make_table(spark, "retail_lines", rows, **defaults)
    purchases_df = rfm.purchase_totals(rfm.filter_valid_sales(lines_df))
    rfm_df = rfm.rfm_from_totals(purchases_df)
    assert sorted(rfm_df.collect()) == [(1, 1, 1, 3.0), (2, 2, 2, 9.0)]
    assert rfm.cleaning_summary(lines_df, purchases_df).first() == (2, 4, 2)


def test_cluster_assignments_converge_with_low_inertia(spark, source):
    assignments = queries.cluster_assignments(spark, source).toPandas()
    points = assignments[list(FEATURES)].to_numpy()
    labels = assignments["segment"].to_numpy()
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert np.allclose(
        assignments["squared_distance"], ((points - centroids[labels]) ** 2).sum(axis=1)
    )
    assert (
        pairwise_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert assignments["squared_distance"].sum() <= 1.03 * best_of_ten_inertia(
        points, 5
    )


def test_cluster_sweep_approximates_brute_force(spark, source):
    points_df = segments.customer_points(load_table(spark, source, "retail_lines"))
    models = fit_kmeans(points_df, FEATURES, segments.SWEEP_COUNTS)
    points = points_df.select(*FEATURES).toPandas().to_numpy()
    for k, inertia, silhouette, chosen in segments.sweep_report(
        points_df, models
    ).collect():
        labels = pairwise_distances(points, models[k].centres).argmin(axis=1)
        assert inertia <= 1.05 * best_of_ten_inertia(points, k)
        assert silhouette == pytest.approx(
            exact_silhouettes(points, labels).mean(), abs=0.005
        )
        assert chosen == (k == 5)


def test_all_kmeans_restarts_converge_and_lowest_inertia_is_selected(
    spark, medium_source
):
    points_df = segments.customer_points(
        load_table(spark, medium_source, "retail_lines")
    )
    points = points_df.select(*FEATURES).toPandas().to_numpy()
    models = fit_starts(points_df, FEATURES, [8])[8]
    for model in models:
        labels = pairwise_distances(points, model.centres).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(8)]
        )
        assert ((centroids - model.centres) ** 2).sum() <= TOLERANCE
    assert len(models) == 10
    assert len({round(model.inertia, 6) for model in models}) > 5
    sweep_df = queries.cluster_sweep(spark, medium_source)
    assert sweep_df.schema.simpleString() == (
        "struct<k:int,inertia:double,silhouette:double,chosen:boolean>"
    )
    assert list(sweep_by_k := collect_by_key(sweep_df, "k")) == list(range(2, 11))
    assert sweep_by_k[8]["inertia"] == pytest.approx(
        min(model.inertia for model in models)
    )


def test_segment_reports_use_consistent_cluster_assignments(spark, medium_source):
    rfm_metrics = queries.rfm_by_customer(spark, medium_source).toPandas()
    customers = (
        queries.cluster_assignments(spark, medium_source).toPandas().merge(rfm_metrics)
    )
    customers = customers.merge(
        queries.customer_silhouettes(spark, medium_source).toPandas(), validate="1:1"
    )
    assert len(customers) == len(rfm_metrics)
    expected = exact_silhouettes(
        customers[list(FEATURES)].to_numpy(), customers["segment"].to_numpy()
    )
    assert np.allclose(customers["silhouette"], expected, atol=0.03)
    labels = (
        queries.segment_labels(spark, medium_source).toPandas().sort_values("segment")
    )
    segment_means = customers.groupby("segment")[list(rfm.MEASURES)].mean()
    assert np.allclose(labels[[f"avg_{name}" for name in rfm.MEASURES]], segment_means)
    assert np.allclose(labels["median_monetary"], segment_means["monetary"].median())
    profiles = queries.segment_profiles(spark, medium_source).toPandas()
    assert profiles["label_order"].tolist() == [1, 2, 3, 4, 5]
    segment_sizes = profiles.set_index("segment_label")["customers"].dropna()
    assert (
        segment_sizes.to_dict()
        == labels.groupby("segment_label")["customers"].sum().to_dict()
    )


def test_migration_assigns_customers_to_segments_fitted_at_cutoff(
    spark, medium_source, tmp_path
):
    lines_df = load_table(spark, medium_source, "retail_lines")
    lines_df.where("invoice_date < '2024-02-29'").write.parquet(
        f"{tmp_path}/retail_lines.parquet"
    )
    baseline = (
        queries.cluster_assignments(spark, str(tmp_path))
        .toPandas()
        .set_index("customer_id")
    )
    log_rfm = np.log1p(
        queries.rfm_by_customer(spark, str(tmp_path)).toPandas()[list(rfm.MEASURES)]
    )
    actual = segment_migration.run(spark, medium_source, f"{tmp_path}/out").toPandas()
    actual = actual.set_index("customer_id", verify_integrity=True)
    assert (
        actual["previous_segment"].dropna().to_dict() == baseline["segment"].to_dict()
    )
    points = (np.log1p(actual[list(rfm.MEASURES)]) - log_rfm.mean()) / log_rfm.std(
        ddof=0
    )
    centroids = baseline.groupby("segment")[list(FEATURES)].mean().to_numpy()
    assert (
        pairwise_distances(points.to_numpy(), centroids).argmin(axis=1)
        == actual["segment"]
    ).all()
    label_by_segment = actual.groupby("previous_segment")["previous_label"].first()
    assert (actual["segment"].map(label_by_segment) == actual["segment_label"]).all()
    (transitions,) = map(
        pd.read_csv, (tmp_path / "out" / "segment_moves").glob("*.csv")
    )
    new_count = transitions["customers"][transitions["previous_label"].isna()].sum()
    assert (transitions["customers"].sum(), new_count) == (
        len(actual),
        len(actual) - len(baseline),
    )


def test_migration_returns_null_segments_without_customers_before_cutoff(
    spark, tmp_path
):
    defaults = {
        "invoice": "1",
        "description": "",
        "quantity": 2,
        "price": 1.5,
        "customer_id": 1,
    }
    lines_df = make_table(
        spark, "retail_lines", [{"invoice_date": "2024-02-29"}], **defaults
    )
    lines_df.write.parquet(f"{tmp_path}/retail_lines.parquet")
    assert segment_migration.run(spark, str(tmp_path)).collect() == [
        (1, 1, 1, 3.0, *[None] * 4)
    ]


@pytest.mark.parametrize("lines", [[], [{"invoice": "C1"}]])
def test_cleaning_writes_summary_when_no_valid_sales(spark, tmp_path, lines):
    make_table(spark, "retail_lines", lines).write.parquet(
        f"{tmp_path}/retail_lines.parquet"
    )
    assert queries.clean_lines(spark, str(tmp_path), f"{tmp_path}/out").collect() == []
    (summary,) = map(pd.read_csv, (tmp_path / "out" / "cleaning_summary").glob("*.csv"))
    assert summary.iloc[0].tolist() == [len(lines), 0, 0]


def test_kmeans_is_independent_of_partitioning_and_other_k_values(spark, medium_source):
    points_df = segments.customer_points(
        load_table(spark, medium_source, "retail_lines")
    )
    single_k_model = fit_kmeans(points_df, FEATURES, [5])[5]
    multi_k_model = fit_kmeans(materialize(points_df.repartition(7)), FEATURES, [4, 5])[
        5
    ]
    assert np.allclose(single_k_model.centres, multi_k_model.centres)


def test_silhouettes_handle_duplicate_points_and_singleton_cluster(spark):
    points = np.random.default_rng(5).normal(size=(2000, 3))
    points_df = make_point_table(
        spark, [*points, *[[0.5, 0.5, 0.5]] * 1000, [90, 90, 90]]
    )
    model = fit_kmeans(points_df, FEATURES, [4])[4]
    scored_df = points_df.select(
        *FEATURES, model.nearest(), *silhouettes(points_df, [model])
    )
    rows = np.array(scored_df.collect())
    assert np.allclose(
        rows[:, 4], exact_silhouettes(rows[:, :3], rows[:, 3]), atol=0.03
    )
    assert rows[rows[:, 0] == 90, 4] == 0


def test_kmeans_has_no_empty_clusters_with_few_close_points(spark):
    points_df = make_point_table(spark, [[i * 1e-3, 0, 0] for i in range(5)] * 3)
    models = fit_kmeans(points_df, FEATURES, [4, 5, 6])
    assert models[5].sizes.tolist() == [3] * 5
    sweep_by_k = collect_by_key(segments.sweep_report(points_df, models), "k")
    assert sweep_by_k[4]["inertia"] == pytest.approx(6 * 0.0005**2)
    assert sweep_by_k[5][1:3] == sweep_by_k[6][1:3] == (None, None)


def test_segment_profiles_have_null_counts_for_empty_input(spark):
    points_df = segments.customer_points(make_table(spark, "retail_lines", []))
    labelled_df = segments.with_label(
        segments.with_segment(points_df, segments.fit_segments(points_df))
    )
    assert [
        row["customers"] for row in segments.segment_profiles(labelled_df).collect()
    ] == [None] * 5


def test_pca_matches_numpy_svd(spark, source):
    scaled_rfm = queries.scaled_rfm(spark, source).orderBy("customer_id").toPandas()
    points = scaled_rfm[list(FEATURES)].to_numpy()
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:2]])
    components = np.array(queries.principal_components(spark, source).collect())
    assert np.allclose(components[:, 1:4], axes)
    assert np.allclose(
        components[:, 4], singular_values[:2] ** 2 / (singular_values**2).sum()
    )
    projected = (
        queries.principal_projection(spark, source).orderBy("customer_id").toPandas()
    )
    assert np.allclose(projected[["pc1", "pc2"]], points @ axes.T)


def test_collinear_points_have_one_principal_component(spark):
    points_df = make_point_table(
        spark, [[3 * step, -4 * step, 9] for step in (0, 1, 1, 2)]
    )
    pca = PrincipalAxes.fit(points_df, FEATURES)
    assert pca.loadings[0] == pytest.approx([-0.6, 0.8, 0])
    assert pca.explained_ratios == pytest.approx([1, 0])
    projected = sorted(points_df.select(*pca.projections()).collect())
    assert np.allclose(projected, [(-5, 0), (0, 0), (0, 0), (5, 0)])


def test_segment_label_uses_first_matching_rule(spark):
    segment_means = [
        (59, 11, 1.0),
        (151, 20, 9.0),
        (59, 2, 8.0),
        (60, 11, 8.0),
        (150, 2, 8.5),
    ]
    schema = "segment int, recency int, frequency bigint, monetary double"
    df = create_local_table(
        spark, [(i, *row) for i, row in enumerate(segment_means)], schema
    )
    labels = [
        row["segment_label"] for row in sorted(segments.segment_labels(df).collect())
    ]
    assert labels == [
        segments.CHAMPIONS,
        segments.AT_RISK,
        segments.NEW,
        segments.POTENTIAL,
        segments.LOYAL,
    ]


def test_profiles_round_half_to_even_and_include_unused_labels(spark):
    rows = [(segments.CHAMPIONS, 1, 12, 6.25), *[(segments.AT_RISK, 200, 1, 31.25)] * 3]
    schema = "segment_label string, recency int, frequency bigint, monetary double"
    profiles = segments.segment_profiles(
        create_local_table(spark, rows, schema)
    ).collect()
    assert [row["segment_label"] for row in profiles] == list(segments.RECOMMENDATIONS)
    assert profiles[0][2:9] == (1, 1.0, 12.0, 6.25, 6.25, 6.2, 25.0)
    assert profiles[4][2:9] == (3, 200.0, 1.0, 31.25, 93.75, 93.8, 75.0)
    assert profiles[1][2:9] == (None,) * 7
