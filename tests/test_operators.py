"""Compare distributed operators with brute-force results on data with ties, nulls and skew."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, format_string, lit, sqrt, when

from tallyfold.operators import profiling, quantiles, splitting, tiers
from tallyfold.operators.encoding import OneHotEncoding
from tallyfold.operators.quantiles import exact_quantiles
from tallyfold.operators.running import running_total
from tallyfold.operators.scaling import Standardiser
from tallyfold.operators.splitting import ClassCounts
from tallyfold.sources.tables import create_local_table
from tests.support import collect_by_key

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_edge_case_series():
    rng = np.random.default_rng(1)
    return {
        "single": np.array([7.0]),
        "digits": np.arange(10.0),
        "constant": np.full(5000, 3.3),
        "just short": rng.normal(size=1999),
        "just long": rng.normal(size=2000),
        "heavy tail": rng.standard_cauchy(60_000),
        "hot value": np.where(rng.random(30_000) < 0.4, 0.0, rng.normal(size=30_000)),
        "ascending": np.arange(40_001.0),
        "two values": np.repeat([1.0, 2.0], 5000),
    }


@pytest.mark.parametrize("partitions", [1, 150])
def test_exact_quantiles_match_numpy(spark, partitions):
    series = make_edge_case_series()
    rows = [
        (name, value)
        for name, values in series.items()
        for value in [*values.tolist(), None]
    ]
    df = create_local_table(
        spark, [*rows, ("all null", None)], "series string, value double"
    )
    df = df.repartitionByRange(partitions, "value")
    probabilities = [
        Fraction(0),
        Fraction(1, 5),
        Fraction(1, 4),
        Fraction(1, 2),
        Fraction(1),
    ]
    actual = collect_by_key(exact_quantiles(df, probabilities), "series")
    assert actual.keys() == series.keys()
    for name, series_values in series.items():
        expected = np.quantile(series_values, [float(p) for p in probabilities])
        assert actual[name]["quantiles"] == pytest.approx(
            expected, rel=1e-12, abs=1e-12
        )
        floors = [
            np.sort(series_values)[int(p * (len(series_values) - 1))]
            for p in probabilities
        ]
        assert actual[name]["floors"] == floors


@pytest.mark.parametrize("restart_by", [[], ["group"]])
def test_running_total_accumulates_across_partitions(spark, restart_by):
    rows = [
        (0 if index < 700 else index // 100, index, index % 7 - 3)
        for index in range(1000)
    ]
    df = create_local_table(spark, rows[::-1], "group int, place int, amount int")
    actual = collect_by_key(
        running_total(df, ["place"], "amount", restart_by=restart_by), "place"
    )
    for group in {row[0] for row in rows} if restart_by else [None]:
        group_rows = [row for row in rows if group in (None, row[0])]
        totals = [actual[index]["running_total"] for _, index, _ in group_rows]
        assert totals == list(accumulate(amount for *_, amount in group_rows))


def test_describe_includes_single_value_and_all_null_columns(spark):
    rows = [(digit, 5.0 if digit == 0 else None, None) for digit in range(10)]
    df = create_local_table(spark, rows, "digits int, one double, none double")
    actual = collect_by_key(profiling.describe(df, df.columns), "column_name")
    assert actual["digits"][1:] == pytest.approx(
        (10, 4.5, 3.0276503541, 0, 2.25, 4.5, 6.75, 9)
    )
    assert actual["one"][1:] == (1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)
    assert actual["none"][1:] == (0, *[None] * 7)


def test_histogram_matches_numpy(spark):
    class_values = {0: [i / 10 for i in range(-10, 91)] * 2, 1: [4.0, 4.0]}
    rows = [
        (label, value)
        for label, values in class_values.items()
        for value in [*values, None]
    ]
    df = create_local_table(spark, rows, "label int, amount double")
    actual = collect_by_key(
        profiling.histogram(df, "amount", "label", 50), "label", "bin_index"
    )
    assert len(actual) == 100
    for label, values in class_values.items():
        bins = [actual[label, index] for index in range(50)]
        counts, edges = np.histogram(values, 50)
        assert [row["row_count"] for row in bins] == counts.tolist()
        assert [row["bin_start"] for row in bins] + [
            bins[-1]["bin_end"]
        ] == edges.tolist()
        density = np.histogram(values, 50, density=True)[0]
        assert [row["density"] for row in bins] == pytest.approx(density)


def test_control_totals_include_empty_table(spark):
    tables = {
        "words": create_local_table(
            spark, [("é😀",), ("é😀",), (None,)], "word string"
        ),
        "nothing": create_local_table(spark, [], "word string"),
    }
    actual = collect_by_key(profiling.control_totals(tables), "table_name")
    assert actual["words"][2:] == (3, 1, 1, 4, None, None)
    assert actual["nothing"][2:] == (0, 0, 0, 0, None, None)


def test_tied_scores_share_a_tier_and_leave_others_empty(spark):
    scores = [0.1] * 7 + [0.5, 0.7, 0.9]
    df = create_local_table(
        spark, [(int(s > 0.6), s) for s in scores], "label int, score double"
    )
    actual = tiers.tier_outcomes(df).collect()
    assert [row["row_count"] for row in actual] == [7, 0, 0, 1, 2]
    assert actual[1][2:] == (0, 0, None, None, None)
    assert actual[4][1:] == ("High", 2, 2, 100.0, 0.7, 0.9)


def test_stratified_split_is_exact_per_class_and_independent_of_partitioning(spark):
    label = when(col("id") == 0, 2).when(col("id") % 97 == 0, 1).otherwise(0)
    df = spark.range(30_011).withColumn("label", label)

    def collect_holdout_labels(input_df):
        split_df = splitting.stratified_split(
            splitting.with_random_draw(input_df, ["id"]), "label"
        )
        assert split_df.count() == 30_011
        return dict(splitting.held_out_rows(split_df).select("id", "label").collect())

    holdout = collect_holdout_labels(df)
    for class_label, class_count in df.groupBy("label").count().collect():
        assert abs(list(holdout.values()).count(class_label) - class_count / 5) < 1
    assert np.histogram(list(holdout), 10)[0].min() > 500
    assert (
        collect_holdout_labels(df.repartition(3).sortWithinPartitions(desc("id")))
        == holdout
    )


def test_standardiser_uses_population_stddev(spark):
    df = create_local_table(
        spark, [(1.0, 0.1), (3.0, 0.1), (None, 0.1)], "spread double, flat double"
    )
    scaler = Standardiser.fit(df, df.columns)
    scaled = df.select(*map(scaler.scaled, df.columns)).collect()
    assert scaled == [(-1.0, 0.0), (1.0, 0.0), (None, 0.0)]


@pytest.mark.parametrize(
    "max_rows, expected",
    [(None, (950, 50)), (1000, (950, 50)), (300, (250, 50)), (41, (21, 20))],
)
def test_bounded_sample_downsamples_majority_class_first(spark, max_rows, expected):
    df = spark.range(1000).withColumn("label", (col("id") < 50).cast("int"))
    draws_df = splitting.with_random_draw(df, ["id"])
    sample_df, counts = splitting.bounded_sample(
        draws_df, ClassCounts.of(draws_df, "label"), max_rows
    )
    assert (
        counts == ClassCounts.of(sample_df, "label") == ClassCounts("label", *expected)
    )


def test_exact_quantiles_widen_bounds_that_miss_target_rank(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MARGIN", 1e-7)
    monkeypatch.setattr(quantiles, "WIDENING", 10**5)
    df = spark.range(50_000).select(
        lit("x").alias("series"), (col("id") * 1.0).alias("value")
    )
    assert exact_quantiles(df, [Fraction(1, 2)]).first()["quantiles"] == [24_999.5]


def test_value_counts_rank_values_across_partitions(spark):
    df = spark.range(3000).select(when(col("id") > 0, floor(sqrt("id"))).alias("root"))
    actual = profiling.value_counts(df, ["root"]).collect()
    assert actual == sorted(
        actual, key=lambda row: (-row["row_count"], row["column_value"])
    )
    assert [row["frequency_rank"] for row in actual] == list(range(1, 55))
    assert actual[0][1:4] == ("53", 107, 100 * 107 / 3000)


def test_encoding_drops_first_level_in_code_point_order(spark):
    levels = ["b", "B", "é", "it's", None]
    df = create_local_table(
        spark, [(None, level) for level in levels], "size int, kind string"
    )
    encoding = OneHotEncoding.fit(df.filter(col("kind") != "é"), ["size"], ["kind"])
    assert encoding.feature_names == ["size", "kind_b", "kind_it's"]
    assert encoding.positions("kind") == [1, 2]
    features = dict(df.select("kind", encoding.features()).collect())
    assert features.pop("b") == [None, 1, 0]
    assert features.pop("it's") == [None, 0, 1]
    assert list(features.values()) == [[None, 0, 0]] * 3


def test_low_cardinality_encoding_matches_lookup_without_array_concat(
    spark, monkeypatch
):
    rows = [
        (1, "a", 5),
        (None, "b", 7),
        (3, None, None),
        (4, "", 9),
        (5, "b ", 7),
        (6, "new", 8),
    ]
    df = create_local_table(spark, rows, "size int, kind string, code int")
    encoding = OneHotEncoding.fit(
        df.filter("kind != 'new'"), ["size"], ["kind", "code"]
    )
    comparison_expr = encoding.features(-1e300)
    assert "array_repeat" not in str(comparison_expr)
    monkeypatch.setattr("tallyfold.operators.encoding.COMPARED_LEVELS", 0)
    for actual, expected in df.select(
        comparison_expr, encoding.features(-1e300)
    ).collect():
        assert actual == expected


def test_encoding_handles_high_cardinality_column(spark):
    df = spark.range(6000).select(format_string("%04d", "id").alias("code"))
    encoding = OneHotEncoding.fit(df, [], ["code"])
    encoded_df = df.select(
        "code", encoding.features().alias("features"), encoding.active_levels()
    )
    code, features, active_levels = encoded_df.filter("code = '5432'").first()
    assert (len(features), sum(features)) == (5999, 1)
    assert (
        [encoding.feature_names[features.index(1)]] == active_levels == [f"code_{code}"]
    )
