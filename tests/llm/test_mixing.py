"""Test source mixing by weighted fair queueing against a sequential reference implementation."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, cycle
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyfold.llm import queries
from tallyfold.llm.mixing import (
    MAX_ROUTES,
    MixConfig,
    build_mix_queue,
    mix_documents,
    mix_report,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def compute_reference_targets(sizes, weights, budget, epochs):
    targets = {}
    while remaining_weights := {
        source: weights[source] for source in sizes if source not in targets
    }:
        rate = (budget - sum(targets.values())) / sum(remaining_weights.values())
        shares = {source: rate * weight for source, weight in remaining_weights.items()}
        capped_targets = {
            source: epochs * sizes[source]
            for source in shares
            if shares[source] > epochs * sizes[source]
        }
        targets |= capped_targets or shares
    return targets


def compute_training_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    return compute_reference_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), 1.5 * sum(sizes.values()), 2
    )


def make_skewed_rows():
    rng = Random(4)
    sources = rng.choices(["hot", "B", "a", "￮", "😀", None], [9, 1, 3, 2, 2, 2], k=600)
    return [
        (n, "w " * rng.randrange(20), None, source) for n, source in enumerate(sources)
    ]


def test_queue_matches_sequential_reference(spark, many_partitions):
    entries = build_mix_queue(
        make_documents(spark, make_skewed_rows()), queries.TRAINING_MIX
    ).collect()
    sizes = Counter()
    cumulative_sizes = Counter()
    finish_times = []
    for _, text, _, source in make_skewed_rows():
        sizes[source] += len(split_words(text))
    targets = compute_training_targets(sizes)
    for row in sorted(entries, key=lambda row: (row["epoch"], row["draw"])):
        assert row["target"] == pytest.approx(targets[row["source"]])
        cumulative_sizes[row["source"]] += row["size"]
        finish_times.append((cumulative_sizes[row["source"]] / row["target"], row))
    queue = [row for _, row in sorted(finish_times, key=lambda pair: pair[0])]
    totals = list(accumulate(row["size"] for row in queue))
    assert len(queue) == 2 * len(make_skewed_rows())
    assert [row["running_total"] for row in queue] == totals
    assert [row["is_taken"] for row in queue] == [
        total <= 1.5 * sizes.total() for total in totals
    ]


def test_every_prefix_of_mix_matches_configured_weights(spark):
    rows = [(doc_id, "one two", None, "abc"[doc_id % 3]) for doc_id in range(300)]
    mixed_rows = mix_documents(
        make_documents(spark, rows), MixConfig({"a": 3, "b": 1}, budget_share=0.4)
    ).collect()
    assert Counter(row["source"] for row in mixed_rows) == {"a": 90, "b": 30}
    running_b_counts = accumulate(row["source"] == "b" for row in mixed_rows)
    assert all(
        abs(count - length / 4) <= 1 for length, count in enumerate(running_b_counts, 1)
    )


@pytest.mark.parametrize("max_routes", [0, 300, MAX_ROUTES])
def test_routed_and_joined_rows_keep_queue_order_in_balanced_partitions(
    spark, max_routes
):
    docs = make_documents(
        spark, [*make_skewed_rows(), *[(600, "the same row again", None, "a")] * 300]
    )
    queue = build_mix_queue(docs, queries.TRAINING_MIX).where("is_taken").collect()
    queue.sort(key=lambda row: (row["running_total"], row["epoch"], row["draw"]))
    mixed_df = mix_documents(docs, queries.TRAINING_MIX, max_routes=max_routes)
    actual = mixed_df.select("doc_id", "text", spark_partition_id()).collect()
    assert [row["doc_id"] for row in actual] == [row["doc_id"] for row in queue]
    words_per_partition = Counter(
        partition for _, text, partition in actual for _ in split_words(text)
    )
    assert len(words_per_partition) == 8
    assert all(
        abs(count - words_per_partition.total() / 8) <= 25
        for count in words_per_partition.values()
    )


def test_edge_case_mix_matches_report_after_repartition(spark):
    rows = [*make_edge_case_rows(), *make_skewed_rows()]
    docs = with_conflicting_columns(make_documents(spark, rows))
    report = mix_report(docs, queries.TRAINING_MIX).collect()
    assert_same_rows(
        [row[:2] for row in report],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    mixed_df = mix_documents(docs.repartition(5), queries.TRAINING_MIX)
    assert mixed_df.dtypes == docs.dtypes
    expected = [(row["doc_id"],) for row in report for _ in range(row["copies"])]
    assert_same_rows(mixed_df.select("doc_id").collect(), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_selects_no_rows(spark, rows):
    actual = mix_report(make_documents(spark, rows), queries.TRAINING_MIX).collect()
    assert_same_rows(actual, [(row[0], 0, 0, 0.0, 0, 0, None) for row in rows])
    assert (
        mix_documents(make_documents(spark, rows), queries.TRAINING_MIX).collect() == []
    )


def test_mix_config_rejects_empty_weights():
    with pytest.raises(ValueError, match="needs weights"):
        MixConfig(())


def test_each_source_is_within_one_document_of_target(spark, large_source):
    actual = queries.source_mix(spark, large_source).toPandas()
    assert sorted(actual["doc_id"]) == sorted(
        pd.read_parquet(f"{large_source}/documents.parquet")["doc_id"]
    )
    assert (actual["taken"] <= 2 * actual["size"]).all()
    targets = compute_training_targets(actual.groupby("source")["size"].sum().to_dict())
    for source, group in actual.groupby("source"):
        assert group["target"].to_numpy() == pytest.approx(targets[source])
        assert abs(group["taken"].sum() - targets[source]) <= group["size"].max()
