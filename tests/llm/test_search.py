"""Test impact-ordered search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyfold.llm import queries, search
from tallyfold.llm.impact_index import IndexShard
from tallyfold.sources.tables import create_local_table
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("spread", [1, 40, 3000, 10**8])
def test_shard_returns_exact_top_k_and_breaks_ties_by_lowest_id(spread):
    rng = np.random.default_rng(spread)
    ids = rng.permutation(2000)
    vectors = rng.integers(-spread, spread + 1, (2000, 12))
    vectors[:600] = vectors[0]
    shard = IndexShard.build(ids, vectors)
    for query_id, query in [
        *zip(ids[595:620], vectors[595:620]),
        (-1, np.zeros(12, int)),
    ]:
        expected = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids, vectors @ query)
            if vec_id != query_id
        )
        hits = shard.search(query, 10, query_id)
        assert list(zip(-hits.scores, hits.ids)) == expected[:10]


def test_early_termination_skips_low_impact_postings():
    rng = np.random.default_rng(0)
    shard = IndexShard.build(np.arange(4000), rng.integers(-500, 500, (4000, 32)))
    hits = shard.search(np.array([900, -900, *[1] * 30]), 10)
    assert hits.postings_read <= len(shard.postings) / 4


def test_top_k_handles_edge_case_rows_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.normal(size=(150, 5)).astype(np.float32).tolist()))
    rows += [rows[3], (200, rows[4][1]), (201, []), (202, [-0.0001]), (203, [1.0] * 9)]
    invalid_rows = [
        (None, [9.0]),
        (300, None),
        (301, [9.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_table(spark, rows + invalid_rows, EMBEDDINGS_SCHEMA)
    )
    vectors = search.quantize_embeddings(embeddings_df)
    actual = search.top_k(
        search.build_index(vectors, shard_rows=40), vectors, 3, block_rows=60
    )
    quantized = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector)) for vec_id, vector in rows
    ]
    expected = []
    for query_id, query in set(quantized):
        scored = [
            (-sum(map(math.prod, zip(query, v))), vec_id)
            for vec_id, v in quantized
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scored)[:3], 1)
        ]
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors = search.quantize_embeddings(
        create_local_table(spark, [(n, [1.0]) for n in range(size)], EMBEDDINGS_SCHEMA)
    )
    assert len(search.top_k(search.build_index(vectors), vectors).collect()) == size * (
        size - 1
    )


def test_rejects_embeddings_whose_scores_would_overflow(spark):
    with pytest.raises(Exception, match="smaller scale"):
        search.quantize_embeddings(
            create_local_table(spark, [(1, [1e30])], EMBEDDINGS_SCHEMA)
        ).collect()


def test_report_matches_reference_sql(spark, large_source):
    actual = queries.nearest_vectors(spark, large_source)
    assert_matches_sql(actual, large_source, "embeddings", "nearest_vectors")
