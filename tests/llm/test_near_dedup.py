"""Test HyperMinHash, connected components, and near-deduplication against exact references."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.llm import hyperminhash, near_dedup, queries
from tallyfold.llm.components import connected_components
from tallyfold.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tallyfold.sources.tables import create_local_table
from tests.llm.support import (
    assert_matches_sql,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def make_numbered_text(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def reference_near_dedup(rows, shingle_size=5, threshold_pct=75):
    shingle_sets = []
    for words in (split_words(row[1]) for row in rows):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    for index, component in find_connected_components(range(len(rows)), edges).items():
        min_doc_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        yield rows[index][0], len(shingle_sets[index]), min_doc_id, rows[index][
            0
        ] == min_doc_id


def make_edge_case_corpus():
    """Build a similarity chain, near-threshold pairs and edits, and texts sharing a passage."""
    rng = Random(2)
    texts = [make_numbered_text(10 * step, 10 * step + 104) for step in range(25)]
    for start in range(1000, 9000, 400):
        texts += [
            make_numbered_text(start, start + 104),
            make_numbered_text(start, start + 79 - start // 400 % 2),
        ]
    base = generate_text(rng, 150).split()
    for _ in range(80):
        edit_positions = rng.sample(range(150), rng.randint(2, 6))
        texts.append(
            " ".join(
                f"x{rng.random()}" if n in edit_positions else w
                for n, w in enumerate(base)
            )
        )
    passage = generate_text(rng, 70)
    texts += [
        f"{generate_text(rng, rng.randint(5, 60), 'lu')} {passage}" for _ in range(80)
    ]
    texts += ["a b c d e f g", "A b c d e f g h", "a b", "A\tB ", "b a", "É", "é"]
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "size, shared", [(8, 6), (200, 150), (20_000, 15_000), (20_000, 0)]
)
def test_jaccard_estimates_are_unbiased_across_set_sizes(size, shared):
    starts = range(0, 40 * size, 2 * size)
    left, right = (
        hyperminhash.compute_sketches(
            pa.array([make_numbered_text(s + shift, s + shift + size) for s in starts]),
            1,
        )
        for shift in (0, size - shared)
    )
    fields = [
        side.field(name) for name in ("registers", "size") for side in (left, right)
    ]
    estimates = hyperminhash.jaccard_estimates(*fields).field("estimate").to_numpy()
    assert estimates.mean() == pytest.approx(shared / (2 * size - shared), abs=0.025)


def test_register_collisions_match_expected_rate():
    sketches = hyperminhash.compute_sketches(
        pa.array([make_numbered_text(n, n + 999) for n in range(0, 300_000, 1000)]), 1
    )
    registers = np.array(
        [
            np.frombuffer(buffer, "<u2")
            for buffer in sketches.field("registers").to_pylist()
        ]
    )
    collisions = [
        ((left == right) & (left > 0)).sum()
        for left, right in combinations(registers, 2)
    ]
    expected = hyperminhash.expected_collisions(np.array([999]), np.array([999]))[0]
    assert np.mean(collisions) == pytest.approx(expected, rel=0.15)


def test_finds_components_of_path_and_star_graphs_across_partitions(
    spark, many_partitions
):
    rng = Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1999, leaf) for leaf in range(1000, 1500)),
        (7, 7),
        (4000, 4000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_table(spark, edges, "node long, other long")
    ).collect()
    assert_same_rows(
        actual,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_near_duplicates_match_brute_force(spark):
    actual = near_duplicates(make_documents(spark, make_edge_case_corpus()))
    assert_same_rows(
        actual.collect(), list(reference_near_dedup(make_edge_case_corpus()))
    )


def test_exact_stage_matches_brute_force_without_anchors(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "ANCHORS_TRIED", 0)
    actual = near_duplicates(
        make_documents(spark, make_edge_case_corpus()), SimilarityConfig(3, 60)
    )
    assert_same_rows(
        actual.collect(), list(reference_near_dedup(make_edge_case_corpus(), 3, 60))
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = make_edge_case_rows()[-1][1]
    null_id_text = make_edge_case_rows()[6][1]
    rows = [
        *make_edge_case_rows(),
        (1, long_text[50_000:]),
        (2, long_text[:300_000]),
        (3, f"{null_id_text} more"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert_same_rows(near_duplicates(docs).collect(), list(reference_near_dedup(rows)))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected_ids = [9000, 9001, 9002, 9003, 9003, None, -(2**63), 1, 2, 3]
    assert_same_rows(deduped_df.select("doc_id").collect(), list(zip(expected_ids)))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, medium_source):
    actual = queries.near_duplicate_groups(spark, medium_source)
    assert_matches_sql(actual, medium_source, "documents", "near_duplicate_groups")
