"""Test block-based exact deduplication against a reference that groups by full text."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

from tallyfold.llm import queries
from tallyfold.llm.exact_dedup import (
    REPEATS_PER_RUN,
    drop_exact_duplicates,
    exact_duplicates,
    text_identities,
)
from tests.llm.support import (
    ascii_lower,
    assert_matches_sql,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


def test_distinguishes_texts_with_shared_blocks(spark, many_partitions):
    """Three-byte blocks split multibyte characters, and texts differ only in order or length."""
    rng = Random(1)
    texts = [
        "".join(rng.choices(["abc", "ABC", "é", "É", "\0"], k=rng.randrange(6)))
        for _ in range(400)
    ]
    rows = list(enumerate([*texts, *("abc" * count for count in range(8))]))
    actual = exact_duplicates(make_documents(spark, rows), block_bytes=3).drop(
        "row_key"
    )
    assert_same_rows(actual.collect(), list(reference_exact_dedup(rows)))


def test_hot_key_text_gets_id_outside_bucket_range(spark):
    rows = [
        (doc_id, "hot text" if doc_id % 4 else f"cold {doc_id}")
        for doc_id in range(4000)
    ]
    actual = text_identities(make_documents(spark, rows), block_bytes=5).collect()
    (hot_identity,) = {row["identity"] for row in actual if row["doc_id"] % 4}
    assert hot_identity["name"] < 0
    assert len({row["identity"] for row in actual}) == 1001


def test_keeps_one_row_per_text_for_edge_case_rows(spark):
    long_text = make_edge_case_rows()[-1][1]
    rows = [
        *make_edge_case_rows(),
        (1, long_text.upper()),
        (2, long_text[:-1] + "?"),
        (3, "Tie"),
        (3, "TIE"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    expected = list(reference_exact_dedup(rows))
    actual = exact_duplicates(docs, block_bytes=200_000).drop("row_key")
    assert_same_rows(actual.collect(), expected)
    deduped_df = drop_exact_duplicates(docs, block_bytes=1_000_000)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id").collect(), [row[:1] for row in expected if row[3]]
    )


def test_preserves_row_counts_for_heavily_duplicated_rows(spark):
    sizes = [1, REPEATS_PER_RUN, REPEATS_PER_RUN + 1, 5 * REPEATS_PER_RUN + 7]
    rows = [(size, f"text {size % 2}") for size in sizes for _ in range(size)]
    actual = exact_duplicates(make_documents(spark, rows)).drop("row_key")
    assert Counter(map(tuple, actual.collect())) == Counter(reference_exact_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, medium_source):
    actual = queries.exact_duplicate_groups(spark, medium_source)
    assert_matches_sql(actual, medium_source, "documents", "exact_duplicate_groups")
