"""Test each stage of the corpus pipeline with injected duplicates and edge-case rows."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(6)
    clean_rows = [
        (n, generate_text(rng, 90, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    exact_dup = (100, clean_rows[0][1].upper(), "ka", "s0")
    near_dup = (101, f"{clean_rows[1][1]} lu", "lu", "s0")
    long_row = (102, generate_text(rng, 3000), "ka", "s1")
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*clean_rows, exact_dup, near_dup, long_row, *make_edge_case_rows()[:-1]],
        )
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    lang_filtered, exact_deduped, near_deduped, mixed = (
        Counter(row[0] for row in df.collect()) for df in stage_dfs
    )
    assert lang_filtered == Counter([*range(90), 100, 101, 102, 9003, 9003, 9003, None])
    assert exact_deduped == lang_filtered - Counter([0, 9003])
    assert near_deduped == exact_deduped - Counter([101])
    assert mixed <= near_deduped + near_deduped
    assert mixed.total() > near_deduped.total()
    texts = stage_dfs[-1].select("doc_id", "text").collect()
    expected = [
        (doc_id, sha256(text.encode()).hexdigest(), True) for doc_id, text in texts
    ]
    actual = encoded_df.selectExpr(
        "doc_id", "decoded_sha256", "size(token_ids) = n_tokens"
    )
    assert_same_rows(actual.collect(), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
