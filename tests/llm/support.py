"""Synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallyfold.sources.tables import create_local_table
from tallyfold.sqltext import load_reference_sql
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni".split(),
    "lu": "lé lu mè mou ré rou vè vu".split(),
    "sh": "ша ши до ду ге го жа жи".split(),
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score lang_pred found record document row_key size value position width name bucket draw entry
    epoch finish running_total target features probability label member node n_tokens token_ids
    text_digest count word rare slot shard priority KEPT odd.name
""".split()


def generate_text(rng: Random, num_words: int, language: str = "ka") -> str:
    """Generate random words in one synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return create_local_table(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    rng = Random(0)
    duplicate_row = (9003, generate_text(rng, 30), "ka", "a")
    return [
        (9000, None, "ka", "a"),
        (9001, "", None, None),
        (9002, " \t\n", "ka", "b"),
        duplicate_row,
        duplicate_row,
        (9003, generate_text(rng, 31), "ka", "a"),
        (None, generate_text(rng, 32), "ka", None),
        (None, None, None, None),
        (-(2**63), "12 \x00 34 😀", None, ""),
        (2**63 - 1, generate_text(rng, 120_000), "ka", "b"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column per conflicting name, and a map column, which Spark cannot compare."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_columns, create_map(lit("key"), lit(1)).alias("sets"))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only; return an empty string for None."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def assert_matches_sql(df: DataFrame, source: str, table: str, query_name: str) -> None:
    """Assert that ``df`` has the same columns and rows as the reference query over ``table``."""
    connection = duckdb.connect()
    connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
    expected = connection.sql(load_reference_sql("llm", query_name))
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())
