"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tallyfold.sources.schemas import MONEY, SCHEMAS, to_ddl
from tallyfold.sources.tables import create_local_table

CONVERTERS = {
    "timestamp": lambda value: datetime.fromisoformat(str(value)),
    "date": lambda value: date.fromisoformat(str(value)),
    MONEY: lambda value: Decimal(str(value)),
}

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<int>": "INTEGER[]",
    "array<bigint>": "BIGINT[]",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
}


def make_table(
    spark: SparkSession, name: str, rows: Sequence[Mapping], **defaults
) -> DataFrame:
    """Build a DataFrame with the schema of the named input table.

    Columns that a row omits are filled from ``defaults``, or with null if there is no default.
    """
    schema = SCHEMAS[name]
    records = [{**defaults, **row} for row in rows]
    assert all(record.keys() <= schema.keys() for record in records)

    def convert(value, dtype):
        return (
            CONVERTERS[dtype](value)
            if value is not None and dtype in CONVERTERS
            else value
        )

    data = [
        [convert(row.get(column), dtype) for column, dtype in schema.items()]
        for row in records
    ]
    return create_local_table(spark, data, to_ddl(schema))


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict by the given key columns, asserting that keys are unique."""
    rows = df.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def run_sql(source: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in an in-process DuckDB against the Parquet input tables in ``source``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if name in sql:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as the SQL result, ignoring row order."""
    expected = run_sql(source, sql)
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert columns == [(column[0], str(column[1])) for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _values_equal(list(left), list(right)), f"{left} differs from {right}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the exact ROC-AUC by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def assert_sweep_matches(
    sweep: pd.DataFrame, labels: Sequence[int], scores: Sequence[float]
) -> None:
    """Assert that a sweep matches brute-force confusion counts and F1 at all 80 thresholds."""
    is_positive = np.asarray(labels) == 1
    scores = np.asarray(scores)
    assert sweep["threshold"].tolist() == [step / 100 for step in range(10, 90)]
    for row in sweep.itertuples():
        predicted = scores >= row.threshold
        tp = (predicted & is_positive).sum()
        expected = (tp, predicted.sum() - tp, is_positive.sum() - tp)
        assert (
            row.true_positives,
            row.false_positives,
            row.false_negatives,
        ) == expected
        assert math.isclose(
            row.f1_score, 2 * tp / (predicted.sum() + is_positive.sum())
        )


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right
