"""Read and write UTF-8 CSV with a header row, using RFC 4180 quoting so any text round-trips."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    instr,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    replace,
    when,
)

from tallyfold.operators.reshape import union_by_name
from tallyfold.sources.schemas import HEADING_ALIASES, to_ddl, validate_required_columns

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

LINE_SEPARATORS = ("\n", "\r\n", "\r")
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    column_types: Mapping[str, str],
    line_sep: str | None = "\n",
) -> DataFrame:
    """Read CSV files that have exactly the given columns. Empty fields and NaN become null.

    A mismatched header or a malformed value fails the read instead of producing nulls. If
    ``line_sep`` is set, fields may contain line breaks and each file is read by a single task. If
    it is None, every line is a record and files are split across tasks.
    """
    df = spark.read.csv(
        path,
        schema=to_ddl(column_types),
        multiLine=line_sep is not None,
        lineSep=line_sep,
        enforceSchema=False,
        mode="FAILFAST",
        **DIALECT,
    )
    null_values = {"double": float("nan"), "string": ""}
    return df.withColumns(
        {
            name: nullif(col(f"`{name}`"), lit(null_values[dtype]))
            for name, dtype in column_types.items()
            if dtype in null_values
        }
    )


def read_external_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read an external CSV export, matching the given columns by header name.

    Matching ignores order, case, spaces and underscores, so ``TotalCharges`` matches
    ``total_charges``. Extra columns are ignored, and a missing one raises unless it is optional.
    Files are split across tasks unless they contain multiline records.
    """
    name_lookup = {_normalize_header(name): name for name in column_types}
    name_lookup |= {
        alias: name for alias, name in HEADING_ALIASES.items() if name in column_types
    }
    header_to_name = {
        header: name_lookup.get(_normalize_header(header))
        for header in spark.read.csv(path, **DIALECT).columns
    }
    matched_cols = {
        name: col(f"`{header}`") for header, name in header_to_name.items() if name
    }
    validate_required_columns(path, column_types, matched_cols)
    source_types = {
        header: column_types.get(name, "string")
        for header, name in header_to_name.items()
    }
    files_by_sep = (
        _group_files_by_line_separator(spark, path)
        if "string" in source_types.values()
        else {None: path}
    )
    return union_by_name(
        read_csv(spark, files, source_types, sep) for sep, files in files_by_sep.items()
    ).select(
        *[
            matched_cols.get(name, lit(None).cast(dtype)).alias(name)
            for name, dtype in column_types.items()
        ]
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with nulls as empty fields and timestamps at microsecond precision."""
    df.write.csv(path, mode=mode, timestampFormat=TIMESTAMP_FORMAT, **DIALECT)


def _group_files_by_line_separator(
    spark: SparkSession, path: str
) -> dict[str | None, list[str]]:
    """Group files with multiline records by line separator, and all other files under None.

    A parallel scan detects multiline records by their unbalanced quotes or embedded carriage
    returns.
    """
    line = col("value")
    quote_count = length("value") - length(replace("value", lit('"')))
    is_multiline = (quote_count % 2 == 1) | instr(line, "\r").between(
        1, length(line) - 1
    )
    # Infer a file's line separator from its header, which is the first line of its first block.
    line_order = when(col("file_block_start") == 0, monotonically_increasing_id())
    sep_index = when(~line.contains("\r"), 0).when(~is_multiline, 1).otherwise(2)
    metadata_cols = ["_metadata.file_path", "_metadata.file_block_start"]
    lines = spark.read.text(path, lineSep="\n").select("value", *metadata_cols)
    lines = lines.withColumns(
        {"broken": is_multiline, "ending": sep_index, "place": line_order}
    )
    file_stats = lines.groupBy("file_path").agg(
        bool_or("broken"), min_by("ending", "place")
    )
    files_by_sep = defaultdict(list)
    for file, has_multiline, header_sep_index in sorted(file_stats.collect()):
        files_by_sep[
            LINE_SEPARATORS[header_sep_index] if has_multiline else None
        ].append(unquote(file))
    return files_by_sep


def _normalize_header(header: str) -> str:
    return "".join(filter(str.isalnum, header)).lower()
