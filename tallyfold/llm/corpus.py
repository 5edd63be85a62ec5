"""Corpus loading, plus column expressions and DataFrame helpers shared by the operators."""

from __future__ import annotations

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    floor,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sha2,
    struct,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallyfold.session import materialize, prepare, scratch_folder, temporary_settings
from tallyfold.sources import storage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

MIN_PARTITION_BYTES = 4 << 20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single row can be several megabytes, so check the row group size starting at the first row.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}

# Keep batches small: a Python worker holds the texts and all derived data, such as token ids.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "16m"


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings and use a small Arrow batch size unless one is set."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    )
    return prepare(spark)


def load(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``<source>/<name>.parquet``."""
    return configure_text_session(spark).read.parquet(
        f"{source.rstrip('/')}/{name}.parquet"
    )


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(translate(text, UPPER, LOWER))


def digest(value: Column) -> Column:
    """Return the SHA-256 digest of ``value`` as 32 bytes."""
    return unhex(sha2(value, 256))


def row_key(docs: DataFrame) -> Column:
    """Hash all columns into a key that distinguishes rows even with duplicate or null ids."""
    metadata_cols = [quoted_column(name) for name in docs.columns if name != "text"]
    return digest(
        concat(to_json(struct(col("text").isNull(), *metadata_cols)), text_or_empty())
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Evaluates to false for a null id.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    configure_text_session(df.sparkSession)
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def distinct_by_key(docs: DataFrame) -> DataFrame:
    """Deduplicate rows, returning ``row_key`` and a ``document`` struct of the original columns.

    Duplicates are combined map-side, and a later join on ``row_key`` reuses the same shuffle.
    """
    document = struct(*map(quoted_column, docs.columns))
    keyed_docs = docs.select(row_key(docs).alias("row_key"), document.alias("document"))
    return keyed_docs.dropDuplicates(["row_key"])


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct rows whose ``row_key`` appears in ``keys``."""
    return distinct_by_key(docs).join(keys, "row_key", "left_semi").select("document.*")


def draw(*key_cols: Column | str) -> Column:
    """Return a hash-based pseudo-random number >= 1, stable across retries and partitionings."""
    return F.abs(xxhash64(*key_cols).cast("double")) + 1


def lowest(
    df: DataFrame, priority: Column, limit: int, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from the ``limit`` rows with the lowest ``priority``, in ascending order.

    ``priority`` must be positive. A histogram of the priorities determines a cutoff first, so few
    extra rows are computed or sorted.
    """
    bucket = floor(8 * log2(priority))
    cutoff_bucket = 0
    running_count = 0
    for cutoff_bucket, count in sorted(df.groupBy(bucket).count().collect()):
        if (running_count := running_count + count) >= limit:
            break
    candidates = df.filter(bucket <= cutoff_bucket).select(
        priority.alias("priority"), *columns
    )
    return candidates.orderBy("priority").limit(limit)


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    Unlike a file scan, a checkpoint read launches one task per partition regardless of size, so
    small partitions are coalesced here.
    """
    spark = configure_text_session(df.sparkSession)
    with temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
        checkpointed = materialize(df.select("*"))
    checkpoint_dir = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    num_partitions = math.ceil(
        storage.get_size_in_bytes(spark, checkpoint_dir) / MIN_PARTITION_BYTES
    )
    return checkpointed.coalesce(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )


def materialize_compressed(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet and clean up its upstream shuffle files.

    Text takes far less space this way than with :func:`checkpoint_and_free_shuffle`.
    """
    spark = configure_text_session(df.sparkSession)
    path = scratch_folder(spark, purpose)
    with temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
