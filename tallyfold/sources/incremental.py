"""Incremental Parquet tables with idempotent batch writes. Batch IDs start at 0.

Each batch is written to its own folder and is committed only once Spark writes the ``_SUCCESS``
marker. A job that fails mid-write therefore leaves the table unchanged and can retry its batch
against ``read(before=batch_id)``. A table supports only one writer at a time.

Compaction is tiered: every eight folders at one level are merged into one at the next. A table is
therefore read from only a few folders regardless of its age. Their names are derived from the
batch ID, so no directory listing is needed to find them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from tallyfold.operators.joins import join_totals
from tallyfold.sources import storage
from tallyfold.sources.tables import create_local_table

BATCH_ID = "batch_id"
MERGED_AT_ONCE, MERGE_LEVELS = 8, 12

# Lookups read whole files, so small files keep the cost roughly proportional to the key count.
ROWS_PER_FILE = 1_000_000


class AppendTable:
    """An append-only table written in batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.fields = StructType.fromDDL(schema).fields

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return its rows as read back from storage."""
        next_id = self.next_batch_id()
        if batch_id not in (next_id - 1, next_id):
            direction = "ahead of" if batch_id < next_id else "behind"
            raise ValueError(
                f"{self.folder} is {direction} batch {batch_id}; was a job reset?"
            )
        typed_cols = [col(field.name).cast(field.dataType) for field in self.fields]
        df = df.select(*typed_cols, lit(batch_id).cast("bigint").alias(BATCH_ID))
        end, span = batch_id + 1, 1
        if batch_id == next_id:
            _write_marked(df, self._path(batch_id, span))
        else:
            # A replayed streaming batch must still be computed, or its state is not committed.
            df.write.save(format="noop", mode="append")
        while end % (next_span := span * MERGED_AT_ONCE) == 0:
            if not self._is_finished(
                compacted_path := self._path(end - next_span, next_span)
            ):
                input_paths = [
                    self._path(start, span)
                    for start in range(end - next_span, end, span)
                ]
                _write_marked(self._merged(input_paths), compacted_path)
            span = next_span
        return self._scan([self._path(batch_id, 1)]).drop(BATCH_ID)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ``before``."""
        return self._combined(
            [self._path(*batch_range) for batch_range in self._runs(before)]
        ).drop(BATCH_ID)

    def next_batch_id(self) -> int:
        """Return the ID that follows the latest committed batch."""
        return sum(span for _, span in self._runs(None))

    def _runs(self, before: int | None) -> list[tuple[int, int]]:
        """Return the first batch ID and batch count of each folder to read, oldest first."""
        batch_ranges, start = [], 0
        for span in (MERGED_AT_ONCE**level for level in reversed(range(MERGE_LEVELS))):
            while (before is None or start + span <= before) and self._is_finished(
                self._path(start, span)
            ):
                batch_ranges.append((start, span))
                start += span
        return batch_ranges

    def _combined(self, folders: Sequence[str]) -> DataFrame:
        """Return the table contents represented by consecutive batch folders."""
        return self._scan(folders)

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        """Return the combined rows of ``folders``, laid out for a single compacted folder."""
        return self._combined(folders)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {BATCH_ID} bigint"
        if not paths:
            return create_local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _path(self, start: int, span: int) -> str:
        return f"{self.folder}/{start:012d}-{start + span - 1:012d}"

    def _is_finished(self, path: str) -> bool:
        return storage.exists(self.spark, f"{path}/_SUCCESS")


class OverwriteTable(AppendTable):
    """A small table that each batch overwrites. Readers see the old rows until the commit."""

    def _combined(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders[-1:])


class IndexedAppendTable(AppendTable):
    """An append-only table that supports lookups by ``keys``.

    Compacted folders are sorted by key. A lookup reads all uncompacted batches (fewer than eight)
    and only those compacted files whose key range contains a requested key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, folder, schema)
        self.keys = list(keys)

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows matching the non-null keys in ``keys_df``, prior to batch ``before``."""
        return self._matching(keys_df, before).drop(BATCH_ID)

    def _matching(self, keys_df: DataFrame, before: int) -> DataFrame:
        distinct_keys = keys_df.select(*self.keys).dropna().distinct()
        batch_ranges = self._runs(before)
        uncompacted_paths = [
            self._path(start, span) for start, span in batch_ranges if span == 1
        ]
        key_ranges = [
            self._key_ranges(self._path(start, span))
            for start, span in batch_ranges
            if span > 1
        ]
        candidates = self._scan(
            [*_prune_files_by_key(distinct_keys, key_ranges), *uncompacted_paths]
        )
        return join_totals(candidates, distinct_keys, self.keys, "left_semi")

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        df = self._combined(folders)
        # Adding the row hash to the sort order spreads a hot key across several tasks.
        return df.orderBy(*self.keys, xxhash64(*df.columns))

    def _key_ranges(self, folder: str) -> list[tuple[tuple, tuple, str]]:
        """Return sorted ``(min_key, max_key, path)`` tuples for the files in a compacted folder.

        The ranges are computed on first use and cached in the folder.
        """
        stats_path = f"{folder}/.ranges/files"
        key = struct(*self.keys)
        if not self._is_finished(stats_path):
            df = self._scan([folder]).select(*self.keys, "_metadata.file_name").dropna()
            bounds = F.min(key).alias("least"), F.max(key).alias("greatest")
            _write_marked(df.groupBy("file_name").agg(*bounds), stats_path)
        file_stats = self.spark.read.parquet(stats_path).collect()
        return sorted(
            (tuple(min_key), tuple(max_key), f"{folder}/{name}")
            for name, min_key, max_key in file_stats
        )


class UpsertTable(IndexedAppendTable):
    """A table with one row per key. Batches upsert changed rows; reads get the latest version."""

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row for each non-null key in ``keys_df``, prior to batch ``before``."""
        return self._latest(self._matching(keys_df, before)).drop(BATCH_ID)

    def _combined(self, folders: Sequence[str]) -> DataFrame:
        return (
            self._latest(self._scan(folders))
            if len(folders) > 1
            else self._scan(folders)
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        columns = [*(field.name for field in self.fields), BATCH_ID]
        values = struct(*[name for name in columns if name not in self.keys])
        latest = versions.groupBy(*self.keys).agg(
            max_by(values, BATCH_ID).alias("latest")
        )
        return latest.select(*self.keys, "latest.*").select(*columns)


def _write_marked(df: DataFrame, path: str) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path, mode="overwrite")


def _prune_files_by_key(
    keys_df: DataFrame, key_ranges: Sequence[Sequence[tuple]]
) -> list[str]:
    """Return the files whose key range contains a key in ``keys_df``.

    ``key_ranges`` holds the sorted per-file ranges of each folder.
    """
    indexes = [list(zip(*ranges, strict=True)) for ranges in key_ranges if ranges]
    if not indexes:
        return []

    def find_matching_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matched_files = set()
        for batch in batches:
            for key in zip(*batch.to_pydict().values(), strict=True):
                for min_keys, max_keys, files in indexes:
                    matched_files.update(
                        files[bisect_left(max_keys, key) : bisect_right(min_keys, key)]
                    )
        yield pa.record_batch({"file": pa.array(list(matched_files), pa.string())})

    return sorted(
        file
        for (file,) in keys_df.mapInArrow(find_matching_files, "file string")
        .distinct()
        .collect()
    )
