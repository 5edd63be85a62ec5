"""File system helpers that work on any storage Spark can read."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession

PARQUET_MAGIC = b"PAR1"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` equals or is under ``directory``, comparing fully qualified paths."""
    resolved = [
        _get_filesystem_and_path(spark, raw_path) for raw_path in (path, directory)
    ]
    child, parent = (
        fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved
    )
    return f"{child}/".startswith(f"{parent.rstrip('/')}/")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a file, or a directory's first data file, starts with Parquet magic bytes."""
    files = spark.read.format("binaryFile").load(path).inputFiles()
    if not files:
        raise FileNotFoundError(f"{path} holds no files")
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(files[0]))
    stream = fs.open(hadoop_path)
    try:
        return [stream.read() for _ in PARQUET_MAGIC] == list(PARQUET_MAGIC)
    finally:
        stream.close()
