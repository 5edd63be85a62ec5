"""Read input tables from Parquet, CSV with headers or a catalog, using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.session import prepare
from tallyfold.sources import storage
from tallyfold.sources.csv_files import read_external_csv
from tallyfold.sources.schemas import SCHEMAS, to_ddl, validate_required_columns

CATALOG_PREFIX = "catalog:"
SUFFIXES = (".parquet", ".csv")

# Either one location for all of a job's tables, or a mapping from table name to location. The
# OTHER_TABLES entry is the default location for tables not in the mapping.
Source = str | Mapping[str, str]
OTHER_TABLES = "*"

# Set this to "string" for batch jobs whose sources have string IDs, such as hashes.
ID_TYPE_SETTING = "spark.tallyfold.idType"


def load_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load the input table ``name``.

    ``source`` is a directory containing ``<name>.parquet``, ``<name>.csv`` or a Parquet directory
    ``<name>``; a direct path to a ``.parquet`` or ``.csv`` input; or ``catalog:<database>`` for
    warehouse tables. It may also map the table to any CSV or Parquet file or directory, or to
    ``catalog:<database>.<table>``. A missing path or column raises an error that names it.
    """
    id_type = prepare(spark).conf.get(ID_TYPE_SETTING, "bigint")
    columns = {
        column: id_type if column.endswith("_id") and dtype == "bigint" else dtype
        for column, dtype in SCHEMAS[name].items()
    }
    location = resolve_table_location(spark, source, name)
    if location.startswith(CATALOG_PREFIX):
        table = spark.table(location.removeprefix(CATALOG_PREFIX))
        return table.select(
            *[col(column).cast(dtype) for column, dtype in columns.items()]
        )
    has_suffix = location.endswith(SUFFIXES)
    if not (
        location.endswith(".parquet")
        if has_suffix
        else storage.is_parquet(spark, location)
    ):
        return read_external_csv(spark, location, columns)
    validate_required_columns(location, columns, spark.read.parquet(location).columns)
    return spark.read.schema(to_ddl(columns)).parquet(location)


def load_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Load multiple input tables from one source, in the order of ``names``."""
    if (
        len(names) > 1
        and isinstance(source, str)
        and source.rstrip("/").endswith(SUFFIXES)
    ):
        raise ValueError(f"{source} is one table, but the job reads {', '.join(names)}")
    return [load_table(spark, source, name) for name in names]


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the input table ``name`` as a stream of Parquet files landing in ``source/name``."""
    reader = prepare(spark).readStream.schema(to_ddl(SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source.rstrip('/')}/{name}", recursiveFileLookup=True)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows, such as labels or model coefficients, in the plan as a local relation."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def resolve_table_location(spark: SparkSession, source: Source, name: str) -> str:
    """Return a table's path, or its qualified name prefixed with ``catalog:``."""
    if isinstance(source, Mapping):
        if name not in source:
            if OTHER_TABLES not in source:
                raise ValueError(f"no path is given for {name}")
            return resolve_table_location(spark, source[OTHER_TABLES], name)
        location = source[name].rstrip("/")
        if not location.startswith(CATALOG_PREFIX) and not storage.exists(
            spark, location
        ):
            raise FileNotFoundError(f"{location}, given for {name}, does not exist")
        return location
    if source.startswith(CATALOG_PREFIX):
        return f"{source}.{name}"
    base_path = source.rstrip("/")
    if base_path.endswith(SUFFIXES):
        return base_path
    for suffix in (*SUFFIXES, ""):
        if storage.exists(spark, f"{base_path}/{name}{suffix}"):
            return f"{base_path}/{name}{suffix}"
    raise FileNotFoundError(
        f"{base_path} holds no {name}.parquet, {name}.csv or {name}"
    )
