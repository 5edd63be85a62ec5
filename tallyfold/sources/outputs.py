"""Write job results to an output folder."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfold.session import run_concurrently, scratch_folder
from tallyfold.sources.csv_files import read_csv, write_csv
from tallyfold.sources.tables import create_local_table

SETTINGS_SCHEMA = "settings string"


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder, with one subfolder per result.

    A rerun overwrites only those subfolders. Each DataFrame writer returns the result as read back
    from its files.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, out_dir: str | None, job_name: str
    ) -> OutputFolder:
        """Return an output folder at ``out_dir``, defaulting to a new path in the shared folder."""
        return cls(spark, out_dir or scratch_folder(spark, job_name))

    def path(self, name: str) -> str:
        """Return the output path of the result ``name``."""
        if not name.isidentifier():
            raise ValueError(f"a result needs a plain name, not {name!r}")
        return f"{self.root.rstrip('/')}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result of any size as Parquet."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_export(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result of any size as CSV with a header, one file per task."""
        write_csv(df, self.path(name), mode="overwrite")
        return read_csv(self.spark, self.path(name), dict(df.dtypes))

    def write_summary(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small aggregate as a single CSV file with a header, preserving row order."""
        return self.write_export(name, df.coalesce(1))

    def write_settings(self, name: str, settings: Mapping) -> None:
        """Write a small set of fitted model parameters, such as scales or levels, as JSON."""
        self.write_table(
            name,
            create_local_table(self.spark, [(json.dumps(settings),)], SETTINGS_SCHEMA),
        )

    def read_settings(self, name: str) -> dict:
        """Read the parameters saved by :meth:`write_settings`."""
        settings_df = self.spark.read.schema(SETTINGS_SCHEMA).parquet(self.path(name))
        return json.loads(settings_df.first()[0])

    def write_all(
        self,
        *,
        tables: Mapping[str, DataFrame] | None = None,
        exports: Mapping[str, DataFrame] | None = None,
        summaries: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write the given tables, exports and summaries concurrently and return them by name."""
        write_groups = [
            (self.write_table, tables),
            (self.write_export, exports),
            (self.write_summary, summaries),
        ]
        actions = {
            name: partial(writer, name, df)
            for writer, results in write_groups
            for name, df in (results or {}).items()
        }
        return dict(
            zip(actions, run_concurrently(self.spark, *actions.values()), strict=True)
        )
