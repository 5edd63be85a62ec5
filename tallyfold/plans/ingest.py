"""Ingest CSV exports from the source systems into typed tables for downstream jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyfold.cards import quality
from tallyfold.functions.numbers import total
from tallyfold.operators.profiling import control_totals
from tallyfold.operators.reshape import union_by_name
from tallyfold.plans.fraud_detection import publish_quality_report
from tallyfold.session import materialize, run_concurrently
from tallyfold.sources import storage
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.tables import (
    CATALOG_PREFIX,
    Source,
    load_table,
    resolve_table_location,
)

log = logging.getLogger(__name__)

SHOP_TABLES = ("shop_orders", "order_items", "shop_customers", "order_reviews")


def load_shop(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse the shop exports once into Parquet tables and return their control totals.

    Each table is also registered as a temporary view with the same name.
    """
    output, tables = store_shop_tables(spark, source, out_dir, "shop-load")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    totals = output.write_summary("control_totals", control_totals(tables))
    log.info(
        "rows loaded: %s", dict(totals.select("table_name", "row_count").collect())
    )
    return totals


def store_shop_tables(
    spark: SparkSession, source: Source, out_dir: str | None, job_name: str
) -> tuple[OutputFolder, dict[str, DataFrame]]:
    """Write the four shop tables and return the output folder and the written DataFrames.

    Nothing is written until all four inputs have been found.
    """
    output = _validated_output_folder(spark, source, SHOP_TABLES, out_dir, job_name)
    loaders = [partial(load_table, spark, source, name) for name in SHOP_TABLES]
    tables = dict(zip(SHOP_TABLES, run_concurrently(spark, *loaders), strict=True))
    return output, output.write_all(tables=tables)


def ingest_card_payments(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Check card payment quality, write without exact duplicates and reconcile counts by class."""
    output = _validated_output_folder(
        spark, source, ["card_payments"], out_dir, "card-ingest"
    )
    counts_df = materialize(
        quality.count_duplicates(load_table(spark, source, "card_payments"))
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: output.write_table("card_payments", counts_df.drop("copies")),
        lambda: publish_quality_report(counts_df, output),
    )
    loaded_count = total("copies")
    stored_count = count("stored")
    return (
        union_by_name(
            [
                counts_df.select(quality.LABEL, "copies"),
                stored_df.withColumn("stored", lit(True)),
            ]
        )
        .groupBy(quality.LABEL)
        .agg(
            loaded_count.alias("loaded_rows"),
            stored_count.alias("stored_rows"),
            (loaded_count - stored_count).alias("duplicates_removed"),
            count_if(col("amount") < 0).alias("negative_amounts"),
            F.sum("amount").alias("total_amount"),
        )
    )


def _validated_output_folder(
    spark: SparkSession,
    source: Source,
    table_names: Sequence[str],
    out_dir: str | None,
    job_name: str,
) -> OutputFolder:
    """Return the output folder, raising if it contains an input that could be overwritten."""
    output = OutputFolder.for_job(spark, out_dir, job_name)
    for location in (
        resolve_table_location(spark, source, name) for name in table_names
    ):
        if not location.startswith(CATALOG_PREFIX) and storage.is_subpath(
            spark, location, output.root
        ):
            raise ValueError(
                f"the output folder must differ from the one that holds {location}"
            )
    return output
