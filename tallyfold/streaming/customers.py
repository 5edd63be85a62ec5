"""Incrementally update funnel counts, cohorts and customer purchase totals from streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyfold.commerce import cohorts
from tallyfold.commerce.cohorts import OFFSET
from tallyfold.commerce.funnel import STAGES, stage_rate
from tallyfold.commerce.orders import CHANNEL, PERSON_ID
from tallyfold.operators.reshape import union_by_name
from tallyfold.segmentation import rfm
from tallyfold.session import materialize
from tallyfold.sources.incremental import UpsertTable, OverwriteTable
from tallyfold.streaming.job import StreamJob, deduplicate_stream


class DailyFunnel(StreamJob):
    """Counts distinct sessions at every stage, per day and channel."""

    KEYS = ("session_date", CHANNEL)
    COUNTS = ("sessions", *STAGES)

    def start(self, sessions: DataFrame) -> StreamingQuery:
        """Count each stage of a session when it is first seen, and upsert the changed groups."""
        reached_stages = [
            when(col(flag) == 1, stage) for stage, flag in enumerate(STAGES.values(), 1)
        ]
        stage_col = explode(array_compact(array(lit(0), *reached_stages))).alias(
            "stage"
        )
        session_stages = sessions.dropna(subset=["session_date"]).select(
            *self.KEYS, "session_id", stage_col
        )
        counts = [
            count_if(col("stage") == i).alias(name)
            for i, name in enumerate(self.COUNTS)
        ]
        funnel = (
            deduplicate_stream(session_stages)
            .groupBy(*self.KEYS)
            .agg(*counts)
            .withColumn("overall_cvr_pct", stage_rate("orders", "sessions"))
        )
        return self._start_batches(funnel, self._funnel.write, "update")

    def read(self) -> DataFrame:
        """Return the current funnel metrics by day and channel."""
        return self._funnel.read()

    @property
    def _funnel(self) -> UpsertTable:
        count_fields = ", ".join(f"{name} bigint" for name in self.COUNTS)
        schema = f"session_date date, {CHANNEL} string, {count_fields}, overall_cvr_pct double"
        return UpsertTable(self.spark, self.path("daily_funnel"), schema, self.KEYS)


class CustomerPurchases(StreamJob):
    """Maintains each retail customer's last purchase, invoice count and spend."""

    def start(self, invoice_lines: DataFrame) -> StreamingQuery:
        """Upsert the customers in each batch. An invoice spanning batches is counted once."""
        sales = rfm.filter_valid_sales(invoice_lines)
        invoices = deduplicate_stream(sales.select("customer_id", "invoice"))
        purchases = (
            union_by_name(
                [sales.select("customer_id", "invoice_date", "revenue"), invoices]
            )
            .groupBy("customer_id")
            .agg(
                F.max("invoice_date").alias("last_purchase"),
                count("invoice").alias("frequency"),
                F.sum("revenue").alias("monetary"),
            )
        )
        return self._start_batches(purchases, self._customers.write, "update")

    def read(self) -> DataFrame:
        """Return RFM metrics per customer. Recency is computed on read, as new sales change it."""
        customers = rfm.with_recency(self._customers.read())
        return customers.select("customer_id", "last_purchase", *rfm.MEASURES)

    @property
    def _customers(self) -> UpsertTable:
        schema = "customer_id bigint, last_purchase timestamp, frequency bigint, monetary double"
        return UpsertTable(
            self.spark, self.path("customer_purchases"), schema, ["customer_id"]
        )


class CohortCounts(StreamJob):
    """Maintains cohort counts, reassigning a person's cohort when an earlier order arrives late."""

    def start(self, orders: DataFrame, customers: DataFrame) -> StreamingQuery:
        """Process a stream of orders; ``customers`` is a static table."""
        return self._start_batches(
            orders, lambda batch, batch_id: self._merge(batch, customers, batch_id)
        )

    def read(self) -> DataFrame:
        """Return the nonzero customer counts by cohort and month offset."""
        return cohorts.cohort_counts(self._cells.read())

    def _merge(self, orders: DataFrame, customers: DataFrame, batch_id: int) -> None:
        """Retract each changed person's previous cohort memberships and add their current ones."""
        incoming = materialize(cohorts.months_by_person(orders, customers))
        existing = self._persons.lookup(incoming, batch_id).select(
            PERSON_ID, col("months").alias("old")
        )
        merged_months = coalesce(array_union("old", "months"), "months")
        changed = self._persons.write(
            existing.join(incoming, PERSON_ID, "right")
            .withColumn("months", merged_months)
            .filter(~array_size("months").eqNullSafe(array_size("old"))),
            batch_id,
        )
        deltas = union_by_name(
            changed.select(col(name).alias("months"), lit(sign).alias("customers"))
            for name, sign in (("old", -1), ("months", 1))
        )
        counts = (
            union_by_name(
                [
                    self._cells.read(batch_id),
                    cohorts.cohort_memberships(deltas, "customers"),
                ]
            )
            .groupBy("cohort", OFFSET)
            .agg(F.sum("customers").alias("customers"))
        )
        self._cells.write(counts.filter(col("customers") > 0), batch_id)

    @property
    def _persons(self) -> UpsertTable:
        schema = f"{PERSON_ID} bigint, months array<date>, old array<date>"
        return UpsertTable(self.spark, self.path("person_months"), schema, [PERSON_ID])

    @property
    def _cells(self) -> OverwriteTable:
        schema = f"cohort date, {OFFSET} int, customers bigint"
        return OverwriteTable(self.spark, self.path("cohort_counts"), schema)
