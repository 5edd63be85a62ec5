"""Streaming jobs for monitoring running experiments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyfold.commerce import experiments
from tallyfold.commerce.orders import PURCHASE_TIME
from tallyfold.functions.columns import explode_rows
from tallyfold.operators.joins import join_totals
from tallyfold.operators.reshape import union_by_name
from tallyfold.sources.incremental import (
    AppendTable,
    IndexedAppendTable,
    OverwriteTable,
)
from tallyfold.streaming.job import (
    StreamJob,
    deduplicate_stream,
    append_and_load_history,
)

VARIANT_KEY_COLUMNS = ("test_name", "test_variant")
ATTRIBUTION_WINDOW_MICROS = experiments.ATTRIBUTION_DAYS * experiments.MICROS_PER_DAY


class SampleRatioMonitor(StreamJob):
    """Checks every experiment for a sample ratio mismatch as assignments arrive."""

    def start(self, assignments: DataFrame) -> StreamingQuery:
        """Overwrite the traffic split report after each batch."""
        unique_assignments = deduplicate_stream(
            experiments.filter_valid_assignments(assignments).select(
                *VARIANT_KEY_COLUMNS, "user_id"
            )
        )
        variant_counts = unique_assignments.groupBy(*VARIANT_KEY_COLUMNS).agg(
            count("*").alias("users_assigned")
        )
        return self._start_batches(variant_counts, self._publish, "complete")

    def read(self) -> DataFrame:
        """Return the latest traffic split report."""
        return self._report.read()

    def _publish(self, variant_counts: DataFrame, batch_id: int) -> None:
        self._report.write(
            experiments.with_split_check(variant_counts, "users_assigned"), batch_id
        )

    @property
    def _report(self) -> OverwriteTable:
        schema = """
            test_name string, test_variant string, users_assigned bigint,
            pct_of_total double, expected_pct double, split_check string
        """
        return OverwriteTable(self.spark, self.path("split_report"), schema)


class ConversionAttribution(StreamJob):
    """Attributes orders to assignments in the preceding 14 days, regardless of arrival order.

    Time is bucketed into periods the length of the attribution window. A window runs from ``opens``
    to the end of that period, then into the next period until ``ends``. A user's assignments to a
    variant therefore reduce to two timestamps per period, and an order joins one row per variant.
    """

    def start(self, assignments: DataFrame, orders: DataFrame) -> StreamingQuery:
        """Append each conversion once."""
        window_start = unix_micros("assigned_at")
        window_end = window_start + ATTRIBUTION_WINDOW_MICROS
        null_bound = lit(None).cast("bigint")
        window_segments = [
            {
                "period": _period_start(window_start),
                "opens": window_start,
                "ends": null_bound,
            },
            {
                "period": _period_start(window_end),
                "opens": null_bound,
                "ends": window_end,
            },
        ]
        windows = assignments.dropna().select(
            "user_id", *VARIANT_KEY_COLUMNS, explode_rows(window_segments)
        )
        purchases = experiments.select_purchases(orders).withColumn(
            "period", _period_start(col("at"))
        )
        return self._start_batches(union_by_name([windows, purchases]), self._attribute)

    def read(self) -> DataFrame:
        """Return all conversions so far."""
        return self._conversions.read()

    def _attribute(self, events: DataFrame, batch_id: int) -> None:
        join_keys = self._ledger.keys
        incoming = events.groupBy(
            *join_keys, *VARIANT_KEY_COLUMNS, "order_id", "at"
        ).agg(*_coverage_aggregates(lit(True)))
        history = append_and_load_history(self._ledger, incoming, batch_id)
        windows = (
            history.filter(col("order_id").isNull())
            .groupBy(*join_keys, *VARIANT_KEY_COLUMNS)
            .agg(
                struct(*_coverage_aggregates(lit(True))).alias("now"),
                struct(*_coverage_aggregates(~col("is_new"))).alias("before"),
            )
        )
        purchases = (
            history.filter(col("order_id").isNotNull())
            .groupBy(*join_keys, "order_id", "at")
            .agg(bool_and("is_new").alias("is_new"))
        )
        new_conversions = (
            join_totals(purchases, windows, join_keys, "inner")
            .filter(_is_covered("now") & (col("is_new") | ~_is_covered("before")))
            .withColumn(PURCHASE_TIME, timestamp_micros("at"))
        )
        self._conversions.write(new_conversions, batch_id)

    @property
    def _ledger(self) -> IndexedAppendTable:
        schema = """
            period bigint, user_id bigint, order_id bigint, at bigint,
            test_name string, test_variant string, opens bigint, ends bigint
        """
        return IndexedAppendTable(
            self.spark, self.path("ledger"), schema, ["period", "user_id"]
        )

    @property
    def _conversions(self) -> AppendTable:
        schema = f"""
            test_name string, test_variant string, order_id bigint, user_id bigint,
            {PURCHASE_TIME} timestamp
        """
        return AppendTable(self.spark, self.path("conversions"), schema)


def _period_start(micros: Column) -> Column:
    """Round a timestamp in epoch microseconds down to the start of its period."""
    return micros - pmod(micros, lit(ATTRIBUTION_WINDOW_MICROS))


def _coverage_aggregates(condition: Column) -> list[Column]:
    """Return aggregates for the earliest window start and latest end where ``condition`` holds."""
    return [
        F.min(when(condition, col("opens"))).alias("opens"),
        F.max(when(condition, col("ends"))).alias("ends"),
    ]


def _is_covered(bounds_col: str) -> Column:
    in_window = (col("at") >= col(bounds_col)["opens"]) | (
        col("at") <= col(bounds_col)["ends"]
    )
    return coalesce(in_window, lit(False))
