"""Track fraud cases from a stream of opened and resolved events."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    hour,
    isnotnull,
    lead,
    least,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyfold.fraud.alerts import SLA_TARGET_HOURS
from tallyfold.functions.columns import explode_rows, lookup
from tallyfold.functions.dates import timestamp_literal
from tallyfold.functions.numbers import ratio, sum_columns
from tallyfold.operators.reshape import union_by_name
from tallyfold.session import materialize
from tallyfold.sources.incremental import UpsertTable, OverwriteTable
from tallyfold.streaming.job import StreamJob

OPENED, RESOLVED = "opened", "resolved"
CASE_ATTRIBUTES = ("opened_at", "priority_tier", "resolved_at")
COUNTER_COLUMNS = ("open_cases", "overdue_cases", "opening_hours")


class CaseBacklog(StreamJob):
    """Maintains daily counts of open and overdue cases per priority tier.

    A case changes the counters on three days: when it opens, becomes overdue and is resolved. Only
    those deltas are stored, so a late event corrects any number of past days at constant cost.
    """

    def start(self, events: DataFrame, as_of: datetime | None) -> StreamingQuery:
        """Report complete days up to ``as_of``, or up to each batch's processing time if None.

        Events may be out of order or duplicated. If events of one type conflict, the earliest wins.
        """
        valid_events = events.filter(col("alert_id").isNotNull())
        return self._start_batches(valid_events, partial(self._merge, as_of=as_of))

    def read(self) -> DataFrame:
        """Return the backlog for every day and tier with an open case."""
        return self._backlog.read()

    def read_cases(self) -> DataFrame:
        """Return the current state of each case."""
        return self._cases.read().drop("before")

    def _merge(self, events: DataFrame, batch_id: int, as_of: datetime | None) -> None:
        """Retract each affected case's previous counter deltas and apply its current ones."""
        is_opened, is_resolved = (
            col("event_type") == event_type for event_type in (OPENED, RESOLVED)
        )
        incoming = events.select(
            "alert_id",
            when(is_opened, col("event_time")).alias("opened_at"),
            "priority_tier",
            when(is_resolved, col("event_time")).alias("resolved_at"),
        )
        incoming = materialize(
            incoming.groupBy("alert_id").agg(*_earliest_case_aggregates())
        )
        existing = self._cases.lookup(incoming, batch_id).withColumn(
            "before", struct(*CASE_ATTRIBUTES)
        )
        grouped_cases = union_by_name([incoming, existing]).groupBy("alert_id")
        cases = self._cases.write(
            grouped_cases.agg(
                *_earliest_case_aggregates(), F.max("before").alias("before")
            ),
            batch_id,
        )
        batch_deltas = [_changes(cases.select("before.*"), -1), _changes(cases, 1)]
        grouped_deltas = union_by_name(
            [self._changes.read(batch_id), *batch_deltas]
        ).groupBy("priority_tier", "day")
        deltas = self._changes.write(
            grouped_deltas.agg(*sum_columns(*COUNTER_COLUMNS)), batch_id
        )
        self._backlog.write(
            _compute_daily_backlog(deltas, as_of or datetime.now(UTC)), batch_id
        )

    @property
    def _cases(self) -> UpsertTable:
        case_fields = "opened_at timestamp, priority_tier string, resolved_at timestamp"
        schema = f"alert_id bigint, {case_fields}, before struct<{case_fields}>"
        return UpsertTable(self.spark, self.path("cases"), schema, ["alert_id"])

    @property
    def _changes(self) -> OverwriteTable:
        counter_fields = ", ".join(f"{name} bigint" for name in COUNTER_COLUMNS)
        schema = f"priority_tier string, day int, {counter_fields}"
        return OverwriteTable(self.spark, self.path("daily_changes"), schema)

    @property
    def _backlog(self) -> OverwriteTable:
        schema = """
            report_date date, priority_tier string,
            open_cases bigint, overdue_cases bigint, avg_age_hours double
        """
        return OverwriteTable(self.spark, self.path("backlog"), schema)


def _earliest_case_aggregates() -> list[Column]:
    first_open = F.min(
        when(isnotnull("opened_at"), struct("opened_at", "priority_tier"))
    )
    return [
        first_open["opened_at"].alias("opened_at"),
        first_open["priority_tier"].alias("priority_tier"),
        F.min("resolved_at").alias("resolved_at"),
    ]


def _to_epoch_day(timestamp: Column | str) -> Column:
    return unix_date(to_date(timestamp))


def _changes(cases: DataFrame, sign: int) -> DataFrame:
    """Return each case's counter deltas by effective ``day``, multiplied by ``sign``."""
    opened_day = _to_epoch_day("opened_at")
    resolved_day = _to_epoch_day("resolved_at")
    opened_hour = opened_day * 24 + hour("opened_at")
    sla_hours = lookup("priority_tier", SLA_TARGET_HOURS)
    overdue_day = least(floor((opened_hour + sla_hours) / 24).cast("int"), resolved_day)
    deltas = [
        (opened_day, sign, 0, sign * opened_hour),
        (overdue_day, 0, sign, 0),
        (resolved_day, -sign, -sign, -sign * opened_hour),
    ]
    eligible_cases = cases.filter(
        sla_hours.isNotNull()
        & opened_day.isNotNull()
        & (resolved_day.isNull() | (resolved_day > opened_day))
    )
    delta_rows = explode_rows(
        dict(zip(("day", *COUNTER_COLUMNS), delta, strict=True)) for delta in deltas
    )
    return eligible_cases.select("priority_tier", delta_rows).dropna(subset=["day"])


def _compute_daily_backlog(deltas: DataFrame, as_of: datetime) -> DataFrame:
    """Compute running totals of the deltas and forward-fill the days between changes."""
    tier_window = Window.partitionBy("priority_tier").orderBy("day")
    as_of_day = _to_epoch_day(timestamp_literal(as_of))
    running_totals = deltas.filter(col("day") < as_of_day).select(
        "priority_tier",
        sequence("day", coalesce(lead("day").over(tier_window), as_of_day) - 1).alias(
            "days"
        ),
        *[F.sum(name).over(tier_window).alias(name) for name in COUNTER_COLUMNS],
    )
    daily_totals = running_totals.filter(col("open_cases") > 0).withColumn(
        "day", explode("days")
    )
    total_age_hours = col("open_cases") * 24 * (col("day") + 1) - col("opening_hours")
    return daily_totals.select(
        date_from_unix_date("day").alias("report_date"),
        "priority_tier",
        "open_cases",
        "overdue_cases",
        ratio(total_age_hours, "open_cases").alias("avg_age_hours"),
    )
