"""Streaming jobs for fraud monitoring and scoring."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyfold.cards.models import score_payments
from tallyfold.fraud import daily, drift
from tallyfold.fraud.accounts import chargeback_totals
from tallyfold.fraud.alerts import sla_breaches
from tallyfold.functions.numbers import percent, ratio, sum_columns, total
from tallyfold.operators import classifiers
from tallyfold.operators.joins import join_totals
from tallyfold.operators.reshape import union_by_name
from tallyfold.session import materialize
from tallyfold.sources.incremental import UpsertTable, IndexedAppendTable
from tallyfold.streaming.job import (
    StreamJob,
    deduplicate_stream,
    append_and_load_history,
)


class DailyKpis(StreamJob):
    """Maintains the daily fraud KPIs. The state is one row of counters per day."""

    def start(self, transactions: DataFrame) -> StreamingQuery:
        """Upsert KPIs for the days affected by each batch."""
        kpis = daily.with_rates(daily.daily_counters(transactions))
        return self._start_batches(kpis, self._days.write, "update")

    def read(self) -> DataFrame:
        """Return the current KPIs for each day."""
        return self._days.read().select(*daily.KPI_COLUMNS)

    @property
    def _days(self) -> UpsertTable:
        return UpsertTable(
            self.spark, self.path("daily_kpis"), daily.STORED_SCHEMA, ["report_date"]
        )


class ThresholdDrift(StreamJob):
    """Tracks each account's latest weekly fraud rate against its four preceding active weeks.

    Only counts for the latest five active weeks are retained per account. An evicted week can never
    re-enter that window, so late-arriving rows for it have no effect.
    """

    def start(self, transactions: DataFrame) -> StreamingQuery:
        """Upsert the drift status of the accounts affected by each batch."""
        return self._start_batches(
            transactions.filter(col("account_id").isNotNull()), self._merge
        )

    def read(self) -> DataFrame:
        """Return each account's drift status for its latest week."""
        return self._accounts.read().drop("weeks")

    def _merge(self, transactions: DataFrame, batch_id: int) -> None:
        incoming = materialize(drift.weekly_counts(transactions))
        account_ids = incoming.select("account_id").distinct()
        existing = self._accounts.lookup(account_ids, batch_id).select(
            "account_id", inline("weeks")
        )
        week_struct = struct("week_start", "total_txns", "fraud_txns")
        weeks_desc = sort_array(collect_list(week_struct), asc=False)
        accounts = (
            union_by_name([existing, incoming])
            .repartition("account_id")
            .groupBy("account_id", "week_start")
            .agg(*sum_columns("total_txns", "fraud_txns"))
            .groupBy("account_id")
            .agg(F.slice(weeks_desc, 1, drift.BASELINE_WEEKS + 1).alias("weeks"))
        )
        rates = transform(
            "weeks", lambda week: percent(week["fraud_txns"], week["total_txns"])
        )
        prior_rates = F.slice(rates, 2, drift.BASELINE_WEEKS)
        baseline = ratio(
            aggregate(prior_rates, lit(0.0), lambda acc, x: acc + x), size(prior_rates)
        )
        status_columns = {
            "week_start": col("weeks")[0]["week_start"],
            "total_txns": col("weeks")[0]["total_txns"],
            "current_fraud_rate": rates[0],
            "rolling_avg_fraud_rate": baseline,
            "drift_status": drift.drift_status(rates[0], baseline),
        }
        self._accounts.write(accounts.withColumns(status_columns), batch_id)

    @property
    def _accounts(self) -> UpsertTable:
        schema = """
            account_id bigint, week_start date, total_txns bigint, current_fraud_rate double,
            rolling_avg_fraud_rate double, drift_status string,
            weeks array<struct<week_start: date, total_txns: bigint, fraud_txns: bigint>>
        """
        return UpsertTable(
            self.spark, self.path("account_drift"), schema, ["account_id"]
        )


class SlaBreaches(StreamJob):
    """Emits the cases that breached their SLA. The job is stateless."""

    def start(self, alerts: DataFrame, as_of: datetime | None) -> StreamingQuery:
        """Append each breach once, measuring open cases up to ``as_of`` (the current time if None).

        An alert is evaluated only on arrival, so a long-running job needs a fixed ``as_of``.
        ``CaseBacklog`` tracks open cases as they age.
        """
        if as_of is None and self.interval:
            raise ValueError(
                "with an interval, breaches need a fixed as-of time instead of 'now'"
            )
        return self._start_appending(
            sla_breaches(alerts, as_of or datetime.now(UTC)), "breaches"
        )

    def read(self) -> DataFrame:
        """Return all breaches so far."""
        schema = """
            alert_id bigint, case_id bigint, priority_tier string, opened_at timestamp,
            sla_target_hours int, case_hours bigint, still_open boolean
        """
        return self.spark.read.schema(schema).parquet(self.path("breaches"))


class ChargebackRates(StreamJob):
    """Joins chargebacks to transactions in any arrival order and maintains per-account rates.

    The ledger holds two row types: transactions, which have an account ID, and per-batch
    chargeback totals for a transaction ID, which have a null account ID.
    """

    DISPUTE_FIGURES = ("chargebacks", "charged", "recovered")

    def start(self, transactions: DataFrame, chargebacks: DataFrame) -> StreamingQuery:
        """Add each batch's new transactions and newly matched chargebacks to the account totals."""
        events = union_by_name(
            [
                transactions.select("transaction_id", "account_id").dropna(),
                chargebacks.dropna(subset=["transaction_id"]).drop("filed_at"),
            ]
        )
        return self._start_batches(events, self._merge)

    def read(self) -> DataFrame:
        """Return chargeback rates for accounts with at least one chargeback."""
        disputed_accounts = self._accounts.read().filter(col("chargebacks") > 0)
        return disputed_accounts.select(
            "account_id",
            col("transactions").alias("total_transactions"),
            col("chargebacks").alias("total_chargebacks"),
            "chargeback_rate_pct",
            col("charged").cast("double").alias("total_chargeback_amount"),
            col("recovered").cast("double").alias("recovered_amount"),
        )

    def _merge(self, events: DataFrame, batch_id: int) -> None:
        incoming = events.groupBy("transaction_id", "account_id").agg(
            *chargeback_totals()
        )
        history = append_and_load_history(self._ledger, incoming, batch_id)
        deltas = materialize(self._gains(history))
        accounts = (
            union_by_name([deltas, self._accounts.lookup(deltas, batch_id)])
            .groupBy("account_id")
            .agg(*sum_columns("transactions", *self.DISPUTE_FIGURES))
            .withColumn("chargeback_rate_pct", percent("chargebacks", "transactions"))
        )
        self._accounts.write(accounts, batch_id)

    def _gains(self, history: DataFrame) -> DataFrame:
        """Compute the per-account deltas for a batch.

        A new transaction contributes all matching chargebacks; an existing one, only the new ones.
        """
        is_transaction = col("account_id").isNotNull()
        transactions = (
            history.filter(is_transaction)
            .groupBy("transaction_id", "account_id")
            .agg(bool_and("is_new").alias("is_new"))
        )
        new_totals = [
            total(when(col("is_new"), col(name))).alias(name)
            for name in self.DISPUTE_FIGURES
        ]
        chargebacks = (
            history.filter(~is_transaction)
            .groupBy("transaction_id")
            .agg(
                struct(*sum_columns(*self.DISPUTE_FIGURES)).alias("all"),
                struct(*new_totals).alias("new"),
            )
        )
        delta = when(col("is_new"), col("all")).otherwise(col("new"))
        return (
            join_totals(transactions, chargebacks, "transaction_id")
            .groupBy("account_id")
            .agg(
                count_if("is_new").alias("transactions"),
                *[total(delta[name]).alias(name) for name in self.DISPUTE_FIGURES],
            )
        )

    @property
    def _ledger(self) -> IndexedAppendTable:
        schema = """
            transaction_id bigint, account_id bigint,
            chargebacks bigint, charged decimal(28,2), recovered decimal(28,2)
        """
        return IndexedAppendTable(
            self.spark, self.path("ledger"), schema, ["transaction_id"]
        )

    @property
    def _accounts(self) -> UpsertTable:
        schema = """
            account_id bigint, transactions bigint, chargeback_rate_pct double,
            chargebacks bigint, charged decimal(28,2), recovered decimal(28,2)
        """
        return UpsertTable(
            self.spark, self.path("account_rates"), schema, ["account_id"]
        )


class CardScoring(StreamJob):
    """Deduplicates incoming card payments and scores them with a saved random forest model."""

    def start(self, payments: DataFrame, model_path: str) -> StreamingQuery:
        """Load the model and append every new payment with its fraud probability."""
        model = classifiers.load(
            self.spark, model_path, RandomForestClassificationModel
        )
        return self._start_appending(
            score_payments(deduplicate_stream(payments), model), "scored"
        )

    def read(self) -> DataFrame:
        """Return all payments scored so far."""
        schema = """
            payment_id bigint, time_s bigint, amount double, class_label int,
            fraud_probability double, flagged boolean
        """
        return self.spark.read.schema(schema).parquet(self.path("scored"))
