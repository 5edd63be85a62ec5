"""Command-line interface with one subcommand per batch or streaming job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfold.cards import queries as cards
from tallyfold.churn import queries as churn
from tallyfold.commerce.experiments import DEFAULT_TEST
from tallyfold.fraud import queries as fraud
from tallyfold.plans import (
    churn_exploration,
    churn_prediction,
    commerce_reports,
    customer_segmentation,
    dashboard_export,
    fraud_detection,
    fraud_monitoring,
    ingest,
    segment_migration,
    shop_intake,
)
from tallyfold.session import build_session, temporary_settings
from tallyfold.sources.schemas import SCHEMAS
from tallyfold.sources.tables import (
    ID_TYPE_SETTING,
    OTHER_TABLES,
    load_table,
    stream_table,
)
from tallyfold.streaming.cases import CaseBacklog
from tallyfold.streaming.customers import CohortCounts, CustomerPurchases, DailyFunnel
from tallyfold.streaming.experiments import ConversionAttribution, SampleRatioMonitor
from tallyfold.streaming.fraud import (
    CardScoring,
    ChargebackRates,
    DailyKpis,
    SlaBreaches,
    ThresholdDrift,
)
from tallyfold.streaming.job import StreamJob


@dataclass(frozen=True)
class BatchCommand:
    """A batch job and the names of the options it accepts."""

    job: Callable[..., DataFrame]
    job_options: Sequence[str] = ()

    @property
    def options(self) -> Sequence[str]:
        """The names of all options the command accepts."""
        return (*self.job_options, "table", "text_ids")

    def run(self, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        """Run the job to completion."""
        job_kwargs = {name: getattr(args, name) for name in self.job_options}
        job_kwargs |= {
            name: datetime.now(UTC)
            for name in TIME_OPTIONS & job_kwargs.keys()
            if not job_kwargs[name]
        }
        source = args.source
        if args.table or not source:
            source = dict(args.table) | ({OTHER_TABLES: source} if source else {})
        with temporary_settings(
            spark, {ID_TYPE_SETTING: "string"} if args.text_ids else {}
        ):
            return self.job(spark, source, args.out, **job_kwargs)


@dataclass(frozen=True)
class StreamCommand:
    """A streaming job with its streaming sources, static tables and start options."""

    job: type[StreamJob]
    streamed: Sequence[str]
    fixed: Sequence[str] = ()
    start_options: Sequence[str] = ()

    @property
    def options(self) -> Sequence[str]:
        """The names of all options the command accepts."""
        return (*self.start_options, "interval", "files_per_batch")

    def run(self, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        """Run the streaming query until it finishes or is stopped."""
        job = self.job(spark, args.out, args.interval)
        inputs = [
            *[
                stream_table(spark, args.source, table, args.files_per_batch)
                for table in self.streamed
            ],
            *[load_table(spark, args.source, table) for table in self.fixed],
            *[getattr(args, name) for name in self.start_options],
        ]
        job.start(*inputs).awaitTermination()
        return job.read()


TRAINING_LIMIT_OPTIONS = ["max_training_rows"]
TIME_OPTIONS = {"as_of", "history_until", "cut_off"}

COMMANDS = {
    "fraud-detection": BatchCommand(fraud_detection.run, TRAINING_LIMIT_OPTIONS),
    "validate-threshold": BatchCommand(
        cards.threshold_validation, TRAINING_LIMIT_OPTIONS
    ),
    "fraud-monitoring": BatchCommand(fraud_monitoring.run, ["as_of"]),
    "refresh-daily-kpis": BatchCommand(fraud.refresh_daily_kpis, ["history_until"]),
    "train-scoring-forest": BatchCommand(
        cards.train_scoring_forest, TRAINING_LIMIT_OPTIONS
    ),
    "commerce-reports": BatchCommand(commerce_reports.run, ["as_of", "test_name"]),
    "dashboard-export": BatchCommand(dashboard_export.run),
    "customer-segmentation": BatchCommand(customer_segmentation.run),
    "segment-migration": BatchCommand(segment_migration.run, ["cut_off"]),
    "churn-exploration": BatchCommand(churn_exploration.run),
    "churn-prediction": BatchCommand(churn_prediction.run, TRAINING_LIMIT_OPTIONS),
    "validate-churn-threshold": BatchCommand(
        churn.threshold_validation, TRAINING_LIMIT_OPTIONS
    ),
    "retention-targets": BatchCommand(
        churn.retention_targets, ["model_dir", *TRAINING_LIMIT_OPTIONS]
    ),
    "load-shop": BatchCommand(ingest.load_shop),
    "shop-intake": BatchCommand(shop_intake.run),
    "ingest-cards": BatchCommand(ingest.ingest_card_payments),
    "stream-daily-kpis": StreamCommand(DailyKpis, ["account_transactions"]),
    "stream-drift": StreamCommand(ThresholdDrift, ["account_transactions"]),
    "stream-sla-breaches": StreamCommand(
        SlaBreaches, ["fraud_alerts"], start_options=["as_of"]
    ),
    "stream-case-backlog": StreamCommand(
        CaseBacklog, ["case_events"], start_options=["as_of"]
    ),
    "stream-chargebacks": StreamCommand(
        ChargebackRates, ["account_transactions", "chargebacks"]
    ),
    "stream-card-scoring": StreamCommand(
        CardScoring, ["card_payments"], start_options=["forest"]
    ),
    "stream-funnel": StreamCommand(DailyFunnel, ["user_sessions"]),
    "stream-split-monitor": StreamCommand(SampleRatioMonitor, ["ab_test_assignments"]),
    "stream-conversions": StreamCommand(
        ConversionAttribution, ["ab_test_assignments", "shop_orders"]
    ),
    "stream-purchases": StreamCommand(CustomerPurchases, ["retail_lines"]),
    "stream-cohorts": StreamCommand(
        CohortCounts, ["shop_orders"], fixed=["shop_customers"]
    ),
}


def parse_time(text: str) -> datetime | None:
    """Parse an ISO 8601 timestamp. Return None for ``now``, which is resolved when needed."""
    return None if text == "now" else datetime.fromisoformat(text)


def parse_table(text: str) -> tuple[str, str]:
    """Parse ``NAME=PATH`` into a table name and path."""
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of {', '.join(SCHEMAS)}"
        )
    return name, path


OPTIONS = {
    "as_of": {
        "type": parse_time,
        "default": "now",
        "help": "the reports' time, ISO 8601 in UTC",
    },
    "history_until": {
        "type": parse_time,
        "default": "now",
        "help": "where a first build stops",
    },
    "cut_off": {
        "type": parse_time,
        "required": True,
        "help": "the earlier segmentation's time",
    },
    "max_training_rows": {
        "type": int,
        "help": "the most rows to fit on; all are still scored",
    },
    "table": {
        "type": parse_table,
        "action": "append",
        "default": [],
        "metavar": "NAME=PATH",
        "help": "read one table from a path of its own; may be repeated",
    },
    "test_name": {"default": DEFAULT_TEST, "help": "the experiment to read out"},
    "text_ids": {
        "action": "store_true",
        "help": "read ids as text instead of as numbers",
    },
    "model_dir": {
        "help": "output folder of churn-prediction; without it a model is trained"
    },
    "forest": {
        "required": True,
        "help": "the scoring_forest folder of train-scoring-forest",
    },
    "interval": {"help": "keep running with a batch per interval, such as '5 minutes'"},
    "files_per_batch": {"type": int, "help": "the most new files to take in one batch"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallyfold", description="Business analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        summary = command.job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--source",
            required="table" not in command.options,
            help="input folder, file or catalog:<database>",
        )
        subparser.add_argument("--out", required=True, help="output folder")
        for option in command.options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)
    spark = build_session(f"tallyfold-{args.command}")
    COMMANDS[args.command].run(spark, args).show(truncate=False)
