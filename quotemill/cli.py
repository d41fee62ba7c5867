"""Ingest, maintain and analyse an exchange's ticker snapshots. Failed jobs exit with status 1."""

from __future__ import annotations

import inspect
import logging
import pkgutil
import re
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quotemill.errors import IngestError, JobError
from quotemill.jobs import (
    csv_export,
    documents,
    dump_ingest,
    history,
    publish,
    snapshot_ingest,
    validation,
)
from quotemill.jobs.current_tickers import CurrentTickers
from quotemill.jobs.fetch import fetch_run
from quotemill.jobs.hourly_chain import HourlyChain
from quotemill.jobs.price_versions import PriceVersions
from quotemill.jobs.processing import ProcessedTable
from quotemill.jobs.restatement import HourlyBars
from quotemill.jobs.star_schema import StarSchema
from quotemill.schema import TABLE_SCHEMAS
from quotemill.sources.exchange import INITIAL_BACKOFF_S
from quotemill.sources.inbox import restore_inbox
from quotemill.sources.landing import LandingArea
from quotemill.sources.tables import read_pairs, read_table, read_tickers, table_path
from quotemill.storage.documents import DocumentStore
from quotemill.storage.reports import ReportStore
from quotemill.streaming import alerts, arrivals, dashboards, readings, windows
from quotemill.streaming.runtime import read_parquet_stream

log = logging.getLogger(__name__)

# Streaming job name -> (job class, source table).
_STREAMS = {
    "kpis": (dashboards.IncrementalKpis, "tickers"),
    "volume-leaders": (dashboards.VolumeLeaders, "tickers"),
    "unique-readings": (readings.UniqueReadings, "tickers"),
    "late-routing": (readings.LateRouting, "tickers"),
    "candles": (windows.LiveCandles, "tickers"),
    "market-mood": (windows.MarketMood, "tickers"),
    "sessions": (windows.FeedSessions, "tickers"),
    "price-alerts": (alerts.PriceAlerts, "tickers"),
    "retry-recovery": (arrivals.RetryRecovery, "api_responses"),
}


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch tickers from the exchange with retries and log the run."""
    fetch_run(spark, args.url, args.data, args.created_at, args.first_pause)


def ingest_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Write each logged run's tickers to the landing area as one CSV batch."""
    result = snapshot_ingest.ingest_snapshots(
        *_read_log_tables(spark, args), args.landing, args.rejects
    )
    if not result.folders:
        raise IngestError(f"no run has fetched any ticker; see {args.rejects}")


def ingest_dumps(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid dumps from an inbox and archive them."""
    result = dump_ingest.ingest_dumps(
        spark, args.inbox, args.landing, args.archive, args.rejects
    )
    if not result.rows_per_batch:
        raise IngestError(
            f"no dump has landed, and {result.n_refused} were refused; see {args.rejects}"
        )


def publish_latest(spark: SparkSession, args: Namespace) -> None:
    """Publish the KPI record and volume rankings for the latest landed batch."""
    reports = ReportStore(spark, args.reports)
    store = _create_document_store(spark, args)
    batch_id = publish.publish_latest(
        LandingArea(spark, args.landing), reports, args.created_at
    )
    if store:
        documents.send_batches(reports, [batch_id], store)


def hourly_chain(spark: SparkSession, args: Namespace) -> None:
    """Fetch tickers if URLs are given, then ingest and publish all pending runs."""
    if args.url:
        fetch(spark, args)
    chain = HourlyChain(
        spark,
        args.landing,
        args.reports,
        args.state,
        _create_document_store(spark, args),
    )
    failed_runs = chain.run(*_read_log_tables(spark, args))
    if failed_runs:
        raise IngestError(
            f"runs {[run.run_id for run in failed_runs]} have fetched no ticker"
        )


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore recorded dumps and landed lines as files so jobs can be rerun on them."""
    restore_inbox(read_table(spark, args.data, "json_dumps"), args.inbox)
    LandingArea(spark, args.landing).restore(
        read_table(spark, args.data, "landed_lines")
    )


def process(spark: SparkSession, args: Namespace) -> None:
    """Parse landed CSV lines into a typed table and quarantine invalid lines."""
    ProcessedTable(spark, args.output).load(LandingArea(spark, args.landing).lines())


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Load new or changed batches from the landing area into the `tickers` table."""
    history_table = history.history_by_batch(spark, table_path(args.data, "tickers"))
    history.load_landed(
        history_table, LandingArea(spark, args.landing), args.since, args.replace
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the history into daily partitions, downsampling older days."""
    history_table = history.history_by_batch(spark, table_path(args.data, "tickers"))
    history.compact(history_table, history.history_by_day(spark, args.output))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill KPI records and volume rankings for historical batches."""
    reports = ReportStore(spark, args.reports)
    publish.backfill_kpis(_read_tickers_since(spark, args), reports)
    publish.backfill_lists(_read_tickers_since(spark, args), reports)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh current tickers, price versions, hourly bars and the star schema."""
    tickers = _read_tickers_since(spark, args)
    star_schema = StarSchema(spark, f"{args.output}/star")
    CurrentTickers(spark, f"{args.output}/current_tickers").merge(tickers)
    PriceVersions(spark, f"{args.output}/price_versions").load(tickers)
    HourlyBars(spark, f"{args.output}/hourly_bars").load(tickers)
    star_schema.load(tickers, read_pairs(spark, args.data))
    star_schema.verify()


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split the history into valid and quarantined rows."""
    validation.validate(_read_tickers_since(spark, args), args.output)


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export each batch of the history as a single CSV file."""
    csv_export.export_batches(_read_tickers_since(spark, args), args.output)


def export_days(spark: SparkSession, args: Namespace) -> None:
    """Export one JSON document per pair and day."""
    documents.publish_day_documents(
        read_tickers(spark, args.data), read_pairs(spark, args.data), args.output
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that reads from a stored table."""
    job_class, table_name = _STREAMS[args.job]
    options = (
        {"pairs": read_pairs(spark, args.data)}
        if job_class is windows.MarketMood
        else {}
    )
    stream_df = read_parquet_stream(
        spark, table_path(args.data, table_name), TABLE_SCHEMAS[table_name]
    )
    job_class(spark, args.output, **options).start(
        stream_df, args.every
    ).awaitTermination()


def stream_dumps(spark: SparkSession, args: Namespace) -> None:
    """Poll an inbox, ingesting and archiving dumps as they arrive."""
    job = arrivals.DumpInbox(spark, args.state, args.landing)
    poll_interval_s = args.every and _interval_to_seconds(spark, args.every)
    job.take_from(args.inbox, args.archive)
    while args.every:
        time.sleep(poll_interval_s)
        job.take_from(args.inbox, args.archive)


def report(spark: SparkSession, args: Namespace) -> None:
    """Write a report or a model's result to a new folder."""
    args.name(spark, args.data).write.save(args.output, args.format)


def _read_log_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, args.data, "api_responses"), read_table(
        spark, args.data, "job_runs"
    )


def _read_tickers_since(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_tickers(spark, args.data).filter(col("batch_id") >= args.since)


def _create_document_store(
    spark: SparkSession, args: Namespace
) -> DocumentStore | None:
    return (
        DocumentStore(spark, args.store, dict(args.store_option))
        if args.store
        else None
    )


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    return (
        spark.range(1).select(expr(f"INTERVAL '{interval}'")).first()[0].total_seconds()
    )


def _report_named(name: str) -> Callable[[SparkSession, str], DataFrame]:
    with suppress(AttributeError, TypeError, ValueError):
        report_fn = pkgutil.resolve_name(f"quotemill.{name}")
        if list(inspect.signature(report_fn).parameters) == ["spark", "data_dir"]:
            return report_fn
    raise ArgumentTypeError(f"there is no report {name}")


def _day(text: str) -> str:
    if not re.fullmatch("[0-9]{8}|", text):
        raise ArgumentTypeError(f"{text} is not of the form yyyyMMdd")
    return text


def _setting(text: str) -> list[str]:
    if "=" not in text:
        raise ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return text.split("=", 1)


_PATH_ARG = {"required": True, "metavar": "PATH"}
_KEY_VALUE_ARG = {
    "action": "append",
    "default": [],
    "type": _setting,
    "metavar": "KEY=VALUE",
}
_ARGUMENTS = {
    "--data": {**_PATH_ARG, "help": "folder of the stored tables"},
    "--landing": {**_PATH_ARG, "help": "landing area, with one CSV folder per batch"},
    "--inbox": {**_PATH_ARG, "help": "folder of saved JSON dumps"},
    "--archive": {**_PATH_ARG, "help": "where dumps go once they have landed"},
    "--rejects": {**_PATH_ARG, "help": "table of refused input, with reasons"},
    "--reports": {**_PATH_ARG, "help": "the published KPI records and volume lists"},
    "--state": {**_PATH_ARG, "help": "where the job notes its progress"},
    "--output": {**_PATH_ARG, "help": "where the result is written"},
    "--url": {
        "action": "append",
        "default": [],
        "help": "a request for tickers; may be repeated",
    },
    "--first-pause": {
        "type": float,
        "default": INITIAL_BACKOFF_S,
        "help": "seconds before the first retry",
    },
    "--created-at": {"help": "a label that is stored with the KPI record"},
    "--store": {
        "metavar": "SOURCE",
        "help": "also send documents through this Spark data source",
    },
    "--store-option": {
        **_KEY_VALUE_ARG,
        "help": "an option of that source; one must hold {collection}",
    },
    "--since": {
        "type": _day,
        "default": "",
        "metavar": "yyyyMMdd",
        "help": "leave out the batches of earlier days",
    },
    "--replace": {
        "action": "store_true",
        "help": "also load the batches that are there already",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as every '1 minute'",
    },
    "--format": {"default": "parquet", "help": "a Spark data source"},
    "job": {"choices": _STREAMS},
    "name": {"type": _report_named, "help": "such as plans.series.price_candles"},
}
_COMMANDS = {
    fetch: "--data --url --first-pause --created-at",
    ingest_snapshots: "--data --landing --rejects",
    ingest_dumps: "--inbox --landing --archive --rejects",
    publish_latest: "--landing --reports --created-at --store --store-option",
    hourly_chain: "--data --landing --reports --state --url --first-pause --created-at --store --store-option",
    restore: "--data --inbox --landing",
    process: "--landing --output",
    load_history: "--landing --data --since --replace",
    compact: "--data --output",
    backfill: "--data --reports --since",
    refresh: "--data --output --since",
    validate: "--data --output --since",
    export_csv: "--data --output --since",
    export_days: "--data --output",
    stream: "job --data --output --every",
    stream_dumps: "--inbox --landing --archive --state --every",
    report: "name --data --output --format",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quotemill", description=__doc__)
    parser.add_argument("--conf", **_KEY_VALUE_ARG, help="a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark_conf = {"spark.app.name": "quotemill", "spark.ui.enabled": "false"} | dict(
        args.conf
    )
    try:
        args.command(SparkSession.builder.config(map=spark_conf).getOrCreate(), args)
    except (JobError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
