"""Liquidity and contagion monitoring for exchange trades. Paths may be on any storage that Spark can read."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapewatch import schemas
from tapewatch.functions.epoch import UNITS
from tapewatch.jobs import (
    archive,
    backfill,
    batch_views,
    end_to_end,
    live_upkeep,
    serving,
    view_merge,
)
from tapewatch.operators.panels import QUOTE_CURRENCY
from tapewatch.plans.catalog import QUERIES
from tapewatch.plans.live import LIVE_JOBS
from tapewatch.session import build_session
from tapewatch.sources.streams import FILES_PER_BATCH, read_stream
from tapewatch.sources.tables import read_file
from tapewatch.streaming import ingest, speed
from tapewatch.streaming.runner import await_queries


def _run_batch_views_command(spark: SparkSession, args: Namespace) -> None:
    """Publish the seven historical views from raw trade files."""
    print(batch_views.run_batch_views(spark, args.files, args.views, args.unit))


def _run_merge_views_command(spark: SparkSession, args: Namespace) -> None:
    """Merge new trade files into the monthly views without reading older trades."""
    view_merge.merge_trade_files(spark, args.files, args.views, args.unit)


def _run_load_archive_command(spark: SparkSession, args: Namespace) -> None:
    """Add raw trade files to the typed archive and quarantine the lines that fail."""
    archive.load_archive(spark, args.files, args.output)


def _run_deduplicate_command(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the typed archive with one row per trade."""
    archive.deduplicate_archive(
        read_file(spark, args.source, schemas.TRADES_SCHEMA), args.output
    )


def _run_backfill_command(spark: SparkSession, args: Namespace) -> None:
    """Add the live trades that a stored archive lacks, and refresh its monthly views."""
    if args.start_from:
        backfill.write_archive(
            read_file(spark, args.start_from, schemas.TRADES_SCHEMA), args.output
        )
    backfill.backfill(
        read_file(spark, args.source, schemas.LIVE_TRADES_SCHEMA), args.output
    )


def _run_ingest_command(spark: SparkSession, args: Namespace) -> None:
    """Turn raw exchange messages into trade records keyed by symbol."""
    counts = ingest.run_feed_ingest(
        spark, args.source, args.output, args.every, args.format, args.max_files
    )
    print(f"published {counts['published']:,}, dropped {counts['dropped']:,}")


def _run_speed_command(spark: SparkSession, args: Namespace) -> None:
    """Decode stream records, or follow the output of ingest, and upsert them into the live table."""
    source_format = speed.INGESTED if args.ingested else args.format
    retention = speed.Retention(expire=args.expire)
    speed.run_speed_layer(
        spark,
        args.source,
        args.live,
        args.every,
        source_format,
        args.max_files,
        retention,
    )


def _run_follow_command(spark: SparkSession, args: Namespace) -> None:
    """Keep ingestion and the speed layer running side by side, from raw messages to the live table."""
    messages = read_stream(
        spark, args.source, schemas.FEED_MESSAGES_SCHEMA, args.format, args.max_files
    )
    retention = speed.Retention(expire=args.expire)
    with speed.running_live_layers(
        messages, args.output, args.interval, args.max_files, retention
    ) as queries:
        await_queries(*queries)


def _run_expire_command(spark: SparkSession, args: Namespace) -> None:
    """Remove the live items whose time to live has passed."""
    live_upkeep.expire_items(
        spark, args.live, int((args.as_of or datetime.now(UTC)).timestamp())
    ).show()


def _run_serve_command(spark: SparkSession, args: Namespace) -> None:
    """Compare the live table with the views and write the JSON report."""
    markets = _build_markets_df(spark, args)
    defaults = _read_default_baselines(spark, args)
    serving.run_serving_report(
        spark,
        args.live,
        args.views,
        markets,
        args.output,
        defaults,
        args.quote_currency,
    )


def _run_all_command(spark: SparkSession, args: Namespace) -> None:
    """Run all layers, from raw trade files and raw exchange messages to the report."""
    markets = _build_markets_df(spark, args)
    defaults = _read_default_baselines(spark, args)
    messages = read_stream(
        spark, args.source, schemas.FEED_MESSAGES_SCHEMA, args.format
    )
    end_to_end.run_all_layers(
        args.files, messages, markets, args.output, defaults, args.quote_currency
    )


def _run_probe_metrics_command(spark: SparkSession, args: Namespace) -> None:
    """Summarise response time and data freshness from logged report requests."""
    serving.run_probe_metrics(
        read_file(spark, args.source, schemas.API_PROBES_SCHEMA), args.output
    )


def _run_watch_command(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming analysis on the live trades that land in a folder."""
    trades = read_stream(
        spark, args.source, schemas.LIVE_TRADES_SCHEMA, args.format, args.ordered_files
    )
    await_queries(LIVE_JOBS[args.job].start(trades, args.data, args.output, args.every))


def _run_query_command(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query and show or store its result."""
    result = QUERIES[args.query](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _build_markets_df(spark: SparkSession, args: Namespace) -> DataFrame:
    symbols = dict.fromkeys(args.symbols)
    return spark.createDataFrame(
        [(symbol, index) for index, symbol in enumerate(symbols)],
        schemas.MARKETS_SCHEMA,
    )


def _read_default_baselines(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        read_file(spark, args.defaults, schemas.DEFAULT_BASELINES_SCHEMA)
        if args.defaults
        else None
    )


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_ARGUMENTS = {
    "files": {"nargs": "+", "help": "raw trade files, or folders or patterns of them"},
    "job": {"choices": LIVE_JOBS},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name from 'tapewatch list'",
    },
    "--as-of": {
        "type": _parse_datetime,
        "help": "ISO 8601 time, in UTC unless it has an offset (default: now)",
    },
    "--data": {
        "required": True,
        "help": "folder of input tables, each named NAME.parquet",
    },
    "--defaults": {
        "help": "fallback baselines, as Parquet, JSON lines or CSV with a header"
    },
    "--every": {
        "help": "keep running with this interval, such as '5 seconds' (default: stop when caught up)"
    },
    "--expire": {
        "action": "store_true",
        "help": "remove items whose time to live has passed while writing",
    },
    "--format": {
        "choices": ("parquet", "json"),
        "default": "parquet",
        "help": "format of the source files",
    },
    "--ingested": {
        "action": "store_true",
        "help": "the source is the output folder of ingest",
    },
    "--interval": {
        "default": "1 second",
        "help": "time between looks at the source (default: %(default)s)",
    },
    "--live": {"required": True, "help": "folder of the live table"},
    "--max-files": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "most files in a batch (default: %(default)s)",
    },
    "--ordered-files": {
        "type": int,
        "help": "most files in a batch, if they land in arrival order (default: all)",
    },
    "--output": {"required": True, "help": "folder to write into"},
    "--quote-currency": {
        "default": QUOTE_CURRENCY,
        "help": "suffix that pair labels leave out (default: %(default)s)",
    },
    "--save": {"help": "new folder for the whole result, as Parquet"},
    "--source": {"required": True, "help": "input file or folder"},
    "--start-from": {"help": "typed trades to store as the archive first"},
    "--symbols": {
        "required": True,
        "nargs": "+",
        "help": "the monitored symbols, in display order",
    },
    "--unit": {
        "choices": UNITS,
        "default": "us",
        "help": "unit of the files' epoch times (default: %(default)s)",
    },
    "--views": {"required": True, "help": "folder of the historical views"},
}

_COMMANDS = {
    "batch-views": (_run_batch_views_command, ["files", "--views", "--unit"]),
    "merge-views": (_run_merge_views_command, ["files", "--views", "--unit"]),
    "load-archive": (_run_load_archive_command, ["files", "--output"]),
    "deduplicate": (_run_deduplicate_command, ["--source", "--output"]),
    "backfill": (_run_backfill_command, ["--source", "--output", "--start-from"]),
    "ingest": (
        _run_ingest_command,
        ["--source", "--output", "--every", "--format", "--max-files"],
    ),
    "speed": (
        _run_speed_command,
        [
            "--source",
            "--live",
            "--every",
            "--format",
            "--ingested",
            "--max-files",
            "--expire",
        ],
    ),
    "follow": (
        _run_follow_command,
        ["--source", "--output", "--interval", "--format", "--max-files", "--expire"],
    ),
    "expire": (_run_expire_command, ["--live", "--as-of"]),
    "serve": (
        _run_serve_command,
        [
            "--live",
            "--views",
            "--symbols",
            "--output",
            "--defaults",
            "--quote-currency",
        ],
    ),
    "run-all": (
        _run_all_command,
        [
            "files",
            "--source",
            "--format",
            "--symbols",
            "--output",
            "--defaults",
            "--quote-currency",
        ],
    ),
    "probe-metrics": (_run_probe_metrics_command, ["--source", "--output"]),
    "watch": (
        _run_watch_command,
        [
            "job",
            "--source",
            "--data",
            "--output",
            "--every",
            "--format",
            "--ordered-files",
        ],
    ),
    "query": (_run_query_command, ["query", "--data", "--save"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapewatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tapewatch").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
