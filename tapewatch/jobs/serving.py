"""Serving layer: build the JSON monitoring report from the live table and the stored views."""

import json
import logging
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from tapewatch import schemas
from tapewatch.functions.columns import fill_null
from tapewatch.functions.ratings import DEFAULT_LIQUIDITY_RULE
from tapewatch.operators.baselines import select_baselines, compute_baselines_from_views
from tapewatch.operators.latest import get_latest_items
from tapewatch.operators.monitoring import compute_probe_metrics
from tapewatch.operators.panels import QUOTE_CURRENCY, build_report
from tapewatch.operators.statistics import compute_monthly_statistics
from tapewatch.operators.views import MONTHLY_VIEWS
from tapewatch.sources import filesystem
from tapewatch.sources.live_table import ITEM_SCHEMA, NEWEST_ITEMS, LiveTable
from tapewatch.sources.stored_report import write_report
from tapewatch.sources.stored_views import VIEW_SCHEMAS, ViewSet, write_views
from tapewatch.sources.tables import create_empty_df, read_if_present
from tapewatch.workspace import checkpoint_df

log = logging.getLogger(__name__)

BASELINE_VIEWS = ("vwap", "liquidity_metrics", "monthly_ohlcv")


class FailedRead(NamedTuple):
    """A read failure. ``source`` is ``views``, ``newest`` (the latest items) or ``items`` (one symbol's items)."""

    source: str
    symbol: str | None
    reason: str


def publish_baseline_views(trades: DataFrame, views_path: str) -> None:
    """Publish a view set containing only the three views required for baselines."""
    monthly_stats = checkpoint_df(
        compute_monthly_statistics(trades).drop("price_scatter", "value_scatter")
    )
    write_views(
        {name: MONTHLY_VIEWS[name](monthly_stats) for name in BASELINE_VIEWS},
        views_path,
    )


def load_baselines(
    spark: SparkSession,
    views_path: str,
    defaults: DataFrame | None = None,
    month: str | None = None,
) -> DataFrame:
    """Load each symbol's baseline from the stored views, falling back to ``defaults`` where missing."""
    if defaults is None:
        defaults = create_empty_df(spark, schemas.DEFAULT_BASELINES_SCHEMA)
    return select_baselines(_read_baseline_metrics(spark, views_path), defaults, month)


def run_serving_report(
    spark: SparkSession,
    live_path: str,
    views_path: str,
    markets: DataFrame,
    output_path: str,
    defaults: DataFrame | None = None,
    quote_currency: str = QUOTE_CURRENCY,
) -> DataFrame:
    """Overwrite ``report.json`` even if some reads fail, and record the failures in ``failed_reads.json``.

    Symbols with missing or unreadable items get no-data entries. Unreadable views fall back to ``defaults``.
    Return each symbol's baseline, baseline source, item count and ``degraded`` flag.
    """
    if defaults is None:
        defaults = create_empty_df(spark, schemas.DEFAULT_BASELINES_SCHEMA)
    items, failures = _read_latest_items(spark, live_path, markets)
    metrics, views_error = _try_read(lambda: _read_baseline_metrics(spark, views_path))
    if views_error:
        metrics = compute_baselines_from_views(
            *[create_empty_df(spark, VIEW_SCHEMAS[name]) for name in BASELINE_VIEWS]
        )
        failures.append(FailedRead("views", None, views_error))
    baselines = checkpoint_df(select_baselines(metrics, defaults))
    write_report(
        build_report(items, baselines, markets, quote_currency), markets, output_path
    )
    filesystem.write_json(
        spark,
        f"{output_path}/failed_reads.json",
        [failure._asdict() for failure in failures],
    )
    for failure in failures:
        log.warning("served despite %s", failure)

    view_baselines = select_baselines(metrics, defaults.limit(0)).selectExpr(
        "symbol", "average_trade_value AS measured"
    )
    baseline_source = when(isnotnull("measured"), "views").when(
        isnotnull("average_trade_value"), "defaults"
    )
    failed_symbols = [
        failure.symbol for failure in failures if failure.source == "items"
    ]
    market_baselines = markets.join(baselines, "symbol", "left").join(
        view_baselines, "symbol", "left"
    )
    return market_baselines.join(
        items.groupBy("symbol").count(), "symbol", "left"
    ).select(
        "symbol",
        DEFAULT_LIQUIDITY_RULE.baseline("average_trade_value").alias("baseline"),
        baseline_source.otherwise("constant").alias("baseline_source"),
        fill_null("count", 0).alias("item_count"),
        (col("symbol").isin(failed_symbols) | lit(bool(views_error))).alias("degraded"),
    )


def _read_baseline_metrics(spark: SparkSession, views_path: str) -> DataFrame:
    return compute_baselines_from_views(
        *map(ViewSet(spark, views_path).read, BASELINE_VIEWS)
    )


def _try_read(read_fn: Callable[[], DataFrame]) -> tuple[DataFrame | None, str | None]:
    """Materialize the result of ``read_fn``. Return ``(df, None)``, or ``(None, error_message)`` if the read fails."""
    try:
        return checkpoint_df(read_fn()), None
    except (Py4JJavaError, PySparkException, OSError, json.JSONDecodeError) as error:
        return None, " ".join([type(error).__name__, *str(error).splitlines()[:2]])


def _read_latest_items(
    spark: SparkSession, path: str, markets: DataFrame
) -> tuple[DataFrame, list[FailedRead]]:
    """Read the latest items from a live table or Parquet export, and return them with any read failures.

    If the read fails, retry by bisecting the symbol list to isolate the unreadable symbols.
    """
    table = LiveTable(spark, path)

    def read_items() -> DataFrame:
        return (
            table.read()
            if table.exists()
            else read_if_present(spark, path, schemas.SPEED_ITEMS_SCHEMA)
        )

    items, error = _try_read(
        lambda: (
            table.newest()
            if table.exists()
            else get_latest_items(read_items(), NEWEST_ITEMS)
        )
    )
    if not error:
        return items, []
    items = create_empty_df(spark, ITEM_SCHEMA)
    failures = [FailedRead("newest", None, error)]
    pending_batches = [[row.symbol for row in markets.select("symbol").collect()]]
    while pending_batches and (symbols := pending_batches.pop()):
        batch_items, error = _try_read(
            lambda: get_latest_items(
                read_items().filter(col("symbol").isin(symbols)), NEWEST_ITEMS
            )
        )
        if not error:
            items = items.unionByName(batch_items, allowMissingColumns=True)
        elif len(symbols) == 1:
            failures.append(FailedRead("items", symbols[0], error))
        else:
            pending_batches += [symbols[::2], symbols[1::2]]
    return checkpoint_df(items), failures


def run_probe_metrics(probes: DataFrame, output_path: str) -> DataFrame:
    """Compute per-run metrics from logged report requests, write them to ``probe_metrics`` as JSONL and return them."""
    metrics = compute_probe_metrics(probes)
    metrics.write.mode("overwrite").json(f"{output_path}/probe_metrics")
    return probes.sparkSession.read.schema(metrics.schema).json(
        f"{output_path}/probe_metrics"
    )
