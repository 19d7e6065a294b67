"""Batch layer: build the seven historical views from raw trade files."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapewatch.jobs.view_merge import build_mergeable_views
from tapewatch.operators import views
from tapewatch.operators.statistics import (
    compute_hourly_statistics,
    roll_up_hourly_to_monthly,
)
from tapewatch.operators.trades import TRADE_SORT_COLUMNS
from tapewatch.sources.stored_views import write_views
from tapewatch.sources.trade_files import Paths, read_trade_files, symbol_from_file_name
from tapewatch.workspace import cached, checkpoint_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Record count and elapsed time for a batch run."""

    total_records: int
    seconds: float

    @property
    def records_per_second(self) -> float:
        """Return the throughput, or 0 if the elapsed time is zero."""
        return self.total_records / self.seconds if self.seconds > 0 else 0.0

    def __str__(self) -> str:
        return f"{self.total_records:,} records in {self.seconds:.2f} s ({self.records_per_second:,.0f} records/s)"


def run_batch_views(
    spark: SparkSession, input_files: Paths, views_path: str, unit: str = "us"
) -> RunReport:
    """Read raw trade files and overwrite the views in ``views_path``.

    Text parsing is the most expensive step, so the five required columns are parsed once and cached.
    """
    # Each file contains one symbol, so use the file name as the grouping key and derive the symbol after aggregation.
    trades = read_trade_files(spark, input_files, unit).selectExpr(
        "file_name AS symbol", "quantity", *TRADE_SORT_COLUMNS
    )
    with cached(trades):
        return _build_and_publish_views(
            trades,
            views_path,
            {"file_name": col("symbol"), "symbol": symbol_from_file_name("symbol")},
        )


def publish_views(trades: DataFrame, views_path: str) -> RunReport:
    """Rebuild and overwrite the seven views from the given trades.

    Raw trades are not shuffled. The first pass aggregates them into hourly statistics. The second selects
    the few that open or close a month or are among the largest. All views derive from these two results.
    """
    return _build_and_publish_views(
        trades, views_path, {"file_name": lit(None).cast("string")}
    )


def _build_and_publish_views(
    trades: DataFrame, views_path: str, source_columns: dict[str, Column]
) -> RunReport:
    start_time = time.perf_counter()
    hourly_stats = checkpoint_df(compute_hourly_statistics(trades))
    candidate_trades = checkpoint_df(
        views.select_candidate_trades(trades, hourly_stats)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("value_sum", "trade_count")]
    write_views(
        {
            **build_mergeable_views(
                roll_up_hourly_to_monthly(hourly_stats, candidate_trades).withColumns(
                    source_columns
                )
            ),
            "top_trades": views.top_trades(
                candidate_trades.withColumns(source_columns)
            ),
            "top_hourly_volume": views.get_top_hours(
                hourly_stats.withColumns(source_columns)
                .groupBy("symbol", "start")
                .agg(*sum_exprs)
            ),
        },
        views_path,
    )
    report = RunReport(
        hourly_stats.agg(F.sum("trade_count")).first()[0] or 0,
        time.perf_counter() - start_time,
    )
    log.info("published the views in %s: %s", views_path, report)
    return report
