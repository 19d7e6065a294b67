"""Backfill the batch layer with live trades that are missing from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from tapewatch import schemas
from tapewatch.functions.epoch import format_month, utc_month
from tapewatch.jobs.view_merge import MONTH_KEY, merge_contributions, seed_monthly_views
from tapewatch.operators.latest import get_latest_per_key
from tapewatch.operators.statistics import compute_monthly_statistics
from tapewatch.operators.trades import live_trade_time_micros
from tapewatch.operators.views import join_monthly_views
from tapewatch.sources.stored_views import CONTRIBUTIONS_VIEW, ViewSet
from tapewatch.sources.tables import read_if_present, overwrite_table
from tapewatch.workspace import prepare_lookup_side

_TRADE_KEY = ["symbol", "trade_id"]
_REQUIRED_COLUMNS = (*_TRADE_KEY, "price", "quantity", "trade_time")
# Sentinel file_name for contributions from backfilled trades. It cannot collide with a real file name.
_LIVE_SOURCE = "/live"


def write_archive(trades: DataFrame, archive_path: str) -> None:
    """Write typed trades to the archive under ``trades`` and publish their monthly views under ``views``."""
    overwrite_table(trades, f"{archive_path}/trades/origin=archive")
    seed_monthly_views(trades, f"{archive_path}/views")


def read_stored_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all stored trades, including the ``origin`` partition column (``archive`` or ``live``)."""
    return read_if_present(
        spark, f"{archive_path}/trades", f"{schemas.TRADES_SCHEMA}, origin string"
    )


def backfill(live_trades: DataFrame, archive_path: str) -> None:
    """Append the latest version of each live trade missing from the archive, then refresh the views.

    Invalid rows go to ``quarantine``. Both steps anti-join against stored data, so the job is
    idempotent and can be rerun after an interruption.
    """
    spark = live_trades.sparkSession
    views_path = f"{archive_path}/views"
    validated_df = live_trades.withColumn(
        "reason",
        coalesce(
            *[when(isnull(name), f"missing_{name}") for name in _REQUIRED_COLUMNS]
        ),
    )
    overwrite_table(
        validated_df.filter("reason IS NOT NULL").hint("rebalance"),
        f"{archive_path}/quarantine",
    )
    latest_trades = get_latest_per_key(
        validated_df.filter("reason IS NULL").select("seq_no", *_REQUIRED_COLUMNS),
        _TRADE_KEY,
        ["seq_no"],
    )
    missing_trades = latest_trades.join(
        read_stored_archive(spark, archive_path).select(_TRADE_KEY).distinct(),
        _TRADE_KEY,
        "left_anti",
    )
    missing_trades = missing_trades.drop("seq_no").withColumn(
        "trade_time", live_trade_time_micros()
    )
    missing_trades.write.mode("append").parquet(f"{archive_path}/trades/origin=live")

    live_stats = compute_monthly_statistics(
        read_stored_archive(spark, archive_path).filter("origin = 'live'")
    )
    live_stats = live_stats.withColumn("file_name", lit(_LIVE_SOURCE))
    stored_stats = ViewSet(spark, views_path).read(CONTRIBUTIONS_VIEW)
    merge_keys = [*MONTH_KEY, "file_name"]
    merge_contributions(
        live_stats.join(stored_stats, [*merge_keys, "trade_count"], "left_anti"),
        views_path,
        replacing=merge_keys,
    )


def summarize_backfill(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return published metrics and backfilled trade counts per symbol and month.

    ``gap_trades`` counts the backfilled trades that fall within the original archive's trade ID range.
    """
    trades = read_stored_archive(spark, archive_path)
    views = ViewSet(spark, f"{archive_path}/views")
    id_ranges = (
        trades.filter("origin = 'archive'")
        .groupBy("symbol")
        .agg(F.min("trade_id"), F.max("trade_id"))
    )
    backfill_counts = (
        trades.filter("origin = 'live'")
        .join(
            prepare_lookup_side(id_ranges.toDF("symbol", "least", "greatest")),
            "symbol",
            "left",
        )
        .groupBy("symbol", format_month(utc_month("trade_time")).alias("trade_month"))
        .agg(
            count("*").alias("added_trades"),
            expr("count_if(trade_id BETWEEN least AND greatest) AS gap_trades"),
        )
    )
    return (
        join_monthly_views(
            views.read("liquidity_metrics"), views.read("vwap"), backfill_counts
        )
        .filter(col("trade_month").isNotNull())
        .fillna(0, ["added_trades", "gap_trades"])
        .select(
            *MONTH_KEY,
            "number_of_trades",
            "added_trades",
            "gap_trades",
            "vwap",
            "average_trade_value",
        )
    )
