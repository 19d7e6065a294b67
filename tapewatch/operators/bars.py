"""OHLCV bars: trades aggregated to one row per symbol and time interval.

Most analyses start here. Trades are partially aggregated before the shuffle, and a symbol's bar count
is bounded by the time range (8,760 hours a year) regardless of trade volume. Windows partitioned by
symbol are therefore safe on bars; for raw trades, use ``operators.ordered``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    when,
)

from tapewatch.functions.epoch import DAY, HOUR, MINUTE, period_start, utc_month
from tapewatch.functions.numeric import truncating_div
from tapewatch.operators.trades import trade_sort_key, filter_valid_trades


def build_bars(trades: DataFrame, interval: int, *extra_aggs: Column) -> DataFrame:
    """Build one bar per symbol and interval with trades, including any ``extra_aggs``. Times are in microseconds."""
    return (
        filter_valid_trades(trades)
        .groupBy(period_start("trade_time", interval).alias("start"), "symbol")
        .agg(
            F.min(trade_sort_key())["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(trade_sort_key())["price"].alias("close"),
            F.sum("quantity").alias("volume"),
            F.sum("trade_value").alias("value"),
            count("*").alias("trade_count"),
            *extra_aggs,
        )
    )


def roll_up_bars(bars: DataFrame, interval: int) -> DataFrame:
    """Resample bars to a longer ``interval``, which must be a multiple of their current interval."""
    return (
        bars.withColumnRenamed("start", "part_start")
        .groupBy(period_start("part_start", interval).alias("start"), "symbol")
        .agg(
            min_by("open", "part_start").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "part_start").alias("close"),
            *[F.sum(name).alias(name) for name in ("volume", "value", "trade_count")],
        )
    )


def log_return(*partition_cols: Column | str) -> Column:
    """Compute the close-to-close log return, partitioned by symbol and ``partition_cols``."""
    return log(
        col("close")
        / lag("close").over(
            Window.partitionBy("symbol", *partition_cols).orderBy("start")
        )
    )


def bar_returns(trades: DataFrame, interval: int) -> DataFrame:
    """Return ``symbol``, ``start`` and ``log_return`` for every bar. A symbol's first bar has a null return."""
    return build_bars(trades, interval).select(
        "symbol", "start", log_return().alias("log_return")
    )


def non_null_returns(trades: DataFrame, interval: int) -> DataFrame:
    """Return ``bar_returns`` without each symbol's first bar, whose return is null."""
    return bar_returns(trades, interval).filter(col("log_return").isNotNull())


def build_candles(trades: DataFrame) -> DataFrame:
    """Build minute, hour and day candles in one pass over the trades, reusing the same shuffle for all three."""
    minute_bars = build_bars(trades, MINUTE)
    hourly_bars = roll_up_bars(minute_bars, HOUR)
    candles = minute_bars.withColumn("resolution", lit("minute"))
    for resolution, bars in {
        "hour": hourly_bars,
        "day": roll_up_bars(hourly_bars, DAY),
    }.items():
        candles = candles.unionByName(bars.withColumn("resolution", lit(resolution)))
    return candles.select(
        "resolution",
        "symbol",
        timestamp_micros("start").alias("period_start"),
        *("open", "high", "low", "close", "volume", "trade_count"),
        (col("value") / col("volume")).alias("vwap"),
    )


def forward_fill_hourly_prices(trades: DataFrame) -> DataFrame:
    """Build a regular hourly series per symbol and month, forward-filling the close over hours without trades."""
    next_start = lead("start").over(
        Window.partitionBy("symbol", utc_month("start")).orderBy("start")
    )
    idle_hours = coalesce(
        truncating_div(next_start - col("start"), HOUR) - 1, lit(0)
    ).cast("int")
    stale_hours = col("stale_hours")
    return (
        build_bars(trades, HOUR)
        .withColumn("idle_hours", idle_hours)
        .withColumn("stale_hours", explode(sequence(lit(0), "idle_hours")))
        .select(
            "symbol",
            timestamp_micros(col("start") + stale_hours.cast("bigint") * HOUR).alias(
                "hour"
            ),
            "close",
            when(stale_hours == 0, col("volume")).otherwise(0.0).alias("volume"),
            stale_hours,
        )
    )
