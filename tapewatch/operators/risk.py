"""Volatility and loss measures per symbol."""

import math
import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from tapewatch.functions.epoch import (
    HOUR,
    MINUTE,
    format_month,
    period_start,
    utc_date,
    utc_month,
)
from tapewatch.operators.bars import build_bars, log_return, non_null_returns
from tapewatch.operators.ordered import RunningTotal, with_running_totals
from tapewatch.operators.trades import filter_valid_trades
from tapewatch.workspace import prepare_lookup_side, materialize_to_parquet

EWMA_DECAY = 0.94


def compute_realized_volatility(
    trades: DataFrame, bar_interval: int = 5 * MINUTE
) -> DataFrame:
    """Compute the square root of each day's sum of squared bar returns, excluding returns that span midnight."""
    return (
        build_bars(trades, bar_interval)
        .withColumn("trade_date", utc_date("start"))
        .withColumn("square", F.pow(log_return("trade_date"), 2))
        .groupBy("symbol", "trade_date")
        .agg(
            count("square").alias("return_count"),
            sqrt(F.sum("square")).alias("realized_volatility"),
        )
    )


def ewma_volatility(trades: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute the exponentially weighted volatility of minute returns at the end of every day.

    The recurrence is linear, so a whole day maps the variance ``v`` to ``decay ** n * v + added``.
    Days are aggregated to ``n`` and ``added`` in parallel, and only these aggregates are folded in order.
    The fold skips days whose weight would underflow, so its cost doesn't grow with the length of the history.
    """
    if not 0 < decay < 1:
        raise ValueError(f"the decay must lie between 0 and 1, but is {decay}")
    symbol_window = Window.partitionBy("symbol").orderBy("start")
    steps_to_day_end = (
        row_number().over(
            Window.partitionBy("symbol", "trade_date").orderBy(desc("start"))
        )
        - 1
    )
    weight = when(row_number().over(symbol_window) == 1, 1.0).otherwise(
        1 - decay
    ) * F.pow(decay, steps_to_day_end)
    daily = (
        non_null_returns(trades, MINUTE)
        .withColumn("trade_date", utc_date("start"))
        .withColumn("added", weight * F.pow("log_return", 2))
        .groupBy("symbol", "trade_date")
        .agg(count("*").alias("return_count"), F.sum("added").alias("added"))
    )
    daily = daily.withColumn(
        "elapsed",
        F.sum("return_count").over(Window.partitionBy("symbol").orderBy("trade_date")),
    )
    max_lookback = math.ceil(math.log(sys.float_info.min, decay))
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy("elapsed")
        .rangeBetween(-max_lookback, Window.currentRow)
    )
    daily_terms = collect_list(struct("return_count", "added")).over(lookback_window)
    variance = aggregate(
        daily_terms,
        lit(0.0),
        lambda acc, day: acc * F.pow(decay, day.return_count) + day.added,
    )
    return daily.select(
        "symbol", "trade_date", "return_count", sqrt(variance).alias("volatility")
    )


def compute_max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute the largest peak-to-trough decline per symbol and month.

    Hourly highs and lows give a lower bound on the month's drawdown and an upper bound on each
    hour's. Only the hours that could contain the trough are scanned at trade level.
    """
    month_window = Window.partitionBy("symbol", utc_month("start"))
    earlier_high = F.max("high").over(
        month_window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_hours = (
        build_bars(trades, HOUR)
        .withColumn("earlier_high", earlier_high)
        .withColumn(
            "sure_ratio",
            F.min(least(lit(1.0), col("low") / col("earlier_high"))).over(month_window),
        )
        .filter(col("low") / greatest("high", "earlier_high") <= col("sure_ratio"))
        .select("symbol", "start", "earlier_high")
    )
    price_ranges = (
        filter_valid_trades(trades)
        .withColumn("start", period_start("trade_time", HOUR))
        .join(prepare_lookup_side(candidate_hours), ["symbol", "start"])
        .groupBy(*candidate_hours.columns, "trade_time")
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
    )
    hour_high = {"hour_high": RunningTotal(F.max, col("high"))}
    scanned = with_running_totals(
        materialize_to_parquet(price_ranges, "instants"),
        ["start", "symbol"],
        "trade_time",
        hour_high,
    )
    peak = greatest("earlier_high", "hour_high")
    drawdown = struct(
        (col("low") / peak).alias("ratio"), "trade_time", peak.alias("peak"), "low"
    )
    troughs = scanned.groupBy("symbol", utc_month("start").alias("month")).agg(
        F.min(drawdown).alias("fall")
    )
    return troughs.select(
        "symbol",
        format_month("month").alias("trade_month"),
        col("fall.peak").alias("peak_price"),
        col("fall.low").alias("trough_price"),
        col("fall.trade_time").alias("trough_time"),
        (1 - col("fall.ratio")).alias("max_drawdown"),
    )


def compute_tail_risk(hourly_returns: DataFrame, tail: float = 0.05) -> DataFrame:
    """Compute each symbol's tail risk over its own worst hours and those of the market.

    ``value_at_risk`` is the loss threshold for the worst ``tail`` fraction of its hours, and ``expected_shortfall``
    is their mean loss. ``market_shortfall`` is its marginal expected shortfall (Acharya et al., 2017): its mean
    loss in the hours with the worst average loss across symbols. ``market_hours`` counts those hours.
    """
    loss = col("loss")
    loss_quantile = expr(f"percentile_disc({tail}) WITHIN GROUP (ORDER BY loss DESC)")
    losses = hourly_returns.withColumn("loss", 0 - col("log_return"))
    market_losses = losses.groupBy("start").agg(avg(loss).alias("loss"))
    crash_flags = market_losses.select(
        "start", (loss >= market_losses.agg(loss_quantile).scalar()).alias("is_crash")
    )
    return (
        losses.join(crash_flags, "start")
        .withColumn("value_at_risk", loss_quantile.over(Window.partitionBy("symbol")))
        .groupBy("symbol", "value_at_risk")
        .agg(
            avg(when(loss >= col("value_at_risk"), loss)).alias("expected_shortfall"),
            count_if("is_crash").alias("market_hours"),
            avg(when(col("is_crash"), loss)).alias("market_shortfall"),
        )
    )
