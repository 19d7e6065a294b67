"""Backtests of the monitor on historical trades. Each hour uses the previous month as its baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    last,
    least,
    lit,
    median,
    row_number,
    timestamp_micros,
    try_divide,
    when,
)

from tapewatch.functions.epoch import HOUR, month_index, period_start, utc_date
from tapewatch.functions.ratings import (
    DEFAULT_CONTAGION_RULE,
    DEFAULT_LIQUIDITY_RULE,
    ContagionRule,
    LiquidityRule,
)
from tapewatch.operators.bars import build_bars
from tapewatch.operators.latest import get_top_n_per_key
from tapewatch.operators.trades import TRADE_SORT_COLUMNS, filter_valid_trades
from tapewatch.operators.watchlists import explode_pair_legs, join_both_coins
from tapewatch.workspace import checkpoint_df


def _utc_month_index(micros_col: str = "start") -> Column:
    return month_index(utc_date(micros_col))


def liquidity_history(
    trades: DataFrame, rule: LiquidityRule = DEFAULT_LIQUIDITY_RULE
) -> DataFrame:
    """Compute each symbol's liquidity rating at the end of every hour in which it traded.

    A rolling window that ends on an hour boundary can only contain the last ``rule.window_trades`` trades of any hour.
    Other trades are dropped before the shuffle, so the series size is bounded by the number of hours.
    """
    valid_trades = filter_valid_trades(trades)
    newest_first = [desc(name) for name in (*TRADE_SORT_COLUMNS, "quantity")]
    trades_with_hour = valid_trades.withColumn(
        "start", period_start("trade_time", HOUR)
    )
    latest_trades = get_top_n_per_key(
        trades_with_hour,
        ["start", "symbol"],
        newest_first,
        rule.window_trades,
        "recency",
    )
    symbol_window = Window.partitionBy("symbol").orderBy("start", desc("recency"))
    value_sum = F.sum("trade_value").over(
        symbol_window.rowsBetween(1 - rule.window_trades, 0)
    )
    live_mean = value_sum / least(
        row_number().over(symbol_window), lit(rule.window_trades)
    )
    hourly_means = latest_trades.withColumn("live_mean", live_mean).filter(
        col("recency") == 1
    )
    monthly_baselines = valid_trades.groupBy(
        "symbol", (_utc_month_index("trade_time") + 1).alias("month")
    ).agg(avg("trade_value").alias("usual"))
    baseline = rule.baseline("usual")
    ratios = (
        hourly_means.withColumn("month", _utc_month_index())
        .join(monthly_baselines, ["symbol", "month"], "left")
        .select(
            "symbol",
            timestamp_micros("start").alias("hour"),
            "live_mean",
            baseline.alias("historical_baseline"),
            rule.ratio("live_mean", baseline).alias("ratio"),
        )
    )
    return ratios.withColumn("status", rule.status("ratio"))


def alarm_calibration(
    trades: DataFrame,
    rule: LiquidityRule = DEFAULT_LIQUIDITY_RULE,
    drop_ratio: float = 0.98,
    horizon: int = 24 * HOUR,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of alarms at each liquidity ratio threshold, in percent.

    An alarm fires below the threshold and is correct if the price falls under ``drop_ratio`` times the close
    within ``horizon``.
    """
    lookahead_window = (
        Window.partitionBy("symbol").orderBy("start").rangeBetween(1, horizon)
    )
    has_price_drop = coalesce(
        F.min("low").over(lookahead_window) < drop_ratio * col("close"), lit(False)
    ).alias("falls")
    outcomes = build_bars(trades, HOUR).select(
        "symbol", timestamp_micros("start").alias("hour"), has_price_drop
    )
    samples = liquidity_history(trades, rule).join(outcomes, ["symbol", "hour"])
    samples = samples.select(
        F.round(100 * col("ratio")).cast("int").alias("threshold_pct"), "falls"
    )
    thresholds = trades.sparkSession.range(101).select(col("id").cast("int"), lit(None))
    histogram = samples.union(thresholds).groupBy("threshold_pct")
    histogram = histogram.agg(
        count_if("falls").alias("falls"), count_if(~col("falls")).alias("holds")
    )
    alarm_window = Window.orderBy("threshold_pct").rowsBetween(
        Window.unboundedPreceding, -1
    )
    no_alarm_window = Window.orderBy("threshold_pct").rowsBetween(
        0, Window.unboundedFollowing
    )
    confusion_counts = histogram.select(
        "threshold_pct",
        F.sum("falls").over(alarm_window).alias("hits"),
        F.sum("holds").over(alarm_window).alias("false_alarms"),
        F.sum("falls").over(no_alarm_window).alias("misses"),
        F.sum("holds").over(no_alarm_window).alias("quiet_hours"),
    )
    metric_exprs = [
        "try_divide(hits, hits + false_alarms) AS precision",
        "try_divide(hits, hits + misses) AS recall",
    ]
    return confusion_counts.filter("threshold_pct > 10").selectExpr("*", *metric_exprs)


def _rate_hourly_liquidity(trades: DataFrame, rule: LiquidityRule) -> DataFrame:
    """Build hourly bars with the unrounded ``ratio`` of mean trade value to baseline and an ``in_crisis`` flag."""
    previous_month_window = (
        Window.partitionBy("symbol").orderBy(_utc_month_index()).rangeBetween(-1, -1)
    )
    previous_month_mean = F.sum("value").over(previous_month_window) / F.sum(
        "trade_count"
    ).over(previous_month_window)
    return (
        build_bars(trades, HOUR)
        .withColumn(
            "ratio",
            try_divide(
                col("value") / col("trade_count"), rule.baseline(previous_month_mean)
            ),
        )
        .withColumn("in_crisis", coalesce(col("ratio") < rule.warning, lit(False)))
    )


def market_stress(
    trades: DataFrame, rule: LiquidityRule = DEFAULT_LIQUIDITY_RULE
) -> DataFrame:
    """Compute the hourly share of symbols in a liquidity crisis, to distinguish market-wide from single-coin events."""
    return (
        _rate_hourly_liquidity(trades, rule)
        .groupBy(timestamp_micros("start").alias("hour"))
        .agg(
            count("*").alias("traded_symbols"),
            count_if("in_crisis").alias("crisis_symbols"),
            (count_if("in_crisis") / count("*")).alias("crisis_share"),
            median("ratio").alias("median_ratio"),
        )
    )


def crisis_episodes(
    trades: DataFrame, rule: LiquidityRule = DEFAULT_LIQUIDITY_RULE
) -> DataFrame:
    """Group consecutive traded hours with a crisis-level mean trade value into episodes, each with its minimum ratio."""
    in_crisis = col("in_crisis")
    return (
        _rate_hourly_liquidity(trades, rule)
        .withColumn(
            "calm_hours_before",
            count_if(~in_crisis).over(Window.partitionBy("symbol").orderBy("start")),
        )
        .filter(in_crisis)
        .groupBy("symbol", "calm_hours_before")
        .agg(
            timestamp_micros(F.min("start")).alias("first_hour"),
            timestamp_micros(F.max("start")).alias("last_hour"),
            count("*").alias("crisis_hours"),
            F.sum("trade_count").alias("trade_count"),
            F.min("ratio").alias("worst_ratio"),
        )
        .drop("calm_hours_before")
    )


def contagion_history(
    trades: DataFrame, pairs: DataFrame, rule: ContagionRule = DEFAULT_CONTAGION_RULE
) -> DataFrame:
    """Compute each pair's contagion score at the end of every hour in which either coin traded."""
    hourly_bars = checkpoint_df(
        build_bars(trades, HOUR).select("symbol", "start", "close", "value", "volume")
    )
    vwaps = hourly_bars.groupBy("symbol", (_utc_month_index() + 1).alias("month")).agg(
        (F.sum("value") / F.sum("volume")).alias("vwap")
    )
    pair_window = Window.partitionBy("pair_id").orderBy("start")
    closes = (
        explode_pair_legs(pairs)
        .join(hourly_bars, "symbol")
        .groupBy(*pairs.columns, "start")
        .agg(
            *[
                F.max(when(col("symbol") == col(f"coin_{leg}"), col("close"))).alias(
                    leg
                )
                for leg in "ab"
            ]
        )
    )
    prices = closes.withColumns(
        {f"price_{leg}": last(leg, ignorenulls=True).over(pair_window) for leg in "ab"}
    )
    score = rule.score(
        rule.deviation("price_a", "vwap_a"), rule.deviation("price_b", "vwap_b")
    )
    pair_scores = join_both_coins(
        prices.withColumn("month", _utc_month_index()), vwaps, "month"
    ).select(
        "pair_id", timestamp_micros("start").alias("hour"), score.alias("correlation")
    )
    return pair_scores.withColumn("status", rule.status("correlation"))
