"""The monitor's four panels, which compare live items with historical baselines.

Every monitored symbol or pair gets a row, whether or not there is data for it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    when,
)

from tapewatch.functions.columns import fill_null
from tapewatch.functions.numeric import round_two_decimals
from tapewatch.functions.ratings import (
    DEFAULT_CONTAGION_RULE,
    DEFAULT_LIQUIDITY_RULE,
    ContagionRule,
    LiquidityRule,
)
from tapewatch.operators.baselines import BASELINE_METRICS
from tapewatch.operators.latest import get_latest_items
from tapewatch.operators.watchlists import (
    build_symbol_pairs,
    explode_pair_legs,
    join_both_coins,
)
from tapewatch.workspace import checkpoint_df

QUOTE_CURRENCY = "USD"


class Report(NamedTuple):
    """The monitor's four panels, one DataFrame each."""

    liquidity_health: DataFrame
    contagion: DataFrame
    live_ticker: DataFrame
    batch_trends: DataFrame


def liquidity_health(
    items: DataFrame,
    baselines: DataFrame,
    markets: DataFrame,
    rule: LiquidityRule = DEFAULT_LIQUIDITY_RULE,
) -> DataFrame:
    """Rate the mean value of each symbol's latest items against its historical average trade value."""
    live_mean = avg(fill_null(col("volume_usd").cast("double"), 0.0))
    live_stats = (
        get_latest_items(items, rule.window_trades)
        .groupBy("symbol")
        .agg(live_mean.alias("live_mean"))
    )
    has_items = col("live_mean").isNotNull()
    baseline = rule.baseline("average_trade_value")
    rated = (
        markets.join(live_stats, "symbol", "left")
        .join(baselines.select("symbol", "average_trade_value"), "symbol", "left")
        .withColumn("rating", rule.ratio("live_mean", baseline))
    )
    return rated.select(
        "symbol",
        when(has_items, col("rating")).otherwise(0.0).alias("ratio"),
        rule.status("rating").alias("status"),
        rule.badge("rating").alias("badge"),
        when(has_items, baseline).otherwise(0.0).alias("historical_baseline"),
    )


def score_pairs(
    pairs: DataFrame,
    prices: DataFrame,
    baselines: DataFrame,
    rule: ContagionRule = DEFAULT_CONTAGION_RULE,
) -> DataFrame:
    """Add both coins' prices and the contagion ``correlation``, ``status`` and ``badge`` to pairs."""
    deviations = prices.join(
        baselines.select("symbol", "vwap"), "symbol", "left"
    ).select("symbol", "price", rule.deviation("price", "vwap").alias("deviation"))
    scored = join_both_coins(pairs, checkpoint_df(deviations))
    scored = scored.withColumn("correlation", rule.score("deviation_a", "deviation_b"))
    return scored.withColumns(
        {"status": rule.status("correlation"), "badge": rule.badge("correlation")}
    )


def build_contagion_matrix(
    items: DataFrame,
    baselines: DataFrame,
    markets: DataFrame,
    rule: ContagionRule = DEFAULT_CONTAGION_RULE,
    quote_currency: str = QUOTE_CURRENCY,
) -> DataFrame:
    """Score every pair of monitored symbols from their latest prices. An item's missing price defaults to 1."""
    prices = get_latest_items(items, 1).select(
        "symbol", fill_null(col("price").cast("double"), 1.0).alias("price")
    )
    base_assets = [
        regexp_replace(coin, rf"\Q{quote_currency}\E\z", "")
        for coin in ("coin_a", "coin_b")
    ]
    return score_pairs(
        build_symbol_pairs(markets, "list_pos"), prices, baselines, rule
    ).select(
        "coin_a",
        "coin_b",
        concat_ws(" <-> ", *base_assets).alias("pair"),
        "correlation",
        "status",
        "badge",
    )


def live_ticker(items: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each symbol's latest item, filling missing numeric values with zero."""
    return markets.join(get_latest_items(items, 1), "symbol", "left").select(
        "symbol",
        fill_null(col("price").cast("double"), 0.0).alias("price"),
        fill_null(col("quantity").cast("double"), 0.0).alias("quantity"),
        fill_null(round_two_decimals("volume_usd"), 0.0).alias("volume_usd"),
        coalesce("updated_at", col("trade_time").cast("string"), lit("N/A")).alias(
            "timestamp"
        ),
    )


def batch_trends(baselines: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each symbol's baseline metrics, filling missing values with zero."""
    metrics = [fill_null(name, 0.0).alias(name) for name in BASELINE_METRICS]
    return markets.join(baselines, "symbol", "left").select("symbol", *metrics)


def build_report(
    items: DataFrame,
    baselines: DataFrame,
    markets: DataFrame,
    quote_currency: str = QUOTE_CURRENCY,
) -> Report:
    """Build the four panels for any number of markets."""
    return Report(
        liquidity_health(items, baselines, markets),
        build_contagion_matrix(
            items, baselines, markets, quote_currency=quote_currency
        ),
        live_ticker(items, markets),
        batch_trends(baselines, markets),
    )


def summarize_report(report: Report) -> DataFrame:
    """Return one row per symbol with its baseline, price, liquidity ratio and maximum contagion score."""
    max_correlations = (
        explode_pair_legs(report.contagion)
        .groupBy("symbol")
        .agg(F.max("correlation").alias("worst_correlation"))
    )
    return (
        report.batch_trends.join(report.live_ticker, "symbol")
        .join(report.liquidity_health, "symbol")
        .join(max_correlations, "symbol", "left")
        .select(
            "symbol",
            "vwap",
            "average_trade_value",
            "price",
            "ratio",
            "worst_correlation",
        )
    )
