"""The seven historical views. All except ``top_trades`` are derived from trade statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    desc,
    flatten,
    row_number,
    sqrt,
    timestamp_micros,
    when,
)

from tapewatch.functions.epoch import utc_month
from tapewatch.operators.latest import get_top_n_per_key
from tapewatch.operators.statistics import mean, sample_variance, volume_weighted_price
from tapewatch.operators.trades import TRADE_SORT_COLUMNS, trade_sort_key, trade_value
from tapewatch.workspace import prepare_lookup_side

TOP_N = 10


def build_summary(symbol_stats: DataFrame) -> DataFrame:
    """Return the trade count, price range and totals from per-symbol statistics."""
    return symbol_stats.select(
        "symbol",
        col("trade_count").alias("total_trades"),
        mean("price").alias("average_price"),
        col("price_min").alias("minimum_price"),
        col("price_max").alias("maximum_price"),
        col("quantity_sum").alias("total_quantity"),
        col("value_sum").alias("total_trade_value"),
    )


def vwap(statistics: DataFrame, period: str = "trade_month") -> DataFrame:
    """Compute the volume-weighted average price from statistics per symbol and period."""
    return statistics.select("symbol", period, volume_weighted_price().alias("vwap"))


def volatility(statistics: DataFrame, period: str = "trade_month") -> DataFrame:
    """Compute the dispersion of prices and trade values from statistics per symbol and period."""
    return statistics.select(
        "symbol",
        period,
        sqrt(sample_variance("price")).alias("price_stddev"),
        sample_variance("price").alias("price_variance"),
        mean("value").alias("avg_trade_value"),
        sqrt(sample_variance("value")).alias("trade_value_stddev"),
    )


def liquidity(statistics: DataFrame, period: str = "trade_month") -> DataFrame:
    """Return the trade count and total, mean and maximum trade value from statistics per symbol and period."""
    return statistics.select(
        "symbol",
        period,
        col("trade_count").alias("number_of_trades"),
        col("value_sum").alias("total_trade_value"),
        mean("value").alias("average_trade_value"),
        col("value_max").alias("largest_trade_value"),
    )


def ohlcv(statistics: DataFrame, period: str = "trade_month") -> DataFrame:
    """Build OHLCV candles from statistics per symbol and period, excluding trades without a timestamp."""
    return statistics.filter(col(period).isNotNull()).select(
        "symbol",
        period,
        col("first_trade.price").alias("open"),
        col("price_max").alias("high"),
        col("price_min").alias("low"),
        col("last_trade.price").alias("close"),
        col("quantity_sum").alias("volume"),
    )


def get_top_hours(hourly_stats: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` symbol-hours by traded value across all symbols."""
    hourly_volume = hourly_stats.select(
        "symbol",
        timestamp_micros("start").alias("hour"),
        col("value_sum").alias("hourly_volume_usd"),
        col("trade_count").alias("hourly_trade_count"),
    )
    order_by = [desc("hourly_volume_usd"), "symbol", "hour"]
    return (
        hourly_volume.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def select_candidate_trades(
    trades: DataFrame, hourly_stats: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Select the trades that could open or close a month, or rank in their symbol's top ``n`` by value.

    ``hourly_stats`` must be computed from the same trades. The ``n``-th largest hourly maximum is
    a lower bound on the top ``n`` trade values. Filtering on it discards nearly all trades
    during the scan, before any sort.
    """
    max_value_window = Window.partitionBy("symbol").orderBy(desc("value_max"))
    symbol_bounds = (
        hourly_stats.withColumn(
            "bound", when(row_number().over(max_value_window) == n, col("value_max"))
        )
        .groupBy("symbol", utc_month("start"))
        .agg(
            F.max("bound").alias("bound"),
            array(F.min("first_time"), F.max("last_time")).alias("ends"),
        )
        .groupBy("symbol")
        .agg(F.max("bound").alias("bound"), flatten(collect_list("ends")).alias("ends"))
    )
    is_top_n_candidate = col("bound").isNull() | (trade_value() >= col("bound"))
    boundary_key = when(array_contains("ends", col("trade_time")), trade_sort_key())
    candidates = (
        trades.join(prepare_lookup_side(symbol_bounds), "symbol")
        .filter(is_top_n_candidate | boundary_key.isNotNull())
        .withColumn("end", boundary_key)
    )
    # A symbol with fewer than n traded hours has no lower bound, so the candidates still need a top-n limit.
    order_by = [trade_value().desc(), *TRADE_SORT_COLUMNS, "quantity"]
    return get_top_n_per_key(candidates, ["symbol", "end"], order_by, n, "rank").select(
        trades.columns
    )


def top_trades(trades: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each symbol's ``n`` largest trades. The input may be prefiltered with ``select_candidate_trades``."""
    trades_with_value = trades.withColumn("trade_value", trade_value())
    ranked = get_top_n_per_key(
        trades_with_value,
        ["symbol"],
        [desc("trade_value"), *TRADE_SORT_COLUMNS, "quantity"],
        n,
        "rank",
    )
    timestamp = timestamp_micros("trade_time").alias("timestamp")
    return ranked.select(
        "symbol", "rank", "trade_id", "price", "quantity", "trade_value", timestamp
    )


MONTHLY_VIEWS = {
    "vwap": vwap,
    "volatility": volatility,
    "liquidity_metrics": liquidity,
    "monthly_ohlcv": ohlcv,
}


def build_monthly_views(monthly_stats: DataFrame) -> dict[str, DataFrame]:
    """Build the four monthly views, keyed by their published names."""
    return {
        name: build_view(monthly_stats) for name, build_view in MONTHLY_VIEWS.items()
    }


def join_monthly_views(*views: DataFrame) -> DataFrame:
    """Combine monthly views into one row per symbol and month, including the null month."""
    keys = ("symbol", "trade_month")
    unioned = views[0]
    for view in views[1:]:
        unioned = unioned.unionByName(view, allowMissingColumns=True)
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in keys]
    )
