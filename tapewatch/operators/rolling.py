"""Per-trade rolling metrics, as-of price lookups and price impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, try_divide, when

from tapewatch.functions.epoch import DAY, MINUTE, period_start
from tapewatch.functions.ratings import DEFAULT_LIQUIDITY_RULE
from tapewatch.operators.ordered import (
    RunningTotal,
    with_running_totals,
    with_trailing_row_sums,
    with_trailing_sums,
)
from tapewatch.operators.trades import (
    TRADE_SORT_COLUMNS,
    trade_sort_key,
    trade_value,
    filter_valid_trades,
)
from tapewatch.workspace import (
    checkpoint_df,
    prepare_lookup_side,
    materialize_to_parquet,
)

LARGE_TRADE_VALUE = 5000.0

_TRADE_COLUMNS = ("symbol", "trade_id", "trade_time")


def compute_rolling_means_by_count(
    trades: DataFrame, window_size: int = DEFAULT_LIQUIDITY_RULE.window_trades
) -> DataFrame:
    """Compute the mean price and value per symbol over the ``window_size`` trades ending at each trade."""
    valid_trades = filter_valid_trades(trades).select(
        *_TRADE_COLUMNS, "price", "quantity"
    )
    summed = with_trailing_row_sums(
        valid_trades,
        ["symbol"],
        [*TRADE_SORT_COLUMNS, "quantity"],
        window_size,
        _sum_inputs(),
        "window_trades",
    )
    return summed.select(*valid_trades.columns, *_window_means())


def compute_rolling_means_by_time(
    trades: DataFrame, span: int = 5 * MINUTE
) -> DataFrame:
    """Compute the mean price and value per symbol over the ``span`` ending at each trade's timestamp."""
    valid_trades = filter_valid_trades(trades).select(
        *_TRADE_COLUMNS, "price", "quantity"
    )
    summed = with_trailing_sums(
        valid_trades,
        ["symbol"],
        "trade_time",
        span,
        {"window_trades": lit(1), **_sum_inputs()},
    )
    return summed.select(*_TRADE_COLUMNS, *_window_means())


def _sum_inputs() -> dict[str, Column]:
    return {"price_sum": col("price"), "value_sum": trade_value()}


def _window_means() -> list[Column]:
    return [
        col("window_trades"),
        (col("price_sum") / col("window_trades")).alias("mean_price"),
        (col("value_sum") / col("window_trades")).alias("mean_trade_value"),
    ]


def compute_running_vwap(trades: DataFrame) -> DataFrame:
    """Compute, for each trade, its symbol's running VWAP since midnight and the price-to-VWAP ratio."""
    valid_trades = filter_valid_trades(trades).withColumn(
        "day", period_start("trade_time", DAY)
    )
    totals = {
        "value_sum": RunningTotal(F.sum, col("trade_value")),
        "quantity_sum": RunningTotal(F.sum, col("quantity")),
    }
    vwap = col("value_sum") / col("quantity_sum")
    return with_running_totals(
        valid_trades, ["day", "symbol"], "trade_time", totals
    ).select(
        *_TRADE_COLUMNS,
        "price",
        vwap.alias("running_vwap"),
        try_divide("price", vwap).alias("price_ratio")
    )


def with_price_as_of(
    lookups: DataFrame, trades: DataFrame, period: int = MINUTE
) -> DataFrame:
    """As-of join each lookup to the last trade ``price`` of its ``symbol`` at or before ``at`` (epoch microseconds).

    Trades are bucketed by ``period``. In a bucket with no lookups only the last trade matters, so the
    others are dropped before sorting. The bucket length has no effect on the result.
    """
    bucket_start = period_start("at", period).alias("_start")
    lookup_buckets = prepare_lookup_side(
        lookups.select("symbol", bucket_start, lit(True).alias("_is_asked")).distinct()
    )
    ticks = filter_valid_trades(trades).select(
        "symbol", col("trade_time").alias("at"), trade_sort_key().alias("_tick")
    )
    flagged_ticks = ticks.select("*", bucket_start).join(
        lookup_buckets, ["symbol", "_start"], "left"
    )
    grouped_ticks = flagged_ticks.groupBy(
        when(col("_is_asked"), col("at")).otherwise(col("_start")), "symbol"
    )
    last_ticks = grouped_ticks.agg(F.max("_tick").alias("_tick"))
    ticks = checkpoint_df(
        last_ticks.select("symbol", col("_tick.trade_time").alias("at"), "_tick")
    )
    timeline = ticks.unionByName(
        lookups.withColumn("_is_lookup", lit(True)), allowMissingColumns=True
    )
    scanned = with_running_totals(
        timeline, ["symbol"], "at", {"_last": RunningTotal(F.max, col("_tick"))}
    )
    return scanned.filter("_is_lookup").select(*lookups.columns, "_last.price")


def compute_price_impact(
    trades: DataFrame, min_trade_value: float = LARGE_TRADE_VALUE, horizon: int = MINUTE
) -> DataFrame:
    """Compare the price just before and ``horizon`` after every large trade, as a measure of market depth."""
    large_trades = filter_valid_trades(trades).filter(
        col("trade_value") >= min_trade_value
    )
    large_trades = materialize_to_parquet(
        large_trades.select(*_TRADE_COLUMNS, "trade_value"), "large-trades"
    )
    join_keys = ["symbol", "trade_time"]
    lookup_times = explode(array(col("trade_time") - 1, col("trade_time") + horizon))
    prices = with_price_as_of(
        large_trades.select(*join_keys, lookup_times.alias("at")), trades
    )
    is_before = col("at") < col("trade_time")
    before_after_prices = prices.groupBy(join_keys).agg(
        F.max(when(is_before, col("price"))).alias("price_before"),
        F.max(when(~is_before, col("price"))).alias("price_after"),
    )
    impact = (col("price_after") / col("price_before")).alias("impact_ratio")
    return large_trades.join(
        prepare_lookup_side(before_after_prices), join_keys
    ).select(*large_trades.columns, "price_before", "price_after", impact)
