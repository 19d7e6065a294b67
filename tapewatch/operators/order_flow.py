"""Order flow and liquidity metrics derived from trades: taker flow, spreads and price impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    log,
    row_number,
    sequence,
    timestamp_micros,
    try_divide,
    when,
)

from tapewatch.functions.epoch import DAY, HOUR, MINUTE, format_month, utc_date
from tapewatch.functions.numeric import clamp
from tapewatch.operators.bars import build_bars, log_return
from tapewatch.operators.slices import RangeSlicer
from tapewatch.operators.trades import filter_valid_trades

BASIS_POINTS = 10_000
MILLION = 1_000_000


def rank_by_illiquidity(trades: DataFrame) -> DataFrame:
    """Rank symbols within each month by mean absolute daily return per million traded (Amihud, 2002)."""
    price_impact = try_divide(F.abs(log(col("close") / col("open"))), "value") * MILLION
    monthly = (
        build_bars(trades, DAY)
        .groupBy(format_month(utc_date("start")).alias("trade_month"), "symbol")
        .agg(count("*").alias("traded_days"), avg(price_impact).alias("illiquidity"))
    )
    rank_window = Window.partitionBy("trade_month").orderBy(
        desc("illiquidity"), "symbol"
    )
    return monthly.withColumn("rank", row_number().over(rank_window))


def _build_flow_bars(trades: DataFrame, interval: int) -> DataFrame:
    """Build bars with ``value`` and ``volume`` also split by taker side: ``buy``, ``sell`` or ``unknown``."""
    is_sell = col("is_buyer_maker")
    side_aggs = [
        F.sum(when(condition, col(source_col)).otherwise(0.0)).alias(f"{side}_{name}")
        for side, condition in {
            "buy": ~is_sell,
            "sell": is_sell,
            "unknown": is_sell.isNull(),
        }.items()
        for name, source_col in {"value": "trade_value", "volume": "quantity"}.items()
    ]
    return build_bars(trades, interval, *side_aggs)


def compute_taker_flow(trades: DataFrame) -> DataFrame:
    """Compute each symbol's hourly traded value, split by taker side."""
    return _build_flow_bars(trades, HOUR).select(
        "symbol",
        timestamp_micros("start").alias("hour"),
        *("buy_value", "sell_value", "unknown_value"),
        try_divide("buy_value", col("buy_value") + col("sell_value")).alias(
            "buy_share"
        ),
    )


def estimate_effective_spread(trades: DataFrame, interval: int = MINUTE) -> DataFrame:
    """Estimate each symbol's daily bid-ask spread without order book data.

    Takers buy at the ask and sell at the bid, so within a short interval their mean prices differ by
    the spread. Price drift adds noise that averages out; on a thinly traded day the estimate can be negative.
    """
    ask = try_divide("buy_value", "buy_volume")
    bid = try_divide("sell_value", "sell_volume")
    spread = BASIS_POINTS * try_divide(ask - bid, (ask + bid) / 2)
    return (
        _build_flow_bars(trades, interval)
        .groupBy("symbol", utc_date("start").alias("trade_date"))
        .agg(count(spread).alias("two_sided_periods"), avg(spread).alias("spread_bps"))
    )


def estimate_flow_impact(trades: DataFrame, interval: int = 5 * MINUTE) -> DataFrame:
    """Estimate each symbol's monthly price impact in basis points per million of net buying (Kyle, 1985).

    This is Kyle's lambda: the least-squares slope, with no intercept, of bar returns on net order flow.
    """
    net_flow = col("flow")
    return_bps = col("move")
    return (
        _build_flow_bars(trades, interval)
        .withColumn("flow", (col("buy_value") - col("sell_value")) / MILLION)
        .withColumn("move", BASIS_POINTS * log_return())
        .filter(return_bps.isNotNull())
        .groupBy("symbol", format_month(utc_date("start")).alias("trade_month"))
        .agg(
            count("*").alias("periods"),
            try_divide(F.sum(net_flow * return_bps), F.sum(net_flow * net_flow)).alias(
                "bps_per_million"
            ),
        )
    )


def compute_flow_toxicity(trades: DataFrame, buckets_per_day: int = 50) -> DataFrame:
    """Compute each symbol's daily order flow toxicity (VPIN), from 0 to 1 (Easley, López de Prado and O'Hara, 2012).

    Trading is split into buckets of equal traded value, so active periods are sampled more often
    than quiet ones. A bucket's toxicity is its absolute order imbalance divided by its value.
    Market makers withdraw when it stays high, which makes it an early sign of a liquidity crisis.
    """
    window = Window.partitionBy("symbol")
    ordered_window = Window.partitionBy("symbol").orderBy("start")
    size = col("size")
    bucket = col("bucket")
    overlap = col("part")
    minute_bars = (
        _build_flow_bars(trades, MINUTE)
        .withColumn("lean", try_divide(col("buy_value") - col("sell_value"), "value"))
        .withColumn("trade_date", utc_date("start"))
        .withColumn(
            "opens_day",
            ~lag("trade_date").over(ordered_window).eqNullSafe(col("trade_date")),
        )
        .withColumn("until", F.sum("value").over(ordered_window))
        .withColumn(
            "size",
            F.sum("value").over(window)
            / (count_if("opens_day").over(window) * buckets_per_day),
        )
    )
    start_value = col("until") - col("value")
    bucket_ids = sequence(
        floor(try_divide(start_value, size)), floor(try_divide("until", size))
    )
    return (
        minute_bars.withColumn("bucket", explode(bucket_ids))
        .withColumn(
            "part",
            least("until", (bucket + 1) * size) - greatest(start_value, bucket * size),
        )
        .withColumn(
            "toxicity",
            F.abs(
                F.sum(overlap * col("lean")).over(
                    Window.partitionBy("symbol", "bucket")
                )
            )
            / size,
        )
        .groupBy("symbol", "trade_date")
        .agg(
            F.sum(overlap / size).alias("buckets"),
            clamp(
                try_divide(F.sum(overlap * col("toxicity")), F.sum(overlap)), 0.0, 1.0
            ).alias("toxicity"),
        )
    )


def order_sweeps(trades: DataFrame) -> DataFrame:
    """Find orders filled at multiple prices and compute their slippage. Fills are grouped by symbol, time and side."""
    order_key = ["trade_time", "symbol", "is_buyer_maker"]
    fills = filter_valid_trades(trades).filter(col("is_buyer_maker").isNotNull())
    slicer = RangeSlicer(fills, order_key)
    if slicer.has_large_group(order_key):
        price_levels = count_distinct("price")
    else:
        # Every order fits in one task, so use dense_rank to avoid the second shuffle of a distinct count.
        price_rank = dense_rank().over(Window.partitionBy(order_key).orderBy("price"))
        fills = slicer.by_group(fills, order_key).withColumn("level", price_rank)
        price_levels = F.max("level").cast("bigint")
    orders = fills.groupBy(order_key).agg(
        count("*").alias("fills"),
        price_levels.alias("price_levels"),
        F.sum("quantity").alias("quantity"),
        (F.sum("trade_value") / F.sum("quantity")).alias("average_price"),
        (F.max("price") - F.min("price")).alias("price_range"),
    )
    return orders.filter(col("price_levels") > 1).select(
        "symbol",
        "trade_time",
        when(col("is_buyer_maker"), "sell").otherwise("buy").alias("side"),
        *("fills", "price_levels", "quantity", "average_price"),
        try_divide(BASIS_POINTS * col("price_range"), "average_price").alias(
            "slippage_bps"
        ),
    )
