"""Wash trade screening based on matching buys and sells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tapewatch.functions.epoch import MINUTE, format_month, utc_month
from tapewatch.functions.numeric import floor_div
from tapewatch.operators.trades import filter_valid_trades
from tapewatch.workspace import checkpoint_df, prepare_lookup_side, prepare_shuffle_side

_LEVEL = ["symbol", "quantity", "period", "is_buyer_maker", "price"]
_BLOCK = ["symbol", "block"]
_PERIODS_PER_BLOCK = 60
# Skew threshold: one task sorts a whole block, at about 100 bytes per trade. Affects task balance, never results.
_CROWDED_BLOCK = 500_000


def flag_mirrored_trades(
    trades: DataFrame, max_gap: int = MINUTE, max_price_ratio: float = 1.001
) -> DataFrame:
    """Flag trades with an opposite-side trade of the same quantity within ``max_gap`` and ``max_price_ratio``.

    Avoids a trade-level self-join. Trades are bucketed into periods of length ``max_gap``, and each price level
    is aggregated to its first and last timestamp, which determine whether it matches a trade in the same or an
    adjacent period. Matching is symmetric, so the levels can exclude trades with no counterpart at any price.
    """
    valid_trades = filter_valid_trades(trades).withColumn(
        "period", floor_div("trade_time", max_gap)
    )
    levels = checkpoint_df(_find_candidate_levels(valid_trades, max_gap))
    opposite_levels = levels.withColumn("step", explode(lit([-1, 0, 1]))).selectExpr(
        "symbol",
        "quantity",
        "period + step AS period",
        "NOT is_buyer_maker AS is_buyer_maker",
        "price AS other_price",
        "if(step <= 0, since, NULL) AS since",
        "if(step >= 0, until, NULL) AS until",
    )
    match_intervals = (
        levels.select(_LEVEL)
        .join(prepare_shuffle_side(opposite_levels), _LEVEL[:-1])
        .filter(
            greatest("price", "other_price")
            <= max_price_ratio * least("price", "other_price")
        )
        .groupBy(_LEVEL)
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    is_mirrored = expr(
        "coalesce(trade_time >= since OR trade_time <= until, false) AS mirrored"
    )
    return valid_trades.join(
        prepare_lookup_side(match_intervals), _LEVEL, "left"
    ).select(*trades.columns, "trade_value", is_mirrored)


def wash_trade_screen(trades: DataFrame) -> DataFrame:
    """Count mirrored trades per symbol and month, with their share of traded value and the other trades' mean value."""
    is_mirrored = col("mirrored")
    value = col("trade_value")
    monthly_groups = flag_mirrored_trades(trades).groupBy(
        "symbol", utc_month("trade_time").alias("trade_month")
    )
    return monthly_groups.agg(
        count("*").alias("trade_count"),
        count_if(is_mirrored).alias("mirrored_trades"),
        coalesce(
            try_divide(F.sum(when(is_mirrored, value)), F.sum(value)), lit(0.0)
        ).alias("mirrored_share"),
        avg(when(~is_mirrored, value)).alias("clean_average_trade_value"),
    ).withColumn("trade_month", format_month("trade_month"))


def _find_candidate_levels(trades: DataFrame, max_gap: int) -> DataFrame:
    """Return the price levels of potentially mirrored trades. A level at a block boundary may appear twice.

    Each symbol's trades are partitioned into time blocks, padded by one period on each side, and trades without
    a counterpart are dropped per block. Skewed blocks skip this filter and are aggregated across many tasks.
    """
    block_ids = sequence(
        *[floor_div(col("period") + offset, _PERIODS_PER_BLOCK) for offset in (-1, 1)]
    )
    block_trades = trades.filter(
        col("symbol").isNotNull() & col("is_buyer_maker").isNotNull()
    ).select(
        "symbol",
        "quantity",
        "trade_time",
        "price",
        "is_buyer_maker",
        explode(block_ids).alias("block"),
    )
    skewed_blocks = prepare_lookup_side(
        block_trades.groupBy(_BLOCK).count().filter(col("count") > _CROWDED_BLOCK)
    )
    candidates = _find_opposite_side_trades(
        block_trades.join(skewed_blocks, _BLOCK, "left_anti"), max_gap
    )
    return _aggregate_price_levels(candidates, max_gap).unionByName(
        _aggregate_price_levels(
            block_trades.join(skewed_blocks, _BLOCK, "left_semi"), max_gap
        )
    )


def _find_opposite_side_trades(block_trades: DataFrame, max_gap: int) -> DataFrame:
    """Keep trades whose block has an opposite-side trade of the same quantity within ``max_gap``, at any price."""
    trade_time = col("trade_time")
    time_window = Window.partitionBy(*_BLOCK, "quantity").orderBy("trade_time")

    def gap_to_nearest(side_predicate: str) -> Column:
        previous_time, next_time = (
            expr(f"{window_func}(if({side_predicate}, trade_time, NULL)) IGNORE NULLS")
            for window_func in ("lag", "lead")
        )
        return least(
            trade_time - previous_time.over(time_window),
            next_time.over(time_window) - trade_time,
        )

    gap = when(col("is_buyer_maker"), gap_to_nearest("NOT is_buyer_maker")).otherwise(
        gap_to_nearest("is_buyer_maker")
    )
    # Consecutive trades are similar, so partitioning by block compresses better than partitioning by quantity.
    return (
        block_trades.repartition(*_BLOCK)
        .withColumn("gap", gap)
        .filter(col("gap") <= max_gap)
    )


def _aggregate_price_levels(block_trades: DataFrame, max_gap: int) -> DataFrame:
    time_bounds = (F.min("trade_time") - max_gap).alias("since"), (
        F.max("trade_time") + max_gap
    ).alias("until")
    return (
        block_trades.withColumn("period", floor_div("trade_time", max_gap))
        .groupBy("block", *_LEVEL)
        .agg(*time_bounds)
    )
