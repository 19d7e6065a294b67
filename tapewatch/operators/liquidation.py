"""Estimate how long a position takes to liquidate, and at what price."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros

from tapewatch.functions.epoch import HOUR, period_start
from tapewatch.operators.bars import build_bars
from tapewatch.operators.ordered import RunningTotal, with_running_totals
from tapewatch.operators.trades import filter_valid_trades
from tapewatch.workspace import checkpoint_df, prepare_lookup_side

POSITION_SIZES_USD = (1000, 10_000, 100_000)
_LIQUIDATION_KEY = ["symbol", "hour", "position_usd"]
_FULL_HOURS_SCHEMA = (
    "symbol string, hour bigint, position_usd int, start bigint, last_time bigint, "
    "trade_count bigint, value double, volume double, low double"
)


def liquidation_horizon(
    trades: DataFrame, positions: Sequence[int] = POSITION_SIZES_USD, multiple: int = 10
) -> DataFrame:
    """Compute the liquidation end time and the average and worst price, starting from each traded hour.

    A liquidation ends once the cumulative traded value reaches ``multiple`` times the position size.
    Full hours are aggregated from hourly bars; only the final hour is evaluated trade by trade.
    """

    def aggregate_full_hours(symbol_bars: pd.DataFrame) -> pd.DataFrame:
        sorted_bars = symbol_bars.sort_values("start", ignore_index=True)
        return pd.concat(
            [
                _accumulate_full_hours(sorted_bars, size * multiple).assign(
                    position_usd=size
                )
                for size in positions
            ]
        )

    hourly_bars = build_bars(trades, HOUR, F.max("trade_time").alias("last_time")).drop(
        "open", "close", "high"
    )
    full_hours = checkpoint_df(
        hourly_bars.groupBy("symbol").applyInPandas(
            aggregate_full_hours, _FULL_HOURS_SCHEMA
        )
    )
    running_totals = {
        "more_trades": RunningTotal(F.sum, lit(1)),
        "more_value": RunningTotal(F.sum, col("trade_value")),
        "more_volume": RunningTotal(F.sum, col("quantity")),
        "least_price": RunningTotal(F.min, col("price")),
    }
    trades_with_hour = filter_valid_trades(trades).withColumn(
        "start", period_start("trade_time", HOUR)
    )
    # A different summation order can miss the target by a rounding error, so also stop at the hour's last trade.
    is_liquidated = expr(
        f"value + more_value >= position_usd * {float(multiple)} OR trade_time = last_time"
    )
    final_hours = (
        with_running_totals(
            trades_with_hour, ["start", "symbol"], "trade_time", running_totals
        )
        .join(
            prepare_lookup_side(full_hours.where("start IS NOT NULL")),
            ["start", "symbol"],
        )
        .where(is_liquidated)
        .groupBy(_LIQUIDATION_KEY)
        .agg(
            F.min("trade_time").alias("end_time"),
            *[
                F.min(name).alias(name)
                for name in ("more_trades", "more_value", "more_volume")
            ],
            F.max("least_price").alias("least_price"),
        )
    )
    liquidations = full_hours.join(final_hours, _LIQUIDATION_KEY, "left").fillna(
        0, ["more_trades", "more_value", "more_volume"]
    )
    return liquidations.withColumn("hour", timestamp_micros("hour")).selectExpr(
        *_LIQUIDATION_KEY,
        "end_time",
        "trade_count + more_trades AS trade_count",
        "(value + more_value) / (volume + more_volume) AS average_price",
        "least(low, least_price) AS worst_price",
    )


def _accumulate_full_hours(bars: pd.DataFrame, target_value: float) -> pd.DataFrame:
    """Aggregate the longest run from each bar whose total value is below ``target_value``, using binary lifting."""
    combiners = {
        "trade_count": np.add,
        "value": np.add,
        "volume": np.add,
        "low": np.minimum,
    }
    num_bars = len(bars)
    levels = [{name: np.append(bars[name], np.inf) for name in combiners}]
    for power in range(num_bars.bit_length()):
        jump_idx, prev = (
            np.minimum(np.arange(num_bars + 1) + 2**power, num_bars),
            levels[-1],
        )
        levels.append(
            {
                name: combine(prev[name], prev[name][jump_idx])
                for name, combine in combiners.items()
            }
        )
    totals = {
        name: np.full(num_bars, np.inf if name == "low" else 0.0) for name in combiners
    }
    end_idx = np.arange(num_bars)
    for power, level in reversed(list(enumerate(levels))):
        below_target = totals["value"] + level["value"][end_idx] < target_value
        for name, combine in combiners.items():
            combine(
                totals[name], level[name][end_idx], out=totals[name], where=below_target
            )
        end_idx[below_target] += 2**power
    final_hours = (
        bars[["start", "last_time"]]
        .astype("Int64")
        .reindex(end_idx)
        .reset_index(drop=True)
    )
    return final_hours.assign(
        symbol=bars["symbol"], hour=bars["start"], **totals
    ).astype({"trade_count": int})
