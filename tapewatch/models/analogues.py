"""Nearest-neighbour search for the historical windows most similar to each symbol's latest returns."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
)

from tapewatch.functions.epoch import HOUR
from tapewatch.operators.bars import non_null_returns
from tapewatch.operators.latest import get_top_n_per_key
from tapewatch.operators.trades import filter_complete_records, live_trade_time_micros
from tapewatch.workspace import checkpoint_df

PATTERNS_PER_BLOCK = 128
_MATCHES = "symbol string, match_symbol string, match_hour bigint, distance double, next_move double"


def find_historical_analogues(
    live: DataFrame, trades: DataFrame, length: int = 24, matches: int = 5
) -> DataFrame:
    """Find the exact nearest neighbours of each symbol's last ``length`` hourly returns among earlier windows of any coin.

    Each task compares one block of patterns with the sliding windows of one archived series and emits only its
    best matches. The size of a series is bounded by the number of hours in the archive.
    """
    ticks = filter_complete_records(live).withColumns(
        {"trade_time": live_trade_time_micros(), "trade_id": col("seq_no")}
    )
    latest_returns = get_top_n_per_key(
        non_null_returns(ticks, HOUR), ["symbol"], [desc("start")], length, "recency"
    )
    patterns = checkpoint_df(
        _collect_return_series(latest_returns).where(size("moves") == length)
    )
    block_count = max(math.ceil(patterns.count() / PATTERNS_PER_BLOCK), 1)
    blocks = patterns.groupBy(pmod(F.hash("symbol"), lit(block_count)).alias("block"))
    blocks = blocks.agg(
        collect_list(struct("symbol", col("hours")[0].alias("since"), "moves")).alias(
            "patterns"
        )
    )
    history = _collect_return_series(non_null_returns(trades, HOUR)).where(
        size("moves") > length
    )
    search_tasks = history.withColumn(
        "block", explode(sequence(lit(0), lit(block_count - 1)))
    )
    search_tasks = search_tasks.join(blocks, "block").repartition("symbol", "block")
    candidates = search_tasks.mapInPandas(
        partial(_find_nearest_windows, length, matches), _MATCHES
    )
    top_matches = get_top_n_per_key(
        candidates,
        ["symbol"],
        ["distance", "match_symbol", "match_hour"],
        matches,
        "rank",
    )
    match_hour = timestamp_micros("match_hour").alias("match_hour")
    return top_matches.select(
        "symbol", "rank", "match_symbol", match_hour, "distance", "next_move"
    )


def _collect_return_series(hourly_returns: DataFrame) -> DataFrame:
    sorted_returns = sort_array(collect_list(struct("start", "log_return")))
    return hourly_returns.groupBy("symbol").agg(
        sorted_returns["start"].alias("hours"),
        sorted_returns["log_return"].alias("moves"),
    )


def _find_nearest_windows(
    length: int, matches: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for series in batch.itertuples():
            windows = sliding_window_view(series.moves, length)
            match_rows = []
            for pattern in series.patterns:
                earlier_windows = windows[
                    : series.hours[length:].searchsorted(pattern["since"])
                ]
                distances = np.sqrt(
                    ((earlier_windows - pattern["moves"]) ** 2).sum(axis=1)
                )
                for start in distances.argsort(kind="stable")[:matches]:
                    hour = series.hours[start + length - 1]
                    next_move = np.exp(series.moves[start + length])
                    match_rows.append(
                        (
                            pattern["symbol"],
                            series.symbol,
                            hour,
                            distances[start],
                            next_move,
                        )
                    )
            if match_rows:
                yield pd.DataFrame(
                    match_rows,
                    columns=[
                        "symbol",
                        "match_symbol",
                        "match_hour",
                        "distance",
                        "next_move",
                    ],
                )
