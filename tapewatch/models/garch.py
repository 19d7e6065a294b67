"""GARCH(1,1) with variance targeting, to estimate each symbol's volatility persistence."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tapewatch.functions.epoch import HOUR
from tapewatch.operators.bars import build_bars
from tapewatch.session import get_shuffle_partitions

MIN_RETURNS = 30
MAX_PERSISTENCE = 0.999

_FIT_SCHEMA = (
    "symbol string, return_count bigint, mean_square double, alpha double, beta double"
)
# Coarse-to-fine grid search: cover the valid (alpha, beta) range, then refine around the best pair.
_GRID_STEPS = (0.05, 0.005)


def fit_garch(trades: DataFrame) -> DataFrame:
    """Fit ``alpha`` and ``beta`` to each symbol's hourly returns by Gaussian maximum likelihood.

    Spark aggregates the trades to hourly closes, at most 8,760 per symbol and year. The variance recursion
    is sequential, so each symbol is fitted in a single task, vectorised over the parameter grid.
    """
    # The series are small but expensive to fit, so repartition explicitly to stop AQE from coalescing partitions.
    closes = build_bars(trades, HOUR).repartition(
        get_shuffle_partitions(trades.sparkSession), "symbol"
    )
    return (
        closes.select("symbol", "start", "close")
        .groupBy("symbol")
        .applyInPandas(_fit_symbol, _FIT_SCHEMA)
    )


def _fit_symbol(series: pd.DataFrame) -> pd.DataFrame:
    closes = series.sort_values("start")["close"].to_numpy()
    squared_returns = np.log(closes[1:] / closes[:-1]) ** 2
    if len(squared_returns) < MIN_RETURNS or not squared_returns.any():
        return pd.DataFrame()
    best_params = np.array([0.5, 0.5])
    for step in _GRID_STEPS:
        grid = (
            best_params[:, None] + step * np.mgrid[-10:11, -10:11].reshape(2, -1)
        ).round(6)
        grid = np.abs(
            grid[:, (grid >= 0).all(axis=0) & (grid.sum(axis=0) <= MAX_PERSISTENCE)]
        )
        best_params = grid[
            :, _compute_losses(squared_returns / squared_returns.mean(), *grid).argmin()
        ]
    return pd.DataFrame(
        [
            (
                series["symbol"].iat[0],
                len(squared_returns),
                squared_returns.mean(),
                *best_params,
            )
        ]
    )


def _compute_losses(
    squared_returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Return the total loss of each (alpha, beta) candidate. ``squared_returns`` must be scaled to a mean of 1."""
    variance = np.ones_like(alpha)
    loss = np.zeros_like(alpha)
    omega = 1 - alpha - beta
    for squared_return in squared_returns:
        loss += np.log(variance) + squared_return / variance
        variance = omega + alpha * squared_return + beta * variance
    return loss
