"""Correlation, lead-lag and beta measures of hourly returns across symbols."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    covar_pop,
    date_add,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tapewatch.functions.columns import fill_null
from tapewatch.functions.epoch import HOUR, utc_date, utc_month
from tapewatch.functions.numeric import clamp
from tapewatch.operators.watchlists import (
    rename_for_pair_side,
    get_lead_market,
    align_pair_series,
)

MIN_COMMON_HOURS = 5
TILE_SYMBOLS = 256

_SUMS = ("common_hours", "sum_a", "sum_b", "squares_a", "squares_b", "products")
# Squared deviations totalling less than this fraction of the sum of squares are rounding error in a constant series.
_CONSTANT_SHARE = 1e-13


def _is_non_constant(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def _pearson_corr(a: str = "log_return_a", b: str = "log_return_b") -> Column:
    """Return a group's Pearson correlation, or null for a short or constant series, where ``corr`` can fail."""
    correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return when(
        (count("*") >= MIN_COMMON_HOURS) & _is_non_constant(a) & _is_non_constant(b),
        correlation,
    )


def compute_rolling_correlation(
    hourly_returns: DataFrame, pairs: DataFrame, days: int = 7
) -> DataFrame:
    """Compute each pair's correlation over the trailing ``days``, for every date with an overlapping hour."""
    return (
        align_pair_series(pairs, hourly_returns, "start")
        .withColumn("days_later", explode(lit(list(range(days)))))
        .groupBy(
            "pair_id", date_add(utc_date("start"), "days_later").alias("trade_date")
        )
        .agg(
            count("*").alias("common_hours"),
            _pearson_corr().alias("correlation"),
            F.min("days_later").alias("age"),
        )
        .where(col("age") == 0)
        .drop("age")
    )


def compute_lead_lag_correlation(
    hourly_returns: DataFrame, pairs: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Compute each pair's cross-correlation at whole-hour lags. A positive lag means ``coin_a`` leads."""
    pair_lags = pairs.withColumn(
        "lag_hours", explode(lit(list(range(-max_lag, max_lag + 1))))
    )
    correlations = (
        pair_lags.join(rename_for_pair_side(hourly_returns, "a"), "coin_a")
        .withColumn("start_b", col("start_a") + col("lag_hours").cast("bigint") * HOUR)
        .join(rename_for_pair_side(hourly_returns, "b"), ["coin_b", "start_b"])
        .groupBy("pair_id", "lag_hours")
        .agg(count("*").alias("matched_hours"), _pearson_corr().alias("correlation"))
    )
    return pair_lags.join(correlations, ["pair_id", "lag_hours"], "left").select(
        "pair_id",
        "lag_hours",
        fill_null("matched_hours", 0).alias("matched_hours"),
        "correlation",
    )


def compute_market_beta(hourly_returns: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each symbol's beta as the least-squares slope of its returns on the lead market's returns."""
    lead_returns = rename_for_pair_side(
        hourly_returns.join(get_lead_market(markets), "symbol"), "lead", "start"
    )
    slope = try_divide(
        covar_pop("log_return", "log_return_lead"), var_pop("log_return_lead")
    )
    return (
        hourly_returns.join(lead_returns, "start")
        .where(col("symbol") != col("coin_lead"))
        .groupBy("symbol")
        .agg(
            count("*").alias("common_hours"),
            when(_is_non_constant("log_return_lead"), slope).alias("beta"),
            F.pow(_pearson_corr("log_return", "log_return_lead"), 2).alias("r_squared"),
        )
        .where(col("common_hours") >= MIN_COMMON_HOURS)
    )


def compute_pairwise_sums(hourly_returns: DataFrame) -> DataFrame:
    """Sum returns, squares and cross products over each symbol pair's overlapping hours, per ``month``.

    A self-join would produce one row per pair per hour, so this uses a blocked matrix product
    instead. Each task processes one month of two symbol tiles, about 744 by 512 values, and
    emits one row per pair. ``coin_a`` sorts before ``coin_b``. The input is read twice.
    """
    num_symbols = hourly_returns.agg(approx_count_distinct("symbol")).first()[0]
    num_tiles = max(1, math.ceil(num_symbols / TILE_SYMBOLS))
    tiled_returns = (
        hourly_returns.where(col("log_return").isNotNull())
        .withColumns(
            {
                "month": utc_month("start"),
                "tile": pmod(xxhash64("symbol"), lit(num_tiles)),
            }
        )
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {
                "low_tile": least("tile", "partner"),
                "high_tile": greatest("tile", "partner"),
            }
        )
    )
    schema = "month date, coin_a string, coin_b string, " + ", ".join(
        f"{name} double" for name in _SUMS
    )
    return tiled_returns.groupBy("month", "low_tile", "high_tile").applyInPandas(
        _compute_block_sums, schema
    )


def _compute_block_sums(block: pd.DataFrame) -> pd.DataFrame:
    matrix = block.pivot(
        index="start", columns="symbol", values="log_return"
    ).sort_index(axis="columns")
    symbols = matrix.columns.to_numpy()
    mask = matrix.notna().to_numpy(float)
    values = matrix.fillna(0.0).to_numpy()
    counts = mask.T @ mask
    sums = values.T @ mask
    squares = (values**2).T @ mask

    # Off-diagonal blocks emit only cross-tile pairs; pairs within a tile come from its diagonal block.
    tile_ids = block.groupby("symbol")["tile"].first().reindex(symbols).to_numpy()
    is_diagonal = block["low_tile"].iat[0] == block["high_tile"].iat[0]
    a, b = np.nonzero(
        np.triu((counts > 0) & (is_diagonal | (tile_ids[:, None] != tile_ids)), 1)
    )
    pair_sums = (
        counts[a, b],
        sums[a, b],
        sums[b, a],
        squares[a, b],
        squares[b, a],
        (values.T @ values)[a, b],
    )
    pair_keys = {
        "month": block["month"].iat[0],
        "coin_a": symbols[a],
        "coin_b": symbols[b],
    }
    return pd.DataFrame(pair_keys | dict(zip(_SUMS, pair_sums)))


def compute_pairwise_correlations(
    hourly_returns: DataFrame, per_month: bool = False
) -> DataFrame:
    """Compute each symbol pair's correlation over its overlapping hours; null if either series is constant."""
    keys = ["month", "coin_a", "coin_b"] if per_month else ["coin_a", "coin_b"]
    totals = (
        compute_pairwise_sums(hourly_returns)
        .groupBy(keys)
        .agg(*[F.sum(name).alias(name) for name in _SUMS])
    )
    n = col("common_hours")

    def centered_norm(side: str) -> Column:
        sum_sq_dev = col(f"squares_{side}") - F.pow(f"sum_{side}", 2) / n
        return when(
            sum_sq_dev > _CONSTANT_SHARE * col(f"squares_{side}"), sqrt(sum_sq_dev)
        )

    corr = try_divide(
        col("products") - col("sum_a") * col("sum_b") / n,
        centered_norm("a") * centered_norm("b"),
    )
    return totals.where(n >= MIN_COMMON_HOURS).select(
        *keys, n.cast("bigint"), clamp(corr, -1.0, 1.0).alias("correlation")
    )
