"""Mergeable trade statistics, so that every view can be built from one pass over the trades.

Hourly statistics roll up into monthly ones, and a new file's statistics merge into the stored ones.
A view only computes the aggregates it selects, because the optimizer prunes the rest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import StructType

from tapewatch.functions.columns import ColumnOrName
from tapewatch.functions.epoch import HOUR, format_month, period_start, utc_month
from tapewatch.operators.trades import trade_sort_key, trade_value
from tapewatch.workspace import prepare_lookup_side

_MEASURES = ("price", "value")
_TRADE_SORT_KEY_TYPE = "struct<trade_time: bigint, trade_id: bigint, price: double>"

# The *_scatter columns hold the sum of squared deviations from the mean (M2).
STATISTICS_SCHEMA = (
    "trade_count bigint, quantity_sum double, first_time bigint, last_time bigint, "
    f"first_trade {_TRADE_SORT_KEY_TYPE}, last_trade {_TRADE_SORT_KEY_TYPE}, "
    "price_count bigint, price_sum double, price_min double, price_max double, price_scatter double, "
    "value_count bigint, value_sum double, value_min double, value_max double, value_scatter double"
)
# These columns force a sort aggregation, which is several times slower than a hash aggregation.
BOUNDARY_TRADE_COLUMNS = ("first_trade", "last_trade")

# Merge functions for the non-additive statistics.
_MIN_MAX_AGGREGATES = {
    **dict.fromkeys(("first_time", "first_trade", "price_min", "value_min"), F.min),
    **dict.fromkeys(("last_time", "last_trade", "price_max", "value_max"), F.max),
}


def compute_trade_statistics(trades: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate trades into the ``STATISTICS_SCHEMA`` columns. Each aggregate ignores nulls independently."""
    aggregates = [
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("quantity_sum"),
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
        F.min(trade_sort_key()).alias("first_trade"),
        F.max(trade_sort_key()).alias("last_trade"),
    ]
    for measure in _MEASURES:
        aggregates += [
            F.count(measure).alias(f"{measure}_count"),
            F.sum(measure).alias(f"{measure}_sum"),
            F.min(measure).alias(f"{measure}_min"),
            F.max(measure).alias(f"{measure}_max"),
            (var_pop(measure) * F.count(measure)).alias(f"{measure}_scatter"),
        ]
    return trades.withColumn("value", trade_value()).groupBy(*keys).agg(*aggregates)


def merge_statistics(partial_stats: DataFrame, *keys: str) -> DataFrame:
    """Merge the statistics of disjoint sets of trades by ``keys``, skipping columns absent from the input.

    Adds the within-group and between-group sums of squared deviations. Unlike a raw sum of
    squares, this is numerically stable when prices are large and their variance is small.
    """
    key_window = Window.partitionBy(*keys)
    scatter_exprs = {}
    for measure in _MEASURES:
        count_col = f"{measure}_count"
        sum_col = f"{measure}_sum"
        scatter_col = f"{measure}_scatter"
        mean_delta = mean(measure) - try_divide(
            F.sum(sum_col).over(key_window), F.sum(count_col).over(key_window)
        )
        scatter_exprs[scatter_col] = col(scatter_col) + col(count_col) * F.pow(
            mean_delta, 2
        )
    available_columns = [
        name
        for name in StructType.fromDDL(STATISTICS_SCHEMA).names
        if name in partial_stats.columns
    ]
    aggregates = [
        _MIN_MAX_AGGREGATES.get(name, F.sum)(name).alias(name)
        for name in available_columns
    ]
    return partial_stats.withColumns(scatter_exprs).groupBy(*keys).agg(*aggregates)


def compute_hourly_statistics(trades: DataFrame) -> DataFrame:
    """Compute statistics per ``symbol`` and hour ``start``, excluding ``BOUNDARY_TRADE_COLUMNS``.

    Trades without a timestamp have a null ``start``.
    """
    return compute_trade_statistics(
        trades, period_start("trade_time", HOUR).alias("start"), "symbol"
    ).drop(*BOUNDARY_TRADE_COLUMNS)


def compute_monthly_statistics(trades: DataFrame, *keys: str) -> DataFrame:
    """Compute statistics per ``symbol``, ``trade_month`` and ``keys``. A null timestamp gives a null month."""
    statistics = compute_trade_statistics(
        trades, utc_month("trade_time").alias("trade_month"), "symbol", *keys
    )
    return statistics.withColumn("trade_month", format_month("trade_month"))


def compute_monthly_statistics_two_pass(trades: DataFrame) -> DataFrame:
    """Compute monthly statistics in two passes, excluding trades without a timestamp.

    Only the trades at each month's first and last timestamp are sorted.
    """
    monthly_stats = compute_monthly_statistics(trades).drop(*BOUNDARY_TRADE_COLUMNS)
    boundary_times = monthly_stats.withColumn(
        "trade_time", explode(array_distinct(array("first_time", "last_time")))
    )
    boundary_groups = trades.join(
        prepare_lookup_side(boundary_times), ["symbol", "trade_time"]
    ).groupBy(monthly_stats.columns)
    return boundary_groups.agg(
        F.min(trade_sort_key()).alias("first_trade"),
        F.max(trade_sort_key()).alias("last_trade"),
    )


def roll_up_hourly_to_monthly(
    hourly_stats: DataFrame, boundary_trades: DataFrame
) -> DataFrame:
    """Roll up hourly statistics by month. ``boundary_trades`` must include each month's first and last trade."""
    month_keys = ["symbol", "trade_month"]
    monthly_stats = merge_statistics(
        hourly_stats.withColumn("trade_month", format_month(utc_month("start"))),
        *month_keys,
    )
    return monthly_stats.join(
        compute_monthly_statistics(boundary_trades).select(
            *month_keys, *BOUNDARY_TRADE_COLUMNS
        ),
        month_keys,
        "left",
    )


def mean(measure: str) -> Column:
    """Return the mean of ``"price"`` or ``"value"``."""
    return try_divide(f"{measure}_sum", f"{measure}_count")


def sample_variance(measure: str) -> Column:
    """Return the sample variance of ``"price"`` or ``"value"``.

    The result is null for fewer than two values, and exactly 0 if all values are equal.
    """
    count = col(f"{measure}_count")
    sum_squared_deviations = when(
        col(f"{measure}_min") == col(f"{measure}_max"), 0.0
    ).otherwise(col(f"{measure}_scatter"))
    return when(count > 1, sum_squared_deviations / (count - 1))


def volume_weighted_price() -> Column:
    """Return the VWAP: total value divided by total quantity, or null if the quantity is zero."""
    return try_divide("value_sum", "quantity_sum")
