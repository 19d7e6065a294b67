"""Historical baselines: the monthly metrics that live trading is compared against."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    try_divide,
    weekday,
)

from tapewatch.functions.epoch import (
    DAY,
    HOUR,
    format_month,
    month_index,
    utc_date,
    utc_month,
)
from tapewatch.functions.numeric import truncating_div
from tapewatch.operators.bars import build_bars
from tapewatch.operators.statistics import (
    mean,
    compute_monthly_statistics,
    compute_trade_statistics,
    volume_weighted_price,
)
from tapewatch.operators.trades import filter_valid_trades
from tapewatch.operators.views import join_monthly_views

BASELINE_METRICS = ("vwap", "average_trade_value", "monthly_volume", "high", "low")


def compute_baselines_from_trades(trades: DataFrame) -> DataFrame:
    """Compute baseline metrics for every symbol and month directly from trades."""
    return compute_monthly_statistics(trades).select(
        "symbol",
        "trade_month",
        volume_weighted_price().alias("vwap"),
        mean("value").alias("average_trade_value"),
        col("quantity_sum").alias("monthly_volume"),
        col("price_max").alias("high"),
        col("price_min").alias("low"),
    )


def compute_baselines_from_views(
    vwap: DataFrame, liquidity: DataFrame, ohlcv: DataFrame
) -> DataFrame:
    """Compute baseline metrics for every symbol and month by joining three published views."""
    joined = join_monthly_views(
        vwap, liquidity, ohlcv.withColumnRenamed("volume", "monthly_volume")
    )
    return joined.select("symbol", "trade_month", *BASELINE_METRICS)


def select_baselines(
    baselines: DataFrame, defaults: DataFrame, month: str | None = None
) -> DataFrame:
    """Select each symbol's baseline for ``month``, or its latest if omitted. Missing metrics fall back to ``defaults``."""
    candidates = baselines.filter(
        col("trade_month").isNotNull() if month is None else col("trade_month") == month
    )
    latest_baselines = candidates.groupBy("symbol").agg(
        F.max("trade_month").alias("trade_month"),
        *[
            max_by(name, "trade_month").alias(f"measured_{name}")
            for name in BASELINE_METRICS
        ],
    )
    return latest_baselines.join(defaults, "symbol", "full_outer").select(
        "symbol",
        "trade_month",
        *[coalesce(f"measured_{name}", name).alias(name) for name in BASELINE_METRICS],
    )


def compute_baseline_drift(trades: DataFrame) -> DataFrame:
    """Compute each symbol's baseline ratios against the previous calendar month, and its market share."""
    monthly_stats = compute_trade_statistics(
        filter_valid_trades(trades), utc_month("trade_time").alias("month"), "symbol"
    ).withColumns(
        {"vwap": volume_weighted_price(), "average_trade_value": mean("value")}
    )
    previous_month_window = (
        Window.partitionBy("symbol").orderBy(month_index("month")).rangeBetween(-1, -1)
    )
    return monthly_stats.select(
        "symbol",
        format_month("month").alias("trade_month"),
        "vwap",
        "average_trade_value",
        try_divide("vwap", F.max("vwap").over(previous_month_window)).alias(
            "vwap_ratio"
        ),
        try_divide(
            "average_trade_value",
            F.max("average_trade_value").over(previous_month_window),
        ).alias("trade_value_ratio"),
        try_divide(
            "value_sum", F.sum("value_sum").over(Window.partitionBy("month"))
        ).alias("market_share"),
    )


def compute_weekly_profile(trades: DataFrame) -> DataFrame:
    """Compute a seasonal baseline of each symbol's activity by weekday (1 is Monday) and hour of day."""
    weekday_hour_stats = (
        build_bars(trades, HOUR)
        .groupBy(
            "symbol",
            (weekday(utc_date("start")) + 1).alias("weekday"),
            truncating_div(pmod("start", lit(DAY)), HOUR)
            .cast("int")
            .alias("hour_of_day"),
        )
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.sum("value").alias("value"),
            count("*").alias("days"),
        )
    )
    return weekday_hour_stats.select(
        "symbol",
        "weekday",
        "hour_of_day",
        "trade_count",
        (col("value") / col("trade_count")).alias("average_trade_value"),
        col("days").alias("active_days"),
        try_divide("value", F.sum("value").over(Window.partitionBy("symbol"))).alias(
            "value_share"
        ),
    )
