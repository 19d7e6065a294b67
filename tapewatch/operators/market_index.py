"""Hourly price index of the monitored markets, weighted by traded value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    max_by,
    product,
    sequence,
    unix_date,
)

from tapewatch.functions.columns import fill_null
from tapewatch.functions.epoch import DAY, HOUR, utc_month
from tapewatch.operators.bars import build_bars
from tapewatch.workspace import checkpoint_df


def market_index(
    trades: DataFrame, markets: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute the index level for every hour in which at least one constituent traded.

    Each month's constituents, weights and base prices come from the previous month. Months are
    chain-linked, so rebalancing alone never changes the index level.
    """
    bars = (
        build_bars(trades, HOUR)
        .join(markets, "symbol", "left_semi")
        .select("symbol", "start", "close", "value")
    )
    bars = checkpoint_df(bars.withColumn("month", utc_month("start")))
    constituents = bars.groupBy("symbol", add_months("month", 1).alias("month"))
    constituents = constituents.agg(
        F.sum("value").alias("weight"), max_by("close", "start").alias("base")
    )
    constituent_bars = bars.drop("value").join(constituents, ["symbol", "month"])
    seed_bars = constituents.withColumns(
        {"start": _date_to_micros(col("month")) - HOUR, "close": col("base")}
    )
    next_start = lead("start").over(
        Window.partitionBy("symbol", "month").orderBy("start")
    )
    levels = (
        constituent_bars.unionByName(seed_bars)
        .withColumn(
            "held_until",
            coalesce(next_start, _date_to_micros(add_months("month", 1))) - HOUR,
        )
        .withColumn("hour", explode(sequence("start", "held_until", lit(HOUR))))
        .groupBy("month", "hour")
        .agg(
            count("*").alias("members"),
            count_if(col("hour") == col("start")).alias("traded_members"),
            expr("try_divide(sum(weight * close / base), sum(weight)) AS growth"),
        )
        .filter(
            (col("traded_members") > 0) & (col("hour") >= _date_to_micros(col("month")))
        )
    )
    prior_growth = product("growth").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly = levels.groupBy("month").agg(max_by("growth", "hour").alias("growth"))
    monthly = monthly.select(
        "month", (base_level * fill_null(prior_growth, 1.0)).alias("starting_level")
    )
    return levels.join(monthly, "month").selectExpr(
        "timestamp_micros(hour) AS hour",
        "members",
        "traded_members",
        "starting_level * growth AS level",
    )


def _date_to_micros(date: Column) -> Column:
    return unix_date(date).cast("bigint") * DAY
