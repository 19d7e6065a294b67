"""Approximate aggregates from bounded-size sketches, where exact results would require shuffling all trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    xxhash64,
)

from tapewatch.functions.epoch import format_month, utc_date, utc_month
from tapewatch.operators.trades import filter_valid_trades

VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# An HLL sketch of 2 ** 14 registers takes 8 KB and has a standard error below 1%.
DISTINCT_SKETCH_BITS = 14

_MERGE_BUCKETS = 64


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each of ``value_cols`` into a KLL sketch per key.

    A hot key has a sketch in every input partition. These are merged within salt buckets first, so that
    no single task has to merge them all.
    """
    partial_sketches = (
        df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(*keys, "lane")
        .agg(
            *[
                kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)
                for name in value_cols
            ]
        )
    )
    merge_exprs = [
        kll_merge_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)
        for name in value_cols
    ]
    return partial_sketches.groupBy(*keys).agg(*merge_exprs)


def estimate_value_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of trade value per symbol and month."""
    valid_trades = filter_valid_trades(trades).withColumn(
        "month", utc_month("trade_time")
    )
    monthly_sketches = build_quantile_sketches(
        valid_trades, ["symbol", "month"], ["trade_value"]
    ).withColumnRenamed("trade_value", "sketch")
    return monthly_sketches.select(
        "symbol",
        format_month("month").alias("trade_month"),
        kll_sketch_get_n_double("sketch").alias("trade_count"),
        *[
            kll_sketch_get_quantile_double("sketch", lit(q)).alias(name)
            for name, q in VALUE_QUANTILES.items()
        ],
    )


def build_daily_price_sketches(trades: DataFrame) -> DataFrame:
    """Return the trade count and an HLL sketch of distinct prices per symbol and day."""
    sketch = hll_sketch_agg(xxhash64("price"), DISTINCT_SKETCH_BITS)
    return (
        filter_valid_trades(trades)
        .groupBy(utc_date("trade_time").alias("trade_date"), "symbol")
        .agg(count("*").alias("trade_count"), sketch.alias("prices"))
    )


def estimate_trailing_distinct_prices(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate the number of distinct prices over the trailing ``window_days`` by merging daily sketches."""
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(window_days)))))
        .withColumn("trade_date", date_add("trade_date", "days_later"))
        .groupBy("symbol", "trade_date")
        .agg(
            F.sum("trade_count").alias("week_trades"),
            hll_sketch_estimate(hll_union_agg("prices")).alias("price_levels"),
            F.min("days_later").alias("age"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )
