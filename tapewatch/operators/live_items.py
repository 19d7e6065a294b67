"""Live table items: conversion from trades, last-write-wins deduplication and TTL expiry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, max_by, when

from tapewatch.functions.epoch import format_iso_timestamp, utc_date
from tapewatch.functions.numeric import truncating_div
from tapewatch.operators.trades import (
    filter_complete_records,
    live_trade_time_micros,
    trade_value,
)

ITEM_KEY = ("symbol", "trade_time")
TTL_SECONDS = 86_400


def to_items(
    records: DataFrame, ttl_seconds: int = TTL_SECONDS, now: Column | None = None
) -> DataFrame:
    """Add ``volume_usd``, ``ttl`` (expiry in epoch seconds) and ``updated_at`` (write time) to trade records."""
    return records.withColumns(
        {
            "volume_usd": trade_value(),
            "ttl": truncating_div("trade_time", 1000) + ttl_seconds,
            "updated_at": format_iso_timestamp(
                current_timestamp() if now is None else now
            ),
        }
    )


def is_expired(as_of: int) -> Column:
    """Check whether ``ttl`` is earlier than ``as_of`` (epoch seconds). Items with a null ``ttl`` never expire."""
    return col("ttl").isNotNull() & (col("ttl") < as_of)


def build_expiry_report(items: DataFrame, as_of: int) -> DataFrame:
    """Summarize the expired and retained items per symbol at ``as_of``."""
    expired = is_expired(as_of)
    return items.groupBy("symbol").agg(
        count_if(expired).alias("expired_items"),
        count_if(~expired).alias("kept_items"),
        F.min(when(~expired, col("trade_time"))).alias("oldest_kept_time"),
        F.sum(when(~expired, col("volume_usd")))
        .cast("double")
        .alias("kept_volume_usd"),
    )


def get_latest_writes(write_log: DataFrame) -> DataFrame:
    """Return the latest write per key, with the count and total value of all writes to that key."""
    latest_writes = (
        filter_complete_records(write_log)
        .groupBy(*ITEM_KEY)
        .agg(
            F.max("seq_no").alias("seq_no"),
            *[
                max_by(name, "seq_no").alias(name)
                for name in ("price", "quantity", "trade_id")
            ],
            count("*").alias("writes"),
            F.sum(trade_value()).alias("written_volume_usd"),
        )
    )
    return latest_writes.withColumns(
        {"volume_usd": trade_value(), "trade_date": utc_date(live_trade_time_micros())}
    )


def build_overwrite_report(latest_writes: DataFrame) -> DataFrame:
    """Report the traded value lost to same-millisecond overwrites, per symbol and day."""
    return latest_writes.groupBy("symbol", "trade_date").agg(
        F.sum("writes").alias("writes"),
        count("*").alias("kept_items"),
        F.sum("volume_usd").alias("kept_volume_usd"),
        F.sum(col("written_volume_usd") - col("volume_usd")).alias(
            "overwritten_volume_usd"
        ),
    )
