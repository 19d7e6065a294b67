"""Reconcile and merge the archive with the live stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    try_divide,
)

from tapewatch.functions.epoch import DAY, period_start, utc_date
from tapewatch.operators.trades import (
    filter_complete_records,
    live_trade_time_micros,
    trade_value,
)


def reconcile(trades: DataFrame, live: DataFrame) -> DataFrame:
    """Count matched, differing, archive-only and live-only trades per symbol, on dates present in both sources.

    The shared dates are collected first and pushed down to the scans, so that only the overlap is shuffled.
    Both sources are then unioned and grouped, which avoids join fan-out from duplicates.
    """
    sources = [
        filter_complete_records(df).filter(col("trade_id").isNotNull())
        for df in (trades, live.withColumn("trade_time", live_trade_time_micros()))
    ]
    day = period_start("trade_time", DAY)
    archived_days, live_days = (
        source.select(day.alias("day")).distinct() for source in sources
    )
    # Safe to collect: at most one value per calendar day.
    shared_days = [row.day for row in archived_days.intersect(live_days).collect()]
    in_range = col("trade_time").between(
        min(shared_days, default=0), max(shared_days, default=0) + DAY - 1
    )
    archived, streamed = (
        source.filter(in_range & day.isin(shared_days)).select(
            "symbol",
            utc_date("trade_time").alias("trade_date"),
            "trade_id",
            "price",
            "quantity",
        )
        for source in sources
    )
    combined = archived.withColumn("is_live", lit(False)).unionByName(
        streamed.withColumn("is_live", lit(True))
    )

    in_archive = col("in_archive")
    in_live = col("in_live")
    is_matched = col("agreed")
    versions = combined.groupBy(
        "symbol", "trade_date", "trade_id", "price", "quantity"
    ).agg(
        bool_or(~col("is_live")).alias("in_archive"),
        bool_or("is_live").alias("in_live"),
    )
    per_trade = versions.groupBy("symbol", "trade_date", "trade_id").agg(
        bool_or(in_archive & in_live).alias("agreed"),
        bool_or(in_archive).alias("in_archive"),
        bool_or(in_live).alias("in_live"),
    )
    return per_trade.groupBy("symbol", "trade_date").agg(
        count_if(is_matched).alias("matched"),
        count_if(in_archive & in_live & ~is_matched).alias("differing"),
        count_if(~in_live).alias("archive_only"),
        count_if(~in_archive).alias("live_only"),
    )


def merge_daily_history(trades: DataFrame, live: DataFrame) -> DataFrame:
    """Build daily aggregates from the archive and, after its last timestamp, the latest live write per symbol and time."""
    archived = filter_complete_records(trades)
    live_writes = filter_complete_records(live).withColumn(
        "trade_time", live_trade_time_micros()
    )
    cutoff = archived.agg(F.max("trade_time")).scalar()
    live_items = (
        live_writes.filter(coalesce(col("trade_time") > cutoff, lit(True)))
        .groupBy("symbol", "trade_time")
        .agg(
            max_by("price", "seq_no").alias("price"),
            max_by("quantity", "seq_no").alias("quantity"),
        )
    )
    combined = archived.select(*live_items.columns, lit(False).alias("is_live"))
    combined = combined.unionByName(live_items.withColumn("is_live", lit(True)))
    return combined.groupBy("symbol", utc_date("trade_time").alias("trade_date")).agg(
        count_if(~col("is_live")).alias("batch_trades"),
        count_if("is_live").alias("live_items"),
        F.sum("quantity").alias("volume"),
        try_divide(F.sum(trade_value()), F.sum("quantity")).alias("vwap"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    )
