"""Row-level preparation of archived and live trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, timestamp_micros

from tapewatch.functions.epoch import MILLISECOND, format_month, utc_date, utc_hour

# Sort order of archived trades. Neither timestamps nor IDs are unique, so price is the final tiebreaker.
TRADE_SORT_COLUMNS = ("trade_time", "trade_id", "price")


def trade_value() -> Column:
    """Return the trade value in the quote currency."""
    return col("price") * col("quantity")


def trade_sort_key() -> Column:
    """Return a struct that sorts trades chronologically. A group's minimum holds its open, the maximum its close."""
    return struct(*TRADE_SORT_COLUMNS)


def live_trade_time_micros() -> Column:
    """Convert a live record's ``trade_time`` from milliseconds to microseconds to match the archive."""
    return col("trade_time") * MILLISECOND


def enrich(trades: DataFrame) -> DataFrame:
    """Add ``timestamp``, ``trade_date``, ``trade_month``, ``hour`` and ``trade_value`` to archived trades."""
    return trades.withColumns(
        {
            "timestamp": timestamp_micros("trade_time"),
            "trade_date": utc_date("trade_time"),
            "trade_month": format_month(utc_date("trade_time")),
            "hour": utc_hour("trade_time"),
            "trade_value": trade_value(),
        }
    )


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a timestamp and a positive price and quantity, and add ``trade_value``."""
    is_valid = (
        col("trade_time").isNotNull() & (col("price") > 0) & (col("quantity") > 0)
    )
    return trades.filter(is_valid).withColumn("trade_value", trade_value())


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Drop rows with a null symbol, price, quantity or trade time."""
    for name in ("symbol", "price", "quantity", "trade_time"):
        records = records.filter(col(name).isNotNull())
    return records
