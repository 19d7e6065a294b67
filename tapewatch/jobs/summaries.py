"""Pre-aggregated archive tables for charts and queries that shouldn't scan raw trades."""

from pyspark.sql import DataFrame

from tapewatch.operators.bars import build_candles
from tapewatch.operators.sketches import build_daily_price_sketches
from tapewatch.sources.tables import publish_table


def publish_candles(trades: DataFrame, output_path: str) -> DataFrame:
    """Write minute, hour and day candles to ``candles``, partitioned by resolution, and return them."""
    return publish_table(build_candles(trades), f"{output_path}/candles", "resolution")


def publish_price_sketches(trades: DataFrame, output_path: str) -> DataFrame:
    """Write sketches of distinct prices per symbol and day to ``price_sketches`` and return them."""
    return publish_table(
        build_daily_price_sketches(trades), f"{output_path}/price_sketches"
    )
