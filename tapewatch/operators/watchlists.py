"""Helpers for joining per-symbol results to the monitor's market and pair watchlists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    row_number,
    sequence,
)


def get_lead_market(markets: DataFrame) -> DataFrame:
    """Return the first ``symbol`` in display order."""
    return markets.orderBy("list_pos", "symbol").limit(1).select("symbol")


def explode_pair_legs(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per distinct coin, with that coin as ``symbol``."""
    return pairs.withColumn(
        "symbol", explode(array_distinct(array("coin_a", "coin_b")))
    )


def rename_for_pair_side(per_symbol: DataFrame, side: str, *keys: str) -> DataFrame:
    """Rename ``symbol`` to ``coin_a`` or ``coin_b``, and add the same suffix to all other columns except ``keys``."""
    column_mapping = {
        name: f"{name}_{side}" for name in per_symbol.columns if name not in keys
    }
    return per_symbol.withColumnsRenamed({**column_mapping, "symbol": f"coin_{side}"})


def join_both_coins(pairs: DataFrame, per_symbol: DataFrame, *keys: str) -> DataFrame:
    """Left join ``per_symbol`` to both coins of each pair on symbol and ``keys``. Unmatched coins get nulls."""
    for side in "ab":
        pairs = pairs.join(
            rename_for_pair_side(per_symbol, side, *keys),
            [f"coin_{side}", *keys],
            "left",
        )
    return pairs


def align_pair_series(pairs: DataFrame, series: DataFrame, period: str) -> DataFrame:
    """Return one row per pair and period in which both coins have a row in the per-symbol ``series``."""
    return pairs.join(rename_for_pair_side(series, "a", period), "coin_a").join(
        rename_for_pair_side(series, "b", period), ["coin_b", period]
    )


def assign_display_positions(symbols: DataFrame, *order_by: str) -> DataFrame:
    """Assign each ``symbol`` a 1-based position, ``place``, sorted by ``order_by`` and then by symbol."""
    return symbols.select(
        "symbol", row_number().over(Window.orderBy(*order_by, "symbol")).alias("place")
    )


def build_symbol_pairs(symbols: DataFrame, *order_by: str) -> DataFrame:
    """Build all symbol pairs where ``coin_a`` precedes ``coin_b`` when sorted by ``order_by`` and then by symbol.

    The input has one row per symbol, so the output size is independent of the number of trades.
    """
    positions = assign_display_positions(symbols, *order_by)
    right_side = positions.filter(col("place") > 1).select(
        col("symbol").alias("coin_b"),
        explode(sequence(lit(1), col("place") - 1)).alias("place"),
    )
    return (
        positions.withColumnRenamed("symbol", "coin_a")
        .join(right_side, "place")
        .drop("place")
    )
