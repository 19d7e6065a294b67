"""Select the latest row or the top N rows per key.

Both operations reduce each input partition before the shuffle, so a hot key sends only a few rows
per task to its reducer instead of all its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order_by, *value_cols)).alias("_last"))
    return latest.select(*keys, "_last.*").select(df.columns)


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``."""
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(col(rank_col) <= n)


def get_latest_items(items: DataFrame, n: int) -> DataFrame:
    """Return each symbol's latest ``n`` items by ``trade_time``, with ``recency`` 1 for the most recent."""
    return get_top_n_per_key(items, ["symbol"], [desc("trade_time")], n, "recency")
