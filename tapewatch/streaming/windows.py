"""Event-time windows over the live stream.

Windows are not kept in streaming state. Each batch is reduced to partial aggregates, which are merged into
the matching stored rows. As a result, the tables include open windows, memory use doesn't grow, and results
don't depend on micro-batch boundaries or arrival order.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.epoch import MILLISECOND, MINUTE, epoch_day, period_start
from tapewatch.operators.ordered import RunningTotal
from tapewatch.operators.trades import (
    filter_complete_records,
    live_trade_time_micros,
    trade_value,
)
from tapewatch.operators.watchlists import align_pair_series, explode_pair_legs
from tapewatch.sources.sinks import KeyedTable
from tapewatch.streaming.lateness import filter_on_time
from tapewatch.streaming.runner import BatchHandler, start_foreach_batch_query
from tapewatch.workspace import cached

BURST_GAP_MS = 30_000

_WINDOW_KEY = ["start", "symbol"]
_TICK_TYPE = "struct<trade_time: bigint, seq_no: bigint, price: double>"


def _window_table(spark: SparkSession, path: str, metrics_schema: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        f"start timestamp, symbol string, {metrics_schema}",
        _WINDOW_KEY,
        epoch_day("start"),
    )


def _open_close_aggregates() -> dict[str, RunningTotal]:
    """Return aggregates for a window's open and close prices, as structs ordered by trade time, then arrival."""
    tick = struct("trade_time", "seq_no", "price")
    return {"first": RunningTotal(F.min, tick), "last": RunningTotal(F.max, tick)}


def _read_matching_rows(
    table: KeyedTable,
    updates_df: DataFrame,
    join_keys: list[str],
    before_batch_id: int | None = None,
) -> DataFrame:
    """Read stored rows matching ``updates_df`` on ``join_keys``, pruning other days and files of earlier windows."""
    min_start_by_day = dict(
        updates_df.groupBy(table.period).agg(F.min(unix_micros("start"))).collect()
    )
    is_recent = col("start") >= timestamp_micros(
        lit(min(min_start_by_day.values(), default=0))
    )
    return table.read(
        before_batch_id,
        min_start_by_day,
        lambda df: df.filter(is_recent).join(updates_df, join_keys, "left_semi"),
    )


def _make_merge_handler(
    table: KeyedTable,
    bucket_length: int,
    aggregates: Mapping[str, RunningTotal],
    assign_windows: Callable[[DataFrame], DataFrame] = lambda buckets_df: buckets_df,
    after_upsert: BatchHandler | None = None,
) -> BatchHandler:
    """Build a handler that aggregates a batch by time bucket, assigns buckets to windows and merges them into ``table``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_bucket = batch_df.groupBy(
            timestamp_micros(
                period_start(live_trade_time_micros(), bucket_length)
            ).alias("start"),
            "symbol",
        )
        with cached(
            by_bucket.agg(
                *[spec.aggregate.alias(name) for name, spec in aggregates.items()]
            )
        ) as buckets_df:
            updates_df = assign_windows(buckets_df)
            by_window = updates_df.unionByName(
                _read_matching_rows(table, updates_df, _WINDOW_KEY, batch_id)
            ).groupBy(_WINDOW_KEY)
            merged_df = by_window.agg(
                *[
                    spec.combine(col(name)).alias(name)
                    for name, spec in aggregates.items()
                ]
            )
            table.upsert(merged_df, batch_id)
            if after_upsert:
                after_upsert(updates_df, batch_id)

    return process_batch


def _sliding_window_table(spark: SparkSession, folder: str) -> KeyedTable:
    return _window_table(
        spark,
        f"{folder}/windows",
        "length bigint, trade_count bigint, price_sum double, value double",
    )


def start_sliding_windows(
    trades: DataFrame,
    folder: str,
    every: str | None = None,
    length: int = 5 * MINUTE,
    slide: int = MINUTE,
) -> StreamingQuery:
    """Smooth single-trade noise with a sliding window per symbol. Late records are dropped and counted."""
    aggregates = {
        "length": RunningTotal(F.max, lit(length)),
        "trade_count": RunningTotal(F.sum, lit(1)),
        "price_sum": RunningTotal(F.sum, col("price")),
        "value": RunningTotal(F.sum, trade_value()),
    }

    def assign_windows(buckets_df: DataFrame) -> DataFrame:
        window = F.window("start", f"{length} microseconds", f"{slide} microseconds")
        return buckets_df.select(window["start"].alias("start"), "symbol", *aggregates)

    table = _sliding_window_table(trades.sparkSession, folder)
    return start_foreach_batch_query(
        filter_on_time(trades),
        _make_merge_handler(table, math.gcd(length, slide), aggregates, assign_windows),
        folder,
        every,
    )


def read_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return price and volume metrics per symbol and sliding window."""
    return (
        _sliding_window_table(spark, folder)
        .read()
        .selectExpr(
            "symbol",
            "start AS window_start",
            "timestamp_micros(unix_micros(start) + length) AS window_end",
            "trade_count",
            "price_sum / trade_count AS mean_price",
            "value / trade_count AS mean_volume_usd",
            "value AS total_volume_usd",
        )
    )


def _candle_table(spark: SparkSession, folder: str) -> KeyedTable:
    metrics_schema = f"first {_TICK_TYPE}, last {_TICK_TYPE}, high double, low double, volume double, value double, trade_count bigint"
    return _window_table(spark, f"{folder}/candles", metrics_schema)


def start_minute_candles(
    trades: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Build one-minute OHLCV candles and update them regardless of how late a trade arrives."""
    aggregates = _open_close_aggregates() | {
        "high": RunningTotal(F.max, col("price")),
        "low": RunningTotal(F.min, col("price")),
        "volume": RunningTotal(F.sum, col("quantity")),
        "value": RunningTotal(F.sum, trade_value()),
        "trade_count": RunningTotal(F.sum, lit(1)),
    }
    handler = _make_merge_handler(
        _candle_table(trades.sparkSession, folder), MINUTE, aggregates
    )
    return start_foreach_batch_query(
        filter_complete_records(trades), handler, folder, every
    )


def read_minute_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-minute candles computed so far."""
    return (
        _candle_table(spark, folder)
        .read()
        .select(
            "symbol",
            col("start").alias("minute_start"),
            col("first.price").alias("open"),
            "high",
            "low",
            col("last.price").alias("close"),
            "volume",
            "trade_count",
            try_divide("value", "volume").alias("vwap"),
        )
    )


def _pair_moves_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "pair_id bigint, start timestamp, move_a double, move_b double, joint_fall boolean"
    return KeyedTable(
        spark, f"{folder}/pair_moves", schema, ["start", "pair_id"], epoch_day("start")
    )


def start_pair_moves(
    trades: DataFrame,
    pairs: DataFrame,
    folder: str,
    every: str | None = None,
    length: int = 5 * MINUTE,
) -> StreamingQuery:
    """Flag windows in which both symbols of a watchlist pair fall in price.

    Each symbol is aggregated to one price move per window before the join, so a symbol that appears
    in many pairs costs no more to aggregate than any other.
    """
    spark = trades.sparkSession
    open_close_table = _window_table(
        spark, f"{folder}/coin_windows", f"first {_TICK_TYPE}, last {_TICK_TYPE}"
    )
    price_ratio = try_divide("last.price", "first.price").alias("move")
    joint_fall = coalesce((col("move_a") < 1) & (col("move_b") < 1), lit(False))

    def filter_to_watchlist(windows_df: DataFrame) -> DataFrame:
        return windows_df.join(explode_pair_legs(pairs), "symbol", "left_semi")

    def upsert_pair_moves(updates_df: DataFrame, batch_id: int) -> None:
        with cached(
            _read_matching_rows(open_close_table, updates_df, ["start"]).select(
                *_WINDOW_KEY, price_ratio
            )
        ) as moves_df:
            pair_moves_df = align_pair_series(pairs, moves_df, "start").withColumn(
                "joint_fall", joint_fall
            )
            _pair_moves_table(spark, folder).upsert(pair_moves_df, batch_id)

    return start_foreach_batch_query(
        filter_on_time(trades),
        _make_merge_handler(
            open_close_table,
            length,
            _open_close_aggregates(),
            filter_to_watchlist,
            upsert_pair_moves,
        ),
        folder,
        every,
    )


def read_pair_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return both symbols' price moves per watchlist pair and window."""
    return (
        _pair_moves_table(spark, folder)
        .read()
        .withColumnRenamed("start", "window_start")
    )


def _activity_span_table(spark: SparkSession, folder: str) -> KeyedTable:
    metrics_schema = "first_time bigint, last_time bigint, reach bigint, trade_count bigint, volume_usd double"
    return _window_table(spark, f"{folder}/spans", metrics_schema)


def start_bursts(
    trades: DataFrame, folder: str, every: str | None = None, gap_ms: int = BURST_GAP_MS
) -> StreamingQuery:
    """Sessionize each symbol's trades into bursts separated by more than ``gap_ms``.

    Trades in the same ``gap_ms`` time bucket always belong to the same burst, so only bucket aggregates
    are stored and sessionized per symbol. A record that bridges two bursts changes a single row.
    """
    aggregates = {
        "first_time": RunningTotal(F.min, col("trade_time")),
        "last_time": RunningTotal(F.max, col("trade_time")),
        "reach": RunningTotal(F.max, col("trade_time") + gap_ms),
        "trade_count": RunningTotal(F.sum, lit(1)),
        "volume_usd": RunningTotal(F.sum, trade_value()),
    }
    handler = _make_merge_handler(
        _activity_span_table(trades.sparkSession, folder),
        gap_ms * MILLISECOND,
        aggregates,
    )
    return start_foreach_batch_query(filter_on_time(trades), handler, folder, every)


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all bursts so far, including those that are still open."""
    symbol_window = Window.partitionBy("symbol").orderBy("start")
    return (
        _activity_span_table(spark, folder)
        .read()
        .withColumn("opens", col("first_time") > lag("reach").over(symbol_window))
        .withColumn("burst", count_if("opens").over(symbol_window))
        .groupBy("symbol", "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *[F.sum(name).alias(name) for name in ("trade_count", "volume_usd")],
        )
        .drop("burst")
    )
