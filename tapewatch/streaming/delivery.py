"""Delivery quality of the live stream: duplicates, out-of-order records and lag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    min_by,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.epoch import DAY, epoch_day, utc_hour
from tapewatch.operators.latest import get_top_n_per_key
from tapewatch.operators.ordered import RunningTotal, with_running_totals
from tapewatch.operators.trades import (
    filter_complete_records,
    live_trade_time_micros,
    trade_value,
)
from tapewatch.session import using_defaults
from tapewatch.sources.sinks import BatchLog, KeyedTable, Snapshot
from tapewatch.streaming.lateness import (
    is_late,
    record_stragglers,
    advance_watermark,
    apply_watermark,
)
from tapewatch.streaming.runner import (
    LARGE_STATE_SETTINGS,
    start_foreach_batch_query,
    start_stateful_query,
)
from tapewatch.workspace import cached

LAG_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# A KLL sketch of this size has a rank error below 0.14% with 99% confidence.
LAG_SKETCH_SIZE = 2048

_DEDUP_KEY = ["symbol", "trade_time", "trade_id"]


def _deduplicated_trades_log(spark: SparkSession, folder: str) -> BatchLog:
    schema = "seq_no bigint, symbol string, trade_id bigint, trade_time bigint, price double, quantity double"
    return BatchLog(spark, f"{folder}/passed", schema)


def start_deduplication(
    trades: DataFrame, folder: str, every: str | None = None, memory: int = DAY
) -> StreamingQuery:
    """Deduplicate trades, keeping the first record of each. ``memory`` sets state retention and the lateness limit.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. An aggregation keeps the first
    arrival and combines duplicates before the shuffle. A trade is new if it was first seen in the
    current batch. Records without a trade ID can't be matched, so each is treated as a distinct trade.
    Stragglers, whose state may already have been evicted, are deduplicated against the output instead.
    """
    fallback_key = when(col("trade_id").isNull(), col("seq_no")).alias("own_trade")
    first_records_df = (
        apply_watermark(trades, memory)
        .withColumn("batch_time", current_timestamp())
        .groupBy("event_time", "symbol", "trade_id", fallback_key)
        .agg(
            *[
                min_by(name, "seq_no").alias(name)
                for name in ("seq_no", "price", "quantity")
            ],
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    deduplicated_df = first_records_df.filter("is_new").withColumn(
        "trade_time", unix_millis("event_time")
    )
    output_log = _deduplicated_trades_log(trades.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_df, arrivals_df = batch_df.filter("is_new"), batch_df.filter(
                "is_new IS NULL"
            )
            is_within_watermark = coalesce(
                live_trade_time_micros()
                > advance_watermark(arrivals_df, batch_id, folder, memory),
                lit(True),
            )
            stragglers_df = arrivals_df.filter(~is_within_watermark)
            if record_stragglers(stragglers_df, batch_id, folder):
                existing_df = output_log.read().filter(col("micro_batch") < batch_id)
                stragglers_df = stragglers_df.withColumn("own_trade", fallback_key)
                unique_stragglers_df = get_top_n_per_key(
                    stragglers_df, [*_DEDUP_KEY, "own_trade"], ["seq_no"], 1, "rank"
                ).drop("rank")
                new_df = new_df.filter(is_within_watermark).unionByName(
                    unique_stragglers_df.join(existing_df, _DEDUP_KEY, "left_anti")
                )
            output_log.append(new_df, batch_id)

    combined_df = deduplicated_df.unionByName(
        filter_complete_records(trades).filter(~is_late(memory)),
        allowMissingColumns=True,
    )
    with using_defaults(trades.sparkSession, LARGE_STATE_SETTINGS):
        return start_foreach_batch_query(combined_df, process_batch, folder, every)


def read_passed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated trades."""
    return _deduplicated_trades_log(spark, folder).read().drop("micro_batch")


def _lateness_counters_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    schema = (
        "symbol string, record_count bigint, out_of_order bigint, max_disorder_ms bigint, late_records bigint, "
        "late_volume_usd double, seq_no bigint, trade_time bigint"
    )
    return Snapshot(spark, f"{folder}/counters", schema)


def start_lateness_audit(
    trades: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count late and out-of-order records per symbol to show how much data the lateness limit drops.

    A record's disorder is how far its trade time lags the maximum trade time of earlier arrivals.
    Each symbol's stored counters are treated as a single record that precedes the batch.
    """

    def update_state(
        state_df: DataFrame, batch_df: DataFrame, _batch_id: int
    ) -> DataFrame:
        combined_df = batch_df.unionByName(state_df, allowMissingColumns=True)
        running_max_df = with_running_totals(
            combined_df,
            ["symbol"],
            "seq_no",
            {"newest": RunningTotal(F.max, col("trade_time"))},
        )
        disorder_ms = col("newest") - col("trade_time")
        return running_max_df.groupBy("symbol").agg(
            F.sum(coalesce("out_of_order", (disorder_ms > 0).cast("bigint"))).alias(
                "out_of_order"
            ),
            F.max(coalesce("max_disorder_ms", disorder_ms)).alias("max_disorder_ms"),
            *[
                F.sum(name).alias(name)
                for name in ("record_count", "late_records", "late_volume_usd")
            ],
            *[F.max(name).alias(name) for name in ("seq_no", "trade_time")],
        )

    def to_counters(batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            "symbol",
            "seq_no",
            "trade_time",
            lit(1).alias("record_count"),
            is_late().cast("bigint").alias("late_records"),
            when(is_late(), trade_value()).otherwise(0.0).alias("late_volume_usd"),
        )

    state = _lateness_counters_snapshot(trades.sparkSession, folder)
    return start_stateful_query(
        filter_complete_records(trades),
        state,
        update_state,
        folder,
        every,
        reduce=to_counters,
    )


def read_lateness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current lateness counters for each symbol."""
    return (
        _lateness_counters_snapshot(spark, folder).read().drop("seq_no", "trade_time")
    )


def _lag_sketch_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "hour timestamp, max_lag_ms bigint, sketch binary"
    return KeyedTable(
        spark, f"{folder}/lag_sketches", schema, ["hour"], epoch_day("hour")
    )


def start_lag_percentiles(
    trades: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track lag percentiles. Each batch's sketches are merged into the stored ones, so no streaming state is needed."""
    table = _lag_sketch_table(trades.sparkSession, folder)

    def aggregate_by_hour(df: DataFrame, lag_col: str, sketch_agg: Column) -> DataFrame:
        return df.groupBy("hour").agg(
            F.max(lag_col).alias("max_lag_ms"), sketch_agg.alias("sketch")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_by_hour(
                batch_df, "lag", kll_sketch_agg_bigint("lag", LAG_SKETCH_SIZE)
            )
        ) as updates_df:
            existing_df = table.read(
                batch_id,
                table.periods_of(updates_df),
                lambda df: df.join(updates_df, "hour", "left_semi"),
            )
            merged_sketch = kll_merge_agg_bigint("sketch", LAG_SKETCH_SIZE)
            table.upsert(
                aggregate_by_hour(
                    updates_df.unionByName(existing_df), "max_lag_ms", merged_sketch
                ),
                batch_id,
            )

    lag_ms = unix_millis("arrived_at") - col("trade_time")
    lags_df = trades.select(
        utc_hour(unix_micros("arrived_at")).alias("hour"), lag_ms.alias("lag")
    )
    return start_foreach_batch_query(
        lags_df.filter(col("lag") >= 0), process_batch, folder, every
    )


def read_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return percentiles of the lag between trade time and arrival time, per arrival hour."""
    return (
        _lag_sketch_table(spark, folder)
        .read()
        .select(
            "hour",
            kll_sketch_get_n_bigint("sketch").alias("record_count"),
            "max_lag_ms",
            *[
                kll_sketch_get_quantile_bigint("sketch", lit(q)).alias(name)
                for name, q in LAG_PERCENTILES.items()
            ],
        )
    )
