"""Spike and liquidity alerts on the live trade stream."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.epoch import MINUTE, period_start
from tapewatch.functions.ratings import DEFAULT_LIQUIDITY_RULE, LiquidityRule
from tapewatch.operators.spikes import (
    compute_alert_thresholds,
    detect_threshold_breaches,
)
from tapewatch.operators.trades import live_trade_time_micros, trade_value
from tapewatch.sources.sinks import BatchLog, Snapshot
from tapewatch.sources.tables import read_if_present
from tapewatch.streaming.lateness import (
    filter_on_time,
    record_stragglers,
    compute_batch_watermark,
)
from tapewatch.streaming.runner import start_append_query, start_stateful_query
from tapewatch.workspace import checkpoint_df, prepare_lookup_side

_SPIKE_ALERT_SCHEMA = (
    "seq_no bigint, alert string, symbol string, observed double, threshold double"
)
_STATUS_ALERT_SCHEMA = "symbol string, window_start timestamp, ratio double, status string, previous_status string"


def start_spike_alerts(
    trades: DataFrame, archive: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each trade that breaches a threshold for its symbol. Thresholds are recomputed on restart."""
    return start_append_query(
        detect_threshold_breaches(trades, compute_alert_thresholds(archive)),
        f"{folder}/alerts",
        folder,
        every,
    )


def read_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spike alerts emitted so far."""
    return read_if_present(spark, f"{folder}/alerts", _SPIKE_ALERT_SCHEMA)


def _status_stores(spark: SparkSession, folder: str) -> tuple[BatchLog, Snapshot]:
    state_schema = (
        f"{_STATUS_ALERT_SCHEMA}, value double, trade_count bigint, closed boolean"
    )
    return BatchLog(spark, f"{folder}/alerts", _STATUS_ALERT_SCHEMA), Snapshot(
        spark, f"{folder}/windows", state_schema
    )


def _status_changed() -> Column:
    return ~col("status").eqNullSafe(col("previous_status"))


def start_liquidity_alerts(
    trades: DataFrame,
    baselines: DataFrame,
    folder: str,
    every: str | None = None,
    length: int = 5 * MINUTE,
    rule: LiquidityRule = DEFAULT_LIQUIDITY_RULE,
) -> StreamingQuery:
    """Append an alert whenever a symbol's liquidity status changes between consecutive windows.

    An alert is emitted when its window closes, so it is never retracted. The state holds each
    symbol's open windows and its latest closed window. Symbols with a zero baseline can't be rated.
    Records for windows that have already closed are written to the straggler log.
    """
    alert_log, state = _status_stores(trades.sparkSession, folder)
    symbol_window = Window.partitionBy("symbol").orderBy("window_start")

    def aggregate_by_window(batch_df: DataFrame) -> DataFrame:
        window_start = timestamp_micros(
            period_start(live_trade_time_micros(), length)
        ).alias("window_start")
        return batch_df.groupBy("symbol", window_start).agg(
            F.sum(trade_value()).alias("value"),
            count("*").alias("trade_count"),
            F.max("arrived_at").alias("arrived_at"),
        )

    def update_state(
        state_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        cutoffs_df = state_df.filter("closed").select(
            "symbol", (unix_micros("window_start") + length).alias("open_from")
        )
        batch_df = batch_df.join(prepare_lookup_side(cutoffs_df), "symbol", "left")
        is_open = coalesce(live_trade_time_micros() >= col("open_from"), lit(True))
        record_stragglers(batch_df.filter(~is_open), batch_id, folder)
        batch_totals_df = checkpoint_df(aggregate_by_window(batch_df.filter(is_open)))
        windows_df = (
            state_df.unionByName(batch_totals_df, allowMissingColumns=True)
            .groupBy("symbol", "window_start")
            .agg(
                F.sum("value").alias("value"),
                F.sum("trade_count").alias("trade_count"),
                F.max(when(col("closed"), col("ratio"))).alias("final_ratio"),
            )
            .join(baselines.select("symbol", "average_trade_value"), "symbol", "left")
        )
        was_closed = col("final_ratio").isNotNull()
        ratio = rule.ratio(
            col("value") / col("trade_count"), rule.baseline("average_trade_value")
        )
        rated_df = (
            windows_df.withColumn("ratio", coalesce("final_ratio", ratio))
            .filter(col("ratio").isNotNull())
            .withColumn("status", rule.status("ratio"))
            .withColumn(
                "closed",
                was_closed
                | (
                    unix_micros("window_start") + length
                    <= compute_batch_watermark(batch_totals_df)
                ),
            )
            .withColumn("previous_status", lag("status").over(symbol_window))
            .withColumn("superseded", lead("closed", default=False).over(symbol_window))
        )
        alert_log.append(
            rated_df.filter(col("closed") & ~was_closed & _status_changed()), batch_id
        )
        return rated_df.filter(~col("superseded"))

    return start_stateful_query(
        filter_on_time(trades),
        state,
        update_state,
        folder,
        every,
        reduce=lambda batch_df: batch_df,
    )


def read_liquidity_alerts(
    spark: SparkSession, folder: str, include_open: bool = False
) -> DataFrame:
    """Return the alerts emitted so far. With ``include_open``, add provisional alerts for open windows."""
    alert_log, state = _status_stores(spark, folder)
    version = state.version()
    alerts_df = (
        alert_log.read()
        .filter(col("micro_batch") <= version.batch_no)
        .drop("micro_batch")
    )
    if not include_open:
        return alerts_df
    return alerts_df.unionByName(
        state.read(version)
        .filter(~col("closed") & _status_changed())
        .select(alerts_df.columns)
    )
