"""Dashboard panels updated from the live stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.ratings import (
    DEFAULT_CONTAGION_RULE,
    DEFAULT_LIQUIDITY_RULE,
    ContagionRule,
    LiquidityRule,
)
from tapewatch.operators.baselines import (
    select_baselines,
    compute_baselines_from_trades,
)
from tapewatch.operators.latest import get_latest_per_key, get_latest_items
from tapewatch.operators.live_items import ITEM_KEY, to_items
from tapewatch.operators.panels import (
    liquidity_health,
    score_pairs,
    build_report,
    summarize_report,
)
from tapewatch.operators.trades import filter_complete_records, trade_value
from tapewatch.sources.sinks import Snapshot
from tapewatch.sources.stored_report import read_report, write_report
from tapewatch.streaming.runner import BatchHandler, start_stateful_query
from tapewatch.workspace import checkpoint_df

_RECORD_COLUMNS = ("symbol", "trade_time", "seq_no", "price", "quantity", "updated_at")


def _latest_items_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    schema = (
        "symbol string, recency int, trade_time bigint, seq_no bigint, price double, quantity double, "
        "volume_usd double, updated_at string"
    )
    return Snapshot(spark, f"{folder}/newest_items", schema)


def _liquidity_panel_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    schema = "symbol string, ratio double, status string, badge string, historical_baseline double"
    return Snapshot(spark, f"{folder}/liquidity_panel", schema)


def _contagion_panel_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    schema = "pair_id bigint, price_a double, price_b double, correlation double, status string, badge string"
    return Snapshot(spark, f"{folder}/contagion_panel", schema)


def start_newest_items(
    trades: DataFrame,
    folder: str,
    every: str | None = None,
    n: int = DEFAULT_LIQUIDITY_RULE.window_trades,
    publish: BatchHandler | None = None,
) -> StreamingQuery:
    """Maintain the latest ``n`` items per symbol by trade time, regardless of arrival order."""

    def update_state(
        state_df: DataFrame, batch_df: DataFrame, _batch_id: int
    ) -> DataFrame:
        latest_value_aggs = [
            max_by(name, "seq_no").alias(name)
            for name in _RECORD_COLUMNS
            if name not in ITEM_KEY
        ]
        items_df = (
            batch_df.unionByName(state_df.select(*_RECORD_COLUMNS))
            .groupBy(*ITEM_KEY)
            .agg(*latest_value_aggs)
        )
        return get_latest_items(items_df, n).withColumn("volume_usd", trade_value())

    state = _latest_items_snapshot(trades.sparkSession, folder)
    return start_stateful_query(
        to_items(filter_complete_records(trades)).select(*_RECORD_COLUMNS),
        state,
        update_state,
        folder,
        every,
        publish,
    )


def read_newest_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest items for each symbol."""
    return _latest_items_snapshot(spark, folder).read().drop("updated_at")


def start_liquidity_panel(
    trades: DataFrame,
    baselines: DataFrame,
    markets: DataFrame,
    folder: str,
    every: str | None = None,
    rule: LiquidityRule = DEFAULT_LIQUIDITY_RULE,
) -> StreamingQuery:
    """Refresh the stored liquidity panel after every batch."""
    panel = _liquidity_panel_snapshot(trades.sparkSession, folder)

    def publish(items_df: DataFrame, batch_id: int) -> None:
        panel.replace(liquidity_health(items_df, baselines, markets, rule), batch_id)

    return start_newest_items(trades, folder, every, rule.window_trades, publish)


def read_liquidity_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the liquidity rating for each monitored symbol."""
    return _liquidity_panel_snapshot(spark, folder).read()


def start_contagion_panel(
    trades: DataFrame,
    baselines: DataFrame,
    pairs: DataFrame,
    folder: str,
    every: str | None = None,
    rule: ContagionRule = DEFAULT_CONTAGION_RULE,
) -> StreamingQuery:
    """Refresh the stored contagion panel after every batch. The state holds the latest price per symbol."""
    spark = trades.sparkSession
    state = Snapshot(
        spark,
        f"{folder}/prices",
        "symbol string, trade_time bigint, seq_no bigint, price double",
    )

    def update_state(
        state_df: DataFrame, batch_df: DataFrame, _batch_id: int
    ) -> DataFrame:
        return get_latest_per_key(
            batch_df.select(state_df.columns).unionByName(state_df),
            ["symbol"],
            ["trade_time", "seq_no"],
        )

    def publish(prices_df: DataFrame, batch_id: int) -> None:
        _contagion_panel_snapshot(spark, folder).replace(
            score_pairs(pairs, prices_df, baselines, rule), batch_id
        )

    return start_stateful_query(
        filter_complete_records(trades), state, update_state, folder, every, publish
    )


def read_contagion_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contagion score for each watchlist pair."""
    return _contagion_panel_snapshot(spark, folder).read()


def start_report(
    trades: DataFrame,
    archive: DataFrame,
    defaults: DataFrame,
    markets: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Rewrite the full JSON report after every batch. Baselines are recomputed on restart.

    No live table is required. Each item keeps the timestamp of its source batch, so stale symbols are visible.
    """
    baselines_df = checkpoint_df(
        select_baselines(compute_baselines_from_trades(archive), defaults)
    )

    def publish(items_df: DataFrame, _batch_id: int) -> None:
        write_report(build_report(items_df, baselines_df, markets), markets, folder)

    return start_newest_items(trades, folder, every, publish=publish)


def read_report_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Return a summary of the current report with one row per symbol."""
    return summarize_report(read_report(spark, folder))
