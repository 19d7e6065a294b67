"""Streaming queries over live trades. Each query processes all available input and returns its stored output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapewatch.plans import sql_fragments as sql
from tapewatch.plans.serving import SERVING_REPORT_JOB_SQL
from tapewatch.sources.streams import stream_table
from tapewatch.sources.tables import read_table
from tapewatch.streaming import alerts, delivery, panels, windows
from tapewatch.streaming.runner import await_queries
from tapewatch.workspace import make_scratch_folder

ON_TIME_SQL = (
    f"{sql.LIVE_CTE}, on_time AS (SELECT * FROM live WHERE delay_us <= 600000000)"
)


@dataclass(frozen=True)
class LiveJob:
    """A streaming job defined by its start function, output reader and lookup tables."""

    starter: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    lookups: Sequence[str] = ()

    def start(
        self,
        trades: DataFrame,
        data_dir: str,
        output_dir: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job on a stream of live trades, writing to ``output_dir``."""
        lookup_dfs = [
            read_table(trades.sparkSession, data_dir, name) for name in self.lookups
        ]
        return self.starter(trades, *lookup_dfs, output_dir, every)

    def run(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run the job on the live trades in ``data_dir`` and return its stored output."""
        output_dir = make_scratch_folder(spark, "stream")
        await_queries(
            self.start(
                stream_table(spark, data_dir, "live_trades"), data_dir, output_dir
            )
        )
        return self.read(spark, output_dir)


LIVE_JOBS = {
    "sliding-windows": LiveJob(
        windows.start_sliding_windows, windows.read_sliding_windows
    ),
    "minute-candles": LiveJob(
        windows.start_minute_candles, windows.read_minute_candles
    ),
    "pair-moves": LiveJob(
        windows.start_pair_moves, windows.read_pair_moves, ["watch_pairs"]
    ),
    "bursts": LiveJob(windows.start_bursts, windows.read_bursts),
    "newest-items": LiveJob(panels.start_newest_items, panels.read_newest_items),
    "liquidity": LiveJob(
        panels.start_liquidity_panel,
        panels.read_liquidity_panel,
        ["default_baselines", "markets"],
    ),
    "contagion": LiveJob(
        panels.start_contagion_panel,
        panels.read_contagion_panel,
        ["default_baselines", "watch_pairs"],
    ),
    "report": LiveJob(
        panels.start_report,
        panels.read_report_digest,
        ["trades", "default_baselines", "markets"],
    ),
    "spike-alerts": LiveJob(
        alerts.start_spike_alerts, alerts.read_spike_alerts, ["trades"]
    ),
    "liquidity-alerts": LiveJob(
        alerts.start_liquidity_alerts,
        partial(alerts.read_liquidity_alerts, include_open=True),
        ["default_baselines"],
    ),
    "deduplication": LiveJob(delivery.start_deduplication, delivery.read_passed_trades),
    "lateness": LiveJob(delivery.start_lateness_audit, delivery.read_lateness_audit),
    "lag": LiveJob(delivery.start_lag_percentiles, delivery.read_lag_percentiles),
}


def stream_sliding_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price and volume per symbol over five-minute windows that slide every minute."""
    return LIVE_JOBS["sliding-windows"].run(spark, data_dir)


STREAM_SLIDING_5MIN_SQL = f"""WITH {ON_TIME_SQL}
SELECT symbol, date_trunc('minute', ts) - to_minutes(back) AS window_start,
       date_trunc('minute', ts) + to_minutes(5 - back) AS window_end, count(*) AS trade_count, avg(price) AS mean_price,
       avg(trade_value) AS mean_volume_usd, sum(trade_value) AS total_volume_usd
FROM (SELECT *, unnest(range(5)) AS back FROM on_time) GROUP BY ALL"""


def stream_latest_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest 50 items per symbol as records arrive."""
    return LIVE_JOBS["newest-items"].run(spark, data_dir)


STREAM_LATEST_50_SQL = f"""WITH {sql.LIVE_CTE}
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC)::INT AS recency, trade_time, seq_no,
       price, quantity, trade_value AS volume_usd
FROM (SELECT * FROM live QUALIFY seq_no = max(seq_no) OVER (PARTITION BY symbol, trade_time)) QUALIFY recency <= 50"""


def stream_liquidity_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the liquidity panel from the stream using the configured baselines."""
    return LIVE_JOBS["liquidity"].run(spark, data_dir).drop("badge")


STREAM_LIQUIDITY_HEALTH_SQL = f"""
WITH live_means AS (SELECT symbol, avg(volume_usd) AS live_mean FROM ({STREAM_LATEST_50_SQL}) GROUP BY ALL),
{sql.health_panel_cte("live_means", "default_baselines")}
SELECT symbol, ratio, status, historical_baseline FROM health"""


def stream_contagion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the watched pairs' contagion scores from the stream using the configured baselines."""
    return LIVE_JOBS["contagion"].run(spark, data_dir).drop("badge")


STREAM_CONTAGION_SQL = f"""WITH {sql.LIVE_CTE},
prices AS (SELECT symbol, last(price ORDER BY trade_time, seq_no) AS price FROM live GROUP BY ALL),
coins AS (
    SELECT symbol, price, {sql.deviation("price", "vwap")} AS deviation
    FROM prices LEFT JOIN default_baselines USING (symbol))
SELECT pair_id, a.price AS price_a, b.price AS price_b,
       {sql.contagion_score("a.deviation", "b.deviation")} AS correlation, {sql.CONTAGION_STATUS} AS status
FROM watch_pairs LEFT JOIN coins a ON a.symbol = coin_a LEFT JOIN coins b ON b.symbol = coin_b"""


def stream_serving_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the full JSON report from the stream using historical baselines, and return one row per symbol."""
    return LIVE_JOBS["report"].run(spark, data_dir)


STREAM_SERVING_REPORT_SQL = f"""
WITH speed_items AS (SELECT * EXCLUDE (recency), NULL::VARCHAR AS updated_at FROM ({STREAM_LATEST_50_SQL}))
SELECT * FROM ({SERVING_REPORT_JOB_SQL})"""


def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles, updating them when late trades arrive."""
    return LIVE_JOBS["minute-candles"].run(spark, data_dir)


STREAM_MINUTE_CANDLES_SQL = f"""WITH {sql.LIVE_CTE}
SELECT symbol, date_trunc('minute', ts) AS minute_start, first(price ORDER BY trade_time, seq_no) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY trade_time, seq_no) AS close, sum(quantity) AS volume,
       count(*) AS trade_count, sum(trade_value) / nullif(sum(quantity), 0) AS vwap
FROM live GROUP BY ALL"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live trades redelivered by the feed."""
    return LIVE_JOBS["deduplication"].run(spark, data_dir)


STREAM_DEDUPLICATE_SQL = f"""WITH {sql.LIVE_CTE}
SELECT seq_no, symbol, trade_id, trade_time, price, quantity FROM live WHERE delay_us <= 86400000000
QUALIFY trade_id IS NULL OR seq_no = min(seq_no) OVER (PARTITION BY symbol, trade_time, trade_id)"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for live trades that are abnormally large or outside the historical price range."""
    return LIVE_JOBS["spike-alerts"].run(spark, data_dir)


STREAM_SPIKE_ALERTS_SQL = f"""WITH {sql.VALID_TRADES_CTE}, {sql.LIVE_CTE},
limits AS (
    SELECT symbol, avg(trade_value) + 3 * stddev_samp(trade_value) AS spike, max(price) AS high, min(price) AS low
    FROM used GROUP BY symbol, trade_month QUALIFY trade_month = max(trade_month) OVER (PARTITION BY symbol)),
checked AS (SELECT * FROM live JOIN limits USING (symbol))
SELECT seq_no, 'spike' AS alert, symbol, trade_value AS observed, spike AS threshold FROM checked
WHERE trade_value > spike
UNION ALL SELECT seq_no, 'above_high', symbol, price, high FROM checked WHERE price > high
UNION ALL SELECT seq_no, 'below_low', symbol, price, low FROM checked WHERE price < low"""


def stream_liquidity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a symbol's liquidity status changes between five-minute windows."""
    return LIVE_JOBS["liquidity-alerts"].run(spark, data_dir)


STREAM_LIQUIDITY_ALERTS_SQL = f"""WITH {ON_TIME_SQL},
windows AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, avg(trade_value) AS live_mean,
           coalesce(max(average_trade_value), 50) AS usual
    FROM on_time LEFT JOIN default_baselines USING (symbol) GROUP BY ALL),
rated AS (
    SELECT symbol, window_start, {sql.liquidity_ratio("live_mean", "usual")} AS ratio,
           {sql.liquidity_status("ratio")} AS status
    FROM windows WHERE usual <> 0)
SELECT *, lag(status) OVER (PARTITION BY symbol ORDER BY window_start) AS previous_status FROM rated
QUALIFY status IS DISTINCT FROM previous_status"""


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize trades into bursts separated by inactivity gaps of more than 30 seconds."""
    return LIVE_JOBS["bursts"].run(spark, data_dir)


STREAM_TRADE_BURSTS_SQL = f"""WITH {ON_TIME_SQL},
marked AS (
    SELECT *, trade_time - lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) > 30000 AS opens FROM on_time)
SELECT symbol, min(trade_time) AS first_time, max(trade_time) AS last_time, count(*) AS trade_count,
       sum(trade_value) AS volume_usd
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY trade_time) AS burst FROM marked)
GROUP BY symbol, burst"""


def stream_pair_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both coins' price changes per watched pair and five-minute window, and flag joint declines."""
    return LIVE_JOBS["pair-moves"].run(spark, data_dir)


STREAM_PAIR_COMOVEMENT_SQL = f"""WITH {ON_TIME_SQL},
moves AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS t,
           last(price ORDER BY trade_time, seq_no) / nullif(first(price ORDER BY trade_time, seq_no), 0) AS move
    FROM on_time GROUP BY ALL)
SELECT pair_id, a.t AS window_start, a.move AS move_a, b.move AS move_b,
       coalesce(a.move < 1 AND b.move < 1, false) AS joint_fall
FROM watch_pairs JOIN moves a ON a.symbol = coin_a JOIN moves b ON b.symbol = coin_b AND a.t = b.t"""


def stream_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and out-of-order records per symbol, and sum the traded value dropped by the lateness threshold."""
    return LIVE_JOBS["lateness"].run(spark, data_dir)


STREAM_LATENESS_AUDIT_SQL = f"""WITH {sql.LIVE_CTE}
SELECT symbol, count(*) AS record_count, count(*) FILTER (disorder > 0) AS out_of_order,
       max(disorder) AS max_disorder_ms, count(*) FILTER (delay_us > 600000000) AS late_records,
       coalesce(sum(trade_value) FILTER (delay_us > 600000000), 0) AS late_volume_usd
FROM (SELECT *, max(trade_time) OVER (PARTITION BY symbol ORDER BY seq_no) - trade_time AS disorder FROM live)
GROUP BY ALL"""


def stream_approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the lag between event time and arrival time."""
    return LIVE_JOBS["lag"].run(spark, data_dir)


# The sorted lags that the percentiles are estimated from.
HOURLY_LAGS_SQL = """
SELECT date_trunc('hour', make_timestamp(epoch_us(arrived_at))) AS hour, list(lag ORDER BY lag) AS lags
FROM (SELECT *, epoch_us(arrived_at) // 1000 - trade_time AS lag FROM live_trades) WHERE lag >= 0 GROUP BY ALL"""
