"""Historical price, volatility and liquidity metrics per symbol."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.jobs.summaries import publish_candles, publish_price_sketches
from tapewatch.operators import (
    backtests,
    bars,
    baselines,
    risk,
    rolling,
    sketches,
    spikes,
)
from tapewatch.plans.sql_fragments import (
    TRADE_ORDER_BY,
    VALID_TRADES_CTE,
    liquidity_ratio,
    liquidity_status,
    returns_cte,
)
from tapewatch.sources.tables import read_table
from tapewatch.workspace import make_scratch_folder

PREVIOUS_MONTH_SQL = """previous_month AS (
    SELECT symbol, strftime(date_trunc('month', ts) + INTERVAL 1 MONTH, '%Y-%m') AS trade_month,
           avg(trade_value) AS usual_value, sum(trade_value) / sum(quantity) AS usual_vwap
    FROM used GROUP BY 1, 2)"""

RATED_HOURS_SQL = f"""{VALID_TRADES_CTE}, {PREVIOUS_MONTH_SQL},
hours AS (
    SELECT symbol, date_trunc('hour', ts) AS t, count(*) AS trade_count,
           avg(trade_value) / coalesce(max(usual_value), 50) AS ratio
    FROM used LEFT JOIN previous_month USING (symbol, trade_month) GROUP BY ALL)"""


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's month-over-month baseline drift and monthly market share."""
    return baselines.compute_baseline_drift(read_table(spark, data_dir, "trades"))


BASELINE_DRIFT_SQL = f"""WITH {VALID_TRADES_CTE}, {PREVIOUS_MONTH_SQL},
months AS (
    SELECT symbol, trade_month, sum(trade_value) / sum(quantity) AS vwap, avg(trade_value) AS average_trade_value,
           sum(trade_value) AS total
    FROM used GROUP BY ALL)
SELECT symbol, trade_month, vwap, average_trade_value, vwap / usual_vwap AS vwap_ratio,
       average_trade_value / usual_value AS trade_value_ratio,
       total / sum(total) OVER (PARTITION BY trade_month) AS market_share
FROM months LEFT JOIN previous_month USING (symbol, trade_month)"""


def weekly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's trading activity by weekday and hour of day."""
    return baselines.compute_weekly_profile(read_table(spark, data_dir, "trades"))


WEEKLY_ACTIVITY_PROFILE_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT symbol, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour_of_day, count(*) AS trade_count,
       avg(trade_value) AS average_trade_value, count(DISTINCT ts::DATE) AS active_days,
       sum(trade_value) / sum(sum(trade_value)) OVER (PARTITION BY symbol) AS value_share
FROM used GROUP BY 1, 2, 3"""


def rolling_50_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with rolling means over its symbol's latest 50 trades."""
    return rolling.compute_rolling_means_by_count(read_table(spark, data_dir, "trades"))


ROLLING_50_TRADES_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT symbol, trade_id, trade_time, price, quantity, count(*) OVER w AS window_trades, avg(price) OVER w AS mean_price,
       avg(trade_value) OVER w AS mean_trade_value
FROM used WINDOW w AS (PARTITION BY symbol ORDER BY {TRADE_ORDER_BY}, quantity ROWS 49 PRECEDING)"""


def rolling_5min_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's rolling means over the preceding five minutes."""
    return rolling.compute_rolling_means_by_time(read_table(spark, data_dir, "trades"))


ROLLING_5MIN_TRADES_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT symbol, trade_id, trade_time, count(*) OVER w AS window_trades, avg(price) OVER w AS mean_price,
       avg(trade_value) OVER w AS mean_trade_value
FROM used WINDOW w AS (PARTITION BY symbol ORDER BY trade_time RANGE 300000000 PRECEDING)"""


def intraday_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with its symbol's running intraday VWAP."""
    return rolling.compute_running_vwap(read_table(spark, data_dir, "trades"))


INTRADAY_RUNNING_VWAP_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT symbol, trade_id, trade_time, price, sum(trade_value) OVER w / sum(quantity) OVER w AS running_vwap,
       price / running_vwap AS price_ratio
FROM used WINDOW w AS (PARTITION BY symbol, ts::DATE ORDER BY trade_time)"""


def multi_resolution_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLCV candles with VWAP at minute, hour and day resolution."""
    return publish_candles(
        read_table(spark, data_dir, "trades"), make_scratch_folder(spark, "candles")
    )


MULTI_RESOLUTION_CANDLES_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT resolution, symbol, date_trunc(resolution, ts) AS period_start, first(price ORDER BY {TRADE_ORDER_BY}) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY {TRADE_ORDER_BY}) AS close, sum(quantity) AS volume,
       count(*) AS trade_count, sum(trade_value) / sum(quantity) AS vwap
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM used) GROUP BY ALL"""


def gap_filled_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly price series per symbol, forward-filling hours with no trades."""
    return bars.forward_fill_hourly_prices(read_table(spark, data_dir, "trades"))


GAP_FILLED_HOURLY_PRICES_SQL = f"""WITH {VALID_TRADES_CTE},
traded AS (
    SELECT symbol, trade_month, date_trunc('hour', ts) AS t, last(price ORDER BY {TRADE_ORDER_BY}) AS close,
           sum(quantity) AS volume
    FROM used GROUP BY ALL),
grid AS (
    SELECT symbol, unnest(generate_series(min(t), max(t), INTERVAL 1 HOUR)) AS hour
    FROM traded GROUP BY symbol, trade_month)
SELECT grid.symbol, hour, close, CASE WHEN t = hour THEN volume ELSE 0 END AS volume,
       date_diff('hour', t, hour)::INT AS stale_hours
FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND hour >= t"""


def daily_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute returns."""
    return risk.compute_realized_volatility(read_table(spark, data_dir, "trades"))


DAILY_REALIZED_VOLATILITY_SQL = f"""WITH {VALID_TRADES_CTE},
closes AS (
    SELECT symbol, ts::DATE AS trade_date, trade_time // 300000000 AS t, last(price ORDER BY {TRADE_ORDER_BY}) AS close
    FROM used GROUP BY ALL)
SELECT symbol, trade_date, count(r) AS return_count, sqrt(sum(r * r)) AS realized_volatility
FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY t)) AS r FROM closes)
GROUP BY ALL"""


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's end-of-day exponentially weighted volatility."""
    return risk.ewma_volatility(read_table(spark, data_dir, "trades"))


EWMA_VOLATILITY_SQL = f"""WITH {returns_cte("minute")},
days AS (SELECT symbol, t::DATE AS trade_date, list(r * r ORDER BY t) AS squares FROM returns GROUP BY ALL)
SELECT symbol, trade_date, len(squares) AS return_count,
       sqrt(list_reduce(flatten(so_far), lambda held, square: 0.94::DOUBLE * held + 0.06::DOUBLE * square))
           AS volatility
FROM (SELECT *, list(squares) OVER (PARTITION BY symbol ORDER BY trade_date) AS so_far FROM days)"""


def monthly_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown per symbol and month."""
    return risk.compute_max_drawdown(read_table(spark, data_dir, "trades"))


MONTHLY_MAX_DRAWDOWN_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT symbol, trade_month, peak AS peak_price, price AS trough_price, trade_time AS trough_time,
       1 - price / peak AS max_drawdown
FROM (SELECT *, max(price) OVER (PARTITION BY symbol, trade_month ORDER BY trade_time) AS peak FROM used)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_month ORDER BY price / peak, trade_time, price) = 1"""


def trade_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect abnormally large trades by z-score within each symbol and month."""
    return spikes.detect_trade_spikes(read_table(spark, data_dir, "trades"))


TRADE_SPIKES_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT symbol, trade_id, trade_time, trade_value,
       (trade_value - avg(trade_value) OVER w) / nullif(stddev_samp(trade_value) OVER w, 0) AS z_score
FROM used WINDOW w AS (PARTITION BY symbol, trade_month)
QUALIFY z_score > 3 AND trade_value > min(trade_value) OVER w"""


def liquidity_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the monitor's liquidity rating at the end of each hour with trades."""
    return backtests.liquidity_history(read_table(spark, data_dir, "trades"))


LIQUIDITY_HEALTH_HISTORY_SQL = f"""WITH {VALID_TRADES_CTE}, {PREVIOUS_MONTH_SQL},
rolled AS (
    SELECT symbol, trade_month, date_trunc('hour', ts) AS hour, row_number() OVER w AS n,
           avg(trade_value) OVER (w ROWS 49 PRECEDING) AS live_mean
    FROM used WINDOW w AS (PARTITION BY symbol ORDER BY {TRADE_ORDER_BY}, quantity))
SELECT symbol, hour, live_mean, coalesce(usual_value, 50) AS historical_baseline,
       {liquidity_ratio("live_mean", "historical_baseline")} AS ratio, {liquidity_status("ratio")} AS status
FROM rolled LEFT JOIN previous_month USING (symbol, trade_month)
QUALIFY n = max(n) OVER (PARTITION BY symbol, hour)"""


def liquidity_crisis_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical liquidity crises with their start, end and lowest liquidity ratio."""
    return backtests.crisis_episodes(read_table(spark, data_dir, "trades"))


LIQUIDITY_CRISIS_EPISODES_SQL = f"""WITH {RATED_HOURS_SQL},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY t)
              - row_number() OVER (PARTITION BY symbol, ratio < 0.5 ORDER BY t) AS run
    FROM hours)
SELECT symbol, min(t) AS first_hour, max(t) AS last_hour, count(*) AS crisis_hours,
       sum(trade_count)::BIGINT AS trade_count, min(ratio) AS worst_ratio
FROM runs WHERE ratio < 0.5 GROUP BY symbol, run"""


def market_stress_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traded symbols in a liquidity crisis for each hour."""
    return backtests.market_stress(read_table(spark, data_dir, "trades"))


MARKET_STRESS_HOURS_SQL = f"""WITH {RATED_HOURS_SQL}
SELECT t AS hour, count(*) AS traded_symbols, count(*) FILTER (ratio < 0.5) AS crisis_symbols,
       crisis_symbols / traded_symbols AS crisis_share, median(ratio) AS median_ratio
FROM hours GROUP BY 1"""


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trade value per symbol and month."""
    return sketches.estimate_value_quantiles(read_table(spark, data_dir, "trades"))


def approx_weekly_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct price count over a trailing week from stored daily sketches."""
    sketch_dir = make_scratch_folder(spark, "price-levels")
    return sketches.estimate_trailing_distinct_prices(
        publish_price_sketches(read_table(spark, data_dir, "trades"), sketch_dir)
    )
