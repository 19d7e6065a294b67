"""Analytical queries that provide context for the monitoring metrics."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.models import analogues, cointegration
from tapewatch.operators import backtests, liquidation, wash_trades
from tapewatch.operators import market_index as index
from tapewatch.plans import sql_fragments as sql
from tapewatch.plans.history import LIQUIDITY_HEALTH_HISTORY_SQL
from tapewatch.sources.tables import read_table


def liquidity_alarm_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate alarm threshold, counting predicted price drops and false alarms."""
    return backtests.alarm_calibration(read_table(spark, data_dir, "trades"))


LIQUIDITY_ALARM_CALIBRATION_SQL = f"""WITH {sql.VALID_TRADES_CTE},
hours AS (
    SELECT symbol, date_trunc('hour', ts) AS hour, last(price ORDER BY {sql.TRADE_ORDER_BY}) AS close, min(price) AS low
    FROM used GROUP BY ALL),
cases AS (
    SELECT round(100 * ratio) AS pct, EXISTS (
        FROM hours later WHERE later.symbol = h.symbol AND later.low < 0.98::DOUBLE * h.close
        AND later.hour > h.hour AND later.hour <= h.hour + INTERVAL 24 HOURS) AS falls
    FROM hours h JOIN ({LIQUIDITY_HEALTH_HISTORY_SQL}) USING (symbol, hour))
SELECT n::INT AS threshold_pct, count(*) FILTER (pct < n AND falls) AS hits,
       count(*) FILTER (pct < n AND NOT falls) AS false_alarms, count(*) FILTER (pct >= n AND falls) AS misses,
       count(*) FILTER (pct >= n AND NOT falls) AS quiet_hours,
       hits / nullif(hits + false_alarms, 0) AS "precision", hits / nullif(hits + misses, 0) AS recall
FROM range(11, 101) thresholds(n) LEFT JOIN cases ON true GROUP BY n"""


def liquidation_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to liquidate a position and its execution price for each starting hour."""
    return liquidation.liquidation_horizon(read_table(spark, data_dir, "trades"))


LIQUIDATION_HORIZON_SQL = f"""WITH {sql.VALID_TRADES_CTE},
instants AS (
    SELECT symbol, ts, count(*) AS n, sum(trade_value) AS value, sum(quantity) AS volume, min(price) AS low
    FROM used GROUP BY ALL),
onwards AS (
    SELECT i.*, hour, sum(value) OVER (PARTITION BY i.symbol, hour ORDER BY ts) AS so_far
    FROM (SELECT DISTINCT symbol, date_trunc('hour', ts) AS hour FROM used) h
    JOIN instants i ON i.symbol = h.symbol AND ts >= hour),
sales AS (
    SELECT symbol, hour, position_usd, min(ts) FILTER (so_far >= 10 * position_usd) AS ended
    FROM (SELECT *, unnest([1000, 10000, 100000]) AS position_usd FROM onwards) GROUP BY ALL)
SELECT symbol, hour, position_usd, epoch_us(ended) AS end_time, sum(n)::BIGINT AS trade_count,
       sum(value) / sum(volume) AS average_price, min(low) AS worst_price
FROM sales JOIN onwards USING (symbol, hour) WHERE ts <= coalesce(ended, ts) GROUP BY ALL"""


def wash_trade_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize offsetting buys and sells, and the mean trade value excluding them, per symbol and month."""
    return wash_trades.wash_trade_screen(read_table(spark, data_dir, "trades"))


WASH_TRADE_SCREEN_SQL = f"""WITH {sql.VALID_TRADES_CTE},
marked AS (
    SELECT *, EXISTS (
        FROM used o WHERE o.symbol = t.symbol AND o.quantity = t.quantity AND o.is_buyer_maker <> t.is_buyer_maker
        AND abs(o.trade_time - t.trade_time) <= 60000000
        AND greatest(o.price, t.price) <= 1.001::DOUBLE * least(o.price, t.price)) AS mirrored
    FROM used t)
SELECT symbol, trade_month, count(*) AS trade_count, count(*) FILTER (mirrored) AS mirrored_trades,
       coalesce(sum(trade_value) FILTER (mirrored) / sum(trade_value), 0) AS mirrored_share,
       avg(trade_value) FILTER (NOT mirrored) AS clean_average_trade_value
FROM marked GROUP BY ALL"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly index of the monitored symbols, rebalanced monthly by traded value."""
    return index.market_index(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "markets")
    )


MARKET_INDEX_SQL = f"""WITH {sql.returns_cte("hour")},
members AS (
    SELECT symbol, date_trunc('month', ts) + INTERVAL 1 MONTH AS month, sum(trade_value) AS weight,
           last(price ORDER BY {sql.TRADE_ORDER_BY}) AS base
    FROM used JOIN markets USING (symbol) GROUP BY ALL),
hours AS (SELECT DISTINCT month, t FROM closes JOIN members USING (symbol) WHERE date_trunc('month', t) = month),
levels AS (
    SELECT month, h.t AS hour, count(*) AS members, count(*) FILTER (c.t = h.t) AS traded_members,
           sum(weight * close / base) / sum(weight) AS growth
    FROM (FROM hours JOIN members USING (month)) h ASOF JOIN closes c ON h.symbol = c.symbol AND h.t >= c.t
    GROUP BY ALL),
months AS (SELECT month, arg_max(growth, hour) AS growth FROM levels GROUP BY ALL)
SELECT hour, members, traded_members,
       100 * growth * coalesce((SELECT product(m.growth) FROM months m WHERE m.month < l.month), 1) AS level
FROM levels l"""


def pair_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each watched pair for cointegration and estimate the mean reversion rate of its spread."""
    trades = read_table(spark, data_dir, "trades")
    pairs = read_table(spark, data_dir, "watch_pairs")
    return cointegration.pair_cointegration(trades, pairs)


PAIR_COINTEGRATION_SQL = f"""WITH {sql.returns_cte("hour")},
common AS (
    SELECT pair_id, a.t, ln(a.close) AS y, ln(b.close) AS x
    FROM watch_pairs JOIN closes a ON a.symbol = coin_a JOIN closes b ON b.symbol = coin_b AND b.t = a.t),
hedges AS (
    SELECT pair_id, count(*) AS n, avg(y) AS mean_y, avg(x) AS mean_x,
           CASE WHEN n >= 30 AND min(x) < max(x) AND min(y) < max(y) THEN regr_slope(y, x) END AS hedge_ratio
    FROM common GROUP BY pair_id),
spreads AS (
    SELECT *, lag(spread) OVER (PARTITION BY pair_id ORDER BY t) AS earlier
    FROM (SELECT pair_id, t, y - mean_y - hedge_ratio * (x - mean_x) AS spread FROM common NATURAL JOIN hedges)),
slopes AS (
    SELECT pair_id, sum(earlier * (spread - earlier)) / nullif(sum(earlier * earlier), 0) AS reversion
    FROM spreads GROUP BY pair_id HAVING max(abs(spread)) > 1e-9),
tests AS (
    SELECT pair_id, reversion, reversion / nullif(sqrt(
        sum((spread - earlier - reversion * earlier) ** 2) / (count(*) - 2) / sum(earlier * earlier)), 0) AS statistic
    FROM spreads NATURAL JOIN slopes GROUP BY pair_id, reversion)
SELECT pair_id, coalesce(n, 0) AS common_hours, hedge_ratio, reversion, statistic AS test_statistic,
       coalesce(statistic < -3.34, false) AS cointegrated
FROM watch_pairs LEFT JOIN hedges USING (pair_id) LEFT JOIN tests USING (pair_id)"""


def historical_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the historical windows, across all coins, most similar to each symbol's latest moves, with their outcomes."""
    live_trades = read_table(spark, data_dir, "live_trades")
    trades = read_table(spark, data_dir, "trades")
    return analogues.find_historical_analogues(live_trades, trades)
