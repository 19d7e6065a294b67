"""Market depth metrics derived from historical trades: spreads, taker orders and price impact."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import order_flow, rolling
from tapewatch.plans.sql_fragments import TRADE_ORDER_BY, VALID_TRADES_CTE
from tapewatch.sources.tables import read_table

NET_BUYING_SQL = "sum(CASE is_buyer_maker WHEN false THEN trade_value WHEN true THEN -trade_value ELSE 0 END)"


def large_trade_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price just before and one minute after each large trade."""
    return rolling.compute_price_impact(read_table(spark, data_dir, "trades"))


LARGE_TRADE_PRICE_IMPACT_SQL = f"""WITH {VALID_TRADES_CTE},
ticks AS (SELECT symbol, trade_time, last(price ORDER BY {TRADE_ORDER_BY}) AS price FROM used GROUP BY ALL)
SELECT t.symbol, t.trade_id, t.trade_time, trade_value, b.price AS price_before, a.price AS price_after,
       a.price / b.price AS impact_ratio
FROM (SELECT * FROM used WHERE trade_value >= 5000) t
ASOF LEFT JOIN ticks b ON t.symbol = b.symbol AND t.trade_time > b.trade_time
ASOF LEFT JOIN ticks a ON t.symbol = a.symbol AND t.trade_time + 60000000 >= a.trade_time"""


def illiquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols within each month by Amihud illiquidity (absolute return per dollar traded)."""
    return order_flow.rank_by_illiquidity(read_table(spark, data_dir, "trades"))


ILLIQUIDITY_RANKING_SQL = f"""WITH {VALID_TRADES_CTE},
days AS (
    SELECT trade_month, symbol, ts::DATE,
           abs(ln(last(price ORDER BY {TRADE_ORDER_BY}) / first(price ORDER BY {TRADE_ORDER_BY})))
               / sum(trade_value) * 1000000 AS impact
    FROM used GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY trade_month ORDER BY illiquidity DESC, symbol)::INT AS rank
FROM (SELECT trade_month, symbol, count(*) AS traded_days, avg(impact) AS illiquidity FROM days GROUP BY ALL)"""


def taker_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split hourly traded value into taker buys and taker sells."""
    return order_flow.compute_taker_flow(read_table(spark, data_dir, "trades"))


TAKER_FLOW_IMBALANCE_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT symbol, date_trunc('hour', ts) AS hour, coalesce(sum(trade_value) FILTER (NOT is_buyer_maker), 0) AS buy_value,
       coalesce(sum(trade_value) FILTER (is_buyer_maker), 0) AS sell_value,
       coalesce(sum(trade_value) FILTER (is_buyer_maker IS NULL), 0) AS unknown_value,
       buy_value / nullif(buy_value + sell_value, 0) AS buy_share
FROM used GROUP BY 1, 2"""


def order_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect orders filled across multiple price levels and compute their slippage."""
    return order_flow.order_sweeps(read_table(spark, data_dir, "trades"))


ORDER_SWEEPS_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT symbol, trade_time, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side, count(*) AS fills,
       count(DISTINCT price) AS price_levels, sum(quantity) AS quantity,
       sum(trade_value) / sum(quantity) AS average_price,
       10000 * (max(price) - min(price)) / average_price AS slippage_bps
FROM used WHERE is_buyer_maker IS NOT NULL GROUP BY 1, 2, 3 HAVING price_levels >= 2"""


def daily_effective_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily bid-ask spread from taker buy and sell prices within the same minute."""
    return order_flow.estimate_effective_spread(read_table(spark, data_dir, "trades"))


DAILY_EFFECTIVE_SPREAD_SQL = f"""WITH {VALID_TRADES_CTE},
minutes AS (
    SELECT symbol, date_trunc('minute', ts) AS t,
           sum(trade_value) FILTER (NOT is_buyer_maker) / sum(quantity) FILTER (NOT is_buyer_maker) AS ask,
           sum(trade_value) FILTER (is_buyer_maker) / sum(quantity) FILTER (is_buyer_maker) AS bid
    FROM used GROUP BY ALL)
SELECT symbol, t::DATE AS trade_date, count(ask + bid) AS two_sided_periods,
       avg(20000 * (ask - bid) / (ask + bid)) AS spread_bps
FROM minutes GROUP BY ALL"""


def monthly_flow_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price impact per million of net buy value for each symbol and month."""
    return order_flow.estimate_flow_impact(read_table(spark, data_dir, "trades"))


MONTHLY_FLOW_IMPACT_SQL = f"""WITH {VALID_TRADES_CTE},
periods AS (
    SELECT symbol, trade_month, trade_time // 300000000 AS t, last(price ORDER BY {TRADE_ORDER_BY}) AS close,
           {NET_BUYING_SQL} / 1e6 AS flow
    FROM used GROUP BY ALL)
SELECT symbol, trade_month, count(*) AS periods, sum(flow * move) / nullif(sum(flow * flow), 0) AS bps_per_million
FROM (SELECT *, 10000 * ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY t)) AS move FROM periods)
WHERE move IS NOT NULL GROUP BY ALL"""


def daily_flow_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily order flow imbalance over buckets of equal traded value (VPIN)."""
    return order_flow.compute_flow_toxicity(read_table(spark, data_dir, "trades"))


DAILY_FLOW_TOXICITY_SQL = f"""WITH {VALID_TRADES_CTE},
minutes AS (
    SELECT *, sum(v) OVER (PARTITION BY symbol ORDER BY t) AS reached
    FROM (SELECT symbol, date_trunc('minute', ts) AS t, sum(trade_value) AS v, {NET_BUYING_SQL} AS net
          FROM used GROUP BY ALL)),
buckets AS (
    SELECT symbol, total / n AS size, unnest(range(n)) AS k
    FROM (SELECT symbol, sum(v) AS total, 50 * count(DISTINCT t::DATE) AS n FROM minutes GROUP BY ALL)),
parts AS (
    SELECT m.symbol, t, k, size, net / v AS lean, least(reached, (k + 1) * size) - greatest(reached - v, k * size) AS p
    FROM minutes m JOIN buckets b ON m.symbol = b.symbol AND reached > k * size AND reached - v < (k + 1) * size)
SELECT symbol, t::DATE AS trade_date, sum(p / size) AS buckets, sum(p * one_sided) / sum(p) AS toxicity
FROM (SELECT *, abs(sum(p * lean) OVER (PARTITION BY symbol, k)) / size AS one_sided FROM parts) GROUP BY ALL"""
