"""Queries on return comovement and shock propagation between symbols."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.functions.epoch import HOUR
from tapewatch.operators import backtests, comovement, contagion, risk
from tapewatch.operators.bars import non_null_returns
from tapewatch.plans import sql_fragments as sql
from tapewatch.plans.history import PREVIOUS_MONTH_SQL
from tapewatch.sources.tables import read_table
from tapewatch.workspace import checkpoint_df

SHOCKS_SQL = f"""{sql.returns_cte("minute")},
shocks AS (SELECT symbol, t FROM returns QUALIFY abs(r) > 3 * sqrt(avg(r * r) OVER (PARTITION BY symbol)))"""


def _load_hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_df(non_null_returns(read_table(spark, data_dir, "trades"), HOUR))


def contagion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the monitor's contagion score for each watched pair at the end of every traded hour."""
    trades = read_table(spark, data_dir, "trades")
    pairs = read_table(spark, data_dir, "watch_pairs")
    return backtests.contagion_history(trades, pairs)


CONTAGION_HISTORY_SQL = f"""WITH {sql.returns_cte("hour")}, {PREVIOUS_MONTH_SQL},
hours AS (SELECT DISTINCT pair_id, coin_a, coin_b, t FROM watch_pairs JOIN closes ON symbol IN (coin_a, coin_b)),
deviations AS (
    SELECT pair_id, h.t, {sql.deviation("a.close", "va.usual_vwap")} AS deviation_a,
           {sql.deviation("b.close", "vb.usual_vwap")} AS deviation_b
    FROM hours h
    ASOF LEFT JOIN closes a ON a.symbol = coin_a AND h.t >= a.t
    ASOF LEFT JOIN closes b ON b.symbol = coin_b AND h.t >= b.t
    LEFT JOIN previous_month va ON va.symbol = coin_a AND va.trade_month = strftime(h.t, '%Y-%m')
    LEFT JOIN previous_month vb ON vb.symbol = coin_b AND vb.trade_month = strftime(h.t, '%Y-%m'))
SELECT pair_id, t AS hour, {sql.contagion_score("deviation_a", "deviation_b")} AS correlation,
       {sql.CONTAGION_STATUS} AS status
FROM deviations"""


def return_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly returns for every pair of symbols."""
    return comovement.compute_pairwise_correlations(
        _load_hourly_returns(spark, data_dir)
    )


RETURN_CORRELATION_MATRIX_SQL = f"""WITH {sql.returns_cte("hour")}
SELECT a.symbol AS coin_a, b.symbol AS coin_b, count(*) AS common_hours, {sql.PEARSON_CORR} AS correlation
FROM returns a JOIN returns b ON a.t = b.t AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 5"""


def rolling_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day correlation for each watched pair."""
    return comovement.compute_rolling_correlation(
        _load_hourly_returns(spark, data_dir),
        read_table(spark, data_dir, "watch_pairs"),
    )


ROLLING_PAIR_CORRELATION_SQL = f"""WITH {sql.returns_cte("hour")},
days AS (
    SELECT DISTINCT pair_id, coin_a, coin_b, a.t::DATE AS trade_date
    FROM watch_pairs JOIN returns a ON a.symbol = coin_a JOIN returns b ON b.symbol = coin_b AND a.t = b.t)
SELECT pair_id, trade_date, count(*) AS common_hours, {sql.PEARSON_CORR} AS correlation
FROM days JOIN returns a ON a.symbol = coin_a AND a.t::DATE BETWEEN trade_date - 6 AND trade_date
JOIN returns b ON b.symbol = coin_b AND a.t = b.t GROUP BY ALL"""


def pair_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watched pair's cross-correlation at hourly lags to show which coin leads."""
    return comovement.compute_lead_lag_correlation(
        _load_hourly_returns(spark, data_dir),
        read_table(spark, data_dir, "watch_pairs"),
    )


PAIR_LEAD_LAG_SQL = f"""WITH {sql.returns_cte("hour")},
lags AS (SELECT *, unnest(generate_series(-3, 3))::INT AS lag_hours FROM watch_pairs),
measured AS (
    SELECT pair_id, lag_hours, count(*) AS n, {sql.PEARSON_CORR} AS correlation
    FROM lags JOIN returns a ON a.symbol = coin_a
    JOIN returns b ON b.symbol = coin_b AND b.t = a.t + to_hours(lag_hours) GROUP BY ALL)
SELECT pair_id, lag_hours, coalesce(n, 0) AS matched_hours, correlation
FROM lags LEFT JOIN measured USING (pair_id, lag_hours)"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the lead market."""
    return comovement.compute_market_beta(
        _load_hourly_returns(spark, data_dir), read_table(spark, data_dir, "markets")
    )


MARKET_BETA_SQL = f"""WITH {sql.returns_cte("hour")}
SELECT b.symbol, count(*) AS common_hours, CASE WHEN min(a.r) < max(a.r) THEN regr_slope(b.r, a.r) END AS beta,
       pow({sql.PEARSON_CORR}, 2) AS r_squared
FROM returns a JOIN returns b ON a.t = b.t AND a.symbol <> b.symbol
WHERE a.symbol = (SELECT symbol FROM markets ORDER BY list_pos, symbol LIMIT 1) GROUP BY ALL HAVING count(*) >= 5"""


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly value at risk, expected shortfall and mean loss in the market's worst hours."""
    return risk.compute_tail_risk(_load_hourly_returns(spark, data_dir))


TAIL_RISK_SQL = f"""WITH {sql.returns_cte("hour")},
market AS (SELECT t, avg(r) <= quantile_disc(avg(r), 0.05) OVER () AS crash FROM returns GROUP BY t)
SELECT symbol, 0 - cut AS value_at_risk, 0 - avg(r) FILTER (r <= cut) AS expected_shortfall,
       count(*) FILTER (crash) AS market_hours, 0 - avg(r) FILTER (crash) AS market_shortfall
FROM (SELECT *, quantile_disc(r, 0.05) OVER (PARTITION BY symbol) AS cut FROM returns JOIN market USING (t))
GROUP BY symbol, cut"""


def shock_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a price shock in one symbol is followed within an hour by a shock in another."""
    return contagion.compute_spillover(read_table(spark, data_dir, "trades"))


SHOCK_SPILLOVER_SQL = f"""WITH {SHOCKS_SQL}
SELECT a.symbol AS source_symbol, b.symbol AS target_symbol, count(DISTINCT a.t) AS source_shocks,
       count(DISTINCT a.t) FILTER (date_diff('minute', a.t, b.t) BETWEEN 1 AND 60) AS followed_shocks,
       followed_shocks / source_shocks AS spillover_rate
FROM shocks a JOIN shocks b ON a.symbol <> b.symbol GROUP BY 1, 2"""


def shock_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cascades of price shocks that propagate through the watched pairs."""
    return contagion.detect_cascades(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "watch_pairs"),
    )


SHOCK_CASCADES_SQL = f"""WITH RECURSIVE {SHOCKS_SQL},
neighbours AS (
    SELECT coin_a, coin_b FROM watch_pairs UNION SELECT coin_b, coin_a FROM watch_pairs
    UNION SELECT symbol, symbol FROM shocks),
reached(symbol, t, other_symbol, other_t) AS (
    SELECT symbol, t, symbol, t FROM shocks
    UNION
    SELECT r.symbol, r.t, s.symbol, s.t
    FROM reached r JOIN neighbours ON coin_a = other_symbol
    JOIN shocks s ON s.symbol = coin_b AND abs(date_diff('minute', other_t, s.t)) <= 15)
SELECT DISTINCT first(other_symbol ORDER BY other_t, other_symbol) AS origin_symbol, min(other_t) AS first_minute,
       max(other_t) AS last_minute, count(*) AS shock_count, count(DISTINCT other_symbol) AS symbol_count
FROM reached GROUP BY symbol, t"""


def contagion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's clusters of symbols connected by highly correlated returns."""
    return contagion.find_correlation_clusters(read_table(spark, data_dir, "trades"))


CONTAGION_CLUSTERS_SQL = f"""WITH RECURSIVE {sql.returns_cte("hour")},
links AS (
    SELECT strftime(a.t, '%Y-%m') AS trade_month, a.symbol AS coin_a, b.symbol AS coin_b
    FROM returns a JOIN returns b ON a.t = b.t GROUP BY ALL HAVING {sql.PEARSON_CORR} >= 0.8),
reached(trade_month, symbol, other) AS (
    SELECT trade_month, symbol, symbol FROM used
    UNION
    SELECT r.trade_month, symbol, coin_b
    FROM reached r JOIN links l ON r.trade_month = l.trade_month AND other = coin_a)
SELECT trade_month, symbol, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL"""


def contagion_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's centrality in the return correlation network."""
    return contagion.compute_centrality(read_table(spark, data_dir, "trades"))
