"""DuckDB SQL fragments shared by the reference queries.

The reference queries specify each plan's expected output as simply as possible. They are never run on Spark.
"""

TRADE_ORDER_BY = "trade_time, trade_id NULLS FIRST, price NULLS FIRST"
INTEGER_REGEX = r"'[+-]?\d+'"
NUMBER_REGEX = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def two_decimals(expr: str) -> str:
    """Return SQL that rounds ``expr`` half up to two decimal places."""
    return f"round(({expr})::DECIMAL(38, 10), 2)::DOUBLE"


def as_integer(expr: str) -> str:
    """Return SQL that parses a string as a BIGINT, or null if it is not a valid integer."""
    return f"CASE WHEN regexp_full_match({expr}, {INTEGER_REGEX}) THEN try_cast({expr} AS BIGINT) END"


def as_finite(expr: str) -> str:
    """Return SQL that parses a string as a DOUBLE, or null if it is not a finite number."""
    parsed = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({expr}), {NUMBER_REGEX}) AND isfinite({parsed}) THEN {parsed} END"


def liquidity_ratio(live_mean: str, baseline: str) -> str:
    """Return SQL for the clamped, rounded liquidity ratio, or null if the mean is null or the baseline is zero."""
    clamped = two_decimals(f"least(1, greatest(0.1, {live_mean} / {baseline}))")
    return f"CASE WHEN {baseline} <> 0 AND {live_mean} IS NOT NULL THEN {clamped} END"


def deviation(price: str, vwap: str) -> str:
    """Return SQL for a price's absolute relative deviation from its VWAP."""
    return f"abs({price} - coalesce({vwap}, {price})) / nullif(coalesce({vwap}, {price}), 0)"


def contagion_score(deviation_a: str, deviation_b: str) -> str:
    """Return SQL that computes a pair's contagion score from its two VWAP deviations."""
    clamped = two_decimals(
        f"least(0.99, greatest(0.15, 0.35 + 15 * ({deviation_a} + {deviation_b})))"
    )
    return (
        f"CASE WHEN {deviation_a} + {deviation_b} IS NULL THEN 0.5 ELSE {clamped} END"
    )


def tier(
    score: str, high_label: str, medium_label: str, low_label: str, null_label: str = ""
) -> str:
    """Return SQL that maps a score to its tier label."""
    return f"""CASE WHEN {score} >= 0.8 THEN '{high_label}' WHEN {score} >= 0.5 THEN '{medium_label}'
                    WHEN {score} < 0.5 THEN '{low_label}' ELSE '{null_label}' END"""


def liquidity_status(ratio: str) -> str:
    """Return SQL that maps a liquidity ratio to its status label."""
    return tier(ratio, "Healthy", "Warning", "Liquidity Crisis", "No Data")


CONTAGION_STATUS = tier("correlation", "High", "Medium", "Low")

ENRICHED_CTE = """enriched AS (
    SELECT *, price * quantity AS trade_value, make_timestamp(trade_time) AS ts, strftime(ts, '%Y-%m') AS trade_month
    FROM trades)"""

VALID_TRADES_CTE = f"""{ENRICHED_CTE},
used AS (SELECT * FROM enriched WHERE trade_time IS NOT NULL AND price > 0 AND quantity > 0)"""


def returns_cte(period: str) -> str:
    """Build the CTEs ``used`` (valid trades) and ``returns`` (log return ``r`` per traded minute or hour ``t``)."""
    return f"""{VALID_TRADES_CTE},
closes AS (
    SELECT symbol, date_trunc('{period}', ts) AS t, last(price ORDER BY {TRADE_ORDER_BY}) AS close FROM used GROUP BY ALL),
returns AS (
    SELECT symbol, t, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY t)) AS r FROM closes
    QUALIFY r IS NOT NULL)"""


PEARSON_CORR = "CASE WHEN count(a.r + b.r) >= 5 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END"

FILE_TRADES_CTE = rf"""file_trades AS (
    SELECT split_part(file_name, '-', 1) AS symbol, {as_integer("cells[1]")} AS trade_id,
           {as_finite("cells[2]")} AS price, {as_finite("cells[3]")} AS quantity,
           {as_integer("cells[5]")} AS trade_time, strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month
    FROM (SELECT *, string_split(line, ',') AS cells FROM trade_lines WHERE NOT regexp_full_match(line, '\s*')))"""

LIVE_CTE = """live AS (
    SELECT *, price * quantity AS trade_value, make_timestamp(trade_time * 1000) AS ts,
           epoch_us(arrived_at) - trade_time * 1000 AS delay_us
    FROM live_trades
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND trade_time IS NOT NULL)"""

BASELINES_CTE = f"""{ENRICHED_CTE},
latest_month AS (
    SELECT symbol, trade_month, sum(trade_value) / nullif(sum(quantity), 0) AS vwap,
           avg(trade_value) AS average_trade_value, sum(quantity) AS monthly_volume,
           max(price) AS high, min(price) AS low
    FROM enriched WHERE trade_time IS NOT NULL GROUP BY symbol, trade_month
    QUALIFY trade_month = max(trade_month) OVER (PARTITION BY symbol)),
baselines AS (
    SELECT symbol, trade_month, coalesce(m.vwap, d.vwap) AS vwap,
           coalesce(m.average_trade_value, d.average_trade_value) AS average_trade_value,
           coalesce(m.monthly_volume, d.monthly_volume) AS monthly_volume,
           coalesce(m.high, d.high) AS high, coalesce(m.low, d.low) AS low
    FROM latest_month m FULL JOIN default_baselines d USING (symbol))"""

FEED_TRADES_CTE = f"""feed_trades AS (
    SELECT * FROM (
        SELECT message_id, CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN j ->> '$.data.s' END AS symbol,
               {as_finite("(j ->> '$.data.p')")} AS price, {as_finite("(j ->> '$.data.q')")} AS quantity,
               {as_integer("(j -> '$.data.T')::VARCHAR")} AS trade_time
        FROM (SELECT message_id, try_cast(body AS JSON) AS j FROM feed_messages))
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND trade_time IS NOT NULL)"""


def health_panel_cte(live_means_table: str, baselines_table: str) -> str:
    """Build the liquidity panel CTE ``health`` from tables providing ``live_mean`` and ``average_trade_value``."""
    return f"""health AS (
    SELECT symbol, CASE WHEN live_mean IS NULL THEN 0 ELSE rating END AS ratio, {liquidity_status("rating")} AS status,
           {tier("rating", "green", "yellow", "red", "gray")} AS badge,
           CASE WHEN live_mean IS NULL THEN 0 ELSE usual END AS historical_baseline
    FROM (SELECT symbol, live_mean, coalesce(average_trade_value, 50) AS usual,
                 {liquidity_ratio("live_mean", "usual")} AS rating
          FROM markets LEFT JOIN {live_means_table} USING (symbol) LEFT JOIN {baselines_table} USING (symbol)))"""
