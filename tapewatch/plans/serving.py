"""The serving layer: baselines, the four panels and the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewatch.functions.ratings import DEFAULT_LIQUIDITY_RULE
from tapewatch.jobs.end_to_end import run_all_layers
from tapewatch.jobs.serving import (
    load_baselines,
    publish_baseline_views,
    run_serving_report,
)
from tapewatch.operators import panels
from tapewatch.operators.baselines import (
    select_baselines,
    compute_baselines_from_trades,
)
from tapewatch.operators.latest import get_latest_items
from tapewatch.plans import sql_fragments as sql
from tapewatch.sources.stored_report import read_report
from tapewatch.sources.streams import stream_table
from tapewatch.sources.tables import read_table, table_path
from tapewatch.sources.trade_files import restore_trade_files
from tapewatch.workspace import make_scratch_folder

NEWEST_ITEMS_SQL = """newest AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC)::INT AS recency
    FROM speed_items QUALIFY recency <= 50)"""

PANELS_SQL = f"""{sql.BASELINES_CTE}, {NEWEST_ITEMS_SQL},
live_means AS (SELECT symbol, avg(coalesce(volume_usd::DOUBLE, 0)) AS live_mean FROM newest GROUP BY ALL),
{sql.health_panel_cte("live_means", "baselines")},
coins AS (
    SELECT symbol, list_pos, {sql.deviation("price", "vwap")} AS deviation
    FROM markets LEFT JOIN baselines USING (symbol)
    LEFT JOIN (SELECT symbol, coalesce(price::DOUBLE, 1) AS price FROM newest WHERE recency = 1) USING (symbol)),
contagion AS (
    SELECT a.symbol AS coin_a, b.symbol AS coin_b,
           regexp_replace(a.symbol, 'USD$', '') || ' <-> ' || regexp_replace(b.symbol, 'USD$', '') AS pair,
           {sql.contagion_score("a.deviation", "b.deviation")} AS correlation, {sql.CONTAGION_STATUS} AS status,
           {sql.tier("correlation", "red", "yellow", "green")} AS badge
    FROM coins a JOIN coins b ON (a.list_pos, a.symbol) < (b.list_pos, b.symbol)),
ticker AS (
    SELECT symbol, coalesce(price, 0)::DOUBLE AS price, coalesce(quantity, 0)::DOUBLE AS quantity,
           coalesce(round(volume_usd, 2), 0)::DOUBLE AS volume_usd,
           coalesce(updated_at, trade_time::VARCHAR, 'N/A') AS timestamp
    FROM markets LEFT JOIN (SELECT * FROM newest WHERE recency = 1) USING (symbol)),
trends AS (
    SELECT symbol, coalesce(vwap, 0) AS vwap, coalesce(average_trade_value, 0) AS average_trade_value,
           coalesce(monthly_volume, 0) AS monthly_volume, coalesce(high, 0) AS high, coalesce(low, 0) AS low
    FROM markets LEFT JOIN baselines USING (symbol))"""


def _load_archive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    computed_baselines = compute_baselines_from_trades(
        read_table(spark, data_dir, "trades")
    )
    return select_baselines(
        computed_baselines, read_table(spark, data_dir, "default_baselines")
    )


def baseline_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batch views and load each symbol's baseline from them, falling back to the defaults."""
    views_dir = make_scratch_folder(spark, "baselines")
    publish_baseline_views(read_table(spark, data_dir, "trades"), views_dir)
    return load_baselines(
        spark, views_dir, read_table(spark, data_dir, "default_baselines")
    )


BASELINE_LOAD_JOB_SQL = f"WITH {sql.BASELINES_CTE} SELECT * FROM baselines"


def latest_50_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 live items for each monitored symbol."""
    latest_items = get_latest_items(
        read_table(spark, data_dir, "speed_items"), DEFAULT_LIQUIDITY_RULE.window_trades
    )
    numeric_cols = [
        col(name).cast("double") for name in ("price", "quantity", "volume_usd")
    ]
    monitored_items = latest_items.join(
        read_table(spark, data_dir, "markets"), "symbol", "left_semi"
    )
    return monitored_items.select(
        "symbol", "recency", "trade_time", *numeric_cols, "trade_id"
    )


LATEST_50_ITEMS_SQL = f"""WITH {NEWEST_ITEMS_SQL}
SELECT symbol, recency, trade_time, price::DOUBLE AS price, quantity::DOUBLE AS quantity,
       volume_usd::DOUBLE AS volume_usd, trade_id
FROM newest JOIN markets USING (symbol)"""


def liquidity_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each monitored symbol's mean live trade value against its historical baseline."""
    items = read_table(spark, data_dir, "speed_items")
    markets = read_table(spark, data_dir, "markets")
    return panels.liquidity_health(
        items, _load_archive_baselines(spark, data_dir), markets
    )


LIQUIDITY_HEALTH_SQL = f"WITH {PANELS_SQL} SELECT * FROM health"


def contagion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair of monitored symbols by the deviation of both live prices from their VWAPs."""
    items = read_table(spark, data_dir, "speed_items")
    markets = read_table(spark, data_dir, "markets")
    return panels.build_contagion_matrix(
        items, _load_archive_baselines(spark, data_dir), markets
    )


CONTAGION_MATRIX_SQL = f"WITH {PANELS_SQL} SELECT * FROM contagion"


def live_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest live trade for each monitored symbol."""
    return panels.live_ticker(
        read_table(spark, data_dir, "speed_items"),
        read_table(spark, data_dir, "markets"),
    )


LIVE_TICKER_SQL = f"WITH {PANELS_SQL} SELECT * FROM ticker"


def batch_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical baseline metrics for each monitored symbol."""
    return panels.batch_trends(
        _load_archive_baselines(spark, data_dir), read_table(spark, data_dir, "markets")
    )


BATCH_TRENDS_SQL = f"WITH {PANELS_SQL} SELECT * FROM trends"


def serving_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving layer and summarize its JSON report in one row per symbol."""
    output_dir = make_scratch_folder(spark, "serving")
    views_dir = f"{output_dir}/views"
    markets = read_table(spark, data_dir, "markets")
    defaults = read_table(spark, data_dir, "default_baselines")
    publish_baseline_views(read_table(spark, data_dir, "trades"), views_dir)
    run_serving_report(
        spark,
        table_path(data_dir, "speed_items"),
        views_dir,
        markets,
        output_dir,
        defaults,
    )
    return panels.summarize_report(read_report(spark, output_dir))


SERVING_REPORT_JOB_SQL = f"""WITH {PANELS_SQL}
SELECT symbol, vwap, average_trade_value, price, ratio,
       (SELECT max(correlation) FROM contagion WHERE symbol IN (coin_a, coin_b)) AS worst_correlation
FROM trends JOIN ticker USING (symbol) JOIN health USING (symbol)"""


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers on raw trade files and feed messages, and return the resulting report's liquidity panel."""
    output_dir = make_scratch_folder(spark, "end-to-end")
    trade_files = restore_trade_files(
        read_table(spark, data_dir, "trade_lines"), f"{output_dir}/files"
    )
    markets = read_table(spark, data_dir, "markets")
    defaults = read_table(spark, data_dir, "default_baselines")
    run_all_layers(
        trade_files,
        stream_table(spark, data_dir, "feed_messages"),
        markets,
        output_dir,
        defaults,
    )
    return read_report(spark, output_dir).liquidity_health.select(
        "symbol", "historical_baseline", "ratio", "status"
    )


END_TO_END_JOB_SQL = f"""WITH {sql.FILE_TRADES_CTE}, {sql.FEED_TRADES_CTE},
items AS (SELECT * FROM feed_trades QUALIFY message_id = max(message_id) OVER (PARTITION BY symbol, trade_time)),
newest AS (SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC) <= 50),
live_means AS (SELECT symbol, avg(price * quantity) AS live_mean FROM newest GROUP BY ALL),
measured AS (
    SELECT symbol, avg(price * quantity) AS mean_value FROM file_trades WHERE trade_time IS NOT NULL
    GROUP BY symbol, trade_month QUALIFY trade_month = max(trade_month) OVER (PARTITION BY symbol)),
usual_values AS (
    SELECT symbol, coalesce(mean_value, average_trade_value) AS average_trade_value
    FROM measured FULL JOIN default_baselines USING (symbol)),
{sql.health_panel_cte("live_means", "usual_values")}
SELECT symbol, historical_baseline, ratio, status FROM health"""
