"""The batch layer: the historical views, and the jobs that build and update them."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.jobs.batch_views import run_batch_views
from tapewatch.jobs.view_merge import (
    merge_trade_files,
    read_merged_views,
    seed_monthly_views,
)
from tapewatch.operators import views
from tapewatch.operators.statistics import (
    compute_hourly_statistics,
    compute_monthly_statistics,
    compute_monthly_statistics_two_pass,
    compute_trade_statistics,
)
from tapewatch.operators.trades import enrich
from tapewatch.plans.sql_fragments import ENRICHED_CTE, FILE_TRADES_CTE, TRADE_ORDER_BY
from tapewatch.sources.stored_views import read_view
from tapewatch.sources.tables import read_table
from tapewatch.sources.trade_files import restore_trade_files
from tapewatch.workspace import make_scratch_folder

_MONTH_FIGURES = ("symbol", "trade_month", "number_of_trades", "vwap", "price_stddev")
_CANDLE = ("open", "high", "low", "close", "volume")


def enrich_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived trade with its calendar columns and trade value."""
    return enrich(read_table(spark, data_dir, "trades")).select(
        "symbol",
        "trade_id",
        "price",
        "quantity",
        "timestamp",
        "trade_date",
        "trade_month",
        "hour",
        "trade_value",
    )


ENRICH_TRADES_SQL = f"""WITH {ENRICHED_CTE}
SELECT symbol, trade_id, price, quantity, ts AS timestamp, ts::DATE AS trade_date, trade_month,
       date_trunc('hour', ts) AS hour, trade_value
FROM enriched"""


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade count, price range and totals per symbol over the whole archive."""
    return views.build_summary(
        compute_trade_statistics(read_table(spark, data_dir, "trades"), "symbol")
    )


SYMBOL_SUMMARY_SQL = """
SELECT symbol, count(*) AS total_trades, avg(price) AS average_price, min(price) AS minimum_price,
       max(price) AS maximum_price, sum(quantity) AS total_quantity, sum(price * quantity) AS total_trade_value
FROM trades GROUP BY ALL"""


def monthly_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price per symbol and month."""
    return views.vwap(compute_monthly_statistics(read_table(spark, data_dir, "trades")))


MONTHLY_VWAP_SQL = f"""WITH {ENRICHED_CTE}
SELECT symbol, trade_month, sum(trade_value) / nullif(sum(quantity), 0) AS vwap FROM enriched GROUP BY ALL"""


def monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion of prices and trade values per symbol and month."""
    return views.volatility(
        compute_monthly_statistics(read_table(spark, data_dir, "trades"))
    )


MONTHLY_VOLATILITY_SQL = f"""WITH {ENRICHED_CTE}
SELECT symbol, trade_month, stddev_samp(price) AS price_stddev, var_samp(price) AS price_variance,
       avg(trade_value) AS avg_trade_value, stddev_samp(trade_value) AS trade_value_stddev
FROM enriched GROUP BY ALL"""


def monthly_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade count and total, mean and maximum trade value per symbol and month."""
    return views.liquidity(
        compute_monthly_statistics(read_table(spark, data_dir, "trades"))
    )


MONTHLY_LIQUIDITY_SQL = f"""WITH {ENRICHED_CTE}
SELECT symbol, trade_month, count(*) AS number_of_trades, sum(trade_value) AS total_trade_value,
       avg(trade_value) AS average_trade_value, max(trade_value) AS largest_trade_value
FROM enriched GROUP BY ALL"""


def monthly_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low, close and volume per symbol and month."""
    return views.ohlcv(
        compute_monthly_statistics_two_pass(read_table(spark, data_dir, "trades"))
    )


MONTHLY_OHLCV_SQL = f"""WITH {ENRICHED_CTE}
SELECT symbol, trade_month, first(price ORDER BY {TRADE_ORDER_BY}) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY {TRADE_ORDER_BY}) AS close, sum(quantity) AS volume
FROM enriched WHERE trade_time IS NOT NULL GROUP BY ALL"""


def top_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades by value for each symbol."""
    return views.top_trades(read_table(spark, data_dir, "trades"))


TOP_TRADES_SQL = f"""WITH {ENRICHED_CTE}
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY trade_value DESC NULLS LAST, trade_time NULLS FIRST,
                          trade_id NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST)::INT AS rank,
       trade_id, price, quantity, trade_value, ts AS timestamp
FROM enriched QUALIFY rank <= 10"""


def top_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten symbol-hours with the highest traded value."""
    return views.get_top_hours(
        compute_hourly_statistics(read_table(spark, data_dir, "trades"))
    )


TOP_HOURLY_VOLUME_SQL = f"""WITH {ENRICHED_CTE},
hours AS (
    SELECT symbol, date_trunc('hour', ts) AS hour, sum(trade_value) AS hourly_volume_usd, count(*) AS hourly_trade_count
    FROM enriched GROUP BY ALL)
SELECT row_number() OVER (ORDER BY hourly_volume_usd DESC NULLS LAST, symbol, hour NULLS FIRST)::INT AS rank, *
FROM hours QUALIFY rank <= 10"""


def batch_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch layer on the raw trade files and return the published monthly views."""
    scratch_dir = make_scratch_folder(spark, "batch-views")
    files = restore_trade_files(
        read_table(spark, data_dir, "trade_lines"), f"{scratch_dir}/files"
    )
    run_batch_views(spark, files, f"{scratch_dir}/views")
    published_views = [
        read_view(spark, f"{scratch_dir}/views", name) for name in views.MONTHLY_VIEWS
    ]
    return views.join_monthly_views(*published_views).select(
        *_MONTH_FIGURES, "average_trade_value", *_CANDLE
    )


BATCH_VIEWS_JOB_SQL = f"""WITH {FILE_TRADES_CTE}
SELECT symbol, trade_month, count(*) AS number_of_trades, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
       stddev_samp(price) AS price_stddev, avg(price * quantity) AS average_trade_value,
       first(price ORDER BY {TRADE_ORDER_BY}) FILTER (timed) AS open, max(price) FILTER (timed) AS high,
       min(price) FILTER (timed) AS low, last(price ORDER BY {TRADE_ORDER_BY}) FILTER (timed) AS close,
       sum(quantity) FILTER (timed) AS volume
FROM (SELECT *, trade_time IS NOT NULL AS timed FROM file_trades) GROUP BY ALL"""


def batch_views_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the monthly views from the archive, merge in the raw trade files and return the result."""
    scratch_dir = make_scratch_folder(spark, "view-merge")
    seed_monthly_views(read_table(spark, data_dir, "trades"), f"{scratch_dir}/views")
    files = restore_trade_files(
        read_table(spark, data_dir, "trade_lines"), f"{scratch_dir}/files"
    )
    merge_trade_files(spark, files, f"{scratch_dir}/views")
    return read_merged_views(spark, f"{scratch_dir}/views").select(
        *_MONTH_FIGURES, *_CANDLE, "outcome"
    )


BATCH_VIEWS_MERGE_SQL = f"""WITH {ENRICHED_CTE}, {FILE_TRADES_CTE},
everything AS (SELECT *, false AS is_new FROM enriched UNION ALL BY NAME SELECT *, true AS is_new FROM file_trades)
SELECT symbol, trade_month, count(*) AS number_of_trades, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
       stddev_samp(price) AS price_stddev, first(price ORDER BY {TRADE_ORDER_BY}) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY {TRADE_ORDER_BY}) AS close, sum(quantity) AS volume,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
FROM everything WHERE trade_time IS NOT NULL GROUP BY ALL"""
