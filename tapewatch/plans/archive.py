"""Queries that load, validate and reconcile the trade archive."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.jobs.archive import deduplicate_archive, load_archive, summarize_archive
from tapewatch.jobs.backfill import backfill, summarize_backfill, write_archive
from tapewatch.operators.quality import (
    find_id_gaps,
    build_quality_report,
    repair_trades,
)
from tapewatch.operators.reconcile import merge_daily_history, reconcile
from tapewatch.plans.sql_fragments import ENRICHED_CTE, LIVE_CTE, as_finite, as_integer
from tapewatch.sources.tables import read_table
from tapewatch.sources.trade_files import restore_trade_files
from tapewatch.workspace import make_scratch_folder


def archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trade files into a typed archive and summarize the loaded and rejected rows per file."""
    scratch_dir = make_scratch_folder(spark, "archive-load")
    files = restore_trade_files(
        read_table(spark, data_dir, "trade_lines"), f"{scratch_dir}/files"
    )
    load_archive(spark, files, f"{scratch_dir}/archive")
    return summarize_archive(spark, f"{scratch_dir}/archive")


ARCHIVE_LOAD_SQL = rf"""WITH judged AS (
    SELECT file_name, regexp_full_match(line, '\s*') AS blank, {as_finite("c[3]")} AS quantity,
           {as_integer("c[5]")} AS trade_time,
           coalesce(len(c) = 7 AND {as_integer("c[1]")} IS NOT NULL AND {as_finite("c[2]")} IS NOT NULL
                    AND quantity IS NOT NULL AND {as_finite("c[4]")} IS NOT NULL AND trade_time IS NOT NULL
                    AND lower(c[6]) IN ('true', 'false') AND lower(c[7]) IN ('true', 'false'), false) AS loaded
    FROM (SELECT *, string_split(line, ',') AS c FROM trade_lines))
SELECT file_name, split_part(file_name, '-', 1) AS symbol, count(*) FILTER (loaded) AS loaded_rows,
       count(*) FILTER (NOT loaded AND NOT blank) AS rejected_rows, sum(quantity) FILTER (loaded) AS total_quantity,
       min(trade_time) FILTER (loaded) AS first_time, max(trade_time) FILTER (loaded) AS last_time
FROM judged GROUP BY ALL"""


def archive_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive to one row per trade."""
    return deduplicate_archive(
        read_table(spark, data_dir, "trades"),
        make_scratch_folder(spark, "clean-archive"),
    )


ARCHIVE_DEDUPLICATE_SQL = """
SELECT symbol, trade_id, trade_time, quantity, price, (sum(n) OVER trade)::BIGINT AS copies,
       count(*) OVER trade > 1 AS conflicting
FROM (SELECT symbol, trade_id, trade_time, quantity, price, count(*) AS n FROM trades GROUP BY ALL)
WHERE trade_id IS NOT NULL
WINDOW trade AS (PARTITION BY symbol, trade_id)
QUALIFY row_number() OVER (trade ORDER BY trade_time DESC, quantity DESC, price DESC) = 1"""


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid and duplicate rows per symbol."""
    return build_quality_report(read_table(spark, data_dir, "trades"))


ARCHIVE_QUALITY_REPORT_SQL = """
SELECT symbol, count(*) AS total_rows,
       count(*) FILTER (trade_id IS NULL OR price IS NULL OR quantity IS NULL OR trade_time IS NULL) AS incomplete_rows,
       count(*) FILTER (price <= 0 OR quantity <= 0) AS nonpositive_rows,
       count(*) FILTER (abs(quote_quantity - price * quantity) > 1e-6) AS quote_mismatch_rows,
       count(*) FILTER (trade_time < 100000000000000) AS wrong_unit_rows,
       count(*) - count(DISTINCT trades) AS repeated_rows
FROM trades GROUP BY symbol"""


def archive_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and corrected values of trades with a repairable time unit or price error."""
    repaired = repair_trades(read_table(spark, data_dir, "trades"))
    changed = repaired.filter(
        "NOT (trade_time <=> stated_time AND price <=> stated_price)"
    )
    return changed.select(
        "symbol", "trade_id", "stated_time", "trade_time", "stated_price", "price"
    )


ARCHIVE_REPAIRS_SQL = """WITH timed AS (
    SELECT *, CASE WHEN trade_time >= 1e11 AND trade_time < 1e14 THEN trade_time * 1000 ELSE trade_time END AS t,
           strftime(make_timestamp(t), '%Y-%m') AS trade_month, quote_quantity / nullif(quantity, 0) AS implied,
           coalesce(abs(quote_quantity - price * quantity) <= 1e-6, false) AS consistent
    FROM trades),
usual AS (
    SELECT symbol, trade_month, sum(price * quantity) / sum(quantity) AS vwap
    FROM timed WHERE consistent AND price > 0 AND quantity > 0 GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN consistent OR vwap IS NULL OR coalesce(implied, 0) <= 0 THEN false
                   WHEN coalesce(price, 0) <= 0 THEN true
                   ELSE abs(ln(implied / vwap)) < abs(ln(price / vwap)) END AS stray
    FROM timed LEFT JOIN usual USING (symbol, trade_month))
SELECT symbol, trade_id, trade_time AS stated_time, t AS trade_time, price AS stated_price,
       CASE WHEN stray THEN implied ELSE price END AS price
FROM judged WHERE stray OR t <> judged.trade_time"""


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trade ID ranges that are missing from the archive and should be refetched."""
    return find_id_gaps(read_table(spark, data_dir, "trades"))


TRADE_ID_GAPS_SQL = """
SELECT symbol, lower + 1 AS gap_start, trade_id - 1 AS gap_end, trade_id - lower - 1 AS missing_ids
FROM (SELECT symbol, trade_id, lag(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS lower FROM trades)
WHERE trade_id - lower > 1"""


def batch_speed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, mismatched, archive-only and live-only trades on the days covered by both sources."""
    return reconcile(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "live_trades"),
    )


BATCH_SPEED_RECONCILE_SQL = f"""WITH {ENRICHED_CTE}, {LIVE_CTE},
a AS (SELECT DISTINCT symbol, ts::DATE AS trade_date, trade_id, price, quantity FROM enriched
      WHERE trade_id IS NOT NULL AND ts IS NOT NULL AND trade_value IS NOT NULL),
l AS (SELECT DISTINCT symbol, ts::DATE AS trade_date, trade_id, price, quantity FROM live WHERE trade_id IS NOT NULL),
per_trade AS (
    SELECT symbol, trade_date, trade_id, count(a.price) > 0 AS in_archive, count(l.price) > 0 AS in_live,
           bool_or(a.price = l.price AND a.quantity = l.quantity) AS agreed
    FROM a FULL JOIN l USING (symbol, trade_date, trade_id) GROUP BY ALL)
SELECT symbol, trade_date, count(*) FILTER (agreed) AS matched, count(*) FILTER (NOT agreed) AS differing,
       count(*) FILTER (NOT in_live) AS archive_only, count(*) FILTER (NOT in_archive) AS live_only
FROM per_trade WHERE trade_date IN (SELECT trade_date FROM a INTERSECT SELECT trade_date FROM l) GROUP BY ALL"""


def merged_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive and newer live trades into one daily history without double counting."""
    return merge_daily_history(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "live_trades"),
    )


MERGED_DAILY_VIEW_SQL = f"""WITH {ENRICHED_CTE}, {LIVE_CTE},
archived AS (SELECT symbol, ts, price, quantity FROM enriched WHERE ts IS NOT NULL AND trade_value IS NOT NULL),
items AS (
    SELECT symbol, ts, price, quantity FROM live WHERE coalesce(ts > (SELECT max(ts) FROM archived), true)
    QUALIFY seq_no = max(seq_no) OVER (PARTITION BY symbol, trade_time))
SELECT symbol, ts::DATE AS trade_date, count(*) FILTER (NOT is_live) AS batch_trades,
       count(*) FILTER (is_live) AS live_items, sum(quantity) AS volume,
       sum(price * quantity) / nullif(sum(quantity), 0) AS vwap, max(price) AS high, min(price) AS low
FROM (SELECT *, false AS is_live FROM archived UNION ALL SELECT *, true FROM items) GROUP BY ALL"""


def archive_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored archive from live trades and return the updated monthly metrics."""
    scratch_dir = make_scratch_folder(spark, "backfill")
    write_archive(read_table(spark, data_dir, "trades"), scratch_dir)
    backfill(read_table(spark, data_dir, "live_trades"), scratch_dir)
    return summarize_backfill(spark, scratch_dir)


ARCHIVE_BACKFILL_JOB_SQL = """WITH
stated AS (
    SELECT symbol, trade_id, price, quantity, trade_time * 1000 AS trade_time FROM live_trades
    WHERE symbol NOTNULL AND trade_id NOTNULL AND price NOTNULL AND quantity NOTNULL AND trade_time NOTNULL
    QUALIFY seq_no = max(seq_no) OVER (PARTITION BY symbol, trade_id)),
added AS (
    SELECT *, true AS is_added, trade_id BETWEEN low AND high AS fills_gap
    FROM stated ANTI JOIN trades USING (symbol, trade_id)
    LEFT JOIN (SELECT symbol, min(trade_id) AS low, max(trade_id) AS high FROM trades GROUP BY ALL) USING (symbol))
SELECT symbol, strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month, count(*) AS number_of_trades,
       count(is_added) AS added_trades, count(*) FILTER (fills_gap) AS gap_trades,
       sum(price * quantity) / nullif(sum(quantity), 0) AS vwap, avg(price * quantity) AS average_trade_value
FROM (FROM trades UNION ALL BY NAME FROM added) WHERE trade_time IS NOT NULL GROUP BY ALL"""
