"""Pipeline monitoring: data freshness, latency, throughput and completeness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapewatch.jobs.serving import run_probe_metrics
from tapewatch.operators import monitoring
from tapewatch.plans.speed import AS_OF
from tapewatch.plans.sql_fragments import two_decimals
from tapewatch.sources.tables import read_table
from tapewatch.workspace import make_scratch_folder


def _age_sql(text: str, now_micros: str) -> str:
    age_ms = f"({now_micros} - epoch_us(try_cast({text} AS TIMESTAMPTZ))) / 1000"
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {age_ms} >= 0 THEN {age_ms} END"


def speed_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the age of the latest live item for each monitored symbol."""
    return monitoring.compute_freshness(
        read_table(spark, data_dir, "speed_items"),
        read_table(spark, data_dir, "markets"),
        now,
    )


SPEED_FRESHNESS_SQL = f"""WITH ages AS (
    SELECT symbol, trade_time, {_age_sql("updated_at", f"{AS_OF.timestamp() * 1e6:.0f}")} AS age_ms
    FROM markets LEFT JOIN (SELECT * FROM speed_items QUALIFY trade_time = max(trade_time) OVER (PARTITION BY symbol))
    USING (symbol))
SELECT *, coalesce(avg(age_ms) OVER (), 0) AS mean_age_ms FROM ages"""


def speed_freshness_summary(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarize the live table's freshness in a single row for alerting."""
    return monitoring.summarize_freshness(speed_freshness(spark, data_dir, now))


SPEED_FRESHNESS_SUMMARY_SQL = f"""
SELECT count(*) AS symbols, count(age_ms) AS measured_symbols, coalesce({two_decimals("avg(age_ms)")}, 0) AS avg_age_ms,
       coalesce({two_decimals("min(age_ms)")}, 0) AS min_age_ms,
       coalesce({two_decimals("max(age_ms)")}, 0) AS max_age_ms
FROM ({SPEED_FRESHNESS_SQL})"""


def probe_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response time and end-to-end freshness for each run of report API probes."""
    return run_probe_metrics(
        read_table(spark, data_dir, "api_probes"), make_scratch_folder(spark, "probes")
    )


PROBE_METRICS_JOB_SQL = f"""WITH entries AS (
    SELECT run_id, finished_at, unnest(try_cast(body AS JSON) ->> '$.live_ticker[*].timestamp') AS written
    FROM api_probes WHERE response_ms IS NOT NULL),
ages AS (SELECT run_id, avg({_age_sql("written", "epoch_us(finished_at)")}) AS age FROM entries GROUP BY ALL)
SELECT run_id, count(response_ms) AS num_requests,
       coalesce({two_decimals("avg(response_ms)")}, 0) AS api_response_avg_ms,
       coalesce({two_decimals("min(response_ms)")}, 0) AS api_response_min_ms,
       coalesce({two_decimals("max(response_ms)")}, 0) AS api_response_max_ms,
       coalesce({two_decimals("max(age)")}, 0) AS end_to_end_freshness_avg_ms
FROM api_probes LEFT JOIN ages USING (run_id) GROUP BY ALL"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than five seconds in the exchange feed, and flag those that ended in a reconnect."""
    return monitoring.detect_feed_outages(read_table(spark, data_dir, "feed_messages"))


FEED_OUTAGES_SQL = """
SELECT make_timestamp(earlier) AS silence_start, make_timestamp(later) AS silence_end,
       (later - earlier) / 1e6 AS silence_seconds, reconnected
FROM (SELECT lag(epoch_us(received_at)) OVER feed AS earlier, epoch_us(received_at) AS later,
             lag(connection_no) OVER feed <> connection_no AS reconnected
      FROM feed_messages WINDOW feed AS (ORDER BY received_at, message_id))
WHERE later - earlier > 5000000"""


def shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly throughput and peak load of each stream shard."""
    return monitoring.compute_shard_throughput(
        read_table(spark, data_dir, "stream_records")
    )


SHARD_THROUGHPUT_SQL = """WITH seconds AS (
    SELECT shard, date_trunc('second', make_timestamp(epoch_us(arrived_at))) AS t, count(*) AS n,
           sum(coalesce(length(kinesis.data), 0)) AS chars
    FROM (SELECT DISTINCT * FROM stream_records) GROUP BY ALL),
hours AS (
    SELECT shard, date_trunc('hour', t) AS hour, sum(n)::BIGINT AS record_count, sum(n) / 3600 AS records_per_second,
           max(n) AS peak_second_records, sum(chars)::BIGINT AS payload_chars
    FROM seconds GROUP BY ALL)
SELECT *, record_count / sum(record_count) OVER (PARTITION BY hour) AS load_share FROM hours"""


def latency_by_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report service's response times by the ingestion rate at request time."""
    probes = read_table(spark, data_dir, "api_probes")
    records = read_table(spark, data_dir, "stream_records")
    return monitoring.compute_latency_by_load(probes, records)


LATENCY_BY_INGEST_RATE_SQL = """WITH loads AS (
    SELECT probe_id, response_ms, count(DISTINCT seq_no) AS arrivals
    FROM api_probes LEFT JOIN stream_records
      ON epoch_us(arrived_at) > epoch_us(finished_at) - 60000000 AND epoch_us(arrived_at) <= epoch_us(finished_at)
    GROUP BY ALL)
SELECT (CASE WHEN arrivals = 0 THEN 0 ELSE pow(2, floor(log2(arrivals))) END)::BIGINT AS load_band, count(*) AS probes,
       count(*) - count(response_ms) AS failed_probes, avg(response_ms) AS avg_response_ms,
       max(response_ms) AS max_response_ms
FROM loads GROUP BY ALL"""
