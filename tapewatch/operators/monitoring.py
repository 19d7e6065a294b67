"""System health metrics: data freshness, response times, throughput and outages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    posexplode_outer,
    struct,
    timestamp_micros,
    try_variant_get,
    unix_micros,
    when,
)

from tapewatch.functions import json_values as js
from tapewatch.functions.columns import ColumnOrName, fill_null
from tapewatch.functions.epoch import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    parse_iso_timestamp,
    period_start,
    utc_hour,
)
from tapewatch.functions.numeric import round_two_decimals
from tapewatch.operators.latest import get_latest_items
from tapewatch.operators.ordered import WindowFrame, RunningTotal, with_running_totals
from tapewatch.workspace import checkpoint_df, materialize_to_parquet


def _age_ms(written_at: ColumnOrName, now: ColumnOrName) -> Column:
    """Return the milliseconds elapsed since ``written_at``, or null if it is in the future."""
    age = (unix_micros(now) - unix_micros(written_at)) / MILLISECOND
    return when(age >= 0, age)


def _round_or_zero(metric: Column) -> Column:
    return fill_null(round_two_decimals(metric), 0.0)


def compute_freshness(items: DataFrame, markets: DataFrame, now: datetime) -> DataFrame:
    """Compute the time since each monitored symbol's latest item was written, and the mean across symbols."""
    ages = markets.join(get_latest_items(items, 1), "symbol", "left").select(
        "symbol",
        "trade_time",
        _age_ms(parse_iso_timestamp("updated_at"), lit(now)).alias("age_ms"),
    )
    return ages.withColumn(
        "mean_age_ms", fill_null(avg("age_ms").over(Window.partitionBy()), 0.0)
    )


def summarize_freshness(ages: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_freshness`` into one row. Age metrics are 0 if all ages are null."""
    return ages.agg(
        count("*").alias("symbols"),
        count("age_ms").alias("measured_symbols"),
        _round_or_zero(avg("age_ms")).alias("avg_age_ms"),
        _round_or_zero(F.min("age_ms")).alias("min_age_ms"),
        _round_or_zero(F.max("age_ms")).alias("max_age_ms"),
    )


def compute_probe_metrics(probes: DataFrame) -> DataFrame:
    """Compute response time statistics and the mean age of the returned ticker entries for each probe run."""
    response_body = when(col("response_ms").isNotNull(), col("body"))
    ticker = try_variant_get(
        "report", "$.live_ticker", "array<struct<timestamp: string>>"
    )
    entries = js.with_json_object(probes, response_body, "report").select(
        "run_id",
        "finished_at",
        "response_ms",
        posexplode_outer(ticker).alias("place", "entry"),
    )
    response_ms = when(fill_null("place", 0) == 0, col("response_ms"))
    return (
        entries.withColumn("written", parse_iso_timestamp("entry.timestamp"))
        .groupBy("run_id")
        .agg(
            count(response_ms).alias("num_requests"),
            _round_or_zero(avg(response_ms)).alias("api_response_avg_ms"),
            _round_or_zero(F.min(response_ms)).alias("api_response_min_ms"),
            _round_or_zero(F.max(response_ms)).alias("api_response_max_ms"),
            _round_or_zero(avg(_age_ms("written", "finished_at"))).alias(
                "end_to_end_freshness_avg_ms"
            ),
        )
    )


def detect_feed_outages(messages: DataFrame, max_gap: int = 5 * SECOND) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive messages, and flag those that ended in a reconnect.

    Such a gap cannot fall within a time bucket of that length, so only each bucket's first and last message are needed.
    """
    received_micros = unix_micros("received_at")
    message = struct(received_micros.alias("received"), "message_id", "connection_no")
    buckets = messages.groupBy(
        period_start(received_micros, max_gap).alias("start")
    ).agg(F.min(message).alias("first"), F.max(message).alias("last"))
    running_totals = {"previous": RunningTotal(F.max, col("last"), WindowFrame.BEFORE)}
    buckets_with_previous = with_running_totals(
        checkpoint_df(buckets), [], "start", running_totals
    )
    gap = col("first.received") - col("previous.received")
    return buckets_with_previous.filter(gap > max_gap).select(
        timestamp_micros("previous.received").alias("silence_start"),
        timestamp_micros("first.received").alias("silence_end"),
        (gap / SECOND).alias("silence_seconds"),
        (col("first.connection_no") != col("previous.connection_no")).alias(
            "reconnected"
        ),
    )


def compute_shard_throughput(records: DataFrame) -> DataFrame:
    """Compute each shard's hourly throughput, per-second peak and load share, deduplicating redelivered records."""
    arrivals = records.select(
        "seq_no",
        "shard",
        period_start(unix_micros("arrived_at"), SECOND).alias("second"),
        fill_null(length("kinesis.data"), 0).alias("chars"),
    ).distinct()
    per_second = arrivals.groupBy("shard", "second").agg(
        count("*").alias("records"), F.sum("chars").alias("chars")
    )
    per_hour = per_second.groupBy("shard", utc_hour("second").alias("hour")).agg(
        F.sum("records").alias("record_count"),
        (F.sum("records") / (HOUR // SECOND)).alias("records_per_second"),
        F.max("records").alias("peak_second_records"),
        F.sum("chars").alias("payload_chars"),
    )
    hourly_total = F.sum("record_count").over(Window.partitionBy("hour"))
    return per_hour.withColumn("load_share", col("record_count") / hourly_total)


def compute_latency_by_load(
    probes: DataFrame, records: DataFrame, lookback: int = MINUTE
) -> DataFrame:
    """Aggregate response times by load, the number of records that arrived within ``lookback`` before each request.

    Load is computed as the difference of two running counts, which avoids a range join of requests to records.
    Loads are bucketed by powers of two.
    """
    arrivals = (
        records.select("seq_no", unix_micros("arrived_at").alias("at"))
        .distinct()
        .drop("seq_no")
    )
    bounds = probes.select(
        "probe_id", "response_ms", "finished_at", explode(lit([1, -1])).alias("sign")
    ).select(
        "probe_id",
        "response_ms",
        "sign",
        (
            unix_micros("finished_at") - when(col("sign") < 0, lookback).otherwise(0)
        ).alias("at"),
    )
    timeline = materialize_to_parquet(arrivals, "arrivals").unionByName(
        bounds, allowMissingColumns=True
    )
    counts = with_running_totals(
        timeline,
        [],
        "at",
        {"arrived": RunningTotal(F.sum, isnull("sign").cast("bigint"))},
    )
    loads = (
        counts.filter(col("sign").isNotNull())
        .groupBy("probe_id", "response_ms")
        .agg(F.sum(col("sign") * col("arrived")).alias("load"))
    )
    load_band = (
        when(col("load") > 0, F.pow(2, length(F.bin("load")) - 1))
        .otherwise(0)
        .cast("bigint")
    )
    return loads.groupBy(load_band.alias("load_band")).agg(
        count("*").alias("probes"),
        count_if(col("response_ms").isNull()).alias("failed_probes"),
        avg("response_ms").alias("avg_response_ms"),
        F.max("response_ms").alias("max_response_ms"),
    )
