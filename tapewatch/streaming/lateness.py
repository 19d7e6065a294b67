"""Late data handling and watermarks for the live stream.

A record is late if its arrival time exceeds its trade time by more than a limit. This is a property of the
record, so results don't depend on micro-batch boundaries, as they would if Spark's watermark defined lateness.
The watermark only controls state eviction. If arrival times move backwards, an on-time record can arrive
after its state was evicted. These records (stragglers) are counted and stored, never silently dropped.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, timestamp_millis, unix_micros

from tapewatch import schemas
from tapewatch.functions.epoch import MINUTE, SECOND
from tapewatch.operators.trades import filter_complete_records, live_trade_time_micros
from tapewatch.sources import filesystem
from tapewatch.sources.sinks import NO_BATCH_ID, BatchLog

log = logging.getLogger(__name__)

LATENESS_LIMIT = 10 * MINUTE
# Extra state retention to allow for clock skew between the machines that record arrival times.
CLOCK_MARGIN = MINUTE


def is_late(limit: int = LATENESS_LIMIT) -> Column:
    """Return whether a record arrived more than ``limit`` microseconds after its trade time."""
    return unix_micros("arrived_at") - live_trade_time_micros() > limit


def filter_on_time(df: DataFrame, limit: int = LATENESS_LIMIT) -> DataFrame:
    """Keep complete, on-time records. Query progress reports the number dropped as late in ``late_records``."""
    observed_df = filter_complete_records(df).observe(
        "lateness", count_if(is_late(limit)).alias("late_records")
    )
    return observed_df.filter(~is_late(limit))


def apply_watermark(df: DataFrame, limit: int = LATENESS_LIMIT) -> DataFrame:
    """Apply ``filter_on_time`` and add a watermarked ``event_time`` for Spark's stateful operators.

    A single future-dated trade would advance a plain watermark and cause subsequent records to be dropped.
    To prevent this, a second branch that emits no rows tracks a watermark on arrival time. Spark uses
    the minimum of the two, which on-time records can't fall behind unless arrival times move backwards.
    """
    delay = f"{(limit + CLOCK_MARGIN) // SECOND} seconds"
    events_df = filter_on_time(df, limit).withColumn(
        "event_time", timestamp_millis("trade_time")
    )
    arrivals_df = filter_complete_records(df).filter(~is_late(limit))
    arrival_watermark_df = arrivals_df.select(
        col("arrived_at").alias("event_time")
    ).withWatermark("event_time", delay)
    return events_df.withWatermark("event_time", delay).unionByName(
        arrival_watermark_df.filter(col("event_time").isNull()),
        allowMissingColumns=True,
    )


def compute_batch_watermark(batch_df: DataFrame, limit: int = LATENESS_LIMIT) -> int:
    """Return the batch's watermark in epoch microseconds: a lower bound for on-time trades in later batches."""
    max_arrival_micros = batch_df.agg(F.max(unix_micros("arrived_at"))).first()[0]
    return (max_arrival_micros or 0) - limit - CLOCK_MARGIN


def advance_watermark(
    batch_df: DataFrame, batch_id: int, folder: str, limit: int
) -> int | None:
    """Update the persisted watermark and return its value before this batch, or None for the first batch."""
    spark = batch_df.sparkSession
    path = f"{folder}/_settled.json"
    state = filesystem.read_json(
        spark, path, {"batch_no": NO_BATCH_ID, "earlier": None, "since": None}
    )
    if state["batch_no"] < batch_id:
        watermark = max(
            bound
            for bound in (state["since"], compute_batch_watermark(batch_df, limit))
            if bound is not None
        )
        state = {"batch_no": batch_id, "earlier": state["since"], "since": watermark}
        filesystem.write_json(spark, path, state)
    return state["earlier"]


def get_straggler_log(spark: SparkSession, folder: str) -> BatchLog:
    """Return a job's log of on-time records that arrived after their state was evicted."""
    return BatchLog(spark, f"{folder}/stragglers", schemas.LIVE_TRADES_SCHEMA)


def record_stragglers(stragglers_df: DataFrame, batch_id: int, folder: str) -> int:
    """Store a batch's stragglers, log a warning if there are any, and return their count."""
    if count := stragglers_df.count():
        get_straggler_log(stragglers_df.sparkSession, folder).append(
            stragglers_df, batch_id
        )
        log.warning(
            "batch %d: %d records came after their state was given up", batch_id, count
        )
    return count
