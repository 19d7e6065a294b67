"""Test that streaming results are independent of batch boundaries, restarts and replays, and state stays bounded."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tapewatch import schemas
from tapewatch.functions.epoch import DAY, MINUTE, SECOND
from tapewatch.plans import live
from tapewatch.plans.live import LIVE_JOBS
from tapewatch.sources.streams import read_stream, replay
from tapewatch.sources.tables import read_table
from tapewatch.streaming import alerts
from tapewatch.streaming.lateness import get_straggler_log
from tapewatch.streaming.runner import await_queries
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_near_rank,
    assert_rows_equal,
    make_dataframe,
    to_epoch_micros,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

JOB_SQL_STATEMENTS = {
    "sliding-windows": live.STREAM_SLIDING_5MIN_SQL,
    "minute-candles": live.STREAM_MINUTE_CANDLES_SQL,
    "pair-moves": live.STREAM_PAIR_COMOVEMENT_SQL,
    "bursts": live.STREAM_TRADE_BURSTS_SQL,
    "newest-items": live.STREAM_LATEST_50_SQL,
    "liquidity": live.STREAM_LIQUIDITY_HEALTH_SQL,
    "contagion": live.STREAM_CONTAGION_SQL,
    "report": live.STREAM_SERVING_REPORT_SQL,
    "spike-alerts": live.STREAM_SPIKE_ALERTS_SQL,
    "liquidity-alerts": live.STREAM_LIQUIDITY_ALERTS_SQL,
    "deduplication": live.STREAM_DEDUPLICATE_SQL,
    "lateness": live.STREAM_LATENESS_AUDIT_SQL,
}
NOON = to_epoch_micros("2025-04-01 12:00:00")


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the last sink write and Spark's commit."""
    commits_dir = job_dir / "_checkpoint" / "commits"
    last_batch_no = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_no), f".{last_batch_no}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_injected_failures(
    df, order_by, input_dir, job_dir, run_job, stop_at_write=None
):
    """Replay the input in three batches, running the job after each.

    The second batch fails mid-write if `stop_at_write` is given, and is always replayed after losing its commit.
    """
    for batch_no in replay(df, order_by, str(input_dir), deliveries=3):
        if batch_no == 1:
            if stop_at_write:
                stop_at_write(1)
                with pytest.raises(
                    StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
                ):
                    run_job()
            run_job()
            delete_last_commit(job_dir)
        run_job()


class LiveFeed:
    """Test harness that feeds live trades to a streaming job one micro-batch at a time."""

    def __init__(self, spark, job, data_dir, tmp_path):
        self.spark = spark
        self.job = LIVE_JOBS[job]
        self.data_dir = data_dir
        self.inbox = tmp_path / "inbox"
        self.folder = tmp_path / "job"
        self.seq_no = 0

    def run(self):
        trades = read_stream(self.spark, str(self.inbox), schemas.LIVE_TRADES_SCHEMA)
        self.query = self.job.start(trades, self.data_dir, str(self.folder))
        return await_queries(self.query)

    def send(self, arrival_offset, *trades, symbol="AUSD", price=1.0):
        """Write a batch of trades for one symbol at one price, then run the job.

        Each trade is (event-time offset, quantity, trade ID). All offsets are in microseconds after `NOON`.
        """
        rows = [
            (
                self.seq_no + i,
                symbol,
                price,
                quantity,
                (NOON + event_offset) // 1000,
                trade_id,
                NOON + arrival_offset,
            )
            for i, (event_offset, quantity, trade_id) in enumerate(trades)
        ]
        self.seq_no += len(rows)
        make_dataframe(self.spark, rows, schemas.LIVE_TRADES_SCHEMA).write.mode(
            "append"
        ).parquet(str(self.inbox))
        return self.run()

    def result(self):
        return self.job.read(self.spark, str(self.folder))


@pytest.mark.parametrize("job", JOB_SQL_STATEMENTS)
def test_live_job_matches_sql_across_batches_and_restarts(
    spark, odd_dir, tmp_path, stop_at_write, job
):
    feed = LiveFeed(spark, job, odd_dir, tmp_path)
    # Spike alerts use Spark's built-in file sink, so the test can't inject write failures.
    inject_failure = None if job == "spike-alerts" else stop_at_write
    run_with_injected_failures(
        read_table(spark, odd_dir, "live_trades"),
        "seq_no",
        feed.inbox,
        feed.folder,
        feed.run,
        inject_failure,
    )
    assert_rows_equal(
        feed.result().drop("badge"), run_sql(JOB_SQL_STATEMENTS[job], odd_dir)
    )


def test_lag_percentiles_stay_accurate_across_restarts(
    spark, sample_dir, tmp_path, stop_at_write
):
    feed = LiveFeed(spark, "lag", sample_dir, tmp_path)
    trades = read_table(spark, sample_dir, "live_trades")
    run_with_injected_failures(
        trades, "seq_no", feed.inbox, feed.folder, feed.run, stop_at_write
    )
    exact = run_sql(live.HOURLY_LAGS_SQL, sample_dir).to_pydict()
    lags_by_hour = dict(zip(exact["hour"], exact["lags"]))
    result = collect_sorted_rows(feed.result())
    assert [row[0] for row in result] == sorted(lags_by_hour)
    for hour, count, max_lag, *estimates in result:
        assert (count, max_lag) == (len(lags_by_hour[hour]), lags_by_hour[hour][-1])
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(estimate, lags_by_hour[hour], quantile, 0.005)


def test_lag_percentiles_merge_late_data_without_streaming_state(
    spark, empty_dir, tmp_path
):
    feed = LiveFeed(spark, "lag", empty_dir, tmp_path)
    feed.send(0, *[(-lag * 1000, 1.0, lag) for lag in range(20_000)])
    feed.send(30 * DAY, (30 * DAY, 1.0, 0))
    feed.send(0, *[(-lag * 1000, 1.0, lag) for lag in range(20_000, 50_000)])
    assert feed.query.lastProgress.stateOperators == []
    (_, count, max_lag, *estimates), later_row = collect_sorted_rows(feed.result())
    assert (count, max_lag) == (50_000, 49_999) and later_row[1:] == (1, 0, 0, 0, 0)
    for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
        assert_near_rank(estimate, list(range(count)), quantile, 0.005)


def test_late_records_are_counted_and_future_dated_trade_causes_no_data_loss(
    spark, empty_dir, tmp_path
):
    feed = LiveFeed(spark, "sliding-windows", empty_dir, tmp_path)
    feed.send(0, (0, 1.0, 1), (365 * DAY, 1.0, 2))
    feed.send(MINUTE, (MINUTE, 1.0, 3))
    metrics = feed.send(10 * MINUTE, (0, 1.0, 4), (-1000, 1.0, 5))
    assert metrics["late_records"] == 1
    assert feed.result().agg(F.sum("trade_count")).first()[0] == 4 * 5


@pytest.mark.parametrize("job", ["bursts", "liquidity-alerts", "pair-moves"])
def test_multi_output_job_counts_late_record_once(spark, odd_dir, tmp_path, job):
    assert LiveFeed(spark, job, odd_dir, tmp_path).send(
        DAY, (0, 1.0, 1), (DAY, 1.0, 2)
    ) == {"late_records": 1}


def test_deduplication_evicts_state_after_one_day(spark, empty_dir, tmp_path):
    feed = LiveFeed(spark, "deduplication", empty_dir, tmp_path)
    feed.send(0, *[(0, 1.0, trade_id) for trade_id in range(20)])
    feed.send(DAY, (0, 2.0, 0))
    feed.send(2 * DAY, (2 * DAY, 1.0, 20))
    feed.send(2 * DAY, (0, 3.0, 1))
    (state_operator,) = feed.query.lastProgress.stateOperators
    assert state_operator.numRowsRemoved == 20
    assert "rocksdbPutCount" in state_operator.customMetrics
    assert_rows_equal(
        feed.result().select("trade_id", "quantity"),
        [(trade_id, 1.0) for trade_id in range(21)],
    )


def test_out_of_order_record_merges_two_bursts(spark, empty_dir, tmp_path):
    feed = LiveFeed(spark, "bursts", empty_dir, tmp_path)
    feed.send(MINUTE, (0, 1.0, 1), (MINUTE, 2.0, 2))
    assert feed.result().count() == 2
    feed.send(10 * MINUTE, (30 * SECOND, 4.0, 3))
    assert_rows_equal(
        feed.result(), [("AUSD", NOON // 1000, (NOON + MINUTE) // 1000, 3, 7.0)]
    )


def test_liquidity_alert_is_appended_only_after_window_closes(
    spark, empty_dir, tmp_path
):
    feed = LiveFeed(spark, "liquidity-alerts", empty_dir, tmp_path)
    feed.send(0, (0, 1.0, 1))
    feed.send(10 * MINUTE, (0, 99.0, 2))
    assert alerts.read_liquidity_alerts(spark, str(feed.folder)).isEmpty()
    feed.send(30 * MINUTE, (30 * MINUTE, 1.0, 3))
    alerts_df = alerts.read_liquidity_alerts(spark, str(feed.folder))
    assert_rows_equal(
        alerts_df.select("ratio", "status", "previous_status"), [(1.0, "Healthy", None)]
    )


@pytest.mark.parametrize(
    "job",
    ["sliding-windows", "bursts", "pair-moves", "deduplication", "liquidity-alerts"],
)
def test_no_records_are_lost_when_arrival_time_regresses_by_days(spark, tmp_path, job):
    tables = dict.fromkeys(schemas.TABLES, ()) | {"watch_pairs": [(1, "AUSD", "AUSD")]}
    feed = LiveFeed(spark, job, write_tables(tables, tmp_path), tmp_path)
    for day in (0, 2, 3):
        feed.send(day * DAY, (day * DAY, 1.0, day))
    feed.send(
        MINUTE, (10 * SECOND, 5.0, 7), (10 * SECOND, 6.0, 7), (0, 1.0, 0), price=2.0
    )
    if job in ("deduplication", "liquidity-alerts"):
        assert_rows_equal(
            get_straggler_log(spark, str(feed.folder)).read().select("seq_no"),
            [(3,), (4,), (5,)],
        )
    else:
        assert feed.query.lastProgress.stateOperators == []
    if job == "liquidity-alerts":
        assert (
            max(
                spark.read.parquet(str(slot)).count()
                for slot in feed.folder.glob("windows/slot-*")
            )
            == 2
        )
    else:
        input_rows = spark.read.parquet(str(feed.inbox)).toArrow().to_pylist()
        assert_rows_equal(
            feed.result(),
            run_sql(
                JOB_SQL_STATEMENTS[job],
                write_tables({"live_trades": input_rows}, tmp_path),
            ),
        )


def test_idle_symbol_timestamp_is_preserved_across_batches_and_restarts(
    spark, tmp_path
):
    tables = dict.fromkeys(schemas.TABLES, ()) | {"markets": [("AUSD", 1), ("BUSD", 2)]}
    feed = LiveFeed(spark, "report", write_tables(tables, tmp_path), tmp_path)
    timestamps = []
    for symbol in ("AUSD", "BUSD"):
        feed.send(0, *[(i * SECOND, 1.0, i) for i in range(70)], symbol=symbol)
        ticker = json.loads((feed.folder / "report.json").read_text())["live_ticker"]
        timestamps.append([entry["timestamp"] for entry in ticker])
    assert (
        timestamps[0][1] == "N/A"
        and timestamps[0][0] == timestamps[1][0] < timestamps[1][1]
    )
    assert LIVE_JOBS["newest-items"].read(spark, str(feed.folder)).count() == 100


def test_job_with_trigger_interval_stays_active(spark, odd_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    job = LIVE_JOBS["deduplication"]
    batches = replay(
        read_table(spark, odd_dir, "live_trades"), "seq_no", input_dir, deliveries=3
    )
    next(batches)
    query = job.start(
        read_stream(spark, input_dir, schemas.LIVE_TRADES_SCHEMA),
        odd_dir,
        job_dir,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        for _ in batches:
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(
        job.read(spark, job_dir), run_sql(live.STREAM_DEDUPLICATE_SQL, odd_dir)
    )
