"""Helpers for starting and awaiting streaming queries.

Each job stores its checkpoint inside its output folder so that both are moved, retained or deleted
together. A job started without a trigger interval (``every``) processes all available data and then stops.
"""

import logging
from collections import Counter
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapewatch.session import using_defaults
from tapewatch.sources.sinks import NO_BATCH_ID, Snapshot, reject_stale_batch
from tapewatch.workspace import cached

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# Spark only retains progress for the last 100 batches, so poll it while the query runs.
_POLL_SECONDS = 5
_STREAM_SETTINGS = {
    # No job waits for the watermark to emit results, so no-data micro-batches have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Use RocksDB for state that grows with trading volume and won't fit in the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_append_query(
    stream_df: DataFrame, path: str, folder: str, every: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet table at ``path`` with exactly-once semantics."""
    return _start_query(
        stream_df,
        stream_df.writeStream.format("parquet").option("path", path),
        folder,
        every,
    )


def start_foreach_batch_query(
    stream_df: DataFrame, handler: BatchHandler, folder: str, every: str | None
) -> StreamingQuery:
    """Pass each batch's new or updated rows to ``handler``, which must be idempotent because batches can be replayed."""
    return _start_query(
        stream_df,
        stream_df.writeStream.outputMode("update").foreachBatch(handler),
        folder,
        every,
    )


def start_stateful_query(
    stream_df: DataFrame,
    state: Snapshot,
    update_state: Callable[[DataFrame, DataFrame, int], DataFrame],
    folder: str,
    every: str | None,
    publish: BatchHandler | None = None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Merge each batch into a small state table. ``update_state(state_df, batch_df, batch_id)`` returns the new state.

    Spark's custom stateful operators send all records for a key to one task, which causes skew because one
    symbol can be a third of the stream. This approach aggregates the batch across the whole cluster first.
    ``publish`` is called with the state after every batch. If ``update_state`` reads the batch more than once,
    pass ``reduce``: its result is cached and passed to ``update_state`` in place of the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = state.version()
        reject_stale_batch(batch_id, version.batch_no, state.path)
        if version.batch_no < batch_id:
            with (
                cached(reduce(batch_df)) if reduce else nullcontext(batch_df)
            ) as input_df:
                state.replace(
                    update_state(state.read(version), input_df, batch_id), batch_id
                )
        if publish:
            publish(state.read(), batch_id)

    return start_foreach_batch_query(stream_df, process_batch, folder, every)


def await_queries(*queries: StreamingQuery) -> Counter:
    """Wait until all queries stop or one fails. Log each batch's observed metrics and return their totals."""
    totals = Counter()
    last_logged_batch_ids = dict.fromkeys(queries, NO_BATCH_ID)
    while last_logged_batch_ids:
        for query in list(last_logged_batch_ids):
            stopped = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if (
                    progress.observedMetrics
                    and progress.batchId > last_logged_batch_ids[query]
                ):
                    last_logged_batch_ids[query] = progress.batchId
                    for metrics in progress.observedMetrics.values():
                        log.info(
                            "stream %s, batch %d: %s",
                            query.id,
                            progress.batchId,
                            metrics.asDict(),
                        )
                        totals.update(metrics.asDict())
            if stopped:
                del last_logged_batch_ids[query]
    return totals


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available data."""
    # The first call may return based on a source listing that started before the latest files arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def _start_query(
    stream_df: DataFrame, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with using_defaults(stream_df.sparkSession, _STREAM_SETTINGS):
        return writer.option("checkpointLocation", f"{folder}/_checkpoint").start()
