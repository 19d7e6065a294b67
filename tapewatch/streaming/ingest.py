"""Ingestion layer that parses raw exchange messages into trade records keyed by symbol."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from tapewatch import schemas
from tapewatch.operators.decode import from_keyed_records, parse_feed, to_keyed_records
from tapewatch.sources import filesystem
from tapewatch.sources.streams import FILES_PER_BATCH, read_stream
from tapewatch.sources.tables import read_if_present
from tapewatch.streaming.runner import await_queries, start_append_query

_PUBLISHED_SCHEMA = "message_id bigint, key string, value string"


def start_feed_ingest(
    messages_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Parse and publish the trade in each message. Query progress reports ``published`` and ``dropped`` counts."""
    parsed_df = parse_feed(messages_df).observe(
        "feed",
        count("trade").alias("published"),
        count_if(col("trade").isNull()).alias("dropped"),
    )
    return start_append_query(
        to_keyed_records(parsed_df), f"{folder}/records", folder, every
    )


def run_feed_ingest(
    spark: SparkSession,
    source_path: str,
    folder: str,
    every: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int | None = FILES_PER_BATCH,
) -> Counter:
    """Ingest the message files at ``source_path`` and return the published and dropped message counts."""
    messages_df = read_stream(
        spark, source_path, schemas.FEED_MESSAGES_SCHEMA, file_format, files_per_batch
    )
    return await_queries(start_feed_ingest(messages_df, folder, every))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published records: ``message_id``, the symbol as ``key`` and the trade as JSON in ``value``."""
    return read_if_present(spark, f"{folder}/records", _PUBLISHED_SCHEMA)


def read_published_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Read the published records as a decoded stream, using the message ID as ``seq_no``.

    The stream can be started before ingestion. Records with an empty symbol get a rejection ``reason``.
    """
    filesystem.make_folder(spark, f"{folder}/records")
    records_df = read_stream(
        spark, f"{folder}/records", _PUBLISHED_SCHEMA, files_per_batch=files_per_batch
    )
    return from_keyed_records(
        records_df.withColumn("raw_data", col("value"))
    ).withColumns(
        {
            "seq_no": col("message_id"),
            "trade_id": lit(None).cast("bigint"),
            "arrived_at": current_timestamp(),
            "reason": when(col("symbol") == "", "bad_value"),
        }
    )
