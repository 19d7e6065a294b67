"""End-to-end job that runs the batch, ingestion, speed and serving layers."""

from pyspark.sql import DataFrame

from tapewatch.jobs.batch_views import run_batch_views
from tapewatch.jobs.serving import run_serving_report
from tapewatch.operators.panels import QUOTE_CURRENCY
from tapewatch.sources.trade_files import Paths
from tapewatch.streaming.ingest import start_feed_ingest, read_published_stream
from tapewatch.streaming.runner import await_queries
from tapewatch.streaming.speed import start_trade_upserts


def run_all_layers(
    trade_files: Paths,
    messages: DataFrame,
    markets: DataFrame,
    output_path: str,
    defaults: DataFrame | None = None,
    quote_currency: str = QUOTE_CURRENCY,
) -> None:
    """Build the report from raw trade files and an exchange message stream, writing all output to ``output_path``.

    The layers share data only through storage. Each overwrites its output or resumes from its checkpoint,
    so the job is safe to rerun after an interruption at any point.
    """
    spark = messages.sparkSession
    views_path, feed_path, live_path = (
        f"{output_path}/{name}" for name in ("views", "feed", "live")
    )
    run_batch_views(spark, trade_files, views_path)
    await_queries(start_feed_ingest(messages, feed_path))
    await_queries(
        start_trade_upserts(read_published_stream(spark, feed_path), live_path)
    )
    run_serving_report(
        spark, live_path, views_path, markets, output_path, defaults, quote_currency
    )
