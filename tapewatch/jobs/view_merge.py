"""Incremental updates to the monthly views.

Partial aggregates (contributions) per source, symbol and month are stored alongside the views. Each load
upserts its contributions and recomputes the views for the affected symbols. Historical trades are never
rescanned, other symbols' files are untouched, and reloading a file is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from tapewatch.operators.statistics import merge_statistics, compute_monthly_statistics
from tapewatch.operators.views import (
    MONTHLY_VIEWS,
    build_monthly_views,
    join_monthly_views,
    build_summary,
)
from tapewatch.sources.stored_views import CONTRIBUTIONS_VIEW, ViewSet, write_views
from tapewatch.sources.trade_files import Paths, read_trade_files
from tapewatch.workspace import checkpoint_df

MONTH_KEY = ["symbol", "trade_month"]


def build_mergeable_views(contributions: DataFrame) -> dict[str, DataFrame]:
    """Build the summary, monthly and contributions views from statistics per symbol, month and ``file_name``."""
    contributions = checkpoint_df(contributions)
    monthly_stats = checkpoint_df(merge_statistics(contributions, *MONTH_KEY))
    summary = build_summary(merge_statistics(monthly_stats, "symbol"))
    return {
        "summary": summary,
        **build_monthly_views(monthly_stats),
        CONTRIBUTIONS_VIEW: contributions,
    }


def seed_monthly_views(trades: DataFrame, views_path: str) -> None:
    """Initialize the views from an archive of typed trades, using a null ``file_name`` for its contributions."""
    contributions = compute_monthly_statistics(trades).withColumn(
        "file_name", lit(None).cast("string")
    )
    write_views(build_mergeable_views(contributions), views_path)


def merge_trade_files(
    spark: SparkSession, input_files: Paths, views_path: str, unit: str = "us"
) -> None:
    """Merge new or corrected files into the views in a single update. The two top-ten views are not refreshed."""
    incoming_stats = compute_monthly_statistics(
        read_trade_files(spark, input_files, unit), "file_name"
    )
    merge_contributions(incoming_stats, views_path, replacing=["symbol", "file_name"])


def merge_contributions(
    incoming_stats: DataFrame, views_path: str, replacing: list[str]
) -> None:
    """Upsert contributions on the merge keys in ``replacing`` and recompute the views for the affected symbols."""
    view_set = ViewSet(incoming_stats.sparkSession, views_path)
    if view_set.names and CONTRIBUTIONS_VIEW not in view_set.names:
        raise ValueError(
            f"the views in {views_path} have no statistics to merge into; rebuild them first"
        )
    incoming_stats = checkpoint_df(incoming_stats)
    if symbols := [
        row.symbol for row in incoming_stats.select("symbol").distinct().collect()
    ]:
        retained_stats = view_set.read(CONTRIBUTIONS_VIEW).filter(
            col("symbol").isin(symbols)
        )
        retained_stats = retained_stats.join(incoming_stats, replacing, "left_anti")
        write_views(
            build_mergeable_views(retained_stats.unionByName(incoming_stats)),
            views_path,
            symbols,
        )


def read_merged_views(spark: SparkSession, views_path: str) -> DataFrame:
    """Read and join the monthly views, excluding rows with a null month.

    ``outcome`` indicates whether file merges kept, updated or inserted each row.
    """
    view_set = ViewSet(spark, views_path)
    is_from_file = col("file_name").isNotNull()
    outcome = (
        when(bool_and(is_from_file), "inserted")
        .when(bool_or(is_from_file), "updated")
        .otherwise("kept")
    )
    outcomes = (
        view_set.read(CONTRIBUTIONS_VIEW)
        .groupBy(MONTH_KEY)
        .agg(outcome.alias("outcome"))
    )
    return join_monthly_views(outcomes, *map(view_set.read, MONTHLY_VIEWS)).filter(
        col("trade_month").isNotNull()
    )
