"""Maintenance jobs for the typed trade archive: validated loading and deduplication."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tapewatch import schemas
from tapewatch.functions.columns import fill_null
from tapewatch.functions.epoch import format_month, utc_date
from tapewatch.operators.quality import deduplicate, validate_lines
from tapewatch.sources import filesystem
from tapewatch.sources.tables import read_by_symbol, overwrite_table
from tapewatch.sources.trade_files import Paths, get_input_file_names, read_trade_lines
from tapewatch.workspace import checkpoint_df

_PARTITION_COLUMNS = ("outcome", "symbol", "trade_month", "file_name")
_SOURCE_FILE_SCHEMA = "symbol string, trade_month string, file_name string"
_DEDUPLICATED_TRADES_SCHEMA = (
    "symbol string, trade_id bigint, trade_time bigint, quantity double, price double, copies bigint, "
    "conflicting boolean"
)


def load_archive(spark: SparkSession, input_files: Paths, archive_path: str) -> None:
    """Validate raw files and load them into the archive in a single pass, without a shuffle.

    ``outcome=loaded`` is the typed table, partitioned by symbol and month, and ``outcome=rejected``
    is the quarantine. Both are subpartitioned by source file, and reloading a file overwrites all of
    its partitions. Stale partitions, for which a corrected file no longer has rows, are overwritten
    with a single all-null row that the readers in this module filter out.
    """
    is_reload = filesystem.exists(spark, archive_path)
    load_id = lit(uuid.uuid4().hex)
    raw_df = read_trade_lines(spark, input_files)
    validated_df = validate_lines(raw_df).withColumns(
        {"trade_month": format_month(utc_date("trade_time")), "load_id": load_id}
    )
    _overwrite_partitions(validated_df, archive_path)
    if is_reload:
        stored_df = (
            spark.read.schema(validated_df.schema)
            .parquet(archive_path)
            .filter(col("file_name").isin(get_input_file_names(raw_df)))
        )
        stale_partitions = checkpoint_df(
            stored_df.filter(col("load_id") != load_id)
            .select(*_PARTITION_COLUMNS)
            .distinct()
        )
        _overwrite_partitions(
            validated_df.limit(0).unionByName(
                stale_partitions, allowMissingColumns=True
            ),
            archive_path,
        )


def _overwrite_partitions(df: DataFrame, archive_path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(archive_path)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the loaded trades. Filters on ``symbol`` and ``trade_month`` use partition pruning."""
    df = read_by_symbol(
        spark,
        f"{archive_path}/outcome=loaded",
        f"{schemas.TRADE_FILE_SCHEMA}, {_SOURCE_FILE_SCHEMA}",
    )
    return df.filter(col("trade_id").isNotNull())


def read_quarantine(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the file name and raw text of each rejected line."""
    df = read_by_symbol(
        spark, f"{archive_path}/outcome=rejected", f"line string, {_SOURCE_FILE_SCHEMA}"
    )
    return df.filter(col("line").isNotNull()).select("file_name", "line")


def summarize_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return loaded and rejected row counts, total quantity and time range per source file and symbol."""
    schema = f"quantity double, trade_time bigint, load_id string, outcome string, {_SOURCE_FILE_SCHEMA}"
    df = read_by_symbol(spark, archive_path, schema).filter(col("load_id").isNotNull())
    return df.groupBy(fill_null("file_name", "").alias("file_name"), "symbol").agg(
        count_if(col("outcome") == "loaded").alias("loaded_rows"),
        count_if(col("outcome") == "rejected").alias("rejected_rows"),
        F.sum("quantity").alias("total_quantity"),
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
    )


def deduplicate_archive(trades: DataFrame, output_path: str) -> DataFrame:
    """Write deduplicated trades to ``trades`` and return them. Rows with a null trade ID go to ``quarantine``."""
    overwrite_table(deduplicate(trades), f"{output_path}/trades", "symbol")
    overwrite_table(
        trades.filter(col("trade_id").isNull()).hint("rebalance"),
        f"{output_path}/quarantine",
    )
    return read_by_symbol(
        trades.sparkSession, f"{output_path}/trades", _DEDUPLICATED_TRADES_SCHEMA
    )
