"""Parquet table I/O for named inputs in a data directory and results partitioned by symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tapewatch import schemas
from tapewatch.functions.columns import fill_null
from tapewatch.sources import filesystem


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines or CSV with a header based on the file extension, defaulting to Parquet."""
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    if path.endswith((".json", ".jsonl")):
        return reader.json(path, mode="FAILFAST")
    return reader.parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from query plans."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet in schema column order, or return an empty DataFrame if the path does not exist."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )


def overwrite_table(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite an entire table, even if the session uses dynamic partition overwrite."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_cols
    ).parquet(path)


def publish_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite a table and read it back from storage."""
    overwrite_table(df, path, *partition_cols)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def read_by_symbol(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table partitioned by symbol, restoring empty-string symbols that Spark reads as null."""
    return read_if_present(spark, path, schema).withColumn(
        "symbol", fill_null("symbol", "")
    )
