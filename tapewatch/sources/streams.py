"""Streaming file sources and replay of stored tables in arrival order.

The streaming jobs accept any streaming DataFrame with the expected schema, so a message bus can
replace these sources.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapewatch import schemas
from tapewatch.sources import filesystem
from tapewatch.sources.tables import table_path

# Default maxFilesPerTrigger for jobs whose results do not depend on file order.
FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing directory or a single file as a stream.

    Without ``files_per_batch``, each batch reads all available files, so a backlog can be in any
    order. With it, files must land in arrival order.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table in place, with its declared schema."""
    return read_stream(spark, table_path(data_dir, name), schemas.TABLES[name])


def replay(
    df: DataFrame, arrival_col: str, landing_dir: str, deliveries: int
) -> Iterator[int]:
    """Append ``df`` to ``landing_dir`` in arrival order, split into ``deliveries`` chunks of similar size.

    A backfill runs its stream after each chunk, which bounds the batch size and the
    work lost to a failure. Yields each chunk's index after writing it.
    """
    arrival_order = col(arrival_col)
    probabilities = [index / deliveries for index in range(1, deliveries)]
    boundaries = (
        df.approxQuantile(arrival_col, probabilities, 0.01) if probabilities else []
    )
    chunk_index = sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for index in range(deliveries):
        df.filter(chunk_index == index).write.mode("append").parquet(landing_dir)
        yield index
