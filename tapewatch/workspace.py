"""Helpers for materializing intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tapewatch.session import using_defaults
from tapewatch.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000
# Delete shuffle files as soon as the result is written instead of waiting for garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tapewatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder on shared storage that lasts until the application exits."""
    folder = f"{get_shared_folder(spark)}/tapewatch-{purpose}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, folder)
    return folder


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so that reusing it doesn't rescan the input."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet, which takes less space than ``checkpoint_df`` and allows column pruning."""
    spark = frame.sparkSession
    path = f"{make_scratch_folder(spark, purpose)}/rows"
    with using_defaults(spark, _RELEASE_SHUFFLES):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def prepare_lookup_side(frame: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join with a large table.

    Spark overestimates the size of aggregates and would shuffle the large table before runtime statistics
    are available, so the aggregate is checkpointed and counted first. It is broadcast up to
    ``MAX_BROADCAST_ROWS``; above that, a regular shuffle join is used and AQE handles skewed keys.
    """
    frame = checkpoint_df(frame)
    return broadcast(frame) if frame.count() <= MAX_BROADCAST_ROWS else frame


def prepare_shuffle_side(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, so only ``prepare_lookup_side`` triggers a broadcast.

    Spark estimates size from the compressed files, even after their rows are exploded, so a table estimated
    at a few megabytes can take up hundreds. AQE still handles skewed join keys.
    """
    return frame.hint("merge")
