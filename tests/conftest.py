import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tapewatch import schemas
from tapewatch.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import INJECTED_FAILURE_MESSAGE, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with a half-hour offset and DST to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        # On tiny tables, the optimizing JIT compiler and parallel partition discovery cost more than they save.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the folder of sample tables at the medium scale factor (0.01)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a folder of small edge-case tables with skewed keys, duplicates, ties, nulls and malformed text."""
    return write_tables(generate_edge_case_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a folder in which every table is empty."""
    return write_tables(
        dict.fromkeys(schemas.TABLES, ()), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a function that injects a failure after the n-th subsequent Parquet write, before the job can commit it."""
    remaining_writes = [0]
    original_write = DataFrameWriter.parquet

    def write_and_maybe_fail(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        remaining_writes[0] -= 1
        if remaining_writes[0] == 0:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    def fail_after_writes(n: int) -> None:
        remaining_writes[0] = n

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_maybe_fail)
    return fail_after_writes
