"""File utilities for any Hadoop-compatible filesystem."""

import json
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[list[str]]:
    """Return the path components of each glob match, relative to ``base_dir``."""
    if set(base_dir) & set("*?[]{}\\"):
        raise ValueError(f"Spark would read the folder name {base_dir} as a pattern")
    fs, hadoop_path = _resolve_path(spark, f"{base_dir}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        status.getPath().toString().split("/")[-depth:]
        for status in fs.globStatus(hadoop_path) or []
    ]


def glob_names(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the basename of each glob match under ``base_dir``."""
    return [components[-1] for components in glob_paths(spark, base_dir, pattern)]


def read_json(spark: SparkSession, path: str, default):
    """Parse a small JSON file, or return ``default`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return default
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(spark: SparkSession, path: str, content) -> None:
    """Atomically overwrite a small JSON file."""
    with _open_atomic_writer(spark, path) as stream:
        stream.write(bytearray(json.dumps(content).encode()))


def concatenate(spark: SparkSession, part_paths: Sequence[str], path: str) -> None:
    """Atomically overwrite ``path`` with the concatenated part files, streaming them through a small buffer."""
    with _open_atomic_writer(spark, path) as target:
        for part_path in part_paths:
            fs, hadoop_path = _resolve_path(spark, part_path)
            with closing(fs.open(hadoop_path)) as source:
                source.transferTo(target)


@contextmanager
def _open_atomic_writer(spark: SparkSession, path: str) -> Iterator:
    """Yield an output stream to a temporary file, then rename the file to ``path`` on success."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Skip the checksum sidecar, which cannot be replaced atomically with the data file.
        fs = fs.getRawFileSystem()
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_{hadoop_path.getName()}.draft")
    with closing(fs.create(temp_path, True)) as stream:
        yield stream
    if not fs.rename(temp_path, hadoop_path):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
