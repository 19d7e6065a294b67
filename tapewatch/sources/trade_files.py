"""Raw archive files: headerless CSV named ``SYMBOL-trades-YYYY-MM.csv``.

Each is either a single file or, if too large for one writer, a partition directory
``file_name=SYMBOL-trades-YYYY-MM.csv`` of part files. All files are read in one scan, and Spark splits
large files across tasks.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    lit,
    lower,
    replace,
    split,
    substring,
    substring_index,
    try_multiply,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tapewatch import schemas
from tapewatch.functions.columns import fill_null
from tapewatch.functions.epoch import UNITS
from tapewatch.functions.numeric import finite_or_null
from tapewatch.sources import filesystem

Paths = str | Sequence[str]


def read_trade_files(
    spark: SparkSession, paths: Paths, unit: str = "us", symbol: str | None = None
) -> DataFrame:
    """Parse files into typed trade records with ``file_name`` and ``symbol`` columns.

    Each non-blank line is a trade. Missing or malformed fields become null, extra fields are ignored,
    and quotes are treated literally. ``unit`` is the input timestamp unit; output is in microseconds.
    ``symbol`` overrides the symbol derived from the file name, for files outside the naming convention.

    Splitting stops after the fields in the declared schema. Spark's CSV parser is slower on such simple
    lines, and fails the task when a malformed line exceeds its ``maxColumns`` limit.
    """
    fields = StructType.fromDDL(schemas.TRADE_FILE_SCHEMA)
    parsers = {
        "long": _parse_integer,
        "double": _parse_decimal,
        "boolean": _parse_boolean,
    }
    lines = read_trade_lines(spark, paths).filter(
        col("line").contains(",") | col("line").rlike(r"[^\x00-\x20]")
    )
    trades = lines.withColumn("cells", split("line", ",", len(fields) + 1)).select(
        *[
            parsers[field.dataType.typeName()](get("cells", i)).alias(field.name)
            for i, field in enumerate(fields)
        ],
        "file_name",
        "symbol",
    )
    # Use a separate projection to avoid parsing each number twice.
    trades = trades.withColumns(
        {name: finite_or_null(name) for name in ("price", "quantity", "quote_quantity")}
    )
    trades = trades.withColumn(
        "trade_time", try_multiply("trade_time", lit(UNITS[unit]))
    )
    return trades if symbol is None else trades.withColumn("symbol", lit(symbol))


def read_trade_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each raw ``line``, including blank lines, with its ``file_name`` and ``symbol``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if filesystem.has_match(spark, f"{paths[0]}/file_name=*"):
        lines = spark.read.schema("line string, file_name string").text(paths)
        file_name = fill_null("file_name", "")
    else:
        lines = spark.read.schema("line string").text(paths)
        file_name = _decode_file_name(col("_metadata.file_name"))
    return lines.withColumn("file_name", file_name).withColumn(
        "symbol", symbol_from_file_name("file_name")
    )


def restore_trade_files(lines: DataFrame, output_dir: str) -> str:
    """Write raw lines unchanged, partitioned by source file name, and return ``output_dir``."""
    lines.select("file_name", "line").write.partitionBy("file_name").text(output_dir)
    return output_dir


def symbol_from_file_name(file_name: str) -> Column:
    """Extract the symbol, which is the part of the file name before the first hyphen."""
    return substring_index(file_name, "-", 1)


def get_input_file_names(df: DataFrame) -> set[str]:
    """Return the ``file_name`` of every input file of ``df``, including empty files."""
    names = set()
    for uri in df.inputFiles():
        parent_dir, name = map(unquote, uri.split("/")[-2:])
        names.add(
            unquote(parent_dir.removeprefix("file_name="))
            if parent_dir.startswith("file_name=")
            else name
        )
    return names


def _parse_decimal(cell: Column) -> Column:
    """Parse a number in decimal notation. A plain cast would also accept Java's ``2d``, ``3f`` and ``0x1p3``."""
    is_java_literal = greatest(*map(cell.endswith, "dDfF"), *map(cell.contains, "xX"))
    return when(~is_java_literal, cell).try_cast("double")


def _parse_integer(cell: Column) -> Column:
    """Parse an optionally signed integer. A plain cast would also accept surrounding whitespace."""
    return when((cell >= "+") & (substring(cell, -1, 1) >= "0"), cell).try_cast(
        "bigint"
    )


def _parse_boolean(cell: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case. A plain cast would also accept ``y`` and ``0``."""
    return when(lower(cell).isin("true", "false"), cell).try_cast("boolean")


def _decode_file_name(name: Column) -> Column:
    """Decode a percent-encoded file name reported by Spark, preserving literal plus signs."""
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
