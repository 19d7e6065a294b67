"""Helpers for building test data and comparing results."""

import inspect
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch import schemas
from tapewatch.plans.catalog import QUERIES

INJECTED_FAILURE_MESSAGE = "stopped by the test"
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def to_epoch_micros(iso_timestamp: str) -> int:
    """Convert a UTC timestamp string to epoch microseconds."""
    dt = datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)
    return int(dt.replace(microsecond=0).timestamp()) * 1_000_000 + dt.microsecond


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples in column order or from dicts. Missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(tables: dict[str, Iterable], data_dir: Path) -> str:
    """Write each input table as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, schemas.TABLES[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{Path(data_dir, name)}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    rounded_floats = [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame, expected: pa.Table | DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order. Doubles use a tolerance because summation order can vary."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, pa.Table | DataFrame)
        else sorted(expected, key=_sort_key)
    )
    actual_rows = collect_sorted_rows(actual)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_rows)} rows differ; got and wanted: {mismatches[:3]}"
    assert len(actual_rows) == len(expected_rows)


def assert_near_rank(
    estimate: float, sorted_values: list[float], quantile: float, relative_error: float
) -> None:
    """Assert that ``estimate`` is in ``sorted_values`` and within ``relative_error`` of the quantile's rank."""
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance
