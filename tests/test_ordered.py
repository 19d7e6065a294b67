"""Test that range-sliced operators match Spark window functions and spread skewed keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from tapewatch.operators.ordered import (
    WindowFrame,
    RunningTotal,
    with_running_totals,
    with_trailing_row_sums,
    with_trailing_sums,
)
from tapewatch.operators.rolling import with_price_as_of
from tapewatch.operators.slices import SLICE_COLUMN, RangeSlicer
from tapewatch.session import using_defaults
from tapewatch.sources.tables import read_table
from tests.support import assert_rows_equal

ROW_COUNT = 12_000

# SQL expressions that derive each row's (key, sort position, value) from its "id".
DATA_DISTRIBUTIONS = {
    "many small groups": ("id % 500", "id", "id % 17"),
    "one hot key": ("if(id % 5 = 0, id % 3, 9)", "id div 3 - 1000", "id % 17"),
    "one hot burst": ("0", "if(id % 5 = 0, id * 1000, id div 100)", "id % 17"),
    "one hot instant": ("0", "if(id % 5 = 0, id, 777)", "id"),
    "a flood of copies": ("0", "if(id % 5 = 0, id, 777)", "if(id % 5 = 0, id % 17, 3)"),
    "many runs of copies": ("0", "id div 70", "id div 70"),
    "a huge stray value": ("0", "id", "if(id % 1000 = 0, 1e18, 1e-3 * (id % 17))"),
}


def make_distribution_df(spark, shape):
    key, position, value = DATA_DISTRIBUTIONS[shape]
    columns = [
        f"string({key}) AS key",
        f"bigint({position}) AS at",
        f"double({value}) AS value",
    ]
    return spark.range(ROW_COUNT, numPartitions=5).selectExpr(*columns)


def max_partition_fraction(df) -> float:
    return (
        df.groupBy(spark_partition_id())
        .agg(count("total").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        / ROW_COUNT
    )


@pytest.mark.parametrize("shape", DATA_DISTRIBUTIONS)
def test_running_totals(spark, shape):
    df = make_distribution_df(spark, shape)
    value = col("value")
    window = Window.partitionBy("key").orderBy("at")
    totals = {
        "a": RunningTotal(F.sum, value),
        "b": RunningTotal(F.max, value, WindowFrame.BEFORE),
        "c": RunningTotal(F.sum, value, WindowFrame.ONWARDS),
    }
    expected = df.select(
        "*",
        F.sum(value).over(window),
        F.max(value).over(window.rangeBetween(Window.unboundedPreceding, -1)),
        F.sum(value).over(Window.partitionBy("key").orderBy(desc("at"))),
    )
    assert_rows_equal(with_running_totals(df, ["key"], "at", totals), expected)


@pytest.mark.parametrize("shape", DATA_DISTRIBUTIONS)
def test_trailing_sums(spark, shape):
    df = make_distribution_df(spark, shape)
    expected = df.select(
        "*",
        F.sum("value").over(
            Window.partitionBy("key").orderBy("at").rangeBetween(-100, 0)
        ),
    )
    assert_rows_equal(
        with_trailing_sums(df, ["key"], "at", 100, {"total": col("value")}), expected
    )


@pytest.mark.parametrize(
    "shape, size",
    [
        *((shape, 50) for shape in DATA_DISTRIBUTIONS),
        ("one hot key", 1),
        ("one hot key", 9),
    ],
)
def test_trailing_row_sums(spark, shape, size):
    df = make_distribution_df(spark, shape)
    window = Window.partitionBy("key").orderBy("at", "value").rowsBetween(1 - size, 0)
    result = with_trailing_row_sums(
        df, ["key"], ["at", "value"], size, {"total": col("value")}, "count"
    )
    assert_rows_equal(
        result, df.select("*", count("*").over(window), F.sum("value").over(window))
    )
    assert max_partition_fraction(result) < 0.45


@pytest.mark.parametrize("batch_rows", ["7", "333"])
def test_trailing_row_sums_span_arrow_batches(spark, batch_rows):
    with using_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        test_trailing_row_sums(spark, "one hot key", 50)


@pytest.mark.parametrize("shape", ["one hot key", "one hot burst", "one hot instant"])
def test_running_totals_spread_skewed_key_across_partitions(spark, shape):
    result = with_running_totals(
        make_distribution_df(spark, shape),
        ["key"],
        "at",
        {"total": RunningTotal(F.sum, col("value"))},
    )
    assert max_partition_fraction(result) < 0.35


@pytest.mark.parametrize("shape", ["many small groups", "one hot key"])
def test_large_input_uses_more_partitions_than_session_setting(
    spark, monkeypatch, shape
):
    monkeypatch.setattr("tapewatch.operators.slices.ROWS_PER_TASK", ROW_COUNT // 10)
    test_running_totals(spark, shape)
    result = with_running_totals(
        make_distribution_df(spark, shape),
        ["key"],
        "at",
        {"total": RunningTotal(F.sum, col("value"))},
    )
    assert max_partition_fraction(result) < 0.15


def test_as_of_prices_match_when_lookups_are_too_large_to_broadcast(spark, odd_dir):
    trades = read_table(spark, odd_dir, "trades")
    lookups = (
        trades.selectExpr("symbol", "trade_time + trade_id % 3 - 1 AS at")
        .dropna()
        .filter("at % 7 = 0")
    )
    assert_rows_equal(
        with_price_as_of(lookups, trades, period=7), with_price_as_of(lookups, trades)
    )


def test_slice_filter_does_not_duplicate_binary_search_in_plan(spark, capsys):
    df = make_distribution_df(spark, "one hot key")
    sliced_df = RangeSlicer(df, ["key", "at"]).assign(df)
    search_steps = sliced_df.agg(F.max(SLICE_COLUMN)).first()[0].bit_length()
    sliced_df.filter(col(SLICE_COLUMN) == 3).explain()
    assert capsys.readouterr().out.count("CASE WHEN (struct(") == search_steps


def test_slice_assignment_is_deterministic(spark):
    df = make_distribution_df(spark, "one hot key")
    assert_rows_equal(*[RangeSlicer(df, ["key", "at"]).assign(df) for _ in range(2)])


def test_slices_follow_spark_sort_order_for_nulls_and_strings(spark):
    keys = lit([None, "", "Z", "a", "é", "￮", "\U0001f4b0"])
    df = spark.range(ROW_COUNT).select(
        keys[col("id") % 7].alias("key"), expr("nullif(id % 900, 5) - 99").alias("at")
    )
    sliced_df = RangeSlicer(df, ["key", "at"]).assign(df)
    slice_ids = [row[SLICE_COLUMN] for row in sliced_df.orderBy("key", "at").collect()]
    assert slice_ids == sorted(slice_ids)
    assert len(set(slice_ids)) == slice_ids[-1] + 1 > 10
