"""Running totals and trailing windows over groups of any size.

A window partitioned by symbol puts all of a symbol's trades into one task. The operators here give
the same results, but split a large group into slices and exchange only the data each slice needs from
its neighbours. This avoids straggler tasks caused by hot symbols, trading bursts or heavy duplication.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from enum import Enum, auto
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)

from tapewatch.operators.slices import SLICE_COLUMN, RangeSlicer
from tapewatch.workspace import (
    checkpoint_df,
    prepare_lookup_side,
    materialize_to_parquet,
)


class WindowFrame(Enum):
    """The range of positions a running total covers, relative to the current row."""

    UP_TO = auto()
    BEFORE = auto()
    ONWARDS = auto()


class RunningTotal(NamedTuple):
    """A running aggregate. ``combine`` must also be able to merge partial results, as sum, min and max can."""

    combine: Callable[[Column], Column]
    value: Column
    reach: WindowFrame = WindowFrame.UP_TO

    @property
    def aggregate(self) -> Column:
        """The aggregate expression to evaluate over a group or a window frame."""
        return self.combine(self.value)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    totals: Mapping[str, RunningTotal],
) -> DataFrame:
    """Add running totals per key, ordered by the integer column ``order_col``.

    Keys and ``order_col`` must not be null. Tied rows get the same totals. The input is scanned several
    times but shuffled once, so it should come directly from a table or a checkpoint.
    """
    slicer = RangeSlicer(df, [*keys, order_col])
    if not slicer.has_large_group(keys):
        return _scan(slicer.by_group(df, keys), keys, order_col, totals)
    sliced = slicer.assign(df).withColumns(
        {name: total.value for name, total in totals.items()}
    )
    totals = {name: total._replace(value=col(name)) for name, total in totals.items()}

    # A hot sort key always starts a slice. Its rows are handled separately and need no shuffle.
    is_hot_key = col("_crowded")
    sliced = sliced.withColumn(
        "_crowded", slicer.is_at_start() if slicer.has_crowd() else lit(False)
    )
    partials = sliced.groupBy(*keys, SLICE_COLUMN, is_hot_key).agg(
        *[total.aggregate.alias(name) for name, total in totals.items()]
    )
    partials = checkpoint_df(partials).withColumn(
        "_part", 2 * col(SLICE_COLUMN) - is_hot_key.cast("int")
    )

    # Scan each slice independently. A seed row with a null order_col carries in the other partial aggregates.
    seed_rows = _scan(partials, keys, "_part", totals, others_only=True).drop("_part")
    seeded = slicer.by_slice(
        sliced.unionByName(seed_rows, allowMissingColumns=True).filter(~is_hot_key)
    )
    result = _scan(seeded, [SLICE_COLUMN, *keys], order_col, totals).filter(
        col(order_col).isNotNull()
    )
    if slicer.has_crowd():
        hot_key_totals = (
            _scan(partials, keys, "_part", totals)
            .filter(is_hot_key)
            .select(SLICE_COLUMN, *totals)
        )
        result = result.unionByName(
            sliced.filter(is_hot_key)
            .drop(*totals)
            .join(prepare_lookup_side(hot_key_totals), SLICE_COLUMN)
        )
    return result.drop(SLICE_COLUMN, "_crowded")


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    span: int,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add sums per key over the inclusive range from ``order_col - span`` to ``order_col``.

    Spark's sliding frame recomputes the whole sum for every row, which is quadratic in the trading
    rate. Here rows are bucketed into periods of length ``span``, so that every window is a suffix of
    one period plus a prefix of the next. Each row gets a copy shifted forward by ``span``, so both parts
    become running totals within one period. Nothing is subtracted, so no precision is lost.
    """
    is_shifted = col("_echo")
    group_keys = ["_period", *keys]
    bucketed = df.withColumn("_period", col(order_col) - pmod(order_col, lit(span)))
    exploded = bucketed.withColumn("_echo", explode(lit([False, True])))
    exploded = exploded.withColumns(
        {
            name: col(name) + when(is_shifted, span).otherwise(0)
            for name in ("_period", order_col)
        }
    )
    prefix_sums = {
        f"_start_{name}": RunningTotal(F.sum, when(~is_shifted, value))
        for name, value in values.items()
    }
    suffix_sums = {
        f"_end_{name}": RunningTotal(
            F.sum, when(is_shifted, value), WindowFrame.ONWARDS
        )
        for name, value in values.items()
    }
    slicer = RangeSlicer(bucketed, group_keys)
    if slicer.has_large_group(group_keys):
        scanned = with_running_totals(
            exploded, group_keys, order_col, prefix_sums | suffix_sums
        ).filter(~is_shifted)
    else:
        with_suffix_sums = _scan(
            slicer.by_group(exploded, group_keys), group_keys, order_col, suffix_sums
        )
        scanned = _scan(
            with_suffix_sums.filter(~is_shifted), group_keys, order_col, prefix_sums
        )
    sums = [
        (col(f"_start_{name}") + coalesce(f"_end_{name}", lit(0))).alias(name)
        for name in values
    ]
    return scanned.select(*df.columns, *sums)


def with_trailing_row_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    size: int,
    values: Mapping[str, Column],
    count: str,
) -> DataFrame:
    """Add sums per key over the current and ``size - 1`` preceding rows, with the row count in column ``count``.

    The last rows of every slice are replicated into the next, so the input is shuffled only once.
    Keys and values must not be null.
    """
    columns = df.columns
    order_cols = [*keys, *order_cols]
    slicer = RangeSlicer(df, order_cols, overlap=size)
    if slicer.has_crowd():
        # Duplicate rows can only be split across slices once they have a stable, materialized tiebreaker.
        df = materialize_to_parquet(
            df.withColumn("_copy", monotonically_increasing_id()), "copies"
        )
        order_cols = [*order_cols, "_copy"]
        slicer = RangeSlicer(df, order_cols, overlap=size)
    slice_offsets = when(slicer.is_in_overlap(), lit([0, 1])).otherwise(lit([0]))
    with_overlap = (
        slicer.assign(df)
        .withColumn("_lent", explode(slice_offsets))
        .withColumn(SLICE_COLUMN, col(SLICE_COLUMN) + col("_lent"))
    )
    sorted_df = (
        slicer.by_slice(with_overlap)
        .sortWithinPartitions(SLICE_COLUMN, *order_cols)
        .select(*columns, "_lent")
    )
    sorted_df = sorted_df.withColumns(
        {name: value.cast("double") for name, value in values.items()}
    )
    schema = sorted_df.select(
        *columns, lit(0).cast("bigint").alias(count), *values
    ).schema
    return sorted_df.mapInArrow(
        partial(_compute_sliding_sums, keys, list(values), size, count, schema.names),
        schema,
    )


def _compute_sliding_sums(
    keys: Sequence[str],
    values: Sequence[str],
    size: int,
    count: str,
    output: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute sliding sums over sorted batches, buffering only the last ``size`` rows between batches.

    A Spark window would buffer the whole slice and is several times slower at summing each frame.
    """
    tail = []
    for batch in batches:
        rows = pa.concat_batches([*tail, batch])
        tail = [rows[-size:]]
        row_index = np.arange(len(rows))
        is_group_start = np.zeros(len(rows), bool)
        for key in keys:
            is_group_start[1:] |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(
                zero_copy_only=False
            )
        aggregates = {
            count: np.minimum(
                row_index - np.maximum.accumulate(row_index * is_group_start) + 1, size
            )
        }
        in_group = np.arange(size, 0, -1) <= aggregates[count][:, None]
        for name in values:
            windows = sliding_window_view(
                np.pad(rows[name].to_numpy(), (size - 1, 0)), size
            )
            aggregates[name] = windows.sum(axis=1, where=in_group)
        result = pa.record_batch(
            {
                name: aggregates[name] if name in aggregates else rows[name]
                for name in output
            }
        )
        yield result[len(rows) - len(batch) :].filter(pc.equal(batch["_lent"], 0))


def _scan(
    df: DataFrame,
    group_keys: Sequence[str],
    order_col: str,
    totals: Mapping[str, RunningTotal],
    others_only: bool = False,
) -> DataFrame:
    """Add running totals using native window functions. A null ``order_col`` sorts first in either direction."""

    def build_window(frame: WindowFrame) -> WindowSpec:
        direction = (
            desc_nulls_first if frame is WindowFrame.ONWARDS else asc_nulls_first
        )
        end = -1 if others_only or frame is WindowFrame.BEFORE else Window.currentRow
        return (
            Window.partitionBy(*group_keys)
            .orderBy(direction(order_col))
            .rangeBetween(Window.unboundedPreceding, end)
        )

    return df.withColumns(
        {
            name: total.aggregate.over(build_window(total.reach))
            for name, total in totals.items()
        }
    )
