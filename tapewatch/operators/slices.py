"""Range-partition ordered rows into slices of similar size, so that a skewed group can be processed in parallel.

``repartitionByRange`` samples new boundaries on every run and doesn't expose them. Here the boundaries are
sampled once, so two passes over the data produce the same slices, and a slice can overlap the previous one.
The boundaries affect only load balancing, never the results.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, shiftright, struct, when

from tapewatch.functions.columns import prevent_inlining
from tapewatch.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
# Sorting far more rows in one task spills heavily, so larger inputs use a multiple of the shuffle partition count.
ROWS_PER_TASK = 2_000_000
MAX_TASKS = 50_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 64
# Approximate cap on the sample size, regardless of table size. The sample contains only sort keys.
MAX_SAMPLES = 4_000_000


class RangeSlicer:
    """Range-partition ``df`` by ``order``, with slice boundaries at evenly spaced sort keys of a sample.

    The overlap before a slice spans ``overlap`` distinct sampled keys, and so at least that many rows.
    """

    def __init__(self, df: DataFrame, order: Sequence[str], overlap: int = 0):
        self._spark = df.sparkSession
        self._order = list(order)
        self._overlap = overlap
        self._step = max(SAMPLES_PER_SLICE, 8 * overlap)
        row_count = df.count()
        min_tasks = get_shuffle_partitions(self._spark)
        self._waves = min(row_count // ROWS_PER_TASK, MAX_TASKS) // min_tasks + 1
        self._tasks = min_tasks * self._waves
        target_sample_size = min(
            SLICES_PER_TASK * self._tasks * self._step, MAX_SAMPLES
        )
        sample = (
            df.select(*order)
            .sample(
                fraction=target_sample_size / max(row_count, target_sample_size), seed=0
            )
            .toArrow()
        )
        self._draws = _sort_keys(
            sample.group_by(self._order).aggregate([([], "count_all")])
        )
        boundary_ranks = np.arange(
            self._step, sample.num_rows - self._step // 2, self._step
        )
        self._starts = np.unique(
            np.cumsum(self._draws["count_all"].to_numpy()).searchsorted(
                boundary_ranks, side="right"
            )
        )

    def has_large_group(self, keys: Sequence[str]) -> bool:
        """Return whether any group is large enough to cause a straggler task. ``keys`` must be a prefix of the sort order."""
        group_counts = self._draws.group_by(list(keys)).aggregate(
            [("count_all", "sum")]
        )
        tasks_per_group = group_counts["count_all_sum"].to_numpy() / (
            self._step * SLICES_PER_TASK
        )
        return bool((tasks_per_group > min(self._waves, 2)).any())

    def has_crowd(self) -> bool:
        """Return whether duplicate sort keys, which can't be split, cause skew or leave too few keys for an overlap."""
        return self.has_large_group(self._order) or bool(
            (np.diff(self._starts, prepend=0) < self._overlap).any()
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id."""
        return assign_slices(df, self._keys_at(self._starts))

    def by_slice(self, sliced: DataFrame) -> DataFrame:
        """Distribute slices across partitions round-robin. Hashing would load some tasks twice as much as others."""
        return sliced.repartitionById(self._tasks, SLICE_COLUMN)

    def by_group(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys`` if the default partition count is too low. Intended for data with no large groups."""
        return df.repartition(self._tasks, *keys) if self._waves > 1 else df

    def is_at_start(self) -> Column:
        """Return whether a row's sort key equals the lower bound of its assigned slice."""
        boundaries = _as_array(self._spark, self._keys_at(self._starts))
        return struct(*self._order).eqNullSafe(get(boundaries, col(SLICE_COLUMN) - 1))

    def is_in_overlap(self) -> Column:
        """Return whether an assigned row is in the overlap before the next slice; null in the last slice."""
        overlap_starts = _as_array(
            self._spark, self._keys_at(self._starts - self._overlap)
        )
        return struct(*self._order) >= get(overlap_starts, SLICE_COLUMN)

    def _keys_at(self, indices: np.ndarray) -> pa.Table:
        return self._draws.select(self._order).take(indices)


def assign_slices(df: DataFrame, boundaries: pa.Table) -> DataFrame:
    """Add each row's slice id: the number of ``boundaries`` at or below its sort key, found by binary search."""
    key = struct(*boundaries.column_names)
    slice_id = col(SLICE_COLUMN)
    boundaries = _sort_keys(boundaries)
    df = df.withColumn(SLICE_COLUMN, lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        stride = 2**power
        midpoints = _as_array(df.sparkSession, boundaries[stride - 1 :: 2 * stride])
        in_upper_half = key >= get(midpoints, shiftright(slice_id, power + 1))
        df = df.withColumn(
            SLICE_COLUMN, slice_id + when(in_upper_half, stride).otherwise(0)
        )
    # Block predicate pushdown: a filter pushed through the search would double in size at every step.
    return df.withColumn(SLICE_COLUMN, prevent_inlining(slice_id))


def _sort_keys(keys: pa.Table) -> pa.Table:
    return keys.sort_by(
        [(name, "ascending") for name in keys.column_names], null_placement="at_start"
    )


def _as_array(spark: SparkSession, keys: pa.Table) -> Column:
    """Return the keys as an array-valued scalar subquery. A literal would be printed in full in every plan string."""
    structs = keys.to_struct_array().combine_chunks()
    return spark.createDataFrame(
        pa.table({"keys": pa.ListArray.from_arrays([0, len(structs)], structs)})
    ).scalar()
