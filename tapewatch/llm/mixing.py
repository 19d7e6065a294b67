"""Resample a corpus to target sizes using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet the targets, those with the lowest relative entropy to a uniform rate of 1
are exp(sum of one multiplier per constraint), capped at the maximum repeat count. The multipliers minimise
a convex dual. Documents subject to the same constraints form a cell (stratum) and share a rate, so the solver
operates on cells. Only built-in Spark expressions are used, and text is not shuffled if the cell count is small.
"""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tapewatch.functions.columns import fill_null
from tapewatch.functions.numeric import truncating_div
from tapewatch.llm.text import split_words
from tapewatch.workspace import prepare_lookup_side, materialize_to_parquet

# Number of low-order sampling hash bits still unresolved at each step of the radix search for a cell's cutoff.
_OPEN_BITS = (62, 50, 38, 0)


def compute_document_sizes(docs_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each row's ``doc_id``, ``group_cols`` and word count (``size``), materialized for later passes."""
    return materialize_to_parquet(
        docs_df.select(
            "doc_id",
            *group_cols,
            F.size(split_words("text")).cast("bigint").alias("size"),
        ),
        "sizes",
    )


def assign_cyclic_weights(
    sizes_df: DataFrame, group_col: str, weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Sum ``size`` per group and assign each a ``weight`` round-robin, in code point order with nulls last."""
    sorted_df = (
        sizes_df.groupBy(group_col)
        .agg(F.sum("size").alias("size"))
        .orderBy(asc_nulls_last(group_col))
    )
    sorted_df = materialize_to_parquet(
        sorted_df.withColumn("_part", spark_partition_id()), "groups"
    )
    partition_offset = F.sum("count").over(Window.orderBy("_part")) - col("count")
    offsets_df = (
        sorted_df.groupBy("_part")
        .count()
        .select("_part", partition_offset.alias("_before"))
    )
    row_idx = (
        col("_before")
        + row_number().over(
            Window.partitionBy("_part").orderBy(asc_nulls_last(group_col))
        )
        - 1
    )
    weight = get(
        lit([float(weight) for weight in weights]), (row_idx % len(weights)).cast("int")
    )
    return sorted_df.join(broadcast(offsets_df), "_part").select(
        group_col, "size", weight.alias("weight")
    )


def compute_capped_targets(
    groups_df: DataFrame, fraction: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add a ``target`` column that allocates ``fraction`` of the total ``size`` across groups by ``weight``.

    Each target is capped at ``max_repeats`` times its group's size, and the excess is redistributed to the others.
    """
    groups_df = materialize_to_parquet(groups_df, "weights")
    weight = fill_null("weight", 0.0)
    cap = col("size").cast("double") * max_repeats
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = fraction * F.sum("size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = groups_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return groups_df.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def fit_sampling_rates(
    sizes_df: DataFrame,
    targets: Mapping[str, DataFrame],
    max_repeats: int = 3,
    tolerance: float = 1e-6,
    max_sweeps: int = 100,
) -> DataFrame:
    """Return each ``cell`` with its ``size`` and fitted sampling ``rate``, the average number of copies per word.

    ``targets`` maps a column of ``sizes_df`` to a DataFrame with one ``target`` word count per value; values with
    no target are unconstrained. The dual's Hessian is diagonal within a column, so each Newton step is a single
    grouped sum and columns are updated one at a time. Raises ``ValueError`` if the targets are jointly infeasible.
    """
    cells_df = (
        sizes_df.groupBy(struct(*targets).alias("cell"))
        .agg(F.sum("size").alias("size"))
        .filter("size > 0")
    )
    cells_df = cells_df.withColumn("tilt", lit(0.0))
    join_keys = {
        col_name: struct(col("cell")[col_name].alias(col_name)) for col_name in targets
    }
    for i, (col_name, target_df) in enumerate(targets.items()):
        target_df = target_df.select(
            struct(col_name).alias("key"), col("target").alias(f"target_{i}")
        )
        cells_df = cells_df.join(
            target_df, join_keys[col_name] == col("key"), "left"
        ).drop("key")
    cells_df = materialize_to_parquet(cells_df, "cells")
    rate = least(exp("tilt"), lit(float(max_repeats)))
    for _ in range(max_sweeps):
        changed = False
        for i, join_key in enumerate(join_keys.values()):
            steps_df = materialize_to_parquet(
                _newton_steps(
                    cells_df, join_key, col(f"target_{i}"), rate, max_repeats, tolerance
                ),
                "steps",
            )
            if not steps_df.isEmpty():
                updated_df = cells_df.join(steps_df, join_key == col("key"), "left")
                updated_df = updated_df.withColumn(
                    "tilt", col("tilt") + fill_null("step", 0.0)
                ).drop("key", "step")
                cells_df = materialize_to_parquet(updated_df, "cells")
                changed = True
        if not changed:
            return cells_df.select("cell", "size", rate.alias("rate"))
    raise ValueError(
        f"the targets are not met after {max_sweeps} sweeps; they may contradict each other"
    )


def _newton_steps(
    cells_df: DataFrame,
    group_key: Column,
    target: Column,
    rate: Column,
    max_repeats: int,
    tolerance: float,
) -> DataFrame:
    """Compute the multiplier update for each unmet constraint that can still be satisfied."""
    expected_size = col("size") * rate
    totals_df = cells_df.groupBy(group_key.alias("key"), target.alias("target")).agg(
        F.sum(expected_size).alias("taken"),
        F.sum(when(rate < max_repeats, expected_size).otherwise(0)).alias("curvature"),
    )
    target = col("target")
    expected_total = col("taken")
    curvature = col("curvature")
    gradient = expected_total - target
    full_step = try_divide(
        -gradient, when(curvature > 0, curvature).otherwise(expected_total)
    )
    # Damp positive steps, since the exponential makes a full Newton step overshoot (Sun and Tran-Dinh, 2019).
    step = (
        when(target <= 0, float("-inf"))
        .when(full_step > 0, log1p(full_step))
        .otherwise(greatest(full_step, lit(-1)))
    )
    needs_update = (F.abs(gradient) > tolerance * target) & (
        (gradient > 0) | (curvature > 0)
    )
    return totals_df.filter(needs_update).select("key", step.alias("step"))


def build_copy_plan(sizes_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return each ``cell`` with its ``rate``, base copy count (``whole``) and hash ``cutoff`` for an extra copy.

    Documents are ordered by a hash of their id and get an extra copy until the cell reaches its target word count,
    so each cell is off by at most half a document. The cutoff is found by a radix search on the hash's leading
    bits, which needs only grouped sums regardless of cell size.
    """
    hashed_df = sizes_df.select(
        struct(*rates_df.schema["cell"].dataType.names).alias("cell"),
        _sampling_hash().alias("draw"),
        "size",
    )
    target_words = F.round(col("rate") * col("size")).cast("bigint")
    size = col("size")
    quota = col("quota")
    state_df = rates_df.withColumns(
        {
            "whole": truncating_div(target_words, size),
            "quota": target_words % size,
            "prefix": lit(0),
        }
    )
    for shift, next_shift in pairwise(_OPEN_BITS):
        candidates_df = hashed_df.withColumn("prefix", shiftright("draw", shift))
        candidates_df = candidates_df.join(
            prepare_lookup_side(state_df.drop("size")), ["cell", "prefix"]
        )
        buckets = candidates_df.groupBy(
            "cell",
            "rate",
            "whole",
            "quota",
            shiftright("draw", next_shift).alias("prefix"),
        )
        preceding_size = (
            F.sum("size").over(Window.partitionBy("cell").orderBy("prefix")) - size
        )
        buckets = buckets.agg(F.sum("size").alias("size")).withColumn(
            "quota", quota - preceding_size
        )
        state_df = buckets.filter((quota >= 0) & (quota < size))
    return state_df.select(
        "cell",
        "rate",
        "whole",
        (col("prefix") + (2 * quota >= size).cast("int")).alias("cutoff"),
    )


def with_copy_counts(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Add or replace the ``rate`` and ``copies`` columns using a plan from ``build_copy_plan``.

    Null is treated as a regular group. Null text counts as zero words, and a cell with no words gets no copies.
    Duplicate rows are all counted; within a cell, rows with the same id (including null) get the same copy count.
    The result depends only on the input rows, so reruns are deterministic.
    """
    return _apply_copy_plan(docs_df.drop("rate", "copies"), plan_df).select(
        "row.*", "rate", "copies"
    )


def resample_documents(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return the resampled corpus, emitting each row unchanged as many times as ``with_copy_counts`` specifies."""
    return (
        _apply_copy_plan(docs_df, plan_df)
        .select("row", explode(array_repeat(lit(0), "copies")))
        .select("row.*")
    )


def _apply_copy_plan(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    cell_key = struct(*plan_df.schema["cell"].dataType.names)
    keyed_df = docs_df.select(
        struct("*").alias("row"), cell_key.alias("cell"), _sampling_hash().alias("draw")
    )
    copies = fill_null(
        col("whole") + (col("draw") < col("cutoff")).cast("int"), 0
    ).cast("int")
    joined_df = keyed_df.join(prepare_lookup_side(plan_df), "cell", "left")
    return joined_df.withColumns({"rate": fill_null("rate", 0.0), "copies": copies})


def _sampling_hash() -> Column:
    """Hash ``doc_id`` to determine sampling order. The salt keeps it independent of other hashes of the id."""
    return shiftrightunsigned(xxhash64(lit("mix"), "doc_id"), 64 - _OPEN_BITS[0])
