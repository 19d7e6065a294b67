"""Bin packing of document chunks into as few training sequences as possible, without splitting them further.

Only the length histogram is collected to the driver. The packing plan built from it gives the number of sequences
for each combination of lengths, and the n-th chunk of a given length is assigned to the n-th slot of that length.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapewatch.llm.configurations import Configuration, plan_bins
from tapewatch.llm.ragged import lengths_to_offsets
from tapewatch.session import get_shuffle_partitions
from tapewatch.workspace import materialize_to_parquet


def pack_chunks(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, replacing any such existing columns.

    Sequences are filled contiguously from offset 0, up to ``capacity``. Only ``length`` is read, and it must be
    between 1 and ``capacity``. Duplicate rows each get their own slot, and empty input gives an empty result.
    """
    spark = chunks.sparkSession
    # Salt the rows so that chunks of a common length can be numbered in parallel.
    salt = pmod(
        xxhash64(monotonically_increasing_id()), lit(get_shuffle_partitions(spark))
    )
    salted = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), "length", salt.alias("lane")
    )
    salted = materialize_to_parquet(salted, "pieces")
    histogram = _length_histogram(salted, capacity)
    broadcast_plan = spark.sparkContext.broadcast(
        (lengths_to_offsets(histogram), *_build_slot_runs(plan_bins(histogram)))
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        length_offsets, first_chunk, first_sequence, offset = broadcast_plan.value
        chunk_index = length_offsets[length.to_numpy()] + rank.to_numpy()
        run = first_chunk.searchsorted(chunk_index, side="right") - 1
        sequence_id = first_sequence[run] + chunk_index - first_chunk[run]
        return pa.StructArray.from_arrays(
            [sequence_id, offset[run]], ["sequence_id", "offset"]
        )

    return (
        _number_chunks_by_length(salted)
        .withColumn("place", assign_slot("length", "number"))
        .select("piece.*", "place.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` in order and its chunks' ``offsets`` and ``doc_ids``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        chunks["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        chunks["offset"].alias("offsets"),
        chunks["doc_id"].alias("doc_ids"),
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _build_slot_runs(
    plan: list[tuple[Configuration, int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first chunk index, first sequence id and offset of each slot run, ordered by slot length.

    A run is a group of slots with the same length and offset in consecutive sequences.
    """
    first_sequences = accumulate((num_bins for _, num_bins in plan), initial=0)
    runs = sorted(
        (length, first_sequence, offset, num_bins)
        for (configuration, num_bins), first_sequence in zip(plan, first_sequences)
        for length, offset in zip(configuration, accumulate(configuration, initial=0))
    )
    _, first_sequence, offset, num_bins = np.array(runs, np.int64).reshape(-1, 4).T
    return lengths_to_offsets(num_bins), first_sequence, offset


def _number_chunks_by_length(salted: DataFrame) -> DataFrame:
    length_window = Window.partitionBy("length").orderBy("lane")
    buckets = salted.groupBy("length", "lane").count()
    buckets = buckets.select(
        "length",
        "lane",
        (F.sum("count").over(length_window) - col("count")).alias("before"),
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("lane")) - 1
    )
    return salted.join(buckets, ["length", "lane"]).withColumn(
        "number", col("before") + index_in_bucket
    )
